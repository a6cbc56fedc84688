"""Measures of a phone's exposure to the risk list through its contacts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, ln, row_number

from callweave import defaults
from callweave.operators.contacts import as_vertices
from callweave.operators.network import Network, union_by_name
from callweave.operators.skew import Lookup
from callweave.sources.scratch import materialize


def count_exposures(
    network: Network, contacts: DataFrame, registrations: DataFrame, listings: DataFrame
) -> DataFrame:
    """Count the registered, flagged and exposed contacts of each subject in ``contacts`` as of its cut-off.

    A contact is exposed once it has a flagged contact other than the subject. ``registrations`` and
    ``listings`` contain each phone's earliest ``registered_at`` and ``flagged_at``.
    """
    flagged_lookup = Lookup.of(as_vertices(listings))
    events = union_by_name(
        as_vertices(registrations),
        flagged_lookup.rows,
        _get_first_exposures(network, flagged_lookup),
    )
    history = events.groupBy("id").agg(
        *(F.min(name).alias(name) for name in events.drop("id").columns)
    )
    contact_history = network.hubs.join(
        contacts, history.withColumnRenamed("id", "contact"), "contact", "left"
    )
    cutoff = col("cutoff")
    exposed_at = expr("if(exposed_by = phone, exposed_again_at, exposed_at)")
    return contact_history.groupBy("phone").agg(
        count("*").alias("n_contacts"),
        count_if(col("registered_at") < cutoff).alias("n_registered"),
        count_if(col("flagged_at") < cutoff).alias("n_flagged"),
        count_if(exposed_at < cutoff).alias("n_exposed"),
    )


def _get_first_exposures(network: Network, flagged_lookup: Lookup) -> DataFrame:
    """Return the time and source of each phone's first exposure, and the time of its second.

    The first two exposures are sufficient for any subject and cut-off, which avoids a second-hop join.
    """
    flagged_contacts = flagged_lookup.attach(
        network.arcs().dropna(subset="since"), "other", hot=network.hubs
    )
    exposures = flagged_contacts.selectExpr(
        "id", "other", "greatest(since, flagged_at_other) AS at"
    )
    # Spark also applies the row_number limit before the shuffle, so hubs do not cause partition skew.
    rank = row_number().over(Window.partitionBy("id").orderBy("at", "other"))
    return (
        exposures.withColumn("place", rank)
        .filter("place <= 2")
        .selectExpr(
            "id",
            "if(place = 1, at, null) AS exposed_at",
            "if(place = 1, other, null) AS exposed_by",
            "if(place = 2, at, null) AS exposed_again_at",
        )
    )


def find_indirect_links(
    network: Network,
    registered: DataFrame,
    flagged: DataFrame,
    min_intermediaries: int = 2,
    max_contacts: int = defaults.MAX_PERSONAL_CONTACTS,
) -> DataFrame:
    """Find unflagged registered phones that share intermediaries with a flagged phone but are not adjacent to it.

    An intermediary has at most ``max_contacts`` contacts, which excludes diallers and service numbers.
    ``strength`` weights each one by the inverse logarithm of its degree (Adamic and Adar, 2003).
    """
    roles = registered.join(flagged.withColumn("flagged", lit(True)), "phone", "full")
    intermediaries = network.degrees().filter(col("degree").between(2, max_contacts))
    arcs = network.hubs.attach(network.arcs(), as_vertices(roles), "other")
    arcs = materialize(network.hubs.join(arcs, intermediaries, "id"))
    member_arcs = arcs.filter(col("flagged_other").isNull()).select(
        "id", col("other").alias("phone")
    )
    flagged_arcs = arcs.filter("flagged_other").select(
        "id", col("other").alias("flagged_phone"), "degree"
    )
    links = (
        member_arcs.join(flagged_arcs, "id")
        .groupBy("phone", "flagged_phone")
        .agg(count("*").alias("n_between"), F.sum(1 / ln("degree")).alias("strength"))
        .filter(col("n_between") >= min_intermediaries)
    )
    return (
        network.mark_adjacent(links, "phone", "flagged_phone")
        .filter(~col("adjacent"))
        .drop("adjacent")
    )
