"""Overlap score: the fraction of a phone's contact list that it shares with a single contact.

A contact's neighbourhood is the contact itself plus its own contacts. A subject's score is the largest fraction
of its contacts within one contact's neighbourhood. A score near 1 suggests a copied or borrowed contact list.

Two sets of rules apply. File review counts only the neighbourhoods of registered contacts. Registration
scoring counts every contact's neighbourhood, but only edges with at least one registered endpoint.

A common neighbour of a subject and a contact forms a triangle with them. Scores are therefore computed
from the triangles containing the subjects, which avoids expanding a hub's neighbourhood per subject.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    sort_array,
    struct,
    try_divide,
    when,
)

from callweave import defaults
from callweave.functions.columns import explode_projections
from callweave.operators.contacts import (
    as_vertices,
    count_contacts,
    get_latest_cutoffs,
    get_subject_contacts,
    get_subject_links,
    build_subject_lookup,
    build_timed_network,
)
from callweave.operators.network import Network, to_bidirectional_arcs
from callweave.operators.ordering import compute_running_aggregates, aggregate_as_of
from callweave.operators.skew import HotKeys, Lookup, lookup_join
from callweave.operators.surroundings import Surroundings
from callweave.operators.triangles import compute_edge_support, find_triangles
from callweave.sources.scratch import materialize, store


def find_shared_contacts(
    links: DataFrame,
    subjects: DataFrame,
    *vertex_attrs: DataFrame,
    where: str = "true",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Find the pairs of each subject's contacts that are connected to each other.

    In each row, ``knew_both`` is the time from which the subject ``phone`` had both ``contact`` and ``other`` as
    contacts, and precedes its ``cutoff``. ``since`` is when ``other`` entered the neighbourhood of ``contact``, which
    may be after the cutoff. Every contact appears at least once, with itself as ``other``.

    See ``Surroundings.find`` for the other arguments. Each attribute ``x`` in ``carry`` is added as ``x_contact`` and
    ``x_other``.
    """

    def role_columns(role: str, vertex: str) -> dict[str, str]:
        return {
            role: vertex,
            **{f"{name}_{role}": f"{name}_{vertex}" for name in carry},
        }

    def since_column(*endpoints: str) -> str:
        return f"since_{''.join(sorted(endpoints))}"

    def build_projection(subject: str, contact: str, other: str) -> dict[str, str]:
        return {
            "phone": subject,
            "cutoff": f"cutoff_{subject}",
            "knew_both": f"greatest({since_column(subject, contact)}, {since_column(subject, other)})",
            "since": since_column(contact, subject if other == contact else other),
            **role_columns("contact", contact),
            **role_columns("other", other),
        }

    subgraph = Surroundings.find(
        links, subjects, *vertex_attrs, where=where, carry=carry
    )
    edges = subgraph.network.edges.withColumnRenamed("since", "since_ab")
    self_pairs, shared = (
        _explode_projections(
            df, *(build_projection(*order) for order in vertex_orders)
        ).filter("knew_both < cutoff")
        for df, vertex_orders in (
            (edges, ("abb", "baa")),
            (subgraph.triangles(), ("abc", "bac", "cab")),
        )
    )
    identity = {name: name for name in shared.columns}
    return self_pairs.union(
        _explode_projections(
            shared,
            identity,
            identity
            | role_columns("contact", "other")
            | role_columns("other", "contact"),
        )
    )


def _explode_projections(df: DataFrame, *projections: dict[str, str]) -> DataFrame:
    """Emit each row once per projection. Projections map the same column names to different expressions."""
    return df.select(
        explode_projections(
            list(projections[0]),
            *(list(projection.values()) for projection in projections),
        )
    )


def _find_shared_at_own_cutoff(
    links: DataFrame,
    subjects: DataFrame,
    registered: DataFrame,
    *vertex_attrs: DataFrame,
    carry: Sequence[str] = (),
) -> DataFrame:
    registered_vertices = as_vertices(registered, mark="registered")
    shared = find_shared_contacts(
        links,
        subjects,
        registered_vertices,
        *vertex_attrs,
        where="registered_a OR registered_b",
        carry=carry,
    )
    return shared.filter("since < cutoff")


def _count_per_contact(shared: DataFrame, *extra_keys: str) -> DataFrame:
    return shared.groupBy("phone", "contact", *extra_keys).agg(
        count("*").alias("n_common")
    )


def compute_best_overlaps(overlaps: DataFrame) -> DataFrame:
    """Aggregate one ``n_common`` per phone and contact into ``(phone, n_contacts, best_overlap, score)``."""
    best = overlaps.groupBy("phone").agg(
        count("*").alias("n_contacts"), F.max("n_common").alias("best_overlap")
    )
    return best.withColumn("score", col("best_overlap") / col("n_contacts"))


def join_subject_metrics(subjects: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left join ``metrics`` onto the subjects, filling missing metrics with 0."""
    return subjects.join(metrics, "phone", "left").fillna(
        0, metrics.drop("phone").columns
    )


def compute_own_cutoff_scores(
    links: DataFrame, subjects: DataFrame, registered: DataFrame
) -> DataFrame:
    """Add ``n_contacts``, ``best_overlap`` and ``score`` to each subject, applying its own cutoff to both hops."""
    overlaps = _count_per_contact(
        _find_shared_at_own_cutoff(links, subjects, registered)
    )
    return join_subject_metrics(subjects, compute_best_overlaps(overlaps))


def compute_scores_without_hubs(
    links: DataFrame,
    subjects: DataFrame,
    registered: DataFrame,
    max_contacts: int = defaults.MAX_PERSONAL_CONTACTS,
) -> DataFrame:
    """Compute own-cutoff scores excluding phones with over ``max_contacts`` contacts, which ``n_hubs`` counts."""
    network = build_timed_network(links)
    hubs = (
        network.degrees()
        .filter(col("degree") > max_contacts)
        .selectExpr("id", "true AS hub")
    )
    is_hub = col("hub")
    metrics = (
        _find_shared_at_own_cutoff(
            network.edges, subjects, registered, hubs, carry=["hub"]
        )
        .groupBy("phone", "contact", isnotnull("hub_contact").alias("hub"))
        .agg(count_if(isnull("hub_other")).alias("n_common"))
        .groupBy("phone")
        .agg(
            count_if(~is_hub).alias("n_contacts"),
            count_if(is_hub).alias("n_hubs"),
            try_divide(F.max(when(~is_hub, col("n_common"))), count_if(~is_hub)).alias(
                "score"
            ),
        )
    )
    return join_subject_metrics(subjects, metrics)


def compute_neighbourhood_sizes(
    links: DataFrame, subjects: DataFrame, registered: DataFrame
) -> DataFrame:
    """Return ``(phone, contact, circle_size, n_common)``: each contact's neighbourhood size at the subject's cutoff."""
    overlaps = store(
        _count_per_contact(
            _find_shared_at_own_cutoff(links, subjects, registered), "cutoff"
        )
    )
    requests = overlaps.rows.selectExpr("contact AS phone", "cutoff")
    registered_lookup = Lookup.of(as_vertices(registered, mark="member"))
    hot_keys = HotKeys() if registered_lookup.small else HotKeys.find(links, "a", "b")
    neighbours = get_subject_contacts(links, get_latest_cutoffs(requests))
    neighbours = registered_lookup.attach(
        neighbours, "phone", "contact", how="left", hot=hot_keys
    ).filter("member_phone OR member_contact")
    counts = count_contacts(neighbours, requests)
    sizes = counts.selectExpr(
        "phone AS contact", "cutoff", "n_contacts + 1 AS circle_size"
    )
    with_sizes = lookup_join(
        overlaps.rows, sizes, ["contact", "cutoff"], n_rows=overlaps.n_rows
    )
    return with_sizes.select("phone", "contact", "circle_size", "n_common")


def get_score_evidence(
    links: DataFrame, subjects: DataFrame, registered: DataFrame
) -> DataFrame:
    """Return ``(phone, best_contact, shared, score)``: the top contact and shared contacts for each own-cutoff score.

    Ties go to the first contact in code point order. Shared contacts are collected only for the top contact.
    """
    shared = store(
        _find_shared_at_own_cutoff(links, subjects, registered).select(
            "phone", "contact", "other"
        )
    )
    sort_key = struct(-col("n_common"), "contact")
    best = (
        _count_per_contact(shared.rows)
        .groupBy("phone")
        .agg(
            F.min(sort_key)["contact"].alias("contact"),
            (F.max("n_common") / count("*")).alias("score"),
        )
    )
    return (
        lookup_join(shared.rows, best, ["phone", "contact"], n_rows=shared.n_rows)
        .groupBy("phone", "contact", "score")
        .agg(sort_array(collect_list("other")).alias("shared"))
        .selectExpr("phone", "contact AS best_contact", "shared", "score")
    )


def get_pooled_neighbourhoods(
    links: DataFrame, subjects: DataFrame, registered: DataFrame
) -> DataFrame:
    """Return ``(contact, other, pooled_cutoff)``: the neighbourhood of every registered contact of the subjects."""
    latest_cutoffs = get_latest_cutoffs(
        get_subject_links(links, build_subject_lookup(subjects)).selectExpr(
            "contact AS phone", "cutoff"
        )
    )
    pooled_cutoffs = materialize(latest_cutoffs.join(registered, "phone", "left_semi"))
    neighbours = get_subject_contacts(links, pooled_cutoffs).select(
        "phone", "contact", "cutoff"
    )
    return neighbours.union(pooled_cutoffs.select("phone", "phone", "cutoff")).toDF(
        "contact", "other", "pooled_cutoff"
    )


def compute_pooled_overlaps(
    links: DataFrame, subjects: DataFrame, registered: DataFrame
) -> DataFrame:
    """Count each subject's overlap with each contact's neighbourhood. Unregistered contacts get 0.

    ``n_common`` uses the latest cutoff of all subjects that have the contact, so later calls can leak
    into the counts of earlier subjects. ``n_common_own`` uses the subject's own cutoff.
    """
    registered_vertices = as_vertices(registered, mark="registered")
    return (
        find_shared_contacts(
            links, subjects, registered_vertices, carry=["registered", "pooled_cutoff"]
        )
        .groupBy("phone", "contact")
        .agg(
            expr(
                "count_if(registered_contact AND since < pooled_cutoff_contact) AS n_common"
            ),
            expr("count_if(registered_contact AND since < cutoff) AS n_common_own"),
        )
    )


def pooled_scores(
    links: DataFrame, subjects: DataFrame, registered: DataFrame
) -> DataFrame:
    """Return ``(phone, n_contacts, best_overlap, score)`` using pooled cutoffs, for subjects that have contacts."""
    return compute_best_overlaps(compute_pooled_overlaps(links, subjects, registered))


def compute_request_scores(
    links: DataFrame, requests: DataFrame, registered: DataFrame
) -> DataFrame:
    """Return ``(phone, cutoff, n_contacts, score)`` per distinct request, scored against its registered contacts.

    Contact counts and overlaps never decrease over time. Each phone's history is therefore built once, up
    to its latest cutoff, and each request gets its metrics from an as-of aggregation over that history.
    """
    shared = find_shared_contacts(
        links,
        get_latest_cutoffs(requests),
        as_vertices(registered, mark="member"),
        carry=["member"],
    )
    increments = shared.filter(
        "since < cutoff AND (member_contact OR contact = other)"
    ).selectExpr(
        "phone",
        "contact",
        "greatest(knew_both, since) AS at",
        "if(member_contact, 1, 0) AS overlap",
        "at AS met_at",
    )
    overlaps = compute_running_aggregates(
        increments, ["phone", "contact"], "at", {"overlap": F.sum, "met_at": F.min}
    )
    history = overlaps.selectExpr(
        "phone", "at", "overlap", "if(at = met_at, 1, 0) AS n_contacts"
    )
    metrics = aggregate_as_of(
        history,
        requests.withColumnRenamed("cutoff", "at"),
        ["phone"],
        "at",
        {"n_contacts": F.sum, "overlap": F.max},
    )
    return metrics.selectExpr(
        "phone", "at AS cutoff", "n_contacts", "overlap / n_contacts AS score"
    ).fillna(0)


def compute_network_scores(network: Network) -> DataFrame:
    """Return ``(phone, n_contacts, best_overlap, score)`` for every phone, with no cutoff or registration filter."""
    return network.degrees(
        to_bidirectional_arcs(compute_edge_support(find_triangles(network))).drop(
            "other"
        )
    ).selectExpr(
        "id AS phone",
        "degree AS n_contacts",
        "coalesce(support, 0) + 1 AS best_overlap",
        "best_overlap / degree AS score",
    )
