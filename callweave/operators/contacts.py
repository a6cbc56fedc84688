"""Contacts: phones, compared as exact strings, that share a relation row in either direction.

A ``links (a, b, since)`` table records when two phones ``a < b`` became contacts. Pairs may be duplicated,
in which case the earliest time applies. Links can therefore be read directly from a snapshot, and only those
involving the requested phones are shuffled for deduplication. Links read this way also keep the unparsed
``call_time``, because only a filter on that column can be pushed down to the scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count_if, greatest, least, lit

from callweave.functions.columns import (
    explode_projections,
    coalesce_false,
    with_columns_no_pushdown,
)
from callweave.functions.phones import phone_id
from callweave.functions.times import (
    as_call_time,
    format_time,
    timestamp_literal,
    parse_call_time,
)
from callweave.operators.network import (
    Network,
    to_bidirectional_arcs,
    to_undirected_edges,
)
from callweave.operators.ordering import aggregate_as_of
from callweave.operators.skew import HotKeys, Lookup, many_to_many_join
from callweave.sources.scratch import store

_ENDPOINT_COLUMNS = "phone", "receiverphone"
_RAW_TIME_COLUMN = "call_time"


def as_vertices(phones: DataFrame, mark: str | None = None) -> DataFrame:
    """Convert a table keyed by ``phone`` to vertices, optionally adding an always-true column named by ``mark``."""
    vertices = phones.withColumnRenamed("phone", "id")
    return vertices.withColumn(mark, lit(True)) if mark else vertices


def normalize_phones(df: DataFrame, *phone_cols: str) -> DataFrame:
    """Replace the values in ``phone_cols`` with their ids as strings, so all formats of a number compare equal."""
    return df.withColumns({name: phone_id(name).cast("string") for name in phone_cols})


def contact_pairs(relation: DataFrame) -> DataFrame:
    """Return the distinct contact pairs ``a < b``, regardless of call time."""
    return to_undirected_edges(relation, *_ENDPOINT_COLUMNS)


def contact_network(relation: DataFrame) -> Network:
    """Build the contact network, regardless of call time."""
    return Network.build(contact_pairs(relation))


def _canonical_contact_edges(relation: DataFrame, time_col: str) -> DataFrame:
    parsed = with_columns_no_pushdown(
        relation.filter("phone != receiverphone"), since=parse_call_time(time_col)
    )
    raw_time = col(time_col).alias(_RAW_TIME_COLUMN)
    return parsed.select(
        least(*_ENDPOINT_COLUMNS).alias("a"),
        greatest(*_ENDPOINT_COLUMNS).alias("b"),
        "since",
        raw_time,
    )


def first_calls(relation: DataFrame) -> DataFrame:
    """Return links effective from the first call, as used in file review; ``since`` is null if the time is invalid."""
    return _canonical_contact_edges(relation, "first_call_time")


def last_calls(relation: DataFrame) -> DataFrame:
    """Return links effective from the last call, as used in registration scoring."""
    return _canonical_contact_edges(relation, "last_call_time")


def deduplicate_links(links: DataFrame) -> DataFrame:
    """Deduplicate links by pair, keeping the earliest ``since``."""
    return links.groupBy("a", "b").agg(F.min("since").alias("since"))


def build_timed_network(links: DataFrame) -> Network:
    """Deduplicate and materialize links for workloads that need most of them or read them repeatedly."""
    return Network.build(deduplicate_links(links))


def format_call_times(relation: DataFrame) -> DataFrame:
    """Return rows with a non-null first call time, formatting both call times as strings (null if invalid)."""
    formatted_times = [
        format_time(parse_call_time(f"{name}_time")).alias(name)
        for name in ("first_call", "last_call")
    ]
    filtered = relation.filter(col("first_call_time").isNotNull())
    return filtered.select(
        *_ENDPOINT_COLUMNS, *formatted_times, "total_num", "durations_time", "dt"
    )


def symmetrize_relation(relation: DataFrame) -> DataFrame:
    """Emit a caller row and a receiver row for each row with two different phones and a valid first call time."""
    projections = ("phone", "receiverphone", "first_call", "true"), (
        "receiverphone",
        "phone",
        "first_call",
        "false",
    )
    return (
        with_columns_no_pushdown(
            relation, first_call=parse_call_time("first_call_time")
        )
        .filter("phone != receiverphone AND first_call IS NOT NULL")
        .select(
            explode_projections(
                ("phone", "contact", "first_call", "outgoing"), *projections
            )
        )
    )


def filter_by_registered_phones(
    relation: DataFrame, registered: DataFrame
) -> DataFrame:
    """Return rows whose caller or receiver is in ``registered``, with an indicator column for each."""
    joined = Lookup.of(as_vertices(registered, mark="known")).attach(
        relation, *_ENDPOINT_COLUMNS, how="left"
    )
    return joined.filter(col("known_phone") | col("known_receiverphone")).select(
        *relation.columns,
        coalesce_false("known_phone").alias("caller_registered"),
        coalesce_false("known_receiverphone").alias("receiver_registered"),
    )


def filter_by_caller(relation: DataFrame, phones: DataFrame) -> DataFrame:
    """Return rows whose caller is in ``phones``."""
    return Lookup.of(phones).join(relation, "phone", "left_semi")


def get_latest_cutoffs(requests: DataFrame) -> DataFrame:
    """Convert requests ``(phone, cutoff)`` to subjects by keeping the latest cutoff per phone."""
    return requests.groupBy("phone").agg(F.max("cutoff").alias("cutoff"))


def build_subject_lookup(subjects: DataFrame) -> Lookup:
    """Build a lookup for joining subjects to links, with the maximum cutoff as its ``latest`` metric."""
    return Lookup.of(
        subjects.select("phone", "cutoff"), latest=format_time(F.max("cutoff"))
    )


def filter_links_before_cutoff(links: DataFrame, subjects: Lookup) -> DataFrame:
    """Keep links that began before the latest cutoff from ``build_subject_lookup``; later links affect no subject."""
    latest_cutoff = subjects.metrics["latest"]
    if latest_cutoff is None:
        return links.select("a", "b", "since").limit(0)
    if _RAW_TIME_COLUMN in links.columns:
        links = links.filter(col(_RAW_TIME_COLUMN) <= as_call_time(latest_cutoff))
    return links.filter(col("since") < timestamp_literal(latest_cutoff)).select(
        "a", "b", "since"
    )


def get_subject_links(
    links: DataFrame, subjects: Lookup, hubs: HotKeys | None = None
) -> DataFrame:
    """Return ``(phone, cutoff, contact, since)`` for each link a subject had before its cutoff.

    ``subjects`` must come from ``build_subject_lookup``.
    """
    arcs = to_bidirectional_arcs(
        filter_links_before_cutoff(links, subjects)
    ).withColumnsRenamed({"id": "phone", "other": "contact"})
    subject_arcs = subjects.join(arcs, "phone", hot=hubs)
    return subject_arcs.filter("since < cutoff").select(
        "phone", "cutoff", "contact", "since"
    )


def get_subject_contacts(links: DataFrame, subjects: DataFrame) -> DataFrame:
    """Like ``get_subject_links``, but deduplicated to one row per subject and contact."""
    subject_links = get_subject_links(links, build_subject_lookup(subjects))
    return subject_links.groupBy("phone", "cutoff", "contact").agg(
        F.min("since").alias("since")
    )


def get_request_contacts(links: DataFrame, requests: DataFrame) -> DataFrame:
    """Like ``get_subject_contacts``, but allows multiple distinct cutoffs per phone."""
    stored_requests = store(requests)
    contacts = store(
        get_subject_contacts(links, get_latest_cutoffs(stored_requests.rows)).drop(
            "cutoff"
        )
    )
    contact_hot_keys, request_hot_keys = (
        HotKeys.find(side.rows, "phone", n_rows=side.n_rows)
        for side in (contacts, stored_requests)
    )
    return many_to_many_join(
        contacts.rows, stored_requests.rows, "phone", contact_hot_keys, request_hot_keys
    ).filter("since < cutoff")


def count_contacts(contacts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``n_contacts`` per distinct ``(phone, cutoff)``, given ``get_subject_contacts`` at the latest cutoffs.

    An as-of aggregation avoids repeating a hub's contacts for each of its cutoffs.
    """
    contact_events = contacts.selectExpr("phone", "since AS cutoff", "1 AS n_contacts")
    return aggregate_as_of(
        contact_events, requests, ["phone"], "cutoff", {"n_contacts": F.sum}
    ).fillna({"n_contacts": 0})


def contact_churn(
    old_snapshot: DataFrame,
    new_snapshot: DataFrame,
    registered: DataFrame,
    flagged: DataFrame,
) -> DataFrame:
    """Count each registered phone's contacts kept, gained and lost between snapshots, and flagged contacts gained."""
    combined = old_snapshot.select(
        *_ENDPOINT_COLUMNS, lit(False).alias("is_new")
    ).union(new_snapshot.select(*_ENDPOINT_COLUMNS, lit(True)))
    network = Network.build(
        to_undirected_edges(
            combined,
            *_ENDPOINT_COLUMNS,
            before=~bool_and("is_new"),
            after=bool_or("is_new"),
        )
    )
    contacts = network.hubs.join(
        network.arcs(), as_vertices(registered), "id", "left_semi"
    )
    contacts = network.hubs.attach(
        contacts, as_vertices(flagged, mark="flagged"), "other", how="left"
    )
    in_old, in_new = col("before"), col("after")
    return contacts.groupBy(col("id").alias("phone")).agg(
        count_if(in_old & in_new).alias("n_kept"),
        count_if(~in_old).alias("n_gained"),
        count_if(~in_new).alias("n_lost"),
        count_if(~in_old & col("flagged_other")).alias("n_gained_flagged"),
    )
