"""CLI commands: job wrappers that take a Spark session, paths and simple options."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from callweave import defaults
from callweave.jobs import graph_export, identities, loading, risk_model, scoring
from callweave.jobs.cohort_report import CohortReport
from callweave.jobs.flag_register import FlagRegistry
from callweave.jobs.relation_history import RelationHistory
from callweave.jobs.ring_tracking import RingTracker
from callweave.jobs.triangle_counts import TriangleCounts
from callweave.learning.flag_risk import build_registration_features
from callweave.operators.call_graph import call_edges
from callweave.operators.cohorts import registered_phones
from callweave.plans.catalog import REPORTS
from callweave.plans.inputs import DatedTables, ReportDates
from callweave.sources import folders
from callweave.sources.partitioned import write_snapshots
from callweave.sources.schemas import ACCOUNTS, CALLS, FLAGGED, RELATION
from callweave.sources.tables import read_snapshot, read_table
from callweave.sources.versioned import VersionedTable
from callweave.streaming.call_monitors import (
    DiallingBursts,
    FlaggedCallAlerts,
    PairTotals,
    ReturnedCalls,
)
from callweave.streaming.feeds import read_text_stream, read_parquet_stream
from callweave.streaming.growing_network import NewTriangles, OverlapRefresh
from callweave.streaming.job import await_all
from callweave.streaming.labels import AccountLabels
from callweave.streaming.reviews import ReviewScoring


def run_report(
    spark: SparkSession,
    report: str,
    tables: str,
    output: str | None = None,
    dates: Collection[str] = (),
) -> None:
    """Run a built-in report on a directory of raw tables or on table:db; write it as Parquet, or show its first rows.

    Override default dates with name=value, e.g. cohort_start=2017-07-01. Valid names are
    graph_snapshot, previous_snapshot, latest_snapshot, next_snapshot, label_date, registered_before, cohort_start,
    cohort_end and observed_until.
    """
    date_overrides = dict(setting.partition("=")[::2] for setting in dates)
    if invalid_names := [
        name
        for name, value in date_overrides.items()
        if name not in ReportDates._fields or not value
    ]:
        raise ValueError(
            f"cannot read the dates {invalid_names}; give name=value with names from {ReportDates._fields}"
        )
    source = DatedTables(tables, ReportDates(**date_overrides))
    if output is None:
        REPORTS[report](spark, source).show()
        return
    folders.require_absent(spark, output)
    REPORTS[report](spark, source).write.parquet(output)


def report_cohorts(
    spark: SparkSession,
    relation: str,
    accounts: str,
    flagged: str,
    table: str,
    start: str,
    end: str,
    snapshot: str,
) -> None:
    """Upsert coverage and scores for a period's flagged and clean registrations into a report table, and show it."""
    report = CohortReport(spark, table)
    report.run(relation, accounts, flagged, start, end, snapshot)
    report.read().orderBy(desc("month"), "dt", "flagged").show()


def backfill_scores(
    spark: SparkSession,
    relation: str,
    accounts: str,
    table: str,
    snapshot: str = defaults.LATEST_SNAPSHOT,
    redo: Collection[str] = (),
) -> None:
    """Backfill scores for all registrations by month, skipping completed months unless listed in --redo."""
    inputs = read_snapshot(spark, relation, snapshot), read_table(
        spark, accounts, ACCOUNTS
    )
    scoring.backfill_scores(*inputs, table, redo)


def train_risk_model(
    spark: SparkSession,
    relation: str,
    accounts: str,
    flagged: str,
    model: str,
    before: str = defaults.COHORT_START,
    snapshot: str = defaults.LATEST_SNAPSHOT,
) -> None:
    """Train the flag-risk model on the contact features of registrations before a date, and save it."""
    folders.require_absent(spark, model)
    risk_model.train_and_save_model(
        _load_risk_features(spark, relation, accounts, flagged, snapshot), model, before
    )


def score_risk(
    spark: SparkSession,
    relation: str,
    accounts: str,
    flagged: str,
    model: str,
    output: str,
    since: str = defaults.COHORT_START,
    snapshot: str = defaults.LATEST_SNAPSHOT,
) -> None:
    """Write risk scores for registrations on or after a date, using a saved model."""
    folders.require_absent(spark, output)
    features = _load_risk_features(spark, relation, accounts, flagged, snapshot)
    risk_model.score_with_saved_model(features, model, since).write.parquet(output)


def _load_risk_features(
    spark: SparkSession, relation: str, accounts: str, flagged: str, snapshot: str
) -> DataFrame:
    tables = read_table(spark, accounts, ACCOUNTS), read_table(spark, flagged, FLAGGED)
    return build_registration_features(
        read_snapshot(spark, relation, snapshot), *tables
    )


def build_subgraph(
    spark: SparkSession,
    relation: str,
    accounts: str,
    flagged: str,
    output: str,
    snapshot: str = defaults.GRAPH_SNAPSHOT,
    min_duration: int = defaults.MIN_DURATION,
    label_date: str = defaults.LABEL_DATE,
) -> None:
    """Write the labelled member call graph and show its top vertices."""
    folders.require_absent(spark, output)
    graph = graph_export.build_labelled_subgraph(
        spark, relation, accounts, flagged, snapshot, min_duration, label_date
    )
    graph_export.write_graph(graph, output)
    graph.top_vertices(defaults.TOP_VERTICES).show()


def export_triangles(
    spark: SparkSession,
    graph: str,
    output: str,
    once_per_edge: bool = True,
    single_file: bool = True,
) -> None:
    """For each vertex of a saved graph, export the opposite edge of every triangle containing it as text."""
    graph_export.export_triangles(
        graph_export.read_graph(spark, graph), output, once_per_edge, single_file
    )


def store_edges(
    spark: SparkSession,
    relation: str,
    output: str,
    snapshot: str = defaults.GRAPH_SNAPSHOT,
    min_duration: int = defaults.MIN_DURATION,
) -> None:
    """Write a snapshot's call graph as canonical edges: smaller id first, no self-loops, no duplicates."""
    folders.require_absent(spark, output)
    graph_export.write_canonical_edges(
        call_edges(read_snapshot(spark, relation, snapshot), min_duration), output
    )


def list_triangles(spark: SparkSession, canonical_edges: str, output: str) -> None:
    """Write the triangles of an edge table that is assumed to be canonical."""
    folders.require_absent(spark, output)
    graph_export.list_canonical_triangles(spark, canonical_edges).write.parquet(output)


def load_snapshots(
    spark: SparkSession, relation: str, table: str, days: Collection[str] = ()
) -> None:
    """Load relation snapshots for the given days (default: all) into a table partitioned by day."""
    write_snapshots(_read_relation_days(spark, relation, days), table)


def sketch_contacts(
    spark: SparkSession, relation: str, table: str, days: Collection[str] = ()
) -> None:
    """Write a mergeable sketch of each phone's contacts for the given days (default: all)."""
    loading.write_contact_sketches(_read_relation_days(spark, relation, days), table)


def _read_relation_days(
    spark: SparkSession, relation: str, days: Collection[str]
) -> DataFrame:
    df = read_table(spark, relation, RELATION)
    return df.filter(col("dt").isin(*days)) if days else df


def roll_forward(
    spark: SparkSession,
    table: str,
    calls: str,
    quarantine: str,
    snapshot: str,
    day: str,
) -> None:
    """Merge new calls into a snapshot and write the result to a later day's partition of the same table."""
    if day <= snapshot:
        raise ValueError(f"the new day {day} must come after the snapshot {snapshot}")
    loading.roll_forward(
        read_snapshot(spark, table, snapshot),
        read_table(spark, calls, CALLS),
        day,
        table,
        quarantine,
    )


def merge_history(spark: SparkSession, relation: str, history: str) -> None:
    """Merge unprocessed snapshots into the relation history table."""
    RelationHistory(spark, history).catch_up(read_table(spark, relation, RELATION))


def upsert_flags(
    spark: SparkSession, flagged: str, register: str, delivery: str
) -> None:
    """Upsert a batch of listings, identified by its delivery date, into the registry of flagged numbers."""
    FlagRegistry(spark, register).upsert(read_table(spark, flagged, FLAGGED), delivery)


def refresh_triangle_counts(
    spark: SparkSession, relation: str, table: str, snapshot: str
) -> None:
    """Update the stored triangle counts to match a snapshot."""
    TriangleCounts(spark, table).refresh(
        read_table(spark, relation, RELATION), snapshot
    )


def track_rings(
    spark: SparkSession, relation: str, accounts: str, flagged: str, folder: str
) -> None:
    """Update the history of flagged rings from new snapshots."""
    tables = map(
        partial(read_table, spark),
        (relation, accounts, flagged),
        (RELATION, ACCOUNTS, FLAGGED),
    )
    RingTracker(spark, folder).catch_up(*tables)


def list_superseded(spark: SparkSession, table: str) -> None:
    """List a versioned table's superseded directories, which are no longer read and can be archived or deleted."""
    for folder in VersionedTable(spark, table, schema="").superseded():
        print(folder)


def stream_pair_totals(
    spark: SparkSession, calls: str, folder: str, interval: str | None = None
) -> None:
    """Incrementally aggregate the call stream into relation rows."""
    await_all(
        PairTotals(spark, folder, interval).start(
            read_parquet_stream(spark, calls, CALLS)
        )
    )


def stream_dialling_bursts(
    spark: SparkSession, calls: str, folder: str, interval: str | None = None
) -> None:
    """Monitor the call stream for phones that dial many distinct numbers within an hour."""
    await_all(
        DiallingBursts(spark, folder, interval).start(
            read_parquet_stream(spark, calls, CALLS)
        )
    )


def stream_returned_calls(
    spark: SparkSession, calls: str, folder: str, interval: str | None = None
) -> None:
    """Match unanswered calls in the stream to their return calls."""
    await_all(
        ReturnedCalls(spark, folder, interval).start(
            read_parquet_stream(spark, calls, CALLS)
        )
    )


def stream_flagged_call_alerts(
    spark: SparkSession,
    calls: str,
    accounts: str,
    flagged: str,
    folder: str,
    interval: str | None = None,
) -> None:
    """Emit an alert for each call between an unflagged member and a flagged phone."""
    tables = read_table(spark, accounts, ACCOUNTS), read_table(spark, flagged, FLAGGED)
    await_all(
        FlaggedCallAlerts(spark, folder, interval).start(
            read_parquet_stream(spark, calls, CALLS), *tables
        )
    )


def stream_account_labels(
    spark: SparkSession,
    accounts: str,
    flagged: str,
    folder: str,
    interval: str | None = None,
) -> None:
    """Update member labels from the registration and listing streams."""
    streams = read_parquet_stream(spark, accounts, ACCOUNTS), read_parquet_stream(
        spark, flagged, FLAGGED
    )
    await_all(AccountLabels(spark, folder, interval).start(*streams))


def stream_new_triangles(
    spark: SparkSession,
    calls: str,
    relation: str,
    folder: str,
    snapshot: str = defaults.LATEST_SNAPSHOT,
    interval: str | None = None,
) -> None:
    """Emit each new triangle formed as the call stream adds edges to a baseline snapshot."""
    job = NewTriangles(spark, folder, interval)
    await_all(
        job.start(
            read_parquet_stream(spark, calls, CALLS),
            read_snapshot(spark, relation, snapshot),
        )
    )


def stream_overlap_refresh(
    spark: SparkSession,
    calls: str,
    relation: str,
    accounts: str,
    folder: str,
    snapshot: str = defaults.LATEST_SNAPSHOT,
    interval: str | None = None,
) -> None:
    """Initialize each registered phone's overlap score from a snapshot, then update it from the call stream."""
    job = OverlapRefresh(spark, folder, interval)
    registered = registered_phones(read_table(spark, accounts, ACCOUNTS))
    await_all(
        job.start(
            read_parquet_stream(spark, calls, CALLS),
            read_snapshot(spark, relation, snapshot),
            registered,
        )
    )


def stream_review_scoring(
    spark: SparkSession,
    review_files: str,
    relation: str,
    accounts: str,
    folder: str,
    snapshot: str = defaults.LATEST_SNAPSHOT,
    registered_before: str = defaults.REGISTERED_BEFORE,
    interval: str | None = None,
) -> None:
    """Score review requests as their files arrive, each as of its own cutoff time."""
    job = ReviewScoring(spark, folder, interval)
    registered = registered_phones(
        read_table(spark, accounts, ACCOUNTS), registered_before
    )
    await_all(
        job.start(
            read_text_stream(spark, review_files),
            read_snapshot(spark, relation, snapshot),
            registered,
        )
    )


COMMANDS = (
    run_report,
    scoring.score_review_file,
    scoring.score_cohort,
    backfill_scores,
    report_cohorts,
    train_risk_model,
    score_risk,
    build_subgraph,
    export_triangles,
    store_edges,
    list_triangles,
    graph_export.export_canonical_graph,
    identities.resolve_identities,
    loading.load_review_file,
    load_snapshots,
    sketch_contacts,
    roll_forward,
    merge_history,
    upsert_flags,
    refresh_triangle_counts,
    track_rings,
    list_superseded,
    stream_pair_totals,
    stream_dialling_bursts,
    stream_returned_calls,
    stream_flagged_call_alerts,
    stream_account_labels,
    stream_new_triangles,
    stream_overlap_refresh,
    stream_review_scoring,
)
