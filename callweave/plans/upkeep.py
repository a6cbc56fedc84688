"""Reports that run a table maintenance job and return the table it wrote."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from callweave.functions.columns import coalesce_false
from callweave.functions.times import timestamp_literal, parse_text_time
from callweave.jobs import loading, scoring
from callweave.jobs.cohort_report import CohortReport
from callweave.jobs.flag_register import FlagRegistry
from callweave.jobs.identities import resolve_identities
from callweave.jobs.relation_history import RelationHistory
from callweave.jobs.ring_tracking import RingTracker
from callweave.jobs.triangle_counts import TriangleCounts
from callweave.operators.contacts import format_call_times
from callweave.plans.inputs import Inputs, Source
from callweave.sources import scratch
from callweave.sources.partitioned import read_stored_snapshot, write_snapshots
from callweave.sources.tables import in_catalog


def relation_snapshot_load(spark: SparkSession, source: Source) -> DataFrame:
    """Write the relation table partitioned by day and return the latest snapshot with formatted call times."""
    inputs = Inputs(spark, source)
    table_path = scratch.new_path(spark, "snapshots")
    write_snapshots(inputs.relation, table_path)
    return format_call_times(
        read_stored_snapshot(spark, table_path, inputs.dates.latest_snapshot)
    )


def relation_roll_forward(spark: SparkSession, source: Source) -> DataFrame:
    """Merge new call records into the latest snapshot and write the result as the next snapshot."""
    inputs = Inputs(spark, source)
    table_path = scratch.new_path(spark, "snapshots")
    quarantine_path = scratch.new_path(spark, "faulty-calls")
    loading.roll_forward(
        inputs.latest(),
        inputs.calls,
        inputs.dates.next_snapshot,
        table_path,
        quarantine_path,
    )
    return read_stored_snapshot(spark, table_path, inputs.dates.next_snapshot)


def relation_history_merge(spark: SparkSession, source: Source) -> DataFrame:
    """Merge the snapshots in order into an SCD Type 2 history of each pair's inserts, updates and deletes."""
    history = RelationHistory(spark, scratch.new_path(spark, "history"))
    history.catch_up(Inputs(spark, source).relation)
    return history.read()


def flag_register_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Initialize a flag registry with the listings before the label date, then upsert the remaining listings."""
    inputs = Inputs(spark, source)
    before_label_date = coalesce_false(
        parse_text_time("createdate") < timestamp_literal(inputs.dates.label_date)
    )
    registry = FlagRegistry(spark, scratch.new_path(spark, "flag-register"))
    registry.upsert(
        inputs.flagged.filter(before_label_date), delivery=inputs.dates.graph_snapshot
    )
    registry.upsert(
        inputs.flagged.filter(~before_label_date), delivery=inputs.dates.next_snapshot
    )
    return registry.read()


def triangle_counts_refresh(spark: SparkSession, source: Source) -> DataFrame:
    """Refresh triangle counts from the previous snapshot to the latest, with triangles gained and lost per vertex."""
    inputs = Inputs(spark, source)
    counts = TriangleCounts(spark, scratch.new_path(spark, "triangle-counts"))
    counts.refresh(inputs.relation, inputs.dates.previous_snapshot)
    counts.refresh(inputs.relation, inputs.dates.latest_snapshot)
    return counts.read()


def overlap_backfill(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill each registered phone's score as of its registration into a table partitioned by month."""
    inputs = Inputs(spark, source)
    table_path = scratch.new_path(spark, "monthly-scores")
    scoring.backfill_scores(inputs.latest(), inputs.accounts, table_path)
    return scoring.read_monthly_scores(spark, table_path).select(
        "phone", "month", "n_contacts", "score"
    )


def catalog_cohort_report_job(spark: SparkSession, source: Source) -> DataFrame:
    """Write and return cohort metrics from catalog tables for the last full month before each snapshot."""
    inputs = Inputs(spark, source)
    report = CohortReport(spark, scratch.new_path(spark, "cohort-report"))
    with in_catalog(inputs.relation, inputs.accounts, inputs.flagged) as tables:
        for snapshot in (
            inputs.dates.graph_snapshot,
            inputs.dates.previous_snapshot,
            inputs.dates.latest_snapshot,
        ):
            end = datetime.strptime(snapshot, "%Y%m%d").replace(day=1)
            report.run(
                *tables,
                start=(end - timedelta(days=1)).replace(day=1),
                end=end,
                snapshot=snapshot
            )
    return report.read()


def ring_tracking_job(spark: SparkSession, source: Source) -> DataFrame:
    """Track rings of flagged members across snapshots as they appear, grow, merge and split."""
    inputs = Inputs(spark, source)
    tracker = RingTracker(spark, scratch.new_path(spark, "rings"))
    tracker.catch_up(inputs.relation, inputs.accounts, inputs.flagged)
    return tracker.rings.read()


def identity_resolution_job(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve registered numbers to persons and mark numbers registered after their person was flagged."""
    inputs = Inputs(spark, source)
    output_path = scratch.new_path(spark, "identities")
    return resolve_identities(
        spark, *inputs.job_tables(), output_path, inputs.dates.latest_snapshot
    )
