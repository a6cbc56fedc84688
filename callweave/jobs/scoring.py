"""Jobs that compute and write overlap scores."""

from collections.abc import Collection
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, floor

from callweave import defaults
from callweave.functions.times import DateLike, month_of
from callweave.operators import cohorts, overlap
from callweave.operators.contacts import first_calls, last_calls
from callweave.sources import folders, schemas, scratch
from callweave.sources.partitioned import overwrite_partitions
from callweave.sources.review_file import parse_review_subjects
from callweave.sources.tables import read_snapshot, read_table
from callweave.sources.text_files import read_lines, write_scores

MONTHLY_SCORES_SCHEMA = "phone string, n_contacts bigint, score double, month string"


def score_review_file(
    spark: SparkSession,
    review_file: str,
    relation: str,
    accounts: str,
    output: str,
    snapshot: str = defaults.LATEST_SNAPSHOT,
    registered_before: DateLike = defaults.REGISTERED_BEFORE,
    single_file: bool = True,
) -> DataFrame:
    """Score the phones in a review file using pooled cutoffs and write ``(phone,score)`` lines.

    Invalid lines are skipped, and phones without contacts get no score. Returns the scores.
    """
    folders.require_absent(spark, output)
    subjects = parse_review_subjects(read_lines(spark, review_file))
    registered = cohorts.registered_phones(
        read_table(spark, accounts, schemas.ACCOUNTS), registered_before
    )
    links = first_calls(read_snapshot(spark, relation, snapshot))
    scores = scratch.materialize_with_cleanup(
        spark, lambda: overlap.pooled_scores(links, subjects, registered)
    ).rows
    write_scores(scores, output, single_file)
    return scores


def score_cohort(
    spark: SparkSession,
    relation: str,
    accounts: str,
    flagged: str,
    output: str,
    start: DateLike = defaults.COHORT_START,
    end: DateLike = defaults.COHORT_END,
    snapshot: str = defaults.LATEST_SNAPSHOT,
    batch_size: int | None = None,
    single_file: bool = True,
) -> DataFrame:
    """Score a period's flagged and clean registrations as of registration time and write ``(phone,score)`` lines.

    ``batch_size`` limits each of the two cohorts to its earliest registrations. Returns the scores, where
    ``score_int`` is 1 if a single contact overlaps the entire contact list and 0 otherwise.
    """
    folders.require_absent(spark, output)
    accounts_df = read_table(spark, accounts, schemas.ACCOUNTS)
    flagged_df = read_table(spark, flagged, schemas.FLAGGED)
    cohort = cohorts.filter_created_between(accounts_df, start, end)
    if batch_size is not None:
        cohort = cohorts.select_review_batch(cohort, flagged_df, batch_size)
    links = last_calls(read_snapshot(spark, relation, snapshot))
    subjects = cohorts.cohort_subjects(cohort, flagged_df)
    registered = cohorts.registered_phones(accounts_df)
    scores = scratch.materialize_with_cleanup(
        spark, lambda: overlap.compute_own_cutoff_scores(links, subjects, registered)
    ).rows
    write_scores(scores, output, single_file)
    return scores.drop("cutoff").withColumn("score_int", floor("score"))


def backfill_scores(
    snapshot: DataFrame,
    accounts: DataFrame,
    table_path: str,
    rerun_months: Collection[str] = (),
    months_per_write: int = 12,
) -> list[str]:
    """Score every phone as of its first registration into a month-partitioned table. Returns the months written.

    Each month is marked complete once written, and later runs skip it unless it is in ``rerun_months``. Each
    batch of ``months_per_write`` months shares one pass over the snapshot; an interruption loses at most one batch.
    """
    spark = snapshot.sparkSession
    completed_months = {
        name.removeprefix("month=")
        for name in folders.list_completed_subfolders(spark, table_path)
    } - set(rerun_months)
    with scratch.scope(spark):
        subjects = cohorts.all_subjects(accounts).withColumn(
            "month", month_of("cutoff")
        )
        pending = scratch.store(
            subjects.filter(~col("month").isin(*completed_months)),
            months=collect_set("month"),
        )
        months = sorted(pending.metrics["months"])
        if not months:
            return []
        links = last_calls(snapshot)
        registered = cohorts.registered_phones(accounts)
        remaining = iter(months)
        while batch := list(islice(remaining, months_per_write)):
            scores = overlap.compute_own_cutoff_scores(
                links, pending.rows.filter(col("month").isin(*batch)), registered
            )
            overwrite_partitions(
                scores.select("phone", "n_contacts", "score", "month"),
                table_path,
                "month",
            )
            for month in batch:
                folders.mark_finished(spark, f"{table_path}/month={month}")
    return months


def read_monthly_scores(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table written by ``backfill_scores``."""
    return spark.read.schema(MONTHLY_SCORES_SCHEMA).parquet(
        *([table_path] if folders.exists(spark, table_path) else [])
    )
