"""Incremental report of overlap score coverage and cohort separation by registration period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, inline, lit, struct

from callweave.functions.times import DateLike, timestamp_literal, month_of
from callweave.operators import cohorts, overlap
from callweave.operators.contacts import last_calls
from callweave.operators.score_reports import summarize_cohorts
from callweave.sources import schemas, scratch
from callweave.sources.tables import read_snapshot, read_table
from callweave.sources.versioned import VersionedTable

_RUNS_SCHEMA = """start timestamp_ntz, end timestamp_ntz, dt string, cohorts array<struct<
    flagged: boolean, n_subjects: bigint, n_covered: bigint, n_full: bigint, mean_score: double>>"""


class CohortReport:
    """Metrics for the flagged and clean cohorts, keyed by registration period and snapshot."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._runs = VersionedTable(
            spark, path, _RUNS_SCHEMA, key=("start", "end", "dt")
        )

    def read(self) -> DataFrame:
        """Return one row per run and non-empty cohort; ``month`` is the start month of the run's period."""
        return self._runs.read().select(
            month_of("start").alias("month"), "dt", inline("cohorts")
        )

    def run(
        self,
        relation: str,
        accounts: str,
        flagged: str,
        start: DateLike,
        end: DateLike,
        snapshot: str,
    ) -> None:
        """Score registrations in ``[start, end)`` against one snapshot and upsert the cohort metrics.

        Inputs are catalog tables (``table:db.name``) or Parquet paths. Each run is stored as a single row, so
        a rerun atomically replaces all of its metrics, even if a cohort has become empty.
        """
        accounts_df = read_table(self._spark, accounts, schemas.ACCOUNTS)
        listings = read_table(self._spark, flagged, schemas.FLAGGED)
        links = last_calls(read_snapshot(self._spark, relation, snapshot))
        subjects = cohorts.cohort_subjects(
            cohorts.filter_created_between(accounts_df, start, end), listings
        )
        with scratch.scope(self._spark):
            scores = overlap.compute_own_cutoff_scores(
                links, subjects, cohorts.registered_phones(accounts_df)
            )
            summary = summarize_cohorts(scores)
            metrics = summary.agg(
                collect_list(struct(*summary.columns)).alias("cohorts")
            )
            run_record = metrics.withColumns(
                {
                    "start": timestamp_literal(start),
                    "end": timestamp_literal(end),
                    "dt": lit(snapshot),
                }
            )
            self._runs.add(
                run_record,
                f"{max(map(int, self._runs.versions()), default=0) + 1:012d}",
            )
