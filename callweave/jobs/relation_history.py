"""SCD Type 2 history of the relation table, tracking when each pair was inserted, updated and deleted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from callweave.operators.calls import PAIR_KEYS
from callweave.sources import scratch
from callweave.sources.versioned import VersionedTable

_METRIC_COLUMNS = "total_num", "durations_time"
_HISTORY_SCHEMA = "phone string, receiverphone string, valid_from string, valid_to string, total_num bigint, durations_time bigint"
# Every merge reads all parts of the open records table, so compact it early to drop stale rows.
_MAX_OPEN_PARTS = 8


class RelationHistory:
    """One record per directed pair and interval of consecutive snapshots with unchanged metrics.

    Closed records are append-only and never read during a merge. A merge writes only inserted, updated or
    deleted pairs, so the history grows with the number of changes rather than with snapshot size.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._ended = VersionedTable(spark, f"{path}/ended", _HISTORY_SCHEMA)
        self._open = VersionedTable(
            spark,
            f"{path}/open",
            _HISTORY_SCHEMA,
            key=PAIR_KEYS,
            max_parts=_MAX_OPEN_PARTS,
        )

    def snapshots(self) -> list[str]:
        """Return the snapshot dates merged so far, in order."""
        return self._open.versions()

    def read(self) -> DataFrame:
        """Return all records; ``valid_to`` is the snapshot that closed a record, or null while it is open."""
        merged_dates = self.snapshots()
        return self._open_runs().union(
            self._ended.read().filter(col("valid_to").isin(*merged_dates))
        )

    def catch_up(self, relation: DataFrame) -> None:
        """Merge the unprocessed snapshots of ``relation`` in date order."""
        pending_dates = (
            relation.filter(~col("dt").isin(*self.snapshots())).select("dt").distinct()
        )
        for dt in sorted(row.dt for row in pending_dates.collect()):
            self.merge(relation.filter(col("dt") == dt), dt)

    def merge(self, snapshot: DataFrame, dt: str) -> None:
        """Merge the snapshot for ``dt``. This is a no-op if that date is already merged."""
        if dt in self.snapshots():
            return
        new_metrics = struct(
            *(F.max(name).alias(name) for name in _METRIC_COLUMNS)
        ).alias("now")
        new_state = (
            snapshot.dropna(subset=PAIR_KEYS).groupBy(*PAIR_KEYS).agg(new_metrics)
        )
        was_open = col("valid_from").isNotNull()
        is_unchanged = was_open & struct(*_METRIC_COLUMNS).eqNullSafe(col("now"))
        with scratch.scope(self._spark):
            changes = scratch.materialize(
                self._open_runs()
                .join(new_state, list(PAIR_KEYS), "full")
                .filter(~is_unchanged)
            )
            self._ended.add(
                changes.filter(was_open).withColumn("valid_to", lit(dt)), dt
            )
            valid_from = when(col("now").isNotNull(), dt).alias("valid_from")
            self._open.add(
                changes.select(*PAIR_KEYS, valid_from, "valid_to", "now.*"), dt
            )

    def _open_runs(self) -> DataFrame:
        """Return the open records, excluding tombstones (deleted pairs stored with a null ``valid_from``)."""
        return self._open.read().dropna(subset="valid_from")
