"""Persisted triangle counts, updated incrementally for each call graph snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, expr, lit

from callweave import defaults
from callweave.operators.call_graph import call_edges, canonical
from callweave.operators.changes import count_triangle_changes
from callweave.operators.network import Network
from callweave.operators.triangles import find_triangles
from callweave.sources import scratch
from callweave.sources.versioned import VersionedTable

_COUNTS_SCHEMA = (
    "id bigint, n_before bigint, n_gained bigint, n_lost bigint, n_after bigint"
)


class TriangleCounts:
    """Per-vertex triangle counts before and after the latest refresh, with the number gained and lost."""

    def __init__(
        self, spark: SparkSession, path: str, min_duration: int = defaults.MIN_DURATION
    ) -> None:
        self._spark = spark
        self._min_duration = min_duration
        self._counts = VersionedTable(spark, path, _COUNTS_SCHEMA)

    def read(self) -> DataFrame:
        """Return the counts for vertices that belong to a triangle in the latest or previous snapshot."""
        return self._counts.read()

    def refresh(self, relation: DataFrame, dt: str) -> None:
        """Update the counts to snapshot ``dt``. This operation is idempotent.

        The first refresh counts all triangles. Later refreshes only process edges that changed since the
        last processed snapshot, which must still be present in ``relation``.
        """
        processed_snapshots = self._counts.versions()
        if dt in processed_snapshots:
            return
        with scratch.scope(self._spark):
            if processed_snapshots:
                changes = count_triangle_changes(
                    self._edges(relation, processed_snapshots[-1]),
                    self._edges(relation, dt),
                )
            else:
                triangles = find_triangles(Network.build(self._edges(relation, dt)))
                triangle_vertices = triangles.select(
                    explode(array("a", "b", "c")).alias("id")
                )
                changes = triangle_vertices.groupBy("id").agg(
                    count("*").alias("n_gained"), lit(0).alias("n_lost")
                )
            previous_counts = (
                self.read()
                .filter(col("n_after") > 0)
                .select("id", col("n_after").alias("n_before"))
            )
            merged = previous_counts.join(changes, "id", "full").fillna(0)
            self._counts.replace(
                merged.withColumn("n_after", expr("n_before + n_gained - n_lost")), dt
            )

    def _edges(self, relation: DataFrame, dt: str) -> DataFrame:
        return canonical(
            call_edges(relation.filter(col("dt") == dt), self._min_duration)
        )
