"""Append-only graph storage that micro-batches can query without shuffling the stored data."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from callweave.operators.changes import find_triangles_on_edges
from callweave.operators.network import Network
from callweave.operators.skew import Lookup
from callweave.operators.triangles import sort_triangle_vertices, edge_value_columns
from callweave.sources.scratch import materialize
from callweave.sources.slotted_log import SlottedLog

_BUCKETS, _BUCKETS_PER_FOLDER = 4_096, 256


class VertexLog:
    """An append-only log of rows, bucketed by vertex ``id``.

    A lookup reads only the buckets for its keys. Small key sets, such as those of a micro-batch, are broadcast, so
    stored rows are filtered without a shuffle.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._log = SlottedLog(spark, path, schema, _BUCKETS_PER_FOLDER)

    def append(self, df: DataFrame, batch: int) -> None:
        """Append a batch's rows to the log."""
        self._log.append(df.withColumn("slot", _bucket()), batch)

    def probe(self, keys: DataFrame, before: int) -> DataFrame:
        """Return rows matching ``keys`` from batches earlier than ``before``. The key columns must include ``id``."""
        key_lookup = Lookup.of(keys.distinct(), buckets=collect_set(_bucket()))
        return key_lookup.join(
            self._log.read(key_lookup.metrics["buckets"], before),
            keys.columns,
            "left_semi",
        )


class StoredGraph:
    """Persisted adjacency lists and degrees. Batch 0 is the initial graph, which later batches extend."""

    def __init__(self, spark: SparkSession, folder: str, id_type: str) -> None:
        self._arcs = VertexLog(
            spark, f"{folder}/arcs", f"id {id_type}, other {id_type}"
        )
        self._degrees = VertexLog(
            spark, f"{folder}/degrees", f"id {id_type}, degree bigint"
        )

    def add(self, edges: DataFrame, batch: int) -> Network:
        """Append the canonical ``edges`` not seen in earlier batches and return them with a ``batch`` column."""
        if batch:
            edges = materialize(edges)
            existing_arcs = self.find_arcs(edges.toDF("id", "other"), before=batch)
            edges = edges.join(
                existing_arcs.toDF("a", "b", "batch"), ["a", "b"], "left_anti"
            )
        delta = Network.build(edges.withColumn("batch", lit(batch).cast("bigint")))
        self._arcs.append(delta.arcs(), batch)
        self._degrees.append(delta.degrees(), batch)
        return delta

    def find_arcs(self, keys: DataFrame, before: int) -> DataFrame:
        """Look up arcs ``(id, other, batch)`` by ``(id)`` or ``(id, other)`` in batches earlier than ``before``."""
        return self._arcs.probe(keys, before).select("id", "other", "batch").distinct()

    def completed_triangles(self, delta: Network, batch: int) -> DataFrame:
        """Return triangles ``(a, b, c, n_new_edges)`` completed by a batch. Edges not in batch 0 count as new."""
        # A replayed batch double-counts degrees. This only affects which endpoint the triangle search starts from.
        degree_increments = self._degrees.probe(delta.vertices(), batch + 1)
        degrees = degree_increments.groupBy("id").agg(F.sum("degree").alias("degree"))
        triangles = find_triangles_on_edges(
            delta, degrees, partial(self.find_arcs, before=batch + 1), "batch"
        )
        n_new_edges = sum(
            (col(batch_col) > 0).cast("int")
            for batch_col in edge_value_columns("batch")
        )
        return sort_triangle_vertices(
            triangles, n_new_edges.alias("n_new_edges")
        ).distinct()


def _bucket() -> Column:
    return pmod(xxhash64("id"), lit(_BUCKETS))
