"""The undirected simple graph used by contact scores and graph metrics."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from callweave.functions.columns import explode_projections
from callweave.operators.skew import HotKeys
from callweave.sources.scratch import Stored, store


def to_undirected_edges(
    df: DataFrame, src_col: str, dst_col: str, **aggregates: Column
) -> DataFrame:
    """Aggregate rows into one edge per pair ``a < b``, dropping self-loops and null endpoints."""
    endpoints = least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias(
        "b"
    )
    df = df.filter(col(src_col) != col(dst_col))
    if not aggregates:
        return df.select(*endpoints).distinct()
    return df.groupBy(*endpoints).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )


def to_bidirectional_arcs(edges: DataFrame) -> DataFrame:
    """Expand each edge ``(a, b, ...)`` into two arcs ``(id, other, ...)``, one per direction."""
    attributes = [name for name in edges.columns if name not in ("a", "b")]
    return edges.select(
        explode_projections(("id", "other"), ("a", "b"), ("b", "a")), *attributes
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_vertices(edges: DataFrame, src_col: str = "a", dst_col: str = "b") -> DataFrame:
    """Return the distinct edge endpoints as ``id``."""
    return edges.select(explode(array(src_col, dst_col)).alias("id")).distinct()


@dataclass(frozen=True)
class Network:
    """An undirected graph of unique edges ``(a, b, attributes...)`` with ``a < b``, and its hub vertices.

    Vertices may be phone number strings or numeric ids. Vertex tables have ``id`` as their unique key.
    Joins on an endpoint should go through ``hubs`` to handle skew. ``max_edges`` is an upper bound on the
    edge count: it is exact for a materialized network and inherited by its views.
    """

    edges: DataFrame
    hubs: HotKeys
    max_edges: int | None = None

    @classmethod
    def build(cls, edges: DataFrame) -> "Network":
        """Materialize the edges to scratch storage and detect hubs."""
        return cls.from_stored(store(edges))

    @classmethod
    def from_stored(cls, edges: Stored) -> "Network":
        """Create a network from edges that are already in scratch storage."""
        return cls(
            edges.rows,
            HotKeys.find(edges.rows, "a", "b", n_rows=edges.n_rows),
            edges.n_rows,
        )

    @classmethod
    def from_canonical(cls, edges: DataFrame) -> "Network":
        """Wrap a stored edge table, assuming without validation that it has ``a < b`` and no duplicates."""
        return cls(edges, HotKeys.find(edges, "a", "b"))

    def with_edges(self, edges: DataFrame) -> "Network":
        """Return a view over a subset of this network's edges, possibly with different attributes."""
        return Network(edges, self.hubs, self.max_edges)

    def stored_view(self, edges: DataFrame) -> "Network":
        """Like ``with_edges``, but materialize the edges. The existing hubs are reused."""
        stored = store(edges)
        return Network(stored.rows, self.hubs, stored.n_rows)

    def induced(self, vertices: DataFrame) -> "Network":
        """Return the materialized subgraph induced by ``vertices``."""
        return self.stored_view(self.edges_within(vertices))

    def arcs(self) -> DataFrame:
        """Return every edge in both directions as ``(id, other, attributes...)``."""
        return to_bidirectional_arcs(self.edges)

    def vertices(self) -> DataFrame:
        """Return the distinct edge endpoints as ``(id)``."""
        return get_vertices(self.edges)

    def degrees(self, *attribute_dfs: DataFrame) -> DataFrame:
        """Return each vertex's neighbour count as ``(id, degree)``.

        Each column of ``attribute_dfs``, keyed by ``id``, is added as its maximum per vertex, or null if absent.
        These are computed in the same aggregation, so they need no join and may contain duplicate ids.
        """
        combined = union_by_name(
            self.edges.selectExpr("explode(array(a, b)) AS id", "1 AS degree"),
            *attribute_dfs
        )
        max_aggs = [F.max(name).alias(name) for name in combined.columns[2:]]
        return (
            combined.groupBy("id")
            .agg(count("degree").alias("degree"), *max_aggs)
            .filter("degree > 0")
        )

    def with_ends(self, vertex_attributes: DataFrame, how: str = "inner") -> DataFrame:
        """Join vertex attributes to both endpoints of each edge, adding each column ``x`` as ``x_a`` and ``x_b``."""
        return self.hubs.attach(self.edges, vertex_attributes, "a", "b", how=how)

    def edges_within(self, vertices: DataFrame) -> DataFrame:
        """Return the edges with both endpoints in ``vertices``."""
        return self.with_ends(vertices.select("id"), "left_semi").select(
            *self.edges.columns
        )

    def mark_adjacent(self, pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
        """Add an ``adjacent`` column to distinct vertex pairs, indicating whether an edge connects them."""
        edges = self.edges.select(col("a").alias("_a"), col("b").alias("_b"))
        same_pair = (least(src_col, dst_col) == col("_a")) & (
            greatest(src_col, dst_col) == col("_b")
        )
        return pairs.join(edges, same_pair, "left").select(
            *pairs.columns, col("_a").isNotNull().alias("adjacent")
        )
