"""Triangle enumeration, used by the overlap scores and all cohesion metrics.

Vertices are ranked by degree, and each adjacency list holds only higher-ranked neighbours. A list of k such
neighbours implies k * k / 2 edges, so no list is much longer than the square root of twice the edge count, and
a hub's list is almost empty. A triangle is found by intersecting the lists of its two lower-ranked vertices
(Schank and Wagner, "Finding, counting and listing all triangles in large graphs", 2005).

Any ranking finds every triangle exactly once; the choice only affects list length. It is therefore enough
to estimate the degrees of the few high-degree vertices and to rank all others below them by id.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from callweave import defaults
from callweave.functions.columns import explode_projections, coalesce_zero
from callweave.operators.network import Network, union_by_name
from callweave.operators.ordering import collect_sorted_blocks
from callweave.operators.skew import HotKeys, Lookup
from callweave.sources.scratch import store

# The approximate minimum degree of a high-degree vertex, and the fraction of edges sampled to estimate degrees.
HIGH_DEGREE_THRESHOLD = 64
_RANKING_SAMPLE = 1 / 16


def rank_edges(
    edges: DataFrame,
    *attribute_dfs: DataFrame,
    among: str | None = None,
    hubs: HotKeys | None = None,
) -> DataFrame:
    """Join each endpoint's ``rank`` and attributes ``x`` onto the edges ``a < b``, as ``x_a`` and ``x_b``.

    ``attribute_dfs`` are keyed by ``id``; duplicate ids resolve to the maximum value.
    ``among`` is a predicate on the attributes that both endpoints must satisfy.
    """
    sampled_endpoints = edges.sample(_RANKING_SAMPLE, seed=0).selectExpr(
        "explode(array(a, b)) AS id", "1 AS rank"
    )
    vertex_rows = union_by_name(sampled_endpoints, *attribute_dfs)
    rank = when(
        count("rank") >= HIGH_DEGREE_THRESHOLD * _RANKING_SAMPLE, count("rank")
    ).alias("rank")
    vertices = vertex_rows.groupBy("id").agg(
        rank, *(F.max(name).alias(name) for name in vertex_rows.columns[2:])
    )
    vertex_lookup = Lookup.of(
        vertices.filter(among)
        if among
        else vertices.dropna(how="all", subset=vertex_rows.columns[1:])
    )
    return vertex_lookup.attach(
        edges, "a", "b", how="inner" if among else "left", hot=hubs
    )


@dataclass(frozen=True)
class UpwardLists:
    """Oriented adjacency lists that store each edge once, under its lower-ranked endpoint.

    A row holds a vertex's ``id`` and attributes, its higher-ranked neighbours ``ids``, and a parallel array
    ``x_list`` for each attribute ``x`` of those neighbours or of the edges to them. Denormalizing the attributes
    avoids any join on the triangles, which can far outnumber the edges.
    """

    rows: DataFrame
    n_edges: int
    vertex_values: Sequence[str]
    edge_values: Sequence[str]

    @classmethod
    def build(
        cls,
        edges: DataFrame,
        vertex_values: Sequence[str] = (),
        edge_values: Sequence[str] = (),
    ) -> "UpwardLists":
        """Build adjacency lists from distinct edges ranked by ``rank_edges``, keeping the named attributes."""
        fields = ["rank", "id", *vertex_values]
        struct_a, struct_b = (
            f"struct({', '.join(f'{_endpoint_column(endpoint, name)} AS {name}' for name in fields)})"
            for endpoint in "ab"
        )
        a_is_lower = "coalesce(rank_a, 0) <= coalesce(rank_b, 0)"
        oriented_edges = edges.selectExpr(
            f"if({a_is_lower}, {struct_a}, {struct_b}) AS low",
            f"if({a_is_lower}, {struct_b}, {struct_a}) AS high",
            *edge_values,
        ).select("low.*", "high", *edge_values)
        higher_neighbours = sort_array(
            collect_list(struct("high.*", *edge_values))
        ).alias("higher")
        array_exprs = [
            f"higher.{name} AS {name}_list" for name in (*vertex_values, *edge_values)
        ]
        # Lists are short, and map-side partial aggregation would not reduce the shuffle size.
        adjacency_lists = (
            oriented_edges.repartition("id")
            .groupBy("id", *vertex_values)
            .agg(higher_neighbours)
        )
        rows = adjacency_lists.selectExpr(
            "id", *vertex_values, "higher.id AS ids", *array_exprs
        )
        stored = store(rows, n_edges=coalesce_zero(F.sum(size("ids"))))
        return cls(stored.rows, stored.metrics["n_edges"], vertex_values, edge_values)

    def edges(self) -> DataFrame:
        """Return each oriented edge ``a -> b``, with vertex attributes ``x_a``, ``x_b`` and edge attributes ``y_ab``."""
        b_attribute_exprs = [
            f"{name}_list[at] AS {name}_b" for name in self.vertex_values
        ]
        return self._entries().selectExpr(*self._lower_edge(), *b_attribute_exprs)

    def meetings(self) -> DataFrame:
        """Return, per oriented edge ``a -> b``, the neighbours ranked above both endpoints: ``ids_a`` and ``ids_b``."""
        array_columns = ["ids", *(f"{name}_list" for name in self.edge_values)]
        slices_after_b = [
            f"slice({name}, at + 2, size(ids)) AS {name}_a" for name in array_columns
        ]
        probes = (
            self._entries()
            .filter("at < size(ids) - 1")
            .selectExpr(*self._lower_edge(), *slices_after_b)
        )
        return HotKeys.find(probes, "b", n_rows=self.n_edges).attach(
            probes, self.rows, "b"
        )

    def triangles(self) -> DataFrame:
        """Return each triangle ``(a, b, c)`` once, with its vertices in no particular order.

        Vertex attributes appear as ``x_a``, ``x_b`` and ``x_c``, edge attributes as ``y_ab``, ``y_ac`` and ``y_bc``.
        """

        def build_c_lookup_expr(name: str, endpoint: str) -> str:
            return f"{name}_list_{endpoint}[array_position(ids_{endpoint}, c) - 1]"

        columns = ["a", "b", "c"]
        for name in self.vertex_values:
            columns += [
                f"{name}_a",
                f"{name}_b",
                f"{build_c_lookup_expr(name, 'b')} AS {name}_c",
            ]
        for name in self.edge_values:
            columns += [
                f"{name}_ab",
                *(
                    f"{build_c_lookup_expr(name, endpoint)} AS {name}_{endpoint}c"
                    for endpoint in "ab"
                ),
            ]
        return (
            self.meetings()
            .withColumn("c", explode(array_intersect("ids_a", "ids_b")))
            .selectExpr(*columns)
        )

    def _entries(self) -> DataFrame:
        return self.rows.selectExpr("*", "posexplode(ids) AS (at, b)")

    def _lower_edge(self) -> list[str]:
        return [
            "id AS a",
            "b",
            *(f"{name} AS {name}_a" for name in self.vertex_values),
            *(f"{name}_list[at] AS {name}_ab" for name in self.edge_values),
        ]


def _endpoint_column(endpoint: str, name: str) -> str:
    return endpoint if name == "id" else f"{name}_{endpoint}"


def edge_value_columns(name: str) -> list[str]:
    """Return the names of the three triangle columns that hold the edge attribute ``name``."""
    return [f"{name}_{edge}" for edge in ("ab", "ac", "bc")]


def find_triangles(network: Network, *edge_values: str) -> DataFrame:
    """Return each triangle once, as ``(a, b, c)`` in no particular order, with the ``edge_values`` of its edges."""
    return UpwardLists.build(
        rank_edges(network.edges, hubs=network.hubs), edge_values=edge_values
    ).triangles()


def sort_triangle_vertices(
    triangles: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Select each triangle's vertices sorted as ``a < b < c``, followed by ``extra_columns``."""
    middle = greatest(least("a", "b"), least(greatest("a", "b"), "c"))
    return triangles.select(
        least(*"abc").alias("a"),
        middle.alias("b"),
        greatest(*"abc").alias("c"),
        *extra_columns,
    )


def explode_corners(triangles: DataFrame, once_per_edge: bool = False) -> DataFrame:
    """Explode each triangle into three rows: each vertex ``id`` with its opposite edge ``u < w``.

    With ``once_per_edge``, each row is emitted twice, once for each triangle edge incident to the vertex.
    """
    return sort_triangle_vertices(triangles).select(
        explode_projections(
            ("id", "u", "w"), *["abc", "bac", "cab"] * (1 + once_per_edge)
        )
    )


def explode_edges(triangles: DataFrame) -> DataFrame:
    """Explode each triangle into its three edges ``a < b``."""
    return sort_triangle_vertices(triangles).select(
        explode_projections(("a", "b"), "ab", "ac", "bc")
    )


def count_edges_and_triangles(edges: DataFrame, triangles: DataFrame) -> DataFrame:
    """Count the edges and triangles incident to each vertex, as ``(id, degree, n_triangles)``."""
    endpoints = edges.selectExpr("explode(array(a, b)) AS id", "false AS closes")
    triangle_vertices = triangles.selectExpr("explode(array(a, b, c))", "true")
    counts = count_if(~col("closes")).alias("degree"), count_if("closes").alias(
        "n_triangles"
    )
    return endpoints.union(triangle_vertices).groupBy("id").agg(*counts)


def compute_vertex_triangle_stats(network: Network) -> DataFrame:
    """Compute each vertex's ``degree``, ``n_triangles`` and local ``clustering`` coefficient (null for degree 1)."""
    counts = count_edges_and_triangles(network.edges, find_triangles(network))
    return counts.withColumn(
        "clustering", try_divide("n_triangles", count_neighbour_pairs("degree"))
    )


def count_neighbour_pairs(degree_column: str) -> Column:
    """Return the number of unordered pairs of a vertex's neighbours."""
    return col(degree_column) / 2 * (col(degree_column) - 1)


def compute_edge_support(triangles: DataFrame) -> DataFrame:
    """Return ``(a, b, support)``: each triangle edge ``a < b`` with the number of triangles that contain it."""
    return explode_edges(triangles).groupBy("a", "b").agg(count("*").alias("support"))


def collect_opposite_edges(network: Network) -> DataFrame:
    """Collect the edges ``(u, w)`` between each vertex's neighbours into the sorted array ``opposite``.

    Each array must fit in one row; ``collect_opposite_edge_blocks`` returns the same data without that limit.
    """
    opposite_edges = explode_corners(find_triangles(network)).select(
        "id", struct("u", "w").alias("edge")
    )
    return (
        opposite_edges.unionByName(network.vertices(), allowMissingColumns=True)
        .groupBy("id")
        .agg(sort_array(collect_list("edge")).alias("opposite"))
    )


def collect_opposite_edge_blocks(
    vertices: DataFrame,
    stored_corners: DataFrame,
    block_size: int = defaults.BLOCK_SIZE,
) -> DataFrame:
    """Add ``block_no`` and ``opposite``: each vertex's sorted opposite edges from ``explode_corners``, in blocks.

    Blocks keep the row size bounded even for hubs. A vertex without triangles gets one empty block.
    """
    blocks = collect_sorted_blocks(
        stored_corners.select("id", struct("u", "w").alias("item")), block_size
    )
    return vertices.join(blocks, "id", "left").select(
        *vertices.columns,
        coalesce_zero("block_no").alias("block_no"),
        coalesce("items", array()).alias("opposite"),
    )
