"""Incremental detection of triangles added or removed by edge changes, without a full recomputation."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bit_or, col, count_if, explode, expr, lit

from callweave.operators.network import Network
from callweave.operators.skew import HotKeys, lookup_join, many_to_many_join, matching
from callweave.operators.triangles import sort_triangle_vertices, edge_value_columns
from callweave.sources.scratch import store

# Returns a graph's distinct arcs ``(id, other, value)`` for keys ``(id)`` or ``(id, other)``.
FindArcs = Callable[[DataFrame], DataFrame]

_OLD, _NEW = 1, 2


def find_triangles_on_edges(
    changed: Network, degrees: DataFrame, find_arcs: FindArcs, value_col: str
) -> DataFrame:
    """Return each triangle once per edge it has in ``changed``, with ``value_col`` for all three edges.

    Each changed edge is expanded from its lower-degree endpoint according to ``degrees``. The cost of a dialler's
    new contact therefore depends on the contact's degree, and the dialler's other edges are fetched only if they
    close a triangle.
    """
    a_has_lower_degree = "degree_a <= degree_b"
    endpoints = (
        f"if({a_has_lower_degree}, a, b) AS a",
        f"if({a_has_lower_degree}, b, a) AS b",
    )
    edges = store(
        changed.with_ends(degrees).selectExpr(
            *endpoints, f"{value_col} AS {value_col}_ab"
        )
    )
    adjacency = store(
        find_arcs(edges.rows.selectExpr("a AS id")).toDF("a", "c", f"{value_col}_ac")
    )
    edge_hot_keys, adjacency_hot_keys = (
        HotKeys.find(side.rows, "a", n_rows=side.n_rows) for side in (edges, adjacency)
    )
    wedges = store(
        many_to_many_join(
            edges.rows, adjacency.rows, "a", edge_hot_keys, adjacency_hot_keys
        ).filter("b != c")
    )
    edges.discard()
    adjacency.discard()
    closing_edges = find_arcs(wedges.rows.selectExpr("c AS id", "b AS other")).toDF(
        "c", "b", f"{value_col}_bc"
    )
    return lookup_join(wedges.rows, closing_edges, ["b", "c"], n_rows=wedges.n_rows)


def count_triangle_changes(old_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Return ``(id, n_gained, n_lost)`` for vertices whose triangles differ between two canonical edge lists."""
    tagged = old_edges.select("a", "b", lit(_OLD).alias("graphs")).union(
        new_edges.select("a", "b", lit(_NEW))
    )
    combined = Network.build(
        tagged.groupBy("a", "b").agg(bit_or("graphs").alias("graphs"))
    )
    changed = combined.with_edges(combined.edges.filter(col("graphs") != _OLD | _NEW))
    triangles = find_triangles_on_edges(
        changed,
        combined.degrees(),
        lambda keys: matching(combined.arcs(), keys, combined.hubs),
        "graphs",
    )
    graph_mask = expr(" & ".join(edge_value_columns("graphs")))
    return (
        sort_triangle_vertices(
            triangles.filter(graph_mask != 0), (graph_mask == _NEW).alias("gained")
        )
        .distinct()
        .select(explode(array("a", "b", "c")).alias("id"), "gained")
        .groupBy("id")
        .agg(
            count_if("gained").alias("n_gained"),
            count_if(~col("gained")).alias("n_lost"),
        )
    )
