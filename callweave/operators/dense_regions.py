"""Dense subgraph detection: k-core decomposition and k-trusses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    desc,
    greatest,
    least,
    lit,
    when,
)

from callweave.operators.components import connected_components
from callweave.operators.iteration import (
    messenger,
    iterate_with_checkpoints,
    add_self_loops,
)
from callweave.operators.network import Network, union_by_name
from callweave.operators.skew import HotKeys
from callweave.operators.triangles import (
    compute_edge_support,
    find_triangles,
    sort_triangle_vertices,
)
from callweave.sources.scratch import materialize, store

_TRIANGLE_EDGES = ("a", "b"), ("a", "c"), ("b", "c")


def core_numbers(network: Network) -> DataFrame:
    """Return ``(id, degree, core)``, where ``core`` is the largest k for which the vertex is in the k-core.

    Each vertex's estimate starts at its degree and is repeatedly lowered to the largest k for which k
    neighbours have an estimate of at least k (Montresor, De Pellegrini and Miorandi, "Distributed k-core
    decomposition", 2013). Once an iteration lowers no estimate below a given bound, no later one will.
    Estimates at that bound are final and cannot support a higher core, so their vertices are pruned and
    the long tail of iterations runs only on the remaining dense subgraph.
    """
    degrees = materialize(network.degrees())
    estimates = degrees.selectExpr("id", "degree AS core")
    lower_bound = 1
    proven_bounds = [degrees]
    while lower_bound is not None:
        proven_bounds.append(
            estimates.select("id", least("core", lit(lower_bound)).alias("core"))
        )
        estimates = estimates.filter(col("core") > lower_bound)
        network = network.induced(estimates)
        estimates, lower_bound = _tighten_upper_bounds(network, estimates, lower_bound)
    bounds = union_by_name(*proven_bounds, estimates).groupBy("id")
    return bounds.agg(
        F.max("degree").alias("degree"), F.max("core").cast("int").alias("core")
    )


def _tighten_upper_bounds(
    network: Network, estimates: DataFrame, lower_bound: int
) -> tuple[DataFrame, int | None]:
    """Refine core estimates until the lower bound rises. Return them and the new bound, or None if all are final.

    Estimates are counted by value first, so a hub's window has one row per distinct value, not per neighbour.
    """
    is_self, estimate = col("own"), col("core")
    count_aggs = count_if(~is_self).alias("n"), bool_or(is_self).alias("own")
    cumulative_count = F.sum("n").over(Window.partitionBy("id").orderBy(desc("core")))
    new_estimate = greatest(F.max(least(estimate, "at_least")), lit(lower_bound))
    updates = new_estimate.alias("core"), (
        new_estimate < F.max(when(is_self, estimate))
    ).alias("changed")

    with messenger(
        network,
        add_self_loops(network.arcs().select("id", "other"), estimates.select("id")),
    ) as send:

        def step(state: DataFrame, _: int) -> DataFrame:
            counts = (
                send(state.filter(estimate > lower_bound))
                .groupBy("id", "core")
                .agg(*count_aggs)
            )
            return (
                counts.withColumn("at_least", cumulative_count)
                .groupBy("id")
                .agg(*updates)
                .dropna(subset="changed")
            )

        states = iterate_with_checkpoints(
            estimates, step, floor=F.min(when(col("changed"), estimate))
        )
        final_state = next(
            state for state in states if state.metrics["floor"] != lower_bound
        )
    return final_state.rows.drop("changed"), final_state.metrics["floor"]


def find_truss_edges(network: Network, min_support: int = 2) -> DataFrame:
    """Return ``(a, b, support)`` for the maximal subgraph with at least ``min_support`` triangles on every edge.

    Triangles are enumerated once. Those with an edge below ``min_support`` are then pruned until none remain.
    """
    triangles = store(sort_triangle_vertices(find_triangles(network)))
    hot_edges = HotKeys.find(triangles.rows, *_TRIANGLE_EDGES, n_rows=triangles.n_rows)
    while True:
        support = compute_edge_support(triangles.rows)
        low_support_edges = support.filter(col("support") < min_support).select(
            "a", "b"
        )
        valid_triangles = triangles.rows
        for edge_cols in _TRIANGLE_EDGES:
            valid_triangles = hot_edges.join(
                valid_triangles,
                low_support_edges.toDF(*edge_cols),
                edge_cols,
                "left_anti",
            )
        remaining = store(valid_triangles.select("a", "b", "c"))
        if remaining.n_rows == triangles.n_rows:
            remaining.discard()
            return support
        triangles.discard()
        triangles = remaining


def find_truss_components(network: Network, min_support: int = 2) -> DataFrame:
    """Return the truss edges with ``group_id``, the smallest vertex id in their connected component."""
    truss = Network.build(find_truss_edges(network, min_support))
    components = connected_components(truss, truss.vertices()).selectExpr(
        "id AS a", "component AS group_id"
    )
    return truss.hubs.join(truss.edges, components, "a")
