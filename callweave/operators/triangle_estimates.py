"""Approximate triangle counting by wedge sampling.

Each edge is oriented from its lower-ranked to its higher-ranked endpoint and assigned one of c colours. Only pairs
of same-coloured edges from one vertex are checked for a closing edge (based on Pagh and Tsourakakis, "Colorful
triangle counting and a MapReduce implementation", 2012). Wedges are sampled pairwise independently, even if they
share an edge, so the estimate for T triangles has variance T * (c - 1) regardless of hubs and cliques.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sqrt,
    xxhash64,
)

from callweave.functions.columns import coalesce_zero
from callweave.operators.skew import Lookup
from callweave.operators.triangles import rank_edges
from callweave.sources.scratch import materialize, store

_STANDARD_ERRORS = 5

# Initial estimate, conservative for a call graph. Snapshots for which it proves too high are resampled.
_TRIANGLES_PER_EDGE = 1 / 16


def estimate_snapshot_totals(
    edges: DataFrame, relative_error: float = 0.05, root_error: float = 10.0
) -> DataFrame:
    """Return ``(dt, n_edges, n_triangles)`` for each snapshot in the directed ``edges``.

    ``n_edges`` is exact. For T triangles, ``relative_error * T + root_error * sqrt(T)`` covers five standard errors
    of the estimate. The required sampling rate decreases as the triangle count grows.
    """

    def compute_max_colours(n_triangles: Column) -> Column:
        return floor(
            1
            + ((relative_error * sqrt(n_triangles) + root_error) / _STANDARD_ERRORS)
            ** 2
        )

    snapshot_edges = materialize(
        edges.selectExpr(
            "least(src, dst) AS a", "greatest(src, dst) AS b", "dt"
        ).distinct()
    )
    a_is_lower = "coalesce(rank_a, 0) <= coalesce(rank_b, 0)"
    endpoint_exprs = f"if({a_is_lower}, a, b) AS low", f"if({a_is_lower}, b, a) AS high"
    oriented_edges = rank_edges(snapshot_edges).selectExpr("dt", *endpoint_exprs)

    snapshots = snapshot_edges.groupBy("dt").agg(count("*").alias("n_edges"))
    snapshots = snapshots.withColumn(
        "n_colours", compute_max_colours(col("n_edges") * _TRIANGLES_PER_EDGE)
    )
    lower_bound = greatest(sqrt("n_closed") - _STANDARD_ERRORS / 2, lit(0)) ** 2 * col(
        "n_colours"
    )
    is_undersampled = col("n_colours") > compute_max_colours(lower_bound)
    first_pass = store(
        _count_closed_wedges(oriented_edges, snapshot_edges, snapshots),
        any_too_thin=bool_or(is_undersampled),
    )
    counts = first_pass.rows.filter(~is_undersampled)
    if first_pass.metrics["any_too_thin"]:
        snapshots_to_resample = (
            first_pass.rows.filter(is_undersampled)
            .withColumn("n_colours", compute_max_colours(lower_bound))
            .drop("n_closed")
        )
        counts = counts.unionByName(
            _count_closed_wedges(oriented_edges, snapshot_edges, snapshots_to_resample)
        )
    return counts.select(
        "dt", "n_edges", (col("n_closed") * col("n_colours")).alias("n_triangles")
    )


def _count_closed_wedges(
    oriented_edges: DataFrame, edges: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Add ``n_closed`` to ``snapshots``: the number of closed wedges in a sample drawn with ``n_colours`` colours."""
    snapshot_lookup = Lookup.of(snapshots)
    colour = pmod(xxhash64("dt", "n_colours", "low", "high"), "n_colours")
    coloured_edges = snapshot_lookup.join(oriented_edges, "dt").withColumn(
        "colour", colour
    )
    group_keys = ["dt", "low", "colour"]
    adjacency_lists = (
        coloured_edges.select(*group_keys, "high")
        .repartition(*group_keys)
        .groupBy(*group_keys)
        .agg(collect_list("high").alias("ids"))
    )
    wedge_counts = (
        adjacency_lists.filter("size(ids) > 1")
        .selectExpr("dt", "ids", "posexplode(ids) AS (at, one)")
        .selectExpr("dt", "one", "explode(slice(ids, 1, at)) AS other")
        .groupBy(
            "dt", least("one", "other").alias("a"), greatest("one", "other").alias("b")
        )
        .count()
    )
    closed_counts = (
        wedge_counts.join(edges, ["dt", "a", "b"])
        .groupBy("dt")
        .agg(F.sum("count").alias("n_closed"))
    )
    return snapshot_lookup.rows.join(closed_counts, "dt", "left").withColumn(
        "n_closed", coalesce_zero("n_closed")
    )
