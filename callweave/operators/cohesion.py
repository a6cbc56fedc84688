"""Cohesion metrics for the call graph, and statistics relating triangles to risk labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    length,
    lit,
    posexplode_outer,
    size,
    try_divide,
    when,
)

from callweave.functions.columns import (
    explode_projections,
    coalesce_false,
    coalesce_zero,
)
from callweave.functions.times import SECONDS_PER_DAY, month_of, seconds_between
from callweave.operators.call_graph import CLEAN, FLAGGED, OUTSIDER, with_labels
from callweave.operators.network import Network, union_by_name, to_undirected_edges
from callweave.operators.triangles import (
    UpwardLists,
    compute_edge_support,
    find_triangles,
    count_neighbour_pairs,
    edge_value_columns,
    rank_edges,
    count_edges_and_triangles,
    compute_vertex_triangle_stats,
)
from callweave.sources.scratch import materialize


def edge_overlap(network: Network) -> DataFrame:
    """Return each edge's common and combined neighbour counts and their ratio, which is low for bridges."""
    edges = network.with_ends(network.degrees()).join(
        compute_edge_support(find_triangles(network)), ["a", "b"], "left"
    )
    return edges.selectExpr(
        "a",
        "b",
        "coalesce(support, 0) AS n_common",
        "degree_a + degree_b - 2 - n_common AS n_either",
        "try_divide(n_common, n_either) AS overlap",
    )


def degree_profile(network: Network, labels: DataFrame) -> DataFrame:
    """Return the vertex count, mean clustering and transitivity per label and power-of-two ``degree_band``."""
    vertices = with_labels(compute_vertex_triangle_stats(network), labels)
    degree_band = call_function(
        "shiftleft", lit(1).cast("bigint"), length(F.bin("degree")) - 1
    )
    return vertices.groupBy("label", degree_band.alias("degree_band")).agg(
        count("*").alias("n_vertices"),
        avg("clustering").alias("mean_clustering"),
        try_divide(F.sum("n_triangles"), F.sum(count_neighbour_pairs("degree"))).alias(
            "transitivity"
        ),
    )


def _build_labelled_adjacency(network: Network, labels: DataFrame) -> UpwardLists:
    edges = rank_edges(network.edges, labels, hubs=network.hubs).fillna(
        OUTSIDER, ["label_a", "label_b"]
    )
    return UpwardLists.build(edges, ["label"])


def count_triangles_by_label(network: Network, labels: DataFrame) -> DataFrame:
    """Count triangles by their number of flagged members, clean members and outsiders."""
    label_counts = [
        sum((col(f"label_{vertex}") == label).cast("int") for vertex in "abc").alias(
            name
        )
        for name, label in (
            ("n_flagged", FLAGGED),
            ("n_clean", CLEAN),
            ("n_outside", OUTSIDER),
        )
    ]
    triangle_counts = (
        _build_labelled_adjacency(network, labels)
        .triangles()
        .groupBy(*label_counts)
        .agg(count("*").alias("n_triangles"))
    )
    # The unpartitioned window is safe because there are at most ten label combinations.
    return triangle_counts.withColumn(
        "share", col("n_triangles") / F.sum("n_triangles").over(Window.partitionBy())
    )


def triangle_exposure(network: Network, labels: DataFrame) -> DataFrame:
    """Return clean members that share a triangle with flagged members, with triangle and flagged member counts."""
    flagged_vertices = {
        vertex: when(col(f"label_{vertex}") == FLAGGED, col(vertex)) for vertex in "abc"
    }
    memberships = (
        _build_labelled_adjacency(network, labels)
        .triangles()
        .select(
            explode_projections(
                ("id", "label"), *((vertex, f"label_{vertex}") for vertex in "abc")
            ),
            array_compact(array(*flagged_vertices.values())).alias("mates"),
        )
    )
    # A triangle with two flagged vertices explodes into two rows; triangle counts use only the first.
    memberships = memberships.filter(col("label") == CLEAN).select(
        "id",
        size("mates").alias("n_mates"),
        posexplode_outer("mates").alias("index", "mate"),
    )
    is_first_row = coalesce_zero("index") == 0
    exposure = memberships.groupBy("id").agg(
        count_if(is_first_row).alias("n_triangles"),
        count_if(col("n_mates") == 1).alias("n_one_flagged"),
        count_if(is_first_row & (col("n_mates") == 2)).alias("n_two_flagged"),
        count_distinct("mate").alias("n_flagged_mates"),
    )
    return exposure.filter(col("n_flagged_mates") > 0)


def ego_networks(network: Network, labels: DataFrame) -> DataFrame:
    """Return ``(ego, a, b, label_a, label_b)`` for every edge among a flagged member and its neighbours."""

    def to_ego_edges(df: DataFrame, *projections: str) -> DataFrame:
        columns = "ego", "u", "w", "label", "label_u", "label_w"
        return df.select(
            explode_projections(
                columns,
                *(
                    [*projection, *(f"label_{vertex}" for vertex in projection)]
                    for projection in projections
                ),
            )
        )

    adjacency = _build_labelled_adjacency(network, labels)
    edges = to_ego_edges(adjacency.edges(), "aab", "bab").union(
        to_ego_edges(adjacency.triangles(), "abc", "bac", "cab")
    )
    return edges.filter(col("label") == FLAGGED).selectExpr(
        "ego",
        "least(u, w) AS a",
        "greatest(u, w) AS b",
        "if(u < w, label_u, label_w) AS label_a",
        "if(u < w, label_w, label_u) AS label_b",
    )


def later_flag_rates(
    network: Network, labels: DataFrame, flagged_later: DataFrame
) -> DataFrame:
    """Return the share of clean members in ``flagged_later``, by flagged neighbour count and triangle membership."""
    members = materialize(
        labels.join(
            flagged_later.selectExpr("id", "true AS later").distinct(), "id", "left"
        )
    )
    edges = rank_edges(
        network.edges,
        members.select("id", "label"),
        among="label IS NOT NULL",
        hubs=network.hubs,
    )
    adjacency = UpwardLists.build(edges.filter(f"{FLAGGED} IN (label_a, label_b)"))
    # In this subgraph a clean member has only flagged neighbours, so each of its triangles has two flagged vertices.
    exposure = count_edges_and_triangles(adjacency.edges(), adjacency.triangles())
    clean_members = (
        members.filter(col("label") == CLEAN)
        .select("id", "later")
        .join(exposure, "id", "left")
    )
    rates = clean_members.groupBy(
        coalesce_zero("degree").alias("flagged_neighbours"),
        coalesce_false(col("n_triangles") > 0).alias("in_flagged_triangle"),
    ).agg(count("*").alias("n_members"), count("later").alias("n_later_flagged"))
    return rates.withColumn("rate", col("n_later_flagged") / col("n_members"))


def count_closures_by_month(network: Network, fast_days: int = 30) -> DataFrame:
    """Count triangles by closure month (the latest ``since`` of their edges), with time-to-close statistics."""
    closed_at = greatest(*edge_value_columns("since"))
    span_seconds = seconds_between(least(*edge_value_columns("since")), closed_at)
    monthly_stats = (
        find_triangles(network, "since")
        .groupBy(month_of(closed_at).alias("month"))
        .agg(
            count("*").alias("n_triangles"),
            count_if(span_seconds <= fast_days * SECONDS_PER_DAY).alias("n_fast"),
            (avg(span_seconds) / SECONDS_PER_DAY).alias("mean_span_days"),
        )
    )
    return monthly_stats.withColumn(
        "n_total", F.sum("n_triangles").over(Window.orderBy("month"))
    )


def threshold_sweep(edges: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Count vertices, edges and triangles at each call duration threshold, given directed ``edges``.

    Triangles are enumerated only once: a vertex passes a threshold if its longest-duration edge does, and a
    triangle if its shortest does. A threshold that filters out every edge produces no row.
    """
    network = Network.build(
        to_undirected_edges(edges, "src", "dst", talk=F.max("durations_time"))
    )
    metric_inputs = {
        "n_vertices": network.arcs().groupBy("id").agg(F.max("talk").alias("talk")),
        "n_edges": network.edges,
        "n_triangles": find_triangles(network, "talk").withColumn(
            "talk", least(*edge_value_columns("talk"))
        ),
    }
    return (
        union_by_name(
            *(
                df.select("talk", lit(True).alias(name))
                for name, df in metric_inputs.items()
            )
        )
        .withColumn("min_duration", explode(lit(list(thresholds))))
        .filter("talk > min_duration")
        .groupBy("min_duration")
        .agg(*(count(name).alias(name) for name in metric_inputs))
    )
