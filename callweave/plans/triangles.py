"""Reports on the call graph's triangles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from callweave.functions.times import timestamp_literal
from callweave.jobs import graph_export
from callweave.operators import call_graph, cohesion, triangle_estimates
from callweave.operators.network import Network
from callweave.operators.triangles import (
    explode_corners,
    find_triangles,
    compute_vertex_triangle_stats,
)
from callweave.plans.inputs import Inputs, Source
from callweave.sources import scratch
from callweave.sources.text_files import read_lines

DURATION_BOUNDS = 0, 10, 30, 60, 300, 1_800


def triangle_export_job(spark: SparkSession, source: Source) -> DataFrame:
    """Export each member's opposite edge in each of its triangles as text, and return the written lines."""
    output_path = scratch.new_path(spark, "triangles")
    graph_export.export_triangles(Inputs(spark, source).member_graph(), output_path)
    return read_lines(spark, output_path)


def triangle_lists_attached(spark: SparkSession, source: Source) -> DataFrame:
    """Return each member with a list of the opposite edges of its triangles in the member graph."""
    return Inputs(spark, source).member_graph().with_triangle_lists().vertices


def triangles_precanonical(spark: SparkSession, source: Source) -> DataFrame:
    """Write the canonical edge table, then list all triangles from it without canonicalizing again."""
    edges_path = scratch.new_path(spark, "canonical-edges")
    graph_export.write_canonical_edges(Inputs(spark, source).call_edges(), edges_path)
    return graph_export.list_canonical_triangles(spark, edges_path)


def triangle_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each vertex's triangle count and local clustering coefficient."""
    return compute_vertex_triangle_stats(Inputs(spark, source).graph())


def edge_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the neighbourhood overlap of each edge's endpoints, which distinguishes embedded edges from bridges."""
    return cohesion.edge_overlap(Inputs(spark, source).graph())


def triangle_label_census(spark: SparkSession, source: Source) -> DataFrame:
    """Count triangles by their number of flagged members, unflagged members and non-members."""
    inputs = Inputs(spark, source)
    return cohesion.count_triangles_by_label(inputs.graph(), inputs.labels())


def flagged_triangle_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Find unflagged members that share a triangle with a flagged member."""
    inputs = Inputs(spark, source)
    return cohesion.triangle_exposure(inputs.graph(), inputs.labels())


def flagged_ego_networks(spark: SparkSession, source: Source) -> DataFrame:
    """Write each flagged member's ego network to Parquet for investigators, and return the table."""
    inputs = Inputs(spark, source)
    output_path = scratch.new_path(spark, "ego-networks")
    cohesion.ego_networks(inputs.graph(), inputs.labels()).write.parquet(output_path)
    return spark.read.parquet(output_path)


def degree_clustering_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compare flagged members, unflagged members and non-members by degree and clustering coefficient."""
    inputs = Inputs(spark, source)
    return cohesion.degree_profile(inputs.graph(), inputs.labels())


def later_flag_rate_by_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest how often unflagged members were later flagged, by exposure to flagged neighbours and triangles."""
    inputs = Inputs(spark, source)
    later_flagged = call_graph.listings(inputs.flagged).filter(
        col("flagged_at") >= timestamp_literal(inputs.dates.label_date)
    )
    graph = inputs.member_graph().labelled(inputs.labels())
    return cohesion.later_flag_rates(graph.network(), graph.vertices, later_flagged)


def triangle_closure_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Count the latest snapshot's triangles by closure month, including how many closed suspiciously fast."""
    inputs = Inputs(spark, source)
    edges = inputs.call_edges(inputs.dates.latest_snapshot)
    return cohesion.count_closures_by_month(
        Network.build(call_graph.with_first_call_time(edges))
    )


def approx_triangle_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Count each snapshot's edges and estimate its triangle count by wedge sampling."""
    return triangle_estimates.estimate_snapshot_totals(
        call_graph.call_edges(Inputs(spark, source).relation)
    )


def triangle_corners(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per triangle vertex and opposite edge. Flat rows scale even to hubs with many triangles."""
    return explode_corners(find_triangles(Inputs(spark, source).graph()))


def edge_threshold_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Count the call graph's remaining vertices, edges and triangles at each call duration threshold."""
    inputs = Inputs(spark, source)
    edges = call_graph.call_edges(
        inputs.snapshot(inputs.dates.graph_snapshot), min(DURATION_BOUNDS)
    )
    return cohesion.threshold_sweep(edges, DURATION_BOUNDS)


def precanonical_export_job(spark: SparkSession, source: Source) -> DataFrame:
    """Write the canonical edge table, then use it to attach and export each vertex's list of opposite edges."""
    edges_path = scratch.new_path(spark, "canonical-edges")
    graph_export.write_canonical_edges(Inputs(spark, source).call_edges(), edges_path)
    return graph_export.export_canonical_graph(
        spark, edges_path, scratch.new_path(spark, "triangle-lists")
    ).vertices
