"""Jobs that build the member call graph and export its triangles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from callweave import defaults
from callweave.functions.times import DateLike
from callweave.operators.call_graph import (
    CallGraph,
    call_edges,
    canonical,
    member_labels,
)
from callweave.operators.network import union_by_name
from callweave.operators.triangles import (
    explode_corners,
    find_triangles,
    sort_triangle_vertices,
    collect_opposite_edge_blocks,
)
from callweave.sources import folders, schemas, scratch
from callweave.sources.tables import read_snapshot, read_table
from callweave.sources.text_files import read_corners, write_corners


def build_labelled_subgraph(
    spark: SparkSession,
    relation: str,
    accounts: str,
    flagged: str,
    snapshot: str = defaults.GRAPH_SNAPSHOT,
    min_duration: int = defaults.MIN_DURATION,
    label_date: DateLike = defaults.LABEL_DATE,
) -> CallGraph:
    """Build a snapshot's labelled call graph, restricted to flagged and clean members."""
    labels = member_labels(
        read_table(spark, accounts, schemas.ACCOUNTS),
        read_table(spark, flagged, schemas.FLAGGED),
        label_date,
    )
    return CallGraph.of_members(
        call_edges(read_snapshot(spark, relation, snapshot), min_duration), labels
    )


def write_graph(graph: CallGraph, output: str) -> None:
    """Write a graph to a new directory as the Parquet tables ``vertices`` and ``edges``."""
    folders.require_absent(graph.edges.sparkSession, output)
    graph.vertices.write.parquet(f"{output}/vertices")
    graph.edges.write.parquet(f"{output}/edges")


def read_graph(spark: SparkSession, path: str) -> CallGraph:
    """Read a graph written by ``write_graph``."""
    return CallGraph(
        spark.read.parquet(f"{path}/vertices"), spark.read.parquet(f"{path}/edges")
    )


def export_triangles(
    graph: CallGraph, output: str, once_per_edge: bool = True, single_file: bool = True
) -> None:
    """For each vertex, write the opposite edge of every triangle containing it as a tab-separated line.

    With ``once_per_edge``, each line is written twice, once per triangle edge incident to the vertex.
    """
    folders.require_absent(graph.edges.sparkSession, output)
    write_corners(
        explode_corners(find_triangles(graph.network()), once_per_edge),
        output,
        single_file,
    )


def write_canonical_edges(edges: DataFrame, output: str) -> None:
    """Canonicalize directed edges and write them, so later runs can skip that shuffle."""
    canonical(edges).write.parquet(output)


def read_canonical_graph(spark: SparkSession, canonical_edges: str) -> CallGraph:
    """Read a graph from an edge table that is assumed, but not verified, to be canonical."""
    return CallGraph.from_canonical(
        read_table(spark, canonical_edges, schemas.CANONICAL_EDGES)
    )


def list_canonical_triangles(spark: SparkSession, edges: str) -> DataFrame:
    """Return the triangles ``a < b < c`` of an edge table that is assumed to be canonical."""
    return sort_triangle_vertices(
        find_triangles(read_canonical_graph(spark, edges).network())
    )


def export_canonical_graph(
    spark: SparkSession,
    canonical_edges: str,
    output: str,
    once_per_edge: bool = True,
    block_size: int = defaults.BLOCK_SIZE,
) -> CallGraph:
    """Annotate each vertex of a canonical edge table with the opposite edges of its triangles, and export them.

    Writes ``lines`` (text files) and ``graph`` to a new directory and returns the graph. Edges are unchanged.
    Each vertex's opposite edges are split into blocks, and ``n_lines`` is counted from the exported text.
    """
    folders.require_absent(spark, output)
    graph = read_canonical_graph(spark, canonical_edges)
    with scratch.scope(spark):
        corners = scratch.materialize(
            explode_corners(find_triangles(graph.network()), once_per_edge)
        )
        write_corners(corners, f"{output}/lines", single_file=False)
        exported_lines = read_corners(spark, f"{output}/lines").selectExpr(
            "id", "true AS is_line"
        )
        line_counts = (
            union_by_name(graph.vertices, exported_lines)
            .groupBy("id")
            .agg(count("is_line").alias("n_lines"))
        )
        vertices = collect_opposite_edge_blocks(
            line_counts, corners, block_size
        ).select("id", "block_no", "opposite", "n_lines")
        write_graph(graph._replace(vertices=vertices), f"{output}/graph")
    return read_graph(spark, f"{output}/graph")
