"""Reports on the call graph's vertices, edges and labels."""

from pyspark.sql import DataFrame, SparkSession

from callweave import defaults
from callweave.jobs import graph_export
from callweave.operators import call_graph, neighbourhoods
from callweave.operators.network import get_vertices
from callweave.plans.inputs import Inputs, Source
from callweave.sources import scratch


def labelled_subgraph_job(spark: SparkSession, source: Source) -> DataFrame:
    """Write the labelled member subgraph and return the ten vertices with the highest ids."""
    inputs = Inputs(spark, source)
    dates = {
        "snapshot": inputs.dates.graph_snapshot,
        "label_date": inputs.dates.label_date,
    }
    subgraph = graph_export.build_labelled_subgraph(
        spark, *inputs.job_tables(), **dates
    )
    graph_export.write_graph(subgraph, scratch.new_path(spark, "subgraph"))
    return subgraph.top_vertices(defaults.TOP_VERTICES)


def labelled_vertices(spark: SparkSession, source: Source) -> DataFrame:
    """Label every vertex as non-member (0), flagged member (1) or other member (2)."""
    inputs = Inputs(spark, source)
    return call_graph.with_labels(
        get_vertices(inputs.call_edges(), "src", "dst"), inputs.labels()
    )


def graph_and_subgraph_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Return the directed, weighted edges, marking those between two members."""
    inputs = Inputs(spark, source)
    return call_graph.mark_subgraph(
        inputs.call_edges().select("src", "dst", "total_num"), inputs.members()
    )


def canonical_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Return the call graph as a simple undirected edge list."""
    return call_graph.canonical(Inputs(spark, source).call_edges())


def adjacency_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Return each vertex's degree and complete sorted adjacency list, in blocks of 1,000."""
    return neighbourhoods.build_adjacency_blocks(Inputs(spark, source).graph())


def calling_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each vertex's in-degree, out-degree, call volumes and reciprocity."""
    return neighbourhoods.compute_calling_profiles(
        call_graph.two_way(Inputs(spark, source).call_edges())
    )


def strongest_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each member's top five contacts by call count, with their labels."""
    inputs = Inputs(spark, source)
    return neighbourhoods.get_top_contacts(inputs.two_way_graph(), inputs.labels())


def label_mixing(spark: SparkSession, source: Source) -> DataFrame:
    """Measure whether flagged members call each other more than expected by chance."""
    inputs = Inputs(spark, source)
    return neighbourhoods.compute_label_mixing(inputs.two_way_graph(), inputs.labels())


def member_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Label every member as flagged (1) or clean (2), including those absent from the call graph."""
    return Inputs(spark, source).labels()
