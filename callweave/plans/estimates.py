"""Reports that approximate, within stated error bounds, metrics too expensive to compute exactly."""

from pyspark.sql import DataFrame, SparkSession

from callweave.jobs import loading
from callweave.operators import sketches
from callweave.operators.brokers import estimate_betweenness
from callweave.plans.inputs import Inputs, Source
from callweave.sources import scratch


def approx_contact_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each phone's distinct contacts across all snapshots by merging its stored per-snapshot sketches."""
    sketch_path = scratch.new_path(spark, "contact-sketches")
    loading.write_contact_sketches(Inputs(spark, source).relation, sketch_path)
    return sketches.estimate_contacts(loading.read_contact_sketches(spark, sketch_path))


def approx_two_hop_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of phones within two hops of each vertex, including paths through hubs."""
    return sketches.estimate_two_hop_reach(Inputs(spark, source).graph())


def approx_hop_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of phone pairs within one to eight hops, to show where proximity stops being informative."""
    return sketches.estimate_hop_profile(Inputs(spark, source).graph())


def approx_talk_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate percentiles of talk time and call count per snapshot, to set the threshold for graph edges."""
    return sketches.estimate_call_quantiles(Inputs(spark, source).relation)


def approx_hub_phones(spark: SparkSession, source: Source) -> DataFrame:
    """Find heavy hitters (diallers, service numbers, placeholders) that account for at least 0.1% of a snapshot."""
    return sketches.find_hub_phones(Inputs(spark, source).relation)


def approx_broker_phones(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate betweenness centrality in the member subgraph to within 0.02, to find members that bridge groups."""
    graph = Inputs(spark, source).member_graph()
    return estimate_betweenness(graph.network(), graph.vertices)
