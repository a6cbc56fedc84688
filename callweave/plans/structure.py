"""Graph structure reports: components, communities, dense subgraphs and risk propagation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from callweave.operators import (
    cliques,
    cohorts,
    communities,
    components,
    dense_regions,
    influence,
)
from callweave.operators.call_graph import FLAGGED, earliest_event_times, two_way
from callweave.plans.inputs import Inputs, Source


def member_components(spark: SparkSession, source: Source) -> DataFrame:
    """Find the connected components of the member graph."""
    graph = Inputs(spark, source).member_graph()
    return components.connected_components(graph.network(), graph.vertices)


def strong_calling_components(spark: SparkSession, source: Source) -> DataFrame:
    """Find the strongly connected components of the directed member call graph."""
    graph = Inputs(spark, source).member_graph()
    return components.strongly_connected_components(
        graph.network(two_way), graph.vertices
    )


def flagged_rings(spark: SparkSession, source: Source) -> DataFrame:
    """Find rings (connected components) of flagged members, with their density and linked unflagged members."""
    inputs = Inputs(spark, source)
    return components.find_flagged_rings(
        inputs.member_graph().network(), inputs.labels()
    )


def registration_waves(spark: SparkSession, source: Source) -> DataFrame:
    """Find groups of connected phones that registered within days of each other, with their flagged counts."""
    inputs = Inputs(spark, source)
    events = earliest_event_times(inputs.accounts, inputs.flagged)
    return components.registration_waves(
        inputs.graph(inputs.dates.latest_snapshot), events
    )


def phone_pagerank(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each phone's PageRank in the directed call graph."""
    return influence.pagerank(Inputs(spark, source).two_way_graph())


def flagged_risk_spread(spark: SparkSession, source: Source) -> DataFrame:
    """Propagate risk from flagged members for ten iterations, weighting edges by call count."""
    inputs = Inputs(spark, source)
    return influence.propagate_risk(inputs.weighted_graph(), inputs.labels())


def hops_to_flagged(spark: SparkSession, source: Source) -> DataFrame:
    """Find each phone's nearest flagged member and the distance to it in hops."""
    inputs = Inputs(spark, source)
    flagged = inputs.labels().filter(col("label") == FLAGGED)
    return influence.find_nearest_sources(inputs.graph(), flagged).withColumnRenamed(
        "nearest", "nearest_flagged"
    )


def time_ordered_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the earliest time each phone is reachable from a flagged phone via strictly increasing contact times."""
    inputs = Inputs(spark, source)
    return influence.compute_time_ordered_exposure(
        inputs.latest(), cohorts.first_listings(inputs.flagged)
    )


def core_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each phone's core number (k-core decomposition)."""
    return dense_regions.core_numbers(Inputs(spark, source).graph())


def triangle_truss_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find k-truss components in which every edge belongs to at least two triangles."""
    return dense_regions.find_truss_components(Inputs(spark, source).graph())


def member_cliques(spark: SparkSession, source: Source) -> DataFrame:
    """Find all maximal cliques of four or more members, with their flagged counts."""
    inputs = Inputs(spark, source)
    maximal_cliques = cliques.maximal_cliques(inputs.member_graph().network())
    return cliques.with_flagged_counts(
        maximal_cliques, inputs.labels().filter(col("label") == FLAGGED)
    )


def propagated_communities(spark: SparkSession, source: Source) -> DataFrame:
    """Group members using ten label propagation iterations, and report each community's flagged share."""
    inputs = Inputs(spark, source)
    graph = inputs.member_graph()
    assignments = communities.propagate_labels(graph.network(), graph.vertices)
    return communities.describe_communities(assignments, inputs.labels())


def modularity_communities(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each phone a community by modularity optimization, and rank the communities by flagged share."""
    inputs = Inputs(spark, source)
    assignments = communities.modularity_communities(inputs.weighted_graph())
    return communities.describe_communities(assignments, inputs.labels(), ranked=True)
