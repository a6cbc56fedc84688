"""One-hop neighbourhood features: adjacency lists, call volumes and label mixing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, row_number

from callweave import defaults
from callweave.functions.columns import coalesce_zero
from callweave.operators.call_graph import call_arcs, with_end_labels
from callweave.operators.network import Network
from callweave.operators.ordering import collect_sorted_blocks
from callweave.operators.skew import Lookup


def build_adjacency_blocks(
    network: Network, block_size: int = defaults.BLOCK_SIZE
) -> DataFrame:
    """Return sorted adjacency lists as ``(id, block_no, degree, neighbours)``, chunked to bound row size for hubs."""
    blocks = collect_sorted_blocks(
        network.arcs().select("id", col("other").alias("item")),
        block_size,
        network.hubs,
    )
    return blocks.toDF("id", "block_no", "degree", "neighbours")


def compute_calling_profiles(two_way_edges: DataFrame) -> DataFrame:
    """Compute each vertex's in- and out-degree, call volumes and reciprocity (fraction of mutual neighbours)."""
    profiles = (
        call_arcs(two_way_edges)
        .groupBy("id")
        .agg(
            count("calls_out").alias("out_degree"),
            count("calls_in").alias("in_degree"),
            coalesce_zero(F.sum("calls_out")).alias("calls_out"),
            coalesce_zero(F.sum("calls_in")).alias("calls_in"),
            count_if(col("calls_out").isNotNull() & col("calls_in").isNotNull()).alias(
                "n_mutual"
            ),
        )
    )
    n_neighbours = col("out_degree") + col("in_degree") - col("n_mutual")
    return profiles.withColumn("reciprocity", col("n_mutual") / n_neighbours)


def get_top_contacts(network: Network, labels: DataFrame, n: int = 5) -> DataFrame:
    """Return each member's top ``n`` neighbours by total calls in both directions, breaking ties by smallest id."""
    total_calls = coalesce_zero("calls_out") + coalesce_zero("calls_in")
    contacts = call_arcs(network.edges).select(
        "id", col("other").alias("contact"), total_calls.alias("calls")
    )
    # Spark also applies the row_number limit before the shuffle, so hubs do not cause partition skew.
    rank = row_number().over(Window.partitionBy("id").orderBy(desc("calls"), "contact"))
    members = Lookup.of(labels)
    top_n = (
        members.join(contacts, "id", "left_semi", network.hubs)
        .withColumn("place", rank)
        .filter(col("place") <= n)
    )
    return with_end_labels(top_n, members, network.hubs, "contact").select(
        "id", "place", "contact", col("label_contact").alias("contact_label"), "calls"
    )


def compute_label_mixing(network: Network, labels: DataFrame) -> DataFrame:
    """Count directed edges and calls per label pair, and compute the edge count's ``lift`` over random mixing."""
    edges = call_arcs(network.edges).filter(col("calls_out").isNotNull())
    pair_counts = (
        with_end_labels(edges, Lookup.of(labels), network.hubs, "id", "other")
        .groupBy(
            col("label_id").alias("src_label"), col("label_other").alias("dst_label")
        )
        .agg(count("*").alias("n_edges"), F.sum("calls_out").alias("calls"))
    )
    # The unpartitioned window is safe because there are at most nine label pairs.
    windows = (
        Window.partitionBy(),
        Window.partitionBy("src_label"),
        Window.partitionBy("dst_label"),
    )
    total, src_total, dst_total = map(F.sum("n_edges").over, windows)
    return pair_counts.withColumn(
        "lift", col("n_edges") / src_total * total / dst_total
    )
