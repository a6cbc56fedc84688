"""Exact similarity joins on contact sets, used to find numbers that belong to the same person.

Candidates are generated by prefix filtering: two similar sets must share one of their least frequent elements,
so a hub common to all sets generates no candidates (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near
duplicate detection", 2008). Candidates are then verified against the full sets; there are no false negatives.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, least, lit, struct, when

from callweave.functions.columns import coalesce_false
from callweave.operators.contacts import as_vertices
from callweave.operators.network import Network
from callweave.operators.skew import HotKeys, many_to_many_join
from callweave.sources.scratch import materialize, store


def find_duplicate_identities(
    network: Network,
    registered: DataFrame,
    min_jaccard: float = 0.5,
    min_common: int = 5,
) -> DataFrame:
    """Find pairs ``phone_a < phone_b`` of registered phones with similar contact sets."""
    degrees = materialize(network.degrees())
    vertices = degrees.join(as_vertices(registered), "id").withColumns(
        {"kind": lit(True), "seeks": lit(True)}
    )
    pairs = _find_similar_sets(
        network, degrees, vertices, min_jaccard, min_common, min_size=min_common
    ).select(
        least("small", "large").alias("phone_a"),
        greatest("small", "large").alias("phone_b"),
        "n_common",
        "jaccard",
    )
    return network.mark_adjacent(pairs, "phone_a", "phone_b").withColumnRenamed(
        "adjacent", "in_contact"
    )


def find_flagged_lookalikes(
    network: Network, flagged: DataFrame, min_jaccard: float = 0.5, min_size: int = 5
) -> DataFrame:
    """Find similar pairs of an unflagged ``phone`` and a ``flagged_phone``, each with at least ``min_size`` contacts."""
    degrees = materialize(network.degrees())
    vertices = degrees.join(
        as_vertices(flagged).withColumn("kind", lit(True)), "id", "left"
    )
    vertices = vertices.withColumns(
        {"kind": coalesce_false("kind"), "seeks": ~coalesce_false("kind")}
    )
    pairs = _find_similar_sets(
        network, degrees, vertices, min_jaccard, min_common=1, min_size=min_size
    )
    small = col("small")
    large = col("large")
    small_is_flagged = col("kind")
    return pairs.select(
        when(small_is_flagged, large).otherwise(small).alias("phone"),
        when(small_is_flagged, small).otherwise(large).alias("flagged_phone"),
        "jaccard",
    )


def _jaccard(n_common: Column, size: Column, other_size: Column) -> Column:
    return n_common / (size + other_size - n_common)


def _find_similar_sets(
    network: Network,
    degrees: DataFrame,
    vertices: DataFrame,
    min_jaccard: float,
    min_common: int,
    min_size: int,
) -> DataFrame:
    """Find similar pairs of ``vertices (id, degree, kind, seeks)`` where each ``kind`` matches the other's ``seeks``.

    In the result, ``small`` and ``large`` are the vertices with the smaller and larger set; ``kind`` is the former's.
    """
    arcs = network.hubs.join(
        network.arcs(), vertices.filter(col("degree") >= min_size), "id"
    )
    shared_frequencies = degrees.filter(col("degree") > 1).toDF("other", "frequency")
    elements = store(network.hubs.join(arcs, shared_frequencies, "other"))

    limits = materialize(
        _compute_frequency_limits(elements.rows, min_jaccard, min_common, min_size)
    )
    candidates = store(
        _generate_candidate_pairs(
            network.hubs.join(elements.rows, limits, "id"), elements.n_rows, min_jaccard
        )
    )

    candidate_hot_keys = HotKeys.find(
        candidates.rows, "small", n_rows=candidates.n_rows
    )
    small_elements, large_elements = (
        elements.rows.select(col("id").alias(name), "other")
        for name in ("small", "large")
    )
    intersection_sizes = (
        many_to_many_join(
            small_elements, candidates.rows, "small", network.hubs, candidate_hot_keys
        )
        .join(large_elements, ["large", "other"], "left_semi")
        .groupBy(*candidates.rows.columns)
        .agg(count("*").alias("n_common"))
    )
    scored = intersection_sizes.withColumn(
        "jaccard", _jaccard(col("n_common"), col("small_size"), col("large_size"))
    )
    return scored.filter(
        (col("n_common") >= min_common) & (col("jaccard") >= min_jaccard)
    )


def _compute_frequency_limits(
    elements: DataFrame, min_jaccard: float, min_common: int, min_size: int
) -> DataFrame:
    """Compute the maximum element frequency in each set's prefix, as the smaller and as the larger set of a pair.

    An intersection is bounded by the number of elements at least as frequent as its rarest one. These are
    counted from a frequency histogram to avoid sorting a hub's set in a single task.
    """
    histogram = elements.groupBy("id", "degree", "frequency").agg(count("*").alias("n"))
    histogram = histogram.withColumn(
        "room", F.sum("n").over(Window.partitionBy("id").orderBy(desc("frequency")))
    )
    max_overlap, size = col("room"), col("degree")

    def max_frequency(min_other_size: Column) -> Column:
        can_match = (max_overlap >= min_common) & (
            _jaccard(max_overlap, size, min_other_size) >= min_jaccard
        )
        return F.max(when(can_match, col("frequency")))

    return histogram.groupBy("id").agg(
        max_frequency(size).alias("limit_as_small"),
        max_frequency(greatest(max_overlap, lit(min_size))).alias("limit_as_large"),
    )


def _generate_candidate_pairs(
    elements: DataFrame, max_rows: int, min_jaccard: float
) -> DataFrame:
    def select_prefix(side: str, kind_col: str) -> DataFrame:
        return elements.filter(col("frequency") <= col(f"limit_as_{side}")).select(
            "other",
            col(kind_col).alias("kind"),
            col("id").alias(side),
            col("degree").alias(f"{side}_size"),
        )

    small = select_prefix("small", "kind")
    large = select_prefix("large", "seeks")
    join_key = ["other", "kind"]
    return (
        HotKeys.find(large, join_key, n_rows=max_rows)
        .join(large, small, join_key)
        .filter(struct("small_size", "small") < struct("large_size", "large"))
        .filter(col("small_size") / col("large_size") >= min_jaccard)
        .drop("other")
        .distinct()
    )
