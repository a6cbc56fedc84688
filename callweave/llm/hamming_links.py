"""Link 64-bit fingerprints within a small Hamming distance, using a table of distances to pivots.

By the triangle inequality, the difference between two fingerprints' distances to a pivot is a lower bound on their distance
(Micó, Oncina and Vidal, "A new version of the nearest-neighbour approximating and eliminating search algorithm",
1994). Pairs are pruned by this bound, and the exact distance is computed only for the remaining candidates.

The bound saves comparisons but does not assign pairs to tasks, so the table is also partitioned into buckets.
Given d + k disjoint sets of bits, two fingerprints within distance d match on at least k sets and therefore share
the bucket keyed by those bits. Oversized buckets are split again in the same way, on the bits that vary among
their members. Buckets are never truncated, so no link is missed.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_and, bit_or, col, count, explode, expr, lit

from callweave.llm.arrays import (
    lengths_to_offsets,
    iter_chunk_bounds,
    concat_ranges,
    run_start_mask,
)
from callweave.operators.skew import Lookup
from callweave.sources.scratch import Stored, materialize

_FINGERPRINT_BITS = 64
_MAX_DISTANCE = 12
_TARGET_BUCKET_SIZE = 64
_PAIRS_PER_BATCH = 500_000
_BUCKET_KEYS = ["mask", "key"]


def find_spanning_links(
    fingerprints: Stored, max_distance: int, n_pivots: int, max_bucket_size: int
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all distinct pairs within ``max_distance``.

    Each task emits a spanning forest instead of every pair, so a large cluster of near-duplicates yields few edges.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(
            f"max_distance must lie between 0 and {_MAX_DISTANCE}, not {max_distance}"
        )
    pivots = np.random.default_rng(0).integers(
        0, 2**_FINGERPRINT_BITS, n_pivots, np.uint64
    )

    def link_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, bucket_ids in _iter_complete_buckets(batches):
            edges = _build_spanning_forest(
                members,
                _iter_close_pairs(
                    members.view(np.uint64), bucket_ids, pivots, max_distance
                ),
            )
            yield pa.record_batch(list(edges), ["a", "b"])

    bucketed_df = _assign_buckets(
        fingerprints, max_distance, max(max_bucket_size, 2**max_distance)
    )
    return (
        bucketed_df.repartition(*_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS)
        .mapInArrow(link_partition, "a bigint, b bigint")
    )


def initial_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that every close pair matches on at least one. Larger inputs get more and wider masks."""
    target_bits = math.log2(max(n_fingerprints / _TARGET_BUCKET_SIZE, 1))
    n_matching = max(
        math.ceil(max_distance * target_bits / (_FINGERPRINT_BITS - target_bits)), 2
    )
    n_parts = max_distance + n_matching
    parts = [
        sum(1 << bit for bit in range(start, _FINGERPRINT_BITS, n_parts))
        for start in range(n_parts)
    ]
    return (
        np.array([sum(subset) for subset in combinations(parts, n_matching)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _assign_buckets(
    fingerprints: Stored, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return ``(mask, key, fingerprint)`` rows in buckets of at most ``max_bucket_size``. Every close pair shares one."""

    def explode_to_buckets(df: DataFrame, masks: Column) -> DataFrame:
        exploded_df = df.select("fingerprint", explode(masks).alias("mask"))
        return exploded_df.selectExpr(
            "mask", "fingerprint & mask AS key", "fingerprint"
        )

    refined_masks = {
        f"finer_{part}": _refine_mask(part, max_distance + 1)
        for part in range(max_distance + 1)
    }
    bucketed_df = explode_to_buckets(
        fingerprints.rows,
        lit(initial_masks(fingerprints.n_rows, max_distance)).cast("array<bigint>"),
    )
    finalized_dfs = []
    while True:
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        sizes_df = bucketed_df.groupBy(*_BUCKET_KEYS).agg(
            count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized_buckets = Lookup.of(
            sizes_df.filter(col("size") > max_bucket_size).withColumns(refined_masks)
        )
        if not oversized_buckets.n_rows:
            return reduce(DataFrame.union, finalized_dfs, bucketed_df)
        joined_df = oversized_buckets.join(bucketed_df, _BUCKET_KEYS, "left")
        finalized_dfs.append(
            joined_df.filter("size IS NULL").select(*bucketed_df.columns)
        )
        bucketed_df = materialize(
            explode_to_buckets(
                joined_df.filter("size IS NOT NULL"), array(*refined_masks)
            ).distinct()
        )


def _refine_mask(part: int, n_parts: int) -> Column:
    """Build a mask of a bucket's constant bits plus every ``n_parts``-th of its ``varying`` bits."""
    varying_bits_sql = f"filter(transform(sequence(0, {_FINGERPRINT_BITS - 1}), at -> shiftleft(1L, at)), bit -> (varying & bit) != 0)"
    selected_bits_sql = (
        f"filter({varying_bits_sql}, (bit, at) -> at % {n_parts} = {part})"
    )
    return expr(f"aggregate({selected_bits_sql}, ~varying, (bits, bit) -> bits | bit)")


def _iter_complete_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(fingerprints, bucket_ids)`` from sorted batches, carrying each batch's last bucket over to the next."""
    carryover = np.zeros((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                carryover,
                [batch[name].to_numpy() for name in (*_BUCKET_KEYS, "fingerprint")],
            ]
        )
        bucket_ids = np.cumsum(run_start_mask(rows[0], rows[1]))
        is_complete = bucket_ids < bucket_ids.max(initial=0)
        yield rows[2, is_complete], bucket_ids[is_complete]
        carryover = rows[:, ~is_complete]
    yield np.ascontiguousarray(carryover[2]), np.zeros(carryover.shape[1], np.int64)


def _iter_close_pairs(
    fingerprints: np.ndarray,
    bucket_ids: np.ndarray,
    pivots: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row index pairs that share a bucket and are within ``max_distance``."""
    pivot_distances = np.bitwise_count(fingerprints ^ pivots[:, None]).astype(np.int8)
    # Sort each bucket by distance to the first pivot, so the pairs it would prune are never generated.
    sort_key = bucket_ids * 2 * _FINGERPRINT_BITS + pivot_distances[0]
    order = np.argsort(sort_key)
    candidate_starts = np.arange(1, len(order) + 1)
    n_candidates = (
        np.searchsorted(sort_key[order], sort_key[order] + max_distance, "right")
        - candidate_starts
    )
    for start, end in iter_chunk_bounds(
        lengths_to_offsets(n_candidates), _PAIRS_PER_BATCH
    ):
        counts = n_candidates[start:end]
        left = np.repeat(order[start:end], counts)
        right = order[concat_ranges(candidate_starts[start:end], counts)]
        for distances in pivot_distances[1:]:
            is_candidate = np.abs(distances[left] - distances[right]) <= max_distance
            left = left[is_candidate]
            right = right[is_candidate]
        is_close = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield left[is_close], right[is_close]


def _build_spanning_forest(
    members: np.ndarray, pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find on the row pairs and return edges from each component's smallest fingerprint to the others."""
    fingerprints, vertex_ids = np.unique(members, return_inverse=True)
    root = np.arange(len(fingerprints))
    for left, right in pairs:
        endpoints = root[vertex_ids[[left, right]]]
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root[root], root):
                root = root[root]
            endpoints = root[endpoints]
    is_child = root != np.arange(len(root))
    return fingerprints[root[is_child]], fingerprints[is_child]
