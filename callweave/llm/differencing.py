"""Multiway number partitioning by the largest differencing method (Karmarkar and Karp, 1982)."""

from collections.abc import Sequence
from heapq import heapify, heappop, heappush

Subset = tuple[int, list[int]]


def partition(sizes: Sequence[int], n_subsets: int) -> list[Subset]:
    """Partition the items into at most ``n_subsets`` of nearly equal load, returned as ``(load, item indices)``.

    Each item starts as its own partial partition. The two most imbalanced partitions are merged repeatedly, pairing
    the lightest subset of one with the heaviest of the other so that their imbalances cancel. Empty subsets are
    implicit and the rest are stored in a heap, so the cost of a merge scales with the smaller partition.
    """
    partitions = [
        (-size, index, size, [(size, [index])]) for index, size in enumerate(sizes)
    ]
    heapify(partitions)
    while len(partitions) > 1:
        (_, tie_breaker, left_max, left), (_, _, right_max, right) = heappop(
            partitions
        ), heappop(partitions)
        smaller, merged = sorted((left, right), key=len)
        n_pairs = len(left) + len(right) - n_subsets
        from_larger, from_smaller = (
            [heappop(subsets) for _ in range(n_pairs)] for subsets in (merged, smaller)
        )
        combined = [
            (a[0] + b[0], a[1] + b[1])
            for a, b in zip(from_larger, reversed(from_smaller), strict=True)
        ]
        for subset in smaller + combined:
            heappush(merged, subset)
        max_load = max(left_max, right_max, *(load for load, _ in combined))
        min_load = merged[0][0] if len(merged) == n_subsets else 0
        heappush(partitions, (min_load - max_load, tie_breaker, max_load, merged))
    return partitions[0][3] if partitions else []
