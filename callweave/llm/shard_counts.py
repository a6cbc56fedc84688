"""Exact aggregation of counts by 64-bit key across the shards of a host.

Keys are range-partitioned into as many partitions as the host has shards, so a partition holds about as many keys
as one shard, with each key appearing at most once per shard. Keys are shuffled in sorted, compressed batches,
because one row per key would take more space than the source text.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from callweave.llm.arrays import lengths_to_offsets, run_start_mask

_BATCH_ARROW_SCHEMA = pa.schema(
    {
        "host": "int64",
        "shard": "int64",
        "part": "int64",
        "gaps": "binary",
        "counts": "binary",
    }
)
BATCH_SCHEMA = from_arrow_schema(_BATCH_ARROW_SCHEMA)


def to_batches(
    host: int, shard: int, n_shards: int, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Encode a shard's sorted, distinct keys and their counts as one row per non-empty partition."""
    partition_ids = ((keys >> 32) + 2**31) * n_shards >> 32
    bounds = [*np.flatnonzero(run_start_mask(partition_ids)), len(keys)]
    batches = [
        {"host": host, "shard": shard, "part": partition_ids[start]}
        | _encode_counts(keys[start:end], counts[start:end])
        for start, end in pairwise(bounds)
    ]
    return pa.Table.from_pylist(batches, _BATCH_ARROW_SCHEMA)


def from_batches(batches: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode a shard's batches into sorted keys and their counts."""
    keys, counts, _ = _read(batches.sort_by("part"))
    return keys, counts


def sum_shared_key_counts(batches: DataFrame) -> DataFrame:
    """Filter the batches to keys found in multiple shards of a host, with their counts summed across shards."""
    return batches.groupBy("host", "part").applyInArrow(_sum_partition, BATCH_SCHEMA)


def _sum_partition(batches: pa.Table) -> pa.Table:
    keys, counts, offsets = _read(batches)
    _, inverse, shards_per_key = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    totals = np.bincount(inverse, counts)[inverse]
    is_shared = shards_per_key[inverse] > 1
    batch_ids = batches.select(["host", "shard", "part"]).to_pylist()
    output_rows = []
    for batch_id, (start, end) in zip(batch_ids, pairwise(offsets), strict=True):
        shared_indices = start + np.flatnonzero(is_shared[start:end])
        if len(shared_indices):
            output_rows.append(
                batch_id | _encode_counts(keys[shared_indices], totals[shared_indices])
            )
    return pa.Table.from_pylist(output_rows, _BATCH_ARROW_SCHEMA)


def _encode_counts(keys: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
    return {"gaps": _compress(np.diff(keys, prepend=0)), "counts": _compress(counts)}


def _read(batches: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode the batches into concatenated keys, concatenated counts, and batch offsets."""
    keys = [np.cumsum(_decompress(deltas)) for deltas in batches["gaps"].to_pylist()]
    counts = map(_decompress, batches["counts"].to_pylist())
    empty = np.zeros(0, np.int64)
    offsets = lengths_to_offsets(np.fromiter(map(len, keys), np.int64))
    return np.concatenate([empty, *keys]), np.concatenate([empty, *counts]), offsets


def _compress(values: np.ndarray) -> bytes:
    """Compress int64 values with zstd, grouping bytes by significance so that mostly-zero bytes compress well."""
    return zstandard.compress(
        values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), level=1
    )


def _decompress(compressed: bytes) -> np.ndarray:
    return np.frombuffer(
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(8, -1)
        .T.tobytes(),
        "<i8",
    )
