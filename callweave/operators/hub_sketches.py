"""Compact HyperLogLog sketches that reference hub sketches instead of duplicating their registers.

A vertex that reaches a hub also reaches everything the hub reached some hops earlier, so large sketches are near
duplicates of a few hub sketches. Such a sketch is stored as ``parts``, the indices of those hub sketches, and
``extras``, two bytes for each register that exceeds their union. The encoding is lossless. A sketch that contains
no hub sketch is stored as ``plain``.

Spark uses the Apache DataSketches serialization format: a sparse sketch lists its entries, and a dense sketch
has a header followed by one byte per register.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, hll_union

# Pickle this module by value so executors can run the UDF without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HEADER_BYTES = 40
_FLAGS = 5
_LOWEST = 6
_MODE = 7
_POWER_SUMS = slice(16, 32)
_N_LOWEST = slice(32, 36)
_COMPACT, _MERGED = 8, 16
_LISTED, _DENSE = 9, 10

# Entries and extras both pack the register value in the high bits and the register index in the low bits.
_ENTRY_SHIFT, _EXTRA_SHIFT = 26, 10


def compact_sketch_unions(df: DataFrame, hub_sketches: list[bytes]) -> DataFrame:
    """Deduplicate each union of ``plain``, ``parts`` and ``extras``, and add the merged sketch as ``whole``.

    ``parts`` are indices into ``hub_sketches``, which must be dense and have at most 1,024 registers.
    """
    empty_parts = array().cast("array<int>")
    empty_extras = array().cast("array<smallint>")
    if not hub_sketches:
        return df.withColumns(
            {"parts": empty_parts, "extras": empty_extras, "whole": col("plain")}
        )
    hub_matrix = _to_byte_matrix(hub_sketches, len(hub_sketches[0]))
    header = hub_matrix[0, :_HEADER_BYTES]

    @arrow_udf(
        "plain binary, parts array<int>, extras array<smallint>, covered binary, beyond binary"
    )
    def compact(plain: pa.Array, parts: pa.Array, extras: pa.Array) -> pa.Array:
        sketches = _to_byte_matrix(plain.to_pylist(), hub_matrix.shape[1])
        has_parts = parts.value_lengths().to_numpy() > 0
        required_parts, hub_unions = _select_covering_parts(
            parts.filter(has_parts), hub_matrix
        )
        registers = _decode_registers(sketches[has_parts], extras.filter(has_parts))
        new_extras, residuals = _encode_registers(
            registers * (registers > hub_unions[:, _HEADER_BYTES:]), header
        )
        encoded = (
            required_parts,
            new_extras,
            pa.array([sketch.tobytes() for sketch in hub_unions], pa.binary()),
            residuals,
        )
        plain_column = _scatter(
            _compact_sketches(sketches[~has_parts], header), ~has_parts
        )
        columns = plain_column, *(_scatter(column, has_parts) for column in encoded)
        return pa.StructArray.from_arrays(
            columns, ["plain", "parts", "extras", "covered", "beyond"]
        )

    compacted_cols = {
        "plain": col("trim.plain"),
        "parts": coalesce("trim.parts", empty_parts),
        "extras": coalesce("trim.extras", empty_extras),
        "whole": coalesce(
            hll_union("trim.covered", "trim.beyond"), "trim.covered", "trim.plain"
        ),
    }
    return (
        df.withColumn("trim", compact("plain", "parts", "extras"))
        .withColumns(compacted_cols)
        .drop("trim")
    )


def _scatter(values: pa.Array, row_mask: np.ndarray) -> pa.Array:
    """Place ``values`` in the rows where ``row_mask`` is true and fill the other rows with null."""
    return values.take(pa.array(np.cumsum(row_mask) - 1, mask=~row_mask))


def _to_byte_matrix(sketches: list[bytes], width: int) -> np.ndarray:
    """Convert sketches to a zero-padded byte matrix with one row per sketch."""
    return np.array(sketches, f"S{width}").view(np.uint8).reshape(-1, width)


def _select_covering_parts(
    parts: pa.ListArray, hub_matrix: np.ndarray
) -> tuple[pa.ListArray, np.ndarray]:
    """Merge each row's parts by descending register sum. Return those that raise a register, and the union sketch."""
    parent_rows = parts.value_parent_indices().to_numpy()
    hub_indices = parts.flatten().to_numpy()
    unique_indices, inverse = np.unique(hub_indices, return_inverse=True)
    register_sums = hub_matrix[unique_indices, _HEADER_BYTES:].sum(
        axis=1, dtype=np.int32
    )[inverse]
    hub_indices = hub_indices[np.lexsort((hub_indices, -register_sums, parent_rows))]
    lengths = parts.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    unions = hub_matrix[hub_indices[starts]]
    is_required = np.ones(len(hub_indices), bool)
    for offset in range(1, lengths.max(initial=0)):
        rows = np.flatnonzero(lengths > offset)
        current = unions[rows, _HEADER_BYTES:]
        incoming = hub_matrix[hub_indices[starts[rows] + offset], _HEADER_BYTES:]
        is_required[starts[rows] + offset] = (incoming > current).any(axis=1)
        unions[rows, _HEADER_BYTES:] = np.maximum(current, incoming)
    n_required = np.bincount(parent_rows[is_required], minlength=len(parts))
    unions[n_required > 1] = _update_dense_headers(unions[n_required > 1])
    unions[lengths > 1, _FLAGS] |= _MERGED
    return (
        pa.ListArray.from_arrays(
            np.r_[0, np.cumsum(n_required)], hub_indices[is_required]
        ),
        unions,
    )


def _entries(sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the entries of the sparse sketches and their row indices. Byte 0 is the header length in words."""
    words = sketches.view("<u4")
    rows, offsets = np.divmod(
        np.flatnonzero((words > 0) & (sketches[:, _MODE, None] != _DENSE)),
        words.shape[1],
    )
    is_entry = offsets >= sketches[rows, 0]
    return words[rows[is_entry], offsets[is_entry]], rows[is_entry]


def _decode_registers(sketches: np.ndarray, extras: pa.ListArray) -> np.ndarray:
    """Decode sparse and dense sketches into registers and merge in their extras, keeping the maximum."""
    registers = sketches[:, _HEADER_BYTES:] * (sketches[:, _MODE, None] == _DENSE)
    extra_entries = (
        extras.flatten().to_numpy().view(np.uint16),
        extras.value_parent_indices().to_numpy(),
    )
    for (codes, rows), shift in (_entries(sketches), _ENTRY_SHIFT), (
        extra_entries,
        _EXTRA_SHIFT,
    ):
        np.maximum.at(
            registers,
            (rows, codes % registers.shape[1]),
            (codes >> shift).astype(np.uint8),
        )
    return registers


def _build_sparse_sketches(
    entries: np.ndarray, counts: np.ndarray, dense_header: np.ndarray
) -> list[bytes | None]:
    """Split ``entries`` by ``counts`` and serialize each slice as a sparse sketch, or None if it is empty."""
    header = bytes([3, *dense_header[1:4], 0, _COMPACT, 0, _LISTED])
    return [
        (
            header + count.to_bytes(4, "little") + entries[end - count : end].tobytes()
            if count
            else None
        )
        for count, end in zip(counts.tolist(), np.cumsum(counts).tolist(), strict=True)
    ]


def _compact_sketches(sketches: np.ndarray, dense_header: np.ndarray) -> pa.Array:
    """Remove the empty slots from sparse sketches, leaving dense sketches unchanged."""
    entries, rows = _entries(sketches)
    compacted = _build_sparse_sketches(
        entries, np.bincount(rows, minlength=len(sketches)), dense_header
    )
    for row in np.flatnonzero(sketches[:, _MODE] == _DENSE):
        compacted[row] = sketches[row].tobytes()
    return pa.array(compacted, pa.binary())


def _encode_registers(
    registers: np.ndarray, dense_header: np.ndarray
) -> tuple[pa.ListArray, pa.Array]:
    """Encode each row of registers as both extras and a sketch. The sketch is null if all registers are zero."""
    n_registers = registers.shape[1]
    rows, slots = np.divmod(np.flatnonzero(registers > 0), n_registers)
    values = registers[rows, slots].astype(np.int64)
    counts = np.bincount(rows, minlength=len(registers))
    extras = pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(counts)], (values << _EXTRA_SHIFT | slots).astype(np.int16)
    )
    sketches = _build_sparse_sketches(
        (values << _ENTRY_SHIFT | slots).astype("<u4"), counts, dense_header
    )
    # The sparse format allows at most three entries per 32 registers.
    dense_rows = np.flatnonzero(counts > 3 * n_registers // 32)
    dense_sketches = np.hstack(
        [np.tile(dense_header, (len(dense_rows), 1)), registers[dense_rows]]
    )
    for row, sketch in zip(
        dense_rows, _update_dense_headers(dense_sketches), strict=True
    ):
        sketches[row] = sketch.tobytes()
    return extras, pa.array(sketches, pa.binary())


def _update_dense_headers(sketches: np.ndarray) -> np.ndarray:
    """Recompute the headers of dense sketches in place after their registers have changed."""
    registers = sketches[:, _HEADER_BYTES:]
    powers = 0.5 ** np.arange(64)
    counts = np.array([np.bincount(row, minlength=64) for row in registers]).reshape(
        -1, 64
    )
    sketches[:, _FLAGS] |= _MERGED
    sketches[:, _LOWEST] = 0
    sketches[:, _POWER_SUMS] = (
        (counts * powers).reshape(-1, 2, 32).sum(axis=2).astype("<f8").view(np.uint8)
    )
    sketches[:, _N_LOWEST] = counts[:, :1].astype("<u4").view(np.uint8)
    return sketches
