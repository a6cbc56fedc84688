"""Skew-aware joins for data dominated by a dialler, a placeholder value or a giant component.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle, which
is not the case when the lookup side is an aggregate. These joins salt hot keys explicitly and fall back to
plain joins when there are none. The choice of hot keys never affects the result.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, FractionalType

from callweave.functions.columns import coalesce_zero, quoted, unused_column_prefix
from callweave.sources.scratch import store

HOT_ROWS_SETTING = "spark.callweave.hotKeyRows"
DEFAULT_HOT_ROWS = 200_000

_MAX_BROADCAST_BYTES = 64 * 2**20
# AQE may run more tasks than a low spark.sql.shuffle.partitions setting suggests.
_MIN_PARTITIONS = 200
_SAMPLES_PER_HOT_KEY = 40
_SALT = "_salt"

Key = str | Sequence[str]


def _key_columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


@dataclass(frozen=True)
class HotKeys:
    """Join keys with too many rows for one task. ``slices`` maps each key's hash to its number of salt buckets."""

    slices: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def find(cls, rows: DataFrame, *keys: Key, n_rows: int | None = None) -> "HotKeys":
        """Detect hot values, including null, in any of ``keys`` by sampling ``rows``.

        A key is hot if its row count is high and at least half that of an average partition. There can be at most
        two such keys per partition and key column, so all of them are collected. Pass ``n_rows`` if known
        to skip sampling for small tables.
        """
        conf = rows.sparkSession.conf
        row_threshold = int(conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
        if n_rows is not None and n_rows < row_threshold:
            return cls()
        sample_threshold = min(row_threshold, _SAMPLES_PER_HOT_KEY)
        n_tasks = len(keys) * max(
            int(conf.get("spark.sql.shuffle.partitions")), _MIN_PARTITIONS
        )
        observation = Observation()
        top_keys = (
            rows.sample(sample_threshold / row_threshold, seed=0)
            .select(
                explode(array(*(xxhash64(*_key_columns(key)) for key in keys))).alias(
                    "hash"
                )
            )
            .groupBy("hash")
            .agg(count("*").alias("n"))
            .observe(observation, F.sum("n").alias("total"))
            .filter(col("n") >= sample_threshold / 2)
            .orderBy(desc("n"))
            .take(2 * n_tasks)
        )
        if not top_keys:
            return cls()
        samples_per_task = max(observation.get["total"] / n_tasks, sample_threshold)
        loads = {
            row.hash: row.n / samples_per_task
            for row in top_keys
            if row.n >= samples_per_task / 2
        }
        # Many small salt buckets balance better than a few that may hash to the same partition. Rounding up to
        # powers of four keeps the number of distinct bucket counts low.
        return cls(
            {
                key_hash: 4 ** math.ceil(math.log(16 * load, 4))
                for key_hash, load in loads.items()
            }
        )

    def join(
        self, rows: DataFrame, lookup: DataFrame, on: Key, how: str = "inner"
    ) -> DataFrame:
        """Perform a salted inner, left, semi or anti join, where ``rows`` is the side skewed on these hot keys."""
        salt_col = f"{unused_column_prefix(rows, lookup)}salt"
        salted_rows = self.scatter(rows, on, salt_col)
        replicated_lookup = self.replicate(lookup, on, salt_col)
        return salted_rows.join(replicated_lookup, self.salted(on, salt_col), how).drop(
            salt_col
        )

    def attach(
        self, rows: DataFrame, lookup: DataFrame, *id_cols: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``lookup``, keyed by ``id``, on each of the columns in ``id_cols``.

        Each value column ``x`` is added as ``x_<id_col>``.
        """
        for id_col in id_cols:
            renamed = lookup.toDF(
                *(
                    id_col if name == "id" else f"{name}_{id_col}"
                    for name in lookup.columns
                )
            )
            rows = self.join(rows, renamed, id_col, how)
        return rows

    def salted(self, key: Key, salt_col: str = _SALT) -> list[str]:
        """Return the join columns, including the salt column if there are hot keys."""
        return [*_key_columns(key), salt_col] if self.slices else _key_columns(key)

    def scatter(self, rows: DataFrame, key: Key, salt_col: str = _SALT) -> DataFrame:
        """Assign each row with a hot key to one of that key's salt buckets."""
        if not self.slices:
            return rows
        # Salts must be deterministic across task retries, so exclude floating-point sums, whose low bits vary.
        deterministic_cols = [
            quoted(column.name)
            for column in rows.schema
            if isinstance(column.dataType, AtomicType)
            and not isinstance(column.dataType, FractionalType)
        ]
        # Include the partition id to spread duplicate rows across buckets.
        return rows.withColumn(
            salt_col,
            coalesce_zero(
                pmod(
                    F.hash(*deterministic_cols, spark_partition_id()),
                    self._slices_of(key),
                )
            ),
        )

    def replicate(self, rows: DataFrame, key: Key, salt_col: str = _SALT) -> DataFrame:
        """Replicate each row with a hot key across all of that key's salt buckets."""
        if not self.slices:
            return rows
        return rows.withColumn(
            salt_col, explode(sequence(lit(0), coalesce_zero(self._slices_of(key) - 1)))
        )

    def holds(self, key: Key) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return xxhash64(*_key_columns(key)).isin(*self.slices)

    def _slices_of(self, key: Key) -> Column:
        """Return the number of salt buckets for a row's key, or null if the key is not hot."""
        hashes_by_count: dict[int, list[int]] = {}
        for key_hash, n_buckets in self.slices.items():
            hashes_by_count.setdefault(n_buckets, []).append(key_hash)
        return coalesce(
            *(
                when(xxhash64(*_key_columns(key)).isin(*hashes), n_buckets)
                for n_buckets, hashes in hashes_by_count.items()
            )
        )


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one row per key, whose size is measured on write.

    A ``small`` table is broadcast, which avoids a shuffle and hot key detection on the other side.
    Larger tables use a salted join.
    """

    rows: DataFrame
    n_rows: int | None
    small: bool
    metrics: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def of(cls, table: DataFrame, **metrics: Column) -> "Lookup":
        """Materialize and measure the table. ``small`` is always false if the session has broadcast joins disabled."""
        stored = store(table, n_bytes=estimate_table_bytes(table), **metrics)
        return cls(
            stored.rows,
            stored.n_rows,
            _fits_broadcast(table, stored.metrics["n_bytes"]),
            stored.metrics,
        )

    @classmethod
    def within(cls, table: DataFrame, max_bytes: float) -> "Lookup":
        """Like ``of``, but skip materializing and counting if the guaranteed bound ``max_bytes`` allows a broadcast."""
        return (
            cls(table, None, True)
            if _fits_broadcast(table, max_bytes)
            else cls.of(table)
        )

    def join(
        self, rows: DataFrame, on: Key, how: str = "inner", hot: HotKeys | None = None
    ) -> DataFrame:
        """Like ``HotKeys.join``. Pass the ``hot`` keys of ``rows`` if already known."""
        hot, table = self._sides(rows, [on], hot)
        return hot.join(rows, table, on, how)

    def attach(
        self,
        rows: DataFrame,
        *id_cols: str,
        how: str = "inner",
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Like ``HotKeys.attach``. Pass the ``hot`` keys of ``rows`` if already known."""
        hot, table = self._sides(rows, id_cols, hot)
        return hot.attach(rows, table, *id_cols, how=how)

    def _sides(
        self, rows: DataFrame, keys: Sequence[Key], hot: HotKeys | None
    ) -> tuple[HotKeys, DataFrame]:
        if self.small:
            return HotKeys(), broadcast(self.rows)
        return hot or HotKeys.find(rows, *keys), self.rows


def estimate_table_bytes(table: DataFrame) -> Column:
    """Return an aggregate expression estimating the table's broadcast size in bytes. Assumes atomic column types."""
    lengths = [
        coalesce_zero(octet_length(name))
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    return coalesce_zero(F.sum(sum(lengths, lit(8 * (len(table.columns) + 2)))))


def _fits_broadcast(table: DataFrame, n_bytes: float) -> bool:
    all_atomic = all(isinstance(column.dataType, AtomicType) for column in table.schema)
    broadcast_enabled = not table.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return all_atomic and broadcast_enabled and n_bytes <= _MAX_BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Key,
    how: str = "inner",
    n_rows: int | None = None,
) -> DataFrame:
    """Join materialized, possibly skewed ``rows`` to one ``lookup`` row per key, without materializing the lookup."""
    return HotKeys.find(rows, on, n_rows=n_rows).join(rows, lookup, on, how)


def matching(rows: DataFrame, keys: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Semi-join ``rows`` to ``keys``. The rows are not shuffled if the keys are small enough to broadcast."""
    return (
        Lookup.of(keys.distinct())
        .join(rows, keys.columns, "left_semi", hot)
        .select(*rows.columns)
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Key, hot_left: HotKeys, hot_right: HotKeys
) -> DataFrame:
    """Inner join two possibly skewed DataFrames. A key that is hot on both sides is salted in two dimensions."""
    left_salt = f"{_SALT}_left"
    right_salt = f"{_SALT}_right"
    left = hot_right.replicate(hot_left.scatter(left, on, left_salt), on, right_salt)
    right = hot_left.replicate(hot_right.scatter(right, on, right_salt), on, left_salt)
    return left.join(
        right, hot_right.salted(hot_left.salted(on, left_salt), right_salt)
    ).drop(left_salt, right_salt)
