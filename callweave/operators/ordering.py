"""Row numbering and running aggregates for groups that are too large for one window partition."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    when,
)

from callweave.operators.skew import HotKeys, Lookup
from callweave.sources.scratch import materialize, store

AggregateFn = Callable[[str], Column]


def add_group_position(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the zero-based row number within each group. Only identical rows may tie on ``order_by``.

    Rows are range-partitioned and sorted. Only the row counts per group and partition go through a window,
    to compute each partition's starting offset. An empty ``group_by`` numbers the whole table.
    """
    sort_keys = [*group_by, *order_by]
    sorted_df = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    counts = sorted_df.groupBy(*group_by, "_part").agg(
        count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    n_preceding = F.sum("_rows").over(
        Window.partitionBy(*group_by).orderBy("_part")
    ) - col("_rows")
    offsets = counts.select(
        *group_by, "_part", (n_preceding - col("_first")).alias("_shift")
    )
    position = col("_serial") + col("_shift")
    return sorted_df.join(offsets, [*group_by, "_part"]).select(
        *df.columns, position.alias("position")
    )


def collect_sorted_blocks(
    df: DataFrame, block_size: int, hot: HotKeys | None = None
) -> DataFrame:
    """Collect ``(id, item)`` rows into sorted arrays of at most ``block_size`` items each.

    Returns ``(id, block_no, size, items)``, where ``size`` is the id's total row count. Only ``hot`` ids need a
    sort across partitions. All others are numbered and chunked in a single shuffle.
    """

    def collect_blocks(numbered_df: DataFrame) -> DataFrame:
        block_no = expr(f"int(position div {block_size})").alias("block_no")
        return numbered_df.groupBy("id", block_no, "size").agg(
            sort_array(collect_list("item")).alias("items")
        )

    hot = hot or HotKeys.find(df, "id")
    window = Window.partitionBy("id").orderBy("item")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "position": row_number().over(window) - 1,
        "size": count("*").over(full_window),
    }
    non_hot_blocks = collect_blocks(
        df.filter(~hot.holds("id")).withColumns(window_cols)
    )
    if not hot.slices:
        return non_hot_blocks

    hot_df = df.filter(hot.holds("id"))
    sizes = Lookup.of(hot_df.groupBy("id").agg(count("*").alias("size")))
    return non_hot_blocks.union(
        collect_blocks(
            add_group_position(sizes.join(hot_df, "id", hot=hot), ["id"], ["item"])
        )
    )


def compute_running_aggregates(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggs: Mapping[str, AggregateFn],
) -> DataFrame:
    """Compute running aggregates per key and distinct timestamp, including the events at that timestamp.

    ``aggs`` maps column names to ``F.sum``, ``F.min`` or ``F.max``.
    """
    return _aggregate_over_time(
        events.withColumn("_wanted", lit(True)), keys, time_col, aggs, Window.currentRow
    )


def aggregate_as_of(
    events: DataFrame,
    cutoffs: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggs: Mapping[str, AggregateFn],
) -> DataFrame:
    """Aggregate the events strictly before each distinct key and timestamp in ``cutoffs``.

    An aggregate is null if there is no earlier event. Cut-offs are unioned into the key's timeline instead of
    being joined to its events, so the cost scales with the sum of their row counts rather than the product.
    """
    cutoffs = cutoffs.select(*keys, time_col, lit(True).alias("_wanted"))
    return _aggregate_over_time(
        events.unionByName(cutoffs, allowMissingColumns=True), keys, time_col, aggs, -1
    )


def _aggregate_over_time(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggs: Mapping[str, AggregateFn],
    frame_end: int,
) -> DataFrame:
    """Compute running aggregates. Hot keys are aggregated across days, then within each day, to bound window size."""
    agg_exprs = [
        *(agg_fn(name).alias(name) for name, agg_fn in aggs.items()),
        F.max("_wanted").alias("_wanted"),
    ]
    per_timestamp = store(df.groupBy(*keys, time_col).agg(*agg_exprs))
    hot = HotKeys.find(per_timestamp.rows, keys, n_rows=per_timestamp.n_rows)
    timeline = per_timestamp.rows.withColumn(
        "_day", when(hot.holds(keys), col(time_col).cast("date"))
    )

    def apply_window(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        return input_df.withColumns(
            {name: agg_fn(name).over(window) for name, agg_fn in aggs.items()}
        ).filter("_wanted")

    if hot.slices:
        daily = (
            timeline.filter("_day IS NOT NULL").groupBy(*keys, "_day").agg(*agg_exprs)
        )
        prior_days = apply_window(
            daily,
            Window.partitionBy(*keys)
            .orderBy("_day")
            .rowsBetween(Window.unboundedPreceding, -1),
        )
        # Seed each day with the aggregate of all prior days, as an extra row whose null timestamp sorts first.
        timeline = timeline.unionByName(
            prior_days.drop("_wanted"), allowMissingColumns=True
        )
    running_window = (
        Window.partitionBy(*keys, "_day")
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return apply_window(timeline, running_window).select(*keys, time_col, *aggs)
