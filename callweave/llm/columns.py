"""Shared column expressions for text, arrays and spans."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from callweave.functions.columns import quoted

# Spans use zero-based code point offsets with an exclusive end.
SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"


def text_or_empty(name: str) -> Column:
    """Cast the named column to string, replacing null with an empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it in every lambda call."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Expand a struct into columns, evaluating it once per row and replacing any columns with the same names."""
    fields = inline(array(struct_column))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(quoted(name) for name in df.columns if name.lower() not in field_names),
        fields,
    )


def window_starts(items: Column, width: int) -> Column:
    """Return the zero-based start index of each sliding window of ``width`` items."""
    return when(size(items) >= width, sequence(lit(0), size(items) - width)).otherwise(
        array()
    )


def prefix_sums(numbers: Column) -> Column:
    """Return inclusive prefix sums. Doubling the stride at each step avoids copying the array once per element."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            sums,
            lambda value, index: value + coalesce(get(sums, index - stride), lit(0)),
        )

    return aggregate(
        sequence(lit(0), log2(size(numbers) + 1).cast("int")), numbers, scan_step
    )


def sorted_by(items: Column, key: Callable[[Column], list[Column]]) -> Column:
    """Sort the items in ascending order of ``key(item)``, breaking ties by item value."""

    def with_sort_key(item: Column) -> Column:
        return struct(
            *(part.alias(f"key_{index}") for index, part in enumerate(key(item))),
            item.alias("item"),
        )

    return sort_array(transform(items, with_sort_key))["item"]


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )
