"""Data quality checks that report how much of the raw data is valid, repairable or unusable."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    get,
    lit,
    when,
)

from callweave.functions.columns import explode_projections
from callweave.functions.phones import phone_id
from callweave.functions.times import parse_call_time, parse_text_time
from callweave.operators.calls import PAIR_KEYS
from callweave.sources import schemas

ValidationRule = Callable[[Column], Column]


def _valid_if(condition: Column) -> Column:
    return when(condition, "valid").otherwise("invalid")


def _validate_phone(value: Column) -> Column:
    normalized = phone_id(value)
    return (
        when(normalized.isNull(), "invalid")
        .when(normalized.cast("string") == value, "valid")
        .otherwise("repairable")
    )


def _validate_call_time(value: Column) -> Column:
    return _valid_if(parse_call_time(value).isNotNull())


def _text_time(value: Column) -> Column:
    return _valid_if(parse_text_time(value).isNotNull())


def _validate_non_negative(value: Column) -> Column:
    return _valid_if(value >= 0)


_RELATION_RULES = {
    "phone": _validate_phone,
    "receiverphone": _validate_phone,
    "first_call_time": _validate_call_time,
    "last_call_time": _validate_call_time,
    "total_num": _validate_non_negative,
    "durations_time": _validate_non_negative,
}
_ACCOUNT_RULES = {"phone_no": _validate_phone, "created_at": _text_time}
_LISTING_RULES = {"phone": _validate_phone, "createdate": _text_time}


def build_quality_report(
    relation: DataFrame, accounts: DataFrame, flagged: DataFrame
) -> DataFrame:
    """Count rows per table, column and validation state: 'valid', 'repairable', 'invalid' or 'missing'.

    Each table is scanned once. A missing or wrongly typed column raises a ``SchemaError``.
    """
    schemas.check_schema(relation.schema, schemas.RELATION, "phone_relations")
    schemas.check_schema(accounts.schema, schemas.ACCOUNTS, "accounts")
    schemas.check_schema(flagged.schema, schemas.FLAGGED, "flagged_phones")
    state_counts = (
        _count_validation_states(relation, "phone_relations", _RELATION_RULES)
        .union(_count_validation_states(accounts, "accounts", _ACCOUNT_RULES))
        .union(_count_validation_states(flagged, "flagged_phones", _LISTING_RULES))
    )
    return state_counts.groupBy("table_name", "column_name", "state").agg(
        F.sum("n_rows").alias("n_rows")
    )


def _count_validation_states(
    df: DataFrame, table_name: str, rules: Mapping[str, ValidationRule]
) -> DataFrame:
    """Count rows per combination of validation states, then unpivot the small aggregated result."""
    states = [
        when(col(column).isNull(), "missing").otherwise(rule(col(column))).alias(column)
        for column, rule in rules.items()
    ]
    combinations = df.groupBy(*states).agg(count("*").alias("n_rows"))
    unpivot_expr = explode_projections(
        ("column_name", "state"), *((f"'{column}'", column) for column in rules)
    )
    return combinations.select(
        lit(table_name).alias("table_name"), unpivot_expr, "n_rows"
    )


def find_snapshot_regressions(relation: DataFrame) -> DataFrame:
    """Count the retained, new, removed and regressed directed pairs in each snapshot after the first.

    Snapshots are cumulative, so no pair should disappear, no total decrease and no first call time change.
    """
    dates = sorted(row.dt for row in relation.select("dt").distinct().collect())
    date_array = lit(dates).cast("array<string>")
    next_date = get(date_array, array_position(date_array, col("dt")).cast("int"))
    # Emit each row twice: as the "after" state of its own snapshot and the "before" state of the next.
    comparison_sides = explode_projections(
        ("dt", "is_after"), ("dt", "true"), ("next_dt", "false")
    )
    df = relation.dropna(subset=PAIR_KEYS).withColumn("next_dt", next_date)
    df = df.select(
        *PAIR_KEYS,
        comparison_sides,
        "total_num",
        "durations_time",
        parse_call_time("first_call_time").alias("began"),
    )

    def previous_value(name: str) -> Column:
        return when(~col("is_after"), col(name))

    def current_value(name: str) -> Column:
        return when(col("is_after"), col(name))

    pairs = df.filter(col("dt").isin(*dates[1:])).groupBy("dt", *PAIR_KEYS)
    change_flags = pairs.agg(
        (bool_or("is_after") & ~bool_and("is_after")).alias("kept"),
        bool_and("is_after").alias("new"),
        (~bool_or("is_after")).alias("vanished"),
        (F.max(current_value("total_num")) < F.max(previous_value("total_num"))).alias(
            "calls_fell"
        ),
        (
            F.max(current_value("durations_time"))
            < F.max(previous_value("durations_time"))
        ).alias("talk_fell"),
        (F.min(current_value("began")) != F.min(previous_value("began"))).alias(
            "first_call_moved"
        ),
    ).drop(*PAIR_KEYS)
    return change_flags.groupBy("dt").agg(
        *(count_if(name).alias(f"n_{name}") for name in change_flags.columns[1:])
    )
