"""Operators for individual call records from the feed. Row-level transforms support both batch and streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from callweave.functions.columns import (
    non_negative,
    coalesce_false,
    with_columns_no_pushdown,
)
from callweave.functions.times import parse_call_time, valid_call_time
from callweave.operators.call_graph import call_edges, canonical

PAIR_KEYS = "phone", "receiverphone"


def _rejection_reason() -> Column:
    is_phone_missing = col("phone").isNull() | col("receiverphone").isNull()
    return when(is_phone_missing, "no_phone").when(
        parse_call_time("call_time").isNull(), "bad_time"
    )


def deduplicate_calls(calls: DataFrame) -> DataFrame:
    """Drop exact duplicate rows caused by redelivery."""
    return calls.distinct()


def usable_calls(calls: DataFrame) -> DataFrame:
    """Return calls with both phone numbers and a valid timestamp, which is added as ``called_at``."""
    return with_columns_no_pushdown(
        calls, called_at=parse_call_time("call_time")
    ).dropna(subset=[*PAIR_KEYS, "called_at"])


def faulty_calls(calls: DataFrame) -> DataFrame:
    """Return invalid calls with a rejection ``reason`` of 'no_phone' or 'bad_time'."""
    return calls.withColumn("reason", _rejection_reason()).filter(
        col("reason").isNotNull()
    )


def contact_calls(calls: DataFrame) -> DataFrame:
    """Return valid calls between two different phones."""
    return usable_calls(calls).filter(col("phone") != col("receiverphone"))


def calls_to_edges(calls: DataFrame, min_duration: int) -> DataFrame:
    """Build canonical graph edges from calls longer than ``min_duration`` seconds, regardless of timestamp."""
    return canonical(
        call_edges(
            calls.withColumnRenamed("talk_seconds", "durations_time"), min_duration
        )
    )


def pair_totals(calls: DataFrame) -> DataFrame:
    """Aggregate valid, deduplicated calls into one relation row per directed pair."""
    return calls.groupBy(*PAIR_KEYS).agg(
        F.min("call_time").alias("first_call_time"),
        F.max("call_time").alias("last_call_time"),
        count("*").alias("total_num"),
        F.sum(non_negative("talk_seconds")).alias("durations_time"),
    )


def merge_calls_into_relation(snapshot: DataFrame, calls: DataFrame) -> DataFrame:
    """Merge a snapshot with the valid, deduplicated calls made since, returning one relation row per directed pair.

    Duplicate pairs in the snapshot contribute their maximum count and duration, not the sum.
    """
    time_columns = [
        valid_call_time(name).alias(name)
        for name in ("first_call_time", "last_call_time")
    ]
    snapshot_rows = snapshot.dropna(subset=PAIR_KEYS).select(
        *PAIR_KEYS, *time_columns, "total_num", "durations_time"
    )
    new_rows = calls.selectExpr(
        *PAIR_KEYS,
        "call_time AS first_call_time",
        "call_time AS last_call_time",
        "call_id",
        "talk_seconds",
    )
    return (
        snapshot_rows.unionByName(new_rows, allowMissingColumns=True)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.min("first_call_time").alias("first_call_time"),
            F.max("last_call_time").alias("last_call_time"),
            (F.max(non_negative("total_num")) + count("call_id")).alias("total_num"),
            (
                F.max(non_negative("durations_time"))
                + F.sum(non_negative("talk_seconds"))
            ).alias("durations_time"),
        )
    )


def flagged_call_alerts(calls: DataFrame) -> DataFrame:
    """Return contact calls between a flagged phone and an unflagged member, as of the call time.

    The input must include the earliest ``registered_at_<endpoint>`` and ``flagged_at_<endpoint>`` for both endpoints.
    """

    def has_prior_event(event: str, endpoint: str) -> Column:
        return coalesce_false(col(f"{event}_at_{endpoint}") < col("called_at"))

    def should_alert(member: str, other: str) -> Column:
        return (
            has_prior_event("registered", member)
            & ~has_prior_event("flagged", member)
            & has_prior_event("flagged", other)
        )

    caller, receiver = PAIR_KEYS
    is_outgoing = should_alert(caller, receiver)
    return calls.filter(is_outgoing | should_alert(receiver, caller)).select(
        "call_id",
        when(is_outgoing, col(caller)).otherwise(col(receiver)).alias("member_phone"),
        when(is_outgoing, col(receiver)).otherwise(col(caller)).alias("flagged_phone"),
        "called_at",
        is_outgoing.alias("outgoing"),
    )
