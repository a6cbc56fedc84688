"""Match unanswered calls to their return calls.

Calls are grouped into time buckets as wide as the maximum wait, so a return call falls in the same bucket as
the unanswered call or the next one. Each candidate is assigned to both its own and the previous bucket, and a
window partitioned by pair and bucket finds the next return call for each timestamp. This avoids a self-join
over all calls of a pair.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct, when

from callweave.functions.columns import explode_projections
from callweave.functions.times import epoch_seconds
from callweave.operators.calls import PAIR_KEYS
from callweave.operators.skew import lookup_join
from callweave.sources.scratch import store

_TIME_BUCKET_KEYS = [*PAIR_KEYS, "slot"]


def _bucket_calls(calls: DataFrame, max_wait: int) -> DataFrame:
    """Bucket each call as a candidate return call (``reply_id``) and, if unanswered, as one to match (``call_id``)."""
    timestamped = calls.withColumn("second", epoch_seconds("called_at"))
    bucket = f"floor(second / {max_wait})"
    projections = explode_projections(
        (*_TIME_BUCKET_KEYS, "call_id", "reply_id"),
        (*PAIR_KEYS, bucket, "if(talk_seconds = 0, call_id, null)", "null"),
        (*reversed(PAIR_KEYS), bucket, "null", "call_id"),
        (*reversed(PAIR_KEYS), f"{bucket} - 1", "null", "call_id"),
    )
    return timestamped.select(projections, "second").dropna(
        how="all", subset=["call_id", "reply_id"]
    )


def find_call_backs(
    new_calls: DataFrame, existing_calls: DataFrame, max_wait: int = 3_600
) -> DataFrame:
    """Find the earliest return call within ``max_wait`` seconds for each unanswered call ``new_calls`` can affect.

    Both inputs hold contact calls and may contain duplicates. Ties are broken by the smallest call id.
    """
    new_rows = _bucket_calls(new_calls, max_wait)
    affected_rows = lookup_join(
        _bucket_calls(existing_calls, max_wait),
        new_rows.select(*_TIME_BUCKET_KEYS).distinct(),
        _TIME_BUCKET_KEYS,
        "left_semi",
    )
    bucketed = store(new_rows.unionByName(affected_rows))

    per_second = bucketed.rows.groupBy(*_TIME_BUCKET_KEYS, "second").agg(
        F.min("reply_id").alias("reply_id")
    )
    lookahead_window = (
        Window.partitionBy(*_TIME_BUCKET_KEYS)
        .orderBy(desc("second"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_reply = F.min(
        when(col("reply_id").isNotNull(), struct("second", "reply_id"))
    ).over(lookahead_window)
    replies = per_second.withColumn("reply", next_reply).select(
        *_TIME_BUCKET_KEYS,
        "second",
        col("reply.reply_id").alias("return_call_id"),
        (col("reply.second") - col("second")).alias("wait_seconds"),
    )
    unanswered = bucketed.rows.filter(col("call_id").isNotNull())
    valid_replies = replies.filter(col("wait_seconds") <= max_wait)
    matches = lookup_join(
        unanswered,
        valid_replies,
        [*_TIME_BUCKET_KEYS, "second"],
        n_rows=bucketed.n_rows,
    )
    return matches.select(
        "call_id", *PAIR_KEYS, "return_call_id", "wait_seconds"
    ).distinct()
