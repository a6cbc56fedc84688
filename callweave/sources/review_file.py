"""Parsers for the review file: tab-separated lines with no header, quoting or escaping.

Field 1 is the account's uuid, field 2 the cutoff time and field 5 the phone to review.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, split, when

from callweave.functions.times import parse_text_time

OK = "ok"
SHORT = "short"
NO_PHONE = "no_phone"
BAD_TIME = "bad_time"

_UUID_FIELD, _CUTOFF_FIELD, _PHONE_FIELD = 0, 1, 4


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` to each line, plus ``uuid``, ``cutoff`` and ``phone``, which are null unless it is OK."""
    fields = split("line", "\t", _PHONE_FIELD + 2)
    parsed = lines.select(
        "line",
        get(fields, _UUID_FIELD).alias("uuid"),
        parse_text_time(get(fields, _CUTOFF_FIELD)).alias("cutoff"),
        get(fields, _PHONE_FIELD).alias("phone"),
    )
    status = (
        when(col("phone").isNull(), SHORT)
        .when(col("phone") == "", NO_PHONE)
        .when(col("cutoff").isNull(), BAD_TIME)
        .otherwise(OK)
    )
    is_valid = col("status") == OK
    return parsed.withColumn("status", status).select(
        "line",
        "status",
        *(when(is_valid, col(name)).alias(name) for name in ("uuid", "cutoff", "phone"))
    )


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Return ``(phone, cutoff)`` for each valid line. Also supports streaming DataFrames."""
    return parse_lines(lines).filter(col("status") == OK).select("phone", "cutoff")


def parse_review_requests(lines: DataFrame) -> DataFrame:
    """Return the distinct ``(phone, cutoff)`` pairs from the valid lines."""
    return parse_valid_lines(lines).distinct()


def parse_review_subjects(lines: DataFrame) -> DataFrame:
    """Return the latest ``cutoff`` for each reviewed ``phone``."""
    return (
        parse_valid_lines(lines).groupBy("phone").agg(F.max("cutoff").alias("cutoff"))
    )
