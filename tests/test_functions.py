"""Test that phones and timestamps are parsed strictly and that malformed values return null instead of raising."""

from datetime import datetime

from pyspark.sql.functions import current_timezone

from callweave.functions.phones import phone_id, trim_phone
from callweave.functions.times import (
    format_time,
    timestamp_literal,
    month_of,
    parse_call_time,
    parse_text_time,
    seconds_between,
)
from tests.made_up import BAD_CALL_TIMES, BAD_TEXT_TIMES, TIMES, call_time


def _evaluate_expression(frame, data_type, values, expression):
    return dict(
        frame(f"value {data_type}", [(value,) for value in values])
        .select("value", expression)
        .collect()
    )


def test_phone_id_extracts_ascii_digits(frame):
    # The phone numbers are fictitious.
    expected = {
        "999123": 999123,
        " +(999) 12-3 ": 999123,
        "0" * 40 + "7": 7,
        "-7": 7,
        "1.5e2": 152,
        "７1": 1,
        str(2**63 - 1): 2**63 - 1,
        **dict.fromkeys([str(2**63), "1" * 400, "７", "unknown", "", None]),
    }
    assert (
        _evaluate_expression(frame, "string", expected, phone_id("value")) == expected
    )


def test_trim_phone_strips_only_spaces_and_control_characters(frame):
    expected = {" \t1 2\x00\n": "1 2", " 1　": " 1　", "  ": "", None: None}
    assert (
        _evaluate_expression(frame, "string", expected, trim_phone("value")) == expected
    )


def test_parse_text_time_requires_exact_format(frame):
    expected = {text: datetime.fromisoformat(text) for text in TIMES}
    expected |= dict.fromkeys(
        [*BAD_TEXT_TIMES, "2017-08-15 08:00:00\n", "２017-08-15 08:00:00"]
    )
    assert (
        _evaluate_expression(frame, "string", expected, parse_text_time("value"))
        == expected
    )


def test_parse_call_time_preserves_month_and_seconds(frame):
    expected = {call_time(text): text for text in TIMES} | dict.fromkeys(
        [*BAD_CALL_TIMES, 20170101240000]
    )
    assert (
        _evaluate_expression(
            frame, "bigint", expected, format_time(parse_call_time("value"))
        )
        == expected
    )


def test_time_functions_are_unaffected_by_dst(spark):
    start = timestamp_literal("2017-03-12")
    end = timestamp_literal("2017-04-01")
    actual = (
        spark.range(1)
        .select(seconds_between(start, end), month_of(end), current_timezone())
        .first()
    )
    assert actual == (20 * 86_400, "2017-04", "America/New_York")
