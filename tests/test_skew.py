"""Tests that hot keys are detected and salted without changing results."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from callweave.operators import skew
from callweave.operators.ordering import (
    compute_running_aggregates,
    aggregate_as_of,
    add_group_position,
)
from callweave.operators.skew import HotKeys, Lookup, many_to_many_join
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.sessions import create_stress_session


@pytest.fixture(scope="module")
def session(spark):
    return create_stress_session(spark)


@pytest.fixture(scope="module")
def rows(session):
    """Return a skewed DataFrame where a third of the keys are 0, a third are null and the rest are unique."""
    return session.range(3_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id AS serial"
    )


@pytest.fixture(scope="module")
def hot(rows):
    return HotKeys.find(rows, "key")


def test_detects_only_hot_keys_and_salts_them_into_small_buckets(rows, hot):
    assert collect_sorted_rows(
        rows.filter(hot.holds("key")).select("key").distinct()
    ) == [(None,), (0,)]
    assert (
        max(
            Counter(
                collect_sorted_rows(hot.scatter(rows, "key"), *hot.salted("key"))
            ).values()
        )
        < 50
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(session, rows, hot, how):
    lookup_df = session.range(100).selectExpr("id AS key", "-id AS value")
    assert collect_sorted_rows(
        hot.join(rows, lookup_df, "key", how)
    ) == collect_sorted_rows(rows.join(lookup_df, "key", how))


def test_salted_join_preserves_columns_with_arbitrary_names(session, rows, hot):
    input_df = rows.withColumns({"_salt": lit("mine"), "dotted.name": lit(1)})
    assert (
        hot.join(input_df, session.range(100).toDF("key"), "key").dtypes
        == input_df.dtypes
    )


def test_replication_factor_scales_with_key_frequency(session):
    hot_keys = HotKeys.find(
        session.range(20_000).selectExpr("if(id < 300, 1L, 0L) AS key"), "key"
    )
    replica_counts = Counter(
        key
        for key, _ in collect_sorted_rows(
            hot_keys.replicate(session.range(3).toDF("key"), "key")
        )
    )
    assert replica_counts[0] >= 16 * replica_counts[1] > 16 * replica_counts[2] == 16


def test_salts_all_keys_larger_than_a_partition_regardless_of_key_count(spark):
    stress_session = create_stress_session(spark, hot_rows=40)
    stress_session.conf.set("spark.sql.shuffle.partitions", 2_000)
    stress_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    assert (
        len(
            HotKeys.find(
                stress_session.range(60_000).selectExpr("id % 1500 AS key"), "key"
            ).slices
        )
        == 1_500
    )


def test_many_to_many_join_handles_skew_on_both_sides(session, rows, hot):
    right_df = session.range(30).selectExpr("if(id < 20, 0, id) AS key", "id AS value")
    joined_df = many_to_many_join(
        rows, right_df, "key", hot, HotKeys(dict.fromkeys(hot.slices, 3))
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        rows.join(right_df, "key")
    )


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(
    spark, session, monkeypatch
):
    monkeypatch.setattr(skew, "_MAX_BROADCAST_BYTES", 1_000)
    small_lookup = Lookup.of(spark.range(10))
    assert small_lookup.small
    assert "BroadcastHashJoin" in get_physical_plan(
        small_lookup.join(spark.range(10**12), "id")
    )
    assert not Lookup.of(
        spark.range(10).selectExpr("id", "repeat('x', 200) AS note")
    ).small
    assert not Lookup.of(
        spark.range(10).selectExpr("id", "array(id) AS unmeasured")
    ).small
    assert not Lookup.of(session.range(10)).small


def test_group_positions_are_consecutive_across_partitions(session):
    rows = session.range(900).selectExpr("least(id % 9, 2) AS team", "-id AS value")
    row_counts = Counter()
    for team, _, position in collect_sorted_rows(
        add_group_position(rows, ["team"], ["value"])
    ):
        assert position == row_counts[team]
        row_counts[team] += 1
    assert row_counts == {0: 100, 1: 100, 2: 700}


def test_as_of_and_running_totals_accumulate_across_days_for_hot_key(session, frame):
    rng = random.Random(0)
    timestamps = [
        datetime(2017, 3, 10) + timedelta(hours=hours) for hours in range(600)
    ]
    events = [("hot", rng.choice(timestamps), rng.randrange(9)) for _ in range(900)] + [
        ("cold", timestamps[5], 4)
    ]
    probes = [
        (key, timestamp)
        for key in ("hot", "cold", "absent")
        for timestamp in timestamps[::12]
    ]
    events_df = frame("key string, at timestamp_ntz, n bigint", events, session)

    def compute_expected_total(key, time_predicate):
        amounts = [
            amount
            for event_key, event_time, amount in events
            if event_key == key and time_predicate(event_time)
        ]
        return sum(amounts) if amounts else None

    probes_df = frame("key string, at timestamp_ntz", probes, session)
    as_of_df = aggregate_as_of(events_df, probes_df, ["key"], "at", {"n": F.sum})
    assert set(collect_sorted_rows(as_of_df)) == {
        (key, timestamp, compute_expected_total(key, timestamp.__gt__))
        for key, timestamp in probes
    }
    running_totals_df = compute_running_aggregates(
        events_df, ["key"], "at", {"n": F.sum}
    )
    assert set(collect_sorted_rows(running_totals_df)) == {
        (key, timestamp, compute_expected_total(key, timestamp.__ge__))
        for key, timestamp, _ in events
    }
