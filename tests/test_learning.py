"""Tests that models recover planted structure, avoid temporal and target leakage, and warn when a limit ends fitting."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from callweave.functions.times import (
    timestamp_literal,
    parse_call_time,
    parse_text_time,
)
from callweave.learning import logistic
from callweave.learning.embeddings import embed_vertices
from callweave.learning.flag_risk import build_registration_features
from callweave.learning.segments import calling_segments
from callweave.operators.network import Network
from callweave.plans.inputs import Inputs
from callweave.plans.models import new_contact_prediction
from callweave.sources.tables import Tables
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.made_up import SERVICE, DirtyDataGenerator, write_tables

REGISTERED_AT = "2017-08-15 08:00:00"


def test_risk_features_ignore_future_data_and_own_flags(spark, frame, odd_tables):
    tables = Tables(spark, odd_tables)
    service_account_df = frame(
        "phone_no string, uuid string, created_at string",
        [(SERVICE, "u", REGISTERED_AT)],
    )
    own_flag_df = frame(
        "phone string, createdate string", [(SERVICE, "1000-01-01 00:00:00")]
    )

    def collect_features(snapshot_df, accounts_df, flagged_df):
        features_df = build_registration_features(
            snapshot_df, accounts_df.union(service_account_df), flagged_df
        )
        return collect_sorted_rows(
            features_df.filter(col("phone") == SERVICE).drop("flagged")
        )

    snapshot_df = tables.snapshot("20171008")
    cutoff = timestamp_literal(REGISTERED_AT)
    full_data_features = collect_features(
        snapshot_df, tables.accounts, tables.flagged.union(own_flag_df)
    )
    point_in_time_features = collect_features(
        snapshot_df.filter(parse_call_time("first_call_time") < cutoff).select(
            "phone", "receiverphone", "first_call_time"
        ),
        tables.accounts.filter(parse_text_time("created_at") < cutoff),
        tables.flagged.filter(parse_text_time("createdate") < cutoff),
    )
    assert all(full_data_features[0])
    assert_same_rows(full_data_features, point_in_time_features)


def test_contact_predictions_are_independent_of_target_snapshot(
    spark, odd_tables, tmp_path
):
    earlier_rows = [
        row
        for row in DirtyDataGenerator().draw()["phone_relations"]
        if row[-1] != "20171008"
    ]
    with_target = collect_sorted_rows(new_contact_prediction(spark, odd_tables))
    without_target = collect_sorted_rows(
        new_contact_prediction(
            spark, write_tables(tmp_path, phone_relations=earlier_rows)
        )
    )
    assert any(linked for _, _, linked, _ in with_target)
    assert_same_rows(
        without_target,
        [(a, b, False, probability) for a, b, _, probability in with_target],
    )


def test_nearest_embeddings_belong_to_same_community(frame):
    rng = random.Random(0)
    n_phones = 600
    community_size = 10
    pairs = {
        (a, b)
        for a, b in combinations(range(n_phones), 2)
        if a // community_size == b // community_size and rng.random() < 0.5
    }
    pairs |= {tuple(sorted(rng.sample(range(n_phones), 2))) for _ in range(100)}
    pairs |= {(phone, n_phones) for phone in range(n_phones)}
    network = Network.build(
        frame("a bigint, b bigint, weight double", [(*pair, 3.0) for pair in pairs])
    )
    vectors = np.array(
        [
            vector
            for _, vector in collect_sorted_rows(embed_vertices(network))[:n_phones]
        ]
    )
    nearest_neighbours = np.argsort(-vectors @ vectors.T, axis=1)[:, 1:6]
    assert (
        nearest_neighbours // community_size
        == np.arange(n_phones)[:, None] // community_size
    ).mean() > 0.9


def test_warns_when_fitting_stops_at_limit(spark, odd_tables):
    training_df = spark.range(50).selectExpr("id", "id % 7 < id / 10 AS outcome")
    with pytest.warns(RuntimeWarning, match="not converged"):
        logistic.fit(training_df, [col("id")], "outcome", max_iterations=1)
    with pytest.warns(RuntimeWarning) as caught_warnings:
        calling_segments(
            Inputs(spark, odd_tables).two_way_graph(),
            max_unexplained=0,
            max_starts=1,
            max_iterations=1,
        )
    assert all(
        any(phrase in str(warning.message) for warning in caught_warnings)
        for phrase in ("unexplained", "not converged")
    )
