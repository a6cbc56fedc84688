"""Predict whether a new registration will be flagged, based on its contacts at registration time."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, greatest, lit, log1p

from callweave.functions.times import SECONDS_PER_DAY, seconds_between
from callweave.learning import logistic
from callweave.operators import cohorts
from callweave.operators.contacts import (
    first_calls,
    get_subject_links,
    build_subject_lookup,
    build_timed_network,
)
from callweave.operators.exposure import count_exposures
from callweave.operators.overlap import find_shared_contacts, join_subject_metrics
from callweave.sources.scratch import materialize

RECENT_DAYS = 30


def build_registration_features(
    snapshot: DataFrame, accounts: DataFrame, flagged: DataFrame
) -> DataFrame:
    """Return the first registration time (``cutoff``), ``flagged`` label and contact features per ``phone``.

    Features are point-in-time: they use only first calls, registrations and risk listings from before the
    registration, and never the phone's own listings.
    """
    network = build_timed_network(first_calls(snapshot))
    subject_lookup = build_subject_lookup(cohorts.all_subjects(accounts))
    subjects = subject_lookup.rows
    contacts = materialize(
        get_subject_links(network.edges, subject_lookup, network.hubs)
    )
    registrations = subjects.withColumnRenamed("cutoff", "registered_at")
    exposure = count_exposures(
        network, contacts, registrations, cohorts.first_listings(flagged)
    )
    overlap = (
        find_shared_contacts(network.edges, subjects)
        .filter("since < cutoff")
        .groupBy("phone", "contact")
        .agg(count("*").alias("n_common"))
        .groupBy("phone")
        .agg(
            F.max("n_common").alias("best_overlap"),
            F.sum(col("n_common") - 1).alias("n_inner_ties"),
        )
    )
    age_days = seconds_between("since", "cutoff") / SECONDS_PER_DAY
    contact_ages = contacts.groupBy("phone").agg(
        count_if(age_days <= RECENT_DAYS).alias("n_recent"),
        avg(age_days).alias("mean_age_days"),
    )
    features = cohorts.with_flag(subjects, flagged)
    for metrics in (exposure, overlap, contact_ages):
        features = join_subject_metrics(features, metrics)
    return features


def _feature_columns() -> list[Column]:
    n_contacts = greatest("n_contacts", lit(1))
    count_columns = "n_registered", "n_flagged", "n_exposed", "n_recent", "best_overlap"
    return [
        *(
            log1p(name)
            for name in (*count_columns, "n_contacts", "n_inner_ties", "mean_age_days")
        ),
        *(col(name) / n_contacts for name in count_columns),
        col("n_inner_ties") / n_contacts / n_contacts,
        (col("n_contacts") == 0).cast("double"),
    ]


def train(features: DataFrame) -> LogisticRegressionModel:
    """Train a model to predict ``flagged`` from the output of ``build_registration_features``."""
    return logistic.fit(features, _feature_columns(), "flagged")


def score(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    """Add a ``risk`` column to the output of ``build_registration_features``."""
    return features.withColumn("risk", logistic.probability(model, _feature_columns()))
