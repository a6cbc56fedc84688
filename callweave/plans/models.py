"""Reports that train and apply predictive and descriptive models on the network."""

from pyspark.sql import DataFrame, SparkSession

from callweave.jobs import risk_model
from callweave.learning import (
    anomalies,
    calibration,
    embeddings,
    flag_risk,
    new_contacts,
    segments,
)
from callweave.operators.call_graph import canonical
from callweave.plans.inputs import Inputs, Source
from callweave.sources import scratch


def flag_risk_model(spark: SparkSession, source: Source) -> DataFrame:
    """Train and save a risk model on registrations before the cohort month, then score the later ones."""
    inputs = Inputs(spark, source)
    model_path = scratch.new_path(spark, "risk-model")
    features = flag_risk.build_registration_features(
        inputs.latest(), inputs.accounts, inputs.flagged
    )
    features = scratch.materialize(features)
    risk_model.train_and_save_model(
        features, model_path, before=inputs.dates.cohort_start
    )
    return risk_model.score_with_saved_model(
        features, model_path, since=inputs.dates.cohort_start
    )


def overlap_calibration(spark: SparkSession, source: Source) -> DataFrame:
    """Fit an isotonic calibration curve from the overlap score at registration to the probability of being flagged."""
    return calibration.calibration_curve(Inputs(spark, source).registration_scores())


def new_contact_prediction(spark: SparkSession, source: Source) -> DataFrame:
    """Train a link predictor on triadic closures between the first two snapshots; predict the third from the second."""
    inputs = Inputs(spark, source)
    first_graph = inputs.weighted_graph()
    second_graph = inputs.weighted_graph(inputs.dates.previous_snapshot)
    model = new_contacts.train(
        new_contacts.with_link_label(
            new_contacts.open_pairs(first_graph), second_graph.edges
        )
    )
    predictions = new_contacts.score(model, new_contacts.open_pairs(second_graph))
    latest_edges = canonical(inputs.call_edges(inputs.dates.latest_snapshot))
    return new_contacts.with_link_label(predictions, latest_edges).select(
        "a", "b", "linked", "probability"
    )


def calling_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each phone to one of five segments by out-degree, in-degree and triangle count."""
    return segments.calling_segments(Inputs(spark, source).two_way_graph())


def ego_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score how clique-like or star-like each phone's egonet is for its size."""
    return anomalies.score_egonet_anomalies(Inputs(spark, source).graph())


def phone_embeddings(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a call graph embedding for each phone, for similarity search and risk models."""
    return embeddings.embed_vertices(Inputs(spark, source).weighted_graph())
