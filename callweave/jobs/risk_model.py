"""Jobs that train the flag-risk model and score registrations with a saved model."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from callweave.functions.times import DateLike, timestamp_literal
from callweave.learning import flag_risk


def train_and_save_model(
    features: DataFrame, model_path: str, before: DateLike
) -> None:
    """Train on the ``features`` of registrations before a date, and save the model to a new directory."""
    flag_risk.train(features.filter(col("cutoff") < timestamp_literal(before))).save(
        model_path
    )


def score_with_saved_model(
    features: DataFrame, model_path: str, since: DateLike
) -> DataFrame:
    """Return ``(phone, flagged, risk)`` for registrations on or after ``since``."""
    scoring_features = features.filter(col("cutoff") >= timestamp_literal(since))
    return flag_risk.score(
        LogisticRegressionModel.load(model_path), scoring_features
    ).select("phone", "flagged", "risk")
