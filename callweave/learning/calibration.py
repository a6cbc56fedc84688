"""Calibrate overlap scores to the probability of being flagged."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from callweave.operators.score_reports import score_pct
from callweave.sources.scratch import store


def calibration_curve(scores: DataFrame) -> DataFrame:
    """Return the subject count, flagged count and isotonic regression ``probability`` per integer ``score_pct``."""
    score_bins = store(
        scores.groupBy(score_pct().alias("score_pct")).agg(
            count("*").alias("n_subjects"), count_if("flagged").alias("n_flagged")
        )
    )
    rates = score_bins.rows.withColumns(
        {
            "level": col("score_pct").cast("double"),
            "probability": col("n_flagged") / col("n_subjects"),
        }
    )
    if score_bins.n_rows > 1:
        model = IsotonicRegression(
            featuresCol="level", labelCol="probability", weightCol="n_subjects"
        ).fit(rates)
        rates = model.transform(rates).withColumn("probability", col("prediction"))
    return rates.select(*score_bins.rows.columns, "probability")
