"""Logistic regression on a list of column expressions."""

import warnings
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit

from callweave.sources.scratch import materialize


def fit(
    examples: DataFrame,
    feature_columns: Sequence[Column],
    label_column: str,
    max_iterations: int = 1_000,
) -> LogisticRegressionModel:
    """Fit a model that predicts the boolean ``label_column`` from non-null ``feature_columns``.

    One all-zero example per class is added, as in Laplace's rule of succession, to keep the coefficients
    finite when a class is rare or absent. Duplicate examples are aggregated into one weighted row, which
    greatly reduces the rows scanned in each solver iteration. Warns if the fit reaches ``max_iterations``
    without converging.
    """
    feature_names = [f"x{index}" for index in range(len(feature_columns))]
    observed = examples.select(
        *(column.cast("double") for column in (*feature_columns, col(label_column)))
    )
    prior = examples.sparkSession.range(0, 2, 1, 1).selectExpr(
        *("0D" for _ in feature_names), "double(id)"
    )
    weighted_examples = (
        observed.union(prior)
        .toDF(*feature_names, "label")
        .groupBy(*feature_names, "label")
        .count()
    )
    training_df = materialize(weighted_examples).withColumn(
        "features", array_to_vector(array(*feature_names))
    )
    model = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=max_iterations, tol=1e-4
    ).fit(training_df)
    if model.summary.totalIterations >= max_iterations:
        warnings.warn(
            f"the regression has not converged in {max_iterations} iterations",
            RuntimeWarning,
            stacklevel=2,
        )
    return model


def probability(
    model: LogisticRegressionModel, feature_columns: Sequence[Column]
) -> Column:
    """Return the predicted probability as a native column expression, so it stays within whole-stage codegen."""
    weights = model.coefficients.toArray().tolist()
    terms = (
        weight * feature
        for weight, feature in zip(weights, feature_columns, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
