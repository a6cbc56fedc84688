"""Segment phones by calling behaviour."""

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, log1p

from callweave.operators.neighbourhoods import compute_calling_profiles
from callweave.operators.network import Network
from callweave.operators.skew import lookup_join
from callweave.operators.triangles import compute_vertex_triangle_stats
from callweave.sources.scratch import store

FEATURE_COLUMNS = "out_degree", "in_degree", "n_triangles"


def calling_segments(
    two_way_network: Network,
    k: int = 5,
    max_unexplained: float = 0.3,
    max_starts: int = 8,
    max_iterations: int = 1_000,
) -> DataFrame:
    """Return each vertex with its features and a ``segment`` in ``[0, k)``, using k-means on log-scaled features.

    Many phones have identical features, so only distinct points are clustered, weighted by phone count.
    K-means restarts with a new seed while the within-cluster share of variance exceeds ``max_unexplained``,
    and the best model is kept. Warns if ``max_starts`` is exhausted or the best model reaches ``max_iterations``.
    """
    vertices = store(
        compute_calling_profiles(two_way_network.edges)
        .join(compute_vertex_triangle_stats(two_way_network), "id")
        .select("id", *FEATURE_COLUMNS)
    )
    log_features = [log1p(name) for name in FEATURE_COLUMNS]
    weight = col("weight")
    total_sum_of_squares = sum(
        F.sum(weight * feature * feature) - F.sum(weight * feature) ** 2 / F.sum(weight)
        for feature in log_features
    )
    points = store(
        vertices.rows.groupBy(*FEATURE_COLUMNS).agg(count("*").alias("weight")),
        spread=total_sum_of_squares,
    )
    if points.n_rows < 2:
        return vertices.rows.withColumn("segment", lit(0))

    vectors = points.rows.withColumn("features", array_to_vector(array(*log_features)))
    models = []
    for seed in range(max_starts):
        kmeans = KMeans(
            k=k,
            weightCol="weight",
            predictionCol="segment",
            maxIter=max_iterations,
            tol=1e-3,
            seed=seed,
        )
        models.append(kmeans.fit(vectors))
        if (
            models[-1].summary.trainingCost
            <= max_unexplained * points.metrics["spread"]
        ):
            break
    else:
        warnings.warn(
            f"over {max_unexplained:.0%} of the variance remains unexplained",
            RuntimeWarning,
            stacklevel=2,
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= max_iterations:
        warnings.warn(
            f"the segments have not converged in {max_iterations} iterations",
            RuntimeWarning,
            stacklevel=2,
        )
    segments = best_model.transform(vectors).select(*FEATURE_COLUMNS, "segment")
    return lookup_join(
        vertices.rows, segments, FEATURE_COLUMNS, n_rows=vertices.n_rows
    ).select("id", *FEATURE_COLUMNS, "segment")
