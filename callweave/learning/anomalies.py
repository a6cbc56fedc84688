"""Detect egonets that are unusually clique-like or star-like for their size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, ln, regr_slope, when

from callweave.functions.columns import coalesce_zero
from callweave.operators.network import Network
from callweave.operators.triangles import compute_vertex_triangle_stats
from callweave.sources.scratch import store


def score_egonet_anomalies(network: Network) -> DataFrame:
    """Compare the actual and expected egonet edge counts of each vertex with degree two or more.

    The expected count follows a power law of the degree, fitted by log-log least squares (Akoglu,
    McGlohon and Faloutsos, "OddBall", 2010). A high ``ratio`` indicates a near-clique, a low one a star.
    """
    ego_edges = (col("degree") + col("n_triangles")).alias("ego_edges")
    log_degree = ln("degree")
    log_edges = ln("ego_edges")
    slope = coalesce_zero(
        when(F.min("degree") < F.max("degree"), regr_slope(log_edges, log_degree))
    )
    egonets = store(
        compute_vertex_triangle_stats(network)
        .filter(col("degree") >= 2)
        .select("id", "degree", ego_edges),
        slope=slope,
        intercept=coalesce_zero(avg(log_edges) - slope * avg(log_degree)),
    )
    expected = exp(egonets.metrics["intercept"] + egonets.metrics["slope"] * log_degree)
    return egonets.rows.withColumns(
        {"expected_edges": expected, "ratio": col("ego_edges") / expected}
    )
