"""Link prediction: estimate which open triangles in the call graph will close."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    ln,
    sort_array,
    struct,
)

from callweave import defaults
from callweave.functions.columns import explode_projections, coalesce_false
from callweave.learning import logistic
from callweave.operators.network import Network


def open_pairs(
    weighted_network: Network, max_degree: int = defaults.MAX_PERSONAL_CONTACTS
) -> DataFrame:
    """Return features for non-adjacent pairs ``a < b`` with a common neighbour of degree at most ``max_degree``.

    Sharing only hubs is not evidence of a relationship. The degree limit also bounds the pairs per common neighbour.
    """
    projections = ("a", "degree_a", "b", "degree_b"), ("b", "degree_b", "a", "degree_a")
    arcs = weighted_network.with_ends(weighted_network.degrees()).select(
        explode_projections(("id", "degree", "end", "size"), *projections), "weight"
    )
    adjacency_lists = (
        arcs.filter(col("degree").between(2, max_degree))
        .repartition("id")
        .groupBy("id", "degree")
        .agg(sort_array(collect_list(struct("end", "size", "weight"))).alias("circle"))
    )
    paths = (
        adjacency_lists.selectExpr(
            "degree", "circle", "posexplode(circle) AS (at, one)"
        )
        .selectExpr("degree", "one", "slice(circle, at + 2, size(circle)) AS rest")
        .selectExpr("degree", "one", "explode(rest) AS two")
    )
    pairs = paths.groupBy(col("one.end").alias("a"), col("two.end").alias("b")).agg(
        count("*").alias("n_between"),
        F.sum(1 / col("degree")).alias("attention"),
        F.min("degree").alias("smallest_between"),
        F.max(least("one.weight", "two.weight")).alias("strongest_path"),
        F.max(least("one.size", "two.size")).alias("lower_degree"),
        F.max(greatest("one.size", "two.size")).alias("higher_degree"),
    )
    return pairs.join(weighted_network.edges, ["a", "b"], "left_anti")


def with_link_label(pairs: DataFrame, later_edges: DataFrame) -> DataFrame:
    """Add a ``linked`` label indicating whether the pair appears in the canonical ``later_edges``."""
    linked = later_edges.select("a", "b", lit(True).alias("linked"))
    return pairs.join(linked, ["a", "b"], "left").withColumn(
        "linked", coalesce_false("linked")
    )


def _feature_columns() -> list[Column]:
    feature_names = (
        "n_between",
        "attention",
        "smallest_between",
        "strongest_path",
        "lower_degree",
        "higher_degree",
    )
    return [
        *(ln(name) for name in feature_names),
        col("n_between") / col("lower_degree"),
    ]


def train(pairs: DataFrame) -> LogisticRegressionModel:
    """Train a model to predict ``linked`` from labelled candidate pairs."""
    return logistic.fit(pairs, _feature_columns(), "linked")


def score(model: LogisticRegressionModel, pairs: DataFrame) -> DataFrame:
    """Add the ``probability`` that each candidate pair becomes an edge in the next snapshot."""
    return pairs.withColumn(
        "probability", logistic.probability(model, _feature_columns())
    )
