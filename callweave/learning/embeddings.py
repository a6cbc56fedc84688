"""Vertex embeddings that map phones with similar neighbourhoods to nearby vectors."""

from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, expr, when

from callweave.functions.columns import explode_projections
from callweave.learning.vector_blocks import (
    compute_final_embeddings,
    compute_next_messages,
)
from callweave.operators.network import Network, union_by_name
from callweave.sources.scratch import materialize

_ARCS_PER_BLOCK = 25_000
_HUB_DEGREE = 500


def embed_vertices(
    weighted_network: Network,
    dimensions: int = 32,
    hops: int = 4,
    hub_penalty: float = 0.25,
    seed: int = 0,
) -> DataFrame:
    """Return ``(id, embedding)`` with one unit vector per vertex, for comparison by dot product.

    Each vertex is initialized with a random sign vector (its signature). Every hop replaces it with the normalized
    weighted sum of its own and its neighbours' vectors (Chen et al., "Fast and accurate network embeddings via very
    sparse random projection", 2019). A neighbour's weight grows with the call count and is divided by its degree
    to the power ``hub_penalty``, so that a shared dialler does not make unrelated phones look similar.

    Vertices are hash-partitioned into blocks of roughly constant size. Each hop is one shuffle that sends a vector
    once to every block that needs it. Hubs receive a partial sum per block instead of every neighbour's vector.
    """
    if hops < 1:
        raise ValueError(f"vectors take at least one hop, so hops cannot be {hops}")

    def propagation_weight(weight: str, degree: str) -> Column:
        return expr(f"coalesce(log1p({weight}) / pow({degree}, {hub_penalty}D), 0)")

    def random_signs(endpoint: str, negative: str, positive: str) -> list[Column]:
        return [
            expr(
                f"if(hash({endpoint}, {seed}, 'x{index}') < 0, {negative}, {positive})"
            )
            for index in range(dimensions)
        ]

    arcs = _assign_arc_blocks(weighted_network)
    from_hub = col("degree") > _HUB_DEGREE
    to_hub = col("degree_other") > _HUB_DEGREE
    hub_routes = (
        arcs.where(from_hub & ~to_hub)
        .select("block", "id", "degree", "block_other")
        .distinct()
    )
    adjacency = (
        union_by_name(arcs.where(~from_hub | to_hub), hub_routes)
        .repartition("block")
        .select(
            "block",
            "id",
            "block_other",
            "other",
            propagation_weight("1D", "degree").alias("own_pull"),
            when(~from_hub, propagation_weight("weight", "degree_other")).alias("pull"),
            when(to_hub, propagation_weight("weight", "degree")).alias("push"),
        )
    )

    # Signatures are derived from the vertex id, so the first hop does not need to shuffle any vectors.
    with_signatures = adjacency.withColumns(
        {
            f"signature_{endpoint}": concat(*random_signs(endpoint, "X'FF'", "X'01'"))
            for endpoint in ("id", "other")
        }
    )
    hub_arcs = arcs.where(from_hub).withColumn(
        "pull", propagation_weight("weight", "degree_other")
    )
    hub_totals = hub_arcs.groupBy("block", "id").agg(
        array(*map(F.sum, random_signs("other", "-pull", "pull"))).alias("total")
    )

    id_field = f"id {dict(adjacency.dtypes)['id']}"
    blocks = _cogroup_by_block(with_signatures, hub_totals)
    message_schema = f"block int, {id_field}, vector binary, total array<double>"
    for _ in range(hops - 1):
        blocks = _cogroup_by_block(
            adjacency,
            blocks.applyInArrow(
                lambda block_adjacency, messages: compute_next_messages(
                    block_adjacency, messages, dimensions
                ),
                message_schema,
            ),
        )
    result_schema = f"{id_field}, embedding array<float>"
    return materialize(
        blocks.applyInArrow(
            lambda block_adjacency, messages: compute_final_embeddings(
                block_adjacency, messages, dimensions
            ),
            result_schema,
        )
    )


def _cogroup_by_block(adjacency: DataFrame, messages: DataFrame) -> PandasCogroupedOps:
    """Cogroup adjacency rows and messages by block. They share lineage, so re-aliasing avoids ambiguous columns."""
    return adjacency.groupBy("block").cogroup(
        messages.toDF(*messages.columns).groupBy("block")
    )


def _assign_arc_blocks(weighted_network: Network) -> DataFrame:
    """Return weighted arcs with each endpoint's ``degree`` and ``block``. Leaves share a non-hub neighbour's block."""
    n_edges = (
        weighted_network.edges.count()
        if weighted_network.max_edges is None
        else weighted_network.max_edges
    )
    n_blocks = 2 * n_edges // _ARCS_PER_BLOCK + 1
    edges = materialize(
        weighted_network.with_ends(materialize(weighted_network.degrees()))
    ).selectExpr(
        "*",
        f"int(pmod(xxhash64(if(degree_a = 1 AND degree_b BETWEEN 2 AND {_HUB_DEGREE}, b, a)), {n_blocks})) AS block_a",
        f"int(pmod(xxhash64(if(degree_b = 1 AND degree_a <= {_HUB_DEGREE}, a, b)), {n_blocks})) AS block_b",
    )
    a_columns, b_columns = (
        (endpoint, f"degree_{endpoint}", f"block_{endpoint}") for endpoint in "ab"
    )
    output_columns = "id", "degree", "block", "other", "degree_other", "block_other"
    return edges.select(
        explode_projections(
            output_columns, a_columns + b_columns, b_columns + a_columns
        ),
        "weight",
    )
