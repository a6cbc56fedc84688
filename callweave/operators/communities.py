"""Community detection by label propagation or modularity, and each community's share of flagged members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, desc, expr, struct

from callweave.functions.columns import coalesce_zero
from callweave.operators.call_graph import FLAGGED, with_labels
from callweave.operators.components import resolve_merges
from callweave.operators.iteration import messenger, run_iterations, add_self_loops
from callweave.operators.network import Network, to_undirected_edges
from callweave.operators.ordering import add_group_position
from callweave.operators.skew import lookup_join
from callweave.sources.scratch import Stored, materialize, store


def propagate_labels(
    network: Network, vertices: DataFrame, steps: int = 10
) -> DataFrame:
    """Return ``(id, community)`` after ``steps`` iterations of synchronous label propagation.

    Each vertex takes the most frequent community among itself and its neighbours. Ties go to the smallest id.
    """
    vertices = materialize(vertices.select("id"))
    with messenger(
        network, add_self_loops(network.arcs().select("id", "other"), vertices)
    ) as send:
        n_votes = count("*").alias("votes")
        top_community = F.min(struct(-col("votes"), "community"))["community"].alias(
            "community"
        )

        def step(state: DataFrame, _: int) -> DataFrame:
            return (
                send(state)
                .groupBy("id", "community")
                .agg(n_votes)
                .groupBy("id")
                .agg(top_community)
            )

        return run_iterations(vertices.withColumn("community", col("id")), step, steps)


def modularity_communities(network: Network, min_gain: float = 0.005) -> DataFrame:
    """Return Louvain communities ``(id, community)`` for a weighted network, each identified by its smallest id.

    Vertices move to the neighbouring community that raises modularity most, until a sweep gains less than
    ``min_gain``. Communities then become the vertices of a smaller graph, until a level gains less than that
    too (Blondel, Guillaume, Lambiotte and Lefebvre, "Fast unfolding of communities in large networks", 2008).
    The penalty for joining a community is proportional to its call volume, so hubs do not absorb small groups.
    """
    volumes = _store_volumes(network.arcs().select("id", col("weight").alias("volume")))
    vertices = volumes.rows.select("id")
    total = volumes.metrics["volume"]
    merges = []
    modularity = -volumes.metrics["squares"] / total**2 if total else 0.0
    while network.max_edges != 0:
        merge = _run_local_moving(network, volumes, total, min_gain)
        volumes = _store_volumes(merge.rows.selectExpr("leader AS id", "volume"))
        inter_community_edges = to_undirected_edges(
            network.with_ends(merge.rows),
            "leader_a",
            "leader_b",
            weight=F.sum("weight"),
        )
        stored_edges = store(
            inter_community_edges, weight=coalesce_zero(F.sum("weight"))
        )
        network = Network.from_stored(stored_edges)
        gain = (
            1
            - 2 * stored_edges.metrics["weight"] / total
            - volumes.metrics["squares"] / total**2
            - modularity
        )
        if gain > 0:
            merges.append(merge)
        if gain < min_gain:
            break
        modularity += gain
    members = resolve_merges(vertices, merges)
    community_ids = members.rows.groupBy("leader").agg(F.min("id").alias("community"))
    return lookup_join(
        members.rows, community_ids, "leader", n_rows=members.n_rows
    ).select("id", "community")


def _store_volumes(rows: DataFrame) -> Stored:
    volumes = rows.groupBy("id").agg(F.sum("volume").alias("volume"))
    return store(volumes, volume=F.sum("volume"), squares=F.sum(col("volume") ** 2))


def _run_local_moving(
    network: Network, volumes: Stored, total: float, min_gain: float
) -> Stored:
    """Sweep until modularity converges and return ``(id, volume, leader)``, where ``leader`` identifies the community.

    A sweep measures the modularity of its input, so each sweep is evaluated by the next one and rolled back
    if it did not improve modularity.
    """
    arcs = network.hubs.attach(
        add_self_loops(network.arcs(), volumes.rows.select("id")), volumes.rows, "other"
    )
    with messenger(network, arcs) as send:
        previous_sweep = current_sweep = _sweep(
            send(volumes.rows.selectExpr("id", "id AS leader", "volume AS pooled")),
            total,
        )
        while current_sweep.metrics["any_moved"]:
            community_volumes = current_sweep.rows.groupBy("leader").agg(
                F.sum("volume").alias("pooled")
            )
            state = lookup_join(
                current_sweep.rows.select("id", "leader"),
                community_volumes,
                "leader",
                n_rows=current_sweep.n_rows,
            )
            next_sweep = _sweep(send(state), total)
            gain = (
                next_sweep.metrics["modularity_before"]
                - current_sweep.metrics["modularity_before"]
            )
            if gain < min_gain:
                next_sweep.discard()
                return current_sweep if gain > 0 else previous_sweep
            if previous_sweep is not current_sweep:
                previous_sweep.discard()
            previous_sweep, current_sweep = current_sweep, next_sweep
    return current_sweep


def _sweep(messages: DataFrame, total: float) -> Stored:
    """Reassign all vertices synchronously, using ``messages`` about their own and neighbouring communities.

    A vertex only moves to a community with greater volume than its own, which prevents neighbours from
    oscillating. Ties are broken by hash so that a chain of consecutive ids merges instead of just shifting
    its labels. ``pooled`` is the total volume of a community.
    """
    edge_weight = coalesce_zero(F.sum("weight")).alias("tie")
    is_own_community = bool_or("own").alias("own")
    gain = f"tie - volume_other * (pooled - if(own, volume_other, 0)) / {total}D"
    sort_key = "struct(pooled, xxhash64(leader) AS lot, leader)"
    best = f"max_by({sort_key}, struct({gain}, own, {sort_key}))"
    current = f"max(if(own, {sort_key}, null))"
    candidates = messages.groupBy("id", "volume_other", "leader").agg(
        edge_weight, is_own_community, F.max("pooled").alias("pooled")
    )
    assignments = candidates.groupBy("id", col("volume_other").alias("volume")).agg(
        expr(f"greatest({best}, {current}).leader AS leader"),
        expr(f"{best} > {current} AS has_moved"),
        expr(f"sum(if(own, {gain}, 0)) / {total}D AS contribution"),
    )
    # The contributions omit each vertex's internal modularity term, which is constant across moves.
    return store(
        assignments,
        any_moved=bool_or("has_moved"),
        modularity_before=F.sum("contribution"),
    )


def describe_communities(
    members: DataFrame, labels: DataFrame, ranked: bool = False
) -> DataFrame:
    """Add ``community_size`` and ``flagged_share`` to ``(id, community)``.

    If ``ranked``, also add a 1-based ``community_rank``, ordered by flagged share and then size, both descending.
    """
    labelled = store(with_labels(members, labels))
    communities = labelled.rows.groupBy("community").agg(
        count("*").alias("community_size"),
        avg((col("label") == FLAGGED).cast("int")).alias("flagged_share"),
    )
    if ranked:
        sort_keys = desc("flagged_share"), desc("community_size"), "community"
        ranked_communities = add_group_position(communities, [], sort_keys)
        communities = ranked_communities.withColumn(
            "community_rank", col("position") + 1
        ).drop("position")
    enriched = lookup_join(
        labelled.rows, communities, "community", n_rows=labelled.n_rows
    )
    return enriched.select("id", *communities.columns)
