"""Approximate betweenness centrality: how often a phone lies on the shortest paths between others.

A vertex's betweenness is the probability that it is interior to a random shortest path between a random pair,
so the sample size depends on the error bound and not on the graph's size. All pairs are searched in parallel
with a balanced bidirectional BFS that always expands the cheaper frontier. The two searches can then meet at
a hub without scanning its adjacency list (Borassi and Natale, "KADABRA", 2016).
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_repeat,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
)

from callweave.functions.columns import explode_projections, coalesce_zero
from callweave.operators.iteration import MessageFn, messenger
from callweave.operators.network import Network, union_by_name
from callweave.operators.ordering import add_group_position
from callweave.sources.scratch import Stored, read_scratch_tables, store

_STANDARD_ERRORS = 4

# BFS vertex states: frontier, previous level, meeting point. Vertices from earlier levels are dropped.
_FRONT, _BEHIND, _MET = 0, 1, 2


def estimate_betweenness(
    network: Network, vertices: DataFrame, max_error: float = 0.02
) -> DataFrame:
    """Return ``(id, betweenness)`` estimates for ``vertices``, which must include all edge endpoints.

    ``max_error`` covers four standard errors in the worst case. There is no depth limit: each search runs
    until its frontiers meet or one is exhausted.
    """
    vertex_degrees = store(
        vertices.select("id")
        .join(network.degrees(), "id", "left")
        .fillna({"degree": 0})
    )
    if vertex_degrees.n_rows < 3:
        return vertex_degrees.rows.select("id", lit(0.0).alias("betweenness"))
    n_pairs = math.ceil((_STANDARD_ERRORS * 0.5 / max_error) ** 2)

    search_states = [store(_init_searches(vertex_degrees, n_pairs))]
    arcs = network.hubs.join(
        network.arcs().select("id", "other"),
        vertex_degrees.rows.toDF("other", "degree"),
        "other",
    )
    with messenger(network, arcs) as send:
        while search_states[-1].n_rows:
            search_states.append(store(_expand_frontier(search_states[-1].rows, send)))

    meeting_points = read_scratch_tables(search_states).filter(col("state") == _MET)
    paths = meeting_points.groupBy("pair").agg(
        _sample_path("path", "n_paths").alias("path")
    )
    path_counts = (
        paths.select(explode("path").alias("id"))
        .groupBy("id")
        .agg(count("*").alias("n"))
    )
    return vertex_degrees.rows.join(path_counts, "id", "left").select(
        "id", (coalesce_zero("n") / n_pairs).alias("betweenness")
    )


def _init_searches(vertex_degrees: Stored, n_pairs: int) -> DataFrame:
    """Sample random pairs of distinct vertices and create an initial search row for each endpoint.

    A search row holds the number of shortest paths from its ``side``'s endpoint to ``id`` (``n_paths``) and
    one of those paths chosen at random, excluding that endpoint (``path``).
    """
    n = vertex_degrees.n_rows
    source = f"pmod(xxhash64(id, 'source'), {n})"
    target = f"({source} + 1 + pmod(xxhash64(id, 'target'), {n - 1})) % {n}"
    endpoints = explode_projections(
        ("pair", "side", "position"), ("id", "false", source), ("id", "true", target)
    )
    return (
        vertex_degrees.rows.sparkSession.range(n_pairs)
        .select(endpoints)
        .join(add_group_position(vertex_degrees.rows, [], ["id"]), "position")
        .selectExpr(
            "pair", "id", "side", "degree", f"{_FRONT} AS state", "1D AS n_paths"
        )
        .withColumn("path", array_repeat("id", 0))
    )


def _sample_path(path: str, weight: str) -> Column:
    """Sample one path per group with probability proportional to ``weight``, using exponential random keys."""
    uniform = f"(shiftrightunsigned(xxhash64(pair, id, {path}), 11) + 0.5D) / {2**53}"
    return expr(f"min_by({path}, -ln({uniform}) / {weight})")


def _expand_frontier(searches: DataFrame, send: MessageFn) -> DataFrame:
    """Expand each active pair's cheaper frontier by one hop. Drop pairs whose searches have met or are exhausted."""
    source_cost, target_cost = (
        f"sum(degree) FILTER (WHERE state = {_FRONT} AND {side})"
        for side in ("!side", "side")
    )
    pair_status = searches.groupBy("pair").agg(
        expr(f"{target_cost} < {source_cost} AS turn"),
        expr(
            f"{source_cost} > 0 AND {target_cost} > 0 AND max(state) != {_MET} AS open"
        ),
    )
    # Safe to broadcast: at most one row per pair, and the number of pairs is fixed by the error bound.
    active = searches.join(broadcast(pair_status), "pair", "left").filter(
        "coalesce(open, false)"
    )

    frontier = active.filter(f"side <=> turn AND state = {_FRONT}")
    messages = send(
        frontier.selectExpr(
            "pair", "id", "turn", "n_paths AS n_arriving", "path AS arriving"
        )
    )
    merged = (
        union_by_name(active, messages)
        .groupBy("pair", "id", "turn", "degree")
        .agg(
            *(
                any_value(name, True).alias(name)
                for name in ("side", "state", "n_paths", "path")
            ),
            F.sum("n_arriving").alias("n_arriving"),
            _sample_path("arriving", "n_arriving").alias("arriving"),
        )
    )
    # In an undirected graph, a frontier can only revisit its own level or the previous one.
    is_unvisited = "side IS NULL"
    has_met = "side != turn AND n_arriving IS NOT NULL"
    return merged.filter(
        f"{is_unvisited} OR side != turn OR state = {_FRONT}"
    ).selectExpr(
        "pair",
        "id",
        "coalesce(side, turn) AS side",
        "degree",
        f"CASE WHEN {is_unvisited} THEN {_FRONT} WHEN {has_met} THEN {_MET} WHEN side = turn THEN {_BEHIND} ELSE state END state",
        f"CASE WHEN {is_unvisited} THEN n_arriving WHEN {has_met} THEN n_arriving * n_paths ELSE n_paths END n_paths",
        f"CASE WHEN {is_unvisited} THEN array_append(arriving, id) WHEN {has_met} THEN arriving || path ELSE path END path",
    )
