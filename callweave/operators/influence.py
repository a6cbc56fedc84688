"""Centrality and risk propagation over the call network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from callweave.functions.columns import coalesce_false, coalesce_zero
from callweave.operators.call_graph import FLAGGED, call_arcs, with_labels
from callweave.operators.contacts import as_vertices, first_calls
from callweave.operators.iteration import (
    messenger,
    run_iterations,
    run_until_converged,
    add_self_loops,
)
from callweave.operators.network import Network, union_by_name
from callweave.sources.scratch import materialize, read_scratch_tables, store

_STEPS_PER_CHECK = 6


def pagerank(
    network: Network, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute ``(id, pagerank)`` along the direction of calls, with a relative error of at most ``tolerance``.

    The rank of dangling vertices (phones with no outgoing calls) is redistributed uniformly, so it only
    scales the solution. It is therefore enough to solve ``x = 1 + damping * inflow(x)`` and normalize.
    If no value increases by more than ``p + q * x / (k + 1)`` in iteration k, the relative error is at most
    ``p + q``. Dangling vertices propagate no rank, so they are only included in the final step.
    """
    arcs = call_arcs(network.edges)
    degrees = arcs.groupBy("id").agg(
        count("calls_out").alias("out_degree"), count("calls_in").alias("in_degree")
    )
    callers = materialize(degrees.filter("out_degree > 0"))
    outgoing_arcs = network.hubs.join(
        arcs.filter("calls_out IS NOT NULL"), callers, "id"
    )
    transitions = outgoing_arcs.select(
        "id", "other", (damping / col("out_degree")).alias("share")
    )
    rank = 1 + coalesce_zero(F.sum(col("share") * col("value")))
    delta = rank - F.max(when(col("own"), col("value")))

    caller_transitions = network.hubs.attach(
        transitions, callers, "other", how="left_semi"
    )
    with messenger(
        network, add_self_loops(caller_transitions, callers.select("id", "in_degree"))
    ) as send:

        def step(state: DataFrame, iteration: int) -> DataFrame:
            changed = (
                delta > rank * (0.1 * tolerance / (iteration + 1)) + 0.9 * tolerance
            )
            # Between convergence checks, self-loops are only needed to keep phones with no incoming calls in the state.
            messages = (
                send(state).filter("NOT own OR in_degree = 0")
                if iteration % _STEPS_PER_CHECK
                else send(state)
            )
            return messages.groupBy("id").agg(
                rank.alias("value"), changed.alias("changed")
            )

        converged = run_until_converged(
            callers.selectExpr("id", "1D AS value"), step, _STEPS_PER_CHECK
        )

    inflow = network.hubs.join(transitions, converged, "id").selectExpr(
        "other AS id", "share", "value"
    )
    ranks = store(
        union_by_name(inflow, callers).groupBy("id").agg(rank.alias("value")),
        total=F.sum("value"),
    )
    return ranks.rows.select(
        "id", (col("value") / lit(ranks.metrics["total"])).alias("pagerank")
    )


def propagate_risk(
    network: Network, labels: DataFrame, damping: float = 0.85, n_iterations: int = 10
) -> DataFrame:
    """Return ``(id, label, risk)``: 1 for flagged members, otherwise the damped weighted mean of neighbours' risk."""
    strengths = network.arcs().groupBy("id").agg(F.sum("weight").alias("strength"))
    vertices = materialize(with_labels(strengths, labels))
    flagged = vertices.filter(col("label") == FLAGGED).select("id")
    to_unflagged = network.hubs.attach(
        network.arcs(), vertices.filter(col("label") != FLAGGED), "other"
    )
    weights = to_unflagged.select(
        "id", "other", (damping * col("weight") / col("strength_other")).alias("share")
    )
    # Flagged members only receive their own value. Vertices that risk has not reached need no state row.
    with messenger(
        network, add_self_loops(weights, flagged.withColumn("share", lit(1.0)))
    ) as send:
        risk = F.sum(col("share") * col("risk")).alias("risk")
        seeds = flagged.withColumn("risk", lit(1.0))
        risks = run_iterations(
            seeds, lambda state, _: send(state).groupBy("id").agg(risk), n_iterations
        )
    return vertices.join(risks, "id", "left").select(
        "id", "label", coalesce_zero("risk").alias("risk")
    )


def find_nearest_sources(network: Network, sources: DataFrame) -> DataFrame:
    """Return each vertex's nearest source as ``(id, hops, nearest)``, with nulls if no source is reachable.

    Runs a multi-source breadth-first search, breaking ties by smallest id. A neighbour of the frontier is
    unvisited unless it is in the current or previous level, so the search never rereads older levels.
    """
    vertices = network.vertices()
    seeds = vertices.join(sources, "id", "left_semi").select(
        "id", lit(0).alias("hops"), col("id").alias("nearest")
    )
    levels = [store(seeds)]
    with messenger(network, network.arcs().select("id", "other")) as send:
        while levels[-1].n_rows:
            hops = len(levels)
            reached = (
                send(levels[-1].rows)
                .withColumn("hops", lit(hops))
                .unionByName(read_scratch_tables(levels[-2:]))
            )
            nearest = reached.groupBy("id").agg(
                F.min("hops").alias("hops"), F.min("nearest").alias("nearest")
            )
            levels.append(store(nearest.filter(col("hops") == hops)))
    return vertices.join(read_scratch_tables(levels), "id", "left")


def compute_time_ordered_exposure(
    relation: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return ``(phone, exposed_at, by_listing)``: the earliest arrival along a time-ordered path from a flagged phone.

    Paths follow first calls in strictly increasing time. ``listings`` contains each phone's earliest ``flagged_at``.
    Every first call of a pair is considered, since the earliest one may precede the exposure.
    """
    network = Network.build(
        first_calls(relation).withColumnRenamed("since", "at").dropna().distinct()
    )
    flagged = materialize(as_vertices(listings))
    phones = network.arcs().select("id").union(flagged.select("id")).distinct()
    with messenger(network, add_self_loops(network.arcs(), phones)) as send:
        is_self = col("own")
        exposed_at = col("exposed_at")
        propagates = is_self | (col("changed") & (col("at") > exposed_at))
        earliest = F.min(coalesce("at", exposed_at))
        updates = earliest.alias("exposed_at"), (
            ~earliest.eqNullSafe(F.min(when(is_self, exposed_at)))
        ).alias("changed")
        seeds = flagged.select(
            "id", col("flagged_at").alias("exposed_at"), lit(True).alias("changed")
        )
        exposed = run_until_converged(
            seeds,
            lambda state, _: send(state).filter(propagates).groupBy("id").agg(*updates),
        )
    by_listing = coalesce_false(col("flagged_at") == exposed_at).alias("by_listing")
    return exposed.join(flagged, "id", "left").select(
        col("id").alias("phone"), exposed_at, by_listing
    )
