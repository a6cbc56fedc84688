"""Connected and strongly connected components of the call graph."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from callweave.functions.times import SECONDS_PER_DAY, seconds_between
from callweave.operators.call_graph import CLEAN, FLAGGED, call_arcs, two_way
from callweave.operators.iteration import messenger, run_until_converged, add_self_loops
from callweave.operators.network import Network, union_by_name, to_undirected_edges
from callweave.operators.skew import Lookup, lookup_join
from callweave.sources.scratch import Stored, materialize, store

_HOPS_PER_CONTRACTION = 4
_POINTER_JUMP_INTERVAL = 4


def _pick_random_vertex(vertex: Column | str, seed: int) -> Column:
    """Return the group's first vertex in a pseudo-random order determined by ``seed``."""
    return min_by(vertex, when(isnotnull(vertex), xxhash64(lit(seed), vertex)))


def connected_components(network: Network, vertices: DataFrame) -> DataFrame:
    """Return ``(id, component, component_size)`` for ``vertices``, which must include every edge endpoint.

    Each component is identified by its smallest vertex id.
    """
    return _assign_component_ids(vertices, _contract_graph(network))


def with_representatives(network: Network, vertices: DataFrame) -> Stored:
    """Add ``leader``, an arbitrary component representative. This is cheaper than finding the smallest id."""
    return resolve_merges(vertices, _contract_graph(network))


def _contract_graph(network: Network) -> list[Stored]:
    """Merge vertices into nearby representatives until no edges remain, and return each pass's ``(id, leader)``.

    Representatives are chosen at random, so every pass shrinks any graph by a constant factor, and even a long
    chain takes a logarithmic number of passes (Boegeholz, Brand and Todor, "In-database connected
    component analysis", 2020).
    """
    merges = []
    while network.max_edges != 0:
        merges.append(store(_pick_local_representatives(network, seed=len(merges))))
        network = Network.build(
            to_undirected_edges(
                network.with_ends(merges[-1].rows), "leader_a", "leader_b"
            )
        )
    return merges


def _pick_local_representatives(network: Network, seed: int) -> DataFrame:
    vertices = network.vertices()
    arcs = add_self_loops(network.arcs().select("id", "other"), vertices).drop("own")
    representatives = arcs.groupBy("id").agg(
        _pick_random_vertex("other", seed).alias("leader")
    )
    for _ in range(_HOPS_PER_CONTRACTION - 1):
        messages = network.hubs.join(arcs, representatives, "id")
        representatives = messages.groupBy(col("other").alias("id")).agg(
            _pick_random_vertex("leader", seed).alias("leader")
        )
    return representatives


def resolve_merges(vertices: DataFrame, merges: Sequence[Stored]) -> Stored:
    """Add each vertex's final ``leader`` by composing ``(id, leader)`` merges, starting with the last and smallest."""
    resolved = None
    for merge in reversed(merges):
        if resolved is not None:
            next_leaders = resolved.select(
                col("id").alias("leader"), col("leader").alias("next")
            )
            merged = lookup_join(
                merge.rows, next_leaders, "leader", "left", merge.n_rows
            )
            resolved = merged.select("id", coalesce("next", "leader").alias("leader"))
        else:
            resolved = merge.rows.select("id", "leader")
    if resolved is None:
        return store(vertices.withColumn("leader", col("id")))
    return store(
        vertices.join(resolved, "id", "left").withColumn(
            "leader", coalesce("leader", "id")
        )
    )


def _assign_component_ids(vertices: DataFrame, merges: Sequence[Stored]) -> DataFrame:
    members = resolve_merges(vertices.select("id"), merges)
    components = members.rows.groupBy("leader").agg(
        F.min("id").alias("component"), count("*").alias("component_size")
    )
    return lookup_join(members.rows, components, "leader", n_rows=members.n_rows).drop(
        "leader"
    )


def strongly_connected_components(network: Network, vertices: DataFrame) -> DataFrame:
    """Return the strongly connected components of two-way edges, with the same schema as ``connected_components``.

    Phones that call each other are merged first, which resolves most of a call graph. Each remaining vertex
    is labelled with a random vertex that reaches it and one that it reaches. If both labels are the same vertex,
    it belongs to that vertex's component. Neighbours with different labels cannot share a component, so their
    edge is dropped.
    """
    reciprocal = network.with_edges(
        network.edges.dropna(subset=["calls_ab", "calls_ba"])
    )
    merges = [resolve_merges(vertices.select("id"), _contract_graph(reciprocal))]
    calls = call_arcs(network.edges).filter("calls_out IS NOT NULL")
    contracted_arcs = network.hubs.attach(calls, merges[0].rows, "id", "other").select(
        "leader_id", "leader_other", "calls_out"
    )
    network = Network.build(two_way(contracted_arcs.toDF("src", "dst", "total_num")))
    assignments = []
    while (network := _trim_sources_and_sinks(network)).max_edges:
        reachability = _propagate_forward_backward(network, seed=len(assignments))
        assignments.append(
            reachability.filter("upstream = downstream").selectExpr(
                "id", "upstream AS leader"
            )
        )
        unresolved_edges = network.with_ends(
            reachability.filter("upstream != downstream")
        )
        same_label_edges = unresolved_edges.filter(
            "upstream_a = upstream_b AND downstream_a = downstream_b"
        )
        network = network.stored_view(same_label_edges.select(*network.edges.columns))
    if assignments:
        merges.append(store(union_by_name(*assignments)))
    return _assign_component_ids(merges[0].rows, merges)


def _trim_sources_and_sinks(network: Network) -> Network:
    """Drop sources and sinks, which cannot be on a cycle, repeating while each pass at least halves the edge count."""
    while network.max_edges:
        min_degrees = (
            call_arcs(network.edges)
            .groupBy("id")
            .agg(least(count("calls_out"), count("calls_in")).alias("n"))
        )
        previous_max_edges = network.max_edges
        network = network.induced(min_degrees.filter(col("n") > 0))
        if network.max_edges > previous_max_edges / 2:
            break
    return network


def _propagate_forward_backward(network: Network, seed: int) -> DataFrame:
    vertices = network.vertices()
    is_self_loop = col("own")
    with messenger(network, add_self_loops(call_arcs(network.edges), vertices)) as send:

        def step(state: DataFrame, iteration: int) -> DataFrame:
            if (
                iteration > 2 * _POINTER_JUMP_INTERVAL
                and iteration % _POINTER_JUMP_INTERVAL == 1
            ):
                state = _apply_pointer_jumping(state, 2 * network.max_edges)
            new_labels = {
                direction: _pick_random_vertex(
                    when(is_self_loop | col(calls_col).isNotNull(), col(direction)),
                    seed,
                )
                for direction, calls_col in (
                    ("upstream", "calls_out"),
                    ("downstream", "calls_in"),
                )
            }
            upstream_changed, downstream_changed = (
                label != F.max(when(is_self_loop, col(direction)))
                for direction, label in new_labels.items()
            )
            label_cols = [
                label.alias(direction) for direction, label in new_labels.items()
            ]
            return (
                send(state)
                .groupBy("id")
                .agg(
                    *label_cols,
                    (upstream_changed | downstream_changed).alias("changed"),
                )
            )

        initial_state = vertices.withColumns(
            {"upstream": col("id"), "downstream": col("id")}
        )
        return run_until_converged(initial_state, step, _POINTER_JUMP_INTERVAL)


def _apply_pointer_jumping(state: DataFrame, max_rows: int) -> DataFrame:
    """Replace each label with the label of the vertex it points to, to avoid traversing long cycles hop by hop."""
    updated = state
    for direction in ("upstream", "downstream"):
        next_labels = state.select(
            col("id").alias(direction), col(direction).alias("further")
        )
        updated = (
            lookup_join(updated, next_labels, direction, n_rows=max_rows)
            .drop(direction)
            .withColumnRenamed("further", direction)
        )
    return updated


def find_flagged_rings(
    network: Network, labels: DataFrame, min_members: int = 3
) -> DataFrame:
    """Return components of flagged members, with density and the count of clean members adjacent to two or more."""
    labels = materialize(labels)
    flagged = labels.filter(col("label") == FLAGGED)
    components = connected_components(network.induced(flagged), flagged)
    members = components.filter(col("component_size") >= min_members)
    member_arcs = network.hubs.attach(
        network.hubs.join(network.arcs(), members, "id"), labels, "other"
    )
    neighbours = member_arcs.groupBy(
        "component", "component_size", "other", "label_other"
    ).agg(count("*").alias("n_ties"))
    rings = neighbours.groupBy(
        col("component").alias("ring"), col("component_size").alias("n_members")
    ).agg(
        (F.sum(when(col("label_other") == FLAGGED, col("n_ties"))) / 2)
        .cast("bigint")
        .alias("n_edges"),
        count_if((col("label_other") == CLEAN) & (col("n_ties") >= 2)).alias(
            "n_suspects"
        ),
    )
    density = 2 * col("n_edges") / col("n_members") / (col("n_members") - 1)
    return rings.select(
        "ring", "n_members", "n_edges", density.alias("density"), "n_suspects"
    )


def registration_waves(
    network: Network, events: DataFrame, max_gap_days: int = 3, min_members: int = 3
) -> DataFrame:
    """Find groups of members connected by edges whose endpoints first registered at most ``max_gap_days`` apart.

    People who know each other and sign up together may have been recruited together. ``events`` holds
    the earliest ``registered_at`` and ``flagged_at`` per ``id``. Each wave is identified by its smallest id.
    """
    members = Lookup.of(events.dropna(subset="registered_at"))
    gap_seconds = F.abs(seconds_between("registered_at_a", "registered_at_b"))
    wave_edges = members.attach(network.edges, "a", "b", hot=network.hubs).filter(
        gap_seconds <= max_gap_days * SECONDS_PER_DAY
    )
    subgraph = network.stored_view(wave_edges.select("a", "b"))
    components = connected_components(subgraph, subgraph.vertices()).filter(
        col("component_size") >= min_members
    )
    return (
        components.join(members.rows, "id")
        .groupBy(col("component").alias("wave"))
        .agg(
            count("*").alias("n_members"),
            F.min("registered_at").alias("first_registered"),
            F.max("registered_at").alias("last_registered"),
            count("flagged_at").alias("n_flagged"),
        )
    )
