"""Message passing and checkpointing for iterative graph algorithms."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, lit

from callweave.operators.network import Network
from callweave.sources.scratch import Stored, store

MessageFn = Callable[[DataFrame], DataFrame]
StepFn = Callable[[DataFrame, int], DataFrame]

_ARCS_PER_TASK = 25_000


def add_self_loops(arcs: DataFrame, vertices: DataFrame) -> DataFrame:
    """Add a self-loop for every vertex, marked by the ``own`` column.

    Each vertex then receives its own state as a message. An iteration needs no second join to look up the
    previous state and reads it only once, so several iterations can be chained in one query plan.
    """
    self_loops = vertices.withColumns({"other": col("id"), "own": lit(True)})
    return arcs.withColumn("own", lit(False)).unionByName(
        self_loops, allowMissingColumns=True
    )


@contextmanager
def messenger(network: Network, arcs: DataFrame) -> Iterator[MessageFn]:
    """Yield a function that sends vertex state ``(id, ...)`` along the ``arcs (id, other, ...)`` of a network.

    The function returns one row per arc with the receiver as ``id``, the arc's attributes and the sender's state.
    The arcs are shuffled and sorted only once, and hub keys are salted to spread them across partitions.
    """
    keys = network.hubs.salted("id")
    salted_arcs = network.hubs.scatter(arcs, "id")
    n_partitions = (
        math.inf
        if network.max_edges is None
        else 2 * network.max_edges // _ARCS_PER_TASK + 1
    )
    is_small = n_partitions < int(
        arcs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned_arcs = (
        salted_arcs.repartition(n_partitions, *keys)
        if is_small
        else salted_arcs.repartition(*keys)
    )
    cached_arcs = partitioned_arcs.sortWithinPartitions(*keys).persist()

    def send(state: DataFrame) -> DataFrame:
        return (
            cached_arcs.join(network.hubs.replicate(state, "id"), keys)
            .drop(*keys)
            .withColumnRenamed("other", "id")
        )

    try:
        yield send
    finally:
        cached_arcs.unpersist()


def iterate_with_checkpoints(
    state: DataFrame,
    step: StepFn,
    steps_per_table: int = 4,
    times: int | None = None,
    **metrics: Column,
) -> Iterator[Stored]:
    """Apply ``step(state, iteration)`` repeatedly, yielding a checkpoint every ``steps_per_table`` iterations.

    Runs ``times`` iterations, or indefinitely if None. Each checkpoint stores the state with its ``metrics``,
    which truncates the lineage, and is discarded once the next one is written.
    """
    iterations = islice(count(1), times)
    previous = None
    while batch := list(islice(iterations, steps_per_table)):
        for iteration in batch:
            state = step(state, iteration)
        checkpoint = store(state, **metrics)
        if previous:
            previous.discard()
        yield checkpoint
        state, previous = checkpoint.rows, checkpoint


def run_iterations(
    state: DataFrame, step: StepFn, times: int, steps_per_table: int = 5
) -> DataFrame:
    """Apply ``step(state, iteration)`` a fixed number of times."""
    for checkpoint in iterate_with_checkpoints(state, step, steps_per_table, times):
        state = checkpoint.rows
    return state


def run_until_converged(
    state: DataFrame, step: StepFn, steps_per_table: int = 4
) -> DataFrame:
    """Apply ``step(state, iteration)`` until no row is marked ``changed``. There is no iteration limit."""
    checkpoints = iterate_with_checkpoints(
        state, step, steps_per_table, changed=bool_or("changed")
    )
    return next(
        checkpoint for checkpoint in checkpoints if not checkpoint.metrics["changed"]
    ).rows.drop("changed")
