"""Maximal cliques: groups in which every pair of phones is connected.

Each clique is enumerated at its lowest-ranked vertex by degree, within that vertex's short adjacency list of
higher-ranked neighbours (Eppstein, Loeffler and Strash, "Listing all maximal cliques in sparse graphs in
near-optimal time", 2010). For each vertex, Spark gathers the edges within its list and the distinct subsets of the
list adjacent to a lower-ranked neighbour. A hub's list is almost empty, so little data is shuffled to it. Only the
search within each list runs in Python.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    explode,
    isnull,
    monotonically_increasing_id,
    size,
    sort_array,
    when,
)

from callweave.functions.columns import explode_projections, with_columns_no_pushdown
from callweave.operators.network import Network
from callweave.operators.skew import Lookup
from callweave.operators.triangles import UpwardLists, rank_edges
from callweave.sources.scratch import store

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CLIQUES_PER_BATCH = 10_000


def maximal_cliques(network: Network, min_size: int = 4) -> DataFrame:
    """Return each maximal clique of at least ``min_size`` vertices as ``members``, an ascending array of ids."""
    if min_size < 3:
        raise ValueError(
            f"cliques are grown from triangles, so min_size cannot be {min_size}"
        )
    adjacency_pairs = UpwardLists.build(
        rank_edges(network.edges, hubs=network.hubs)
    ).meetings()
    common_neighbours = with_columns_no_pushdown(
        adjacency_pairs, above=sort_array(array_intersect("ids_a", "ids_b"))
    )
    # Emit a row per endpoint: b is in a's adjacency list, while a is a lower-ranked neighbour whose id b does not need.
    endpoint_rows = common_neighbours.select(
        explode_projections(("lowest", "member"), ("a", "b"), ("b", "null")), "above"
    )
    candidates = endpoint_rows.filter(
        size("above") >= when(isnull("member"), min_size - 1).otherwise(1)
    ).distinct()

    def find_partition_cliques(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cliques = []
        for root, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("lowest"),
        ):
            for local_clique in _enumerate_local_cliques(rows):
                if len(local_clique) + 1 >= min_size:
                    cliques.append(sorted([root, *local_clique]))
                if len(cliques) == _CLIQUES_PER_BATCH:
                    yield pa.record_batch({"members": cliques})
                    cliques = []
        if cliques:
            yield pa.record_batch({"members": cliques})

    return (
        candidates.repartition("lowest")
        .sortWithinPartitions("lowest")
        .mapInArrow(find_partition_cliques, "members array<bigint>")
    )


def with_flagged_counts(cliques: DataFrame, flagged: DataFrame) -> DataFrame:
    """Add the clique size as ``n_members`` and the number of members in ``flagged`` as ``n_flagged``."""
    cliques_with_id = store(
        cliques.withColumn("clique", monotonically_increasing_id())
    ).rows
    memberships = cliques_with_id.select("clique", explode("members").alias("id"))
    counts = (
        Lookup.of(flagged.select("id"))
        .join(memberships, "id")
        .groupBy("clique")
        .count()
    )
    return cliques_with_id.join(counts, "clique", "left").selectExpr(
        "members",
        "bigint(size(members)) AS n_members",
        "coalesce(count, 0) AS n_flagged",
    )


def _enumerate_local_cliques(rows: Iterable[dict]) -> Iterator[list[int]]:
    """Yield the maximal cliques in one vertex's adjacency list, using Bron-Kerbosch with pivoting.

    Cliques that a lower-ranked neighbour could extend are excluded.
    """
    neighbours: dict[int, set[int]] = defaultdict(set)
    lower_ranked_neighbourhoods = []
    for row in rows:
        if row["member"] is None:
            lower_ranked_neighbourhoods.append(set(row["above"]))
            continue
        neighbours[row["member"]].update(row["above"])
        for neighbour in row["above"]:
            neighbours[neighbour].add(row["member"])

    stack = [([], set(neighbours), lower_ranked_neighbourhoods)]
    while stack:
        clique, candidates, excluded = stack.pop()
        if not candidates:
            if not excluded:
                yield clique
            continue
        pivot_neighbours = max(
            [*excluded, *map(neighbours.get, candidates)],
            key=lambda neighbourhood: len(neighbourhood & candidates),
        )
        for vertex in candidates - pivot_neighbours:
            next_excluded = [
                neighbourhood for neighbourhood in excluded if vertex in neighbourhood
            ]
            stack.append(
                ([*clique, vertex], candidates & neighbours[vertex], next_excluded)
            )
            candidates, excluded = candidates - {vertex}, [
                *excluded,
                neighbours[vertex],
            ]
