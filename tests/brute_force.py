"""Brute-force reference implementations of the graph metrics in plain Python."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

Neighbours = Mapping[int, set[int]]
Edge = tuple[int, int]


def build_adjacency(edges: Iterable[Edge]) -> dict[int, set[int]]:
    """Map each vertex to its neighbours, treating edges as undirected."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    return dict(neighbours)


def bfs_distances(neighbours: Neighbours, source: int) -> dict[int, int]:
    """Return the hop count to each reachable vertex, nearest first."""
    hops, queue = {source: 0}, [source]
    for vertex in queue:
        for neighbour in neighbours.get(vertex, ()):
            if neighbour not in hops:
                hops[neighbour] = hops[vertex] + 1
                queue.append(neighbour)
    return hops


def connected_components(
    neighbours: Neighbours, min_size: int = 1
) -> dict[int, set[int]]:
    """Return connected components with at least ``min_size`` vertices, keyed by their smallest vertex."""
    components, visited = {}, set()
    for vertex in sorted(neighbours):
        if vertex not in visited:
            components[vertex] = set(bfs_distances(neighbours, vertex))
            visited |= components[vertex]
    return {
        component_id: members
        for component_id, members in components.items()
        if len(members) >= min_size
    }


def maximal_cliques(neighbours: Neighbours) -> list[list[int]]:
    """Enumerate cliques by adding vertices in ascending order, and return those with no common neighbour."""
    cliques = [([vertex], adjacent) for vertex, adjacent in neighbours.items()]
    for members, common in cliques:
        cliques += [
            ([*members, vertex], common & neighbours[vertex])
            for vertex in common
            if vertex > members[-1]
        ]
    return [members for members, common in cliques if not common]


def strong_components(
    vertices: Iterable[int], edges: Iterable[Edge]
) -> list[tuple[int, int, int]]:
    """Return each vertex with the minimum id and size of its strongly connected component."""
    successors = defaultdict(set)
    for caller, receiver in edges:
        successors[caller].add(receiver)
    reachable = {vertex: bfs_distances(successors, vertex) for vertex in vertices}
    components = {
        vertex: [other for other in reachable[vertex] if vertex in reachable[other]]
        for vertex in reachable
    }
    return [
        (vertex, min(members), len(members)) for vertex, members in components.items()
    ]


def pagerank(edges: list[Edge], damping: float = 0.85) -> dict[int, float]:
    """Compute PageRank by power iteration, running well past convergence."""
    out_degrees = Counter(caller for caller, _ in edges)
    vertices = list(build_adjacency(edges))
    ranks = {vertex: 1 / len(vertices) for vertex in vertices}
    for _ in range(120):
        dangling_mass = sum(
            rank for vertex, rank in ranks.items() if vertex not in out_degrees
        )
        next_ranks = {
            vertex: (1 - damping + damping * dangling_mass) / len(vertices)
            for vertex in vertices
        }
        for caller, receiver in edges:
            next_ranks[receiver] += damping * ranks[caller] / out_degrees[caller]
        ranks = next_ranks
    return ranks


def core_numbers(neighbours: Neighbours) -> dict[int, int]:
    """Compute core numbers by repeatedly removing vertices of degree below k, for increasing k."""
    cores, remaining, k = {}, set(neighbours), 1
    while remaining:
        cores |= dict.fromkeys(remaining, k)
        k += 1
        while low_degree := {
            vertex for vertex in remaining if len(neighbours[vertex] & remaining) < k
        }:
            remaining -= low_degree
    return cores


def truss(edges: list[Edge], min_support: int = 2) -> dict[Edge, int]:
    """Repeatedly drop edges in fewer than ``min_support`` triangles; return the rest with their triangle counts."""
    while True:
        neighbours = build_adjacency(edges)
        support = {(a, b): len(neighbours[a] & neighbours[b]) for a, b in edges}
        edges = [edge for edge in edges if support[edge] >= min_support]
        if len(edges) == len(support):
            return support


def count_pairs_within_hops(neighbours: Neighbours, max_hops: int) -> dict[int, int]:
    """Count the ordered pairs of distinct vertices within each distance up to ``max_hops``."""
    reachable_masks = {vertex: 1 << index for index, vertex in enumerate(neighbours)}
    pair_counts = {}
    for hops in range(1, max_hops + 1):
        previous_masks = dict(reachable_masks)
        for vertex, adjacent in neighbours.items():
            for neighbour in adjacent:
                reachable_masks[vertex] |= previous_masks[neighbour]
        pair_counts[hops] = sum(
            mask.bit_count() - 1 for mask in reachable_masks.values()
        )
    return pair_counts


def betweenness(vertices: list[int], neighbours: Neighbours) -> dict[int, float]:
    """Compute betweenness centrality, normalized by the number of ordered vertex pairs."""
    centrality = dict.fromkeys(vertices, 0.0)
    for source in neighbours:
        hops = bfs_distances(neighbours, source)
        predecessors = {
            vertex: [u for u in neighbours[vertex] if hops[u] < hops[vertex]]
            for vertex in list(hops)[1:]
        }
        path_counts, dependency = {source: 1}, defaultdict(float)
        for vertex, parents in predecessors.items():
            path_counts[vertex] = sum(path_counts[parent] for parent in parents)
        for vertex, parents in reversed(predecessors.items()):
            centrality[vertex] += (
                dependency[vertex] / len(vertices) / (len(vertices) - 1)
            )
            for parent in parents:
                dependency[parent] += (
                    path_counts[parent] / path_counts[vertex] * (1 + dependency[vertex])
                )
    return centrality


def modularity(
    weighted_edges: list[tuple[int, int, float]], community: Mapping[int, int]
) -> float:
    """Compute the fraction of edge weight within communities minus the fraction expected at random."""
    total_weight = sum(weight for *_, weight in weighted_edges)
    volumes = Counter()
    for a, b, weight in weighted_edges:
        volumes[community[a]] += weight
        volumes[community[b]] += weight
    internal_weight = sum(
        weight for a, b, weight in weighted_edges if community[a] == community[b]
    )
    return internal_weight / total_weight - sum(
        (volume / 2 / total_weight) ** 2 for volume in volumes.values()
    )


def area_under_curve(labels_and_scores: list[tuple[bool, float]]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    positives = [score for label, score in labels_and_scores if label]
    negatives = sorted(score for label, score in labels_and_scores if not label)
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    return u_statistic / len(positives) / len(negatives)
