"""Brute-force reference implementations of the graph algorithms, and small test graphs."""

import hashlib
import random
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import pairwise

Edges = Iterable[tuple[str, str]]

EDGE_CASE_NAMES = [
    *("NA", "null", " a", "a ", "A"),
    *("\N{LATIN SMALL LETTER E WITH ACUTE}", "e\N{COMBINING ACUTE ACCENT}"),
    *("\N{HALFWIDTH WHITE CIRCLE}", "\N{GRINNING FACE}"),
    *('q"t', "b\\s", "x,y"),
]


def md5_mod(key: str, modulus: int) -> int:
    return int.from_bytes(hashlib.md5(key.encode()).digest(), "big") % modulus


def make_edge_case_graph(
    seed: int = 0, size: int = 40, links: int = 70
) -> set[tuple[str, str]]:
    """Build a random graph with edge-case names, a cycle, a chain, an isolated edge, self-loops."""
    rng = random.Random(seed)
    names = EDGE_CASE_NAMES + [f"p{i}" for i in range(size)]
    edges = {(rng.choice(names), rng.choice(names)) for _ in range(links)}
    edges |= {(dst, src) for src, dst in rng.sample(sorted(edges), links // 8)}
    edges |= set(pairwise(["p0", "r1", "r2", "r3", "r1"]))
    edges |= set(pairwise(["p1", "c1", "c2", "c3", "c4", "c5"]))
    edges |= {(name, name) for name in ("alone", "p2", "sink")}
    return edges | {("i1", "i2"), ("p3", "sink")}


def make_hub_graph(seed: int = 0) -> set[tuple[str, str]]:
    """Build a skewed edge-case graph: one source and one target each have a third of all edges."""
    edges = make_edge_case_graph(seed, links=45)
    edges |= {
        edge for page in get_nodes(edges) for edge in (("index", page), (page, "home"))
    }
    return edges | set(pairwise(["index", "pit1", "pit2", "pit1"]))


def get_nodes(edges: Edges) -> set[str]:
    return {node for edge in edges for node in edge}


def build_adjacency_sets(edges: Edges) -> dict[str, set[str]]:
    adjacency = {node: set() for node in get_nodes(edges)}
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def build_undirected_adjacency(edges: Edges) -> dict[str, set[str]]:
    adjacency = build_adjacency_sets(set(edges) | {(dst, src) for src, dst in edges})
    return {node: neighbours - {node} for node, neighbours in adjacency.items()}


def pagerank(
    edges: Edges, iterations: int = 10, damping: float = 0.85, start=None, entry=None
):
    adjacency = build_adjacency_sets(edges)
    entry = {node: 1.0 if entry is None else entry.get(node, 0.0) for node in adjacency}
    ranks = {node: (start or {}).get(node, entry[node]) for node in adjacency}
    for _ in range(iterations):
        contribs = defaultdict(float)
        for src, dst in edges:
            contribs[dst] += ranks[src] / len(adjacency[src])
        ranks = {
            node: (1 - damping) * entry[node] + damping * contribs[node]
            for node in adjacency
        }
    return ranks


def sort_nodes_by_rank(ranks: dict[str, float]) -> list[str]:
    return sorted(ranks, key=lambda node: (-round(ranks[node], 9), node))


def shortest_path_lengths(
    adjacency: dict[str, set[str]], source: str
) -> dict[str, int]:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for target in adjacency[node].difference(distances):
            distances[target] = distances[node] + 1
            queue.append(target)
    return distances


def weakly_connected_components(edges: Edges) -> dict[str, set[str]]:
    adjacency = build_undirected_adjacency(edges)
    return {node: set(shortest_path_lengths(adjacency, node)) for node in adjacency}


def strongly_connected_components(edges: Edges) -> dict[str, set[str]]:
    adjacency = build_adjacency_sets(edges)
    reachable = {node: shortest_path_lengths(adjacency, node) for node in adjacency}
    return {
        node: {other for other in reachable[node] if node in reachable[other]}
        for node in adjacency
    }


def core_numbers(edges: Edges) -> dict[str, int]:
    remaining = build_undirected_adjacency(edges)
    cores = {}
    k = 0
    while remaining:
        node = min(remaining, key=lambda name: len(remaining[name]))
        cores[node] = k = max(k, len(remaining[node]))
        for neighbour in remaining.pop(node):
            remaining[neighbour].discard(node)
    return cores


def betweenness_by_path_enumeration(edges: Edges) -> dict[str, float]:
    """Compute betweenness by enumerating shortest paths, splitting one unit per node pair."""
    adjacency = build_adjacency_sets(edges)
    scores = dict.fromkeys(adjacency, 0.0)
    for source in adjacency:
        distances, paths = shortest_path_lengths(adjacency, source), [[source]]
        for path in paths:
            paths.extend(
                [*path, dst]
                for dst in adjacency[path[-1]]
                if distances[dst] == len(path)
            )
        path_counts = Counter(path[-1] for path in paths)
        for path in paths:
            for node in path[1:-1]:
                scores[node] += 1 / path_counts[path[-1]]
    return scores


def betweenness_by_path_counting(edges: Edges) -> dict[str, float]:
    """Compute betweenness with Brandes' algorithm, for graphs with too many paths to enumerate."""
    adjacency = build_adjacency_sets(edges)
    scores = dict.fromkeys(adjacency, 0.0)
    for source in adjacency:
        distances = shortest_path_lengths(adjacency, source)
        dag_edges = [
            (a, b)
            for a, depth in distances.items()
            for b in adjacency[a]
            if distances[b] > depth
        ]
        path_counts = Counter([source])
        dependency = defaultdict(float)
        for src, dst in dag_edges:
            path_counts[dst] += path_counts[src]
        for src, dst in reversed(dag_edges):
            dependency[src] += (
                path_counts[src] / path_counts[dst] * (1 + dependency[dst])
            )
        for node in dependency.keys() - {source}:
            scores[node] += dependency[node]
    return scores


def modularity(edges: Edges, community: dict[str, str]) -> float:
    internal_degree, volumes = 0, Counter()
    for node, neighbours in build_undirected_adjacency(edges).items():
        internal_degree += sum(
            community[neighbour] == community[node] for neighbour in neighbours
        )
        volumes[community[node]] += len(neighbours)
    total_degree = volumes.total()
    return (
        internal_degree / total_degree
        - sum(volume**2 for volume in volumes.values()) / total_degree**2
    )
