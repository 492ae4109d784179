"""Brute-force reference implementations of the graph algorithms, on sets of ``(node, member)`` edges."""

from collections import Counter

import numpy as np


def shortest_path_lengths(edges: set[tuple], source) -> dict:
    distances, frontier, distance = {}, {source}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, distance)
        members = {
            member for node, member in edges if node in frontier and member is not None
        }
        frontier, distance = {
            node for node, member in edges if member in members
        } - distances.keys(), distance + 1
    return distances


def components(edges: set[tuple]) -> dict:
    component_ids = {}
    for node in sorted({node for node, _ in edges}):
        if node not in component_ids:
            component_ids |= dict.fromkeys(shortest_path_lengths(edges, node), node)
    return component_ids


def core(edges: set[tuple], min_members: int, min_nodes: int) -> set[tuple]:
    node_degrees = Counter(node for node, _ in edges)
    member_degrees = Counter(member for _, member in edges)
    remaining = {
        edge
        for edge in edges
        if node_degrees[edge[0]] >= min_members and member_degrees[edge[1]] >= min_nodes
    }
    return edges if remaining == edges else core(remaining, min_members, min_nodes)


def exact_pagerank(weights: dict[tuple, int], damping: float = 0.85) -> dict:
    """Solve for the stationary distribution over nodes and members, and return node ranks normalized to mean 1."""
    nodes, members = (sorted({edge[side] for edge in weights}) for side in (0, 1))
    adjacency = np.zeros((len(nodes) + len(members),) * 2)
    for (node, member), weight in weights.items():
        adjacency[nodes.index(node), len(nodes) + members.index(member)] = weight
    adjacency += adjacency.T
    restart_vector = np.arange(len(adjacency)) < len(nodes)
    ranks = np.linalg.solve(
        np.eye(len(adjacency)) - damping * adjacency / adjacency.sum(axis=0),
        restart_vector,
    )[: len(nodes)]
    return dict(zip(nodes, ranks / ranks.mean()))
