"""Pure-Python reference implementations of the graph and fitting algorithms."""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict


def haversine_metres(origin, destination):
    (lat1, lon1), (lat2, lon2) = (
        map(math.radians, point) for point in (origin, destination)
    )
    sin_half_dlat = math.sin((lat2 - lat1) / 2)
    sin_half_dlon = math.sin((lon2 - lon1) / 2)
    half_chord = math.sqrt(
        sin_half_dlat**2 + math.cos(lat1) * math.cos(lat2) * sin_half_dlon**2
    )
    return math.degrees(2 * math.asin(min(half_chord, 1))) * 111189.57696


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


def connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def shortest_paths(edges, source):
    distances, queue = {}, [(0, 0, source)]
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = (cost, hops)
            for src, dst, weight in edges:
                if src == node:
                    heapq.heappush(queue, (cost + weight, hops + 1, dst))
    return distances


def pagerank(weights, iterations=20):
    out_weights = Counter()
    for (src, _), weight in weights.items():
        out_weights[src] += weight
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(iterations):
        next_scores = dict.fromkeys(out_weights, 0.15 / len(out_weights))
        for (src, dst), weight in weights.items():
            next_scores[dst] += 0.85 * scores[src] * weight / out_weights[src]
        scores = next_scores
    return scores


def betweenness(links):
    neighbours = defaultdict(set)
    for src, dst in links:
        neighbours[src].add(dst)
    path_stats = {}
    for source in neighbours:
        frontier, distance = {source: 1}, 0
        while frontier:
            path_stats |= {
                (source, node): (distance, path_count)
                for node, path_count in frontier.items()
            }
            next_frontier = Counter()
            for node, path_count in frontier.items():
                next_frontier.update(
                    {
                        nbr: path_count
                        for nbr in neighbours[node]
                        if (source, nbr) not in path_stats
                    }
                )
            frontier, distance = next_frontier, distance + 1

    scores = dict.fromkeys(neighbours, 0.0)
    for (source, target), (distance, path_count) in path_stats.items():
        for node in neighbours.keys() - {source, target}:
            if (source, node) in path_stats:
                (dist_in, count_in), (dist_out, count_out) = (
                    path_stats[source, node],
                    path_stats[node, target],
                )
                scores[node] += (
                    (dist_in + dist_out == distance) * count_in * count_out / path_count
                )
    return {
        node: score / len(scores) / (len(scores) - 1) for node, score in scores.items()
    }


def balance_matrix(cells, row_targets, column_targets, iterations=20):
    for axis, targets in [(0, row_targets), (1, column_targets)] * iterations:
        marginals = Counter()
        for index, value in cells.items():
            marginals[index[axis]] += value
        cells = {
            index: value
            and value * targets.get(index[axis], 0.0) / marginals[index[axis]]
            for index, value in cells.items()
        }
    return cells
