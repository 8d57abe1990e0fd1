"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from collections import Counter, defaultdict

import numpy as np

Weights = dict[tuple[int, int], int]


def neighbors(weights: Weights) -> dict[int, Counter]:
    """Build an undirected adjacency map of accounts, summing the edge weights in both directions."""
    adjacency = defaultdict(Counter)
    for (src, dst), weight in weights.items():
        adjacency[src][dst] += weight
        adjacency[dst][src] += weight
    return adjacency


def core_numbers(weights: Weights) -> list[tuple[int, int, int]]:
    """Compute (account, degree, core number) rows by repeatedly removing the account with the lowest degree."""
    adjacency = neighbors(weights)
    remaining_degrees = {account: len(edges) for account, edges in adjacency.items()}
    core = 0
    result = []
    while remaining_degrees:
        account = min(remaining_degrees, key=remaining_degrees.get)
        core = max(core, remaining_degrees.pop(account))
        result.append((account, len(adjacency[account]), core))
        for neighbor in adjacency[account].keys() & remaining_degrees.keys():
            remaining_degrees[neighbor] -= 1
    return result


def modularity(weights: Weights, community: dict[int, int]) -> float:
    total_weight = sum(weights.values())
    internal_weight = 0
    volumes = Counter()
    for edge, weight in weights.items():
        internal_weight += weight * (community[edge[0]] == community[edge[1]])
        for account in edge:
            volumes[community[account]] += weight
    return (
        internal_weight / total_weight
        - sum((volume / 2 / total_weight) ** 2 for volume in volumes.values())
        if total_weight
        else 0.0
    )


def louvain(weights: Weights) -> dict[int, int]:
    """Assign each account to a community using the Louvain method (Blondel et al., 2008)."""
    adjacency = neighbors(weights)
    volume = {node: sum(edges.values()) for node, edges in adjacency.items()}
    community = {node: node for node in adjacency}
    community_volume = dict(volume)
    total_volume = sum(volume.values())
    moved = True
    while moved:
        moved = False
        for node, edges in adjacency.items():
            community_volume[community[node]] -= volume[node]
            weight_by_community = Counter({community[node]: 1e-6})
            for neighbor, weight in edges.items():
                weight_by_community[community[neighbor]] += weight * (neighbor != node)
            best_community = max(
                (weight - community_volume[c] * volume[node] / total_volume, c)
                for c, weight in weight_by_community.items()
            )[1]
            moved |= best_community != community[node]
            community[node] = best_community
            community_volume[best_community] += volume[node]
    if len(set(community.values())) == len(community):
        return community
    aggregated_weights = Counter()
    for (src, dst), weight in weights.items():
        aggregated_weights[community[src], community[dst]] += weight
    parent_community = louvain(aggregated_weights)
    return {node: parent_community[label] for node, label in community.items()}


def build_tfidf_matrix(tag_rows: list[tuple]) -> tuple[list[int], np.ndarray]:
    """Return the accounts that use tags and a matrix with one L2-normalized TF-IDF row per account."""
    valid_rows = [row for row in tag_rows if (row[2] or 0) > 0]
    account_index, tag_index = (
        {value: i for i, value in enumerate(sorted({row[n] for row in valid_rows}))}
        for n in (0, 1)
    )
    counts = np.zeros((len(account_index), len(tag_index)))
    for account, tag, count in valid_rows:
        counts[account_index[account], tag_index[tag]] = count
    vectors = counts * np.log(1 + len(account_index) / (counts > 0).sum(axis=0))
    return list(account_index), vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_roc_auc(positive_scores, negative_scores) -> float:
    """Return the probability that a positive scores higher than a negative, counting ties as 0.5."""
    return float(
        (1 + np.sign(np.subtract.outer(positive_scores, negative_scores)).mean()) / 2
    )
