"""Brute-force Python reference implementations for computations that SQL cannot express."""

import datetime
import re
import string
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from itertools import combinations

import pyarrow.parquet as pq


def load_trials(data_dir: str) -> list[dict]:
    """Load the trials in a data directory, deduplicated by ``trial_id``."""
    rows = pq.read_table(f"{data_dir}/trials.parquet").to_pylist()
    return list({row["trial_id"]: row for row in rows}.values())


def items(text: str | None) -> set[str]:
    return {item.strip(" ").lower() for item in (text or "").split("|")} - {""}


def full_months_between(start: datetime.date, end: datetime.date) -> int:
    if end < start:
        return -full_months_between(end, start)
    return (
        12 * (end.year - start.year) + end.month - start.month - (end.day < start.day)
    )


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        previous, costs = costs, [i]
        for j, b in enumerate(right, 1):
            costs.append(
                min(previous[j] + 1, costs[-1] + 1, previous[j - 1] + (a != b))
            )
    return costs[-1]


def pair_weights(baskets: Iterable[set]) -> Counter:
    return Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> set[frozenset]:
    component_of = {node: {node} for node in nodes}
    for a, b in edges:
        if component_of[a] is not component_of[b]:
            smaller, larger = sorted((component_of[a], component_of[b]), key=len)
            larger |= smaller
            component_of.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(members)
        for members in {id(c): c for c in component_of.values()}.values()
    }


def pagerank(weights: Counter, iterations: int = 20) -> list[tuple]:
    """Return ``(node, degree, PageRank score)`` for each node of a weighted, undirected graph."""
    adjacency = defaultdict(dict)
    for (a, b), weight in weights.items():
        adjacency[a][b] = adjacency[b][a] = weight
    strength = {
        node: sum(neighbours.values()) for node, neighbours in adjacency.items()
    }
    scores = {node: 1 / len(adjacency) for node in adjacency}
    for _ in range(iterations):
        scores = {
            node: 0.15 / len(adjacency)
            + 0.85
            * sum(
                scores[other] * w / strength[other] for other, w in neighbours.items()
            )
            for node, neighbours in adjacency.items()
        }
    return [(node, len(adjacency[node]), score) for node, score in scores.items()]


def modularity(weights: Counter, community_of: dict) -> float:
    total = sum(weights.values())
    strengths = Counter()
    for (a, b), weight in weights.items():
        strengths[community_of[a]] += weight
        strengths[community_of[b]] += weight
    internal = sum(
        weight
        for (a, b), weight in weights.items()
        if community_of[a] == community_of[b]
    )
    return internal / total - sum(
        (strength / total / 2) ** 2 for strength in strengths.values()
    )


def are_spelling_variants(left: str, right: str) -> bool:
    word_sets = [set(re.findall(r"[^\W_]+", text)) for text in (left, right)]
    if word_sets[0] and word_sets[0] == word_sets[1]:
        return True
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) < 10:
        return False
    if len(shorter) == len(longer):
        differing = [
            char for pair in zip(left, right) if pair[0] != pair[1] for char in pair
        ]
        return len(differing) == 2 and set(differing) <= set(string.ascii_letters)
    return any(
        char in string.ascii_letters and longer[:i] + longer[i + 1 :] == shorter
        for i, char in enumerate(longer)
    )


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def top_k_similarities(
    features: dict[int, set], k: int, threshold: float
) -> dict[int, list[float]]:
    """Return each row's top-k Jaccard similarities at or above ``threshold``, highest first.

    Rows with no qualifying neighbour are omitted.
    """
    inverted_index = defaultdict(set)
    for row_id, row_features in features.items():
        for feature in row_features:
            inverted_index[feature].add(row_id)
    top_scores = {}
    for row_id, row_features in features.items():
        candidates = set().union(
            *(inverted_index[feature] for feature in row_features)
        ) - {row_id}
        scores = sorted(
            (jaccard(row_features, features[other]) for other in candidates),
            reverse=True,
        )
        if scores and scores[0] >= threshold:
            top_scores[row_id] = [score for score in scores[:k] if score >= threshold]
    return top_scores
