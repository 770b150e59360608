"""Brute-force reference implementations used to verify the Spark algorithms."""

from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from itertools import combinations


def count_subsequences(
    sequences: Iterable[Sequence], min_count: int
) -> dict[tuple, int]:
    counts = Counter(
        subseq
        for items in sequences
        for size in range(len(items))
        for subseq in combinations(items, size + 1)
    )
    return {subseq: count for subseq, count in counts.items() if count >= min_count}


def count_itemsets(baskets: Iterable[Collection], min_count: int) -> dict[tuple, int]:
    return count_subsequences((sorted(set(basket)) for basket in baskets), min_count)


def rules(itemsets: dict[tuple, int]) -> dict[tuple[tuple, str], float]:
    confidences = {}
    for items, freq in itemsets.items():
        for consequent in items if len(items) > 1 else ():
            antecedent = tuple(item for item in items if item != consequent)
            confidences[antecedent, consequent] = freq / itemsets[antecedent]
    return confidences


def greedy_matching(matches: Iterable[tuple]) -> list[tuple]:
    accepted, matched_nodes = [], set()
    for match in sorted(matches, key=lambda match: (-match[4], match[2], match[3])):
        lang_a, lang_b, heading_a, heading_b, _ = match
        endpoints = {(lang_a, lang_b, "a", heading_a), (lang_a, lang_b, "b", heading_b)}
        if not endpoints & matched_nodes:
            accepted.append(match)
            matched_nodes |= endpoints
    return accepted


def components(edges: Iterable[tuple]) -> dict:
    component_by_node = {}
    for src, dst in edges:
        if src != dst:
            merged = component_by_node.get(src, {src}) | component_by_node.get(
                dst, {dst}
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def area_under_roc(scores_and_labels: Iterable[tuple[float, bool]]) -> float:
    scores_and_labels = list(scores_and_labels)
    positives, negatives = (
        [score for score, label in scores_and_labels if label is target]
        for target in (True, False)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))
