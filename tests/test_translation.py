import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from sectionminer.functions.thresholds import required_count
from sectionminer.operators.translation import estimate_translation_probabilities
from tests.helpers import assert_same_rows, create_df, measure_shuffle_bytes

SITES = ("enwiki", "itwiki", "dewiki")
SECTION_SCHEMA = "entity_id string, lang string, heading string"


def reference_translation_probabilities(
    baskets: list[tuple[set, set]], iterations: int
) -> dict:
    probability = defaultdict(lambda: 1.0)
    for _ in range(iterations):
        counts, totals = Counter(), Counter()
        for sources, targets in baskets:
            for target in targets:
                normaliser = sum(probability[source, target] for source in sources)
                for source in sources:
                    counts[source, target] += probability[source, target] / normaliser
                    totals[source] += probability[source, target] / normaliser
        probability = {pair: count / totals[pair[0]] for pair, count in counts.items()}
    return probability


@pytest.mark.parametrize(
    ("iterations", "min_support"), [(1, 0.03), (5, 0.03), (3, 0.0)]
)
def test_blockwise_probabilities_match_reference_implementation(
    spark, iterations, min_support
):
    rng = random.Random(1)
    entities = [
        {
            site: {f"H{int(rng.paretovariate(0.5))}" for _ in range(4)}
            for site in rng.sample(SITES, rng.randint(1, 3))
        }
        for _ in range(300)
    ]
    entities += [entities[0]] * 20 + [
        {site: {f"H{i}" for i in range(140)} for site in SITES[:2]}
    ]
    expected = []
    for lang_a, lang_b in combinations(SITES, 2):
        baskets = [
            (entity[lang_a], entity[lang_b])
            for entity in entities
            if {lang_a, lang_b} <= set(entity)
        ]
        pair_counts = Counter(pair for basket in baskets for pair in product(*basket))
        min_count, probabilities = required_count(
            len(baskets), min_support
        ), reference_translation_probabilities(baskets, iterations)
        expected += [
            (lang_a, lang_b, *pair, probabilities[pair])
            for pair in probabilities
            if pair_counts[pair] >= min_count
        ]
    records = [
        (f"Q{n}", site, heading)
        for n, entity in enumerate(entities)
        for site in entity
        for heading in entity[site]
    ]
    sections_df = create_df(spark, records, SECTION_SCHEMA)
    assert_same_rows(
        estimate_translation_probabilities(sections_df, SITES, min_support, iterations),
        expected,
    )


def test_rare_pairs_are_not_reshuffled_every_iteration(spark, without_broadcasts):
    records = [
        (f"Q{n}", site, f"H{n}-{i}")
        for n in range(200)
        for site in SITES[:2]
        for i in range(30)
    ]
    sections_df = create_df(spark, records, SECTION_SCHEMA)

    def get_shuffle_bytes(iterations: int) -> int:
        return measure_shuffle_bytes(
            spark,
            lambda: estimate_translation_probabilities(
                sections_df, SITES, 0.5, iterations
            ).count(),
        )

    assert get_shuffle_bytes(5) < 200 * 30 * 30 * 50
