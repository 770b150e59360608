import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from sectionminer import schemas
from sectionminer.operators.closures import closed_itemsets
from sectionminer.operators.containment import SetIndex
from sectionminer.operators.itemsets import filter_cross_language_pairs
from sectionminer.operators.rules import find_productive_rules
from tests import brute_force
from tests.helpers import assert_same_rows, create_baskets_df, create_df, collect_rows

_RNG = random.Random(1)
BASKETS = [
    _RNG.sample([*"abcdefgh", "Ａ", "\U0001f3b2"], _RNG.randint(0, 6))
    for _ in range(80)
] + [[*"abcxy"]] * 10
ITEMSETS = brute_force.count_itemsets(BASKETS, 3)
RULES = brute_force.rules(ITEMSETS)


@pytest.fixture
def itemsets(spark):
    return create_df(spark, ITEMSETS.items(), schemas.ITEMSETS)


def test_closed_and_maximal_itemsets_are_checked_against_all_supersets(spark):
    superset_freqs = {
        items: [freq for other, freq in ITEMSETS.items() if set(items) < set(other)]
        for items in ITEMSETS
    }
    expected = [
        (items, freq, not superset_freqs[items])
        for items, freq in ITEMSETS.items()
        if freq not in superset_freqs[items]
    ]
    assert_same_rows(
        closed_itemsets(create_baskets_df(spark, BASKETS), 0.0, 3), expected
    )


def test_long_template_is_one_closed_itemset_when_headings_also_occur_alone(spark):
    template = [f"H{i:02}" for i in range(40)]
    baskets_df = create_baskets_df(
        spark, [template] * 5 + [[heading] for heading in template]
    )
    assert_same_rows(
        closed_itemsets(baskets_df, 0.0),
        [(template, 5, True), *(([item], 6, False) for item in template)],
    )


def test_containment_search_avoids_partition_skew_when_all_baskets_share_a_heading(
    spark, settings, without_broadcasts
):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    baskets_df = create_baskets_df(
        spark, [["common", f"rare {i % 3}"] for i in range(6000)]
    )
    for indexed_items in (["common"], ["common", "other"]):
        matches_df = SetIndex(create_baskets_df(spark, [indexed_items])).contained_in(
            baskets_df
        )
        partition_sizes = Counter(collect_rows(matches_df.select(spark_partition_id())))
        assert (
            partition_sizes.total() == 6000
            and max(partition_sizes.values()) < 0.2 * 6000
        )


def test_productive_rules_have_higher_confidence_than_all_subrules(itemsets):
    expected = []
    for (antecedent, consequent), confidence in RULES.items():
        subrule_confidences = [
            RULES[lhs, rhs]
            for lhs, rhs in RULES
            if rhs == consequent and set(lhs) < set(antecedent)
        ]
        baseline_confidence = max(
            [ITEMSETS[consequent,] / len(BASKETS), *subrule_confidences]
        )
        if confidence >= 0.5 and confidence > baseline_confidence:
            expected.append((antecedent, consequent, confidence, baseline_confidence))
    assert_same_rows(find_productive_rules(itemsets, len(BASKETS), 0.5), expected)


def test_set_index_returns_each_contained_set_and_prefix_once(spark):
    index = SetIndex(create_baskets_df(spark, ["acd", "b"]))
    matches_df = (
        index.contained_in(create_baskets_df(spark, ["dcaa", "cd", "abd", ""]))
        .drop("items")
        .join(index.sets, "set_id")
    )
    expected = [(0, "a"), (0, "ac"), (0, "acd"), (2, "a"), (2, "b")]
    assert_same_rows(
        matches_df.select("basket_id", "items"),
        [(basket_id, [*items]) for basket_id, items in expected],
    )


def test_pair_filter_keeps_only_two_token_itemsets(spark):
    cross_language = (["enwiki:A", "eswiki:A:B"], 1)
    same_language = (["enwiki:A", "enwiki:B"], 1)
    non_pairs = [(["enwiki:A"], 1), (["dewiki:A", "enwiki:A", "eswiki:A"], 1)]
    itemsets_df = create_df(
        spark, [cross_language, same_language, *non_pairs], schemas.ITEMSETS
    )
    assert_same_rows(filter_cross_language_pairs(itemsets_df), [cross_language])
    assert_same_rows(
        filter_cross_language_pairs(itemsets_df, cross_only=False),
        [cross_language, same_language],
    )
