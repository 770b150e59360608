import random
from itertools import combinations

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F
from pyspark.sql.functions import array, size, sort_array

from sectionminer import schemas
from sectionminer.functions.tokens import qualify_item
from sectionminer.operators.alignment import (
    mine_language_pairs,
    rank_pair_matches,
    score_matches,
)
from sectionminer.operators.baskets import build_baskets_for_pair
from sectionminer.operators.evidence import build_evidence
from sectionminer.operators.itemsets import filter_cross_language_pairs
from sectionminer.operators.matching import MATCHES_PER_TASK, greedy_matching
from sectionminer.operators.translation import estimate_translation_probabilities
from sectionminer.queries import alignment, alignment_sql
from tests import brute_force
from tests.helpers import assert_same_rows, create_df, collect_rows, run_duckdb_query

SITES = ("enwiki", "itwiki", "dewiki")
SECTION_SCHEMA = "entity_id string, lang string, heading string"


def make_random_section_rows() -> list[tuple]:
    """Generate sites of different sizes, so support thresholds vary by pair. Most headings fall below all of them."""
    rng = random.Random(1)
    return [
        (f"Q{entity}", site, f"H{int(rng.paretovariate(0.6))}")
        for entity in range(300)
        for site, coverage in zip(
            (*SITES, "unlisted"), (0.9, 0.6, 0.2, 0.5), strict=True
        )
        if rng.random() < coverage
        for _ in range(rng.randint(1, 4))
    ]


@pytest.mark.parametrize("cross_only", [True, False])
def test_mining_all_pairs_in_one_job_matches_per_pair_fpgrowth(spark, cross_only):
    section_rows = create_df(spark, make_random_section_rows(), SECTION_SCHEMA)
    expected = []
    for pair in combinations(SITES, 2):
        itemsets = (
            FPGrowth(minSupport=0.05)
            .fit(build_baskets_for_pair(section_rows, *pair))
            .freqItemsets
        )
        expected += [
            (*pair, sorted(items), freq)
            for items, freq in collect_rows(
                filter_cross_language_pairs(itemsets, cross_only)
            )
        ]

    column_prefix = "lang" if cross_only else "site"
    tokens = sort_array(
        array(
            qualify_item(f"{column_prefix}_a", "heading_a"),
            qualify_item(f"{column_prefix}_b", "heading_b"),
        )
    )
    actual = mine_language_pairs(section_rows, SITES, 0.05, cross_only)
    assert_same_rows(actual.select("lang_a", "lang_b", tokens, "freq"), expected)


def test_entity_with_only_rare_headings_in_a_site_counts_toward_pair_total(spark):
    entities = [("A", "X"), ("A", "X"), ("A", "rare"), ("other", "odd")]
    section_rows = [
        (f"Q{i}", site, heading)
        for i, entity in enumerate(entities)
        for site, heading in zip(SITES, entity, strict=False)
    ]
    scores = score_matches(
        build_evidence(create_df(spark, section_rows, SECTION_SCHEMA), SITES, 0.5)
    )
    assert_same_rows(
        scores, [("enwiki", "itwiki", "A", "X", 2, 3, 2, 2 / 3, 1.0, 4 / 3, 0.8)]
    )


def test_basket_size_stays_bounded_for_skewed_entity(spark):
    base_rows = make_random_section_rows()
    skewed_rows = [("Q0", site, f"own {i}") for site in SITES for i in range(5000)]
    evidence = build_evidence(
        create_df(spark, base_rows + skewed_rows, SECTION_SCHEMA), SITES, 0.05
    )
    assert evidence.baskets.agg(F.max(size("heading_ids"))).first()[0] <= 12


def test_small_language_pair_does_not_prevent_pruning_rare_headings_of_large_pair(
    spark,
):
    large_pair_rows = [
        (f"Q{n}", site, heading)
        for n in range(100)
        for site in SITES[:2]
        for heading in ("COMMON", f"rare {n}")
    ]
    evidence = build_evidence(
        create_df(spark, [*large_pair_rows, ("Q0", "dewiki", "ONLY")], SECTION_SCHEMA),
        SITES,
        0.05,
    )
    assert {
        heading for (heading,) in collect_rows(evidence.headings.select("heading"))
    } == {"COMMON", "rare 0", "ONLY"}


def test_counts_all_pairs_in_basket_larger_than_block_size(spark):
    section_rows = [("Q1", site, f"H{i}") for site in SITES[:2] for i in range(45)]
    actual = rank_pair_matches(
        mine_language_pairs(create_df(spark, section_rows, SECTION_SCHEMA), SITES)
    )
    assert collect_rows(actual) == sorted(
        (*SITES[:2], f"H{a}", f"H{b}", 1) for a in range(45) for b in range(45)
    )


def test_translation_probabilities_discount_spurious_cooccurrence(spark):
    entities = [("AB", "XY"), ("A", "X"), ("A", "X")]
    section_rows = [
        (f"Q{i}", site, heading)
        for i, entity in enumerate(entities)
        for site, headings in zip(SITES, entity, strict=False)
        for heading in headings
    ]
    probabilities = {
        row[2:4]: row[4]
        for row in collect_rows(
            estimate_translation_probabilities(
                create_df(spark, section_rows, SECTION_SCHEMA)
            )
        )
    }
    assert probabilities["B", "Y"] > 0.8
    assert probabilities["B", "X"] + probabilities["B", "Y"] == pytest.approx(1)


@pytest.mark.parametrize("task_matches", [MATCHES_PER_TASK, 10, 0])
def test_greedy_matching_join_and_scan_strategies_match_brute_force(
    spark, task_matches
):
    rng = random.Random(1)
    headings = ["", "a", "b", "c", "d", "Ａ", "\U0001f3b2"]
    matches = [
        (*pair, heading_a, heading_b, rng.randint(1, 3))
        for pair in combinations(SITES, 2)
        for heading_a in headings
        for heading_b in rng.sample(headings, 4)
    ]
    actual = greedy_matching(create_df(spark, matches, schemas.MATCHES), task_matches)
    assert_same_rows(actual, brute_force.greedy_matching(matches))


@pytest.mark.parametrize("tables", ["odd_data", "medium_data", "empty_data"])
def test_one_to_one_alignment_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = brute_force.greedy_matching(
        run_duckdb_query(data_dir, alignment_sql.MATCHES)
    )
    assert_same_rows(alignment.one_to_one_alignment(spark, data_dir), expected)
