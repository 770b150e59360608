import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit

from sectionminer.operators.estimates import estimate_frequent_tokens, preview_itemsets
from sectionminer.queries import audits, mining_sql
from tests.helpers import (
    assert_same_rows,
    create_baskets_df,
    read_basket_tokens,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
)


@pytest.fixture(params=["odd_data", "medium_data", "empty_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_frequent_tokens(estimates_df, exact_counts: Counter) -> None:
    estimates = dict(collect_rows(estimates_df))
    total = exact_counts.total()
    assert {
        token for token, count in exact_counts.items() if count >= 0.001 * total
    } <= estimates.keys()
    for token, estimate in estimates.items():
        assert exact_counts[token] >= 0.0008 * total
        assert abs(estimate - exact_counts[token]) <= 0.0002 * total


def test_vocabulary_sizes_are_within_five_percent(spark, data_dir):
    outlines = defaultdict(list, {"*": []})
    for _, origin, _, sections in read_table_rows(data_dir, "article_sections"):
        for group in (origin, "*"):
            outlines[group].append(
                tuple(heading for heading in sections if heading is not None)
            )
    actual = collect_rows(audits.approx_heading_vocabulary(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(outlines)
    for origin, n_rows, n_headings, n_outlines in actual:
        assert n_rows == len(outlines[origin])
        assert n_headings == pytest.approx(
            len(set().union(*outlines[origin])), rel=0.05
        )
        assert n_outlines == pytest.approx(len(set(outlines[origin])), rel=0.05)


def test_frequent_tokens_are_within_error_bounds(spark, data_dir):
    counts = Counter(
        field
        for _, line in read_table_rows(data_dir, "basket_lines")
        for field in line.split("\t")
    )
    assert_frequent_tokens(audits.approx_frequent_tokens(spark, data_dir), counts)


def test_frequent_tokens_are_found_when_cardinality_exceeds_sketch_size(spark):
    tokens = [f"once {i}" for i in range(600_000)]
    tokens += [
        f"near the limit {count}" for count in range(400, 900, 10) for _ in range(count)
    ]
    random.Random(1).shuffle(tokens)
    baskets_df = create_baskets_df(
        spark, [tokens[start::100] for start in range(100)]
    ).repartition(3)
    assert_frequent_tokens(estimate_frequent_tokens(baskets_df), Counter(tokens))


def test_basket_size_quantiles_are_within_error_bounds(spark, data_dir):
    sizes = defaultdict(list)
    for basket in read_basket_tokens(data_dir).values():
        sizes[len({token[:2] for token in basket})].append(len(basket))
    actual = collect_rows(audits.approx_basket_size_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in actual],
        [
            (n_langs, permille, len(sizes[n_langs]))
            for n_langs in sizes
            for permille in (500, 900, 990, 999)
        ],
    )
    for n_langs, permille, n_baskets, estimate in actual:
        assert estimate in sizes[n_langs]
        assert (
            sum(size < estimate for size in sizes[n_langs])
            <= (permille + 0.5) / 1000 * n_baskets
        )
        assert (
            sum(size <= estimate for size in sizes[n_langs])
            >= (permille - 0.5) / 1000 * n_baskets
        )


def test_itemset_preview_is_exact_for_small_input(spark, data_dir):
    threshold = max(0.002 * len(read_basket_tokens(data_dir)), 10)
    expected = run_duckdb_query(
        data_dir, f"{mining_sql.MULTILINGUAL_ITEMSETS} WHERE freq >= {threshold}"
    )
    assert_same_rows(audits.approx_itemsets(spark, data_dir), expected)


def test_itemset_preview_counts_all_baskets_for_large_input(spark):
    n_baskets = 200_000
    divisors = (2, 3, 5, 7, 11, 13)
    items = F.filter(
        lit(list(divisors)), lambda divisor: col("id") % divisor == 0
    ).cast("array<string>")
    lines_df = spark.range(1, n_baskets + 1).select(
        array_join(items, "\t").alias("raw_line")
    )
    actual = dict(collect_rows(preview_itemsets(lines_df, min_support=0.02)))

    threshold = 0.02 * n_baskets
    subsets = (
        subset
        for size in range(len(divisors))
        for subset in combinations(divisors, size + 1)
    )
    exact_counts = {
        tuple(sorted(map(str, subset))): n_baskets // math.prod(subset)
        for subset in subsets
    }
    assert actual == {
        items: count for items, count in exact_counts.items() if count >= threshold
    }


def test_similar_headings_have_exact_scores_and_high_recall(spark, data_dir):
    baskets = read_basket_tokens(data_dir).values()
    counts = Counter(token for basket in baskets for token in basket)
    pruned_baskets = (
        sorted(token for token in basket if counts[token] >= 5) for basket in baskets
    )
    pair_counts = Counter(
        pair for tokens in pruned_baskets for pair in combinations(tokens, 2)
    )
    similarity = {
        (a, b): overlap / (counts[a] + counts[b] - overlap)
        for (a, b), overlap in pair_counts.items()
        if a[:2] != b[:2]
    }
    expected = {
        (*pair, jaccard) for pair, jaccard in similarity.items() if jaccard >= 0.2
    }

    actual = collect_rows(audits.approx_similar_headings(spark, data_dir))
    assert len(actual) == len(set(actual))
    assert set(actual) <= expected
    assert len(actual) >= 0.98 * len(expected)
