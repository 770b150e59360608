import random

import pytest

from sectionminer import schemas
from sectionminer.operators import baskets, pruning
from sectionminer.operators.entities import unpivot_titles
from sectionminer.operators.ranking import rank_by_count
from sectionminer.operators.stop_lists import (
    get_base_stop_list,
    get_default_stop_headings,
    drop_lang_stop_sections,
)
from tests.helpers import (
    assert_same_rows,
    create_baskets_df,
    create_df,
    collect_rows,
    read_table_rows,
)


def test_single_language_cleaning(spark):
    cases = {
        "History\t[[history]]\tReferences": ("HISTORY",),
        "1899\t1900\t2017\t2018\tA\tAA": ("1899", "2018", "AA"),
        "\xa0Life\t References\t\tLife\t\n": ("LIFE", " REFERENCES", ""),
        "x[\t[y": ("X[", "[Y"),
        "References\tSee also": (),
        None: (),
    }
    cleaned = baskets.build_single_language_baskets(
        create_df(spark, enumerate(cases), schemas.LAST_REVISIONS)
    )
    assert collect_rows(cleaned) == list(enumerate(cases.values()))


def test_default_stop_headings_match_stored_table(spark, small_data):
    assert_same_rows(
        get_default_stop_headings(spark), read_table_rows(small_data, "stop_headings")
    )


def test_stop_headings_are_filtered_per_site(spark):
    expected = [("enwiki", "NOTE"), ("enwiki", "NOTE")]
    headings = create_df(
        spark,
        [*expected, ("itwiki", "NOTE"), ("enwiki", "OTHER")],
        "lang string, heading string",
    )
    stop_headings = get_default_stop_headings(spark)
    assert_same_rows(drop_lang_stop_sections(headings, stop_headings), expected)
    assert_same_rows(
        drop_lang_stop_sections(headings, get_base_stop_list(stop_headings)),
        [*expected, ("enwiki", "OTHER")],
    )


def test_unpivot_titles_optionally_keeps_nulls(spark):
    links = create_df(spark, [("Q1", "", None)], schemas.links(["a", "b"]))
    assert collect_rows(unpivot_titles(links, ["a", "b"])) == [("Q1", "a", "")]
    assert collect_rows(unpivot_titles(links, ["a", "b"], drop_nulls=False)) == [
        ("Q1", "a", ""),
        ("Q1", "b", None),
    ]


def test_rank_by_count_assigns_equal_ranks_to_ties_with_gaps(spark):
    rng = random.Random(1)
    counts = [int(rng.paretovariate(0.3)) % 2**60 + 1 for _ in range(500)] + [
        1,
        1,
        2**29,
        2**29 - 1,
        2**62,
    ]
    ranked = rank_by_count(
        create_df(spark, enumerate(counts), "id bigint, n bigint"), "n"
    )
    assert_same_rows(
        ranked,
        [
            (row_id, n, 1 + sum(other > n for other in counts))
            for row_id, n in enumerate(counts)
        ],
    )


def test_prunes_items_with_at_most_ten_occurrences(spark):
    basket = ["it:B"] * 11 + ["en:A"] * 11 + ["de:C"] * 10
    pruned = pruning.prune_rare_items(
        create_baskets_df(spark, [basket, ["fr:D"] * 11, []])
    )
    assert_same_rows(pruned, [(0, ["en:A"] * 11 + ["it:B"] * 11)])


def test_pruning_cascades_until_convergence(spark):
    items = [f"{'en' if i % 2 else 'it'}:{i}" for i in range(9)]
    chained_baskets = [list(pair) for pair in zip(items, items[1:], strict=False)]
    stable_baskets = [["en:A", items[-1]]] * 2
    pruned = pruning.prune_until_stable(
        create_baskets_df(spark, stable_baskets + chained_baskets), more_than=1
    )
    assert_same_rows(pruned, enumerate(stable_baskets))


def test_pruning_requires_basket_key_column(spark):
    with pytest.raises(ValueError, match="identifies"):
        pruning.prune_rare_items(create_baskets_df(spark, [["a"]]).select("items"))
