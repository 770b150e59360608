"""Tests for benchmark decontamination. The benchmark items are synthetic."""

import random

import pytest

from sectionminer.llm import queries
from sectionminer.llm.decontamination import BLOCK_BYTES, drop_contaminated, find_leaks
from sectionminer.llm.edit_matching import substring_edit_distance
from tests.helpers import assert_same_rows, create_df, collect_rows, read_table_rows
from tests.llm.corpus import apply_random_edits, read_sample_texts, create_texts_df

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_edit_distance(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def test_bit_parallel_edit_distance_matches_dynamic_programming():
    rng = random.Random(0)
    for _ in range(400):
        pattern = rng.choices("abc", k=rng.randint(1, 90))
        text = rng.choices("abcd", k=rng.randrange(120))
        assert substring_edit_distance(pattern, text) == reference_edit_distance(
            pattern, text
        )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 400])
def test_find_leaks_matches_brute_force(spark, without_broadcasts, block_bytes):
    rng = random.Random(1)

    def sample_words(n_words: int) -> list[str]:
        return rng.choices(["ab", "c", "dé", "f", "g"], k=n_words)

    items = [sample_words(n_words) for n_words in (5, 6, 9, 10, 11, 15, 24, 30, 70)]
    texts = [
        sample_words(rng.choice([0, 20]))
        + apply_random_edits(rng, item, rng.randrange(len(item) // 3 + 2))
        + sample_words(rng.choice([0, 9]))
        for item in rng.choices(items, k=200)
    ]
    distances = [
        [(i, reference_edit_distance(item, text)) for i, item in enumerate(items)]
        for text in texts
    ]
    expected = [
        [
            (i, distance)
            for i, distance in doc_distances
            if distance <= len(items[i]) // 5
        ]
        for doc_distances in distances
    ]

    docs_df = create_texts_df(spark, map(" ".join, texts)).coalesce(2)
    leaks_df = find_leaks(
        docs_df,
        create_df(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA),
        block_bytes=block_bytes,
    )
    assert [
        list(map(tuple, row.leaks)) for row in leaks_df.orderBy("doc_id").collect()
    ] == expected
    assert 20 < sum(map(bool, expected)) < 200


def test_matching_ignores_case_punctuation_and_empty_or_short_items(spark):
    question = "Which planet has the élan to spin backwards, and why?"
    items_df = create_df(
        spark,
        [(None, question), (None, question), (2, None), (3, ""), (4, "Venus")],
        ITEMS_SCHEMA,
    )
    clean_rows = [
        (1, "Venus. Which planet has the élan"),
        (2, "to spin backwards, and why?"),
        (3, None),
        (None, ""),
    ]
    contaminated_rows = [
        (1, "Q:WHICH planet\nhas (the) ÉLAN to—spin bakwards and why"),
        (None, question),
    ]
    docs_df = create_df(
        spark, clean_rows + contaminated_rows, "doc_id bigint, text string"
    ).coalesce(1)
    assert_same_rows(drop_contaminated(docs_df, items_df), clean_rows)
    assert_same_rows(
        drop_contaminated(docs_df, items_df.limit(0)), clean_rows + contaminated_rows
    )


def test_flags_sample_documents_containing_benchmark_items(spark, medium_data):
    items = [text for _, text in read_table_rows(medium_data, "benchmark")]
    exact_match_ids = {
        doc_id
        for doc_id, text in read_sample_texts(medium_data).items()
        if any(item in text for item in items)
    }
    flagged_ids = {
        doc_id
        for doc_id, contaminated, *_ in collect_rows(
            queries.benchmark_leaks(spark, medium_data)
        )
        if contaminated
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(exact_match_ids)
    )
