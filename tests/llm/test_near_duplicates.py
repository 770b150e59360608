import random
from itertools import combinations

import pytest

from sectionminer.llm import near_duplicates, queries
from sectionminer.llm.near_duplicates import (
    BLOCK_SHINGLES,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm.corpus import (
    apply_random_edits,
    make_random_words,
    read_sample_texts,
    create_texts_df,
    tokenize_words,
)


def reference_duplicate_groups(texts: dict[int, str | None]) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = tokenize_words(text)
        shingles[doc_id] = {
            hash(tuple(words[start : start + 5]))
            for start in range(max(len(words) - 4, bool(words)))
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        if (
            a
            and 4 * min(len(a), len(b)) >= 3 * max(len(a), len(b))
            and 175 * len(a & b) >= 75 * (len(a) + len(b))
        ):
            min_id, max_id = sorted([components[id_a], components[id_b]])
            components = {
                doc_id: min_id if component_id == max_id else component_id
                for doc_id, component_id in components.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in components.items()
    ]


def make_edge_case_texts() -> list[str | None]:
    """Generate copies near the similarity threshold, a long transitive chain, templated pages and very short texts."""
    rng = random.Random(0)
    base = make_random_words(rng, 120)
    chain = make_random_words(rng, 700)
    template = make_random_words(rng, 60)
    word_lists = [apply_random_edits(rng, base, rng.randint(2, 6)) for _ in range(250)]
    word_lists += [chain[start : start + 100] for start in range(0, 600, 12)]
    templated_pages = [
        template + make_random_words(rng, rng.randint(8, 40)) for _ in range(150)
    ]
    word_lists += (
        templated_pages
        + [apply_random_edits(rng, words, 1) for words in templated_pages[:30]]
        + [base[:n] for n in range(1, 14)]
    )
    texts = [" ".join(words) for words in word_lists]
    texts += [None, "", "", " \n", "A  b", "a\tB", "É", "é", "x " * 50, "x " * 9]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_shingles", [BLOCK_SHINGLES, 12_000])
def test_groups_match_brute_force_on_edge_cases(
    spark, without_broadcasts, block_shingles
):
    texts = make_edge_case_texts()
    groups = near_duplicate_groups(
        create_texts_df(spark, texts), block_shingles=block_shingles
    )
    assert_same_rows(groups, reference_duplicate_groups(dict(enumerate(texts))))


def template_pages() -> list[list[str]]:
    """Generate pages that are about 80% shared template. Three add so little that they are near-duplicates of others."""
    rng = random.Random(2)
    template = make_random_words(rng, 164)
    return [
        template + make_random_words(rng, n)
        for n in [*rng.choices(range(36, 50), k=400), 15, 16, 17]
    ]


def two_close_groups() -> list[list[str]]:
    """Generate two groups of near-duplicates with a cross-group Jaccard similarity of about 0.7."""
    rng = random.Random(3)
    shared_prefix = make_random_words(rng, 168)
    originals = [shared_prefix + make_random_words(rng, 34) for _ in range(2)]
    return [
        words + make_random_words(rng, 1) for words in originals for _ in range(200)
    ]


@pytest.mark.parametrize("crowd", [template_pages, two_close_groups])
def test_cluster_just_below_threshold_avoids_all_pairs_comparison(
    spark, monkeypatch, crowd
):
    original_fn = near_duplicates._meetings
    rows_per_leader = []

    def record_row_counts(*args):
        result = original_fn(*args)
        rows_per_leader.extend(
            count for _, count in collect_rows(result.groupBy("leader").count())
        )
        return result

    monkeypatch.setattr(near_duplicates, "_meetings", record_row_counts)
    texts = [" ".join(words) for words in crowd()]
    groups = near_duplicate_groups(create_texts_df(spark, texts), block_shingles=4_000)
    assert_same_rows(groups, reference_duplicate_groups(dict(enumerate(texts))))
    assert max(rows_per_leader, default=0) <= 2 * len(texts)


def test_groups_match_brute_force_on_sample_documents(spark, medium_data):
    assert_same_rows(
        queries.near_duplicate_components(spark, medium_data),
        reference_duplicate_groups(read_sample_texts(medium_data)),
    )


def test_similarity_threshold_is_inclusive(spark):
    rng = random.Random(1)
    originals = [make_random_words(rng, 404) for _ in range(200)]
    texts = [
        " ".join(words[:n])
        for i, words in enumerate(originals)
        for n in (404, 304 - i % 2)
    ]
    duplicates = (
        near_duplicate_groups(create_texts_df(spark, texts))
        .filter("NOT kept")
        .select("doc_id", "component_id")
    )
    assert sorted(collect_rows(duplicates)) == [
        (doc_id + 1, doc_id) for doc_id in range(0, 400, 4)
    ]


def test_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = (
        " ".join(make_random_words(random.Random(seed), 50)) for seed in range(3)
    )
    expected = [
        (2, text_a, "a"),
        (2, text_b, "b"),
        (None, text_c, "c"),
        (7, None, "d"),
        (8, None, "e"),
    ]
    duplicates = [
        (2, text_a, "a"),
        (3, f"{text_a} more", "f"),
        (None, text_b, "g"),
        (None, text_c, "c"),
    ]
    docs = create_df(
        spark, duplicates + expected, "doc_id bigint, text string, key string"
    )
    assert_same_rows(drop_near_duplicates(docs), expected)
    null_id_groups = (
        near_duplicate_groups(docs)
        .filter("doc_id IS NULL")
        .select("component_id", "kept")
    )
    assert_same_rows(null_id_groups, [(2, False), (None, False), (None, False)])
