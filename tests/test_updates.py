import random
from datetime import timedelta

import pytest

from sectionminer import schemas
from sectionminer.operators.alignment import mine_language_pairs
from sectionminer.operators.sections import build_entity_section_rows
from sectionminer.operators.stop_lists import get_default_stop_headings
from sectionminer.plans.updates import LinkTable, MatchCounts, SectionTable
from sectionminer.queries import revisions_sql
from sectionminer.queries.inputs import load_corpus_tables, load
from sectionminer.sources.dumps import parse_valid_entities
from tests.corpus import START_TIME, make_page_text
from tests.helpers import (
    assert_same_rows,
    create_df,
    collect_rows,
    measure_shuffle_bytes,
    run_duckdb_query,
    read_table_rows,
)


def make_revision(revision_id: int, page_id: int, hour: int, headings: str) -> tuple:
    return (
        revision_id,
        "enwiki",
        page_id,
        "Title",
        START_TIME + timedelta(hours=hour),
        START_TIME,
        make_page_text(headings),
    )


def test_out_of_order_revision_does_not_revert_update_or_delete(spark, output):
    table = SectionTable(spark, output)
    initial_df = create_df(
        spark,
        [(page_id, "enwiki", "Old", ["OLD"]) for page_id in (1, 2, 3, 3)],
        schemas.ARTICLE_SECTIONS,
    )
    newer_df = create_df(
        spark,
        [
            make_revision(10, 1, 5, "N"),
            make_revision(11, 2, 5, ""),
            make_revision(12, 4, 5, ""),
        ],
        schemas.REVISIONS,
    )
    older_df = create_df(
        spark,
        [make_revision(20 + page_id, page_id, 1, "L") for page_id in (1, 2, 4)],
        schemas.REVISIONS,
    )
    table.create(initial_df)
    for batch_df in (newer_df, older_df, newer_df):
        table.apply(batch_df)
    table.create(initial_df)

    assert_same_rows(
        table.read(),
        [("enwiki", 1, "Title", ["N"], 10), ("enwiki", 3, "Old", ["OLD"], None)],
    )
    assert table.table.version == 1


def test_applying_entity_dump_is_idempotent(spark, odd_data, output):
    table = LinkTable(spark, output)
    table.create(load(spark, odd_data, "entity_links"))
    for _ in range(2):
        table.apply(parse_valid_entities(load(spark, odd_data, "entity_dump")))
    assert_same_rows(
        table.read(), run_duckdb_query(odd_data, revisions_sql.UPDATED_LINKS)
    )


def test_incremental_refresh_matches_full_recompute_regardless_of_batching(
    spark, odd_data, output
):
    article_sections_df, links_df, stop_headings_df = load_corpus_tables(
        spark, odd_data
    )
    section_table = SectionTable(spark, f"{output}/sections")
    counts = MatchCounts(f"{output}/counts", section_table, links_df, stop_headings_df)
    section_table.create(article_sections_df)
    counts.refresh()

    revisions = read_table_rows(odd_data, "article_revisions")
    for batches in ([revisions[0::3], revisions[1::3]], [revisions[2::3]], [revisions]):
        for batch in batches:
            section_table.apply(create_df(spark, batch, schemas.REVISIONS))
        counts.refresh()

    assert counts.refresh() == 3
    expected_df = mine_language_pairs(
        build_entity_section_rows(section_table.read(), links_df, stop_headings_df),
        min_support=0.1,
    )
    assert_same_rows(counts.matches(min_support=0.1), collect_rows(expected_df))


def build_single_entity_counts(
    spark, output: str, en_headings: list[str], it_headings: list[str]
) -> MatchCounts:
    sites = ["enwiki", "itwiki"]
    section_table = SectionTable(spark, f"{output}/sections", sites)
    articles = [
        (1, "enwiki", "Title", en_headings),
        (1, "itwiki", "Titolo", it_headings),
    ]
    section_table.create(create_df(spark, articles, schemas.ARTICLE_SECTIONS))
    links_df = create_df(spark, [("Q1", "Title", "Titolo")], schemas.links(sites))
    counts = MatchCounts(
        f"{output}/counts", section_table, links_df, get_default_stop_headings(spark)
    )
    counts.refresh()
    return counts


def test_refresh_does_not_shuffle_heading_text_per_pair(
    spark, output, without_broadcasts
):
    rng = random.Random(1)
    en_headings, it_headings = (
        [rng.randbytes(1000).hex() for _ in range(100)] for _ in range(2)
    )
    counts = build_single_entity_counts(spark, output, en_headings, it_headings)
    counts.sections.apply(
        create_df(spark, [make_revision(10, 1, 1, "N")], schemas.REVISIONS)
    )
    assert measure_shuffle_bytes(spark, counts.refresh) < 100 * 100 * 1000
    assert_same_rows(
        counts.matches(),
        [("enwiki", "itwiki", "N", heading, 1) for heading in it_headings],
    )


def test_heading_ids_are_stable_when_refresh_fails_before_writing_counts(
    spark, output, monkeypatch
):
    def fail(*_):
        raise InterruptedError("stopped on purpose")

    counts = build_single_entity_counts(spark, output, ["A"], ["X"])
    counts.sections.apply(
        create_df(spark, [make_revision(10, 1, 1, "B")], schemas.REVISIONS)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(counts.table, "add", fail)
        counts.refresh()
    expected = [
        ("enwiki", "itwiki", "A", "X", 1, 0, "lost"),
        ("enwiki", "itwiki", "B", "X", 0, 1, "new"),
    ]
    assert_same_rows(counts.compare(0, counts.refresh()), expected)
    assert counts.headings.read().count() == 3
