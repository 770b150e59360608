"""Tests on small synthetic inputs with hand-computed expected results."""

from datetime import timedelta

import pytest

from sectionminer import schemas
from sectionminer.operators.dictionary import evaluate_against_labels
from sectionminer.operators.translation import estimate_translation_probabilities
from sectionminer.plans import end_to_end
from sectionminer.queries import baskets, dumps, mining, revisions
from tests.corpus import (
    START_TIME,
    make_entity_line,
    make_page_text,
    page_xml,
    make_stop_heading_rows,
    write_entity_dump,
    write_page_dump,
)
from tests.helpers import (
    assert_same_rows,
    create_df,
    run_cli,
    read_output_lines,
    write_tables,
)

LANGUAGE_PAIR = ("enwiki", "itwiki")
NO_OTHER_TITLES = [None] * 5


def write_dumps(dump_dir, english_pages, italian_pages, links) -> end_to_end.DumpPaths:
    pages_by_site = dict(
        zip(LANGUAGE_PAIR, (english_pages, italian_pages), strict=True)
    )
    page_dump_paths = {
        site: write_page_dump(dump_dir / f"{site}.xml.bz2", pages_by_site[site])
        for site in LANGUAGE_PAIR
    }
    entity_lines = [
        make_entity_line(entity_id, dict(zip(LANGUAGE_PAIR, titles, strict=True)))
        for entity_id, *titles in links
    ]
    return end_to_end.DumpPaths(
        page_dump_paths, write_entity_dump(dump_dir / "entities.json.bz2", entity_lines)
    )


def test_only_overwritten_dump_is_reimported(spark, tmp_path, output):
    dump_paths = write_dumps(
        tmp_path,
        [page_xml(1, "A", "== old ==")],
        [page_xml(1, "B", "== b ==")],
        [("Q1", "A", "B")],
    )
    assert_same_rows(
        end_to_end.dumps_to_baskets(spark, dump_paths, output),
        [("Q1", ["enwiki:OLD", "itwiki:B"])],
    )
    write_page_dump(tmp_path / "enwiki.xml.bz2", [page_xml(1, "A", "== new ==")])
    assert_same_rows(
        end_to_end.dumps_to_baskets(spark, dump_paths, output),
        [("Q1", ["enwiki:NEW", "itwiki:B"])],
    )
    assert len(list((tmp_path / "output" / "links").iterdir())) == 1


def test_resolving_redirects_adds_matches_and_can_raise_support_threshold(
    spark, tmp_path, output
):
    english_pages = [
        page_xml(1, "One", make_page_text("ab")),
        page_xml(2, "Two", make_page_text("ac")),
    ]
    english_pages += [
        page_xml(3, "Old", redirect="Two"),
        page_xml(4, "Older", redirect="Old"),
    ]
    english_pages += [page_xml(5, "Ring", redirect="Ring")]
    links = [
        ("Q1", "One", "Uno"),
        ("Q2", "Old", "Uno"),
        ("Q3", "Older", "Uno"),
        ("Q4", "Ring", "Uno"),
    ]
    dump_paths = write_dumps(
        tmp_path, english_pages, [page_xml(1, "Uno", make_page_text("x"))], links
    )
    changes_df = end_to_end.dumps_to_redirect_alignment(
        spark, dump_paths, output, LANGUAGE_PAIR, min_support=0.5
    )
    expected = [
        ("A", "X", 1, 3, 1, 3, "kept"),
        ("B", "X", 1, 1, 1, 3, "lost"),
        ("C", "X", 0, 2, 1, 3, "new"),
    ]
    assert_same_rows(changes_df, [LANGUAGE_PAIR + row for row in expected])
    (partition_dir,) = (tmp_path / "output" / "moved_match_lines").glob("*/pair=*")
    assert read_output_lines(partition_dir) == [
        "enwiki:A\titwiki:X\t3",
        "enwiki:C\titwiki:X\t2",
    ]


def test_section_ends_at_next_extracted_heading_and_longest_duplicate_is_kept(
    spark, tmp_path, output
):
    english_text = "Lead\n== Life ==\nShort.\n==life==Born.\n=== Youth ===\n''Long'' \n== References ==\nNot this."
    italian_text = "== Note ==\nNo.\n== Vita =="
    dump_paths = write_dumps(
        tmp_path,
        [page_xml(1, "A", english_text)] * 2,
        [page_xml(1, "B", italian_text)],
        [("Q1", "A", "B")] * 2,
    )
    section_texts_df = end_to_end.dumps_to_section_texts(
        spark, dump_paths, output, LANGUAGE_PAIR, min_baskets=1
    )
    assert_same_rows(
        section_texts_df,
        [("Q1", *LANGUAGE_PAIR, "LIFE", "VITA", "Born.\n=== Youth ===\n''Long''", "")],
    )


def test_pair_alignment_uses_latest_visible_revisions_and_includes_examples(
    spark, tmp_path, output
):
    edits = [
        ("enwiki", 5, "One", make_page_text("z")),
        ("enwiki", 5, "One", make_page_text("a")),
        ("enwiki", 5, "One", None),
        ("enwiki", 4, "One", make_page_text(["b", "Notes"])),
        ("enwiki", 1, "Two", make_page_text("a")),
        ("itwiki", 8, "Uno", make_page_text("x")),
    ]
    revision_rows = [
        (n, *page, START_TIME + timedelta(hours=n), START_TIME, text)
        for n, (*page, text) in enumerate(edits)
    ]
    links = [
        ("Q10", "One", "Uno", *NO_OTHER_TITLES),
        ("Q9", "Two", "Uno", *NO_OTHER_TITLES),
    ]
    data_dir = write_tables(
        tmp_path,
        article_revisions=revision_rows,
        entity_links=links,
        stop_headings=make_stop_heading_rows(),
    )
    matches_df = revisions.article_tables_to_pair_alignment(spark, data_dir, output)
    assert_same_rows(
        matches_df,
        [
            (*LANGUAGE_PAIR, "A", "X", 2, "Q10", 5, 8),
            (*LANGUAGE_PAIR, "B", "X", 1, "Q10", 4, 8),
        ],
    )
    assert read_output_lines(f"{output}/pair=enwiki-itwiki") == [
        "enwiki:A\titwiki:X\t2",
        "enwiki:B\titwiki:X\t1",
    ]


def test_article_tables_accept_dump_column_names_and_reject_missing_columns(
    spark, tmp_path
):
    schema = (
        "id bigint, title string, revision_id bigint, timestamp string, text string"
    )
    articles_df = create_df(
        spark, [(7, "A", 1, "2024-03-01T10:00:00Z", "== a ==")], schema
    )
    articles_df.write.parquet(f"{tmp_path}/tables/enwiki.parquet")
    run_cli(f"merge-languages --articles {tmp_path}/tables --output {tmp_path}/merged")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/merged"), [("enwiki", 7, 1, "A", ["A"])]
    )

    articles_df.drop("title").write.parquet(f"{tmp_path}/tables/itwiki.parquet")
    create_df(spark, [("Q1", "A", "A")], schemas.links(LANGUAGE_PAIR)).write.parquet(
        f"{tmp_path}/links"
    )
    options = f"--articles {tmp_path}/tables --links {tmp_path}/links --output {tmp_path}/matches"
    with pytest.raises(ValueError, match="itwiki.parquet lacks the column title"):
        run_cli(f"align-pair {options} --sites enwiki itwiki")


def test_rules_are_mined_per_site_after_applying_both_stop_lists(spark, tmp_path):
    page_headings = [("enwiki", ["Aa", "Note", "Notes", "1999"])] * 5 + [
        ("enwiki", ["Aa"])
    ] * 5
    page_headings += [("itwiki", ["Aa", "Note", "Notes", "References"])] * 5
    pages = [
        (n, site, page_xml(n, "Title", make_page_text(headings)))
        for n, (site, headings) in enumerate(page_headings)
    ]
    rules_df = dumps.dumps_to_site_rules(
        spark,
        write_tables(tmp_path, page_dump=pages, stop_headings=make_stop_heading_rows()),
    )
    english_rules = [("AA", "NOTE", 0.5, "enwiki"), ("NOTE", "AA", 1.0, "enwiki")]
    assert_same_rows(
        rules_df,
        [
            *english_rules,
            ("AA", "NOTES", 1.0, "itwiki"),
            ("NOTES", "AA", 1.0, "itwiki"),
        ],
    )


def test_baskets_pruned_to_one_language_do_not_lower_rule_confidence(spark, tmp_path):
    lines = ["en:A\tit:B"] * 11 + ["en:A\tde:RARE"] * 10
    rules_df = mining.pruned_multilingual_rules(
        spark, write_tables(tmp_path, basket_lines=enumerate(lines))
    )
    assert_same_rows(rules_df, [("en:A", "it:B", 1.0), ("it:B", "en:A", 1.0)])


def test_entity_sections_includes_all_headings_of_linked_articles(spark, tmp_path):
    articles = [
        (1, "itwiki", "Uno", ["A"]),
        (1, "enwiki", "One", ["NOTES", "B", None, "B"]),
    ]
    articles += [(2, "enwiki", "Uno", ["C"])]
    data_dir = write_tables(
        tmp_path,
        article_sections=articles,
        entity_links=[("Q1", "One", "Uno", *NO_OTHER_TITLES)],
    )
    expected = [("Q1", ["enwiki"] * 3 + ["itwiki"], ["B", "B", "NOTES", "A"])]
    assert_same_rows(baskets.entity_sections(spark, data_dir), expected)


def test_precision_and_recall_ignore_null_labels(spark):
    label_by_heading = {
        "A": True,
        "B": True,
        "C": True,
        "D": True,
        "E": False,
        "F": None,
    }
    label_rows = [
        (1, "enwiki", heading, "itwiki", heading, label, False)
        for heading, label in label_by_heading.items()
    ]
    predictions_df = create_df(
        spark,
        [(*LANGUAGE_PAIR, heading, heading, 5) for heading in "AEFG"],
        schemas.MATCHES,
    )
    metrics_df = evaluate_against_labels(
        create_df(spark, label_rows, schemas.HEADING_LABELS), chosen=predictions_df
    )
    assert_same_rows(metrics_df, [("chosen", 4, 2, 1, 0.5, 0.25)])


def test_entity_with_many_headings_keeps_all_translation_pairs(spark):
    section_rows = [
        ("Q1", site, str(number)) for site in LANGUAGE_PAIR for number in range(300)
    ]
    probabilities_df = estimate_translation_probabilities(
        create_df(spark, section_rows, "entity_id string, lang string, heading string")
    )
    assert_same_rows(
        probabilities_df.selectExpr("count(*)", "min(probability)", "max(probability)"),
        [(90_000, 1 / 300, 1 / 300)],
    )
