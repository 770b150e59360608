"""Test that the incremental update and streaming commands match the reference SQL queries."""

import shutil
from functools import partial
from pathlib import Path

import pytest

from sectionminer.plans.updates import LinkTable, SectionTable
from sectionminer.queries import revisions_sql, streams_sql
from sectionminer.queries.inputs import write_basket_file, load_corpus_tables, load
from sectionminer.queries.mining import single_language_rules
from sectionminer.runtime import run_concurrently
from sectionminer.sources.dumps import write_page_dumps
from sectionminer.streaming import articles, baskets
from tests.helpers import (
    assert_same_rows,
    run_cli,
    run_duckdb_query,
    read_table_rows,
    read_output_lines,
)


def test_update_sections_and_refresh_alignment_match_sql(spark, odd_data, output):
    table_option = f"--table {output}/sections"
    revisions_path = f"{odd_data}/article_revisions.parquet"
    sections_path = f"{odd_data}/article_sections.parquet"
    run_cli(
        f"update-sections {table_option} --revisions {revisions_path} --sections {sections_path}"
    )
    run_cli(f"update-sections {table_option} --revisions {revisions_path}")
    updated_df = SectionTable(spark, f"{output}/sections").read()
    assert_same_rows(
        updated_df, run_duckdb_query(odd_data, revisions_sql.UPDATED_SECTIONS)
    )

    links_path = f"{odd_data}/entity_links.parquet"
    run_cli(
        f"refresh-alignment {table_option} --links {links_path} --counts {output}/counts --output {output}/matches"
    )
    assert sorted(
        line
        for pair_dir in Path(output, "matches").glob("pair=*")
        for line in read_output_lines(pair_dir)
    ) == sorted(
        f"{lang_a}:{heading_a}\t{lang_b}:{heading_b}\t{freq}"
        for lang_a, lang_b, heading_a, heading_b, _, freq, status in run_duckdb_query(
            odd_data, revisions_sql.MATCH_CHANGES
        )
        if status != "lost"
    )


def test_update_links_from_dump_file_matches_sql(spark, odd_data, tmp_path, output):
    dump_path = tmp_path / "entities.json"
    dump_path.write_text(
        "\n".join(line for _, line in read_table_rows(odd_data, "entity_dump"))
    )
    run_cli(
        f"update-links --table {output} --entities {dump_path} --links {odd_data}/entity_links.parquet"
    )
    expected = [
        row[:-1] for row in run_duckdb_query(odd_data, revisions_sql.UPDATED_LINKS)
    ]
    assert_same_rows(LinkTable(spark, output).read().drop("line_no"), expected)


def test_streaming_commands_process_all_landing_files(spark, odd_data, tmp_path):
    for table_name in ("article_revisions", "article_sections"):
        (tmp_path / table_name).mkdir()
        shutil.copy(f"{odd_data}/{table_name}.parquet", tmp_path / table_name)
    write_page_dumps(load(spark, odd_data, "page_dump"), f"{tmp_path}/dumps")
    single_language_rules(spark, odd_data, f"{tmp_path}/mined")
    revisions_path = f"{tmp_path}/article_revisions"
    baskets_path = write_basket_file(spark, odd_data)
    rules_path = f"{tmp_path}/mined/rules"
    _, links_df, stop_headings = load_corpus_tables(spark, odd_data)

    def assert_command_matches_sql(command, landing_args, job_factory, sql):
        run_cli(f"{command} --landing {landing_args} --output {tmp_path}/{command}")
        assert_same_rows(
            job_factory(spark, f"{tmp_path}/{command}").result(),
            run_duckdb_query(odd_data, sql),
            label=command,
        )

    cases = [
        (
            "stream-dumps",
            f"{tmp_path}/dumps",
            articles.SectionImport,
            streams_sql.DISTINCT_IMPORTED_SECTIONS,
        ),
        (
            "stream-current-sections",
            revisions_path,
            articles.CurrentSections,
            streams_sql.CURRENT_SECTIONS,
        ),
        (
            "stream-daily-counts",
            revisions_path,
            articles.DailyHeadingCounts,
            streams_sql.DAILY_HEADING_COUNTS,
        ),
        (
            "stream-token-counts",
            baskets_path,
            baskets.TokenCounts,
            streams_sql.TOKEN_COUNTS,
        ),
        (
            "stream-token-pairs",
            baskets_path,
            baskets.CrossLanguagePairs,
            streams_sql.CROSS_LANGUAGE_PAIRS,
        ),
        (
            "stream-recommendations",
            f"{revisions_path} --rules {rules_path}",
            partial(articles.RevisionRecommendations, rules_path=rules_path),
            streams_sql.REVISION_RECOMMENDATIONS,
        ),
        (
            "stream-baskets",
            f"{tmp_path}/article_sections --links {odd_data}/entity_links.parquet",
            partial(baskets.EntityBaskets, links=links_df, stop_headings=stop_headings),
            streams_sql.DISTINCT_ENTITY_BASKETS,
        ),
    ]
    run_concurrently(
        spark, *(partial(assert_command_matches_sql, *case) for case in cases)
    )


def test_import_articles_rejects_dump_path_without_site(capsys):
    with pytest.raises(SystemExit):
        run_cli("import-articles --pages dump.xml --output out")
    assert "expected SITE=PATH" in capsys.readouterr().err
