"""Queries on page revisions, and incremental table updates from revisions and newer dumps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from sectionminer.defaults import SITES
from sectionminer.operators import revisions
from sectionminer.operators.articles import recover_adjacent_sections
from sectionminer.plans.imports import merge_languages
from sectionminer.plans.site_pair import align_site_pair, export_article_tables
from sectionminer.plans.updates import LinkTable, MatchCounts, SectionTable
from sectionminer.queries.inputs import load_corpus_tables, load, resolve_output_folder
from sectionminer.runtime import checkpoint, make_unique_path
from sectionminer.sources.dumps import parse_valid_entities
from sectionminer.sources.tables import list_site_partitions, materialize_site_tables
from sectionminer.sources.text import write_pair_matches
from sectionminer.streaming.replay import split_by_arrival


def merge_language_sections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Combine the per-site article tables into one table of level-2 headings, treating each revision as an article."""
    output = resolve_output_folder(spark, output, "merged_sections")
    articles_path = make_unique_path(spark, "articles")
    site_revisions = load(spark, data_dir, "article_revisions").filter(
        col("origin").isin(*SITES)
    )
    materialize_site_tables(site_revisions.drop("received_at"), articles_path)
    return merge_languages(spark, list_site_partitions(spark, articles_path), output)


def extract_adjacent_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each revision's headings, including adjacent ones, and count those the default extraction misses."""
    revision_texts = load(spark, data_dir, "article_revisions").select(
        "origin", "revision_id", "text"
    )
    return recover_adjacent_sections(revision_texts).distinct()


def build_last_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each page's latest revision and raw headings per site, as input for single-language mining."""
    latest_revisions = revisions.get_latest_raw_sections(
        load(spark, data_dir, "article_revisions")
    )
    return materialize_site_tables(
        latest_revisions, resolve_output_folder(spark, output, "last_revisions")
    )


def article_tables_to_pair_alignment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sites: Sequence[str] = SITES[:2],
) -> DataFrame:
    """Export two sites' latest articles as tables and align their headings, with example pages for each match."""
    output = resolve_output_folder(spark, output, "pair_alignment")
    tables_path = make_unique_path(spark, "article_tables")
    export_article_tables(
        load(spark, data_dir, "article_revisions"), tables_path, sites
    )
    links, stop_headings = (
        load(spark, data_dir, name) for name in ("entity_links", "stop_headings")
    )
    return align_site_pair(tables_path, links, stop_headings, sites, output)


def heading_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edits that replace one heading with another, to identify synonyms within a language."""
    return revisions.count_heading_renames(load(spark, data_dir, "article_revisions"))


def upsert_article_sections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the imported headings, upsert the revisions in two batches in arrival order, and return the table."""
    table = SectionTable(
        spark, resolve_output_folder(spark, output, "article_sections")
    )
    table.create(load(spark, data_dir, "article_sections"))
    for batch in split_by_arrival(
        load(spark, data_dir, "article_revisions"), unix_micros("received_at"), 2
    ):
        table.apply(batch)
    return table.read()


def upsert_entity_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the imported links, upsert the newer entity dump, and return the table."""
    table = LinkTable(spark, resolve_output_folder(spark, output, "entity_links"))
    table.create(load(spark, data_dir, "entity_links"))
    table.apply(parse_valid_entities(load(spark, data_dir, "entity_dump")))
    return table.read()


def refresh_alignment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the stored match counts from the revisions and label each match as ``new``, ``lost`` or ``kept``."""
    output = resolve_output_folder(spark, output, "refreshed_alignment")
    article_sections, links, stop_headings = load_corpus_tables(spark, data_dir)
    section_table = SectionTable(spark, f"{output}/article_sections")
    match_counts = MatchCounts(
        f"{output}/match_counts", section_table, links, stop_headings
    )

    section_table.create(article_sections)
    before = match_counts.refresh()
    section_table.apply(load(spark, data_dir, "article_revisions"))
    changes = checkpoint(match_counts.compare(before, match_counts.refresh()))

    matches = changes.filter(col("status") != "lost").withColumnRenamed(
        "freq_after", "freq"
    )
    write_pair_matches(matches, f"{output}/matches")
    return changes
