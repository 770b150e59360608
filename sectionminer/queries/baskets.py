"""Queries that link articles to entities, build baskets, and count and prune their tokens."""

from pyspark.sql import DataFrame, SparkSession

from sectionminer.functions.tokens import join_items
from sectionminer.operators import baskets, entities, pruning
from sectionminer.operators.sections import (
    filter_multilingual,
    group_entity_sections,
    build_linked_section_rows,
)
from sectionminer.plans.mining import export_baskets
from sectionminer.queries.inputs import (
    write_basket_file,
    load_entity_baskets,
    load_entity_headings,
    load_corpus_tables,
    load,
    resolve_output_folder,
)
from sectionminer.sources.text import read_lines


def unpivot_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide link table to one row per entity, site and title."""
    return entities.unpivot_titles(load(spark, data_dir, "entity_links"))


def link_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each article to its entity on site and title."""
    return entities.link_articles(
        load(spark, data_dir, "article_sections"), unpivot_titles(spark, data_dir)
    )


def entity_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each linked entity's ``headings`` and their ``langs``, without stop list filtering."""
    grouped_df = group_entity_sections(link_articles(spark, data_dir))
    return grouped_df.select("entity_id", "sections.lang", "sections.heading").toDF(
        "entity_id", "langs", "headings"
    )


def clean_section_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alignment input: every heading occurrence of multilingual entities, filtered by the full stop list."""
    return filter_multilingual(
        build_linked_section_rows(*load_corpus_tables(spark, data_dir))
    )


def multilingual_baskets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build one basket of site-prefixed headings per multilingual entity and export the baskets as text."""
    baskets_df = baskets.build_multilingual_baskets(
        *load_corpus_tables(spark, data_dir)
    )
    return export_baskets(
        baskets_df, resolve_output_folder(spark, output, "multilingual_baskets")
    ).toDF("entity_id", "tokens")


def language_pair_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each language pair, build one basket per entity that has headings in both languages."""
    return baskets.build_language_pair_baskets(
        load_entity_headings(spark, data_dir)
    ).withColumnRenamed("items", "tokens")


def single_language_baskets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build one basket of cleaned headings per article in the single-language corpus and export the baskets as text."""
    baskets_df = baskets.build_single_language_baskets(
        load(spark, data_dir, "last_revisions")
    )
    exported_df = export_baskets(
        baskets_df, resolve_output_folder(spark, output, "single_language_baskets")
    )
    return exported_df.select("page_id", join_items("items").alias("basket"))


def section_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the fields of a basket file by frequency."""
    return baskets.compute_section_stats(
        baskets.split_fields(read_lines(spark, write_basket_file(spark, data_dir)))
    )


def prune_rare_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove rare tokens and keep only the baskets that are still multilingual."""
    return pruning.prune_rare_items(
        load_entity_baskets(spark, data_dir, distinct=False)
    ).toDF("line_no", "tokens")


def prune_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune baskets iteratively until every remaining token is frequent among the remaining baskets."""
    return pruning.prune_until_stable(
        load_entity_baskets(spark, data_dir, distinct=False)
    ).toDF("line_no", "tokens")


def prune_cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the vocabulary size and basket count at several rare-token cutoffs, to help tune the cutoff."""
    return pruning.sweep_cutoffs(load_entity_baskets(spark, data_dir, distinct=False))
