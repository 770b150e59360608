"""Exact and approximate queries that profile the quality and size of the input data."""

from pyspark.sql import DataFrame, SparkSession

from sectionminer.operators import audits, estimates
from sectionminer.operators.baskets import split_fields
from sectionminer.operators.itemsets import format_itemsets
from sectionminer.queries.inputs import load_entity_baskets, load_corpus_tables, load


def link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles and links per site that the exact title join leaves unmatched, and how many nearly match."""
    return audits.compute_link_coverage(
        load(spark, data_dir, "article_sections"), load(spark, data_dir, "entity_links")
    )


def language_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language pair's shared entity counts and the minimum support count for a match."""
    return audits.compute_language_pair_overlap(*load_corpus_tables(spark, data_dir))


def stop_list_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's top 50 headings by article count, flagged by stop list membership, to help update the list."""
    stop_headings = load(spark, data_dir, "stop_headings")
    return audits.find_stop_list_candidates(
        load(spark, data_dir, "article_sections"), stop_headings
    )


def stop_list_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the headings removed and the articles left empty by each of the two stop lists, per site."""
    return audits.compute_stop_list_impact(
        load(spark, data_dir, "article_sections"),
        load(spark, data_dir, "stop_headings"),
    )


def heading_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headings whose counts are split across variants differing only in markup, punctuation, spaces or accents."""
    return audits.find_spelling_variants(load(spark, data_dir, "article_sections"))


def conflicting_entity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of entities that link to the same articles, causing those articles' headings to be double-counted."""
    return audits.find_conflicting_entities(load(spark, data_dir, "entity_links"))


def approx_heading_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct headings and outlines per site."""
    return estimates.estimate_vocabulary(load(spark, data_dir, "article_sections"))


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent tokens with estimated counts, without counting the long tail."""
    return estimates.estimate_frequent_tokens(
        split_fields(load(spark, data_dir, "basket_lines"))
    )


def approx_basket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate basket size quantiles by number of languages, as an indicator of mining cost."""
    return estimates.estimate_size_quantiles(load_entity_baskets(spark, data_dir))


def approx_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the most frequent multilingual itemsets cheaply by mining all baskets with a high minimum support."""
    return format_itemsets(
        estimates.preview_itemsets(load(spark, data_dir, "basket_lines"))
    )


def approx_similar_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headings in different languages that occur on nearly the same entities, including rare translations."""
    return estimates.find_similar_tokens(load_entity_baskets(spark, data_dir))
