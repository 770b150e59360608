"""Queries that replay a table through a streaming job, stopping and resuming it, and return its final table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from sectionminer import schemas
from sectionminer.defaults import (
    SINGLE_LANGUAGE_CONFIDENCE,
    SINGLE_LANGUAGE_SUPPORT,
    SITES,
)
from sectionminer.functions.sites import site_position
from sectionminer.operators.rules import mine_association_rules
from sectionminer.queries.inputs import (
    load_article_baskets,
    load_corpus_tables,
    load,
    resolve_output_folder,
)
from sectionminer.sources.text import write_rules
from sectionminer.streaming.articles import (
    CurrentSections,
    DailyHeadingCounts,
    RevisionRecommendations,
    SectionImport,
)
from sectionminer.streaming.baskets import (
    CrossLanguagePairs,
    EntityBaskets,
    TokenCounts,
)
from sectionminer.streaming.job import StreamJob
from sectionminer.streaming.replay import (
    DUMP_FORMAT,
    LINE_FORMAT,
    create_parquet_format,
    replay,
)


def stream_import_sections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest XML dump files as they arrive and append each article's headings to a table exactly once."""
    job = SectionImport(spark, resolve_output_folder(spark, output, "section_import"))
    return replay(
        job, load(spark, data_dir, "page_dump"), col("record_no"), DUMP_FORMAT
    )


def stream_current_sections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the current headings of each edited page, handling late and duplicate revisions."""
    return _replay_revisions(
        CurrentSections(
            spark, resolve_output_folder(spark, output, "current_sections")
        ),
        data_dir,
    )


def stream_daily_heading_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the headings of edited pages per day and site, excluding revisions that arrive too late."""
    return _replay_revisions(
        DailyHeadingCounts(spark, resolve_output_folder(spark, output, "daily_counts")),
        data_dir,
    )


def stream_recommend_sections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine and write association rules, then use them to recommend sections for each incoming English revision."""
    output = resolve_output_folder(spark, output, "revision_recommendations")
    rules = mine_association_rules(
        load_article_baskets(spark, data_dir),
        SINGLE_LANGUAGE_SUPPORT,
        SINGLE_LANGUAGE_CONFIDENCE,
    )
    write_rules(rules, f"{output}/rules")
    return _replay_revisions(
        RevisionRecommendations(spark, output, f"{output}/rules"), data_dir
    )


def stream_section_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running token counts as basket files arrive."""
    return _replay_basket_lines(
        TokenCounts(spark, resolve_output_folder(spark, output, "token_counts")),
        data_dir,
    )


def stream_cross_language_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the frequent cross-language token pairs as basket files arrive."""
    return _replay_basket_lines(
        CrossLanguagePairs(spark, resolve_output_folder(spark, output, "token_pairs")),
        data_dir,
    )


def stream_entity_baskets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build multilingual baskets incrementally as articles arrive one site at a time."""
    article_sections, links, stop_headings = load_corpus_tables(spark, data_dir)
    job = EntityBaskets(
        spark,
        resolve_output_folder(spark, output, "entity_baskets"),
        links,
        stop_headings,
    )
    baskets = replay(
        job,
        article_sections,
        site_position("origin", SITES),
        create_parquet_format(schemas.ARTICLE_SECTIONS),
    )
    return baskets.withColumnRenamed("items", "tokens")


def _replay_revisions(job: StreamJob, data_dir: str) -> DataFrame:
    revisions = load(job.spark, data_dir, "article_revisions")
    return replay(
        job,
        revisions,
        unix_micros("received_at"),
        create_parquet_format(schemas.REVISIONS),
    )


def _replay_basket_lines(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(
        job, load(job.spark, data_dir, "basket_lines"), col("line_no"), LINE_FORMAT
    )
