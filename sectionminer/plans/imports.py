"""Import and validate the raw dumps, and merge the sites' articles into one table of headings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, struct, when

from sectionminer import schemas
from sectionminer.defaults import SITES
from sectionminer.operators.articles import (
    extract_sections,
    page_status,
    to_articles,
    union_languages,
)
from sectionminer.operators.entities import (
    classify_entity_status,
    filter_linked_entities,
    sitelinks_to_wide,
)
from sectionminer.runtime import checkpoint
from sectionminer.sources.dumps import (
    parse_entities,
    parse_pages,
    read_entity_dump,
    read_page_chunks,
    split_page_records,
    parse_valid_pages,
)
from sectionminer.sources.files import fail_if_exists
from sectionminer.sources.tables import (
    create_empty_df,
    read_site_articles,
    materialize_site_tables,
    materialize_table,
    write_table,
)


def read_site_pages(spark: SparkSession, dump_paths: Mapping[str, str]) -> DataFrame:
    """Read the valid pages from each site's XML dump, tagged with their ``origin``."""
    chunks_by_site = {
        site: read_page_chunks(spark, path) for site, path in dump_paths.items()
    }
    chunks = (
        union_languages(chunks_by_site)
        if chunks_by_site
        else create_empty_df(spark, "origin string, value string")
    )
    return parse_valid_pages(split_page_records(chunks))


def import_articles(
    spark: SparkSession, dump_paths: Mapping[str, str], output: str
) -> DataFrame:
    """Read each site's XML dump and write its articles to the table ``<output>/origin=<site>``."""
    return materialize_site_tables(
        to_articles(read_site_pages(spark, dump_paths)), output
    )


def import_links(
    spark: SparkSession, dump_path: str, output: str, sites: Sequence[str] = SITES
) -> DataFrame:
    """Read the entity dump and write one title column per site, for entities linked to at least two of the sites."""
    entities = filter_linked_entities(read_entity_dump(spark, dump_path), sites)
    return materialize_table(sitelinks_to_wide(entities, sites), output)


def merge_languages(
    spark: SparkSession,
    table_paths: Mapping[str, str],
    output: str,
    adjacent: bool = False,
) -> DataFrame:
    """Union the per-site article tables and write their headings to one table, skipping articles without headings."""
    articles_by_site = {
        site: read_site_articles(spark, path) for site, path in table_paths.items()
    }
    articles = (
        union_languages(articles_by_site)
        if articles_by_site
        else create_empty_df(spark, schemas.ARTICLES)
    )
    sections = extract_sections(
        articles.select("origin", "page_id", "revision_id", "title", "text"), adjacent
    )
    return materialize_table(sections, output)


def validate_page_records(records: DataFrame, quarantine_path: str) -> DataFrame:
    """Count records and distinct pages per site and status; write invalid records unchanged to ``quarantine_path``."""
    fail_if_exists(records.sparkSession, quarantine_path)
    is_valid = col("is_valid")
    validated = checkpoint(
        parse_pages(records).select(
            "origin",
            page_status().alias("status"),
            when(is_valid, col("page_id")).alias("page_id"),
            when(~is_valid, struct(*records.columns)).alias("rejected"),
        )
    )
    _write_rejected(validated, quarantine_path)
    return validated.groupBy("origin", "status").agg(
        count("*").alias("n_records"), count_distinct("page_id").alias("n_pages")
    )


def validate_entity_lines(
    lines: DataFrame, quarantine_path: str, sites: Sequence[str] = SITES
) -> DataFrame:
    """Count lines and distinct entities per status; write lines that are malformed or lack an id to quarantine."""
    fail_if_exists(lines.sparkSession, quarantine_path)
    is_rejected = col("defect").isin("malformed", "no_id")
    validated = checkpoint(
        parse_entities(lines).select(
            classify_entity_status(sites).alias("status"),
            "entity_id",
            when(
                is_rejected, struct(*lines.columns, col("defect").alias("status"))
            ).alias("rejected"),
        )
    )
    _write_rejected(validated, quarantine_path)
    return validated.groupBy("status").agg(
        count("*").alias("n_lines"), count_distinct("entity_id").alias("n_entities")
    )


def _write_rejected(validated: DataFrame, quarantine_path: str) -> None:
    write_table(
        validated.filter(col("rejected").isNotNull()).select("rejected.*"),
        quarantine_path,
    )
