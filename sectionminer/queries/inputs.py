"""Input table loaders and helpers shared by the queries."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sectionminer import schemas
from sectionminer.operators.baskets import (
    drop_empty_heading,
    parse_baskets,
    build_single_language_baskets,
)
from sectionminer.operators.sections import build_entity_section_rows
from sectionminer.runtime import make_unique_path
from sectionminer.sources.files import fail_if_exists
from sectionminer.sources.tables import read_table
from sectionminer.sources.text import write_raw_lines

# Each table is stored as a file or directory at <data_dir>/<table_name>.parquet.
TABLE_SCHEMAS = {
    "page_dump": schemas.PAGE_RECORDS,
    "entity_dump": schemas.NUMBERED_LINES,
    "article_revisions": schemas.REVISIONS,
    "article_sections": schemas.ARTICLE_SECTIONS,
    "entity_links": schemas.links(),
    "last_revisions": schemas.LAST_REVISIONS,
    "basket_lines": schemas.NUMBERED_LINES,
    "stop_headings": schemas.STOP_HEADINGS,
    "heading_labels": schemas.HEADING_LABELS,
}

# Pages whose ID is a multiple of this value are held out as the test set for model evaluation.
TEST_PAGE_MODULUS = 5


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return read_table(
        spark, f"{data_dir}/{table_name}.parquet", TABLE_SCHEMAS[table_name]
    )


def resolve_output_folder(spark: SparkSession, output: str | None, name: str) -> str:
    """Return ``output``, which must not exist yet, defaulting to a unique path under the shared directory."""
    output = output or make_unique_path(spark, name)
    fail_if_exists(spark, output)
    logging.getLogger(__name__).info("Writing %s to %s", name, output)
    return output


def load_corpus_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the article sections, entity links and stop headings tables, in that order."""
    return [
        load(spark, data_dir, name)
        for name in ("article_sections", "entity_links", "stop_headings")
    ]


def load_entity_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the section rows used as input to alignment."""
    return build_entity_section_rows(*load_corpus_tables(spark, data_dir))


def load_entity_baskets(
    spark: SparkSession, data_dir: str, distinct: bool = True
) -> DataFrame:
    """Load one multilingual basket per ``line_no``."""
    return parse_baskets(load(spark, data_dir, "basket_lines"), distinct)


def write_basket_file(spark: SparkSession, data_dir: str) -> str:
    """Write the basket lines to a new directory for jobs that take text input, and return its path."""
    path = make_unique_path(spark, "basket_lines")
    write_raw_lines(load(spark, data_dir, "basket_lines"), path)
    return path


def load_article_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned, non-empty headings of each ``page_id`` in the single-language corpus, in page order."""
    return drop_empty_heading(
        build_single_language_baskets(load(spark, data_dir, "last_revisions"))
    )


def split_train_test(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split pages into training and test sets by ``page_id``."""
    is_test = col("page_id") % TEST_PAGE_MODULUS == 0
    return pages.filter(~is_test), pages.filter(is_test)
