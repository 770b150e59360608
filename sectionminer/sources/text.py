"""Readers and writers for line-oriented files: baskets, itemsets, rules and heading matches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, desc, get

from sectionminer import schemas
from sectionminer.functions.tokens import (
    join_items,
    json_line,
    line_items,
    qualify_item,
)
from sectionminer.runtime import checkpoint
from sectionminer.sources.tables import create_writer


def read_lines(
    spark: SparkSession, path: str, line_end: str | None = "\n"
) -> DataFrame:
    """Read plain or compressed text files into a ``raw_line`` column.

    Lines are split only on ``line_end``, so written lines round-trip unchanged. Pass ``None`` to split on LF, CRLF or CR.
    """
    return spark.read.text(path, lineSep=line_end).toDF("raw_line")


def write_lines(
    df: DataFrame, line_col: Column | str, path: str, compression: str = "none"
) -> None:
    """Write ``line_col`` as text to a new directory, one line per row."""
    create_writer(df.select(line_col)).text(path, compression=compression)


def write_raw_lines(lines: DataFrame, path: str) -> None:
    """Write the ``raw_line`` column as text to a new directory."""
    write_lines(lines, "raw_line", path)


def read_baskets(spark: SparkSession, path: str, distinct: bool = True) -> DataFrame:
    """Read one basket (``items``) per line. A blank line is an empty basket and counts towards the basket total."""
    return read_lines(spark, path).select(
        line_items("raw_line", distinct).alias("items")
    )


def write_baskets(baskets: DataFrame, path: str) -> None:
    """Write each basket's ``items`` as one tab-separated line, without its id.

    An item containing a tab is read back as two items, so jobs exchange arrays and use this format only for export.
    """
    write_lines(baskets, join_items("items"), path)


def read_itemsets(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON lines with ``items`` and ``freq``."""
    return spark.read.json(path, schema=schemas.ITEMSETS, mode="FAILFAST")


def write_itemsets(itemsets: DataFrame, path: str) -> None:
    """Write JSON lines with ``items`` and ``freq``."""
    write_lines(itemsets, json_line("items", "freq"), path)


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read rules written by ``write_rules``, unwrapping the ``consequent`` array to a single item."""
    stored_rules = spark.read.json(path, schema=schemas.STORED_RULES, mode="FAILFAST")
    return stored_rules.withColumn("consequent", get("consequent", 0))


def write_rules(rules: DataFrame, path: str) -> None:
    """Write JSON lines with ``antecedent`` and ``consequent`` arrays and ``confidence``."""
    write_lines(
        rules,
        json_line("antecedent", array("consequent").alias("consequent"), "confidence"),
        path,
    )


def write_pair_matches(matches: DataFrame, path: str) -> DataFrame:
    """Write one ``pair=<lang_a>-<lang_b>`` partition per language pair and return the matches in the order written.

    Each line holds two tokens and their count. Read in name order, a partition's files are sorted by descending count;
    the sort is range-partitioned, so a large pair is written by many tasks. Headings are qualified with ``site_a`` and
    ``site_b`` if those columns exist, and with ``lang_a`` and ``lang_b`` otherwise.
    """
    sort_cols = ["pair", desc("freq"), "heading_a", "heading_b"]
    sorted_matches = checkpoint(
        matches.withColumn("pair", concat_ws("-", "lang_a", "lang_b")).orderBy(
            *sort_cols
        )
    )

    col_prefix = "site" if "site_a" in matches.columns else "lang"
    tokens = array(
        qualify_item(f"{col_prefix}_a", "heading_a"),
        qualify_item(f"{col_prefix}_b", "heading_b"),
    )
    # The writer sorts each task's rows by the partition column, and preserves order only if it knows they are sorted.
    lines = sorted_matches.sortWithinPartitions(*sort_cols).select(
        "pair", join_items(tokens, col("freq")).alias("line")
    )
    create_writer(lines).partitionBy("pair").text(path)
    return sorted_matches.drop("pair")
