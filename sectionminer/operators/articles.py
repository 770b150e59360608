"""Convert dump pages to articles and extract headings from article text."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from sectionminer.defaults import ARTICLE_NAMESPACE
from sectionminer.functions.headings import find_headings, page_sections
from sectionminer.functions.records import prevent_pushdown


def filter_articles(pages: DataFrame, ns: int = ARTICLE_NAMESPACE) -> DataFrame:
    """Keep the non-redirect pages in the given namespace."""
    return pages.filter((col("ns") == ns) & ~col("is_redirect"))


def flatten_revision(pages: DataFrame) -> DataFrame:
    """Flatten the ``revision`` struct into ``revision_id``, ``edited_at`` and ``text`` columns."""
    return pages.select("*", "revision.*").drop("revision")


def to_articles(pages: DataFrame) -> DataFrame:
    """Filter pages to articles and flatten them."""
    return flatten_revision(filter_articles(pages)).drop(
        "ns", "is_redirect", "redirect_title"
    )


def catalogue_pages(pages: DataFrame) -> DataFrame:
    """Flatten all pages, replacing ``text`` with its length in code points (``text_chars``)."""
    text_chars = coalesce(length("text"), lit(0)).cast("bigint")
    return flatten_revision(pages).withColumn("text_chars", text_chars).drop("text")


def page_status() -> Column:
    """Return the import status of a parsed record. Only ``article`` and ``no_text`` records are imported."""
    return (
        when(~col("is_valid"), "bad")
        .when(col("ns") != ARTICLE_NAMESPACE, "other_namespace")
        .when(col("is_redirect"), "redirect")
        .when(col("revision.text").isNull(), "no_text")
        .otherwise("article")
    )


def union_languages(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-site tables, tagging each row with its site in ``origin``."""
    if not tables:
        raise ValueError("There is no site to combine.")
    tagged = [
        table.select(lit(site).alias("origin"), "*") for site, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, tagged)


def extract_sections(
    articles: DataFrame, adjacent: bool = False, keep_empty: bool = False
) -> DataFrame:
    """Replace ``text`` with ``sections``: its normalized level-2 headings, in order and including duplicates.

    Rows with null text are dropped, as are rows without headings unless ``keep_empty`` is set.
    """
    sections = prevent_pushdown(page_sections("text", adjacent)).alias("sections")
    extracted = (
        articles.filter(col("text").isNotNull()).select("*", sections).drop("text")
    )
    return extracted if keep_empty else extracted.filter(size("sections") > 0)


def recover_adjacent_sections(articles: DataFrame) -> DataFrame:
    """Extract ``sections`` including adjacent headings; ``n_recovered`` counts those the default extraction misses."""
    extracted = extract_sections(
        articles.withColumn("original", col("text")), adjacent=True
    )
    n_recovered = size("sections") - size(find_headings("original"))
    return extracted.withColumn("n_recovered", n_recovered).drop("original")
