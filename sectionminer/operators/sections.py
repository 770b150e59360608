"""Section rows: one row of ``entity_id``, ``lang`` and ``heading`` per heading of a linked article.

The multilingual jobs use these rows instead of one array per entity, so no entity has to fit in a single task.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    count_distinct,
    explode,
    flatten,
    sort_array,
)

from sectionminer.defaults import MIN_LANGUAGES, SITES
from sectionminer.functions.tokens import tag_sections
from sectionminer.operators.entities import link_articles, unpivot_titles
from sectionminer.operators.stop_lists import drop_lang_stop_sections
from sectionminer.runtime import checkpoint, prepare_lookup_table


def explode_sections(articles: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode linked articles into one section row per non-null heading, keeping ``extra_cols``."""
    rows = articles.select(
        "entity_id",
        col("origin").alias("lang"),
        explode("sections").alias("heading"),
        *extra_cols
    )
    return rows.filter(col("heading").isNotNull())


def merge_articles_within_batches(articles: DataFrame) -> DataFrame:
    """Merge and deduplicate ``sections`` by ``origin`` and ``title`` within each Arrow batch.

    This reduces skew from hot titles without a shuffle or state, so it works on streams. Articles with a null title
    are dropped.
    """
    key_cols = ["origin", "title"]

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parent_keys = pa.table(
                batch.select(key_cols).take(batch["sections"].value_parent_indices())
            )
            exploded = parent_keys.append_column("heading", batch["sections"].flatten())
            merged = exploded.group_by(key_cols, use_threads=False).aggregate(
                [("heading", "distinct")]
            )
            yield from merged.select([*key_cols, "heading_distinct"]).rename_columns(
                [*key_cols, "sections"]
            ).to_batches()

    titled_articles = articles.filter(col("title").isNotNull()).select(
        *key_cols, "sections"
    )
    return titled_articles.mapInArrow(
        merge_batches, "origin string, title string, sections array<string>"
    )


def build_linked_section_rows(
    article_sections: DataFrame,
    links: DataFrame,
    stop_headings: DataFrame,
    sites: Sequence[str] = SITES,
) -> DataFrame:
    """Return every heading occurrence in linked articles, except stop headings. Duplicate rows fan out in the join."""
    linked = link_articles(article_sections, unpivot_titles(links, sites))
    return drop_lang_stop_sections(explode_sections(linked), stop_headings)


def build_entity_section_rows(
    article_sections: DataFrame,
    links: DataFrame,
    stop_headings: DataFrame,
    sites: Sequence[str] = SITES,
) -> DataFrame:
    """Build section rows for jobs that only need to know which headings an entity has, not how often they occur.

    Articles and links are deduplicated before the join to avoid fan-out, but a heading may still repeat.
    """
    return build_section_rows_from_titles(
        article_sections, unpivot_titles(links, sites), stop_headings
    )


def build_section_rows_from_titles(
    article_sections: DataFrame, titles: DataFrame, stop_headings: DataFrame
) -> DataFrame:
    """Like ``build_entity_section_rows``, for links already unpivoted to ``entity_id``, ``lang`` and ``title``."""
    articles = article_sections.select("origin", "title", "sections").distinct()
    return drop_lang_stop_sections(
        explode_sections(link_articles(articles, titles.distinct())), stop_headings
    )


def filter_multilingual(
    section_rows: DataFrame, min_langs: int = MIN_LANGUAGES
) -> DataFrame:
    """Keep the rows of entities that have headings in at least ``min_langs`` sites."""
    section_rows = checkpoint(section_rows)
    entities = section_rows.groupBy("entity_id").agg(
        count_distinct("lang").alias("n_langs")
    )
    return section_rows.join(
        prepare_lookup_table(entities.filter(col("n_langs") >= min_langs)),
        "entity_id",
        "left_semi",
    )


def group_entity_sections(linked_articles: DataFrame) -> DataFrame:
    """Collect each entity's headings into ``sections``, a sorted array of (site, heading) structs."""
    tagged = tag_sections(col("origin"), array_compact("sections"))
    return linked_articles.groupBy("entity_id").agg(
        sort_array(flatten(collect_list(tagged))).alias("sections")
    )


def select_language_pair(
    section_rows: DataFrame, lang_a: str, lang_b: str
) -> DataFrame:
    """Keep the rows whose ``lang`` is ``lang_a`` or ``lang_b``."""
    return section_rows.filter(col("lang").isin(lang_a, lang_b))
