"""Align a single language pair from existing per-site article tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sectionminer.defaults import MULTILINGUAL_SUPPORT
from sectionminer.operators.alignment import MATCH_KEY, matches_with_examples
from sectionminer.operators.articles import extract_sections, union_languages
from sectionminer.operators.entities import link_articles, unpivot_titles
from sectionminer.operators.evidence import build_evidence
from sectionminer.operators.revisions import get_latest_revisions
from sectionminer.operators.sections import explode_sections, select_language_pair
from sectionminer.operators.stop_lists import drop_lang_stop_sections
from sectionminer.runtime import checkpoint, run_concurrently
from sectionminer.sources.files import fail_if_exists
from sectionminer.sources.tables import (
    DUMP_COLUMN_NAMES,
    list_article_tables,
    read_site_articles,
    write_table,
)
from sectionminer.sources.text import write_pair_matches


def export_article_tables(
    revisions: DataFrame, tables_dir: str, sites: Sequence[str]
) -> None:
    """Write each page's latest revision with non-null text to ``<tables_dir>/<site>.parquet``, with dump column names."""

    def export_site(site: str) -> None:
        latest = get_latest_revisions(
            revisions.filter((col("origin") == site) & col("text").isNotNull())
        )
        articles = latest.select("page_id", "title", "revision_id", "edited_at", "text")
        write_table(
            articles.withColumnsRenamed(DUMP_COLUMN_NAMES),
            f"{tables_dir}/{site}.parquet",
        )

    run_concurrently(
        revisions.sparkSession, *(partial(export_site, site) for site in sites)
    )


def align_site_pair(
    tables_dir: str,
    links: DataFrame,
    stop_headings: DataFrame,
    sites: Sequence[str],
    output: str,
    min_support: float = MULTILINGUAL_SUPPORT,
) -> DataFrame:
    """Align two sites from their article tables in ``tables_dir``, and write the ranked matches as text to ``output``.

    Each returned match includes the lowest id of an entity that has it (``example_entity_id``), and that entity's
    lowest page id for each of the two headings (``page_id_a`` and ``page_id_b``). No other site's table is read.
    """
    spark = links.sparkSession
    if len(set(sites)) != 2 or len(sites) != 2:
        raise ValueError(f"Expected two different sites, got {list(sites)}")
    fail_if_exists(spark, output)
    table_paths = list_article_tables(spark, tables_dir)
    if missing_sites := [site for site in sites if site not in table_paths]:
        raise FileNotFoundError(
            f"{tables_dir} holds no table of {' or '.join(missing_sites)}."
        )

    articles = union_languages(
        {site: read_site_articles(spark, table_paths[site]) for site in sites}
    )
    min_page_id = F.min("page_id").alias("page_id")
    article_sections = (
        extract_sections(articles)
        .groupBy("origin", "title", "sections")
        .agg(min_page_id)
    )
    linked_sections = explode_sections(
        link_articles(article_sections, unpivot_titles(links, sites).distinct()),
        "page_id",
    )
    section_rows = select_language_pair(
        drop_lang_stop_sections(linked_sections, stop_headings), *sites
    )
    section_rows = checkpoint(
        section_rows.groupBy("entity_id", "lang", "heading").agg(min_page_id)
    )

    matches = matches_with_examples(build_evidence(section_rows, sites, min_support))
    for side in "ab":
        join_keys = ["example_entity_id", f"lang_{side}", f"heading_{side}"]
        matches = matches.join(
            section_rows.toDF(*join_keys, f"page_id_{side}"), join_keys
        )
    return write_pair_matches(
        matches.select(
            *MATCH_KEY, "freq", "example_entity_id", "page_id_a", "page_id_b"
        ),
        output,
    )
