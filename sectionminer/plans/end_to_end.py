"""End-to-end pipelines from the raw dumps to baskets, rules or heading matches.

Every step writes its output under ``<output>/<step>``. Rerunning a job with the same output runs only the steps that
are incomplete or whose settings or dump files changed, and jobs reuse the steps that they have in common. Changes to a
dump file are detected by its path, size and modification time.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, concat_ws, xxhash64

from sectionminer import schemas
from sectionminer.defaults import (
    MIN_BASKETS,
    MULTILINGUAL_CONFIDENCE,
    MULTILINGUAL_SUPPORT,
    SITES,
)
from sectionminer.operators.alignment import (
    MATCH_KEY,
    compare_alignments,
    mine_language_pairs,
    rank_pair_matches,
    score_matches,
)
from sectionminer.operators.baskets import build_multilingual_baskets
from sectionminer.operators.dictionary import find_mutual_best_matches
from sectionminer.operators.entities import unpivot_titles
from sectionminer.operators.evidence import build_evidence
from sectionminer.operators.patterns import frequent_itemsets
from sectionminer.operators.redirects import resolve_links
from sectionminer.operators.rules import generate_rules_from_itemsets
from sectionminer.operators.section_texts import pair_section_texts
from sectionminer.operators.sections import (
    build_entity_section_rows,
    build_section_rows_from_titles,
)
from sectionminer.operators.stop_lists import get_default_stop_headings
from sectionminer.plans.imports import (
    import_articles,
    import_links,
    merge_languages,
    read_site_pages,
)
from sectionminer.plans.steps import run_step
from sectionminer.runtime import run_concurrently
from sectionminer.sources.files import describe_files
from sectionminer.sources.tables import (
    create_writer,
    read_table,
    list_site_partitions,
    write_table,
)
from sectionminer.sources.text import (
    read_itemsets,
    read_rules,
    write_baskets,
    write_itemsets,
    write_pair_matches,
    write_rules,
)


class DumpPaths(NamedTuple):
    """Input paths: a file, directory or glob for each site's page dump, and one for the entity dump."""

    pages: Mapping[str, str]
    entities: str

    def pages_of(self, sites: Sequence[str]) -> dict[str, str]:
        """Return the page dump path of each given site, skipping sites without one."""
        return {site: self.pages[site] for site in sites if site in self.pages}


class _Corpus(NamedTuple):
    article_sections: DataFrame
    links: DataFrame
    stop_headings: DataFrame


def import_dumps(
    spark: SparkSession, dumps: DumpPaths, output: str, sites: Sequence[str] = SITES
) -> list[str]:
    """Run the first two steps, ``articles`` and ``links``, and return the paths of their tables."""
    page_paths = dumps.pages_of(sites)
    page_metadata = {
        site: describe_files(spark, path) for site, path in page_paths.items()
    }
    return run_concurrently(
        spark,
        lambda: run_step(
            spark,
            f"{output}/articles",
            page_metadata,
            lambda path: import_articles(spark, page_paths, path),
        ),
        lambda: run_step(
            spark,
            f"{output}/links",
            [describe_files(spark, dumps.entities), sites],
            lambda path: import_links(spark, dumps.entities, path, sites),
        ),
    )


def dumps_to_baskets(
    spark: SparkSession,
    dumps: DumpPaths,
    output: str,
    sites: Sequence[str] = SITES,
    stop_headings: DataFrame | None = None,
) -> DataFrame:
    """Build one basket per multilingual entity, written as a table to ``baskets`` and as text to ``basket_lines``."""
    baskets_path = _store_baskets(spark, dumps, output, sites, stop_headings)
    baskets = read_table(spark, baskets_path, schemas.ENTITY_BASKETS)
    run_step(
        spark,
        f"{output}/basket_lines",
        baskets_path,
        lambda path: write_baskets(baskets, path),
    )
    return baskets


def dumps_to_rules(
    spark: SparkSession,
    dumps: DumpPaths,
    output: str,
    sites: Sequence[str] = SITES,
    stop_headings: DataFrame | None = None,
    min_support: float = MULTILINGUAL_SUPPORT,
    min_confidence: float = MULTILINGUAL_CONFIDENCE,
    min_baskets: int = MIN_BASKETS,
) -> DataFrame:
    """Mine the multilingual baskets, write ``itemsets`` and ``rules`` as JSON lines, and return the rules."""
    baskets_path = _store_baskets(spark, dumps, output, sites, stop_headings)
    baskets = read_table(spark, baskets_path, schemas.ENTITY_BASKETS)
    itemsets_path = run_step(
        spark,
        f"{output}/itemsets",
        [baskets_path, min_support, min_baskets],
        lambda path: write_itemsets(
            frequent_itemsets(baskets, min_support, min_baskets), path
        ),
    )
    rules_path = run_step(
        spark,
        f"{output}/rules",
        [itemsets_path, min_confidence],
        lambda path: write_rules(
            generate_rules_from_itemsets(
                read_itemsets(spark, itemsets_path), min_confidence
            ),
            path,
        ),
    )
    return read_rules(spark, rules_path)


def dumps_to_alignment(
    spark: SparkSession,
    dumps: DumpPaths,
    output: str,
    sites: Sequence[str] = SITES,
    stop_headings: DataFrame | None = None,
    min_support: float = MULTILINGUAL_SUPPORT,
) -> DataFrame:
    """Align headings, write the ``matches`` table and the ranked ``match_lines`` text files, and return the matches."""
    corpus, cache_key = _prepare_corpus(spark, dumps, output, sites, stop_headings)

    def write_matches(path: str) -> None:
        mined_matches = mine_language_pairs(
            build_entity_section_rows(*corpus, sites), sites, min_support
        )
        write_table(mined_matches.select(*MATCH_KEY, "freq"), path)

    matches_path = run_step(
        spark, f"{output}/matches", [cache_key, min_support], write_matches
    )
    matches = read_table(spark, matches_path, schemas.MATCHES)
    run_step(
        spark,
        f"{output}/match_lines",
        matches_path,
        lambda path: write_pair_matches(matches, path),
    )
    return rank_pair_matches(matches)


def dumps_to_redirect_alignment(
    spark: SparkSession,
    dumps: DumpPaths,
    output: str,
    sites: Sequence[str] = SITES,
    stop_headings: DataFrame | None = None,
    min_support: float = MULTILINGUAL_SUPPORT,
) -> DataFrame:
    """Align headings before and after resolving redirects in the links, and return how the matches changed.

    Writes the tables ``moved_links`` and ``match_changes``, and the updated matches as text to ``moved_match_lines``.
    """
    corpus, cache_key = _prepare_corpus(spark, dumps, output, sites, stop_headings)
    titles = unpivot_titles(corpus.links, sites)

    def write_resolved_links(path: str) -> None:
        write_table(
            resolve_links(titles, read_site_pages(spark, dumps.pages_of(sites))), path
        )

    resolved_links_path = run_step(
        spark, f"{output}/moved_links", cache_key, write_resolved_links
    )

    def write_changes(path: str) -> None:
        final_titles = read_table(spark, resolved_links_path).select(
            "entity_id", "lang", col("final_title").alias("title")
        )
        resolved_rows = build_section_rows_from_titles(
            corpus.article_sections, final_titles, corpus.stop_headings
        )
        write_table(
            compare_alignments(
                build_entity_section_rows(*corpus, sites),
                resolved_rows,
                sites,
                min_support,
            ),
            path,
        )

    changes_path = run_step(
        spark,
        f"{output}/match_changes",
        [resolved_links_path, min_support],
        write_changes,
    )
    changes = read_table(spark, changes_path)
    matches = changes.filter(col("status") != "lost").withColumnRenamed(
        "freq_after", "freq"
    )
    run_step(
        spark,
        f"{output}/moved_match_lines",
        changes_path,
        lambda path: write_pair_matches(matches, path),
    )
    return changes


def dumps_to_section_texts(
    spark: SparkSession,
    dumps: DumpPaths,
    output: str,
    sites: Sequence[str] = SITES,
    stop_headings: DataFrame | None = None,
    min_support: float = MULTILINGUAL_SUPPORT,
    min_baskets: int = MIN_BASKETS,
) -> DataFrame:
    """Return the paired texts of sections whose headings are mutual best matches.

    The result is written under ``section_texts``, partitioned by language pair.
    """
    corpus, cache_key = _prepare_corpus(spark, dumps, output, sites, stop_headings)

    def write_texts(path: str) -> None:
        articles = read_table(
            spark, import_dumps(spark, dumps, output, sites)[0], schemas.ARTICLES
        )
        evidence = build_evidence(
            build_entity_section_rows(*corpus, sites), sites, min_support, min_baskets
        )
        dictionary = find_mutual_best_matches(score_matches(evidence), min_baskets)
        texts = pair_section_texts(
            articles, unpivot_titles(corpus.links, sites), dictionary
        )
        create_writer(
            texts.withColumn("pair", concat_ws("-", "lang_a", "lang_b"))
        ).partitionBy("pair").parquet(path)

    texts_path = run_step(
        spark,
        f"{output}/section_texts",
        [cache_key, min_support, min_baskets],
        write_texts,
    )
    return read_table(spark, texts_path, schemas.PAIRED_SECTIONS)


def _prepare_corpus(
    spark: SparkSession,
    dumps: DumpPaths,
    output: str,
    sites: Sequence[str],
    stop_headings: DataFrame | None,
) -> tuple[_Corpus, list]:
    """Run the imports and the ``sections`` step. Return the corpus tables and a cache key identifying their content."""
    articles_path, links_path = import_dumps(spark, dumps, output, sites)
    sections_path = run_step(
        spark,
        f"{output}/sections",
        articles_path,
        lambda path: merge_languages(
            spark, list_site_partitions(spark, articles_path), path
        ),
    )
    if stop_headings is None:
        stop_headings = get_default_stop_headings(spark)
    stop_list_hash = stop_headings.agg(
        bit_xor(xxhash64("origin", "heading", "alignment_only"))
    ).first()[0]
    corpus = _Corpus(
        read_table(spark, sections_path, schemas.MERGED_SECTIONS),
        read_table(spark, links_path, schemas.links(sites)),
        stop_headings,
    )
    return corpus, [sections_path, links_path, stop_list_hash]


def _store_baskets(
    spark: SparkSession,
    dumps: DumpPaths,
    output: str,
    sites: Sequence[str],
    stop_headings: DataFrame | None,
) -> str:
    corpus, cache_key = _prepare_corpus(spark, dumps, output, sites, stop_headings)
    return run_step(
        spark,
        f"{output}/baskets",
        cache_key,
        lambda path: write_table(build_multilingual_baskets(*corpus, sites), path),
    )
