"""CLI commands. Each runs one job, given a Spark session, paths and plain options."""

import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from sectionminer import defaults, schemas
from sectionminer.functions.tokens import join_items
from sectionminer.operators import baskets as basket_operators
from sectionminer.operators.itemsets import rank_cross_language_pairs
from sectionminer.operators.pruning import prune_rare_items, prune_until_stable
from sectionminer.operators.stop_lists import get_default_stop_headings
from sectionminer.plans import end_to_end, imports, mining, site_pair
from sectionminer.plans.updates import LinkTable, MatchCounts, SectionTable
from sectionminer.queries.catalog import all_queries
from sectionminer.runtime import with_unique_ids
from sectionminer.sources.dumps import read_numbered_entities
from sectionminer.sources.tables import list_article_tables, read_table, write_table
from sectionminer.sources.text import (
    read_baskets,
    read_itemsets,
    read_lines,
    write_baskets,
    write_lines,
    write_pair_matches,
)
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
from sectionminer.streaming.sources import (
    stream_lines,
    stream_page_records,
    stream_table,
)

SitePaths = Sequence[tuple[str, str]]


def import_articles(spark: SparkSession, pages: SitePaths, output: str) -> None:
    """Import XML page dumps into one Parquet table of articles per site."""
    imports.import_articles(spark, dict(pages), output)


def import_links(
    spark: SparkSession,
    entities: str,
    output: str,
    sites: Sequence[str] = defaults.SITES,
) -> None:
    """Import the JSON entity dump into a Parquet table of article titles per site."""
    imports.import_links(spark, entities, output, sites)


def merge_languages(
    spark: SparkSession,
    articles: str,
    output: str,
    sites: Sequence[str] = defaults.SITES,
    adjacent: bool = False,
) -> None:
    """Merge the imported articles of the sites into one Parquet table of headings."""
    tables = {
        site: path
        for site, path in list_article_tables(spark, articles).items()
        if site in sites
    }
    if not tables:
        raise FileNotFoundError(
            f"{articles} holds no table of the sites {', '.join(sites)}."
        )
    imports.merge_languages(spark, tables, output, adjacent)


def multilingual_baskets(
    spark: SparkSession,
    sections: str,
    links: str,
    output: str,
    sites: Sequence[str] = defaults.SITES,
    stop_headings: str | None = None,
) -> None:
    """Write one line of site-tagged headings per multilingual entity."""
    tables = (
        read_table(spark, sections),
        _read_links(spark, links),
        _load_stop_headings(spark, stop_headings),
    )
    write_baskets(basket_operators.build_multilingual_baskets(*tables, sites), output)


def single_language_baskets(
    spark: SparkSession, last_revisions: str, output: str
) -> None:
    """Write one line of cleaned headings per article of one language."""
    write_baskets(
        basket_operators.build_single_language_baskets(
            read_table(spark, last_revisions)
        ),
        output,
    )


def multilingual_rules(
    spark: SparkSession,
    baskets: str,
    output: str,
    min_support: float = defaults.MULTILINGUAL_SUPPORT,
    min_confidence: float = defaults.MULTILINGUAL_CONFIDENCE,
    min_baskets: int = defaults.MIN_BASKETS,
) -> None:
    """Mine multilingual baskets, and write itemsets and rules as JSON lines."""
    mining.mine_rules(
        read_baskets(spark, baskets), output, min_support, min_confidence, min_baskets
    )


def single_language_rules(
    spark: SparkSession,
    baskets: str,
    output: str,
    min_support: float = defaults.SINGLE_LANGUAGE_SUPPORT,
    min_confidence: float = defaults.SINGLE_LANGUAGE_CONFIDENCE,
    min_baskets: int = defaults.MIN_BASKETS,
) -> None:
    """Mine one language's baskets, and write itemsets and rules as JSON lines."""
    mining.mine_rules(
        read_baskets(spark, baskets), output, min_support, min_confidence, min_baskets
    )


def align_sections(
    spark: SparkSession,
    sections: str,
    links: str,
    output: str,
    sites: Sequence[str] = defaults.SITES,
    stop_headings: str | None = None,
    min_support: float = defaults.MULTILINGUAL_SUPPORT,
    same_language: bool = False,
) -> None:
    """Write the ranked heading matches of every language pair."""
    tables = (
        read_table(spark, sections),
        _read_links(spark, links),
        _load_stop_headings(spark, stop_headings),
    )
    mining.align_sections(
        *tables, output, sites, min_support, cross_only=not same_language
    )


def section_stats(spark: SparkSession, baskets: str, output: str) -> None:
    """Write a Parquet table of the tokens in a basket file, ranked by frequency."""
    lines = read_lines(spark, baskets, line_end=None)
    write_table(
        basket_operators.compute_section_stats(basket_operators.split_fields(lines)),
        output,
    )


def prune_baskets(
    spark: SparkSession,
    baskets: str,
    output: str,
    more_than: int = defaults.RARE_TOKEN_CUTOFF,
    until_stable: bool = False,
) -> None:
    """Remove rare tokens and write the baskets that are still multilingual."""
    prune = prune_until_stable if until_stable else prune_rare_items
    write_baskets(
        prune(
            with_unique_ids(read_baskets(spark, baskets, distinct=False), "basket_id"),
            more_than,
        ),
        output,
    )


def cross_language_pairs(spark: SparkSession, itemsets: str, output: str) -> None:
    """Write the stored two-token itemsets that span two languages, in descending order of frequency."""
    pairs = rank_cross_language_pairs(read_itemsets(spark, itemsets))
    write_lines(pairs, join_items(array("token_a", "token_b"), col("freq")), output)


def dumps_to_baskets(
    spark: SparkSession,
    pages: SitePaths,
    entities: str,
    output: str,
    stop_headings: str | None = None,
) -> None:
    """Build multilingual baskets from the dumps; rerun to resume."""
    dumps = end_to_end.DumpPaths(dict(pages), entities)
    end_to_end.dumps_to_baskets(
        spark,
        dumps,
        output,
        list(dumps.pages),
        _load_stop_headings(spark, stop_headings),
    )


def dumps_to_rules(
    spark: SparkSession,
    pages: SitePaths,
    entities: str,
    output: str,
    stop_headings: str | None = None,
    min_support: float = defaults.MULTILINGUAL_SUPPORT,
    min_confidence: float = defaults.MULTILINGUAL_CONFIDENCE,
    min_baskets: int = defaults.MIN_BASKETS,
) -> None:
    """Mine multilingual association rules from the dumps; rerun to resume."""
    dumps = end_to_end.DumpPaths(dict(pages), entities)
    stop_df = _load_stop_headings(spark, stop_headings)
    end_to_end.dumps_to_rules(
        spark,
        dumps,
        output,
        list(dumps.pages),
        stop_df,
        min_support,
        min_confidence,
        min_baskets,
    )


def dumps_to_alignment(
    spark: SparkSession,
    pages: SitePaths,
    entities: str,
    output: str,
    stop_headings: str | None = None,
    min_support: float = defaults.MULTILINGUAL_SUPPORT,
) -> None:
    """Compute the ranked heading matches of every language pair from the dumps; rerun to resume."""
    dumps = end_to_end.DumpPaths(dict(pages), entities)
    stop_df = _load_stop_headings(spark, stop_headings)
    end_to_end.dumps_to_alignment(
        spark, dumps, output, list(dumps.pages), stop_df, min_support
    )


def dumps_to_redirect_alignment(
    spark: SparkSession,
    pages: SitePaths,
    entities: str,
    output: str,
    stop_headings: str | None = None,
    min_support: float = defaults.MULTILINGUAL_SUPPORT,
) -> None:
    """Align headings from the dumps with link redirects resolved, and write the resulting gains; rerun to resume."""
    dumps = end_to_end.DumpPaths(dict(pages), entities)
    stop_df = _load_stop_headings(spark, stop_headings)
    end_to_end.dumps_to_redirect_alignment(
        spark, dumps, output, list(dumps.pages), stop_df, min_support
    )


def dumps_to_section_texts(
    spark: SparkSession,
    pages: SitePaths,
    entities: str,
    output: str,
    stop_headings: str | None = None,
    min_support: float = defaults.MULTILINGUAL_SUPPORT,
    min_baskets: int = defaults.MIN_BASKETS,
) -> None:
    """Extract the paired texts of aligned sections from the dumps; rerun to resume."""
    dumps = end_to_end.DumpPaths(dict(pages), entities)
    stop_df = _load_stop_headings(spark, stop_headings)
    end_to_end.dumps_to_section_texts(
        spark, dumps, output, list(dumps.pages), stop_df, min_support, min_baskets
    )


def align_pair(
    spark: SparkSession,
    articles: str,
    links: str,
    sites: Sequence[str],
    output: str,
    stop_headings: str | None = None,
    min_support: float = defaults.MULTILINGUAL_SUPPORT,
) -> None:
    """Write the ranked heading matches of two sites, directly from their article tables."""
    stop_df = _load_stop_headings(spark, stop_headings)
    site_pair.align_site_pair(
        articles, _read_links(spark, links), stop_df, sites, output, min_support
    )


def update_sections(
    spark: SparkSession,
    table: str,
    revisions: str,
    sections: str | None = None,
    sites: Sequence[str] = defaults.SITES,
) -> None:
    """Merge revisions into a stored table of headings, initialized from SECTIONS on the first run."""
    section_table = SectionTable(spark, table, sites)
    if sections:
        section_table.create(read_table(spark, sections))
    section_table.apply(read_table(spark, revisions))


def update_links(
    spark: SparkSession,
    table: str,
    entities: str,
    links: str | None = None,
    sites: Sequence[str] = defaults.SITES,
) -> None:
    """Merge a newer entity dump into a stored table of links, initialized from LINKS on the first run."""
    link_table = LinkTable(spark, table, sites)
    if links:
        link_table.create(_read_links(spark, links))
    link_table.apply(read_numbered_entities(spark, entities))


def refresh_alignment(
    spark: SparkSession,
    table: str,
    links: str,
    counts: str,
    output: str,
    sites: Sequence[str] = defaults.SITES,
    stop_headings: str | None = None,
    min_support: float = defaults.MULTILINGUAL_SUPPORT,
) -> None:
    """Bring stored match counts up to date with the table of update-sections, and write the ranked matches."""
    sections = SectionTable(spark, table, sites)
    match_counts = MatchCounts(
        counts,
        sections,
        _read_links(spark, links),
        _load_stop_headings(spark, stop_headings),
    )
    match_counts.refresh()
    write_pair_matches(match_counts.matches(min_support), output)


def stream_dumps(
    spark: SparkSession,
    landing: str,
    output: str,
    sites: Sequence[str] = defaults.SITES,
    interval: str | None = None,
) -> None:
    """Append the headings of the XML dump files in LANDING/<site> to a table."""
    _run_stream(
        SectionImport(spark, output, sites),
        stream_page_records(spark, landing),
        interval,
    )


def stream_current_sections(
    spark: SparkSession, landing: str, output: str, interval: str | None = None
) -> None:
    """Maintain every page's current headings from Parquet files of revisions."""
    _run_stream(
        CurrentSections(spark, output),
        stream_table(spark, landing, schemas.REVISIONS),
        interval,
    )


def stream_daily_counts(
    spark: SparkSession, landing: str, output: str, interval: str | None = None
) -> None:
    """Maintain daily heading counts from Parquet files of revisions."""
    _run_stream(
        DailyHeadingCounts(spark, output),
        stream_table(spark, landing, schemas.REVISIONS),
        interval,
    )


def stream_recommendations(
    spark: SparkSession,
    landing: str,
    rules: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Append recommended headings for the English revisions in Parquet files."""
    job = RevisionRecommendations(spark, output, rules)
    _run_stream(job, stream_table(spark, landing, schemas.REVISIONS), interval)


def stream_baskets(
    spark: SparkSession,
    landing: str,
    links: str,
    output: str,
    sites: Sequence[str] = defaults.SITES,
    stop_headings: str | None = None,
    interval: str | None = None,
) -> None:
    """Maintain one basket per entity from Parquet files of articles with their headings."""
    job = EntityBaskets(
        spark,
        output,
        _read_links(spark, links),
        _load_stop_headings(spark, stop_headings),
        sites,
    )
    _run_stream(job, stream_table(spark, landing, schemas.ARTICLE_SECTIONS), interval)


def stream_token_counts(
    spark: SparkSession, landing: str, output: str, interval: str | None = None
) -> None:
    """Maintain running token counts over basket files."""
    _run_stream(TokenCounts(spark, output), stream_lines(spark, landing), interval)


def stream_token_pairs(
    spark: SparkSession,
    landing: str,
    output: str,
    min_support: float = defaults.MULTILINGUAL_SUPPORT,
    min_baskets: int = defaults.MIN_BASKETS,
    interval: str | None = None,
) -> None:
    """Maintain the frequent cross-language token pairs of basket files."""
    _run_stream(
        CrossLanguagePairs(spark, output, min_support, min_baskets),
        stream_lines(spark, landing),
        interval,
    )


def query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a named query on a folder of tables. Its rows go to OUTPUT/result, its other files to OUTPUT/files."""
    query_fn = all_queries()[name]
    kwargs = (
        {"output": f"{output}/files"}
        if "output" in inspect.signature(query_fn).parameters
        else {}
    )
    write_table(query_fn(spark, data_dir, **kwargs), f"{output}/result")


def _run_stream(job: StreamJob, stream_df: DataFrame, interval: str | None) -> None:
    if interval is None:
        job.catch_up(stream_df)
    else:
        job.start(stream_df, interval)
        job.spark.streams.awaitAnyTermination()


def _read_links(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path).withColumnRenamed("id", "entity_id")


def _load_stop_headings(spark: SparkSession, path: str | None) -> DataFrame:
    return get_default_stop_headings(spark) if path is None else read_table(spark, path)


COMMANDS = (
    import_articles,
    import_links,
    merge_languages,
    multilingual_baskets,
    single_language_baskets,
    multilingual_rules,
    single_language_rules,
    align_sections,
    section_stats,
    prune_baskets,
    cross_language_pairs,
    dumps_to_baskets,
    dumps_to_rules,
    dumps_to_alignment,
    dumps_to_redirect_alignment,
    dumps_to_section_texts,
    align_pair,
    update_sections,
    update_links,
    refresh_alignment,
    stream_dumps,
    stream_current_sections,
    stream_daily_counts,
    stream_recommendations,
    stream_baskets,
    stream_token_counts,
    stream_token_pairs,
    query,
)
