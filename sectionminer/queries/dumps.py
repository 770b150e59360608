"""Queries over the raw dumps: parsing, import, validation and end-to-end pipelines."""

from pyspark.sql import DataFrame, SparkSession

from sectionminer.defaults import SINGLE_LANGUAGE_CONFIDENCE, SINGLE_LANGUAGE_SUPPORT
from sectionminer.operators.articles import catalogue_pages, to_articles
from sectionminer.operators.baskets import build_site_baskets
from sectionminer.operators.entities import (
    filter_linked_entities,
    sitelinks_to_long,
    sitelinks_to_wide,
    unpivot_titles,
)
from sectionminer.operators.redirects import resolve_links
from sectionminer.operators.rules import mine_association_rules, format_rules
from sectionminer.plans import end_to_end, imports
from sectionminer.queries.inputs import load, resolve_output_folder
from sectionminer.runtime import make_unique_path, run_concurrently
from sectionminer.sources.dumps import (
    parse_valid_entities,
    parse_valid_pages,
    write_entity_dump,
    write_page_dumps,
)
from sectionminer.sources.tables import list_site_partitions


def read_page_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed metadata for every valid page in the XML dumps, including redirects and non-article namespaces."""
    return catalogue_pages(parse_valid_pages(load(spark, data_dir, "page_dump")))


def read_entity_sitelinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entity dump's sitelinks for all sites, to help choose which languages to process."""
    links = sitelinks_to_long(
        parse_valid_entities(load(spark, data_dir, "entity_dump"))
    )
    return links.select("line_no", "site", "entity_id", "title")


def import_articles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import the sites' bz2 XML dumps into one Parquet table of articles per site."""
    output = resolve_output_folder(spark, output, "articles")
    return imports.import_articles(
        spark, _write_page_dump_files(spark, data_dir), output
    )


def import_entity_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import the bz2 entity dump into a table of article titles per site, for entities in two or more sites."""
    output = resolve_output_folder(spark, output, "links")
    return imports.import_links(
        spark, _write_entity_dump_files(spark, data_dir), output
    )


def page_dump_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count XML records by import status and quarantine bad records in ``output``."""
    return imports.validate_page_records(
        load(spark, data_dir, "page_dump"),
        resolve_output_folder(spark, output, "bad_pages"),
    )


def entity_dump_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count entity dump lines by import status and quarantine invalid lines in ``output``."""
    output = resolve_output_folder(spark, output, "bad_lines")
    return imports.validate_entity_lines(load(spark, data_dir, "entity_dump"), output)


def resolve_redirected_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve redirects for every linked title to recover links broken by page renames."""
    links = sitelinks_to_wide(
        filter_linked_entities(
            parse_valid_entities(load(spark, data_dir, "entity_dump"))
        )
    )
    return resolve_links(
        unpivot_titles(links), parse_valid_pages(load(spark, data_dir, "page_dump"))
    )


def dumps_to_baskets_resumable(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build multilingual baskets from the dumps in two runs: the first stops after import and the second resumes."""
    output = resolve_output_folder(spark, output, "dumps_to_baskets")
    dump_paths = _write_dump_files(spark, data_dir)
    end_to_end.import_dumps(spark, dump_paths, output)
    baskets = end_to_end.dumps_to_baskets(
        spark, dump_paths, output, stop_headings=load(spark, data_dir, "stop_headings")
    )
    return baskets.withColumnRenamed("items", "tokens")


def dumps_to_multilingual_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine association rules across all languages from the dumps."""
    output = resolve_output_folder(spark, output, "dumps_to_rules")
    stop_headings = load(spark, data_dir, "stop_headings")
    rules = end_to_end.dumps_to_rules(
        spark, _write_dump_files(spark, data_dir), output, stop_headings=stop_headings
    )
    return format_rules(rules)


def dumps_to_alignment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute ranked heading matches for every language pair from the dumps."""
    output = resolve_output_folder(spark, output, "dumps_to_alignment")
    stop_headings = load(spark, data_dir, "stop_headings")
    return end_to_end.dumps_to_alignment(
        spark, _write_dump_files(spark, data_dir), output, stop_headings=stop_headings
    )


def dumps_to_site_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine single-language association rules from the page dumps, independently for each site but in a single job.

    Each site's headings are filtered by its own base stop list and by the single-language stop list (letters, years
    and three English headings).
    """
    articles = to_articles(parse_valid_pages(load(spark, data_dir, "page_dump")))
    baskets = build_site_baskets(
        articles.select("origin", "page_id", "text"),
        load(spark, data_dir, "stop_headings"),
    )
    rules = mine_association_rules(
        baskets, SINGLE_LANGUAGE_SUPPORT, SINGLE_LANGUAGE_CONFIDENCE, by=["origin"]
    )
    return format_rules(rules, "origin")


def redirect_aware_alignment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Align headings from the dumps before and after resolving redirects, and compare the support counts."""
    output = resolve_output_folder(spark, output, "redirect_alignment")
    dump_paths = _write_dump_files(spark, data_dir)
    stop_headings = load(spark, data_dir, "stop_headings")
    return end_to_end.dumps_to_redirect_alignment(
        spark, dump_paths, output, stop_headings=stop_headings
    )


def aligned_section_texts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the text of each entity's aligned sections from the dumps, paired for editors to compare."""
    output = resolve_output_folder(spark, output, "section_texts")
    dump_paths = _write_dump_files(spark, data_dir)
    stop_headings = load(spark, data_dir, "stop_headings")
    return end_to_end.dumps_to_section_texts(
        spark, dump_paths, output, stop_headings=stop_headings
    )


def _write_page_dump_files(spark: SparkSession, data_dir: str) -> dict[str, str]:
    dump_dir = make_unique_path(spark, "page_dumps")
    write_page_dumps(load(spark, data_dir, "page_dump"), dump_dir)
    return list_site_partitions(spark, dump_dir)


def _write_entity_dump_files(spark: SparkSession, data_dir: str) -> str:
    dump_dir = make_unique_path(spark, "entity_dump")
    write_entity_dump(load(spark, data_dir, "entity_dump"), dump_dir)
    return dump_dir


def _write_dump_files(spark: SparkSession, data_dir: str) -> end_to_end.DumpPaths:
    page_dump_paths, entity_dump_path = run_concurrently(
        spark,
        lambda: _write_page_dump_files(spark, data_dir),
        lambda: _write_entity_dump_files(spark, data_dir),
    )
    return end_to_end.DumpPaths(page_dump_paths, entity_dump_path)
