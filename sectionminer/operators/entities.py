"""Filter entities, reshape their per-site article titles, and join articles to entities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, max_by, struct, when

from sectionminer.defaults import MIN_LANGUAGES, SITES
from sectionminer.functions.records import count_sites, site_title


def is_linked(sites: Sequence[str] = SITES, min_langs: int = MIN_LANGUAGES) -> Column:
    """Return whether an entity's ``sitelinks`` include at least ``min_langs`` of the sites."""
    return coalesce(count_sites("sitelinks", sites) >= min_langs, lit(False))


def filter_linked_entities(
    entities: DataFrame, sites: Sequence[str] = SITES, min_langs: int = MIN_LANGUAGES
) -> DataFrame:
    """Keep the entities that link to at least ``min_langs`` of the sites."""
    return entities.filter(is_linked(sites, min_langs))


def sitelinks_to_wide(entities: DataFrame, sites: Sequence[str] = SITES) -> DataFrame:
    """Replace ``sitelinks`` with one title column per site."""
    return entities.withColumns(
        {site: site_title("sitelinks", site) for site in sites}
    ).drop("sitelinks")


def sitelinks_to_long(entities: DataFrame) -> DataFrame:
    """Explode ``sitelinks`` into one row per link, with ``site`` and ``title``. Links to all sites are included."""
    links = entities.select("*", explode("sitelinks").alias("site", "link"))
    return links.withColumn("title", col("link.title")).drop("sitelinks", "link")


def classify_entity_status(sites: Sequence[str] = SITES) -> Column:
    """Return a parsed line's import status: its ``defect`` value, ``no_sitelinks``, ``too_few_sites`` or ``kept``."""
    return coalesce(
        "defect",
        when(col("sitelinks").isNull(), "no_sitelinks")
        .when(is_linked(sites), "kept")
        .otherwise("too_few_sites"),
    )


def get_latest_entity_versions(
    entities: DataFrame, sites: Sequence[str] = SITES
) -> DataFrame:
    """Return each entity's wide-format links from its last line in the dump, with ``line_no`` and ``is_linked``."""
    versions = sitelinks_to_wide(
        entities.withColumn("is_linked", is_linked(sites)), sites
    )
    latest_version = max_by(struct(*sites, "line_no", "is_linked"), "line_no")
    return (
        versions.groupBy("entity_id")
        .agg(latest_version.alias("last"))
        .select("entity_id", "last.*")
    )


def unpivot_titles(
    links: DataFrame, sites: Sequence[str] = SITES, drop_nulls: bool = True
) -> DataFrame:
    """Unpivot the wide link table into rows of ``entity_id``, ``lang`` and ``title``."""
    titles = links.unpivot("entity_id", list(sites), "lang", "title")
    return titles.filter(col("title").isNotNull()) if drop_nulls else titles


def link_articles(article_sections: DataFrame, titles: DataFrame) -> DataFrame:
    """Add ``entity_id`` to each article with an inner join on site and exact title.

    Unmatched articles are dropped, and duplicate join keys on either side multiply rows. Both sides grow with the
    data, so neither has a broadcast hint; adaptive query execution handles skewed titles.
    """
    entity_titles = titles.withColumnRenamed("lang", "origin")
    entity_columns = [
        name for name in entity_titles.columns if name not in ("origin", "title")
    ]
    return article_sections.join(entity_titles, ["origin", "title"]).select(
        *article_sections.columns, *entity_columns
    )
