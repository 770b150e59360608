"""Data quality reports on the inputs: link coverage, stop list impact, and causes of split or double counting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    create_map,
    desc,
    explode,
    explode_outer,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    translate,
    trim,
    upper,
    when,
)

from sectionminer.defaults import MULTILINGUAL_SUPPORT, SITES
from sectionminer.functions.headings import fold_spelling
from sectionminer.functions.sites import LANG_PAIR_COLUMNS, site_pairs
from sectionminer.functions.thresholds import min_count
from sectionminer.functions.tokens import distinct_items
from sectionminer.operators.entities import unpivot_titles
from sectionminer.operators.graphs import connected_components
from sectionminer.operators.ranking import top_n_per_group
from sectionminer.runtime import checkpoint, prepare_lookup_table

MAX_STOP_LIST_CANDIDATES = 50


def compute_link_coverage(
    article_sections: DataFrame, links: DataFrame, sites: Sequence[str] = SITES
) -> DataFrame:
    """Count each site's distinct titles that appear in both articles and links, only in articles, or only in links.

    A near miss is a dangling link that would match an article if case, underscores and surrounding spaces were ignored.
    """
    articles = article_sections.filter(
        col("origin").isin(*sites) & col("title").isNotNull()
    )
    titles = articles.select(
        col("origin").alias("lang"), "title", lit(True).alias("is_article")
    ).unionByName(
        unpivot_titles(links, sites).select(
            "lang", "title", lit(False).alias("is_article")
        )
    )
    has_article = col("has_article")
    has_link = col("has_link")
    title_counts = (
        titles.groupBy("lang", "title")
        .agg(
            bool_or("is_article").alias("has_article"),
            bool_or(~col("is_article")).alias("has_link"),
        )
        .groupBy("lang", upper(trim(translate("title", "_", " "))).alias("loose_title"))
        .agg(
            count_if(has_article & has_link).alias("n_matched"),
            count_if(~has_link).alias("n_unlinked"),
            count_if(~has_article).alias("n_dangling"),
            when(bool_or(has_article), count_if(~has_article)).alias("n_near_misses"),
        )
    )
    all_sites = links.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(list(sites))).alias("lang")
    )
    count_cols = ["n_matched", "n_unlinked", "n_dangling", "n_near_misses"]
    by_site = title_counts.unionByName(all_sites, allowMissingColumns=True).groupBy(
        "lang"
    )
    return by_site.agg(*(F.sum(name).alias(name) for name in count_cols)).fillna(0)


def compute_language_pair_overlap(
    article_sections: DataFrame,
    links: DataFrame,
    stop_headings: DataFrame,
    sites: Sequence[str] = SITES,
    min_support: float = MULTILINGUAL_SUPPORT,
) -> DataFrame:
    """Count each language pair's entities with a title, an article, and a non-stop-listed heading on both sites.

    ``min_count`` is the minimum frequency a match needs in that pair.
    """
    headings = article_sections.select(
        "origin", "title", explode_outer("sections").alias("heading")
    )
    articles = (
        _join_stop_list(headings, stop_headings)
        .groupBy(col("origin").alias("lang"), "title")
        .agg(
            bool_or(col("heading").isNotNull() & col("alignment_only").isNull()).alias(
                "has_heading"
            )
        )
    )
    funnel_stages = {
        "n_linked": lit(True),
        "n_with_articles": col("has_heading").isNotNull(),
        "n_baskets": col("has_heading"),
    }
    lang_set_counts = (
        unpivot_titles(links, sites)
        .join(prepare_lookup_table(articles), ["lang", "title"], "left")
        .groupBy("entity_id")
        .agg(
            *(
                sort_array(collect_set(when(condition, col("lang")))).alias(name)
                for name, condition in funnel_stages.items()
            )
        )
        .groupBy(*funnel_stages)
        .count()
    )

    def count_pair_entities(stage: str):
        in_both = array_contains(stage, col("lang_a")) & array_contains(
            stage, col("lang_b")
        )
        return F.sum(when(in_both, col("count")).otherwise(0)).alias(stage)

    # A zero-count placeholder row ensures that every pair appears, even when there are no links.
    placeholder_row = links.sparkSession.range(0, 1, numPartitions=1).toDF("count")
    return (
        lang_set_counts.unionByName(placeholder_row, allowMissingColumns=True)
        .select("*", inline(site_pairs(sites)))
        .groupBy(*LANG_PAIR_COLUMNS)
        .agg(*map(count_pair_entities, funnel_stages))
        .withColumn("min_count", min_count(col("n_baskets"), min_support))
    )


def find_stop_list_candidates(
    article_sections: DataFrame,
    stop_headings: DataFrame,
    limit: int = MAX_STOP_LIST_CANDIDATES,
) -> DataFrame:
    """Return each site's top headings by article count, with their ``share`` of articles and stop list membership."""
    # Append a null sentinel heading to every article, so that its count gives the site's total number of articles.
    headings = distinct_items(array_append("sections", lit(None).cast("string")))
    counts = checkpoint(
        _deduplicate_articles(article_sections)
        .select("origin", explode(headings).alias("heading"))
        .groupBy("origin", "heading")
        .agg(count("*").alias("n_articles"))
    )
    is_total = col("heading").isNull()
    totals = counts.filter(is_total).select("origin", col("n_articles").alias("total"))
    top_headings = top_n_per_group(
        counts.filter(~is_total), ["origin"], [desc("n_articles"), "heading"], limit
    )
    return _join_stop_list(top_headings.join(totals, "origin"), stop_headings).select(
        "origin",
        "heading",
        "rank",
        "n_articles",
        (col("n_articles") / col("total")).alias("share"),
        col("alignment_only").isNotNull().alias("is_listed"),
    )


def compute_stop_list_impact(
    article_sections: DataFrame, stop_headings: DataFrame
) -> DataFrame:
    """Count the headings removed and the articles left without headings, per site and stop list."""
    headings = _deduplicate_articles(article_sections).withColumn(
        "heading", explode_outer("sections")
    )
    alignment_only = col("alignment_only")
    removed_counts = create_map(
        lit("base"), count_if(~alignment_only), lit("alignment"), count(alignment_only)
    )
    return (
        _join_stop_list(headings, stop_headings)
        .groupBy("origin", "page_id")
        .agg(count("heading").alias("n_headings"), removed_counts.alias("removed"))
        .select(
            "origin", "n_headings", explode("removed").alias("stop_list", "n_removed")
        )
        .groupBy("origin", "stop_list")
        .agg(
            count("*").alias("n_articles"),
            F.sum("n_headings").alias("n_headings"),
            F.sum("n_removed").alias("n_removed"),
            count_if(col("n_removed") == col("n_headings")).alias("n_emptied"),
        )
    )


def find_spelling_variants(article_sections: DataFrame) -> DataFrame:
    """Find headings within a site that differ only in markup, punctuation, spacing or accents.

    ``usual_heading`` is the most frequent variant.
    """
    heading_counts = checkpoint(
        _deduplicate_articles(article_sections)
        .select("origin", explode("sections").alias("heading"))
        .groupBy("origin", "heading")
        .agg(count("*").alias("occurrences"))
        .withColumn("folded", fold_spelling("heading"))
    ).filter(col("folded") != "")
    most_frequent = min_by("heading", struct(-col("occurrences"), "heading"))
    groups = heading_counts.groupBy("origin", "folded").agg(
        most_frequent.alias("usual_heading"), count("*").alias("n_spellings")
    )
    variants = heading_counts.join(
        prepare_lookup_table(groups.filter(col("n_spellings") > 1)),
        ["origin", "folded"],
    )
    return variants.select("origin", "heading", "occurrences", "usual_heading")


def find_conflicting_entities(
    links: DataFrame, sites: Sequence[str] = SITES
) -> DataFrame:
    """Group entities that link to the same article, directly or transitively, into connected components.

    Each entity is connected only to the title's smallest entity ID, so a title with n entities yields n - 1 edges.
    """
    entity_titles = unpivot_titles(links, sites)
    shared_titles = (
        entity_titles.groupBy("lang", "title")
        .agg(F.min("entity_id").alias("neighbour"), F.max("entity_id").alias("last"))
        .filter(col("neighbour") != col("last"))
    )
    edges = entity_titles.withColumnRenamed("entity_id", "node").join(
        prepare_lookup_table(shared_titles), ["lang", "title"]
    )
    members = connected_components(edges).toDF("entity_id", "group_id")
    sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return members.join(prepare_lookup_table(sizes), "group_id").select(
        "entity_id", "group_id", "group_size"
    )


def _deduplicate_articles(article_sections: DataFrame) -> DataFrame:
    return article_sections.select("origin", "page_id", "sections").distinct()


def _join_stop_list(headings: DataFrame, stop_headings: DataFrame) -> DataFrame:
    """Left-join the stop list to add ``alignment_only``, which is null for headings not listed for their site."""
    return headings.join(stop_headings, ["origin", "heading"], "left")
