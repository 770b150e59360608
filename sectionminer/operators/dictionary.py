"""Build translation dictionaries from scored heading matches, then apply and evaluate them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from sectionminer.defaults import MIN_BASKETS, SITES
from sectionminer.functions.sites import site_position
from sectionminer.functions.tokens import qualify_item
from sectionminer.operators.alignment import MATCH_KEY, count_given_matches
from sectionminer.operators.evidence import AlignmentEvidence, has_site
from sectionminer.operators.graphs import connected_components
from sectionminer.operators.ranking import top_n_per_group
from sectionminer.runtime import checkpoint, prepare_lookup_table

MAX_TRANSLATIONS = 3
_SOURCE_COLUMNS = ["source_lang", "source_heading"]
_TARGET_COLUMNS = ["target_lang", "target_heading"]


def symmetrize_matches(matches: DataFrame) -> DataFrame:
    """Emit each match in both directions (a to b and b to a), adding the source and target site and heading."""

    def build_directed_match(source: str, target: str) -> Column:
        columns = [
            f"lang_{source}",
            f"heading_{source}",
            f"lang_{target}",
            f"heading_{target}",
        ]
        return struct(
            *(
                col(column).alias(name)
                for column, name in zip(
                    columns, _SOURCE_COLUMNS + _TARGET_COLUMNS, strict=True
                )
            )
        )

    return matches.select(
        "*",
        inline(array(build_directed_match("a", "b"), build_directed_match("b", "a"))),
    )


def get_top_translations(scores: DataFrame, limit: int = MAX_TRANSLATIONS) -> DataFrame:
    """Return each heading's top translations per target language, ranked by Dice score, then count, then heading."""
    return _get_top_matches(scores, limit).select(
        *_SOURCE_COLUMNS, "target_lang", "rank", "target_heading", "freq", "dice"
    )


def find_best_matches_either_direction(scores: DataFrame) -> DataFrame:
    """Return the matches that rank first in at least one direction. ``n_sides`` is 2 if they rank first in both."""
    return (
        _get_top_matches(scores, 1)
        .groupBy(*MATCH_KEY, "freq", "dice")
        .agg(count("*").alias("n_sides"))
    )


def find_mutual_best_matches(
    scores: DataFrame, min_freq: int = MIN_BASKETS
) -> DataFrame:
    """Among matches supported by at least ``min_freq`` entities, return those that rank first in both directions."""
    return (
        find_best_matches_either_direction(scores.filter(col("freq") >= min_freq))
        .filter(col("n_sides") == 2)
        .drop("n_sides")
    )


def infer_pivot_translations(
    dictionary: DataFrame, evidence: AlignmentEvidence, pivot: str = SITES[0]
) -> DataFrame:
    """Match headings from two other sites that translate to the same heading in the ``pivot`` site.

    ``dictionary`` contains mutual best matches, so a pivot heading has at most one translation per site.
    ``direct_freq`` counts the entities that have both headings, and ``is_confirmed`` indicates whether the dictionary
    also matches them directly.
    """
    dictionary = checkpoint(dictionary.select(*MATCH_KEY))
    translations = (
        symmetrize_matches(dictionary)
        .filter(col("source_lang") == pivot)
        .select("source_heading", *_TARGET_COLUMNS)
    )
    inferred_matches = (
        translations.toDF("pivot_heading", "lang_a", "heading_a")
        .join(
            translations.toDF("pivot_heading", "lang_b", "heading_b"), "pivot_heading"
        )
        .filter(
            site_position("lang_a", evidence.sites)
            < site_position("lang_b", evidence.sites)
        )
    )
    return (
        count_given_matches(inferred_matches, evidence)
        .select(*MATCH_KEY, "pivot_heading", col("freq").alias("direct_freq"))
        .join(dictionary.withColumn("is_confirmed", lit(True)), MATCH_KEY, "left")
        .fillna(False, ["is_confirmed"])
    )


def find_missing_sections(
    dictionary: DataFrame, evidence: AlignmentEvidence
) -> DataFrame:
    """Find headings missing from one of an entity's sites whose translations appear in ``n_sources`` other sites.

    ``dictionary`` contains mutual best matches, so each other site counts at most once per heading.
    """
    is_forward = col("source_lang") == col("lang_a")
    translations = symmetrize_matches(evidence.numbered(dictionary)).select(
        when(is_forward, col("id_a")).otherwise(col("id_b")).alias("source_id"),
        when(is_forward, col("id_b")).otherwise(col("id_a")).alias("target_id"),
        col("target_lang").alias("lang"),
        col("target_heading").alias("heading"),
    )
    return (
        evidence.baskets.withColumn("source_id", explode("heading_ids"))
        .join(prepare_lookup_table(translations), "source_id")
        .filter(
            has_site(evidence.site_of("target_id"))
            & ~array_contains("heading_ids", col("target_id"))
        )
        .groupBy("entity_id", "lang", "heading")
        .agg(count("*").cast("int").alias("n_sources"))
    )


def cluster_concepts(dictionary: DataFrame) -> DataFrame:
    """Cluster headings into connected components of the match graph. Each ``concept`` ID is its smallest token."""
    edges = checkpoint(
        symmetrize_matches(dictionary).select(
            col("source_lang").alias("lang"),
            col("source_heading").alias("heading"),
            qualify_item(*_SOURCE_COLUMNS).alias("node"),
            qualify_item(*_TARGET_COLUMNS).alias("neighbour"),
        )
    )
    members = checkpoint(
        edges.drop("neighbour").distinct().join(connected_components(edges), "node")
    )
    component_sizes = members.groupBy("component").agg(
        count("*").alias("n_headings"), size(collect_set("lang")).alias("n_langs")
    )
    return members.join(prepare_lookup_table(component_sizes), "component").select(
        "lang", "heading", col("component").alias("concept"), "n_headings", "n_langs"
    )


def evaluate_against_labels(labels: DataFrame, **methods: DataFrame) -> DataFrame:
    """Compute ``precision`` and ``recall`` for each ``method``'s matches, ignoring labels with a null ``is_match``."""
    labeled_pairs = labels.filter(col("is_match").isNotNull())
    for method, matches in methods.items():
        labeled_pairs = labeled_pairs.join(
            matches.select(*MATCH_KEY, lit(True).alias(method)), MATCH_KEY, "left"
        )
    is_match = col("is_match")
    is_proposed = col("is_proposed")
    return (
        labeled_pairs.unpivot("is_match", list(methods), "method", "is_proposed")
        .groupBy("method")
        .agg(
            count_if(is_match).alias("n_true"),
            count_if(is_proposed).alias("n_proposed"),
            count_if(is_proposed & is_match).alias("n_correct"),
        )
        .withColumn("precision", try_divide("n_correct", "n_proposed"))
        .withColumn("recall", try_divide("n_correct", "n_true"))
    )


def _get_top_matches(scores: DataFrame, limit: int) -> DataFrame:
    order_by = [desc("dice"), desc("freq"), "target_heading"]
    return top_n_per_group(
        symmetrize_matches(scores), [*_SOURCE_COLUMNS, "target_lang"], order_by, limit
    )
