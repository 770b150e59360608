"""Queries that align headings across languages, and queries that build on the resulting matches."""

from pyspark.sql import DataFrame, SparkSession

from sectionminer.defaults import MIN_BASKETS
from sectionminer.operators import alignment, dictionary
from sectionminer.operators.evidence import AlignmentEvidence, build_evidence
from sectionminer.operators.matching import greedy_matching
from sectionminer.operators.translation import estimate_translation_probabilities
from sectionminer.plans import mining
from sectionminer.queries.inputs import (
    load_entity_headings,
    load_corpus_tables,
    load,
    resolve_output_folder,
)
from sectionminer.runtime import checkpoint
from sectionminer.sources.tables import materialize_table


def align_sections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the ranked frequent heading matches of every language pair, and write one text output per pair."""
    return mining.align_sections(
        *load_corpus_tables(spark, data_dir),
        resolve_output_folder(spark, output, "matches")
    )


def all_pair_matches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Like ``align_sections``, but each pair's ranking also includes frequent same-language heading pairs."""
    output = resolve_output_folder(spark, output, "all_matches")
    return mining.align_sections(
        *load_corpus_tables(spark, data_dir), output, cross_only=False
    )


def same_language_pair_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language pair's frequent same-language heading pairs, which alignment excludes."""
    return alignment.same_language_matches(
        build_evidence(load_entity_headings(spark, data_dir))
    )


def alignment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every match with association measures, which correct the bias of raw counts towards common headings."""
    return alignment.score_matches(
        build_evidence(load_entity_headings(spark, data_dir))
    )


def top_heading_translations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a dictionary of the top three translations of each heading into each other language."""
    output = resolve_output_folder(spark, output, "dictionary")
    return materialize_table(
        dictionary.get_top_translations(alignment_scores(spark, data_dir)), output
    )


def mutual_best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches in which each heading is the other's best translation."""
    best_matches, _ = _load_mutual_best_matches(spark, data_dir)
    return best_matches


def one_to_one_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a one-to-one dictionary per language pair by greedy matching over the ranked matches."""
    return greedy_matching(
        alignment.mine_language_pairs(load_entity_headings(spark, data_dir))
    )


def heading_translation_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each match's translation probability with IBM Model 1, which discounts chance co-occurrences."""
    return estimate_translation_probabilities(load_entity_headings(spark, data_dir))


def pivot_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer matches between two other languages by pivoting through English, and check them against direct evidence."""
    return dictionary.infer_pivot_translations(
        *_load_mutual_best_matches(spark, data_dir)
    )


def missing_sections_across_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sections missing from an article but present in the same entity's articles in other languages."""
    return dictionary.find_missing_sections(*_load_mutual_best_matches(spark, data_dir))


def heading_concept_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pairwise dictionaries into concepts: clusters of headings with the same meaning across languages."""
    return dictionary.cluster_concepts(mutual_best_matches(spark, data_dir))


def alignment_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the precision and recall of three match selection strategies on the hand-labelled pairs."""
    scores = checkpoint(alignment_scores(spark, data_dir))
    return dictionary.evaluate_against_labels(
        load(spark, data_dir, "heading_labels"),
        frequent=scores,
        best_for_either=dictionary.find_best_matches_either_direction(scores),
        mutual_best=dictionary.find_mutual_best_matches(scores),
    )


def _load_mutual_best_matches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, AlignmentEvidence]:
    evidence = build_evidence(
        load_entity_headings(spark, data_dir), min_baskets=MIN_BASKETS
    )
    return (
        dictionary.find_mutual_best_matches(alignment.score_matches(evidence)),
        evidence,
    )
