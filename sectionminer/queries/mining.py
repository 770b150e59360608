"""Queries for mining itemsets, sequences and association rules, and for filtering, evaluating and applying rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from sectionminer.defaults import (
    MULTILINGUAL_CONFIDENCE,
    MULTILINGUAL_SUPPORT,
    SINGLE_LANGUAGE_CONFIDENCE,
    SINGLE_LANGUAGE_SUPPORT,
)
from sectionminer.operators import alignment, itemsets, rules
from sectionminer.operators.baskets import build_single_language_baskets
from sectionminer.operators.closures import closed_itemsets
from sectionminer.operators.itemsets import format_itemsets
from sectionminer.operators.patterns import (
    frequent_itemsets,
    frequent_ordered_pairs,
    frequent_sequences,
)
from sectionminer.operators.pruning import prune_rare_items
from sectionminer.operators.recommendations import (
    RuleRecommender,
    place_recommendations,
)
from sectionminer.operators.rules import format_rules, generate_rules_from_itemsets
from sectionminer.plans import mining
from sectionminer.queries.inputs import (
    load_article_baskets,
    write_basket_file,
    load_entity_baskets,
    load_entity_headings,
    load,
    resolve_output_folder,
    split_train_test,
)
from sectionminer.runtime import run_concurrently
from sectionminer.sources.text import read_baskets, read_itemsets


def multilingual_itemsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine frequent heading itemsets from the multilingual entity baskets and write them as JSON."""
    output = resolve_output_folder(spark, output, "multilingual_itemsets")
    baskets = read_baskets(spark, write_basket_file(spark, data_dir))
    return format_itemsets(mining.mine_itemsets(baskets, output, MULTILINGUAL_SUPPORT))


def multilingual_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine association rules between headings across all languages and write the itemsets and rules as JSON."""
    output = resolve_output_folder(spark, output, "multilingual_rules")
    return format_rules(
        mining.mine_multilingual_rules(
            read_baskets(spark, write_basket_file(spark, data_dir)), output
        ).rules
    )


def pruned_multilingual_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Prune rare tokens from the baskets, then mine multilingual rules and write them as JSON."""
    output = resolve_output_folder(spark, output, "pruned_rules")
    pruned_baskets = prune_rare_items(
        load_entity_baskets(spark, data_dir, distinct=False)
    )
    return format_rules(mining.mine_multilingual_rules(pruned_baskets, output).rules)


def ranked_cross_language_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the multilingual itemsets, read them back, and rank the cross-language heading pairs by frequency."""
    output = resolve_output_folder(spark, output, "multilingual_itemsets")
    mining.mine_itemsets(
        load_entity_baskets(spark, data_dir), output, MULTILINGUAL_SUPPORT
    )
    return itemsets.rank_cross_language_pairs(read_itemsets(spark, output))


def closed_and_maximal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed multilingual itemsets and flag the maximal ones, which indicate article templates."""
    return format_itemsets(
        closed_itemsets(load_entity_baskets(spark, data_dir), MULTILINGUAL_SUPPORT)
    )


def cross_language_rule_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support, lift and conviction for rules whose antecedent has no heading in the consequent's language."""
    itemsets_df = frequent_itemsets(
        load_entity_baskets(spark, data_dir), MULTILINGUAL_SUPPORT
    )
    cross_language_rules = rules.filter_cross_language_rules(
        generate_rules_from_itemsets(itemsets_df, MULTILINGUAL_CONFIDENCE)
    )
    rules_with_measures = rules.with_rule_measures(
        cross_language_rules, itemsets_df, load(spark, data_dir, "basket_lines").count()
    )
    return format_rules(rules_with_measures, "freq", "support", "lift", "conviction")


def itemset_support_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the itemsets and rules at each minimum support, to help tune the threshold."""
    return rules.sweep_supports(
        load_entity_baskets(spark, data_dir), MULTILINGUAL_CONFIDENCE
    )


def language_pair_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent heading itemsets separately for each language pair. These also capture one-to-many alignments."""
    return format_itemsets(
        alignment.language_pair_itemsets(load_entity_headings(spark, data_dir))
    )


def single_language_itemsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine frequent heading itemsets for one language and write the baskets and itemsets."""
    output = resolve_output_folder(spark, output, "single_language_itemsets")
    baskets = _export_article_baskets(spark, data_dir, output)
    return format_itemsets(
        mining.mine_itemsets(baskets, f"{output}/itemsets", SINGLE_LANGUAGE_SUPPORT)
    )


def single_language_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine association rules between the headings of one language and write the baskets, itemsets and rules."""
    output = resolve_output_folder(spark, output, "single_language_rules")
    return format_rules(
        mining.mine_single_language_rules(
            _export_article_baskets(spark, data_dir, output), output
        ).rules
    )


def productive_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single-language rules with higher confidence than every simpler rule for the same consequent."""
    itemsets_df = frequent_itemsets(
        load_article_baskets(spark, data_dir), SINGLE_LANGUAGE_SUPPORT
    )
    n_baskets = load(spark, data_dir, "last_revisions").count()
    rules_df = rules.find_productive_rules(
        itemsets_df, n_baskets, SINGLE_LANGUAGE_CONFIDENCE
    )
    return format_rules(rules_df, "best_simpler_confidence")


def recommend_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three missing headings per article using the single-language rules."""
    baskets = load_article_baskets(spark, data_dir)
    rules_df = rules.mine_association_rules(
        baskets, SINGLE_LANGUAGE_SUPPORT, SINGLE_LANGUAGE_CONFIDENCE
    )
    return RuleRecommender(rules_df).recommend(baskets)


def rule_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine single-language rules on the training split and evaluate them on the held-out articles."""
    train_df, test_df = split_train_test(load_article_baskets(spark, data_dir))
    itemsets_df = frequent_itemsets(train_df, SINGLE_LANGUAGE_SUPPORT)
    evaluated_rules = rules.evaluate_rules(
        generate_rules_from_itemsets(itemsets_df, SINGLE_LANGUAGE_CONFIDENCE),
        itemsets_df,
        test_df,
    )
    return format_rules(evaluated_rules, "test_covered", "test_hits", "test_confidence")


def frequent_heading_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent sequences of two or more headings, which indicate where to insert a recommended section."""
    sequences = frequent_sequences(
        load_article_baskets(spark, data_dir), SINGLE_LANGUAGE_SUPPORT
    )
    return format_itemsets(sequences.filter(size("items") > 1), "headings")


def place_recommended_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recommended heading with its position in the article outline, based on frequent ordered pairs."""
    outlines = load_article_baskets(spark, data_dir)
    recommendations, ordered_pairs = run_concurrently(
        spark,
        lambda: recommend_sections(spark, data_dir),
        lambda: frequent_ordered_pairs(outlines, SINGLE_LANGUAGE_SUPPORT),
    )
    return place_recommendations(recommendations, outlines, ordered_pairs)


def _export_article_baskets(
    spark: SparkSession, data_dir: str, output: str
) -> DataFrame:
    return mining.export_baskets(
        build_single_language_baskets(load(spark, data_dir, "last_revisions")),
        f"{output}/baskets",
    )
