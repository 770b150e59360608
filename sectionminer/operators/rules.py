"""Association rules, each with a sorted ``antecedent``, a single ``consequent`` and a ``confidence``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    count_if,
    exists,
    explode,
    get,
    getbit,
    lit,
    map_from_arrays,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
)

from sectionminer.defaults import MIN_BASKETS, MIN_LANGUAGES
from sectionminer.functions.thresholds import required_count
from sectionminer.functions.tokens import count_languages, item_language, join_items
from sectionminer.operators.containment import SetIndex
from sectionminer.operators.itemsets import leave_one_out
from sectionminer.operators.patterns import frequent_itemsets
from sectionminer.runtime import checkpoint

SWEEP_SUPPORTS_BP = (2, 5, 10, 20, 50, 100)
_BASIS_POINTS = 10_000


def generate_rules_from_itemsets(
    itemsets: DataFrame, min_confidence: float, by: Sequence[str] = ()
) -> DataFrame:
    """Generate the rules that predict one item of an itemset from the rest and meet ``min_confidence``.

    Each rule keeps its itemset's ``freq``. ``by`` lists the grouping columns used to mine the itemsets, if any.
    """
    antecedents = itemsets.select(
        *by, col("items").alias("antecedent"), col("freq").alias("antecedent_freq")
    )
    confidence = (col("freq") / col("antecedent_freq")).alias("confidence")
    return (
        leave_one_out(itemsets)
        .join(antecedents, [*by, "antecedent"])
        .select(*by, "antecedent", "consequent", confidence, "freq")
        .filter(col("confidence") >= min_confidence)
    )


def mine_association_rules(
    baskets: DataFrame,
    min_support: float,
    min_confidence: float,
    min_baskets: int = MIN_BASKETS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Mine frequent itemsets, separately per group if ``by`` is given, and generate their association rules."""
    return generate_rules_from_itemsets(
        frequent_itemsets(baskets, min_support, min_baskets, by), min_confidence, by
    )


def format_rules(rules: DataFrame, *measure_cols: str) -> DataFrame:
    """Select the tab-joined antecedent, the consequent, the confidence and any additional ``measure_cols``."""
    return rules.select(
        join_items("antecedent").alias("antecedent"),
        "consequent",
        "confidence",
        *measure_cols,
    )


def filter_cross_language_rules(rules: DataFrame) -> DataFrame:
    """Keep the rules whose consequent is in a language that does not appear in the antecedent."""
    return rules.filter(
        ~exists(
            "antecedent",
            lambda token: item_language(token) == item_language("consequent"),
        )
    )


def with_rule_measures(
    rules: DataFrame, itemsets: DataFrame, n_baskets: int
) -> DataFrame:
    """Add ``support``, ``lift`` and ``conviction``. Conviction is null when the confidence is 1."""
    base_rates = itemsets.filter(size("items") == 1).select(
        get("items", 0).alias("consequent"),
        (col("freq") / n_baskets).alias("base_rate"),
    )
    confidence = col("confidence")
    base_rate = col("base_rate")
    return rules.join(base_rates, "consequent").select(
        *rules.columns,
        (col("freq") / n_baskets).alias("support"),
        (confidence / base_rate).alias("lift"),
        try_divide(1 - base_rate, 1 - confidence).alias("conviction"),
    )


def find_productive_rules(
    itemsets: DataFrame, n_baskets: int, min_confidence: float
) -> DataFrame:
    """Return the rules with higher confidence than every simpler rule, along with ``best_simpler_confidence``.

    A simpler rule has the same consequent and a proper, possibly empty, subset of the antecedent. Rules are first
    compared with those that have one antecedent item fewer. This prunes the long rules produced by article templates,
    so all subsets are enumerated only for the few rules that remain.
    """
    baseline_rules = itemsets.filter(size("items") == 1).select(
        F.slice("items", 1, 0).alias("antecedent"),
        get("items", 0).alias("consequent"),
        (col("freq") / n_baskets).alias("confidence"),
    )
    all_rules = checkpoint(generate_rules_from_itemsets(itemsets, 0.0).drop("freq"))
    simpler_rules = all_rules.unionByName(baseline_rules).toDF(
        "subset", "consequent", "simpler_confidence"
    )

    def filter_improving(rules: DataFrame, subsets: Column) -> DataFrame:
        return (
            rules.withColumn("subset", explode(subsets))
            .join(simpler_rules, ["subset", "consequent"])
            .groupBy("antecedent", "consequent", "confidence")
            .agg(F.max("simpler_confidence").alias("best_simpler_confidence"))
            .filter(col("confidence") > col("best_simpler_confidence"))
        )

    immediate_subsets = transform(
        "antecedent", lambda item: array_remove("antecedent", item)
    )
    masks = sequence(lit(0), F.pow(lit(2), size("antecedent")).cast("bigint") - 2)
    proper_subsets = transform(
        masks,
        lambda mask: F.filter("antecedent", lambda _, bit: getbit(mask, bit) == 1),
    )
    return filter_improving(
        filter_improving(
            all_rules.filter(col("confidence") >= min_confidence), immediate_subsets
        ),
        proper_subsets,
    )


def evaluate_rules(
    rules: DataFrame, itemsets: DataFrame, test_baskets: DataFrame
) -> DataFrame:
    """Evaluate the rules of ``itemsets`` on test data, adding ``test_covered``, ``test_hits`` and ``test_confidence``."""
    index = SetIndex(itemsets)
    basket_counts = test_baskets.groupBy(sort_array("items").alias("items")).count()
    counts_by_id = (
        index.contained_in(basket_counts)
        .groupBy("set_id")
        .agg(F.sum("count").alias("count"))
    )
    itemset_counts = checkpoint(
        index.sets.join(counts_by_id, "set_id").select("items", "count")
    )
    covered = itemset_counts.toDF("antecedent", "test_covered")
    hits = leave_one_out(itemset_counts.toDF("items", "test_hits"))
    return (
        rules.join(covered, "antecedent", "left")
        .join(hits, ["antecedent", "consequent"], "left")
        .fillna(0, ["test_covered", "test_hits"])
        .withColumn("test_confidence", try_divide("test_hits", "test_covered"))
    )


def sweep_supports(
    baskets: DataFrame,
    min_confidence: float,
    supports_bp: Sequence[int] = SWEEP_SUPPORTS_BP,
    min_baskets: int = MIN_BASKETS,
) -> DataFrame:
    """Count itemsets, cross-language itemsets and rules by support threshold (in basis points) and itemset size.

    The baskets are mined once, at the lowest support; higher thresholds only filter that result.
    """
    itemsets = frequent_itemsets(baskets, min(supports_bp) / _BASIS_POINTS, min_baskets)
    itemset_stats = itemsets.select(
        size("items").alias("n_items"),
        "freq",
        (count_languages("items") >= MIN_LANGUAGES).alias("is_cross_language"),
    )
    rule_stats = generate_rules_from_itemsets(itemsets, min_confidence).select(
        (size("antecedent") + 1).alias("n_items"), "freq", lit(True).alias("is_rule")
    )
    n_baskets = baskets.count()
    min_counts = [
        required_count(n_baskets, support / _BASIS_POINTS, min_baskets)
        for support in supports_bp
    ]
    thresholds = map_from_arrays(lit(list(supports_bp)), lit(min_counts))
    return (
        itemset_stats.unionByName(rule_stats, allowMissingColumns=True)
        .select("*", explode(thresholds).alias("support_bp", "min_count"))
        .filter(col("freq") >= col("min_count"))
        .groupBy("support_bp", "n_items")
        .agg(
            count("is_cross_language").alias("n_itemsets"),
            count_if("is_cross_language").alias("n_cross_language"),
            count("is_rule").alias("n_rules"),
        )
    )
