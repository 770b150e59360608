"""Filter and rank frequent itemsets (sorted ``items`` with their ``freq``)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_remove,
    col,
    desc,
    explode,
    get,
    size,
)

from sectionminer.functions.tokens import has_size, item_language, join_items
from sectionminer.operators.ranking import rank_by_count


def format_itemsets(itemsets: DataFrame, output_col: str = "itemset") -> DataFrame:
    """Replace ``items`` with a tab-joined string in ``output_col`` and the item count in ``n_items``."""
    items_index = itemsets.columns.index("items")
    formatted_cols = join_items("items").alias(output_col), size("items").alias(
        "n_items"
    )
    return itemsets.select(
        *itemsets.columns[:items_index],
        *formatted_cols,
        *itemsets.columns[items_index + 1 :]
    )


def leave_one_out(itemsets: DataFrame) -> DataFrame:
    """Explode itemsets of two or more items, with each item as ``consequent`` and the rest as ``antecedent``."""
    exploded = itemsets.filter(size("items") > 1).select(
        "*", explode("items").alias("consequent")
    )
    return exploded.withColumn(
        "antecedent", array_remove("items", col("consequent"))
    ).drop("items")


def filter_cross_language_pairs(
    itemsets: DataFrame, cross_only: bool = True
) -> DataFrame:
    """Keep itemsets of exactly two tokens; with ``cross_only``, only those whose tokens differ in language."""
    pairs = itemsets.filter(has_size("items", 2))
    if not cross_only:
        return pairs
    return pairs.filter(
        item_language(get("items", 0)) != item_language(get("items", 1))
    )


def rank_itemsets(itemsets: DataFrame) -> DataFrame:
    """Sort itemsets by descending ``freq`` and add ``rank``. Ties get the same rank."""
    return rank_by_count(itemsets, "freq").orderBy(desc("freq"), "items")


def rank_cross_language_pairs(itemsets: DataFrame) -> DataFrame:
    """Rank the cross-language token pairs by descending ``freq``; ``token_a`` is the token that sorts first."""
    ranked = rank_itemsets(filter_cross_language_pairs(itemsets))
    return ranked.select(
        array_min("items").alias("token_a"),
        array_max("items").alias("token_b"),
        "freq",
        "rank",
    )
