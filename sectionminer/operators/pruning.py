"""Shrink baskets before mining by dropping rare tokens.

A basket's ``items`` may contain duplicates; its other columns form the basket key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    get,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from sectionminer.defaults import MIN_LANGUAGES, RARE_TOKEN_CUTOFF
from sectionminer.functions.tokens import count_languages, item_language
from sectionminer.operators.baskets import get_basket_key_columns, count_items
from sectionminer.runtime import broadcast_if_small, checkpoint, prepare_lookup_table

SWEEP_CUTOFFS = (0, 1, 2, 5, 10, 20, 50, 100)


def explode_items(baskets: DataFrame) -> DataFrame:
    """Explode ``items`` into one ``token`` row per occurrence."""
    return baskets.select("*", explode("items").alias("token")).drop("items")


def filter_frequent_items(
    item_counts: DataFrame, more_than: int = RARE_TOKEN_CUTOFF
) -> DataFrame:
    """Keep the tokens with more than ``more_than`` occurrences."""
    return item_counts.filter(col("occurrences") > more_than)


def keep_frequent_items(item_rows: DataFrame, frequent_items: DataFrame) -> DataFrame:
    """Keep the rows whose token is in ``frequent_items``."""
    tokens = prepare_lookup_table(frequent_items.select("token"))
    return item_rows.join(tokens, "token", "left_semi")


def regroup_baskets(item_rows: DataFrame) -> DataFrame:
    """Reverse ``explode_items``, sorting each basket's ``items``. No group is larger than its original basket."""
    key_cols = get_basket_key_columns(item_rows.drop("token"))
    return item_rows.groupBy(*key_cols).agg(
        sort_array(collect_list("token")).alias("items")
    )


def prune_rare_items(
    baskets: DataFrame, more_than: int = RARE_TOKEN_CUTOFF
) -> DataFrame:
    """Drop rare tokens, then baskets that are no longer multilingual. Tokens are counted once, before pruning."""
    return _prune_to_frequent_items(
        baskets, filter_frequent_items(count_items(baskets), more_than)
    )


def prune_until_stable(
    baskets: DataFrame, more_than: int = RARE_TOKEN_CUTOFF
) -> DataFrame:
    """Prune iteratively until no rare tokens remain, since dropping a basket can make its other tokens rare."""
    baskets = checkpoint(prune_rare_items(baskets, more_than))
    while True:
        counts = checkpoint(count_items(baskets))
        if counts.filter(col("occurrences") <= more_than).isEmpty():
            return baskets
        baskets = checkpoint(
            _prune_to_frequent_items(baskets, filter_frequent_items(counts, more_than))
        )


def sweep_cutoffs(
    baskets: DataFrame, cutoffs: Sequence[int] = SWEEP_CUTOFFS
) -> DataFrame:
    """Count the tokens, occurrences and multilingual baskets that pruning would retain at each ``cutoff``.

    This avoids pruning once per cutoff. A language remains in a basket as long as its most frequent token does, so a
    basket stays multilingual exactly when the cutoff is below the second highest of its per-language maximum counts.
    """
    key_cols = get_basket_key_columns(baskets)
    counts = checkpoint(count_items(baskets))
    basket_limits = (
        explode_items(baskets)
        .join(broadcast_if_small(counts), "token")
        .groupBy(*key_cols, item_language("token"))
        .agg(F.max("occurrences").alias("limit"))
        .groupBy(*key_cols)
        .agg(
            get(sort_array(collect_list("limit"), asc=False), MIN_LANGUAGES - 1).alias(
                "limit"
            )
        )
    )
    limits = counts.select(
        col("occurrences").alias("limit"), lit(True).alias("is_token")
    ).unionByName(basket_limits.select("limit", lit(False).alias("is_token")))

    def count_retained(cutoff: int):
        is_retained = col("limit") > cutoff
        is_token = col("is_token")
        return struct(
            lit(cutoff).alias("cutoff"),
            count_if(is_retained & is_token).alias("n_tokens"),
            coalesce(F.sum(when(is_retained & is_token, col("limit"))), lit(0)).alias(
                "n_occurrences"
            ),
            count_if(is_retained & ~is_token).alias("n_baskets"),
        )

    return limits.agg(array(*map(count_retained, cutoffs)).alias("sweep")).select(
        inline("sweep")
    )


def _prune_to_frequent_items(
    baskets: DataFrame, frequent_items: DataFrame
) -> DataFrame:
    pruned = regroup_baskets(
        keep_frequent_items(explode_items(baskets), frequent_items)
    )
    return pruned.filter(count_languages("items") >= MIN_LANGUAGES)
