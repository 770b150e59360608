"""Low-cost estimates with documented error bounds, for sizing and previewing a mining run."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from sectionminer.defaults import MIN_BASKETS
from sectionminer.functions.tokens import count_languages, item_language
from sectionminer.operators.baskets import (
    get_basket_key_columns,
    count_items,
    parse_baskets,
)
from sectionminer.operators.cooccurrence import count_cooccurrences
from sectionminer.operators.patterns import frequent_itemsets
from sectionminer.runtime import broadcast_if_small, checkpoint, prepare_lookup_table

ALL_SITES = "*"
QUANTILE_PERMILLES = (500, 900, 990, 999)

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14

# The rank error of an estimated quantile is at most 1 / accuracy of the row count.
_QUANTILE_ACCURACY = 10_000

# A frequent-items sketch that tracks k items has a count error of at most this factor * stream length / k.
_TOP_K_ERROR_FACTOR = 3.5
_SKETCH_MERGE_GROUPS = 64

_NUM_MINHASHES = 64


def estimate_vocabulary(article_sections: DataFrame) -> DataFrame:
    """Count rows and estimate distinct headings and outlines with HyperLogLog, per site and for ``ALL_SITES``."""
    # Hash the values first, because the sketch ignores empty strings and does not support arrays.
    heading_rows = article_sections.withColumn(
        "outline", xxhash64(array_compact("sections"))
    ).select(
        "origin", "outline", posexplode_outer("sections").alias("position", "heading")
    )
    is_first_row = coalesce("position", lit(0)) == 0
    sketches = heading_rows.groupBy("origin").agg(
        count_if(is_first_row).alias("n_rows"),
        hll_sketch_agg(
            when(col("heading").isNotNull(), xxhash64("heading")), _HLL_BITS
        ).alias("headings"),
        hll_sketch_agg(when(is_first_row, col("outline")), _HLL_BITS).alias("outlines"),
    )
    total_placeholder = article_sections.sparkSession.range(
        0, 1, numPartitions=1
    ).select(lit(ALL_SITES).alias("origin"))
    return (
        sketches.withColumn("origin", explode(array("origin", lit(ALL_SITES))))
        .unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("origin")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("headings")).alias("approx_headings"),
            hll_sketch_estimate(hll_union_agg("outlines")).alias("approx_outlines"),
        )
        .fillna(0)
    )


def estimate_frequent_tokens(
    baskets: DataFrame, min_share: float = 0.001, max_error: float = 0.0002
) -> DataFrame:
    """Find the tokens that make up at least ``min_share`` of all occurrences, using a fixed-size sketch per task.

    ``approx_occurrences`` is off by at most ``max_error`` of all occurrences, and no token below
    ``min_share - max_error`` is reported. The long tail of the vocabulary is never shuffled.
    """
    # The sketch gets half the error budget, so a midpoint threshold avoids both false negatives and false positives.
    max_items_tracked = math.ceil(_TOP_K_ERROR_FACTOR / (max_error / 2))
    top_k = math.ceil(1 / (min_share - max_error))
    # Merge the per-task sketches in two stages, so that no task merges thousands. The second stage groups by a
    # constant, because Spark cannot estimate from the sketch that a global aggregate produces for empty input.
    return (
        baskets.select(
            pmod(spark_partition_id(), lit(_SKETCH_MERGE_GROUPS)).alias("merger"),
            "items",
        )
        .select("merger", explode("items").alias("token"))
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(token, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
        .groupBy(lit(True).alias("everything"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("total").alias("total"),
        )
        .select("total", inline(expr(f"approx_top_k_estimate(sketch, {top_k})")))
        .filter(col("count") >= col("total") * (min_share - max_error / 2))
        .select(col("item").alias("token"), col("count").alias("approx_occurrences"))
    )


def estimate_size_quantiles(
    baskets: DataFrame, permilles: Sequence[int] = QUANTILE_PERMILLES
) -> DataFrame:
    """Estimate basket size quantiles (``approx_size``), grouped by number of languages."""
    quantiles = percentile_approx(
        size("items"), [permille / 1000 for permille in permilles], _QUANTILE_ACCURACY
    )
    return (
        baskets.groupBy(count_languages("items").alias("n_langs"))
        .agg(
            count("*").alias("n_baskets"),
            map_from_arrays(lit(list(permilles)), quantiles).alias("quantiles"),
        )
        .select(
            "n_langs",
            "n_baskets",
            explode("quantiles").alias("permille", "approx_size"),
        )
        .select("n_langs", "permille", "n_baskets", "approx_size")
    )


def preview_itemsets(
    lines: DataFrame, min_support: float = 0.002, min_baskets: int = 10
) -> DataFrame:
    """Return the most frequent itemsets across all basket lines, with their count as ``approx_freq``.

    The preview is cheap because its minimum support is ten times that of a full run, which leaves only a few short
    itemsets. It does not sample, so the counts are exact despite the column name.
    """
    return frequent_itemsets(
        parse_baskets(lines), min_support, min_baskets
    ).withColumnRenamed("freq", "approx_freq")


def find_similar_tokens(
    baskets: DataFrame,
    min_jaccard: float = 0.2,
    min_baskets: int = MIN_BASKETS,
    miss_rate: float = 0.005,
) -> DataFrame:
    """Find cross-language token pairs that occur in nearly the same baskets, with their exact ``jaccard`` similarity.

    Each basket must have distinct ``items``, and its other columns form its key. Candidates come from MinHash
    (Broder 1997): each hash function selects one of a token's baskets, and two tokens collide with a probability equal
    to their similarity. A token therefore has a similarly small number of candidates whether it occurs in five baskets
    or billions, and a bucket is never larger than one basket. A pair at the threshold is missed with a probability of
    at most ``miss_rate``. The candidates are then verified with exact counts.
    """
    candidates = _find_candidate_pairs(
        baskets,
        min_jaccard,
        min_baskets,
        _compute_min_hash_matches(min_jaccard, miss_rate),
    )
    intersection_size = col("count")
    similarities = (
        baskets.select("items", explode("items").alias("rarer"))
        .join(prepare_lookup_table(candidates), "rarer")
        .filter(array_contains("items", col("commoner")))
        .groupBy("rarer", "commoner", "summed_baskets")
        .count()
        .select(
            least("rarer", "commoner").alias("token_a"),
            greatest("rarer", "commoner").alias("token_b"),
            (intersection_size / (col("summed_baskets") - intersection_size)).alias(
                "jaccard"
            ),
        )
    )
    return similarities.filter(col("jaccard") >= min_jaccard)


def _find_candidate_pairs(
    baskets: DataFrame, min_jaccard: float, min_baskets: int, min_matches: int
) -> DataFrame:
    """Return token pairs with at least ``min_matches`` MinHash collisions whose counts can reach ``min_jaccard``."""
    basket_hash = xxhash64(*get_basket_key_columns(baskets))
    minhash_sql = ", ".join(
        f"min(xxhash64(basket, {seed}))" for seed in range(_NUM_MINHASHES)
    )
    vocabulary = checkpoint(
        count_items(baskets).filter(col("occurrences") >= min_baskets)
    )
    buckets = (
        baskets.select(basket_hash.alias("basket"), explode("items").alias("token"))
        .join(broadcast_if_small(vocabulary), "token")
        .groupBy("occurrences", "token")
        .agg(expr(f"array({minhash_sql})").alias("picks"))
        .select(
            struct("occurrences", "token").alias("member"),
            explode("picks").alias("bucket"),
        )
        .groupBy("bucket")
        .agg(sort_array(collect_list("member")).alias("members"))
        .filter(size("members") > 1)
    )
    less_frequent = col("id_a")
    more_frequent = col("id_b")
    is_candidate = (
        (less_frequent < more_frequent)
        & (
            item_language(less_frequent["token"])
            != item_language(more_frequent["token"])
        )
        & (less_frequent["occurrences"] / more_frequent["occurrences"] >= min_jaccard)
    )
    candidates = count_cooccurrences(
        buckets, "members", "members", is_candidate
    ).filter(col("freq") >= min_matches)
    return candidates.select(
        less_frequent["token"].alias("rarer"),
        more_frequent["token"].alias("commoner"),
        (less_frequent["occurrences"] + more_frequent["occurrences"]).alias(
            "summed_baskets"
        ),
    )


def _compute_min_hash_matches(similarity: float, miss_rate: float) -> int:
    """Return the highest hash match threshold that meets ``miss_rate`` at this similarity, using the binomial CDF."""
    miss_probability = 0.0
    for n_matches in range(_NUM_MINHASHES):
        n_mismatches = _NUM_MINHASHES - n_matches
        miss_probability += (
            math.comb(_NUM_MINHASHES, n_matches)
            * similarity**n_matches
            * (1 - similarity) ** n_mismatches
        )
        if miss_probability > miss_rate:
            if n_matches == 0:
                raise ValueError(
                    f"A similarity of {similarity} is too low to find with a miss rate of {miss_rate}."
                )
            return n_matches
    return _NUM_MINHASHES
