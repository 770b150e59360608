"""Predict the final heading of an outline from the preceding headings.

The model is a table of smoothed conditional probabilities, interpolated as in an n-gram language model. Baskets have
distinct ``items`` in page order; their other columns form the basket key.
"""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    create_map,
    desc,
    explode,
    get,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    try_divide,
    try_element_at,
)

from sectionminer.defaults import SINGLE_LANGUAGE_SUPPORT
from sectionminer.functions.thresholds import required_count
from sectionminer.operators.baskets import get_basket_key_columns, count_items
from sectionminer.operators.ranking import rank_by_count, top_n_per_group
from sectionminer.runtime import (
    broadcast_if_small,
    checkpoint,
    prepare_lookup_table,
    run_concurrently,
)
from sectionminer.sources.tables import read_table, write_table

NUM_RECOMMENDATIONS = 5

# Pseudocount added to every context total, to down-weight contexts seen only once or twice.
_SMOOTHING = 3

# Smaller weights are pruned: they would contribute less than the fallback score of the most popular heading.
MIN_WEIGHT = 0.01

# Context kinds: the immediately preceding heading, and any heading before the final one of an outline.
_PREVIOUS, _EARLIER = "previous", "earlier"


class NextSectionModel(NamedTuple):
    """``weights`` holds the ``weight`` of each ``heading`` given a ``context`` and its ``kind``.

    ``popular`` holds the ``occurrences`` of every known ``heading``, used as a fallback when context data is sparse.
    """

    weights: DataFrame
    popular: DataFrame

    @classmethod
    def train(
        cls,
        baskets: DataFrame,
        min_support: float = SINGLE_LANGUAGE_SUPPORT,
        min_weight: float = MIN_WEIGHT,
    ) -> Self:
        """Fit weights from transition counts. Each non-final heading gives two observations, for any outline length.

        Only transitions seen in at least ``min_support`` of the baskets, and at least twice, get a weight, so model
        size does not grow with the data. Weights below ``min_weight`` are pruned after all baskets are counted.
        """
        min_count = required_count(baskets.count(), min_support, at_least=2)
        position = col("position")
        targets = create_map(
            lit(_PREVIOUS),
            get("items", position + 1),
            lit(_EARLIER),
            try_element_at("items", lit(-1)),
        )
        counts = checkpoint(
            baskets.select("items", posexplode("items").alias("position", "context"))
            .filter(position < size("items") - 1)
            .select("context", explode(targets).alias("kind", "heading"))
            .groupBy("kind", "context", "heading")
            .count()
        )
        totals = (
            counts.groupBy("kind", "context")
            .agg(F.sum("count").alias("total"))
            .filter(col("total") >= min_count)
        )
        weight = (col("count") / (col("total") + _SMOOTHING)).alias("weight")
        frequent = counts.filter(col("count") >= min_count)
        weights = frequent.join(
            prepare_lookup_table(totals), ["kind", "context"]
        ).select("kind", "context", "heading", weight)
        return cls(
            weights.filter(col("weight") >= min_weight),
            count_items(baskets).toDF("heading", "occurrences"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a saved model."""
        return cls(
            read_table(
                spark,
                f"{path}/weights",
                "kind string, context string, heading string, weight double",
            ),
            read_table(spark, f"{path}/popular", "heading string, occurrences bigint"),
        )

    def save(self, path: str) -> None:
        """Write the model as two Parquet tables under ``path``."""
        run_concurrently(
            self.weights.sparkSession,
            lambda: write_table(self.weights, f"{path}/weights"),
            lambda: write_table(self.popular, f"{path}/popular"),
        )

    def recommend(
        self, baskets: DataFrame, limit: int = NUM_RECOMMENDATIONS
    ) -> DataFrame:
        """Return the ``limit`` most likely headings missing from each basket, with ``rank`` and ``score``."""
        key_columns = get_basket_key_columns(baskets)
        is_last = col("position") == size("items") - 1
        # Interpolation weights: 1 for the last heading as "previous", and 1 split across all headings as "earlier".
        context_weights = create_map(
            lit(_PREVIOUS), is_last.cast("double"), lit(_EARLIER), 1 / size("items")
        )
        context_scores = (
            baskets.select("*", posexplode("items").alias("position", "context"))
            .select("*", explode(context_weights).alias("kind", "share"))
            .filter(col("share") > 0)
            .join(broadcast_if_small(self.weights), ["kind", "context"])
            .filter(_is_missing())
            .select(
                *key_columns, "heading", (col("share") * col("weight")).alias("score")
            )
        )
        fallback = self.most_popular(baskets, limit).select(
            *key_columns, "heading", MIN_WEIGHT / col("rank")
        )
        # Decimal sums are order-independent, so near ties rank deterministically across runs.
        total = F.sum(col("score").cast("decimal(8, 7)")).cast("double")
        scores = (
            context_scores.union(fallback)
            .groupBy(*key_columns, "heading")
            .agg(total.alias("score"))
        )
        return top_n_per_group(
            scores, key_columns, [desc("score"), "heading"], limit
        ).select(*key_columns, "rank", "heading", "score")

    def most_popular(
        self, baskets: DataFrame, limit: int = NUM_RECOMMENDATIONS
    ) -> DataFrame:
        """Return the popularity baseline: the top ``limit`` headings missing from each basket, with ``rank``."""
        # A basket of k headings excludes at most k candidates, so only the top k + limit are needed.
        max_rank = limit + (baskets.agg(F.max(size("items"))).first()[0] or 0)
        top_headings = rank_by_count(
            self.popular.orderBy(desc("occurrences"), "heading").limit(max_rank),
            "occurrences",
        )
        tie_breaker = row_number().over(Window.partitionBy("rank").orderBy("heading"))
        ranked_headings = checkpoint(
            top_headings.select(
                "heading", (col("rank") + tie_breaker - 1).alias("place")
            )
        )
        candidates = (
            baskets.withColumn(
                "place", explode(sequence(lit(1), size("items") + limit))
            )
            .join(broadcast_if_small(ranked_headings), "place")
            .filter(_is_missing())
        )
        key_columns = get_basket_key_columns(baskets)
        return top_n_per_group(candidates, key_columns, ["place"], limit).select(
            *key_columns, "rank", "heading"
        )


def hold_out_last_heading(baskets: DataFrame) -> DataFrame:
    """Keep baskets with at least two headings and move the last heading from ``items`` to ``hidden``."""
    return baskets.filter(size("items") > 1).withColumns(
        {
            "hidden": try_element_at("items", lit(-1)),
            "items": F.filter(
                "items", lambda _, position: position < size("items") - 1
            ),
        }
    )


def compute_hit_rates(
    test_baskets: DataFrame, **recommendations: DataFrame
) -> DataFrame:
    """Compute how often each named ``method`` recommends the ``hidden`` heading of a test basket."""
    key_columns = get_basket_key_columns(test_baskets.drop("hidden"))
    targets = test_baskets.select(*key_columns, col("hidden").alias("heading"))
    for method, recommended in recommendations.items():
        ranks = recommended.select(*key_columns, "heading", col("rank").alias(method))
        targets = targets.join(ranks, [*key_columns, "heading"], "left")
    hits = targets.agg(
        count("*").alias("n_tests"),
        *(count(method).alias(method) for method in recommendations),
    )
    method_hits = hits.unpivot("n_tests", list(recommendations), "method", "n_hits")
    return method_hits.select(
        "method", "n_tests", "n_hits", try_divide("n_hits", "n_tests").alias("hit_rate")
    )


def _is_missing() -> Column:
    return ~array_contains("items", col("heading"))
