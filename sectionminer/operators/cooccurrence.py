"""Count co-occurrences of item pairs across baskets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, size

# Long arrays are split into blocks of this many items, so each pair of blocks can go to a different task.
ITEMS_PER_BLOCK = 128


def count_cooccurrences(
    baskets: DataFrame,
    side_a: str,
    side_b: str,
    pair_filter: Column | None = None,
    weight: Column | None = None,
    by: Sequence[str] = (),
    least: Sequence[str] = (),
) -> DataFrame:
    """Count the baskets (``freq``) that contain ``id_a`` in the array ``side_a`` and ``id_b`` in ``side_b``.

    ``pair_filter`` is a predicate on the two IDs that restricts which pairs are counted. Each basket contributes
    ``weight`` to the count. ``by`` lists additional grouping columns, and ``least`` lists columns to aggregate with
    ``min`` over each pair's baskets.

    This is the sparse product of two basket-by-item matrices. Callers first prune items that cannot reach their
    threshold. Identical baskets are merged into one weighted row, long baskets are split into blocks across tasks,
    and the products are aggregated map-side, so only partial counts are shuffled.
    """
    min_aggs = [F.min(name).alias(name) for name in least]
    blocks = (
        baskets.filter((size(side_a) > 0) & (size(side_b) > 0))
        .transform(_explode_blocks, side_a, "block_a")
        .transform(_explode_blocks, side_b, "block_b")
        .groupBy(*by, "block_a", "block_b")
        .agg(F.sum(lit(1) if weight is None else weight).alias("weight"), *min_aggs)
        .filter(col("weight") != 0)
    )
    pairs = blocks.withColumn("id_a", explode("block_a")).withColumn(
        "id_b", explode("block_b")
    )
    if pair_filter is not None:
        pairs = pairs.filter(pair_filter)
    return pairs.groupBy(*by, "id_a", "id_b").agg(
        F.sum("weight").alias("freq"), *min_aggs
    )


def _explode_blocks(baskets: DataFrame, side: str, name: str) -> DataFrame:
    block_starts = baskets.withColumn(
        name, explode(sequence(lit(1), size(side), lit(ITEMS_PER_BLOCK)))
    )
    return block_starts.withColumn(name, F.slice(side, col(name), ITEMS_PER_BLOCK))
