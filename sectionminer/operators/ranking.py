"""Ranking and top-N selection that avoid a window over the whole table or over all rows of a hot key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_first,
    explode,
    floor,
    lit,
    log2,
    sequence,
    when,
)

from sectionminer.runtime import checkpoint, prepare_lookup_table


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number as ``rank``.

    Spark applies the limit within each task before the shuffle, so little data is shuffled even for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", row_number).filter(col("rank") <= limit)


def rank_by_count(df: DataFrame, count_col: str) -> DataFrame:
    """Add ``rank``: one plus the number of rows with a higher value in ``count_col``, which must be positive.

    Ranks are derived from a histogram of the counts, which has at most sqrt(2 * sum of counts) rows. Its running total
    is partitioned into power-of-two bands, each with one extra row that sums all higher bands.
    """
    df = checkpoint(df)
    count_band = floor(log2(count_col))
    histogram = (
        df.groupBy(count_col)
        .agg(count("*").alias("n_rows"))
        .withColumn("band", explode(sequence(lit(0), count_band)))
        .groupBy(
            "band", when(col("band") == count_band, col(count_col)).alias(count_col)
        )
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    running_total = F.sum("n_rows").over(
        Window.partitionBy("band").orderBy(desc_nulls_first(count_col))
    )
    ranks = histogram.select(
        count_col, (running_total - col("n_rows") + 1).alias("rank")
    ).filter(col(count_col).isNotNull())
    return df.join(prepare_lookup_table(ranks), count_col).select(*df.columns, "rank")
