"""Find and drop documents that contain exact or approximate matches of benchmark items."""

import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from sectionminer.llm.batches import with_computed_columns
from sectionminer.llm.documents import row_key, temp_column_name, sanitize_text
from sectionminer.llm.edit_matching import PieceIndex
from sectionminer.runtime import checkpoint, prepare_lookup_table

ERROR_PERCENT = 20
# Shorter items, such as the answer "Paris", occur in clean documents by chance.
MIN_ITEM_WORDS = 5
# Approximate amount of benchmark text to index and broadcast at a time. Each block requires one scan of the documents.
BLOCK_BYTES = 32 * 1024 * 1024
_ITEM_OVERHEAD_BYTES = 16


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int = ERROR_PERCENT,
    min_words: int = MIN_ITEM_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``leaks`` column with the ``item_id`` and ``distance`` of each item found in ``text``, sorted by id.

    The full text is searched. Words are lowercased alphanumeric runs. An item of n words matches if its word-level edit
    distance to some span of the text is at most ``error_percent`` of n, rounded down; ``distance`` is the minimum.

    Null texts and items with fewer than ``min_words`` words never match. Items that share an id, including null, are
    reported once. Rows are evaluated independently, so duplicate rows and null ids are preserved. Either DataFrame may
    be empty. An existing ``leaks`` column is replaced.
    """
    key_col = temp_column_name()
    leaks_col = temp_column_name()
    leaks_df = _find_leaks_by_row(
        docs, items, error_percent, min_words, block_bytes
    ).toDF(key_col, leaks_col)
    joined_df = docs.withColumn(key_col, row_key()).join(
        prepare_lookup_table(leaks_df), key_col, "left"
    )
    return joined_df.withColumn("leaks", coalesce(leaks_col, array())).drop(
        key_col, leaks_col
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int = ERROR_PERCENT,
    min_words: int = MIN_ITEM_WORDS,
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` finds a match, and return the rest unchanged."""
    key_col = temp_column_name()
    leaks_df = _find_leaks_by_row(
        docs, items, error_percent, min_words, BLOCK_BYTES
    ).select(col("key").alias(key_col))
    return (
        docs.withColumn(key_col, row_key())
        .join(prepare_lookup_table(leaks_df), key_col, "left_anti")
        .drop(key_col)
    )


def _find_leaks_by_row(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int,
    min_words: int,
    block_bytes: int,
) -> DataFrame:
    if not 0 <= error_percent < 100:
        raise ValueError("The error budget must be at least 0 and under 100 percent.")
    unique_items = items.select(
        col("item_id").cast("bigint"), sanitize_text().alias("text")
    ).distinct()
    n_bytes = (
        unique_items.agg(F.sum(octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()[0]
        or 1
    )
    n_blocks = math.ceil(n_bytes / block_bytes)

    def search_block(block_idx: int) -> DataFrame:
        block = unique_items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_idx
        ).toArrow()
        index = PieceIndex(
            block["item_id"].to_pylist(),
            block["text"].combine_chunks(),
            error_percent,
            min_words,
        )
        return _search_index(docs, index)

    matches = reduce(DataFrame.union, map(search_block, range(n_blocks)))
    best_matches = matches.groupBy("key", "item_id").agg(
        F.min("distance").alias("distance")
    )
    return best_matches.groupBy("key").agg(
        sort_array(collect_list(struct("item_id", "distance"))).alias("leaks")
    )


def _search_index(docs: DataFrame, index: PieceIndex) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

    def search_batch(texts: pa.Array) -> list:
        return [broadcast_index.value.search(texts)]

    results_df = with_computed_columns(
        docs,
        search_batch,
        [sanitize_text()],
        "found array<struct<item_id: bigint, distance: int>>",
    )
    matches = checkpoint(
        results_df.filter(size("found") > 0).select(
            row_key().alias("key"), inline("found")
        )
    )
    broadcast_index.unpersist()
    return matches
