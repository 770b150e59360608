"""Deterministically shuffle documents into shards using only built-in Spark functions.

Rows are numbered in ID order. A keyed Feistel network permutes the row numbers, and the remainder and quotient of the
result give the shard and slot. The network's domain is the smallest perfect square that covers all row numbers;
out-of-range values are permuted again until they are in range ("cycle walking", Black and Rogaway 2002). Any row's
position can therefore be computed from its row number, the row count and the seed, without a lookup table.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    coalesce,
    col,
    count,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from sectionminer.llm.documents import temp_column_name
from sectionminer.runtime import prepare_lookup_table, with_unique_ids
from sectionminer.sources.tables import create_writer, read_table

_ROUNDS = 8
# IDs from with_unique_ids store the position within the partition in these low bits, and the partition ID above them.
_POSITION_BITS = 33


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add each row's ``shard`` and ``slot``. Slots are contiguous from 0, and shard sizes differ by at most one row.

    The result depends only on the rows and the seed, not on input order or partitioning. Every row gets a unique
    position, including duplicates and rows with a null ID or text. Existing ``shard`` and ``slot`` columns are
    overwritten, and empty input gives empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    index_col = temp_column_name()
    numbered, n_rows = add_row_numbers(docs, index_col)
    shuffled = numbered.withColumn(index_col, permute(col(index_col), n_rows, seed))
    shard_cols = {
        "shard": (col(index_col) % n_shards).cast("int"),
        "slot": _int_div(col(index_col), n_shards),
    }
    return shuffled.withColumns(shard_cols).drop(index_col)


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    rows_per_file: int = 20_000,
) -> DataFrame:
    """Write the output of ``assign_shards`` to new ``<path>/shard=<n>`` directories and return it as read back.

    Each file is written by its own task. Reading a shard's files in filename order yields its rows in slot order.
    """
    sharded = assign_shards(docs, n_shards, seed)
    files_per_shard = max(1, math.ceil(docs.count() / n_shards / rows_per_file))
    file_index = col("shard") * files_per_shard + _int_div(col("slot"), rows_per_file)
    partitioned = sharded.repartitionById(
        n_shards * files_per_shard, file_index.cast("int")
    )
    create_writer(partitioned.sortWithinPartitions("shard", "slot")).partitionBy(
        "shard"
    ).parquet(path, compression="zstd")
    return read_table(docs.sparkSession, path, sharded.schema)


def permute(index: Column, n_rows: int, seed: int = 0) -> Column:
    """Apply a seeded pseudorandom permutation to the integers in ``[0, n_rows)``."""
    radix = math.isqrt(max(n_rows - 1, 0)) + 1

    def feistel_round(value: Column, round_no: Column) -> Column:
        left = _int_div(value, radix)
        right = value % radix
        return (
            right * radix
            + (left + pmod(xxhash64(lit(seed), round_no, right), lit(radix))) % radix
        )

    def apply_feistel(value: Column) -> Column:
        return aggregate(sequence(lit(1), lit(_ROUNDS)), value, feistel_round)

    # Cycle walking never revisits a value, so the number of out-of-range values bounds the number of steps.
    permuted = apply_feistel(index.cast("bigint"))
    steps = array_repeat(lit(0), radix * radix - n_rows)
    cycle_walked = aggregate(
        steps,
        permuted,
        lambda acc, _: when(acc < n_rows, acc).otherwise(apply_feistel(acc)),
    )
    return when(permuted < n_rows, permuted).otherwise(cycle_walked)


def add_row_numbers(docs: DataFrame, output_col: str) -> tuple[DataFrame, int]:
    """Add zero-based row numbers in ``output_col``, ordered by ``doc_id`` with nulls first. Also return the row count.

    Only the IDs are sorted; their row numbers are then joined back. Duplicate IDs are ordered by content hash.
    """
    rows = docs.select(col("doc_id").alias("id"), struct("*").alias("row"))
    ids = _add_global_index(rows.select("id"), "id").groupBy(
        col("id").alias("known_id")
    )
    ids = prepare_lookup_table(
        ids.agg(F.min("number").alias("first"), count("*").alias("n_rows"))
    )
    n_rows, n_ids = ids.agg(coalesce(F.sum("n_rows"), lit(0)), count("*")).first()

    joined = rows.join(ids, col("id").eqNullSafe(col("known_id")))
    numbered = joined.filter(col("n_rows") == 1).select("row", "first")
    if n_rows > n_ids:
        numbered = numbered.union(
            _number_duplicate_ids(joined.filter(col("n_rows") > 1))
        )
    temp_col = temp_column_name()
    return (
        numbered.select("row.*", col("first").alias(temp_col))
        .withColumn(output_col, col(temp_col))
        .drop(temp_col),
        n_rows,
    )


def _number_duplicate_ids(duplicates: DataFrame) -> DataFrame:
    """Number each ID's rows consecutively from its ``first`` row number. Skewed IDs are spread across partitions."""
    hashed = duplicates.select(
        "row", "first", xxhash64(to_json("row")).alias("content")
    )
    ranked = _add_global_index(hashed, "first", "content")
    min_ranks = prepare_lookup_table(
        ranked.groupBy("first").agg(F.min("number").alias("lowest"))
    )
    return ranked.join(min_ranks, "first").select(
        "row", col("first") + col("number") - col("lowest")
    )


def _add_global_index(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Add a contiguous ``number``: the position within a sorted range partition plus the sizes of preceding ones."""
    salted = df.withColumn("salt", spark_partition_id())
    ordered = with_unique_ids(
        salted.repartitionByRange(*sort_cols, "salt").sortWithinPartitions(*sort_cols),
        "serial",
    )
    ordered = ordered.withColumn("range", shiftright("serial", _POSITION_BITS))
    # This unpartitioned window is cheap: its input has only one row per range partition.
    preceding_rows = F.sum("size").over(Window.orderBy("range")) - col("size")
    sizes = ordered.groupBy("range").agg(
        count("*").alias("size"), F.min("serial").alias("first_serial")
    )
    offsets = prepare_lookup_table(
        sizes.select("range", (preceding_rows - col("first_serial")).alias("shift"))
    )
    return ordered.join(offsets, "range").select(
        *df.columns, (col("serial") + col("shift")).alias("number")
    )


def _int_div(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))
