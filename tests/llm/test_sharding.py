import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from sectionminer.llm import queries
from sectionminer.llm.sharding import (
    assign_shards,
    add_row_numbers,
    permute,
    write_shards,
)
from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm.corpus import read_sample_texts, create_texts_df


def collect_permutation(spark, n_rows: int, seed: int = 0) -> list[int]:
    return [
        value
        for (value,) in collect_rows(
            spark.range(n_rows).select(permute(col("id"), n_rows, seed))
        )
    ]


@pytest.mark.parametrize("n_rows", [1, 2, 3, 5, 16, 17, 10_001])
def test_permute_is_bijective_for_any_row_count(spark, n_rows):
    assert sorted(collect_permutation(spark, n_rows)) == list(range(n_rows))


def test_permutations_are_uncorrelated_across_seeds_and_do_not_overflow(spark):
    permutation_a = collect_permutation(spark, 5000)
    permutation_b = collect_permutation(spark, 5000, seed=1)
    correlations = np.corrcoef(
        [range(5000), permutation_a, permutation_b, np.roll(permutation_a, 1)]
    )
    assert np.abs(correlations - np.eye(4)).max() < 0.06
    large_positions = {
        value
        for (value,) in collect_rows(
            spark.range(1000).select(permute(10**13 - col("id"), 10**13 + 1))
        )
    }
    assert (
        len(large_positions) == 1000
        and 0 <= min(large_positions)
        and max(large_positions) <= 10**13
    )


def test_shard_assignment_is_independent_of_order_and_partitioning_with_skewed_ids(
    spark, without_broadcasts
):
    records = [
        (n * n if n % 3 else 49 if n % 2 else None, f"text {n % 50}")
        for n in range(600)
    ]
    docs, reversed_docs = (
        create_df(spark, rows, "doc_id bigint, text string")
        for rows in (records, records[::-1])
    )
    assignments = collect_rows(assign_shards(docs, 7))
    assert_same_rows(assign_shards(reversed_docs.repartition(5), 7), assignments)
    assert_same_rows([row[:2] for row in assignments], records)
    assert sorted(slot * 7 + shard for *_, shard, slot in assignments) == list(
        range(600)
    )

    numbered, n_rows = add_row_numbers(docs, "text")
    ids = [doc_id for doc_id, _ in collect_rows(numbered.orderBy("text"))]
    assert n_rows == 600 and ids == sorted(ids, key=lambda doc_id: doc_id or 0)


def test_shard_files_are_sorted_by_slot(spark, output):
    assert (
        write_shards(
            create_texts_df(spark, map(str, range(100))), output, 3, rows_per_file=10
        ).count()
        == 100
    )
    files = sorted(Path(output, "shard=0").glob("*.parquet"))
    assert len(files) == 4
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(34))


def test_manifest_lists_every_sample_document(spark, small_data):
    manifest = queries.shard_manifest(spark, small_data)
    encoded_texts = {
        doc_id: text.encode() for doc_id, text in read_sample_texts(small_data).items()
    }
    positions = dict(
        zip(
            sorted(encoded_texts),
            collect_permutation(spark, len(encoded_texts)),
            strict=True,
        )
    )
    expected = [
        (
            doc_id,
            len(text) + 16,
            zlib.crc32(text),
            "rows",
            positions[doc_id] % 40,
            positions[doc_id] // 40,
            None,
        )
        for doc_id, text in encoded_texts.items()
    ]
    assert_same_rows(manifest, expected)
