"""Test every query and stage on nulls, blank and very long texts, duplicates, column name conflicts and empty tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sectionminer.llm import queries
from sectionminer.llm.fingerprints import with_merkle_trees
from tests.helpers import create_arrow_table, assert_same_rows, collect_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, make_edge_case_documents

CONFLICTING_COLUMN_NAMES = "id key row node count first score held_out rule verdict ids secrets leaks shard slot tree span n".split()
EDGE_CASE_PAGES = [(1, None), (2, ""), (2, ""), (None, "http://a.org/")]


def fingerprint_roots(spark, data_dir):
    return with_merkle_trees(queries.load(spark, data_dir)).select(
        "doc_id", "tree.root"
    )


QUERIES = [
    queries.secret_report,
    fingerprint_roots,
    queries.token_round_trip,
    queries.url_verdicts,
    queries.predicted_languages,
    queries.near_duplicate_components,
    queries.shard_manifest,
    queries.deduplicated_texts,
    queries.benchmark_leaks,
    queries.language_model_scores,
]


def write_corpus(output_dir, documents, pages, benchmark_items) -> str:
    tables = {
        "documents": create_arrow_table(documents, DOCUMENTS_SCHEMA),
        "pages": create_arrow_table(pages, "page_id bigint, url string"),
        "benchmark": create_arrow_table(benchmark_items, "item_id bigint, text string"),
    }
    for name, table in tables.items():
        for column in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(
                column, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    benchmark_items = [
        (None, None),
        (1, ""),
        *[(2, make_edge_case_documents()[6][1])] * 2,
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        make_edge_case_documents(),
        EDGE_CASE_PAGES,
        benchmark_items,
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"), [], [], [])


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_one_row_per_input_row(spark, odd_corpus, empty_corpus, query):
    result = query(spark, odd_corpus)
    empty_result = query(spark, empty_corpus)
    input_rows = (
        EDGE_CASE_PAGES if query is queries.url_verdicts else make_edge_case_documents()
    )
    output_rows = collect_rows(result)
    assert_same_rows([row[:1] for row in output_rows], [row[:1] for row in input_rows])
    assert not any("extra" in row for row in output_rows)
    assert collect_rows(empty_result) == [] and empty_result.dtypes == result.dtypes


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_schema_and_drops_only_expected_rows(
    spark, odd_corpus, empty_corpus, name, stage
):
    dropped_indices = {
        "language_id": {0, 1, 2, 3, 10},
        "near_dedup": {5, 9},
        "decontamination": {6},
    }.get(name, ())
    docs = queries.load(spark, odd_corpus)
    result = stage(spark, docs, odd_corpus)
    assert name == "bpe" or result.dtypes == docs.dtypes
    expected_ids = [
        row[:1]
        for i, row in enumerate(make_edge_case_documents())
        if i not in dropped_indices
    ]
    assert_same_rows([row[:1] for row in collect_rows(result)], expected_ids)
    assert (
        collect_rows(stage(spark, queries.load(spark, empty_corpus), empty_corpus))
        == []
    )
