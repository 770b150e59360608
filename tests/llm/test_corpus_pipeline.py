import pyarrow.parquet as pq

import corpus_pipeline
from tests.helpers import create_arrow_table, read_table_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA


def test_pipeline_applies_stages_in_sequence(spark, small_data, tmp_path):
    leaked_item, *items = [text for _, text in read_table_rows(small_data, "benchmark")]
    clean_texts = [" ".join(items[start : start + 5]) for start in range(0, 25, 5)]
    texts = [
        clean_texts[0],
        "12345 67890",
        clean_texts[0].replace(" ", "  "),
        f"{clean_texts[0]} and more",
        f"{clean_texts[1]} {leaked_item}",
        # Dummy password, not a real credential.
        f"{clean_texts[2]} password=made-up-value",
        clean_texts[3],
    ]
    documents = [
        (doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)
    ]
    pq.write_table(
        create_arrow_table(documents, DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table([(0, leaked_item)], "item_id bigint, text string"),
        tmp_path / "benchmark.parquet",
    )

    result = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert {row.doc_id: row.text for row in result} == {
        0: clean_texts[0],
        5: f"{clean_texts[2]} password=[SECRET]",
        6: clean_texts[3],
    }
    assert all(
        row.round_trips
        and row.n_tokens == len(row.ids) > 0
        and row.n_chars == len(row.text)
        for row in result
    )
