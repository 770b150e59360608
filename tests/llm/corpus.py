"""Small synthetic corpora for the tests."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import create_df, read_table_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def create_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, enumerate(texts), "doc_id bigint, text string")


def read_sample_texts(data_dir: str) -> dict[int, str]:
    return {doc_id: text for doc_id, text, *_ in read_table_rows(data_dir, "documents")}


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_ASCII))


def make_random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 11)))
        for _ in range(n_words)
    ]


def make_random_text(rng: random.Random, n_sentences: int, n_words: int = 6) -> str:
    return " ".join(
        " ".join(make_random_words(rng, n_words)).capitalize() + "."
        for _ in range(n_sentences)
    )


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[], make_random_words(rng, 1), [words[pos], *make_random_words(rng, 1)]]
        )
    return words


def make_edge_case_documents() -> list[tuple]:
    """Return documents with nulls in every column, blank and very long texts, a very long word, and duplicates."""
    rng = random.Random(0)
    duplicate_text = make_random_text(rng, 8)
    ids_and_texts = [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, "12 345"),
        (5, duplicate_text),
        (5, duplicate_text),
        (6, make_random_text(rng, 8)),
        (6, make_random_text(rng, 8)),
        (None, make_random_text(rng, 8)),
        (None, duplicate_text),
        (None, None),
        (-7, "Ünï 中文 😀\u00a0\x00 x"),
        (2**63 - 1, "\n".join(make_random_text(rng, 2) for _ in range(15_000))),
        (8, "a" * 300_000),
    ]
    return [
        (
            doc_id,
            text,
            None if i % 5 == 1 else "en",
            None if i % 2 else "web",
            text and len(text) or None,
        )
        for i, (doc_id, text) in enumerate(ids_and_texts)
    ]
