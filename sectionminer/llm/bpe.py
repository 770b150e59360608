"""Encode and decode texts with a byte-level BPE tokenizer.

A few frequent words make up most of a corpus. They are encoded once and compiled into a transducer, the lexicon,
which every executor memory-maps. Words missing from it fall back to byte-level BPE merges. Token ids do not depend on
the lexicon's contents, and match those of the ``tokenizers`` library without added special tokens.
"""

import uuid
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from sectionminer.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    strings_to_buffer,
)
from sectionminer.llm.batches import SLICE_BYTES, map_slices, with_computed_columns
from sectionminer.llm.bpe_vocabulary import BpeVocabulary
from sectionminer.llm.documents import sanitize_text
from sectionminer.llm.transducer import Transducer, compile_transducer
from sectionminer.runtime import make_unique_path
from sectionminer.sources.files import write_bytes

# Together these limit how much data is collected to the driver to compile a lexicon.
LEXICON_WORDS = 100_000
_LEXICON_WORD_BYTES = 64


def build_lexicon(
    docs: DataFrame, vocabulary: BpeVocabulary, n_words: int = LEXICON_WORDS
) -> str:
    """Compile the most frequent words in ``docs`` into a lexicon file and distribute it to the executors.

    Returns the file name to pass to ``encode``. The file is written to the shared directory, so executors that start
    later can also fetch it. The lexicon always includes the special tokens, even if ``docs`` is empty.
    """
    counts = map_slices(
        docs.select(sanitize_text()),
        partial(_count_words, vocabulary),
        "word binary, n bigint",
    )
    totals = counts.groupBy("word").agg(F.sum("n").alias("n")).filter(col("n") > 1)
    words = (
        totals.orderBy(desc("n"), "word")
        .limit(n_words)
        .toArrow()["word"]
        .combine_chunks()
    )
    encoded = _group_ids_by_word(len(words), *vocabulary.merge(words))
    entries = dict(zip(words.to_pylist(), encoded.to_pylist(), strict=True))
    entries |= {token: [token_id] for token, token_id in vocabulary.special_ids.items()}

    spark = docs.sparkSession
    file_name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = write_bytes(
        spark,
        f"{make_unique_path(spark, 'lexicon')}/{file_name}",
        compile_transducer(entries),
    )
    spark.sparkContext.addFile(path)
    return file_name


def encode(
    docs: DataFrame, vocabulary: BpeVocabulary, lexicon: str | None = None
) -> DataFrame:
    """Add the token ``ids`` of each full ``text``. If ``lexicon`` is omitted, ``build_lexicon`` runs on ``docs``.

    Special tokens that appear literally in a text map to their ids. Null or empty texts yield no ids. Rows are encoded
    independently, so duplicate rows and null document ids are preserved, and empty input gives empty output. An
    existing ``ids`` column is replaced.
    """
    file_name = lexicon or build_lexicon(docs, vocabulary)
    return with_computed_columns(
        docs,
        partial(_encode, vocabulary, file_name),
        [sanitize_text()],
        "ids array<int>",
    )


def decode(df: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Decode ``ids``, including special tokens, into a ``decoded`` column, replacing any existing one.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    return with_computed_columns(
        df,
        partial(_decode, vocabulary),
        [col("ids")],
        "decoded string",
        SLICE_BYTES // 4,
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: BpeVocabulary, lexicon: str | None = None
) -> DataFrame:
    """Apply ``encode`` followed by ``decode``, using one Python worker per task instead of two."""
    file_name = lexicon or build_lexicon(docs, vocabulary)
    return with_computed_columns(
        docs,
        partial(_round_trip, vocabulary, file_name),
        [sanitize_text()],
        "ids array<int>, decoded string",
    )


def encode_and_verify(
    docs: DataFrame, vocabulary: BpeVocabulary, lexicon: str | None = None
) -> DataFrame:
    """Apply ``encode`` and add a ``round_trips`` flag that is true if the ids decode back to the text."""
    file_name = lexicon or build_lexicon(docs, vocabulary)

    def verify(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids, decoded = _round_trip(vocabulary, file_name, texts)
        return ids, pc.equal(pa.array(decoded, texts.type), texts)

    return with_computed_columns(
        docs, verify, [sanitize_text()], "ids array<int>, round_trips boolean"
    )


def _count_words(vocabulary: BpeVocabulary, texts: pa.Array) -> list[pa.Array]:
    counts = pc.value_counts(vocabulary.split(texts)[0])
    return counts.filter(
        pc.less_equal(pc.binary_length(counts.field("values")), _LEXICON_WORD_BYTES)
    ).flatten()


def _group_ids_by_word(n_words: int, word_idx: np.ndarray, ids: np.ndarray) -> pa.Array:
    offsets = lengths_to_offsets(np.bincount(word_idx, minlength=n_words))
    return pa.ListArray.from_arrays(
        offsets, ids[np.argsort(word_idx, kind="stable")].astype(np.int32)
    )


def _round_trip(vocabulary: BpeVocabulary, lexicon: str, texts: pa.Array) -> list:
    (ids,) = _encode(vocabulary, lexicon, texts)
    return [ids, *_decode(vocabulary, ids)]


def _encode(vocabulary: BpeVocabulary, lexicon: str, texts: pa.Array) -> list[pa.Array]:
    words, text_offsets = vocabulary.split(texts)
    words = words.dictionary_encode()
    is_known, known_idx, known_ids = Transducer(SparkFiles.get(lexicon)).translate(
        words.dictionary
    )
    unknown = np.flatnonzero(~is_known)
    unknown_idx, unknown_ids = vocabulary.merge(words.dictionary.take(unknown))

    word_idx = np.concatenate([known_idx, unknown[unknown_idx]])
    ids = np.concatenate([known_ids, unknown_ids])
    ids_by_word = _group_ids_by_word(len(is_known), word_idx, ids).take(words.indices)
    return [
        pa.ListArray.from_arrays(
            ids_by_word.offsets.take(text_offsets), ids_by_word.values
        )
    ]


def _decode(vocabulary: BpeVocabulary, id_lists: pa.Array) -> list[list[str]]:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    is_known = (ids >= 0) & (ids < len(vocabulary.spellings))
    row_idx = lengths_to_segment_ids(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    )[is_known]
    data, offsets = strings_to_buffer(vocabulary.spellings.take(ids[is_known]))
    texts = np.split(
        data, offsets[np.searchsorted(row_idx, np.arange(1, len(id_lists)))]
    )
    return [[text.tobytes().decode(errors="replace") for text in texts]]
