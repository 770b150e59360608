"""Deduplicate passages across a corpus using a sliding window of sentences.

A span starts at every sentence. Spans are hashed and joined across the whole corpus. The first occurrence of each span
is kept, and the sentences covered by later occurrences are removed.

A repeated passage that starts and ends inside long sentences contains no such span. Long sentences therefore also get
partial spans, which start at content-defined anchor words (winnowing, Schleimer et al. 2003) and use the same join.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_list, posexplode, when

from sectionminer.llm.arrays import (
    RollingHasher,
    WordSpans,
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_starts,
    tokenize_whitespace,
)
from sectionminer.llm.batches import with_computed_columns
from sectionminer.llm.documents import (
    row_key,
    temp_column_name,
    sanitize_text,
    apply_text_changes,
)
from sectionminer.runtime import checkpoint, with_unique_ids

_TERMINATORS = list(b".!?")
_CLOSING_PUNCTUATION = list(b"\"')]")
_MAX_ID = 2**63 - 1
_POSITION_BITS = 32


class SpanConfig(NamedTuple):
    """Span length settings. A span covers ``sentences`` sentences, subject to two word count thresholds.

    A span is extended by whole sentences until it has ``min_words``, because a few very short sentences can repeat by
    chance. It ends at an earlier sentence once it has ``enough_words``, so that repeated passages of a few long
    sentences are also detected.

    A partial span is ``partial_words`` long. One starts at the start of every longer span, and at the minimum-hash word
    of every window of ``window_words`` words that contains no sentence start. Any passage of at least
    ``partial_words + window_words`` words therefore contains a span regardless of its position, provided that its line
    breaks are the same.
    """

    sentences: int = 3
    min_words: int = 12
    enough_words: int = 20
    partial_words: int = 30
    window_words: int = 20


def remove_repeated_spans(
    docs: DataFrame, shape: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove sentences covered by a span that occurs earlier in the same ``text`` or in one with a smaller ``doc_id``.

    A sentence ends at a line break or at a word ending in ``.``, ``!`` or ``?``, optionally followed by a closing quote
    or bracket. Spans are compared by 64-bit hashes of their words, ignoring whitespace and ASCII case. Sentences are
    removed whole, with one exception: if a partial span occurs in an earlier document and overlaps no removed sentence,
    only its words are removed. The remaining text keeps its spelling and line breaks. Adds or overwrites
    ``n_removed_sentences`` (which includes partially removed sentences) and ``n_removed_words``, and updates
    ``n_chars`` if present.

    All rows are kept, even if their text becomes empty. Null texts and texts too short for a span are unchanged. Rows
    that share an id are not deduplicated against each other, and null ids sort last. Empty input gives empty output.
    """
    hashed_df = with_computed_columns(
        docs.select(row_key().alias("key"), "text"),
        partial(_hash_spans, shape),
        [sanitize_text()],
        "spans array<bigint>, repeats_itself boolean",
    )
    rows_df = with_unique_ids(hashed_df.drop("text"), "row_id")
    sort_key = when(col("key.lacks_id"), _MAX_ID).otherwise(col("key.id"))
    spans_df = rows_df.select(
        "row_id", sort_key.alias("order"), posexplode("spans").alias("span_no", "span")
    )
    span_ranges_df = spans_df.groupBy("span").agg(
        F.min("order").alias("first"), F.max("order").alias("last")
    )
    first_seen_df = checkpoint(
        span_ranges_df.filter(col("first") < col("last")).drop("last")
    )

    duplicates_df = spans_df.join(first_seen_df, "span").filter(
        col("order") > col("first")
    )
    duplicates_df = duplicates_df.groupBy("row_id").agg(
        collect_list("span_no").alias("span_nos")
    )
    affected_df = rows_df.join(duplicates_df, "row_id", "left").filter(
        col("span_nos").isNotNull() | col("repeats_itself")
    )
    key_col = temp_column_name()
    span_nos_col = temp_column_name()
    new_text_col = temp_column_name()
    removals_df = (
        affected_df.select("key", coalesce("span_nos", array()))
        .toDF(key_col, span_nos_col)
        .dropDuplicates([key_col])
    )

    marked_df = docs.withColumn(key_col, row_key()).join(
        checkpoint(removals_df), key_col, "left"
    )
    inputs = [
        when(col(span_nos_col).isNotNull(), sanitize_text()).otherwise(""),
        col(span_nos_col),
    ]
    output_schema = (
        f"{new_text_col} string, n_removed_sentences bigint, n_removed_words bigint"
    )
    return apply_text_changes(
        with_computed_columns(
            marked_df, partial(_remove_spans, shape), inputs, output_schema
        ),
        new_text_col,
    ).drop(key_col, span_nos_col)


class _Spans:
    """The hashed spans of a batch of texts, in order. Each covers the word range ``[first, stop)``.

    Word indices run across all texts, and ``sentence_words`` holds the sentence boundaries as word indices.
    ``original`` maps each span to the first span with the same hash in the same text. Only these first occurrences are
    emitted for the join: ``listed`` holds their indices and ``list_bounds`` their per-text offsets.
    """

    def __init__(self, texts: pa.Array, shape: SpanConfig):
        self.words = words = tokenize_whitespace(texts)
        self.sentence_words = bounds = _sentence_bounds(words)
        hasher, starts = RollingHasher(words), bounds[:-1]
        min_end, max_end = (
            np.searchsorted(bounds, starts + n)
            for n in (shape.min_words, shape.enough_words)
        )
        end_idx = np.maximum(
            min_end, np.minimum(np.arange(len(starts)) + shape.sentences, max_end)
        )
        stops = np.append(bounds, bounds[-1] + 1)[end_idx]
        anchors = np.append(
            starts[stops - starts > shape.partial_words],
            _winnow(hasher, starts, shape.window_words),
        )

        span_starts = np.append(starts, anchors)
        span_stops = np.append(stops, anchors + shape.partial_words)
        text_idx = np.searchsorted(words.bounds, span_starts, side="right") - 1
        in_bounds_idx = np.flatnonzero(span_stops <= words.bounds[text_idx + 1])
        order = in_bounds_idx[np.argsort(span_starts[in_bounds_idx], kind="stable")]
        self.first = span_starts[order]
        self.stop = span_stops[order]
        self.text_no = text_idx[order]
        self.is_partial = order >= len(starts)
        self.hashes = hasher(self.first, self.stop)

        self.original = _is_first_in_text(self.hashes, self.text_no)
        is_original = self.original == np.arange(len(order))
        self.repeats_own_text = ~is_original & ~self.is_partial
        self.listed = np.flatnonzero(is_original)
        self.list_bounds = np.searchsorted(self.first[self.listed], words.bounds)

    def words_under(self, span_mask: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words covered by the selected spans."""
        n_bounds = len(self.words.starts) + 1
        n_opened, n_closed = (
            np.bincount(endpoints[span_mask], minlength=n_bounds)
            for endpoints in (self.first, self.stop)
        )
        return np.cumsum(n_opened - n_closed)[:-1] > 0


def _winnow(
    hasher: RollingHasher, sentence_starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the index of the minimum-hash word in each window without a sentence start. Ties go to the first word."""
    minima = (hasher.word_hashes >> _POSITION_BITS | 1) << _POSITION_BITS
    minima |= np.arange(len(minima), dtype=np.uint64)
    minima[sentence_starts] = 0
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    minima = minima[run_starts(minima)]
    return (minima[minima > 0] % 2**_POSITION_BITS).astype(np.int64)


def _is_first_in_text(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes, kind="stable")
    group_starts = np.union1d(run_starts(hashes[order]), run_starts(text_idx[order]))
    first_idx = np.empty_like(order)
    first_idx[order] = np.repeat(
        order[group_starts], np.diff(group_starts, append=len(order))
    )
    return first_idx


def _sentence_bounds(words: WordSpans) -> np.ndarray:
    last_byte_idx = words.ends - 1
    last_byte_idx -= np.isin(words.data[last_byte_idx], _CLOSING_PUNCTUATION) & (
        last_byte_idx > words.starts
    )
    is_boundary = np.append(True, np.isin(words.data[last_byte_idx], _TERMINATORS))
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = True
    is_boundary[words.bounds] = True
    return np.flatnonzero(is_boundary)


def _hash_spans(shape: SpanConfig, texts: pa.Array) -> tuple:
    spans = _Spans(texts, shape)
    n_repeats = np.bincount(spans.text_no[spans.repeats_own_text], minlength=len(texts))
    return (
        pa.ListArray.from_arrays(spans.list_bounds, spans.hashes[spans.listed]),
        n_repeats > 0,
    )


def _remove_spans(shape: SpanConfig, texts: pa.Array, span_nos: pa.Array) -> tuple:
    spans = _Spans(texts, shape)
    span_text_idx = lengths_to_segment_ids(
        span_nos.value_lengths().fill_null(0).to_numpy()
    )
    in_earlier_doc = np.isin(
        spans.original,
        spans.listed[spans.list_bounds[span_text_idx] + span_nos.flatten().to_numpy()],
    )
    is_removed = spans.words_under(
        spans.repeats_own_text | in_earlier_doc & ~spans.is_partial
    )
    n_removed_before = lengths_to_offsets(is_removed)
    is_removed |= spans.words_under(
        in_earlier_doc & (n_removed_before[spans.first] == n_removed_before[spans.stop])
    )

    words = spans.words
    new_texts = [None] * len(texts)
    removed_per_sentence = np.diff(lengths_to_offsets(is_removed)[spans.sentence_words])
    text_idx = (
        np.searchsorted(
            words.bounds,
            spans.sentence_words[:-1][removed_per_sentence > 0],
            side="right",
        )
        - 1
    )
    text_offsets = np.cumsum([0, *(text.as_buffer().size for text in texts)])
    for i in np.unique(text_idx):
        word_slice = slice(*words.bounds[i : i + 2])
        offset = text_offsets[i]
        text = texts[i].as_buffer().to_pybytes()
        new_texts[i] = _remove_words(
            text,
            words.starts[word_slice] - offset,
            words.ends[word_slice] - offset,
            is_removed[word_slice],
        )
    n_removed_words = np.bincount(
        text_idx, removed_per_sentence[removed_per_sentence > 0], len(texts)
    ).astype(np.int64)
    return new_texts, np.bincount(text_idx, minlength=len(texts)), n_removed_words


def _remove_words(
    text: bytes, starts: np.ndarray, ends: np.ndarray, is_removed: np.ndarray
) -> str:
    """Remove the flagged words. Between kept words, keep the whitespace on the side of the gap with more newlines."""
    run_bounds = np.append(run_starts(is_removed), len(is_removed))
    kept_ranges = [
        (start, stop)
        for start, stop in zip(run_bounds, run_bounds[1:], strict=False)
        if not is_removed[start]
    ]
    parts = [] if is_removed[0] else [text[: starts[0]]]
    for i, (start, stop) in enumerate(kept_ranges):
        if i:
            gap_start = kept_ranges[i - 1][1]
            separators = (
                text[ends[gap_start - 1] : starts[gap_start]],
                text[ends[start - 1] : starts[start]],
            )
            parts.append(max(separators, key=lambda sep: sep.count(b"\n")))
        parts.append(
            text[starts[start] : ends[stop - 1] if stop < len(is_removed) else None]
        )
    return b"".join(parts).decode()
