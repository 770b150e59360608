"""Identify languages by rank-order profiles of character n-grams (Cavnar and Trenkle 1994).

A profile lists the most frequent n-grams of one to three characters in descending order of frequency. N-grams are
extracted from lowercased runs of letters, padded with a word boundary marker on each side. The distance from a document
to a language is the sum of the rank differences of its n-grams (the out-of-place measure). An n-gram missing from the
language profile gets the maximum penalty.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from sectionminer.llm.arrays import (
    decode_code_points,
    lookup_sorted,
    strings_to_buffer,
    run_starts,
)
from sectionminer.llm.batches import map_slices, with_computed_columns
from sectionminer.llm.documents import temp_column_name, sanitize_text

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300
# Profiles are collected to the driver and sent to every task, so the number of languages is capped.
MAX_LANGUAGES = 500
# Below this score, a text has almost no overlap with any known language.
MIN_SCORE = 0.1

# For counting, an n-gram is packed as three symbols of this many bits, enough to encode every Unicode letter.
# The remaining ten high bits hold the index of the text within its slice.
_SYMBOL_BITS = 18
_SYMBOL_MASK = (1 << _SYMBOL_BITS) - 1
_NO_SYMBOL, _WORD_MARK = 0, 1
_CODE_POINT_BITS = 21
_SLICE_BYTES = 256 * 1024


class LanguageProfiles(NamedTuple):
    """The ``ranks`` of the sorted ``grams`` for each of the ``languages``; -1 if the n-gram is not in the profile.

    ``ranks`` has one row per language and one column per n-gram, plus a final column for unknown n-grams.
    """

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


def build_language_profiles(
    docs: DataFrame, size: int = LANGUAGE_PROFILE_SIZE
) -> LanguageProfiles:
    """Build a profile for each ``lang`` from the n-grams of all its texts, without sampling or truncation.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows are counted each time. Frequency ties are
    broken by code point.
    """
    labelled_df = docs.filter(col("lang").isNotNull()).select(
        sanitize_text(), col("lang").cast("string")
    )
    counts_df = map_slices(
        labelled_df, _count_ngrams_by_language, "lang string, gram bigint, n bigint"
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "gram"))
    ranked_df = (
        counts_df.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", rank)
    )
    table = (
        ranked_df.filter(col("place") <= size).limit(MAX_LANGUAGES * size + 1).toArrow()
    )

    languages, language_idx = np.unique(
        np.array(table["lang"].to_pylist(), object), return_inverse=True
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    grams, gram_idx = np.unique(table["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(languages), len(grams) + 1), -1, np.min_scalar_type(-size))
    ranks[language_idx, gram_idx] = table["place"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), grams, ranks, size)


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    document_grams: int = DOCUMENT_PROFILE_SIZE,
) -> DataFrame:
    """Add ``lang_pred``, the closest language to the full ``text``, and its ``score``.

    The score ranges from 1 (every n-gram has the same rank as in the profile) to 0 (none is in the profile). Ties are
    broken by language name. Null texts and texts without letters get ``und`` with score 0, as do all texts if there are
    no profiles. Rows are processed independently, so duplicates and null ids are preserved, and empty input gives empty
    output. Existing columns with either name are overwritten.
    """
    predict = partial(_predict_languages, profiles, document_grams)
    return with_computed_columns(
        docs, predict, [sanitize_text()], "lang_pred string, score double", _SLICE_BYTES
    )


def filter_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, whose text contains a letter and scores at least ``min_score`` for some language.

    If there are no profiles to score against, every text that contains a letter is kept.
    """
    if not profiles.languages:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    lang_col = temp_column_name()
    score_col = temp_column_name()
    predict = partial(_predict_languages, profiles, DOCUMENT_PROFILE_SIZE)
    scored_df = with_computed_columns(
        docs,
        predict,
        [sanitize_text()],
        f"{lang_col} string, {score_col} double",
        _SLICE_BYTES,
    )
    return scored_df.filter(
        (col(lang_col) != UNDETERMINED) & (col(score_col) >= min_score)
    ).drop(lang_col, score_col)


def _count_ngrams_by_language(texts: pa.Array, languages: pa.Array) -> tuple:
    encoded = languages.dictionary_encode()
    language_idx, grams, counts = _count_ngrams(texts, encoded.indices.to_numpy())
    return encoded.dictionary.take(language_idx), grams, counts


def _predict_languages(
    profiles: LanguageProfiles, document_grams: int, texts: pa.Array
) -> tuple:
    if not profiles.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    text_idx, grams, counts = _count_ngrams(texts, np.arange(len(texts)))
    order = np.argsort((text_idx << 32) - counts, kind="stable")
    text_idx = text_idx[order]
    rank = (
        np.arange(len(order))
        - np.searchsorted(text_idx, np.arange(len(texts)))[text_idx]
    )
    is_top = rank < min(document_grams, profiles.size)
    text_idx, rank, gram_idx = (
        text_idx[is_top],
        rank[is_top],
        lookup_sorted(profiles.grams, grams[order[is_top]]),
    )

    def rank_distance(lang_ranks: np.ndarray) -> np.ndarray:
        return np.bincount(
            text_idx,
            np.where(lang_ranks < 0, profiles.size, np.abs(lang_ranks - rank)),
            len(texts),
        )

    distances = np.array([rank_distance(ranks[gram_idx]) for ranks in profiles.ranks])
    max_distance = np.bincount(text_idx, minlength=len(texts)) * profiles.size
    nearest_idx = np.where(
        max_distance > 0, distances.argmin(axis=0), len(profiles.languages)
    )
    scores = (max_distance - distances.min(axis=0)) / np.maximum(max_distance, 1)
    return pa.array([*profiles.languages, UNDETERMINED]).take(nearest_idx), scores


def _encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a symbol id per character and the code point of each id. Non-letters map to the word boundary marker."""
    code_points = decode_code_points(strings_to_buffer(texts)[0])
    seen = np.zeros(code_points.max() + 1, bool)
    seen[code_points] = True
    letters = [
        code_point
        for code_point in np.flatnonzero(seen).tolist()
        if chr(code_point).isalpha()
    ]
    symbol_ids = np.full(len(seen), _WORD_MARK, np.uint64)
    symbol_ids[letters] = np.arange(len(letters)) + _WORD_MARK + 1
    return symbol_ids[code_points], np.array([_NO_SYMBOL, ord(" "), *letters])


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count n-grams per group of texts. Return group ids, n-grams as packed code points, and counts, shortest first.

    Only the three-symbol windows need sorting. Shorter n-grams are their prefixes, so they end up sorted as well.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), "  ", ""
    )
    symbols, alphabet = _encode_symbols(padded)
    group = np.repeat(group_ids.astype(np.uint64), pc.utf8_length(padded).to_numpy())[
        :-2
    ]
    windows = (
        (group << _SYMBOL_BITS | symbols[:-2]) << _SYMBOL_BITS | symbols[1:-1]
    ) << _SYMBOL_BITS | symbols[2:]
    windows.sort()

    results = []
    starts = run_starts(windows)
    for length in (3, 2, 1):
        unused_bits = (3 - length) * _SYMBOL_BITS
        starts = starts[run_starts(windows[starts] >> unused_bits)]
        keys = windows[starts] >> unused_bits << unused_bits
        group, left, middle, right = (
            (keys >> n * _SYMBOL_BITS & _SYMBOL_MASK).view(np.int64)
            for n in (3, 2, 1, 0)
        )
        in_word = (
            middle > _WORD_MARK
            if length == 3
            else (left > _WORD_MARK) | (middle > _WORD_MARK)
        )
        grams = (
            alphabet[left] << _CODE_POINT_BITS | alphabet[middle]
        ) << _CODE_POINT_BITS | alphabet[right]
        results.append(
            [
                column[in_word]
                for column in (group, grams, np.diff(starts, append=len(windows)))
            ]
        )
    return tuple(
        np.concatenate(columns) for columns in zip(*reversed(results), strict=True)
    )
