"""Byte-level BPE tokenizer: pre-tokenize text into words and merge each word's bytes into token ids."""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from sectionminer.llm.arrays import (
    classify_characters,
    buffer_to_strings,
    lookup_sorted,
    lengths_to_segment_ids,
    concat_ranges,
    strings_to_buffer,
    run_starts,
)

# One example per character class (letter, digit, other). Words are split where the class changes.
_CLASS_EXAMPLES = "a1!"
_SPACE = len(_CLASS_EXAMPLES)
# Each of these suffixes forms a separate word together with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Unsupported tokenizer options, which must be disabled.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


class BpeVocabulary:
    """Vocabulary and merge rules loaded from a ``tokenizers`` JSON file. Only plain byte-level BPE is supported."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)
        vocab = config["model"]["vocab"]
        byte_to_char = _byte_to_unicode_table()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        left, right, merged = (
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64)
            .reshape(-1, 3)
            .T
        )
        self.special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }

        char_to_byte = {
            ord(character): byte for byte, character in enumerate(byte_to_char)
        }
        id_to_bytes = {
            n: token.translate(char_to_byte).encode("latin-1", "replace")
            for token, n in vocab.items()
        }
        id_to_bytes |= {n: token for token, n in self.special_ids.items()}
        self.spellings = pa.array(
            [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 1)],
            pa.large_binary(),
        )

        merge_rank = np.full(len(self.spellings), -1)
        np.maximum.at(merge_rank, merged, np.arange(len(merged)))
        if np.any(
            np.maximum(merge_rank[left], merge_rank[right]) >= np.arange(len(merged))
        ):
            raise ValueError(
                "The tokenizer has a merge that ranks before one that makes its parts."
            )
        pair_keys = left * len(self.spellings) + right
        self._byte_ids = np.array([vocab[character] for character in byte_to_char])
        self._merged_ids = merged
        self._pairs = np.sort(pair_keys)
        self._pair_ranks = np.append(np.argsort(pair_keys), len(pair_keys))

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts. Return the words and each text's offsets into the word array.

        A word is a special token, a contraction, a run of whitespace, or a run of letters, digits or other
        characters with an optional leading space. BPE merges never cross word boundaries.
        """
        data, offsets = strings_to_buffer(texts)
        special_starts, special_ends = self._special_spans(data, offsets)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[np.concatenate([offsets, special_starts, special_ends])] = True

        classes = classify_characters(data, _character_class)
        split_mask = is_hard_boundary.copy()
        split_mask[1:-1] |= classes[1:] != classes[:-1]
        _split_trailing_whitespace(
            split_mask, data, classes == _SPACE, is_hard_boundary
        )
        _split_contractions(split_mask, data, is_hard_boundary)
        split_mask[
            concat_ranges(special_starts + 1, special_ends - special_starts - 1)
        ] = False
        word_offsets = np.flatnonzero(split_mask)
        return buffer_to_strings(data, word_offsets), np.searchsorted(
            word_offsets, offsets
        )

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply exact BPE encoding. Return parallel arrays of word indices and token ids, ordered within each word.

        The loop is vectorized across words. Each iteration merges the occurrences of every word's best-ranked pair.
        """
        data, offsets = strings_to_buffer(words)
        word_idx = lengths_to_segment_ids(np.diff(offsets))
        ids = self._byte_ids[data]
        ranks = self._ranks(word_idx, ids, np.arange(len(ids)))
        encoded = [(word_idx[:0], ids[:0])]
        while len(ids):
            word_starts = run_starts(word_idx)
            best_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(ids)),
            )
            is_active = best_ranks < len(self._pairs)
            encoded.append((word_idx[~is_active], ids[~is_active]))

            # When pairs overlap, as in "aaa", merge every other one, starting from the left.
            merge_idx = np.flatnonzero(is_active & (ranks == best_ranks))
            overlap_start = np.maximum.accumulate(
                np.where(np.diff(merge_idx, prepend=-2) > 1, merge_idx, 0)
            )
            merge_idx = merge_idx[(merge_idx - overlap_start) % 2 == 0]
            ids[merge_idx] = self._merged_ids[ranks[merge_idx]]
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            is_active[merge_idx + 1] = False

            word_idx = word_idx[is_active]
            ids = ids[is_active]
            ranks = ranks[is_active]
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._ranks(word_idx, ids, stale_idx)
        return tuple(map(np.concatenate, zip(*encoded, strict=True)))

    def _ranks(
        self, word_idx: np.ndarray, ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position, or the number of merges if none applies."""
        next_pos = np.minimum(positions + 1, len(ids) - 1)
        ranks = self._pair_ranks[
            lookup_sorted(
                self._pairs, ids[positions] * len(self.spellings) + ids[next_pos]
            )
        ]
        return np.where(
            (next_pos > positions) & (word_idx[next_pos] == word_idx[positions]),
            ranks,
            len(self._pairs),
        )

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True)))
        )
        text_ranges = (
            zip(offsets[:-1], offsets[1:], strict=True) if self.special_ids else ()
        )
        spans = [
            match.span()
            for start, end in text_ranges
            for match in pattern.finditer(data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2).T


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = [model.get(key) for key in _MODEL_OPTIONS]
    options += [
        token[key] for token in config["added_tokens"] for key in _TOKEN_OPTIONS
    ]
    options += [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(options)
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported, without a normalizer, prefix space or word suffixes."
        )


def _byte_to_unicode_table() -> list[str]:
    """Map bytes to tokenizer file characters: visible Latin-1 characters to themselves, the rest to U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != ord(" ") else next(substitutes)
        for byte in range(256)
    ]


def _character_class(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version may be newer than Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return next(
        (
            n
            for n, example in enumerate(_CLASS_EXAMPLES)
            if len(split(example + character)) == 1
        ),
        _SPACE,
    )


def _split_trailing_whitespace(
    split_mask: np.ndarray,
    data: np.ndarray,
    is_space: np.ndarray,
    is_hard_boundary: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word. A space prefixes the word; any other is its own word."""
    last_space = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1])
    split_mask[last_space[data[last_space] == ord(" ")] + 1] = False
    while np.any(is_continuation_byte := data[last_space] & 0xC0 == 0x80):
        last_space -= is_continuation_byte
    split_mask[last_space] = True


def _split_contractions(
    split_mask: np.ndarray, data: np.ndarray, is_hard_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(split_mask[:-1] & (data == ord("'")))
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, byte in enumerate(suffix, 1):
            positions = positions[~is_hard_boundary[positions + offset]]
            positions = positions[data[positions + offset] == byte]
        split_mask[positions + 1] = False
        split_mask[positions + 1 + len(suffix)] = True
