"""Vectorized NumPy helpers that process batches of texts without creating a Python object per word."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Words of a batch of texts, as byte ranges of ``data``. ``bounds`` holds each text's offset into the words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def lookup_sorted(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or ``len(sorted_keys)`` if it is missing."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64)
    indices = np.searchsorted(sorted_keys, keys)
    return np.where(
        sorted_keys.take(indices, mode="clip") == keys, indices, len(sorted_keys)
    )


def strings_to_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and offsets of a string array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffer_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets; the inverse of ``strings_to_buffer``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes to Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def classify_characters(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Return the character class of each UTF-8 byte, calling ``classify`` once per distinct character."""
    ascii_classes = bytes(classify(chr(code_point)) for code_point in range(128))
    classes = np.frombuffer(bytearray(data).translate(ascii_classes * 2), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = pa.array(decode_code_points(data[non_ascii])).dictionary_encode()
    non_ascii_classes = np.array(
        [
            classify(chr(code_point))
            for code_point in code_points.dictionary.to_pylist()
        ],
        np.uint8,
    )
    classes[non_ascii] = non_ascii_classes[code_points.indices.to_numpy()][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return classes


def tokenize_whitespace(texts: pa.Array) -> WordSpans:
    """Lowercase ASCII letters and split on ASCII whitespace, preserving the original byte offsets."""
    data, offsets = strings_to_buffer(pc.ascii_lower(texts))
    return _words(data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def tokenize_alphanumeric(texts: pa.Array) -> WordSpans:
    """Lowercase the texts and extract runs of Unicode letters and digits."""
    data, offsets = strings_to_buffer(pc.utf8_lower(texts))
    return _words(data, offsets, classify_characters(data, str.isalnum).view(bool))


def _words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> WordSpans:
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = in_word[1:] & in_word[:-1]
    continues[offsets] = False
    starts = np.flatnonzero(in_word & ~continues[:-1])
    return WordSpans(
        data,
        starts,
        np.flatnonzero(in_word & ~continues[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, in 8-byte blocks."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    lengths = ends - starts
    hashes = _mix(uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += (lengths + 1).astype(np.uint64) * np.uint64(_GOLDEN_RATIO_64)

    long_spans = np.flatnonzero(lengths > 8)
    n_blocks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_blocks)
    block_offsets = 8 * concat_ranges(np.ones_like(n_blocks), n_blocks)
    blocks = (
        uint64_view[starts[span_idx] + block_offsets]
        & _BYTE_MASKS[np.minimum(lengths[span_idx] - block_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        _mix(_mix(blocks) + block_offsets.astype(np.uint64)),
        lengths_to_offsets(n_blocks)[:-1],
    )
    return hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    data, offsets = strings_to_buffer(strings)
    return hash_spans(data, offsets[:-1], offsets[1:])


class RollingHasher:
    """Polynomial rolling hash over word hashes; hashes any range of consecutive words in constant time."""

    def __init__(self, words: WordSpans):
        self.word_hashes = hash_spans(words.data, words.starts, words.ends)
        n_words = len(self.word_hashes)
        self._sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            self.word_hashes
            * np.cumprod(np.full(n_words, _GOLDEN_RATIO_64, np.uint64)),
            out=self._sums[1:],
        )
        self._inverse_powers = np.cumprod(
            np.full(n_words, pow(_GOLDEN_RATIO_64, -1, 2**64), np.uint64)
        )

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return the signed 64-bit hash of each word range ``[start, stop)``."""
        return _mix(
            (self._sums[stop] - self._sums[start]) * self._inverse_powers[start]
        ).view(np.int64)
