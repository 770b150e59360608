"""Approximate matching of benchmark items in texts by word-level edit distance.

An item that allows k edits is split into k + 1 pieces. By the pigeonhole principle, every match contains at least one
piece exactly. The windows around exact hits are then verified with Myers' (1999) bit-parallel algorithm.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from sectionminer.llm.arrays import (
    RollingHasher,
    tokenize_alphanumeric,
    lookup_sorted,
    lengths_to_segment_ids,
    concat_ranges,
    run_starts,
)

_FILTER_SLOTS_PER_PIECE = 16


def substring_edit_distance(pattern: Sequence, text: Iterable) -> int:
    """Return the minimum Levenshtein distance between the pattern and any substring of the text.

    Bit ``i`` of ``v_pos`` or ``v_neg`` is set if the distance increases or decreases from row ``i`` to the next, in the
    current column of the DP matrix. Python integers have arbitrary precision, so the pattern can be any length.
    """
    match_masks = defaultdict(int)
    for i, word in enumerate(pattern):
        match_masks[word] |= 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << len(pattern) - 1
    v_pos, v_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for word in text:
        match_mask = match_masks.get(word, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & last_bit) - bool(h_neg & last_bit)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
    return min_distance


class PieceIndex:
    """Hash index of benchmark item pieces. Each item allows up to ``error_percent`` of its word count in edits."""

    def __init__(
        self, item_ids: list, texts: pa.Array, error_percent: int, min_words: int
    ):
        words = tokenize_alphanumeric(texts)
        hasher = RollingHasher(words)
        n_words = np.diff(words.bounds)
        self._item_ids = item_ids
        self._words = hasher.word_hashes
        self._bounds = words.bounds
        self._budgets = n_words * error_percent // 100

        n_pieces = np.where(n_words >= max(min_words, 1), self._budgets + 1, 0)
        item_idx = lengths_to_segment_ids(n_pieces)
        piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        start, stop = (
            n * n_words[item_idx] // n_pieces[item_idx]
            for n in (piece_idx, piece_idx + 1)
        )
        hashes = hasher(words.bounds[item_idx] + start, words.bounds[item_idx] + stop)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._piece_items = item_idx[order]
        self._piece_starts = start[order]
        self._piece_lengths = np.unique(stop - start).tolist()
        # Single-hash Bloom filter: one lookup rejects nearly every n-gram in a text.
        self._may_be_piece = np.zeros(
            1 << (len(hashes) * _FILTER_SLOTS_PER_PIECE).bit_length(), bool
        )
        self._may_be_piece[hashes & len(self._may_be_piece) - 1] = True

    def search(self, texts: pa.Array) -> list[list[tuple[int, int]]]:
        """For each text, return the id and minimum distance of every item that matches within its edit limit."""
        words = tokenize_alphanumeric(texts)
        hasher = RollingHasher(words)
        matches = [{} for _ in range(len(texts))]
        for item_idx, candidate_starts in self._origins(hasher):
            item = self._words[
                self._bounds[item_idx] : self._bounds[item_idx + 1]
            ].tolist()
            max_edits = int(self._budgets[item_idx])
            item_id = self._item_ids[item_idx]
            for text_idx, start, stop in _merge_windows(
                candidate_starts - max_edits, len(item) + 2 * max_edits, words.bounds
            ):
                distance = substring_edit_distance(
                    item, hasher.word_hashes[start:stop].tolist()
                )
                if distance <= max_edits:
                    matches[text_idx][item_id] = min(
                        distance, matches[text_idx].get(item_id, distance)
                    )
        return [list(distances.items()) for distances in matches]

    def _origins(self, hasher: RollingHasher) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index and sorted candidate start positions of each item that has an exact piece match."""
        hits = defaultdict(list)
        for length in self._piece_lengths:
            offsets = np.arange(len(hasher.word_hashes) - length + 1)
            hashes = hasher(offsets, offsets + length)
            offsets = offsets[self._may_be_piece[hashes & len(self._may_be_piece) - 1]]
            offsets = offsets[
                lookup_sorted(self._hashes, hashes[offsets]) < len(self._hashes)
            ]
            offsets = offsets[np.argsort(hashes[offsets])]
            for hit_offsets in np.split(offsets, run_starts(hashes[offsets]))[1:]:
                for piece_idx in range(
                    *(
                        self._hashes.searchsorted(hashes[hit_offsets[0]], side)
                        for side in ("left", "right")
                    )
                ):
                    hits[self._piece_items[piece_idx]].append(
                        (hit_offsets, self._piece_starts[piece_idx])
                    )
        for item_idx, piece_hits in hits.items():
            yield item_idx, np.sort(
                np.concatenate(
                    [hit_offsets - start for hit_offsets, start in piece_hits]
                )
            )


def _merge_windows(
    starts: np.ndarray, width: int, text_bounds: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Merge overlapping windows so that no word is scanned twice per item, and split them at text boundaries."""
    for run in np.split(starts, np.flatnonzero(np.diff(starts) > width) + 1):
        start = max(run[0], 0)
        stop = min(run[-1] + width, text_bounds[-1])
        for text_idx in range(
            text_bounds.searchsorted(start, "right") - 1, text_bounds.searchsorted(stop)
        ):
            yield text_idx, max(start, text_bounds[text_idx]), min(
                stop, text_bounds[text_idx + 1]
            )
