"""A minimal acyclic finite-state transducer from words to ID sequences (Mihov and Maurel 2001), stored as a flat file.

Each arc consumes one byte or the end-of-word marker, and emits the remaining common output prefix of all words that
pass through it. Emitting IDs as early as possible lets many words share suffixes, and states with identical arcs are
deduplicated.
"""

import os
from collections.abc import Mapping, Sequence
from itertools import chain, groupby

import numpy as np
import pyarrow as pa

from sectionminer.llm.arrays import (
    lengths_to_offsets,
    lookup_sorted,
    concat_ranges,
    strings_to_buffer,
)

# The label of a byte is its value plus one.
_END_OF_WORD = 0
_N_LABELS = 257
_UINT32 = np.dtype("<u4")


def compile_transducer(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile the entries to bytes: start state, arc count, then the arcs' keys, targets, output offsets and IDs."""
    states = {(): 0}

    def build_state(
        sorted_entries: list[tuple[bytes, tuple]], depth: int, n_emitted: int
    ) -> int:
        arcs = []
        for byte, group in groupby(
            sorted_entries, key=lambda entry: entry[0][depth : depth + 1]
        ):
            branch = list(group)
            common_prefix = os.path.commonprefix([ids for _, ids in branch])
            target = (
                build_state(branch, depth + 1, len(common_prefix))
                if byte
                else states[()]
            )
            arcs.append(
                (
                    byte[0] + 1 if byte else _END_OF_WORD,
                    target,
                    common_prefix[n_emitted:],
                )
            )
        return states.setdefault(tuple(arcs), len(states))

    start = build_state(
        sorted((word, tuple(ids)) for word, ids in entries.items()), 0, 0
    )
    keys = [
        state * _N_LABELS + label
        for arcs, state in states.items()
        for label, _, _ in arcs
    ]
    targets = [target for arcs in states for _, target, _ in arcs]
    outputs = [ids for arcs in states for _, _, ids in arcs]
    offsets = lengths_to_offsets([len(ids) for ids in outputs]).tolist()
    return np.array(
        [start, len(keys), *keys, *targets, *offsets, *chain.from_iterable(outputs)],
        _UINT32,
    ).tobytes()


class Transducer:
    """A compiled transducer, memory-mapped so that all tasks on a machine share one copy."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, _UINT32, mode="r"))
        self._start, n_arcs = data[:2].tolist()
        parts = np.split(data[2:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1])
        self._keys, self._targets, self._output_bounds, self._outputs = parts

    @property
    def n_states(self) -> int:
        """The number of states. They are numbered in post-order, so the start state comes last."""
        return self._start + 1

    def translate(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up all words in lockstep. Return a mask of known words, each output ID's word index, and the IDs."""
        data, offsets = strings_to_buffer(words)
        labels = np.append(data, 0).astype(_UINT32) + 1
        is_known = np.zeros(len(words), bool)
        active = np.arange(len(words))
        states = np.full(len(words), self._start, _UINT32)
        transitions = [(active[:0], active[:0])]
        while len(active):
            positions = offsets[active] + len(transitions) - 1
            at_end = positions == offsets[active + 1]
            arcs = lookup_sorted(
                self._keys,
                states * _N_LABELS + np.where(at_end, _END_OF_WORD, labels[positions]),
            )
            has_arc = arcs < len(self._keys)
            transitions.append((active[has_arc], arcs[has_arc]))
            is_known[active[has_arc & at_end]] = True
            active = active[has_arc & ~at_end]
            states = self._targets[arcs[has_arc & ~at_end]]

        word_indices, arcs = map(np.concatenate, zip(*transitions, strict=True))
        starts = self._output_bounds[arcs].astype(np.int64)
        lengths = np.where(
            is_known[word_indices], self._output_bounds[arcs + 1] - starts, 0
        )
        return (
            is_known,
            np.repeat(word_indices, lengths),
            self._outputs[concat_ranges(starts, lengths)],
        )
