"""Word shingle sets, bottom-k sketches and exact Jaccard similarity checks."""

import hashlib
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sectionminer.llm.arrays import (
    RollingHasher,
    lengths_to_offsets,
    lookup_sorted,
    concat_ranges,
    run_starts,
    tokenize_whitespace,
)


class SimilarityConfig(NamedTuple):
    """Near-duplicate threshold and sketch parameters.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent`` percent. A sketch keeps the ``sketch_size`` smallest hashes of a set. The false negative rate of
    the sketches is at most ``miss_rate`` for pairs exactly at the threshold, and far lower for more similar pairs.
    """

    percent: int = 75
    shingle_words: int = 5
    sketch_size: int = 64
    miss_rate: float = 1e-6

    def holds(self, n_shared, size_a, size_b):
        """Check whether the intersection and set sizes meet the Jaccard threshold. Works on arrays and columns."""
        return 100 * n_shared >= self.percent * (size_a + size_b - n_shared)

    def least_shared_values(self) -> int:
        """Return the minimum overlap required in a full union sketch, using the binomial tail at the threshold."""
        size = self.sketch_size
        threshold = self.percent / 100
        tail_prob = 0.0
        for n_shared in range(size):
            tail_prob += (
                math.comb(size, n_shared)
                * threshold**n_shared
                * (1 - threshold) ** (size - n_shared)
            )
            if tail_prob > self.miss_rate:
                return max(n_shared, 1)
        return size


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes.

    A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
    """
    words = tokenize_whitespace(texts)
    n_words = np.diff(words.bounds)
    width = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - width + 1, 0)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    hashes = RollingHasher(words)(starts, starts + np.repeat(width, n_shingles))
    sorted_hashes = map(np.sort, np.split(hashes, np.cumsum(n_shingles))[:-1])
    return [values[run_starts(values)] for values in sorted_hashes]


def to_list_array(sets: list[np.ndarray]) -> pa.Array:
    """Convert the sets to an Arrow list array."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(values) for values in sets]), np.concatenate(sets)
    )


def sketch_texts(similarity: SimilarityConfig, texts: pa.Array) -> tuple:
    """Return the size, digest and bottom-k sketch of each text's shingle set. Equal sets have equal digests."""
    sets = shingle_sets(texts, similarity.shingle_words)
    digests = [hashlib.blake2b(values, digest_size=16).digest() for values in sets]
    return (
        list(map(len, sets)),
        digests,
        to_list_array([values[: similarity.sketch_size] for values in sets]),
    )


def compare_texts(
    similarity: SimilarityConfig, texts: pa.Array, others: pa.Array
) -> list[list[bool]]:
    """Check row by row whether ``texts`` and ``others`` are near duplicates, using their full shingle sets."""
    pairs = zip(
        *(shingle_sets(column, similarity.shingle_words) for column in (texts, others)),
        strict=True
    )
    return [
        [
            similarity.holds(int(np.sum(lookup_sorted(a, b) < len(a))), len(a), len(b))
            for a, b in pairs
        ]
    ]


def find_spanning_edges(
    similarity: SimilarityConfig,
    texts: pa.Array,
    components: np.ndarray,
    probes: np.ndarray,
) -> list[tuple[int, int]]:
    """Compare ``probes`` with all texts by full shingle set, and return a minimal edge set to merge the components."""
    sets = shingle_sets(texts, similarity.shingle_words)
    sizes = np.array([len(values) for values in sets])
    offsets = lengths_to_offsets(sizes)
    codes = (
        pa.array(np.concatenate(sets))
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.intp)
    )
    components, probe_mask, edges = (
        components.copy(),
        np.zeros(len(codes), np.int32),
        [],
    )
    for probe in probes:
        probe_codes = codes[offsets[probe] : offsets[probe + 1]]
        probe_mask[probe_codes] = 1
        is_similar = similarity.holds(
            np.add.reduceat(probe_mask[codes], offsets[:-1], dtype=np.int64),
            len(probe_codes),
            sizes,
        )
        probe_mask[probe_codes] = 0
        to_merge = np.unique(components[is_similar & (components != components[probe])])
        edges += [(int(components[probe]), other) for other in to_merge.tolist()]
        components[np.isin(components, to_merge)] = components[probe]
    return edges
