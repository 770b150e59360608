"""Compute exact bigram counts for a corpus by aggregating over three kinds of size-bounded group.

- A *chunk* is a batch of documents. It records which of its documents contain each distinct bigram.
- A *tile* is a partition of the context-by-word matrix. It sums the counts of its cells over all chunks.
- A *shard* is a partition of the contexts or the words. It sums the rows or columns of the matrix over all tiles.

A chunk sends each bigram to its tile once, and a tile sends each token to its shard once, regardless of frequency.
Tiles and shards store *routes* that map received entries to local indices, so later shuffles need only numeric values
in the same order. Tokens are compared as strings; hashes are used only for partitioning.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from sectionminer.llm.arrays import (
    lengths_to_offsets,
    hash_strings,
    lengths_to_segment_ids,
    concat_ranges,
    run_starts,
)
from sectionminer.llm.batches import (
    ddl_to_arrow_schema,
    limit_arrow_batch_bytes,
    iter_slices,
)
from sectionminer.llm.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    Message,
    make_counter,
    filter_by_kind,
    make_message,
    messages_to_batch,
    exchange_messages,
)
from sectionminer.runtime import checkpoint_and_release

# Target text size per chunk. The tile count is also derived from it, at about one tile per this many corpus bytes.
GROUP_BYTES = 8 * 1024 * 1024
_CHUNK_ROWS = 20_000
_MIN_TILES = 16

# Maximum number of hash bands for contexts and for words; each tile covers one band of each. This limits the distinct
# tokens per tile, while still spreading the cells of a hot token over a fixed fraction of all tiles to reduce skew.
_MAX_BANDS = 16

ROLES = ("context", "word")


class BigramCounts(NamedTuple):
    """Checkpointed messages that hold the bigram counts.

    ``tiles`` has the message kinds ``chunk``, ``cells``, ``routes`` and ``repeats`` (cells with a count above 1).
    ``shards`` has ``sums`` and ``routes``, and the counters ``tokens``, ``vocabulary`` and ``cells``.
    """

    tiles: DataFrame
    shards: DataFrame


class _PartitionGrid(NamedTuple):
    bands: int
    layers: int

    def tile(self, context_hash: np.ndarray, word_hash: np.ndarray) -> np.ndarray:
        band_pair = _hash_to_bucket(
            context_hash, self.bands
        ) * self.bands + _hash_to_bucket(word_hash, self.bands)
        return band_pair * self.layers + (
            (context_hash + (word_hash >> 1)) % self.layers
        ).astype(np.int64)

    def shard(self, role: str, hashes: np.ndarray) -> np.ndarray:
        return _hash_to_bucket(
            hashes, self.bands * math.ceil(self.bands * self.layers / 2)
        ) * len(ROLES) + ROLES.index(role)


def get_shard_role(shard: int) -> str:
    """Return whether a shard holds contexts or words."""
    return ROLES[shard % len(ROLES)]


def count_bigrams(docs: DataFrame, group_bytes: int = GROUP_BYTES) -> BigramCounts:
    """Count the bigrams in ``text``. Bigrams from ``held_out`` rows are recorded but add 0 to the counts."""
    n_bytes = docs.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    n_tiles = max(_MIN_TILES, math.ceil(n_bytes / group_bytes))
    bands = min(_MAX_BANDS, math.ceil(math.sqrt(n_tiles)))
    grid = _PartitionGrid(bands, math.ceil(n_tiles / bands**2))
    arrow_schema = ddl_to_arrow_schema(MESSAGE_SCHEMA)

    def map_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_idx, chunk in enumerate(_iter_chunks(batches, group_bytes), 1):
            address = -(TaskContext.get().partitionId() << 32 | chunk_idx)
            yield messages_to_batch(
                _partition_chunk(grid, address, *chunk), arrow_schema
            )

    # Sort so that a retried task produces the same chunks regardless of input row order.
    sorted_docs = docs.select("text", "doc_id", "held_out").sortWithinPartitions(
        "doc_id", "held_out", "text"
    )
    limit_arrow_batch_bytes(docs.sparkSession)
    tiles = checkpoint_and_release(
        exchange_messages(
            partial(_aggregate_tile, grid),
            sorted_docs.mapInArrow(map_chunks, MESSAGE_SCHEMA),
        )
    )
    return BigramCounts(
        tiles,
        checkpoint_and_release(
            exchange_messages(_aggregate_shard, filter_by_kind(tiles, "margins"))
        ),
    )


def split_by_route(inbox: Inbox) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each sender in a group's ``routes`` with the local indices of its entries, in the order sent."""
    senders = inbox.joined("routes", "senders")
    sizes = inbox.joined("routes", "sizes")
    for sender, deltas in zip(
        senders,
        np.split(inbox.joined("routes", "steps"), np.cumsum(sizes)),
        strict=False,
    ):
        yield sender, np.cumsum(deltas)


def sum_by_index(indices: np.ndarray, values: np.ndarray, length: int) -> np.ndarray:
    """Sum integer ``values`` by index into an array of size ``length``."""
    sums = np.zeros(length, np.int64)
    np.add.at(sums, indices, values.astype(np.int64, copy=False))
    return sums


def _hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition hashes into equal buckets, so that tokens sorted by hash are also sorted by bucket."""
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).astype(np.int64)


def _dictionary_encode(tokens: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens sorted by hash, their hashes, and each input token's dictionary index."""
    encoded = tokens.dictionary_encode()
    hashes = hash_strings(encoded.dictionary)
    order = np.argsort(hashes)
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return (
        encoded.dictionary.take(order),
        hashes[order],
        inverse_order[encoded.indices.to_numpy()],
    )


def _build_routes_message(
    inbox: Inbox, kind: str, positions: np.ndarray, sizes: list[int]
) -> Message:
    """Delta-encode each sender's positions. All groups sort by the same hashes, so deltas are small and nonnegative."""
    deltas = np.concatenate(
        [
            np.diff(segment, prepend=0)
            for segment in np.split(positions, np.cumsum(sizes)[:-1])
        ]
    )
    arrays = {
        "senders": np.array(inbox.senders(kind)),
        "sizes": np.array(sizes),
        "steps": deltas,
    }
    return make_message("routes", inbox.address, 0, **arrays)


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[list[pa.Array]]:
    buffered, n_bytes, n_rows = [], 0, 0
    for batch in batches:
        for arrays in iter_slices(batch.columns, chunk_bytes // 8):
            buffered.append(arrays)
            n_bytes = n_bytes + arrays[0].nbytes
            n_rows = n_rows + len(arrays[0])
            if n_bytes >= chunk_bytes or n_rows >= _CHUNK_ROWS:
                yield [
                    pa.concat_arrays(column) for column in zip(*buffered, strict=True)
                ]
                buffered, n_bytes, n_rows = [], 0, 0
    if buffered:
        yield [pa.concat_arrays(column) for column in zip(*buffered, strict=True)]


def _tokenize(texts: pa.Array) -> pa.Array:
    """Split each text into words and append an end-of-text token: the empty string, which cannot be a word."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts)).cast(pa.string())
    separator = pc.if_else(pc.equal(trimmed, ""), "", " ")
    return pc.ascii_split_whitespace(
        pc.binary_join_element_wise(trimmed, "", separator)
    )


def _partition_chunk(
    grid: _PartitionGrid,
    address: int,
    texts: pa.Array,
    doc_ids: pa.Array,
    held_out: pa.Array,
) -> Iterator[Message]:
    """Send each distinct bigram to its tile. A text's first token has the preceding end-of-text token as context."""
    tokens = _tokenize(texts)
    is_held_out = held_out.to_numpy(zero_copy_only=False)
    vocabulary, hashes, codes = _dictionary_encode(tokens.flatten())
    keys = (np.roll(codes, 1) * len(vocabulary) + codes) * len(
        texts
    ) + lengths_to_segment_ids(tokens.value_lengths().to_numpy())
    keys.sort()
    bigrams, text_idx = np.divmod(keys, len(texts))
    del tokens, codes, keys
    starts = run_starts(bigrams)
    n_occurrences = np.diff(starts, append=len(bigrams))
    counts = np.add.reduceat(~is_held_out[text_idx], starts, dtype=np.int32)
    bigrams = bigrams[starts]

    tiles = grid.tile(
        hashes[bigrams // len(vocabulary)], hashes[bigrams % len(vocabulary)]
    )
    order = np.argsort(tiles.astype(np.min_scalar_type(tiles.max())), kind="stable")
    for bigram_idx in np.split(order, run_starts(tiles[order])[1:]):
        arrays = {"count": counts[bigram_idx]}
        for role, token_idx in zip(
            ROLES, np.divmod(bigrams[bigram_idx], len(vocabulary)), strict=True
        ):
            unique_token_idx, arrays[role] = np.unique(token_idx, return_inverse=True)
            arrays[f"{role}_names"] = vocabulary.take(unique_token_idx)
        yield make_message("pairs", tiles[bigram_idx[0]], address, **arrays)

    ids = {
        "doc_id": doc_ids.fill_null(0).to_numpy(),
        "lacks_id": doc_ids.is_null().to_numpy(zero_copy_only=False),
    }
    postings = {
        "n_uses": n_occurrences[order],
        "text_no": text_idx[concat_ranges(starts[order], n_occurrences[order])],
    }
    yield make_message("chunk", address, 0, held_out=is_held_out, **ids, **postings)


def _aggregate_tile(grid: _PartitionGrid, inbox: Inbox) -> Iterator[Message]:
    """Aggregate the bigrams from all chunks into cells, and send the row and column marginals to the shards."""
    yield from inbox.unopened("chunk")
    if not inbox.senders("pairs"):
        return
    tile = inbox.address
    sizes = [len(counts) for counts in inbox.each("pairs", "count")]
    vocabularies, hashes, keys = {}, {}, 0
    for role in ROLES:
        chunk_vocabs = inbox.each("pairs", f"{role}_names")
        vocabularies[role], hashes[role], codes = _dictionary_encode(
            pa.concat_arrays(chunk_vocabs)
        )
        offsets = np.repeat(
            lengths_to_offsets([len(vocab) for vocab in chunk_vocabs])[:-1], sizes
        )
        keys = (
            keys * len(vocabularies[role])
            + codes[inbox.joined("pairs", role) + offsets]
        )
    keys, positions = np.unique(keys, return_inverse=True)
    counts = sum_by_index(positions, inbox.joined("pairs", "count"), len(keys))
    cells = dict(
        zip(ROLES, np.divmod(keys, len(vocabularies["word"])), strict=True),
        count=counts,
    )
    yield _build_routes_message(inbox, "pairs", positions, sizes)
    yield make_message("cells", tile, 0, **cells)

    repeats = {name: values[counts > 1] for name, values in cells.items()}
    for role in ROLES:
        repeats[f"{role}_shards"] = shards = grid.shard(role, hashes[role])
        total, n_cells = (
            sum_by_index(cells[role], values, len(shards))
            for values in (counts, counts > 0)
        )
        for shard_slice in run_slices(shards):
            marginals = {
                "names": vocabularies[role][shard_slice],
                "count": total[shard_slice],
                "n_cells": n_cells[shard_slice],
            }
            yield make_message("margins", shards[shard_slice.start], tile, **marginals)
    yield make_message("repeats", tile, 0, **repeats)


def run_slices(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of equal values."""
    starts = run_starts(values).tolist()
    return list(map(slice, starts, [*starts[1:], len(values)]))


def _aggregate_shard(inbox: Inbox) -> Iterator[Message]:
    tile_vocabs = inbox.each("margins", "names")
    vocabulary, _, positions = _dictionary_encode(pa.concat_arrays(tile_vocabs))
    sums = {
        name: sum_by_index(positions, inbox.joined("margins", name), len(vocabulary))
        for name in ("count", "n_cells")
    }
    yield _build_routes_message(
        inbox, "margins", positions, [len(vocab) for vocab in tile_vocabs]
    )
    yield make_message("sums", inbox.address, 0, **sums)
    if get_shard_role(inbox.address) == "word":
        yield make_counter("tokens", sums["count"].sum())
        yield make_counter("vocabulary", np.count_nonzero(sums["count"]))
        yield make_counter("cells", sums["n_cells"].sum())
