"""Score documents with a hierarchical Pitman-Yor language model of word bigrams (Teh 2006).

In Chinese restaurant process terms, each context (the preceding token) is a restaurant whose customers are the tokens
that follow it. Each of its tables adds one customer to the root, the parent restaurant shared by all contexts. The
root's base distribution is uniform over the V training tokens plus one unknown token. With c customers and t tables,

    P(w | restaurant) = (c_w - discount * t_w + (strength + discount * t) * P(w | parent)) / (strength + c).

Table counts are inferred by blocked Gibbs sampling over the groups from ``bigram_counts``:

1. Given the table counts, shards sample each context's new-table weight and each word's root weight.
2. Given those weights, all cells are independent, so each tile samples the table counts of its own cells.
3. Shards aggregate the new table counts, which are the root's customer counts, and sample the root's tables.

A token's probability is its predictive probability averaged over the samples after burn-in.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from sectionminer.llm.batches import ddl_to_arrow_schema, to_record_batch
from sectionminer.llm.bigram_counts import (
    GROUP_BYTES,
    ROLES,
    BigramCounts,
    count_bigrams,
    get_shard_role,
    run_slices,
    split_by_route,
    sum_by_index,
)
from sectionminer.llm.documents import sanitize_text
from sectionminer.llm.parcels import (
    Inbox,
    Message,
    make_counter,
    apply_by_address,
    filter_by_kind,
    make_message,
    exchange_messages,
    sum_counters,
)
from sectionminer.llm.seating import sample_new_table_weight, sample_tables
from sectionminer.runtime import checkpoint, checkpoint_and_release

_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)

# Quantization step sizes for log weights and log probabilities, which are shuffled as integers.
_WEIGHT_STEP = 2.0**-8
_PROBABILITY_STEP = 2.0**-16


class PitmanYorConfig(NamedTuple):
    """Hyperparameters of the contexts and the root, and the number of Gibbs sweeps to discard and to average."""

    discount: float = 0.85
    strength: float = 1.0
    root_discount: float = 0.6
    root_strength: float = 1.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0


class _RootState(NamedTuple):
    """Aggregate counts of the root restaurant after a sweep."""

    sweep: int
    vocabulary: int
    customers: int
    tables: int

    def unseen_weight(self, model: PitmanYorConfig) -> float:
        """Return each token's share of the root's new-table weight."""
        return (model.root_strength + model.root_discount * self.tables) / (
            self.vocabulary + 1
        )


class _GibbsSample(NamedTuple):
    cell_tables: DataFrame
    token_tables: DataFrame
    root: _RootState


def score_documents(
    docs: DataFrame,
    held_out: Column,
    model: PitmanYorConfig = PitmanYorConfig(),
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false, and score the full ``text`` of every row.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability under add-one smoothed unigrams), ``score`` (log10 probability under the model), and the model's
    ``perplexity``. Scores are deterministic for the same rows and seed, regardless of partitioning.

    A null text is treated as empty, so it has one token. A null ``held_out`` is treated as true. Duplicate rows and
    rows with a null id are each counted and scored. Without training data, every token is unknown and has
    probability 1. Other columns are ignored, and empty input returns no rows.
    """
    if not (
        0 < model.discount < 1
        and 0 < model.root_discount < 1
        and min(model.strength, model.root_strength) > 0
    ):
        raise ValueError("Discounts must lie between 0 and 1, and strengths above 0.")
    if model.samples < 1 or model.burn_in < 0:
        raise ValueError(
            "There must be at least one sample, after no or more sweeps of burn-in."
        )
    is_held_out = coalesce(held_out, lit(True)).alias("held_out")
    input_df = docs.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text"), is_held_out
    )
    counts = count_bigrams(input_df, group_bytes)
    corpus_stats = sum_counters(counts.shards)
    samples = list(
        _run_gibbs_sweeps(
            counts, model, corpus_stats["vocabulary"], corpus_stats["cells"]
        )
    )

    marginals = exchange_messages(
        _emit_token_counts,
        filter_by_kind(counts.shards, "sums", "routes"),
        *(s.token_tables for s in samples),
    )
    predict = partial(_predict_cells, model, [sample.root for sample in samples])
    predictions = exchange_messages(
        predict,
        filter_by_kind(counts.tiles, "cells", "routes"),
        marginals,
        *(s.cell_tables for s in samples),
    )
    aggregate_scores = partial(
        _aggregate_document_scores,
        ddl_to_arrow_schema(_SCORES_SCHEMA),
        corpus_stats["tokens"],
        corpus_stats["vocabulary"],
    )
    scores = apply_by_address(
        aggregate_scores,
        _SCORES_SCHEMA,
        filter_by_kind(counts.tiles, "chunk"),
        predictions,
    )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _run_gibbs_sweeps(
    counts: BigramCounts, model: PitmanYorConfig, vocabulary: int, n_cells: int
) -> Iterator[_GibbsSample]:
    """Yield the samples after burn-in, starting from one table per word in each restaurant.

    Only cells with multiple customers can have more than one table, so only those are resampled.
    """
    repeated_cells = checkpoint(filter_by_kind(counts.tiles, "repeats"))
    shards = filter_by_kind(counts.shards, "sums", "routes")
    root = _RootState(0, vocabulary, n_cells, vocabulary)
    token_tables = shards.limit(0)
    for sweep in range(1, model.burn_in + model.samples + 1):
        weights = exchange_messages(
            partial(_sample_word_weights, model, root), shards, token_tables
        )
        cells = checkpoint_and_release(
            exchange_messages(
                partial(_sample_cell_tables, model, sweep), repeated_cells, weights
            )
        )
        extra_tables = filter_by_kind(cells, "extra_tables")
        tokens = checkpoint_and_release(
            exchange_messages(
                partial(_sample_root_tables, model, root), shards, extra_tables
            )
        )
        root_totals = sum_counters(tokens)
        token_tables = filter_by_kind(tokens, "token_tables")
        root = _RootState(
            sweep, vocabulary, root_totals["root_customers"], root_totals["root_tables"]
        )
        if sweep > model.burn_in:
            yield _GibbsSample(filter_by_kind(cells, "cell_tables"), token_tables, root)


def _make_rng(
    model: PitmanYorConfig, step: str, sweep: int, address: int
) -> np.random.Generator:
    """Create a deterministically seeded generator, so that a retried task draws the same numbers."""
    return np.random.default_rng([model.seed, sweep, address, *step.encode()])


def _sample_word_weights(
    model: PitmanYorConfig, root: _RootState, shard: Inbox
) -> Iterator[Message]:
    """Sample the shard's context or word weights and send them to the tiles.

    A word's weight is sampled for its existing root tables; the weight of new tables is fixed at its mean.
    """
    rng = _make_rng(model, "weights", root.sweep, shard.address)
    has_sample = root.sweep > 0
    tables = (
        shard.joined("token_tables", "tables")
        if has_sample
        else shard.joined("sums", "n_cells")
    )
    role = get_shard_role(shard.address)
    if role == "context":
        weights = sample_new_table_weight(tables, model.discount, model.strength, rng)
    else:
        root_tables = (
            shard.joined("token_tables", "root_tables") if has_sample else tables > 0
        )
        existing_weight = rng.gamma(tables - model.root_discount * root_tables)
        weights = (existing_weight + root.unseen_weight(model)) / (
            model.root_strength + root.customers
        )
    quantized_log_weights = np.rint(
        np.log(np.maximum(weights, np.finfo(float).tiny)) / _WEIGHT_STEP
    )
    for tile, indices in split_by_route(shard):
        yield make_message(
            f"{role}_weights", tile, shard.address, steps=quantized_log_weights[indices]
        )


def _sample_cell_tables(
    model: PitmanYorConfig, sweep: int, tile: Inbox
) -> Iterator[Message]:
    token_idx = {role: tile.joined("repeats", role) for role in ROLES}
    log_weights = _WEIGHT_STEP * sum(
        tile.joined(f"{role}_weights", "steps")[token_idx[role]] for role in ROLES
    )
    rng = _make_rng(model, "cells", sweep, tile.address)
    tables = sample_tables(
        tile.joined("repeats", "count"), log_weights, model.discount, rng
    )
    yield make_message("cell_tables", tile.address, sweep, tables=tables)
    for role in ROLES:
        shards = tile.joined("repeats", f"{role}_shards")
        extra_tables = sum_by_index(token_idx[role], tables - 1, len(shards))
        for shard_slice in run_slices(shards):
            yield make_message(
                "extra_tables",
                shards[shard_slice.start],
                tile.address,
                extra=extra_tables[shard_slice],
            )


def _sample_root_tables(
    model: PitmanYorConfig, before: _RootState, shard: Inbox
) -> Iterator[Message]:
    n_cells = shard.joined("sums", "n_cells")
    sweep = before.sweep + 1
    positions = np.concatenate([indices for _, indices in split_by_route(shard)])
    tables = n_cells + sum_by_index(
        positions, shard.joined("extra_tables", "extra"), len(n_cells)
    )
    if get_shard_role(shard.address) == "context":
        yield make_message("token_tables", shard.address, sweep, tables=tables)
        return
    # Use a fixed address so that every shard draws the same new-table weight.
    shared_rng = _make_rng(model, "root openness", sweep, 0)
    new_table_weight = sample_new_table_weight(
        before.tables, model.root_discount, model.root_strength, shared_rng
    )
    log_weights = np.full(
        len(tables), np.log(new_table_weight / (before.vocabulary + 1))
    )
    rng = _make_rng(model, "root", sweep, shard.address)
    root_tables = sample_tables(tables, log_weights, model.root_discount, rng)
    yield make_message(
        "token_tables", shard.address, sweep, tables=tables, root_tables=root_tables
    )
    yield make_counter("root_customers", tables.sum())
    yield make_counter("root_tables", root_tables.sum())


def _emit_token_counts(shard: Inbox) -> Iterator[Message]:
    """Send each tile its token counts and the tokens' table counts, concatenated in sample order."""
    role = get_shard_role(shard.address)
    counts = shard.joined("sums", "count")
    names = ["tables"] if role == "context" else ["tables", "root_tables"]
    by_sample = {name: np.array(shard.each("token_tables", name)) for name in names}
    for tile, indices in split_by_route(shard):
        tables = {
            name: values[:, indices].ravel() for name, values in by_sample.items()
        }
        yield make_message(role, tile, shard.address, count=counts[indices], **tables)


def _predict_cells(
    model: PitmanYorConfig, roots: list[_RootState], tile: Inbox
) -> Iterator[Message]:
    """Average each cell's predictive probability over the samples and send it to the chunks that requested it."""
    context, word, customers = (
        tile.joined("cells", name) for name in (*ROLES, "count")
    )
    context_tables, word_tables, root_tables = (
        np.hstack([values.reshape(len(roots), -1) for values in tile.each(role, name)])
        for role, name in (
            ("context", "tables"),
            ("word", "tables"),
            ("word", "root_tables"),
        )
    )
    tables = np.minimum(customers, 1)
    weight = np.zeros(len(customers))
    for sample_idx, (root, sampled_tables) in enumerate(
        zip(roots, tile.each("cell_tables", "tables"), strict=True)
    ):
        tables[customers > 1] = sampled_tables
        root_weight = (
            word_tables[sample_idx]
            - model.root_discount * root_tables[sample_idx]
            + root.unseen_weight(model)
        )
        new_table_weight = model.strength + model.discount * context_tables[sample_idx]
        weight += (
            new_table_weight[context]
            * (root_weight / (model.root_strength + root.customers))[word]
        )
        weight += customers - model.discount * tables
    probability = (
        weight
        / len(roots)
        / (model.strength + tile.joined("context", "count")[context])
    )
    surprisal = np.rint(-np.log10(probability) / _PROBABILITY_STEP)
    word_count = tile.joined("word", "count")[word]
    for chunk, indices in split_by_route(tile):
        yield make_message(
            "predictions",
            chunk,
            tile.address,
            surprise=surprisal[indices],
            word_count=word_count[indices],
        )


def _aggregate_document_scores(
    fields: pa.Schema, train_tokens: int, vocabulary: int, chunk: Inbox
) -> pa.RecordBatch:
    doc_ids = pa.array(
        chunk.joined("chunk", "doc_id"), mask=chunk.joined("chunk", "lacks_id") > 0
    )
    text_idx = chunk.joined("chunk", "text_no")
    n_occurrences = chunk.joined("chunk", "n_uses")
    word_count = chunk.joined("predictions", "word_count")

    def sum_by_text(bigram_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, np.repeat(bigram_values, n_occurrences))

    columns = (
        doc_ids,
        chunk.joined("chunk", "held_out") > 0,
        np.bincount(text_idx),
        sum_by_text(word_count > 0).astype(np.int64),
        np.full(len(doc_ids), train_tokens),
        sum_by_text(np.log10((word_count + 1) / (train_tokens + vocabulary + 1))),
        sum_by_text(-chunk.joined("predictions", "surprise")) * _PROBABILITY_STEP,
    )
    return to_record_batch(columns, fields)
