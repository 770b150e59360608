"""Fit a multilingual topic model over headings using expectation-maximisation with Dirichlet smoothing.

Each iteration scans all baskets. A task fits its baskets' mixtures to the current topics and pre-aggregates the
expected token-topic counts, so only partial sums are shuffled. Vocabulary size bounds both these sums and the model.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    desc,
    explode,
    posexplode,
    sort_array,
    struct,
)

from sectionminer.functions.tokens import join_items
from sectionminer.operators.baskets import get_basket_key_columns
from sectionminer.operators.ranking import top_n_per_group

NUM_TOPICS = 20
ITERATIONS = 20
LABEL_TOKENS = 5

# Dirichlet priors: pseudocounts added to every basket-topic count and every topic-token count.
_MIXTURE_PRIOR = 0.2
_TOKEN_PRIOR = 0.05
_MIXTURE_STEPS = 4
# Initialise topics near-uniformly. With more initial variance, random noise decides which topic a basket converges to.
_INITIAL_COUNT = 1000.0


class HeadingTopics(NamedTuple):
    """``tokens`` holds the ``weight`` of each ``token`` in each ``topic``; weights sum to 1 per topic.

    ``mixtures`` holds the ``weight`` of each ``topic`` in each basket; weights sum to 1 per basket.
    """

    tokens: DataFrame
    mixtures: DataFrame


def fit_topic_model(
    baskets: DataFrame,
    n_topics: int = NUM_TOPICS,
    iterations: int = ITERATIONS,
    seed: int = 0,
    described: DataFrame | None = None,
) -> HeadingTopics:
    """Fit topics on all vocabulary-filtered ``baskets`` and infer mixtures for ``described`` (default: ``baskets``).

    Out-of-vocabulary tokens are ignored; a basket with no known tokens gets a uniform mixture.
    """
    items = baskets.select("items")
    vocabulary = (
        items.select(explode("items").alias("token"))
        .distinct()
        .toArrow()["token"]
        .combine_chunks()
        .sort()
    )
    counts = np.random.default_rng(seed).gamma(
        _INITIAL_COUNT, size=(len(vocabulary), n_topics)
    )
    for _ in range(iterations if len(vocabulary) else 0):
        expected = items.mapInArrow(
            partial(_expected_counts, vocabulary, counts), "cell bigint, count double"
        )
        sums = (
            expected.groupBy("cell")
            .agg(F.sum("count").alias("count"))
            .toArrow()
            .sort_by("cell")
        )
        counts = sums["count"].to_numpy().reshape(counts.shape) + _TOKEN_PRIOR

    def infer_mixtures(batch: pa.Array) -> pa.Array:
        mixtures, _ = _fit_mixtures(vocabulary, counts, batch)
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * n_topics, mixtures.ravel()
        )

    token_idx, topic = np.indices(counts.shape, np.int32).reshape(2, -1)
    weights = {
        "topic": topic,
        "token": vocabulary.take(token_idx),
        "weight": (counts / counts.sum(axis=0)).ravel(),
    }
    described = baskets if described is None else described
    mixture = posexplode(arrow_udf(infer_mixtures, "array<double>")("items")).alias(
        "topic", "weight"
    )
    tokens = baskets.sparkSession.createDataFrame(pa.table(weights))
    return HeadingTopics(
        tokens, described.select(*get_basket_key_columns(described), mixture)
    )


def topic_labels(tokens: DataFrame, n_tokens: int = LABEL_TOKENS) -> DataFrame:
    """Return one row per ``topic`` with a ``label`` of its highest-weighted tokens, joined by tabs."""
    top_tokens = top_n_per_group(tokens, ["topic"], [desc("weight"), "token"], n_tokens)
    sorted_tokens = sort_array(collect_list(struct("rank", "token")))["token"]
    return top_tokens.groupBy("topic").agg(join_items(sorted_tokens).alias("label"))


def _expected_counts(
    vocabulary: pa.Array, counts: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    expected = sum(
        (_fit_mixtures(vocabulary, counts, batch["items"])[1] for batch in batches),
        np.zeros(counts.size),
    )
    yield pa.record_batch({"cell": np.arange(counts.size), "count": expected})


def _fit_mixtures(
    vocabulary: pa.Array, counts: np.ndarray, baskets: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each basket's topic mixture and the flattened expected token-topic counts (the E-step)."""
    token_idx = pc.index_in(baskets.flatten(), vocabulary)
    basket_idx = pc.list_parent_indices(baskets).filter(token_idx.is_valid()).to_numpy()
    token_idx = token_idx.drop_null().to_numpy()
    likelihoods = (counts / counts.sum(axis=0)).T[:, token_idx]
    mixtures = np.ones((counts.shape[1], len(baskets)))
    for _ in range(_MIXTURE_STEPS):
        posteriors = mixtures[:, basket_idx] * likelihoods
        posteriors /= posteriors.sum(axis=0)
        mixtures = (
            np.array(
                [np.bincount(basket_idx, probs, len(baskets)) for probs in posteriors]
            )
            + _MIXTURE_PRIOR
        )
    expected_counts = np.array(
        [np.bincount(token_idx, probs, len(vocabulary)) for probs in posteriors]
    )
    return (mixtures / mixtures.sum(axis=0)).T, expected_counts.T.ravel()
