"""Embed the headings of all languages in a shared vector space.

The baskets are read once, to count token co-occurrences. The positive pointwise mutual information (PPMI) matrix is
then factorized (Levy and Goldberg 2014), a step that scales with the vocabulary rather than the number of baskets.
"""

import math

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    try_divide,
)

from sectionminer.functions.tokens import item_language, qualify_item
from sectionminer.operators.baskets import count_items
from sectionminer.operators.cooccurrence import count_cooccurrences
from sectionminer.operators.ranking import top_n_per_group
from sectionminer.runtime import broadcast_if_small, checkpoint

DIMENSIONS = 48
ITERATIONS = 4
NUM_NEIGHBOURS = 10

# Labelled matches are evaluated only for tokens that occur in at least this many baskets.
MIN_EVAL_BASKETS = 50

# Approximate number of vectors per block in the nearest-neighbour search.
BLOCK_TOKENS = 1024

_NUM_HASH_BUCKETS = 61


def train_embeddings(
    baskets: DataFrame,
    dimensions: int = DIMENSIONS,
    iterations: int = ITERATIONS,
    seed: int = 0,
) -> DataFrame:
    """Train an embedding ``vector`` for each ``token`` in the vocabulary baskets, returned with its ``occurrences``."""
    vocabulary = _assign_token_ids(checkpoint(count_items(baskets)))
    n_baskets = baskets.count()
    if not n_baskets:
        return vocabulary.select(
            "token", "occurrences", array().cast("array<float>").alias("vector")
        )

    # Include self-pairs, which pull a token's vector towards the tokens it co-occurs with.
    counts = count_cooccurrences(baskets, "items", "items")
    lookup = broadcast_if_small(vocabulary)
    expected_freq = col("n_a") / n_baskets * col("n_b")
    ppmi = (
        counts.join(lookup.toDF("id_a", "n_a", "user"), "id_a")
        .join(lookup.toDF("id_b", "n_b", "item"), "id_b")
        .where((col("freq") > expected_freq) | (col("user") == col("item")))
        .select("user", "item", log(col("freq") / expected_freq).alias("rating"))
    )
    n_blocks = math.ceil(vocabulary.count() / BLOCK_TOKENS)
    als = ALS(
        rank=dimensions,
        maxIter=iterations,
        implicitPrefs=True,
        regParam=0.01,
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
        seed=seed,
    )
    factors = als.fit(checkpoint(ppmi)).userFactors.toDF("number", "vector")
    return vocabulary.join(factors, "number").drop("number")


def nearest_neighbours(
    vectors: DataFrame, limit: int = NUM_NEIGHBOURS, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Find each token's nearest neighbours in every other language by exact cosine ``similarity``.

    Uses block matrix multiplication: each task multiplies two blocks of vectors and emits only its top-k results.
    Ties are broken by token.
    """
    n_blocks = max(1, math.ceil(vectors.count() / block_tokens))
    blocks = vectors.select(
        "token",
        item_language("token").alias("lang"),
        "vector",
        pmod(F.hash("token"), lit(n_blocks)).alias("own"),
        explode(sequence(lit(0), lit(n_blocks - 1))).alias("other"),
    )
    sources = blocks.withColumns(
        {"tile": col("own") * n_blocks + col("other"), "is_source": lit(True)}
    )
    targets = blocks.withColumns(
        {"tile": col("other") * n_blocks + col("own"), "is_source": lit(False)}
    )
    schema = "token string, target_lang string, neighbour string, similarity double"
    candidates = (
        sources.union(targets)
        .repartitionById(n_blocks**2, "tile")
        .groupBy("tile")
        .applyInPandas(lambda tile: _top_k_in_tile(tile, limit), schema)
    )
    top_k = top_n_per_group(
        candidates, ["token", "target_lang"], [desc("similarity"), "neighbour"], limit
    )
    return top_k.select("token", "target_lang", "rank", "neighbour", "similarity")


def match_recall(
    neighbours: DataFrame, vectors: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute recall on labelled matches between frequent tokens: one row of ``n_matches``, ``n_found``, ``share``."""
    frequent_tokens = vectors.where(col("occurrences") >= MIN_EVAL_BASKETS).select(
        "token"
    )
    matches = (
        labels.where("is_match")
        .select(
            qualify_item("lang_a", "heading_a"), qualify_item("lang_b", "heading_b")
        )
        .toDF("token", "neighbour")
        .distinct()
        .join(frequent_tokens, "token", "left_semi")
        .join(frequent_tokens.toDF("neighbour"), "neighbour", "left_semi")
    )
    matches_with_rank = matches.join(neighbours, ["token", "neighbour"], "left")
    counts = matches_with_rank.agg(
        count("*").alias("n_matches"), count("rank").alias("n_found")
    )
    return counts.withColumn("share", try_divide("n_found", "n_matches"))


def _assign_token_ids(vocabulary: DataFrame) -> DataFrame:
    """Add the small unique id (``number``) that ALS requires, by interleaving row numbers across hash buckets."""
    bucket = pmod(F.hash("token"), lit(_NUM_HASH_BUCKETS))
    return checkpoint(
        vocabulary.withColumn(
            "number",
            row_number().over(Window.partitionBy(bucket).orderBy("token"))
            * _NUM_HASH_BUCKETS
            + bucket,
        )
    )


def _top_k_in_tile(tile: pd.DataFrame, limit: int) -> pd.DataFrame:
    tile = tile.sort_values("token", ignore_index=True)
    vectors = np.stack(tile["vector"]).astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    unit_vectors = vectors / np.where(norms > 0, norms, 1)

    results = []
    for lang, targets in tile[~tile["is_source"]].groupby("lang"):
        sources = tile[tile["is_source"] & (tile["lang"] != lang)]
        similarities = np.clip(
            unit_vectors[sources.index] @ unit_vectors[targets.index].T, -1, 1
        )
        top_indices = np.argsort(-similarities, axis=1, kind="stable")[:, :limit]
        columns = {
            "token": np.repeat(sources["token"].to_numpy(), top_indices.shape[1]),
            "target_lang": lang,
            "neighbour": targets["token"].to_numpy()[top_indices.ravel()],
            "similarity": np.take_along_axis(similarities, top_indices, axis=1).ravel(),
        }
        results.append(pd.DataFrame(columns))
    return pd.concat(results) if results else pd.DataFrame()
