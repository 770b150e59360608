"""Build the training vocabulary from frequent tokens. Baskets have distinct ``items`` and key columns."""

from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sectionminer.defaults import MULTILINGUAL_SUPPORT, RARE_TOKEN_CUTOFF
from sectionminer.functions.thresholds import required_count
from sectionminer.operators.baskets import get_basket_key_columns, count_items
from sectionminer.operators.pruning import (
    explode_items,
    keep_frequent_items,
    regroup_baskets,
)
from sectionminer.runtime import checkpoint, get_task_count

_NO_VOCABULARY_LIMIT = 2**30


def filter_to_vocabulary(
    baskets: DataFrame,
    min_support: float = MULTILINGUAL_SUPPORT,
    rare_token_cutoff: int = RARE_TOKEN_CUTOFF,
) -> DataFrame:
    """Keep only the frequent tokens of each basket, sorted, and drop baskets that have none.

    The support threshold caps the vocabulary at (mean basket size) / ``min_support`` tokens, so models with per-token
    parameters do not grow with the data.
    """
    min_count = required_count(baskets.count(), min_support, rare_token_cutoff + 1)
    vocabulary = count_items(baskets).filter(col("occurrences") >= min_count)
    # Training is compute-heavy relative to row size, so set the partition count instead of relying on AQE.
    partitioned = baskets.repartition(
        get_task_count(baskets), *get_basket_key_columns(baskets)
    )
    return checkpoint(
        regroup_baskets(keep_frequent_items(explode_items(partitioned), vocabulary))
    )


def fit_count_vectorizer(baskets: DataFrame) -> CountVectorizerModel:
    """Fit a model that converts the ``items`` of vocabulary-filtered baskets to the sparse vector ``counts``."""
    return CountVectorizer(
        inputCol="items", outputCol="counts", vocabSize=_NO_VOCABULARY_LIMIT
    ).fit(baskets)
