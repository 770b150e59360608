"""Classify heading pairs as translations or chance co-occurrences, using hand-labelled training data."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    log1p,
)

from sectionminer.defaults import SITES
from sectionminer.operators.alignment import (
    MATCH_KEY,
    count_given_matches,
    with_heading_counts,
)
from sectionminer.operators.evidence import build_evidence

DECISION_THRESHOLD = 0.5

_EXAMPLES_PER_TASK = 100_000


def add_pair_features(
    pairs: DataFrame, section_rows: DataFrame, sites: Sequence[str] = SITES
) -> DataFrame:
    """Add ``features`` to each heading pair, derived from the section rows and string similarity, never from labels."""
    headings = (
        pairs.select("lang_a", "heading_a")
        .union(pairs.select("lang_b", "heading_b"))
        .toDF("lang", "heading")
    )
    evidence = build_evidence(section_rows, sites, min_support=0.0, among=headings)
    pair_counts = with_heading_counts(count_given_matches(pairs, evidence), evidence)

    freq, n_a, n_b = (col(name).cast("double") for name in ("freq", "n_a", "n_b"))
    min_count = least(n_a, n_b)
    max_count = greatest(n_a, n_b)
    expected = (
        n_a
        * n_b
        / greatest(
            evidence.pair_size(evidence.site_of("id_a"), evidence.site_of("id_b")),
            lit(1),
        )
    )
    max_length = greatest(length("heading_a"), length("heading_b"), lit(1))
    features = [
        log1p(freq),
        log1p(min_count),
        log1p(max_count),
        log1p(expected),
        (freq > 0).cast("double"),
        (min_count > 0).cast("double"),
        2 * freq / (n_a + n_b + 2),
        freq / (min_count + 1),
        freq / (max_count + 1),
        1 - levenshtein("heading_a", "heading_b") / max_length,
    ]
    return pair_counts.select(
        *pairs.columns, array_to_vector(array(*features)).alias("features")
    )


def train_classifier(features_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the labelled pairs. Duplicate labels each count as a training example."""
    examples = features_df.filter(col("is_match").isNotNull()).withColumn(
        "label", col("is_match").cast("double")
    )
    n_examples = examples.count()
    if not n_examples:
        raise ValueError("There is no labelled heading pair to learn from.")
    # Repartition and sort so that the fit is deterministic, regardless of how upstream joins partitioned the rows.
    partitioned = examples.repartition(
        math.ceil(n_examples / _EXAMPLES_PER_TASK), *MATCH_KEY
    )
    regression = LogisticRegression(maxIter=30, regParam=0.001, family="binomial")
    return regression.fit(partitioned.sortWithinPartitions(*MATCH_KEY, "label"))


def score_pairs(model: LogisticRegressionModel, features_df: DataFrame) -> DataFrame:
    """Replace ``features`` with the match probability ``score`` and the thresholded label ``predicted``."""
    score = vector_to_array("probability")[1]
    columns = [name for name in features_df.columns if name != "features"]
    return model.transform(features_df).select(
        *columns, score.alias("score"), (score >= DECISION_THRESHOLD).alias("predicted")
    )
