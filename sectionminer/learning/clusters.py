"""Group articles into types by running k-means on entity outlines."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    map_from_entries,
    size,
    sort_array,
    sqrt,
    struct,
)

from sectionminer.learning.vocabulary import fit_count_vectorizer
from sectionminer.operators.baskets import get_basket_key_columns
from sectionminer.runtime import broadcast_if_small, checkpoint

NUM_CLUSTERS = 20
ITERATIONS = 15


class OutlineClusters(NamedTuple):
    """``members`` holds each basket's ``cluster_id`` and its squared distance to the centroid (``sq_distance``).

    ``clusters`` holds the ``size`` and centroid (``mean``, a map from token to value) of each ``cluster_id``.
    """

    members: DataFrame
    clusters: DataFrame


def cluster_outlines(
    baskets: DataFrame,
    n_clusters: int = NUM_CLUSTERS,
    iterations: int = ITERATIONS,
    seed: int = 0,
) -> OutlineClusters:
    """Cluster vocabulary baskets, representing each as an L2-normalized vector with equal token weights."""
    key_columns = get_basket_key_columns(baskets)
    assignments = checkpoint(_assign_clusters(baskets, n_clusters, iterations, seed))
    token_weights = assignments.withColumn("value", 1 / sqrt(size("items"))).select(
        *key_columns, "cluster_id", "value", explode("items").alias("token")
    )

    # Recompute the centroids, because the fitted centres are the means of the second-to-last assignment.
    # The sizes and norms have one row per cluster, so they are safe to broadcast.
    sizes = broadcast(assignments.groupBy("cluster_id").agg(count("*").alias("size")))
    centroids = checkpoint(
        token_weights.groupBy("cluster_id", "token")
        .agg(F.sum("value").alias("total"))
        .join(sizes, "cluster_id")
        .select(
            "cluster_id", "size", "token", (col("total") / col("size")).alias("mean")
        )
    )
    sq_norms = broadcast(
        centroids.groupBy("cluster_id").agg(F.sum(col("mean") ** 2).alias("sq_norm"))
    )
    sq_distance = greatest(1 - 2 * col("dot_product") + col("sq_norm"), lit(0.0))
    members = (
        token_weights.join(broadcast_if_small(centroids), ["cluster_id", "token"])
        .groupBy(*key_columns, "cluster_id")
        .agg(F.sum(col("value") * col("mean")).alias("dot_product"))
        .join(sq_norms, "cluster_id")
        .select(*key_columns, "cluster_id", sq_distance.alias("sq_distance"))
    )
    mean_vector = map_from_entries(sort_array(collect_list(struct("token", "mean"))))
    return OutlineClusters(
        members, centroids.groupBy("cluster_id", "size").agg(mean_vector.alias("mean"))
    )


def _assign_clusters(
    baskets: DataFrame, n_clusters: int, iterations: int, seed: int
) -> DataFrame:
    if baskets.isEmpty():
        return baskets.withColumn("cluster_id", lit(0))
    count_vectors = fit_count_vectorizer(baskets).transform(baskets)
    vectors = Normalizer(inputCol="counts", outputCol="features").transform(
        count_vectors
    )
    model = KMeans(
        k=n_clusters, maxIter=iterations, seed=seed, predictionCol="cluster_id"
    ).fit(vectors)
    return model.transform(vectors).select(*baskets.columns, "cluster_id")
