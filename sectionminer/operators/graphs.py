"""Connected components using alternating large-star and small-star contractions (Kiveris et al. 2014)."""

from collections.abc import Iterator
from functools import partial
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from sectionminer.runtime import broadcast_if_small, checkpoint, coalesce_by_size

# Approximate number of edges that a task merges in memory at a time.
EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, task_edges: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` that has an edge to a different ``neighbour`` with the smallest node of its ``component``.

    Each task first runs union-find on chunks of ``task_edges`` edges. Edges are then rewired across partitions until
    every component is a star centred on its smallest node. Paths shrink geometrically, so the number of iterations is
    logarithmic in their length. A node's neighbours are only aggregated to their minimum, never collected, so a
    high-degree node needs no more memory than any other.
    """
    endpoints = [
        greatest("node", "neighbour").alias("high"),
        least("node", "neighbour").alias("low"),
    ]
    links = edges.filter(col("node") != col("neighbour")).select(*endpoints).distinct()
    links = coalesce_by_size(checkpoint(links))
    coalesced = links.coalesce(links.count() // task_edges + 1)
    links = checkpoint(
        coalesced.mapInArrow(
            partial(_compute_local_components, task_edges), links.schema
        )
    )
    while not _is_star_forest(links):
        links = coalesce_by_size(checkpoint(_small_star(_large_star(links))))
    return links.select(
        explode(array("high", "low")).alias("node"), col("low").alias("component")
    ).distinct()


def _compute_local_components(
    task_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    batch_dicts = (
        batch.to_pydict()
        for batch in chain([first_batch], batches)
        if batch is not None
    )
    for chunk in batched(
        chain.from_iterable(zip(*cols.values(), strict=True) for cols in batch_dicts),
        task_edges,
    ):
        parents = {}
        for edge in chunk:
            low, high = sorted(_find_root(parents, node) for node in edge)
            if low != high:
                parents[high] = low
        nodes = list(parents)
        yield pa.record_batch(
            [nodes, [_find_root(parents, node) for node in nodes]],
            schema=first_batch.schema,
        )


def _find_root(parents: dict, node: str) -> str:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = _get_min_neighbours(links).toDF("low", "lowest")
    return links.join(min_neighbours, "low", "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = _get_min_neighbours(links)
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        links.join(min_neighbours, "high")
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _get_min_neighbours(links: DataFrame) -> DataFrame:
    return broadcast_if_small(
        coalesce_by_size(
            checkpoint(links.groupBy("high").agg(F.min("low").alias("lowest")))
        )
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Check whether every node that has a smaller neighbour has degree one."""
    endpoints = links.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
