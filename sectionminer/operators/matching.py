"""Build a one-to-one heading dictionary per language pair using greedy matching."""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from sectionminer.functions.sites import LANG_PAIR_COLUMNS
from sectionminer.operators.alignment import MATCH_KEY
from sectionminer.operators.ranking import top_n_per_group
from sectionminer.runtime import checkpoint

# Maximum number of candidate matches per language pair that a single task may scan.
MATCHES_PER_TASK = 1_000_000


def greedy_matching(
    matches: DataFrame, matches_per_task: int = MATCHES_PER_TASK
) -> DataFrame:
    """Accept each language pair's matches in descending ``freq`` order, skipping any with an already matched heading.

    A match that ranks first for both of its headings is always accepted. While any language pair has more than
    ``matches_per_task`` candidates left, joins accept all such mutual best matches at once and drop conflicting ones.
    Ties make the later iterations resolve very few matches, so once within the limit, each pair is finished with one
    sorted scan. Both strategies give the same result, and neither stops early.
    """
    order_by = [desc("freq"), "heading_a", "heading_b"]
    side_keys = [*LANG_PAIR_COLUMNS, "heading_a"], [*LANG_PAIR_COLUMNS, "heading_b"]
    accepted = []
    remaining = checkpoint(matches.select(*MATCH_KEY, "freq"))
    while (
        not remaining.groupBy(*LANG_PAIR_COLUMNS)
        .count()
        .filter(col("count") > matches_per_task)
        .isEmpty()
    ):
        best_for_a, best_for_b = (
            top_n_per_group(remaining, key, order_by, 1).drop("rank")
            for key in side_keys
        )
        mutual_best = checkpoint(best_for_a.join(best_for_b, MATCH_KEY, "left_semi"))
        accepted.append(mutual_best)
        for key in side_keys:
            remaining = remaining.join(mutual_best, key, "left_anti")
        remaining = checkpoint(remaining.select(*MATCH_KEY, "freq"))

    sorted_df = remaining.repartition(*LANG_PAIR_COLUMNS).sortWithinPartitions(
        *LANG_PAIR_COLUMNS, *order_by
    )
    return reduce(
        DataFrame.unionByName,
        accepted,
        sorted_df.mapInArrow(_match_greedily_in_partition, remaining.schema),
    )


def _match_greedily_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_pair = None
    matched_a = set()
    matched_b = set()
    for batch in batches:
        accept_mask = []
        for *pair, heading_a, heading_b in zip(
            *(batch[name].to_pylist() for name in MATCH_KEY), strict=True
        ):
            if pair != current_pair:
                current_pair = pair
                matched_a = set()
                matched_b = set()
            accept_mask.append(
                heading_a not in matched_a and heading_b not in matched_b
            )
            if accept_mask[-1]:
                matched_a.add(heading_a)
                matched_b.add(heading_b)
        yield batch.filter(pa.array(accept_mask, pa.bool_()))
