"""Mine closed and maximal itemsets by prefix-preserving closure (Uno et al. 2004), without enumerating subsets.

Item IDs are assigned in ascending order of frequency. A search branch consists of a closed set (``base``) and one
extension item (``core``). The intersection of the branch's baskets is the next closed set. If it adds an item that
precedes the core, another branch finds the same set, so this one is pruned. Each closed set is therefore found once,
and a template (headings that always occur together) takes a single step.

A projected basket stores the basket's remaining frequent items as ``tail`` and the number of identical baskets as
``weight``. Branches are independent, so each task mines its branches in memory. A branch that is too large for one
task is expanded by one level in Spark instead.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lit,
    size,
    sort_array,
    try_element_at,
    when,
)

from sectionminer.defaults import MIN_BASKETS
from sectionminer.functions.thresholds import required_count
from sectionminer.functions.tokens import distinct_items
from sectionminer.operators.tails import (
    TASK_ITEMS,
    count_candidates,
    deal_shares,
    join_slices,
    number,
    read_tails,
    row_of_each,
    tail_numbers,
    tail_records,
    take_portion,
    whole_prefixes,
)
from sectionminer.runtime import (
    broadcast_if_small,
    checkpoint,
    prepare_lookup_table,
    with_unique_ids,
)

_BRANCH_KEY = ["base", "core"]
_CLOSED_SET_SCHEMA = "closed array<bigint>, freq bigint, is_maximal boolean"


def closed_itemsets(
    baskets: DataFrame,
    min_support: float,
    min_baskets: int = MIN_BASKETS,
    task_items: int = TASK_ITEMS,
) -> DataFrame:
    """Return the frequent itemsets that have no superset with the same ``freq``.

    ``is_maximal`` marks those with no frequent superset. ``items`` are sorted. Empty baskets count towards
    ``min_support``, and null items are ignored.
    """
    weighted = baskets.groupBy(sort_array(distinct_items("items")).alias("items")).agg(
        F.count("*").alias("weight")
    )
    weighted = with_unique_ids(weighted, "row_id")
    min_count = required_count(
        weighted.agg(F.sum("weight")).first()[0] or 0, min_support, min_baskets
    )
    occurrences = weighted.select(
        "row_id", "weight", explode("items").alias("item")
    ).dropna()
    frequent_items = (
        occurrences.groupBy("item")
        .agg(F.sum("weight").alias("n"))
        .filter(col("n") >= min_count)
    )
    vocabulary = broadcast_if_small(
        with_unique_ids(frequent_items.orderBy("n", "item").select("item"), "item_id")
    )

    item_rows = occurrences.join(vocabulary, "item").withColumn(
        "closed", array().cast("array<bigint>")
    )
    closed_sets = reduce(
        DataFrame.unionByName,
        _mine_closed_sets(_build_projected_baskets(item_rows), min_count, task_items),
    )
    return checkpoint(
        closed_sets.withColumn("item_id", explode("closed"))
        .join(vocabulary, "item_id")
        .groupBy("closed", "freq", "is_maximal")
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("items", "freq", "is_maximal")
    )


def _build_projected_baskets(item_rows: DataFrame) -> DataFrame:
    """Collect each basket's remaining items per closed set, and merge identical results by summing their weights."""
    tail = sort_array(collect_list("item_id")).alias("tail")
    projected = item_rows.groupBy("row_id", col("closed").alias("base"), "weight").agg(
        tail
    )
    return with_unique_ids(
        projected.groupBy("base", "tail").agg(F.sum("weight").alias("weight")), "row_id"
    )


def _mine_closed_sets(
    projected: DataFrame, min_count: int, task_items: int
) -> Iterator[DataFrame]:
    """Yield the closed sets that extend the projected baskets' bases. A base ends with the core that produced it."""
    while True:
        last_core = coalesce(try_element_at("base", lit(-1)), lit(-1))
        branches = projected.withColumn("core", explode("tail")).filter(
            col("core") > last_core
        )
        branch_loads = branches.groupBy(*_BRANCH_KEY).agg(
            F.sum(size("tail")).alias("load")
        )
        is_heavy = col("load") > task_items
        n_heavy, light_load = branch_loads.agg(
            count_if(is_heavy), F.sum(when(~is_heavy, col("load")))
        ).first()
        if not n_heavy:
            yield _mine_branches_in_partitions(
                branches, min_count, light_load or 0, task_items
            )
            return
        heavy_keys = prepare_lookup_table(
            branch_loads.filter(is_heavy).select(*_BRANCH_KEY)
        )
        if light_load:
            yield _mine_branches_in_partitions(
                branches.join(heavy_keys, _BRANCH_KEY, "left_anti"),
                min_count,
                light_load,
                task_items,
            )
        closed_sets, projected = _expand_branches_distributed(
            branches.join(heavy_keys, _BRANCH_KEY, "left_semi"), min_count
        )
        yield closed_sets


def _expand_branches_distributed(
    branches: DataFrame, min_count: int
) -> tuple[DataFrame, DataFrame]:
    """Expand the branches by one level in Spark. Return their closed sets and the next level's projected baskets."""
    item_rows = branches.select(
        *_BRANCH_KEY, "row_id", "weight", explode("tail").alias("item_id")
    )
    n, freq = col("n"), col("freq")
    counts = checkpoint(
        item_rows.groupBy(*_BRANCH_KEY, "item_id")
        .agg(F.sum("weight").alias("n"))
        .filter(n >= min_count)
    )
    branch_stats = counts.groupBy(*_BRANCH_KEY).agg(
        F.max(n).alias("freq"), (F.min(n) == F.max(n)).alias("is_maximal")
    )
    closed_sets = checkpoint(
        counts.join(prepare_lookup_table(branch_stats), _BRANCH_KEY)
        .filter(n == freq)
        .groupBy(*_BRANCH_KEY, "freq", "is_maximal")
        .agg(sort_array(collect_list("item_id"), asc=False).alias("common"))
        .filter(array_min("common") == col("core"))
        .withColumn("closed", concat("base", "common"))
    )
    remaining_items = (
        counts.join(broadcast_if_small(closed_sets), _BRANCH_KEY)
        .filter(n < freq)
        .select(*_BRANCH_KEY, "item_id", "closed")
    )
    projected = _build_projected_baskets(
        item_rows.join(prepare_lookup_table(remaining_items), [*_BRANCH_KEY, "item_id"])
    )
    return closed_sets.select("closed", "freq", "is_maximal"), projected


def _mine_branches_in_partitions(
    branches: DataFrame, min_count: int, total_load: int, task_items: int
) -> DataFrame:
    """Split the branches into partitions of about ``task_items`` tail items, and mine all closed sets in each."""

    def mine_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for branch_batch in map(_unpack_branches, whole_prefixes(batches, task_items)):
            yield from mine_batch(branch_batch)

    def mine_batch(branch_batch: _BranchBatch) -> Iterator[pa.RecordBatch]:
        stack = [branch_batch]
        # Search depth-first in small chunks to keep memory bounded regardless of branch fan-out.
        while stack:
            current = stack.pop()
            chunk, remainder = (
                current._replace(tails=part)
                for part in take_portion(current.tails, task_items)
            )
            closed_sets, children = _expand_branches_in_memory(
                chunk, min_count, task_items
            )
            stack += [part for part in (remainder, children) if len(part.tails)]
            yield closed_sets

    return deal_shares(
        branches.drop("row_id"), _BRANCH_KEY, total_load, task_items
    ).mapInArrow(mine_partition, _CLOSED_SET_SCHEMA)


class _BranchBatch(NamedTuple):
    """A batch of branches and their ``tails``. ``codes`` and ``cores`` are indices into the sorted ``item_ids``."""

    bases: pa.ListArray
    cores: np.ndarray
    tails: np.recarray
    codes: np.ndarray
    item_ids: np.ndarray


def _unpack_branches(share: pa.Table) -> _BranchBatch:
    base_keys = pc.binary_join(share["base"].cast(pa.list_(pa.string())), ",")
    base_idx = pc.index_in(base_keys, pc.unique(base_keys)).to_numpy()
    core_ids, core_idx = number(share["core"].to_numpy())
    _, branch_idx = number(base_idx.astype(np.int64) * len(core_ids) + core_idx)
    row_idx = row_of_each(branch_idx)
    tails, codes, item_ids = read_tails(share, branch_idx)
    cores = np.searchsorted(item_ids, core_ids[core_idx[row_idx]])
    return _BranchBatch(
        share["base"].take(row_idx).combine_chunks(), cores, tails, codes, item_ids
    )


def _expand_branches_in_memory(
    branches: _BranchBatch, min_count: int, task_items: int
) -> tuple[pa.RecordBatch, _BranchBatch]:
    """Count the items of every branch that has tails. Return their closed sets and child branches."""
    bases, cores, tails, codes, item_ids = branches
    first = tails.prefix_no[0]
    stop = tails.prefix_no[-1] + 1
    bases, cores = bases[first:stop], cores[first:stop]
    branch_idx, code, count, slices = count_candidates(
        tails, codes, len(item_ids), task_items
    )
    branch_idx -= first

    def has_no_candidates(mask: np.ndarray) -> np.ndarray:
        return np.bincount(branch_idx[mask], minlength=len(cores)) == 0

    freq = np.zeros(len(cores), np.int64)
    np.maximum.at(freq, branch_idx, count)
    in_closure = count == freq[branch_idx]
    preserves_prefix = has_no_candidates(in_closure & (code < cores[branch_idx]))
    is_remaining = (count >= min_count) & ~in_closure & preserves_prefix[branch_idx]
    closures = _append_to_lists(
        bases, branch_idx[in_closure], item_ids[code[in_closure]]
    )
    closed_sets = pa.record_batch(
        {
            "closed": closures,
            "freq": freq,
            "is_maximal": has_no_candidates(is_remaining),
        }
    ).filter(preserves_prefix)

    is_core = is_remaining & (code > cores[branch_idx])
    child_idx = np.cumsum(is_core) - 1

    # Child branches share a basket's remaining items, so those are stored only once.
    def build_child_tails(
        tail_slice: np.recarray, candidate_idx: np.ndarray
    ) -> tuple[np.recarray, np.ndarray]:
        tail_idx = tail_numbers(tail_slice)
        keep_mask = is_remaining[candidate_idx]
        core_mask = is_core[candidate_idx]
        lengths = np.bincount(tail_idx[keep_mask], minlength=len(tail_slice))
        parent_idx = tail_idx[core_mask]
        offsets = np.cumsum(lengths) - lengths
        child_tails = tail_records(
            child_idx[candidate_idx[core_mask]],
            tail_slice.weight[parent_idx],
            offsets[parent_idx],
            lengths[parent_idx],
        )
        return child_tails, code[candidate_idx[keep_mask]]

    tails, codes = join_slices(starmap(build_child_tails, slices))
    return closed_sets, _BranchBatch(
        closures.take(branch_idx[is_core]), code[is_core], tails, codes, item_ids
    )


def _append_to_lists(
    lists: pa.ListArray, list_idx: np.ndarray, values: np.ndarray
) -> pa.ListArray:
    """Append each value to the list at the corresponding index in ``list_idx``."""
    parent_idx = np.concatenate(
        [np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), list_idx]
    )
    order = np.argsort(parent_idx, kind="stable")
    offsets = np.searchsorted(parent_idx[order], np.arange(len(lists) + 1))
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([lists.flatten().to_numpy(), values])[order]
    )
