"""Translation probabilities between headings, by expectation-maximisation (IBM Model 1, Brown et al. 1993).

A basket has ``sources``, its headings in a pair's first site, and ``targets``, those in the second. Each source is an
alignment candidate for each target. Candidates far outnumber baskets, so they are never shuffled. Instead, the baskets
are partitioned once into blocks of bounded size. In every iteration each block computes its own expected counts, and
Spark sums those shared by several blocks. Most heading pairs are rare, so their counts are complete within one block.

Counts are keyed by ``id_a`` and ``id_b``. A negative ``id_b`` marks the total over all headings of the target site.
"""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    first,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from sectionminer.defaults import MULTILINGUAL_SUPPORT, SITES
from sectionminer.functions.thresholds import min_count
from sectionminer.operators.alignment import MATCH_KEY
from sectionminer.operators.evidence import (
    AlignmentEvidence,
    build_evidence,
    explode_site_pairs,
)
from sectionminer.runtime import checkpoint
from sectionminer.sources.tables import create_empty_df

EM_ITERATIONS = 5

# Approximate upper bounds on the number of candidates per block, and per chunk of a large basket.
CANDIDATES_PER_BLOCK = 2_000_000
_CANDIDATES_PER_CHUNK = 16_384

# ``place`` is a count's index within its block; ``history`` holds its sum over all blocks for each iteration so far.
_COUNTS_SCHEMA = "block bigint, place bigint, id_a bigint, id_b bigint, freq bigint, expected double, history array<double>"
_SHARED_COUNTS_SCHEMA = (
    "block bigint, place bigint, is_first boolean, history array<double>"
)


def estimate_translation_probabilities(
    section_rows: DataFrame,
    sites: Sequence[str] = SITES,
    min_support: float = MULTILINGUAL_SUPPORT,
    iterations: int = EM_ITERATIONS,
) -> DataFrame:
    """Estimate the ``probability`` that ``heading_a`` translates to ``heading_b``, for every frequent match.

    The count of each heading in an entity's second site is distributed over the headings in its first site, in
    proportion to their current probabilities, so a likely translation explains away chance co-occurrences. All
    headings are used for estimation, however rare; ``min_support`` only filters the output.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, got {iterations}")
    evidence = build_evidence(section_rows, sites, min_support=0.0)
    blocks, n_partitions = _partition_baskets(evidence, min_support)
    shared_counts = create_empty_df(section_rows.sparkSession, _SHARED_COUNTS_SCHEMA)
    for iteration in range(1, iterations + 1):
        partial_counts = _run_expectation_step(
            blocks,
            shared_counts.repartition(n_partitions, "block"),
            len(sites),
            iteration,
            iteration == iterations,
        )
        counts = _sum_over_blocks(partial_counts, n_partitions)
        shared_counts = counts.filter("is_shared").select(*shared_counts.columns)

    site_b = evidence.site_of("id_b")
    min_freq = min_count(
        evidence.pair_size(evidence.site_of("id_a"), site_b), min_support
    )
    frequent = counts.filter(col("is_first") & (col("freq") >= min_freq))
    frequent = checkpoint(
        frequent.select("id_a", "id_b", site_b.alias("site_b"), "expected")
    )
    totals = frequent.filter(col("id_b") < 0).select(
        "id_a", "site_b", col("expected").alias("total")
    )
    matches = frequent.filter(col("id_b") >= 0).join(totals, ["id_a", "site_b"])
    return evidence.named(matches).select(
        *MATCH_KEY, (col("expected") / col("total")).alias("probability")
    )


def _build_weighted_pair_baskets(evidence: AlignmentEvidence) -> DataFrame:
    """Build each language pair's baskets, collapsing duplicates into a ``weight`` and chunking large baskets."""

    def filter_headings_by_site(site_col: str) -> Column:
        return F.filter(
            "heading_ids",
            lambda heading_id: evidence.site_of(heading_id) == col(site_col),
        )

    chunk_size = ceil(_CANDIDATES_PER_CHUNK / size("sources")).cast("int")
    return (
        explode_site_pairs(evidence.baskets, len(evidence.sites))
        .select(
            "site_a",
            "site_b",
            filter_headings_by_site("site_a").alias("sources"),
            filter_headings_by_site("site_b").alias("targets"),
        )
        .filter((size("sources") > 0) & (size("targets") > 0))
        .groupBy("site_a", "site_b", "sources", "targets")
        .agg(F.count("*").alias("weight"))
        .withColumn("start", explode(sequence(lit(1), size("targets"), chunk_size)))
        .withColumn("targets", F.slice("targets", col("start"), chunk_size))
        .drop("start")
    )


def _partition_baskets(
    evidence: AlignmentEvidence, min_support: float
) -> tuple[DataFrame, int]:
    """Return the baskets partitioned by ``block``, and the partition count. Each block holds one language pair."""
    baskets = checkpoint(_build_weighted_pair_baskets(evidence))
    pair_cols = (col("site_a"), col("site_b"))
    # Only one row per site pair is collected to the driver.
    candidate_counts = (
        baskets.groupBy(*pair_cols)
        .agg(F.sum(size("sources").cast("bigint") * size("targets")))
        .collect()
    )
    total_candidates = sum(count for _, _, count in candidate_counts)
    n_partitions = max(
        baskets.sparkSession.sparkContext.defaultParallelism,
        total_candidates // CANDIDATES_PER_BLOCK + 1,
    )
    n_blocks = {
        (site_a, site_b): count * n_partitions // total_candidates + 1
        for site_a, site_b, count in sorted(candidate_counts)
    }
    last_block_ids = dict(zip(n_blocks, accumulate(n_blocks.values()), strict=True))
    block_id = evidence.of_pair(last_block_ids, *pair_cols) - pmod(
        xxhash64("sources", "targets"), evidence.of_pair(n_blocks, *pair_cols)
    )
    min_freq = min_count(evidence.pair_size(*pair_cols), min_support)
    block_baskets = baskets.select(
        block_id.alias("block"),
        "sources",
        "targets",
        "weight",
        min_freq.alias("needed"),
    )
    return block_baskets.repartition(n_partitions, "block"), n_partitions


def _sum_over_blocks(partial_counts: DataFrame, n_partitions: int) -> DataFrame:
    """Replace each partial count with its sum over all blocks. A block has one row per key, bounding the windows."""
    pair_window = Window.partitionBy("id_a", "id_b")
    summed = partial_counts.repartition(n_partitions, "id_a", "id_b").withColumns(
        {
            "freq": F.sum("freq").over(pair_window),
            "expected": F.sum("expected").over(pair_window),
            "history": first("history", ignorenulls=True).over(pair_window),
            "is_first": col("block") == F.min("block").over(pair_window),
            "is_shared": F.count("*").over(pair_window) > 1,
        }
    )
    return summed.withColumn(
        "history", concat(coalesce("history", array()), array("expected"))
    )


def _run_expectation_step(
    blocks: DataFrame,
    shared_counts: DataFrame,
    n_sites: int,
    iteration: int,
    is_last: bool,
) -> DataFrame:
    """Compute each block's partial counts for one EM iteration.

    The first iteration emits all counts, to find those shared between blocks. Later iterations emit only the shared
    counts, and the last also emits the frequent ones. Each block recomputes the earlier iterations, which is cheaper
    than storing all its counts.
    """

    def compute_block_counts(baskets: pa.Table, shared: pa.Table) -> pa.Table:
        candidates = _BlockCandidates(baskets)
        shared_idx = shared["place"].to_numpy()
        history = shared["history"].combine_chunks()
        expected = candidates.expected_counts(np.ones(len(candidates.freq)))
        for global_counts in (
            history.flatten().to_numpy().reshape(len(shared_idx), iteration - 1).T
        ):
            expected[shared_idx] = global_counts
            expected = candidates.expected_counts(expected)

        output_mask = (iteration == 1) | (
            is_last & (candidates.freq >= baskets["needed"][0].as_py())
        )
        output_mask[shared_idx] = True
        output_idx = np.flatnonzero(output_mask)
        # Of the blocks that share a count, only the first emits its history.
        history_idx = np.full(len(expected), -1)
        history_idx[shared_idx] = np.where(
            shared["is_first"].to_numpy(), np.arange(len(shared_idx)), -1
        )
        id_a, id_b = candidates.ids(n_sites)
        return pa.table(
            {
                "block": np.full(len(output_idx), baskets["block"][0].as_py()),
                "place": output_idx,
                "id_a": id_a[output_idx],
                "id_b": id_b[output_idx],
                "freq": candidates.freq[output_idx],
                "expected": expected[output_idx],
                "history": history.take(
                    pa.array(history_idx[output_idx], mask=history_idx[output_idx] < 0)
                ),
            }
        )

    return (
        blocks.groupBy("block")
        .cogroup(shared_counts.groupBy("block"))
        .applyInArrow(compute_block_counts, _COUNTS_SCHEMA)
    )


class _BlockCandidates:
    """The alignment candidates of one block. ``_case_no`` maps each to its target occurrence (a target in a basket).

    Count arrays have one entry per heading pair, followed by one per source heading for its total. Entries are sorted
    by id, so their indices do not depend on the input order of the baskets.
    """

    def __init__(self, baskets: pa.Table):
        sources = baskets["sources"].combine_chunks()
        targets = baskets["targets"].combine_chunks()
        self._source_ids, source_codes = np.unique(
            sources.flatten().to_numpy(), return_inverse=True
        )
        self._target_ids, target_codes = np.unique(
            targets.flatten().to_numpy(), return_inverse=True
        )
        basket_idx = targets.value_parent_indices().to_numpy()
        n_sources = sources.value_lengths().to_numpy()
        self._weight = baskets["weight"].to_numpy()[basket_idx]
        self._case_no = np.repeat(np.arange(len(basket_idx)), n_sources[basket_idx])

        offsets = np.cumsum(n_sources)[basket_idx] - np.cumsum(n_sources[basket_idx])
        pair_codes = source_codes[
            np.arange(len(self._case_no)) + offsets[self._case_no]
        ] * len(self._target_ids)
        pair_codes += target_codes[self._case_no]
        unique_pairs, self._pair_no = np.unique(pair_codes, return_inverse=True)
        self._source_no, self._target_no = np.divmod(
            unique_pairs, len(self._target_ids)
        )
        self.freq = self._summed(self._weight[self._case_no]).astype(np.int64)

    def ids(self, n_sites: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``id_a`` and ``id_b`` of each entry in a count array."""
        site_total_ids = np.full(
            len(self._source_ids), self._target_ids[0] % n_sites - n_sites
        )
        return (
            np.concatenate([self._source_ids[self._source_no], self._source_ids]),
            np.concatenate([self._target_ids[self._target_no], site_total_ids]),
        )

    def expected_counts(self, previous_counts: np.ndarray) -> np.ndarray:
        """Distribute each target occurrence over its candidates, using the previous iteration's probabilities."""
        pair_counts, source_totals = np.split(previous_counts, [len(self._source_no)])
        fractional_counts = (pair_counts / source_totals[self._source_no])[
            self._pair_no
        ]
        fractional_counts *= (
            self._weight / np.bincount(self._case_no, fractional_counts)
        )[self._case_no]
        return self._summed(fractional_counts)

    def _summed(self, weights: np.ndarray) -> np.ndarray:
        pair_counts = np.bincount(self._pair_no, weights)
        return np.concatenate([pair_counts, np.bincount(self._source_no, pair_counts)])
