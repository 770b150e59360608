"""Count heading co-occurrences across entities for all language pairs in a single job.

The frequency of a two-heading itemset is a plain count, so matching needs neither itemset mining nor a job per pair.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    struct,
    when,
)

from sectionminer.defaults import MIN_BASKETS, MULTILINGUAL_SUPPORT, SITES
from sectionminer.functions.sites import LANG_PAIR_COLUMNS, site_position
from sectionminer.functions.tokens import qualify_item
from sectionminer.operators.cooccurrence import count_cooccurrences
from sectionminer.operators.evidence import (
    AlignmentEvidence,
    build_evidence,
    explode_site_pairs,
)
from sectionminer.operators.patterns import frequent_itemsets
from sectionminer.runtime import broadcast_if_small, checkpoint, prepare_lookup_table

MATCH_KEY = [*LANG_PAIR_COLUMNS, "heading_a", "heading_b"]


def count_cross_site_pairs(
    evidence: AlignmentEvidence, weight: Column | None = None
) -> DataFrame:
    """Return the ``freq`` of each co-occurring ``id_a`` and ``id_b``, where ``id_b`` is from a later site."""
    return count_cooccurrences(
        evidence.baskets_by_site(), "own_ids", "later_ids", weight=weight
    )


def cross_language_matches(evidence: AlignmentEvidence) -> DataFrame:
    """Return the cross-site matches of each language pair whose ``freq`` meets that pair's threshold."""
    return evidence.named(_frequent_cross_site_pairs(evidence)).select(
        *MATCH_KEY, "freq"
    )


def matches_with_examples(evidence: AlignmentEvidence) -> DataFrame:
    """Return ``cross_language_matches`` with each match's smallest supporting entity ID as ``example_entity_id``."""
    counts = count_cooccurrences(
        evidence.baskets_by_site(), "own_ids", "later_ids", least=["entity_id"]
    )
    frequent = counts.filter(
        col("freq")
        >= evidence.threshold(evidence.site_of("id_a"), evidence.site_of("id_b"))
    )
    return evidence.named(frequent).select(
        *MATCH_KEY, "freq", col("entity_id").alias("example_entity_id")
    )


def matched_headings(matches: DataFrame) -> DataFrame:
    """Return the distinct (``lang``, ``heading``) pairs that appear on either side of a match."""
    sides = (
        struct(
            col(f"lang_{side}").alias("lang"), col(f"heading_{side}").alias("heading")
        )
        for side in "ab"
    )
    return matches.select(inline(array(*sides))).distinct()


def same_language_matches(evidence: AlignmentEvidence) -> DataFrame:
    """Return the frequent matches within either site (``lang``) of each language pair; ``heading_1`` sorts first."""
    site = evidence.site_of("id_a")
    partner = col("partner")
    is_canonical_order = col("id_a") < col("id_b")
    counts = count_cooccurrences(
        evidence.baskets_by_site(),
        "own_ids",
        "own_ids",
        is_canonical_order,
        by=["site_mask"],
    )
    site_pair = least(site, partner), greatest(site, partner)
    frequent = (
        evidence.with_partner_sites(counts, "id_a")
        .groupBy("id_a", "id_b", "partner")
        .agg(F.sum("freq").alias("freq"))
        .filter(col("freq") >= evidence.threshold(*site_pair))
    )
    return evidence.named(frequent).select(
        *(
            evidence.site_name(index).alias(name)
            for index, name in zip(site_pair, LANG_PAIR_COLUMNS, strict=True)
        ),
        evidence.site_name(site).alias("lang"),
        least("heading_a", "heading_b").alias("heading_1"),
        greatest("heading_a", "heading_b").alias("heading_2"),
        "freq",
    )


def mine_language_pairs(
    section_rows: DataFrame,
    sites: Sequence[str] = SITES,
    min_support: float = MULTILINGUAL_SUPPORT,
    cross_only: bool = True,
) -> DataFrame:
    """Return the frequent heading matches of every language pair, with support computed over that pair's entities.

    If ``cross_only`` is False, frequent same-language pairs are included too. ``site_a`` and ``site_b`` then identify
    the sites of the two headings, which may differ from ``lang_a`` and ``lang_b``.
    """
    evidence = build_evidence(section_rows, sites, min_support)
    cross_lang = cross_language_matches(evidence)
    if cross_only:
        return cross_lang
    same_lang = same_language_matches(evidence).select(
        *LANG_PAIR_COLUMNS, "heading_1", "heading_2", "freq", "lang", "lang"
    )
    return cross_lang.withColumns(
        {"site_a": col("lang_a"), "site_b": col("lang_b")}
    ).union(same_lang)


def compare_alignments(
    before: DataFrame,
    after: DataFrame,
    sites: Sequence[str] = SITES,
    min_support: float = MULTILINGUAL_SUPPORT,
) -> DataFrame:
    """Diff the matches of two section row snapshots, setting ``status`` to ``new``, ``lost`` or ``kept``.

    ``freq_before`` and ``freq_after`` are exact counts, even below the snapshot's threshold. ``n_before`` and
    ``n_after`` are the language pair's entity counts. Only headings that appear in a match are recounted without a
    threshold.
    """
    snapshots = {"before": checkpoint(before), "after": checkpoint(after)}
    old_matches, new_matches = (
        mine_language_pairs(df, sites, min_support).toDF(*MATCH_KEY, name)
        for name, df in snapshots.items()
    )
    status = (
        when(col("before").isNull(), "new")
        .when(col("after").isNull(), "lost")
        .otherwise("kept")
    )
    diff = checkpoint(
        old_matches.join(new_matches, MATCH_KEY, "full").select(
            *MATCH_KEY, status.alias("status")
        )
    )
    headings = checkpoint(matched_headings(diff))
    site_pair = [
        (site_position(lang, sites) - 1).cast("int") for lang in LANG_PAIR_COLUMNS
    ]
    for name, df in snapshots.items():
        evidence = build_evidence(df, sites, min_support=0.0, among=headings)
        counts = evidence.named(count_cross_site_pairs(evidence)).select(
            *MATCH_KEY, col("freq").alias(f"freq_{name}")
        )
        diff = diff.join(counts, MATCH_KEY, "left").withColumn(
            f"n_{name}", evidence.pair_size(*site_pair)
        )
    return diff.fillna(0).select(
        *MATCH_KEY, "freq_before", "freq_after", "n_before", "n_after", "status"
    )


def language_pair_itemsets(
    section_rows: DataFrame,
    sites: Sequence[str] = SITES,
    min_support: float = MULTILINGUAL_SUPPORT,
    min_baskets: int = MIN_BASKETS,
) -> DataFrame:
    """Mine frequent token itemsets of any size from each language pair's baskets."""
    evidence = build_evidence(section_rows, sites, min_support, min_baskets)
    site_a, site_b = col("site_a"), col("site_b")
    baskets = explode_site_pairs(evidence.baskets, len(sites)).select(
        evidence.site_name(site_a).alias("lang_a"),
        evidence.site_name(site_b).alias("lang_b"),
        F.filter(
            "heading_ids",
            lambda heading_id: evidence.site_of(heading_id).isin(site_a, site_b),
        ).alias("items"),
    )
    tokens = evidence.headings.select(
        "heading_id", qualify_item("lang", "heading")
    ).toDF("item", "name")
    return frequent_itemsets(
        baskets, min_support, min_baskets, by=LANG_PAIR_COLUMNS, names=tokens
    )


def rank_pair_matches(matches: DataFrame) -> DataFrame:
    """Sort matches by language pair, then by ``freq`` descending."""
    return matches.orderBy(*LANG_PAIR_COLUMNS, desc("freq"), "heading_a", "heading_b")


def score_matches(evidence: AlignmentEvidence) -> DataFrame:
    """Score cross-language matches by confidence, lift and Dice, since raw counts favor common headings."""
    freq, n_a, n_b = (col(name).cast("double") for name in ("freq", "n_a", "n_b"))
    pair_size = evidence.pair_size(evidence.site_of("id_a"), evidence.site_of("id_b"))
    return evidence.named(
        with_heading_counts(_frequent_cross_site_pairs(evidence), evidence)
    ).select(
        *MATCH_KEY,
        "freq",
        "n_a",
        "n_b",
        (freq / n_a).alias("confidence_ab"),
        (freq / n_b).alias("confidence_ba"),
        (freq * pair_size / (n_a * n_b)).alias("lift"),
        (2 * freq / (n_a + n_b)).alias("dice"),
    )


def with_heading_counts(pairs: DataFrame, evidence: AlignmentEvidence) -> DataFrame:
    """Add ``n_a`` and ``n_b``: the number of the language pair's entities with ``id_a`` and ``id_b``, respectively."""
    counts = prepare_lookup_table(evidence.heading_counts())
    for side, other_side in ("ab", "ba"):
        side_counts = counts.toDF(f"id_{side}", "partner", f"n_{side}")
        with_partner = pairs.withColumn("partner", evidence.site_of(f"id_{other_side}"))
        pairs = with_partner.join(side_counts, [f"id_{side}", "partner"], "left").drop(
            "partner"
        )
    return pairs.fillna(0, ["n_a", "n_b"])


def count_given_matches(
    candidates: DataFrame, evidence: AlignmentEvidence
) -> DataFrame:
    """Add ``id_a``, ``id_b`` and ``freq`` to candidate matches given by heading name.

    Only the candidates are counted, and no threshold is applied. ``freq`` is 0 if either heading is missing from the
    evidence.
    """
    candidates = checkpoint(evidence.numbered(candidates))
    candidate_pairs = broadcast_if_small(candidates.select("id_a", "id_b")).distinct()
    counts = (
        evidence.baskets.withColumn("id_a", explode("heading_ids"))
        .join(candidate_pairs, "id_a")
        .filter(array_contains("heading_ids", col("id_b")))
        .groupBy("id_a", "id_b")
        .agg(count("*").alias("freq"))
    )
    return candidates.join(counts, ["id_a", "id_b"], "left").fillna(0, ["freq"])


def _frequent_cross_site_pairs(evidence: AlignmentEvidence) -> DataFrame:
    min_freq = evidence.threshold(evidence.site_of("id_a"), evidence.site_of("id_b"))
    return count_cross_site_pairs(evidence).filter(col("freq") >= min_freq)
