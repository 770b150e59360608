"""Export baskets, mine them for itemsets and rules, and align headings across languages."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from sectionminer.defaults import (
    MIN_BASKETS,
    MULTILINGUAL_CONFIDENCE,
    MULTILINGUAL_SUPPORT,
    SINGLE_LANGUAGE_CONFIDENCE,
    SINGLE_LANGUAGE_SUPPORT,
    SITES,
)
from sectionminer.operators.alignment import mine_language_pairs
from sectionminer.operators.baskets import drop_empty_heading
from sectionminer.operators.patterns import frequent_itemsets
from sectionminer.operators.rules import generate_rules_from_itemsets
from sectionminer.operators.sections import build_entity_section_rows
from sectionminer.runtime import checkpoint
from sectionminer.sources.files import fail_if_exists
from sectionminer.sources.text import (
    write_baskets,
    write_itemsets,
    write_pair_matches,
    write_rules,
)


class MiningResult(NamedTuple):
    """Frequent itemsets and the association rules generated from them."""

    itemsets: DataFrame
    rules: DataFrame


def export_baskets(baskets: DataFrame, output: str) -> DataFrame:
    """Write the baskets as text, and return them with their ids for downstream use."""
    fail_if_exists(baskets.sparkSession, output)
    baskets = checkpoint(baskets)
    write_baskets(baskets, output)
    return baskets


def mine_itemsets(
    baskets: DataFrame, output: str, min_support: float, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Mine frequent itemsets and write them as JSON lines."""
    fail_if_exists(baskets.sparkSession, output)
    itemsets = frequent_itemsets(drop_empty_heading(baskets), min_support, min_baskets)
    write_itemsets(itemsets, output)
    return itemsets


def mine_rules(
    baskets: DataFrame,
    output: str,
    min_support: float,
    min_confidence: float,
    min_baskets: int = MIN_BASKETS,
) -> MiningResult:
    """Mine itemsets once, derive rules from them, and write ``<output>/itemsets`` and ``<output>/rules`` as JSON lines."""
    fail_if_exists(baskets.sparkSession, f"{output}/rules")
    itemsets = mine_itemsets(baskets, f"{output}/itemsets", min_support, min_baskets)
    rules = checkpoint(generate_rules_from_itemsets(itemsets, min_confidence))
    write_rules(rules, f"{output}/rules")
    return MiningResult(itemsets, rules)


def mine_single_language_rules(baskets: DataFrame, output: str) -> MiningResult:
    """Run ``mine_rules`` with the default thresholds for single-language article baskets."""
    return mine_rules(
        baskets, output, SINGLE_LANGUAGE_SUPPORT, SINGLE_LANGUAGE_CONFIDENCE
    )


def mine_multilingual_rules(baskets: DataFrame, output: str) -> MiningResult:
    """Run ``mine_rules`` with the default thresholds for multilingual entity baskets."""
    return mine_rules(baskets, output, MULTILINGUAL_SUPPORT, MULTILINGUAL_CONFIDENCE)


def align_sections(
    article_sections: DataFrame,
    links: DataFrame,
    stop_headings: DataFrame,
    output: str,
    sites: Sequence[str] = SITES,
    min_support: float = MULTILINGUAL_SUPPORT,
    cross_only: bool = True,
) -> DataFrame:
    """Find the frequent heading matches of every language pair, and write one ranked text output per pair."""
    fail_if_exists(links.sparkSession, output)
    section_rows = build_entity_section_rows(
        article_sections, links, stop_headings, sites
    )
    return write_pair_matches(
        mine_language_pairs(section_rows, sites, min_support, cross_only), output
    )
