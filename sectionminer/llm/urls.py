"""Classify pages by URL using explicit allow/block rules, with weighted term matching as the fallback."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_extract,
    size,
    struct,
    translate,
    when,
)

from sectionminer.llm.batches import with_computed_columns
from sectionminer.llm.documents import sanitize_text

# Pornography, gambling, drug spam and piracy terms that almost never appear in benign URLs.
STRICT_TERMS = """
    porn porno xxx hentai camgirl camgirls sexcam casino casinos sportsbook viagra cialis levitra warez keygen
""".split()

# Terms from those categories, plus ads and link spam, that also appear in benign URLs. Weaker signals weigh less.
SOFT_TERMS = {
    **dict.fromkeys(
        """
        adult sex sexy nude nudes erotic escort escorts hookup bet bets betting poker slots jackpot roulette lottery
        pills steroids torrent cracked replica payday spam backlinks ads adserver popunder
        """.split(),
        2,
    ),
    **dict.fromkeys(
        """
        x hot girls cam dating free win bonus prize cash cheap buy discount pharmacy download loans farm click track
        tracker banner affiliate
        """.split(),
        1,
    ),
}

# Higher than the weight of any single soft term.
SOFT_WEIGHT_THRESHOLD = 3

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_TERMS_SCHEMA = (
    "strict_terms array<string>, soft_terms array<string>, soft_weight double"
)
_RULES_TYPE = "array<struct<host: string, path: string, verdict: string>>"


class UrlRule(NamedTuple):
    """A rule to ``allow`` or ``block`` URLs on a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    strict_terms: Sequence[str] = STRICT_TERMS,
    soft_terms: Mapping[str, float] = SOFT_TERMS,
    soft_threshold: float = SOFT_WEIGHT_THRESHOLD,
) -> DataFrame:
    """Add a ``verdict`` (``allow`` or ``block``) for each ``url``, along with the columns that explain it.

    ``rule`` is the longest rule matching ``host`` and ``path``, and takes precedence if present; ``block`` wins ties.
    Otherwise a URL is blocked if it contains any ``strict_terms``, or at least two distinct ``soft_terms`` whose
    ``soft_weight`` reaches ``soft_threshold``. Terms are matched against the full percent-decoded, lowercased URL and
    must not be adjacent to a letter, so "sex" does not match "essex".

    A URL without ``://`` has an empty host and path, and a null URL is allowed. Rows are classified independently, so
    duplicate rows and null IDs are preserved, and empty input gives empty output. Existing columns with the same names
    as the output columns are overwritten.
    """
    automaton = ahocorasick.Automaton()
    for term in {*strict_terms, *soft_terms}:
        automaton.add_word(term.lower(), term)
    automaton.make_automaton()
    strict_set = frozenset(strict_terms)

    def score_batch(urls: pa.Array) -> list:
        matches = [_match_whole_terms(automaton, url) for url in urls.to_pylist()]
        soft_matches = [sorted(terms - strict_set) for terms in matches]
        return [
            [sorted(terms & strict_set) for terms in matches],
            soft_matches,
            [sum(map(soft_terms.get, terms)) for terms in soft_matches],
        ]

    url = sanitize_text("url")
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    rule = col("rule")
    meets_soft_threshold = (size("soft_terms") > 1) & (
        col("soft_weight") >= soft_threshold
    )
    term_verdict = when(
        (size("strict_terms") > 0) | meets_soft_threshold, "block"
    ).otherwise("allow")
    return (
        with_computed_columns(pages, score_batch, [url], _TERMS_SCHEMA)
        .withColumns({"host": _lower_ascii(host), "path": path})
        .withColumn("rule", _longest_matching_rule(rules, col("host"), col("path")))
        .withColumns(
            {
                "verdict": coalesce(rule["verdict"], term_verdict),
                "rule": concat(rule["host"], rule["path"]),
            }
        )
    )


def _match_whole_terms(automaton: ahocorasick.Automaton, url: str) -> set[str]:
    padded = f" {unquote(url).lower()} "
    matches = automaton.iter(padded) if len(automaton) else ()
    return {
        term
        for end, term in matches
        if not (padded[end - len(term)].isalpha() or padded[end + 1].isalpha())
    }


def _lower_ascii(text: Column) -> Column:
    letters = "abcdefghijklmnopqrstuvwxyz"
    return translate(text, letters.upper(), letters)


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(f"A rule must allow or block, not {sorted(invalid_verdicts)}.")
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict == "allow", rule),
    )
    rules_array = array(
        *(
            struct(lit(rule.host.lower()), lit(rule.path), lit(rule.verdict))
            for rule in sorted_rules
        )
    )

    def matches_url(rule: Column) -> Column:
        return concat(lit("."), host).endswith(
            concat(lit("."), rule["host"])
        ) & path.startswith(rule["path"])

    return get(F.filter(rules_array.cast(_RULES_TYPE), matches_url), 0)
