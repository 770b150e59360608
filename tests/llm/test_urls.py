"""Tests for URL filtering. All URLs in this file are fictitious."""

import duckdb
import pytest

from sectionminer.llm import queries
from sectionminer.llm.queries_sql import URL_RULES_SQL
from sectionminer.llm.urls import UrlRule, classify_urls
from tests.helpers import assert_same_rows, create_df, collect_rows


def collect_url_verdicts(spark, urls, columns, **options) -> list[tuple]:
    pages = create_df(spark, enumerate(urls), "page_id bigint, url string")
    return collect_rows(
        classify_urls(pages, **options).orderBy("page_id").select(*columns)
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://WWW.Example.ORG/en/12?x=/es/#y": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://casino.com/fr/": ("casino.com", "/fr/", "com/fr/", "allow"),
        "http://casino.org?next=/": ("casino.org", "", None, "block"),
        "x://com/de/://a.org/\n": ("com", "/de/://a.org/\n", "com/de/", "block"),
        "http://É.org:80/": ("É.org:80", "/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert collect_url_verdicts(
        spark, cases, ["host", "path", "rule", "verdict"], rules=queries.URL_RULES
    ) == list(cases.values())


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    cases = {
        "http://a.test/Casino24": (("casino",), (), "block"),
        "http://a.test/?q=%70orn": (("porn",), (), "block"),
        "http://specialist.test/essex/alphabet": ((), (), "allow"),
        "http://poker.test/poker/poker": ((), ("poker",), "allow"),
        "http://a.test/free-download": ((), ("download", "free"), "allow"),
        "http://a.test/free-poker": ((), ("free", "poker"), "block"),
        "http://a.test/" + "y/" * 100_000 + "xxx": (("xxx",), (), "block"),
    }
    assert collect_url_verdicts(
        spark, cases, ["strict_terms", "soft_terms", "verdict"]
    ) == list(cases.values())


def test_custom_term_lists_and_conflicting_rules(spark):
    urls = ["http://heavy.test/", "http://heavy.test/light"]
    weights = {"heavy": 9, "light": 0.5}
    assert collect_url_verdicts(
        spark, urls, ["verdict"], strict_terms=[], soft_terms=weights
    ) == [("allow",), ("block",)]
    rules = [UrlRule("allow", "test", "/l"), UrlRule("block", "test", "/l")]
    assert collect_url_verdicts(
        spark, urls, ["verdict"], rules=rules, strict_terms=[], soft_terms={}
    ) == [("allow",), ("block",)]
    with pytest.raises(ValueError, match="deny"):
        collect_url_verdicts(spark, urls, ["verdict"], rules=[UrlRule("deny", "test")])


def test_rule_verdicts_match_reference_sql_on_sample_pages(spark, medium_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_data}/pages.parquet").create_view("pages")
        expected = connection.sql(URL_RULES_SQL).fetchall()
    verdicts = queries.url_verdicts(spark, medium_data)
    assert_same_rows(
        verdicts.filter("rule IS NOT NULL").select(*verdicts.columns[:5]), expected
    )
