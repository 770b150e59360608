import json
import random
import re
import sys
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import lit

from sectionminer.functions import headings, records, tokens
from sectionminer.functions.sites import site_pairs, site_pairs_within
from sectionminer.functions.thresholds import min_count, required_count
from tests.helpers import evaluate_column_function


def test_page_sections_extracts_level_two_headings(spark):
    cases = {
        "== a ==\ntext\n== b ==": ("A", "B"),
        "==A==\n==B==\n==C==": ("A", "C"),
        "==A==\r\n==B==": ("A", "B"),
        "==A==\n===Sub===\n==B==": ("A", "B"),
        "if a == b and c == d": ("B AND C",),
        "== ==": ("",),
        "==\tstraße\xa0==": ("STRASSE",),
        "== E=mc2 ==": (),
        "==A===": (),
        None: None,
    }
    assert evaluate_column_function(spark, headings.page_sections, cases) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("adjacent", "plain_pattern"),
    [
        (False, r"(?:^|[^=])==([^=\n\r]+)==(?:[^=]|$)"),
        (True, r"(?<!=)==([^=\n\r]+)==(?!=)"),
    ],
)
def test_optimized_heading_patterns_match_reference_patterns(
    spark, adjacent, plain_pattern
):
    rng = random.Random(1)
    fragments = [
        "==",
        "==",
        "==",
        "=",
        "a",
        "b",
        " ",
        "\n",
        "\r",
        "\u2028",
        "\U0001f3b2",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 16))) for _ in range(20_000)
    ]
    actual = evaluate_column_function(
        spark, lambda text: headings.find_headings(text, adjacent), texts
    )
    assert actual == [tuple(re.findall(plain_pattern, text)) for text in texts]


def test_whitespace_constant_matches_python_isspace():
    assert set(headings.WHITESPACE) == {
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    }


def test_strip_markup_removes_markers_sequentially_without_trimming(spark):
    cases = {
        "[[Early]] ''life''": "EARLY LIFE",
        "'''Bold'''": "'BOLD'",
        "{''{x}}": "X",
        "[''[x": "[[X",
        " ﬁn": " FIN",
    }
    assert evaluate_column_function(spark, headings.strip_markup, cases) == list(
        cases.values()
    )


def test_fold_spelling_keeps_alphanumerics_and_preserves_case(spark):
    cases = {
        "[[GÉO-graphie]] 2": "GEOgraphie2",
        "E\u0301": "E",
        "آب": "اب",
        "Ａ½": "Ａ½",
        "\U0001f3b2": "",
        None: None,
    }
    assert evaluate_column_function(spark, headings.fold_spelling, cases) == list(
        cases.values()
    )


def test_lines_split_into_items(spark):
    line = " b\t\ta \tb\t\r"
    assert evaluate_column_function(
        spark, lambda text: tokens.split_items(text, strip=False), [line, ""]
    ) == [
        (" b", "", "a ", "b", "\r"),
        ("",),
    ]
    assert evaluate_column_function(spark, tokens.split_items, [line]) == [
        ("b", "", "a ", "b")
    ]
    assert evaluate_column_function(spark, tokens.line_items, [line, "", "\xa0"]) == [
        ("b", "a "),
        (),
        ("\xa0",),
    ]


def test_join_items_builds_line_with_optional_count(spark):
    assert evaluate_column_function(
        spark, tokens.join_items, [["a", "", "b"], []], "array<string>"
    ) == ["a\t\tb", ""]
    with_count = evaluate_column_function(
        spark,
        lambda items: tokens.join_items(items, lit(3)),
        [["a", "b"]],
        "array<string>",
    )
    assert with_count == ["a\tb\t3"]


def test_token_language_tagging_and_extraction(spark):
    site = lit("eswiki")
    assert evaluate_column_function(
        spark, lambda heading: tokens.qualify_item(site, heading), ["A:B", ""]
    ) == ["eswiki:A:B", "eswiki:"]
    assert evaluate_column_function(
        spark, lambda items: tokens.tag_sections(site, items), [["A"]], "array<string>"
    ) == [({"lang": "eswiki", "heading": "A"},)]
    assert evaluate_column_function(
        spark, tokens.item_language, ["enwiki:A", "x", "\U0001f3b2ab"]
    ) == ["en", "x", "\U0001f3b2a"]
    assert evaluate_column_function(
        spark,
        tokens.count_languages,
        [[], ["frwiki:A", "frxwiki:A", "B"]],
        "array<string>",
    ) == [0, 2]


def test_json_line_escapes_special_characters(spark):
    text = 'a "quoted" \\ é\n'
    assert json.loads(*evaluate_column_function(spark, tokens.json_line, [text])) == {
        "value": text
    }


def test_thresholds_use_double_arithmetic(spark):
    assert [
        required_count(100, 0.07),
        required_count(0, 0.5),
        required_count(10, 0.1, at_least=5),
    ] == [8, 0, 5]
    assert evaluate_column_function(
        spark, lambda size: min_count(size, 0.07, 2), [100, 0], "bigint"
    ) == [8, 2]
    with pytest.raises(ValueError, match="between 0 and 1"):
        required_count(1, 2)


def test_site_pairs_preserve_site_order(spark):
    (pairs,) = evaluate_column_function(
        spark,
        lambda langs: site_pairs_within(langs, "cab"),
        [["a", "c", "x"]],
        "array<string>",
    )
    assert pairs == ({"lang_a": "c", "lang_b": "a"},)
    with pytest.raises(ValueError, match="different sites"):
        site_pairs(["a", "a"])


def test_timestamps_are_utc_regardless_of_session_time_zone(spark, settings):
    timestamp = datetime(2024, 3, 1, 23, 30, tzinfo=UTC)
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    valid_inputs = [
        "2024-03-01T23:30:00Z",
        " 2024-03-01T23:30:00\n",
        "2024-03-02T00:30:00+01:00",
    ]
    assert (
        evaluate_column_function(spark, records.parse_utc_time, valid_inputs)
        == [timestamp] * 3
    )
    assert (
        evaluate_column_function(
            spark,
            records.parse_utc_time,
            ["2024", "T10:00", "2024-02-30T00:00:00Z", ""],
        )
        == [None] * 4
    )
    assert evaluate_column_function(
        spark, records.utc_date, [timestamp], "timestamp"
    ) == [date(2024, 3, 1)]
