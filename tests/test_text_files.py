import json
import random
from pathlib import Path

from sectionminer import schemas
from sectionminer.sources import text
from tests.helpers import (
    assert_same_rows,
    create_baskets_df,
    create_df,
    collect_rows,
    read_output_lines,
)

EDGE_CASE_STRINGS = ['say "x"', "back\\slash", "line\nbreak", "tab\there", "\U0001f3b2"]


def test_text_round_trip_preserves_empty_baskets(spark, output):
    text.write_baskets(
        create_baskets_df(spark, [["b", "a", "b"], [], ["c\rd"]]), output
    )
    assert read_output_lines(output) == ["b\ta\tb", "", "c\rd"]
    assert_same_rows(
        text.read_baskets(spark, output), [(["b", "a"],), ([],), (["c\rd"],)]
    )
    assert_same_rows(
        text.read_baskets(spark, output, distinct=False),
        [(["b", "a", "b"],), ([],), (["c\rd"],)],
    )


def test_itemsets_round_trip_as_valid_json(spark, output):
    text.write_itemsets(
        create_df(spark, [(EDGE_CASE_STRINGS, 2**40)], schemas.ITEMSETS), output
    )
    assert [json.loads(line) for line in read_output_lines(output)] == [
        {"items": EDGE_CASE_STRINGS, "freq": 2**40}
    ]
    assert_same_rows(text.read_itemsets(spark, output), [(EDGE_CASE_STRINGS, 2**40)])


def test_rules_round_trip_as_valid_json(spark, output):
    rule = (EDGE_CASE_STRINGS[1:], EDGE_CASE_STRINGS[0], 1 / 3)
    text.write_rules(
        create_df(
            spark,
            [rule],
            "antecedent array<string>, consequent string, confidence double",
        ),
        output,
    )
    stored_rule = json.loads(*read_output_lines(output))
    assert stored_rule == {
        "antecedent": EDGE_CASE_STRINGS[1:],
        "consequent": EDGE_CASE_STRINGS[:1],
        "confidence": 1 / 3,
    }
    assert_same_rows(text.read_rules(spark, output), [rule])


def test_pair_matches_stay_sorted_across_part_files(spark, output):
    rng = random.Random(1)
    sites = ("itwiki", "dewiki")
    matches = [
        ("enwiki", site, f"A{n}", f"B{n}", rng.randint(1, 500))
        for site in sites
        for n in range(20_000)
    ]
    result_df = text.write_pair_matches(
        create_df(spark, matches, schemas.MATCHES), output
    )

    sorted_matches = sorted(matches, key=lambda match: (match[1], -match[4], match[2]))
    assert collect_rows(result_df) == sorted_matches
    for site in sites:
        partition_dir = Path(output, f"pair=enwiki-{site}")
        assert len(list(partition_dir.glob("part-*"))) > 1
        expected = [
            f"enwiki:{a}\t{site}:{b}\t{freq}"
            for _, lang, a, b, freq in sorted_matches
            if lang == site
        ]
        assert read_output_lines(partition_dir) == expected
