"""Test the query plan properties that the jobs rely on to scale."""

import inspect
import re

import pytest

from sectionminer.operators.ranking import top_n_per_group
from sectionminer.operators.sections import filter_multilingual
from sectionminer.queries import baskets, dumps, revisions
from sectionminer.queries.catalog import all_queries
from sectionminer.queries.inputs import load_entity_headings, load

WRITING_QUERIES = [
    query
    for query in all_queries().values()
    if "output" in inspect.signature(query).parameters
]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "parser"),
    [(dumps.read_page_dump, "from_xml"), (dumps.read_entity_sitelinks, "from_json")],
)
def test_dump_is_parsed_once_without_shuffle_or_python_udf(
    spark, small_data, plan_of, query, parser
):
    plan = plan_of(query(spark, small_data))
    assert plan.count(f"{parser}(") == 1
    assert not re.search("Exchange|Python", plan)


def test_page_text_is_not_shuffled(spark, small_data, plan_of):
    (shuffle_input,) = re.findall(
        r"\) Exchange\nInput.*",
        plan_of(revisions.extract_adjacent_headings(spark, small_data)),
    )
    assert "sections#" in shuffle_input
    assert not re.search("text#|original#", shuffle_input)


def test_alignment_scan_uses_column_pruning_and_predicate_pushdown(
    spark, small_data, plan_of
):
    plan = plan_of(load_entity_headings(spark, small_data))
    assert (
        "ReadSchema: struct<origin:string,title:string,sections:array<string>>" in plan
    )
    assert re.search(r"PushedFilters: .*IsNotNull\(title\)", plan)


def test_link_articles_does_not_force_broadcast_of_unbounded_tables(
    spark, small_data, plan_of, without_broadcasts
):
    assert "Broadcast" not in plan_of(baskets.link_articles(spark, small_data))


def test_top_n_applies_partial_group_limit_before_shuffle(spark, small_data, plan_of):
    plan = plan_of(
        top_n_per_group(
            load(spark, small_data, "article_sections"), ["origin"], ["title"], 3
        )
    )
    assert re.search(r"WindowGroupLimit\n.*\n.*Partial", plan)


def test_skewed_key_is_split_in_aggregate_self_join(
    spark, settings, plan_of, without_broadcasts
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 30_000, numPartitions=4).selectExpr(
        "greatest(id, 25000) AS entity_id", "id % 2 AS lang", "string(id) AS heading"
    )
    multilingual_df = filter_multilingual(skewed_df)
    assert len(multilingual_df.collect()) == 25_001
    assert "skew=true" in plan_of(multilingual_df)


@pytest.mark.parametrize("query", WRITING_QUERIES)
def test_query_raises_if_output_exists(spark, small_data, tmp_path, query):
    with pytest.raises(FileExistsError):
        query(spark, small_data, str(tmp_path))
