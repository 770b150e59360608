from sectionminer import schemas
from sectionminer.operators import sections
from sectionminer.operators.stop_lists import get_default_stop_headings
from sectionminer.streaming.baskets import EntityBaskets
from sectionminer.streaming.sources import stream_table
from tests.helpers import assert_same_rows, create_df, measure_shuffle_bytes


def test_batch_shuffles_titles_only_once(spark, tmp_path, output, without_broadcasts):
    links_df = spark.range(50_000).selectExpr(
        "'Q' || id AS entity_id", "'A' || id AS enwiki", "'B' || id AS itwiki"
    )
    articles = [
        (1, "enwiki", "A7", ["X"]),
        (2, "itwiki", "B7", ["Y"]),
        (3, "itwiki", "B7", ["", None]),
    ]
    create_df(spark, articles, schemas.ARTICLE_SECTIONS).write.parquet(
        f"{tmp_path}/landing"
    )
    job = EntityBaskets(
        spark, output, links_df, get_default_stop_headings(spark), ["enwiki", "itwiki"]
    )

    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: job.catch_up(
            stream_table(spark, f"{tmp_path}/landing", schemas.ARTICLE_SECTIONS)
        ),
    )
    assert shuffle_bytes < 100_000 * 40
    assert_same_rows(job.result(), [("Q7", ["enwiki:X", "itwiki:", "itwiki:Y"], 2)])


def test_merging_articles_with_skewed_title_preserves_all_headings(spark):
    skewed_rows = [(i, "enwiki", "Hot", [f"H{i % 3}", None]) for i in range(3000)]
    other_rows = [
        (1, "itwiki", "Hot", [""]),
        (2, "itwiki", None, ["X"]),
        (3, "itwiki", "A", None),
        (4, "itwiki", "B", []),
    ]
    merged_df = sections.merge_articles_within_batches(
        create_df(spark, skewed_rows + other_rows, schemas.ARTICLE_SECTIONS).coalesce(1)
    )
    expected = [("enwiki", "Hot", ["H0", "H1", "H2"]), ("itwiki", "Hot", [""])]
    assert_same_rows(
        merged_df.selectExpr("origin", "title", "sort_array(sections)"), expected
    )
