from datetime import timedelta
from pathlib import Path

import pytest

from sectionminer import schemas
from sectionminer.functions.thresholds import required_count
from sectionminer.operators.stop_lists import get_default_stop_headings
from sectionminer.sources.text import write_rules
from sectionminer.streaming.articles import (
    CurrentSections,
    DailyHeadingCounts,
    RevisionRecommendations,
    SectionImport,
)
from sectionminer.streaming.baskets import (
    CrossLanguagePairs,
    EntityBaskets,
    TokenCounts,
)
from sectionminer.streaming.sources import (
    stream_lines,
    stream_page_records,
    stream_table,
)
from tests import brute_force
from tests.corpus import START_TIME, make_page_text, page_xml, write_page_dump
from tests.helpers import assert_same_rows, create_df


@pytest.fixture
def landing(tmp_path) -> Path:
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


def delete_last_commit(output: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch's tables and committing it."""
    (commits_dir,) = Path(output).glob("progress/*/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_redelivered_page_is_deduplicated_across_restarts(spark, landing, output):
    (landing / "itwiki").mkdir()
    first_page = page_xml(1, "", make_page_text("a"))
    second_page = page_xml(2, "Due", make_page_text("b"))
    # The malformed record is synthetic test data.
    for i, records in enumerate(
        [[first_page, "<page>a & b</page>", first_page], [second_page, first_page]]
    ):
        write_page_dump(landing / "itwiki" / f"{i}.xml.bz2", records)
        job = SectionImport(spark, output)
        job.catch_up(stream_page_records(spark, str(landing)))
    assert_same_rows(
        job.result(), [("itwiki", 1, 1, None, ["A"]), ("itwiki", 2, 1, "Due", ["B"])]
    )


def test_late_arriving_revision_is_applied_only_if_latest(spark, landing, output):
    now = START_TIME + timedelta(days=900)
    batches = [
        [(1, "enwiki", 1, "New", now, now, "No heading.")],
        [
            (2, "enwiki", 1, "Old", START_TIME, now, make_page_text("a")),
            (3, "enwiki", 2, None, START_TIME, now, make_page_text("b")),
        ],
    ]
    for i, revisions in enumerate(batches):
        create_df(spark, revisions, schemas.REVISIONS).write.parquet(f"{landing}/{i}")
        job = CurrentSections(spark, output)
        job.catch_up(stream_table(spark, str(landing), schemas.REVISIONS))
    assert_same_rows(
        job.result(),
        [("enwiki", 1, 1, now, "New", []), ("enwiki", 2, 3, START_TIME, None, ["B"])],
    )


def test_only_revisions_over_one_day_late_are_routed_to_late_table(
    spark, landing, output
):
    on_time = (
        1,
        "enwiki",
        1,
        "Title",
        START_TIME,
        START_TIME + timedelta(days=1),
        make_page_text("aa"),
    )
    too_late = (
        2,
        "enwiki",
        1,
        "Title",
        START_TIME,
        START_TIME + timedelta(days=1, seconds=1),
        make_page_text("a"),
    )
    create_df(spark, [on_time, too_late] * 2, schemas.REVISIONS).write.parquet(
        f"{landing}/0"
    )
    job = DailyHeadingCounts(spark, output)
    job.catch_up(stream_table(spark, str(landing), schemas.REVISIONS))
    assert_same_rows(job.result(), [(START_TIME.date(), "enwiki", "A", 1, 1)])
    assert_same_rows(job.late.read(), [too_late])


def test_replayed_batch_is_counted_once(spark, landing, output):
    job = TokenCounts(spark, output)
    for i in range(3):
        (landing / f"{i}.txt").write_text("a\ta\tb\n\n")
        job.catch_up(stream_lines(spark, str(landing)))
        if i == 1:
            delete_last_commit(output)
    assert_same_rows(job.result(), [("a", 6, 3), ("b", 3, 3), ("", 3, 3)])


def test_failed_batch_is_reprocessed_and_redelivered_row_is_deduplicated(
    spark, landing, output
):
    def fail(*_):
        raise InterruptedError("stopped on purpose")

    (landing / "itwiki").mkdir()
    write_page_dump(
        landing / "itwiki" / "0.xml.bz2", [page_xml(1, "Uno", make_page_text("a"))]
    )
    failing_job = SectionImport(spark, output)
    failing_job.table.append = fail
    with pytest.raises(Exception, match="stopped on purpose"):
        failing_job.catch_up(stream_page_records(spark, str(landing)))

    write_page_dump(
        landing / "itwiki" / "1.xml.bz2", [page_xml(1, "Uno", make_page_text("a"))]
    )
    job = SectionImport(spark, output)
    job.catch_up(stream_page_records(spark, str(landing), files_per_batch=1))
    assert job.table.version == 1
    assert_same_rows(job.result(), [("itwiki", 1, 1, "Uno", ["A"])])


def test_stateful_job_writes_batches_with_aqe_enabled(spark, landing, output):
    (landing / "0.txt").write_text("a\n")
    job, aqe_settings = TokenCounts(spark, output), []
    job.table.upsert = lambda batch_df, _: aqe_settings.append(
        batch_df._jdf.sparkSession().conf().get("spark.sql.adaptive.enabled")
    )
    job.catch_up(stream_lines(spark, str(landing)))
    assert aqe_settings == ["true"]


def test_running_job_processes_new_files_and_preserves_session_config(
    spark, landing, output
):
    original_conf = spark.conf.getAll
    job = TokenCounts(spark, output)
    (query,) = job.start(stream_lines(spark, str(landing)), interval="100 milliseconds")
    try:
        (landing / ".unfinished").write_text("a\n")
        (landing / ".unfinished").rename(landing / "0.txt")
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result(), [("a", 1, 1)])
    assert spark.conf.getAll == original_conf


def test_published_pairs_match_brute_force_after_every_batch(spark, landing, output):
    frequent_early = ("en:A", "it:A")
    frequent_late = ("de:B", "en:B", "en:C")
    batches = [
        [frequent_early] * 8 + [frequent_late] + [()] * 3,
        [frequent_early] * 4 + [frequent_late],
        [frequent_late] * 6,
        [()] * 30 + [frequent_late] * 10,
    ]
    job = CrossLanguagePairs(spark, output, min_support=0.25, min_baskets=2)
    processed_baskets, watched_versions = [], []
    for i, batch in enumerate(batches):
        (landing / f"{i}.txt").write_text(
            "".join("\t".join(basket) + "\n" for basket in batch)
        )
        job.catch_up(stream_lines(spark, str(landing)))
        delete_last_commit(output)

        processed_baskets += batch
        frequent_itemsets = brute_force.count_itemsets(
            processed_baskets, required_count(len(processed_baskets), 0.25, 2)
        )
        expected = [
            (*items, freq)
            for items, freq in frequent_itemsets.items()
            if len(items) == len({t[:2] for t in items}) == 2
        ]
        assert_same_rows(job.result(), expected)
        watched_versions.append(job.watched.version)
    assert watched_versions == [0, 0, 2, 2]


def test_pairs_of_newly_tracked_tokens_are_backfilled_without_rebuild(
    spark, landing, output
):
    batches = [
        [("en:A", f"it:{i}", f"de:{i + 1}")] + [(f"de:{i}", "en:A")] * 3
        for i in range(4)
    ]
    job = CrossLanguagePairs(spark, output, min_support=0.0, min_baskets=3)
    job.pair_counts.replace = lambda *_: pytest.fail("The counts were rebuilt.")
    for i, batch in enumerate(batches):
        (landing / f"{i}.txt").write_text(
            "".join("\t".join(basket) + "\n" for basket in batch)
        )
        job.catch_up(stream_lines(spark, str(landing)))
    assert job.watched.version == 3
    assert_same_rows(
        job.result(), [(f"de:{i}", "en:A", 4 if i else 3) for i in range(4)]
    )


def test_entity_baskets_accumulate_across_restarts_without_reading_output_table(
    spark, landing, output
):
    sites = ["enwiki", "itwiki"]
    links_df = create_df(
        spark, [("Q1", "One", "Uno"), ("Q2", "Two", "Due")], schemas.links(sites)
    )
    batches = [
        [(1, "enwiki", "One", ["A", "NOTES"]), (2, "enwiki", "Two", ["B"])],
        [(1, "itwiki", "Uno", ["C"])],
    ]
    for i, articles in enumerate(batches):
        create_df(spark, articles, schemas.ARTICLE_SECTIONS).write.parquet(
            f"{landing}/{i}"
        )
        job = EntityBaskets(
            spark, output, links_df, get_default_stop_headings(spark), sites
        )
        job.table.read = lambda *_: pytest.fail("The table was read.")
        job.catch_up(stream_table(spark, str(landing), schemas.ARTICLE_SECTIONS))
    assert_same_rows(
        job.table.upserted(0, 1).drop("langs"), [("Q1", ["enwiki:A", "itwiki:C"])]
    )


def test_heading_with_markup_matches_rules_and_is_not_recommended(
    spark, landing, output
):
    schema = "antecedent array<string>, consequent string, confidence double"
    write_rules(
        create_df(spark, [(["A"], "B", 0.9), (["A"], "C", 0.5)], schema),
        f"{output}/rules",
    )
    revision = (
        7,
        "enwiki",
        1,
        "Title",
        START_TIME,
        START_TIME,
        make_page_text(["''a''", "[[b]]"]),
    )
    create_df(spark, [revision], schemas.REVISIONS).write.parquet(f"{landing}/0")
    job = RevisionRecommendations(spark, output, f"{output}/rules")
    job.catch_up(stream_table(spark, str(landing), schemas.REVISIONS))
    assert_same_rows(job.result(), [(7, 1, 1, "C", 0.5)])
