from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from sectionminer.sources import versioned
from sectionminer.sources.versioned import AppendTable, KeyedTable
from tests.helpers import assert_same_rows, create_df

SCHEMA = "name string, amount bigint"


@pytest.fixture
def table(spark, output) -> KeyedTable:
    return KeyedTable(spark, output, SCHEMA, ["name"])


def test_table_is_empty_before_first_write(table):
    assert table.version == -1
    assert_same_rows(table.read(), [])


def test_upsert_replaces_all_rows_for_key_and_preserves_earlier_versions(spark, table):
    table.replace(create_df(spark, [("a", 1), ("a", 2), ("b", 3), ("b", 4)], SCHEMA))
    table.upsert(create_df(spark, [("a", 5), ("c", 6)], SCHEMA))
    table.upsert(create_df(spark, [("c", None)], SCHEMA))
    assert_same_rows(table.read(), [("a", 5), ("b", 3), ("b", 4), ("c", None)])
    assert_same_rows(table.read(as_of=1), [("a", 5), ("b", 3), ("b", 4), ("c", 6)])
    assert_same_rows(table.upserted(0, 2), [("a", 5), ("c", None)])


def test_write_with_explicit_version_is_idempotent(spark, table, tmp_path):
    append_table = AppendTable(spark, f"{tmp_path}/log", SCHEMA)
    for version in (0, 1, 1, 0):
        table.add(create_df(spark, [("a", 10)], SCHEMA), version)
        append_table.append(create_df(spark, [("a", version)], SCHEMA), version)
    assert_same_rows(table.read(), [("a", 20)])
    assert_same_rows(append_table.read(), [("a", 0), ("a", 1)])


def test_failed_or_uncommitted_write_leaves_table_unchanged(spark, table):
    table.replace(create_df(spark, [("a", 1)], SCHEMA))
    with pytest.raises(Exception, match="stopped on purpose"):
        table.upsert(
            spark.range(1)
            .select(lit("a"), raise_error("stopped on purpose"))
            .toDF("name", "amount")
        )
    table.upsert(create_df(spark, [("a", 2)], SCHEMA))
    next(Path(table.path).glob("*/*-changes-*/_SUCCESS")).unlink()
    assert table.version == 0
    assert_same_rows(table.read(), [("a", 1)])

    table.upsert(create_df(spark, [("a", 3)], SCHEMA), version=1)
    assert_same_rows(table.read(), [("a", 3)])


def test_accumulated_changes_are_compacted_into_snapshot(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_CHANGE_FOLDERS", 3)
    monkeypatch.setattr(versioned, "_VERSIONS_PER_SHELF", 3)
    for amount, name in enumerate("abab"):
        table.upsert(create_df(spark, [(name, amount)], SCHEMA))
    folders_read = {
        Path(file).parent.name.rpartition("-")[0] for file in table.read().inputFiles()
    }
    assert folders_read == {"0000000002-snapshot", "0000000003-changes"}
    assert_same_rows(table.read(), [("a", 2), ("b", 3)])
    assert_same_rows(table.upserted(1, 2), [("a", 2)])


def test_reading_many_appended_batches_checks_few_folders(spark, output, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_CHANGE_FOLDERS", 3)
    monkeypatch.setattr(versioned, "_VERSIONS_PER_SHELF", 4)
    append_table = AppendTable(spark, output, SCHEMA)
    checked_paths = []
    for amount in range(13):
        append_table.append(create_df(spark, [("a", amount)], SCHEMA))
    assert_same_rows(append_table.read(as_of=7), [("a", amount) for amount in range(8)])

    monkeypatch.setattr(
        versioned, "is_complete", lambda _, path: checked_paths.append(path) or True
    )
    assert_same_rows(append_table.read(), [("a", amount) for amount in range(13)])
    assert len(checked_paths) == 3


def test_small_changes_are_compacted_without_rewriting_large_table(
    spark, table, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_CHANGE_FOLDERS", 2)
    table.replace(spark.range(20_000).selectExpr("string(id) AS name", "0 AS amount"))
    for amount, name in enumerate("71717", start=1):
        table.upsert(create_df(spark, [(name, amount)], SCHEMA))
    assert len(list(Path(table.path).glob("*/*-snapshot-*"))) == 1
    assert table.read().count() == 20_000
    assert_same_rows(table.read().filter("amount > 0"), [("1", 4), ("7", 5)])
