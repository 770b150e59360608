"""Test helpers for building inputs, reading outputs and comparing rows."""

import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sectionminer.cli import main
from sectionminer.queries.inputs import TABLE_SCHEMAS


def create_arrow_table(records: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record, strict=True)) for record in records],
        arrow_schema,
    )


def create_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(records, schema))


def create_baskets_df(
    spark: SparkSession, baskets: Iterable[Iterable[str]]
) -> DataFrame:
    return create_df(
        spark, enumerate(map(list, baskets)), "basket_id bigint, items array<string>"
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every query input table as Parquet. Tables that are not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in order, converting arrays to tuples and timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        _normalize_value(list(row))
        for row in zip(*(column.to_pylist() for column in table.columns), strict=True)
    ]


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    return collect_rows(pq.read_table(f"{data_dir}/{name}.parquet"))


def read_basket_tokens(data_dir: str) -> dict[int, frozenset[str]]:
    """Return the distinct tokens of each basket line, keyed by line number."""
    trim_chars = "".join(map(chr, range(33)))
    lines = read_table_rows(data_dir, "basket_lines")
    return {
        line_no: frozenset(line.strip(trim_chars).split("\t")) - {""}
        for line_no, line in lines
    }


def run_duckdb_query(
    data_dir: str, sql: str, expected_columns: list[str] | None = None
) -> list[tuple]:
    """Run a DuckDB query on the input tables and return its rows, checking ``expected_columns`` if given."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        assert expected_columns is None or result.columns == expected_columns
        return [_normalize_value(row) for row in result.fetchall()]


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    value_type: str = "string",
):
    """Apply a column function to each value and return the results."""
    result_df = create_df(
        spark, [(value,) for value in values], f"value {value_type}"
    ).select(function(col("value")))
    return [value for (value,) in collect_rows(result_df)]


def run_cli(command: str) -> None:
    """Run a CLI command. Individual arguments must not contain whitespace."""
    main(command.split())


def read_output_lines(output_dir: str | Path) -> list[str]:
    """Read the lines of all part files in a text output directory, in file name order."""
    part_files = sorted(Path(output_dir).glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_bytes().decode().split("\n")[:-1]
    ]


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the total size of the new shuffle files left on disk. Requires local mode."""
    local_dirs = [
        Path(local_dir.getPath())
        for local_dir in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    total_bytes = 0
    action()
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += file.stat().st_size
    return total_bytes


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    label: str = "",
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""
    actual = sorted(
        (
            collect_rows(actual)
            if isinstance(actual, DataFrame)
            else map(_normalize_value, actual)
        ),
        key=_sort_key,
    )
    expected = sorted(map(_normalize_value, expected), key=_sort_key)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{label} got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"{label} got {len(actual)} rows, expected {len(expected)}"


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(row: tuple) -> tuple:
    return repr([value for value in row if not isinstance(value, float)]), [
        v for v in row if isinstance(v, float)
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
