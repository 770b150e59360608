"""Replay a stored table through a streaming job in arrival order, for backfills or testing."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx

from sectionminer.runtime import get_task_count
from sectionminer.sources.dumps import write_page_dumps
from sectionminer.sources.tables import write_table
from sectionminer.sources.text import write_raw_lines
from sectionminer.streaming.job import StreamJob
from sectionminer.streaming.sources import (
    stream_lines,
    stream_page_records,
    stream_table,
)

DEFAULT_N_BATCHES = 3


class FileFormat(NamedTuple):
    """The batch writer (``land``) and streaming reader (``stream``) for a file format."""

    land: Callable[[DataFrame, str], None]
    stream: Callable[[SparkSession, str], DataFrame]


def _write_page_dumps(records: DataFrame, path: str) -> None:
    """Repartition and write page dumps. A batch often spans few partitions, which would limit parallel compression."""
    write_page_dumps(records.repartition(get_task_count(records), "record_no"), path)


LINE_FORMAT = FileFormat(write_raw_lines, stream_lines)
DUMP_FORMAT = FileFormat(_write_page_dumps, stream_page_records)


def create_parquet_format(schema: str) -> FileFormat:
    """Return a Parquet file format with the given schema."""
    return FileFormat(write_table, partial(stream_table, schema=schema))


def split_by_arrival(
    df: DataFrame, arrival_col: Column, n_batches: int
) -> list[DataFrame]:
    """Split rows into consecutive batches of similar size by ``arrival_col``, which must be numeric and non-null."""
    boundaries = df.agg(
        percentile_approx(
            arrival_col, [i / n_batches for i in range(1, n_batches)], 100
        )
    ).first()[0]
    batches = []
    for boundary in boundaries or [0] * (n_batches - 1):
        batches.append(df.filter(arrival_col <= boundary))
        df = df.filter(arrival_col > boundary)
    return [*batches, df]


def replay(
    job: StreamJob,
    df: DataFrame,
    arrival_col: Column,
    file_format: FileFormat,
    n_batches: int = DEFAULT_N_BATCHES,
) -> DataFrame:
    """Write all rows to ``<job output>/landing`` in consecutive batches, process them and return the job's result.

    Each write becomes one micro-batch. The job stops after each batch and resumes from its checkpoint for the next.
    """
    landing_dir = f"{job.output}/landing"
    for batch_no, batch_df in enumerate(split_by_arrival(df, arrival_col, n_batches)):
        file_format.land(batch_df, f"{landing_dir}/delivery-{batch_no}")
        job.catch_up(file_format.stream(job.spark, landing_dir))
    return job.result()
