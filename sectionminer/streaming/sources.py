"""Streaming file sources that monitor a directory recursively. Files must be complete when they appear."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.streaming import DataStreamReader

from sectionminer.sources.dumps import PAGE_TAG, split_page_records

_PARENT_FOLDER_PATTERN = r"/(?:origin=)?([^/]+)/[^/]+\z"


def stream_table(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read Parquet files as a stream."""
    return _create_stream_reader(spark, files_per_batch).schema(schema).parquet(folder)


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read text files as a stream with one ``raw_line`` row per line."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .text(folder, lineSep="\n")
        .toDF("raw_line")
    )


def stream_page_records(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read dump files as a stream of ``page_xml`` records, taking ``origin`` from each file's parent directory."""
    chunks_df = _create_stream_reader(spark, files_per_batch).text(
        folder, lineSep=f"</{PAGE_TAG}>"
    )
    origin = regexp_extract("_metadata.file_path", _PARENT_FOLDER_PATTERN, 1)
    return split_page_records(chunks_df.select(origin.alias("origin"), "value"))


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", "true")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
