"""Readers and writers for Snappy-compressed Parquet tables, optionally partitioned by site."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from sectionminer import schemas
from sectionminer.sources.files import list_names

_SITE_FOLDER_PREFIX = "origin="
_SITE_TABLE_SUFFIX = ".parquet"

# Article tables produced by other tools may use the dump field names for these columns.
DUMP_COLUMN_NAMES = {"page_id": "id", "edited_at": "timestamp"}


def create_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a writer that fails on an existing path and writes ``_SUCCESS``, regardless of cluster defaults."""
    return rows.write.mode("errorifexists").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table. If a schema is given, all columns follow its order, including the ``origin`` partition column."""
    if schema is None:
        return spark.read.parquet(path)
    read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = spark.read.schema(read_schema).parquet(path)
    return (
        rows if rows.columns == read_schema.names else rows.select(*read_schema.names)
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.createDataFrame([], schema).limit(0)


def write_table(rows: DataFrame, path: str) -> None:
    """Write a new table."""
    create_writer(rows).parquet(path, compression="snappy")


def materialize_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new table and read it back, so that downstream steps do not recompute it."""
    write_table(rows, path)
    return read_table(rows.sparkSession, path, rows.schema)


def materialize_site_tables(rows: DataFrame, path: str) -> DataFrame:
    """Write a table partitioned by ``origin`` in a single pass and read all partitions back."""
    create_writer(rows).partitionBy("origin").parquet(path, compression="snappy")
    return read_table(rows.sparkSession, path, rows.schema)


def list_site_partitions(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each site to its ``origin=<site>`` partition directory under ``path``."""
    return {
        unquote(name.removeprefix(_SITE_FOLDER_PREFIX)): f"{path}/{name}"
        for name in list_names(spark, path)
        if name.startswith(_SITE_FOLDER_PREFIX)
    }


def list_article_tables(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each site to its ``<site>.parquet`` table or ``origin=<site>`` partition under ``path``."""
    names = [
        name for name in list_names(spark, path) if name.endswith(_SITE_TABLE_SUFFIX)
    ]
    return {
        name.removesuffix(_SITE_TABLE_SUFFIX): f"{path}/{name}" for name in names
    } | list_site_partitions(spark, path)


def read_site_articles(spark: SparkSession, path: str) -> DataFrame:
    """Read one site's articles, accepting schema or dump column names. Raise ``ValueError`` if a column is missing."""
    df, columns = read_table(spark, path), []
    for field in StructType.fromDDL(schemas.SITE_ARTICLES):
        accepted_names = list(
            dict.fromkeys([field.name, DUMP_COLUMN_NAMES.get(field.name, field.name)])
        )
        matching_names = [name for name in accepted_names if name in df.columns]
        if not matching_names:
            raise ValueError(
                f"The article table {path} lacks the column {' or '.join(accepted_names)}."
            )
        columns.append(
            col(matching_names[0]).try_cast(field.dataType).alias(field.name)
        )
    return df.select(*columns)
