"""Apply Arrow and NumPy functions to a DataFrame in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sectionminer.llm.arrays import lengths_to_offsets
from sectionminer.llm.documents import temp_column_name
from sectionminer.runtime import apply_default_settings

# Row and text-size limits per slice. The byte limit is approximate, and a single longer text may exceed it.
SLICE_ROWS = 1024
SLICE_BYTES = 1024 * 1024


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the byte size of Arrow batches sent to Python. Spark's row limit alone is too high for documents."""
    apply_default_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})


def iter_slices(
    columns: Sequence[pa.Array], max_size: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield row slices of the columns, sized by the string or list lengths in the first column."""
    is_list = isinstance(columns[0], pa.ListArray | pa.LargeListArray)
    lengths = (
        pc.list_value_length(columns[0]) if is_list else pc.binary_length(columns[0])
    )
    offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())
    start = 0
    while start < len(lengths):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + SLICE_ROWS)
        yield [column[start:stop] for column in columns]
        start = stop


def with_computed_columns(
    df: DataFrame,
    function: Callable[..., Iterable],
    inputs: Sequence[Column],
    schema: str,
    max_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``function`` to slices of ``inputs``, one output row per input row.

    Existing columns with the same names are replaced. Only ``inputs`` are sent to Python; the rest stay in the JVM.
    """
    limit_arrow_batch_bytes(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute(*columns: pa.Array) -> pa.Array:
        batches = [
            to_record_batch(function(*arrays), arrow_schema)
            for arrays in iter_slices(columns, max_size)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so that Catalyst does not duplicate the call in every filter on its output.
    compute_udf = arrow_udf(compute, spark_schema).asNondeterministic()
    struct_column = temp_column_name()
    output_columns = {name: col(struct_column)[name] for name in spark_schema.names}
    return (
        df.withColumn(struct_column, compute_udf(*inputs))
        .withColumns(output_columns)
        .drop(struct_column)
    )


def map_slices(
    df: DataFrame, function: Callable[..., Iterable], schema: str
) -> DataFrame:
    """Apply ``function`` to the columns of each slice. It returns output columns with any number of rows."""
    limit_arrow_batch_bytes(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for arrays in iter_slices(batch.columns):
                yield to_record_batch(function(*arrays), arrow_schema)

    return df.mapInArrow(compute, schema)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Iterable, arrow_schema: pa.Schema) -> pa.RecordBatch:
    """Convert Arrow arrays, NumPy arrays or lists to a record batch with the given schema."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=arrow_schema)
