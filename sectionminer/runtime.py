"""Spark runtime utilities: session setup, shared storage, reliable checkpoints and size-checked broadcasts."""

import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    broadcast,
    coalesce,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_COMPACT_PARTITION_BYTES = 8 * 1024 * 1024
_SALT_BUCKETS = 16

# Spark's UnsafeRow format uses one word per value, plus the variable-length data of strings and arrays.
_WORD_BYTES = 8

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs reuse the same generated code, so enlarge the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_TUNING_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The jobs explode compact rows, so even a small file or partition justifies its own task.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # When one side's partitions are small at runtime, a shuffled hash join avoids sorting on string or array keys.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

T = TypeVar("T")


def build_session(
    app_name: str = "sectionminer", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Configure the master and resources via ``spark-submit`` or ``settings``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    apply_default_settings(spark, _TUNING_SETTINGS)
    return spark


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings not already configured by the cluster or the user, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="sectionminer-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_unique_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/sectionminer/{name}-{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to use idle cores, and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def get_task_count(df: DataFrame) -> int:
    """Return the task count for expensive work on a scan or checkpoint: one per partition, at least one per core."""
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan or checkpoint to one partition per core, unless it already has at least that many."""
    n_tasks = get_task_count(df)
    return df if df.rdd.getNumPartitions() == n_tasks else df.repartition(n_tasks)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and delete its upstream shuffle files without waiting for garbage collection."""
    checkpointed_df = checkpoint(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def coalesce_by_size(df: DataFrame) -> DataFrame:
    """Coalesce a checkpointed DataFrame based on its estimated size, but not below one partition per core.

    The shuffle partition count is tuned for a job's largest table. Shuffling a small table with the same N partitions
    would transfer N * N nearly empty blocks.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if get_task_count(df) == n_cores:
        return df
    return df.coalesce(
        max(
            n_cores,
            _estimate_size_bytes(df.coalesce(n_cores)) // _COMPACT_PARTITION_BYTES,
        )
    )


def with_unique_ids(df: DataFrame, name: str) -> DataFrame:
    """Add a unique ID column. The result is checkpointed so that IDs stay stable across task retries."""
    return checkpoint(df.withColumn(name, monotonically_increasing_id()))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if its estimated size is at most ``BROADCAST_LIMIT_BYTES``.

    A larger DataFrame is returned unchanged: joins with it shuffle, and adaptive query execution (AQE) handles skew.
    Estimating the size scans ``df`` once, so pass a checkpoint or a stored table.
    """
    return broadcast(df) if _estimate_size_bytes(df) <= BROADCAST_LIMIT_BYTES else df


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and broadcast it if small, for joining to a larger, possibly skewed table.

    The checkpoint also matters when ``df`` is too large to broadcast. AQE does not split skewed partitions when the
    other side of the join is an aggregation on the join key, but it does once that side is materialized.
    """
    return broadcast_if_small(checkpoint(df))


class SaltedLookup:
    """A lookup table for skewed joins that AQE cannot optimize, such as chained joins.

    A small table is broadcast. Otherwise it is replicated once per salt bucket, and the other side is salted to spread
    each join key across the buckets. Every join shuffles all replicas, so avoid this for tables that grow with the data.
    """

    def __init__(self, df: DataFrame, key: Sequence[str]):
        self._rows, self._key = checkpoint(df), list(key)
        self._is_small = _estimate_size_bytes(self._rows) <= BROADCAST_LIMIT_BYTES

    def join(
        self, df: DataFrame, how: str = "inner", needed: Column | None = None
    ) -> DataFrame:
        """Join ``df`` to the lookup table with an ``inner`` or ``left`` join.

        ``needed`` filters the lookup table before replication, so it must keep every row that can match.
        It is ignored when the table is broadcast.
        """
        if self._is_small:
            return df.join(broadcast(self._rows), self._key, how)
        lookup_df = self._rows if needed is None else self._rows.filter(needed)
        replicated_df = lookup_df.withColumn(
            "salt", explode(sequence(lit(0), lit(_SALT_BUCKETS - 1)))
        )
        # Null join keys never match, so those rows can be spread across all partitions.
        row_hash = F.hash(*df.columns)
        has_null_key = array_contains(array(*map(isnull, self._key)), True)
        salt = when(has_null_key, row_hash).otherwise(
            pmod(row_hash, lit(_SALT_BUCKETS))
        )
        return (
            df.withColumn("salt", salt)
            .join(replicated_df, [*self._key, "salt"], how)
            .drop("salt")
        )


def _estimate_size_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(_estimate_value_bytes(struct("*"), df.schema))).first()[0] or 0


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    word_bytes = lit(_WORD_BYTES).cast("bigint")
    if isinstance(data_type, StringType):
        content_bytes = octet_length(value)
    elif isinstance(data_type, ArrayType):
        content_bytes = aggregate(
            value,
            word_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, StructType):
        content_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    else:
        return word_bytes
    return word_bytes + coalesce(content_bytes, lit(0))
