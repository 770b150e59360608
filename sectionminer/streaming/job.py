"""Base class for streaming jobs: checkpointing, RocksDB state, and processing-time or available-now triggers."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sectionminer.runtime import checkpoint, is_local, apply_default_settings
from sectionminer.sources.tables import create_empty_df

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A cluster may start with few executors and scale up later.
_MIN_CLUSTER_PARTITIONS = 200

# Starting a job temporarily changes the session config, so starts must be serialized.
_QUERY_START_LOCK = Lock()


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints under ``output`` and resumes from them on restart.

    Late rows must not be dropped, so jobs set no watermark and state is never evicted. State is stored in RocksDB on
    the executors' local disks and is restored from the checkpoint when an executor is lost.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed micro-batch."""

    @abstractmethod
    def _sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, ready to start, keyed by checkpoint name."""

    def start(
        self, stream_df: DataFrame, interval: str | None = "1 minute"
    ) -> list[StreamingQuery]:
        """Start the queries, triggering every ``interval``. If it is None, they process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _QUERY_START_LOCK, _apply_state_store_defaults(self.spark):
            return [
                sink.option("checkpointLocation", f"{self.output}/progress/{name}")
                .trigger(**trigger)
                .start()
                for name, sink in self._sinks(stream_df).items()
            ]

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(stream_df, interval=None)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _each_batch(
        self, updates_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Return a ``foreachBatch`` sink that calls ``write_batch`` with the new or updated rows and the batch ID.

        Delivery is at-least-once, so the same batch ID may be passed more than once.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # State is only committed when the batch is evaluated, so materialize it once, whatever ``write_batch``
            # does. The union rebinds it to the job's session, because the stream's session has AQE disabled.
            write_batch(
                create_empty_df(self.spark, batch_df.schema).union(
                    checkpoint(batch_df)
                ),
                batch_id,
            )

        return updates_df.writeStream.outputMode("update").foreachBatch(process_batch)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives.

    Streaming ``dropDuplicates`` shuffles all duplicates of a row to one task, whereas an aggregation combines them
    map-side. The aggregation emits every row in the current batch; a row is new if its min and max batch times match.
    """
    timestamped_df = stream_df.withColumn("batch_time", current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream_df.columns).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return flagged_df.filter("is_new").drop("is_new")


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies the config when it starts."""
    # The state partition count is fixed at the first start, and each partition costs a store and a file per batch.
    cores = spark.sparkContext.defaultParallelism
    partitions = cores if is_local(spark) else max(cores, _MIN_CLUSTER_PARTITIONS)
    applied_keys = apply_default_settings(
        spark,
        {**_STATE_STORE_DEFAULTS, "spark.sql.shuffle.partitions": str(partitions)},
    )
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
