"""Base class and helpers for streaming jobs: checkpoint and output locations, starting and resuming."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakeloom.session import is_local, temporary_settings, get_unset_defaults
from lakeloom.sources.datasets import AppendDataset

# State is unbounded without a watermark, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_START_LOCK = Lock()


class StreamJob(ABC):
    """Base streaming job. All state is stored under `root`, so a new instance on that root resumes from its checkpoint."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's transformation and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, *streams: DataFrame, **trigger_options) -> StreamingQuery:
        """Start or resume the query. `trigger_options` are passed to `DataStreamWriter.trigger` (default: `availableNow`)."""
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.root}/progress"
        )
        # A query copies the session config on start, so the original settings can be restored immediately.
        with _START_LOCK, temporary_settings(self.spark, _state_settings(self.spark)):
            return writer.trigger(**(trigger_options or {"availableNow": True})).start()


def _state_settings(spark: SparkSession) -> dict[str, str]:
    settings = get_unset_defaults(spark, _STATE_DEFAULTS)
    if is_local(spark):
        # Stateful partitions are never coalesced and each opens a RocksDB instance, so cap them at one per core.
        settings[_SHUFFLE_PARTITIONS] = str(
            min(
                int(spark.conf.get(_SHUFFLE_PARTITIONS)),
                spark.sparkContext.defaultParallelism,
            )
        )
    return settings


def store_stateful_batch(
    target: AppendDataset, batch_df: DataFrame, batch_id: int
) -> None:
    """Write a stateful operator's output idempotently. A replayed batch must still be executed to commit its state."""
    if not target.write(batch_df, batch_id):
        batch_df.write.format("noop").mode("append").save()


def foreach_deduplicated_batch(
    stream_df: DataFrame,
    target: AppendDataset,
    batch_handler: Callable[[DataFrame, int], None] | None = None,
) -> DataStreamWriter:
    """Deduplicate a stream into `target` and pass each batch's new rows to `batch_handler`.

    Previously seen rows are tracked in the state store, so the cost of a batch does not grow with the history.
    `dropDuplicates` would shuffle all copies of a row to one task; partial aggregation combines them first.
    `current_timestamp` is fixed per micro-batch, so a row is new if its min and max `_seen_at` are equal.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store_stateful_batch(
            target, batch_df.filter("_is_new").drop("_is_new"), batch_id
        )
        if batch_handler:
            batch_handler(target.written_by(batch_id), batch_id)

    return (
        stream_df.withColumn("_seen_at", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_seen_at") == F.max("_seen_at")).alias("_is_new"))
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )
