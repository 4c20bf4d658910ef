"""Start, monitor and stop the streaming queries that make up a job."""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import TimestampType

from skyledger.folders import HadoopPath
from skyledger.session import fallback_settings, is_local, overriding_settings
from skyledger.sinks.base import Table

_SPARK_STREAMING = "org.apache.spark.sql.execution.streaming"
# Without a watermark, state is unbounded, so keep it on disk in RocksDB and checkpoint only the changelog.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_SPARK_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On mounted filesystems, the default checkpoint file manager spawns a shell process for every rename.
_MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_SPARK_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
# Each open state store holds an off-heap write buffer. When no batch follows, unload the stores to free that memory.
_UNLOAD_ON_COMMIT_CONF = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_POLL_SECONDS = 0.05


@dataclass(frozen=True)
class RunSettings:
    """Runtime settings for a streaming job.

    A job restarted with the same ``checkpoint`` resumes where it stopped. ``interval`` is the trigger interval;
    with None the job processes all available input and terminates. ``limit`` caps the messages per micro-batch.
    ``state_partitions`` cannot change after a stateful job's first run; None uses the session's shuffle partitions.
    """

    checkpoint: str
    interval: str | None = "1 second"
    limit: int | None = None
    state_partitions: int | None = None

    def __post_init__(self):
        if self.limit is not None and self.limit < 1:
            raise ValueError(f"the limit must be positive, not {self.limit}")

    def once(self) -> "RunSettings":
        return replace(self, interval=None)

    def for_stage(self, name: str) -> "RunSettings":
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


class Job:
    """Streaming queries that run and stop together, ordered upstream first. As a context manager, it stops on exit."""

    def __init__(self, *queries: StreamingQuery):
        self.queries = list(queries)

    def __enter__(self) -> "Job":
        return self

    def __exit__(self, *_) -> None:
        self.stop()

    def along_with(self, start_job: Callable[[], "Job"]) -> "Job":
        """Start more queries as part of this job. If that fails, stop the ones already running."""
        try:
            self.queries += start_job().queries
        except BaseException:
            self.stop()
            raise
        return self

    def catch_up(self) -> None:
        """Block until all currently available input has been processed."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(self, stop_requested: Callable[[], bool] = lambda: False) -> None:
        """Block until all queries terminate, one fails or a stop is requested; then stop the rest."""
        with self:
            while not stop_requested():
                active_queries = [query for query in self.queries if query.isActive]
                for query in self.queries:
                    if error := query.exception():
                        raise error
                if not active_queries:
                    return
                active_queries[0].awaitTermination(_POLL_SECONDS)

    def stop(self) -> None:
        """Stop each query gracefully, waiting for its in-flight micro-batch to finish."""
        for query in self.queries:
            last_batch = _get_last_batch(query)
            while _is_processing_batch(query) and _get_last_batch(query) == last_batch:
                time.sleep(_POLL_SECONDS)
            query.stop()


def _is_processing_batch(query: StreamingQuery) -> bool:
    status = query.status
    return query.isActive and status["isTriggerActive"] and status["isDataAvailable"]


def _get_last_batch(query: StreamingQuery) -> tuple | None:
    progress = query.lastProgress
    return (progress.batchId, progress.timestamp) if progress else None


def start_writer(
    spark: SparkSession, writer: DataStreamWriter, settings: RunSettings
) -> Job:
    """Start a configured stream writer with the checkpoint and trigger from ``settings``."""
    trigger = (
        {"availableNow": True}
        if settings.interval is None
        else {"processingTime": settings.interval}
    )
    defaults = dict(_ROCKSDB_STATE_CONF)
    if is_local(spark):
        # The core count is fixed in local mode, whereas a cluster may start with only a fraction of its executors.
        defaults[_SHUFFLE_PARTITIONS_KEY] = str(spark.sparkContext.defaultParallelism)
    if HadoopPath(spark, settings.checkpoint).scheme == "file":
        defaults |= _MOUNTED_CHECKPOINT_CONF
    is_single_batch = settings.interval is None and settings.limit is None
    if (
        is_single_batch
        and (settings.state_partitions or 0) > spark.sparkContext.defaultParallelism
    ):
        defaults |= _UNLOAD_ON_COMMIT_CONF
    overrides = (
        {_SHUFFLE_PARTITIONS_KEY: str(settings.state_partitions)}
        if settings.state_partitions
        else {}
    )
    with fallback_settings(spark, defaults), overriding_settings(spark, overrides):
        return Job(
            writer.option("checkpointLocation", settings.checkpoint)
            .trigger(**trigger)
            .start()
        )


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch. ``token`` is its idempotency key: stable across retries and distinct between checkpoints."""

    rows: DataFrame
    number: int
    token: str


def start_foreach_batch(
    df: DataFrame,
    handler: Callable[[MicroBatch], None],
    settings: RunSettings,
    output_mode: str = "append",
) -> Job:
    """Call ``handler`` for each micro-batch of a stream. An exception in the handler fails the batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(MicroBatch(batch_df, batch_id, f"{query_id}-{batch_id}"))

    return start_writer(
        df.sparkSession,
        df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        settings,
    )


def start_append_sink(
    df: DataFrame, target: Table, settings: RunSettings, output_mode: str = "append"
) -> Job:
    """Append to ``target`` the rows that each micro-batch emits in the given output mode."""
    target.create(df.schema)
    return start_foreach_batch(
        df, lambda batch: target.write(batch.rows, batch.token), settings, output_mode
    )


def start_upsert_sink(
    df: DataFrame,
    target: Table,
    settings: RunSettings,
    keys: Sequence[str],
    hidden_columns: Sequence[str] = (),
) -> Job:
    """Keep ``target`` in sync with a streaming aggregation by upserting the groups that each micro-batch changes."""
    time_key = next(
        (key for key in keys if df.schema[key].dataType == TimestampType()), None
    )
    target.create(df.schema, keys, hidden_columns, time_key)
    return start_foreach_batch(
        df, lambda batch: target.write(batch.rows, batch.token), settings, "update"
    )
