"""Rate-limited topic consumption using per-partition offset ranges.

The Kafka connector supports this natively. Spark's file source only reads whole files, so a folder topic uses two
queries. The planning query reads just the partitions and offsets of new files, splits them into ranges, and writes
one small file per batch. The consumer query picks up one such file per trigger and reads the messages in the ranges
assigned to its batch number. Spark schedules and checkpoints both. Messages are neither sorted nor copied, and the
result does not depend on file modification times.
"""

from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.folders import HadoopPath
from skyledger.operators.offsets import OFFSET_RANGE_SCHEMA, offset_ranges
from skyledger.sinks.commits import draft_in
from skyledger.sources.topics import FolderTopic, Topic
from skyledger.streaming.runtime import (
    MicroBatch,
    Job,
    RunSettings,
    start_foreach_batch,
)

# Marker file in each range set, holding the first batch number of the next set.
_NEXT_BATCH_MARKER = "_next_batch"

Transform = Callable[[DataFrame], DataFrame]


def start_consumer(
    spark: SparkSession,
    source: Topic,
    schema: str,
    handler: Callable[[MicroBatch], None],
    settings: RunSettings,
    transform: Transform = lambda messages: messages,
) -> Job:
    """Call ``handler`` for each micro-batch of a topic, after applying the stateless ``transform``.

    Each batch has at most ``settings.limit`` messages, and batches follow offset order within each partition.
    For a folder topic, the limit cannot be enabled or disabled on an existing checkpoint. If its value changes, the
    new limit applies only to newly discovered files.
    """
    checkpoint = HadoopPath(spark, settings.checkpoint)
    use_ranges = settings.limit is not None and isinstance(source, FolderTopic)
    if (checkpoint / ("offsets" if use_ranges else "ranges")).exists():
        raise ValueError(
            f"{checkpoint} was started {'without' if use_ranges else 'with'} a limit and must go on so"
        )
    if not use_ranges:
        return start_foreach_batch(
            transform(source.read(spark, schema, settings.limit)), handler, settings
        )

    ranges_dir, set_index = (checkpoint / "ranges").create(), 0

    def plan_ranges(batch: MicroBatch) -> None:
        _store_offset_ranges(batch, ranges_dir, settings.limit)

    def consume_ranges(batch: MicroBatch) -> None:
        nonlocal set_index
        set_index = find_range_set_index(ranges_dir, batch.number, set_index)
        ranges = spark.read.schema(OFFSET_RANGE_SCHEMA).parquet(
            str(ranges_dir / str(set_index) / f"batch_no={batch.number}")
        )
        handler(
            MicroBatch(
                transform(source.read_ranges(ranges, schema)), batch.number, batch.token
            )
        )

    planning_job = start_foreach_batch(
        source.read_places(spark, schema), plan_ranges, settings.for_stage("planning")
    )
    if settings.interval is None:
        planning_job.wait()
    plan_df = (
        spark.readStream.schema(OFFSET_RANGE_SCHEMA)
        .options(recursiveFileLookup=True, maxFilesPerTrigger=1)
        .parquet(str(ranges_dir))
    )
    return planning_job.along_with(
        lambda: start_foreach_batch(
            plan_df, consume_ranges, settings.for_stage("taking")
        )
    )


def find_range_set_index(
    ranges_dir: HadoopPath, batch_no: int, start_index: int = 0
) -> int:
    """Return the index of the stored range set that contains ``batch_no``, searching from ``start_index``.

    Avoids directory listings. A running job checks one or two sets, and a restarted job uses exponential search.
    """

    def is_at_or_past_batch(index: int) -> bool:
        marker_path = ranges_dir / str(index) / _NEXT_BATCH_MARKER
        return not marker_path.exists() or int(marker_path.read_text()) > batch_no

    low = high = start_index
    while not is_at_or_past_batch(high):
        low, high = high + 1, 2 * high - start_index + 1
    return bisect_left(range(high), True, low, key=is_at_or_past_batch)


def _store_offset_ranges(batch: MicroBatch, ranges_dir: HadoopPath, limit: int) -> None:
    """Idempotently write the offset ranges of new messages, continuing the previous set's batch numbering."""
    target_dir = ranges_dir / str(batch.number)
    if target_dir.exists():
        return
    first_batch_no = (
        int((ranges_dir / str(batch.number - 1) / _NEXT_BATCH_MARKER).read_text())
        if batch.number
        else 0
    )
    with draft_in(ranges_dir) as staging_dir, offset_ranges(
        batch.rows, limit
    ) as ranges:
        numbered_df = ranges.withColumn(
            "batch_no", col("batch_no") + first_batch_no
        ).repartition("batch_no")
        numbered_df.write.option("maxRecordsPerFile", 0).partitionBy(
            "batch_no"
        ).parquet(str(staging_dir))
        (staging_dir / _NEXT_BATCH_MARKER).write_text(
            str(first_batch_no + len(staging_dir.children("batch_no=")))
        )
        staging_dir.rename(target_dir)
