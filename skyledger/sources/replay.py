"""Replay stored messages into a file-based topic to backfill history in controlled steps."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame

from skyledger.folders import create_temp_dir
from skyledger.functions.clock import timestamp_to_utc_date
from skyledger.sources.topics import FolderTopic


class Replay:
    """Publishes messages to :attr:`topic`, one value of ``step`` at a time.

    The messages are read once and staged, partitioned by step. Each step is published with a single atomic rename,
    so a running stream picks up all of its files in the same micro-batch.
    """

    def __init__(
        self, messages: DataFrame, step: Column, min_partitions: int | None = None
    ):
        temp_dir = create_temp_dir(messages.sparkSession, "replay")
        self._held = temp_dir / "held"
        self._released = (temp_dir / "topic").create()
        messages.withColumn("step", step).write.partitionBy("step").parquet(
            str(self._held)
        )
        self.topic = FolderTopic(str(self._released), min_partitions=min_partitions)

    def release_step(self, step: str) -> None:
        """Publish the messages for one step, if there are any."""
        if (step_dir := self._held / f"step={step}").exists():
            step_dir.rename(self._released / step)

    def release(self) -> Iterator[str]:
        """Publish the steps in name order, yielding each one after it is published."""
        for name in self._held.children("step="):
            step = name.partition("=")[2]
            self.release_step(step)
            yield step


class DailyReplay(Replay):
    """Publishes messages one UTC date of ``arrived_at`` at a time."""

    def __init__(self, messages: DataFrame, min_partitions: int | None = None):
        super().__init__(messages, timestamp_to_utc_date("arrived_at"), min_partitions)
