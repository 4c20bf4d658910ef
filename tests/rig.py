"""Test harness for running a streaming job incrementally, with restarts and batch replays."""

import time

import pyarrow.parquet as pq

from skyledger.sinks.folder_tables import FolderTable
from skyledger.sources.topics import FolderTopic
from skyledger.streaming.runtime import RunSettings
from tests.feed import make_arrow_table


class StreamingHarness:
    """Provides folder-backed topics, tables and a checkpoint location for a streaming job under test."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        (folder / "input").mkdir()
        self.topic = FolderTopic(str(folder / "input"))
        self.output = FolderTopic(str(folder / "output"))
        self.settings = RunSettings(str(folder / "checkpoint"), interval=None)

    def table(self, name: str) -> FolderTable:
        return FolderTable(self.spark, str(self.folder / name))

    def send(self, messages: list[dict], table_name: str = "avro_messages") -> None:
        staging_path = self.folder / "draft.parquet"
        pq.write_table(make_arrow_table(table_name, messages), staging_path)
        staging_path.rename(self.folder / "input" / f"{time.time_ns()}.parquet")

    def forget_last_batch(self) -> None:
        """Make each query replay its last batch, simulating a crash between the write and the checkpoint commit."""
        for commits_dir in (self.folder / "checkpoint").rglob("commits"):
            last_batch_id = max(
                int(entry.name)
                for entry in commits_dir.iterdir()
                if entry.name.isdigit()
            )
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def run_in_parts(
        self, start_job, batches, table_name: str = "avro_messages"
    ) -> None:
        """Restart the job for each input batch, replay the first batch, and restart once more with no new data."""
        for index, batch in enumerate(batches):
            self.send(batch, table_name)
            start_job().wait()
            if index == 0:
                self.forget_last_batch()
        start_job().wait()
