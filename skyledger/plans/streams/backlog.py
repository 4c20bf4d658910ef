"""Helpers for running a streaming job over a stored topic, with sinks and checkpoints in a temporary workspace."""

import uuid
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import SparkSession

from skyledger.folders import create_temp_dir
from skyledger.session import is_local
from skyledger.sinks.base import Table
from skyledger.sinks.folder_tables import CatalogTable, FolderTable
from skyledger.sinks.jdbc import DEFAULT_WRITERS, JdbcTable
from skyledger.sizing import choose_num_tasks
from skyledger.sources.replay import DailyReplay
from skyledger.sources.tables import get_json_partitions, read_table, table_path
from skyledger.sources.topics import FolderTopic, Topic
from skyledger.streaming.runtime import Job, RunSettings

# Spark config key: JDBC URL of the database in which plans create their SQL tables.
JDBC_URL_SETTING = "spark.skyledger.jdbc.url"
# Spark config key: number of tasks that write the main measures table.
WRITERS_SETTING = "spark.skyledger.writers"
# A streaming task holds its groups both before and after merging with state, and sorts its rows for the sink.
_STREAM_WEIGHT = 1.5


class Backlog:
    """Expose the stored table ``name`` as the input topic for a single streaming run."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str):
        self.spark = spark
        self.workspace = create_temp_dir(spark, name)
        self.settings = RunSettings(str(self.workspace / "checkpoint"), interval=None)
        # Repartition only JSON, the one format that costs more to parse than to shuffle.
        min_partitions = get_json_partitions(spark) if name == "json_messages" else None
        self.topic = FolderTopic(
            table_path(data_dir, name), min_partitions=min_partitions
        )
        self._data_dir = data_dir
        self._name = name

    def size_tasks(self, weight: float) -> None:
        """Size the input and state partitions for an aggregation that processes the whole backlog in one batch."""
        if num_tasks := choose_num_tasks(
            read_table(self.spark, self._data_dir, self._name), weight * _STREAM_WEIGHT
        ):
            self.topic = replace(self.topic, min_partitions=num_tasks)
            self.settings = replace(self.settings, state_partitions=num_tasks)

    def output_topic(self) -> FolderTopic:
        return FolderTopic(str((self.workspace / "topic").create()))

    def table(self, name: str) -> FolderTable:
        return FolderTable(self.spark, self.workspace / name)

    def sql_table(self, name: str, num_writers: int | None = None) -> Table:
        """Return a new JDBC table if a URL is set, else a catalog table (where None means one writer per task)."""
        if self.spark.conf.get(JDBC_URL_SETTING, None):
            return self.database_table(name, num_writers or DEFAULT_WRITERS)
        return CatalogTable(
            self.spark,
            _make_unique_name(name),
            self.workspace / name,
            writers=num_writers,
        )

    def database_table(
        self, name: str, num_writers: int = DEFAULT_WRITERS
    ) -> JdbcTable:
        """Return a new table in the configured database, falling back to embedded Derby in local mode."""
        url = self.spark.conf.get(JDBC_URL_SETTING, None) or self._embedded_database()
        return JdbcTable(self.spark, url, _make_unique_name(name), num_writers)

    def run_by_day(self, start_job: Callable[[Topic, RunSettings], Job]) -> None:
        """Run a job with one micro-batch per UTC arrival date, in date order."""
        replay = DailyReplay(read_table(self.spark, self._data_dir, self._name))
        with start_job(
            replay.topic, RunSettings(self.settings.checkpoint, interval="0 seconds")
        ) as job:
            for _ in replay.release():
                job.catch_up()

    def _embedded_database(self) -> str:
        if not is_local(self.spark) or self.spark.sparkContext.master.startswith(
            "local-cluster"
        ):
            raise ValueError(
                f"set {JDBC_URL_SETTING}: executors cannot reach a database embedded in this process"
            )
        local_dir = str(self.workspace).removeprefix("file:")
        self.spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.file", f"{local_dir}/derby.log"
        )
        return f"jdbc:derby:{local_dir}/database;create=true"


def _make_unique_name(name: str) -> str:
    return f"{name}_{uuid.uuid4().hex[:12]}"
