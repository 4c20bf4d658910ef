"""Hadoop file system paths, and temporary storage in the cluster's shared directory."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from skyledger.session import fallback_settings, is_local, get_shuffle_partitions

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Without this, each task sorts its rows by bucket, even if they all belong to the same one.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


class HadoopPath:
    """A file or directory, accessed through the Hadoop file system for its URI scheme."""

    def __init__(self, spark: SparkSession, path: str | HadoopPath):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, child: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{child}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> HadoopPath:
        return HadoopPath(self.spark, self.path.rpartition("/")[0])

    @property
    def _handle(self):
        return _get_hadoop_path_class(self.spark.sparkContext)(self.path)

    @property
    def _fs(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def scheme(self) -> str:
        return self._fs.getUri().getScheme()

    @property
    def qualified(self) -> str:
        """The fully qualified path, with scheme and authority, which resolves the same way on every node."""
        return self._fs.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._handle)

    def is_file(self) -> bool:
        return self._fs.isFile(self._handle)

    def children(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            path.rpartition("/")[2]
            for path in self._paths_of(self._fs.listStatus(self._handle))
        )
        return sorted(name for name in names if name.startswith(prefix))

    def find(self, *patterns: str) -> list[list[str]]:
        """Match one glob pattern per directory level and return the sorted relative paths as lists of components."""
        glob_path = HadoopPath(
            self.spark, "/".join([escape_glob(self.path), *patterns])
        )
        return sorted(
            path.split("/")[-len(patterns) :]
            for path in self._paths_of(self._fs.globStatus(glob_path._handle))
        )

    def _paths_of(self, statuses) -> list[str]:
        # Fetch the paths from the JVM as a single string to avoid three Py4J round trips per path.
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        return jvm.scala.Predef.genericWrapArray(paths).mkString("\n").splitlines()

    def create(self) -> HadoopPath:
        if not self._fs.mkdirs(self._handle):
            raise OSError(f"cannot create {self}")
        return self

    def rename(self, target: HadoopPath) -> None:
        """Rename this path to ``target``, which must not exist."""
        if target.exists() or not self._fs.rename(self._handle, target._handle):
            raise OSError(f"cannot rename {self} to {target}")

    def remove(self) -> None:
        """Delete this directory recursively. Use only on directories that the caller created."""
        self._fs.delete(self._handle, True)

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._handle)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_path = HadoopPath(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        stream = temp_path._fs.create(temp_path._handle, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.rename(self)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark and Hadoop treat the path literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


@cache
def _get_hadoop_path_class(context):
    return context._jvm.org.apache.hadoop.fs.Path


@cache
def _get_local_shared_dir() -> str:
    path = tempfile.mkdtemp(prefix="skyledger-")
    atexit.register(shutil.rmtree, path, ignore_errors=True)
    return f"file:{path}"


def get_shared_dir(spark: SparkSession) -> HadoopPath:
    """The folder that all executors see: ``spark.checkpoint.dir``, or a temporary one on a single machine."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return HadoopPath(spark, checkpoint_dir)
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return HadoopPath(spark, _get_local_shared_dir())


def create_temp_dir(spark: SparkSession, label: str) -> HadoopPath:
    """Create an empty subdirectory of the shared directory. It is deleted when the application exits."""
    workspace = HadoopPath(
        spark, (get_shared_dir(spark) / f"{label}-{uuid.uuid4().hex}").qualified
    ).create()
    workspace._fs.deleteOnExit(workspace._handle)
    return workspace


def quoted(column: str) -> str:
    """Quote a column name so that it can contain dots and backticks."""
    return "`" + column.replace("`", "``") + "`"


def materialize(rows: DataFrame, split_by: Sequence[str] = ()) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing them to the shared directory, where they survive executor loss.

    Unlike a checkpoint, the files give the optimizer accurate size statistics and allow column pruning and
    partition pruning on ``split_by``.
    """
    return _store(rows, create_temp_dir(rows.sparkSession, "step"), split_by)


def materialize_by_task(rows: DataFrame, name: str) -> DataFrame:
    """Like :func:`materialize`, but add the partition id of the task that wrote each row as column ``name``.

    The files are bucketed by that column, so a join on it shuffles only the other side. No catalog entry remains.
    """
    spark = rows.sparkSession
    table_name = f"step_{uuid.uuid4().hex}"
    num_tasks = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    num_buckets = min(
        num_tasks, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    writer = rows.withColumn(name, spark_partition_id()).write.bucketBy(
        num_buckets, name
    )
    with fallback_settings(spark, _CONCURRENT_WRITERS_CONF):
        writer.saveAsTable(
            table_name, "parquet", path=str(create_temp_dir(spark, "step") / table_name)
        )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def _store(
    rows: DataFrame, workspace: HadoopPath, split_by: Sequence[str] = ()
) -> DataFrame:
    target = str(workspace / uuid.uuid4().hex)
    rows.write.partitionBy(*split_by).parquet(target)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(target)
        .select(*map(quoted, rows.columns))
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function for intermediate results, which are deleted when the context exits.

    Within the context, each step's shuffle files are cleaned up as soon as its result is written.
    """
    workspace = create_temp_dir(spark, "scratch")
    try:
        with fallback_settings(spark, _SHUFFLE_CLEANUP_CONF):
            yield lambda rows: _store(rows, workspace)
    finally:
        workspace.remove()


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
