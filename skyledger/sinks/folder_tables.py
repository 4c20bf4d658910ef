"""File-based sink tables for streaming jobs. They store only current rows, so a read is a plain scan."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, floor, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from skyledger.folders import HadoopPath, persisted, quoted
from skyledger.functions.clock import DAY
from skyledger.sinks.base import (
    DELETED_COLUMN,
    drain_batch,
    coalesce_to_writers,
    repartition_for_writers,
)
from skyledger.sinks.commits import (
    PARTITION,
    PartitionFolders,
    append_once,
    get_batch_folder,
    draft_in,
    list_written_partitions,
)
from skyledger.sinks.defined_folder import FILE_OPTIONS, SchemaFolder

_BUCKETS_WITHOUT_TIME = 16
_REMOVED_COLUMN = "is_taken_out"

# The rows removed from a table, and a callback that writes their replacements.
Revision = tuple[DataFrame, Callable[[DataFrame], None]]


@dataclass(frozen=True)
class Partitioning:
    """Partitions a keyed table by time key intervals of ``seconds`` and hash ``buckets`` of the first non-time key.

    An upsert rewrites every affected partition, so keep partitions small enough to copy within one trigger interval.
    The default is one partition per day for tables with a time key, and 16 buckets otherwise.
    """

    seconds: int = DAY
    buckets: int | None = None

    def __post_init__(self):
        if self.seconds < 1 or (self.buckets is not None and self.buckets < 1):
            raise ValueError("periods and buckets must be positive")

    def number(self, keys: Sequence[str], time_key: str | None) -> Column:
        """Return an expression for a row's partition ID. A null time key is treated as epoch second 0."""
        bucket_keys = [key for key in keys if key != time_key][:1]
        num_buckets = (
            (self.buckets or (1 if time_key else _BUCKETS_WITHOUT_TIME))
            if bucket_keys
            else 1
        )
        # Cast to string so the hash does not depend on the width of the key's numeric type.
        bucket = (
            pmod(xxhash64(col(*bucket_keys).cast("string")), lit(num_buckets))
            if num_buckets > 1
            else lit(0)
        )
        epoch_seconds = (
            coalesce(col(time_key).cast("long"), lit(0)) if time_key else lit(0)
        )
        return floor(epoch_seconds / self.seconds) * num_buckets + bucket


class FolderTable(SchemaFolder):
    """An append-only or keyed :class:`~skyledger.sinks.base.Table` backed by Parquet or JSON files.

    An append adds a directory named after its token. An upsert atomically rewrites the affected partitions without
    reading or writing any others. A keyed table supports one writer job at a time, which retains superseded partitions
    for ``keep_writes`` more commits to protect in-flight readers. ``writers`` is the number of write tasks per batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | HadoopPath,
        file_format: str = "parquet",
        writers: int | None = None,
        partitioning: Partitioning = Partitioning(),
        keep_writes: int = 30,
    ):
        super().__init__(spark, path, file_format)
        self.writers = writers
        self.keep_writes = keep_writes
        self._wanted_partitioning = partitioning

    @property
    def keys(self) -> list[str]:
        return self._definition["keys"]

    def create(
        self,
        schema: StructType,
        keys: Sequence[str] = (),
        hidden: Sequence[str] = (),
        time_key: str | None = None,
    ) -> None:
        partition_config = (
            {"time_key": time_key, "partitioning": asdict(self._wanted_partitioning)}
            if keys
            else {}
        )
        self._define(schema, keys=list(keys), hidden=list(hidden), **partition_config)
        if keys:
            self._partitions = self._list_partitions()

    def has_written(self, token: str) -> bool:
        """Return whether the batch has been committed. Empty appends are not recorded."""
        return (
            self._partitions.has_written(token)
            if self.keys
            else get_batch_folder(self.folder, token).exists()
        )

    def write(self, df: DataFrame, token: str) -> None:
        df = coalesce_to_writers(
            repartition_for_writers(df.select(*self.schema.names), self.writers),
            self.writers,
        )
        if not self.keys:
            append_once(df, self.folder, token, self.file_format, **FILE_OPTIONS)
        elif self.has_written(token):
            drain_batch(df)
        else:
            self._upsert(df, token)

    def read(self) -> DataFrame:
        folders = (
            self._list_partitions().current().values() if self.keys else [self.folder]
        )
        return self._scan(folders).select(*self._shown_columns())

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the current rows of only the partitions that ``df`` maps to. Intended for the writer job.

        ``df`` only needs the time key and the first non-time key.
        """
        partition_dirs = self._partitions.current()
        target_partitions = (
            {
                partition
                for (partition,) in df.select(self._partition()).distinct().collect()
            }
            if partition_dirs
            else set()
        )
        return self._scan(
            partition_dirs[partition]
            for partition in target_partitions & partition_dirs.keys()
        ).select(*self._shown_columns())

    @contextmanager
    def revising(self, groups_df: DataFrame, token: str) -> Iterator[Revision]:
        """Replace groups of rows: yield their existing rows and a callback that writes those groups' replacements.

        Intended for the writer job. ``groups_df`` holds a non-null subset of the key columns, including at least the
        time key and the first non-time key. A single scan of the affected partitions extracts the matching rows and
        copies the rest, whereas a lookup followed by an upsert would scan twice.
        Changes are committed on exit, unless the block raises or ``token`` was already committed.
        """
        if self._definition["hidden"]:
            raise ValueError("a table with hidden columns cannot be revised by groups")
        columns = self._shown_columns()
        partition_col = self._partition().alias(PARTITION)
        with draft_in(self.folder) as staging_dir:
            removed_dir = staging_dir / f"{_REMOVED_COLUMN}=true"
            retained_dir = staging_dir / f"{_REMOVED_COLUMN}=false"

            def write_replacements(df: DataFrame) -> None:
                repartitioned_df = repartition_for_writers(
                    df.select(*columns, partition_col), self.writers
                )
                self._save(
                    coalesce_to_writers(repartitioned_df, self.writers),
                    retained_dir,
                    [PARTITION],
                )

            with persisted(
                groups_df.distinct().withColumn(_REMOVED_COLUMN, lit(True))
            ) as markers_df:
                existing_df = (
                    self.read_partitions_of(markers_df)
                    .join(markers_df, groups_df.columns, "left")
                    .fillna(False, _REMOVED_COLUMN)
                )
                self._save(
                    existing_df.select(*columns, _REMOVED_COLUMN, partition_col),
                    staging_dir,
                    [_REMOVED_COLUMN, PARTITION],
                )
            yield self._scan([removed_dir] if removed_dir.exists() else []).select(
                *columns
            ), write_replacements
            if not self.has_written(token):
                self._partitions.commit(
                    retained_dir,
                    list_written_partitions(retained_dir)
                    | list_written_partitions(removed_dir),
                    token,
                )

    def _upsert(self, changes_df: DataFrame, token: str) -> None:
        """Stage the changes by partition, copy over the unchanged rows of the affected partitions, and commit.

        The changes are materialized once, and their file sizes let Spark decide whether to broadcast their keys.
        If it does, the existing rows are copied without a shuffle.
        """
        changes_df = changes_df.withColumn(PARTITION, self._partition())
        supports_deletes = DELETED_COLUMN in self.schema.names
        with draft_in(self.folder) as staging_dir:
            self._save(
                changes_df,
                staging_dir,
                [DELETED_COLUMN, PARTITION] if supports_deletes else [PARTITION],
            )
            retained_dir = (
                staging_dir / f"{DELETED_COLUMN}=false"
                if supports_deletes
                else staging_dir
            )
            affected_partitions = list_written_partitions(
                retained_dir
            ) | list_written_partitions(staging_dir / f"{DELETED_COLUMN}=true")
            partition_dirs = self._partitions.current()
            if partitions_to_merge := affected_partitions & partition_dirs.keys():
                existing_df = self._scan(
                    partition_dirs[partition] for partition in partitions_to_merge
                ).drop(DELETED_COLUMN)
                changed_keys_df = self._scan([staging_dir]).select(*self.keys)
                unchanged_df = existing_df.join(
                    changed_keys_df,
                    [
                        existing_df[key].eqNullSafe(changed_keys_df[key])
                        for key in self.keys
                    ],
                    "left_anti",
                )
                self._save(
                    unchanged_df.withColumn(PARTITION, self._partition()),
                    retained_dir,
                    [PARTITION],
                )
            self._partitions.commit(retained_dir, affected_partitions, token)

    def _save(
        self, df: DataFrame, folder: HadoopPath, partition_by: Sequence[str]
    ) -> None:
        df.write.save(
            str(folder), self.file_format, "append", list(partition_by), **FILE_OPTIONS
        )

    def _scan(self, folders: Iterable[HadoopPath]) -> DataFrame:
        return self._load(folders, self.schema, recursiveFileLookup="true")

    def _partition(self) -> Column:
        return Partitioning(**self._definition["partitioning"]).number(
            self.keys, self._definition["time_key"]
        )

    def _list_partitions(self) -> PartitionFolders:
        return PartitionFolders(self.folder, self.keep_writes)

    @cached_property
    def _partitions(self) -> PartitionFolders:
        return self._list_partitions()

    def _shown_columns(self) -> list[str]:
        return [
            name
            for name in self.schema.names
            if name not in (*self._definition["hidden"], DELETED_COLUMN)
        ]


class CatalogTable(FolderTable):
    """A :class:`FolderTable` registered in the Spark catalog as ``name`` for SQL access.

    Its directories are the partitions of the table ``<name>_stored``, and ``name`` is a view of the visible columns.
    After a write, the locations in the catalog are updated one partition at a time.
    """

    def __init__(
        self, spark: SparkSession, name: str, path: str | HadoopPath, **options
    ):
        super().__init__(spark, path, **options)
        self.name = name

    def create(
        self,
        schema: StructType,
        keys: Sequence[str] = (),
        hidden: Sequence[str] = (),
        time_key: str | None = None,
    ) -> None:
        super().create(schema, keys, hidden, time_key)
        if self.spark.catalog.tableExists(self.name):
            return
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name}_stored ({self.schema.toDDL()}, {PARTITION} STRING) "
            f"USING {self.file_format} PARTITIONED BY ({PARTITION}) LOCATION '{self.folder.qualified}'"
        )
        if keys:
            self._register(self._partitions.current())
        else:
            self._register(
                {
                    name: self.folder / shard / name
                    for shard, name in self.folder.find("*", "batch-*")
                }
            )
        visible_columns = ", ".join(map(quoted, self._shown_columns()))
        self.spark.sql(
            f"CREATE VIEW {self.name} AS SELECT {visible_columns} FROM {self.name}_stored"
        )

    def write(self, df: DataFrame, token: str) -> None:
        """Write a batch and update the catalog.

        A retry repeats the catalog update, in case the first attempt failed after committing the files.
        """
        existing_partitions = self._partitions.current().keys() if self.keys else set()
        super().write(df, token)
        if self.keys:
            committed_dirs = self._partitions.current(token)
            self._register(committed_dirs)
            for partition in committed_dirs.keys() & existing_partitions:
                self._alter(
                    f"{_partition_spec(partition)} SET LOCATION '{committed_dirs[partition].qualified}'"
                )
        elif (batch_dir := get_batch_folder(self.folder, token)).exists():
            self._register({batch_dir.name: batch_dir})

    @contextmanager
    def revising(self, groups_df: DataFrame, token: str) -> Iterator[Revision]:
        with super().revising(groups_df, token) as revision:
            yield revision
        committed_dirs = self._partitions.current(token)
        self._register(committed_dirs)
        for partition, folder in committed_dirs.items():
            self._alter(
                f"{_partition_spec(partition)} SET LOCATION '{folder.qualified}'"
            )

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def _register(self, partition_dirs: Mapping[int | str, HadoopPath]) -> None:
        if partition_dirs:
            clauses = (
                f"{_partition_spec(name)} LOCATION '{folder.qualified}'"
                for name, folder in partition_dirs.items()
            )
            self._alter(f"ADD IF NOT EXISTS {' '.join(clauses)}")

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name}_stored {clause}")


def _partition_spec(name: int | str) -> str:
    return f"PARTITION ({PARTITION} = '{name}')"
