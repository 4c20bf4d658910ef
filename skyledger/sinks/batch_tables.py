"""Directory-backed tables that batch jobs overwrite in full or by date partition.

Each write is committed by a single rename to a ``table_version=<number>-<token>`` subdirectory. Only one job may
write to a table at a time.
"""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from skyledger.folders import HadoopPath
from skyledger.sinks.commits import (
    VERSION_COLUMN,
    draft_in,
    parse_version_number,
    parse_version_token,
    format_version_name,
)
from skyledger.sinks.defined_folder import FILE_OPTIONS, SchemaFolder

_EXPIRED = "expired"


class _VersionedFolder(SchemaFolder):
    def versions(self) -> list[str]:
        """Return all committed versions, oldest first."""
        return [
            name.partition("=")[2]
            for name in self.folder.children(f"{VERSION_COLUMN}=")
        ]

    def tokens(self) -> set[str]:
        return {parse_version_token(version) for version in self.versions()}

    def _version_folder(self, version: str) -> HadoopPath:
        return self.folder / f"{VERSION_COLUMN}={version}"

    def _commit(self, df: DataFrame, token: str, split_by: Sequence[str] = ()) -> str:
        """Write a new version and return its name."""
        with draft_in(self.folder) as staging_dir:
            writer = df.select(*self.schema.names).write.partitionBy(*split_by)
            writer.save(str(staging_dir), self.file_format, **FILE_OPTIONS)
            versions = self.versions()
            version = format_version_name(
                parse_version_number(versions[-1]) + 1 if versions else 0, token
            )
            staging_dir.rename(self._version_folder(version))
        return version

    def _scan(self, folders: Sequence[HadoopPath]) -> DataFrame:
        """Read the given folders of this table, including the version that wrote each row."""
        schema = StructType([*self.schema, StructField(VERSION_COLUMN, StringType())])
        return self._load(folders, schema, basePath=str(self.folder))


class SnapshotTable(_VersionedFolder):
    """A table that is fully overwritten by each write."""

    def create(self, schema: StructType) -> None:
        self._define(schema)

    def replace(self, df: DataFrame, split_by: Sequence[str] = ()) -> "SnapshotTable":
        self.create(df.schema)
        self._commit(
            df.hint("rebalance", *split_by) if split_by else df,
            uuid.uuid4().hex,
            split_by,
        )
        return self

    def read(self) -> DataFrame:
        latest_folders = [
            self._version_folder(version) for version in self.versions()[-1:]
        ]
        return self._scan(latest_folders).select(*self.schema.names)


class DatedTable(_VersionedFolder):
    """A date-partitioned table. Each write atomically overwrites only the partitions it contains."""

    def __init__(self, spark: SparkSession, path: str | HadoopPath, date_column: str):
        super().__init__(spark, path)
        self.date_column = date_column
        # Paths of the date partitions written by this instance, across all versions.
        self._own: set[str] = set()

    def create(self, schema: StructType) -> None:
        self._define(schema, date_column=self.date_column)

    def replace_dates(self, df: DataFrame, token: str | None = None) -> None:
        """Overwrite the date partitions present in ``df``, unless ``token`` is already committed."""
        self.create(df.schema)
        if token not in self.tokens():
            # Rebalance to avoid small files and to split any date that is too large for one task.
            rebalanced_df = df.hint("rebalance", self.date_column)
            version = self._commit(
                rebalanced_df, token or uuid.uuid4().hex, [self.date_column]
            )
            self._own.update(
                folder.path for folder in self._date_folders(version).values()
            )

    def expire_before(self, cutoff_date: str) -> list[str]:
        """Atomically expire all partitions before the given ISO date and delete those written by this instance.

        Returns the paths of expired partitions from other writers. These are left in place but are no longer read.
        """
        if any(date < cutoff_date for date in self.dates()):
            self._commit(
                self._scan([]), f"{_EXPIRED}.{cutoff_date}", [self.date_column]
            )
        date_folders = (
            entry
            for version in self.versions()
            for entry in self._date_folders(version).items()
        )
        expired_paths = {
            folder.path for date, folder in date_folders if date < cutoff_date
        }
        for path in expired_paths & self._own:
            HadoopPath(self.spark, path).remove()
        return sorted(expired_paths - self._own)

    def dates(self) -> list[str]:
        """Return the table's partition dates as sorted ISO strings."""
        return sorted(self._newest_folders())

    def dates_in(self, df: DataFrame) -> list[str]:
        """Collect the distinct dates in ``df``. Safe to collect: 32-bit epoch seconds span fewer than 50,000 dates."""
        return [
            row[0]
            for row in df.select(col(self.date_column).cast("string"))
            .distinct()
            .collect()
        ]

    def read(self, dates: Iterable[str] | None = None) -> DataFrame:
        """Return the table's current rows, optionally restricted to the given ISO dates."""
        latest_folders = self._newest_folders()
        selected_dates = (
            latest_folders.keys()
            if dates is None
            else latest_folders.keys() & set(dates)
        )
        return self._scan(
            [latest_folders[date] for date in sorted(selected_dates)]
        ).select(*self.schema.names)

    def _date_folders(self, version: str) -> dict[str, HadoopPath]:
        folder = self._version_folder(version)
        return {
            name.partition("=")[2]: folder / name
            for name in folder.children(f"{self.date_column}=")
        }

    def _newest_folders(self) -> dict[str, HadoopPath]:
        latest_folders = {}
        for version in self.versions():
            token_prefix, _, cutoff_date = parse_version_token(version).partition(".")
            if token_prefix == _EXPIRED:
                latest_folders = {
                    date: folder
                    for date, folder in latest_folders.items()
                    if date >= cutoff_date
                }
            latest_folders |= self._date_folders(version)
        return latest_folders
