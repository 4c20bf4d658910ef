"""Atomic commits for file-based tables and topics: each batch is published by one rename, identified by its token.

Spark writes a batch to a hidden staging directory, so readers never see a partial batch and no file is overwritten.
The file system must support atomic directory renames, which streaming checkpoints also require.
"""

import re
import uuid
import zlib
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from skyledger.folders import HadoopPath
from skyledger.sinks.base import drain_batch

VERSION_COLUMN = "table_version"
PARTITION = "table_part"

# A micro-batch token has the form <query ID>-<batch ID>.
_BATCH_TOKEN_PATTERN = re.compile(
    r"([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})-([0-9]+)"
)
# File systems limit the entries per directory; HDFS allows about a million, which is twelve days of batches.
_NUM_FOLDER_SHARDS = 1024


@contextmanager
def draft_in(folder: HadoopPath) -> Iterator[HadoopPath]:
    """Yield a new staging path in ``folder`` that is hidden from readers. Uncommitted files are deleted on exit."""
    staging_root = folder / f"_draft-{uuid.uuid4().hex}"
    try:
        yield staging_root / "rows"
    finally:
        staging_root.remove()


def get_batch_folder(folder: HadoopPath, token: str) -> HadoopPath:
    """Return the path :func:`append_once` writes a batch to. It is derived from the token, so no listing is needed."""
    return (
        folder
        / f"{zlib.crc32(token.encode()) % _NUM_FOLDER_SHARDS:04d}"
        / f"batch-{token}"
    )


def append_once(
    df: DataFrame,
    folder: HadoopPath,
    token: str,
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Idempotently append a batch to ``folder``. The cost is independent of the number of existing batches.

    Empty batches are not committed. Multiple jobs may append to the same folder concurrently.
    """
    target_dir = get_batch_folder(folder, token)
    if target_dir.exists():
        drain_batch(df)
        return
    with draft_in(folder) as staging_dir:
        df.write.save(str(staging_dir), file_format, **options)
        # Only the first task writes a file for an empty partition, so multiple files imply a non-empty batch.
        reader = df.sparkSession.read
        if (
            len(staging_dir.children("part-")) > 1
            or not reader.load(str(staging_dir), file_format, df.schema).isEmpty()
        ):
            target_dir.parent.create()
            staging_dir.rename(target_dir)


def format_version_name(version_number: int, token: str) -> str:
    return f"{version_number:012d}-{token}"


def parse_version_number(version: str) -> int:
    return int(version.partition("-")[0])


def parse_version_token(version: str) -> str:
    return version.partition("-")[2]


def _parse_batch_token(token: str) -> tuple[str, int]:
    """Split a micro-batch token into its query ID and batch ID. Return ``(token, 0)`` for any other token.

    A query commits its batches in order, so its latest batch ID is a high-water mark.
    """
    match = _BATCH_TOKEN_PATTERN.fullmatch(token)
    return (match[1], int(match[2])) if match else (token, 0)


class PartitionFolders:
    """Tracks the partition directories of a table whose commits atomically replace one or more whole partitions.

    Each commit is a ``table_version=<number>-<token>`` directory with a subdirectory per replaced partition.
    The table is listed only once, at construction, so this instance must be the only writer.

    A superseded partition is retained for ``keep_writes`` more commits to protect in-flight readers. It is then deleted
    if this instance wrote it.
    """

    def __init__(self, table: HadoopPath, keep_writes: int):
        self._table = table
        self._keep_writes = keep_writes
        versions = [
            name.partition("=")[2] for name in table.children(f"{VERSION_COLUMN}=")
        ]
        self._next_number = parse_version_number(versions[-1]) + 1 if versions else 0
        self._last_by_origin = {
            _parse_batch_token(parse_version_token(version))[0]: version
            for version in versions
        }
        self._holder = {
            int(partition.partition("=")[2]): version.partition("=")[2]
            for version, partition in table.find(
                f"{VERSION_COLUMN}=*", f"{PARTITION}=*"
            )
        }
        self._own: dict[str, set[int]] = {}
        self._replaced: deque[list[tuple[str, int]]] = deque()

    def has_written(self, token: str) -> bool:
        origin, batch_id = _parse_batch_token(token)
        return (
            origin in self._last_by_origin
            and _parse_batch_token(parse_version_token(self._last_by_origin[origin]))[1]
            >= batch_id
        )

    def current(self, token: str | None = None) -> dict[int, HadoopPath]:
        """Return each partition's current directory, optionally only for partitions last written with ``token``."""
        return {
            partition: self._folder(version) / f"{PARTITION}={partition}"
            for partition, version in self._holder.items()
            if token in (None, parse_version_token(version))
        }

    def commit(self, staging_dir: HadoopPath, partitions: set[int], token: str) -> None:
        """Replace ``partitions`` with the subdirectories of ``staging_dir``. Partitions without one become empty."""
        for partition in partitions - list_written_partitions(staging_dir.create()):
            (staging_dir / f"{PARTITION}={partition}").create()
        version = format_version_name(self._next_number, token)
        staging_dir.rename(self._folder(version))
        self._next_number += 1
        self._last_by_origin[_parse_batch_token(token)[0]] = version
        superseded = (
            (self._holder.get(partition), partition) for partition in partitions
        )
        self._replaced.append(
            [
                (old_version, partition)
                for old_version, partition in superseded
                if old_version in self._own
            ]
        )
        self._holder.update(dict.fromkeys(partitions, version))
        self._own[version] = set(partitions)
        self._remove_replaced()

    def _remove_replaced(self) -> None:
        if len(self._replaced) > self._keep_writes:
            for version, partition in self._replaced.popleft():
                (self._folder(version) / f"{PARTITION}={partition}").remove()
                self._own[version].remove(partition)
        # Retain an empty version while it is the only record that its token was committed.
        for version in {
            version for version, remaining in self._own.items() if not remaining
        } - {*self._last_by_origin.values()}:
            self._folder(version).remove()
            del self._own[version]

    def _folder(self, version: str) -> HadoopPath:
        return self._table / f"{VERSION_COLUMN}={version}"


def list_written_partitions(output_dir: HadoopPath) -> set[int]:
    """Return the IDs of the partitions that have a subdirectory in ``output_dir``."""
    return {
        int(name.partition("=")[2]) for name in output_dir.children(f"{PARTITION}=")
    }
