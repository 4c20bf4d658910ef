"""Row-by-row output through user-supplied writers."""

import sys
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from typing import Protocol

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The classes below run in tasks. Pickle them by value so they work on executors without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RowWriter(Protocol):
    """A row-level sink, copied per task. A retried task gets the same rows with the same partition and batch IDs."""

    def open(self, partition_id: int, batch_id: int) -> bool | None:
        """Prepare to write one partition of a batch. Return False to skip a partition that was already written."""

    def write(self, row: Row) -> None:
        """Write one row, or raise an exception to reject it."""

    def close(self, error: BaseException | None) -> None:
        """Release the resources acquired by ``open``. ``error`` is the exception that aborted the task, if any."""


def deliver(df: DataFrame, writer: RowWriter, batch_id: int) -> DataFrame:
    """Return the rows that ``writer`` rejects, each with its ``error``. Rows are written when the result is evaluated."""
    failure_schema = failure_log_schema(df.schema)
    arrow_schema = to_arrow_schema(failure_schema)
    make_row = Row(*df.columns)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fatal_error = None
        try:
            should_write = (
                writer.open(TaskContext.get().partitionId(), batch_id) is not False
            )
            for batch in batches if should_write else ():
                failed_records = []
                for record in batch.to_pylist():
                    try:
                        writer.write(make_row(*record.values()))
                    except Exception as error:
                        failed_records.append(
                            {**record, "error": f"{type(error).__name__}: {error}"}
                        )
                yield pa.RecordBatch.from_pylist(failed_records, arrow_schema)
        except BaseException as error:
            fatal_error = error
            raise
        finally:
            writer.close(fatal_error)

    return df.mapInArrow(write_partition, failure_schema)


def failure_log_schema(schema: StructType) -> StructType:
    return schema.toNullable().add("error", "string")


class ParquetRowWriter:
    """A :class:`RowWriter` that writes Parquet files to a shared directory. ``check`` may raise to reject a row.

    Each partition of a batch has a deterministic file name, and the file becomes visible only once it is complete.
    """

    _ROWS_PER_GROUP = 50_000

    def __init__(
        self, uri: str, schema: StructType, check: Callable[[Row], None] | None = None
    ):
        self.uri = uri
        self.schema = to_arrow_schema(schema.toNullable())
        self.check = check

    def open(self, partition_id: int, batch_id: int) -> bool:
        self._files, output_dir = pyarrow.fs.FileSystem.from_uri(self.uri)
        self._draft = f"{output_dir}/_draft-{uuid.uuid4().hex}"
        self._target = f"{output_dir}/batch-{batch_id}-part-{partition_id}.parquet"
        self._pending = []
        self._file = pq.ParquetWriter(self._draft, self.schema, filesystem=self._files)
        return True

    def write(self, row: Row) -> None:
        if self.check:
            self.check(row)
        self._pending.append(row)
        if len(self._pending) >= self._ROWS_PER_GROUP:
            self._flush()

    # Alias for Spark's built-in ``foreach`` sink, which calls ``process`` instead of ``write``.
    process = write

    def close(self, error: BaseException | None) -> None:
        if not hasattr(self, "_file"):
            return
        with self._file:
            if error is None:
                self._flush()
        if error is None:
            self._files.move(self._draft, self._target)

    def _flush(self) -> None:
        if self._pending:
            columns = [
                [_with_timezone(value) for value in column]
                for column in zip(*self._pending)
            ]
            self._file.write_table(pa.table(columns, schema=self.schema))
            self._pending = []


def _with_timezone(value):
    """Convert datetimes to UTC. Spark rows hold naive local timestamps, which Arrow would misinterpret as UTC."""
    return value.astimezone(UTC) if isinstance(value, datetime) else value
