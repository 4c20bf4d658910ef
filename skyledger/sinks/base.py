"""The sink interface used by streaming jobs, and shared write helpers."""

import math
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from skyledger.sizing import estimate_num_tasks

# Tombstone flag: in a keyed table with this column, a true value deletes the row's key. Never null.
DELETED_COLUMN = "is_deleted"
# Write tasks stream their rows, so their partitions can be larger than those of tasks that hold rows in memory.
_LOAD_WEIGHT = 1 / 4


class Table(Protocol):
    """A sink that writes rows in batches, each batch exactly once."""

    def create(
        self,
        schema: StructType,
        keys: Sequence[str] = (),
        hidden: Sequence[str] = (),
        time_key: str | None = None,
    ) -> None:
        """Create the table if it does not exist.

        Writes are upserts on ``keys`` if given, and appends otherwise.
        ``hidden`` columns are stored to distinguish rows, but are excluded from reads.
        ``time_key`` is the preferred key (a timestamp or epoch seconds) for partitioning a table that has no index.
        """

    def write(self, df: DataFrame, token: str) -> None:
        """Write all of ``df`` or fail. Idempotent: writing an already committed ``token`` is a no-op."""

    def read(self) -> DataFrame:
        """Return the table's current rows."""


def repartition_for_writers(df: DataFrame, num_writers: int | None) -> DataFrame:
    """Repartition evenly into a multiple of ``num_writers`` partitions. ``None`` keeps the existing partitioning.

    Each writer gets one partition, unless the input files are large enough to require several.
    """
    return (
        df
        if num_writers is None
        else df.repartition(
            num_writers * math.ceil(estimate_num_tasks(df, _LOAD_WEIGHT) / num_writers)
        )
    )


def coalesce_to_writers(df: DataFrame, num_writers: int | None) -> DataFrame:
    """Coalesce so each writer processes its partitions sequentially, capping open connections at ``num_writers``."""
    return df if num_writers is None else df.coalesce(num_writers)


def drain_batch(batch_df: DataFrame) -> None:
    """Evaluate a retried batch without storing it. A stateful query only saves state when its rows are consumed."""
    batch_df.write.format("noop").mode("append").save()
