"""Apply a bin-packing plan computed from a histogram of item sizes.

Items of the same size are interchangeable, so a plan only specifies how many of each size go where. The items stay on
the executors, where each is ranked within its size and assigned to the run that covers its rank.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct
from pyspark.sql.types import LongType, StructField, StructType

from skyledger.folders import materialize_by_task
from skyledger.llm.batches import map_batches, lengths_to_offsets
from skyledger.operators.skew import with_row_number


def _schema_with_long_fields(items: DataFrame, *names: str) -> StructType:
    return StructType(
        [*items.schema.fields, *(StructField(name, LongType()) for name in names)]
    )


def materialize_with_rank(
    items: DataFrame, size_col: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize large items and return them without and with ``_rank``, a zero-based row number within each size.

    Each task ranks its items locally, and only the per-task counts for each size are shuffled. The size column must
    therefore have low cardinality, and ranks depend on the input partitioning. Null sizes form their own group.
    """
    schema = _schema_with_long_fields(items, "_slot", "_rank")
    column_names = schema.names

    def add_local_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot_by_size, counters = {}, defaultdict(count)
        for batch in batches:
            slots = [
                slot_by_size.setdefault(size, len(slot_by_size))
                for size in batch.column(size_col).to_pylist()
            ]
            ranks = [next(counters[slot]) for slot in slots]
            yield pa.record_batch(
                [
                    *batch.columns,
                    pa.array(slots, pa.int64()),
                    pa.array(ranks, pa.int64()),
                ],
                column_names,
            )

    materialized = materialize_by_task(
        map_batches(items, add_local_ranks, schema), "_task"
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy(size_col).orderBy("_task")
    ) - col("count")
    offsets = (
        materialized.groupBy("_task", "_slot", size_col)
        .count()
        .withColumn("start", rank_offset)
    )
    task_offsets = offsets.groupBy("_task").agg(
        sort_array(collect_list(struct("_slot", "start"))).alias("_starts")
    )
    rank = col("_starts")[col("_slot")]["start"] + col("_rank")
    ranked = materialized.join(task_offsets.hint("shuffle_hash"), "_task").select(
        *items.columns, rank.alias("_rank")
    )
    return materialized.select(*items.columns), ranked


def assign_to_runs(
    items: DataFrame,
    size_col: str,
    id_cols: Sequence[str],
    runs: Sequence[tuple],
    fields: Sequence[str],
) -> DataFrame:
    """Assign each item to a run, adding the run's ``fields`` and ``_turn``, the item's index within the run.

    A run is a tuple of integers ``(size, count, *fields)``. The counts for each size must sum to its number of items.
    """
    return assign_ranked_to_runs(
        with_row_number(items, size_col, id_cols, "_rank").select(
            *items.columns, "_rank"
        ),
        size_col,
        runs,
        fields,
    )


def assign_ranked_to_runs(
    items: DataFrame, size_col: str, runs: Sequence[tuple], fields: Sequence[str]
) -> DataFrame:
    """Like :func:`assign_to_runs`, for items that already have a ``_rank`` within their size. Requires no shuffle."""
    run_table = np.array(runs, np.int64).reshape(-1, 2 + len(fields))
    broadcast_plan = items.sparkSession.sparkContext.broadcast(
        run_table[np.argsort(run_table[:, 0], kind="stable")]
    )
    schema = _schema_with_long_fields(items.drop("_rank"), *fields, "_turn")
    column_names = schema.names

    def look_up_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, counts, *field_values = np.ascontiguousarray(broadcast_plan.value.T)
        run_offsets = lengths_to_offsets(counts)
        for batch in batches:
            positions = (
                run_offsets[np.searchsorted(sizes, batch.column(size_col).to_numpy())]
                + batch.column("_rank").to_numpy()
            )
            run_indices = np.searchsorted(run_offsets, positions, "right") - 1
            item_columns = batch.drop_columns("_rank").columns
            yield pa.record_batch(
                [
                    *item_columns,
                    *(column[run_indices] for column in field_values),
                    positions - run_offsets[run_indices],
                ],
                column_names,
            )

    return map_batches(items, look_up_runs, schema)
