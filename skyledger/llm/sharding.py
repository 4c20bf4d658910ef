"""Sharding of indivisible document groups using best-fit-decreasing bin packing.

Groups are processed in descending size order. Each is assigned to the shard with the least free space that fits it,
looked up in a balanced tree. Groups of equal size are assigned in bulk, so packing runs on a histogram of exact sizes.
Since k distinct sizes sum to more than k * k / 2, the histogram has fewer than 15 million entries for a 100 TB corpus.
"""

import random
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    substring,
    unhex,
)

from skyledger.folders import materialize, scratch_tables
from skyledger.llm.batches import sanitize_text
from skyledger.llm.placement import assign_to_runs
from skyledger.operators.skew import join_salted, with_row_number, aggregate_salted


class SizeClass(NamedTuple):
    size: int
    count: int


class Run(NamedTuple):
    """An assignment of ``count`` groups of the same ``size`` to one shard."""

    size: int
    count: int
    shard: int


class _TreapNode:
    __slots__ = ("entry", "left", "priority", "right")

    def __init__(self, entry: tuple[int, int], priority: float):
        self.entry = entry
        self.priority = priority
        self.left = None
        self.right = None


def _split_treap(
    node: _TreapNode | None, entry: tuple[int, int]
) -> tuple[_TreapNode | None, _TreapNode | None]:
    """Split a treap into the entries less than ``entry`` and those greater than or equal to it."""
    if node is None:
        return None, None
    if node.entry < entry:
        node.right, right = _split_treap(node.right, entry)
        return node, right
    left, node.left = _split_treap(node.left, entry)
    return left, node


def _merge(left: _TreapNode | None, right: _TreapNode | None) -> _TreapNode | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge(left.right, right)
        return left
    right.left = _merge(left, right.left)
    return right


class _OpenShards:
    """Open shards, stored as ``(free_space, shard)`` in a treap (a search tree balanced by random priorities)."""

    def __init__(self) -> None:
        self._root = None
        self._random = random.Random(0)

    def add(self, free_space: int, shard: int) -> None:
        left, right = _split_treap(self._root, (free_space, shard))
        self._root = _merge(
            _merge(left, _TreapNode((free_space, shard), self._random.random())), right
        )

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least free space that fits ``size``, or None if there is none."""
        node, best_fit = self._root, None
        while node:
            node, best_fit = (
                (node.left, node.entry)
                if node.entry[0] >= size
                else (node.right, best_fit)
            )
        if best_fit:
            left, right = _split_treap(self._root, best_fit)
            self._root = _merge(
                left, _split_treap(right, (best_fit[0], best_fit[1] + 1))[1]
            )
        return best_fit

    def take_roomiest(self) -> tuple[int, int]:
        node = self._root
        while node.right:
            node = node.right
        return self.take_tightest(node.entry[0])


def best_fit_decreasing(
    size_classes: list[SizeClass],
    capacity: int,
    max_shards: int | None = None,
    first: int = 0,
) -> list[Run]:
    """Pack groups into shards of ``capacity``, numbered from ``first``, opening a new shard only when none fits.

    A group that exceeds the capacity gets its own shard. Once ``max_shards`` are open, a group that does not fit in any
    of them is assigned to the shard with the most free space.
    """
    open_shards, n_opened, runs = _OpenShards(), 0, []
    for size, remaining in sorted(size_classes, reverse=True):
        while remaining:
            if best_fit := open_shards.take_tightest(size):
                free_space, shard = best_fit
            elif n_opened != max_shards:
                free_space = capacity
                shard = first + n_opened
                n_opened = n_opened + 1
            else:
                free_space, shard = open_shards.take_roomiest()
            # This shard remains the best fit as long as it can hold another group of this size.
            count = min(remaining, max(1, free_space // size)) if size else remaining
            runs.append(Run(size, count, shard))
            open_shards.add(free_space - count * size, shard)
            remaining -= count
    return runs


def plan_balanced_shards(size_classes: list[SizeClass], n_shards: int) -> list[Run]:
    """Plan a best-fit packing into exactly ``n_shards``, using an equal share of the total size as the capacity.

    A group that exceeds that share gets its own shard, and the share is recomputed for the remaining groups. The other
    shards then differ in size by at most one group, typically one of the smallest.
    """
    size_classes, runs = sorted(size_classes), []
    total_size = sum(size * count for size, count in size_classes)
    while size_classes and size_classes[-1].size * (n_shards - len(runs)) > total_size:
        size, count = size_classes.pop()
        runs.append(Run(size, 1, len(runs)))
        total_size -= size
        if count > 1:
            size_classes.append(SizeClass(size, count - 1))
    remaining_shards = n_shards - len(runs)
    return runs + best_fit_decreasing(
        size_classes, total_size // remaining_shards, remaining_shards, first=len(runs)
    )


def _assign_shards(
    docs: DataFrame,
    planner: Callable[[list[SizeClass]], list[Run]],
    extra_columns: dict[str, Column],
) -> DataFrame:
    size = coalesce(octet_length("text"), lit(0)).cast("long") + 1
    group_key = unhex(substring(sha2(sanitize_text(), 256), 1, 32))
    aliased_columns = [column.alias(name) for name, column in extra_columns.items()]
    with scratch_tables(docs.sparkSession) as store:
        sized_docs = store(
            docs.select(
                "doc_id",
                size.alias("size"),
                group_key.alias("_group"),
                *aliased_columns,
            )
        )
        groups = store(
            aggregate_salted(
                sized_docs, ["_group"], ["doc_id"], F.sum("size").alias("_total")
            )
        )
        histogram = groups.groupBy("_total").count().toArrow()
        size_classes = [
            SizeClass(*entry)
            for entry in zip(*(column.to_pylist() for column in histogram.columns))
        ]
        assignments = assign_to_runs(
            groups, "_total", ["_group"], planner(size_classes), ["shard"]
        ).drop("_total", "_turn")
        sharded_docs = materialize(
            join_salted(sized_docs, assignments, ["_group"], ["doc_id"])
        )
    numbered_docs = with_row_number(sharded_docs, "shard", ["doc_id", "_group"], "slot")
    return numbered_docs.select(
        "doc_id", "size", *extra_columns, col("shard").cast("int"), "slot"
    )


def shard_by_capacity(
    docs: DataFrame, capacity: int, **extra_columns: Column
) -> DataFrame:
    """Pack documents into shards of ``capacity`` bytes using best fit, keeping identical texts in the same shard.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes plus 1), the ``extra_columns``, and ``shard`` and
    ``slot``, both numbered consecutively from 0. Null and empty texts form one group. A text or group that exceeds the
    capacity gets its own shard. Duplicate rows and rows with a null id each get a slot. Ties are broken by hash, so the
    result does not depend on partitioning. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    return _assign_shards(
        docs,
        lambda size_classes: best_fit_decreasing(size_classes, capacity),
        extra_columns,
    )


def shard_evenly(docs: DataFrame, n_shards: int, **extra_columns: Column) -> DataFrame:
    """Pack documents like ``shard_by_capacity``, but into ``n_shards`` shards of nearly equal byte size.

    If there are fewer groups than shards, the last shards are empty.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    return _assign_shards(
        docs,
        lambda size_classes: plan_balanced_shards(size_classes, n_shards),
        extra_columns,
    )
