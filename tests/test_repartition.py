"""Tests for topic repartitioning: load balancing, per-key ordering, and consumer resumption without data loss."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from skyledger import cli
from skyledger.operators import routing, skew
from skyledger.operators.routing import repartitioned
from skyledger.plans.streams.migrations import job_topic_repartition, repartition_topic
from skyledger.schemas import AVRO_MESSAGE_SCHEMA, JSON_MESSAGE_SCHEMA
from skyledger.session import overriding_settings
from skyledger.sinks.folder_tables import FolderTable
from skyledger.sources.tables import read_table
from skyledger.sources.topics import FolderTopic
from skyledger.streaming.bridge import start_bridge_from_commits
from tests.feed import (
    NEW_YEAR_EPOCH,
    epoch_to_datetime,
    make_reading_json,
    make_message,
    collect_sorted_rows,
    write_tables,
)
from tests.shuffles import get_physical_plan, get_shuffle_partition_counts


@pytest.mark.parametrize("scale", ["hostile", "sf0.01"])
def test_repartition_colocates_keys_preserves_order_and_skips_no_unread_messages(
    spark, data_root, hostile_dir, scale
):
    data_dir = hostile_dir if scale == "hostile" else str(data_root / scale)
    sent = {
        row["msg_id"]: row
        for row in pq.read_table(f"{data_dir}/json_messages.parquet").to_pylist()
    }
    commits = pq.read_table(f"{data_dir}/offset_commits.parquet").to_pylist()
    commits.sort(key=lambda row: (row["committed_at"], row["commit_id"]))
    offsets = {
        row["partition_no"]: row["next_offset"]
        for row in commits
        if row["group_name"] == "bridge"
    }
    num_partitions = 2 * len({row["partition_no"] for row in sent.values()})

    actual = job_topic_repartition(spark, data_dir).collect()
    partitions = defaultdict(list)
    partition_by_key = {}
    assert sorted(row[:3] for row in actual) == [
        (n, row["key"], row["value"]) for n, row in sorted(sent.items())
    ]
    for row in sorted(actual, key=lambda row: row.new_offset):
        source_row = sent[row.msg_id]
        assert row.unread == (
            source_row["msg_offset"]
            >= offsets.get(source_row["partition_no"], float("inf"))
        )
        assert (
            row.key is None
            or partition_by_key.setdefault(row.key, row.new_partition)
            == row.new_partition
        )
        partitions[row.new_partition].append(row)
    assert partitions.keys() <= set(range(num_partitions))
    for rows in partitions.values():
        sort_keys = [
            (sent[row.msg_id]["arrived_at"], sent[row.msg_id]["msg_offset"], row.msg_id)
            for row in rows
        ]
        assert sort_keys == sorted(sort_keys) and [
            row.new_offset for row in rows
        ] == list(range(len(rows)))
        max_key_count = max(
            Counter(row.key for row in rows if row.key is not None).values(), default=1
        )
        assert len(rows) - max_key_count <= len(sent) / num_partitions
        first_unread = next((row.new_offset for row in rows if row.unread), len(rows))
        assert {row.resume_offset for row in rows} == {first_unread}


def test_repartition_isolates_hot_key_and_balances_others_regardless_of_input_partitioning(
    spark,
):
    key_expr = "CASE id % 3 WHEN 0 THEN 'mast' WHEN 1 THEN STRING(id % 1000) END AS key"
    columns = (
        "id AS msg_id",
        "0L AS partition_no",
        "7L AS msg_offset",
        "TIMESTAMP'2024-01-01' AS arrived_at",
        key_expr,
    )
    messages_df = spark.range(30_000).selectExpr(*columns, "'' AS value")
    assignments = collect_sorted_rows(
        repartitioned(messages_df, 6), "partition_no", "msg_offset", "msg_id"
    )
    partition_sizes = sorted(
        Counter(partition for partition, *_ in assignments).values()
    )
    assert (
        partition_sizes[-1] == 10_000
        and 3990 <= partition_sizes[0] <= partition_sizes[-2] <= 4010
    )
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "11",
    }
    with overriding_settings(spark, no_coalesce_conf):
        assert (
            collect_sorted_rows(
                repartitioned(messages_df.repartition(5), 6),
                "partition_no",
                "msg_offset",
                "msg_id",
            )
            == assignments
        )


def test_interrupted_repartition_completes_on_rerun_and_consumer_resumes(
    spark, rig, tmp_path, monkeypatch
):
    messages = [
        make_message(n, make_reading_json(), NEW_YEAR_EPOCH + n, n % 2, key)
        for n, key in enumerate([*"abab", None, "a"])
    ]
    committed_offsets = [("bridge", 0, 3), ("bridge", 1, 4), ("audit", 1, 0)]
    commits = [
        dict(
            commit_id=n,
            group_name=group,
            partition_no=partition,
            next_offset=offset,
            committed_at=epoch_to_datetime(0),
        )
        for n, (group, partition, offset) in enumerate(committed_offsets)
    ]
    data_dir = write_tables(
        tmp_path / "data", json_messages=messages, offset_commits=commits
    )
    target = tmp_path / "new"
    tables = [
        read_table(spark, data_dir, name)
        for name in ("json_messages", "offset_commits")
    ]
    for failure_point in [(FolderTopic, "publish"), (FolderTable, "write")]:
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(*failure_point, lambda *_: 1 / 0)
            repartition_topic(*tables, str(target), 4)
        assert not (target / "positions").exists()
    with pytest.raises(ValueError, match="begun with 4"):
        repartition_topic(*tables, str(target), 5)
    source_args = f"--source {data_dir}/json_messages.parquet --commits {data_dir}/offset_commits.parquet"
    options = cli.build_parser().parse_args(
        f"repartition {source_args} --target {target} --partitions 4".split()
    )
    for _ in range(2):
        cli.execute(spark, options)

    topic = FolderTopic(str(target / "messages"))
    offsets_df = FolderTable(spark, str(target / "positions")).read()
    assert topic.published(spark, JSON_MESSAGE_SCHEMA).count() == 6
    assert collect_sorted_rows(FolderTable(spark, str(target / "routes")).read()) == [
        ("a", 0),
        ("b", 1),
    ]
    for group, expected in {"bridge": [2, 2, 0, 0], "audit": [2, 0, 1, 0]}.items():
        group_offsets_df = offsets_df.filter(col("group_name") == group)
        assert collect_sorted_rows(
            group_offsets_df, "partition_no", "next_offset"
        ) == list(enumerate(expected))
    start_bridge_from_commits(
        spark, topic, rig.output, offsets_df, rig.table("reached"), rig.settings
    ).wait()
    assert collect_sorted_rows(
        rig.output.published(spark, AVRO_MESSAGE_SCHEMA), "msg_id"
    ) == [(4,), (5,)]


def test_large_topic_join_scales_parallelism_and_does_not_broadcast_routes(
    spark, hostile_dir, as_if_large, monkeypatch
):
    messages_df = read_table(spark, hostile_dir, "json_messages")
    original_numbering = routing.numbered_in_order
    plans = []
    expected = collect_sorted_rows(repartitioned(messages_df, 6))
    min_tasks = as_if_large("json_messages")

    def capture_plan(routed_df, *args):
        plans.append(get_physical_plan(routed_df))
        return original_numbering(routed_df, *args)

    monkeypatch.setattr(routing, "numbered_in_order", capture_plan)
    repartitioned_df = repartitioned(messages_df, 6)
    assert (
        "Broadcast" not in plans[0]
        and min(get_shuffle_partition_counts(repartitioned_df)[:2]) >= min_tasks
    )
    assert collect_sorted_rows(repartitioned_df) == expected


def test_large_topic_sort_scales_parallelism_beyond_session_default(
    spark, tmp_path, as_if_large, monkeypatch
):
    sent = [
        make_message(
            n, make_reading_json(), NEW_YEAR_EPOCH + n // 3, n % 2, str(n % 500)
        )
        for n in range(3000)
    ]
    data_dir = write_tables(tmp_path, json_messages=sent)
    original_materialize = skew.materialize
    file_counts = []
    messages_df = read_table(spark, data_dir, "json_messages")
    expected = collect_sorted_rows(repartitioned(messages_df, 6))
    min_tasks = as_if_large("json_messages", data_dir)

    def capture_file_count(sorted_df):
        materialized_df = original_materialize(sorted_df)
        file_counts.append(len(materialized_df.inputFiles()))
        return materialized_df

    monkeypatch.setattr(skew, "materialize", capture_file_count)
    with overriding_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
    ):
        conf_before = spark.conf.getAll
        repartitioned_df = repartitioned(messages_df, 6)
        assert spark.conf.getAll == conf_before
    assert (
        min(file_counts) >= min_tasks
        and collect_sorted_rows(repartitioned_df) == expected
    )
