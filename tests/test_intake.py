"""Tests for topic consumption: starting offsets, batch size limits and offset commits."""

import os
import random
from collections import Counter
from dataclasses import dataclass, field, replace

import pytest
from pyspark.errors import StreamingQueryException

from skyledger import cli
from skyledger.folders import HadoopPath
from skyledger.operators.offsets import offset_ranges
from skyledger.schemas import AVRO_MESSAGE_SCHEMA, JSON_MESSAGE_SCHEMA
from skyledger.sources.topics import FolderTopic, KafkaTopic
from skyledger.streaming import bridge
from skyledger.streaming.cutover import start_cutover
from skyledger.streaming.intake import find_range_set_index
from tests.feed import make_reading_json, make_message, collect_sorted_rows

FORWARDED_SCHEMA = f"{JSON_MESSAGE_SCHEMA}, batch_no BIGINT"
ROUTED_SCHEMA = f"{AVRO_MESSAGE_SCHEMA}, start_offset BIGINT, route STRING"


def send(rig, *offsets: int, partition_no: int = 0) -> None:
    rig.send(
        [
            make_message(offset, make_reading_json(), partition_no=partition_no)
            for offset in offsets
        ],
        "json_messages",
    )


def test_offset_ranges_fill_each_batch_and_advance_all_partitions(spark):
    offsets_df = spark.range(1_200_000).selectExpr(
        "IF(id % 3 = 0, 1L, 0L) AS partition_no",
        "id AS msg_offset",
        "'file' AS file",
        "id AS file_row",
    )
    with offset_ranges(offsets_df, 250_000) as ranges_df:
        actual = collect_sorted_rows(
            ranges_df.selectExpr(
                "batch_no", "partition_no", "first.msg_offset a", "last.msg_offset b"
            )
        )
    batch_sizes = Counter()
    last_offsets = {0: -1, 1: -1}
    for batch_no, partition, first, last in actual:
        assert last_offsets[partition] < first <= last_offsets[partition] + 3
        last_offsets[partition] = last
        batch_sizes[batch_no] += sum(
            (offset % 3 == 0) == partition for offset in range(first, last + 1)
        )
    assert list(batch_sizes.items()) == [
        (0, 250_000),
        (1, 250_000),
        (2, 250_000),
        (3, 250_000),
        (4, 200_000),
    ]
    assert len(actual) == 10


def test_batch_limit_and_offset_order_are_independent_of_file_layout_and_mtime(
    spark, rig
):
    rng = random.Random(4)
    # Include large offset gaps and duplicate offsets within and across files.
    messages = [
        {
            **make_message(n, str(n), partition_no=rng.choice([0, 0, 0, 5])),
            "msg_offset": rng.choice([7, 7, -n, n, n**6]),
        }
        for n in range(50)
    ]
    for start in range(0, 50, 20):
        rig.send(messages[start : start + 20], "json_messages")
    for index, path in enumerate(sorted((rig.folder / "input").iterdir())):
        os.utime(path, (0, 0))
        path.rename(path.with_name(f"a [{index}] 100% é.parquet"))
    bridge.start_forwarding(
        spark, rig.topic, rig.output, replace(rig.settings, limit=12)
    ).wait()
    forwarded = collect_sorted_rows(
        rig.output.published(spark, FORWARDED_SCHEMA),
        "partition_no",
        "msg_offset",
        "batch_no",
        "msg_id",
    )
    assert sorted(row[3] for row in forwarded) == list(range(50))
    assert Counter(row[2] for row in forwarded) == {0: 12, 1: 12, 2: 12, 3: 12, 4: 2}
    assert forwarded == sorted(forwarded, key=lambda row: (row[0], row[2]))


def test_forwarding_resumes_mid_backlog_after_failure(spark, rig, monkeypatch):
    settings = replace(rig.settings, limit=2)
    original_publish = FolderTopic.publish

    def fail_after_second_batch(topic, messages_df, token):
        original_publish(topic, messages_df, token)
        if token.endswith("-1"):
            raise ConnectionError("stopped")

    send(rig, 5, 4, 3, 2, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(FolderTopic, "publish", fail_after_second_batch)
        bridge.start_forwarding(spark, rig.topic, rig.output, settings).wait()
    assert rig.output.published(spark, FORWARDED_SCHEMA).count() == 4
    with bridge.start_forwarding(
        spark, rig.topic, rig.output, replace(settings, interval="50 milliseconds")
    ) as job:
        send(rig)
        job.catch_up()
        send(rig, 6, 7)
        job.catch_up()
    rig.forget_last_batch()
    bridge.start_forwarding(spark, rig.topic, rig.output, settings).wait()
    forwarded = collect_sorted_rows(
        rig.output.published(spark, FORWARDED_SCHEMA), "msg_offset", "batch_no"
    )
    assert forwarded == [(1, 0), (2, 0), (3, 1), (4, 1), (5, 2), (6, 3), (7, 3)]
    with pytest.raises(ValueError, match="started with a limit"):
        bridge.start_forwarding(spark, rig.topic, rig.output, rig.settings)


def test_restart_with_batch_limit_does_not_list_earlier_batches(spark, rig, listed):
    for offsets in ((1, 2, 3), (4, 5, 6)):
        send(rig, *offsets)
        bridge.start_forwarding(
            spark, rig.topic, rig.output, replace(rig.settings, limit=2)
        ).wait()
    assert rig.output.published(spark, FORWARDED_SCHEMA).count() == 6
    assert listed and all("/_draft-" in path for path in listed)


def test_range_set_lookup_uses_logarithmic_number_of_reads(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(2)
    index_by_batch = []
    read_paths = []
    original_read_text = HadoopPath.read_text
    for index in range(5000):
        index_by_batch += [index] * rng.choice([0, 1, 1, 3])
        (tmp_path / str(index)).mkdir()
        (tmp_path / str(index) / "_next_batch").write_text(str(len(index_by_batch)))
    monkeypatch.setattr(
        HadoopPath,
        "read_text",
        lambda path: read_paths.append(path) or original_read_text(path),
    )
    ranges_dir = HadoopPath(spark, str(tmp_path))
    for batch_no in (
        0,
        1,
        len(index_by_batch) - 1,
        *rng.sample(range(len(index_by_batch)), 10),
    ):
        read_paths.clear()
        assert (
            find_range_set_index(ranges_dir, batch_no) == index_by_batch[batch_no]
            and len(read_paths) <= 26
        )
        read_paths.clear()
        assert (
            find_range_set_index(
                ranges_dir, batch_no, max(index_by_batch[batch_no] - 1, 0)
            )
            == index_by_batch[batch_no]
            and len(read_paths) <= 2
        )


def test_new_consumer_group_can_start_at_latest_offset_of_folder_topic(spark, rig):
    def run_bridge():
        commit_log = rig.table("commits")
        settings = replace(rig.settings, limit=2)
        bridge.start_bridge_with_progress(
            spark, rig.topic, rig.output, commit_log, settings, begin_at="latest"
        ).wait()
        return collect_sorted_rows(
            rig.output.published(spark, AVRO_MESSAGE_SCHEMA), "msg_id"
        )

    send(rig, 3, 8)
    assert run_bridge() == []
    send(rig, 9)
    send(rig, 1, partition_no=4)
    assert run_bridge() == [(1,), (9,)]


@dataclass(frozen=True)
class RecordingTopic(FolderTopic):
    """A folder topic that records publishes and offset commits in the order a broker would receive them."""

    events: list = field(default_factory=list)
    is_down: bool = False

    def publish(self, messages, token):
        if self.is_down:
            raise ConnectionError("the target is down")
        super().publish(messages, token)
        self.events.append("published")

    def commit(self, spark, group, offsets):
        self.events.append((group, dict(offsets)))


def test_offsets_are_committed_only_after_successful_publish(spark, rig):
    events, commit_log = [], rig.table("commits")
    source, target = (
        RecordingTopic(topic.path, events=events) for topic in (rig.topic, rig.output)
    )
    send(rig, 3, 8)
    with pytest.raises(StreamingQueryException, match="is down"):
        bridge.start_bridge_with_progress(
            spark, source, replace(target, is_down=True), commit_log, rig.settings
        ).wait()
    assert events == [] and commit_log.read().isEmpty()
    bridge.start_bridge_with_progress(
        spark, source, target, commit_log, rig.settings
    ).wait()
    assert events == ["published", ("bridge", {0: 9})]


def test_cutover_has_no_gaps_or_overlap(spark, rig):
    def run_cutover(*flags: str):
        path_args = f"--source {rig.topic.path} --target {rig.output.path} --checkpoint {rig.settings.checkpoint}"
        cli.execute(
            spark,
            cli.build_parser().parse_args(
                ["cutover", *path_args.split(), "--group", "new", *flags]
            ),
        )
        return collect_sorted_rows(
            rig.output.published(spark, ROUTED_SCHEMA),
            "msg_id",
            "start_offset",
            "route",
        )

    send(rig, 3, 8)
    with pytest.raises(ValueError, match="has not gone live"):
        run_cutover("--backfill")
    assert run_cutover("--once") == []
    send(rig, 9, 12)
    send(rig, 1, partition_no=4)
    live_rows = [(1, None, "live"), (9, 9, "live"), (12, 9, "live")]
    assert run_cutover("--once") == live_rows
    all_rows = sorted([*live_rows, (3, 9, "backfill"), (8, 9, "backfill")])
    assert run_cutover("--backfill") == all_rows
    rig.forget_last_batch()
    assert run_cutover("--backfill") == run_cutover("--once") == all_rows


def test_cutover_commits_starting_offsets_once(spark, rig):
    source = RecordingTopic(rig.topic.path)
    for offset in (3, 4):
        send(rig, offset)
        start_cutover(spark, source, rig.output, rig.settings).wait()
    assert source.events == [("bridge", {0: 4})]


def test_kafka_skips_history_but_still_discovers_new_partitions():
    options = KafkaTopic("broker:9092", "json").skipping({0: 9, 1: 0}).read_options()
    assert (options["subscribe"], options["startingOffsets"]) == (
        "json",
        '{"json": {"0": 9, "1": 0}}',
    )
