"""Tests that append cost is independent of history: each append only accesses its own batch folder."""

import uuid
from pathlib import Path

import pytest

from skyledger.folders import HadoopPath
from skyledger.schemas import AVRO_MESSAGE_SCHEMA
from skyledger.sinks.commits import get_batch_folder
from skyledger.sinks.documents import open_json_table
from skyledger.sinks.folder_tables import FolderTable
from skyledger.sources.topics import FolderTopic
from skyledger.streaming.bridge import start_bridge
from tests.feed import (
    DAY,
    make_dataframe,
    make_reading_json,
    make_message,
    encode_payload,
    reading,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def after_a_day(spark, tmp_path_factory) -> Path:
    """Create empty batch folders simulating one day of output from a job with a one-second trigger."""
    folder = tmp_path_factory.mktemp("day")
    query_id = uuid.uuid4()
    for batch_id in range(DAY):
        Path(
            get_batch_folder(
                HadoopPath(spark, str(folder)), f"{query_id}-{batch_id}"
            ).path
        ).mkdir(parents=True)
    return folder


def contains_only_drafts(paths: list[str]) -> bool:
    return bool(paths) and all("/_draft-" in path for path in paths)


def test_batch_folders_are_spread_across_shards(after_a_day):
    assert (
        max(len(list(shard_dir.iterdir())) for shard_dir in after_a_day.glob("[0-9]*"))
        < 200
    )


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_topic_and_document_appends_are_idempotent_without_listing_earlier_batches(
    spark, after_a_day, listed, file_format
):
    df = make_dataframe(spark, "avro_messages", [make_message(1, b"\x02")])
    for _ in range(2):
        if file_format == "parquet":
            FolderTopic(str(after_a_day)).publish(df, file_format)
        else:
            json_table = open_json_table(spark, str(after_a_day))
            json_table.create(df.schema)
            json_table.write(df, file_format)
    assert contains_only_drafts(listed)
    stored_df = spark.read.load(
        get_batch_folder(HadoopPath(spark, str(after_a_day)), file_format).path,
        file_format,
        df.schema,
    )
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(df)


def test_restarted_bridge_finds_last_batch_without_listing_earlier_batches(
    spark, rig, after_a_day, listed
):
    target = FolderTopic(str(after_a_day))
    long_key = {"k" * 200_000: 0}
    batches = [
        [make_message(10, make_reading_json(temp=281, **long_key))],
        [make_message(11, make_reading_json(temp=282))],
    ]
    rig.run_in_parts(
        lambda: start_bridge(spark, rig.topic, target, rig.settings),
        batches,
        "json_messages",
    )
    assert contains_only_drafts(listed)
    published_df = spark.read.schema(AVRO_MESSAGE_SCHEMA).parquet(
        *map(str, after_a_day.glob("*/batch-*-*/part-*"))
    )
    assert collect_sorted_rows(published_df, "msg_id", "value") == [
        (10, encode_payload(reading(temp=281))),
        (11, encode_payload(reading(temp=282))),
    ]


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_empty_batch_leaves_no_output_folders(spark, tmp_path, file_format):
    table = FolderTable(spark, str(tmp_path), file_format)
    df = spark.range(8, numPartitions=4)
    table.create(df.schema)
    table.write(df.filter("id < 0"), "none")
    assert [
        path for path in tmp_path.iterdir() if path.is_dir()
    ] == [] and table.read().isEmpty()
    for token, condition in [("first task", "id = 0"), ("last task", "id = 7")]:
        table.write(df.filter(condition), token)
    assert collect_sorted_rows(table.read()) == [(0,), (7,)]
