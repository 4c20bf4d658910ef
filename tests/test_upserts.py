"""Tests for keyed folder tables: upserts process only the affected partitions, and reads are plain scans."""

import random
import re
import uuid
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from skyledger.operators.measures import COUNTED_MEASURES_LAYOUT
from skyledger.operators.windows import Windows
from skyledger.sinks.commits import PartitionFolders
from skyledger.sinks.folder_tables import CatalogTable, FolderTable, Partitioning
from skyledger.streaming.measures import start_measures
from tests.feed import (
    DAY,
    HOUR,
    NEW_YEAR_EPOCH,
    make_message,
    encode_payload,
    reading,
    collect_sorted_rows,
)

SCHEMA = (
    StructType()
    .add("id", "long")
    .add("second", "long")
    .add("value", "long")
    .add("is_deleted", "boolean")
)


def make_keyed_table(spark, folder, kind=FolderTable, **options) -> FolderTable:
    table = kind(
        spark, *([folder.name] if kind is CatalogTable else []), str(folder), **options
    )
    table.create(SCHEMA, keys=["id", "second"], time_key="second")
    return table


def make_changes_df(spark, *rows):
    """Build a DataFrame of changes from ``(id, second, value)`` tuples. A value of None deletes the key."""
    values_sql = ", ".join(
        f"({row[0]}, {row[1]}, {row[2]})".replace("None", "NULL") for row in rows
    )
    columns = "BIGINT(col1) AS id, BIGINT(col2) AS second, BIGINT(col3) AS value, col3 IS NULL AS is_deleted"
    return spark.sql(f"SELECT {columns} FROM VALUES {values_sql}").coalesce(1)


def files_by_partition(table: FolderTable) -> dict[int, set[str]]:
    files = {}
    for path in table.read().inputFiles():
        files.setdefault(int(re.search(r"table_part=(-?\d+)", path)[1]), set()).add(
            path
        )
    return files


def find_rewritten_partitions(before: dict, after: dict) -> set[int]:
    return {
        partition
        for partition in before.keys() | after.keys()
        if before.get(partition) != after.get(partition)
    }


@pytest.mark.parametrize(
    "kind, options",
    [
        (
            FolderTable,
            {"partitioning": Partitioning(HOUR, buckets=2), "keep_writes": 0},
        ),
        (FolderTable, {"file_format": "json"}),
        (CatalogTable, {"keep_writes": 0}),
    ],
)
def test_random_upserts_and_deletes_match_reference_dict(
    spark, tmp_path, capsys, kind, options
):
    rng, expected = random.Random(5), {}
    keys = [
        (station, second)
        for station in (None, 1, 2)
        for second in (None, -1, 0, HOUR, DAY)
    ]
    for token in range(6):
        if token % 3 == 0:
            table = make_keyed_table(spark, tmp_path, kind, **options)
        batch = {key: rng.choice([None, token, token]) for key in rng.sample(keys, 7)}
        table.write(
            make_changes_df(spark, *((*key, value) for key, value in batch.items())),
            str(token),
        )
        expected |= batch
    actual = collect_sorted_rows(table.read())
    assert len(actual) == len(set(actual))
    assert set(actual) == {
        (*key, value) for key, value in expected.items() if value is not None
    }
    table.read().explain()
    assert not re.search("Exchange|Window|Aggregate|Filter ", capsys.readouterr().out)


def test_upsert_does_not_read_or_rewrite_unaffected_partitions(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.write(
        make_changes_df(
            spark, *((station, day * DAY, 0) for station in (1, 2) for day in range(3))
        ),
        "all",
    )
    before = files_by_partition(table)
    unaffected_files = {
        Path(path.removeprefix("file://")) for path in before[0] | before[2]
    }
    original_contents = {path: path.read_bytes() for path in unaffected_files}
    for path in unaffected_files:
        path.write_bytes(b"made unreadable for the test")
    table.write(make_changes_df(spark, (1, DAY, 7)), "one")
    assert collect_sorted_rows(
        table.read_partitions_of(make_changes_df(spark, (9, DAY + 5, 0)))
    ) == [(1, DAY, 7), (2, DAY, 0)]
    assert find_rewritten_partitions(before, files_by_partition(table)) == {1}
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert table.read().count() == 6


def test_deleted_keys_are_removed_from_current_data_files(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.write(make_changes_df(spark, (1, 0, 0), (2, 0, 0), (1, DAY, 0)), "all")
    table.write(
        make_changes_df(spark, (1, 0, None), (1, DAY, None), (5, 2 * DAY, None)),
        "removals",
    )
    result_df = FolderTable(spark, str(tmp_path)).read()
    assert (
        collect_sorted_rows(result_df) == [(2, 0, 0)]
        and spark.read.parquet(*result_df.inputFiles()).count() == 1
    )


def test_station_lookup_prunes_buckets_without_time_key(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path))
    table.create(StructType.fromDDL("id BIGINT, start BIGINT"), keys=["id", "start"])
    table.write(
        spark.range(20_000, numPartitions=1).selectExpr(
            "id % 2000 AS id", "id AS start"
        ),
        "all",
    )
    bucket_df = table.read_partitions_of(spark.sql("SELECT INT(1234) AS id"))
    assert bucket_df.filter("id = 1234").count() == 10 and bucket_df.count() <= 2000
    assert (
        table.read_partitions_of(spark.range(1500)).filter("id < 1500").count()
        == 15_000
    )


def test_writes_expire_old_versions_without_listing_them_and_retain_tokens(
    spark, tmp_path, listed
):
    query_id = uuid.uuid4()
    table = make_keyed_table(spark, tmp_path, keep_writes=2)
    table.write(make_changes_df(spark, (0, -DAY, 0)), "history")
    table.write(make_changes_df(spark, (0, 0, 0)), "replaced")
    for batch_id in range(25):
        snapshot_df = table.read() if batch_id == 23 else None
        listed.clear()
        table.write(
            make_changes_df(spark, (batch_id % 20, 0, batch_id)),
            f"{query_id}-{batch_id}",
        )
        assert all("/_draft-" in path for path in listed)
        assert snapshot_df is None or snapshot_df.count() == 21
    assert len(list(tmp_path.glob("table_version=*"))) == 5 and not list(
        tmp_path.glob("_draft*")
    )
    assert (
        len(files_by_partition(table)[0]) <= spark.sparkContext.defaultParallelism + 2
    )
    reopened_table = make_keyed_table(spark, tmp_path)
    tokens = [
        "history",
        "replaced",
        *(f"{query_id}-{batch_id}" for batch_id in (0, 24, 25)),
    ]
    assert [reopened_table.has_written(token) for token in tokens] == [
        True,
        True,
        True,
        True,
        False,
    ]


def test_cleanup_preserves_folders_from_previous_runs(spark, tmp_path):
    make_keyed_table(spark, tmp_path).write(
        make_changes_df(spark, (1, 0, 0)), "earlier"
    )
    existing_paths = set(tmp_path.rglob("*"))
    table = make_keyed_table(spark, tmp_path, keep_writes=0)
    for value in (1, 2):
        table.write(make_changes_df(spark, (1, 0, value)), str(value))
    assert existing_paths <= set(tmp_path.rglob("*")) and collect_sorted_rows(
        table.read()
    ) == [(1, 0, 2)]


@pytest.mark.parametrize(
    "step", [(PartitionFolders, "commit"), (CatalogTable, "_register")]
)
def test_interrupted_write_is_not_visible_until_retried(
    spark, tmp_path, monkeypatch, step
):
    table = make_keyed_table(spark, tmp_path, CatalogTable)
    batch_df = make_changes_df(spark, (1, 0, 1), (1, DAY, 1))
    table.write(make_changes_df(spark, (1, 0, 0), (2, 0, 0)), "first")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(*step, lambda *_: 1 / 0)
        table.write(batch_df, "second")
    assert collect_sorted_rows(table.read()) == [(1, 0, 0), (2, 0, 0)]
    make_keyed_table(spark, tmp_path, CatalogTable).write(batch_df, "second")
    assert collect_sorted_rows(table.read()) == [(1, 0, 1), (1, DAY, 1), (2, 0, 0)]


@pytest.mark.parametrize("keys", [["id"], []])
def test_new_catalog_table_registers_existing_data(spark, tmp_path, keys):
    table = FolderTable(spark, str(tmp_path))
    table.create(SCHEMA, keys)
    table.write(make_changes_df(spark, (1, 0, 0), (2, 0, 0)), "first")
    catalog_table = CatalogTable(spark, tmp_path.name, str(tmp_path))
    catalog_table.create(SCHEMA, keys)
    assert collect_sorted_rows(spark.table(tmp_path.name)) == [(1, 0, 0), (2, 0, 0)]


def test_late_reading_rewrites_only_its_partition_and_valid_batches_write_no_rejects(
    spark, rig
):
    target = FolderTable(
        spark, str(rig.folder / "measures"), partitioning=Partitioning(HOUR, buckets=2)
    )
    event_times = [NEW_YEAR_EPOCH + hour * HOUR + 10 for hour in range(3)]
    rig.send(
        [
            make_message(0, encode_payload(reading(id=station, datetime=ts)))
            for station in range(8)
            for ts in event_times
        ]
    )
    settings = replace(rig.settings, interval="1 second")
    with start_measures(
        spark, rig.topic, target, rig.table("rejects"), settings
    ) as job:
        job.catch_up()
        before = files_by_partition(target)
        rig.send(
            [
                make_message(
                    1,
                    encode_payload(reading(id=3, datetime=event_times[0], temp=300)),
                    NEW_YEAR_EPOCH + 2 * DAY,
                )
            ]
        )
        job.catch_up()
    (partition,) = find_rewritten_partitions(before, files_by_partition(target))
    assert len(before) == 6 and partition // 2 == NEW_YEAR_EPOCH // HOUR
    updated_rows = collect_sorted_rows(
        target.read().filter("maxtemp = 27"), "idcity", "start_window"
    )
    assert updated_rows == [(3, event_times[0] - 1), (3, event_times[0])]
    assert target.read().count() == 48
    assert [path for path in (rig.folder / "rejects").iterdir() if path.is_dir()] == []


class RecordingTable:
    """Fake sink that records the station, window start and reading count of the rows in each write."""

    def __init__(self):
        self.writes = []

    def create(self, *args):
        pass

    def write(self, df, token):
        self.writes.append(
            collect_sorted_rows(df, "idcity", "start_window", "n_readings")
        )


@pytest.mark.parametrize("size, slide", [(1800, 60), (70, 7), (75, 7)])
def test_micro_batch_writes_only_updated_sliding_windows(spark, rig, size, slide):
    rng = random.Random(size)
    target = RecordingTable()
    counts = Counter()
    expected = []

    def run_job():
        settings = replace(rig.settings, state_partitions=2)
        windows = Windows(size, slide)
        start_measures(
            spark,
            rig.topic,
            target,
            rig.table("rejects"),
            settings,
            windows,
            COUNTED_MEASURES_LAYOUT,
        ).wait()

    for readings_per_station in (12, 1, 2):
        events = [
            (station, rng.randint(-2 * size, 2 * size))
            for station in range(150)
            for _ in range(readings_per_station)
        ]
        rig.send(
            [
                make_message(0, encode_payload(reading(id=station, datetime=ts)))
                for station, ts in events
            ]
        )
        updated_windows = [
            (station, start)
            for station, ts in events
            for start in range(ts - ts % slide, ts - size, -slide)
        ]
        counts.update(updated_windows)
        expected.append(
            sorted((*window, counts[window]) for window in set(updated_windows))
        )
        run_job()
    rig.forget_last_batch()
    run_job()
    assert target.writes == [*expected, expected[-1]]
