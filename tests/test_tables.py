"""Tests for the sink tables that jobs write to."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from skyledger import folders
from skyledger.sinks.batch_tables import DatedTable, SnapshotTable
from skyledger.sinks.documents import (
    MongoCollection,
    open_json_table,
    with_deterministic_id,
)
from skyledger.sinks.folder_tables import CatalogTable, FolderTable
from skyledger.sinks.jdbc import JdbcTable
from tests.feed import epoch_to_datetime, fail_first_attempt, collect_sorted_rows

SCHEMA = (
    StructType()
    .add("id", "integer")
    .add("lon", "integer")
    .add("value", "float")
    .add("at", "timestamp")
)


def rows(spark, *records):
    return spark.createDataFrame(
        [(*record, epoch_to_datetime(-1)) for record in records], SCHEMA
    )


def with_failing_row(df):
    """Return a DataFrame that raises an error when the row with id 1 is evaluated."""
    return df.withColumn(
        "id", when(col("id") == 1, raise_error("lost")).otherwise(col("id"))
    )


@pytest.fixture(params=["folder", "documents", "catalog", "jdbc"])
def reopen(request, spark, tmp_path, derby_url):
    """Return a factory that reopens the same table on each call to simulate a job restart."""
    table_name = tmp_path.name
    return {
        "folder": lambda: FolderTable(spark, str(tmp_path)),
        "documents": lambda: open_json_table(spark, str(tmp_path)),
        "catalog": lambda: CatalogTable(spark, table_name, str(tmp_path)),
        "jdbc": lambda: JdbcTable(spark, derby_url, table_name),
    }[request.param]


def test_append_is_idempotent_per_token(spark, reopen):
    for token in ("a", "b", "a"):
        table = reopen()
        table.create(SCHEMA)
        table.write(rows(spark, (1, 0, 0.5), (1, 0, 0.5)), token)
    assert collect_sorted_rows(table.read()) == [(1, 0, 0.5, -1)] * 4


def test_upsert_supports_hidden_key_columns(spark, reopen):
    batches = {
        "a": [(1, 0, 1.0), (1, 5, 2.0)],
        "b": [(1, 5, None), (2, 0, 4.0)],
        "c": [],
        "d": [(2, 0, 5.0)],
    }
    for token in [*batches, "a"]:
        table = reopen()
        table.create(SCHEMA, keys=["id", "lon"], hidden=["lon"])
        table.write(rows(spark, *batches[token]), token)
    assert table.read().columns == ["id", "value", "at"]
    assert collect_sorted_rows(table.read(), "id", "value") == [
        (1, None),
        (1, 1.0),
        (2, 5.0),
    ]


def test_failed_write_commits_no_rows_and_can_be_retried(spark, reopen):
    table = reopen()
    batch_df = rows(spark, *((n, 0, 0.0) for n in range(20)))
    table.create(SCHEMA)
    with pytest.raises(PySparkException):
        table.write(with_failing_row(batch_df), "a")
    assert table.read().isEmpty()
    table.write(batch_df, "a")
    assert table.read().count() == 20


def test_jdbc_table_rejects_batch_staged_twice(spark, derby_url, monkeypatch):
    table = JdbcTable(spark, derby_url, "staged_twice")
    table.create(SCHEMA)
    original_load = table._load
    monkeypatch.setattr(
        table,
        "_load",
        lambda df, *args, **kwargs: original_load(df.union(df), *args, **kwargs),
    )
    with pytest.raises(RuntimeError, match="does not hold the 1 rows"):
        table.write(rows(spark, (1, 0, 0.0)), "a")
    assert table.read().isEmpty()


def test_folder_table_rejects_conflicting_definition(spark, tmp_path):
    FolderTable(spark, str(tmp_path)).create(SCHEMA, keys=["id"])
    with pytest.raises(ValueError, match="other columns or keys"):
        FolderTable(spark, str(tmp_path)).create(SCHEMA)


def test_snapshot_replace_is_atomic(spark, tmp_path):
    table = (
        SnapshotTable(spark, str(tmp_path))
        .replace(rows(spark, (7, 0, 0.0)))
        .replace(rows(spark, (8, 0, 0.0)))
    )
    with pytest.raises(PySparkException):
        table.replace(with_failing_row(rows(spark, (1, 0, 0.0), (2, 0, 0.0))))
    assert collect_sorted_rows(table.read(), "id") == [(8,)]


def test_replace_dates_is_atomic_and_preserves_other_partitions(spark, tmp_path):
    def make_dated_df(*pairs):
        return spark.createDataFrame(
            [(n, date(1969, 12, day)) for n, day in pairs], "id INT, day DATE"
        )

    table = DatedTable(spark, str(tmp_path), "day")
    table.replace_dates(make_dated_df((10, 1), (11, 1), (20, 2), (30, 3)))
    table.replace_dates(make_dated_df((12, 1), (40, 4)))
    with pytest.raises(PySparkException):
        table.replace_dates(with_failing_row(make_dated_df((1, 2), (31, 3))))
    assert collect_sorted_rows(table.read(), "id") == [(12,), (20,), (30,), (40,)]
    assert collect_sorted_rows(table.read(["1969-12-02", "1969-12-25"]), "id") == [
        (20,)
    ]


def test_temp_dirs_are_created_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in str(
        folders.create_temp_dir(spark, "test")
    )


def test_shared_dir_is_required_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.get_shared_dir(spark)


def test_task_retry_writes_rows_exactly_once(spark, reopen):
    table = reopen()
    table.create(SCHEMA)
    table.write(
        fail_first_attempt(rows(spark, (1, 3, 0.5), (2, 3, 1.5)).coalesce(1)), "first"
    )
    assert collect_sorted_rows(table.read(), "id", "value") == [(1, 0.5), (2, 1.5)]


def test_children_returns_sorted_names_matching_prefix(spark, tmp_path):
    folder = folders.HadoopPath(spark, str(tmp_path))
    assert folder.children() == (folder / "missing").children() == []
    for name in ("day=2, late", "day=1", "other"):
        (tmp_path / name).mkdir()
    assert folder.children("day=") == ["day=1", "day=2, late"]


def test_keyless_document_ids_are_deterministic_across_retries(spark):
    batch_df = rows(spark, (1, 0, 0.5), (1, 0, 0.5), (2, None, None))
    ids = collect_sorted_rows(with_deterministic_id(batch_df, "a"), "_id")
    assert (
        len(set(ids)) == 3
        and collect_sorted_rows(
            with_deterministic_id(batch_df.repartition(3), "a"), "_id"
        )
        == ids
    )
    assert not set(ids) & set(
        collect_sorted_rows(with_deterministic_id(batch_df, "b"), "_id")
    )
    collection = MongoCollection(spark, "mongodb://host", "weather", "documents")
    collection.create(SCHEMA)
    assert collection.write_options()["idFieldList"] == "_id"
