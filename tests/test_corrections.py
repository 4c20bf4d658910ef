"""Tests for revising stored versions by group and for the scans a correction batch performs."""

import pytest

from skyledger.sinks.folder_tables import CatalogTable, FolderTable
from skyledger.streaming.corrections import start_corrected_measures
from tests.feed import (
    DAY,
    HOUR,
    NEW_YEAR_EPOCH,
    make_archive_rows,
    make_dataframe,
    make_message,
    encode_payload,
    reading,
    collect_sorted_rows,
)
from tests.test_upserts import (
    SCHEMA,
    make_changes_df,
    files_by_partition,
    make_keyed_table,
    find_rewritten_partitions,
)


@pytest.fixture
def job(spark, rig):
    """Return a factory mapping archive rows to a job starter and its window, superseded and current-version tables."""

    def make_job(archive_rows: list[dict]):
        archive_df = make_dataframe(spark, "readings", archive_rows)
        tables = [rig.table(name) for name in ("target", "displaced", "versions")]
        return (
            lambda: start_corrected_measures(
                spark, archive_df, rig.topic, *tables, rig.settings
            ),
            *tables,
        )

    return make_job


def test_batch_scans_stored_versions_once(rig, job, monkeypatch):
    start_job, target, _, versions = job(
        make_archive_rows(
            [reading(), reading(id=2), reading(datetime=NEW_YEAR_EPOCH + DAY)]
        )
    )
    rig.send([make_message(1, encode_payload(reading(temp=290)), NEW_YEAR_EPOCH + 10)])
    original_save, scans = FolderTable._save, []

    def save_spy(table, df, *args):
        scans.append(any("/versions/table_version" in path for path in df.inputFiles()))
        original_save(table, df, *args)

    monkeypatch.setattr(FolderTable, "_save", save_spy)
    start_job().wait()
    assert sum(scans) == 1
    assert collect_sorted_rows(target.read(), "id", "max_temp") == [
        (1, 280),
        (1, 290),
        (2, 280),
    ]
    assert collect_sorted_rows(versions.read(), "id", "temp") == [
        (1, 280),
        (1, 290),
        (2, 280),
    ]


def test_duplicates_nulls_and_stale_or_empty_batches_do_not_affect_other_versions(
    rig, job
):
    archive_rows = make_archive_rows(
        [
            reading(),
            reading(datetime=NEW_YEAR_EPOCH + 5, temp=None),
            reading(id=2),
            reading(id=None),
        ]
    )
    start_job, target, superseded, versions = job([*archive_rows, archive_rows[0]])
    correction = make_message(1, encode_payload(reading(temp=290)), NEW_YEAR_EPOCH + 10)
    batches = [
        [
            correction,
            make_message(2, encode_payload(reading(id=0)), NEW_YEAR_EPOCH + 10),
        ],
        [
            correction,
            make_message(
                3, encode_payload(reading(id=2, temp=300)), NEW_YEAR_EPOCH - HOUR
            ),
        ],
        [make_message(4, None)],
        [
            make_message(
                5,
                encode_payload(reading(datetime=NEW_YEAR_EPOCH + DAY)),
                NEW_YEAR_EPOCH + DAY,
            )
        ],
    ]
    rig.run_in_parts(start_job, batches)
    assert collect_sorted_rows(
        target.read(), "id", "n_readings", "n_from_stream", "max_temp"
    ) == [(1, 1, 1, 280), (1, 1, 1, 290), (2, 1, 0, 280)]
    assert collect_sorted_rows(superseded.read(), "id", "temp", "from_stream") == [
        (1, 280, False)
    ]
    assert collect_sorted_rows(versions.read(), "id", "temp") == [
        (1, None),
        (1, 280),
        (1, 290),
        (2, 280),
    ]


@pytest.mark.parametrize("kind", [FolderTable, CatalogTable])
def test_revision_replaces_groups_once_and_rewrites_only_affected_partitions(
    spark, tmp_path, kind
):
    table = make_keyed_table(spark, tmp_path, kind)
    table.write(
        make_changes_df(spark, (1, 0, 0), (1, DAY, 1), (2, DAY, 2), (1, 2 * DAY, 3)),
        "all",
    )
    files_before = files_by_partition(table)
    group_keys_df = make_changes_df(
        spark, (1, DAY, 0), (1, DAY, 0), (1, 2 * DAY, 0), (1, 3 * DAY, 0)
    ).select("id", "second")
    with table.revising(group_keys_df, "one") as (stored_df, write_back):
        assert collect_sorted_rows(stored_df) == [(1, DAY, 1), (1, 2 * DAY, 3)]
        write_back(make_changes_df(spark, (1, DAY, 7), (1, 3 * DAY, 8)))
    with table.revising(group_keys_df, "one") as (_, write_back):
        write_back(make_changes_df(spark, (1, DAY, 9)))
    assert collect_sorted_rows(table.read()) == [
        (1, 0, 0),
        (1, DAY, 7),
        (1, 3 * DAY, 8),
        (2, DAY, 2),
    ]
    assert 0 not in find_rewritten_partitions(files_before, files_by_partition(table))


def test_failed_revision_leaves_table_unchanged(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.write(make_changes_df(spark, (1, 0, 0)), "all")
    with pytest.raises(ConnectionError), table.revising(
        table.read().select("id", "second"), "one"
    ) as (_, write_back):
        write_back(make_changes_df(spark, (1, 0, 7)))
        raise ConnectionError
    assert collect_sorted_rows(table.read()) == [(1, 0, 0)] and not table.has_written(
        "one"
    )


def test_revision_rejects_table_with_hidden_columns(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path))
    table.create(SCHEMA, keys=["id", "second"], hidden=["id"], time_key="second")
    with pytest.raises(ValueError, match="hidden"), table.revising(
        make_changes_df(spark, (1, 0, 0)), "one"
    ):
        pass
