"""Tests that jobs updating stored tables are idempotent, resumable and can be limited to a date range."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from skyledger.plans.archive import derived_tables
from skyledger.plans.archive.measure_log import get_latest_snapshots
from skyledger.plans.archive.readings import (
    load_archive,
    merge_into_archive,
    open_archive,
)
from skyledger.plans.quality.values import validate_readings
from skyledger.sinks.batch_tables import DatedTable, SnapshotTable
from skyledger.sources.tables import read_table
from tests.comparison import assert_matches_sql
from tests.feed import (
    DAY,
    NEW_YEAR_EPOCH,
    make_archive_rows,
    make_dataframe,
    epoch_to_datetime,
    make_message,
    encode_payload,
    reading,
    collect_sorted_rows,
    write_tables,
)


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    target = str(tmp_path)
    archive_rows = make_archive_rows(
        [reading(), reading(id=2), reading(datetime=NEW_YEAR_EPOCH - DAY)]
    )
    load_archive(make_dataframe(spark, "readings", archive_rows), target)
    unaffected_files = open_archive(spark, target).read(["2023-12-31"]).inputFiles()
    messages = [
        make_message(1, encode_payload(reading(temp=281)), arrived=NEW_YEAR_EPOCH + 1),
        make_message(
            2, encode_payload(reading(id=2, temp=282)), arrived=NEW_YEAR_EPOCH
        ),
        make_message(3, encode_payload(reading(id=3, temp=283))),
    ]
    for _ in range(2):
        merge_into_archive(make_dataframe(spark, "avro_messages", messages), target)
        assert collect_sorted_rows(
            open_archive(spark, target).read(), "id", "temp"
        ) == [(1, 280), (1, 281), (2, 280), (3, 283)]
    assert (
        open_archive(spark, target).read(["2023-12-31"]).inputFiles()
        == unaffected_files
    )


def test_backfill_overwrites_only_requested_dates(spark, tmp_path):
    def make_three_day_readings(temp):
        readings = [
            reading(datetime=NEW_YEAR_EPOCH + t, temp=temp)
            for t in (-1, 0, DAY - 1, DAY)
        ]
        return make_dataframe(spark, "readings", make_archive_rows(readings))

    derived_tables.backfill_measures(make_three_day_readings(274), str(tmp_path))
    for _ in range(2):
        table = derived_tables.backfill_measures(
            make_three_day_readings(275),
            str(tmp_path),
            date(2024, 1, 1),
            date(2024, 1, 1),
        )
        assert [
            maxtemp
            for _, maxtemp in collect_sorted_rows(
                table.read(), "start_window", "maxtemp"
            )
        ] == [1, 2, 2, 1]


def test_daily_loads_resume_after_failure_and_apply_exactly_once(
    spark, hostile_dir, tmp_path, monkeypatch
):
    readings_df = read_table(spark, hostile_dir, "readings")
    target = str(tmp_path)
    original_replace_dates = DatedTable.replace_dates

    def fail_after_first_write(table, df, token):
        if table.versions():
            raise ConnectionError("stopped")
        original_replace_dates(table, df, token)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DatedTable, "replace_dates", fail_after_first_write)
        derived_tables.apply_daily_loads(readings_df, target, date.max)
    # The first day is already applied, so its readings can be omitted or safely passed again.
    derived_tables.apply_daily_loads(
        readings_df.filter(col("arrived_at") >= epoch_to_datetime(NEW_YEAR_EPOCH)),
        target,
        date.max,
    )
    table = derived_tables.apply_daily_loads(readings_df, target, date.max)
    assert_matches_sql(
        derived_tables.hourly_statistics(table),
        derived_tables.hourly_stats_refresh,
        hostile_dir,
    )


def test_repeated_compaction_changes_only_counts(spark, hostile_dir):
    compacted_df = get_latest_snapshots(read_table(spark, hostile_dir, "measure_log"))
    assert collect_sorted_rows(
        get_latest_snapshots(compacted_df), "row_id", "n_copies"
    ) == collect_sorted_rows(compacted_df.select("row_id", lit(1)))


def test_invalid_readings_are_quarantined_with_failed_rules(spark, tmp_path):
    rows = make_archive_rows(
        [
            reading(),
            reading(humidity=None),
            reading(temp=-9999, lon=200),
            reading(datetime=0),
        ]
    )
    valid_table, quarantine_table = (
        SnapshotTable(spark, str(tmp_path / name)) for name in ("checked", "quarantine")
    )
    validate_readings(
        make_dataframe(spark, "readings", rows + rows), valid_table, quarantine_table
    )
    assert collect_sorted_rows(valid_table.read(), "reading_id") == [(0,), (1,)]
    assert collect_sorted_rows(
        quarantine_table.read(), "reading_id", "failed_rules"
    ) == [(2, "lon,temp,temp_order"), (3, "clock")]


def test_incomplete_day_is_deferred_and_applied_days_are_not_rescanned(spark, tmp_path):
    target = str(tmp_path / "hours")
    dec_31 = date(2023, 12, 31)
    jan_1 = date(2024, 1, 1)
    rows = make_archive_rows(
        [reading(datetime=NEW_YEAR_EPOCH + t) for t in (-10, 0, 10, 20)]
    )
    derived_tables.apply_daily_loads(
        make_dataframe(spark, "readings", rows[:2]), target, complete_through=dec_31
    )
    readings_df = read_table(spark, write_tables(tmp_path, readings=rows), "readings")
    table = derived_tables.apply_daily_loads(
        readings_df, target, complete_through=jan_1
    )
    assert collect_sorted_rows(
        derived_tables.hourly_statistics(table), "hour_start", "n_readings"
    ) == [(NEW_YEAR_EPOCH - 3600, 1), (NEW_YEAR_EPOCH, 3)]

    pending_df = derived_tables.get_pending_readings(readings_df, [dec_31], jan_1)
    scan = pending_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        "GreaterThanOrEqual(arrived_at," in scan.metadata().apply("PushedFilters")
        and pending_df.count() == 3
    )
