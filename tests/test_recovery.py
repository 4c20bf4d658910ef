"""Tests for message salvage, repair, retention, outage infill and cold wave detection against hand-computed results."""

from pathlib import Path

import pytest

from skyledger.plans.archive.repair import repaired
from skyledger.plans.archive.retention import TieredArchive, thin_archive
from skyledger.plans.ingest.salvage import salvage_messages
from skyledger.plans.spatial.cold_waves import find_cold_waves
from skyledger.plans.spatial.infill import fill_outages
from skyledger.schemas import MEASURED_FIELDS
from tests.feed import (
    DAY,
    HOUR,
    NEW_YEAR_EPOCH,
    make_archive_rows,
    make_dataframe,
    make_message,
    reading,
    collect_sorted_rows,
)


def test_salvage_uses_first_valid_source_and_writes_no_duplicates(spark, tmp_path):
    # Synthetic messages, each deliberately corrupted.
    payloads = [
        '{"id":1,"datetime":5,"temp":"warm","TEMP":1,"Temp":2,"TEMP":"3.9","main":{"temp":4}}',
        '{"id":1,"datetime":5,"TEMP":1,"Temp":null,"main":{"temp":2,"temp":280.99999999999999999}}',
        '{"id":1,"datetime":5,"main":{"temp":2},"main":"{\\"temp\\":3}"}',
        '{"datetime":1704067200999.99999999999}',
        '{"id":1,"datetime":"1.7040672e12"}',
        '{"id":1,"datetime":5,"x":' + "[" * 1100 + "]" * 1100 + ',"main":{"temp":7}}',
        '{"id":1,"datetime":5,"TEMP":1} and more',
        '{"id":1,"TEMP":1}',
    ]
    messages = make_dataframe(
        spark,
        "json_messages",
        [make_message(n, payload, key="-4.2e1") for n, payload in enumerate(payloads)],
    )
    salvage_messages(messages.filter("msg_id < 2"), str(tmp_path))
    salvaged_df = salvage_messages(messages, str(tmp_path)).read()
    assert collect_sorted_rows(
        salvaged_df, "msg_id", "temp", "id", "datetime", "recovered"
    ) == [
        (0, 3, 1, 5, "temp"),
        (1, 280, 1, 5, "temp"),
        (3, None, -42, NEW_YEAR_EPOCH, "id,datetime"),
        (4, None, 1, NEW_YEAR_EPOCH, "datetime"),
        (5, 7, 1, 5, "temp"),
    ]


def test_repair_corrects_or_nulls_invalid_values_and_is_idempotent(spark):
    invalid_rows = [
        reading(temp=-93, pressure=101399, lon=360),
        reading(temp=0, humidity=101, temp_min=300, temp_max=290),
        reading(lat=91, temp_min=341, temp_max=200),
        reading(lat=None, id=2),
    ]
    stations = make_dataframe(
        spark,
        "stations",
        [dict(station_id=1, lon=-7.9, lat=43.9), dict(station_id=2, lon=1.0, lat=95.0)],
    )
    repaired_df = repaired(
        make_dataframe(spark, "readings", make_archive_rows(invalid_rows) * 2), stations
    )
    assert collect_sorted_rows(
        repaired_df, "reading_id", *MEASURED_FIELDS, "changed"
    ) == [
        (0, 0, 43, 180, 1013, 50, 279, 281, "lon,temp,pressure"),
        (1, 3, 43, None, 1000, None, 290, 300, "temp,humidity,temp_min,temp_max"),
        (2, -7, 43, 280, 1000, 50, None, 200, "lon,lat,temp_min"),
        (3, 3, None, 280, 1000, 50, 279, 281, ""),
    ]
    assert (
        collect_sorted_rows(repaired(repaired_df, stations), "changed") == [("",)] * 4
    )


def test_retention_resumes_without_double_counting_and_deletes_only_owned_directories(
    spark, tmp_path, monkeypatch
):
    rows = make_archive_rows(
        [
            reading(temp=270 + day, datetime=NEW_YEAR_EPOCH + day * DAY)
            for day in range(5)
        ]
    )
    readings = make_dataframe(
        spark, "readings", [{**row, "datetime": NEW_YEAR_EPOCH} for row in rows] * 2
    )
    tier_dirs = str(tmp_path / "raw"), str(tmp_path / "summaries")
    archive = TieredArchive(spark, *tier_dirs)
    archive.store(readings)

    def list_partition_days() -> list[str]:
        return sorted(
            path.name[-2:] for path in (tmp_path / "raw").glob("*/arrival_date=*")
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(archive.raw, "expire_before", lambda _: 1 / 0)
        archive.thin(3)
    assert [
        Path(path).name[-2:] for path in thin_archive(spark, *tier_dirs, days_to_keep=2)
    ] == ["01", "02"]
    assert len(list_partition_days()) == 5
    assert archive.thin(2) == []
    assert (
        list_partition_days()
        == [day[-2:] for day in archive.raw.dates()]
        == ["03", "04", "05"]
    )
    assert collect_sorted_rows(
        archive.hourly_statistics(),
        "tier",
        "n_readings",
        "min_temp",
        "max_temp",
        "avg_temp",
    ) == [
        ("raw", 3, 272, 274, 273.0),
        ("summary", 2, 270, 271, 270.5),
    ]
    with pytest.raises(ValueError, match="folded"):
        archive.store(readings)


def test_infill_corrects_neighbour_bias_and_requires_twelve_overlapping_hours(spark):
    def make_series(station_id: int, temp: int, *hours: int) -> list[dict]:
        return [
            reading(id=station_id, temp=temp, datetime=NEW_YEAR_EPOCH + hour * HOUR)
            for hour in hours
        ]

    series = [
        *make_series(1, 280, *range(12)),
        *make_series(2, 275, *range(12)),
        *make_series(2, 277, 12),
        *make_series(3, 300, *range(2, 13)),
    ]
    stations = make_dataframe(
        spark,
        "stations",
        [dict(station_id=n, lon=3.0, lat=43 + n / 10) for n in range(5)],
    )
    assert collect_sorted_rows(
        fill_outages(
            make_dataframe(spark, "readings", make_archive_rows(series)), stations
        )
    ) == [(1, NEW_YEAR_EPOCH + 12 * HOUR, 1, 282.0)]


def test_cold_waves_wrap_in_longitude_but_not_over_the_poles(spark):
    observations = [
        (0, 179, 10, 260),
        (1, 180, 15, 272),
        (1, -171, 20, 265),
        (3, -171, 20, 272),
        (0, 0, 90, 250),
    ]
    extra_observations = [(0, 0, -90, 251), (2, -171, 20, 272), (2, -172, 21, 274)]
    records = [
        reading(id=n, datetime=hour * HOUR - DAY, lon=lon, lat=lat, temp=temp)
        for n, (hour, lon, lat, temp) in enumerate(observations + extra_observations)
    ]
    assert collect_sorted_rows(
        find_cold_waves(make_dataframe(spark, "readings", make_archive_rows(records)))
    ) == [
        (-DAY, 0, -90, -DAY, 1, 1, 1, 1, -22),
        (-DAY, 0, 85, -DAY, 1, 1, 1, 1, -23),
        (-DAY, 175, 10, HOUR - DAY, 3, 3, 2, 3, -13),
        (3 * HOUR - DAY, -175, 20, 3 * HOUR - DAY, 1, 1, 1, 1, -1),
    ]
