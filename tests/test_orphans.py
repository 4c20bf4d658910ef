"""Tests for matching orphan readings (those without a station id) to stations. The stations built here are synthetic."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from skyledger.plans.models.orphans import match_orphans, orphan_reading_match
from tests.feed import (
    HOUR,
    NEW_YEAR_EPOCH,
    make_archive_rows,
    make_dataframe,
    reading,
    collect_sorted_rows,
    write_tables,
)


def is_matchable(row: dict) -> bool:
    valid_ranges = {
        "temp": (180, 340),
        "lon": (-180, 180),
        "lat": (-90, 90),
        "datetime": (-(2**31), 2**31),
    }
    return all(
        row[name] is not None and low <= row[name] <= high
        for name, (low, high) in valid_ranges.items()
    )


@pytest.mark.parametrize("scale", ["hostile", "sf0.01"])
def test_matches_are_valid_candidates_and_outperform_most_frequent_baseline(
    spark, data_root, hostile_dir, scale
):
    data_dir = hostile_dir if scale == "hostile" else str(data_root / scale)
    source_rows = pq.read_table(f"{data_dir}/readings.parquet").to_pylist()
    rows_by_id = {row["reading_id"]: row for row in source_rows if is_matchable(row)}
    ids_to_match = {
        reading_id
        for reading_id, row in rows_by_id.items()
        if not row["id"] or reading_id % 10 == 0
    }
    candidates_by_location = defaultdict(Counter)
    for row in (
        rows_by_id[reading_id] for reading_id in rows_by_id.keys() - ids_to_match
    ):
        candidates_by_location[row["lon"], row["lat"]][row["id"]] += 1

    matches = orphan_reading_match(spark, data_dir).collect()
    assert sorted(match.reading_id for match in matches) == sorted(ids_to_match)
    for match in matches:
        row = rows_by_id[match.reading_id]
        candidates = candidates_by_location[row["lon"], row["lat"]]
        most_frequent_id = min(
            candidates,
            key=lambda station_id: (-candidates[station_id], station_id),
            default=None,
        )
        assert match[1:4] == (
            row["id"] or None,
            len(candidates),
            most_frequent_id,
        ) and match.matched_id in (candidates or [None])
    if scale != "hostile":
        error_counts = Counter(
            name
            for m in matches
            for name in ("baseline", "matched_id")
            if m.actual not in (None, m[name])
        )
        assert error_counts["matched_id"] <= 0.4 * error_counts["baseline"]


def test_held_out_ids_do_not_leak_into_matches(spark, hostile, hostile_dir, tmp_path):
    perturbed_rows = [
        {**row, "id": 77} if row["id"] and row["reading_id"] % 10 == 0 else row
        for row in hostile["readings"]
    ]
    data_dirs = hostile_dir, write_tables(tmp_path, readings=perturbed_rows)
    original, perturbed = (
        collect_sorted_rows(orphan_reading_match(spark, data_dir).drop("actual"))
        for data_dir in data_dirs
    )
    assert original == perturbed


def test_reporting_offset_and_pressure_distinguish_colocated_stations(spark, tmp_path):
    profiles = {1: (0, 1000), 2: (700, 1000), 3: (0, 950)}
    labeled_rows = [
        reading(
            id=station_id,
            datetime=NEW_YEAR_EPOCH + hour * HOUR + offset,
            pressure=pressure,
        )
        for station_id, (offset, pressure) in profiles.items()
        for hour in range(5)
    ]
    orphan_rows = [
        reading(id=0, datetime=NEW_YEAR_EPOCH + 5 * HOUR + offset, pressure=pressure)
        for offset, pressure in profiles.values()
    ]
    readings = make_dataframe(
        spark,
        "readings",
        make_archive_rows([*orphan_rows, reading(id=None, lon=99), *labeled_rows]),
    )
    matches = collect_sorted_rows(
        match_orphans(readings, str(tmp_path)).read(),
        "reading_id",
        "n_candidates",
        "matched_id",
    )
    assert matches == [(0, 3, 1), (1, 3, 2), (2, 3, 3), (3, 0, None)]
