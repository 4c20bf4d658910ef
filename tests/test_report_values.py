"""Additional report tests on synthetic stations, checked against hand-computed values."""

from datetime import date

from tests.feed import (
    DAY,
    HOUR,
    INT_MAX,
    INT_MIN,
    NEW_YEAR_EPOCH,
    make_archive_rows,
    epoch_to_datetime,
    make_message,
    encode_payload,
    reading,
)

T = NEW_YEAR_EPOCH
START_DATE = date(2024, 1, 1)


def at(offset: int, **fields) -> dict:
    return reading(datetime=T + offset, **fields)


def make_legacy_rows(*rows: tuple) -> list[dict]:
    """Build legacy table rows from ``(idcity, offset_s, maxtemp, mintemp, avgpres)`` tuples, in insertion order."""
    return [
        dict(
            row_id=n,
            idcity=city_id,
            start_window=epoch_to_datetime(T + offset_s),
            avghumed=280.5,
        )
        | dict(zip(("maxtemp", "mintemp", "avgpres"), values))
        for n, (city_id, offset_s, *values) in enumerate(rows)
    ]


def test_stuck_sensor_run_requires_three_rows_and_six_hours_and_ignores_incomplete_rows(
    report,
):
    offsets_by_station = {
        1: (-HOUR, 0, 5 * HOUR),
        2: (-HOUR, 0, 5 * HOUR - 1),
        3: (0, DAY),
        4: (0, HOUR, DAY),
    }
    rows = [
        at(offset, id=station)
        for station, offsets in offsets_by_station.items()
        for offset in offsets
    ]
    rows += [at(HOUR, id=1, temp=290, humidity=None), at(2 * HOUR, id=4, pressure=999)]
    actual = report(
        "stuck_sensor_runs",
        "id run_start run_end n_readings",
        readings=make_archive_rows(rows),
    )
    assert actual == [(1, T - HOUR, T + 5 * HOUR, 3)]


def test_frost_spell_spans_midnight_and_ends_on_thaw_or_long_gap(report):
    series = [
        (-HOUR, 270),
        (3 * HOUR, 272),
        (4 * HOUR, 270),
        (8 * HOUR + 1, 260),
        (9 * HOUR, 273),
        (10 * HOUR, 272),
    ]
    rows = make_archive_rows([at(offset, temp=temp) for offset, temp in series])
    assert report(
        "frost_spells",
        "spell_start spell_end n_readings lowest_celsius lowest_at",
        readings=rows,
    ) == [
        (T - HOUR, T + 4 * HOUR, 3, -3, T - HOUR),
        (T + 8 * HOUR + 1, T + 8 * HOUR + 1, 1, -13, T + 8 * HOUR + 1),
        (T + 10 * HOUR, T + 10 * HOUR, 1, -1, T + 10 * HOUR),
    ]


def test_zero_fill_lowers_means_and_minimums(report):
    rows = make_archive_rows(
        [reading(temp=temp, pressure=None, humidity=0) for temp in (280, 290, None)]
    )
    actual = report(
        "zero_fill_bias",
        "field n_null min_known avg_known min_filled avg_filled",
        readings=rows * 2,
    )
    assert actual == [
        ("humidity", 0, 0, 0, 0, 0),
        ("pressure", 3, None, None, 0, 0),
        ("temp", 1, 280, 285, 0, 190),
    ]


def test_legacy_grouping_splits_windows_by_reported_maximum(report):
    sent = [
        at(0, temp_max=280),
        at(1, temp_max=283),
        at(0, id=2, temp=INT_MIN, temp_max=INT_MAX),
    ]
    messages = [
        make_message(n, encode_payload(fields)) for n, fields in enumerate(sent)
    ]
    columns = "id n_windows n_rows_named n_rows_as_written n_windows_differing max_gap"
    actual = report("rotation_impact", columns, avro_messages=messages)
    assert actual == [(1, 3, 3, 4, 2, 3), (2, 2, 2, 2, 2, 2**32 - 1)]


def test_displaced_status_requires_majority_of_station_readings(report):
    stations = [
        dict(station_id=n, lon=-3.9, lat=lat)
        for n, lat in [(1, 43.9), (2, 43.9), (3, 91.0), (4, 43.0)]
    ]
    rows = [
        reading(id=n, lon=lon)
        for n, lon in [(1, -3), (1, -4), (2, -4), (2, -4), (2, None), (3, -3), (5, -3)]
    ]
    actual = report(
        "station_registry_audit",
        "id n_displaced status",
        readings=make_archive_rows(rows),
        stations=stations,
    )
    assert actual[:2] == [(1, 1, "ok"), (2, 2, "displaced")]
    assert actual[2:] == [
        (3, None, "no_position"),
        (4, 0, "silent"),
        (5, None, "unlisted"),
    ]


def test_returning_to_previous_position_starts_new_validity_period(report):
    rows = make_archive_rows(
        [at(DAY), at(-5), at(5), at(9, lat=10), at(9, lat=44), at(20, lat=91)]
    )
    actual = report(
        "station_position_history", "valid_from valid_to lat n_readings", readings=rows
    )
    assert actual == [
        (T - 5, T + 9, 43, 2),
        (T + 9, T + DAY, 44, 1),
        (T + DAY, None, 43, 1),
    ]


def test_repair_maps_legacy_columns_to_correct_names(report):
    log = make_legacy_rows(
        (1, 0, 7, -299, 1000.0), (1, 0, INT_MAX, -300, 1000.0), (2, 0, 7, -230, 1000.0)
    )
    stations = [dict(station_id=1, lat=-26.9)]
    actual = report(
        "measure_log_repair",
        "row_id lat temp_max avg_temp lat_matches",
        measure_log=log,
        stations=stations,
    )
    assert actual == [
        (0, -26, 280, 280.5, True),
        (1, -27, INT_MAX + 273, 280.5, False),
        (2, 43, 280, 280.5, None),
    ]


def test_dashboard_averages_only_current_rows(report):
    log = make_legacy_rows(
        (1, 0, 7, 0, 900),
        (1, 0, 7, 0, 1000),
        (1, 0, 68, 0, 1010),
        (1, 1, 9, 0, 499),
        (0, 0, 7, 0, 1000),
    )
    columns = "idcity day name n_log_rows n_windows top_maxtemp avg_pressure"
    actual = report(
        "measure_log_dashboard",
        columns,
        measure_log=log,
        stations=[dict(station_id=1, name=" Pier")],
    )
    assert actual == [(1, START_DATE, " Pier", 4, 2, 9, 1005)]


def test_country_rollup_weights_stations_equally(report):
    rows = make_archive_rows(
        [
            reading(id=n, temp=temp)
            for n, temp in [(1, 270), (1, 272), (1, 274), (2, 282), (3, 292)]
        ]
    )
    stations = [dict(station_id=1, country=" aa "), dict(station_id=2, country="AA")]
    actual = report(
        "country_daily_rollup",
        "country n_stations n_readings avg_temp",
        readings=rows,
        stations=stations,
    )
    assert actual == [("AA", 2, 4, 277), ("all", 3, 5, 282), ("unknown", 1, 1, 292)]


def test_grid_cells_round_down_and_wrap_at_boundaries(report):
    rows = [reading(lon=180, lat=90), reading(id=2, lon=-176, lat=85, pressure=990)]
    rows.append(reading(lon=-1, lat=4, pressure=499))
    actual = report(
        "grid_hourly_map",
        "cell_lon cell_lat n_stations avg_pressure",
        readings=make_archive_rows(rows),
    )
    assert actual == [(-180, 85, 2, 995), (-5, 0, 1, None)]


def test_baseline_temperature_is_median_of_at_least_three_days(report):
    rows = [
        at(day * DAY, temp=temp) for day, temp in enumerate([270, 271, 274, 300])
    ] + [at(9, temp=260), at(HOUR)]
    actual = report(
        "diurnal_anomalies",
        "max_temp n_days usual_temp departure",
        readings=make_archive_rows(rows),
    )
    assert actual == sorted(
        [
            (280, 1, None, None),
            *((temp, 4, 272.5, temp - 272.5) for temp in (270, 271, 274, 300)),
        ]
    )


def test_quantiles_are_observed_temperatures_within_latitude_band(report):
    rows = make_archive_rows(
        [reading(lat=-1, temp=250 + n) for n in range(11)]
        + [reading(lat=90), reading(lat=91)]
    )
    actual = report(
        "approx_temp_quantiles",
        "lat_band n_readings p05 p50 p95",
        readings=[*rows, *[rows[0]] * 20],
    )
    assert actual == [(-10, 11, 250, 255, 260), (80, 1, 280, 280, 280)]
