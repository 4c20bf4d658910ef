"""Edge-case tests for reports, checked against hand-computed values."""

from datetime import date

import pytest

from tests.feed import (
    DAY,
    HOUR,
    NEW_YEAR_EPOCH,
    make_archive_rows,
    epoch_to_datetime,
    make_message,
    encode_payload,
    reading,
)

T = NEW_YEAR_EPOCH
EVE, FIRST = date(2023, 12, 31), date(2024, 1, 1)


def make_temperature_rows(*pairs: tuple[int, int]) -> list[dict]:
    return make_archive_rows(
        [reading(datetime=T + offset, temp=temp) for offset, temp in pairs]
    )


def test_windows_are_start_inclusive_and_end_exclusive(report):
    actual = report(
        "multi_window_stats",
        "size_s window_start n_readings",
        readings=make_temperature_rows((0, 280), (300, 282)),
    )
    assert actual == [
        (600, T, 2),
        *[(1500, T - 1200, 1), (1500, T - 600, 2), (1500, T, 2)],
        *[(DAY, T - 6 * HOUR * slides_back, 2) for slides_back in (3, 2, 1, 0)],
    ]


def test_dedup_keeps_latest_delivery_and_distinguishes_null_from_zero(report):
    rows = make_archive_rows(
        [
            reading(humidity=None),
            reading(humidity=0),
            reading(humidity=0),
            reading(id=0),
        ]
    )
    rows[0]["arrived_at"] = rows[1]["arrived_at"] = epoch_to_datetime(T + 9)
    actual = report(
        "readings_dedup",
        "reading_id humidity n_deliveries n_versions",
        readings=[*rows, rows[0]],
    )
    assert actual == [(1, 0, 3, 2)]


def test_trailing_day_window_excludes_reading_exactly_one_day_old(report):
    rows = make_temperature_rows((-1, 270), (0, 280), (DAY - 1, 290), (DAY, 300))
    actual = report("trailing_day_stats", "n_readings min_temp avg_temp", readings=rows)
    assert actual == [(1, 270, 270), (2, 270, 275), (2, 280, 285), (2, 290, 295)]


def test_pressure_baseline_is_three_to_six_hours_earlier(report):
    gap_by_station = {1: 10_799, 2: 10_800, 3: 21_600, 4: 21_601}
    rows = [
        reading(id=station, datetime=T + offset, pressure=pressure)
        for station, gap in gap_by_station.items()
        for offset, pressure in ((-1, 1000), (gap - 1, 997))
    ]
    actual = report(
        "pressure_tendency", "pressure id change_hpa", readings=make_archive_rows(rows)
    )
    assert actual[:4] == [(997, 1, None), (997, 2, -3), (997, 3, -3), (997, 4, None)]


def test_resampling_interpolates_gaps_of_at_most_four_hours(report):
    actual = report(
        "hourly_resample",
        "hour_start temp interpolated",
        readings=make_temperature_rows((-7200, 280), (7200, 284), (21_601, 300)),
    )
    assert actual == [(T + HOUR * n, 282 + n, abs(n) < 2) for n in range(-2, 3)]


def test_time_weighted_mean_splits_intervals_at_midnight_and_caps_them_at_three_hours(
    report,
):
    actual = report(
        "time_weighted_daily_means",
        "day covered_seconds avg_temp",
        readings=make_temperature_rows((-600, 270), (1200, 280)),
    )
    assert actual == [(EVE, 600, 270), (FIRST, 12_000, 279)]


def test_median_of_even_count_averages_middle_two_values(report):
    rows = make_temperature_rows(
        (-1, 250), (0, 280), (1, 281), (DAY, 284), (DAY + 1, 300)
    )
    actual = report(
        "station_calendar_rollup",
        "level period_start n_readings median_temp",
        readings=rows,
    )
    assert actual == [
        *[
            ("day", EVE, 1, 250),
            ("day", FIRST, 2, 280.5),
            ("day", date(2024, 1, 2), 2, 292),
        ],
        *[("month", date(2023, 12, 1), 1, 250), ("month", FIRST, 4, 282.5)],
        *[("year", date(2023, 1, 1), 1, 250), ("year", FIRST, 4, 282.5)],
    ]


def test_grid_gap_fill_wraps_at_antimeridian_and_stops_at_pole(report):
    rows = make_archive_rows(
        [reading(lon=180, lat=90, temp=270), reading(lon=178, lat=90, temp=280, id=2)]
    )
    cells = {
        (lon, lat): rest
        for lon, lat, *rest in report(
            "grid_gap_fill", "lon lat temp fill_round", readings=rows
        )
    }
    assert cells.keys() == {
        (lon, lat)
        for lon in (175, 176, 177, 178, 179, -180, -179, -178, -177)
        for lat in range(87, 91)
    }
    assert [cells[lon, 90] for lon in (179, -180, -179, -177)] == [
        [275, 1],
        [270, 0],
        [270, 1],
        [270, 3],
    ]


def test_station_offsets_use_only_shared_grid_cells(report):
    stations = [(1, -1, 280), (2, -5, 284), (3, 0, 300)]
    rows = make_archive_rows(
        [reading(id=station, lon=lon, temp=temp) for station, lon, temp in stations]
    )
    assert report("station_offsets", "id n_slots offset_kelvin", readings=rows) == [
        (1, 1, -2),
        (2, 1, 2),
    ]


def test_delay_percentiles_and_out_of_order_count(report):
    # (event time, arrival time). The first event time is too far in the future to mark other readings as out of order.
    times = [(161, 100), (150, 160), (140, 160), (120, 170.9)]
    rows = [
        dict(
            reading(datetime=T + event_s),
            reading_id=n,
            arrived_at=epoch_to_datetime(T + arrival_s),
        )
        for n, (event_s, arrival_s) in enumerate(times)
    ]
    assert report(
        "arrival_delay_profile",
        "n_readings p50_s p95_s max_s n_out_of_order",
        readings=rows,
    ) == [(4, 10, 50, 50, 1)]


def test_reconciliation_compares_sets_and_treats_null_as_zero(report):
    archived = [
        reading(id=1, humidity=None),
        reading(id=2),
        reading(id=2, temp=281),
        reading(id=3, datetime=T - 1),
    ]
    sent = [
        reading(id=1, humidity=0),
        reading(id=1, humidity=0),
        reading(id=2),
        reading(id=3),
        reading(id=0),
    ]
    messages = [
        make_message(n, encode_payload(fields)) for n, fields in enumerate(sent)
    ]
    columns = "hour_start n_topic_only n_archive_only n_same n_different"
    actual = report(
        "topic_archive_reconcile",
        columns,
        readings=make_archive_rows(archived),
        avro_messages=messages,
    )
    assert actual == [(T - HOUR, 0, 1, 0, 0), (T, 1, 0, 1, 1)]


# Synthetic, well-formed messages that exceed typical JSON parser limits on number length and nesting depth.
OVERSIZED_JSON = [
    '{"id":7,"lat":null,"x":' + "1" * 1200 + "}",
    '{"id":7,"lat":null,"x":' + "[" * 1100 + "]" * 1100 + "}",
    '{"id":7,"lat":null,"x":1,"temp":280.' + "5" * 1200 + "}",
    '{"id":7,"lat":null,"x":1,"temp":' + '{"a":' * 1100 + "1" + "}" * 1100 + "}",
]


def test_unknown_keys_are_unescaped_and_counted_once_per_message(report):
    payloads = [
        '{"Temp":1,"\\u0054emp":null,"\\u0069d":1,"n":{"inner":1}}',
        '{"Temp":2}',
        '{"cut":',
        *OVERSIZED_JSON,
    ]
    messages = [
        make_message(n, payload, arrived=T + n) for n, payload in enumerate(payloads)
    ]
    actual = report(
        "json_key_drift",
        "json_key n_messages first_seen last_seen same_as",
        json_messages=messages,
    )
    assert actual == [
        ("Temp", 2, T, T + 1, "temp"),
        ("n", 1, T, T, None),
        ("x", 4, T + 3, T + 6, None),
    ]


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        ("json_to_columns", "id temp", [(7, None)] * 3 + [(7, 280)]),
        (
            "json_field_profile",
            "n_unreadable n_ok n_null n_bad",
            [(0, 0, 0, 0)] * 6 + [(0, 0, 4, 0), (0, 1, 0, 1), (0, 4, 0, 0)],
        ),
        ("job_json_to_measures", "idcity", [(7,)] * 2),
    ],
)
def test_parses_json_with_deep_nesting_and_long_numbers(
    report, name, columns, expected
):
    assert (
        report(
            name,
            columns,
            json_messages=[
                make_message(n, payload) for n, payload in enumerate(OVERSIZED_JSON)
            ],
        )
        == expected
    )


def test_malformed_deeply_nested_json_parses_to_null(report):
    nested = "[" * 1100 + "{}" + "]" * 1100
    values = [
        nested,
        nested.replace("{}", "{]"),
        nested.replace("{}", "01"),
        nested + "}",
        '"' + nested + '"',
        nested[:-1],
    ]
    messages = [
        make_message(n, '{"id":7,"temp":' + value + "}")
        for n, value in enumerate(values)
    ]
    assert report("json_to_columns", "msg_id id", json_messages=messages) == list(
        enumerate([7, None, None, None, 7, None])
    )
