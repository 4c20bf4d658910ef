"""Builders for small test datasets. All stations, messages and faults are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import READING_FIELDS

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
HOUR, DAY = 3600, 86400
NEW_YEAR_EPOCH = 1_704_067_200  # 2024-01-01 00:00:00 UTC

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_INSTANT = pa.timestamp("us", "UTC")
_ENVELOPE_SCHEMA = {
    "msg_id": _LONG,
    "partition_no": _LONG,
    "msg_offset": _LONG,
    "arrived_at": _INSTANT,
    "key": _TEXT,
}
SCHEMAS = {
    "json_messages": {**_ENVELOPE_SCHEMA, "value": _TEXT},
    "avro_messages": {**_ENVELOPE_SCHEMA, "value": pa.binary()},
    "readings": {
        "reading_id": _LONG,
        **dict.fromkeys(READING_FIELDS, _INT),
        "id": _LONG,
        "arrived_at": _INSTANT,
    },
    "measure_log": {
        **{"row_id": _LONG, "idcity": _LONG, "maxtemp": _INT, "mintemp": _INT},
        **{"avghumed": pa.float32(), "avgpres": pa.float32(), "start_window": _INSTANT},
    },
    "stations": {
        "station_id": _LONG,
        "name": _TEXT,
        "country": _TEXT,
        "lon": pa.float64(),
        "lat": pa.float64(),
    },
    "offset_commits": {
        **{"commit_id": _LONG, "group_name": _TEXT, "partition_no": _LONG},
        **{"next_offset": _LONG, "committed_at": _INSTANT},
    },
}


def epoch_to_datetime(seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def reading(**fields) -> dict:
    """Build a reading from valid defaults, overridden by ``fields``."""
    defaults = dict(
        lon=3,
        lat=43,
        temp=280,
        pressure=1000,
        humidity=50,
        temp_min=279,
        temp_max=281,
        id=1,
    )
    return {**defaults, "datetime": NEW_YEAR_EPOCH, **fields}


def encode_varint(number: int) -> bytes:
    remaining = 2 * number if number >= 0 else -2 * number - 1
    encoded = b""
    while remaining > 127:
        remaining, low_bits = divmod(remaining, 128)
        encoded += bytes([low_bits + 128])
    return encoded + bytes([remaining])


def encode_payload(fields: dict) -> bytes:
    return b"".join(encode_varint(fields[name] or 0) for name in READING_FIELDS)


def make_message(
    msg_id: int,
    value,
    arrived: float = NEW_YEAR_EPOCH,
    partition_no: int = 0,
    key: str | None = "k",
) -> dict:
    return dict(
        msg_id=msg_id,
        partition_no=partition_no,
        msg_offset=msg_id,
        arrived_at=epoch_to_datetime(arrived),
        key=key,
        value=value,
    )


def make_archive_rows(fields: list[dict]) -> list[dict]:
    """Convert readings to archive rows, each arriving one second after its event time."""
    return [
        dict(reading_id=n, arrived_at=epoch_to_datetime(f["datetime"] + 1), **f)
        for n, f in enumerate(fields)
    ]


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table]))


def make_dataframe(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail each task's first attempt after it has emitted all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")

    return df.mapInArrow(yield_then_fail, df.schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (default: all) as sorted tuples, with nulls first and timestamps as epoch seconds."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [
        tuple(
            int(value.timestamp()) if isinstance(value, datetime) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def _generate_edge_case_readings(
    rng: random.Random, count: int
) -> list[tuple[dict, float]]:
    """Generate (reading, arrival time) pairs biased toward ties, range limits, and day and hour boundaries."""
    steps = [
        0,
        0,
        1,
        1,
        59,
        600,
        1800,
        HOUR,
        HOUR,
        3 * HOUR,
        3 * HOUR + 1,
        4 * HOUR,
        4 * HOUR + 1,
        6 * HOUR,
    ]
    faults = {
        "lon": [None, 0, 180, -180, 181, -1],
        "lat": [None, 0, 90, -90, 91, -1],
        "temp": [None, 0, 179, 180, 340, 341, INT_MIN, INT_MAX],
        "pressure": [None, 0, 499, 500, 1100, 101_300, INT_MAX],
        "humidity": [None, 0, 1, 100, 101, -9999],
        "temp_min": [None, 0, 400],
        "temp_max": [None, 0, INT_MIN, INT_MAX],
        "id": [None, 0, -5, 999],
        "datetime": [None, 0, -1, -DAY, 1, INT_MIN, INT_MAX, INT_MAX - 5],
    }
    start_times = {station: NEW_YEAR_EPOCH - 2 * DAY for station in range(1, 13)} | {
        13: -2 * DAY
    }
    current = {
        station: reading(id=station, datetime=start, lon=station // 5)
        for station, start in start_times.items()
    }
    samples = []
    for _ in range(count):
        # Skew the data: station 1 produces about a third of all readings.
        station = 1 if rng.random() < 0.33 else rng.choice(list(current))
        fields = current[station]
        fields["datetime"] += rng.choice(steps[:8] if station == 1 else steps)
        if rng.random() < 0.35:
            fields.update(
                temp=rng.choice([260, 271, 272, 273, 274, 275, 285]),
                humidity=rng.choice([50, 51]),
            )
        if rng.random() < 0.04:
            fields["lat"] = rng.choice([43, 44])
        record = {
            name: rng.choice(faults[name]) if rng.random() < 0.025 else fields[name]
            for name in READING_FIELDS
        }
        delay = rng.choice(
            [-61, -60, -59.5, 0, 0.25, 1, 1, 30, 599, 600, 2399, 2400, DAY]
        )
        samples.append(
            (
                record,
                min(
                    max(fields["datetime"] + delay, NEW_YEAR_EPOCH - DAY),
                    NEW_YEAR_EPOCH + DAY + 7 * HOUR,
                ),
            )
        )
    return samples


def _generate_edge_case_json(rng: random.Random, fields: dict) -> str | None:
    value_formats = ["{}"] * 12 + [
        '"{}"',
        "{}.75",
        "{}e0",
        "{}0E-1",
        "[{}]",
        '"{} "',
        "true",
        "{}000000",
    ]
    members = [
        f'"{name}":{"null" if value is None else rng.choice(value_formats if value else ["{}"]).format(value)}'
        for name, value in fields.items()
        if rng.random() < 0.98
    ]
    extras = [
        ['"Temp":1'],
        ['"main":{"temp":1}'],
        ['"temp":null'],
        ['"\\u00e9":null', '"é":1'],
    ]
    members += rng.choice([[]] * 6 + extras)
    rng.shuffle(members)
    text = "{" + ",".join(members) + "}"
    return rng.choice(
        [text] * 20
        + [
            f" {text}\n",
            text[:-3],
            text + "x",
            text + text,
            f"[{text}]",
            "",
            None,
            "{}",
        ]
    )


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate small versions of all six tables with nulls, duplicates, boundary values and malformed records."""
    rng = random.Random(seed)
    readings = [
        dict(reading_id=n, arrived_at=epoch_to_datetime(arrived), **fields)
        for n, (fields, arrived) in enumerate(_generate_edge_case_readings(rng, 900))
    ]
    readings.append({**readings[0], "reading_id": -1, "id": 2**40})
    readings += rng.choices(readings, k=60) + [readings[5]] * 200

    def generate_messages(encode) -> list[dict]:
        samples = _generate_edge_case_readings(rng, 500)
        replayed = [
            (
                {name: row[name] for name in READING_FIELDS},
                row["arrived_at"].timestamp(),
            )
            for row in readings[:150]
        ]
        by_arrival = sorted(samples + replayed + samples[:40], key=lambda pair: pair[1])
        keys = ["1", "1", "", " 1", None, "Ölçe"]
        return [
            {
                **make_message(
                    n,
                    encode(fields),
                    arrived,
                    rng.choice([0, 0, 1, 7]),
                    rng.choice(keys),
                ),
                "msg_offset": 997 * n,
            }
            for n, (fields, arrived) in enumerate(by_arrival)
        ]

    def encode_with_random_corruption(fields: dict) -> bytes | None:
        payload = encode_payload(fields)
        return rng.choice([payload] * 30 + [payload[:-1], payload + b"\0", b"", None])

    avro_messages = generate_messages(encode_with_random_corruption)
    # Add a day with no decodable messages.
    avro_messages.append(
        {**make_message(10**6, b"\xff", NEW_YEAR_EPOCH + 2 * DAY), "msg_offset": 10**9}
    )

    coordinates = [(1 + 0.1 * n, 43.5) for n in range(9)] + [
        (1.0, 43.5),
        (None, 43.5),
        (3.0, float("nan")),
    ]
    coordinates += [
        (179.9, -17.0),
        (-179.9, -17.0),
        (180.0, -17.1),
        (10.0, 90.0),
        (-170.0, 89.9),
        (0.0, 95.0),
    ]
    countries = ["aa", " AA ", "é", "", " ", None, "all"]
    stations = [
        dict(
            station_id=n,
            name=rng.choice([None, "Ölçe", "Pier"]),
            country=rng.choice(countries),
            lon=lon,
            lat=lat,
        )
        for n, (lon, lat) in enumerate(coordinates, start=1)
    ]
    measure_log = [
        dict(
            row_id=n,
            idcity=rng.choice([0, 1, 1, 2, 12, 99]),
            maxtemp=rng.choice([-94, -93, 7, 67, 68, INT_MAX]),
            mintemp=rng.choice([-230, -229, INT_MAX]),
            avghumed=rng.choice([280.5, float("nan")]),
            avgpres=rng.choice([499.0, 1000.25, 1100.0, float("nan")]),
            start_window=epoch_to_datetime(
                rng.choice(
                    [-1, 0, NEW_YEAR_EPOCH - 1, NEW_YEAR_EPOCH, NEW_YEAR_EPOCH + 1]
                )
            ),
        )
        for n in range(200)
    ]
    commits = [
        dict(
            commit_id=n,
            group_name=rng.choice(["bridge", "Bridge", ""]),
            partition_no=rng.choice([0, 1, 3]),
            next_offset=997 * rng.randrange(800) + rng.choice([0, 1]),
            committed_at=epoch_to_datetime(NEW_YEAR_EPOCH + 1200 * rng.randrange(12)),
        )
        for n in range(120)
    ]
    return dict(
        readings=readings,
        json_messages=generate_messages(
            lambda fields: _generate_edge_case_json(rng, fields)
        ),
        avro_messages=avro_messages,
        stations=stations,
        measure_log=measure_log,
        offset_commits=commits + commits[:10],
    )


def make_reading_json(**fields) -> str:
    return json.dumps(reading(**fields))
