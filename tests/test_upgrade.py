"""Tests for two schema versions in one topic. All messages built here, including corrupt ones, are synthetic."""

import json
import math
import random
import re
import struct
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from skyledger.folders import HadoopPath
from skyledger.functions.avro_records import decode_record, encode_record
from skyledger.operators.messages import decode_avro
from skyledger.operators.versions import (
    decode_versions,
    load_schemas,
    parse_json_v2,
    store_schemas,
    version_headers,
)
from skyledger.plans.streams.migrations import job_schema_upgrade
from skyledger.schemas import AVRO_SCHEMAS, READING_FIELDS, VERSIONED_MESSAGE_SCHEMA
from skyledger.sources.topics import KafkaTopic, from_kafka_records
from skyledger.streaming.upgrade import resolve_schema_folder, start_schema_upgrade
from tests.feed import (
    epoch_to_datetime,
    make_reading_json,
    make_message,
    encode_payload,
    reading,
    collect_sorted_rows,
    encode_varint,
)
from tests.rig import StreamingHarness
from tests.test_json import TEMPERATURE_CASES

FIELDS = (*READING_FIELDS, "wind_speed")
VARINT_PATTERN = rb"[\x80-\xff]{0,3}[\x00-\x7f]|[\x80-\xff]{4}[\x00-\x0f]"
EDGE_CASE_JSON = [
    '{"id":9223372036854775807.9,"datetime":"-9223372036854775808.9","temp":-0.0,"lat":-1e-999,"lon":1e309}',
    '{"id":9223372036854775808,"datetime":9007199254740993.5,"temp":0.1,"pressure":"1.7976931348623157e308"}',
    '{"id":92233720368547758.07e2,"datetime":1e19,"humidity":4.9e-324,"temp_min":280.99999999999999999999}',
    '{"wind":{"speed":1,"speed":"2.5","deep":{"speed":9}},"speed":7}',
    '{"wind":{"speed":1},"wind":{"Speed":2}}',
    '{"wind":{"speed":1,"speed":null}}',
    '{"wind":"{\\"speed\\":3}","wind_speed":4}',
    '{"wind":[{"speed":3}]}',
    '{"wind":{"' + "k" * 60_000 + '":' + "[" * 1100 + "]" * 1100 + ',"speed":6}}',
]


def precise_by_hand(text: str | None) -> tuple | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        record = json.loads(
            text or "", parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        return None
    if not isinstance(record, dict):
        return None
    wind = record.get("wind")
    record["wind_speed"] = wind.get("speed") if isinstance(wind, dict) else None

    def parse_numeric_field(name: str) -> float | int | None:
        value = record.get(name)
        if not isinstance(value, str) or not re.fullmatch(
            r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", value
        ):
            return None
        if name in ("id", "datetime"):
            return (
                int(Decimal(value)) if -(2**63) - 1 < Decimal(value) < 2**63 else None
            )
        return float(value) + 0.0 if math.isfinite(float(value)) else None

    return tuple(map(parse_numeric_field, FIELDS))


def reference_encode_datum(values: tuple) -> bytes:
    def encode_value(value) -> bytes:
        return (
            encode_varint(value) if isinstance(value, int) else struct.pack("<d", value)
        )

    return b"".join(
        b"\0" if value is None else b"\2" + encode_value(value) for value in values
    )


def reference_decode_ints(datum: bytes) -> list[int]:
    zigzags = (
        sum((byte & 127) << 7 * i for i, byte in enumerate(varint))
        for varint in re.findall(VARINT_PATTERN, datum)
    )
    return [zigzag >> 1 ^ -(zigzag & 1) for zigzag in zigzags]


@pytest.mark.parametrize("scale", ["hostile", "sf0.01"])
def test_output_topic_matches_reference_encoding(spark, data_root, hostile_dir, scale):
    data_dir = hostile_dir if scale == "hostile" else str(data_root / scale)
    expected = []
    for row in pq.read_table(f"{data_dir}/avro_messages.parquet").to_pylist():
        if re.fullmatch(rb"(?:%s){9}" % VARINT_PATTERN, row["value"] or b""):
            datum = row["value"]
            expected.append(
                (
                    1,
                    row["msg_id"],
                    row["key"],
                    datum.hex().upper(),
                    *reference_decode_ints(datum),
                    None,
                )
            )
    for row in pq.read_table(f"{data_dir}/json_messages.parquet").to_pylist():
        if values := precise_by_hand(row["value"]):
            expected.append(
                (
                    2,
                    row["msg_id"],
                    row["key"],
                    reference_encode_datum(values).hex().upper(),
                    *values,
                )
            )
    result_df = job_schema_upgrade(spark, data_dir)
    expected_dtypes = [
        "int",
        "bigint",
        "string",
        "string",
        *["double"] * 7,
        "bigint",
        "bigint",
        "double",
    ]
    assert [dtype for _, dtype in result_df.dtypes] == expected_dtypes
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_edge_cases_round_trip_and_are_readable_by_apache_avro(spark):
    texts = [*EDGE_CASE_JSON, *TEMPERATURE_CASES]
    parsed_df = parse_json_v2(
        spark.createDataFrame(pa.table({"n": range(len(texts)), "value": texts}))
    )
    encoded_df = parsed_df.filter("is_readable").select(
        "n", encode_record(AVRO_SCHEMAS[2]).alias("datum")
    )
    actual = collect_sorted_rows(
        encoded_df.withColumn("back", decode_record(AVRO_SCHEMAS[2], col("datum"))),
        "n",
        "datum",
        "back.*",
    )
    reference_rows = enumerate(map(precise_by_hand, texts))
    assert actual == [
        (n, reference_encode_datum(values), *values)
        for n, values in reference_rows
        if values
    ]

    avro = spark._jvm.org.apache.avro
    v1_schema, v2_schema = (
        avro.Schema.Parser().parse(json.dumps(AVRO_SCHEMAS[version]))
        for version in (1, 2)
    )
    cases = [
        (v2_schema, datum, values)
        for _, datum, *values in actual[: len(EDGE_CASE_JSON)]
    ]
    for writer_schema, datum, values in [
        *cases,
        (v1_schema, encode_payload(reading()), [*reading().values(), None]),
    ]:
        decoder = avro.io.DecoderFactory.get().binaryDecoder(datum, None)
        record = avro.generic.GenericDatumReader(writer_schema, v2_schema).read(
            None, decoder
        )
        assert [record.get(name) for name in FIELDS] == values


def test_decode_record_matches_bridge_decoder_on_corrupt_v1_payloads(spark):
    rng = random.Random(3)

    def corrupt_datum(datum: bytes) -> bytes:
        pos = rng.randrange(len(datum) + 1)
        return (
            datum[:pos]
            + bytes(rng.choices([0, 15, 16, 128, 255], k=rng.choice([0, 1, 4, 11])))
            + datum[pos + 1 :]
        )

    datums = [
        None,
        b"",
        *(corrupt_datum(encode_payload(reading())) for _ in range(3000)),
    ]
    decoded_df = decode_avro(
        spark.createDataFrame(pa.table({"value": pa.array(datums, pa.binary())}))
    )
    expected = when(col("is_valid"), F.struct(*READING_FIELDS))
    assert decoded_df.filter(
        ~decode_record(AVRO_SCHEMAS[1], col("value")).eqNullSafe(expected)
    ).isEmpty()
    assert 100 < decoded_df.filter("is_valid").count() < 2900


def test_schema_is_selected_by_version_header_only(spark):
    nine_zeros, ten_nulls = bytes(9), bytes(10)
    cases = [
        (None, nine_zeros),
        (1, nine_zeros),
        (2, ten_nulls),
        (1, ten_nulls),
        (2, nine_zeros),
        (3, nine_zeros),
    ]
    cases.append((2, b"\4" + bytes(9)))
    headers = coalesce(
        *(
            when(col("mark") == version, version_headers(version))
            for version in (1, 2, 3)
        )
    )
    messages_df = spark.createDataFrame(
        [(n, *case) for n, case in enumerate(cases)], "n INT, mark INT, value BINARY"
    )
    actual = collect_sorted_rows(
        decode_versions(messages_df.withColumn("headers", headers), AVRO_SCHEMAS),
        "n",
        "is_valid",
        "temp",
    )
    assert [row[1:] for row in actual] == [
        (True, 0.0),
        (True, 0.0),
        (True, None),
        *[(False, None)] * 4,
    ]


def test_restarts_add_no_duplicates_and_invalid_messages_are_quarantined_unchanged(
    spark, rig, tmp_path_factory
):
    v1_harness = StreamingHarness(spark, tmp_path_factory.mktemp("old"))
    reject_tables = (rig.table("unreadable"), rig.table("undecodable"))
    v1_harness.send(
        [make_message(1, encode_payload(reading())), make_message(2, b"\x80")]
    )
    batches = [
        [make_message(1, make_reading_json(temp=280.5)), make_message(2, "[1]")],
        [make_message(3, "{}"), make_message(4, None)],
    ]
    rig.run_in_parts(
        lambda: start_schema_upgrade(
            spark, rig.topic, v1_harness.topic, rig.output, *reject_tables, rig.settings
        ),
        batches,
        "json_messages",
    )
    schemas = load_schemas(resolve_schema_folder(spark, rig.output))
    decoded_df = decode_versions(
        rig.output.published(spark, VERSIONED_MESSAGE_SCHEMA), schemas
    )
    assert collect_sorted_rows(decoded_df, "schema_version", "msg_id", "temp") == [
        (1, 1, 280.0),
        (2, 1, 280.5),
        (2, 3, None),
    ]
    assert [
        collect_sorted_rows(table.read(), "msg_id", "value") for table in reject_tables
    ] == [[(2, "[1]"), (4, None)], [(2, b"\x80")]]


def test_stored_schema_version_is_immutable(spark, tmp_path):
    store_schemas(HadoopPath(spark, str(tmp_path)))
    with pytest.raises(ValueError, match="another schema"):
        store_schemas(HadoopPath(spark, str(tmp_path)), {2: AVRO_SCHEMAS[1]})


def test_kafka_topic_uses_version_header_and_requires_schema_folder(spark):
    kafka_schema = (
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
    )
    records_df = spark.createDataFrame(
        [(b"7", bytes(10), 1, 5, epoch_to_datetime(0))], kafka_schema
    )
    messages_df = from_kafka_records(
        records_df.withColumn("headers", version_headers(2)), VERSIONED_MESSAGE_SCHEMA
    )
    assert collect_sorted_rows(
        decode_versions(messages_df, AVRO_SCHEMAS), "schema_version", "is_valid"
    ) == [(2, True)]
    with pytest.raises(ValueError, match="needs a folder"):
        resolve_schema_folder(spark, KafkaTopic("broker:9092", "encoded"))
