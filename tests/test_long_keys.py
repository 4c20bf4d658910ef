"""Tests for keys that exceed the JSON parser's 50,000-character limit. All messages are synthetic."""

import json
import random

import pytest

from skyledger.plans import discover_plans
from tests.comparison import assert_matches_sql
from tests.feed import (
    NEW_YEAR_EPOCH,
    epoch_to_datetime,
    make_reading_json,
    make_message,
    encode_payload,
    reading,
    collect_sorted_rows,
    write_tables,
)
from tests.test_json import parse, reference_parse

LONG_KEY = "k" * 200_000
JSON_FIELDS = make_reading_json(temp=291)[1:-1]
LONG_KEYS = [LONG_KEY, "k" * 50_001, "🙂" * 25_001, 'a"\\\n:{é' * 30_000]
WELL_FORMED = [
    *(
        f"{{{json.dumps(key, ensure_ascii=False)} : 1,{JSON_FIELDS}}}"
        for key in LONG_KEYS
    ),
    f"{{{JSON_FIELDS},{json.dumps(LONG_KEYS[3])}:null}}",
    f'{{"outer":[{{"{LONG_KEY}1":{{"{LONG_KEY}2":"{LONG_KEY}"}}}}],{JSON_FIELDS}}}',
    f'{{"deep":{"[" * 1100}{{"{LONG_KEY}3":0}}{"]" * 1100},"{LONG_KEY}":0,{JSON_FIELDS}}}',
]
MALFORMED = [
    f'{{"{LONG_KEY}\\x":1,{JSON_FIELDS}}}',
    f'{{"{LONG_KEY}\\u12":1,{JSON_FIELDS}}}',
    f'{{"{LONG_KEY}\t":1,{JSON_FIELDS}}}',
    f'{{"{LONG_KEY}":1 {JSON_FIELDS}}}',
    f'{{"{LONG_KEY}":,{JSON_FIELDS}}}',
    f'{{"a":["{LONG_KEY}":1],{JSON_FIELDS}}}',
    f'{{{JSON_FIELDS},"{LONG_KEY}":1}} x',
    f'{{{JSON_FIELDS},"{LONG_KEY}',
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    salvageable_payload = f'{{"{LONG_KEY}":1,"id":1,"datetime":5,"LAT":2,"lon":null,"main":{{"{LONG_KEY}":1,"temp":7}}}}'
    messages = [
        make_message(n, payload)
        for n, payload in enumerate([*WELL_FORMED, *MALFORMED, salvageable_payload])
    ]
    commit = dict(
        commit_id=1,
        group_name="bridge",
        partition_no=0,
        next_offset=1,
        committed_at=epoch_to_datetime(NEW_YEAR_EPOCH),
    )
    return write_tables(
        tmp_path_factory.mktemp("long"), json_messages=messages, offset_commits=[commit]
    )


def test_messages_with_long_keys_parse_unless_malformed(spark):
    readable_row = (*reading(temp=291).values(), True, "")
    unreadable_row = (*[None] * 9, False, "")
    assert parse(spark, WELL_FORMED + MALFORMED) == [readable_row] * len(
        WELL_FORMED
    ) + [unreadable_row] * len(MALFORMED)


def test_parses_fields_with_escaped_names_or_long_values(spark):
    escaped_key = "".join(f"\\u{ord(char):04x}" for char in "datetime")
    payload = f'{{"{LONG_KEY}":0,"{escaped_key}":5,"temp":"280.{"0" * 60_000}"}}'
    assert parse(spark, [payload]) == [
        (None, None, 280, None, None, None, None, None, 5, True, "")
    ]


def test_fuzzed_messages_with_long_keys_match_reference_parser(spark):
    rng = random.Random(2)

    def corrupt(payload: str) -> str:
        pos = rng.randrange(len(payload) + 1)
        return (
            payload[:pos]
            + rng.choice([*'{}[]":, \\\n@', ""])
            + payload[pos + rng.randint(0, 1) :]
        )

    payloads = [
        corrupt('{"@":{"a\\"@":"@"},"id":7,"@\\\\" :[1]}').replace("@", "k" * 50_001)
        for _ in range(300)
    ]
    assert parse(spark, payloads) == [reference_parse(payload) for payload in payloads]


def test_avro_bridge_and_number_report_extract_fields(spark, data_dir):
    published = collect_sorted_rows(
        discover_plans()["job_json_to_avro"](spark, data_dir), "msg_id", "value_hex"
    )
    expected = [encode_payload(reading(temp=291)).hex().upper()] * len(WELL_FORMED) + [
        "00" * 9
    ] * len(MALFORMED)
    assert published[:-1] == list(enumerate(expected))
    numbers_df = discover_plans()["json_number_to_int"](spark, data_dir).filter(
        "field = 'temp'"
    )
    assert collect_sorted_rows(numbers_df, "msg_id", "number") == [
        (n, 291) for n in range(len(WELL_FORMED))
    ]


def test_key_drift_reports_untruncated_keys_and_ignores_nested_keys(spark, data_dir):
    drift = dict(
        collect_sorted_rows(
            discover_plans()["json_key_drift"](spark, data_dir),
            "json_key",
            "n_messages",
        )
    )
    assert drift == {
        LONG_KEY: 3,
        LONG_KEYS[1]: 1,
        LONG_KEYS[2]: 1,
        LONG_KEYS[3]: 2,
        "outer": 1,
        "deep": 1,
        "LAT": 1,
        "main": 1,
    }


def test_salvages_fields_from_messages_with_long_keys(spark, data_dir):
    assert collect_sorted_rows(
        discover_plans()["job_json_salvage"](spark, data_dir),
        "lat",
        "temp",
        "recovered",
    ) == [(2, 7, "lat,temp")]


@pytest.mark.parametrize(
    "name",
    [
        "json_to_columns",
        "json_field_profile",
        "job_bridge_resume",
        "job_bridge_progress",
        "job_json_to_measures",
        "job_json_quarantine",
    ],
)
def test_other_topic_consumers_match_reference_sql(spark, data_dir, name):
    plan = discover_plans()[name]
    assert_matches_sql(plan(spark, data_dir), plan, data_dir)
