"""Tests for JSON parsing. All messages, including the corrupted ones, are synthetic."""

import json
import random
import re
from decimal import Decimal

import pyarrow as pa

from skyledger.operators.messages import parse_json
from skyledger.schemas import READING_FIELDS
from tests.feed import INT_MAX, INT_MIN, make_reading_json, collect_sorted_rows

BAD, UNREADABLE = "bad", "unreadable"
TEMPERATURE_CASES = {
    '{"temp":280}': 280,
    '{"temp":280.9}': 280,
    '{"temp":-26.9}': -26,
    '{"temp":-0.5}': 0,
    '{"temp":"280"}': 280,
    '{"temp":"280.9"}': 280,
    '{"temp":"\\u0032"}': 2,
    '{"temp":2.9408e+02}': 294,
    '{"temp":"29408E-2"}': 294,
    '{"temp":1e-400}': 0,
    '{"temp":"0e99999999999999999999"}': 0,
    '{"temp":0.99999999999999999999999}': 0,
    '{"temp":2147483647.9999999999}': INT_MAX,
    '{"temp":2147483647999.9999999e-3}': INT_MAX,
    '{"temp":-2147483648.9999999999}': INT_MIN,
    '{"temp":1,"temp":2}': 2,
    '{"temp":"hot","temp":2}': 2,
    '{"t\\u0065mp":7}': 7,
    ' \t{\n"temp" : 7 }\r\n': 7,
    '{"note":"\\"temp\\":9, {x} \\\\","temp":7}': 7,
    '{"temp":7,"seal":"0","items":[],"fault":"x"}': 7,
    "{}": None,
    '{"temp":null}': None,
    '{"temp":1,"temp":null}': None,
    '{"Temp":280}': None,
    '{"main":{"temp":280}}': None,
    **{
        f'{{"temp":{value}}}': BAD
        for value in ["true", "[280]", "{}", "2147483648", "-2147483649", "1e400"]
    },
    **{
        f'{{"temp":"{text}"}}': BAD
        for text in [
            "hot",
            "",
            " 1",
            "1\\n",
            "+1",
            "01",
            "1.",
            ".5",
            "1,5",
            "NaN",
            "0x1",
        ]
    },
    **dict.fromkeys(
        [None, "", " ", "null", "503", '"text"', "<html>", '[{"temp":1}]', '{"temp":'],
        UNREADABLE,
    ),
    **{
        f'{{"temp":1}}{suffix}': UNREADABLE
        for suffix in ["x", "}", "{}", ",{}", "]}", ',{"seal":"0"}]}', " "]
    },
    **{
        f'{{"temp":1,"a":{value}}}': UNREADABLE
        for value in ["NaN", "01", "1.", "+1", "'x'", '"\t"', '"\\x"', "[1,]"]
    },
    **dict.fromkeys(
        ['{"temp":1,}', "{temp:1}", '{"temp":1 "id":2}', '﻿{"temp":1}', "{1:2}"],
        UNREADABLE,
    ),
}


def parse(spark, payloads):
    messages = spark.createDataFrame(
        pa.table({"n": range(len(payloads)), "value": pa.array(payloads, pa.string())})
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            parse_json(messages), "n", *READING_FIELDS, "is_readable", "bad_fields"
        )
    ]


def reference_parse(payload: str) -> tuple:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            payload, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return *[None] * 9, False, ""

    def to_int(value) -> int | None:
        is_number = isinstance(value, str) and re.fullmatch(
            r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", value
        )
        return (
            int(Decimal(value))
            if is_number and INT_MIN - 1 < Decimal(value) < INT_MAX + 1
            else None
        )

    field_values = {name: to_int(parsed.get(name)) for name in READING_FIELDS}
    bad_fields = [
        name
        for name in READING_FIELDS
        if parsed.get(name) is not None and field_values[name] is None
    ]
    return *field_values.values(), True, ",".join(bad_fields)


def test_parses_valid_values_and_flags_invalid_input(spark):
    def get_outcome(row):
        *field_values, is_readable, bad_fields = row
        return (
            UNREADABLE
            if not is_readable
            else BAD if bad_fields else field_values[READING_FIELDS.index("temp")]
        )

    assert (
        dict(
            zip(
                TEMPERATURE_CASES,
                map(get_outcome, parse(spark, list(TEMPERATURE_CASES))),
            )
        )
        == TEMPERATURE_CASES
    )


def test_invalid_fields_do_not_affect_valid_fields(spark):
    payload = '{"datetime":true,"id":7,"lat":[1],"temp":"280"}'
    assert parse(spark, [payload]) == [
        (None, None, 280, None, None, None, None, 7, None, True, "lat,datetime")
    ]


def test_long_messages_are_fully_parsed(spark):
    history_prefix = json.dumps(
        {"history": [{"temp": n, "note": "a\\b"} for n in range(20_000)]}
    )[:-1]
    escaped_payload = '{"a":"' + "\\n" * 100_000 + '","id":"7"}'
    payloads = [
        history_prefix + ',"id":"7"}',
        history_prefix + ',"id":7}',
        history_prefix + ',"id":7}x',
        escaped_payload,
    ]
    assert parse(spark, payloads) == [reference_parse(payload) for payload in payloads]


def test_fuzzed_messages_match_reference_parser(spark):
    rng = random.Random(1)
    nested_payload = (
        '{"id":"12.5e1","a":{"temp":[1,null]},"temp":-0.9999999,"b":"x\\"y"}'
    )
    seed_payloads = [
        make_reading_json(),
        make_reading_json().replace(" ", ""),
        nested_payload,
    ]
    tokens = [*'{}[]":,.-+eE0919 \n\\', "null", '"temp":', "99999999999999999"]

    def corrupt(payload: str) -> str:
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(payload) + 1)
            payload = (
                payload[:pos]
                + rng.choice(tokens) * rng.randint(0, 1)
                + payload[pos + rng.randint(0, 1) :]
            )
        return payload

    payloads = [corrupt(rng.choice(seed_payloads)) for _ in range(20_000)]
    payloads = [
        payload for payload in payloads if not re.search(r"[eE][+-]?\d{7}", payload)
    ]
    mismatches = [
        payload
        for payload, row in zip(payloads, parse(spark, payloads))
        if row != reference_parse(payload)
    ]
    assert mismatches == []
