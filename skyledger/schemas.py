"""Schemas for the feed's messages and stored tables."""

import json

# The nine 32-bit fields of a reading, in wire order.
READING_FIELDS = (
    "lon",
    "lat",
    "temp",
    "pressure",
    "humidity",
    "temp_min",
    "temp_max",
    "id",
    "datetime",
)
# The measurement fields of a reading: everything except the station ID and event time.
MEASURED_FIELDS = tuple(
    name for name in READING_FIELDS if name not in ("id", "datetime")
)

READING_SCHEMA = ", ".join(f"{name} INT" for name in READING_FIELDS)

_INTEGER_FIELDS = ("id", "datetime")
# Avro topic schemas by version. Version 2 preserves fractional values and nulls, and adds wind speed.
AVRO_SCHEMAS = {
    1: {
        "type": "record",
        "name": "reading",
        "fields": [{"name": name, "type": "int"} for name in READING_FIELDS],
    },
    2: {
        "type": "record",
        "name": "reading",
        "fields": [
            {
                "name": name,
                "type": ["null", "long" if name in _INTEGER_FIELDS else "double"],
                "default": None,
            }
            for name in (*READING_FIELDS, "wind_speed")
        ],
    },
}
# For consumers that read the bridge's output with an Avro library.
READING_AVRO_SCHEMA = json.dumps(AVRO_SCHEMAS[1])

ENVELOPE_FIELDS = ("msg_id", "partition_no", "msg_offset", "arrived_at", "key")
_ENVELOPE_SCHEMA = "msg_id BIGINT, partition_no BIGINT, msg_offset BIGINT, arrived_at TIMESTAMP, key STRING"
JSON_MESSAGE_SCHEMA = f"{_ENVELOPE_SCHEMA}, value STRING"
AVRO_MESSAGE_SCHEMA = f"{_ENVELOPE_SCHEMA}, value BINARY"
VERSIONED_MESSAGE_SCHEMA = (
    f"{AVRO_MESSAGE_SCHEMA}, headers ARRAY<STRUCT<key: STRING, value: BINARY>>"
)

TABLE_SCHEMAS = {
    "json_messages": JSON_MESSAGE_SCHEMA,
    "avro_messages": AVRO_MESSAGE_SCHEMA,
    "readings": (
        "reading_id BIGINT, lon INT, lat INT, temp INT, pressure INT, humidity INT, temp_min INT, temp_max INT, "
        "id BIGINT, datetime INT, arrived_at TIMESTAMP"
    ),
    "measure_log": (
        "row_id BIGINT, idcity BIGINT, maxtemp INT, mintemp INT, avghumed FLOAT, avgpres FLOAT, start_window TIMESTAMP"
    ),
    "stations": "station_id BIGINT, name STRING, country STRING, lon DOUBLE, lat DOUBLE",
    "offset_commits": (
        "commit_id BIGINT, group_name STRING, partition_no BIGINT, next_offset BIGINT, committed_at TIMESTAMP"
    ),
}
