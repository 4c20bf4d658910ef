"""Schema evolution for a topic with multiple Avro schema versions. Supports both batch and streaming DataFrames.

The payload is a raw Avro datum, and a header identifies the writer schema version. Messages without that header
predate the upgrade and are treated as version 1.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    expr,
    get,
    lit,
    struct,
    try_element_at,
    when,
)

from skyledger.folders import HadoopPath
from skyledger.functions import json_fields
from skyledger.functions.avro_records import decode_record, get_record_fields
from skyledger.operators.messages import with_pushdown_barrier
from skyledger.schemas import AVRO_SCHEMAS, READING_FIELDS

_VERSION_HEADER = "schema_version"
_WIND, _SPEED = "wind", "speed"


def parse_json_v2(messages: DataFrame) -> DataFrame:
    """Parse the JSON in ``value``, adding the version 2 fields and an ``is_readable`` flag.

    Numbers and numeric strings become the nearest double; ``id`` and ``datetime`` are truncated toward zero.
    ``wind_speed`` is read from the nested field ``wind.speed``. Missing, non-numeric or overflowing values are null.
    """
    keys = (*READING_FIELDS, _WIND)
    df = messages.withColumn("_marked", json_fields.blank_long_keys("value"))
    df = df.withColumn("_marked", json_fields.mark_scalars("_marked", levels=2))
    df = df.withColumn("_sealed", json_fields.parse_with_envelope("_marked", keys))
    df = with_pushdown_barrier(
        df, "_texts", json_fields.unwrap_envelope("_sealed", "_marked", keys)
    )
    speeds = F.filter(
        json_fields.members(get("_texts", keys.index(_WIND))),
        lambda member: member.key == _SPEED,
    )
    raw_values = array_append(
        F.slice("_texts", 1, len(READING_FIELDS)), try_element_at(speeds, lit(-1)).value
    )
    df = df.withColumn("_scalars", raw_values)
    df = with_pushdown_barrier(
        df,
        "_numbers",
        expr(f"transform(_scalars, text -> {json_fields.extract_scalar_sql('text')})"),
    )

    def build_cast_sql(value_sql: str, sql_type: str) -> str:
        return (
            json_fields.number_to_double_sql(value_sql)
            if sql_type == "DOUBLE"
            else json_fields.number_to_int_sql(value_sql, sql_type)
        )

    fields = enumerate(get_record_fields(AVRO_SCHEMAS[2]))
    numeric_cols = (
        expr(build_cast_sql(f"get(_numbers, {i})", sql_type)).alias(name)
        for i, (name, sql_type, _) in fields
    )
    return df.select(
        *messages.columns, *numeric_cols, col("_texts").isNotNull().alias("is_readable")
    )


def version_headers(version: int) -> Column:
    """Build the ``headers`` column for a message written with the given schema version."""
    return array(
        struct(
            lit(_VERSION_HEADER).alias("key"), lit(str(version).encode()).alias("value")
        )
    )


def schema_version() -> Column:
    """Return the schema version from ``headers``: 1 if the header is missing, or null if it is not an integer."""
    version_header = try_element_at(
        F.filter("headers", lambda header: header.key == _VERSION_HEADER), lit(-1)
    )
    return when(version_header.isNull(), 1).otherwise(
        version_header.value.cast("string").try_cast("int")
    )


def store_schemas(
    schema_dir: HadoopPath, schemas: Mapping[int, Mapping] = AVRO_SCHEMAS
) -> None:
    """Write each schema to ``<version>.avsc``. Stored versions are immutable; a conflict raises ``ValueError``."""
    for version, schema in schemas.items():
        path = schema_dir / f"{version}.avsc"
        if not path.exists():
            path.write_text(json.dumps(schema, indent=2))
        elif json.loads(path.read_text()) != schema:
            raise ValueError(f"{path} already holds another schema")


def load_schemas(schema_dir: HadoopPath) -> dict[int, dict]:
    """Load the schemas written by :func:`store_schemas`, keyed by version."""
    file_names = [name for name in schema_dir.children() if name.endswith(".avsc")]
    return {
        int(name.removesuffix(".avsc")): json.loads((schema_dir / name).read_text())
        for name in file_names
    }


def decode_versions(messages: DataFrame, schemas: Mapping[int, Mapping]) -> DataFrame:
    """Decode each message with its writer schema, adding ``schema_version``, ``is_valid`` and the latest schema's fields.

    Fields are resolved by name and their types widened; fields missing from the writer schema are null. A message with
    an unknown version, or a payload that does not conform to its schema, is invalid and all its fields are null.
    """
    df = messages.withColumn("schema_version", schema_version())
    records = (
        decode_record(
            schema, when(col("schema_version") == version, col("value"))
        ).alias(f"v{version}")
        for version, schema in schemas.items()
    )
    df = with_pushdown_barrier(df, "_records", struct(*records))
    field_names = {
        version: [name for name, *_ in get_record_fields(schema)]
        for version, schema in schemas.items()
    }

    def resolve_field(name: str, sql_type: str) -> Column:
        candidates = (
            col(f"_records.v{version}.{name}").cast(sql_type)
            for version in schemas
            if name in field_names[version]
        )
        return coalesce(*candidates).alias(name)

    fields = (
        resolve_field(name, sql_type)
        for name, sql_type, _ in get_record_fields(schemas[max(schemas)])
    )
    is_valid = expr(
        " OR ".join(f"_records.v{version} IS NOT NULL" for version in schemas)
    )
    return df.select(
        *messages.columns, "schema_version", is_valid.alias("is_valid"), *fields
    )
