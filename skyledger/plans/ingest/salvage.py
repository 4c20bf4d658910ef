"""Reparse JSON messages to recover values that the bridge zero-filled."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, expr, when

from skyledger.folders import create_temp_dir
from skyledger.functions import json_fields
from skyledger.operators.messages import with_pushdown_barrier, parse_json
from skyledger.schemas import READING_FIELDS
from skyledger.sinks.folder_tables import FolderTable
from skyledger.sources.tables import read_json_messages

# Some stations nest their fields under this key.
_WRAPPER_KEY = "main"


def _last_member_sql(members: str, condition: str) -> str:
    """Build SQL for the raw value of the last entry in ``members`` whose ``m.key`` satisfies ``condition``."""
    return f"try_element_at(filter({members}, m -> {condition}), -1).value"


def _fallback_values_sql(name: str) -> str:
    """Build SQL for an array of a field's fallback values, in priority order."""
    case_variant = _last_member_sql(
        "_members",
        f"m.key <> '{name}' AND {json_fields.ascii_lower_sql('m.key')} = '{name}'",
    )
    candidates = [
        json_fields.extract_scalar_sql(member)
        for member in (case_variant, _last_member_sql("_wrapped", f"m.key = '{name}'"))
    ]
    return f"array({', '.join([*candidates, *{'id': ['key'], 'datetime': ['_seconds']}.get(name, [])])})"


def salvaged(messages: DataFrame) -> DataFrame:
    """Return readings with a station id, a timestamp and at least one recovered field, listed in ``recovered``.

    A missing or invalid field falls back to a case variant of its key, then to the nested ``main`` object. As a last
    resort, ``datetime`` is parsed as milliseconds and ``id`` is taken from the message key. Only incomplete messages
    are reparsed, and no shuffle is required.
    """
    is_incomplete = expr(" OR ".join(f"{name} IS NULL" for name in READING_FIELDS))
    parsed = parse_json(messages).filter(col("is_readable") & is_incomplete)
    parsed = parsed.withColumn("value", json_fields.blank_long_keys("value"))
    parsed = with_pushdown_barrier(
        parsed,
        "_members",
        json_fields.members(json_fields.mark_scalars("value", levels=2)),
    )
    wrapper = expr(_last_member_sql("_members", f"m.key = '{_WRAPPER_KEY}'"))
    parsed = with_pushdown_barrier(parsed, "_wrapped", json_fields.members(wrapper))
    datetime_sql = json_fields.extract_scalar_sql(
        _last_member_sql("_members", "m.key = 'datetime'")
    )
    parsed = parsed.withColumn("_clock", expr(datetime_sql)).withColumn(
        "_seconds", json_fields.scale_number("_clock", -3)
    )
    first_valid_sql = f"get(array_compact(transform(texts, text -> {json_fields.number_to_int_sql('text')})), 0)"
    fallbacks_sql = f"transform(array({', '.join(map(_fallback_values_sql, READING_FIELDS))}), texts -> {first_valid_sql})"
    parsed = with_pushdown_barrier(parsed, "_found", expr(fallbacks_sql))

    fields = {
        name: (col(name), col("_found")[index])
        for index, name in enumerate(READING_FIELDS)
    }
    recovered_names = (
        when(original.isNull() & fallback.isNotNull(), name)
        for name, (original, fallback) in fields.items()
    )
    values = (coalesce(*candidates).alias(name) for name, candidates in fields.items())
    readings = parsed.select(
        "msg_id", *values, concat_ws(",", *recovered_names).alias("recovered")
    )
    return readings.filter(col("recovered") != "").dropna(subset=["id", "datetime"])


def salvage_messages(messages: DataFrame, target: str) -> FolderTable:
    """Append readings recovered from stored JSON messages to ``target``, skipping message ids already written."""
    table = FolderTable(messages.sparkSession, target)
    readings = salvaged(messages)
    table.create(readings.schema)
    table.write(
        readings.join(table.read().select("msg_id"), "msg_id", "left_anti"),
        uuid.uuid4().hex,
    )
    return table


def job_json_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover readings from wrongly cased keys, nested fields, millisecond timestamps and message keys."""
    return salvage_messages(
        read_json_messages(spark, data_dir), str(create_temp_dir(spark, "salvaged"))
    ).read()
