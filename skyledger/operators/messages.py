"""Conversions between messages and readings. All transformations support both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when

from skyledger.functions import avro, json_fields
from skyledger.schemas import ENVELOPE_FIELDS, READING_FIELDS


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that blocks predicate pushdown, which would otherwise re-evaluate ``expr`` for each reference."""
    return df.withColumn(name, explode(array(expr)))


def parse_json(messages: DataFrame) -> DataFrame:
    """Parse the JSON in ``value`` into the nine reading fields (null if missing or invalid) and error columns.

    ``is_readable`` is true if the text is a single well-formed object, ``bad_fields`` lists the fields whose
    value is not a 32-bit number, and ``is_corrupt`` is true if either check fails.

    Nearly all messages are flat numeric objects and take the fast path: a single parse, as doubles. The rest are
    parsed as strings and converted digit by digit.
    """
    df = messages.withColumn("_doubles", json_fields.parse_fast_path("value"))
    is_fast_path = "_doubles IS NOT NULL AND _doubles.fault IS NULL"
    df = df.withColumn(
        "_other", when(~F.expr(is_fast_path), json_fields.blank_long_keys("value"))
    )
    df = df.withColumn("_other", json_fields.limit_nesting_depth("_other"))
    df = df.withColumn(
        "_sealed",
        when(col("_other").isNotNull(), json_fields.parse_with_envelope("_other")),
    )
    df = with_pushdown_barrier(
        df, "_texts", json_fields.unwrap_envelope("_sealed", "_other")
    )
    df = df.withColumn(
        "_numbers",
        F.expr(f"transform(_texts, text -> {json_fields.number_to_int_sql('text')})"),
    )

    field_exprs, error_exprs = [], []
    for index, name in enumerate(READING_FIELDS):
        is_present = f"IF({is_fast_path}, _doubles.{name} IS NOT NULL, get(_texts, {index}) IS NOT NULL)"
        field_exprs.append(
            f"IF({is_fast_path}, try_cast(_doubles.{name} AS INT), get(_numbers, {index})) AS {name}"
        )
        error_exprs.append(f"IF({name} IS NULL AND {is_present}, '{name}', NULL)")
    parsed = df.selectExpr(
        *(f"`{name}`" for name in messages.columns),
        *field_exprs,
        f"{is_fast_path} OR _texts IS NOT NULL AS is_readable",
        f"concat_ws(',', {', '.join(error_exprs)}) AS bad_fields",
    )
    return parsed.selectExpr("*", "NOT is_readable OR bad_fields <> '' AS is_corrupt")


def zero_fill(readings: DataFrame) -> DataFrame:
    """Replace nulls with 0 in all nine fields, because the wire format cannot represent missing values."""
    return readings.fillna(0, list(READING_FIELDS))


def encode_avro(readings: DataFrame) -> DataFrame:
    """Replace the nine fields with their Avro payload in ``value``. Nulls and values that overflow 32 bits become 0."""
    other_cols = [
        f"`{name}`"
        for name in readings.columns
        if name not in (*READING_FIELDS, "value")
    ]
    as_ints = readings.selectExpr(
        *other_cols,
        *(f"coalesce(try_cast({f} AS INT), 0) AS {f}" for f in READING_FIELDS),
    )
    encoded = as_ints.selectExpr(
        *other_cols, *(f"{avro.zigzag_encode_sql(f)} AS {f}" for f in READING_FIELDS)
    )
    return encoded.selectExpr(
        *other_cols,
        f"concat({', '.join(map(avro.varint_sql, READING_FIELDS))}) AS value",
    )


def transcode(messages: DataFrame) -> DataFrame:
    """Convert each JSON message to an Avro message with the same key. Malformed JSON is encoded as nine zeros."""
    return encode_avro(parse_json(messages)).select(*ENVELOPE_FIELDS, "value")


def decode_avro(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Decode ``value`` into the nine reading fields and add ``is_valid``. If ``strict``, fail on an invalid payload."""
    decoded = with_pushdown_barrier(
        messages, "_reading", avro.decode_reading("value", strict)
    )
    return decoded.select(
        *messages.columns, "_reading.*", col("_reading").isNotNull().alias("is_valid")
    )


def decode_valid_readings(messages: DataFrame) -> DataFrame:
    """Decode messages into readings, dropping those with invalid payloads."""
    return decode_avro(messages).filter("is_valid").drop("is_valid", "value")


def with_datetime(messages: DataFrame) -> DataFrame:
    """Return valid messages with only ``datetime`` decoded, which is enough for filtering and needs no Python UDF."""
    datetime = when(avro.is_valid_reading("value"), avro.decode_last_field("value"))
    return with_pushdown_barrier(messages, "datetime", datetime).filter(
        col("datetime").isNotNull()
    )


def undecodable(messages: DataFrame) -> DataFrame:
    """Return the messages that :func:`decode_valid_readings` drops, unchanged and without decoding them."""
    return messages.filter(~avro.is_valid_reading("value"))
