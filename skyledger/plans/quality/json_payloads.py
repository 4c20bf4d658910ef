"""Profile raw JSON payloads to expose issues hidden by the bridge's fixed schema and zero-filling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    count,
    count_if,
    explode,
    find_in_set,
    lit,
    size,
    when,
)

from skyledger.functions.clock import timestamp_to_utc_date
from skyledger.functions.json_fields import ascii_lower, top_level_keys
from skyledger.operators.messages import with_pushdown_barrier, parse_json
from skyledger.schemas import READING_FIELDS
from skyledger.sources.tables import read_json_messages

_OUTCOMES = ("ok", "missing", "null", "bad", "unreadable")


def profile_fields(messages: DataFrame) -> DataFrame:
    """Count valid, missing, null, invalid and unparseable values per arrival date and field, with min and max."""
    # Keys are only needed to distinguish null from missing, so extract them only if the payload contains "null".
    keys = when(
        col("is_readable") & col("value").contains("null"), top_level_keys("value")
    )
    parsed = parse_json(messages).withColumns(
        {"keys": keys, "day": timestamp_to_utc_date("arrived_at")}
    )
    fields = parsed.unpivot(
        ["day", "is_readable", "bad_fields", "keys"],
        list(READING_FIELDS),
        "field",
        "number",
    )
    outcome = (
        when(col("number").isNotNull(), "ok")
        .when(~col("is_readable"), "unreadable")
        .when(find_in_set("field", "bad_fields") > 0, "bad")
        .when(array_contains("keys", col("field")), "null")
        .otherwise("missing")
    )
    return (
        fields.withColumn("outcome", outcome)
        .groupBy("day", "field")
        .agg(
            *(
                count_if(col("outcome") == name).alias(f"n_{name}")
                for name in _OUTCOMES
            ),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )


def json_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily profile of the nine reading fields in the JSON topic."""
    return profile_fields(read_json_messages(spark, data_dir))


def find_unknown_keys(messages: DataFrame) -> DataFrame:
    """Find top-level keys that are not in the schema, along with any field they match case-insensitively."""
    unknown_keys = array_except(top_level_keys("value"), lit(list(READING_FIELDS)))
    # Key extraction is lenient but cheap, so prefilter on unknown keys before running the strict parser.
    candidates = with_pushdown_barrier(messages, "extra", unknown_keys).filter(
        size("extra") > 0
    )
    keys = (
        parse_json(candidates)
        .filter("is_readable")
        .select(explode("extra").alias("json_key"), "arrived_at")
    )
    key_stats = keys.groupBy("json_key").agg(
        count("*").alias("n_messages"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )
    lowercase_key = ascii_lower("json_key")
    return key_stats.withColumn(
        "same_as", when(lowercase_key.isin(*READING_FIELDS), lowercase_key)
    )


def json_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the JSON topic: silently dropped keys and when they were first and last seen."""
    return find_unknown_keys(read_json_messages(spark, data_dir))
