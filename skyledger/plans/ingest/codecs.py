"""Table-level JSON parsing and Avro encoding and decoding, with each step exposed separately for inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyledger.folders import create_temp_dir
from skyledger.functions.avro import register_decoder
from skyledger.operators.cleaning import deduplicate_readings
from skyledger.operators.messages import decode_avro, encode_avro, parse_json, zero_fill
from skyledger.schemas import READING_FIELDS
from skyledger.sources.tables import read_json_messages, read_table
from skyledger.sources.topics import FolderTopic, Topic


def with_hex_payload(messages: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and the hex-encoded payload as ``value_hex``, for display and comparison."""
    return messages.select(*columns, F.hex("value").alias("value_hex"))


def json_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON messages into nine typed columns and an ``is_corrupt`` flag. Missing or invalid fields are null."""
    return parse_json(read_json_messages(spark, data_dir)).select(
        "msg_id", "key", *READING_FIELDS, "is_corrupt"
    )


def json_number_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per JSON message and valid numeric field, with the value truncated toward zero."""
    parsed = parse_json(read_json_messages(spark, data_dir))
    return parsed.unpivot("msg_id", list(READING_FIELDS), "field", "number").filter(
        col("number").isNotNull()
    )


def tolerate_malformed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON messages as the bridge does, zero-filling missing, invalid and unparseable fields."""
    return zero_fill(json_to_columns(spark, data_dir)).drop("key")


def default_missing_to_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived readings with missing fields filled with 0."""
    return zero_fill(read_table(spark, data_dir, "readings")).select(
        "reading_id", *READING_FIELDS
    )


def replay_archive(readings: DataFrame, topic: Topic, token: str = "replay") -> None:
    """Deduplicate archived readings and publish them as Avro messages keyed by station id."""
    keyed = deduplicate_readings(readings, *READING_FIELDS).withColumn(
        "key", col("id").cast("string")
    )
    topic.publish(encode_avro(keyed), token)


def avro_encode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive into a temporary topic and return the published Avro messages with their keys."""
    topic = FolderTopic(str(create_temp_dir(spark, "encoded")))
    replay_archive(read_table(spark, data_dir, "readings"), topic)
    return with_hex_payload(
        topic.published(spark, "reading_id BIGINT, key STRING, value BINARY"),
        "reading_id",
        "key",
    )


def avro_decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode Avro messages into nine columns, with an ``is_valid`` flag for successfully decoded messages."""
    return decode_avro(read_table(spark, data_dir, "avro_messages")).select(
        "msg_id", *READING_FIELDS, "is_valid"
    )


def select_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hex-encoded payloads of the Avro topic, without the key or broker metadata."""
    return with_hex_payload(read_table(spark, data_dir, "avro_messages"))


def flatten_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the Avro topic with Spark SQL and flatten each reading into columns."""
    register_decoder(spark, "deserialize")
    return spark.sql(
        "SELECT reading.* FROM {messages}, LATERAL explode(array(deserialize(value))) AS decoded(reading) "
        "WHERE reading IS NOT NULL",
        messages=read_table(spark, data_dir, "avro_messages"),
    )
