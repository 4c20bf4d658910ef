"""Readers for the feed's source tables, each stored as a Parquet file or directory in a common data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.messages import zero_fill
from skyledger.schemas import TABLE_SCHEMAS

# Session setting: repartitions a JSON topic that has too few row groups to use all cores, at the cost of a shuffle.
JSON_PARTITIONS_SETTING = "spark.skyledger.json.partitions"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def get_json_partitions(spark: SparkSession) -> int | None:
    """Return the configured partition count for parsing JSON messages, or None to keep the input partitioning."""
    setting = spark.conf.get(JSON_PARTITIONS_SETTING, None)
    return int(setting) if setting else None


def read_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON topic's messages, repartitioning them if the session sets a partition count."""
    messages_df = read_table(spark, data_dir, "json_messages")
    num_partitions = get_json_partitions(spark)
    return (
        messages_df.repartition(num_partitions, "msg_id")
        if num_partitions
        else messages_df
    )


def read_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived readings with missing fields set to 0, matching the wire format."""
    return zero_fill(read_table(spark, data_dir, "readings"))
