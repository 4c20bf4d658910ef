"""Maintenance jobs for the readings archive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct, when

from skyledger.folders import create_temp_dir, persisted
from skyledger.functions.clock import epoch_to_timestamp, epoch_to_utc_date
from skyledger.functions.plausibility import has_valid_position, has_station_and_time
from skyledger.operators.cleaning import (
    deduplicate_readings,
    deduplicate_by_station_second,
)
from skyledger.operators.messages import decode_valid_readings
from skyledger.operators.series import find_runs
from skyledger.schemas import MEASURED_FIELDS, READING_FIELDS
from skyledger.sinks.batch_tables import DatedTable, SnapshotTable
from skyledger.sizing import aggregate_in_bounded_tasks
from skyledger.sources.tables import read_table

_DEDUP_KEYS = ["id", "datetime"]
# Halve the input per task to leave headroom for hot keys that fall below the skew detection threshold.
_DEDUP_WEIGHT = 2


def _get_latest_deliveries(readings: DataFrame) -> DataFrame:
    deliveries = deduplicate_readings(readings, *READING_FIELDS, "arrived_at")
    # Put the deduplication keys first so this aggregation and the next share one sort.
    versions = deliveries.groupBy(*_DEDUP_KEYS, *MEASURED_FIELDS).agg(
        F.max(struct("arrived_at", "reading_id")).alias("last"),
        count("*").alias("n_deliveries"),
    )
    latest = versions.groupBy(*_DEDUP_KEYS).agg(
        F.max(struct("last.arrived_at", "last.reading_id", *MEASURED_FIELDS)).alias(
            "winner"
        ),
        F.sum("n_deliveries").alias("n_deliveries"),
        count("*").alias("n_versions"),
    )
    return latest.select(*_DEDUP_KEYS, "winner.*", "n_deliveries", "n_versions").drop(
        "arrived_at"
    )


def current_readings(readings: DataFrame) -> DataFrame:
    """Return the latest delivery per station and event time, with counts of deliveries and distinct versions.

    Duplicates and versions share the same station and event time, so a large archive is shuffled once on those keys.
    """
    return aggregate_in_bounded_tasks(
        readings.filter(has_station_and_time()),
        _DEDUP_KEYS,
        _get_latest_deliveries,
        _DEDUP_WEIGHT,
    )


def readings_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of the latest reading per station and event time, showing where deliveries conflicted."""
    table = SnapshotTable(spark, create_temp_dir(spark, "current-readings"))
    return table.replace(
        current_readings(read_table(spark, data_dir, "readings"))
    ).read()


def _build_merge_candidates(
    readings: DataFrame, is_new: bool, tiebreak: Column
) -> DataFrame:
    """Pack readings into structs whose maximum is the row to keep: the latest arrival, preferring new rows on ties."""
    version = struct(
        "arrived_at",
        lit(is_new).alias("is_new"),
        tiebreak.alias("tiebreak"),
        *MEASURED_FIELDS
    )
    return readings.filter(has_station_and_time()).select(
        col("id").cast("long").alias("id"),
        "datetime",
        epoch_to_utc_date("datetime").alias("reading_date"),
        version.alias("version"),
    )


def _resolve_merge_candidates(candidates: DataFrame) -> DataFrame:
    latest = candidates.groupBy("id", "datetime", "reading_date").agg(
        F.max("version").alias("version"),
        bool_or(~col("version.is_new")).alias("was_stored"),
    )
    action = (
        when(~col("version.is_new"), "kept")
        .when(col("was_stored"), "updated")
        .otherwise("inserted")
    )
    value_cols = [
        col("version")[name].alias(name) for name in (*MEASURED_FIELDS, "arrived_at")
    ]
    return latest.select(
        "id", "datetime", *value_cols, action.alias("action"), "reading_date"
    )


def open_archive(spark: SparkSession, path: str) -> DatedTable:
    """Open the keyed archive, which has one reading per station and event time and is partitioned by event date."""
    return DatedTable(spark, path, "reading_date")


def load_archive(readings: DataFrame, target: str) -> None:
    """Load the latest delivery of each reading into the keyed archive at ``target``."""
    deliveries = _build_merge_candidates(
        readings, is_new=False, tiebreak=col("reading_id")
    )
    open_archive(readings.sparkSession, target).replace_dates(
        _resolve_merge_candidates(deliveries)
    )


def merge_into_archive(messages: DataFrame, target: str) -> None:
    """Upsert Avro messages into the keyed archive. An incoming row replaces the existing one unless it arrived earlier.

    Only the affected date partitions are read and rewritten, and they are committed atomically.
    ``action`` records what the latest merge into a partition did to each of its rows.
    """
    archive = open_archive(messages.sparkSession, target)
    with persisted(
        _build_merge_candidates(
            decode_valid_readings(messages), is_new=True, tiebreak=col("msg_id")
        )
    ) as incoming:
        existing = _build_merge_candidates(
            archive.read(archive.dates_in(incoming)),
            is_new=False,
            tiebreak=lit(0).cast("long"),
        )
        archive.replace_dates(_resolve_merge_candidates(existing.union(incoming)))


def readings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the keyed archive, upsert the Avro topic into it, and return the result."""
    target = str(create_temp_dir(spark, "archive"))
    load_archive(read_table(spark, data_dir, "readings"), target)
    merge_into_archive(read_table(spark, data_dir, "avro_messages"), target)
    return open_archive(spark, target).read().drop("reading_date")


def build_position_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each station's reported position. The current interval is open-ended."""
    positions = deduplicate_by_station_second(
        readings.filter(has_station_and_time() & has_valid_position()), "lon", "lat"
    )
    return find_runs(positions, ["lon", "lat"]).select(
        "id",
        epoch_to_timestamp("first").alias("valid_from"),
        epoch_to_timestamp("next_first").alias("valid_to"),
        "lon",
        "lat",
        "n_readings",
    )


def station_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station position history table. A position change splits a station's window statistics."""
    table = SnapshotTable(spark, create_temp_dir(spark, "positions"))
    return table.replace(
        build_position_history(read_table(spark, data_dir, "readings"))
    ).read()
