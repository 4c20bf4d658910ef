"""Half-hour window statistics in which a correction supersedes the original reading.

A streaming aggregation cannot retract a value, so the current version for each station and second is stored in a
time-partitioned table, and each micro-batch recomputes only the affected windows. That table is written last to keep
retries idempotent: before that write a retry reads the same state as the first attempt, and after it every target
has already recorded the batch's token.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from skyledger.folders import persisted
from skyledger.functions.clock import epoch_to_timestamp, floor_to
from skyledger.functions.plausibility import (
    null_if_out_of_range,
    in_range,
    has_station_and_time,
)
from skyledger.operators.skew import with_group_totals
from skyledger.operators.windows import HALF_HOURS, statistics
from skyledger.schemas import MEASURED_FIELDS
from skyledger.sinks.base import DELETED_COLUMN, Table
from skyledger.sinks.folder_tables import FolderTable
from skyledger.sources.topics import Topic
from skyledger.streaming.measures import read_readings
from skyledger.streaming.runtime import (
    MicroBatch,
    Job,
    RunSettings,
    start_foreach_batch,
)

_ARCHIVE_TOKEN = "archive"
_WINDOW_KEYS = ["window_second", "id"]
_DEDUP_KEYS = [*_WINDOW_KEYS, "datetime"]
# For each dedup key, the version ranked highest by these columns is current. ``source_id`` is a message or delivery id.
_PRECEDENCE_COLUMNS = ["arrived_at", "from_stream", "source_id"]
_VERSION_COLUMNS = [*_DEDUP_KEYS, *_PRECEDENCE_COLUMNS, *MEASURED_FIELDS]


def _as_versions(
    readings: DataFrame, source_id_col: str, from_stream: bool, size: int
) -> DataFrame:
    derived_cols = {
        "window_second": floor_to("datetime", size),
        "id": col("id").cast("long"),
        "from_stream": lit(from_stream),
        "source_id": col(source_id_col),
    }
    return (
        readings.filter(has_station_and_time())
        .withColumns(derived_cols)
        .select(*_VERSION_COLUMNS)
    )


def _aggregate_windows(current_df: DataFrame) -> DataFrame:
    """Aggregate versions with an in-range temperature by station and window. Mark windows with none as deleted."""
    is_valid = in_range("temp")
    values = {
        name: when(is_valid, null_if_out_of_range(name))
        for name in ("temp", "pressure", "humidity")
    }
    _, *metric_aggs = statistics()
    grouped = current_df.withColumns(values).groupBy(
        "id", epoch_to_timestamp("window_second").alias("window_start")
    )
    stream_count = count_if(is_valid & col("from_stream")).alias("n_from_stream")
    stats = grouped.agg(count("temp").alias("n_readings"), stream_count, *metric_aggs)
    return stats.withColumn(DELETED_COLUMN, col("n_readings") == 0)


def _resolve_current_versions(
    stored_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return the current and superseded versions, with an ``is_current`` flag.

    An incoming version that outranks the stored one is included even if a later one in the same batch supersedes it.
    """
    rank = struct(*_PRECEDENCE_COLUMNS)
    is_stored = col("is_stored")
    df = stored_df.withColumn("is_stored", lit(True)).unionByName(
        incoming_df.withColumn("is_stored", lit(False))
    )
    rank_aggs = F.max(rank).alias("winner"), F.max(when(is_stored, rank)).alias(
        "holder"
    )
    ranked_df = with_group_totals(df, _DEDUP_KEYS, ["source_id"], *rank_aggs)
    was_current = is_stored | col("holder").isNull() | (rank > col("holder"))
    return ranked_df.filter(was_current).select(
        *_VERSION_COLUMNS, (rank == col("winner")).alias("is_current")
    )


def _load_archive(archive_df: DataFrame, target: Table, versions: FolderTable) -> None:
    latest_df = archive_df.groupBy(*_DEDUP_KEYS).agg(
        F.max(struct(*_PRECEDENCE_COLUMNS, *MEASURED_FIELDS)).alias("newest")
    )
    with persisted(latest_df.select(*_DEDUP_KEYS, "newest.*")) as current_df:
        target.write(
            _aggregate_windows(current_df).filter(~col(DELETED_COLUMN)), _ARCHIVE_TOKEN
        )
        versions.write(current_df.repartitionByRange(*_DEDUP_KEYS), _ARCHIVE_TOKEN)


def start_corrected_measures(
    spark: SparkSession,
    archive: DataFrame,
    source: Topic,
    target: Table,
    displaced: Table,
    versions: FolderTable,
    settings: RunSettings,
    size: int = HALF_HOURS.size,
) -> Job:
    """Backfill ``target`` once with window statistics from the archive, then update them as corrections stream in.

    Readings are deduplicated by station and second, keeping the latest arrival; ties go to the stream and then to
    the higher id. A correction can therefore lower a maximum or delete a window. Versions superseded by the stream
    are appended to ``displaced``, and ``versions`` is the job's state table of current versions.
    """
    archive_df = _as_versions(archive, "reading_id", False, size)
    versions.create(archive_df.schema, _DEDUP_KEYS, time_key="window_second")
    target.create(
        _aggregate_windows(archive_df).schema,
        ["id", "window_start"],
        time_key="window_start",
    )
    displaced.create(archive_df.drop("window_second").schema)
    if not versions.has_written(_ARCHIVE_TOKEN):
        _load_archive(archive_df, target, versions)

    def merge_batch(batch: MicroBatch) -> None:
        with (
            persisted(batch.rows) as incoming_df,
            versions.revising(incoming_df.select(*_WINDOW_KEYS), batch.token) as (
                stored_df,
                write_versions,
            ),
            persisted(_resolve_current_versions(stored_df, incoming_df)) as resolved_df,
        ):
            displaced.write(
                resolved_df.filter("NOT is_current").select(*_VERSION_COLUMNS[1:]),
                batch.token,
            )
            target.write(
                _aggregate_windows(resolved_df.filter("is_current")), batch.token
            )
            write_versions(resolved_df.filter("is_current"))

    return start_foreach_batch(
        _as_versions(read_readings(spark, source, settings), "msg_id", True, size),
        merge_batch,
        settings,
    )
