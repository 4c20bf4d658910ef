"""Stateful per-station streaming jobs: latest conditions, uptime sessions and frost alerts.

A per-key state function would route all readings of a hot station through one Python task. These jobs
instead reduce each micro-batch with built-in aggregations and merge the result into their stored table.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructType

from skyledger.folders import persisted
from skyledger.functions.clock import HOUR, epoch_to_timestamp
from skyledger.functions.plausibility import (
    is_within_clock_tolerance,
    in_range,
    has_station_and_time,
)
from skyledger.functions.units import to_celsius
from skyledger.operators.messages import decode_avro
from skyledger.operators.series import (
    OUTAGE_THRESHOLD_SECONDS,
    with_cumulative_aggregate,
    find_runs,
    spans,
)
from skyledger.schemas import AVRO_MESSAGE_SCHEMA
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

INACTIVITY_TIMEOUT = 6 * HOUR
# Degrees Celsius. The gap between the thresholds (hysteresis) keeps an alert from flapping.
ALERT_RAISE_THRESHOLD = 0
ALERT_CLEAR_THRESHOLD = 2

_CONDITIONS_SCHEMA = (
    "id INT, msg_id BIGINT, measured_at TIMESTAMP, lon INT, lat INT, celsius INT, pressure INT, humidity INT, "
    "is_silent BOOLEAN"
)
_SESSIONS_SCHEMA = f"id INT, session_start TIMESTAMP, session_end TIMESTAMP, n_readings BIGINT, {DELETED_COLUMN} BOOLEAN"
_ALERTS_SCHEMA = (
    "msg_id BIGINT, id INT, measured_at TIMESTAMP, celsius INT, event STRING"
)
_ALERT_STATE_SCHEMA = "id INT, last_datetime BIGINT, is_active BOOLEAN"
_SENTINEL_EPOCH_SECONDS = -(2**31) - 1
_SENTINEL_EPOCH_MICROS = _SENTINEL_EPOCH_SECONDS * 1_000_000


def _is_current_weather() -> Column:
    return (col("id") != 0) & in_range("temp") & is_within_clock_tolerance()


def start_latest_conditions(
    spark: SparkSession,
    source: Topic,
    target: Table,
    settings: RunSettings,
    silent_after: int = INACTIVITY_TIMEOUT,
) -> Job:
    """Upsert each station's latest reading, flagged as silent once it lags the feed by ``silent_after`` seconds."""
    messages = decode_avro(source.read(spark, AVRO_MESSAGE_SCHEMA, settings.limit))
    # Every message is also grouped under a null station ID, whose latest arrival time is the feed's clock.
    station_key = explode(
        when(_is_current_weather(), array("id", lit(None))).otherwise(array(lit(None)))
    )
    reading = struct(
        "datetime", "arrived_at", "msg_id", "lon", "lat", "temp", "pressure", "humidity"
    )
    latest_readings = (
        messages.withColumn("id", station_key)
        .groupBy("id")
        .agg(
            F.max(reading).alias("reading"),
            F.max(unix_micros("arrived_at")).alias("clock"),
        )
        .select("id", "clock", "reading.*")
        .withColumns(
            {
                "measured_at": epoch_to_timestamp("datetime"),
                "celsius": to_celsius("temp"),
            }
        )
    )
    schema = StructType.fromDDL(_CONDITIONS_SCHEMA)
    target.create(schema, keys=["id"])

    # Stations last measured before this time (epoch microseconds) are already flagged. A restart resets it.
    flagged_until = _SENTINEL_EPOCH_MICROS

    def upsert(batch: MicroBatch) -> None:
        nonlocal flagged_until
        with persisted(batch.rows) as batch_df:
            latest_arrival = batch_df.agg(F.max("clock")).first()[0]
            threshold = (
                flagged_until
                if latest_arrival is None
                else latest_arrival - silent_after * 1_000_000
            )
            measured_at = col("measured_at")
            is_silent = measured_at < timestamp_micros(lit(threshold))
            became_silent = (
                ~col("is_silent")
                & (measured_at >= timestamp_micros(lit(flagged_until)))
                & is_silent
            )
            changed = batch_df.filter(col("id").isNotNull()).select(*schema.names[:-1])
            newly_silent = (
                target.read().filter(became_silent).join(changed, "id", "left_anti")
            )
            updates = changed.unionByName(newly_silent.drop("is_silent"))
            target.write(updates.withColumn("is_silent", is_silent), batch.token)
            flagged_until = threshold

    return start_foreach_batch(latest_readings, upsert, settings, "update")


def compute_session_changes(
    stored_sessions: DataFrame, new_spans: DataFrame, max_gap: int
) -> DataFrame:
    """Return upserts for the sessions ``new_spans`` start or extend, and deletes for stored ones merged into them.

    ``stored_sessions`` only needs to cover the stations in ``new_spans``. A station has at most one span and
    one session per ``max_gap`` seconds, regardless of how often it reports.
    """
    stored_spans = stored_sessions.select(
        "id",
        unix_seconds("session_start").alias("first"),
        unix_seconds("session_end").alias("last"),
        "n_readings",
        col("session_start").alias("stored_start"),
    )
    all_spans = stored_spans.unionByName(new_spans, allowMissingColumns=True)
    station_window = Window.partitionBy("id").orderBy("first", "stored_start")
    covered_until = F.max("last").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessions = (
        all_spans.withColumn(
            "starts", when(col("first") - covered_until <= max_gap, 0).otherwise(1)
        )
        .withColumn("session", F.sum("starts").over(station_window))
        .groupBy("id", "session")
        .agg(
            epoch_to_timestamp(F.min("first")).alias("start"),
            epoch_to_timestamp(F.max("last")).alias("session_end"),
            F.sum("n_readings").alias("n_readings"),
            collect_list("stored_start").alias("absorbed"),
            bool_or(col("stored_start").isNull()).alias("is_changed"),
        )
        .filter("is_changed")
    )
    changes = sessions.withColumn(
        "session_start", explode(array_union(array("start"), "absorbed"))
    )
    is_superseded = col("session_start") != col("start")
    return changes.select(
        "id",
        "session_start",
        "session_end",
        "n_readings",
        is_superseded.alias(DELETED_COLUMN),
    )


def start_sessions(
    spark: SparkSession,
    source: Topic,
    target: FolderTable,
    settings: RunSettings,
    max_gap: int = OUTAGE_THRESHOLD_SECONDS,
) -> Job:
    """Sessionize each station's readings, starting a new session after a gap of more than ``max_gap`` seconds.

    An arbitrarily late reading can extend a session or merge two. Spark's session windows could only support
    that by rewriting all sessions in every batch.
    """
    target.create(StructType.fromDDL(_SESSIONS_SCHEMA), keys=["id", "session_start"])

    def merge_sessions(batch: MicroBatch) -> None:
        if not target.has_written(batch.token):
            with persisted(spans(batch.rows, max_gap)) as new_spans:
                stored_sessions = target.read_partitions_of(new_spans).join(
                    new_spans.select("id"), "id", "left_semi"
                )
                target.write(
                    compute_session_changes(stored_sessions, new_spans, max_gap),
                    batch.token,
                )

    readings = (
        read_readings(spark, source, settings)
        .filter(has_station_and_time())
        .select("id", "datetime")
    )
    return start_foreach_batch(readings, merge_sessions, settings)


def _deduplicate_by_first_arrival(readings: DataFrame, state: DataFrame) -> DataFrame:
    """Keep the first ``reading`` to arrive per station and second. Stored state counts as the earliest arrival."""
    celsius = to_celsius("temp")
    is_frost = when(celsius < ALERT_RAISE_THRESHOLD, True).when(
        celsius >= ALERT_CLEAR_THRESHOLD, False
    )
    new_readings = readings.select(
        "id",
        "datetime",
        "arrived_at",
        "msg_id",
        celsius.alias("celsius"),
        is_frost.alias("is_frost"),
    )
    previous_state = (
        readings.select("id")
        .distinct()
        .join(state, "id", "left")
        .select(
            "id",
            coalesce("last_datetime", lit(_SENTINEL_EPOCH_SECONDS)).alias("datetime"),
            coalesce("is_active", lit(False)).alias("is_frost"),
        )
    )
    # State rows have a null arrival time, so they sort first.
    return (
        previous_state.unionByName(new_readings, allowMissingColumns=True)
        .groupBy("id", "datetime")
        .agg(
            F.min(struct("arrived_at", "msg_id", "celsius", "is_frost")).alias(
                "reading"
            )
        )
    )


def _compute_alert_periods(first_arrivals: DataFrame) -> DataFrame:
    """Return each station's alternating alert and non-alert periods, with the triggering reading as ``cause``."""
    df = with_cumulative_aggregate(
        first_arrivals, "newer", F.min, "reading", ["id"], "datetime", descending=True
    )
    # Keep only readings that arrived before all newer ones, so that event time order matches arrival order.
    in_order = df.filter(col("newer").isNull() | (col("reading") < col("newer")))
    classified = in_order.select("id", "datetime", "reading.*").filter(
        col("is_frost").isNotNull()
    )
    return find_runs(
        classified,
        ["is_frost"],
        lowest={"cause": struct("datetime", "msg_id", "celsius")},
    )


def start_frost_alerts(
    spark: SparkSession,
    source: Topic,
    alerts: Table,
    state: FolderTable,
    settings: RunSettings,
) -> Job:
    """Append an event to ``alerts`` whenever a station drops below freezing or warms up again.

    Readings are applied in arrival order, and any that is not its station's latest so far is ignored.
    ``state`` stores each station's latest event time and whether its alert is active.
    """
    alerts.create(StructType.fromDDL(_ALERTS_SCHEMA))
    state.create(StructType.fromDDL(_ALERT_STATE_SCHEMA), keys=["id"])

    def update_alerts(batch: MicroBatch) -> None:
        # State is written last, so a retry after a partial failure starts from the same state.
        if state.has_written(batch.token):
            return
        with (
            persisted(batch.rows) as readings,
            persisted(
                _deduplicate_by_first_arrival(
                    readings, state.read_partitions_of(readings)
                )
            ) as first_arrivals,
            persisted(_compute_alert_periods(first_arrivals)) as periods,
        ):
            alert_events = periods.filter(col("cause.msg_id").isNotNull()).select(
                "cause.msg_id",
                "id",
                epoch_to_timestamp("first").alias("measured_at"),
                "cause.celsius",
                when(col("is_frost"), "raised").otherwise("cleared").alias("event"),
            )
            alerts.write(alert_events, batch.token)
            ongoing = periods.filter(col("next_first").isNull()).select(
                "id", col("is_frost").alias("is_active")
            )
            latest_event_times = first_arrivals.groupBy("id").agg(
                F.max("datetime").alias("last_datetime")
            )
            state.write(latest_event_times.join(ongoing, "id"), batch.token)

    readings = read_readings(spark, source, settings).filter(_is_current_weather())
    return start_foreach_batch(
        readings.select("id", "datetime", "arrived_at", "msg_id", "temp"),
        update_alerts,
        settings,
    )
