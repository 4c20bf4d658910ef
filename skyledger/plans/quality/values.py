"""Data quality checks for reading values and the statistics derived from them."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from skyledger.folders import create_temp_dir
from skyledger.functions.clock import timestamp_to_utc_date
from skyledger.functions.plausibility import (
    VALID_RANGES,
    is_within_clock_tolerance,
    has_valid_position,
    in_range,
)
from skyledger.operators.cleaning import deduplicate_readings
from skyledger.operators.messages import decode_valid_readings
from skyledger.operators.windows import TWO_SECONDS
from skyledger.sinks.batch_tables import SnapshotTable
from skyledger.sources.tables import read_table

_AVERAGED_FIELDS = ("temp", "pressure", "humidity")


def _validation_rules() -> dict[str, Column]:
    """Map each rule name to a boolean expression that is null when a required field is null."""
    has_all_temps = reduce(
        and_, (col(name).isNotNull() for name in ("temp_min", "temp", "temp_max"))
    )
    return {
        **{name: in_range(name) for name in VALID_RANGES},
        "temp_order": when(
            has_all_temps, col("temp").between(col("temp_min"), col("temp_max"))
        ),
        "clock": (col("datetime") > 0) & is_within_clock_tolerance(),
    }


def validate_readings(
    readings: DataFrame, valid_table: SnapshotTable, quarantine_table: SnapshotTable
) -> DataFrame:
    """Validate and deduplicate readings, and return daily passed, failed and skipped counts per rule.

    Rows that fail a rule are written to ``quarantine_table`` with their ``failed_rules``; the rest go to
    ``valid_table``. Both tables are overwritten.
    """
    rules = _validation_rules()
    failed_rules = concat_ws(
        ",", *(when(~condition, name) for name, condition in rules.items())
    )
    # The filters on failed_rules are pushed down to the scan, so each row goes through only one deduplication.
    validated = readings.withColumn("failed_rules", failed_rules)
    valid_table.replace(
        validated.filter(col("failed_rules") == "").drop("failed_rules").distinct()
    )
    quarantine_table.replace(validated.filter(col("failed_rules") != "").distinct())

    stored = valid_table.read().unionByName(
        quarantine_table.read().drop("failed_rules")
    )
    outcomes = stored.select(
        timestamp_to_utc_date("arrived_at").alias("day"),
        *(condition.alias(name) for name, condition in rules.items()),
    )
    # There are few distinct combinations of outcomes, so aggregate before unpivoting the rules into rows.
    outcome_counts = (
        outcomes.groupBy(*outcomes.columns)
        .count()
        .unpivot(["day", "count"], list(rules), "rule", "passed")
    )
    passed = col("passed")
    count_conditions = {
        "n_passed": passed,
        "n_failed": ~passed,
        "n_skipped": passed.isNull(),
    }
    return outcome_counts.groupBy("day", "rule").agg(
        *(
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in count_conditions.items()
        )
    )


def reading_range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that passed, failed or skipped each validation rule, per arrival day."""
    temp_dir = create_temp_dir(spark, "checks")
    valid_table = SnapshotTable(spark, temp_dir / "checked")
    quarantine_table = SnapshotTable(spark, temp_dir / "quarantine")
    return validate_readings(
        read_table(spark, data_dir, "readings"), valid_table, quarantine_table
    )


def compute_zero_fill_bias(readings: DataFrame) -> DataFrame:
    """Compute the minimum and mean per station and field, both ignoring nulls and filling them with 0."""

    def build_field_stats(name: str) -> Column:
        filled = coalesce(name, lit(0))
        return struct(
            lit(name).alias("field"),
            count("*").alias("n_readings"),
            count_if(col(name).isNull()).alias("n_null"),
            F.min(name).alias("min_known"),
            avg(name).alias("avg_known"),
            F.min(filled).alias("min_filled"),
            avg(filled).alias("avg_filled"),
        )

    deduplicated = deduplicate_readings(
        readings.filter(col("id").isNotNull()), "id", *_AVERAGED_FIELDS
    )
    station_stats = deduplicated.groupBy("id").agg(
        array(*map(build_field_stats, _AVERAGED_FIELDS)).alias("fields")
    )
    return station_stats.select("id", inline("fields"))


def zero_fill_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the wire format's zero-filled nulls bias each station's minimums and means."""
    return compute_zero_fill_bias(read_table(spark, data_dir, "readings"))


def compare_layouts(readings: DataFrame) -> DataFrame:
    """Compare row counts and maximum temperatures between the correct and mislabelled layouts, per station."""
    # Each struct holds the grouping key of a row in one of the two layouts.
    layout_keys = array(
        struct(lit(True).alias("is_named"), col("lat").alias("third_key")),
        struct(lit(False).alias("is_named"), col("temp_max").alias("third_key")),
    )
    layout_rows = (
        TWO_SECONDS.assign(readings)
        .select("id", "window_start", "lon", "temp", inline(layout_keys))
        .groupBy("id", "window_start", "lon", "is_named", "third_key")
        .agg(F.max("temp").alias("temp"))
    )
    highest_temp_max = F.max(when(~col("is_named"), col("third_key"))).cast("long")
    window_stats = layout_rows.groupBy("id", "window_start").agg(
        count_if("is_named").alias("n_named"),
        count_if(~col("is_named")).alias("n_as_written"),
        F.abs(highest_temp_max - F.max("temp")).alias("gap"),
    )
    return window_stats.groupBy("id").agg(
        count("*").alias("n_windows"),
        F.sum("n_named").alias("n_rows_named"),
        F.sum("n_as_written").alias("n_rows_as_written"),
        count_if(col("gap") > 0).alias("n_windows_differing"),
        F.max("gap").alias("max_gap"),
    )


def rotation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-station impact of migrating consumers from the mislabelled measures to the correct ones."""
    return compare_layouts(
        decode_valid_readings(read_table(spark, data_dir, "avro_messages"))
    )


def audit_station_registry(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the reading count, position mismatch count and status of each registered or reporting station."""
    deduplicated = deduplicate_readings(
        readings.filter(col("id").isNotNull()), "id", "lon", "lat"
    )
    reported_positions = deduplicated.groupBy("id", "lon", "lat").count()
    registry = stations.select(
        col("station_id").alias("id"),
        lit(True).alias("is_listed"),
        *(
            when(has_valid_position(), col(name).cast("int")).alias(f"listed_{name}")
            for name in ("lon", "lat")
        ),
    )
    position_differs = (col("lon") != col("listed_lon")) | (
        col("lat") != col("listed_lat")
    )
    is_displaced = col("lon").isNotNull() & col("lat").isNotNull() & position_differs
    counts = (
        reported_positions.join(registry, "id", "full")
        .groupBy("id", "is_listed", "listed_lon")
        .agg(
            F.sum(coalesce("count", lit(0))).alias("n_readings"),
            F.sum(when(is_displaced, col("count")).otherwise(0)).alias("n_displaced"),
        )
    )
    has_listed_position = col("listed_lon").isNotNull()
    status = (
        when(col("is_listed").isNull(), "unlisted")
        .when(col("n_readings") == 0, "silent")
        .when(~has_listed_position, "no_position")
        .when(2 * col("n_displaced") > col("n_readings"), "displaced")
        .otherwise("ok")
    )
    n_displaced = when(has_listed_position, col("n_displaced"))
    return counts.select(
        "id", "n_readings", n_displaced.alias("n_displaced"), status.alias("status")
    )


def station_registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the station registry with the readings to flag unlisted, silent and displaced stations."""
    return audit_station_registry(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "stations")
    )
