"""Tiered retention: keep recent readings raw, and roll older ones up into hourly totals per station.

Raw readings are partitioned by arrival date, so a rollup reads only the expiring partitions. The totals and the cutoff
are committed in one atomic write before those partitions are dropped from the raw table. If a run fails between the two
steps, the retry reads the committed cutoff and does not double-count.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, try_divide

from skyledger.folders import materialize, create_temp_dir
from skyledger.functions.clock import hour_start, timestamp_to_utc_date
from skyledger.operators.cleaning import nullify_out_of_range
from skyledger.sinks.batch_tables import DatedTable
from skyledger.sources.tables import read_table

RETENTION_DAYS = 3

_CUTOFF_TOKEN_PREFIX = "before-"
_AVERAGED_FIELDS = ("temp", "pressure", "humidity")
_ADDITIVE_COLUMNS = (
    "n_readings",
    *(f"{prefix}_{name}" for name in _AVERAGED_FIELDS for prefix in ("sum", "n")),
)
_HOURLY_KEYS = ("id", "hour_start", "hour_date")


def _compute_hourly_totals(readings: DataFrame) -> DataFrame:
    """Aggregate by station and hour. Null station IDs and event times default to 0, so every reading is counted."""
    cleaned = nullify_out_of_range(
        readings.fillna(0, ["id", "datetime"]), *_AVERAGED_FIELDS
    )
    with_hour = cleaned.withColumn("hour_start", hour_start("datetime")).withColumn(
        "hour_date", timestamp_to_utc_date("hour_start")
    )
    sum_count_aggs = (
        agg_func(name).alias(f"{prefix}_{name}")
        for name in _AVERAGED_FIELDS
        for prefix, agg_func in (("sum", F.sum), ("n", count))
    )
    min_max_aggs = F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp")
    return with_hour.groupBy(*_HOURLY_KEYS).agg(
        *min_max_aggs, count("*").alias("n_readings"), *sum_count_aggs
    )


class TieredArchive:
    """A two-tier archive with raw readings at the ``raw`` path and hourly rollups of expired ones at ``summaries``."""

    def __init__(self, spark: SparkSession, raw: str, summaries: str):
        self.raw = DatedTable(spark, raw, "arrival_date")
        self.summaries = DatedTable(spark, summaries, "hour_date")

    def store(self, readings: DataFrame) -> None:
        """Add readings, dropping duplicate deliveries. Reject rolled-up dates, where duplicates cannot be detected."""
        incoming = readings.withColumn(
            "arrival_date", timestamp_to_utc_date("arrived_at")
        )
        self.raw.create(incoming.schema)
        self.summaries.create(_compute_hourly_totals(incoming).schema)
        dates = self.raw.dates_in(incoming)
        committed_cutoff = self._folded_before()
        if expired_dates := [day for day in dates if day < committed_cutoff]:
            raise ValueError(
                f"the arrivals of {min(expired_dates)} are folded into the summaries already"
            )
        self.raw.replace_dates(incoming.unionByName(self.raw.read(dates)).distinct())

    def thin(self, days_to_keep: int = RETENTION_DAYS) -> list[str]:
        """Roll up and expire raw partitions more than ``days_to_keep`` days older than the latest partition.

        Returns the expired directories that remain on disk because another run wrote them.
        """
        if days_to_keep < 0:
            raise ValueError("the days to keep cannot be negative")
        dates = self.raw.dates()
        committed_cutoff = self._folded_before()
        if not dates:
            return []
        cutoff = max(
            str(date.fromisoformat(dates[-1]) - timedelta(days_to_keep)),
            committed_cutoff,
        )
        if expiring_dates := [day for day in dates if committed_cutoff <= day < cutoff]:
            new_totals = materialize(
                _compute_hourly_totals(self.raw.read(expiring_dates))
            )
            combined = self.summaries.read(
                self.summaries.dates_in(new_totals)
            ).unionByName(new_totals)
            min_max_aggs = F.min("min_temp").alias("min_temp"), F.max("max_temp").alias(
                "max_temp"
            )
            merged = combined.groupBy(*_HOURLY_KEYS).agg(
                *min_max_aggs, *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS)
            )
            self.summaries.replace_dates(
                merged, token=f"{_CUTOFF_TOKEN_PREFIX}{cutoff}"
            )
        return self.raw.expire_before(self._folded_before())

    def hourly_statistics(self) -> DataFrame:
        """Return hourly station statistics for both tiers. No reading is double-counted, even mid-run."""
        committed_cutoff = self._folded_before()
        raw_totals = _compute_hourly_totals(
            self.raw.read(day for day in self.raw.dates() if day >= committed_cutoff)
        )
        summaries = self.summaries.read().withColumn("tier", lit("summary"))
        averages = (
            try_divide(f"sum_{name}", f"n_{name}").alias(f"avg_{name}")
            for name in _AVERAGED_FIELDS
        )
        combined = raw_totals.withColumn("tier", lit("raw")).unionByName(summaries)
        return combined.select(
            "tier", "id", "hour_start", "n_readings", "min_temp", "max_temp", *averages
        )

    def _folded_before(self) -> str:
        """Return the latest rollup cutoff as an ISO date. Defaults to an empty string, which sorts before all dates."""
        cutoffs = (
            token.removeprefix(_CUTOFF_TOKEN_PREFIX)
            for token in self.summaries.tokens()
            if token.startswith(_CUTOFF_TOKEN_PREFIX)
        )
        return max(cutoffs, default="")


def store_raw(readings: DataFrame, raw: str, summaries: str) -> None:
    """Add readings to the raw table of a tiered archive, dropping duplicate deliveries."""
    TieredArchive(readings.sparkSession, raw, summaries).store(readings)


def thin_archive(
    spark: SparkSession, raw: str, summaries: str, days_to_keep: int = RETENTION_DAYS
) -> list[str]:
    """Roll up old raw readings into hourly summaries, and return the directories that are safe to delete.

    Expired partitions are dropped from the raw table. Their directories were written by other runs, so deletion is
    left to the storage layer's own cleanup.
    """
    return TieredArchive(spark, raw, summaries).thin(days_to_keep)


def job_archive_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up and delete expired partitions in a copy of the archive, and return hourly statistics for both tiers."""
    temp_dir = create_temp_dir(spark, "tiers")
    archive = TieredArchive(spark, str(temp_dir / "raw"), str(temp_dir / "summaries"))
    archive.store(read_table(spark, data_dir, "readings"))
    archive.thin()
    return archive.hourly_statistics()
