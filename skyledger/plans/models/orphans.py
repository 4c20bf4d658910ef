"""Match readings with a missing id to the station that most likely sent them.

Co-located stations share the same weather but differ in polling schedule, altitude and sensors. The model is a
lookup table of fingerprints based on these traits: for each position and fingerprint, it stores the most frequent
station, weighted by its share of readings. A reading is matched by a weighted vote of its fingerprints. Training is
an aggregation and matching is a lookup, so neither joins a reading to every station at its position.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    pmod,
    struct,
    when,
    xxhash64,
)

from skyledger.folders import materialize, create_temp_dir
from skyledger.functions.clock import HOUR, MINUTE, floor_to
from skyledger.functions.plausibility import has_valid_position, in_range
from skyledger.operators.cleaning import deduplicate_readings, nullify_out_of_range
from skyledger.operators.skew import join_salted, aggregate_salted
from skyledger.sinks.batch_tables import SnapshotTable
from skyledger.sources.tables import read_table

# Hold out one in N readings with a known station, selected by reading_id, for evaluation.
HOLD_OUT_ONE_IN = 10

_FINGERPRINT_KEYS = ["lon", "lat", "cue"]
# Every reading has this fingerprint, so it maps to the station with the most readings at each position.
_POSITION_ONLY_FINGERPRINT = 0
_PERIOD_SECONDS = 6 * HOUR


def get_matchable_readings(readings: DataFrame) -> DataFrame:
    """Return deduplicated readings with a timestamp, valid position and valid temperature. ``id`` 0 becomes null."""
    usable = readings.filter(
        isnotnull("datetime") & in_range("temp") & has_valid_position()
    )
    cleaned = nullify_out_of_range(usable, "pressure", "humidity").withColumn(
        "id", nullif("id", lit(0))
    )
    return deduplicate_readings(
        cleaned, "id", "lon", "lat", "datetime", "temp", "pressure", "humidity"
    )


def _with_fingerprints(readings: DataFrame) -> DataFrame:
    epoch_seconds = col("datetime").cast("long")
    period_start = floor_to("datetime", _PERIOD_SECONDS)

    def get_phase_bucket(period: int, width: int, shift: int = 0) -> Column:
        return floor_to(pmod(epoch_seconds + shift, lit(period)), width)

    # The two hourly bucketings are staggered, so a poll on a bucket boundary in one is mid-bucket in the other.
    fingerprints = [
        [get_phase_bucket(HOUR, 20)],
        [get_phase_bucket(HOUR, 20, shift=10)],
        [get_phase_bucket(5 * MINUTE, 10)],
        [period_start, "pressure"],
        [period_start, "temp", floor_to("pressure", 2)],
        [period_start, floor_to("humidity", 10), get_phase_bucket(5 * MINUTE, 30)],
    ]
    hashes = (
        xxhash64(lit(index), *columns) for index, columns in enumerate(fingerprints)
    )
    return readings.withColumn(
        "cue", explode(array(lit(_POSITION_ONLY_FINGERPRINT), *hashes))
    )


def fit_fingerprints(readings: DataFrame) -> DataFrame:
    """Build the fingerprint table from :func:`get_matchable_readings` rows with an ``id``. Ties go to the lowest id.

    A fingerprint's ``weight`` scales with the fourth power of its top station's share, smoothed by adding one to the
    denominator. Weights are integers, so vote totals do not depend on summation order.
    """
    counts = (
        _with_fingerprints(readings.filter(isnotnull("id")))
        .groupBy(*_FINGERPRINT_KEYS, "id")
        .count()
    )
    share = F.max("count") / (F.sum("count") + 1)
    return counts.groupBy(*_FINGERPRINT_KEYS).agg(
        F.min(struct(-col("count"), "id")).id.alias("winner"),
        F.round(1_000_000 * share**4).cast("long").alias("weight"),
        count("*").alias("n_stations"),
    )


def match_readings(readings: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Add ``matched_id``, ``n_candidates`` and ``baseline`` to rows from :func:`get_matchable_readings`.

    Candidates are the stations seen at the reading's position during training, and ``baseline`` is the most
    frequent one. Both ids are null if there are no candidates.
    """
    reading_fingerprints = _with_fingerprints(readings).select(
        "reading_id", *_FINGERPRINT_KEYS
    )
    lookup = aggregate_salted(
        reading_fingerprints, _FINGERPRINT_KEYS, ["reading_id"]
    ).join(fingerprints, _FINGERPRINT_KEYS)
    is_position_only = col("cue") == _POSITION_ONLY_FINGERPRINT
    votes = join_salted(
        reading_fingerprints, lookup, _FINGERPRINT_KEYS, ["reading_id"]
    ).groupBy("reading_id", "winner")
    vote_totals = votes.agg(
        F.sum("weight").alias("votes"),
        F.max(when(is_position_only, col("n_stations"))).alias("n"),
    )
    matches = vote_totals.groupBy("reading_id").agg(
        F.max("n").alias("n_candidates"),
        max_by("winner", "n").alias("baseline"),
        F.min(struct(-col("votes"), "winner")).winner.alias("matched_id"),
    )
    return readings.join(matches, "reading_id", "left").fillna(0, ["n_candidates"])


def match_orphans(readings: DataFrame, target: str) -> SnapshotTable:
    """Match archived readings without an id to their most likely station and overwrite ``target`` with the result."""
    inputs = materialize(get_matchable_readings(readings))
    matched = match_readings(
        inputs.filter(isnull("id")).drop("id"), fit_fingerprints(inputs)
    )
    return SnapshotTable(readings.sparkSession, target).replace(matched)


def orphan_reading_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orphan and held-out readings to stations, with each position's most frequent station as a baseline."""
    readings = read_table(spark, data_dir, "readings")
    is_held_out = (col("id") != 0) & (col("reading_id") % HOLD_OUT_ONE_IN == 0)
    masked = readings.withColumn("id", when(~is_held_out, col("id")))
    matched = match_orphans(masked, str(create_temp_dir(spark, "orphans"))).read()
    labels = deduplicate_readings(readings.filter(is_held_out), "id").withColumnRenamed(
        "id", "actual"
    )
    results = matched.join(labels, "reading_id", "left")
    return results.select(
        "reading_id", "actual", "n_candidates", "baseline", "matched_id"
    )
