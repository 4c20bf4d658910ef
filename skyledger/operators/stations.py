"""Join readings to the station lookup table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    translate,
    trim,
    when,
)

UNKNOWN_COUNTRY = "unknown"

# The stations table grows with the feed, so only broadcast it while its file size is within this limit.
MAX_BROADCAST_BYTES = 16 * 2**20
_NUM_SALTS = 32


def normalize_country_code(country_col: str = "country") -> Column:
    """Trim the country code and upper-case its ASCII letters. Return 'unknown' if it is null or blank."""
    code = translate(
        trim(country_col), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    )
    return when(code != "", code).otherwise(UNKNOWN_COUNTRY)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a stored table, or a very large value if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def with_station(
    df: DataFrame,
    stations: DataFrame,
    station_col: str,
    row_id_col: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join station attributes onto row-level batch or streaming data, using ``station_col`` as the join key.

    If ``stations`` is too large to broadcast, the join is salted with a hash of ``row_id_col`` to spread a hot
    station's rows across tasks. Streaming queries cannot rely on adaptive query execution to handle this skew.
    """
    station_matches = col(station_col) == col("station_id")
    if estimate_size_bytes(stations) <= max_broadcast_bytes:
        return df.join(broadcast(stations), station_matches, "left").drop("station_id")
    salted_stations = stations.withColumn(
        "_salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1)))
    )
    salt_matches = pmod(F.hash(row_id_col), lit(_NUM_SALTS)) == col("_salt")
    return df.join(
        salted_stations.hint("merge"), station_matches & salt_matches, "left"
    ).drop("station_id", "_salt")
