"""Exact median of the hourly highs around each station, scaling to thousands of neighbours within the radius.

Nearby stations share most of their neighbours, so they are batched into station groups (``team``), each station
with its own bit index (``seat``). A single row then holds a bitmask (``seats``) of the stations that have a given
neighbour group in range, along with that neighbour group's histogram for a whole day.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    struct,
)

from skyledger.folders import materialize
from skyledger.functions.clock import DAY, HOUR, floor_to
from skyledger.functions.plausibility import VALID_RANGES
from skyledger.operators.proximity import (
    AXES,
    CELL_COLUMNS,
    Neighbourhoods,
    assign_cells,
    find_neighbourhoods,
)
from skyledger.operators.skew import with_group_totals

# One station per bit of a BIGINT bitmask.
STATIONS_PER_GROUP = 64

_MAX_ROWS_PER_SORT = 100_000
_ROWS_PER_MATRIX = 512
_GROUPS_PER_SALT = 256
# A daily histogram has one bin for each combination of hour and valid temperature.
_MIN_TEMP = VALID_RANGES["temp"][0]
_N_TEMPS = VALID_RANGES["temp"][1] - _MIN_TEMP + 1
_N_BINS = DAY // HOUR * _N_TEMPS


def assign_station_groups(points: DataFrame, edge: float) -> DataFrame:
    """Group stations that are consecutive in Z-order within a grid cell, returning ``station_id, team, seat``."""
    cell_points = assign_cells(points, edge)
    bucket_counts = cell_points.groupBy(*CELL_COLUMNS).agg(
        ceil(count("*") / _MAX_ROWS_PER_SORT).alias("n_lots")
    )
    bucket_keys = [*CELL_COLUMNS, pmod(F.hash("station_id"), "n_lots")]
    z_order_keys = [
        expr(f"floor({axis} / {edge / 2**depth}D)")
        for depth in range(1, 9)
        for axis in AXES
    ]
    rank = (
        row_number().over(
            Window.partitionBy(*bucket_keys).orderBy(*z_order_keys, "station_id")
        )
        - 1
    )
    ranked = cell_points.join(bucket_counts, CELL_COLUMNS).withColumn("rank", rank)
    group_id = F.min("station_id").over(
        Window.partitionBy(*bucket_keys, floor(col("rank") / STATIONS_PER_GROUP))
    )
    return ranked.select(
        "station_id",
        group_id.alias("team"),
        (col("rank") % STATIONS_PER_GROUP).alias("seat"),
    )


def _build_daily_histograms(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys, "day").agg(
        collect_list(struct("bin", "count")).alias("histogram")
    )


def _compute_histogram_medians(histograms: DataFrame) -> DataFrame:
    """Sum the daily histograms per station and compute the median for each station-hour marked by a negative count."""

    def compute_medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bin_totals = np.zeros((_N_BINS, STATIONS_PER_GROUP))
        station_batches = []
        for chunk in (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_ROWS_PER_MATRIX)
        ):
            row_indices = np.repeat(
                np.arange(chunk.num_rows), chunk["histogram"].value_lengths()
            )
            bins, counts = (
                field.to_numpy() for field in chunk["histogram"].flatten().flatten()
            )
            unique_bins, bin_indices = np.unique(bins, return_inverse=True)
            matrix = np.zeros((len(unique_bins), chunk.num_rows))
            matrix[bin_indices, row_indices] = counts
            station_mask = (
                chunk["seats"].to_numpy()[:, None] >> np.arange(STATIONS_PER_GROUP) & 1
            )
            bin_totals[unique_bins] += matrix @ station_mask.astype(float)
            stations = chunk.select(["station_id", "day", "seat"]).take(
                row_indices[counts < 0]
            )
            station_batches.append(
                stations.append_column("bin", pa.array(bins[counts < 0]))
            )

        for stations in station_batches:
            hour = stations["bin"].to_numpy() // _N_TEMPS
            bit_index = stations["seat"].to_numpy()
            cumulative = bin_totals.reshape(-1, _N_TEMPS, STATIONS_PER_GROUP)[
                hour, :, bit_index
            ].cumsum(axis=1)
            total = cumulative[:, -1:]
            median_offset = (
                (2 * cumulative < total).sum(axis=1)
                + (2 * cumulative <= total).sum(axis=1)
            ) / 2
            stats = {
                "n_neighbours": total[:, 0].astype(np.int64),
                "neighbour_median": _MIN_TEMP + median_offset,
            }
            yield pa.record_batch(
                {
                    **{name: stations[name] for name in ("station_id", "day", "bin")},
                    **stats,
                }
            )

    schema = "station_id BIGINT, day BIGINT, bin INT, n_neighbours BIGINT, neighbour_median DOUBLE"
    return histograms.groupBy("team", "day").applyInArrow(compute_medians, schema)


def with_neighbour_medians(
    highs: DataFrame, points: DataFrame, radius_m: int
) -> DataFrame:
    """Add ``n_neighbours`` and ``neighbour_median`` to ``highs``, keeping only rows with neighbours in the same hour.

    ``highs`` must have ``station_id``, ``hour`` in epoch seconds and a ``max_temp`` within the valid range.
    """
    masks = materialize(assign_station_groups(points, edge=4 * radius_m)).withColumn(
        "seats", expr("shiftleft(1L, seat)")
    )
    bin_index = pmod("hour", lit(DAY)) / HOUR * _N_TEMPS + col("max_temp") - _MIN_TEMP
    binned = highs.select(
        "station_id",
        floor_to("hour", DAY).alias("day"),
        bin_index.cast("int").alias("bin"),
    )
    binned = materialize(binned)

    nearby = find_neighbourhoods(points, radius_m)
    keys = Neighbourhoods.GROUP
    in_range = (
        nearby.reaches.join(masks, "station_id")
        .groupBy("team", *keys)
        .agg(bit_or("seats").alias("seats"))
    )
    group_hists = _build_daily_histograms(
        binned.join(nearby.members, "station_id").groupBy(*keys, "day", "bin").count(),
        *keys,
    )
    # A dense cell can be in range of any number of station groups, so salt the join and replicate its histograms.
    num_salts = ceil(count("*") / _GROUPS_PER_SALT).alias("salts")
    in_range = materialize(with_group_totals(in_range, keys, ["team"], num_salts))
    in_range = in_range.withColumn("salt", pmod(F.hash("team"), "salts")).drop("salts")
    replicated = group_hists.join(in_range.select(*keys, "salt").distinct(), list(keys))
    neighbour_hists = in_range.join(replicated, [*keys, "salt"])

    # A station belongs to its own neighbourhood, so cancel its contribution with a count of -1.
    self_hists = _build_daily_histograms(
        binned.withColumn("count", lit(-1).cast("long")), "station_id"
    ).join(masks, "station_id")
    medians = _compute_histogram_medians(
        self_hists.unionByName(
            neighbour_hists.drop(*keys, "salt"), allowMissingColumns=True
        )
    )
    return medians.filter(col("n_neighbours") > 0).select(
        "station_id",
        (col("day") + floor(col("bin") / _N_TEMPS) * HOUR).alias("hour"),
        (_MIN_TEMP + col("bin") % _N_TEMPS).alias("max_temp"),
        "n_neighbours",
        "neighbour_median",
    )
