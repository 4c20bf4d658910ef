"""Geospatial functions that model the Earth as a sphere."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
)

from skyledger.functions.clock import DAY, floor_to

EARTH_RADIUS_M = 6_371_000


def wrap_longitude(lon: Column) -> Column:
    """Normalize an integer longitude to the range -180..179."""
    return pmod(lon + 180, lit(360)) - 180


def grid_cell(degrees: int) -> tuple[Column, Column]:
    """Return the south-west corner of the cell containing ``lon`` and ``lat``. The North Pole is in the top row."""
    lon = wrap_longitude(col("lon"))
    lat = least("lat", lit(89))
    return floor_to(lon, degrees).cast("int"), floor_to(lat, degrees).cast("int")


def to_cartesian() -> dict[str, Column]:
    """Convert ``lon`` and ``lat`` to geocentric x, y, z in metres, avoiding pole and antimeridian edge cases."""
    lon, lat = radians("lon"), radians("lat")
    return {
        "x": EARTH_RADIUS_M * cos(lat) * cos(lon),
        "y": EARTH_RADIUS_M * cos(lat) * sin(lon),
        "z": EARTH_RADIUS_M * sin(lat),
    }


def great_circle_distance(deltas: Iterable[Column]) -> Column:
    """Compute the great-circle distance between two points from their x, y and z deltas, to the nearest metre.

    The distance is monotonic in the magnitude of each delta, so bounds on the deltas give exact distance bounds.
    """
    chord = sqrt(reduce(add, (delta * delta for delta in deltas)))
    half_angle = asin(least(chord / (2 * EARTH_RADIUS_M), lit(1.0)))
    return floor(2 * EARTH_RADIUS_M * half_angle + 0.5)


def encode_solar_time(seconds: Column, lon: Column) -> tuple[Column, Column]:
    """Return the cyclical (sine, cosine) encoding of the solar time of day, given epoch seconds and a longitude."""
    angle = pmod(seconds, lit(DAY)) * (2 * math.pi / DAY) + radians(lon)
    return sin(angle), cos(angle)
