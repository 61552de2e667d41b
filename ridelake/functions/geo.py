"""Great-circle distances. A position is a struct of ``lat`` and ``lon`` in degrees."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    degrees,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

# One degree is 60 arcminutes of 1.1515 statute miles each; the other units derive from the mile.
MILES_PER_DEGREE = 60 * 1.1515
KM_PER_MILE = 1.609344
NAUTICAL_MILES_PER_MILE = 0.8684
KM_PER_DEGREE = MILES_PER_DEGREE * KM_PER_MILE
METRES_PER_DEGREE = KM_PER_DEGREE * 1000

_HAVERSINE_SQL = """(
    pow(sin(radians(lat2 - lat1) / 2), 2)
    + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2))"""

_DISTANCE_FUNCTION_SQL = f"""
    CREATE OR REPLACE TEMPORARY FUNCTION calculate_distance(
        lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE, units STRING)
    RETURNS DOUBLE
    RETURN if(
        lat1 = lat2 OR lon1 = lon2,
        0D,
        degrees(2 * atan2(sqrt(abs({_HAVERSINE_SQL})), sqrt(abs(1 - {_HAVERSINE_SQL}))))
            * {MILES_PER_DEGREE}D
            * CASE units
                WHEN 'K' THEN {KM_PER_MILE}D WHEN 'N' THEN {NAUTICAL_MILES_PER_MILE}D ELSE 1D END)
"""


def make_position(lat_column: str = "lat", lon_column: str = "lon") -> Column:
    """Build a position struct from two columns, or null if either is null."""
    lat, lon = col(lat_column), col(lon_column)
    has_coordinates = lat.isNotNull() & lon.isNotNull()
    return when(has_coordinates, struct(lat.alias("lat"), lon.alias("lon")))


def central_angle_degrees(start: Column, end: Column) -> Column:
    """Return the central angle between positions by the haversine formula, which is precise at short range."""
    sin_half_dlat = sin(radians(end["lat"] - start["lat"]) / 2)
    sin_half_dlon = sin(radians(end["lon"] - start["lon"]) / 2)
    cos_lat_product = cos(radians(start["lat"])) * cos(radians(end["lat"]))
    haversine = sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2
    return degrees(2 * atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine))))


def haversine_km(start: Column, end: Column) -> Column:
    """Return the great-circle distance in kilometres."""
    return central_angle_degrees(start, end) * KM_PER_DEGREE


def haversine_metres(start: Column, end: Column) -> Column:
    """Return the great-circle distance in metres."""
    return central_angle_degrees(start, end) * METRES_PER_DEGREE


def register_sql_functions(spark: SparkSession) -> None:
    """Make ``calculate_distance(lat1, lon1, lat2, lon2, units)`` callable from SQL.

    Unit ``'K'`` gives kilometres, ``'N'`` nautical miles and anything else statute miles. As
    existing warehouse queries expect, it is 0 whenever the points share a latitude *or* a
    longitude; ``km_between`` has no such rule. Spark inlines the body, so no Python runs per row.
    """
    spark.sql(_DISTANCE_FUNCTION_SQL)
