"""Geospatial expressions for countries, coordinates and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    coalesce,
    cos,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from tillwatch.functions.columns import ColumnOrName, to_column

DEFAULT_COUNTRY = "US"
EARTH_RADIUS_KM = 6371.0


def country_or_default(country: ColumnOrName = "country") -> Column:
    """Return the country code, or `DEFAULT_COUNTRY` if it is null."""
    return coalesce(country, lit(DEFAULT_COUNTRY))


def is_international(
    country: ColumnOrName = "country", home_country: ColumnOrName | None = None
) -> Column:
    """Return true for transactions outside `home_country`. Either country defaults to `DEFAULT_COUNTRY` if missing."""
    return country_or_default(country) != (
        DEFAULT_COUNTRY if home_country is None else country_or_default(home_country)
    )


def has_valid_coordinates(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Return true where both coordinates are non-null and in range."""
    return to_column(latitude).between(-90, 90) & to_column(longitude).between(
        -180, 180
    )


def geo_point(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Build a single-precision `(lat, lon)` struct, or null if either coordinate is null."""
    lat = to_column(latitude)
    lon = to_column(longitude)
    point = struct(lat.cast("float").alias("lat"), lon.cast("float").alias("lon"))
    return when(lat.isNotNull() & lon.isNotNull(), point)


def distance_km(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Compute the haversine great-circle distance between two points, or null if any coordinate is null."""
    sin_half_dlat = sin(radians(to_column(lat_b) - to_column(lat_a)) / 2)
    sin_half_dlon = sin(radians(to_column(lon_b) - to_column(lon_a)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def cartesian_km(latitude: ColumnOrName, longitude: ColumnOrName) -> dict[str, Column]:
    """Convert coordinates to Earth-centred x, y and z, which need no special handling at the poles or antimeridian."""
    lat = radians(latitude)
    lon = radians(longitude)
    return {
        "x": cos(lat) * cos(lon) * EARTH_RADIUS_KM,
        "y": cos(lat) * sin(lon) * EARTH_RADIUS_KM,
        "z": sin(lat) * EARTH_RADIUS_KM,
    }
