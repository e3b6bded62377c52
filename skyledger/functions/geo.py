"""Geospatial expressions: coordinate validation, geohashes and distances."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")

GEOHASH_LENGTH = 7
# Base-32 alphabets used by geohashes and by Spark's `conv`, respectively.
GEOHASH_DIGITS = "0123456789bcdefghjkmnpqrstuvwxyz"
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

_NUMBER = r"([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)"
_POINT_PATTERN = rf"\A\({_NUMBER}, {_NUMBER}\)\z"


def unpack_point(coordinates: Column) -> tuple[Column, Column]:
    """Split a `[latitude, longitude]` array into two columns."""
    return F.get(coordinates, 0), F.get(coordinates, 1)


def is_valid_point(latitude: Column, longitude: Column) -> Column:
    """Return whether both coordinates are in range. A missing coordinate yields false, never null."""
    return F.coalesce(
        latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False)
    )


def point_text(latitude: Column, longitude: Column) -> Column:
    """Format a point as the string `(latitude, longitude)`."""
    return F.concat(
        F.lit("("),
        latitude.cast("string"),
        F.lit(", "),
        longitude.cast("string"),
        F.lit(")"),
    )


def parse_point_text(text: Column) -> tuple[Column, Column]:
    """Parse a `point_text` string into latitude and longitude. Both are null if the format does not match."""
    latitude, longitude = (
        F.regexp_extract(text, _POINT_PATTERN, group).try_cast("double")
        for group in (1, 2)
    )
    return latitude, longitude


def geohash(
    latitude: Column, longitude: Column, length: int = GEOHASH_LENGTH
) -> Column:
    """Return the standard geohash, or null for an invalid point. Boundaries belong to the northern or eastern cell."""
    lat_index, lon_index = _cell_indices(latitude, longitude, length)
    # The most significant bit is always longitude, so the length's parity determines the least significant bit's axis.
    odd_bits, even_bits = (
        (lat_index, lon_index) if length % 2 else (lon_index, lat_index)
    )
    interleaved = _spread_bits(odd_bits) * 2 + _spread_bits(even_bits)
    digits = F.lpad(F.conv(interleaved.cast("string"), 10, 32), length, "0")
    return F.when(
        is_valid_point(latitude, longitude),
        F.translate(digits, _CONV_DIGITS, GEOHASH_DIGITS),
    )


def geohash_cell(
    latitude: Column, longitude: Column, length: int = GEOHASH_LENGTH
) -> Column:
    """Return a unique numeric ID for a valid point's geohash cell, a much cheaper grouping key than the geohash."""
    lat_index, lon_index = _cell_indices(latitude, longitude, length)
    return F.shiftleft(lat_index, 32) + lon_index


def distance_m(
    latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column
) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(latitude_b - latitude_a) / 2)
    sin_half_dlon = F.sin(F.radians(longitude_b - longitude_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(latitude_a))
        * F.cos(F.radians(latitude_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    return F.asin(F.sqrt(F.least(haversine, F.lit(1.0)))) * (2 * EARTH_RADIUS_M)


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Convert to Earth-centred Cartesian coordinates in metres, avoiding edge cases at the poles and antimeridian."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return F.struct(
        (F.cos(lat_rad) * F.cos(lon_rad) * EARTH_RADIUS_M).alias("x"),
        (F.cos(lat_rad) * F.sin(lon_rad) * EARTH_RADIUS_M).alias("y"),
        (F.sin(lat_rad) * EARTH_RADIUS_M).alias("z"),
    )


def chord_distance_m(a: Column, b: Column) -> Column:
    """Compute the Euclidean distance in metres between two Cartesian points."""
    dx, dy, dz = (a[axis] - b[axis] for axis in AXES)
    return F.sqrt(dx * dx + dy * dy + dz * dz)


def arc_to_chord(arc_length_m: float) -> float:
    """Convert a great-circle distance to its chord length, in metres."""
    return (
        2 * EARTH_RADIUS_M * math.sin(min(arc_length_m / EARTH_RADIUS_M, math.pi) / 2)
    )


def _cell_indices(
    latitude: Column, longitude: Column, length: int
) -> tuple[Column, Column]:
    if not 1 <= length <= 12:
        raise ValueError(f"a geohash has 1 to 12 characters, not {length}")
    num_bits = 5 * length
    return _axis_index(latitude, 180.0, num_bits // 2), _axis_index(
        longitude, 360.0, num_bits - num_bits // 2
    )


def _axis_index(degrees: Column, span: float, num_bits: int) -> Column:
    # Divide before adding the offset so that a point just below a cell boundary is not rounded onto it.
    return F.least(
        F.floor(degrees / (span / 2**num_bits)), F.lit(2 ** (num_bits - 1) - 1)
    ) + 2 ** (num_bits - 1)


def _spread_bits(value: Column) -> Column:
    # Parsing binary digits as base 4 moves bit i to bit 2i.
    return F.conv(F.bin(value), 4, 10).cast("long")
