"""Key expressions: play hashes, feature keys, grid keys, rounded durations."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Text layout of a start time inside the play hash.
HASH_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hash_play_id(session_id, start_time) -> Column:
    """Lower-case hex MD5 of the session id followed by the start time text; null if either is null."""
    return F.md5(F.concat(_c(session_id).cast("string"),
                          F.date_format(_c(start_time), HASH_TIME_FORMAT)))


def whole_seconds(x) -> Column:
    """A duration rounded half up to whole seconds (200.5 gives 201)."""
    return F.round(_c(x), 0)


def feature_key(feature_class, feature_code) -> Column:
    """Feature class, a dot, then feature code; null when either part is null."""
    return F.concat(_c(feature_class), F.lit("."), _c(feature_code))


def make_point(lon, lat) -> Column:
    """A planar point with x = longitude and y = latitude, no reprojection."""
    return F.struct(_c(lon).cast("double").alias("x"), _c(lat).cast("double").alias("y"))


def milli_degrees(x) -> Column:
    """Degrees to integer thousandths of a degree, rounded half to even."""
    return F.bround(_c(x) * 1000, 0).cast("long")


def grid_key_from_milli(lat_milli, lon_milli) -> Column:
    """Grid key text ``'LAT;LON'`` from integer thousandths of a degree."""
    return F.concat(_c(lat_milli).cast("string"), F.lit(";"), _c(lon_milli).cast("string"))


def grid_key(lat, lon) -> Column:
    """Grid key of a coordinate pair in degrees."""
    return grid_key_from_milli(milli_degrees(lat), milli_degrees(lon))
