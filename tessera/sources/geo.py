"""Gazetteer, feature-code and postal-code files, and ward boundaries.

The gazetteer files are headerless and tab-separated with no quoting; an
empty field is missing.  Postal codes are read as text so leading zeros stay.
Ward boundaries are read from Parquet or from GeoJSON features (one
``Feature`` object per line) and converted to the multipolygon type
``array<array<array<struct<x, y>>>>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tessera.schemas import FEATURE_CODES, MULTIPOLYGON, PLACES, POSTAL_CODES


def _read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).option("sep", "\t").option("header", "false")
            .option("quote", "\u0000").option("nullValue", "")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "PERMISSIVE").csv(path))


def read_places(spark: SparkSession, path: str) -> DataFrame:
    """Gazetteer places from headerless tab-separated files."""
    return _read_tsv(spark, path, PLACES)


def read_feature_codes(spark: SparkSession, path: str) -> DataFrame:
    """Feature-code descriptions from headerless tab-separated files."""
    return _read_tsv(spark, path, FEATURE_CODES)


def read_postal_codes(spark: SparkSession, path: str) -> DataFrame:
    """Postal-code points from headerless tab-separated files (codes as text)."""
    return _read_tsv(spark, path, POSTAL_CODES)


WARD_PROPERTIES = T.StructType([
    T.StructField("WardID", T.StringType()), T.StructField("WardNumber", T.IntegerType()),
    T.StructField("Shape_Length", T.DoubleType()), T.StructField("Shape_Area", T.DoubleType()),
    T.StructField("LocalMunicipalityName", T.StringType()),
    T.StructField("DistrictMunicipalityCode", T.StringType()),
    T.StructField("DistrictMunicipalityName", T.StringType()),
    T.StructField("ProvinceName", T.StringType()), T.StructField("ProvinceCode", T.StringType()),
])


def read_wards(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Ward attributes and multipolygon geometry from Parquet or GeoJSON feature lines."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt != "geojson":
        raise ValueError(f"unsupported ward format {fmt!r}")
    feature = T.StructType([
        T.StructField("properties", WARD_PROPERTIES),
        T.StructField("geometry", T.StructType([
            T.StructField("type", T.StringType()),
            T.StructField("coordinates", T.StringType())])),
    ])
    raw = spark.read.schema(feature).json(path)
    coords = F.col("geometry.coordinates")
    polygon = F.from_json(coords, "array<array<array<double>>>")
    multi = F.from_json(coords, "array<array<array<array<double>>>>")
    as_multi = F.when(F.col("geometry.type") == "Polygon", F.array(polygon)).otherwise(multi)

    def to_points(ring):
        return F.transform(ring, lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))

    geometry = F.transform(as_multi, lambda part: F.transform(part, to_points))
    return raw.select("properties.*", geometry.cast(MULTIPOLYGON).alias("geometry"))
