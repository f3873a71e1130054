"""Geographic reference tables: enriched places, postal points and ward coverage."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from tessera.functions.keys import feature_key, make_point
from tessera.operators.spatial import locate
from tessera.plans.geo import postal_in_wards


@dataclass
class GeoReference:
    places: DataFrame          # one row per place, with feature descriptions and a point
    postal: DataFrame          # postal rows with a point
    wards_places: DataFrame    # (ward_id, geonameid) for places inside or on a ward
    wards_postal: DataFrame    # (ward_id, postal row) for postal points inside or on a ward
    wards: DataFrame

    def sizes(self) -> dict[str, int]:
        """Row counts of every table and join, as a load report."""
        return {name: getattr(self, name).count()
                for name in ("places", "postal", "wards", "wards_places", "wards_postal")}


def enrich_places(places: DataFrame, feature_codes: DataFrame) -> DataFrame:
    """Places with ``f_key``, the feature descriptions (exact key match) and a point."""
    keyed = places.withColumn("f_key", feature_key("feature_class", "feature_code"))
    # The feature-code list is a fixed lookup of a few dozen rows.
    codes = F.broadcast(feature_codes.select("f_code", "desc_short", "desc_long"))
    joined = keyed.join(codes, keyed.f_key == codes.f_code, "left")
    return joined.select("geonameid", "name", "latitude", "longitude", "population", "f_key",
                         "desc_short", "desc_long",
                         make_point("longitude", "latitude").alias("point"))


def build_geo_reference(places: DataFrame, feature_codes: DataFrame, postal: DataFrame,
                        wards: DataFrame) -> GeoReference:
    """Enriched places, postal points and both ward coverage joins."""
    enriched = enrich_places(places, feature_codes)
    postal_pts = postal.withColumn("point", make_point("longitude", "latitude"))
    wards_places = locate(places, ["geonameid"], "longitude", "latitude", wards, "WardID",
                          predicate="intersects").select(F.col("WardID").alias("ward_id"),
                                                         "geonameid")
    return GeoReference(enriched, postal_pts, wards_places, postal_in_wards(postal, wards), wards)
