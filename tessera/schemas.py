"""Declared schemas of the raw inputs and of the tables the jobs produce.

Reading with a declared schema skips inference (a full extra pass over the
input) and pins the types the loads rely on.
"""

from pyspark.sql import types as T

# Song catalogue: one JSON object per song file.
CATALOGUE = T.StructType([
    T.StructField("num_songs", T.IntegerType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
])

# Activity log: one JSON Lines record per event.
EVENT_FIELDS = [
    ("artist", T.StringType()),
    ("auth", T.StringType()),
    ("firstName", T.StringType()),
    ("gender", T.StringType()),
    ("itemInSession", T.IntegerType()),
    ("lastName", T.StringType()),
    ("length", T.DoubleType()),
    ("level", T.StringType()),
    ("location", T.StringType()),
    ("method", T.StringType()),
    ("page", T.StringType()),
    ("registration", T.DoubleType()),
    ("sessionId", T.LongType()),
    ("song", T.StringType()),
    ("status", T.IntegerType()),
    ("ts", T.LongType()),
    ("userAgent", T.StringType()),
    ("userId", T.StringType()),
]
EVENTS = T.StructType([T.StructField(n, t) for n, t in EVENT_FIELDS])

# Daily CSV exports of the log: the header names and the typed form of a row.
CSV_HEADER = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
              "level", "location", "method", "page", "registration", "sessionId", "song",
              "status", "ts", "userId"]
CSV_TYPES = {
    "itemInSession": "int", "status": "int",
    "sessionId": "bigint", "userId": "bigint",
    "length": "double", "registration": "double", "ts": "double",
}
# Columns kept after cleaning the CSV log for the keyed tables.
CLEAN_COLUMNS = ["artist", "firstName", "gender", "itemInSession", "lastName", "length",
                 "level", "location", "sessionId", "song", "userId"]

# Gazetteer, feature codes and postal codes (headerless tab-separated files).
PLACES = T.StructType([
    T.StructField("geonameid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("asciiname", T.StringType()),
    T.StructField("alternatenames", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("feature_class", T.StringType()),
    T.StructField("feature_code", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("cc2", T.StringType()),
    T.StructField("admin1_code", T.StringType()),
    T.StructField("admin2_code", T.StringType()),
    T.StructField("admin3_code", T.StringType()),
    T.StructField("admin4_code", T.StringType()),
    T.StructField("population", T.LongType()),
    T.StructField("elevation", T.StringType()),
    T.StructField("dem", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("modification_date", T.StringType()),
])
FEATURE_CODES = T.StructType([
    T.StructField("f_code", T.StringType()),
    T.StructField("desc_short", T.StringType()),
    T.StructField("desc_long", T.StringType()),
])
POSTAL_CODES = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("place_name", T.StringType()),
    T.StructField("admin_name1", T.StringType()),
    T.StructField("admin_code1", T.StringType()),
    T.StructField("admin_name2", T.StringType()),
    T.StructField("admin_code2", T.StringType()),
    T.StructField("admin_name3", T.StringType()),
    T.StructField("admin_code3", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("accuracy", T.IntegerType()),
])

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
# Multipolygon: parts -> rings (first outer, others holes) -> vertices.
MULTIPOLYGON = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))

# Star-schema tables as the loads declare them.
STAR_DDL = {
    "songplays": "songplay_id BIGINT, start_time TIMESTAMP, user_id STRING, level STRING, "
                 "song_id STRING, artist_id STRING, session_id BIGINT, location STRING, "
                 "user_agent STRING",
    "users": "user_id STRING, first_name STRING, last_name STRING, gender STRING, level STRING",
    "songs": "song_id STRING, title STRING, artist_id STRING, year INT, duration DOUBLE",
    "artists": "artist_id STRING, name STRING, location STRING, latitude DOUBLE, "
               "longitude DOUBLE",
    "time": "start_time TIMESTAMP, hour INT, day INT, week INT, month INT, year INT, "
            "weekday INT",
}
STAGING_DDL = {
    "staging_events": ", ".join(f"{n} {t.simpleString().upper()}" for n, t in EVENT_FIELDS),
    "staging_songs": ", ".join(f"{f.name} {f.dataType.simpleString().upper()}"
                               for f in CATALOGUE.fields),
}

# Input tables as stored (Parquet), column name -> type, in stored order.
INPUT_COLUMNS = {
    "song_records": [(f.name, f.dataType.simpleString()) for f in CATALOGUE.fields]
    + [("source_file", "string")],
    "listen_events": [(n, t.simpleString()) for n, t in EVENT_FIELDS] + [("source_file", "string")],
    "listen_csv_lines": [("file_name", "string"), ("line_number", "int"), ("line", "string")],
    "places": [(f.name, f.dataType.simpleString()) for f in PLACES.fields],
    "feature_codes": [(f.name, f.dataType.simpleString()) for f in FEATURE_CODES.fields],
    "postal_codes": [(f.name, f.dataType.simpleString()) for f in POSTAL_CODES.fields],
    "listener_locations": [("location", "string"), ("latitude", "double"), ("longitude", "double")],
    "wards": [("WardID", "string"), ("WardNumber", "int"), ("Shape_Length", "double"),
              ("Shape_Area", "double"), ("LocalMunicipalityName", "string"),
              ("DistrictMunicipalityCode", "string"), ("DistrictMunicipalityName", "string"),
              ("ProvinceName", "string"), ("ProvinceCode", "string"),
              ("geometry", MULTIPOLYGON.simpleString())],
}
