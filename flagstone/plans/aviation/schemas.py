"""Column names and typed schemas of the aviation tables."""

from pyspark.sql import types as T

AIRPORTS_COLUMNS = ["faa", "name", "lat", "lon", "alt", "tz", "dst"]
PLANES_COLUMNS = ["tailnum", "year", "type", "manufacturer", "model", "engines", "seats", "speed", "engine"]
FLIGHTS_COLUMNS = [
    "year", "month", "day", "dep_time", "dep_delay", "arr_time", "arr_delay", "carrier",
    "tailnum", "flight", "origin", "dest", "air_time", "distance", "hour", "minute",
]

AIRPORTS_TYPED = T.StructType([
    T.StructField("faa", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType()),
    T.StructField("alt", T.IntegerType()), T.StructField("tz", T.DoubleType()),
    T.StructField("dst", T.StringType()),
])
PLANES_TYPED = T.StructType([
    T.StructField("tailnum", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("type", T.StringType()), T.StructField("manufacturer", T.StringType()),
    T.StructField("model", T.StringType()), T.StructField("engines", T.IntegerType()),
    T.StructField("seats", T.IntegerType()), T.StructField("speed", T.IntegerType()),
    T.StructField("engine", T.StringType()),
])
FLIGHT_TEXT_COLUMNS = ["dep_time", "arr_time", "carrier", "tailnum", "flight", "origin", "dest"]
FLIGHTS_TYPED = T.StructType([
    T.StructField(c, T.StringType() if c in FLIGHT_TEXT_COLUMNS else T.IntegerType()) for c in FLIGHTS_COLUMNS
])
