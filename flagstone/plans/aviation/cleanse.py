"""Repair and enrichment of the aviation tables.

Each function takes the raw (all text) table, types it by column name and
applies its steps in order; every step sees the steps before it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagstone.functions.clock import CLOCK_DIGITS, clock_minutes, format_clock, month_day_time_code
from flagstone.functions.rules import first_match
from flagstone.functions.text import contains_any, empty_as_null, integer, number
from flagstone.operators.joins import BROADCAST_MAX_ROWS, attach_group_stat, bounded_broadcast
from flagstone.sources.tables import spread
from flagstone.plans.aviation.schemas import AIRPORTS_COLUMNS, FLIGHT_TEXT_COLUMNS, FLIGHTS_COLUMNS, PLANES_COLUMNS

# Airport type by substrings of the name, first match wins.
AIRPORT_TYPE_WORDS = [
    ("AP", ["Airport", "Tradeport", "Heliport", "Airpor", "Arpt"]),
    ("AD", ["Aerodrome"]),
    ("AK", ["Airpark", "Aero Park"]),
    ("AS", ["Station"]),
    ("FL", ["Field", "Fld"]),
]
# Name fragments that mark a military airfield (matched anywhere, so Astoria counts).
MILITARY_WORDS = ["Base", "Aaf", "AFs", "Ahp", "Afb", "LRRS", "Lrrs", "Arb", "Naf", "NAS", "Nas", "Jrb", "Ns", "As", "Cgas", "Angb"]
# Administration by substrings of the name, first match wins.
ADMINISTRATION_WORDS = [
    ("I", ["International", "Intl", "Intercontinental"]),
    ("N", ["National", "Natl"]),
    ("R", ["Regional", "Reigonal", "Rgnl", "County", "Metro", "Metropolitan"]),
    ("M", ["Municipal", "Muni", "City"]),
]

# Plane type labels.
PLANE_TYPE_LABELS = {
    "Fixed wing multi engine": "MULTI_ENG",
    "Fixed wing single engine": "SINGLE_ENG",
    "Rotorcraft": "ROTORCRAFT",
}
# Manufacturer aliases, first match wins: (how to match, text, canonical name).
# "exact" compares the whole name; "pattern" is a regular expression for its start.
MANUFACTURER_ALIASES = [
    ("exact", "AIRBUS INDUSTRIE", "AIRBUS"),
    ("exact", "BOMBARDIER INC", "BOMBARDIER"),
    ("pattern", "MCDONNELL DOUGLAS...", "MCDONNELL DOUGLAS"),
    ("exact", "CIRRUS DESIGN CORP", "CIRRUS"),
    ("exact", "BARKER JACK L", "BARKER JACK"),
    ("pattern", "ROBINSON HELICOPT...", "ROBINSON HELICOPTER"),
    ("exact", "GULFSTREAM AEROSPACE", "GULFSTREAM"),
]
# Engine kinds kept as the upper-cased second hyphen part of the engine name.
ENGINE_KINDS = ["jet", "fan", "prop", "shaft"]
# Year given to planes recorded with year 0.
YEAR_ZERO_REPLACEMENT = 1996

# Season starts within a year as MMDDhhmmss; each season runs to the next one's
# listed end, both ends inclusive, and everything else is winter.
SEASON_ENDS = [
    ("SPRING", 320153300, 621101400),
    ("SUMMER", None, 923020400),
    ("FALL", None, 1221214800),
]


def _keyword_class(c: Column, classes: list[tuple[str, list[str]]]) -> Column:
    return first_match([(label, contains_any(c, words)) for label, words in classes])


def type_airports(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("faa"), F.col("name"),
        number("lat").alias("lat"), number("lon").alias("lon"),
        integer("alt").alias("alt"), number("tz").alias("tz"),
        F.col("dst"),
    )


def cleanse_airports(raw: DataFrame) -> DataFrame:
    """Typed airports with altitude and daylight-saving repairs and four classes."""
    df = type_airports(raw.select(AIRPORTS_COLUMNS))
    lat, lon, name = F.col("lat"), F.col("lon"), F.col("name")
    df = df.withColumn("alt", F.when(F.col("alt") < 0, F.lit(0)).otherwise(F.col("alt")))
    df = df.withColumn("dst", F.when(F.col("tz").between(-7, -5), F.lit("A")).otherwise(F.col("dst")))
    df = df.withColumn("dst", F.when(F.col("dst") == "U", F.lit("A")).otherwise(F.col("dst")))
    return df.withColumns({
        "region": first_match([
            ("ALASKA", lon < -124),
            ("OFFSHORE", (lon > -50) | (lat < 24)),
            ("MAINLAND-WEST", lon <= -95),
            ("MAINLAND-EAST", lon > -95),
        ]),
        "type": _keyword_class(name, AIRPORT_TYPE_WORDS),
        "military": F.coalesce(contains_any(name, MILITARY_WORDS), F.lit(False)),
        "administration": _keyword_class(name, ADMINISTRATION_WORDS),
    })


def type_planes(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("tailnum"), integer("year").alias("year"), F.col("type"), F.col("manufacturer"),
        F.col("model"), integer("engines").alias("engines"), integer("seats").alias("seats"),
        integer("speed").alias("speed"), F.col("engine"),
    )


def _manufacturer(c: Column) -> Column:
    expr = None
    for how, text, canonical in MANUFACTURER_ALIASES:
        test = c == F.lit(text) if how == "exact" else c.rlike(f"^{text}")
        expr = F.when(test, F.lit(canonical)) if expr is None else expr.when(test, F.lit(canonical))
    return expr.otherwise(c)


def cleanse_planes(raw: DataFrame, as_of_year: int | None = None, max_groups: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Typed planes: year repair and imputation, age, and normalised labels.

    A NULL year takes the smallest known year of the plane's (manufacturer,
    model) as written, failing that of its manufacturer. ``age`` is
    ``as_of_year`` (default: this year) minus the year.
    """
    as_of_year = as_of_year if as_of_year is not None else _dt.date.today().year
    df = type_planes(raw.select(PLANES_COLUMNS))
    df = df.withColumn("tailchar", F.regexp_replace("tailnum", "[0-9]|^N", ""))
    df = df.withColumn("year", F.when(F.col("year") == 0, F.lit(YEAR_ZERO_REPLACEMENT)).otherwise(F.col("year")))
    df = attach_group_stat(df, ["manufacturer", "model"], {"__year_model": F.min("year")}, max_groups)
    df = attach_group_stat(df, ["manufacturer"], {"__year_maker": F.min("year")}, max_groups)
    df = df.withColumn("year", F.coalesce("year", "__year_model", "__year_maker")).drop("__year_model", "__year_maker")
    df = df.withColumn("age", (F.lit(as_of_year) - F.col("year")).cast("int"))
    type_label = None
    for k, v in PLANE_TYPE_LABELS.items():
        t = F.col("type") == F.lit(k)
        type_label = F.when(t, F.lit(v)) if type_label is None else type_label.when(t, F.lit(v))
    engine_part = F.get(F.split(F.col("engine"), "-"), 1)
    df = df.withColumns({
        "type": type_label,
        "manufacturer": _manufacturer(F.col("manufacturer")),
        "model": F.trim(F.regexp_replace("model", r"\([^()]*\)", "")),
        "speed": F.coalesce(F.col("speed").cast("bigint"), F.ceil(F.col("seats") / F.lit(0.36))),
        "engine_type": F.when(engine_part.isin(ENGINE_KINDS), F.upper(engine_part))
        .when(F.col("engine").endswith("Cycle"), F.lit("CYCLE"))
        .otherwise(F.col("engine")),
    })
    return df.select(
        "tailnum", "year", "type", "manufacturer", "model", "engines", "seats", "speed", "engine",
        "tailchar", "age", "engine_type",
    )


def type_flights(raw: DataFrame) -> DataFrame:
    return raw.select([
        empty_as_null(c).alias(c) if c in FLIGHT_TEXT_COLUMNS else integer(c).alias(c) for c in FLIGHTS_COLUMNS
    ])


def route_air_time(typed_flights: DataFrame, max_routes: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mean air time per (origin, dest) with both keys known, ready to join back.

    Aggregated with partial aggregation, materialised, and marked for
    broadcast when the number of routes is within ``max_routes``.
    """
    routes = (
        typed_flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
        .groupBy("origin", "dest")
        .agg(F.avg("air_time").alias("__route_air_time"))
        .select(F.col("origin").alias("__r_origin"), F.col("dest").alias("__r_dest"), "__route_air_time")
    )
    return bounded_broadcast(routes, max_routes, materialise=True)


def season(ts: Column) -> Column:
    code = month_day_time_code(ts)
    checks, start = [], None
    for label, begin, end in SEASON_ENDS:
        start = begin if begin is not None else start
        checks.append((label, code.between(start, end)))
    return first_match(checks, "WINTER")


def cleanse_flights(raw: DataFrame, max_routes: int = BROADCAST_MAX_ROWS, spread_rows: bool = False) -> DataFrame:
    """Typed flights with clock, delay and air-time repairs and four classes.

    Air time is filled from the larger of a distance projection and the
    route's mean air time (taken before filling); repeats are kept. With
    ``spread_rows`` the row-wise repairs run on the input spread over all
    cores (see ``sources.tables.spread``); the route means, which read three
    columns, are aggregated from the input as it is.
    """
    typed = type_flights(raw.select(FLIGHTS_COLUMNS))
    routes = route_air_time(typed, max_routes)
    df = type_flights(spread(raw.select(FLIGHTS_COLUMNS))) if spread_rows else typed
    df = df.withColumns({"hour": F.coalesce("hour", F.lit(0)), "minute": F.coalesce("minute", F.lit(0))})
    df = df.withColumn("hour", F.when(F.col("hour") == 24, F.lit(0)).otherwise(F.col("hour")))
    df = df.withColumn("dep_datetime", F.try_make_timestamp_ntz("year", "month", "day", "hour", "minute", F.lit(0)))
    df = df.withColumn(
        "dep_time",
        F.when(
            F.col("dep_time") == "NA",
            F.concat(F.col("hour").cast("string"), F.when(F.col("minute").between(0, 9), "0").otherwise(""), F.col("minute").cast("string")),
        ).otherwise(F.col("dep_time")),
    )
    df = df.withColumns({"dep_delay": F.coalesce("dep_delay", F.lit(0)), "arr_delay": F.coalesce("arr_delay", F.lit(0))})
    # trunc(0.1 x distance + 20) in exact integer arithmetic.
    df = df.withColumn("air_time_projected", ((F.col("distance").cast("bigint") + 200) / 10).cast("int"))
    df = df.join(routes, (df["origin"] == routes["__r_origin"]) & (df["dest"] == routes["__r_dest"]), "left")
    df = df.withColumn("air_time_expected", F.col("__route_air_time").cast("int")).drop(
        "__route_air_time", "__r_origin", "__r_dest")
    df = df.withColumn("air_time", F.coalesce("air_time", F.greatest("air_time_projected", "air_time_expected")))
    df = df.withColumn(
        "arr_time",
        F.when(
            F.col("arr_time") == "NA",
            F.when(F.col("dep_time").rlike(CLOCK_DIGITS), format_clock(clock_minutes("dep_time").cast("bigint") + F.col("air_time"))),
        ).otherwise(F.col("arr_time")),
    )
    air = F.col("air_time")
    delay = F.col("dep_delay")
    df = df.withColumns({
        "haul_duration": first_match([
            ("SHORT-HAUL", air.between(20, 180)),
            ("MEDIUM-HAUL", air.between(181, 300)),
            ("LONG-HAUL", air > 300),
        ]),
        "dep_season": season(F.col("dep_datetime")),
        "dep_delay_category": first_match([
            ("ANTECIPATED", delay < 0),
            ("INTIME", delay == 0),
            ("MINOR", delay.between(1, 60)),
            ("MAJOR", delay > 60),
        ]),
    })
    return df.select(
        "dep_time", "arr_time", "dep_delay", "arr_delay", "carrier", "tailnum", "flight", "origin", "dest",
        "air_time", "distance", "dep_datetime", "air_time_projected", "air_time_expected",
        "haul_duration", "dep_season", "dep_delay_category",
    )
