"""Quality rule sets for the raw (all text) aviation tables.

Codes: M missing, F format, I out of interval, A letters where a number is
expected, C not in the category list, S size, T time plausibility; a second
letter names the column part (MY missing year, FD bad departure time, ...).
Missing means NULL or empty; the text ``NA`` is not missing. Numeric checks
read the text as a decimal number, so text that is not a number never
matches them. Ranges are inclusive. The first matching check wins.

Every text cell that a check reads as a number is parsed once per row into
a helper column (``__n_<column>``); the rules compare the helpers, and the
helpers are dropped after flagging. Parsing is a pattern match, so doing it
once instead of once per check keeps the projection cheap. It also keeps the
code that Spark generates for a rule set small: the JVM never compiles a method
of more than 8000 bytes, and the flags of a large table then take several times as long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagstone.functions.rules import Rule
from flagstone.functions.text import has_run, is_letters, is_missing, number
from flagstone.operators.quality import apply_rules
from flagstone.plans.aviation.schemas import AIRPORTS_COLUMNS, FLIGHTS_COLUMNS, PLANES_COLUMNS

# Daylight-saving codes an airport may carry.
DST_CODES = ["E", "A", "S", "O", "Z", "N", "U"]
# Aircraft types.
PLANE_TYPES = ["Fixed wing multi engine", "Fixed wing single engine", "Rotorcraft"]
# Known manufacturers, written exactly.
MANUFACTURERS = [
    "AIRBUS INDUSTRIE", "BOEING", "BOMBARDIER", "CESSNA", "EMBRAER", "SIKORSKY", "CANADAIR",
    "PIPER", "MCDONNELL DOUGLAS", "CIRRUS", "BELL", "KILDALL GARY", "LAMBERT RICHARD",
    "BARKER JACK", "ROBINSON HELICOPTER", "GULFSTREAM", "MARZ BARRY",
]
# Model prefixes each manufacturer's models must start with; other makers are not checked.
MODEL_PREFIXES = {
    "AIRBUS INDUSTRIE": ["A"],
    "BOEING": ["7"],
    "BOMBARDIER": ["CL"],
    "CANADAIR": ["CL"],
    "MCDONNELL DOUGLAS": ["MD", "DC"],
}
# Engine kinds.
ENGINES = ["Turbo-fan", "Turbo-jet", "Turbo-prop", "Turbo-shaft", "4 Cycle"]
# US registration: N, three digits, two letters or digits.
TAILNUM_PATTERN = r"^N[0-9]{3}[a-zA-Z0-9]{2}$"


NUMERIC_CHECKED = {
    "airports": ["lat", "lon", "alt", "tz"],
    "planes": ["year", "engines", "seats", "speed"],
    "flights": ["year", "month", "day", "hour", "minute", "air_time", "distance"],
}
# A clock text that is not 3 or 4 characters long, or whose hour (all but the last two
# characters) or minute is a number outside 0-24 or 0-60. Parts that are no numbers pass.
BAD_CLOCK = (
    r"(?s)^(.{0,2}|.{5,}"
    r"|(2[5-9]|[3-9][0-9]|-[1-9]).."
    r"|.{1,2}(6[1-9]|[7-9][0-9]|-[1-9]))\z"
)


def _n(c: str) -> Column:
    """The parsed number of text column ``c`` (a helper column)."""
    return F.col(f"__n_{c}")


def number_helpers(table: str) -> dict[str, Column]:
    """Helper columns holding each numerically checked column parsed once."""
    return {f"__n_{c}": number(c) for c in NUMERIC_CHECKED[table]}


def with_rules(df: DataFrame, table: str, rules: list[Rule]) -> DataFrame:
    """Add the helper columns, apply ``rules``, drop the helpers."""
    helpers = number_helpers(table)
    return apply_rules(df.withColumns(helpers), rules).drop(*helpers)


def _outside(c: str, lo: float, hi: float) -> Column:
    n = _n(c)
    return (n < lo) | (n > hi)


def _number_rule(name: str, c: str, lo: float, hi: float) -> Rule:
    return Rule(name, [("M", is_missing(c)), ("I", _outside(c, lo, hi)), ("A", is_letters(c))])


def airports_rules() -> list[Rule]:
    faa = F.col("faa")
    return [
        Rule("qa_faa", [
            ("M", is_missing(faa) | faa.contains(" ") | faa.contains("\t")),
            ("F", (F.length(faa) < 3) | (F.length(faa) > 5) | is_letters(faa) | faa.rlike(r"^[0-9]$")),
        ]),
        Rule("qa_name", [("M", is_missing("name"))]),
        _number_rule("qa_lat", "lat", -180, 180),
        _number_rule("qa_lon", "lon", -180, 180),
        Rule("qa_alt", [("M", is_missing("alt")), ("I", _n("alt") < 0), ("A", is_letters("alt"))]),
        _number_rule("qa_tz", "tz", -11, 14),
        Rule("qa_dst", [("M", is_missing("dst")), ("C", ~F.col("dst").isin(DST_CODES))]),
    ]


def _model_prefix_missing() -> Column:
    maker, model = F.col("manufacturer"), F.col("model")
    cond = None
    for m, prefixes in MODEL_PREFIXES.items():
        ok = None
        for p in prefixes:
            t = model.startswith(p)
            ok = t if ok is None else (ok | t)
        t = (maker == F.lit(m)) & ~ok
        cond = t if cond is None else (cond | t)
    return cond


def planes_rules() -> list[Rule]:
    tail = F.col("tailnum")
    year = _n("year")
    return [
        Rule("qa_tailnum", [
            ("M", is_missing(tail)),
            ("S", F.length(F.trim(tail)) != 6),
            ("F", ~tail.rlike(TAILNUM_PATTERN)),
            ("FE", F.substring(tail, 2, 1) == F.lit("0")),
        ]),
        Rule("qa_year", [("M", is_missing("year")), ("I", (year < 1950) | (year == float("inf")))]),
        Rule("qa_type", [("M", is_missing("type")), ("C", ~F.col("type").isin(PLANE_TYPES))]),
        Rule("qa_manufacturer", [("M", is_missing("manufacturer")), ("C", ~F.col("manufacturer").isin(MANUFACTURERS))]),
        Rule("qa_model", [("M", is_missing("model")), ("F", _model_prefix_missing())]),
        _number_rule("qa_engines", "engines", 1, 4),
        _number_rule("qa_seats", "seats", 2, 500),
        _number_rule("qa_speed", "speed", 50, 150),
        Rule("qa_engine", [("M", is_missing("engine")), ("C", ~F.col("engine").isin(ENGINES))]),
    ]


def _outside_col(n: Column, lo: float, hi: float) -> Column:
    return (n < lo) | (n > hi)


def flights_time_rules() -> list[Rule]:
    month, day = _n("month"), _n("day")
    return [
        Rule("qa_year_month_day", [
            ("MY", is_missing("year")), ("MM", is_missing("month")), ("MD", is_missing("day")),
            ("IY", _n("year") < 1950),
            ("IM", _outside_col(month, 1, 12)),
            ("ID", F.when(month == 2, _outside_col(day, 1, 29)).otherwise(_outside_col(day, 1, 31))),
        ]),
        Rule("qa_hour_minute", [
            ("MH", is_missing("hour")), ("MM", is_missing("minute")),
            ("IH", _outside("hour", 0, 24)), ("IM", _outside("minute", 0, 60)),
        ]),
        Rule("qa_dep_arr_time", [
            ("MD", is_missing("dep_time")), ("MA", is_missing("arr_time")),
            ("FD", F.col("dep_time").rlike(BAD_CLOCK) | F.col("arr_time").rlike(BAD_CLOCK)),
        ]),
        Rule("qa_dep_arr_delay", [("MD", is_missing("dep_delay")), ("MA", is_missing("arr_delay"))]),
    ]


def flights_route_rules() -> list[Rule]:
    tail = F.col("tailnum")
    air, dist = _n("air_time"), _n("distance")
    return [
        Rule("qa_carrier", [("M", is_missing("carrier")), ("F", F.col("carrier").rlike(r"[^a-zA-Z0-9-]"))]),
        Rule("qa_tailnum", [
            ("M", is_missing(tail)),
            ("S", F.length(tail) != 6),
            ("F", ~tail.rlike(TAILNUM_PATTERN)),
            ("FE", F.substring(tail, 5, 1).isin("I", "O") | F.substring(tail, 6, 1).isin("I", "O")),
        ]),
        Rule("qa_flight", [
            ("M", is_missing("flight")),
            ("F", (F.length("flight") != 4) & F.col("flight").rlike("[a-zA-Z]")),
        ]),
        Rule("qa_origin_dest", [
            ("MO", is_missing("origin")), ("MD", is_missing("dest")),
            ("FO", ~has_run("origin", 3)), ("FD", ~has_run("dest", 3)),
        ]),
        Rule("qa_airtime", [("M", is_missing("air_time")), ("I", _outside("air_time", 20, 500))]),
        Rule("qa_distance", [("M", is_missing("distance")), ("I", _outside("distance", 50, 3000))]),
        # Plausible air time lies strictly between 0.1 x distance + 10 and + 30;
        # compared as 10 x air_time against distance + 100 / + 300, which is exact.
        Rule("qa_airtime_distance", [
            ("M", is_missing("air_time") | is_missing("distance")),
            ("TL", air * 10 >= dist + 300),
            ("TS", air * 10 <= dist + 100),
            ("TR", air.isNotNull() & dist.isNotNull()),
        ]),
    ]


def flights_rules() -> list[Rule]:
    return flights_time_rules() + flights_route_rules()


def flag_airports(raw: DataFrame) -> DataFrame:
    """Raw airports with their seven flags."""
    return with_rules(raw.select(AIRPORTS_COLUMNS), "airports", airports_rules())


def flag_planes(raw: DataFrame) -> DataFrame:
    """Raw planes with their nine flags."""
    return with_rules(raw.select(PLANES_COLUMNS), "planes", planes_rules())


def flag_flights_time(raw: DataFrame) -> DataFrame:
    return with_rules(raw.select(FLIGHTS_COLUMNS), "flights", flights_time_rules())


def flag_flights_route(raw: DataFrame) -> DataFrame:
    return with_rules(raw.select(FLIGHTS_COLUMNS), "flights", flights_route_rules())


def flag_flights(raw: DataFrame) -> DataFrame:
    """Raw flights with the eleven time and route flags, repeats kept."""
    return with_rules(raw.select(FLIGHTS_COLUMNS), "flights", flights_rules())
