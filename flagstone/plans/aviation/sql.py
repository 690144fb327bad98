"""Reference SQL for the aviation queries, in DuckDB's dialect.

Each constant is a self-contained query over the raw tables registered as
views ``airports``, ``planes`` and ``flights``. They restate the rules in
plain SQL, independently of the DataFrame code, and the test suite checks
that both give the same rows.
"""

from __future__ import annotations

# Text read as a number: a decimal with optional sign, fraction and exponent.
_DEC = r"'^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$'"
_INT = r"'^\s*[+-]?\d+\s*$'"


def _num(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, {_DEC}) THEN TRY_CAST({x} AS DOUBLE) END)"


def _int(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, {_INT}) THEN TRY_CAST({x} AS INTEGER) END)"


def _miss(x: str) -> str:
    return f"({x} IS NULL OR {x} = '')"


def _letters(x: str) -> str:
    return f"regexp_matches({x}, '^[a-zA-Z]*$')"


def _out(x: str, lo: int, hi: int) -> str:
    return f"({_num(x)} < {lo} OR {_num(x)} > {hi})"


def _range_flag(x: str, lo: int, hi: int) -> str:
    return f"CASE WHEN {_miss(x)} THEN 'M' WHEN {_out(x, lo, hi)} THEN 'I' WHEN {_letters(x)} THEN 'A' END"


def _bad_clock(x: str) -> str:
    return (
        f"(length({x}) < 3 OR length({x}) > 4 OR "
        f"(CASE WHEN length({x}) BETWEEN 3 AND 4 THEN "
        f"{_out(f'substring({x}, 1, length({x}) - 2)', 0, 24)} OR {_out(f'right({x}, 2)', 0, 60)} END))"
    )


AIRPORTS_FLAGGED = f"""
SELECT faa, name, lat, lon, alt, tz, dst,
  CASE WHEN {_miss('faa')} OR contains(faa, ' ') OR contains(faa, chr(9)) THEN 'M'
       WHEN length(faa) < 3 OR length(faa) > 5 OR {_letters('faa')} OR regexp_matches(faa, '^[0-9]$') THEN 'F' END AS qa_faa,
  CASE WHEN {_miss('name')} THEN 'M' END AS qa_name,
  {_range_flag('lat', -180, 180)} AS qa_lat,
  {_range_flag('lon', -180, 180)} AS qa_lon,
  CASE WHEN {_miss('alt')} THEN 'M' WHEN {_num('alt')} < 0 THEN 'I' WHEN {_letters('alt')} THEN 'A' END AS qa_alt,
  {_range_flag('tz', -11, 14)} AS qa_tz,
  CASE WHEN {_miss('dst')} THEN 'M' WHEN dst NOT IN ('E', 'A', 'S', 'O', 'Z', 'N', 'U') THEN 'C' END AS qa_dst
FROM airports
"""

PLANES_FLAGGED = f"""
SELECT tailnum, year, type, manufacturer, model, engines, seats, speed, engine,
  CASE WHEN {_miss('tailnum')} THEN 'M'
       WHEN length(trim(tailnum)) <> 6 THEN 'S'
       WHEN NOT regexp_matches(tailnum, '^N[0-9]{{3}}[a-zA-Z0-9]{{2}}$') THEN 'F'
       WHEN substring(tailnum, 2, 1) = '0' THEN 'FE' END AS qa_tailnum,
  CASE WHEN {_miss('year')} THEN 'M' WHEN {_num('year')} < 1950 OR isinf({_num('year')}) THEN 'I' END AS qa_year,
  CASE WHEN {_miss('type')} THEN 'M'
       WHEN type NOT IN ('Fixed wing multi engine', 'Fixed wing single engine', 'Rotorcraft') THEN 'C' END AS qa_type,
  CASE WHEN {_miss('manufacturer')} THEN 'M'
       WHEN manufacturer NOT IN ('AIRBUS INDUSTRIE', 'BOEING', 'BOMBARDIER', 'CESSNA', 'EMBRAER', 'SIKORSKY',
         'CANADAIR', 'PIPER', 'MCDONNELL DOUGLAS', 'CIRRUS', 'BELL', 'KILDALL GARY', 'LAMBERT RICHARD',
         'BARKER JACK', 'ROBINSON HELICOPTER', 'GULFSTREAM', 'MARZ BARRY') THEN 'C' END AS qa_manufacturer,
  CASE WHEN {_miss('model')} THEN 'M'
       WHEN (manufacturer = 'AIRBUS INDUSTRIE' AND NOT starts_with(model, 'A'))
         OR (manufacturer = 'BOEING' AND NOT starts_with(model, '7'))
         OR (manufacturer IN ('BOMBARDIER', 'CANADAIR') AND NOT starts_with(model, 'CL'))
         OR (manufacturer = 'MCDONNELL DOUGLAS' AND NOT (starts_with(model, 'MD') OR starts_with(model, 'DC'))) THEN 'F'
  END AS qa_model,
  {_range_flag('engines', 1, 4)} AS qa_engines,
  {_range_flag('seats', 2, 500)} AS qa_seats,
  {_range_flag('speed', 50, 150)} AS qa_speed,
  CASE WHEN {_miss('engine')} THEN 'M'
       WHEN engine NOT IN ('Turbo-fan', 'Turbo-jet', 'Turbo-prop', 'Turbo-shaft', '4 Cycle') THEN 'C' END AS qa_engine
FROM planes
"""

_FLIGHT_COLUMNS = ("year, month, day, dep_time, dep_delay, arr_time, arr_delay, carrier, tailnum, flight, "
                   "origin, dest, air_time, distance, hour, minute")

_TIME_FLAGS = f"""
  CASE WHEN {_miss('year')} THEN 'MY' WHEN {_miss('month')} THEN 'MM' WHEN {_miss('day')} THEN 'MD'
       WHEN {_num('year')} < 1950 THEN 'IY'
       WHEN {_out('month', 1, 12)} THEN 'IM'
       WHEN (CASE WHEN {_num('month')} = 2 THEN {_out('day', 1, 29)} ELSE {_out('day', 1, 31)} END) THEN 'ID'
  END AS qa_year_month_day,
  CASE WHEN {_miss('hour')} THEN 'MH' WHEN {_miss('minute')} THEN 'MM'
       WHEN {_out('hour', 0, 24)} THEN 'IH' WHEN {_out('minute', 0, 60)} THEN 'IM' END AS qa_hour_minute,
  CASE WHEN {_miss('dep_time')} THEN 'MD' WHEN {_miss('arr_time')} THEN 'MA'
       WHEN {_bad_clock('dep_time')} OR {_bad_clock('arr_time')} THEN 'FD' END AS qa_dep_arr_time,
  CASE WHEN {_miss('dep_delay')} THEN 'MD' WHEN {_miss('arr_delay')} THEN 'MA' END AS qa_dep_arr_delay"""

_ROUTE_FLAGS = f"""
  CASE WHEN {_miss('carrier')} THEN 'M' WHEN regexp_matches(carrier, '[^a-zA-Z0-9-]') THEN 'F' END AS qa_carrier,
  CASE WHEN {_miss('tailnum')} THEN 'M' WHEN length(tailnum) <> 6 THEN 'S'
       WHEN NOT regexp_matches(tailnum, '^N[0-9]{{3}}[a-zA-Z0-9]{{2}}$') THEN 'F'
       WHEN substring(tailnum, 5, 1) IN ('I', 'O') OR substring(tailnum, 6, 1) IN ('I', 'O') THEN 'FE' END AS qa_tailnum,
  CASE WHEN {_miss('flight')} THEN 'M' WHEN length(flight) <> 4 AND regexp_matches(flight, '[a-zA-Z]') THEN 'F' END AS qa_flight,
  CASE WHEN {_miss('origin')} THEN 'MO' WHEN {_miss('dest')} THEN 'MD'
       WHEN NOT regexp_matches(origin, '[a-zA-Z0-9]{{3}}') THEN 'FO'
       WHEN NOT regexp_matches(dest, '[a-zA-Z0-9]{{3}}') THEN 'FD' END AS qa_origin_dest,
  CASE WHEN {_miss('air_time')} THEN 'M' WHEN {_out('air_time', 20, 500)} THEN 'I' END AS qa_airtime,
  CASE WHEN {_miss('distance')} THEN 'M' WHEN {_out('distance', 50, 3000)} THEN 'I' END AS qa_distance,
  CASE WHEN {_miss('air_time')} OR {_miss('distance')} THEN 'M'
       WHEN {_num('air_time')} >= 0.1 * {_num('distance')} + 30 THEN 'TL'
       WHEN {_num('air_time')} <= 0.1 * {_num('distance')} + 10 THEN 'TS'
       WHEN {_num('air_time')} IS NOT NULL AND {_num('distance')} IS NOT NULL THEN 'TR' END AS qa_airtime_distance"""

FLIGHTS_TIME_FLAGS = f"SELECT {_FLIGHT_COLUMNS},{_TIME_FLAGS}\nFROM flights"
FLIGHTS_ROUTE_FLAGS = f"SELECT {_FLIGHT_COLUMNS},{_ROUTE_FLAGS}\nFROM flights"
FLIGHTS_FLAGGED = f"SELECT {_FLIGHT_COLUMNS},{_TIME_FLAGS},{_ROUTE_FLAGS}\nFROM flights"

AIRPORTS_CLEAN = f"""
WITH typed AS (
  SELECT faa, name, {_num('lat')} AS lat, {_num('lon')} AS lon, {_int('alt')} AS alt, {_num('tz')} AS tz, dst FROM airports
), repaired AS (
  SELECT faa, name, lat, lon, CASE WHEN alt < 0 THEN 0 ELSE alt END AS alt, tz,
         CASE WHEN (CASE WHEN tz BETWEEN -7 AND -5 THEN 'A' ELSE dst END) = 'U' THEN 'A'
              ELSE (CASE WHEN tz BETWEEN -7 AND -5 THEN 'A' ELSE dst END) END AS dst
  FROM typed
)
SELECT faa, name, lat, lon, alt::INTEGER AS alt, tz, dst,
  CASE WHEN lon < -124 THEN 'ALASKA' WHEN lon > -50 OR lat < 24 THEN 'OFFSHORE'
       WHEN lon <= -95 THEN 'MAINLAND-WEST' WHEN lon > -95 THEN 'MAINLAND-EAST' END AS region,
  CASE WHEN contains(name, 'Airport') OR contains(name, 'Tradeport') OR contains(name, 'Heliport')
            OR contains(name, 'Airpor') OR contains(name, 'Arpt') THEN 'AP'
       WHEN contains(name, 'Aerodrome') THEN 'AD'
       WHEN contains(name, 'Airpark') OR contains(name, 'Aero Park') THEN 'AK'
       WHEN contains(name, 'Station') THEN 'AS'
       WHEN contains(name, 'Field') OR contains(name, 'Fld') THEN 'FL' END AS type,
  coalesce(regexp_matches(name, 'Base|Aaf|AFs|Ahp|Afb|LRRS|Lrrs|Arb|Naf|NAS|Nas|Jrb|Ns|As|Cgas|Angb'), false) AS military,
  CASE WHEN regexp_matches(name, 'International|Intl|Intercontinental') THEN 'I'
       WHEN regexp_matches(name, 'National|Natl') THEN 'N'
       WHEN regexp_matches(name, 'Regional|Reigonal|Rgnl|County|Metro|Metropolitan') THEN 'R'
       WHEN regexp_matches(name, 'Municipal|Muni|City') THEN 'M' END AS administration
FROM repaired
"""

PLANES_CLEAN = f"""
WITH typed AS (
  SELECT tailnum, {_int('year')} AS year, type, manufacturer, model, {_int('engines')} AS engines,
         {_int('seats')} AS seats, {_int('speed')} AS speed, engine
  FROM planes
), zero AS (
  SELECT * REPLACE (CASE WHEN year = 0 THEN 1996 ELSE year END AS year),
         regexp_replace(tailnum, '[0-9]|^N', '', 'g') AS tailchar
  FROM typed
), by_model AS (
  SELECT manufacturer, model, min(year) AS y FROM zero
  WHERE manufacturer IS NOT NULL AND model IS NOT NULL GROUP BY manufacturer, model
), by_maker AS (
  SELECT manufacturer, min(year) AS y FROM zero WHERE manufacturer IS NOT NULL GROUP BY manufacturer
), filled AS (
  SELECT z.*, coalesce(z.year, bm.y, mk.y) AS year_filled
  FROM zero z
  LEFT JOIN by_model bm ON z.manufacturer = bm.manufacturer AND z.model = bm.model
  LEFT JOIN by_maker mk ON z.manufacturer = mk.manufacturer
)
SELECT tailnum, year_filled::INTEGER AS year,
  CASE type WHEN 'Fixed wing multi engine' THEN 'MULTI_ENG' WHEN 'Fixed wing single engine' THEN 'SINGLE_ENG'
            WHEN 'Rotorcraft' THEN 'ROTORCRAFT' END AS type,
  CASE WHEN manufacturer = 'AIRBUS INDUSTRIE' THEN 'AIRBUS'
       WHEN manufacturer = 'BOMBARDIER INC' THEN 'BOMBARDIER'
       WHEN regexp_matches(manufacturer, '^MCDONNELL DOUGLAS...') THEN 'MCDONNELL DOUGLAS'
       WHEN manufacturer = 'CIRRUS DESIGN CORP' THEN 'CIRRUS'
       WHEN manufacturer = 'BARKER JACK L' THEN 'BARKER JACK'
       WHEN regexp_matches(manufacturer, '^ROBINSON HELICOPT...') THEN 'ROBINSON HELICOPTER'
       WHEN manufacturer = 'GULFSTREAM AEROSPACE' THEN 'GULFSTREAM'
       ELSE manufacturer END AS manufacturer,
  trim(regexp_replace(model, '\\([^()]*\\)', '', 'g')) AS model,
  engines, seats,
  coalesce(speed::BIGINT, ceil(seats / 0.36)::BIGINT) AS speed,
  engine, tailchar,
  (year(current_date) - year_filled)::INTEGER AS age,
  CASE WHEN split_part(engine, '-', 2) IN ('jet', 'fan', 'prop', 'shaft') THEN upper(split_part(engine, '-', 2))
       WHEN ends_with(engine, 'Cycle') THEN 'CYCLE' ELSE engine END AS engine_type
FROM filled
"""


def _clock(m: str) -> str:
    w = f"((({m}) % 1440 + 1440) % 1440)"
    return f"(({w} // 60)::VARCHAR || lpad(({w} % 60)::VARCHAR, 2, '0'))"


def _season(ts: str) -> str:
    def at(mo: int, d: int, h: int, mi: int) -> str:
        return f"make_timestamp(year({ts}), {mo}, {d}, {h}, {mi}, 0.0)"
    return (
        f"CASE WHEN {ts} BETWEEN {at(3, 20, 15, 33)} AND {at(6, 21, 10, 14)} THEN 'SPRING' "
        f"WHEN {ts} > {at(6, 21, 10, 14)} AND {ts} <= {at(9, 23, 2, 4)} THEN 'SUMMER' "
        f"WHEN {ts} > {at(9, 23, 2, 4)} AND {ts} <= {at(12, 21, 21, 48)} THEN 'FALL' ELSE 'WINTER' END"
    )


FLIGHTS_CLEAN = f"""
WITH typed AS (
  SELECT {_int('year')} AS year, {_int('month')} AS month, {_int('day')} AS day,
         nullif(dep_time, '') AS dep_time, {_int('dep_delay')} AS dep_delay,
         nullif(arr_time, '') AS arr_time, {_int('arr_delay')} AS arr_delay,
         nullif(carrier, '') AS carrier, nullif(tailnum, '') AS tailnum, nullif(flight, '') AS flight,
         nullif(origin, '') AS origin, nullif(dest, '') AS dest,
         {_int('air_time')} AS air_time, {_int('distance')} AS distance,
         {_int('hour')} AS hour, {_int('minute')} AS minute
  FROM flights
), clock AS (
  SELECT * REPLACE (CASE WHEN coalesce(hour, 0) = 24 THEN 0 ELSE coalesce(hour, 0) END AS hour,
                    coalesce(minute, 0) AS minute)
  FROM typed
), stamped AS (
  SELECT *,
    CASE WHEN hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59
         THEN try(make_timestamp(year, month, day, hour, minute, 0.0)) END AS dep_datetime,
    CASE WHEN dep_time = 'NA' THEN hour::VARCHAR || lpad(minute::VARCHAR, 2, '0') ELSE dep_time END AS dep_time2
  FROM clock
), routes AS (
  SELECT origin, dest, avg(air_time) AS m FROM typed
  WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY origin, dest
), filled AS (
  SELECT s.*, coalesce(s.dep_delay, 0) AS dep_delay2, coalesce(s.arr_delay, 0) AS arr_delay2,
    trunc(0.1 * s.distance + 20)::INTEGER AS air_time_projected,
    trunc(r.m)::INTEGER AS air_time_expected
  FROM stamped s LEFT JOIN routes r ON s.origin = r.origin AND s.dest = r.dest
), aired AS (
  SELECT *, coalesce(air_time, greatest(air_time_projected, air_time_expected)) AS air_time2 FROM filled
)
SELECT dep_time2 AS dep_time,
  CASE WHEN arr_time = 'NA' THEN
    (CASE WHEN regexp_matches(dep_time2, '^[0-9]{{3,4}}$')
          THEN {_clock("substring(dep_time2, 1, length(dep_time2) - 2)::INTEGER * 60 + right(dep_time2, 2)::INTEGER + air_time2")} END)
    ELSE arr_time END AS arr_time,
  dep_delay2::INTEGER AS dep_delay, arr_delay2::INTEGER AS arr_delay, carrier, tailnum, flight, origin, dest,
  air_time2::INTEGER AS air_time, distance::INTEGER AS distance, dep_datetime::TIMESTAMP AS dep_datetime,
  air_time_projected, air_time_expected,
  CASE WHEN air_time2 BETWEEN 20 AND 180 THEN 'SHORT-HAUL' WHEN air_time2 BETWEEN 181 AND 300 THEN 'MEDIUM-HAUL'
       WHEN air_time2 > 300 THEN 'LONG-HAUL' END AS haul_duration,
  {_season('dep_datetime')} AS dep_season,
  CASE WHEN dep_delay2 < 0 THEN 'ANTECIPATED' WHEN dep_delay2 = 0 THEN 'INTIME'
       WHEN dep_delay2 BETWEEN 1 AND 60 THEN 'MINOR' WHEN dep_delay2 > 60 THEN 'MAJOR' END AS dep_delay_category
FROM aired
"""

_FLIGHT_CLEAN_COLS = ["dep_time", "arr_time", "dep_delay", "arr_delay", "carrier", "tailnum", "flight", "origin",
                      "dest", "air_time", "distance", "dep_datetime", "air_time_projected", "air_time_expected",
                      "haul_duration", "dep_season", "dep_delay_category"]
_PLANE_CLEAN_COLS = ["tailnum", "year", "type", "manufacturer", "model", "engines", "seats", "speed", "engine",
                     "tailchar", "age", "engine_type"]
_AIRPORT_CLEAN_COLS = ["faa", "name", "lat", "lon", "alt", "tz", "dst", "region", "type", "military", "administration"]


def _prefixed(alias: str, cols: list[str], prefix: str) -> str:
    return ", ".join(f"{alias}.{c} AS {prefix}{c}" for c in cols)


STAR_WITH = f"""
WITH fl AS ({FLIGHTS_CLEAN}), pl AS ({PLANES_CLEAN}), ap AS ({AIRPORTS_CLEAN}),
star AS (
  SELECT {_prefixed('fl', _FLIGHT_CLEAN_COLS, 'fl_')}, {_prefixed('pl', _PLANE_CLEAN_COLS, 'pl_')},
         {_prefixed('a1', _AIRPORT_CLEAN_COLS, 'air_')}, {_prefixed('a2', _AIRPORT_CLEAN_COLS, 'air2_')}
  FROM fl
  LEFT JOIN pl ON fl.tailnum = pl.tailnum AND fl.tailnum <> ''
  LEFT JOIN ap a1 ON fl.origin = a1.faa AND fl.origin <> ''
  LEFT JOIN ap a2 ON fl.dest = a2.faa AND fl.dest <> ''
)
"""

FLIGHT_STAR = STAR_WITH + "SELECT * FROM star"

_FL_FLAGS = ["qa_year_month_day", "qa_hour_minute", "qa_dep_arr_time", "qa_dep_arr_delay", "qa_carrier",
             "qa_tailnum", "qa_flight", "qa_origin_dest", "qa_airtime", "qa_distance", "qa_airtime_distance"]
_PL_FLAGS = ["qa_tailnum", "qa_year", "qa_type", "qa_manufacturer", "qa_model", "qa_engines", "qa_seats",
             "qa_speed", "qa_engine"]
_AP_FLAGS = ["qa_faa", "qa_name", "qa_lat", "qa_lon", "qa_alt", "qa_tz", "qa_dst"]

QUALITY_STAR_WITH = f"""
WITH ff AS ({FLIGHTS_FLAGGED}), pf AS ({PLANES_FLAGGED}), af AS ({AIRPORTS_FLAGGED}),
qstar AS (
  SELECT {_prefixed('ff', _FL_FLAGS, 'fl_')}, {_prefixed('pf', _PL_FLAGS, 'pl_')},
         {_prefixed('a1', _AP_FLAGS, 'air_')}, {_prefixed('a2', _AP_FLAGS, 'air2_')}
  FROM ff
  LEFT JOIN pf ON ff.tailnum = pf.tailnum AND ff.tailnum <> ''
  LEFT JOIN af a1 ON ff.origin = a1.faa AND ff.origin <> ''
  LEFT JOIN af a2 ON ff.dest = a2.faa AND ff.dest <> ''
)
"""

QUALITY_FLAGS_STAR = QUALITY_STAR_WITH + "SELECT * FROM qstar"

_CODES = "(UNPIVOT qstar ON COLUMNS(*) INTO NAME flag VALUE code)"

ISSUE_FAMILIES = QUALITY_STAR_WITH + f"""
SELECT flag, left(code, 1) AS family, count(*) AS rows FROM {_CODES}
WHERE left(code, 1) IN ('M', 'F', 'I', 'S', 'T') GROUP BY flag, left(code, 1)
"""


def _family(letter: str) -> str:
    return QUALITY_STAR_WITH + f"""
SELECT flag, count(*) AS rows FROM {_CODES} WHERE left(code, 1) = '{letter}' GROUP BY flag
"""


MISSING_ISSUES = _family("M")
FORMAT_ISSUES = _family("F")
INTERVAL_ISSUES = _family("I")

STAR_INTEGRITY = """
WITH roles AS (
  SELECT 'plane' AS role, tailnum AS key FROM flights
  UNION ALL SELECT 'origin', origin FROM flights
  UNION ALL SELECT 'dest', dest FROM flights
), dims AS (
  SELECT 'plane' AS role, tailnum AS key FROM planes
  UNION ALL SELECT 'origin', faa FROM airports
  UNION ALL SELECT 'dest', faa FROM airports
), dim_keys AS (
  SELECT role, key, count(*) AS n FROM dims WHERE key IS NOT NULL AND key <> '' GROUP BY role, key
), classified AS (
  SELECT r.role, r.key, (r.key IS NULL OR r.key = '') AS missing,
         (r.key IS NOT NULL AND r.key <> '' AND d.key IS NULL) AS unmatched
  FROM roles r LEFT JOIN dim_keys d ON r.role = d.role AND r.key = d.key
), names AS (SELECT * FROM (VALUES ('plane'), ('origin'), ('dest')) AS t(role))
SELECT n.role,
  (SELECT count(*) FROM classified j WHERE j.role = n.role AND j.missing) AS missing_key,
  (SELECT count(*) FROM classified j WHERE j.role = n.role AND j.unmatched) AS unmatched_rows,
  (SELECT count(DISTINCT key) FROM classified j WHERE j.role = n.role AND j.unmatched) AS unmatched_keys,
  (SELECT count(*) FROM dim_keys d WHERE d.role = n.role AND d.n > 1) AS repeated_dim_keys
FROM names n
"""


def _star(select: str) -> str:
    return STAR_WITH + select


AIRPORTS_BY_REGION = _star("SELECT air2_region, count(DISTINCT air2_name) AS airports FROM star GROUP BY air2_region")
MAX_ALT_DIFFERENCE = _star("SELECT max(air_alt - air2_alt)::INTEGER AS max_alt_difference FROM star")
_LATE = "WHERE fl_dep_delay > 0 OR fl_arr_delay > 0"
MEAN_DELAY = _star(f"SELECT avg(fl_dep_delay + fl_arr_delay) AS mean_delay FROM star {_LATE}")
MEAN_DELAY_BY_REGION = _star(
    "SELECT air2_region, avg(fl_arr_delay) AS mean_arr_delay, avg(fl_dep_delay) AS mean_dep_delay "
    "FROM star GROUP BY air2_region")
DELAY_BY_YEAR = _star(
    f"SELECT year(fl_dep_datetime)::INTEGER AS year, sum(fl_dep_delay + fl_arr_delay)::BIGINT AS delay "
    f"FROM star {_LATE} GROUP BY 1")
DELAY_BY_REGION_YEAR = _star(
    f"SELECT air2_region, year(fl_dep_datetime)::INTEGER AS year, sum(fl_dep_delay)::BIGINT AS dep_delay, "
    f"sum(fl_arr_delay)::BIGINT AS arr_delay FROM star {_LATE} GROUP BY 1, 2")
MEAN_AIR_TIME = _star("SELECT avg(fl_air_time) AS mean_air_time FROM star")
MEAN_AIR_TIME_BY_REGION = _star("SELECT air2_region, avg(fl_air_time) AS mean_air_time FROM star GROUP BY 1")
MEAN_AIR_TIME_BY_ROUTE = _star(
    "SELECT fl_origin, fl_dest, avg(fl_air_time) AS mean_air_time FROM star GROUP BY 1, 2")
TOTAL_AIR_TIME = _star("SELECT sum(fl_air_time)::BIGINT AS total_air_time FROM star")
AIR_TIME_BY_REGION = _star("SELECT air2_region, sum(fl_air_time)::BIGINT AS air_time FROM star GROUP BY 1")
MEAN_DISTANCE = _star("SELECT avg(fl_distance) AS mean_distance FROM star")
MEAN_DISTANCE_BY_REGION = _star("SELECT air2_region, avg(fl_distance) AS mean_distance FROM star GROUP BY 1")
MEAN_DISTANCE_BY_ROUTE = _star(
    "SELECT air_faa, air2_faa, avg(fl_distance) AS mean_distance FROM star GROUP BY 1, 2")
DISTANCE_BY_YEAR = _star(
    "SELECT year(fl_dep_datetime)::INTEGER AS year, sum(fl_distance)::BIGINT AS distance FROM star GROUP BY 1")
DISTANCE_BY_REGION = _star("SELECT air2_region, sum(fl_distance)::BIGINT AS distance FROM star GROUP BY 1")
MEAN_SEATS_BY_ROUTE = _star(
    "SELECT air_faa, air2_faa, ceil(avg(pl_seats))::BIGINT AS mean_seats FROM star GROUP BY 1, 2")
SEATS_BY_YEAR = _star(
    "SELECT year(fl_dep_datetime)::INTEGER AS year, sum(pl_seats)::BIGINT AS seats FROM star GROUP BY 1")


def _ranked(keys: str, where: str = "") -> str:
    return _star(f"SELECT {keys}, count(*) AS flights FROM star {where} GROUP BY ALL ORDER BY flights DESC")


DESTINATIONS = _ranked("air2_faa")
ORIGINS = _ranked("air_faa")
LONGEST_AT_AIRPORT = _star(
    "SELECT air_faa, air2_faa, fl_distance FROM star WHERE air_faa = 'PDX' OR air2_faa = 'PDX' "
    "ORDER BY fl_distance DESC NULLS LAST")
DESTINATIONS_BY_MONTH = _star(
    "SELECT month(fl_dep_datetime)::INTEGER AS month, air2_faa, count(*) AS flights FROM star "
    "GROUP BY 1, 2 ORDER BY flights DESC")
MODELS = _ranked("pl_model")
MODELS_BY_DESTINATION = _ranked("pl_model, air2_faa", "WHERE pl_model IS NOT NULL")
ENGINES_BY_HAUL = _star(
    "SELECT fl_haul_duration, ceil(avg(pl_engines))::BIGINT AS mean_engines FROM star GROUP BY 1")
SEASONS = _ranked("fl_dep_season")
DESTINATIONS_BY_SEASON = _ranked("fl_dep_season, air2_faa")
DELAY_CATEGORIES = _ranked("fl_dep_delay_category")
CATEGORISED_ROUTES = _ranked("air_faa, air2_faa", "WHERE fl_dep_delay_category IS NOT NULL")
APPROX_TOLERANCE = 0.05

REPAIR_AUDIT = f"""
WITH fl AS ({FLIGHTS_CLEAN}),
typed AS (SELECT dep_time, arr_time, {_int('dep_delay')} AS dep_delay, {_int('arr_delay')} AS arr_delay,
                 {_int('air_time')} AS air_time FROM flights),
b AS (SELECT count(*) FILTER (WHERE dep_time = 'NA') AS dep_time_na, count(*) FILTER (WHERE arr_time = 'NA') AS arr_time_na,
             count(*) FILTER (WHERE dep_delay IS NULL) AS dep_delay_null, count(*) FILTER (WHERE arr_delay IS NULL) AS arr_delay_null,
             count(*) FILTER (WHERE air_time IS NULL) AS air_time_null FROM typed),
a AS (SELECT count(*) FILTER (WHERE dep_time = 'NA') AS dep_time_na, count(*) FILTER (WHERE arr_time = 'NA') AS arr_time_na,
             count(*) FILTER (WHERE dep_delay IS NULL) AS dep_delay_null, count(*) FILTER (WHERE arr_delay IS NULL) AS arr_delay_null,
             count(*) FILTER (WHERE air_time IS NULL) AS air_time_null FROM fl)
SELECT 'dep_time_na' AS "check", b.dep_time_na AS before, a.dep_time_na AS after FROM a, b
UNION ALL SELECT 'arr_time_na', b.arr_time_na, a.arr_time_na FROM a, b
UNION ALL SELECT 'dep_delay_null', b.dep_delay_null, a.dep_delay_null FROM a, b
UNION ALL SELECT 'arr_delay_null', b.arr_delay_null, a.arr_delay_null FROM a, b
UNION ALL SELECT 'air_time_null', b.air_time_null, a.air_time_null FROM a, b
"""

PLANES_REPAIR_AUDIT = f"""
WITH pl AS ({PLANES_CLEAN}),
typed AS (SELECT {_int('year')} AS year, {_int('speed')} AS speed, model FROM planes),
counts AS (
  SELECT 'before' AS stage, count(*) FILTER (WHERE year = 0) AS year_zero, count(*) FILTER (WHERE year IS NULL) AS year_null,
         count(*) FILTER (WHERE speed IS NULL) AS speed_null,
         count(*) FILTER (WHERE regexp_matches(model, '\\([^()]*\\)')) AS model_parenthesised FROM typed
  UNION ALL
  SELECT 'after', count(*) FILTER (WHERE year = 0), count(*) FILTER (WHERE year IS NULL), count(*) FILTER (WHERE speed IS NULL),
         count(*) FILTER (WHERE regexp_matches(model, '\\([^()]*\\)')) FROM pl
)
SELECT "check", sum(n) FILTER (WHERE stage = 'before')::BIGINT AS before, sum(n) FILTER (WHERE stage = 'after')::BIGINT AS after
FROM counts UNPIVOT (n FOR "check" IN (year_zero, year_null, speed_null, model_parenthesised))
GROUP BY "check"
"""

DERIVED_CLASS_DOMAINS = f"""
WITH ap AS ({AIRPORTS_CLEAN}), pl AS ({PLANES_CLEAN}), fl AS ({FLIGHTS_CLEAN})
SELECT 'airports' AS table_name, 'region' AS "column", region AS value, count(*) AS rows FROM ap GROUP BY region
UNION ALL SELECT 'airports', 'type', type, count(*) FROM ap GROUP BY type
UNION ALL SELECT 'airports', 'military', CASE WHEN military THEN 'true' ELSE 'false' END, count(*) FROM ap GROUP BY military
UNION ALL SELECT 'airports', 'administration', administration, count(*) FROM ap GROUP BY administration
UNION ALL SELECT 'planes', 'type', type, count(*) FROM pl GROUP BY type
UNION ALL SELECT 'planes', 'manufacturer', manufacturer, count(*) FROM pl GROUP BY manufacturer
UNION ALL SELECT 'planes', 'engine_type', engine_type, count(*) FROM pl GROUP BY engine_type
UNION ALL SELECT 'flights', 'haul_duration', haul_duration, count(*) FROM fl GROUP BY haul_duration
UNION ALL SELECT 'flights', 'dep_season', dep_season, count(*) FROM fl GROUP BY dep_season
UNION ALL SELECT 'flights', 'dep_delay_category', dep_delay_category, count(*) FROM fl GROUP BY dep_delay_category
"""
