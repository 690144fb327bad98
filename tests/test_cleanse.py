"""Repairs and enrichment on hand-made rows with hand-worked results.

All rows are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from flagstone.plans.aviation.cleanse import cleanse_airports, cleanse_flights, cleanse_planes
from flagstone.plans.aviation.schemas import AIRPORTS_COLUMNS, FLIGHTS_COLUMNS, PLANES_COLUMNS
from flagstone.plans.census.cleanse import CENSUS_SCHEMA, cleanse_census
from flagstone.plans.retail.lines import LINE_COLUMNS, cleanse_lines, typed_lines


def _frame(spark, columns, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))


def _airport(faa, name="X", lat="40", lon="-100", alt="10", tz="-8", dst="A"):
    return (faa, name, lat, lon, alt, tz, dst)


def test_airport_repairs_and_classes(spark):
    rows = [
        _airport("AAA", "Big Fld", "20", "-155", "-3", "-10", "N"),
        _airport("BBB", "Harbor Intl Airport", "18", "-66", None, "-6", "N"),
        _airport("CCC", "Astoria Regional", "40", "-124", "NA", "-8", "U"),
        _airport("DDD", "Corn County Aero Park", "40", "-95", "5", "abc", "U"),
        _airport("EEE", None, "40", "-50", "5", "-4", "X"),
        _airport("FFF", "Air Station", "abc", "west", "5", "-7", ""),
    ]
    got = {r["faa"]: r for r in cleanse_airports(_frame(spark, AIRPORTS_COLUMNS, rows)).collect()}
    assert got["AAA"]["alt"] == 0 and got["BBB"]["alt"] is None and got["CCC"]["alt"] is None
    assert [got[k]["dst"] for k in "AAA BBB CCC DDD EEE FFF".split()] == ["N", "A", "A", "A", "X", "A"]
    assert [got[k]["region"] for k in "AAA BBB CCC DDD EEE FFF".split()] == [
        "ALASKA", "OFFSHORE", "MAINLAND-WEST", "MAINLAND-WEST", "MAINLAND-EAST", None]
    assert [got[k]["type"] for k in "AAA BBB CCC DDD EEE FFF".split()] == ["FL", "AP", None, "AK", None, "AS"]
    assert [got[k]["military"] for k in "AAA BBB CCC DDD EEE FFF".split()] == [False, False, True, False, False, False]
    assert [got[k]["administration"] for k in "AAA BBB CCC DDD EEE FFF".split()] == [None, "I", "R", "R", None, None]


def _plane(tail, year="2000", type_="Rotorcraft", maker="BELL", model="206", engines="1", seats="5",
           speed="NA", engine="Turbo-shaft"):
    return (tail, year, type_, maker, model, engines, seats, speed, engine)


def test_plane_year_imputation(spark):
    rows = [
        _plane("N101AA", "2001", maker="ACME", model="A"),
        _plane("N102AA", "2005", maker="ACME", model="A"),
        _plane("N103AA", "NA", maker="ACME", model="A"),
        _plane("N104AA", None, maker="ACME", model="B"),
        _plane("N105AA", "1999", maker="ACME", model="C"),
        _plane("N106AA", "0", maker="ZED", model="Z"),
        _plane("N107AA", None, maker=None, model="A"),
    ]
    got = {r["tailnum"]: r for r in cleanse_planes(_frame(spark, PLANES_COLUMNS, rows), as_of_year=2020).collect()}
    assert [got[f"N10{i}AA"]["year"] for i in range(1, 8)] == [2001, 2005, 2001, 1999, 1999, 1996, None]
    assert got["N101AA"]["age"] == 19 and got["N107AA"]["age"] is None


def test_plane_labels(spark):
    rows = [
        _plane("N201AB", type_="Fixed wing multi engine", maker="AIRBUS INDUSTRIE", model="A320 (232)",
               seats="100", speed=None, engine="Turbo-fan"),
        _plane("N202AB", type_="Fixed Wing Multi Engine", maker="MCDONNELL DOUGLAS AIRCRAFT CO", model=" MD-88 ",
               seats="4", speed="90", engine="4 Cycle"),
        _plane("N203AB", type_="Rotorcraft", maker="ROBINSON HELICOPTER CO", model="R44 (a(b))",
               seats=None, speed=None, engine="Reciprocating"),
        _plane("1N03AB", type_=None, maker="MCDONNELL DOUGLAS", model="DC-9", seats="9", speed="NA", engine="Turbo-jet"),
    ]
    got = {r["tailnum"]: r for r in cleanse_planes(_frame(spark, PLANES_COLUMNS, rows), as_of_year=2020).collect()}
    a, b, c, d = got["N201AB"], got["N202AB"], got["N203AB"], got["1N03AB"]
    assert (a["type"], a["manufacturer"], a["model"], a["speed"], a["engine_type"], a["tailchar"]) == (
        "MULTI_ENG", "AIRBUS", "A320", 278, "FAN", "AB")
    assert (b["type"], b["manufacturer"], b["model"], b["speed"], b["engine_type"]) == (
        None, "MCDONNELL DOUGLAS", "MD-88", 90, "CYCLE")
    assert (c["manufacturer"], c["model"], c["speed"], c["engine_type"]) == ("ROBINSON HELICOPTER", "R44 (a)", None, "Reciprocating")
    assert (d["manufacturer"], d["speed"], d["engine_type"], d["tailchar"]) == ("MCDONNELL DOUGLAS", 25, "JET", "NAB")


def _flight(**kw):
    base = dict(year="2014", month="3", day="20", dep_time="1532", dep_delay="0", arr_time="1700", arr_delay="0",
                carrier="AA", tailnum="N1", flight="1", origin="AAA", dest="BBB", air_time="100",
                distance="1000", hour="15", minute="32")
    base.update(kw)
    return tuple(base[c] for c in FLIGHTS_COLUMNS)


def test_flight_repairs(spark):
    rows = [
        _flight(flight="1", hour="15", minute="32"),
        _flight(flight="2", month="6", day="21", hour="10", minute="14", dep_delay="-1"),
        _flight(flight="3", month="6", day="21", hour="10", minute="15", dep_delay="60", air_time="19"),
        _flight(flight="4", hour=None, minute=None, dep_delay="NA", arr_delay=None, air_time="180"),
        _flight(flight="5", hour="24", minute="0", month="12", day="31", dep_delay="61", air_time="300"),
        _flight(flight="6", dep_time="2330", arr_time="NA", air_time="45", origin="XXX", dest="YYY"),
        _flight(flight="7", dep_time="NA", hour="9", minute="5", air_time="NA", distance="1234", origin="XXX", dest="YYY"),
        _flight(flight="8", day="30", month="2", air_time="301", minute="60"),
        _flight(flight="9", dep_time="NA", arr_time="NA", hour="0", minute="7", air_time="NA", distance="NA",
                origin=None, dest="BBB"),
    ]
    got = {r["flight"]: r for r in cleanse_flights(_frame(spark, FLIGHTS_COLUMNS, rows)).collect()}
    assert got["1"]["dep_datetime"] == dt.datetime(2014, 3, 20, 15, 32) and got["1"]["dep_season"] == "WINTER"
    assert got["2"]["dep_season"] == "SPRING" and got["2"]["dep_delay_category"] == "ANTECIPATED"
    assert got["3"]["dep_season"] == "SUMMER" and got["3"]["dep_delay_category"] == "MINOR"
    assert got["3"]["haul_duration"] is None
    assert (got["4"]["dep_datetime"], got["4"]["dep_delay"], got["4"]["arr_delay"]) == (dt.datetime(2014, 3, 20), 0, 0)
    assert got["4"]["haul_duration"] == "SHORT-HAUL" and got["4"]["dep_delay_category"] == "INTIME"
    assert got["5"]["dep_datetime"] == dt.datetime(2014, 12, 31, 0, 0) and got["5"]["dep_season"] == "WINTER"
    assert got["5"]["haul_duration"] == "MEDIUM-HAUL" and got["5"]["dep_delay_category"] == "MAJOR"
    assert got["6"]["arr_time"] == "015"
    # Route XXX-YYY has one known air time (45); projection of 1234 miles is trunc(123.4 + 20) = 143.
    assert (got["7"]["dep_time"], got["7"]["air_time_projected"], got["7"]["air_time_expected"]) == ("905", 143, 45)
    assert got["7"]["air_time"] == 143
    assert got["8"]["dep_datetime"] is None and got["8"]["dep_season"] == "WINTER"
    assert got["8"]["haul_duration"] == "LONG-HAUL"
    assert (got["9"]["dep_time"], got["9"]["air_time"], got["9"]["arr_time"], got["9"]["air_time_expected"]) == (
        "007", None, None, None)
    assert len(got) == 9


def test_flight_repeats_are_kept(spark):
    rows = [_flight(flight="1")] * 3 + [_flight(flight="2")]
    assert cleanse_flights(_frame(spark, FLIGHTS_COLUMNS, rows)).count() == 4


def test_retail_cleanse(spark):
    rows = [
        ("1", "85123A", "A", "6", "1/12/2010 8:26", "2,55", "1", "UK"),
        ("2", "85123A", "A", None, "31/2/2011 8:26", "2,55", "1", "UK"),
        ("3", "85123A", "A", "?", "2011-07-21 08:44", "abc", "1", "UK"),
        ("4", "85123A", "A", "-2", "9/12/2011 12:50", "-11062,06", "1", "UK"),
        ("5", "85123A", "A", "", "09/12/2011 1:5", "2.46", "1", "UK"),
    ]
    got = {r["invoice_no"]: r for r in cleanse_lines(_frame(spark, LINE_COLUMNS, rows)).collect()}
    assert got["1"]["sale_value"] == Decimal("15.300") and got["1"]["invoice_date"] == dt.datetime(2010, 12, 1, 8, 26)
    assert got["2"]["quantity"] == 0 and got["2"]["sale_value"] == Decimal("0.000") and got["2"]["invoice_date"] is None
    assert got["3"]["unit_price"] is None and got["3"]["sale_value"] is None and got["3"]["unit_price_pos"] == 0
    assert got["4"]["quantity_pos"] == 0 and got["4"]["unit_price_pos"] == 0 and got["4"]["quantity"] == -2
    assert got["5"]["unit_price"] == Decimal("2.460") and got["5"]["invoice_date"] == dt.datetime(2011, 12, 9, 1, 5)


def test_typed_lines_keep_unfilled_quantity(spark):
    rows = [("1", "gift_0001_10", "G", None, "1/12/2010 8:26", "10", "1", "UK")]
    row = typed_lines(_frame(spark, LINE_COLUMNS, rows)).first()
    assert row["qty"] is None and row["qty_pos"] == 0 and row["line_value"] == 0


@pytest.mark.parametrize("marital,race,married,white", [
    ("Married-AF-spouse", "White", "married", "white"),
    ("Never-married", "Black", "no-married", "no-white"),
    (None, None, "no-married", "no-white"),
    ("married", " White", "no-married", "white"),
])
def test_census_labels(spark, marital, race, married, white):
    row = (39, " ?", 1.0, "Bachelors", 13, marital, "?", "Husband", race, "Male", 0.0, 0.0, 40, None, ">50K.")
    out = cleanse_census(spark.createDataFrame([row], CENSUS_SCHEMA)).first()
    assert (out["married_status"], out["white_ratio"]) == (married, white)
    assert (out["workclass"], out["occupation"], out["native_country"], out["income"]) == ("Unknown", "Unknown", None, ">50K.")
