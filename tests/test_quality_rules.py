"""Quality rules on hand-made rows with hand-worked codes.

All rows are invented for the tests.
"""

from __future__ import annotations

import re

import pytest

from flagstone.plans.aviation.quality import flag_airports, flag_flights, flag_planes
from flagstone.plans.aviation.schemas import AIRPORTS_COLUMNS, FLIGHTS_COLUMNS, PLANES_COLUMNS
from flagstone.plans.retail.jobs import code_counts
from flagstone.plans.retail.lines import LINE_COLUMNS, retail_rules
from flagstone.operators.quality import apply_rules


def _frame(spark, columns, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))


def _airport(**kw):
    base = dict(faa="04G", name="Lansdowne Airport", lat="41.1", lon="-80.6", alt="1044", tz="-5", dst="A")
    base.update(kw)
    return tuple(base[c] for c in AIRPORTS_COLUMNS)


def _plane(**kw):
    base = dict(tailnum="N123AB", year="2004", type="Fixed wing multi engine", manufacturer="EMBRAER",
                model="EMB-145", engines="2", seats="55", speed="NA", engine="Turbo-fan")
    base.update(kw)
    return tuple(base[c] for c in PLANES_COLUMNS)


def _flight(**kw):
    base = dict(year="2013", month="1", day="1", dep_time="517", dep_delay="2", arr_time="830", arr_delay="11",
                carrier="UA", tailnum="N14228", flight="1545", origin="EWR", dest="IAH", air_time="227",
                distance="1400", hour="5", minute="15")
    base.update(kw)
    return tuple(base[c] for c in FLIGHTS_COLUMNS)


@pytest.mark.parametrize("faa,code", [(None, "M"), ("A 1", "M"), ("A\t1", "M"), ("", "M"), ("A1", "F"),
                                      ("PDX", "F"), ("04G", None), ("123", None), ("ABCDEF", "F")])
def test_airport_code(spark, faa, code):
    row = flag_airports(_frame(spark, AIRPORTS_COLUMNS, [_airport(faa=faa)])).first()
    assert row["qa_faa"] == code


@pytest.mark.parametrize("lat,code", [("", "M"), (None, "M"), ("180", None), ("180.5", "I"), ("-190.25", "I"),
                                      ("abc", "A"), ("1x", None), ("1d", None)])
def test_airport_latitude(spark, lat, code):
    assert flag_airports(_frame(spark, AIRPORTS_COLUMNS, [_airport(lat=lat)])).first()["qa_lat"] == code


@pytest.mark.parametrize("dst,code", [("U", None), ("X", "C"), ("7", "C"), ("", "M"), ("a", "C")])
def test_airport_daylight_code(spark, dst, code):
    assert flag_airports(_frame(spark, AIRPORTS_COLUMNS, [_airport(dst=dst)])).first()["qa_dst"] == code


@pytest.mark.parametrize("alt,tz,alt_code,tz_code", [("-3", "-12", "I", "I"), ("NA", "15", "A", "I"),
                                                     ("12", "east", None, "A"), ("0", "14", None, None)])
def test_airport_altitude_and_zone(spark, alt, tz, alt_code, tz_code):
    row = flag_airports(_frame(spark, AIRPORTS_COLUMNS, [_airport(alt=alt, tz=tz)])).first()
    assert (row["qa_alt"], row["qa_tz"]) == (alt_code, tz_code)


def test_airport_flags_keep_source_columns(spark):
    rows = [_airport(), _airport(faa="PDX", name=None)]
    out = flag_airports(_frame(spark, AIRPORTS_COLUMNS, rows))
    assert [tuple(r)[:7] for r in out.collect()] == rows
    assert out.columns == AIRPORTS_COLUMNS + ["qa_faa", "qa_name", "qa_lat", "qa_lon", "qa_alt", "qa_tz", "qa_dst"]


@pytest.mark.parametrize("tail,code", [("N123AB", None), ("N12", "S"), ("X123AB", "F"), ("N012AB", "FE"),
                                       (" N123AB", "F"), (" N123A", "S"), ("", "M")])
def test_plane_tail_number(spark, tail, code):
    assert flag_planes(_frame(spark, PLANES_COLUMNS, [_plane(tailnum=tail)])).first()["qa_tailnum"] == code


@pytest.mark.parametrize("maker,model,code", [("BOEING", "A320", "F"), ("CANADAIR", "C-1", "F"),
                                              ("MCDONNELL DOUGLAS", "MD-88", None), ("MCDONNELL DOUGLAS", "DC-9", None),
                                              ("AIRBUS INDUSTRIE", "A320-232", None), ("EMBRAER", "X", None),
                                              ("BOEING", "", "M")])
def test_plane_model_prefix(spark, maker, model, code):
    row = flag_planes(_frame(spark, PLANES_COLUMNS, [_plane(manufacturer=maker, model=model)])).first()
    assert row["qa_model"] == code


@pytest.mark.parametrize("year,code", [("NA", None), ("1949", "I"), ("1950", None), ("", "M"), ("0", "I")])
def test_plane_year(spark, year, code):
    assert flag_planes(_frame(spark, PLANES_COLUMNS, [_plane(year=year)])).first()["qa_year"] == code


@pytest.mark.parametrize("engines,seats,speed,codes", [("0", "1", "NA", ("I", "I", "A")),
                                                       ("4", "500", "150", (None, None, None)),
                                                       ("6", "650", "49", ("I", "I", "I"))])
def test_plane_ranges(spark, engines, seats, speed, codes):
    row = flag_planes(_frame(spark, PLANES_COLUMNS, [_plane(engines=engines, seats=seats, speed=speed)])).first()
    assert (row["qa_engines"], row["qa_seats"], row["qa_speed"]) == codes


@pytest.mark.parametrize("y,m,d,code", [("1949", "13", "1", "IY"), ("2014", "2", "29", None), ("2014", "2", "30", "ID"),
                                        ("2014", "4", "31", None), ("2014", "13", "1", "IM"), (None, "1", "1", "MY"),
                                        ("2014", "", "1", "MM"), ("2014", "1", "32", "ID")])
def test_flight_date(spark, y, m, d, code):
    out = flag_flights(_frame(spark, FLIGHTS_COLUMNS, [_flight(year=y, month=m, day=d)])).first()
    assert out["qa_year_month_day"] == code


@pytest.mark.parametrize("dep,arr,code", [("NA", "900", "FD"), ("900", "1275", "FD"), ("2400", "960", None),
                                          ("2500", "900", "FD"), ("51", "900", "FD"), ("", "900", "MD"),
                                          ("900", None, "MA"), ("12345", "900", "FD")])
def test_flight_clock_times(spark, dep, arr, code):
    out = flag_flights(_frame(spark, FLIGHTS_COLUMNS, [_flight(dep_time=dep, arr_time=arr)])).first()
    assert out["qa_dep_arr_time"] == code


@pytest.mark.parametrize("hour,minute,code", [("24", "60", None), ("25", "0", "IH"), ("1", "61", "IM"), (None, "1", "MH")])
def test_flight_schedule(spark, hour, minute, code):
    out = flag_flights(_frame(spark, FLIGHTS_COLUMNS, [_flight(hour=hour, minute=minute)])).first()
    assert out["qa_hour_minute"] == code


@pytest.mark.parametrize("tail,code", [("N123OA", "FE"), ("N123AI", "FE"), ("N012AB", None), ("N123A ", "F"),
                                       ("N123A", "S"), (None, "M")])
def test_flight_tail_number(spark, tail, code):
    assert flag_flights(_frame(spark, FLIGHTS_COLUMNS, [_flight(tailnum=tail)])).first()["qa_tailnum"] == code


@pytest.mark.parametrize("air,dist,code", [("110", "1000", "TS"), ("111", "1000", "TR"), ("130", "1000", "TL"),
                                           ("129", "1000", "TR"), ("NA", "1000", None), ("110", None, "M")])
def test_air_time_against_distance(spark, air, dist, code):
    out = flag_flights(_frame(spark, FLIGHTS_COLUMNS, [_flight(air_time=air, distance=dist)])).first()
    assert out["qa_airtime_distance"] == code


@pytest.mark.parametrize("carrier,flight,origin,dest,codes", [
    ("q k", "84A", "EWR", "??", ("F", "F", "FD")),
    ("W*T", "1234", "EW", "IAH", ("F", None, "FO")),
    ("9E-", "1234A", None, "IAH", (None, "F", "MO")),
])
def test_flight_carrier_number_route(spark, carrier, flight, origin, dest, codes):
    out = flag_flights(_frame(spark, FLIGHTS_COLUMNS, [_flight(carrier=carrier, flight=flight, origin=origin, dest=dest)])).first()
    assert (out["qa_carrier"], out["qa_flight"], out["qa_origin_dest"]) == codes


def test_retail_rules_and_counts(spark):
    rows = [
        ("536365", "85123A", "WHITE HANGING HEART", "6", "1/12/2010 8:26", "2,55", "17850", "United Kingdom"),
        ("C536379", "D", "Discount", "-1", "1/12/2010 9:41", "27,5", "14527", "United Kingdom"),
        ("c536380", "22C41", "", "?", None, "1", None, ""),
        ("536381A", None, None, None, "1/12/2010 9:41", "1", "12346.0", None),
    ]
    flagged = apply_rules(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LINE_COLUMNS)), retail_rules())
    got = [tuple(r)[8:] for r in flagged.collect()]
    assert got == [
        ("OK", "OK", "OK", "OK", "OK", "OK"),
        ("C", "F", "OK", "OK", "OK", "OK"),
        ("F", "OK", "M", "N", "OK", "M"),
        ("F", "OK", "M", "OK", "OK", "M"),
    ]
    counts = {(r["flag"], r["code"]): r["rows"] for r in code_counts(flagged, retail_rules()).collect()}
    assert counts[("qa_invoice_no", "F")] == 2
    assert counts[("qa_description", "M")] == 2
    assert ("qa_quantity", "F") not in counts
    assert sum(v for (f, _), v in counts.items() if f == "qa_country") == 4


def test_flight_clock_texts(spark):
    good = ["000", "2460", "1 5", "-000", "NA:x", "9.5"]
    bad = ["1", "NA", "12345", "2500", "1261", "-100", "12-1", "999"]
    flagged = flag_flights(_frame(spark, FLIGHTS_COLUMNS, [_flight(arr_time=t) for t in good + bad]))
    codes = {r["arr_time"]: r["qa_dep_arr_time"] for r in flagged.collect()}
    assert codes == dict.fromkeys(good) | dict.fromkeys(bad, "FD")


def test_flight_flags_stay_small_enough_for_the_jvm_to_compile(spark, tmp_path, capsys):
    path = str(tmp_path / "flights")
    _frame(spark, FLIGHTS_COLUMNS, [_flight()]).write.parquet(path)
    flag_flights(spark.read.parquet(path)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
