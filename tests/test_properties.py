"""Text parsing and rules against plain-Python versions, on generated odd strings."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from flagstone.functions.clock import clock_minutes, format_clock
from flagstone.functions.text import decimal_comma, integer, is_blank, number
from flagstone.plans.aviation.quality import flag_airports
from flagstone.plans.aviation.schemas import AIRPORTS_COLUMNS

CELLS = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-.,eE aNInfty\tx", max_size=8),
    st.integers(-500, 500).map(str),
    st.floats(-400, 400, allow_nan=False).map(lambda f: f"{f:.2f}"),
)

DECIMAL = re.compile(r"^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))\s*$")


def py_number(s):
    return float(s.strip()) if s is not None and DECIMAL.match(s) else None


def py_integer(s):
    if s is None or not re.match(r"^\s*[+-]?\d+\s*$", s):
        return None
    v = int(s.strip())
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def py_lat_flag(s):
    if s is None or s == "":
        return "M"
    n = py_number(s)
    if n is not None and (n < -180 or n > 180):
        return "I"
    if re.fullmatch(r"[a-zA-Z]*", s):
        return "A"
    return None


@settings(max_examples=6, deadline=None)
@given(st.lists(CELLS, min_size=1, max_size=120))
def test_number_and_integer_readings(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "s string")
    got = df.select(number("s").alias("n"), integer("s").alias("i"), is_blank("s").alias("b")).collect()
    for cell, row in zip(cells, got):
        assert row["n"] == py_number(cell), cell
        assert row["i"] == py_integer(cell), cell
        assert row["b"] == (cell is None or re.fullmatch(r"[ \t]*", cell) is not None), cell


@settings(max_examples=6, deadline=None)
@given(st.lists(CELLS, min_size=1, max_size=120))
def test_latitude_rule_matches_plain_python(spark, cells):
    rows = [("X1", "n", c, "0", "0", "0", "A") for c in cells]
    got = flag_airports(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in AIRPORTS_COLUMNS))).collect()
    assert [r["qa_lat"] for r in got] == [py_lat_flag(c) for c in cells]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.integers(-5000, 5000), min_size=1, max_size=100))
def test_clock_formatting_wraps_a_day(spark, minutes):
    df = spark.createDataFrame([(m,) for m in minutes], "m int")
    got = [r[0] for r in df.select(format_clock("m")).collect()]
    assert got == [f"{(m % 1440) // 60}{(m % 1440) % 60:02d}" for m in minutes]
    back = [r[0] for r in df.select(clock_minutes(format_clock("m"))).collect()]
    assert back == [m % 1440 for m in minutes]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(-99999, 99999), st.integers(0, 999)), min_size=1, max_size=80))
def test_decimal_comma_is_exact(spark, parts):
    texts = [f"{a},{b:03d}" for a, b in parts]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(decimal_comma("t")).collect()]
    assert [str(g) for g in got] == [t.replace(",", ".") for t in texts]
