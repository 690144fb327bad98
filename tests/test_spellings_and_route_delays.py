"""Name variants against a comparison of all pairs, and delay quantiles over months that arrive one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from compare import diff
from flagstone.operators.links import components
from flagstone.operators.spellings import variants
from flagstone.plans.aviation.route_delays import ROUTE_DELAYS_SQL, current_counts, delay_quantiles, route_delay_quantiles
from flagstone.plans.names import name_variants


def plain_form(name: str) -> str:
    return re.sub(r"[\W_]+", " ", name.upper()).strip()


def one_change(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        apart = [i for i in range(len(a)) if a[i] != b[i]]
        return len(apart) == 1 or len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]]
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b))) and len(a) == len(b) - 1


def alike(source: str, a: str, b: str) -> bool:
    a, b = plain_form(a), plain_form(b)
    digits = lambda t: re.sub(r"\D", "", t)
    if a == b or source == "maker" and (a.startswith(b + " ") or b.startswith(a + " ")):
        return True
    return min(len(a), len(b)) >= 5 and digits(a) == digits(b) and one_change(a, b)


def grouped(names: list[tuple[str, str | None]]) -> set[tuple]:
    rows = Counter((s, n) for s, n in names if n and plain_form(n))
    found, left = set(), set(rows)
    while left:
        group, new = set(), {left.pop()}
        while new:
            group |= new
            new = {x for x in left for y in new if x[0] == y[0] and alike(x[0], x[1], y[1])}
            left -= new
        if len(group) > 1:
            best = min(group, key=lambda x: (-rows[x], x[1]))[1]
            found |= {(*x, rows[x], best) for x in group}
    return found


def test_names_one_change_apart_are_grouped(spark):
    rng = random.Random(8)
    names = ["AIRBUS", "AIRBUS INDUSTRIE", "Airbus-Industrie", "AIRBUSS", "AIR", "AIR BUS", "BOEING", "BEOING", "BOING", "CAR 12", "CAR 21", "CART 12",
             "MUG 3 RED", "MUG 4 RED", "MUG3 RED", "mug 3 rde", "ÉCLAIR", "éclairs", "ABCD", "ABCE", "", "  ", "-", None, "a.b", "A B", "1234X", "X1234", "123X4"]
    for _ in range(150):  # made-up misspellings
        t = list(rng.choice(["WHITE HANGING HEART", "RED LUNCH BAG 20", "CESSNA", "PIPER AIRCRAFT"]))
        for _ in range(rng.randint(0, 3)):
            i = rng.randrange(len(t) - 1)
            t[i : i + 2] = rng.choice([[t[i + 1], t[i]], [t[i]], [rng.choice("AE 1"), t[i + 1]], [t[i], "S", t[i + 1]]])
        names.append("".join(t))
    rows = [(s, n) for s in ("maker", "product") for n in rng.choices(names, k=120) + names]
    table = spark.createDataFrame(rows, "source string, name string").withColumn("continued", F.col("source") == "maker")
    found = variants(table.repartition(4)).collect()
    assert len(found) == len({tuple(r) for r in found}) and {tuple(r) for r in found} == grouped(rows)
    assert variants(table.where("false")).count() == 0


def test_spellings_of_all_makers_and_products(spark, duck, data_root):
    folder = f"{data_root}/sf0.001"
    names = duck.execute(f"SELECT 'maker', manufacturer FROM '{folder}/planes.parquet' UNION ALL SELECT 'product', description FROM '{folder}/invoice_lines.parquet'").fetchall()
    assert {tuple(r) for r in name_variants(spark, folder).collect()} == grouped(names)


def test_long_chain_of_links_is_one_component(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(41)}


def test_route_delays_match_sql(spark, duck, sf001):
    assert not diff(route_delay_quantiles(spark, sf001), duck, ROUTE_DELAYS_SQL)


def test_months_are_added_without_reading_earlier_ones(spark, scratch):
    rng = random.Random(2)
    months = [[(rng.choice(["PDX", None]), rng.choice(["SEA", ""]), rng.choice(["NA", None, "x", "1.5", *map(str, range(-9, 60))])) for _ in range(n)] for n in (300, 1, 500)]
    flights, kept = f"{scratch}/flights", []

    def add(rows):
        spark.createDataFrame(rows, "origin string, dest string, arr_delay string").coalesce(1).write.mode("append").parquet(flights)

    def check():
        delays: dict[tuple, list[int]] = {}
        for origin, dest, delay in kept:
            if re.fullmatch(r"-?\d+", delay or ""):
                delays.setdefault((origin, dest), []).append(int(delay))
        want = {(*route, len(d), *(sorted(d)[math.ceil(len(d) * p / 100) - 1] for p in (50, 90, 99))) for route, d in delays.items()}
        assert {tuple(r) for r in delay_quantiles(current_counts(spark, flights, f"{scratch}/counts")).collect()} == want

    for number, month in enumerate(months):
        add(month)
        kept += month
        check()
        check()
        counted = spark.read.parquet(f"{scratch}/counts/0/{number}/counts").agg(F.sum("flights")).first()[0] or 0
        assert counted == sum(bool(re.fullmatch(r"-?\d+", d or "")) for *_, d in month)
    # Once a counted month is written anew, all are counted again.
    spark.createDataFrame(months[1] * 3, "origin string, dest string, arr_delay string").write.mode("overwrite").parquet(flights)
    kept[:] = months[1] * 3
    check()
