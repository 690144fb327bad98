"""Delay chains and products bought together against brute force, with hot keys."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

from flagstone.plans.aviation.rotations import delay_chain
from flagstone.plans.retail.baskets import bought_together
from flagstone.plans.retail.lines import LINE_COLUMNS


def test_delays_are_passed_on_from_flight_to_flight(spark):
    rng = random.Random(4)
    start = datetime(2013, 1, 30)
    # One aircraft has a third of the flights; times repeat, and some are just after midnight or in another month.
    rows = []
    for i in range(900):
        tail = rng.choice(["N1", "N1", "N1", *(f"N{k}" for k in range(2, 8)), None])
        time = None if rng.random() < 0.05 else start + timedelta(minutes=30 * rng.randrange(1500) if tail != "N7" else 60 * 24 * 40 * rng.randrange(20))
        rows.append((tail, time, str(i), "PDX", "SEA", rng.randint(-20, 40), rng.randint(-20, 40)))
    flights = spark.createDataFrame(rows, "tailnum string, dep_datetime timestamp_ntz, flight string, origin string, dest string, dep_delay int, arr_delay int")
    want = Counter()
    for tail, time, flight, origin, dest, late, _ in rows:
        if tail and time:
            earlier = [(r[1], r[6]) for r in rows if r[0] == tail and r[1] and r[1] < time]
            when, came_in = max(earlier, default=(None, None))
            passed = min(late, came_in) if when and when.date() == time.date() and late > 0 and came_in > 0 else 0
            want[tail, time, flight, origin, dest, late, when, came_in, passed] += 1
    assert Counter(map(tuple, delay_chain(flights.repartition(5)).collect())) == want
    assert delay_chain(flights.where("false")).count() == 0


def test_companions_are_ranked_by_shared_invoices(spark):
    rng = random.Random(6)
    products = [str(10000 + i) for i in range(60)] + ["C1", "1C2", None, "é", "z"]
    lines = [(f"{rng.choice(['', '', '', 'C'])}{5000 + i}", rng.choice(products)) for i in range(60) for _ in range(rng.randint(1, 9))]
    lines += [("9999", p) for p in products] * 3  # one very large invoice, every line three times
    baskets: dict[str, set[str]] = {}
    for invoice, product in lines:
        if not invoice.startswith("C") and product and "C" not in product:
            baskets.setdefault(invoice, set()).add(product)
    want = set()
    for product in {p for b in baskets.values() for p in b}:
        mine = [b for b in baskets.values() if product in b]
        shared = Counter(p for b in mine for p in b if p != product)
        for rank, (other, n) in enumerate(sorted(shared.items(), key=lambda x: (-x[1], x[0]))[:5], 1):
            want.add((product, rank, other, n, n / len(mine)))
    rows = [(invoice, product, *[None] * (len(LINE_COLUMNS) - 2)) for invoice, product in lines]
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LINE_COLUMNS))
    for at_once in (500, 7):
        found = bought_together(table, products_at_once=at_once).collect()
        assert len(found) == len(want) and {tuple(r) for r in found} == want
