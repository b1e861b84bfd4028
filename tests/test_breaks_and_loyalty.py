"""Sales breaks, purchase sequences and repurchase chances on rows made up for the tests."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators import breaks, loyalty, spelling

from .conftest import data_dir

SALES = "line_no long, InvoiceNo string, StockCode string, CustomerID string, InvoiceDate timestamp_ntz, TransactionType string"


def every_cut(held, totals, penalty):
    """The cheapest periods, by trying all ways to cut the days."""
    best = None
    for size in range(len(held)):
        for cuts in itertools.combinations(range(1, len(held)), size):
            starts, cost = (0, *cuts), 0.0
            for a, b in zip(starts, (*cuts, len(held))):
                k, n = sum(held[a:b]), sum(totals[a:b])
                cost += penalty - (2 * k * math.log(k / n) if k else 0)
            best = min(best or (math.inf,), (round(cost, 7), len(starts), starts))
    return list(best[2])


def test_periods_are_the_cheapest():
    draw = random.Random(6)
    for _ in range(150):
        totals = [draw.randint(1, 40) for _ in range(draw.randint(1, 9))]
        held = [[draw.choice([0, 0, n, n // 2, draw.randint(0, n)]) for n in totals] for _ in range(3)]
        penalty = draw.choice([0.5, 3.0, 20.0])
        assert breaks.best_periods(np.array(held), np.array(totals), penalty) == [every_cut(h, totals, penalty) for h in held]


def test_a_planted_break_is_found_and_noise_is_not(spark):
    draw, rows = random.Random(8), []
    for day in range(60):
        for invoice in range(40):
            when = dt.datetime(2011, 3, 1, 9) + dt.timedelta(days=day)
            codes = ["always"] * (draw.random() < 0.3) + ["sold out"] * (day < 25 and draw.random() < 0.3) + ["other", "other"]
            rows += [(len(rows) + i, f"{day}-{invoice}", c, "1.0", when, "Sale") for i, c in enumerate(codes)]
    found = breaks.product_sales_breaks(spark.createDataFrame(rows, SALES)).orderBy("StockCode", "valid_from").collect()
    assert [(r.StockCode, r.valid_from, r.valid_to) for r in found] == [
        ("always", dt.date(2011, 3, 1), dt.date(2011, 4, 29)), ("other", dt.date(2011, 3, 1), dt.date(2011, 4, 29)),
        ("sold out", dt.date(2011, 3, 1), dt.date(2011, 3, 25)), ("sold out", dt.date(2011, 3, 26), dt.date(2011, 4, 29))]
    assert found[1].invoices == 2400 and found[1].share == 1.0 and found[3].invoices == 0


def test_sequences_match_brute_force(spark):
    draw, rows = random.Random(9), []
    for customer in range(30):
        for _ in range(draw.randint(1, 9)):
            when = dt.datetime(2011, 3, draw.randint(1, 6), draw.randint(8, 18))
            rows.append((len(rows), str(len(rows)), draw.choice("ABC"), "Unknown" if customer == 29 else f"{customer}.0", when, "Sale"))
    got = {tuple(r["items"]): (r["size"], r.customers, r.next_rate)
           for r in loyalty.purchase_sequences(spark.createDataFrame(rows + rows[:5], SALES), 0.2, 4).collect()}
    history = {}
    for _, _, code, customer, when, _ in rows:
        if customer != "Unknown":
            history.setdefault(customer, set()).add((when.date(), code))

    def follows(days, items):
        last = dt.date.min
        for item in items:
            last = min((d for d, c in days if c == item and d > last), default=None)
            if last is None:
                return False
        return True

    support = {(): len(history)}
    for size in range(1, 7):
        for items in itertools.product("ABC", repeat=size):
            support[items] = sum(follows(days, items) for days in history.values())
    expected = {s: (len(s), n, n / support[s[:-1]]) for s, n in support.items() if s and n >= max(4, 0.2 * len(history))}
    assert got == expected and max(map(len, got)) >= 3


def test_chances_hold_on_a_hidden_period(spark):
    """Two kinds of customers: some buy every month, others stopped long ago."""
    draw, rows = random.Random(10), []
    for customer in range(1200):
        start, loyal = draw.randint(0, 200), customer % 3 > 0
        for day in range(start, 365 if loyal else min(start + 70, 365), 30):
            if draw.random() < 0.8:
                when = dt.datetime(2011, 1, 1, 10) + dt.timedelta(days=day)
                rows.append((len(rows), str(len(rows)), "A", f"{customer}.0", when, "Sale"))
    lines = spark.createDataFrame(rows, SALES)
    found = loyalty.repurchase_chance(lines).cache()
    tested = [(r.test_chance, r.bought) for r in found.collect() if r.test_chance is not None]
    share = sum(b for _, b in tested) / len(tested)
    assert abs(sum(c for c, _ in tested) / len(tested) - share) < 0.15
    assert sum((c - b) ** 2 for c, b in tested) / len(tested) < 0.5 * share * (1 - share)
    # Later sales don't change the earlier forecast.
    cut = max(r[4] for r in rows) - dt.timedelta(days=90)
    fewer = [r for r in rows if r[4] <= cut or int(r[0]) % 2 or r[4] == max(x[4] for x in rows)]
    again = {r.CustomerID: r.test_chance for r in loyalty.repurchase_chance(spark.createDataFrame(fewer, SALES)).collect()}
    before = {r.CustomerID: r.test_chance for r in found.collect() if r.test_chance is not None}
    assert {k: v for k, v in again.items() if v is not None} == pytest.approx(before, abs=1e-6)


def test_chances_after_an_observed_write(spark):
    """Half of the customers buy every month, the others bought once."""
    rows = [(0, "0", "A", f"{c}.0", dt.datetime(2011, 1, 1 + c % 28, 10) + dt.timedelta(days=30 * m), "Sale")
            for c in range(120) for m in range(12 if c % 2 else 1)]
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    found = {int(float(r.CustomerID)): r.chance for r in loyalty.repurchase_chance(spark.createDataFrame(rows, SALES)).collect()}
    assert len(found) == 120 and all(0 <= c <= 1 for c in found.values())
    assert min(found[c] for c in range(1, 120, 2)) > max(found[c] for c in range(0, 120, 2))


def test_chances_on_the_sample(spark):
    found = jobs.repurchase_chance(spark, data_dir("sf0.01"))
    assert found.count() == jobs.rfm(spark, data_dir("sf0.01")).where("CustomerID <> 'Unknown'").count()
    assert found.where("chance IS NULL OR chance < 0 OR chance > 1 OR (test_chance IS NULL) <> (bought IS NULL)").isEmpty()


def test_slips_of_one_letter(spark):
    words = [("CANDLE", 50), ("CANDEL", 2), ("CANLE", 1), ("CANDLES", 6), ("XANDLE", 5), ("CAT", 90), ("CATT", 3), ("CTA", 1), ("ÉTÉS", 1), ("ETÉS", 10),
             ("NADLCE", 1)]
    got = spelling.corrections(spark.createDataFrame(words, "word string, spread long")).collect()
    assert {r.word: r.suggestion for r in got} == {"CANDEL": "CANDLE", "CANLE": "CANDLE", "XANDLE": "CANDLE", "CATT": "CAT", "ÉTÉS": "ETÉS"}
