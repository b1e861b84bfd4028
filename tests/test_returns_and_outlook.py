"""Matched cancellations, ranks, recommendations and forecasts on small rows made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators import forecast, recommend
from tillroll.operators.ranks import count_below, quantiles
from tillroll.operators.returns import cancellation_matches

from .conftest import data_dir

LINES = """line_no long, InvoiceNo string, StockCode string, CustomerID string, InvoiceDate timestamp_ntz, Quantity long,
           TransactionType string"""


def test_a_cancellation_takes_back_the_latest_sale_that_covers_it(spark):
    day = lambda d: dt.datetime(2011, 5, d)
    sale = lambda line, d, n, code="A", who="1.0": (line, f"S{line}", code, who, day(d), n, "Sale")
    back = lambda line, d, n, code="A", who="1.0": (line, f"C{line}", code, who, d and day(d), -n, "Cancellation")
    rows = [sale(1, 1, 50), sale(2, 2, 5), sale(3, 3, 5), sale(4, 3, 5), sale(5, 9, 99), sale(6, 1, 7, who="Unknown"), sale(7, 1, 7, "a"),
            back(11, 4, 5), back(12, 4, 6), back(13, 4, 51), back(14, 3, 1), back(15, None, 1), back(16, 9, 1, who="nan"), back(17, 9, 99),
            back(18, 2, 3, "B"), back(19, 8, 5)]
    got = {r.line_no: r.sale_line_no for r in cancellation_matches(spark.createDataFrame(rows, LINES)).collect()}
    assert got == {11: 4, 12: 1, 13: None, 14: 4, 15: None, 16: None, 17: 5, 18: None, 19: 4}


def test_ranks_over_many_ranges(spark):
    draw = random.Random(2)
    rows = [(g, float(draw.randint(0, 400))) for g in "ab" for _ in range(3000 if g == "a" else 7)] + [("b", 1e9)]
    ranked = count_below(spark.createDataFrame(rows, "g string, v double"), "g", "v")
    for r in ranked.collect():
        mine = [v for g, v in rows if g == r.g]
        assert (r.rows, r.below) == (mine.count(r.v), sum(v < r.v for v in mine))
    exact = spark.createDataFrame(rows, "g string, v double").groupBy("g").agg(F.percentile("v", F.lit(0.3)).alias("q"))
    got = quantiles(ranked, "g", "v", {"q": 0.3})
    assert {r.g: r.q for r in got.collect()} == pytest.approx({r.g: r.q for r in exact.collect()})


def test_recommendations_beat_best_sellers(spark):
    """Customers of four tastes: held-out products of their taste must come up more often than best-sellers do."""
    draw, rows = random.Random(4), []
    for customer in range(200):
        own = [f"{customer % 4}-{i}" for i in range(30)]
        rows += [(f"{customer}.0", code, 1, len(rows) + i) for i, code in enumerate(draw.sample(own, 15) + [f"any-{draw.randint(0, 20)}"])]
    bought = spark.createDataFrame(rows, "CustomerID string, StockCode string, invoices long, line_no long")
    held = bought.where("line_no % 5 = 0")
    known = bought.where("line_no % 5 <> 0")
    best = recommend.recommend(known, 10).cache()
    assert best.join(known, ["CustomerID", "StockCode"]).isEmpty()
    assert best.groupBy("CustomerID").count().where("count <> 10").isEmpty() and best.count() == 2000
    sellers = [r.StockCode for r in known.groupBy("StockCode").count().orderBy(F.desc("count")).limit(10).collect()]
    assert best.join(held, ["CustomerID", "StockCode"]).count() > 2 * held.where(F.col("StockCode").isin(sellers)).count()


def test_forecast_beats_last_weeks_sales(spark):
    """The last four weeks are hidden from the forecast and then compared with it."""
    weekly = forecast.weekly_units(jobs.classified(spark, data_dir("sf0.01"))).cache()
    hidden = weekly.where("week < 4").select("StockCode", (4 - F.col("week")).alias("ahead"), "units")
    past = weekly.where("week >= 4").withColumns({"week": F.col("week") - 4, "last_day": F.date_sub("last_day", 28)})
    coming = forecast.forecast_units(past).join(past.select("StockCode", "last_day").distinct(), "StockCode") \
        .withColumn("ahead", ((F.date_diff("week_start", "last_day") + 6) / 7).cast("int"))
    last = past.where("week = 0").select("StockCode", F.col("units").alias("last_week"))
    both = coming.join(hidden.withColumnRenamed("units", "sold"), ["StockCode", "ahead"], "left").join(last, "StockCode", "left").fillna(0)
    r = both.agg(F.avg(F.abs(F.col("units") - F.col("sold"))).alias("model"), F.avg(F.abs(F.col("last_week") - F.col("sold"))).alias("naive"),
                 F.avg((F.col("sold") <= F.col("high")).cast("int")).alias("covered")).first()
    assert r.model < 0.9 * r.naive
    assert 0.8 < r.covered < 0.98


def test_forecast_follows_the_season(spark):
    """Two years in which all products sell four times as much in the year's last weeks."""
    rows = [(code, week, units * (4 if week % 52 >= 48 else 1), dt.date(2012, 12, 1)) for code, units in [("A", 10), ("B", 200)]
            for week in range(100)]
    weekly = spark.createDataFrame(rows, "StockCode string, week int, units long, last_day date")
    got = forecast.forecast_units(weekly).orderBy("StockCode", "week_start").collect()
    assert [r.week_start for r in got[:2]] == [dt.date(2012, 12, 2), dt.date(2012, 12, 9)]
    assert [r.units for r in got] == pytest.approx([40] * 4 + [800] * 4, rel=0.2)
    assert forecast.forecast_units(weekly.limit(0)).count() == 0
