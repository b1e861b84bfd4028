"""Units that each product will sell in the coming weeks."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, RetailRules

SMOOTHING = (0.05, 0.1, 0.2, 0.35, 0.6)
YEAR = 52

# Of errors with a double-exponential distribution, a tenth exceeds their mean size this many times, upwards.
TENTH = math.log(5)


def weekly_units(classified: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """(StockCode, week, units, last_day): units sold per product in weeks counted back from the last day of sales.

    Week 0 ends on the last day, week 1 seven days before, so every week is whole.
    """
    sold = classified.where((F.col("TransactionType") == rules.sale) & F.col("StockCode").isNotNull() & F.col("InvoiceDate").isNotNull()) \
        .groupBy("StockCode", F.col("InvoiceDate").cast("date").alias("day")).agg(F.sum("Quantity").alias("units"))
    last = sold.agg(F.max("day").alias("last_day"))
    week = F.floor(F.date_diff("last_day", "day") / 7).cast("int")
    return sold.crossJoin(F.broadcast(last)).groupBy("StockCode", week.alias("week"), "last_day").agg(F.sum("units").alias("units"))


def season(weekly: DataFrame, ahead: int) -> DataFrame:
    """(week, lift) for past weeks and, as negative weeks, ``ahead`` coming ones: the log of all products' typical sales.

    A typical sale is the mean of logs over the products sold in a week, times
    how many there were, so a single huge order hardly counts.  A coming week
    takes the value of a year before, if the history goes back that far, else
    that of the latest four weeks.
    """
    past = weekly.groupBy("week").agg((F.avg(F.log1p("units")) + F.log(F.count(F.lit(1)))).alias("lift"))
    recent = past.where("week < 4").agg(F.avg("lift").alias("recent"))
    coming = weekly.sparkSession.range(1, ahead + 1).select((-F.col("id")).cast("int").alias("week"))
    a_year_ago = past.select((F.col("week") - YEAR).alias("week"), "lift")
    return past.unionByName(coming.join(a_year_ago, "week", "left").crossJoin(F.broadcast(recent))
                            .select("week", F.coalesce("lift", "recent").alias("lift")))


def _smooth(series: Column, weight: float) -> Column:
    """(error, level) after exponential smoothing: how far values lay from the level before them on average, and the last level."""
    start = F.struct(F.lit(0.0).alias("error"), series[0].alias("level"))
    step = lambda s, x: F.struct((s["error"] + F.abs(x - s["level"])).alias("error"),
                                 (s["level"] + F.lit(weight) * (x - s["level"])).alias("level"))
    return F.aggregate(series, start, step, lambda s: F.struct((s["error"] / F.greatest(F.size(series) - 1, F.lit(1))).alias("error"),
                                                               s["level"].alias("level")))


def forecast_units(weekly: DataFrame, ahead: int = 4) -> DataFrame:
    """(StockCode, week_start, units, high) for each product and coming week.

    ``units`` is the typical demand, which a rare huge order hardly moves, and
    ``high`` a stock that about nine weeks in ten don't exceed.

    A product's weekly units, taken as logs and without the season that all
    products share, are smoothed from its first sale on.  Each product uses the
    smoothing that would have forecast its own past best.  A series has one
    value per week, so it stays small however much is sold.
    """
    lifts = season(weekly, ahead)
    seasons = lifts.agg(F.map_from_entries(F.collect_list(F.struct("week", "lift"))).alias("lifts"))
    sold = weekly.groupBy("StockCode", "last_day").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("sold"), F.max("week").alias("first"))
    log_units = F.transform(F.sequence("first", F.lit(0)), lambda w: F.log1p(F.coalesce(F.col("sold")[w], F.lit(0)))
                            - F.coalesce(F.col("lifts")[w], F.lit(0.0)))
    fitted = sold.crossJoin(F.broadcast(seasons)).withColumn("series", log_units)
    best = reduce(lambda a, b: F.least(a, b), [_smooth(F.col("series"), w) for w in SMOOTHING])
    coming = F.explode(F.sequence(F.lit(1), F.lit(ahead))).alias("ahead")
    logs = F.col("best.level") + F.col("lifts")[-F.col("ahead")]
    return fitted.withColumn("best", best).select("StockCode", "last_day", "best", "lifts", coming).select(
        "StockCode", F.date_add("last_day", (F.col("ahead") - 1) * 7 + 1).alias("week_start"),
        F.greatest(F.lit(0.0), F.expm1(logs)).alias("units"),
        F.greatest(F.lit(0.0), F.expm1(logs + F.col("best.error") * TENTH)).alias("high"))
