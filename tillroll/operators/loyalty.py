"""Whether customers buy again, and what they buy next."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, RetailRules
from tillroll.operators.patterns import DAYS, count_sequences, frequent_patterns, longer_sequences
from tillroll.sources.tables import measured

HABITS = ["silence", "age", "visits", "recent", "rhythm"]


def habits(visits: DataFrame, at: Column, days: int) -> DataFrame:
    """What ``visits`` (CustomerID, time) up to ``at`` say about each customer, in logs."""
    past = visits.where(F.col("time") <= at)
    since = lambda t: F.greatest(F.timestamp_diff("HOUR", t, at) / 24.0, F.lit(0.0))
    found = past.groupBy("CustomerID").agg(
        since(F.max("time")).alias("last"), since(F.min("time")).alias("first"), F.count_distinct(F.col("time").cast("date")).alias("n"),
        F.count_distinct(F.when(since(F.col("time")) < days, F.col("time").cast("date"))).alias("lately"))
    # Silence weighs more for a customer who used to come often.
    pace = (F.col("first") - F.col("last") + 1) / F.col("n")
    return found.select("CustomerID", F.log1p("last").alias("silence"), F.log1p("first").alias("age"), F.log("n").alias("visits"),
                        F.log1p("lately").alias("recent"), F.log((F.col("last") + 1) / pace).alias("rhythm"))


def _chances(known: DataFrame, bought: DataFrame, asked: DataFrame, name: str) -> DataFrame:
    """(CustomerID, name): chances for the customers in ``asked``, learned from who of ``known`` is in ``bought``."""
    features = VectorAssembler(inputCols=HABITS, outputCol="features")
    labelled = known.join(bought.withColumn("label", F.lit(1.0)), "CustomerID", "left").fillna(0.0, ["label"])
    seen = labelled.agg(F.count(F.lit(1)), F.sum("label")).first()
    n, yes = seen[0], seen[1] or 0.0
    if n < 50 or yes in (0, n):
        return asked.select("CustomerID", F.lit((yes + 1) / (n + 2)).alias(name))
    model = LogisticRegression(regParam=0.01).fit(features.transform(labelled))
    # The model itself can't be sent to tasks once the session has observed a write: its training summary holds the session.
    logit = reduce(lambda total, part: total + part, [F.lit(float(w)) * F.col(c) for c, w in zip(HABITS, model.coefficients)], F.lit(model.intercept))
    return asked.select("CustomerID", (1 / (1 + F.exp(-logit))).alias(name))


def repurchase_chance(classified: DataFrame, days: int = 90, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """(CustomerID, chance, test_chance, bought) for each named customer.

    ``chance`` is the probability of a purchase within ``days`` after the last
    sale.  It is learned from what customers' habits one period earlier said
    about that period.  ``test_chance`` is the same forecast made one period
    ago, from the sales up to then, and ``bought`` tells what happened.
    """
    sold = classified.where((F.col("TransactionType") == rules.sale) & F.col("InvoiceDate").isNotNull())
    end = sold.agg(F.max("InvoiceDate")).first()[0]
    visits = measured(sold.where(F.col("CustomerID") != rules.unknown_customer).select("CustomerID", F.col("InvoiceDate").alias("time")).distinct())
    at = [F.lit(None if end is None else end.isoformat(sep=" ")).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days * ago)) for ago in range(3)]
    state = [habits(visits, t, days) for t in at]
    buyers = [visits.where((F.col("time") > old) & (F.col("time") <= new)).select("CustomerID").distinct() for new, old in zip(at, at[1:])]
    now = _chances(state[1], buyers[0], state[0], "chance")
    then = _chances(state[2], buyers[1], state[1], "test_chance")
    happened = buyers[0].withColumn("_came", F.lit(True))
    return now.join(then, "CustomerID", "left").join(happened, "CustomerID", "left").select(
        "CustomerID", "chance", "test_chance",
        F.when(F.col("test_chance").isNotNull(), F.coalesce("_came", F.lit(False))).alias("bought"))


def purchase_sequences(classified: DataFrame, min_support: float = 0.1, min_customers: int = 10,
                       rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """(items, size, customers, next_rate): products that many customers buy in this order on later days.

    Sequences grow by one item at a time.  For each customer only the earliest
    day on which a sequence can be complete matters.
    """
    spark = classified.sparkSession
    bought = measured(classified.where(
        (F.col("TransactionType") == rules.sale) & (F.col("CustomerID") != rules.unknown_customer) & F.col("StockCode").isNotNull()
        & F.col("InvoiceDate").isNotNull()).select("CustomerID", "StockCode", F.col("InvoiceDate").cast("date").alias("day")).distinct())
    everyone = bought.select("CustomerID").distinct().count()
    least = max(float(min_customers), min_support * everyone)
    single = bought.select("CustomerID", "StockCode").distinct().groupBy("StockCode").agg(F.count(F.lit(1)).alias("n")) \
        .where(F.col("n") >= least).orderBy("StockCode").collect()
    codes = [r.StockCode for r in single]
    numbers = spark.createDataFrame(list(zip(codes, range(len(codes)))), "StockCode string, item long")
    when = F.col("item") * DAYS + F.unix_date("day") + DAYS // 2
    histories = measured(bought.join(F.broadcast(numbers), "StockCode").groupBy("CustomerID").agg(F.collect_list(when).alias("bought")).select("bought"))
    found = frequent_patterns(histories, [r.n for r in single], least, longer_sequences, count_sequences)
    before = found | {(): everyone}
    return spark.createDataFrame([([codes[i] for i in s], len(s), n, n / before[s[:-1]]) for s, n in found.items()],
                                 "items array<string>, size int, customers long, next_rate double")
