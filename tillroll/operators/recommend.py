"""Product recommendations from what all customers buy."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.config import DEFAULT_RULES, RetailRules
from tillroll.operators.star import numbered_by_first_line
from tillroll.sources.tables import measured


def purchases(classified: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """(CustomerID, StockCode, invoices, first_line) for every product that a named customer bought."""
    sold = classified.where((F.col("TransactionType") == rules.sale) & (F.col("CustomerID") != rules.unknown_customer)
                            & F.col("StockCode").isNotNull())
    return sold.groupBy("CustomerID", "StockCode").agg(F.count_distinct("InvoiceNo").alias("invoices"),
                                                       F.min("line_no").alias("line_no"))


def recommend(bought: DataFrame, k: int = 10, rank: int = 16, seed: int = 7) -> DataFrame:
    """The ``k`` products of highest score that each customer hasn't bought: (CustomerID, place, StockCode, score).

    ``bought`` is a result of ``purchases``.  Matrix factorisation on implicit
    feedback learns a vector of tastes for each customer and product; a product
    bought on more invoices weighs more.

    The model's best products include those bought already, and some customers
    have bought thousands.  Customers are therefore scored in tiers by the
    number of their products, each asking for enough to leave ``k`` new ones.
    """
    bought = measured(bought)
    customers = measured(numbered_by_first_line(bought, "CustomerID", "customer", bounded=False))
    products = measured(numbered_by_first_line(bought, "StockCode", "product", bounded=False))
    known = measured(bought.join(customers, "CustomerID").join(products, "StockCode").select(
        F.col("customer").cast("int").alias("customer"), F.col("product").cast("int").alias("product"),
        F.log1p("invoices").cast("float").alias("weight")))
    if known.isEmpty():
        return customers.select("CustomerID", F.lit(0).alias("place"), F.lit("").alias("StockCode"), F.lit(0.0).alias("score"))
    model = ALS(rank=rank, maxIter=8, regParam=0.3, alpha=1.0, implicitPrefs=True, seed=seed, userCol="customer",
                itemCol="product", ratingCol="weight").fit(known)
    sizes = measured(known.groupBy("customer").agg(F.floor(F.log2(F.count(F.lit(1)))).cast("int").alias("tier")))
    tiers = [r.tier for r in sizes.select("tier").distinct().collect()]
    scored = reduce(DataFrame.unionByName, [
        model.recommendForUserSubset(sizes.where(F.col("tier") == tier), k + 2 ** (tier + 1)) for tier in sorted(tiers)])
    each = scored.select("customer", F.explode("recommendations").alias("r")).select("customer", "r.product", "r.rating")
    place = F.row_number().over(Window.partitionBy("customer").orderBy(F.desc("rating"), "product"))
    best = each.join(known, ["customer", "product"], "left_anti").withColumn("place", place).where(F.col("place") <= k)
    return best.join(customers, "customer").join(products, "product") \
        .select("CustomerID", "place", "StockCode", F.col("rating").cast("double").alias("score"))
