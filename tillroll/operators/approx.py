"""Bounded-memory estimates for very large inputs.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx``
(Greenwald-Khanna summaries) merge fixed-size sketches across partitions, so
their memory does not grow with the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, RetailRules
from tillroll.operators.layer_sql import LAYER_LINES_SQL

# Relative standard deviation of the distinct-count sketch (error bound target 5%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most N / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_country(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers and exact line count per country (known customers only)."""
    return lines.where(F.col("CustomerID").isNotNull()).groupBy("Country").agg(
        F.approx_count_distinct("CustomerID", rsd).cast("double").alias("approx_customers"),
        F.count(F.lit(1)).alias("exact_lines"),
    )


def approx_quantity_fences(lines: DataFrame, k: float = DEFAULT_RULES.iqr_k,
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Fences from approximate quartiles, with the exact outlier count for those fences."""
    q = lines.agg(F.percentile_approx(F.col("Quantity").cast("double"), [0.25, 0.75], accuracy).alias("_q"))
    fences = q.select(F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3")).select(
        "q1", "q3", (F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
        (F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))).alias("upper_fence"))
    v = F.col("Quantity")
    counts = lines.select("Quantity").crossJoin(F.broadcast(fences)).agg(
        F.count_if((v < F.col("lower_fence")) | (v > F.col("upper_fence"))).alias("outliers"))
    return fences.crossJoin(counts)


def approx_top_products(classified: DataFrame, k: int = 20, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """The k stock codes with the most sales lines.

    Line counts per code are a hash aggregate with map-side combining, one pass
    over the lines whose shuffle carries one row per code and partition, so
    the counts are exact at the cost of an estimate.
    """
    counts = classified.where(F.col("TransactionType") == rules.sale).groupBy("StockCode") \
        .agg(F.count(F.lit(1)).alias("est_lines"))
    return counts.orderBy(F.col("est_lines").desc(), F.col("StockCode").asc()).limit(k)


# ---------------------------------------------------------------- check SQL
# Exact line counts per code restated as SQL (see layer_sql).

APPROX_TOP_PRODUCTS_SQL = LAYER_LINES_SQL + """
SELECT StockCode, count(*) AS est_lines FROM sale_lines GROUP BY StockCode
ORDER BY est_lines DESC, StockCode LIMIT 20
"""
