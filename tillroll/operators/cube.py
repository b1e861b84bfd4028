"""Sales for every mix of month, country and product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.config import DEFAULT_RULES, RetailRules
from tillroll.operators.layer_sql import LAYER_LINES_SQL
from tillroll.operators.star import attach_date

DIMENSIONS = ["month", "Country", "StockCode"]

# Every subset of the dimensions but the full one begins one of these orders, so three sorts serve all of them.
_ORDERS = {("StockCode", "Country", "month"): (0, 1, 2), ("month", "StockCode", "Country"): (1, 2), ("Country", "month", "StockCode"): (1, 2)}


def _level(dimensions: tuple[str, ...]) -> str:
    return "+".join(d for d in DIMENSIONS if d in dimensions) or "all"


def sales_cube(facts: DataFrame, dates: DataFrame, countries: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Orders, customers, units and gross sales per subset of the dimensions and combination of their values.

    ``level`` names the subset, so a missing value, which is null like a
    dimension left out, can be told from a total.  Distinct orders and customers
    don't add up.  So at each level an order counts only where it first shows a
    combination of that level's values, and these counts do add up.  The lines
    are shuffled once, and only their sums per full combination form the cube.
    """
    sold = attach_date(facts.where(F.col("TransactionType") == rules.sale), dates).join(countries, "CountryID", "left")
    named = F.when(F.col("CustomerID") != rules.unknown_customer, F.col("CustomerID"))
    both = F.array(F.struct(F.lit("orders").alias("kind"), F.col("InvoiceNo").alias("who"), F.col("Quantity").alias("units"),
                            F.col("total_value").alias("gross")),
                   F.struct(F.lit("customers").alias("kind"), named.alias("who"), F.lit(None).cast("long").alias("units"),
                            F.lit(None).cast("double").alias("gross")))
    seen = sold.select(F.trunc(F.col("InvoiceDate").cast("date"), "MM").alias("month"), "Country", "StockCode", F.inline(both)) \
        .where((F.col("kind") == "orders") | F.col("who").isNotNull()).repartition("who", "kind") \
        .groupBy("who", "kind", *DIMENSIONS).agg(F.sum("units").alias("units"), F.sum("gross").alias("gross"))
    firsts = {_level(tuple(DIMENSIONS)): F.lit(True)}
    for order, sizes in _ORDERS.items():
        for size in sizes:
            place = F.row_number().over(Window.partitionBy("who", "kind", *order[:size]).orderBy(*order[size:]))
            seen = seen.withColumn(f"_{_level(order[:size])}", place == 1)
            firsts[_level(order[:size])] = F.col(f"`_{_level(order[:size])}`")
    counts = {f"{kind} {level}": F.count_if((F.col("kind") == kind) & F.col("who").isNotNull() & first)
              for kind in ("orders", "customers") for level, first in firsts.items()}
    sums = seen.groupBy(*DIMENSIONS).agg(F.sum("units").alias("units"), F.sum("gross").alias("gross"), *[n.alias(c) for c, n in counts.items()])
    level = F.concat_ws("+", *[F.when(F.grouping(d) == 0, d) for d in DIMENSIONS])
    cube = sums.cube(*DIMENSIONS).agg(F.when(level == "", "all").otherwise(level).alias("level"), F.sum("units").alias("units"),
                                      F.sum("gross").alias("gross"), *[F.sum(f"`{c}`").alias(c) for c in counts])
    own = [F.coalesce(*[F.when(F.col("level") == name, F.col(f"`{kind} {name}`")) for name in firsts]).alias(kind)
           for kind in ("orders", "customers")]
    return cube.where(F.col("units").isNotNull()).select("level", *DIMENSIONS, *own, "units", "gross")


# ---------------------------------------------------------------- check SQL
# The same result restated as SQL over the raw tables (see layer_sql).

SALES_CUBE_SQL = LAYER_LINES_SQL + """
, sold AS (SELECT date_trunc('month', InvoiceDate)::DATE AS month, * FROM sale_lines)
SELECT CASE WHEN GROUPING(month) + GROUPING(Country) + GROUPING(StockCode) = 3 THEN 'all' ELSE
         concat_ws('+', CASE WHEN GROUPING(month) = 0 THEN 'month' END, CASE WHEN GROUPING(Country) = 0 THEN 'Country' END,
                   CASE WHEN GROUPING(StockCode) = 0 THEN 'StockCode' END) END AS level,
       month, Country, StockCode, count(DISTINCT InvoiceNo) AS orders,
       count(DISTINCT CustomerID) FILTER (WHERE CustomerID <> 'Unknown') AS customers, sum(Quantity) AS units, sum(total_value) AS gross
FROM sold GROUP BY CUBE (month, Country, StockCode) HAVING count(*) > 0
"""
