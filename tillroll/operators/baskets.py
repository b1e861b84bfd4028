"""Market-basket analytics over sales invoices: pairs, frequent itemsets, product clusters.

A basket is one sales invoice and its items are its distinct stock codes.
Pair counting prunes first: a pair can only reach the support threshold when
both of its items do, so only frequent items enter the self-join on the
invoice, and the pair counts are combined map-side.  An invoice with very many
lines is one skewed join key; adaptive execution splits such partitions.
Frequent itemsets of any size are counted level by level over the baskets'
frequent items.  Product clusters are connected components of the frequent-pair
graph, however long its chains are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, RetailRules
from tillroll.operators.graph import connected_components
from tillroll.operators.layer_sql import LAYER_LINES_SQL
from tillroll.operators.patterns import count_sets, frequent_patterns, longer_sets
from tillroll.sources.tables import measured


def basket_items(classified: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Distinct (InvoiceNo, StockCode) of sales lines."""
    return (classified.where(F.col("TransactionType") == rules.sale)
            .select("InvoiceNo", "StockCode").where(F.col("StockCode").isNotNull()).distinct())


def pair_threshold(baskets: DataFrame, share: float = 0.001, floor: int = 2) -> DataFrame:
    """One row: B = number of baskets and s = max(floor, ceil(share * B))."""
    b = baskets.agg(F.count_distinct("InvoiceNo").alias("B"))
    return b.select("B", F.greatest(F.lit(floor), F.ceil(F.col("B") * F.lit(share))).cast("long").alias("s"))


def product_pair_counts(classified: DataFrame, share: float = 0.001, floor: int = 2,
                        rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Unordered pairs of codes on at least s sales invoices, with support and item baskets."""
    return frequent_pairs(measured(basket_items(classified, rules)), share, floor)


def frequent_pairs(items: DataFrame, share: float = 0.001, floor: int = 2) -> DataFrame:
    """``product_pair_counts`` from stored basket items, which are read several times."""
    thr = F.broadcast(pair_threshold(items, share, floor))
    item_counts = items.groupBy("StockCode").agg(F.count(F.lit(1)).alias("_baskets"))
    frequent = item_counts.crossJoin(thr).where(F.col("_baskets") >= F.col("s")).select("StockCode", "_baskets")
    kept = items.join(frequent.select("StockCode"), "StockCode", "left_semi")
    a = kept.select("InvoiceNo", F.col("StockCode").alias("item_a"))
    b = kept.select("InvoiceNo", F.col("StockCode").alias("item_b"))
    pairs = (a.join(b, "InvoiceNo").where(F.col("item_a") < F.col("item_b"))
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets")))
    fa = frequent.select(F.col("StockCode").alias("item_a"), F.col("_baskets").alias("a_baskets"))
    fb = frequent.select(F.col("StockCode").alias("item_b"), F.col("_baskets").alias("b_baskets"))
    return (pairs.crossJoin(thr).where(F.col("baskets") >= F.col("s"))
            .join(fa, "item_a").join(fb, "item_b")
            .select("item_a", "item_b", "baskets", (F.col("baskets") / F.col("B")).alias("support"),
                    "a_baskets", "b_baskets"))


def frequent_itemsets(classified: DataFrame, min_support: float = 0.02, floor: int = 5,
                      rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Item sets of any size on at least max(floor, ceil(min_support * B)) sales invoices."""
    spark = classified.sparkSession
    items = measured(basket_items(classified, rules))
    need = max(floor, math.ceil(min_support * items.select("InvoiceNo").distinct().count()))
    single = items.groupBy("StockCode").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= need).orderBy("StockCode").collect()
    codes = [r.StockCode for r in single]
    numbers = spark.createDataFrame(list(zip(codes, range(len(codes)))), "StockCode string, item int")
    baskets = measured(items.join(F.broadcast(numbers), "StockCode").groupBy("InvoiceNo").agg(F.collect_list("item").alias("items")).select("items"))
    found = frequent_patterns(baskets, [r.n for r in single], need, longer_sets, count_sets)
    return spark.createDataFrame([([codes[i] for i in s], len(s), n) for s, n in found.items()], "items array<string>, size int, baskets long")


def copurchase_components(classified: DataFrame, share: float = 0.001, floor: int = 2,
                          rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Each sold code with the smallest code of its connected component in the frequent-pair graph."""
    items = measured(basket_items(classified, rules))
    nodes = items.select("StockCode").distinct()
    pairs = frequent_pairs(items, share, floor).select("item_a", "item_b")
    found = connected_components(pairs, "item_a", "item_b").withColumnRenamed("node", "StockCode")
    labels = nodes.join(found, "StockCode", "left").select("StockCode", F.coalesce("component", "StockCode").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("StockCode", "component", "component_size")


# ---------------------------------------------------------------- check SQL
# The same result restated as SQL over the raw tables (see layer_sql): a plain
# self-join of all basket items, without the pruning.

PRODUCT_PAIR_COUNTS_SQL = LAYER_LINES_SQL + """
, items AS (SELECT DISTINCT InvoiceNo, StockCode FROM sale_lines WHERE StockCode IS NOT NULL),
thr AS (SELECT count(DISTINCT InvoiceNo) AS B,
               greatest(2, CAST(ceil(count(DISTINCT InvoiceNo) * 0.001) AS BIGINT)) AS s FROM items),
ic AS (SELECT StockCode, count(*) AS n FROM items GROUP BY StockCode),
pairs AS (SELECT a.StockCode AS item_a, b.StockCode AS item_b, count(*) AS baskets
          FROM items a JOIN items b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode GROUP BY 1, 2)
SELECT p.item_a, p.item_b, p.baskets, p.baskets / thr.B AS support, ia.n AS a_baskets, ib.n AS b_baskets
FROM pairs p CROSS JOIN thr JOIN ic ia ON p.item_a = ia.StockCode JOIN ic ib ON p.item_b = ib.StockCode
WHERE p.baskets >= thr.s
"""
