"""Cancelled lines and the sales they take back, and stock written off."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, RetailRules
from tillroll.functions.predicates import is_fee_code, is_reversal, transaction_type
from tillroll.operators.layer_sql import LAYER_LINES_SQL

MATCHES = "line_no long, sale_line_no long, sale_invoice string, sale_quantity long"


def _latest_large_enough(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The latest sale of enough units for each cancellation, over lines sorted by customer, product and time.

    A later sale of as many units makes an earlier one useless, so the sales
    still in question fall in size from first to last, and bisection finds the
    latest one that is large enough.
    """
    schema = pa.schema([("line_no", pa.int64()), ("sale_line_no", pa.int64()), ("sale_invoice", pa.string()),
                        ("sale_quantity", pa.int64())])
    group, sizes, sales = None, [], []
    for batch in batches:
        found = []
        for customer, code, cancelled, line, invoice, quantity in zip(*(batch[c].to_pylist() for c in (
                "CustomerID", "StockCode", "cancelled", "line_no", "InvoiceNo", "Quantity"))):
            if (customer, code) != group:
                group, sizes, sales = (customer, code), [], []
            if cancelled:
                at = bisect_right(sizes, quantity)
                found.append((line, *(sales[at - 1] if at else (None, None, None))))
                continue
            while sizes and sizes[-1] >= -quantity:
                sizes.pop()
                sales.pop()
            sizes.append(-quantity)
            sales.append((line, invoice, quantity))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)


def cancellation_matches(classified: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Each cancelled line with the latest earlier sale of the same product to the same customer that covers it.

    Lines are spread by customer and product, so a busy customer's lines lie in
    many tasks; products that the customer never cancelled stay out.  The search
    streams through sorted lines and keeps only sales that can still match.
    """
    cancelled = classified.where((F.col("TransactionType") == rules.cancellation) & (F.col("Quantity") < 0))
    known = (F.col("CustomerID") != rules.missing_customer_text) & F.col("InvoiceDate").isNotNull() & F.col("StockCode").isNotNull()
    columns = ["CustomerID", "StockCode", "InvoiceDate", "line_no", "InvoiceNo", "Quantity"]
    keys = cancelled.where(known).select("CustomerID", "StockCode").distinct()
    sales = classified.where((F.col("TransactionType") == rules.sale) & F.col("InvoiceDate").isNotNull()) \
        .join(keys, ["CustomerID", "StockCode"], "left_semi")
    lines = sales.select(*columns, F.lit(False).alias("cancelled")) \
        .unionByName(cancelled.where(known).select(*columns, F.lit(True).alias("cancelled")))
    ordered = lines.repartition("CustomerID", "StockCode") \
        .sortWithinPartitions("CustomerID", "StockCode", "InvoiceDate", "cancelled", "line_no")
    matches = ordered.mapInArrow(_latest_large_enough, MATCHES)
    return cancelled.join(matches, "line_no", "left").select(
        "line_no", "InvoiceNo", "StockCode", "CustomerID", (-F.col("Quantity")).alias("units_cancelled"), "sale_line_no",
        "sale_invoice", "sale_quantity")


def stock_write_offs(silver: DataFrame, prices: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """(StockCode, write_offs, units_lost, value_lost): stock lost per product, at the price it was selling for.

    ``prices`` is a price history (StockCode, valid_from, UnitPrice).  Losses
    before a product's first price, or without a readable day, take that first
    price.  Losses are summed by day before they meet the prices.
    """
    lost = silver.where(transaction_type(rules).isNull() & ~is_reversal(rules=rules) & ~is_fee_code(rules=rules)
                        & (F.col("Quantity") < 0) & F.col("StockCode").isNotNull())
    daily = lost.groupBy("StockCode", F.col("InvoiceDate").cast("date").alias("day")) \
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(-F.col("Quantity")).alias("units"))
    in_force = F.when(F.col("valid_from") <= F.col("day"), F.col("valid_from"))
    priced = daily.join(prices.select("StockCode", "valid_from", "UnitPrice"), "StockCode", "left") \
        .groupBy("StockCode", "day", "lines", "units") \
        .agg(F.coalesce(F.max_by("UnitPrice", in_force), F.min_by("UnitPrice", "valid_from")).alias("price"))
    return priced.groupBy("StockCode").agg(F.sum("lines").alias("write_offs"), F.sum("units").alias("units_lost"),
                                           F.sum(F.col("units") * F.col("price")).alias("value_lost"))


# ---------------------------------------------------------------- check SQL
# The same results restated as SQL over the raw tables (see layer_sql).

CANCELLATION_MATCHES_SQL = LAYER_LINES_SQL + """
, cancelled AS (SELECT * FROM classified_lines WHERE TransactionType = 'Cancellation' AND Quantity < 0),
candidates AS (
  SELECT c.line_no, s.line_no AS sale_line_no, s.InvoiceNo AS sale_invoice, s.Quantity AS sale_quantity,
         row_number() OVER (PARTITION BY c.line_no ORDER BY s.InvoiceDate DESC, s.line_no DESC) AS place
  FROM cancelled c JOIN sale_lines s
    ON s.CustomerID = c.CustomerID AND s.StockCode = c.StockCode AND s.InvoiceDate <= c.InvoiceDate AND s.Quantity >= -c.Quantity
  WHERE c.CustomerID NOT IN ('nan', 'Unknown'))
SELECT c.line_no, c.InvoiceNo, c.StockCode, c.CustomerID, -c.Quantity AS units_cancelled, m.sale_line_no, m.sale_invoice, m.sale_quantity
FROM cancelled c LEFT JOIN candidates m ON m.line_no = c.line_no AND m.place = 1
"""

STOCK_WRITE_OFFS_SQL = LAYER_LINES_SQL + """
, charged AS (SELECT StockCode, InvoiceDate::DATE AS day, UnitPrice, count(*) AS n FROM sale_lines WHERE InvoiceDate IS NOT NULL GROUP BY ALL),
usual AS (SELECT * FROM charged QUALIFY row_number() OVER (PARTITION BY StockCode, day ORDER BY n DESC, UnitPrice) = 1),
lost AS (SELECT line_no, StockCode, InvoiceDate::DATE AS day, -Quantity AS units FROM typed_lines
         WHERE TransactionType IS NULL AND NOT is_rev AND NOT is_fee AND Quantity < 0 AND StockCode IS NOT NULL),
priced AS (
  SELECT l.line_no, any_value(l.StockCode) AS StockCode, any_value(l.units) AS units,
         COALESCE(arg_max(u.UnitPrice, u.day) FILTER (WHERE u.day <= l.day), arg_min(u.UnitPrice, u.day)) AS price
  FROM lost l LEFT JOIN usual u ON l.StockCode = u.StockCode GROUP BY l.line_no)
SELECT StockCode, count(*) AS write_offs, sum(units) AS units_lost, sum(units * price) AS value_lost FROM priced GROUP BY StockCode
"""
