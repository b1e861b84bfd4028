"""Customer and sales analytics over the classified fact lines.

All inputs are ``classified_lines`` frames (type, customer text, parsed time,
line value).  Per-customer and per-product measures are hash aggregates with
map-side combining; distinct counts plan as two-level aggregates keyed by
(group, value), so the busiest customer or the guest key 'Unknown' never
gathers its raw lines in one task.  Picks of one row per group run after the
aggregate, over at most one row per (customer, product).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.config import DEFAULT_RULES, RetailRules
from tillroll.functions.dates import weekday_name, whole_days_between
from tillroll.functions.money import exact_line_value
from tillroll.operators.layer_sql import LAYER_LINES_SQL


def _is(type_name: str) -> Column:
    return F.col("TransactionType") == F.lit(type_name)


def sales(classified: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    return classified.where(_is(rules.sale))


def _sum_if(cond: Column, col: str) -> Column:
    return F.sum(F.when(cond, F.col(col)))


def rfm(classified: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Recency (whole days to the latest sale overall), frequency and monetary value per customer.

    Monetary is summed exactly as a decimal and returned as a double, so it is
    the same value however the partitions are combined (segments join on it).
    """
    s = sales(classified, rules)
    latest = s.agg(F.max("InvoiceDate").alias("_latest"))
    per = s.groupBy("CustomerID").agg(
        F.max("InvoiceDate").alias("_last"),
        F.count_distinct("InvoiceNo").alias("Frequency"),
        F.sum(exact_line_value(rules=rules)).cast("double").alias("Monetary"),
    )
    return per.crossJoin(F.broadcast(latest)).select(
        "CustomerID",
        whole_days_between(F.col("_last"), F.col("_latest")).alias("Recency"),
        "Frequency", "Monetary",
    )


def customer_product_measures(classified: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """(CustomerID, StockCode, UnitsSold, Transactions) over sales."""
    return sales(classified, rules).groupBy("CustomerID", "StockCode").agg(
        F.sum("Quantity").alias("UnitsSold"),
        F.count_distinct("InvoiceNo").alias("Transactions"),
    )


def _top_by(measures: DataFrame, measure: str) -> DataFrame:
    w = Window.partitionBy("CustomerID").orderBy(F.col(measure).desc(), F.col("StockCode").asc())
    return (measures.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
            .select("CustomerID", "StockCode", measure))


def top_product_by_units(classified: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Each customer's product with the most units; ties to the smallest code."""
    return _top_by(customer_product_measures(classified, rules), "UnitsSold")


def top_product_by_invoices(classified: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Each customer's product on the most invoices; ties to the smallest code."""
    return _top_by(customer_product_measures(classified, rules), "Transactions")


def most_purchased_products(classified: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Customers whose favourite by units is also their favourite by invoices.

    The two favourites agree exactly when one (customer, product) row ranks
    first in both orders, so both ranks are taken over one partitioning by
    customer and no join is needed.
    """
    m = customer_product_measures(classified, rules)
    by_units = Window.partitionBy("CustomerID").orderBy(F.col("UnitsSold").desc(), F.col("StockCode").asc())
    by_invoices = Window.partitionBy("CustomerID").orderBy(F.col("Transactions").desc(), F.col("StockCode").asc())
    ranked = m.withColumns({"_ru": F.row_number().over(by_units), "_ri": F.row_number().over(by_invoices)})
    return ranked.where((F.col("_ru") == 1) & (F.col("_ri") == 1)) \
        .select("CustomerID", "StockCode", "UnitsSold", "Transactions")


def sales_totals(classified: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """One row of gross, cancelled, fee and net value, orders and units."""
    t = classified.agg(
        F.coalesce(_sum_if(_is(rules.sale), "total_value"), F.lit(0.0)).alias("gross"),
        F.coalesce(_sum_if(_is(rules.cancellation), "total_value"), F.lit(0.0)).alias("cancelled"),
        F.coalesce(_sum_if(_is(rules.fee), "total_value"), F.lit(0.0)).alias("fees"),
        F.count_distinct(F.when(_is(rules.sale), F.col("InvoiceNo"))).alias("orders"),
        F.coalesce(_sum_if(_is(rules.sale), "Quantity"), F.lit(0)).alias("units"),
    )
    return t.withColumn("net", F.col("gross") + F.col("cancelled") - F.col("fees"))


def kpi_metrics(classified: DataFrame, customers: DataFrame, products: DataFrame,
                rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """The six headline KPIs as (Metrics, Value) rows."""
    t = sales_totals(classified, rules)
    n_cust = customers.agg(F.count(F.lit(1)).alias("customers"))
    n_prod = products.agg(F.count(F.lit(1)).alias("products"))
    wide = t.crossJoin(n_cust).crossJoin(n_prod).select(
        F.col("gross").cast("double").alias("Gross Sales"),
        F.col("net").cast("double").alias("Net Sales"),
        F.col("orders").cast("double").alias("Total Orders"),
        F.col("customers").cast("double").alias("Distinct Customers"),
        F.col("products").cast("double").alias("Distinct Products"),
        F.col("units").cast("double").alias("Product Units Sold"),
    )
    return wide.unpivot([], wide.columns, "Metrics", "Value")


def transaction_type_totals(classified: DataFrame) -> DataFrame:
    """Lines, units, value, invoices and customers per transaction type."""
    return classified.groupBy("TransactionType").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Quantity").alias("units"),
        F.sum("total_value").alias("value"),
        F.count_distinct("InvoiceNo").alias("invoices"),
        F.count_distinct("CustomerID").alias("customers"),
    )


def load_total(facts: DataFrame) -> DataFrame:
    """Sum of total_value over the whole fact table (fees added); null when empty."""
    return facts.agg(F.sum("total_value").alias("total_vendas"))


def _gross_net_orders(rules: RetailRules) -> list[Column]:
    sale, canc, fee = _is(rules.sale), _is(rules.cancellation), _is(rules.fee)
    return [
        F.coalesce(_sum_if(sale, "total_value"), F.lit(0.0)).alias("gross"),
        F.coalesce(_sum_if(canc, "total_value"), F.lit(0.0)).alias("cancelled"),
        F.coalesce(_sum_if(fee, "total_value"), F.lit(0.0)).alias("fees"),
        F.count_distinct(F.when(sale, F.col("InvoiceNo"))).alias("orders"),
        F.count_distinct(F.when(sale & (F.col("CustomerID") != rules.unknown_customer),
                                F.col("CustomerID"))).alias("customers"),
    ]


def country_sales_summary(classified: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Gross, cancelled, fee and net value, orders and named customers per country."""
    g = classified.groupBy("Country").agg(*_gross_net_orders(rules))
    return g.select("Country", "gross", "cancelled", "fees",
                    (F.col("gross") + F.col("cancelled") - F.col("fees")).alias("net"),
                    "orders", "customers")


def monthly_kpis(classified: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Gross, net, orders, units and named customers per calendar month."""
    timed = classified.where(F.col("InvoiceDate").isNotNull()) \
        .withColumn("month", F.trunc(F.to_date("InvoiceDate"), "month"))
    g = timed.groupBy("month").agg(
        *_gross_net_orders(rules),
        F.coalesce(_sum_if(_is(rules.sale), "Quantity"), F.lit(0)).alias("units"),
    )
    return g.select("month", "gross", (F.col("gross") + F.col("cancelled") - F.col("fees")).alias("net"),
                    "orders", F.col("units").cast("long").alias("units"), "customers")


def product_return_rates(classified: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Units sold, units cancelled and the cancelled share per product with sales."""
    g = classified.groupBy("StockCode").agg(
        F.count_if(_is(rules.sale)).alias("_sale_rows"),
        _sum_if(_is(rules.sale), "Quantity").alias("units_sold"),
        F.coalesce(-_sum_if(_is(rules.cancellation), "Quantity"), F.lit(0)).alias("units_cancelled"),
    )
    return g.where(F.col("_sale_rows") > 0).select(
        "StockCode", "units_sold", F.col("units_cancelled").cast("long").alias("units_cancelled"),
        (F.col("units_cancelled") / F.col("units_sold")).cast("double").alias("return_rate"),
    )


def wholesale_customers(classified: DataFrame, k: int = 20, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """The k named customers with the largest gross sales, their share and order size."""
    s = sales(classified, rules)
    total = s.agg(F.sum("total_value").alias("_all"))
    per = s.where(F.col("CustomerID") != rules.unknown_customer).groupBy("CustomerID").agg(
        F.sum("total_value").alias("gross"),
        F.count_distinct("InvoiceNo").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("Quantity").alias("_units"),
    )
    out = per.crossJoin(F.broadcast(total)).select(
        "CustomerID", "gross", (F.lit(100.0) * F.col("gross") / F.col("_all")).alias("share_pct"),
        "orders", "lines", (F.col("_units") / F.col("lines")).cast("double").alias("units_per_line"),
    )
    return out.orderBy(F.col("gross").desc(), F.col("CustomerID").asc()).limit(k)


def invoice_basket_stats(classified: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """One summary row per sales invoice."""
    return sales(classified, rules).groupBy("InvoiceNo").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("StockCode").alias("products"),
        F.sum("Quantity").alias("units"),
        F.sum("total_value").alias("value"),
        F.min("InvoiceDate").alias("first_time"),
        F.count_distinct("CustomerID").alias("customers"),
    )


def weekday_hour_sales(classified: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Sales lines, invoices and gross value per (weekday, hour)."""
    s = sales(classified, rules).where(F.col("InvoiceDate").isNotNull())
    return s.groupBy(weekday_name(F.col("InvoiceDate")).alias("Weekday"),
                     F.hour("InvoiceDate").alias("Hour")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("InvoiceNo").alias("invoices"),
        F.sum("total_value").alias("gross"),
    )


def customer_profile(customers: DataFrame, countries: DataFrame, rfm_rows: DataFrame,
                     favourites: DataFrame, classified: DataFrame,
                     rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """One row per customer: country name, RFM, favourite product, cancelled and fee value."""
    money = classified.where(~_is(rules.sale)).groupBy("CustomerID").agg(
        _sum_if(_is(rules.cancellation), "total_value").alias("_canc"),
        _sum_if(_is(rules.fee), "total_value").alias("_fees"),
    )
    return (customers
            .join(countries.select("CountryID", "Country"), "CountryID", "left")
            .join(rfm_rows, "CustomerID", "left")
            .join(favourites.select("CustomerID", F.col("StockCode").alias("favourite")), "CustomerID", "left")
            .join(money, "CustomerID", "left")
            .select("CustomerID", "Country", "Recency", "Frequency", "Monetary", "favourite",
                    F.coalesce("_canc", F.lit(0.0)).alias("cancelled_value"),
                    F.coalesce("_fees", F.lit(0.0)).alias("fees_value")))


def customer_profile_lines(classified_with_country: DataFrame, countries: DataFrame, favourites: DataFrame,
                           rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """``customer_profile`` from one aggregate per customer over the classified lines.

    The input carries each line's CountryID.  The first country (sale, else
    fee, else cancellation, by line), recency, frequency and monetary value
    over sales, and the cancelled and fee totals share the grouping by
    customer, so they come from one aggregate; 'Unknown' is added when absent,
    as in the customer dimension.
    """
    sale = _is(rules.sale)
    rank = F.when(sale, 1).when(_is(rules.fee), 2).when(_is(rules.cancellation), 3).cast("long")
    order = rank * F.lit(1 << 58) + F.col("line_no")
    s = classified_with_country
    latest = s.where(sale).agg(F.max("InvoiceDate").alias("_latest"))
    per = s.groupBy("CustomerID").agg(
        F.min_by("CountryID", order).alias("CountryID"),
        F.max(F.when(sale, F.col("InvoiceDate"))).alias("_last"),
        F.count_if(sale).alias("_sales"),
        F.count_distinct(F.when(sale, F.col("InvoiceNo"))).alias("_freq"),
        F.sum(F.when(sale, exact_line_value(rules=rules))).cast("double").alias("Monetary"),
        _sum_if(_is(rules.cancellation), "total_value").alias("_canc"),
        _sum_if(_is(rules.fee), "total_value").alias("_fees"),
    )
    spark = s.sparkSession
    unknown = spark.range(1).select(F.lit(rules.unknown_customer).alias("CustomerID"))
    added = unknown.join(per.where(F.col("CustomerID") == rules.unknown_customer), "CustomerID", "left_anti")
    per = per.unionByName(added, allowMissingColumns=True)
    has_sale = F.coalesce(F.col("_sales"), F.lit(0)) > 0
    return (per.crossJoin(F.broadcast(latest))
            .join(countries.select("CountryID", "Country"), "CountryID", "left")
            .join(favourites.select("CustomerID", F.col("StockCode").alias("favourite")), "CustomerID", "left")
            .select("CustomerID", "Country",
                    F.when(has_sale, whole_days_between(F.col("_last"), F.col("_latest"))).alias("Recency"),
                    F.when(has_sale, F.col("_freq")).alias("Frequency"),
                    F.when(has_sale, F.col("Monetary")).alias("Monetary"),
                    "favourite",
                    F.coalesce("_canc", F.lit(0.0)).alias("cancelled_value"),
                    F.coalesce("_fees", F.lit(0.0)).alias("fees_value")))


def cohort_retention(classified: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Monthly first-purchase cohorts and how many members buy again each later month.

    One scan: (customer, month) pairs are aggregated once, a customer's cohort
    is the minimum over their few active months (a window per customer over
    at most one row per month), and a cohort's size is its month-0 count.
    """
    s = sales(classified, rules).where(F.col("InvoiceDate").isNotNull() &
                                       (F.col("CustomerID") != rules.unknown_customer))
    active_months = s.select("CustomerID", F.trunc(F.to_date("InvoiceDate"), "month").alias("month")).distinct()
    with_cohort = active_months.withColumn("cohort", F.min("month").over(Window.partitionBy("CustomerID")))
    months_after = (F.year("month") * 12 + F.month("month") - F.year("cohort") * 12 - F.month("cohort"))
    active = (with_cohort.groupBy("cohort", months_after.cast("int").alias("months_after"))
              .agg(F.count(F.lit(1)).alias("active")))
    size = F.max(F.when(F.col("months_after") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return active.select("cohort", "months_after", size.alias("cohort_size"), "active",
                         (F.lit(100.0) * F.col("active") / size).alias("retention_pct"))


# ---------------------------------------------------------------- check SQL
# The same results restated as SQL over the raw tables (see layer_sql).

RFM_SQL = LAYER_LINES_SQL + """
SELECT CustomerID, date_sub('day', max(InvoiceDate), (SELECT max(InvoiceDate) FROM sale_lines)) AS Recency,
       count(DISTINCT InvoiceNo) AS Frequency, sum(total_value) AS Monetary
FROM sale_lines GROUP BY CustomerID
"""

_MEASURES_SQL = LAYER_LINES_SQL + """
, measures AS (
  SELECT CustomerID, StockCode, CAST(sum(Quantity) AS BIGINT) AS UnitsSold,
         count(DISTINCT InvoiceNo) AS Transactions
  FROM sale_lines GROUP BY CustomerID, StockCode),
by_units AS (
  SELECT CustomerID, StockCode, UnitsSold FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY CustomerID ORDER BY UnitsSold DESC, StockCode) AS rn FROM measures)
  WHERE rn = 1),
by_invoices AS (
  SELECT CustomerID, StockCode, Transactions FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY CustomerID ORDER BY Transactions DESC, StockCode) AS rn FROM measures)
  WHERE rn = 1)
"""

TOP_PRODUCT_BY_UNITS_SQL = _MEASURES_SQL + "SELECT * FROM by_units"
TOP_PRODUCT_BY_INVOICES_SQL = _MEASURES_SQL + "SELECT * FROM by_invoices"
MOST_PURCHASED_PRODUCTS_SQL = _MEASURES_SQL + """
SELECT u.CustomerID, u.StockCode, u.UnitsSold, i.Transactions
FROM by_units u JOIN by_invoices i ON u.CustomerID = i.CustomerID AND u.StockCode = i.StockCode
"""

KPI_METRICS_SQL = LAYER_LINES_SQL + """
, t AS (
  SELECT COALESCE(sum(total_value) FILTER (WHERE TransactionType = 'Sale'), 0) AS gross,
         COALESCE(sum(total_value) FILTER (WHERE TransactionType = 'Cancellation'), 0) AS cancelled,
         COALESCE(sum(total_value) FILTER (WHERE TransactionType = 'Fee'), 0) AS fees,
         count(DISTINCT InvoiceNo) FILTER (WHERE TransactionType = 'Sale') AS orders,
         COALESCE(sum(Quantity) FILTER (WHERE TransactionType = 'Sale'), 0) AS units
  FROM fact_rows)
SELECT 'Gross Sales' AS Metrics, CAST(gross AS DOUBLE) AS Value FROM t
UNION ALL SELECT 'Net Sales', CAST(gross + cancelled - fees AS DOUBLE) FROM t
UNION ALL SELECT 'Total Orders', CAST(orders AS DOUBLE) FROM t
UNION ALL SELECT 'Distinct Customers', CAST(count(*) AS DOUBLE) FROM dim_customer_rows
UNION ALL SELECT 'Distinct Products', CAST(count(*) AS DOUBLE) FROM dim_product_rows
UNION ALL SELECT 'Product Units Sold', CAST(units AS DOUBLE) FROM t
"""

TRANSACTION_TYPE_TOTALS_SQL = LAYER_LINES_SQL + """
SELECT TransactionType, count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS units, sum(total_value) AS value,
       count(DISTINCT InvoiceNo) AS invoices, count(DISTINCT CustomerID) AS customers
FROM classified_lines GROUP BY TransactionType
"""

LOAD_TOTAL_SQL = LAYER_LINES_SQL + "SELECT sum(total_value) AS total_vendas FROM fact_rows"

COUNTRY_SALES_SUMMARY_SQL = LAYER_LINES_SQL + """
SELECT Country, gross, cancelled, fees, gross + cancelled - fees AS net, orders, customers FROM (
  SELECT Country,
    COALESCE(sum(total_value) FILTER (WHERE TransactionType = 'Sale'), 0) AS gross,
    COALESCE(sum(total_value) FILTER (WHERE TransactionType = 'Cancellation'), 0) AS cancelled,
    COALESCE(sum(total_value) FILTER (WHERE TransactionType = 'Fee'), 0) AS fees,
    count(DISTINCT InvoiceNo) FILTER (WHERE TransactionType = 'Sale') AS orders,
    count(DISTINCT CustomerID) FILTER (WHERE TransactionType = 'Sale' AND CustomerID <> 'Unknown') AS customers
  FROM classified_lines GROUP BY Country)
"""

MONTHLY_KPIS_SQL = LAYER_LINES_SQL + """
SELECT month, gross, gross + cancelled - fees AS net, orders, units, customers FROM (
  SELECT CAST(date_trunc('month', InvoiceDate) AS DATE) AS month,
    COALESCE(sum(total_value) FILTER (WHERE TransactionType = 'Sale'), 0) AS gross,
    COALESCE(sum(total_value) FILTER (WHERE TransactionType = 'Cancellation'), 0) AS cancelled,
    COALESCE(sum(total_value) FILTER (WHERE TransactionType = 'Fee'), 0) AS fees,
    count(DISTINCT InvoiceNo) FILTER (WHERE TransactionType = 'Sale') AS orders,
    CAST(COALESCE(sum(Quantity) FILTER (WHERE TransactionType = 'Sale'), 0) AS BIGINT) AS units,
    count(DISTINCT CustomerID) FILTER (WHERE TransactionType = 'Sale' AND CustomerID <> 'Unknown') AS customers
  FROM classified_lines WHERE InvoiceDate IS NOT NULL GROUP BY 1)
"""

PRODUCT_RETURN_RATES_SQL = LAYER_LINES_SQL + """
SELECT StockCode, units_sold, units_cancelled, CAST(units_cancelled AS DOUBLE) / units_sold AS return_rate FROM (
  SELECT StockCode,
    CAST(sum(Quantity) FILTER (WHERE TransactionType = 'Sale') AS BIGINT) AS units_sold,
    CAST(COALESCE(-sum(Quantity) FILTER (WHERE TransactionType = 'Cancellation'), 0) AS BIGINT) AS units_cancelled,
    count(*) FILTER (WHERE TransactionType = 'Sale') AS sale_rows
  FROM classified_lines GROUP BY StockCode)
WHERE sale_rows > 0
"""

WHOLESALE_CUSTOMERS_SQL = LAYER_LINES_SQL + """
SELECT CustomerID, sum(total_value) AS gross,
       100.0 * sum(total_value) / (SELECT sum(total_value) FROM sale_lines) AS share_pct,
       count(DISTINCT InvoiceNo) AS orders, count(*) AS lines,
       CAST(sum(Quantity) AS DOUBLE) / count(*) AS units_per_line
FROM sale_lines WHERE CustomerID <> 'Unknown' GROUP BY CustomerID
ORDER BY gross DESC, CustomerID LIMIT 20
"""

INVOICE_BASKET_STATS_SQL = LAYER_LINES_SQL + """
SELECT InvoiceNo, count(*) AS lines, count(DISTINCT StockCode) AS products, CAST(sum(Quantity) AS BIGINT) AS units,
       sum(total_value) AS value, min(InvoiceDate) AS first_time, count(DISTINCT CustomerID) AS customers
FROM sale_lines GROUP BY InvoiceNo
"""

WEEKDAY_HOUR_SALES_SQL = LAYER_LINES_SQL + """
SELECT dayname(InvoiceDate) AS Weekday, CAST(hour(InvoiceDate) AS INTEGER) AS Hour, count(*) AS lines,
       count(DISTINCT InvoiceNo) AS invoices, sum(total_value) AS gross
FROM sale_lines WHERE InvoiceDate IS NOT NULL GROUP BY 1, 2
"""

CUSTOMER_PROFILE_SQL = _MEASURES_SQL + """
, rfm_rows AS (
  SELECT CustomerID, date_sub('day', max(InvoiceDate), (SELECT max(InvoiceDate) FROM sale_lines)) AS Recency,
         count(DISTINCT InvoiceNo) AS Frequency, sum(total_value) AS Monetary
  FROM sale_lines GROUP BY CustomerID),
fav AS (
  SELECT u.CustomerID, u.StockCode FROM by_units u
  JOIN by_invoices i ON u.CustomerID = i.CustomerID AND u.StockCode = i.StockCode),
money AS (
  SELECT CustomerID, sum(total_value) FILTER (WHERE TransactionType = 'Cancellation') AS canc,
         sum(total_value) FILTER (WHERE TransactionType = 'Fee') AS fees
  FROM classified_lines GROUP BY CustomerID)
SELECT d.CustomerID, k.Country, r.Recency, r.Frequency, r.Monetary, f.StockCode AS favourite,
       COALESCE(m.canc, 0.0) AS cancelled_value, COALESCE(m.fees, 0.0) AS fees_value
FROM dim_customer_rows d
LEFT JOIN dim_country_rows k ON d.CountryID = k.CountryID
LEFT JOIN rfm_rows r ON d.CustomerID = r.CustomerID
LEFT JOIN fav f ON d.CustomerID = f.CustomerID
LEFT JOIN money m ON d.CustomerID = m.CustomerID
"""

COHORT_RETENTION_SQL = LAYER_LINES_SQL + """
, active_months AS (
  SELECT DISTINCT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month
  FROM sale_lines WHERE InvoiceDate IS NOT NULL AND CustomerID <> 'Unknown'),
cohorts AS (SELECT CustomerID, min(month) AS cohort FROM active_months GROUP BY CustomerID),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT c.cohort, CAST(date_diff('month', c.cohort, a.month) AS INTEGER) AS months_after, s.cohort_size,
       count(*) AS active, 100.0 * count(*) / s.cohort_size AS retention_pct
FROM active_months a JOIN cohorts c ON a.CustomerID = c.CustomerID JOIN sizes s ON c.cohort = s.cohort
GROUP BY c.cohort, months_after, s.cohort_size
"""
