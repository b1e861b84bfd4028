"""Warehouse shaping, pre-load checks and dimension merges.

The warehouse holds the gold star schema with declared types: lower-case
names, integer keys, money as decimals rounded to cents and a load time on
every row.  Parquet tables enforce neither keys nor lengths, so the checks the
database constraints would make run as aggregates before any write
(``constraint_violations``, ``foreign_key_violations``), and appends merge
dimensions by key instead of inserting blindly.  Fact keys are aggregated
before they are checked against the warehouse, so the anti-joins see one row
per distinct key, not one per line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, RetailRules
from tillroll.functions.dates import wall_clock
from tillroll.functions.money import exact_line_value
from tillroll.functions.predicates import type_rank
from tillroll.operators.ids import sequential_ids
from tillroll.operators.layer_sql import LAYER_LINES_SQL

INT_MIN, INT_MAX = -2147483648, 2147483647


def load_time(at: dt.datetime) -> Column:
    return wall_clock(at)


def conform_fact(facts: DataFrame, loaded_at: dt.datetime, rules: RetailRules = DEFAULT_RULES,
                 extra: list[str] | None = None, last_fact_id: int = 0) -> DataFrame:
    """The fact table with declared types, cents, a generated fact_id and a load time.

    fact_id numbers rows after ``last_fact_id``: Sale, Fee, Cancellation and by line_no
    within a type, in bounded blocks (see ``sequential_ids``).  Values that do not fit their
    declared type become null.
    """
    ranked = facts.withColumn("_type_rank", type_rank("TransactionType", rules))
    numbered = sequential_ids(ranked, ["_type_rank", "line_no"], "fact_id")
    price = F.round(F.col("UnitPrice").try_cast(f"decimal({rules.price_precision},{rules.price_scale})"), 2)
    value = F.round(exact_line_value(rules=rules), 2)
    return numbered.select(
        (F.col("fact_id") + F.lit(last_fact_id).cast("long")).alias("fact_id"),
        F.col("InvoiceNo").alias("invoiceno"), F.col("StockCode").alias("stockcode"),
        F.col("CustomerID").alias("customerid"),
        F.col("DateID").try_cast("int").alias("dateid"),
        F.col("Quantity").try_cast("int").alias("quantity"),
        price.try_cast("decimal(10,2)").alias("unitprice"),
        value.try_cast("decimal(12,2)").alias("total_value"),
        F.col("CountryID").try_cast("int").alias("countryid"),
        F.col("TransactionType").alias("transactiontype"),
        load_time(loaded_at).alias("created_at"),
        *(extra or []),
    )


def conform_dates(dates: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """The date dimension with lower-case names, declared types and a load time."""
    return normalize_columns(dates).select(F.col("dateid").try_cast("int").alias("dateid"), "invoicedate", "year",
                                           "month", "day", "weekday", "hour", load_time(loaded_at).alias("created_at"))


def conform_dims(countries: DataFrame, customers: DataFrame, dates: DataFrame, products: DataFrame,
                 loaded_at: dt.datetime) -> dict[str, DataFrame]:
    """Dimensions with lower-case names, declared types and a load time."""
    t = load_time(loaded_at).alias("created_at")
    return {
        "dim_country": countries.select(F.col("CountryID").try_cast("int").alias("countryid"),
                                        F.col("Country").alias("country"), t),
        "dim_customer": customers.select(F.col("CustomerID").alias("customerid"),
                                         F.col("CountryID").try_cast("int").alias("countryid"), t),
        "dim_date": conform_dates(dates, loaded_at),
        "dim_product": products.select(F.col("StockCode").alias("stockcode"),
                                       F.col("ProductDescription").alias("productdescription"),
                                       F.lit(None).cast("decimal(10,2)").alias("unitprice"), t),
    }


def conform_metrics(metrics: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """KPI rows as metric_name, metric_value decimal(20,2) and calculated_at."""
    return metrics.select(F.col("Metrics").alias("metric_name"),
                          F.round(F.col("Value").cast("decimal(38,6)"), 2).try_cast("decimal(20,2)").alias("metric_value"),
                          load_time(loaded_at).alias("calculated_at"))


def normalize_columns(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Lower-case every column name, then apply renames (on lower-case names)."""
    out = df.toDF(*[c.lower() for c in df.columns])
    return out.withColumnsRenamed(renames) if renames else out


def _rule(table: str, rule: str, cond: Column) -> tuple[str, str, Column]:
    return table, rule, F.count_if(cond)


def constraint_violations(countries: DataFrame, dates: DataFrame, customers: DataFrame,
                          products: DataFrame, facts: DataFrame,
                          rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Rows breaking the warehouse's keys, required columns, lengths and ranges, per rule."""
    spark = facts.sparkSession
    price = F.abs(F.round(F.col("UnitPrice").try_cast(f"decimal({rules.price_precision},{rules.price_scale})"), 2))
    value = F.abs(F.round(exact_line_value(rules=rules), 2))
    groups = [
        ("dim_country", countries, [
            ("country_null", F.col("Country").isNull()),
            ("country_over_100", F.length("Country") > 100),
        ]),
        ("dim_customer", customers, [("customerid_over_50", F.length("CustomerID") > 50)]),
        ("dim_date", dates, [("invoicedate_null", F.col("InvoiceDate").isNull())]),
        ("dim_product", products, [
            ("stockcode_over_50", F.length("StockCode") > 50),
            ("description_over_500", F.length("ProductDescription") > 500),
        ]),
        ("fact_all", facts, [
            ("invoiceno_null", F.col("InvoiceNo").isNull()),
            ("stockcode_null", F.col("StockCode").isNull()),
            ("dateid_null", F.col("DateID").isNull()),
            ("transactiontype_null", F.col("TransactionType").isNull()),
            ("invoiceno_over_50", F.length("InvoiceNo") > 50),
            ("stockcode_over_50", F.length("StockCode") > 50),
            ("quantity_out_of_int", (F.col("Quantity") < INT_MIN) | (F.col("Quantity") > INT_MAX)),
            ("unitprice_overflow", (price >= F.lit(10 ** 8)) | (price.isNull() & F.col("UnitPrice").isNotNull())),
            ("total_value_overflow", (value >= F.lit(10 ** 10)) | (value.isNull() & F.col("UnitPrice").isNotNull()
                                                                       & F.col("Quantity").isNotNull())),
        ]),
    ]
    parts = []
    for table, df, checks in groups:
        wide = df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(name) for name, c in checks])
        parts.append(wide.unpivot([], [n for n, _ in checks], "rule", "violations")
                     .select(F.lit(table).alias("table_name"), "rule", "violations"))
        if table == "dim_country":
            repeated = (df.where(F.col("Country").isNotNull()).groupBy("Country").agg(F.count(F.lit(1)).alias("_n"))
                        .agg(F.coalesce(F.sum(F.when(F.col("_n") >= 2, F.col("_n"))), F.lit(0)).cast("long")
                             .alias("violations"))
                        .select(F.lit("dim_country").alias("table_name"), F.lit("country_repeated").alias("rule"),
                                "violations"))
            parts.append(repeated)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _missing_keys(keys: DataFrame, parent: DataFrame, parent_key: str, relation: str) -> DataFrame:
    """(relation, key_value, rows) for aggregated child keys absent from the parent."""
    p = parent.select(F.col(parent_key).cast("string").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return (keys.join(p, keys["key_value"].cast("string") == p["_k"], "left_anti")
            .select(F.lit(relation).alias("relation"), F.col("key_value").cast("string").alias("key_value"), "rows"))


def foreign_key_violations(classified: DataFrame, wh_country: DataFrame, wh_product: DataFrame,
                           wh_customer: DataFrame) -> DataFrame:
    """Fact keys (customer, product, country) with no parent in the warehouse, and orphan customer countries."""
    def counted(df: DataFrame, col: str) -> DataFrame:
        return (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("key_value"))
                .agg(F.count(F.lit(1)).alias("rows")))
    return (_missing_keys(counted(classified, "CustomerID"), wh_customer, "customerid", "customer")
            .unionByName(_missing_keys(counted(classified, "StockCode"), wh_product, "stockcode", "product"))
            .unionByName(_missing_keys(counted(classified, "Country"), wh_country, "country", "country"))
            .unionByName(_missing_keys(counted(wh_customer, "countryid"), wh_country, "countryid",
                                       "customer_country")))


def gold_foreign_key_violations(facts: DataFrame, customers: DataFrame, products: DataFrame,
                                dates: DataFrame, countries: DataFrame) -> DataFrame:
    """Fact rows whose non-null customer, product, date or country key has no gold dimension row."""
    def orphans(col: str, dim: DataFrame, dim_col: str, relation: str) -> DataFrame:
        keys = facts.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_rows"))
        parent = dim.select(F.col(dim_col).alias(col)).distinct()
        return (keys.join(parent, col, "left_anti")
                .agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("violations"))
                .select(F.lit("fact_all").alias("table_name"), F.lit(f"{relation}_orphan").alias("rule"),
                        "violations"))
    return (orphans("CustomerID", customers, "CustomerID", "customer")
            .unionByName(orphans("StockCode", products, "StockCode", "product"))
            .unionByName(orphans("DateID", dates, "DateID", "date"))
            .unionByName(orphans("CountryID", countries, "CountryID", "country")))


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def append_key_conflicts(countries: DataFrame, products: DataFrame, customers: DataFrame,
                         wh_country: DataFrame, wh_product: DataFrame, wh_customer: DataFrame) -> DataFrame:
    """Gold dimension members whose key the warehouse holds, and whether their attributes differ."""
    whc = wh_country.select(F.col("countryid").alias("_w_id"), F.col("country").alias("_w_country"))
    c = (countries.join(whc, countries["Country"] == whc["_w_country"], "inner")
         .select(F.lit("dim_country").alias("table_name"), F.col("Country").alias("key_value"),
                 _differs(F.col("CountryID"), F.col("_w_id")).alias("differs")))
    whp = wh_product.select(F.col("stockcode").alias("_w_code"), F.col("productdescription").alias("_w_desc"))
    p = (products.join(whp, products["StockCode"] == whp["_w_code"], "inner")
         .select(F.lit("dim_product").alias("table_name"), F.col("StockCode").alias("key_value"),
                 _differs(F.col("ProductDescription"), F.col("_w_desc")).alias("differs")))
    gold_names = customers.join(countries.select("CountryID", F.col("Country").alias("_gold_country")),
                                "CountryID", "left").select("CustomerID", "_gold_country")
    wh_names = (wh_customer.select(F.col("customerid").alias("_w_cust"), F.col("countryid").alias("_w_cid"))
                .join(whc, F.col("_w_cid") == whc["_w_id"], "left")
                .select("_w_cust", F.col("_w_country").alias("_wh_country")))
    u = (gold_names.join(wh_names, gold_names["CustomerID"] == wh_names["_w_cust"], "inner")
         .select(F.lit("dim_customer").alias("table_name"), F.col("CustomerID").alias("key_value"),
                 _differs(F.col("_gold_country"), F.col("_wh_country")).alias("differs")))
    return c.unionByName(p).unionByName(u)


def merge_country_dim(countries: DataFrame, wh_country: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Existing rows unchanged; new countries numbered after the largest existing id."""
    top = wh_country.agg(F.coalesce(F.max("countryid"), F.lit(0)).alias("_m"))
    names = wh_country.select(F.col("country").alias("_w_country"))
    new = countries.join(names, countries["Country"] == names["_w_country"], "left_anti")
    ranked = sequential_ids(new, ["CountryID"], "_r")
    added = ranked.crossJoin(F.broadcast(top)).select(
        (F.col("_m") + F.col("_r")).cast("long").alias("countryid"), F.col("Country").alias("country"),
        load_time(loaded_at).alias("created_at"), F.lit(True).alias("is_new"))
    kept = wh_country.select("countryid", "country", "created_at", F.lit(False).alias("is_new"))
    return kept.unionByName(added)


def merge_date_dim(dates: DataFrame, wh_date: DataFrame | None, loaded_at: dt.datetime) -> DataFrame:
    """Existing rows unchanged; new invoice times numbered after the largest existing id."""
    fresh = conform_dates(dates, loaded_at)
    if wh_date is None:
        return fresh.withColumn("is_new", F.lit(True))
    top = wh_date.agg(F.coalesce(F.max("dateid"), F.lit(0)).alias("_m"))
    ranked = sequential_ids(fresh.join(wh_date.select("invoicedate"), "invoicedate", "left_anti"), ["dateid"], "_r")
    added = ranked.crossJoin(F.broadcast(top)).withColumn("dateid", (F.col("_m") + F.col("_r")).try_cast("int"))
    return (wh_date.select(*fresh.columns, F.lit(False).alias("is_new"))
            .unionByName(added.select(*fresh.columns, F.lit(True).alias("is_new"))))


def unseen_lines(lines: DataFrame, wh_fact: DataFrame | None) -> DataFrame:
    """The classified lines that are not among the warehouse's facts yet.

    Lines are known by ``line_no``, so a new line with the content of a stored
    one is kept.  Only stored lines within the range of ``lines`` are compared.
    """
    if wh_fact is None:
        return lines
    span = lines.agg(F.min("line_no"), F.max("line_no")).first()
    return lines.join(wh_fact.where(F.col("line_no").between(*span)).select("line_no"), "line_no", "left_anti")


def last_id(table: DataFrame | None, column: str) -> int:
    """The largest id in a warehouse table, 0 if it has none."""
    return (table.agg(F.max(column)).first()[0] or 0) if table is not None else 0


def merge_product_dim(products: DataFrame, wh_product: DataFrame, loaded_at: dt.datetime,
                      limit: int = 500) -> DataFrame:
    """Insert new codes, refresh changed descriptions with a usable gold text, keep the rest."""
    g = products.select(F.col("StockCode").alias("_g_code"),
                        F.when(F.length("ProductDescription") <= limit, F.col("ProductDescription")).alias("_g_desc"))
    j = wh_product.join(g, wh_product["stockcode"] == g["_g_code"], "full_outer")
    in_wh, in_gold = F.col("stockcode").isNotNull(), F.col("_g_code").isNotNull()
    update = in_wh & in_gold & F.col("_g_desc").isNotNull() & _differs(F.col("_g_desc"), F.col("productdescription"))
    change = F.when(~in_wh, F.lit("inserted")).when(update, F.lit("updated")).otherwise(F.lit("unchanged"))
    return j.select(
        F.coalesce("stockcode", "_g_code").alias("stockcode"),
        F.when(~in_wh | update, F.col("_g_desc")).otherwise(F.col("productdescription")).alias("productdescription"),
        F.when(in_wh, F.col("unitprice")).cast("decimal(10,2)").alias("unitprice"),
        F.when(in_wh, F.col("created_at")).otherwise(load_time(loaded_at)).alias("created_at"),
        change.alias("change"),
    )


def merge_customer_dim(customers: DataFrame, countries: DataFrame, wh_customer: DataFrame,
                       merged_countries: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Insert new customers, move known ones to the merged id of their gold country."""
    names = customers.join(countries.select("CountryID", F.col("Country").alias("_name")), "CountryID", "left")
    ids = merged_countries.select(F.col("country").alias("_m_name"), F.col("countryid").alias("_g"))
    g = names.join(ids, names["_name"] == ids["_m_name"], "left").select(F.col("CustomerID").alias("_g_id"), "_g")
    j = wh_customer.join(g, wh_customer["customerid"] == g["_g_id"], "full_outer")
    in_wh, in_gold = F.col("customerid").isNotNull(), F.col("_g_id").isNotNull()
    update = in_wh & in_gold & F.col("_g").isNotNull() & _differs(F.col("_g"), F.col("countryid"))
    change = F.when(~in_wh, F.lit("inserted")).when(update, F.lit("updated")).otherwise(F.lit("unchanged"))
    return j.select(
        F.coalesce("customerid", "_g_id").alias("customerid"),
        F.when(~in_wh | update, F.col("_g")).otherwise(F.col("countryid")).cast("long").alias("countryid"),
        F.when(in_wh, F.col("created_at")).otherwise(load_time(loaded_at)).alias("created_at"),
        change.alias("change"),
    )


# ---------------------------------------------------------------- check SQL
# The same results restated as SQL over the raw tables (see layer_sql).  Load
# time: the jobs' default stamp.

WAREHOUSE_FACT_CONFORM_SQL = LAYER_LINES_SQL + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY CASE TransactionType WHEN 'Sale' THEN 1 WHEN 'Fee' THEN 2 ELSE 3 END, line_no)
            AS BIGINT) AS fact_id,
       InvoiceNo AS invoiceno, StockCode AS stockcode, CustomerID AS customerid,
       TRY_CAST(DateID AS INTEGER) AS dateid, TRY_CAST(Quantity AS INTEGER) AS quantity,
       TRY_CAST(round(CAST(UnitPrice AS DECIMAL(20,6)), 2) AS DECIMAL(10,2)) AS unitprice,
       TRY_CAST(round(CAST(Quantity AS DECIMAL(20,0)) * CAST(UnitPrice AS DECIMAL(20,6)), 2) AS DECIMAL(12,2)) AS total_value,
       TRY_CAST(CountryID AS INTEGER) AS countryid, TransactionType AS transactiontype,
       TIMESTAMP '2011-12-10 00:00:00' AS created_at
FROM fact_rows
"""

CONSTRAINT_VIOLATIONS_SQL = LAYER_LINES_SQL + """
SELECT 'dim_country' AS table_name, 'country_null' AS rule, count(*) FILTER (WHERE Country IS NULL) AS violations FROM dim_country_rows
UNION ALL SELECT 'dim_country', 'country_over_100', count(*) FILTER (WHERE length(Country) > 100) FROM dim_country_rows
UNION ALL SELECT 'dim_country', 'country_repeated', CAST(COALESCE(sum(n) FILTER (WHERE n >= 2), 0) AS BIGINT)
  FROM (SELECT Country, count(*) AS n FROM dim_country_rows WHERE Country IS NOT NULL GROUP BY Country)
UNION ALL SELECT 'dim_customer', 'customerid_over_50', count(*) FILTER (WHERE length(CustomerID) > 50) FROM dim_customer_rows
UNION ALL SELECT 'dim_date', 'invoicedate_null', count(*) FILTER (WHERE InvoiceDate IS NULL) FROM dim_date_rows
UNION ALL SELECT 'dim_product', 'stockcode_over_50', count(*) FILTER (WHERE length(StockCode) > 50) FROM dim_product_rows
UNION ALL SELECT 'dim_product', 'description_over_500', count(*) FILTER (WHERE length(ProductDescription) > 500) FROM dim_product_rows
UNION ALL SELECT 'fact_all', 'invoiceno_null', count(*) FILTER (WHERE InvoiceNo IS NULL) FROM fact_rows
UNION ALL SELECT 'fact_all', 'stockcode_null', count(*) FILTER (WHERE StockCode IS NULL) FROM fact_rows
UNION ALL SELECT 'fact_all', 'dateid_null', count(*) FILTER (WHERE DateID IS NULL) FROM fact_rows
UNION ALL SELECT 'fact_all', 'transactiontype_null', count(*) FILTER (WHERE TransactionType IS NULL) FROM fact_rows
UNION ALL SELECT 'fact_all', 'invoiceno_over_50', count(*) FILTER (WHERE length(InvoiceNo) > 50) FROM fact_rows
UNION ALL SELECT 'fact_all', 'stockcode_over_50', count(*) FILTER (WHERE length(StockCode) > 50) FROM fact_rows
UNION ALL SELECT 'fact_all', 'quantity_out_of_int', count(*) FILTER (WHERE Quantity < -2147483648 OR Quantity > 2147483647) FROM fact_rows
UNION ALL SELECT 'fact_all', 'unitprice_overflow',
  count(*) FILTER (WHERE abs(round(CAST(UnitPrice AS DECIMAL(20,6)), 2)) >= 100000000) FROM fact_rows
UNION ALL SELECT 'fact_all', 'total_value_overflow',
  count(*) FILTER (WHERE abs(round(CAST(Quantity AS DECIMAL(20,0)) * CAST(UnitPrice AS DECIMAL(20,6)), 2)) >= 10000000000) FROM fact_rows
"""

FOREIGN_KEY_VIOLATIONS_SQL = LAYER_LINES_SQL + """
SELECT 'customer' AS relation, CustomerID AS key_value, count(*) AS rows FROM classified_lines
WHERE CustomerID IS NOT NULL AND CustomerID NOT IN (SELECT customerid FROM wh_dim_customer) GROUP BY CustomerID
UNION ALL
SELECT 'product', StockCode, count(*) FROM classified_lines
WHERE StockCode IS NOT NULL AND StockCode NOT IN (SELECT stockcode FROM wh_dim_product) GROUP BY StockCode
UNION ALL
SELECT 'country', Country, count(*) FROM classified_lines
WHERE Country IS NOT NULL AND Country NOT IN (SELECT country FROM wh_dim_country) GROUP BY Country
UNION ALL
SELECT 'customer_country', CAST(countryid AS VARCHAR), count(*) FROM wh_dim_customer
WHERE countryid IS NOT NULL AND countryid NOT IN (SELECT countryid FROM wh_dim_country) GROUP BY countryid
"""

APPEND_KEY_CONFLICTS_SQL = LAYER_LINES_SQL + """
SELECT 'dim_country' AS table_name, d.Country AS key_value, d.CountryID IS DISTINCT FROM w.countryid AS differs
FROM dim_country_rows d JOIN wh_dim_country w ON d.Country = w.country
UNION ALL
SELECT 'dim_product', d.StockCode, d.ProductDescription IS DISTINCT FROM w.productdescription
FROM dim_product_rows d JOIN wh_dim_product w ON d.StockCode = w.stockcode
UNION ALL
SELECT 'dim_customer', d.CustomerID, gc.Country IS DISTINCT FROM wc.country
FROM dim_customer_rows d JOIN wh_dim_customer w ON d.CustomerID = w.customerid
LEFT JOIN dim_country_rows gc ON d.CountryID = gc.CountryID
LEFT JOIN wh_dim_country wc ON w.countryid = wc.countryid
"""

_COUNTRY_MERGE_CTE = """
, merged_countries AS (
  SELECT countryid, country, created_at, false AS is_new FROM wh_dim_country
  UNION ALL
  SELECT CAST((SELECT COALESCE(max(countryid), 0) FROM wh_dim_country)
              + ROW_NUMBER() OVER (ORDER BY d.CountryID) AS BIGINT),
         d.Country, TIMESTAMP '2011-12-10 00:00:00', true
  FROM dim_country_rows d WHERE d.Country NOT IN (SELECT country FROM wh_dim_country))
"""

COUNTRY_DIM_MERGE_SQL = LAYER_LINES_SQL + _COUNTRY_MERGE_CTE + "SELECT * FROM merged_countries"

PRODUCT_DIM_MERGE_SQL = LAYER_LINES_SQL + """
, g AS (SELECT StockCode, CASE WHEN length(ProductDescription) <= 500 THEN ProductDescription END AS gdesc
        FROM dim_product_rows)
SELECT COALESCE(w.stockcode, g.StockCode) AS stockcode,
  CASE WHEN w.stockcode IS NULL THEN g.gdesc
       WHEN g.StockCode IS NOT NULL AND g.gdesc IS NOT NULL AND g.gdesc IS DISTINCT FROM w.productdescription THEN g.gdesc
       ELSE w.productdescription END AS productdescription,
  CAST(w.unitprice AS DECIMAL(10,2)) AS unitprice,
  CASE WHEN w.stockcode IS NULL THEN TIMESTAMP '2011-12-10 00:00:00' ELSE w.created_at END AS created_at,
  CASE WHEN w.stockcode IS NULL THEN 'inserted'
       WHEN g.StockCode IS NOT NULL AND g.gdesc IS NOT NULL AND g.gdesc IS DISTINCT FROM w.productdescription THEN 'updated'
       ELSE 'unchanged' END AS change
FROM wh_dim_product w FULL OUTER JOIN g ON w.stockcode = g.StockCode
"""

CUSTOMER_DIM_MERGE_SQL = LAYER_LINES_SQL + _COUNTRY_MERGE_CTE + """
, g AS (SELECT d.CustomerID, m.countryid AS gid FROM dim_customer_rows d
        LEFT JOIN dim_country_rows c ON d.CountryID = c.CountryID
        LEFT JOIN merged_countries m ON c.Country = m.country)
SELECT COALESCE(w.customerid, g.CustomerID) AS customerid,
  CAST(CASE WHEN w.customerid IS NULL THEN g.gid
       WHEN g.CustomerID IS NOT NULL AND g.gid IS NOT NULL AND g.gid IS DISTINCT FROM w.countryid THEN g.gid
       ELSE w.countryid END AS BIGINT) AS countryid,
  CASE WHEN w.customerid IS NULL THEN TIMESTAMP '2011-12-10 00:00:00' ELSE w.created_at END AS created_at,
  CASE WHEN w.customerid IS NULL THEN 'inserted'
       WHEN g.CustomerID IS NOT NULL AND g.gid IS NOT NULL AND g.gid IS DISTINCT FROM w.countryid THEN 'updated'
       ELSE 'unchanged' END AS change
FROM wh_dim_customer w FULL OUTER JOIN g ON w.customerid = g.CustomerID
"""
