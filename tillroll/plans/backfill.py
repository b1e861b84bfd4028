"""Load the export's history into a warehouse, one monthly delivery after the other.

Lines arrive in export order, so a line belongs to the month of the latest time
seen up to it, and a late line counts where it arrives.  `load_delivery` adds
what the warehouse doesn't hold yet: dimension members by key, facts by line
number.  Members keep their ids.  Each table only grows, and dimensions grow
before the facts that need them, so a delivery that broke off can be loaded
again, and loading it twice changes nothing.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.config import DEFAULT_RULES, RetailRules
from tillroll.operators import analytics as A
from tillroll.operators import star
from tillroll.operators import warehouse as W
from tillroll.operators.ids import running_max_before
from tillroll.plans.runlog import logged_stage
from tillroll.session import work_folder
from tillroll.sources.tables import table_exists, table_location, write_table

# Facts also keep their export line and their value before rounding to cents.
TABLES = {
    "dim_country": "countryid int, country string, created_at timestamp_ntz",
    "dim_date": """dateid int, invoicedate timestamp_ntz, year int, month int, day int, weekday string, hour int,
                   created_at timestamp_ntz""",
    "dim_customer": "customerid string, countryid int, created_at timestamp_ntz",
    "dim_product": "stockcode string, productdescription string, unitprice decimal(10,2), created_at timestamp_ntz",
    "fact_all": """fact_id long, invoiceno string, stockcode string, customerid string, dateid int, quantity int,
                   unitprice decimal(10,2), total_value decimal(12,2), countryid int, transactiontype string,
                   created_at timestamp_ntz, line_no long, line_value double""",
    "metrics": "metric_name string, metric_value decimal(20,2), calculated_at timestamp_ntz, delivery date",
}
DELIVERIES = """delivery date, lines long, new_countries long, new_dates long, new_customers long, new_products long,
                new_facts long, gross_sales double"""


def with_delivery(silver: DataFrame) -> DataFrame:
    """Silver lines with the month of the latest time up to each, null before the first readable time."""
    seen = F.greatest("_seen", "InvoiceDate").cast("date")
    return running_max_before(silver, "line_no", "InvoiceDate", "_seen") \
        .withColumn("delivery", F.trunc(seen, "MM")).drop("_seen")


def load_delivery(spark: SparkSession, lines: DataFrame, target: str, delivery: dt.date | None, loaded_at: dt.datetime,
                  rules: RetailRules = DEFAULT_RULES) -> dict[str, float]:
    """Add one delivery of silver lines to the warehouse at ``target``; return what was new and gross sales so far."""
    def stored(name: str) -> DataFrame:
        return spark.read.schema(TABLES[name]).parquet(table_location(target, name))

    def append(name: str, df: DataFrame) -> int:
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(TABLES[name])]
        return write_table(df.withColumns(extra.get(name, {})).select(*columns), target, name, "append")

    def members(name: str, number: Callable[[DataFrame], DataFrame], key: str, member_id: str) -> DataFrame:
        """New members, numbered after the stored ones by their first line."""
        held = stored(name)
        return number(lines.join(held.select(key), key, "left_anti")) \
            .withColumn(member_id, F.col(member_id) + F.lit(W.last_id(held, member_id)))

    for name, schema in TABLES.items():
        if not table_exists(spark, target, name):
            write_table(spark.createDataFrame([], schema), target, name)
    stamp = {"created_at": W.load_time(loaded_at)}
    extra = {"dim_country": stamp, "dim_date": stamp, "dim_customer": stamp,
             "dim_product": {**stamp, "unitprice": F.lit(None), "productdescription": F.col("ProductDescription")}}
    new = {"new_countries": append("dim_country", members("dim_country", star.dim_country, "country", "countryid")),
           "new_dates": append("dim_date", members("dim_date", star.dim_date, "invoicedate", "dateid"))}
    classified, countries, dates = star.classified_lines(lines, rules), stored("dim_country"), stored("dim_date")
    customers = star.dim_customer(star.with_country_ids(classified, countries), rules)
    new["new_customers"] = append("dim_customer", customers.join(stored("dim_customer").select("customerid"), "customerid", "left_anti"))
    codes = lines.join(stored("dim_product").select("stockcode"), "stockcode", "left_anti")
    new["new_products"] = append("dim_product", star.dim_product(codes))
    held = stored("fact_all")
    unseen = W.unseen_lines(classified, held).withColumn("line_value", F.col("total_value"))
    new["new_facts"] = append("fact_all", W.conform_fact(star.fact_all(unseen, dates, countries, ["line_value"]), loaded_at, rules,
                                                         ["line_no", "line_value"], W.last_id(held, "fact_id")))

    sums = stored("fact_all").select("invoiceno", "quantity", "transactiontype", F.col("line_value").alias("total_value"))
    kpis = A.kpi_metrics(sums, stored("dim_customer"), stored("dim_product"), rules).collect()
    month = F.lit(delivery).cast("date")
    if any(new.values()) or stored("metrics").where(F.col("delivery").eqNullSafe(month)).isEmpty():
        rows = spark.createDataFrame(kpis, "Metrics string, Value double")
        append("metrics", W.conform_metrics(rows, loaded_at).withColumn("delivery", month))
    return {**new, "gross_sales": {k.Metrics: k.Value for k in kpis}["Gross Sales"]}


def backfill(spark: SparkSession, silver: DataFrame, target: str, loaded_at: dt.datetime,
             rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Load ``silver`` into the warehouse at ``target`` by monthly delivery; one row per delivery, as ``DELIVERIES``.

    Lines before the first readable time join the first delivery.  Each
    delivery adds a row to the run log under the target.
    """
    staging = work_folder(spark, "deliveries")
    write_table(with_delivery(silver), staging, "lines", partition_by=["delivery"])
    staged = spark.read.schema(f"{silver._jdf.schema().toDDL()}, delivery date").parquet(os.path.join(staging, "lines"))
    sizes = {r.delivery: r["count"] for r in staged.groupBy("delivery").count().collect()}
    months = sorted(m for m in sizes if m) or list(sizes)
    rows = []
    for month in months:
        mine = F.col("delivery").eqNullSafe(F.lit(month).cast("date"))
        count = sizes[month]
        if month == months[0] and month and None in sizes:
            mine, count = mine | F.col("delivery").isNull(), count + sizes[None]
        with logged_stage(spark, os.path.join(target, "run_log"), "load", rules) as stage:
            loaded = load_delivery(spark, staged.where(mine).drop("delivery"), target, month, loaded_at, rules)
            stage.rows = loaded["new_facts"]
        rows.append((month, count, *loaded.values()))
    return spark.createDataFrame(rows, DELIVERIES)


# ---------------------------------------------------------------- check SQL
# What each delivery brings, from one look at the whole history (see layer_sql).

WAREHOUSE_BACKFILL_SQL = W.LAYER_LINES_SQL + """
, seen AS (
  SELECT line_no, date_trunc('month', max(InvoiceDate) OVER (ORDER BY line_no))::DATE AS month FROM silver_lines),
arrivals AS (SELECT line_no, COALESCE(month, (SELECT min(month) FROM seen)) AS delivery FROM seen),
firsts AS (
  SELECT 'country' AS kind, min(line_no) AS line_no FROM silver_lines WHERE Country IS NOT NULL GROUP BY Country
  UNION ALL SELECT 'date', min(line_no) FROM silver_lines WHERE InvoiceDate IS NOT NULL GROUP BY InvoiceDate
  UNION ALL SELECT 'product', min(line_no) FROM silver_lines WHERE StockCode IS NOT NULL GROUP BY StockCode
  UNION ALL SELECT 'customer', min(line_no) FROM fact_rows WHERE CustomerID <> 'Unknown' GROUP BY CustomerID
  UNION ALL SELECT 'customer', min(line_no) FROM silver_lines HAVING count(*) > 0
  UNION ALL SELECT 'fact', line_no FROM fact_rows)
SELECT a.delivery, count(DISTINCT a.line_no) AS lines,
  count(*) FILTER (WHERE f.kind = 'country') AS new_countries, count(*) FILTER (WHERE f.kind = 'date') AS new_dates,
  count(*) FILTER (WHERE f.kind = 'customer') AS new_customers, count(*) FILTER (WHERE f.kind = 'product') AS new_products,
  count(*) FILTER (WHERE f.kind = 'fact') AS new_facts,
  (SELECT COALESCE(sum(s.total_value), 0) FROM fact_rows s JOIN arrivals b USING (line_no)
   WHERE s.TransactionType = 'Sale' AND (b.delivery <= a.delivery OR a.delivery IS NULL)) AS gross_sales
FROM arrivals a LEFT JOIN firsts f USING (line_no) GROUP BY a.delivery
"""
