"""Hand-worked cases for baskets, lapsed customers, prices, rounding, large prices and long chains."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.functions.money import rounded_mean
from tillroll.operators.graph import connected_components

SCHEMA = ("line_no long, InvoiceNo string, StockCode string, Description string, Quantity long, "
          "InvoiceDate string, UnitPrice double, CustomerID double, Country string")


@pytest.fixture()
def shop(spark, scratch_dir):
    def write(rows):
        lines = [(i, inv, code, "MUG", q, day, price, who, "France") for i, (inv, code, q, day, price, who) in enumerate(rows)]
        spark.createDataFrame(lines, SCHEMA).write.parquet(os.path.join(scratch_dir, "invoice_lines.parquet"))
        return scratch_dir
    return write


def test_baskets_churn_and_prices(spark, shop):
    root = shop([("500001", "A", 1, "1/1/2011 9:00", 2.0, 1.0), ("500001", "B", 4, "1/1/2011 9:00", 3.0, 1.0),
                 ("500002", "A", 1, "1/2/2011 9:00", 2.0, 2.0), ("500003", "A", 2, "1/3/2011 9:00", 2.5, None),
                 ("500004", "A", 1, "6/1/2011 9:00", 2.0, 2.0)])
    found = {(r.measure, r.lower, r.upper): r.invoices for r in jobs.basket_size_distribution(spark, root).collect()}
    assert found == {("lines", 1, 1): 3, ("lines", 2, 3): 1, ("units", 1, 1): 2, ("units", 2, 3): 1, ("units", 4, 7): 1}
    lapsed = jobs.customer_churn_flags(spark, root).collect()
    assert [tuple(r) for r in lapsed] == [("1.0", dt.datetime(2011, 1, 1, 9), 151, 14.0)]
    prices = jobs.price_change_history(spark, root).where("StockCode = 'A'").orderBy("valid_from").collect()
    assert [(str(r.valid_from), str(r.valid_to), r.UnitPrice, r.charged_prices) for r in prices] == [
        ("2011-01-01", "2011-01-02", 2.0, [2.0]), ("2011-01-03", "2011-01-03", 2.5, [2.5]), ("2011-06-01", "2011-06-01", 2.0, [2.0])]
    assert {r.line_no for r in jobs.customer_drilldown(spark, root).collect()} == {0, 1}


def test_a_price_beyond_every_type_is_null_and_counted(spark, shop):
    root = shop([("500001", "A", 1, "1/1/2011 9:00", 1e15, 1.0), ("500002", "A", 1, "1/1/2011 9:00", 1e30, 1.0)])
    assert [r.unitprice for r in jobs.warehouse_fact_conform(spark, root).collect()] == [None, None]
    broken = {r[1]: r[2] for r in jobs.constraint_violations(spark, root).collect()}
    assert broken["unitprice_overflow"] == 2
    assert jobs.rfm(spark, root).count() == 1


def test_mean_is_rounded_once(spark):
    df = spark.sql("SELECT CAST(x AS DECIMAL(38,6)) AS x FROM VALUES (0.019999), (0), (0), (0) AS t(x)")
    assert df.agg(rounded_mean(F.sum("x"), F.count("*"))).first()[0] == 0.0
    assert df.agg(rounded_mean(-F.sum("x") - F.lit(0.000001).cast("decimal(38,6)"), F.count("*"))).first()[0] == -0.01


def test_long_chain_is_one_component(spark):
    chain = spark.range(150).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert connected_components(chain).select("component").distinct().collect() == [(0,)]
    assert connected_components(chain.limit(0)).count() == 0


def test_stream_reads_a_table_stored_as_a_folder(spark, shop):
    root = shop([("500001", "A", 1, "1/1/2011 9:00", 2.0, 1.0), ("500002", "A", 1, "1/1/2011 9:00", 2.0, 1.0)])
    assert jobs.stream_bronze_ingest(spark, root).count() == 2
