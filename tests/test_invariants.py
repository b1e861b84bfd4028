"""Laws that hold on any input: row accounting, dense keys, no orphans, idempotence, repartitioning."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators import analytics as A
from tillroll.operators import silver as S
from tillroll.operators import star
from tillroll.operators.bronze import bronze_lines

from .conftest import data_dir

ROOT = data_dir("odd")


def _dense(df, col):
    r = df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(col).alias("d"),
               F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return r.n == r.d and (r.n == 0 or (r.lo == 1 and r.hi == r.n))


def test_row_accounting(spark):
    raw = jobs.raw_lines(spark, ROOT)
    silver = jobs.silver_build(spark, ROOT)
    n = raw.select("line_no").distinct().count()
    assert jobs.bronze_ingest(spark, ROOT).count() == n == silver.count()
    facts = jobs.transaction_classes(spark, ROOT).select("line_no")
    left = jobs.unclassified_lines(spark, ROOT).select("line_no")
    assert facts.join(left, "line_no").count() == 0
    assert facts.count() + left.count() == n


def test_monetary_equals_gross_sales(spark):
    monetary = jobs.rfm(spark, ROOT).agg(F.sum("Monetary")).first()[0]
    gross = {r.Metrics: r.Value for r in jobs.kpi_metrics(spark, ROOT).collect()}["Gross Sales"]
    assert monetary == pytest.approx(gross, rel=1e-9)


def test_dense_keys_and_no_orphans(spark):
    countries, dates = jobs.dim_country(spark, ROOT), jobs.dim_date(spark, ROOT)
    assert _dense(countries, "CountryID") and _dense(dates, "DateID")
    assert _dense(jobs.warehouse_fact_conform(spark, ROOT), "fact_id")
    facts = jobs.transaction_classes(spark, ROOT)
    for col, dim in [("DateID", dates), ("CountryID", countries), ("CustomerID", jobs.dim_customer(spark, ROOT)),
                     ("StockCode", jobs.dim_product(spark, ROOT))]:
        orphans = facts.where(F.col(col).isNotNull()).join(dim.select(col), col, "left_anti").count()
        assert orphans == 0, col


def test_repair_is_idempotent(spark):
    b = jobs.bronze(spark, ROOT, ["StockCode", "Description"])
    once = S.repair_descriptions(b)
    twice = S.repair_descriptions(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_results_survive_repartitioning(spark):
    raw = jobs.raw_lines(spark, ROOT)
    cols = ["line_no", "InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]

    def rfm_of(r):
        return A.rfm(star.classified_lines(S.silver_table(bronze_lines(r, jobs.CLASSIFY_COLUMNS))))

    a = rfm_of(raw)
    b = rfm_of(raw.select(*cols, "Description").repartition(13, "Country").sortWithinPartitions(F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    ids_a = jobs.warehouse_fact_conform(spark, ROOT).select("fact_id", "invoiceno", "stockcode", "quantity")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        ids_b = jobs.warehouse_fact_conform(spark, ROOT).select("fact_id", "invoiceno", "stockcode", "quantity")
        assert ids_a.exceptAll(ids_b).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
