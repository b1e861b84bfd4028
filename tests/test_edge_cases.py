"""Hand-worked expectations on small invented inputs.

The fifteen lines below are made up for the test: two repeated lines, fee
lines, reversals, a reversed marketplace fee, an adjustment with a negative
price, guest lines and missing descriptions.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.sources.export import INVOICE_LINE_SCHEMA

# line_no, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
F2_ROWS = [
    (1, "100001", "P1", None, 6, "12/1/2010 8:26", 2.50, 11.0, "United Kingdom"),
    (2, "100001", "P2", "RED MUG", 2, "12/1/2010 8:26", 4.00, 11.0, "United Kingdom"),
    (3, "100001", "P2", "RED MUG", 2, "12/1/2010 8:26", 4.00, 11.0, "United Kingdom"),
    (4, "100002", "P1", "BLUE JAR", 3, "12/1/2010 23:00", 2.50, 12.0, "France"),
    (5, "100002", "P2", "RED MUG", 3, "12/1/2010 23:00", 4.00, 12.0, "France"),
    (6, "100002", "POST", "POSTAGE", 1, "12/1/2010 23:00", 18.00, 12.0, "France"),
    (7, "100003", "P2", "damaged", 1, "12/3/2010 9:00", 4.00, 11.0, "Spain"),
    (8, "100004", "P3", None, 6000, "12/3/2010 12:50", 0.10, None, "United Kingdom"),
    (9, "100004", "DOT", "WEB POSTAGE", 1, "12/3/2010 12:50", 5.00, None, "United Kingdom"),
    (10, "C100005", "P1", "BLUE JAR", -1, "12/4/2010 10:00", 2.50, 12.0, "France"),
    (11, "C100005", "POST", "POSTAGE", -1, "12/4/2010 10:00", 18.00, 12.0, "France"),
    (12, "C100006", "AMAZONFEE", "MARKET FEE", -1, "12/4/2010 11:00", 30.00, None, "United Kingdom"),
    (13, "A100007", "B", "BAD DEBT", 1, "12/4/2010 12:00", -50.00, None, "United Kingdom"),
    (14, "100008", "P1", None, -5, "12/4/2010 13:00", 0.00, None, "United Kingdom"),
    (15, "100008", "P2", "RED MUG", 1, "12/4/2010 13:00", 0.00, 13.0, "United Kingdom"),
]


def _folder(spark, rows):
    root = tempfile.mkdtemp(prefix="tillroll-edge-")
    spark.createDataFrame(rows, INVOICE_LINE_SCHEMA).coalesce(1).write.parquet(
        os.path.join(root, "invoice_lines.parquet"))
    return root


@pytest.fixture(scope="module")
def f2(spark):
    return _folder(spark, F2_ROWS)


def _dict(df, key, *vals):
    return {r[key]: tuple(r[v] for v in vals) for r in df.collect()}


def test_null_recoverability_and_repair(spark, f2):
    r = jobs.null_recoverability_customer(spark, f2).first()
    assert (r.keys_with_null, r.keys_with_value, r.keys_with_both, r.null_rows) == (4, 5, 1, 5)
    rep = _dict(jobs.description_repair(spark, f2), "line_no", "Description")
    assert rep[1] == ("BLUE JAR",) and rep[14] == ("BLUE JAR",) and rep[7] == ("RED MUG",) and rep[8] == (None,)
    s = jobs.repair_summary(spark, f2).first()
    assert (s.recovered, s.nulls_after, s.distinct_drop) == (2, 1, 1)


def test_duplicates_and_inconsistent(spark, f2):
    d = jobs.duplicate_lines(spark, f2).collect()
    assert [(r.line_no, r.first_line_no, r.copy_number) for r in d] == [(3, 2, 2)]
    bad = sorted(r.line_no for r in jobs.inconsistent_lines(spark, f2).collect())
    assert bad == [6, 9, 10, 11, 12, 13, 14, 15]


def test_classes_keys_and_customers(spark, f2):
    t = _dict(jobs.transaction_classes(spark, f2), "line_no", "TransactionType")
    assert {k for k, v in t.items() if v == ("Sale",)} == {1, 2, 3, 4, 5, 7, 8}
    assert {k for k, v in t.items() if v == ("Fee",)} == {6, 9}
    assert {k for k, v in t.items() if v == ("Cancellation",)} == {10, 12, 13}
    reasons = _dict(jobs.unclassified_lines(spark, f2), "line_no", "reason")
    assert reasons == {11: ("reversed_fee",), 14: ("non_positive",), 15: ("non_positive",)}
    assert _dict(jobs.dim_country(spark, f2), "Country", "CountryID") == {
        "United Kingdom": (1,), "France": (2,), "Spain": (3,)}
    assert jobs.dim_date(spark, f2).count() == 8
    assert _dict(jobs.dim_customer(spark, f2), "CustomerID", "CountryID") == {
        "11.0": (1,), "12.0": (2,), "Unknown": (1,), "nan": (1,)}


def test_rfm_favourites_and_kpis(spark, f2):
    rfm = {k: (v[0], v[1], round(v[2], 2)) for k, v in
           _dict(jobs.rfm(spark, f2), "CustomerID", "Recency", "Frequency", "Monetary").items()}
    assert rfm == {"11.0": (0, 2, 35.0), "12.0": (1, 1, 19.5), "Unknown": (0, 1, 600.0)}
    fav = _dict(jobs.most_purchased_products(spark, f2), "CustomerID", "StockCode", "UnitsSold", "Transactions")
    assert fav == {"12.0": ("P1", 3, 1), "Unknown": ("P3", 6000, 1)}
    kpi = {k: round(v[0], 2) for k, v in _dict(jobs.kpi_metrics(spark, f2), "Metrics", "Value").items()}
    assert kpi == {"Gross Sales": 654.5, "Net Sales": 549.0, "Total Orders": 4.0, "Distinct Customers": 4.0,
                   "Distinct Products": 7.0, "Product Units Sold": 6017.0}
    assert round(jobs.load_total(spark, f2).first().total_vendas, 2) == 595.0


def test_daily_sales_and_quality(spark, f2):
    daily = _dict(jobs.daily_sales(spark, f2), "data", "total_vendas", "receita_total")
    assert daily == {dt.date(2010, 12, 1): (2, 68.5), dt.date(2010, 12, 3): (2, 609.0),
                     dt.date(2010, 12, 4): (4, -100.5)}
    out = jobs.iqr_outliers_quantity(spark, f2).collect()
    assert len(out) == 2 and (out[0].lower_fence, out[0].upper_fence) == (-3.75, 6.25)
    v = _dict(jobs.validity_outliers(spark, f2), "column_name", "lower_fence", "upper_fence", "outliers")
    assert v["Quantity"] == (-2.0, 6.0, 2)
    c = jobs.consistency_counts(spark, f2).first()
    assert tuple(c) == (4, 3, 3, 1, 4)
    dims = {k: round(v[0], 2) for k, v in _dict(jobs.quality_dimensions(spark, f2), "dimension", "score").items()}
    assert dims == {"completeness": 96.0, "uniqueness": 93.33, "consistency": 53.33, "validity": 86.67}
    q = jobs.quality_score(spark, f2).first()
    assert round(q.score, 2) == 84.93 and q.grade == "BOM"


def test_empty_export(spark):
    root = _folder(spark, [])
    q = jobs.quality_score(spark, root).first()
    assert q.score is None and q.grade is None
    kpi = {r.Metrics: r.Value for r in jobs.kpi_metrics(spark, root).collect()}
    assert kpi["Distinct Customers"] == 1.0 and kpi["Gross Sales"] == 0.0
    assert jobs.load_total(spark, root).first().total_vendas is None
    assert jobs.rfm(spark, root).count() == 0
    assert jobs.quantity_histogram(spark, root).count() == 0
    assert jobs.completeness(spark, root).where(F.col("pct_filled").isNotNull()).count() == 0


def test_null_keys_tokens_and_bad_dates(spark):
    # made up for the test: tokens for missing values, a null code, unreadable times
    rows = [
        (1, "200001", None, "NA", 2, "13/1/2011 9:00", 1.0, 5.0, "NA"),
        (2, "NA", "P9", "", 1, "2011-01-02 10:00", 2.0, 5.0, "France"),
        (3, "200002", "P9", "GLASS", 1, "1/2/2011 24:00", 3.0, None, "France"),
        (4, "200002", "P9", "GLASS", 1, "1/2/2011 9:05", 3.0, None, "France"),
        (4, "200002", "P9", "GLASS", 1, "1/2/2011 9:05", 3.0, None, "France"),
    ]
    root = _folder(spark, rows)
    b = _dict(jobs.bronze_ingest(spark, root), "line_no", "InvoiceNo", "StockCode", "Description", "Country")
    assert b == {1: ("200001", None, None, None), 2: (None, "P9", None, "France"),
                 3: ("200002", "P9", "GLASS", "France"), 4: ("200002", "P9", "GLASS", "France")}
    assert sorted(r.line_no for r in jobs.unparseable_dates(spark, root).collect()) == [1, 2, 3]
    t = _dict(jobs.transaction_classes(spark, root), "line_no", "TransactionType", "CustomerID", "DateID")
    assert t[1] == ("Sale", "5.0", None) and t[2][0] == "Sale" and t[4] == ("Sale", "Unknown", 1)
