"""Jobs: each query of the library as a function of (spark, root).

``root`` is a folder holding the input tables as Parquet (``invoice_lines``,
``run_log`` and the warehouse tables ``wh_dim_country``, ``wh_dim_product``,
``wh_dim_customer``).  Every job reads the whole tables, derives the layer it
needs (bronze, silver, gold) as one lazy plan, and returns a DataFrame; nothing
is collected.  Jobs project the columns they need before the bronze
deduplication so that its shuffle carries no unused text.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import DEFAULT_RULES
from tillroll.operators import analytics as A
from tillroll.operators import approx as X
from tillroll.operators import baskets as B
from tillroll.operators import breaks, cube, loyalty, spelling
from tillroll.operators import forecast as D
from tillroll.operators import habits as H
from tillroll.operators import monitoring as M
from tillroll.operators import quality as Q
from tillroll.operators import reports as R
from tillroll.operators import returns as C
from tillroll.operators import segments as G
from tillroll.operators import silver as S
from tillroll.operators import star
from tillroll.operators import warehouse as W
from tillroll.operators import recommend as P
from tillroll.operators.bronze import BRONZE_COLUMNS, bronze_lines, lineage_stamp
from tillroll.plans.backfill import backfill
from tillroll.plans.erasure import WAREHOUSE_CUSTOMERS, erase_customers
from tillroll.plans.gold import Gold, build_gold
from tillroll.plans.load import append_load, replace_load
from tillroll.plans.medallion import (Layout, bronze_stage, gold_stage, run_medallion, run_stage, silver_stage,
                                      stored_facts)
from tillroll.plans.runlog import logged_stage
from tillroll.sources.export import (WH_COUNTRY_SCHEMA, WH_CUSTOMER_SCHEMA, WH_PRODUCT_SCHEMA, read_invoice_lines,
                                     read_parquet_table, read_run_log, table_path)
from tillroll.sources.tables import measured, read_table, write_table
from tillroll.streaming.jobs import stream_bronze, stream_silver
from tillroll.streaming.jobs import stream_customer_rfm as stream_rfm
from tillroll.streaming.jobs import stream_daily_sales as stream_daily
from tillroll.streaming.jobs import stream_quality_counters as stream_quality

# Ingest stamp used when a job is run without one: a fixed time and source
# name make reruns reproducible.
DEFAULT_INGEST_TIME = dt.datetime(2011, 12, 10, 0, 0, 0)
DEFAULT_SOURCE = "invoice_lines.parquet"

CLASSIFY_COLUMNS = ["InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]


# ---------------------------------------------------------------- layers

def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """The export as typed rows, as they arrive (copies of a line included)."""
    return read_invoice_lines(spark, table_path(root, "invoice_lines"))


def bronze(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Bronze content (one row per line_no), optionally limited to some columns."""
    return bronze_lines(raw_lines(spark, root), columns)


def bronze_stamped(spark: SparkSession, root: str, ingested_at: dt.datetime = DEFAULT_INGEST_TIME,
                   source: str = DEFAULT_SOURCE) -> DataFrame:
    return lineage_stamp(bronze(spark, root), ingested_at, source).select(*BRONZE_COLUMNS)


def silver(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Silver lines; with ``columns`` only those export columns (plus line_no)."""
    return S.silver_table(bronze(spark, root, columns))


def silver_stamped(spark: SparkSession, root: str) -> DataFrame:
    return S.silver_table(bronze_stamped(spark, root))


def classified(spark: SparkSession, root: str) -> DataFrame:
    return star.classified_lines(silver(spark, root, CLASSIFY_COLUMNS))


def gold_dims(spark: SparkSession, root: str):
    """(silver projection, dim_country, dim_date) for the fact table."""
    sv = silver(spark, root, CLASSIFY_COLUMNS)
    return sv, measured(star.dim_country(sv)), measured(star.dim_date(sv))


def facts(spark: SparkSession, root: str) -> DataFrame:
    sv, countries, dates = gold_dims(spark, root)
    return star.fact_all(star.classified_lines(sv), dates, countries)


def _kept(df: DataFrame, target: str | None, name: str, notes: tuple[str, ...] = ()) -> DataFrame:
    """``df``; with a ``target`` folder, its table ``name`` is replaced by ``df`` without the columns ``notes``."""
    if target is None:
        return df
    stored = measured(df)
    write_table(stored.drop(*notes), target, name)
    return stored


# ---------------------------------------------------------------- bronze / silver

def bronze_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Bronze: each line number once, missing-value tokens as null, stamped with ingest time and source.

    With a pipeline folder as ``target``, its bronze table is replaced and the stage logged.
    """
    if target is None:
        return bronze_stamped(spark, root)
    layout = Layout(target)
    run_stage(spark, layout, "bronze", lambda: bronze_stage(
        spark, table_path(root, "invoice_lines"), False, layout, DEFAULT_INGEST_TIME, DEFAULT_SOURCE, DEFAULT_RULES))
    return read_table(spark, layout.bronze, "dados_brutos")


def silver_build(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Silver: every bronze line with its code's canonical description and its parsed invoice time.

    With a pipeline folder as ``target``, silver and its audits are made from the folder's bronze table, and the stage is logged.
    """
    if target is None:
        return silver_stamped(spark, root)
    layout = Layout(target)
    run_stage(spark, layout, "silver", lambda: silver_stage(spark, layout, DEFAULT_RULES))
    return read_table(spark, layout.silver, "dados_limpos")


def first_valid_description(spark: SparkSession, root: str) -> DataFrame:
    """Each stock code's first non-null description in export order (the repair lookup)."""
    return S.first_valid_description(bronze(spark, root, ["StockCode", "Description"]))


def description_repair(spark: SparkSession, root: str) -> DataFrame:
    """Every line's original and repaired description."""
    b = bronze(spark, root, ["StockCode", "Description"])
    return S.repair_descriptions(b, keep_original=True) \
        .select("line_no", "StockCode", "original_description", "Description")


def repair_summary(spark: SparkSession, root: str) -> DataFrame:
    """Nulls recovered and left by the repair, and how far distinct descriptions shrank."""
    b = bronze(spark, root, ["StockCode", "Description"])
    return S.repair_summary(S.repair_descriptions(b, keep_original=True))


def null_recoverability_customer(spark: SparkSession, root: str) -> DataFrame:
    """Invoices with missing and with known customer ids, and missing-id lines."""
    return S.null_recoverability(bronze(spark, root, ["InvoiceNo", "CustomerID"]), "InvoiceNo", "CustomerID")


def null_recoverability_description(spark: SparkSession, root: str) -> DataFrame:
    """Stock codes with missing and with known descriptions, and missing-description lines."""
    return S.null_recoverability(bronze(spark, root, ["StockCode", "Description"]), "StockCode", "Description")


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Second and later copies of a line's content, with the first copy and the copy number."""
    return S.duplicate_lines(S.repaired_content(bronze(spark, root)))


def bulk_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines with more than 5000 units."""
    return S.bulk_lines(bronze(spark, root, ["InvoiceNo", "StockCode", "Quantity", "UnitPrice", "CustomerID"]))


def inconsistent_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that are reversals, have non-positive quantity or price, or bill a fee."""
    return S.inconsistent_lines(bronze(spark, root, ["InvoiceNo", "StockCode", "Quantity", "UnitPrice"]))


def unparseable_dates(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Lines whose invoice time is missing or unreadable; with ``target``, also put aside there as a table."""
    return _kept(S.unparseable_dates(bronze(spark, root, ["InvoiceNo", "InvoiceDate"])), target, "quarantine_unparseable_dates")


def description_variants(spark: SparkSession, root: str) -> DataFrame:
    """Stock codes typed with more than one description."""
    return S.description_variants(bronze(spark, root, ["StockCode", "Description"]))


def customer_country_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose lines name more than one country."""
    return S.customer_country_conflicts(bronze(spark, root, ["CustomerID", "Country"]))


def product_drilldown(spark: SparkSession, root: str, code: str | None = None) -> DataFrame:
    """Lines of ``code``, or of the busiest stock code when none is given."""
    return S.product_drilldown(
        bronze(spark, root, ["InvoiceNo", "StockCode", "Description", "Quantity", "UnitPrice", "CustomerID"]), code)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose time lies over a day behind the latest time seen earlier in the export."""
    return S.late_arrivals(bronze(spark, root, ["InvoiceNo", "InvoiceDate"]))


# ---------------------------------------------------------------- gold

def dim_country(spark: SparkSession, root: str) -> DataFrame:
    """Country dimension, numbered by first appearance."""
    return star.dim_country(silver(spark, root, ["Country"]))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension over distinct invoice minutes, numbered by first appearance."""
    return star.dim_date(silver(spark, root, ["InvoiceDate"]))


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension: every stock code with its first line's description."""
    return star.dim_product(bronze(spark, root, ["StockCode", "Description"]))


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension: every fact customer with the country of their first sale, fee or cancellation."""
    sv = silver(spark, root, CLASSIFY_COLUMNS)
    return star.dim_customer(star.with_country_ids(star.classified_lines(sv), measured(star.dim_country(sv))))


def transaction_classes(spark: SparkSession, root: str) -> DataFrame:
    """The fact table: Sale, Fee and Cancellation lines with date and country ids."""
    return facts(spark, root)


def gold_build(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The gold fact table, as transaction_classes.

    With a pipeline folder as ``target``, all gold tables are made from the folder's silver table, and the stage is logged.
    """
    if target is None:
        return facts(spark, root)
    layout = Layout(target)
    run_stage(spark, layout, "gold", lambda: gold_stage(spark, layout, DEFAULT_RULES))
    return stored_facts(spark, layout, DEFAULT_RULES)


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sale rows of the fact table."""
    return star.facts_of_type(facts(spark, root), DEFAULT_RULES.sale)


def fact_fees(spark: SparkSession, root: str) -> DataFrame:
    """Fee rows of the fact table."""
    return star.facts_of_type(facts(spark, root), DEFAULT_RULES.fee)


def fact_cancellations(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation rows of the fact table."""
    return star.facts_of_type(facts(spark, root), DEFAULT_RULES.cancellation)


def unclassified_lines(spark: SparkSession, root: str) -> DataFrame:
    """Silver lines of no fact type, with the reason."""
    return star.unclassified_lines(silver(spark, root, ["InvoiceNo", "StockCode", "Quantity", "UnitPrice"]))


# ---------------------------------------------------------------- analytics

def rfm(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return A.rfm(classified(spark, root))


def top_product_by_units(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's product with the most units."""
    return A.top_product_by_units(classified(spark, root))


def top_product_by_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's product on the most invoices."""
    return A.top_product_by_invoices(classified(spark, root))


def most_purchased_products(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose two favourites agree, with both measures."""
    return A.most_purchased_products(classified(spark, root))


def kpi_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The six KPIs; the dimension row counts come from their keys alone, without the lookups."""
    sv = silver(spark, root, CLASSIFY_COLUMNS)
    cl = star.classified_lines(sv)
    return A.kpi_metrics(cl, star.customer_keys(cl), star.product_codes(sv))


def transaction_type_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lines, units, value, invoices and customers per fact type."""
    return A.transaction_type_totals(classified(spark, root))


def load_total(spark: SparkSession, root: str) -> DataFrame:
    """Sum of total_value over the whole fact table."""
    return A.load_total(classified(spark, root))


def country_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Gross, cancelled, fee and net value, orders and customers per country."""
    return A.country_sales_summary(classified(spark, root))


def monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Gross, net, orders, units and customers per month."""
    return A.monthly_kpis(classified(spark, root))


def product_return_rates(spark: SparkSession, root: str) -> DataFrame:
    """Units sold and cancelled per product, and the cancelled share."""
    return A.product_return_rates(classified(spark, root))


def wholesale_customers(spark: SparkSession, root: str) -> DataFrame:
    """The 20 largest customers by gross sales."""
    return A.wholesale_customers(classified(spark, root))


def invoice_basket_stats(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per sales invoice."""
    return A.invoice_basket_stats(classified(spark, root))


def weekday_hour_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines, invoices and value per weekday and hour."""
    return A.weekday_hour_sales(classified(spark, root))


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer: country, RFM, favourite product, cancelled and fee value."""
    sv = silver(spark, root, CLASSIFY_COLUMNS)
    countries = measured(star.dim_country(sv))
    cl = star.classified_lines(sv)
    return A.customer_profile_lines(star.with_country_ids(cl, countries), countries,
                                    A.most_purchased_products(cl))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly first-purchase cohorts and their return in later months."""
    return A.cohort_retention(classified(spark, root))


# ---------------------------------------------------------------- SQL reports

def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Report: distinct invoices and revenue per day."""
    return R.daily_sales(silver(spark, root, ["InvoiceNo", "InvoiceDate", "Quantity", "UnitPrice"]))


def customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Report: known customers and mean line value per country."""
    return R.customers_by_country(silver(spark, root, ["CustomerID", "Country", "Quantity", "UnitPrice"]))


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Report: the ten descriptions with the highest revenue."""
    return R.top_products_by_revenue(silver(spark, root, ["StockCode", "Description", "Quantity", "UnitPrice"]))


def sql_reports(spark: SparkSession, root: str) -> DataFrame:
    """The four reports run through spark.sql over silver, stacked in one long table."""
    return R.sql_reports_long(spark, silver(spark, root))


# ---------------------------------------------------------------- quality

def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of Quantity, UnitPrice and CustomerID."""
    return Q.describe_numeric(silver(spark, root, Q.NUMERIC_COLUMNS))


def iqr_outliers_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Quantity outliers by the interquartile rule over all lines."""
    return Q.iqr_outliers(silver(spark, root, ["Quantity"]))


def completeness(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of filled cells per checked column and overall."""
    return Q.completeness(silver_stamped(spark, root))


def missing_values(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of the columns that have nulls."""
    return Q.missing_values(silver_stamped(spark, root))


def uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Rows, repeated rows and the unique share."""
    return Q.uniqueness(silver_stamped(spark, root))


def consistency_counts(spark: SparkSession, root: str) -> DataFrame:
    """Five overlapping counts of suspicious lines."""
    return Q.consistency_counts(silver(spark, root, ["InvoiceNo", "StockCode", "Quantity", "UnitPrice"]))


def validity_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Quantity and price outlier counts (quartiles over positive values)."""
    return Q.validity_outliers(silver(spark, root, ["Quantity", "UnitPrice"]))


def quantity_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width histogram of positive quantities up to the 95th percentile."""
    return Q.quantity_histogram(silver(spark, root, ["Quantity"]))


def quality_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """The four quality scores."""
    return Q.quality_dimensions(silver_stamped(spark, root))


def quality_score(spark: SparkSession, root: str) -> DataFrame:
    """The weighted quality score and its grade."""
    return Q.quality_score(silver_stamped(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Every quality measure, the four scores, the weighted score and the grade."""
    return Q.quality_report(silver_stamped(spark, root))


# ---------------------------------------------------------------- run log

def run_log(spark: SparkSession, root: str) -> DataFrame:
    """The stage run log."""
    return read_run_log(spark, table_path(root, "run_log"))


def run_success_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of logged stage runs that succeeded."""
    return M.run_success_rate(run_log(spark, root))


def stage_mean_duration(spark: SparkSession, root: str) -> DataFrame:
    """Mean seconds per stage."""
    return M.stage_mean_duration(run_log(spark, root))


def run_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Logged runs per status."""
    return M.run_status_counts(run_log(spark, root))


def run_monitoring(spark: SparkSession, root: str) -> DataFrame:
    """Runs, successes, failures, success rate, mean seconds and last run per stage."""
    return M.run_monitoring(run_log(spark, root))


def run_daily_health(spark: SparkSession, root: str) -> DataFrame:
    """Per run date: completion, failures, reruns, seconds and rows loaded."""
    return M.run_daily_health(run_log(spark, root))


# ---------------------------------------------------------------- warehouse

DEFAULT_LOAD_TIME = DEFAULT_INGEST_TIME


def wh_tables(spark: SparkSession, root: str):
    """The existing warehouse dimensions (country, product, customer) of ``root``."""
    return (read_parquet_table(spark, table_path(root, "wh_dim_country"), WH_COUNTRY_SCHEMA),
            read_parquet_table(spark, table_path(root, "wh_dim_product"), WH_PRODUCT_SCHEMA),
            read_parquet_table(spark, table_path(root, "wh_dim_customer"), WH_CUSTOMER_SCHEMA))


def gold(spark: SparkSession, root: str) -> Gold:
    """The gold tables over silver lines stored once, as each table reads them."""
    return build_gold(measured(silver(spark, root, CLASSIFY_COLUMNS + ["Description"])))


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a writing job, under the session's warehouse folder."""
    base = spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(base, "tillroll_runs", f"{name}-{uuid.uuid4().hex}")


def warehouse_fact_conform(spark: SparkSession, root: str) -> DataFrame:
    """The fact table with declared types, cents, fact ids and a load time."""
    return W.conform_fact(facts(spark, root), DEFAULT_LOAD_TIME)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Breaches of the warehouse's keys, required columns, lengths and ranges per rule."""
    g = gold(spark, root)
    return W.constraint_violations(g.dim_country, g.dim_date, g.dim_customer, g.dim_product, g.fact_all)


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Fact keys with no parent in the existing warehouse dimensions."""
    c, p, u = wh_tables(spark, root)
    return W.foreign_key_violations(classified(spark, root), c, p, u)


def append_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Gold dimension members already in the warehouse, and whether they differ."""
    c, p, u = wh_tables(spark, root)
    g = gold(spark, root)
    return W.append_key_conflicts(g.dim_country, g.dim_product, g.dim_customer, c, p, u)


def country_dim_merge(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The warehouse country dimension merged with the gold countries; replaces the table in ``target``, if given."""
    c, _, _ = wh_tables(spark, root)
    merged = W.merge_country_dim(star.dim_country(silver(spark, root, ["Country"])), c, DEFAULT_LOAD_TIME)
    return _kept(merged, target, "dim_country", ("is_new",))


def product_dim_merge(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The warehouse product dimension merged with the gold products; replaces the table in ``target``, if given."""
    _, p, _ = wh_tables(spark, root)
    merged = W.merge_product_dim(star.dim_product(bronze(spark, root, ["StockCode", "Description"])), p, DEFAULT_LOAD_TIME)
    return _kept(merged, target, "dim_product", ("change",))


def customer_dim_merge(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The warehouse customer dimension merged with the gold customers; replaces the table in ``target``, if given."""
    c, _, u = wh_tables(spark, root)
    sv = silver(spark, root, CLASSIFY_COLUMNS)
    countries = measured(star.dim_country(sv))
    customers = star.dim_customer(star.with_country_ids(star.classified_lines(sv), countries))
    merged = W.merge_country_dim(countries, c, DEFAULT_LOAD_TIME)
    return _kept(W.merge_customer_dim(customers, countries, u, merged, DEFAULT_LOAD_TIME), target, "dim_customer", ("change",))


def warehouse_replace_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the conformed gold tables into a warehouse folder (a new one by default)."""
    target = target or run_folder(spark, "warehouse")
    with logged_stage(spark, os.path.join(target, "run_log"), "load") as stage:
        loaded = replace_load(spark, gold(spark, root), target, DEFAULT_LOAD_TIME)
        stage.rows = loaded.where("table_name = 'fact_all'").first().row_count
    return loaded


def warehouse_append_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append the day's gold tables onto the earlier load held by the wh_ tables of ``root``."""
    if target is None:
        target = run_folder(spark, "warehouse-append")
        c, p, u = wh_tables(spark, root)
        for name, df in [("dim_country", c), ("dim_product", p), ("dim_customer", u)]:
            write_table(df, target, name)
    with logged_stage(spark, os.path.join(target, "run_log"), "load") as stage:
        changes = append_load(spark, gold(spark, root), target, DEFAULT_LOAD_TIME)
        stage.rows = changes.where("table_name = 'fact_all'").first().inserted
    return changes


def warehouse_backfill(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the history of ``root`` month by month into one warehouse folder (a new one by default)."""
    return backfill(spark, silver(spark, root, CLASSIFY_COLUMNS + ["Description"]), target or run_folder(spark, "backfill"),
                    DEFAULT_LOAD_TIME)


def customer_erasure(spark: SparkSession, root: str, customers: DataFrame | None = None, target: str | None = None,
                     days: int = 180) -> DataFrame:
    """Erase ``customers`` (a CustomerID text column) from every stored table of a pipeline folder.

    By default these are the customers without a sale in the last ``days`` days.
    Without a ``target`` folder, the layers of ``root`` are first stored in a new one.
    """
    if target is None:
        target = run_folder(spark, "erasure")
        for build in (bronze_ingest, silver_build, gold_build):
            build(spark, root, target)
        write_table(wh_tables(spark, root)[2], target, WAREHOUSE_CUSTOMERS)
    if customers is None:
        stored_silver = read_table(spark, Layout(target).silver, "dados_limpos")
        customers = H.customer_churn_flags(star.classified_lines(stored_silver), days)
    return erase_customers(spark, target, customers, DEFAULT_LOAD_TIME)


def medallion_batch_run(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Run bronze, silver, gold and load over the export of ``root`` into a pipeline folder."""
    target = target or run_folder(spark, "medallion")
    return run_medallion(spark, table_path(root, "invoice_lines"), target, DEFAULT_INGEST_TIME, DEFAULT_SOURCE)


# ---------------------------------------------------------------- streaming

def stream_bronze_ingest(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Stream the export files of ``root`` into bronze; resumable with the same ``state_root``."""
    return stream_bronze(spark, root, state_root or run_folder(spark, "stream-bronze"), DEFAULT_SOURCE)


def stream_silver_upsert(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Stream the export files of ``root`` into silver, upserting by line number."""
    return stream_silver(spark, root, state_root or run_folder(spark, "stream-silver"), DEFAULT_SOURCE)


def stream_daily_sales(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Stream the export files of ``root`` into daily invoices and revenue."""
    return stream_daily(spark, root, state_root or run_folder(spark, "stream-daily"))


def stream_customer_rfm(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Stream the export files of ``root`` into per-customer RFM."""
    return stream_rfm(spark, root, state_root or run_folder(spark, "stream-rfm"))


def stream_quality_counters(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Stream the export files of ``root`` into running quality counters."""
    return stream_quality(spark, root, state_root or run_folder(spark, "stream-quality"))


# ---------------------------------------------------------------- estimates, segments, baskets

def approx_distinct_customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers (HyperLogLog++) and exact lines per country."""
    return X.approx_distinct_customers_by_country(bronze(spark, root, ["CustomerID", "Country"]))


def approx_quantity_fences(spark: SparkSession, root: str) -> DataFrame:
    """Quantity fences from approximate quartiles, with the exact outlier count."""
    return X.approx_quantity_fences(silver(spark, root, ["Quantity"]))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """The 20 codes with the most sales lines."""
    return X.approx_top_products(classified(spark, root))


def rfm_quintile_segments(spark: SparkSession, root: str) -> DataFrame:
    """R, F and M scores 1-5 and the segment code per named customer."""
    return G.rfm_quintile_segments(A.rfm(classified(spark, root)))


def customer_segments_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """Customer segments from k-means over scaled log-RFM."""
    return G.customer_segments_kmeans(A.rfm(classified(spark, root)))


def product_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of codes bought together on at least 0.1% of sales invoices."""
    return B.product_pair_counts(classified(spark, root))


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Item sets on at least 2% of sales invoices."""
    return B.frequent_itemsets(classified(spark, root))


def product_copurchase_components(spark: SparkSession, root: str) -> DataFrame:
    """Products grouped by connected components of the frequent-pair graph."""
    return B.copurchase_components(classified(spark, root))


# ---------------------------------------------------------------- habits and prices

def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of sales-invoice sizes, in lines and in units."""
    return H.basket_size_distribution(classified(spark, root))


def customer_churn_flags(spark: SparkSession, root: str, days: int = 90) -> DataFrame:
    """Named customers without a sale in the last ``days`` days of the export."""
    return H.customer_churn_flags(classified(spark, root), days)


def price_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Each product's usual price over time, one row per run of days."""
    return H.price_change_history(classified(spark, root))


def customer_drilldown(spark: SparkSession, root: str, customer: float | None = None) -> DataFrame:
    """Every silver line of one customer, by default the one behind the largest order."""
    return S.customer_drilldown(silver(spark, root), customer).select(
        "line_no", "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country")


def cancellation_matches(spark: SparkSession, root: str) -> DataFrame:
    """Each cancelled line with the sale that it takes back."""
    return C.cancellation_matches(classified(spark, root))


def product_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each named customer, the ``k`` most fitting products that they haven't bought."""
    return P.recommend(P.purchases(classified(spark, root)), k)


def product_demand_forecast(spark: SparkSession, root: str, weeks: int = 4) -> DataFrame:
    """Each product's typical and high demand in the coming weeks."""
    return D.forecast_units(measured(D.weekly_units(classified(spark, root))), weeks)


def misspelt_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Misspelt words of each product description, with the word that was probably meant."""
    return spelling.misspelt_descriptions(bronze(spark, root, ["StockCode", "Description"]))


def product_sales_breaks(spark: SparkSession, root: str, penalty: float = 20.0) -> DataFrame:
    """Periods in which each product was on a steady share of invoices."""
    return breaks.product_sales_breaks(classified(spark, root), penalty)


def repurchase_chance(spark: SparkSession, root: str, days: int = 90) -> DataFrame:
    """Each named customer's chance to buy within ``days``, and how the same forecast did one period ago."""
    return loyalty.repurchase_chance(classified(spark, root), days)


def purchase_sequences(spark: SparkSession, root: str, min_support: float = 0.1) -> DataFrame:
    """Sequences of products that many customers buy one after another."""
    return loyalty.purchase_sequences(classified(spark, root), min_support)


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Sales for every mix of month, country and product, totals included, from the star schema."""
    sv, countries, dates = gold_dims(spark, root)
    return cube.sales_cube(star.fact_all(star.classified_lines(sv), dates, countries), dates, countries)


def silver_preview(spark: SparkSession, root: str, lines: int = 5) -> DataFrame:
    """The first silver lines in export order, for a look at a new delivery."""
    return R.preview(silver_stamped(spark, root), ["line_no"], lines)


def stock_write_offs(spark: SparkSession, root: str) -> DataFrame:
    """Stock written off per product, valued at the price it was selling for at the time."""
    sv = silver(spark, root, CLASSIFY_COLUMNS)
    return C.stock_write_offs(sv, H.price_change_history(star.classified_lines(sv)))
