"""Streaming versions of bronze, silver, daily sales, customer RFM and quality counters.

Each function runs the line stream of ``source_folder`` until every available
file is processed, keeping its progress and state under ``state_root``, and
returns the current result table.  Running it again with the same
``state_root`` after more files arrive continues where it stopped.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, RetailRules
from tillroll.functions.dates import parse_invoice_time, whole_days_between
from tillroll.functions.keys import customer_text
from tillroll.functions.money import exact_line_value, line_value, rounded_money
from tillroll.functions.predicates import is_fee_code, is_reversal, transaction_type
from tillroll.operators.bronze import BRONZE_COLUMNS
from tillroll.plans.runlog import run_log_append
from tillroll.sources.tables import path_exists, read_table, write_table
from tillroll.streaming.lines import read_batches, run_line_stream, write_batch_part

SILVER_COLUMNS = BRONZE_COLUMNS
# Silver is stored in this many code buckets; a batch rewrites the buckets it touches.
SILVER_BUCKETS = 64


def _stamp(df: DataFrame, source: str) -> DataFrame:
    return df.withColumns({"data_ingestao": F.localtimestamp(), "fonte_arquivos": F.lit(source)})


def stream_bronze(spark: SparkSession, source_folder: str, state_root: str, source: str,
                  files_per_batch: int | None = None, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Bronze kept current from the stream: each line number once, a run-log row per batch."""
    bronze_path = os.path.join(state_root, "bronze")
    log_path = os.path.join(state_root, "run_log")

    def handle(fresh: DataFrame, batch_id: int) -> None:
        start = time.monotonic()
        rows = fresh.count()
        write_batch_part(_stamp(fresh, source), bronze_path, batch_id)
        run_log_append(spark, log_path, "bronze", rules.status_success, time.monotonic() - start, rows)

    run_line_stream(spark, source_folder, state_root, handle, files_per_batch, rules)
    return read_batches(spark, bronze_path, _bronze_schema()).select(*BRONZE_COLUMNS)


def _bronze_schema() -> str:
    return ("line_no bigint, InvoiceNo string, StockCode string, Description string, Quantity bigint, "
            "InvoiceDate string, UnitPrice double, CustomerID double, Country string, "
            "data_ingestao timestamp_ntz, fonte_arquivos string")


def _silver_schema() -> str:
    return _bronze_schema().replace("InvoiceDate string", "InvoiceDate timestamp_ntz")


def _bucket(col: str = "StockCode", buckets: int = SILVER_BUCKETS):
    return F.when(F.col(col).isNull(), F.lit(-1)).otherwise(F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)))


def stream_silver(spark: SparkSession, source_folder: str, state_root: str, source: str,
                  files_per_batch: int | None = None, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Silver upserted by line number per batch, descriptions repaired as first texts arrive.

    Candidate first descriptions are kept per batch and code bucket; a code's
    canonical text is the candidate with the smallest line number over all
    batches, read only for the buckets the batch rebuilds.  Silver
    is stored by code bucket: a batch rebuilds only the buckets of the codes
    it brings (old rows of those buckets plus its new lines, all re-repaired),
    stages them, and overwrites those bucket partitions.
    """
    silver_path = os.path.join(state_root, "silver")
    cand_path = os.path.join(state_root, "description_candidates")
    stage_root = os.path.join(state_root, "silver_stage")

    def handle(fresh: DataFrame, batch_id: int) -> None:
        incoming = _stamp(fresh, source).withColumns({
            "InvoiceDate": parse_invoice_time("InvoiceDate", rules),
            "original_description": F.col("Description"),
            "code_bucket": _bucket(),
        })
        buckets = [r["code_bucket"] for r in incoming.select("code_bucket").distinct().collect()]
        cand = (fresh.where(F.col("StockCode").isNotNull() & F.col("Description").isNotNull())
                .groupBy("StockCode").agg(F.min_by("Description", "line_no").alias("Description"),
                                          F.min("line_no").alias("first_line"))
                .withColumn("code_bucket", _bucket()))
        write_batch_part(cand, cand_path, batch_id, by=["code_bucket"])
        canonical = (read_batches(spark, cand_path,
                                  "StockCode string, Description string, first_line bigint, code_bucket bigint")
                     .where((F.col("batch_id") <= batch_id) & F.col("code_bucket").isin(buckets))
                     .groupBy("StockCode").agg(F.min_by("Description", "first_line").alias("_canonical")))
        if path_exists(spark, silver_path):
            old = (spark.read.parquet(silver_path).where(F.col("code_bucket").isin(buckets))
                   .join(incoming.select("line_no"), "line_no", "left_anti"))
        else:
            old = None
        cols = [c for c in SILVER_COLUMNS if c != "Description"] + ["original_description", "code_bucket"]
        rows = incoming.select(*cols) if old is None else old.select(*cols).unionByName(incoming.select(*cols))
        rebuilt = rows.join(canonical, "StockCode", "left").withColumn(
            "Description", F.coalesce("_canonical", "original_description")).drop("_canonical")
        write_table(rebuilt, stage_root, f"batch_{batch_id}")
        (read_table(spark, stage_root, f"batch_{batch_id}").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("code_bucket").parquet(silver_path))

    run_line_stream(spark, source_folder, state_root, handle, files_per_batch, rules)
    if not path_exists(spark, silver_path):
        return spark.createDataFrame([], _silver_schema())
    return spark.read.schema(f"{_silver_schema()}, original_description string, code_bucket bigint") \
        .parquet(silver_path).select(*SILVER_COLUMNS)


def _in_values(col: str, values: list) -> Column:
    """``col`` is one of ``values`` (null included when ``values`` holds None); prunes partitions."""
    known = [v for v in values if v is not None]
    cond = F.col(col).isin(known) if known else F.lit(False)
    return cond | F.col(col).isNull() if any(v is None for v in values) else cond


def stream_daily_sales(spark: SparkSession, source_folder: str, state_root: str,
                       files_per_batch: int | None = None, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Daily distinct invoices and exact revenue, updated per batch; late lines included.

    (day, invoice) pairs are stored by month, so a batch checks its pairs only
    against the months it brings; each batch stores its new pairs per day and
    its revenue per day, and the result sums those small per-batch tables.
    """
    pairs_path = os.path.join(state_root, "day_invoices")
    counts_path = os.path.join(state_root, "day_new_invoices")
    sums_path = os.path.join(state_root, "day_sums")
    result_root = os.path.join(state_root, "result")

    def handle(fresh: DataFrame, batch_id: int) -> None:
        dated = fresh.withColumn("data", F.to_date(parse_invoice_time("InvoiceDate", rules)))
        pairs = (dated.where(F.col("InvoiceNo").isNotNull()).select("data", "InvoiceNo").distinct()
                 .withColumn("month", F.trunc("data", "month")))
        months = [r["month"] for r in pairs.select("month").distinct().collect()]
        known = read_batches(spark, pairs_path, "data date, InvoiceNo string, month date", before=batch_id) \
            .where(_in_values("month", months))
        cond = pairs["data"].eqNullSafe(known["data"]) & (pairs["InvoiceNo"] == known["InvoiceNo"])
        write_batch_part(pairs.join(known, cond, "left_anti"), pairs_path, batch_id, by=["month"])
        new_pairs = read_batches(spark, pairs_path, "data date, InvoiceNo string, month date") \
            .where((F.col("batch_id") == batch_id) & _in_values("month", months))
        write_batch_part(new_pairs.groupBy("data").agg(F.count(F.lit(1)).alias("invoices")),
                         counts_path, batch_id)
        sums = dated.groupBy("data").agg(F.sum(exact_line_value(rules=rules)).alias("value"))
        write_batch_part(sums, sums_path, batch_id)
        value = read_batches(spark, sums_path, "data date, value decimal(38,6)") \
            .groupBy("data").agg(rounded_money(F.sum("value")).alias("receita_total"))
        invoices = read_batches(spark, counts_path, "data date, invoices bigint") \
            .groupBy(F.col("data").alias("_d")).agg(F.sum("invoices").alias("total_vendas"))
        result = value.join(invoices, value["data"].eqNullSafe(invoices["_d"]), "left").select(
            "data", F.coalesce("total_vendas", F.lit(0)).cast("long").alias("total_vendas"), "receita_total")
        write_table(result, result_root, "daily_sales")

    run_line_stream(spark, source_folder, state_root, handle, files_per_batch, rules)
    return read_table(spark, result_root, "daily_sales")


# Customer state is stored in this many key buckets; a batch reads the buckets of its customers.
CUSTOMER_BUCKETS = 64


def stream_customer_rfm(spark: SparkSession, source_folder: str, state_root: str,
                        files_per_batch: int | None = None, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Per-customer recency, frequency and monetary value over the sales seen so far.

    (customer, invoice) pairs are stored by customer bucket, so a batch checks
    its pairs only against the buckets of its own customers; per-batch deltas
    (new invoices, latest time, value) are summed into the result.
    """
    pairs_path = os.path.join(state_root, "customer_invoices")
    delta_path = os.path.join(state_root, "customer_deltas")
    result_root = os.path.join(state_root, "result")

    def handle(fresh: DataFrame, batch_id: int) -> None:
        sales = (fresh.where(transaction_type(rules) == rules.sale)
                 .select(customer_text("CustomerID", rules.unknown_customer).alias("CustomerID"), "InvoiceNo",
                         parse_invoice_time("InvoiceDate", rules).alias("t"),
                         line_value().alias("total_value")))
        pairs = sales.where(F.col("InvoiceNo").isNotNull()).select("CustomerID", "InvoiceNo").distinct() \
            .withColumn("cbucket", F.pmod(F.xxhash64("CustomerID"), F.lit(CUSTOMER_BUCKETS)))
        buckets = [r["cbucket"] for r in pairs.select("cbucket").distinct().collect()]
        known = read_batches(spark, pairs_path, "CustomerID string, InvoiceNo string, cbucket bigint",
                             before=batch_id).where(_in_values("cbucket", buckets))
        new_pairs = pairs.join(known.select("CustomerID", "InvoiceNo"), ["CustomerID", "InvoiceNo"], "left_anti")
        write_batch_part(new_pairs, pairs_path, batch_id, by=["cbucket"])
        stored = read_batches(spark, pairs_path, "CustomerID string, InvoiceNo string, cbucket bigint") \
            .where((F.col("batch_id") == batch_id) & _in_values("cbucket", buckets))
        invoices = stored.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("invoices"))
        per_batch = sales.groupBy("CustomerID").agg(F.max("t").alias("last"), F.sum("total_value").alias("value"))
        write_batch_part(per_batch.join(invoices, "CustomerID", "left")
                         .withColumn("invoices", F.coalesce("invoices", F.lit(0))), delta_path, batch_id)
        per = read_batches(spark, delta_path, "CustomerID string, last timestamp_ntz, value double, invoices bigint") \
            .groupBy("CustomerID").agg(F.max("last").alias("_last"), F.sum("value").alias("Monetary"),
                                       F.sum("invoices").alias("Frequency"))
        latest = per.agg(F.max("_last").alias("_latest"))
        result = per.crossJoin(F.broadcast(latest)).select(
            "CustomerID", whole_days_between(F.col("_last"), F.col("_latest")).alias("Recency"),
            F.col("Frequency").cast("long").alias("Frequency"), "Monetary")
        write_table(result, result_root, "rfm")

    run_line_stream(spark, source_folder, state_root, handle, files_per_batch, rules)
    return read_table(spark, result_root, "rfm")


QUALITY_COUNTERS = ["lines", "null_customer", "null_description", "null_country", "unreadable_date",
                    "qty_non_positive", "price_non_positive", "reversals", "fee_lines"]


def stream_quality_counters(spark: SparkSession, source_folder: str, state_root: str,
                            files_per_batch: int | None = None, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Running data-quality counters over the lines seen so far."""
    delta_path = os.path.join(state_root, "quality_deltas")
    result_root = os.path.join(state_root, "result")

    def handle(fresh: DataFrame, batch_id: int) -> None:
        counts = fresh.agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("CustomerID").isNull()).alias("null_customer"),
            F.count_if(F.col("Description").isNull()).alias("null_description"),
            F.count_if(F.col("Country").isNull()).alias("null_country"),
            F.count_if(parse_invoice_time("InvoiceDate", rules).isNull()).alias("unreadable_date"),
            F.count_if(F.col("Quantity") <= 0).alias("qty_non_positive"),
            F.count_if(F.col("UnitPrice") <= 0).alias("price_non_positive"),
            F.count_if(is_reversal("InvoiceNo", rules)).alias("reversals"),
            F.count_if(is_fee_code("StockCode", rules)).alias("fee_lines"),
        )
        write_batch_part(counts, delta_path, batch_id)
        schema = ", ".join(f"{c} bigint" for c in QUALITY_COUNTERS)
        totals = read_batches(spark, delta_path, schema).agg(
            *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in QUALITY_COUNTERS])
        write_table(totals, result_root, "quality_counters")

    run_line_stream(spark, source_folder, state_root, handle, files_per_batch, rules)
    return read_table(spark, result_root, "quality_counters")
