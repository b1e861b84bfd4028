"""Streaming jobs over several micro-batches, with a restart, equal the batch jobs."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.streaming import jobs as S

from .conftest import data_dir


def _write_parts(table, folder, chunks, first_mtime):
    for i, part in enumerate(chunks):
        path = os.path.join(folder, f"invoice_lines_{first_mtime + i:03d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + 10 * (first_mtime + i),) * 2)


@pytest.fixture(scope="module")
def stream_input():
    """The odd sample split by file position into five files, plus a sixth that re-sends lines of the first."""
    table = pq.read_table(os.path.join(data_dir("odd"), "invoice_lines.parquet"))
    n = table.num_rows
    cuts = [0, n // 5, 2 * n // 5, 3 * n // 5, 4 * n // 5, n]
    chunks = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(5)]
    chunks.append(table.slice(0, 500))
    return chunks


def _compare(a, b, cols):
    left = a.select(*cols).exceptAll(b.select(*cols)).count()
    right = b.select(*cols).exceptAll(a.select(*cols)).count()
    assert (left, right) == (0, 0)


@pytest.mark.parametrize("kind", ["bronze", "silver", "daily", "rfm", "quality"])
def test_stream_with_restart_matches_batch(spark, stream_input, kind):
    source = tempfile.mkdtemp(prefix="stream-src-")
    state = tempfile.mkdtemp(prefix="stream-state-")
    root = data_dir("odd")
    run = {
        "bronze": lambda: S.stream_bronze(spark, source, state, "invoice_lines.parquet", files_per_batch=1),
        "silver": lambda: S.stream_silver(spark, source, state, "invoice_lines.parquet", files_per_batch=1),
        "daily": lambda: S.stream_daily_sales(spark, source, state, files_per_batch=1),
        "rfm": lambda: S.stream_customer_rfm(spark, source, state, files_per_batch=1),
        "quality": lambda: S.stream_quality_counters(spark, source, state, files_per_batch=1),
    }[kind]
    _write_parts(None, source, stream_input[:2], 0)
    run()
    _write_parts(None, source, stream_input[2:], 2)
    got = run()
    if kind == "bronze":
        want = jobs.bronze_ingest(spark, root)
        cols = [c for c in want.columns if c != "data_ingestao"]
        assert got.count() == want.count()
    elif kind == "silver":
        want = jobs.silver_build(spark, root)
        cols = [c for c in want.columns if c != "data_ingestao"]
    elif kind == "daily":
        want, cols = jobs.daily_sales(spark, root), ["data", "total_vendas", "receita_total"]
    elif kind == "rfm":
        want = jobs.rfm(spark, root).withColumn("Monetary", F.round("Monetary", 4))
        got = got.withColumn("Monetary", F.round("Monetary", 4))
        cols = want.columns
    else:
        b = jobs.bronze(spark, root)
        want = b.agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("CustomerID").isNull()).alias("null_customer"),
            F.count_if(F.col("Description").isNull()).alias("null_description"),
            F.count_if(F.col("Country").isNull()).alias("null_country"),
            F.count_if(~F.col("InvoiceDate").rlike(r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$")
                       | F.col("InvoiceDate").isNull()).alias("unreadable_date"),
            F.count_if(F.col("Quantity") <= 0).alias("qty_non_positive"),
            F.count_if(F.col("UnitPrice") <= 0).alias("price_non_positive"),
            F.count_if(F.col("InvoiceNo").startswith("C") | F.col("InvoiceNo").startswith("A")).alias("reversals"),
            F.count_if(F.col("StockCode").isin("C2", "DOT", "POST", "AMAZONFEE")).alias("fee_lines"),
        )
        cols = want.columns
    _compare(got, want, cols)
