"""Days on which a product's sales moved to a new lasting level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, RetailRules
from tillroll.sources.tables import measured

PRODUCTS_AT_ONCE = 256


def best_periods(held: np.ndarray, invoices: np.ndarray, penalty: float) -> list[list[int]]:
    """First days of the periods of steady share ``held / invoices``, for each row of ``held``.

    Each period costs its deviance and ``penalty``.  The cheapest cuts up to
    each day build on those up to an earlier one.  Equal costs go to fewer
    periods, then to earlier starts.
    """
    k = np.pad(np.cumsum(held, axis=1), ((0, 0), (1, 0)))
    n = np.concatenate([[0], np.cumsum(invoices)])
    cost, last = np.zeros(k.shape), np.zeros(k.shape, np.int64)

    def starts(row: int, end: int) -> list[int]:
        found = []
        while end:
            end = int(last[row, end])
            found.append(end)
        return found[::-1]

    for end in range(1, k.shape[1]):
        inside = (k[:, end:end + 1] - k[:, :end]).astype(float)
        share = np.where(inside > 0, inside / (n[end] - n[:end]), 1.0)
        total = cost[:, :end] + penalty - 2 * inside * np.log(share)
        cost[:, end] = total.min(axis=1)
        ties = total <= (cost[:, end] + 1e-9 * np.maximum(1.0, np.abs(cost[:, end])))[:, None]
        last[:, end] = ties.argmax(axis=1)
        for row in np.flatnonzero(ties.sum(axis=1) > 1):
            cuts = [[*starts(row, int(i)), int(i)] for i in np.flatnonzero(ties[row])]
            last[row, end] = min(cuts, key=lambda c: (len(c), c))[-1]
    return [starts(row, k.shape[1] - 1) for row in range(len(k))]


def product_sales_breaks(classified: DataFrame, penalty: float = 20.0, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """(StockCode, valid_from, valid_to, invoices, share): periods in which a product was on a steady share of invoices.

    The share of a day's invoices leaves season and weekday aside.  Invoices
    are counted by day first, so a product brings one number for each day it
    sold, and the totals, one number per trading day, reach every task.
    """
    sold = measured(classified.where((F.col("TransactionType") == rules.sale) & F.col("InvoiceNo").isNotNull()
                                     & F.col("StockCode").isNotNull() & F.col("InvoiceDate").isNotNull())
                    .select("InvoiceNo", "StockCode", F.col("InvoiceDate").cast("date").alias("day")).distinct())
    days = {r.day: r.n for r in sold.groupBy("day").agg(F.count_distinct("InvoiceNo").alias("n")).orderBy("day").collect()}
    trading, totals = list(days), np.array(list(days.values()), np.int64)
    place = {day: i for i, day in enumerate(trading)}
    schema = pa.schema([("StockCode", pa.string()), ("valid_from", pa.date32()), ("valid_to", pa.date32()), ("invoices", pa.int64()),
                        ("share", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in (batch.slice(i, PRODUCTS_AT_ONCE) for i in range(0, len(batch), PRODUCTS_AT_ONCE)):
                held = np.zeros((len(piece), len(totals)), np.int64)
                for row, on in enumerate(piece["on"].to_pylist()):
                    for item in on:
                        held[row, place[item["day"]]] = item["n"]
                rows = []
                for code, sales, starts in zip(piece["StockCode"].to_pylist(), held, best_periods(held, totals, penalty)):
                    for a, b in zip(starts, [*starts[1:], len(totals)]):
                        k = int(sales[a:b].sum())
                        rows.append((code, trading[a], trading[b - 1], k, k / int(totals[a:b].sum())))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    # The rows are few but take long, so their number of tasks is fixed instead of following their size.
    tasks = int(classified.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    daily = sold.groupBy("StockCode", "day").agg(F.count(F.lit(1)).alias("n")).repartition(tasks, "StockCode")
    return daily.groupBy("StockCode").agg(F.collect_list(F.struct("day", "n")).alias("on")) \
        .mapInArrow(run, "StockCode string, valid_from date, valid_to date, invoices long, share double")
