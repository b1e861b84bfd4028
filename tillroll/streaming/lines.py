"""Streaming core: the export read as a stream, each line number processed once.

The export arrives as Parquet files in a folder; each micro-batch is handed to
``foreachBatch``.  A batch is deduplicated against a store of line numbers
already processed, read only within the batch's line-number range so that
Parquet min/max statistics skip most of the store.  Every table a batch writes
is partitioned by ``batch_id`` and written with dynamic partition overwrite,
so replaying a batch after a failure rewrites its own partitions instead of
adding rows twice; the stream's checkpoint records which batches committed.
Results are aggregates over the per-batch partitions.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, RetailRules
from tillroll.operators.bronze import null_missing_tokens
from tillroll.sources.export import EXPORT_COLUMNS, INVOICE_LINE_SCHEMA
from tillroll.sources.tables import path_exists

BatchHandler = Callable[[DataFrame, int], None]


def read_line_stream(spark: SparkSession, folder: str, pattern: str = "invoice_lines*.parquet",
                     files_per_batch: int | None = None) -> DataFrame:
    """The export as a stream of typed lines.

    ``pattern`` names tables in ``folder``; each may be one file or a folder of part files.
    """
    r = spark.readStream.schema(INVOICE_LINE_SCHEMA)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(os.path.join(folder, pattern)).select("line_no", *EXPORT_COLUMNS)


def write_batch_part(df: DataFrame, path: str, batch_id: int, by: list[str] | None = None) -> None:
    """Write ``df`` as the ``batch_id`` partitions of the table at ``path`` (replaces a replayed batch).

    ``by`` adds leading partition columns (a day, a key bucket) so that later
    batches can read only the partitions their keys fall in.
    """
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*(by or []), "batch_id").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of the table's batch partitions (before ``before`` when given; empty if none yet)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    df = spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
    return df if before is None else df.where(F.col("batch_id") < before)


def new_lines(batch: DataFrame, seen_path: str, batch_id: int, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Lines of the batch whose line number no earlier batch processed (tokens read as null)."""
    spark = batch.sparkSession
    lines = null_missing_tokens(batch, rules).distinct()
    bounds = lines.agg(F.min("line_no").alias("lo"), F.max("line_no").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return lines.limit(0)
    seen = read_batches(spark, seen_path, "line_no bigint", before=batch_id) \
        .where(F.col("line_no").between(bounds["lo"], bounds["hi"])).select("line_no")
    return lines.join(seen, "line_no", "left_anti")


def run_line_stream(spark: SparkSession, source_folder: str, state_root: str, handler: BatchHandler,
                    files_per_batch: int | None = None, rules: RetailRules = DEFAULT_RULES) -> None:
    """Process every available export file once, then stop; resumable from the checkpoint.

    ``handler(new_lines, batch_id)`` writes the query's per-batch partitions;
    the batch's line numbers are recorded as seen afterwards.
    """
    seen_path = os.path.join(state_root, "seen_lines")

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = new_lines(batch, seen_path, batch_id, rules).persist()
        try:
            handler(fresh, batch_id)
            write_batch_part(fresh.select("line_no"), seen_path, batch_id)
        finally:
            fresh.unpersist()

    q = (read_line_stream(spark, source_folder, files_per_batch=files_per_batch)
         .writeStream.foreachBatch(process)
         .option("checkpointLocation", os.path.join(state_root, "checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
