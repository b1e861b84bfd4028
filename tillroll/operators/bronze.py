"""Bronze layer: the export as typed lines, each line number once, stamped with lineage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, RetailRules
from tillroll.functions.dates import wall_clock
from tillroll.sources.export import EXPORT_COLUMNS
from tillroll.sources.tables import measured

BRONZE_COLUMNS = ["line_no", *EXPORT_COLUMNS, "data_ingestao", "fonte_arquivos"]

# Tasks that count line numbers, for each task that reads lines.
COUNTING_TASKS = 4


def null_missing_tokens(df: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Read the export's missing-value tokens ('' and 'NA', exact) as null in the text columns."""
    tokens = list(rules.missing_tokens)
    return df.withColumns({
        c: F.when(F.col(c).isin(tokens), F.lit(None).cast("string")).otherwise(F.col(c))
        for c in rules.token_columns if c in df.columns
    })


def keep_line_once(df: DataFrame) -> DataFrame:
    """One row per line_no.

    Rows that share a line_no are one line sent twice, identical in every
    column.  Only the line numbers are shuffled to find those; the few lines
    that came more than once are stored once each, and all others stay in place.
    Nearly every number is new, so counting before the shuffle would only fill
    memory; the numbers are dealt out first, to tasks that grow in number with the input.
    """
    numbers = df.select("line_no")
    dealt = numbers.repartition(COUNTING_TASKS * max(1, numbers.rdd.getNumPartitions()), "line_no")
    repeated = measured(dealt.groupBy("line_no").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
                        .select(F.col("line_no").alias("_repeated")))
    if repeated.isEmpty():
        return df
    same = F.col("line_no").eqNullSafe(F.col("_repeated"))
    return df.join(repeated, same, "left_anti").unionByName(measured(df.join(repeated, same, "left_semi").distinct()))


def lineage_stamp(df: DataFrame, ingested_at: dt.datetime, source: str) -> DataFrame:
    """Stamp every row with one ingest time and one source name."""
    return df.withColumns({
        "data_ingestao": wall_clock(ingested_at),
        "fonte_arquivos": F.lit(source),
    })


def bronze_lines(raw: DataFrame, columns: list[str] | None = None,
                 rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Raw export rows to bronze content: tokens nulled, one row per line_no (no lineage).

    ``columns`` limits the content to the export columns a job needs.  Copies
    of a line are identical, so deduplicating the projection gives the same
    rows as projecting the deduplicated table, and only the needed columns are read.
    """
    cols = [c for c in EXPORT_COLUMNS if columns is None or c in columns]
    return keep_line_once(null_missing_tokens(raw.select("line_no", *cols), rules))


def bronze_table(raw: DataFrame, ingested_at: dt.datetime, source: str,
                 rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """The bronze table: bronze content plus ingest time and source name."""
    return lineage_stamp(bronze_lines(raw, rules=rules), ingested_at, source).select(*BRONZE_COLUMNS)


def csv_lines(numbered: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Records of a CSV export with their place as ``file_row`` and missing-value tokens as null; every record stays."""
    return null_missing_tokens(numbered, rules).select(F.col("line_no").alias("file_row"), *EXPORT_COLUMNS)
