"""Dense sequential ids without a single-partition sort.

Numbering rows 1..N in a global order is done the way a cluster can: rows are
grouped into ordered blocks, each block is numbered locally with a window
partitioned by block, and a small table of cumulative block sizes gives each
block its offset.  Only the block-count table (one row per block) is ordered in
one task; every line-level step is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Width, in units of the last order column, of one numbering block.
DEFAULT_BLOCK_WIDTH = 1 << 20


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                     *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        t = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = t if cond is None else cond & t
    return left.join(r, cond, "inner").drop(*[f"_r_{c}" for c in cols])


def sequential_ids(df: DataFrame, order_cols: list[str], id_col: str,
                   unique_last: bool = True, block_width: int = DEFAULT_BLOCK_WIDTH,
                   partition_cols: list[str] | None = None) -> DataFrame:
    """Add ``id_col`` = 1-based position of each row in the order of ``order_cols``.

    The order columns must identify a row (within ``partition_cols`` when
    given; numbering then restarts in each partition, and partition values
    compare null-safely).  When ``unique_last`` is true the last order column
    is a unique integer (such as a line number) and blocks are its ranges of
    ``block_width`` values, so no block holds more than ``block_width`` rows
    however skewed the partitions are.  Otherwise the leading order columns
    already form bounded blocks (such as the splits of a file) and the last
    column orders rows inside them.
    """
    parts = list(partition_cols or [])
    *lead, last = order_cols
    groups = list(lead)
    work = df
    if unique_last:
        work = work.withColumn("_id_block", F.floor(F.col(last) / F.lit(block_width)))
        groups.append("_id_block")
    if not groups:
        w = Window.partitionBy(*parts).orderBy(last) if parts else Window.orderBy(last)
        return df.withColumn(id_col, F.row_number().over(w).cast("long"))
    keys = parts + groups
    counts = work.groupBy(*keys).agg(F.count(F.lit(1)).alias("_id_n"))
    before = (Window.partitionBy(*parts) if parts else Window).orderBy(*groups) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_id_n").over(before), F.lit(0)).alias("_id_offset"))
    local = F.row_number().over(Window.partitionBy(*keys).orderBy(last))
    numbered = _null_safe_join(work.withColumn("_id_local", local), offsets, keys)
    numbered = numbered.withColumn(id_col, (F.col("_id_offset") + F.col("_id_local")).cast("long"))
    return numbered.drop("_id_block", "_id_offset", "_id_local")


def running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                       block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Add ``out_col`` = greatest ``value_col`` over rows with a smaller ``order_col``.

    ``order_col`` is a unique integer.  Each block of ``block_width`` order
    values takes the maximum of all earlier blocks from a small per-block
    table, and rows inside a block take a running maximum partitioned by
    block, so no task holds more than one block.
    """
    work = df.withColumn("_rm_block", F.floor(F.col(order_col) / F.lit(block_width)))
    block_max = work.groupBy("_rm_block").agg(F.max(value_col).alias("_rm_bmax"))
    earlier = Window.orderBy("_rm_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select("_rm_block", F.max("_rm_bmax").over(earlier).alias("_rm_prefix"))
    inside = Window.partitionBy("_rm_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = (work.withColumn("_rm_inside", F.max(value_col).over(inside))
           .join(prefix, "_rm_block", "inner")
           .withColumn(out_col, F.greatest("_rm_prefix", "_rm_inside")))
    return out.drop("_rm_block", "_rm_prefix", "_rm_inside")
