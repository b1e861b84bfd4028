"""Exact ranks of values without gathering them in one task.

Distinct values are counted first, then dealt into ranges in order.  A small
table of rows per range gives each range its offset, and values are ranked
within their range.  No task holds more than one range, however many distinct
values there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.sources.tables import measured


def count_below(rows: DataFrame, group: str, value: str) -> DataFrame:
    """(group, value, rows, below): each distinct value's rows, and the group's rows with a smaller value.

    The ranges are stored as they were dealt, because another run of the same
    plan may draw their borders elsewhere.
    """
    counts = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("rows"))
    dealt = measured(counts.repartitionByRange(group, value).withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(group, "_range").agg(F.sum("rows").alias("_rows")) \
        .select(group, "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(group, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return dealt.withColumn("_inside", F.coalesce(F.sum("rows").over(inside), F.lit(0))).join(offsets, [group, "_range"]) \
        .select(group, value, "rows", (F.col("_offset") + F.col("_inside")).alias("below"))


def quantiles(ranked: DataFrame, group: str, value: str, shares: dict[str, float]) -> DataFrame:
    """Each group's quantiles from ``count_below``, linear between the closest ranks: one column per share."""
    size = ranked.groupBy(group).agg(F.sum("rows").alias("_size"))
    picks = []
    for name, share in shares.items():
        place = F.lit(share) * (F.col("_size") - 1)
        for end, rank in (("low", F.floor(place)), ("high", F.ceil(place))):
            held = (F.col("below") <= rank) & (rank < F.col("below") + F.col("rows"))
            picks.append(F.max(F.when(held, F.col(value))).alias(f"_{name}_{end}"))
    found = ranked.join(size, group).groupBy(group).agg(F.first("_size").alias("_size"), *picks)
    between = {}
    for name, share in shares.items():
        place = F.lit(share) * (F.col("_size") - 1)
        low, high = F.col(f"_{name}_low"), F.col(f"_{name}_high")
        between[name] = F.when(low == high, low).otherwise(low + (high - low) * (place - F.floor(place)))
    return found.select(group, *[c.alias(name) for name, c in between.items()])
