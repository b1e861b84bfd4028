"""Connected components of an edge table, by alternating star rewrites.

Each round points every node at the smallest node it can see, first through
its larger neighbours and then through its smaller ones.  Edges end up as one
star per component, centred on the component's smallest node.  The number of
rounds grows with the logarithm of a component's diameter, and the loop ends
only when a round changes nothing, so long chains stay whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum: equal before and after a round once nothing moves."""
    checksum = F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), checksum).first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node of ``edges``; component is the smallest reachable node.

    Edges are undirected.  Repeated edges count once; self-edges keep their
    node as a component of its own; rows with a null end are ignored.  An
    empty edge table gives an empty result.
    """
    checkpoint_dir(edges.sparkSession)
    pairs = edges.select(F.greatest(src, dst).alias("hi"), F.least(src, dst).alias("lo")) \
        .where(F.col(src).isNotNull() & F.col(dst).isNotNull()).distinct().checkpoint()
    stars = pairs.where("hi != lo")
    before = None
    while True:
        both = stars.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            stars.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(nearest, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(lowest, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        stars = small.unionByName(lowest.select("hi", F.col("m").alias("lo"))).distinct().checkpoint()
        now = _fingerprint(stars)
        if now == before:
            break
        before = now
    members = stars.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    alone = pairs.select(F.explode(F.array("hi", "lo")).alias("node")).distinct() \
        .join(members, "node", "left_anti").select("node", F.col("node").alias("component"))
    return members.unionByName(alone)
