"""Estimates within their bounds; itemsets and components against brute force."""

import itertools
import math

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators import analytics as A
from tillroll.operators import baskets as B

from .conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, folder):
    root = data_dir(folder)
    got = jobs.approx_distinct_customers_by_country(spark, root)
    exact = jobs.bronze(spark, root, ["CustomerID", "Country"]).where(F.col("CustomerID").isNotNull()) \
        .groupBy("Country").agg(F.count_distinct("CustomerID").alias("exact"), F.count(F.lit(1)).alias("n"))
    rows = got.join(exact, got["Country"].eqNullSafe(exact["Country"])).collect()
    assert len(rows) == exact.count() == got.count()
    for r in rows:
        assert abs(r["approx_customers"] - r["exact"]) <= 0.05 * r["exact"]
        assert r["exact_lines"] == r["n"]


def test_approx_fences_rank_bounds(spark):
    root = data_dir("sf0.01")
    f = jobs.approx_quantity_fences(spark, root).first()
    q = jobs.silver(spark, root, ["Quantity"]).select("Quantity")
    n = q.count()
    for value, p in ((f["q1"], 0.25), (f["q3"], 0.75)):
        below = q.where(F.col("Quantity") < value).count()
        at_most = q.where(F.col("Quantity") <= value).count()
        # some line with this value has a rank within 1% of p * n
        assert below - 0.01 * n <= p * n <= at_most + 0.01 * n
    outliers = q.where((F.col("Quantity") < f["lower_fence"]) | (F.col("Quantity") > f["upper_fence"])).count()
    assert outliers == f["outliers"]


def _baskets(spark, root):
    items = B.basket_items(jobs.classified(spark, root)).collect()
    by_invoice = {}
    for r in items:
        by_invoice.setdefault(r["InvoiceNo"], set()).add(r["StockCode"])
    return by_invoice


def test_frequent_itemsets_brute_force(spark):
    root = data_dir("sf0.001")
    baskets = list(_baskets(spark, root).values())
    need = max(5, math.ceil(0.02 * len(baskets)))
    got = {tuple(r["items"]): r["baskets"] for r in jobs.frequent_itemsets(spark, root).collect()}
    # brute force, level by level (Apriori over the same baskets)
    want = {}
    level = sorted({(i,) for b in baskets for i in b})
    while level:
        counts = {s: sum(1 for b in baskets if set(s) <= b) for s in level}
        frequent = {s: c for s, c in counts.items() if c >= need}
        want.update(frequent)
        items = sorted({i for s in frequent for i in s})
        size = len(level[0]) + 1
        level = [c for c in itertools.combinations(items, size)
                 if all(sub in frequent for sub in itertools.combinations(c, size - 1))]
    assert got == want
    for s, c in got.items():
        for sub in itertools.combinations(s, len(s) - 1):
            if sub:
                assert got[sub] >= c


def test_components_match_union_find(spark):
    root = data_dir("sf0.001")
    pairs = [(r["item_a"], r["item_b"]) for r in jobs.product_pair_counts(spark, root).collect()]
    nodes = {r["StockCode"] for r in B.basket_items(jobs.classified(spark, root)).collect()}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), set()).add(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r["StockCode"]: (r["component"], r["component_size"])
           for r in jobs.product_copurchase_components(spark, root).collect()}
    assert got == want


def test_kmeans_segments_cover_named_customers(spark):
    root = data_dir("sf0.001")
    seg = jobs.customer_segments_kmeans(spark, root)
    rfm = A.rfm(jobs.classified(spark, root)).where((F.col("CustomerID") != "Unknown") & F.col("Recency").isNotNull())
    assert seg.count() == rfm.count()
    assert seg.select("segment").distinct().count() <= 4
