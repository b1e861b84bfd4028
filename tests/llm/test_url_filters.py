"""Site rules by hand, and the blocklist's filters against a plain set.  All addresses are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tillroll.llm import url_filters as urls

ADDRESSES = {
    "https://Shop.Example.NET/en/1?x=/de/": ("shop.example.net", "/en/1", "example.net/en/", "allow"),
    "http://example.net/de/#top": ("example.net", "/de/", "net/", "block"),
    "ftp://a.org/fr/x://b.net/": ("a.org", "/fr/x://b.net/", "org/fr/", "allow"),
    "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
    "http://m.example.com/de/2": ("m.example.com", "/de/2", "example.com/de/", "block"),
    "http://x.net?q=1": ("x.net", "", None, "allow"),
    "//x.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "http://É.org\n/fr/": ("É.org\n", "/fr/", None, "allow"),
}


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "rule") for i, u in enumerate([*ADDRESSES, ""])], "page_id long, url string, host string")
    keys = spark.createDataFrame([("", False)], "key string, listed boolean")
    rows = urls.judge_urls(pages, keys).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in rows] == [*ADDRESSES.values(), ADDRESSES[""]]
    assert urls.judge_urls(pages.limit(0), keys.limit(0)).count() == 0


@pytest.mark.parametrize("filter_bits", [urls.FILTER_BITS, 2048])
def test_blocklist_is_exact(spark, filter_bits):
    """Every 40th of 20,000 addresses is listed; small filters need several shards."""
    pages = spark.range(20_000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://s.test/"), "id").alias("url"))
    keys = pages.select(F.concat(F.lit("s.test/"), "page_id").alias("key"), (F.col("page_id") % 40 == 0).alias("listed"))
    if filter_bits < urls.FILTER_BITS:
        assert urls.bloom_shards(keys, filter_bits) > 1
    judged = urls.judge_urls(pages, keys, [], filter_bits)
    assert judged.count() == 20_000
    assert judged.where((F.col("verdict") == "block") != (F.col("page_id") % 40 == 0)).count() == 0


def test_littered_pages_are_listed(spark):
    pages = spark.createDataFrame([("http://a.b/c?1", "good text" * 9), ("http://a.b/c?2", "buy*** now### " * 9), ("http://a.b/d", None)],
                                  "url string, html string")
    assert {r.key: r.listed for r in urls.littered_addresses(pages).collect()} == {"a.b/c": True, "a.b/d": False}
