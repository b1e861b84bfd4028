"""Allow or block web addresses by site rules and an exactly encoded blocklist.

A site rule names a host and the start of a path, and fits the host's
subdomains too; the longest fitting rule decides.  Addresses without a rule are
looked up in a blocklist that is kept as a cascade of Bloom filters.  The first
filter holds the listed keys, the second those other keys of the corpus that
the first one passes by mistake, the third the listed keys that the second one
passes, and so on until no mistake is left.  A key's answer is the parity of
the first filter that lacks it, which is exact for every key the cascade was
built over, and takes no join: a filter reaches the tasks as one scalar value.

A filter never has more than ``FILTER_BITS`` bits.  Longer lists are dealt into
shards by hash, each with a cascade of its own, and judged one shard at a time.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir

# Verdict, host and path of each site rule.
SITE_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FILTER_BITS = 1 << 25

# A filter after the first passes one key in 16 by mistake.
LATER_HASHES = 4


def url_host(url: Column) -> Column:
    """The host with A-Z in lower case; empty for a null and for text without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, ADDRESS, 1), CAPITALS, CAPITALS.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """The path up to the query or fragment; empty for a null and for text without ``://``."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, null if none does; equal lengths go to the longer host."""
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, site, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]), r)):
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(start)
        choice = F.when(fits, F.struct(F.lit(site + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(choice)
    return choice


@dataclass
class BloomFilter:
    """A stored one-row table whose array ``words`` holds ``bits`` bits, 64 to a word."""

    words: DataFrame
    bits: int
    hashes: int
    level: int

    def holds(self, key: Column) -> Column:
        """Whether all bits of the key are set."""
        words = self.words.scalar()
        found = [F.getbit(F.get(words, F.floor(p / 64).cast("int")), (p % 64).cast("int")) == 1
                 for p in key_bits(key, self.bits, self.hashes, self.level)]
        return reduce(lambda a, b: a & b, found)


def key_bits(key: Column, bits: int, hashes: int, level: int) -> list[Column]:
    """The key's places in a filter; every level hashes anew, so that its mistakes are its own."""
    return [F.pmod(F.xxhash64(F.lit(level), F.lit(i), key), F.lit(bits)) for i in range(hashes)]


def build_filter(keys: DataFrame, count: int, hashes: int, level: int) -> BloomFilter:
    """A filter of ``count`` keys that is half full, so that a foreign key passes once in 2 ** hashes."""
    words = max(1, math.ceil(count * hashes / math.log(2) / 64))
    places = keys.select(F.explode(F.array(*key_bits(F.col("key"), words * 64, hashes, level))).alias("place"))
    set_bits = places.groupBy(F.floor(F.col("place") / 64).alias("word")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(place % 64 AS INT))")).alias("set"))
    every = keys.sparkSession.range(words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("set"))
    row = set_bits.unionByName(every).groupBy("word").agg(F.bit_or("set").alias("set")) \
        .agg(F.array_sort(F.collect_list(F.struct("word", "set"))).alias("words"))
    return BloomFilter(row.select(F.col("words.set").alias("words")).checkpoint(), words * 64, hashes, level)


def build_cascade(keys: DataFrame) -> list[BloomFilter]:
    """Filters that together tell the listed keys of ``keys`` (key, listed) from the others.

    ``keys`` holds every key once.  Without a listed key there is no filter.
    """
    sizes = keys.agg(F.count_if("listed").alias("listed"), F.count_if(~F.col("listed")).alias("other")).first()
    encoded, tested, count = keys.where("listed").select("key"), keys.where("NOT listed").select("key"), sizes["listed"]
    # The more keys are foreign, the fewer of them the first filter may pass.
    hashes = max(1, round(math.log2(max(2.0, sizes["other"] / max(1, sizes["listed"])))))
    filters = []
    while count:
        filters.append(build_filter(encoded, count, hashes, len(filters)))
        mistakes = tested.where(filters[-1].holds(F.col("key"))).checkpoint()
        encoded, tested, count, hashes = mistakes, encoded, mistakes.count(), LATER_HASHES
    return filters


def is_listed(key: Column, filters: list[BloomFilter]) -> Column:
    """Exact membership of a key that the cascade was built over."""
    answer = F.lit(len(filters) % 2 == 1)
    for level in reversed(range(len(filters))):
        answer = F.when(~filters[level].holds(key), F.lit(level % 2 == 1)).otherwise(answer)
    return answer


def page_key(host: Column, path: Column) -> Column:
    """What the blocklist names: host and path, without protocol, query and fragment."""
    return F.concat(host, path)


def littered(html: Column, share: float = 0.02) -> Column:
    """Whether over ``share`` of a page's characters are the symbols of keyword spam; false for a null."""
    symbols = F.char_length(html) - F.char_length(F.translate(html, "#*$%", ""))
    return F.coalesce(symbols > F.char_length(html) * F.lit(share), F.lit(False))


def littered_addresses(pages: DataFrame) -> DataFrame:
    """(key, listed) for every address in ``pages``: listed if any page under it is littered with symbols."""
    key = page_key(url_host(F.col("url")), url_path(F.col("url")))
    return pages.select(key.alias("key"), littered(F.col("html")).alias("bad")) \
        .groupBy("key").agg(F.bool_or("bad").alias("listed"))


def judge_urls(pages: DataFrame, keys: DataFrame, rules: list[tuple[str, str, str]] = SITE_RULES,
               filter_bits: int = FILTER_BITS) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    ``keys`` (key, listed) holds each address of ``pages`` once, as
    ``page_key`` forms it.  Repeated pages each get their row.  A null url has
    an empty host and path and is judged like any other address.
    """
    checkpoint_dir(pages.sparkSession)
    keys = keys.checkpoint()
    shards = bloom_shards(keys, filter_bits)
    judged = []
    for shard in range(shards):
        mine = F.pmod(F.xxhash64("key"), F.lit(shards)) == shard
        filters = build_cascade(keys.where(mine) if shards > 1 else keys)
        address = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
        address = address.withColumn("key", page_key(F.col("host"), F.col("path")))
        judged.append((address.where(mine) if shards > 1 else address).select(
            "page_id", "host", "path", fitting_rule(F.col("host"), F.col("path"), rules).alias("fit"),
            F.when(is_listed(F.col("key"), filters), "block").otherwise("allow").alias("listing")))
    return reduce(DataFrame.unionByName, judged).select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", "listing").alias("verdict"))


def bloom_shards(keys: DataFrame, filter_bits: int) -> int:
    """Shards needed to keep the filters of each within ``filter_bits``.

    The first filter has about log2(other / listed) / ln 2 bits for each listed key, and the
    second encodes about as many mistakes as there are listed keys.
    """
    n = keys.agg(F.count_if("listed").alias("listed"), F.count(F.lit(1)).alias("all")).first()
    per_key = max(LATER_HASHES, math.log2(max(2.0, n["all"] / max(1, n["listed"])))) / math.log(2)
    return max(1, math.ceil(1.5 * n["listed"] * per_key / filter_bits))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's host, path, site rule and verdict; the blocklist names addresses of littered pages."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return judge_urls(pages, littered_addresses(pages))
