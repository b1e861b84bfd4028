"""Passages of ``WINDOW`` words that already occur in a document with a smaller doc_id.

Comparing every window of every text would move each word fifty times.  Instead,
each window is filed under its minimiser: the smallest hash among its runs of
``ANCHOR`` words.  Consecutive windows mostly share it, so they travel to its
bucket together, packed as one string (a super-k-mer) that is known by its hash.

1. In each bucket, strings are sorted and equal ones counted.  All windows of a
   string that an earlier document has too are repeats at once.  Most text ends
   here: nobody else has its minimiser, and none of its words ever move.
2. Strings that share a minimiser but differ, because a passage begins or ends
   inside them or one word was changed, are unpacked.  Their windows are sorted
   and counted one by one.

Hashes of whole strings and windows, together with the minimiser's, have 128
bits.  Counts are combined before each shuffle, so a passage that very many
documents share never gathers in one task.

Every window is judged on the input.  A null or empty text has no words; a
document without a doc_id counts as the last one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import WordBlock, mix, word_blocks
from tillroll.session import work_folder

WINDOW = 50
ANCHOR = 12
_BASE = 0x9E3779B97F4A7C15 | 1
_LAST = (1 << 63) - 1


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd number and of its inverse, modulo 2^64."""
    steps = np.array([_BASE, pow(_BASE, -1, 1 << 64)], np.uint64)[:, None].repeat(n, axis=1)
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


class RunHashes:
    """Hashes of any run of a block's words, from running sums."""

    def __init__(self, codes: np.ndarray):
        up, self.down = _powers(1 << max(20, len(codes).bit_length()))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * up[:len(codes)], dtype=np.uint64)])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * self.down[start] + np.asarray(length, np.uint64))


def minimisers(block: WordBlock, hashes: RunHashes, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, minimiser) of every window of ``window`` words that lies within one text."""
    anchors = hashes.of(np.arange(max(0, len(block.codes) - anchor + 1)), anchor)
    width, low = 1, anchors
    while 2 * width <= window - anchor + 1:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = window - anchor + 1 - width
    low = np.minimum(low[:len(low) - rest], low[rest:]) if rest else low
    ends = np.repeat(block.ptr[1:], np.diff(block.ptr))
    start = np.flatnonzero(np.arange(len(block.codes)) + window <= ends)
    return start, low[start]


def _filed(window: int, anchor: int):
    """Super-k-mers of each text, with the hashes of their minimiser and of the packed string."""
    names = ["bucket", "packed", "doc", "content", "start", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, content = batch["doc"].to_numpy(), batch["content"].to_numpy()
            for block in word_blocks(batch["text"]):
                if len(block.codes) < window:
                    continue
                hashes = RunHashes(block.codes)
                start, low = minimisers(block, hashes, window, anchor)
                if not len(start):
                    continue
                cut = np.flatnonzero(np.concatenate([[True], (low[1:] != low[:-1]) | (start[1:] != start[:-1] + 1)]))
                n = np.diff(np.append(cut, len(start)))
                first = start[cut]
                row = np.searchsorted(block.ptr, first, "right") - 1
                packed = hashes.of(first, n + window - 1)
                yield pa.RecordBatch.from_arrays([
                    pa.array(low[cut].view(np.int64)), pa.array(packed.view(np.int64)), pa.array(doc[block.first + row]),
                    pa.array(content[block.first + row]), pa.array((first - block.ptr[row]).astype(np.int32)),
                    pa.array(n.astype(np.int32))], names)

    return run


def _unpacked(window: int):
    """Every window of the listed super-k-mers of each text."""
    names = ["bucket", "window", "doc", "content", "start"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, content, strings = batch["doc"].to_numpy(), batch["content"].to_numpy(), batch["strings"]
            sizes = pc.list_value_length(strings).to_numpy()
            edges = np.concatenate([[0], np.cumsum(sizes)])
            bucket, first, n = (pc.struct_field(strings.flatten(), k).to_numpy() for k in range(3))
            for block in word_blocks(batch["text"]):
                a, b = edges[block.first], edges[block.last]
                owner = np.repeat(np.arange(block.first, block.last), sizes[block.first:block.last])
                count = n[a:b]
                within = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
                place = np.repeat(first[a:b], count) + within
                owner = np.repeat(owner, count)
                found = RunHashes(block.codes).of(block.ptr[owner - block.first] + place, window)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(bucket[a:b], count)), pa.array(found.view(np.int64)), pa.array(doc[owner]),
                    pa.array(content[owner]), pa.array(place.astype(np.int32))], names)

    return run


def _removed(window: int):
    """Texts without the words that the listed windows cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            texts = pc.fill_null(batch["text"], "").cast(pa.binary())
            for text, ranges in zip(texts, batch["ranges"]):
                words = text.as_py().split()
                if not ranges.is_valid:
                    rows.append((len(words), 0, b" ".join(words)))
                    continue
                start, n = (pc.struct_field(ranges.values, k).to_numpy() for k in range(2))
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + n + window - 1, -1)
                keep = np.cumsum(change[:-1]) == 0
                kept = [w for w, k in zip(words, keep.tolist()) if k]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
            n_words, n_removed, kept = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept"])

    return run


def remove_repeats(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row; ``kept`` is the text that stays, with single spaces."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")) \
        .select("doc_id", "text", F.coalesce("doc_id", F.lit(_LAST)).alias("doc"), F.xxhash64("text").alias("content"))
    filed = texts.select("doc", "content", "text").mapInArrow(
        _filed(window, anchor), "bucket long, packed long, doc long, content long, start int, n int")
    strings = filed.groupBy("bucket", "packed").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    mixed = strings.groupBy("bucket").agg(F.min("first").alias("lo"), F.max("first").alias("hi")).where("lo < hi")
    shared = strings.join(mixed.select("bucket", F.lit(True).alias("mixed")), "bucket", "left") \
        .where("first < last or mixed").select("bucket", "packed", "first", "mixed")
    path = work_folder(spark, "repeats")
    filed.join(shared, ["bucket", "packed"]).withColumn("whole", F.col("doc") > F.col("first")).where("whole or mixed") \
        .select("bucket", "doc", "content", "start", "n", "whole").write.parquet(path)
    found = spark.read.parquet(path)

    open_strings = found.where("not whole").groupBy("doc", "content").agg(
        F.collect_list(F.struct("bucket", "start", "n")).alias("strings"))
    windows = texts.join(open_strings, ["doc", "content"]).select("doc", "content", "text", "strings").mapInArrow(
        _unpacked(window), "bucket long, window long, doc long, content long, start int")
    earliest = windows.groupBy("bucket", "window").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    single = windows.join(earliest, ["bucket", "window"]).where("doc > first").select("doc", "content", "start", F.lit(1).alias("n"))
    ranges = found.where("whole").select("doc", "content", "start", "n").unionByName(single) \
        .groupBy("doc", "content").agg(F.collect_list(F.struct("start", "n")).alias("ranges"))
    return texts.join(ranges, ["doc", "content"], "left").select("doc_id", "text", "ranges").mapInArrow(
        _removed(window), "doc_id long, n_words long, n_removed long, kept string")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document are repeats, and a checksum of the others."""
    kept = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
