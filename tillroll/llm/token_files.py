"""Token ids of a corpus as files of patched frame-of-reference blocks.

`write_tokens` encodes every text with a `tokenizers` vocabulary, ends each
document with ``end_id`` and stores the ids in ascending doc_id order.  A
stored row is a segment: whole documents, their lengths, and blocks of up to
``BLOCK`` ids.  A block holds offsets from its minimum, packed at the width
that fits ``PERCENTILE`` of them; larger offsets go to an exception list.  The
segment lists where each block starts, so a reader can open one block alone.

Spark writes the segments as Parquet rows, so any storage that Spark reaches
works and a lost executor's files are never half visible.  Segments know their
place in their range of doc_ids; a table with one row per range places ranges
in the whole corpus.

Null texts count as empty.  Rows that share a doc_id are kept, in text order.
An empty table gives an empty token set.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import work_folder

BLOCK = 1 << 16
PERCENTILE = 99.0
SEGMENT_TOKENS = 1 << 20
CACHED_WORDS = 1_000_000

_HEAD = struct.Struct("<IIBI")
_SEGMENT = ("range int, place long, doc_ids array<bigint>, lengths array<bigint>, n_tokens long, "
            "block_starts array<bigint>, data binary")
_ROWS = "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary"


def pack_block(ids: np.ndarray) -> bytes:
    """One block: count, minimum, width, number of exceptions, exceptions' places and values, packed offsets."""
    low = int(ids.min())
    offsets = (ids - low).astype(np.uint32)
    width = int(np.percentile(offsets, PERCENTILE, method="higher")).bit_length()
    large = np.flatnonzero(offsets >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    bits = np.unpackbits(offsets.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    return b"".join([_HEAD.pack(len(ids), low, width, len(large)), large.astype("<u4").tobytes(),
                     offsets[large].astype("<u4").tobytes(), np.packbits(bits, bitorder="little").tobytes()])


def unpack_block(data: bytes, start: int = 0) -> np.ndarray:
    """The ids of the block that begins at ``start``."""
    count, low, width, large = _HEAD.unpack_from(data, start)
    at = start + _HEAD.size
    places, values = np.frombuffer(data, "<u4", 2 * large, at).reshape(2, large)
    packed = np.frombuffer(data, np.uint8, (count * width + 7) // 8, at + 8 * large)
    bits = np.zeros((count, 32), np.uint8)
    bits[:, :width] = np.unpackbits(packed, count=count * width, bitorder="little").reshape(count, width)
    offsets = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    offsets[places] = values
    return offsets + np.uint32(low)


@lru_cache(maxsize=2)
def _encoder(path: str):
    """A function from a text to its ids as little-endian 32-bit integers.

    The vocabulary ignores case and drops white space, so the ids of a text are
    those of its words in a row, and frequent words are encoded once.  Only the
    names of special tokens mind case; a text that may hold one is encoded whole.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    names = [name.lower().encode() for name in special]
    mark, mark_id = max(special.items())
    known: dict[bytes, bytes] = {}

    def learn(words: list[bytes]) -> None:
        joined = b" ".join(words).decode()
        ids = np.array(tokenizer.encode_batch_fast([joined.replace(" ", mark)],
                                                   add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(ids == mark_id)
        flat = ids.tobytes()
        for w, i, j in zip(words, [0, *(ends + 1).tolist()], [*ends.tolist(), len(ids)]):
            known[w] = flat[4 * i:4 * j]

    def encode(text: bytes) -> bytes:
        lower = text.lower()
        if any(name in lower for name in names):
            return np.array(tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        words = lower.split()
        if new := list(set(words).difference(known)):
            if len(known) + len(new) > CACHED_WORDS:
                known.clear()
                new = list(set(words))
            learn(new)
        return b"".join(map(known.__getitem__, words))

    return encode


def _segments(path: str, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def segment(part: int, place: int, docs: list, lengths: list[int], ids: list[bytes]) -> pa.RecordBatch:
        stream = np.frombuffer(b"".join(ids), "<u4")
        blocks = [pack_block(stream[i:i + BLOCK]) for i in range(0, len(stream), BLOCK)]
        starts = np.cumsum([0, *map(len, blocks)])[:-1].tolist()
        row = {"range": part, "place": place, "doc_ids": docs, "lengths": lengths, "n_tokens": len(stream),
               "block_starts": starts, "data": b"".join(blocks)}
        return pa.RecordBatch.from_pylist([row], pa.schema([
            ("range", pa.int32()), ("place", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
            ("lengths", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("block_starts", pa.list_(pa.int64())),
            ("data", pa.binary())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(path)
        part, place, held = 0, 0, 0
        docs, lengths, ids = [], [], []
        for batch in batches:
            texts = pc.fill_null(batch["text"], "").cast(pa.binary())
            for key, text, part in zip(batch["doc_id"].to_pylist(), texts, batch["range"].to_pylist()):
                coded = encode(text.as_py()) + end
                docs.append(key)
                lengths.append(len(coded) // 4)
                ids.append(coded)
                held += lengths[-1]
                if held >= SEGMENT_TOKENS:
                    yield segment(part, place, docs, lengths, ids)
                    place += held
                    docs, lengths, ids, held = [], [], [], 0
        if docs:
            yield segment(part, place, docs, lengths, ids)

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, ranges: int | None = None) -> None:
    """Encode ``docs`` (doc_id, text) and write segments and range offsets under ``path``."""
    spark = docs.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(n, "doc_id")
               .sortWithinPartitions("doc_id", "text").withColumn("range", F.spark_partition_id()))
    ordered.mapInArrow(_segments(tokenizer, end_id), _SEGMENT).write.parquet(os.path.join(path, "segments"))
    totals = spark.read.parquet(os.path.join(path, "segments")).groupBy("range").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals.select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("range_start")) \
        .write.parquet(os.path.join(path, "ranges"))


def _documents(batches: Iterator[pa.RecordBatch], with_ids: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.concatenate([unpack_block(row["data"], i) for i in row["block_starts"]]).astype("<u4")
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            parts = [ids[i:j].tobytes() for i, j in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"], pa.int64()),
                pa.array(row["lengths"], pa.int64()), pa.array(map(zlib.crc32, parts), pa.int64()),
                pa.array(parts if with_ids else [None] * len(parts), pa.binary()),
            ], ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens, ids_crc32 and the ids themselves.

    ``start`` counts the ids of all documents before it.  The table of ranges
    that is broadcast has one row per range of the write, never one per document.
    """
    ranges = F.broadcast(spark.read.parquet(os.path.join(path, "ranges")))
    segments = spark.read.parquet(os.path.join(path, "segments")).join(ranges, "range").select(
        (F.col("range_start") + F.col("place")).alias("start"), "doc_ids", "lengths", "block_starts", "data")
    rows = segments.mapInArrow(lambda batches: _documents(batches, with_ids), _ROWS)
    return rows if with_ids else rows.drop("ids")


def token_file_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and report each one's place, length and checksum."""
    path = work_folder(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, tokenizer)
    return read_tokens(spark, path, with_ids=False)
