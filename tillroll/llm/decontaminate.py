"""Benchmark passages in a corpus, found by latent semantic search and then compared word by word.

The benchmark's texts are cut into passages.  Their words are weighted by how
rare they are over all documents.  Passages are dealt into groups, and a
singular-value decomposition finds the directions that span each group.  A group
has at most ``GROUP`` passages and its space keeps every direction, so no part of
a window that a passage shares is lost, however many texts the benchmark has.
Documents are read in short overlapping windows; each window becomes a point in
each space, and passages at a small angle to it are candidates.  A candidate counts if the longest common
subsequence of its words with the text around the window covers most of the
passage and, where the benchmark text ends with it, most of its last words, which
hold the answer.  Inserted, left out or replaced words therefore don't hide a
passage.  Passages of a long text overlap by half, so a quote that starts or ends
anywhere in it still holds a whole passage.

A window whose weight lies mostly in words that no passage has can't be close
to any, so it is dropped before it is projected.

The benchmark is a stated set of queries: it is searched in blocks of
``BLOCK_ITEMS`` texts, each against all documents.  Null texts count as empty and
match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import MARKS, WordBlock, word_blocks

BLOCK_ITEMS = 5_000
GROUP = 64
PASSAGE = 48
WINDOW = 16
STRIDE = 8
COVERED = 0.6
SIMILAR = 0.25
SHARED = 0.7
ANSWER = 5


@dataclass
class Space:
    """The latent space that one group of passages spans."""

    first: int                # number of the group's first passage
    row: np.ndarray           # place of each of the block's terms in ``directions``, 0 for those of other groups
    directions: np.ndarray    # weighted terms x dimensions, after a row of zeros
    points: np.ndarray        # dimensions x passages, unit length


@dataclass
class Passages:
    """Passages of one block of benchmark texts, with the latent spaces they span."""

    item: np.ndarray          # benchmark text of each passage
    words: list[np.ndarray]   # its words as hashes
    final: np.ndarray         # whether the benchmark text ends with it
    terms: np.ndarray         # all their words, sorted
    weight: np.ndarray        # rarity of each term
    unseen: float             # rarity of any other word
    spaces: list[Space]


def _read(texts: pa.Array) -> Iterator[WordBlock]:
    """Words without case and punctuation."""
    return word_blocks(pc.utf8_lower(texts), between=MARKS)


def cut_passages(items: list[tuple[int, str]]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """(item, words, whether its text ends there) of every passage; a text up to half as long again is one passage."""
    owner, words, final, first = [], [], [], 0
    for block in _read(pa.array([t for _, t in items], pa.string())):
        for i, (a, b) in enumerate(zip(block.ptr, block.ptr[1:])):
            size = PASSAGE if b - a >= 1.5 * PASSAGE else b - a
            steps = -(-(b - a - size) // (PASSAGE // 2))
            for start in np.linspace(a, b - size, steps + 1).astype(int) if b > a else []:
                owner.append(items[first + i][0])
                words.append(block.codes[start:start + size])
                final.append(start + size == b)
        first = block.last
    return np.array(owner, np.int64), words, np.array(final, bool)


def document_frequencies(docs: DataFrame, terms: np.ndarray) -> tuple[int, np.ndarray]:
    """(number of documents, in how many each term occurs), counted over all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(len(terms), np.int64), 0
        for batch in batches:
            total += len(batch)
            for block in _read(batch["text"]):
                place = np.minimum(np.searchsorted(terms, block.codes), len(terms) - 1)
                hit = terms[place] == block.codes
                pairs = np.unique(block.row[hit] * len(terms) + place[hit])
                seen += np.bincount(pairs % len(terms), minlength=len(terms))
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1), pa.int64()), pa.array(np.append(seen[used], total), pa.int64())],
                                         ["term", "n"])

    out, total = np.zeros(len(terms), np.int64), 0
    for term, n in docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        if term < 0:
            total = n
        else:
            out[term] = n
    return total, out


def span_passages(rows: list[tuple[np.ndarray, np.ndarray]], first: int, weight: np.ndarray) -> Space:
    """The space of a group of passages, each given as (terms, values) of unit length."""
    terms = np.unique(np.concatenate([c for c, _ in rows]))
    matrix = np.zeros((len(rows), len(terms)))
    for i, (columns, values) in enumerate(rows):
        matrix[i, np.searchsorted(terms, columns)] = values
    left, size, right = np.linalg.svd(matrix, full_matrices=False)
    keep = size > 1e-9 * size[0]
    row = np.zeros(len(weight) + 1, np.uint16)
    row[terms] = 1 + np.arange(len(terms))
    directions = np.concatenate([np.zeros((1, keep.sum())), right[keep].T * weight[terms, None]])
    return Space(first, row, directions.astype(np.float32), (left[:, keep] * size[keep]).T.astype(np.float32))


def prepare(docs: DataFrame, items: list[tuple[int, str]]) -> Passages | None:
    """Cut, weigh and project one block of benchmark texts; None if they have no words."""
    item, words, final = cut_passages(items)
    if not len(item):
        return None
    terms = np.unique(np.concatenate(words))
    total, seen = document_frequencies(docs, terms)
    weight = np.log((total + 1) / (seen + 1)) + 0.1
    unseen = float(np.log(total + 1) + 0.1)
    rows = []
    for w in words:
        columns, count = np.unique(np.searchsorted(terms, w), return_counts=True)
        value = weight[columns] * count
        rows.append((columns, value / np.linalg.norm(value)))
    spaces = [span_passages(rows[i:i + GROUP], i, weight) for i in range(0, len(rows), GROUP)]
    return Passages(item, words, final, terms, weight, unseen, spaces)


def near_passages(p: Passages, term: np.ndarray, mass: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """(window, passage, similarity) of all close pairs; ``term`` and ``mass`` are windows x words."""
    length = mass.sum(axis=1)
    for space in p.spaces:
        row = space.row[term]
        # A point is no longer than the part of its window that the group's words make up.
        inside = np.flatnonzero((mass * (row > 0)).sum(axis=1) >= SIMILAR ** 2 * length)
        angle = space.directions[row[inside]].sum(axis=1) @ space.points / np.sqrt(length[inside, None])
        for w, k in zip(*np.nonzero(angle >= SIMILAR)):
            yield int(inside[w]), space.first + int(k), float(angle[w, k])


def shared_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit per word of ``a``."""
    places: dict[int, int] = {}
    for i, w in enumerate(a.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for w in b.tolist():
        if match := row & places.get(w, 0):
            row = ((row + match) | (row - match)) & full
    return len(a) - row.bit_count()


def find_matches(column: pa.Array, p: Passages) -> list[tuple[int, int, float, float, float | None]]:
    """(row, item, similarity, share of the passage, share of the answer) of passages in a batch of texts.

    The last is None if only passages before the benchmark text's end are there.
    """
    found: dict[tuple[int, int], tuple[float, float | None, float]] = {}
    listed = [w.tolist() for w in p.words]
    for block in _read(column):
        n = len(block.codes)
        if not n:
            continue
        place = np.minimum(np.searchsorted(p.terms, block.codes), len(p.terms) - 1)
        known = p.terms[place] == block.codes
        mass = np.where(known, p.weight[place], p.unseen) ** 2
        inside = np.concatenate([[0.0], np.cumsum(mass * known)])
        total = np.concatenate([[0.0], np.cumsum(mass)])
        windows = -(-np.diff(block.ptr) // STRIDE)
        row = np.repeat(np.arange(len(windows)), windows)
        start = block.ptr[row] + STRIDE * (np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows))
        end = np.minimum(start + WINDOW, block.ptr[row + 1])
        norm = total[end] - total[start]
        near = np.flatnonzero(inside[end] - inside[start] >= COVERED ** 2 * norm)
        for i in range(0, len(near), 4096):
            part = near[i:i + 4096]
            at = np.minimum(start[part, None] + np.arange(WINDOW), n - 1)
            within = start[part, None] + np.arange(WINDOW) < end[part, None]
            # A word that occurs n times in a window weighs n times as much.
            times = ((block.codes[at][:, :, None] == block.codes[at][:, None, :]) & within[:, None, :]).sum(axis=2)
            term = np.where(known[at] & within, place[at], len(p.terms))
            for w, k, angle in near_passages(p, term, mass[at] * times * within):
                r, words = int(row[part[w]]), p.words[k]
                key = block.first + r, int(p.item[k])
                if key in found and (found[key][1] is not None or not p.final[k]):
                    continue
                a = max(block.ptr[r], start[part[w]] - len(words))
                around = block.codes[a:min(block.ptr[r + 1], end[part[w]] + len(words))]
                there = set(around.tolist())
                if sum(x in there for x in listed[k]) < SHARED * len(words):
                    continue  # no common subsequence can be long enough
                share = shared_words(words, around) / len(words)
                answer = shared_words(words[-ANSWER:], around) / min(ANSWER, len(words)) if p.final[k] else None
                if share >= SHARED and (answer is None or answer >= SHARED):
                    found[key] = share, answer, angle
    return [(*key, angle, share, answer) for key, (share, answer, angle) in sorted(found.items())]


def _blocks(docs: DataFrame, benchmark: DataFrame) -> Iterator[Passages]:
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    count = -(-items.count() // BLOCK_ITEMS)
    for i in range(count):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == i)
        if (prepared := prepare(docs, [tuple(r) for r in block.collect()])) is not None:
            yield prepared


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity, shared, answer) for each benchmark text that a document holds."""
    schema = "doc_id long, item_id long, similarity double, shared double, answer double"

    def search(p: Passages) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row, *values = zip(*found) if (found := find_matches(batch["text"], p)) else [[]] * 5
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(row, pa.int64())), *[
                    pa.array(v, t) for v, t in zip(values, [pa.int64()] + 3 * [pa.float64()])]],
                    ["doc_id", "item_id", "similarity", "shared", "answer"])

        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)

    parts = [search(p) for p in _blocks(docs, benchmark)]
    return reduce(DataFrame.unionByName, parts) if parts else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark text, with their columns as they were."""
    def clean(kept: DataFrame, p: Passages) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                keep[[m[0] for m in find_matches(batch["text"], p)]] = False
                yield batch.filter(pa.array(keep))

        return kept.mapInArrow(run, kept.schema)

    return reduce(clean, _blocks(docs, benchmark), docs)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark text found in a document."""
    return contaminated(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
