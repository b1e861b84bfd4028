"""Find passages that repeat themselves back to back, and collapse them.

A run is a stretch of words in which words one period apart are equal, with at
least three periods.  Two places that start equal texts of ``match`` words, at
most ``match`` words apart, are one period apart in a run.  So the search sorts
the suffixes of a text and takes the lengths of the common beginnings of
neighbours (LCP), longest first, as edges of a graph.  Each edge unites two
classes of suffixes (Kruskal's algorithm on a union-find).  A class keeps its
positions in order, and positions of two classes that become neighbours give
the period and, with the edge's LCP, the exact end of a run.

Only words that start a repeated window as long as the shortest useful match
take part, so texts without such a window cost one pass.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import WordBlock, mix, word_blocks

MIN_WORDS = 24
MIN_PERIODS = 3

RUNS = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def shortest_match(min_words: int, min_periods: int) -> int:
    """Words that a run shares with itself one period on, at the least."""
    return -(-min_words * (min_periods - 1) // min_periods)


def repeated_windows(codes: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """Positions whose next ``size`` words start at another position of the same text too.

    ``text`` numbers the text of each word; windows don't cross texts.
    """
    if len(codes) < size:
        return np.zeros(0, np.int64)
    hashes, width = codes, 1
    while width < size:
        step = min(width, size - width)
        hashes = mix(hashes[:len(hashes) - step] * np.uint64(3) + mix(hashes[step:]))
        width += step
    whole = np.flatnonzero(text[:len(hashes)] == text[size - 1:])
    keys = mix(hashes[whole] + text[whole].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    twin = np.zeros(len(order), bool)
    twin[1:] |= same
    twin[:-1] |= same
    return np.sort(whole[order[twin]])


def suffix_edges(words: np.ndarray, starts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, next place, LCP) of neighbours among the sorted suffixes at ``starts`` that share ``least`` words or more.

    Ranks of ever longer beginnings are built by doubling; the LCPs are read off them from the longest down.
    """
    n = len(words)
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64) + 1
    ranks, width = [rank], 1
    while width < n:
        after = np.zeros(n, np.int64)
        after[:n - width] = rank[width:]
        rank = np.unique(rank * (n + 1) + after, return_inverse=True)[1].astype(np.int64) + 1
        ranks.append(rank)
        width *= 2
        if rank.max() == n:
            break
    order = starts[np.argsort(rank[starts], kind="stable")]
    left, right = order[:-1], order[1:]
    shared = np.zeros(len(left), np.int64)
    for level in reversed(range(len(ranks))):
        i, j = left + shared, right + shared
        inside = np.maximum(i, j) + (1 << level) <= n
        equal = np.zeros(len(left), bool)
        equal[inside] = ranks[level][i[inside]] == ranks[level][j[inside]]
        shared += equal * (1 << level)
    close = shared >= least
    return left[close], right[close], shared[close]


def find_runs(words: np.ndarray, starts: np.ndarray, min_words: int = MIN_WORDS,
              min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``words``, by start, then period.

    ``starts`` holds the positions that start a repeated window of ``shortest_match`` words.
    """
    left, right, shared = suffix_edges(words, starts, shortest_match(min_words, min_periods))
    order = np.argsort(-shared, kind="stable")
    parent: dict[int, int] = {}
    members: dict[int, list[int]] = {}
    periods: dict[tuple[int, int], int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    def seed(i: int, j: int, match: int) -> None:
        """Note the run with period j - i, if it starts at i; a multiple of its period loses to the period."""
        period, length = j - i, j - i + match
        if length >= max(min_words, min_periods * period) and (i == 0 or words[i - 1] != words[j - 1]):
            periods[i, length] = min(period, periods.get((i, length), period))

    for a, b, match in zip(left[order].tolist(), right[order].tolist(), shared[order].tolist()):
        a, b = root(a), root(b)
        large, small = members.pop(a, [a]), members.pop(b, [b])
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        for x in small:
            at = bisect(large, x)
            if at:
                seed(large[at - 1], x, match)
            if at < len(large):
                seed(x, large[at], match)
        if len(small) < 8:
            for x in small:
                insort(large, x)
        else:
            large = sorted(large + small)
        parent[b], members[a] = a, large
    return sorted((start, length, period) for (start, length), period in periods.items())


def surplus_words(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Whether each of n words lies in a run, after the run's first period."""
    edges = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return np.cumsum(edges[:n]) > 0


def _block_runs(block: WordBlock, min_words: int, min_periods: int) -> Iterator[tuple[list, str]]:
    """(runs, text without surplus words) of each text of a block."""
    starts = repeated_windows(block.codes, block.row, shortest_match(min_words, min_periods))
    cuts = np.searchsorted(starts, block.ptr)
    data = block.data.tobytes()
    for i in range(block.last - block.first):
        low, high = int(block.ptr[i]), int(block.ptr[i + 1])
        words = data[block.start[low]:block.end[high - 1]].split() if high > low else []
        runs = []
        if cuts[i + 1] > cuts[i]:
            runs = find_runs(block.codes[low:high], starts[cuts[i]:cuts[i + 1]] - low, min_words, min_periods)
        if runs:
            words = [words[k] for k in np.flatnonzero(~surplus_words(len(words), runs))]
        yield runs, b" ".join(words).decode()


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``docs`` (doc_id, text).

    ``runs`` lists each longest stretch of at least ``min_words`` words and
    ``min_periods`` periods, with its smallest period; words count from 0.
    ``collapsed`` is the text with the first period of each run only, its words
    joined by single spaces.  A null text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            for block in word_blocks(batch["text"]):
                found = list(_block_runs(block, min_words, min_periods))
                runs = [[dict(zip(("start", "length", "period"), r)) for r in runs] for runs, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(block.first, len(found)), pa.array(runs, kind), pa.array([t for _, t in found], pa.string())],
                    ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, RUNS)


def run_summary(found: DataFrame) -> DataFrame:
    """One row per document of ``periodic_runs``: its run with the most periods, and hashes of all runs and of the rest.

    Ties go to the smallest start, then to the smallest period.  A document without a run has nulls.
    """
    # Lengths and periods are whole numbers, so cross products compare the quotients exactly.
    best = F.expr("""aggregate(runs, CAST(NULL AS struct<start:bigint,length:bigint,period:bigint>),
        (top, r) -> IF(top IS NULL OR r.length * top.period > top.length * r.period, r, top))""")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"),
                                                              r["period"].cast("string")), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
