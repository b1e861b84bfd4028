"""Frequent patterns of items, counted level by level over stored histories.

A history is what one basket or customer bought, with items as numbers.  A
pattern can only be frequent if its parts are, so each level asks only for
patterns made of frequent shorter ones.  Every task counts them in one batch of
histories after the other and returns one number per pattern.  Memory and
shuffles therefore don't grow with the number of histories.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Pattern = tuple[int, ...]
# Days since 1970 stay within half of this on both sides.
DAYS = 1 << 23


def longer_sets(frequent: list[Pattern]) -> list[Pattern]:
    """Ascending sets with one more item, all of whose parts are in ``frequent``."""
    known, tails = set(frequent), defaultdict(list)
    for items in sorted(frequent):
        tails[items[:-1]].append(items[-1])
    return [(*start, a, b) for start, ends in tails.items() for i, a in enumerate(ends) for b in ends[i + 1:]
            if all((*start[:j], *start[j + 1:], a, b) in known for j in range(len(start)))]


def longer_sequences(frequent: list[Pattern]) -> list[Pattern]:
    """Sequences with one more item that are in ``frequent`` without their first and without their last item."""
    ends = defaultdict(list)
    for items in sorted(frequent):
        ends[items[:-1]].append(items[-1])
    return [(*items, end) for items in sorted(frequent) for end in ends[items[1:]]]


def count_sets(histories: pa.ListArray, items: int, asked: list[Pattern]) -> np.ndarray:
    """How many histories (lists of item numbers) hold each set; sets with equal starts come together."""
    held = np.zeros((items, len(histories)), bool)
    held[histories.flatten().to_numpy(), np.repeat(np.arange(len(histories)), histories.value_lengths().to_numpy())] = True
    bits, counts, at = np.packbits(held, axis=1), np.zeros(len(asked), np.int64), 0
    while at < len(asked):
        start, end = asked[at][:-1], at
        while end < len(asked) and asked[end][:-1] == start:
            end += 1
        both = np.bitwise_and.reduce(bits[list(start)], axis=0) & bits[[s[-1] for s in asked[at:end]]]
        counts[at:end] = np.bitwise_count(both).sum(axis=1)
        at = end
    return counts


def count_sequences(histories: pa.ListArray, items: int, asked: list[Pattern]) -> np.ndarray:
    """How many histories (lists of item * DAYS + day) follow each sequence, each item on a later day than the one before."""
    n, bought = len(histories), histories.flatten().to_numpy()
    owner = np.repeat(np.arange(n), histories.value_lengths().to_numpy())
    keys = np.sort((bought // DAYS * n + owner) * DAYS + bought % DAYS)
    edge = np.searchsorted(keys, np.arange(items + 1) * n * DAYS)

    def follow(who: np.ndarray, done: np.ndarray, item: int) -> tuple[np.ndarray, np.ndarray]:
        """Who buys ``item`` after the day ``done``, and when first."""
        own = keys[edge[item]:edge[item + 1]]
        if not len(own):
            return who[:0], done[:0]
        place = np.searchsorted(own, (item * n + who) * DAYS + done + 1)
        found = own[np.minimum(place, len(own) - 1)]
        later = (place < len(own)) & (found // DAYS == item * n + who)
        return who[later], found[later] % DAYS

    # The followers of each start of the sequence before, so that equal starts are followed once.
    path, steps = (), [(np.arange(n), np.full(n, -1))]
    counts = np.zeros(len(asked), np.int64)
    for i, sequence in enumerate(asked):
        same = 0
        while same < min(len(path), len(sequence) - 1) and path[same] == sequence[same]:
            same += 1
        del steps[same + 1:]
        for item in sequence[same:-1]:
            steps.append(follow(*steps[-1], item))
        path = sequence[:-1]
        counts[i] = len(follow(*steps[-1], sequence[-1])[0])
    return counts


def frequent_patterns(histories: DataFrame, single: list[int], least: float, longer: Callable[[list[Pattern]], list[Pattern]],
                      count: Callable[[pa.ListArray, int, list[Pattern]], np.ndarray]) -> dict[Pattern, int]:
    """Every pattern in at least ``least`` of the stored ``histories`` (one list column), with their number.

    ``single`` holds the histories with each item; all of them are frequent.
    """
    column, items = histories.columns[0], len(single)
    found: dict[Pattern, int] = {(i,): n for i, n in enumerate(single)}
    level = list(found)
    while asked := longer(level):
        sent = histories.sparkSession.sparkContext.broadcast(asked)

        def tally(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(sent.value), np.int64)
            for batch in batches:
                total += count(batch[column], items, sent.value)
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pattern", "n"])

        counts = histories.mapInArrow(tally, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")) \
            .where(F.col("n") >= least).collect()
        level = [asked[r.pattern] for r in counts]
        found.update(zip(level, (r.n for r in counts)))
        sent.destroy()
    return found
