"""Periodic runs against a search that tries every period.  All texts are made up for the tests."""

import random

import numpy as np
import pyarrow as pa

from tillroll.llm import periodic_runs as runs
from tillroll.llm.text import word_blocks


def every_run(words, min_words, min_periods):
    """Runs found by comparing the words with themselves at each distance in turn, smallest first."""
    n, found = len(words), {}
    for period in range(1, n // min_periods + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            length = j + period - i
            if j > i and length >= max(min_words, min_periods * period):
                found.setdefault((i, length), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive_text(draw: random.Random) -> str:
    words = []
    for _ in range(draw.randint(0, 8)):
        words += [draw.choice("abcd") for _ in range(draw.randint(1, 12))] * draw.randint(1, 9)
        if draw.random() < 0.3:
            words += words[:draw.randint(0, len(words))]
    return draw.choice([" ", "\n", " \t"]).join(words[:200])


def test_runs_match_every_period():
    draw, seen = random.Random(3), 0
    for _ in range(400):
        texts = [repetitive_text(draw), "", repetitive_text(draw)]
        min_words, min_periods = draw.choice([(24, 3), (24, 3), (10, 2), (7, 3)])
        found = [r for block in word_blocks(pa.array(texts)) for r in runs._block_runs(block, min_words, min_periods)]
        for text, (got, collapsed) in zip(texts, found):
            expected = every_run(text.split(), min_words, min_periods)
            assert got == expected
            surplus = {i for start, length, period in expected for i in range(start + period, start + length)}
            assert collapsed == " ".join(w for i, w in enumerate(text.split()) if i not in surplus)
            seen += len(expected)
    assert seen > 500


def test_a_long_run_of_one_word():
    codes = np.zeros(50_000, np.uint64)
    starts = runs.repeated_windows(codes, np.zeros(len(codes), np.int64), 16)
    assert runs.find_runs(codes, starts) == [(0, 50_000, 1)]


def test_summary_of_odd_rows(spark):
    texts = {1: None, 2: "", 3: " \n", 4: "ab c " * 12, 5: "x y z", 6: "q " * 30 + "r s " * 15}
    docs = spark.createDataFrame([(i, t, 7) for i, t in texts.items()] + [(5, texts[5], 7), (None, "ab", 7)],
                                 "doc_id long, text string, runs int")
    rows = runs.run_summary(runs.periodic_runs(docs)).collect()
    assert len(rows) == 8
    found = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in rows}
    assert found[4] == (1, 0, 24, 2, 12_000)
    assert found[6] == (2, 0, 30, 1, 30_000)
    assert all(found[i] == (0, None, None, None, None) for i in (None, 1, 2, 3, 5))
    assert runs.periodic_runs(docs.limit(0)).count() == 0
