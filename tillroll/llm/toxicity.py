"""Severity of toxic language, by ordinal regression on the words of a text.

Documents labelled toxic are graded by how many telling words they hold: words
far more common in toxic than in other labelled texts.  A cumulative-link model
then learns one weight for each word and one threshold for each grade, in
order: the chance that a text's grade exceeds k is the logistic function of its
words' weights minus threshold k.  The sum of these chances is the text's
expected severity, from 0 to the highest grade.

The model is fitted on at most ``SAMPLE`` labelled documents, drawn by a hash of
their ids, and then scores every document.  Null texts count as empty.  Without
labels of both kinds every severity is 0.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE = 20_000
LEAST_DOCS = 3
LEAST_SCORE = 5.0
GRADES = 3
_WORD = re.compile(rb"[a-z0-9\x80-\xff]+")


def features(text: bytes) -> list[int]:
    """Hashes of a text's distinct words, without case and punctuation."""
    return list(map(zlib.crc32, set(_WORD.findall(text.lower()))))


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    return (t.as_py() for t in pc.fill_null(batch["text"], "").cast(pa.binary()))


@dataclass
class SeverityModel:
    words: dict[int, float]
    thresholds: list[float]

    def severity(self, words: list[int]) -> tuple[float, float]:
        """(expected grade, chance of any toxicity)."""
        if not self.thresholds:
            return 0.0, 0.0
        known = self.words
        total = sum([known[w] for w in words if w in known])
        above = [1 / (1 + np.exp(-np.clip(total - t, -500, 500))) for t in self.thresholds]
        return float(sum(above)), float(above[0])


def grade(rows: list[np.ndarray], toxic: np.ndarray, grades: int = GRADES) -> np.ndarray:
    """0 for texts that aren't toxic; toxic ones get 1 to ``grades`` by their number of telling words."""
    flat, owner = np.concatenate(rows), np.repeat(toxic, list(map(len, rows)))
    words, place = np.unique(flat, return_inverse=True)
    inside, outside = np.bincount(place, owner, len(words)), np.bincount(place, ~owner, len(words))
    odds = np.log((inside + 0.5) / (toxic.sum() + 1)) - np.log((outside + 0.5) / ((~toxic).sum() + 1))
    telling = words[(odds > 2) & (inside >= LEAST_DOCS)]
    count = np.array([np.isin(r, telling).sum() for r in rows])
    cuts = np.quantile(count[toxic], np.arange(1, grades) / grades)
    return np.where(toxic, 1 + np.searchsorted(cuts, count, "left"), 0)


def fit_severity(rows: list[np.ndarray], levels: np.ndarray, ridge: float = 1e-5, steps: int = 400) -> SeverityModel:
    """Cumulative-link regression of ``levels`` on the words of ``rows``, by gradient steps with momentum."""
    top = int(levels.max()) if len(levels) else 0
    if top == 0 or levels.min() > 0:
        return SeverityModel({}, [])
    words, place, seen = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(rows)), list(map(len, rows)))
    # A word takes part if toxic texts use it more or less often than chance allows.
    share = (levels > 0).mean()
    toxic = np.bincount(place, levels[owner] > 0, len(words))
    common = (seen >= LEAST_DOCS) & (np.abs(toxic - seen * share) >= LEAST_SCORE * np.sqrt(seen * share * (1 - share)))
    column, keep = np.cumsum(common) - 1, common[place]
    place, owner, words = column[place[keep]], owner[keep], words[common]
    above = levels[:, None] > np.arange(top)
    # The first threshold is free, each later one lies a positive step higher.
    values = np.concatenate([np.zeros(len(words)), [2.0], np.zeros(top - 1)])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weight, first, gaps = values[:len(words)], values[len(words)], np.exp(values[len(words) + 1:])
        thresholds = first + np.concatenate([[0.0], np.cumsum(gaps)])
        total = np.bincount(owner, weight[place], len(rows))
        error = 1 / (1 + np.exp(-np.clip(total[:, None] - thresholds, -500, 500))) - above
        slope = np.bincount(place, error.sum(axis=1)[owner], len(words)) / len(rows) + ridge * weight
        tail = -error.mean(axis=0)[::-1].cumsum()[::-1]
        gradient = np.concatenate([slope, tail[:1], tail[1:] * gaps])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        values = values - 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    used = np.abs(values[:len(words)]) > 0.01
    return SeverityModel(dict(zip(words[used].tolist(), values[:len(words)][used].tolist())), thresholds.tolist())


def learn_severity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SeverityModel:
    """Fit the model on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1)."""
    drawn = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.array(features(t), np.uint32).tobytes() for t in _texts(batch)]
            yield pa.RecordBatch.from_arrays([batch["toxic"].cast(pa.int32()), pa.array(found, pa.binary())], ["toxic", "words"])

    # At most ``sample`` small rows are broadcast.
    rows = docs.join(F.broadcast(drawn), "doc_id").select("toxic", "text").mapInArrow(run, "toxic int, words binary").collect()
    words = [np.frombuffer(r.words, np.uint32) for r in rows]
    toxic = np.array([r.toxic > 0 for r in rows], bool)
    if not toxic.any() or toxic.all():
        return SeverityModel({}, [])
    return fit_severity(words, grade(words, toxic))


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """(doc_id, severity, chance) for every row; chance is that of any toxicity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.severity(features(t)) for t in _texts(batch)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([s for s, _ in found], pa.float64()),
                                              pa.array([c for _, c in found], pa.float64())], ["doc_id", "severity", "chance"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, severity double, chance double")


def toxic_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's expected severity, its nearest grade, and whether it is more likely toxic than not."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scored = score_severity(docs, learn_severity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return scored.select("doc_id", "severity", F.round("severity").cast("int").alias("grade"), (F.col("chance") >= 0.5).alias("toxic"))
