"""Text quality by weak supervision: rules vote, and their accuracies are estimated from how they agree.

Each rule looks at one measure of a text and votes that the text is good or
bad, or abstains.  No rule decides alone.  Expectation-maximisation finds, from
the vote patterns of all documents, how often each rule votes either way on
good and on bad texts, and how common good texts are.  Bayes' rule then turns a
document's votes into the probability that it is good.  The table of vote
patterns has a fixed largest size (3 to the number of rules), whatever the
number of documents.

Texts under ``MIN_WORDS`` words, and those in which over half of the words lie
in repeated three-word windows, fail outright.

All measures are Spark columns.  Null texts count as empty, and fail.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.spans import bind
from tillroll.session import checkpoint_dir

MIN_WORDS = 50
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
SYMBOL_END = rf"{SYMBOLS}[,.]?(?:[\x20\x09-\x0D]|$)"


def _covered(words: Column) -> Column:
    """Words that lie in three-word windows found twice or more in the text."""
    def repeated(keys: Column) -> Column:
        tagged = F.sort_array(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))

        def twice(rows: Column) -> Column:
            left = F.zip_with(rows, F.slice(rows, 2, F.size(rows)), lambda a, b: F.when(a["key"] == b["key"], F.array(a["at"], b["at"])))
            return F.sort_array(F.array_distinct(F.flatten(F.filter(left, lambda p: p.isNotNull()))))

        start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
        return F.aggregate(bind(tagged, twice), start, lambda s, i: F.struct(
            (s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last")), lambda s: s["n"])

    windows = F.transform(F.slice(words, 3, F.size(words)), lambda w, i: F.xxhash64(F.get(words, i), F.get(words, i + 1), w))
    return bind(windows, lambda keys: F.when(F.size(F.array_distinct(keys)) < F.size(keys), repeated(keys)).otherwise(0))


def measures(text: Column) -> Column:
    """A struct of the counts that the rules look at."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    without = lambda pattern: F.char_length(F.regexp_replace(text, pattern, ""))

    def count(words: Column) -> Column:
        n = F.size(words)
        return F.struct(
            n.cast("long").alias("n_words"), F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.char_length(text) - without(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.char_length(text) - without("[0-9]")).cast("long").alias("n_digits"),
            F.regexp_count(text, F.lit(SYMBOL_END)).cast("long").alias("n_odd_words"),
            bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.size(lines).cast("long").alias("n_lines"), F.size(F.array_distinct(words)).cast("long").alias("n_distinct"),
            F.when(n < 3, 0).otherwise(_covered(words)).cast("long").alias("n_repeat_words"))

    inner = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return bind(F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACES)), count)


def _vote(value: Column, good: Column, bad: Column) -> Column:
    return F.when(value.isNull(), 0).when(bad, -1).when(good, 1).otherwise(0)


def votes(m: Column) -> dict[str, Column]:
    """Each rule's vote: 1 for a good text, -1 for a bad one, 0 to abstain."""
    words = F.nullif(m["n_words"], F.lit(0).cast("long"))
    length, symbols, digits = m["word_chars"] / words, m["n_symbols"] / words, m["n_digits"] / words
    odd = m["n_odd_words"] / words
    copied = m["n_dup_lines"] / F.nullif(m["n_lines"], F.lit(0).cast("long"))
    repeated, variety = m["n_repeat_words"] / words, m["n_distinct"] / words
    return {
        "enough_words": _vote(words, words >= 100, words < 60),
        "word_length": _vote(length, length.between(3, 10), (length < 2.5) | (length > 14)),
        "few_symbols": _vote(symbols, symbols < 0.05, symbols > 0.2),
        "plain_words": _vote(odd, odd < 0.15, odd > 0.25),
        "few_digits": _vote(digits, digits < 0.3, digits > 1),
        "own_lines": _vote(copied, copied <= 0.25, copied > 0.3),
        "no_repeats": _vote(repeated, repeated < 0.3, repeated > 0.35),
        "varied_words": _vote(variety, variety > 0.35, variety < 0.2),
    }


def fails_outright(m: Column) -> Column:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def estimate(patterns: list[tuple[tuple[int, ...], int]], steps: int = 50,
             belief: float = 0.2) -> tuple[float, list[dict[int, tuple[float, float]]]]:
    """(prior log odds of a good text, for each rule and vote its chances on good and on bad texts).

    ``patterns`` holds vote patterns with the number of documents that have
    them.  The first guess takes a text as bad if any rule says so.  A share
    ``belief`` of all evidence stays with the assumption that rules vote right
    more often than wrong, which keeps the two classes from trading places or
    settling on something other than quality.
    """
    rules = len(patterns[0][0]) if patterns else 0
    total = sum(n for _, n in patterns)
    good = [0.05 if -1 in p else 0.95 for p, _ in patterns]
    expected = {1: (0.8, 0.4), 0: (0.18, 0.2), -1: (0.02, 0.4)}
    prior, chances = 0.0, [{v: (1.0, 1.0) for v in (-1, 0, 1)} for _ in range(rules)]
    for _ in range(steps if total else 0):
        n_good = sum(g * n for g, (_, n) in zip(good, patterns))
        n_bad = total - n_good
        prior = math.log((n_good + 1) / (n_bad + 1))
        for r in range(rules):
            seen = {v: [belief * n_good * a + 1, belief * n_bad * b + 1] for v, (a, b) in expected.items()}
            for g, (p, n) in zip(good, patterns):
                seen[p[r]][0] += g * n
                seen[p[r]][1] += (1 - g) * n
            chances[r] = {v: (a / ((1 + belief) * n_good + 3), b / ((1 + belief) * n_bad + 3)) for v, (a, b) in seen.items()}
        odds = [prior + sum(math.log(c[v][0] / c[v][1]) for c, v in zip(chances, p)) for p, _ in patterns]
        good = [1 / (1 + math.exp(-max(-500.0, min(500.0, o)))) for o in odds]
    return prior, chances


def fit_votes(measured: DataFrame) -> Column:
    """The probability that a row with measures ``m`` is a good text, as a column."""
    rules = votes(F.col("m"))
    table = measured.where(~fails_outright(F.col("m"))).groupBy(*[v.alias(k) for k, v in rules.items()]).count().collect()
    prior, chances = estimate([(tuple(row[:-1]), row[-1]) for row in table])
    odds = F.lit(prior)
    for vote, chance in zip(rules.values(), chances):
        weight = {v: math.log(a / b) for v, (a, b) in chance.items()}
        odds = odds + F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(weight[0])
    return 1 / (1 + F.exp(F.greatest(F.lit(-500.0), F.least(F.lit(500.0), -odds))))


def score_quality(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """(doc_id, m, base_failed, quality, kept) for every row."""
    checkpoint_dir(docs.sparkSession)
    measured = docs.select("doc_id", measures(F.col("text")).alias("m")).checkpoint()
    failed = fails_outright(F.col("m"))
    return measured.select("doc_id", "m", failed.alias("base_failed"), fit_votes(measured).alias("quality")) \
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))


def keep_good(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is good, with their columns as they were."""
    quality = fit_votes(docs.select(measures(F.col("text")).alias("m")))
    judged = docs.select(F.struct("*").alias("row"), measures(F.col("text")).alias("m"))
    return judged.where(~fails_outright(F.col("m")) & (quality >= least)).select("row.*")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's measures, probability of being good, and verdict."""
    found = score_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", *[F.col(f"m.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                        "base_failed", "kept", "quality")
