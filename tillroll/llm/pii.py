"""Personal data in texts: checked formats, and looser candidates judged by boosted trees.

Four formats are found and checked outright: e-mail addresses, IPv4 addresses,
payment cards (Luhn digit) and international phone numbers.  Looser generators
with high recall also propose local phone numbers, spelled-out addresses,
identity numbers and bank accounts, which may overlap each other.

Gradient-boosted trees judge each proposal by its format (length, digits,
separators) and its context (words before it that announce personal data, the
characters it touches).  They learn from a bounded sample of each kind of the
corpus' own numbers and addresses: proposals that pass a strict check or that a telling word
announces are examples of personal data, the others are not.  The features that
decide an example are kept apart by hiding the word from half of them.  A
threshold is then set for each kind on all proposals that training did not see, as
the lowest score from which at least ``precision`` of them are right; a kind
without such a score adds nothing.

The trees become one Spark column, so scoring runs inside the JVM.  Null texts
count as empty and have no spans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.spans import find_spans, label_spans, spans_text, without_overlaps
from tillroll.session import checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

PROPOSALS = {
    "local_phone": r"(?<![0-9A-Za-z+])\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9])",
    "spelled_email": r"[A-Za-z0-9._-]{1,40}\x20?[\[(]\x20?at\x20?[\])]\x20?[A-Za-z0-9-]{1,40}\x20?(?:[\[(]\x20?dot\x20?[\])]|\.)\x20?[A-Za-z]{2,10}",
    "identity": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?![A-Za-z0-9])",
}
TELLING = r"(?i)\b(?:phone|tel|call|mobile|fax|mail|contact|ssn|social|iban|account|id)\b[^\n]{0,12}$"
SAMPLE = 5_000
TRAINED = 0.7
CONTEXT = 24


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of ``value`` end in the right check digit."""
    digits = F.transform(F.split(F.reverse(_digits(value)), "(?<=.)(?=.)"), lambda d: d.cast("int"))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def base_spans(text: Column) -> dict[str, Column]:
    """Checked spans of each format."""
    emails = F.when(text.contains("@"), find_spans(text, EMAIL)).otherwise(find_spans(F.lit(""), EMAIL))
    length = lambda s: F.char_length(_digits(s["value"]))
    return {
        "email": emails,
        "ip": F.filter(find_spans(text, IP), lambda s: s["value"].rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")),
        "card": F.filter(find_spans(text, CARD), lambda s: length(s).between(16, 19) & passes_luhn(s["value"])),
        "phone": F.filter(find_spans(text, PHONE), lambda s: length(s).between(8, 15)),
    }


def _features(text: Column, s: Column, kind: int) -> Column:
    """Format and context of a proposal; the first two are the telling word and the kind."""
    before = F.substring(text, F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT)))
    value = s["value"]
    size = F.char_length(value)
    return F.array(*[x.cast("double") for x in (
        before.rlike(TELLING), F.lit(kind), size, F.char_length(_digits(value)),
        size - F.char_length(F.regexp_replace(value, r"[\x20.()-]", "")), value.contains("("), value.contains("-"),
        before.rlike(r"[0-9|/][\x20]?$"), F.substring(text, s["end"] + 1, 2).rlike(r"^\x20?[0-9|/]"))])


def _examined(docs: DataFrame) -> DataFrame:
    """``base`` (labelled spans, by kind and start) and ``proposed`` (spans with features) of each row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select("doc_id", text.alias("text"), *[s.alias(f"_{k}") for k, s in base_spans(text).items()],
                        *[find_spans(text, p).alias(f"_{k}") for k, p in PROPOSALS.items()])
    labelled = [F.array_sort(label_spans(F.col(f"_{k}"), k, i)) for i, k in enumerate(KINDS)]

    def described(kind: str, number: int) -> Column:
        return F.transform(f"_{kind}", lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind"),
            _features(F.col("text"), s, number).alias("features")))

    proposed = [described(kind, number) for number, kind in enumerate(PROPOSALS)]
    return found.select("doc_id", F.concat(*labelled).alias("base"), F.concat(*proposed).alias("proposed"))


def _tree(node, features: Column) -> Column:
    """A fitted tree as nested conditions."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    low, high = _tree(node.leftChild(), features), _tree(node.rightChild(), features)
    return F.when(features[int(split.featureIndex())] <= float(split.threshold()), low).otherwise(high)


def fit_proposals(examined: DataFrame, precision: float = 0.95):
    """(score of a feature array, threshold of each kind), or None where the sample can't tell classes apart."""
    overlaps = lambda p: F.exists("base", lambda b: (p["start"] < b["end"]) & (b["start"] < p["end"]))
    rows = examined.where(F.size("proposed") > 0).select("doc_id", F.explode(
        F.transform("proposed", lambda p: F.struct(p["kind"].alias("kind"), p["features"].alias("x"), overlaps(p).alias("sure")))
    ).alias("p")).select("p.*", F.xxhash64("doc_id", "p").alias("draw"))
    told = (F.col("x")[0] > 0) | F.col("sure")
    hidden = F.when(F.col("draw") % 2 == 0, F.concat(F.array(F.lit(0.0)), F.slice("x", 2, 20))).otherwise(F.col("x"))
    # About SAMPLE proposals of each kind are trained on, and at most the share TRAINED of a rare one.
    share = F.lit(0.0)
    for kind, n in rows.groupBy("kind").count().collect():
        share = F.when(F.col("kind") == kind, min(TRAINED, SAMPLE / n)).otherwise(share)
    examples = rows.select("kind", told.cast("double").alias("label"), hidden.alias("x"),
                           (F.shiftrightunsigned("draw", 11) / 2.0 ** 53 >= share).alias("held"))
    train = examples.where(~F.col("held")).select("label", array_to_vector("x").alias("features")).checkpoint()
    if train.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.3, seed=7).fit(train)
    trees = [(t._java_obj.rootNode() if hasattr(t, "_java_obj") else t._call_java("rootNode"), w)
             for t, w in zip(model.trees, model.treeWeights)]

    def score(x: Column) -> Column:
        return reduce(lambda a, b: a + b, [w * _tree(t, x) for t, w in trees])

    table = examples.where("held").select("kind", "label", F.round(score(F.col("x")), 1).alias("s")) \
        .groupBy("kind", "s").agg(F.sum("label").alias("right"), F.count("*").alias("n")).collect()
    cuts = {}
    for kind in PROPOSALS:
        right = n = 0
        for row in sorted((r for r in table if r["kind"] == kind), key=lambda r: -r["s"]):
            right, n = right + row["right"], n + row["n"]
            if n >= 20 and right >= precision * n:
                cuts[kind] = row["s"] - 0.05
    return score, cuts


def find_personal_data(docs: DataFrame, precision: float = 0.95) -> DataFrame:
    """(doc_id, base, spans): labelled spans of checked formats, and all spans, by kind and start."""
    checkpoint_dir(docs.sparkSession)
    examined = _examined(docs).checkpoint()
    fitted = fit_proposals(examined, precision)
    if fitted is None or not fitted[1]:
        return examined.select("doc_id", "base", F.col("base").alias("spans"))
    score, cuts = fitted

    def passes(p: Column) -> Column:
        limit = reduce(lambda rest, k: F.when(p["kind"] == k, cuts[k]).otherwise(rest), cuts, F.lit(float("inf")))
        return score(p["features"]) >= limit

    # Kinds follow each other in the order of PROPOSALS, spans of a kind by start.
    rank = lambda kind: F.array_position(F.array(*map(F.lit, PROPOSALS)), kind).cast("int")
    added = F.array_sort(F.transform(without_overlaps(F.filter("proposed", passes), F.col("base")), lambda p: F.struct(
        (F.lit(len(KINDS)) + rank(p["kind"])).alias("rank"), p["start"].alias("start"), p["end"].alias("end"), p["kind"].alias("kind"))))
    added = F.transform(added, lambda p: F.struct(*[p[name].alias(name) for name in ("start", "rank", "end", "kind")]))
    return examined.select("doc_id", "base", F.concat("base", added).alias("spans"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))
