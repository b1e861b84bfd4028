"""Near-duplicate documents by SimHash fingerprints and a binary-trie self-join.

`fingerprints` takes a majority vote over the bits of a text's shingle hashes.
`linked_fingerprints` joins the distinct fingerprints with themselves.  Seen as
a binary trie, the join walks pairs of nodes down together, adds up the bits in
which their paths differ, and drops a pair once that passes the error budget.

Two fingerprints that differ in at most ``max_bits`` bits agree fully in at
least one of ``max_bits + 1`` blocks of bits.  So the trie is built once per
block with that block's bits first, and the walk starts below them: one subtree
per block value, dealt over the cluster.  A subtree with more than
``SUBTREE_LIMIT`` fingerprints is walked by Spark instead, a few levels at a
time: its node pairs become smaller tasks of their own, until each fits.

Copies share a fingerprint and are joined once.  Every text gets a component:
the smallest doc_id reachable through links.  Null and empty texts have
fingerprint zero and link like others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.graph import connected_components
from tillroll.session import checkpoint_dir

SUBTREE_LIMIT = 50_000
_STEP_BITS = 6


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of ``shingle``-word shingles; A-Z count as a-z."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths)
    size = min(shingle, len(words))
    starts = (ends - lengths)[:len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], seed) for i, j in zip(starts, (ends[size - 1:] - 1).tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        part = hashes[i:i + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, fp) with fp as a signed 64-bit integer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch["text"], "").cast(pa.binary())
            found = np.fromiter((fingerprint(t.as_py(), shingle, seed) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, fp long")


def walk_subtrees(keys: np.ndarray, left: np.ndarray, right: np.ndarray, spent: np.ndarray, depth: int,
                  budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in ``keys`` that differ in at most ``budget`` bits.

    ``keys`` is sorted within each node.  ``left`` and ``right`` hold (from, to)
    of the node pairs to start with, ``spent`` their differing bits so far, and
    ``depth`` the number of leading bits already compared.
    """
    found = []
    for bit in range(depth, 65):
        ready = (left[1] - left[0] == 1) & (right[1] - right[0] == 1)
        i, j = left[0][ready], right[0][ready]
        close = (i != j) & (np.bitwise_count(keys[i] ^ keys[j]) <= budget)
        found.append((i[close], j[close]))
        left, right, spent = left[:, ~ready], right[:, ~ready], spent[~ready]
        if bit == 64 or not len(spent):
            break
        ones = np.concatenate([[0], np.cumsum((keys >> np.uint64(63 - bit)) & np.uint64(1), dtype=np.int64)])
        middle = [n[1] - (ones[n[1]] - ones[n[0]]) for n in (left, right)]
        same = (left[0] == right[0]) & (left[1] == right[1])
        halves = [((n[0], m), (m, n[1])) for n, m in zip((left, right), middle)]
        more = []
        for a in (0, 1):
            for b in (0, 1):
                x, y, cost = np.array(halves[0][a]), np.array(halves[1][b]), spent + (a != b)
                keep = (x[1] > x[0]) & (y[1] > y[0]) & (cost <= budget) & ~(same & (a > b))
                more.append((x[:, keep], y[:, keep], cost[keep]))
        left, right = (np.concatenate([m[k] for m in more], axis=1) for k in (0, 1))
        spent = np.concatenate([m[2] for m in more])
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _smallest_reachable(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n items, the smallest item that links (i, j) connect it to."""
    low = np.arange(n)
    while True:
        old = low.copy()
        least = np.minimum(low[i], low[j])
        np.minimum.at(low, i, least)
        np.minimum.at(low, j, least)
        low = low[low]
        if (low == old).all():
            return low


def _rotate(fp: np.ndarray, bits: np.ndarray) -> np.ndarray:
    bits = bits.astype(np.uint64)
    return np.where(bits == 0, fp, (fp << bits) | (fp >> ((np.uint64(64) - bits) % np.uint64(64))))


def _walk_cells(budget: int):
    """Walk whole cells of a partition sorted by (cell, path) and emit each linked fingerprint's smallest partner."""
    def links(cell: np.ndarray, side: np.ndarray, turn: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
        keys = _rotate(fp, turn)
        order = np.lexsort((keys, side, cell))
        cell, side, keys, fp = cell[order], side[order], keys[order], fp[order]
        node = np.flatnonzero(np.concatenate([[True], (cell[1:] != cell[:-1]) | (side[1:] != side[:-1])]))
        ends = np.append(node[1:], len(cell))
        alone = side[node] == 0
        first = node[side[node] == 1]
        pairs = np.flatnonzero(side[node] == 2)
        pairs = pairs[np.isin(cell[node[pairs]], cell[first])] if len(pairs) else pairs
        left = np.stack([np.concatenate([node[alone], node[pairs - 1]]), np.concatenate([ends[alone], ends[pairs - 1]])])
        right = np.stack([np.concatenate([node[alone], node[pairs]]), np.concatenate([ends[alone], ends[pairs]])])
        i, j = walk_subtrees(keys, left, right, np.zeros(left.shape[1], np.int64), 64 // (budget + 1), budget)
        low = _smallest_reachable(len(fp), i, j)
        moved = np.flatnonzero(low != np.arange(len(fp)))
        return pa.RecordBatch.from_arrays([pa.array(fp[moved].view(np.int64)), pa.array(fp[low[moved]].view(np.int64))],
                                          ["src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            new = [batch["cell"].to_numpy(), batch["side"].to_numpy(), batch["turn"].to_numpy(),
                   batch["fp"].to_numpy().view(np.uint64)]
            held = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            if len(held[0]) < SUBTREE_LIMIT or held[0][0] == held[0][-1]:
                continue
            whole = int(np.searchsorted(held[0], held[0][-1]))
            yield links(*(x[:whole] for x in held))
            held = [x[whole:] for x in held]
        if held is not None and len(held[0]):
            yield links(*held)

    return run


def _split_cells(cells: DataFrame, budget: int) -> DataFrame:
    """The node pairs ``_STEP_BITS`` levels below each cell; pairs past the budget are left out."""
    steps = [m for m in range(1 << _STEP_BITS) if bin(m).count("1") <= budget]
    masks = F.array(*[F.struct(F.lit(m).cast("long").alias("mask"), F.lit(bin(m).count("1")).alias("cost")) for m in steps])
    path = F.shiftrightunsigned(F.expr("shiftleft(fp, (turn + depth) % 64) | IF((turn + depth) % 64 = 0, 0L, "
                                       "shiftrightunsigned(fp, 64 - (turn + depth) % 64))"), 64 - _STEP_BITS)
    wide = cells.withColumn("step", path).withColumn("m", F.explode(masks)) \
        .where(F.col("spent") + F.col("m.cost") <= budget)
    partner = F.col("step").bitwiseXOR(F.col("m.mask"))
    low = F.when(F.col("side") == 2, partner).when(F.col("side") == 1, F.col("step")).otherwise(F.least("step", partner))
    side = F.when(F.col("side") > 0, F.col("side")).when(F.col("m.mask") == 0, 0).when(F.col("step") < partner, 1).otherwise(2)
    return wide.select(F.xxhash64("cell", low, F.col("m.mask")).alias("cell"), side.cast("int").alias("side"), "turn",
                       (F.col("depth") + _STEP_BITS).alias("depth"), (F.col("spent") + F.col("m.cost")).alias("spent"), "fp")


def linked_fingerprints(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """(src, dst) links that connect all fingerprints within ``max_bits`` bits of each other."""
    blocks = max_bits + 1
    bounds = [64 * b // blocks for b in range(blocks + 1)]
    cells = reduce(DataFrame.unionByName, [
        distinct.select(
            F.xxhash64(F.lit(a), F.shiftrightunsigned(F.shiftleft("fp", a), 64 - (b - a))).alias("cell"),
            F.lit(0).alias("side"), F.lit(a).alias("turn"), F.lit(b - a).alias("depth"), F.lit(0).alias("spent"), "fp")
        for a, b in zip(bounds, bounds[1:])])
    small = []
    while True:
        sizes = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.min("side").alias("a"), F.max("side").alias("b"))
        sizes = sizes.where("n > 1 and (a = 0 or a < b)").select("cell", "n").checkpoint()
        fits = sizes.where(F.col("n") <= SUBTREE_LIMIT)
        small.append(cells.join(fits.select("cell"), "cell", "left_semi").select("cell", "side", "turn", "fp"))
        large = sizes.where(F.col("n") > SUBTREE_LIMIT)
        if large.isEmpty():
            break
        cells = _split_cells(cells.join(large.select("cell"), "cell", "left_semi"), max_bits).checkpoint()
    return (reduce(DataFrame.unionByName, small).repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(_walk_cells(max_bits), "src long, dst long").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, seed: int = 42) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs``."""
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle, seed).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first_doc")).checkpoint()
    groups = connected_components(linked_fingerprints(distinct.select("fp"), max_bits))
    members = distinct.join(groups.select(F.col("node").alias("fp"), "component"), "fp", "left")
    members = members.withColumn("component", F.coalesce("component", "fp"))
    lowest = members.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    labels = members.join(lowest, "component").select("fp", "component_id")
    return marked.join(labels, "fp").select("doc_id", "fp", "component_id")


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint in hex and its near-duplicate component."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group, with its columns as they were.

    Rows that share a doc_id count as one document; rows without one all stay.
    """
    groups = near_duplicates(docs, shingle, max_bits)
    first = docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
    return first.unionByName(docs.where(F.col("doc_id").isNull()))
