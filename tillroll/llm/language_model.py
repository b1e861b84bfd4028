"""A hierarchical Pitman-Yor language model of a corpus, and how likely it finds each text.

Every word is a context: a restaurant whose customers are the words that follow
it and whose tables each serve one word.  All contexts share one parent: whoever
opens a table in a context also sits down in the parent restaurant, and the
parent's new tables draw from all words alike.  Rare words thus borrow strength
from what follows other contexts.

Gibbs sampling seats all customers again in every sweep, given the tables that
the sweep before left in their context and the parent's first seating.  Texts are
scored with the mean number of tables over the last ``SAMPLES`` sweeps.

The restaurants are dealt out by a hash of their word, so every part holds whole
contexts and the work grows with the corpus.  Parts send the parent's words the
tables they opened and get back each word's share of the parent.  To score,
batches of texts send each part the pairs of words they need and get back sums
for their texts.

At most ``1 / FREQUENT`` words make up a share of ``FREQUENT`` or more of all
tokens.  Their followers are spread over all parts, and what concerns frequent
words alone goes to every task, so no part has to answer for a word that is
everywhere.  Followers are told apart by 40 bits of their hash.

Words are compared without ASCII case, and each text starts after and ends with
an end token.  Null texts count as empty.  Documents without a doc_id are learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import mix, word_blocks
from tillroll.session import work_folder
from tillroll.sources.tables import remove_stored

DISCOUNT = 0.7
STRENGTH = 1.0
BURN_IN = 1
SAMPLES = 2
FREQUENT = 0.001
EXACT_SEATS = 32
HELD_TOKENS = 2_000_000
BATCH_TEXTS = 1 << 12
END = mix(np.array([2]))[0]

_CODE_BYTES = 5
_CODE_SHIFT = np.uint64(64 - 8 * _CODE_BYTES)

# Restaurants, the parent's shares and questions about texts are all rows of this form, so that one grouping brings them together.
_ROW = "part int, kind string, number long, words binary, sizes binary, followers binary, amounts binary"
_ROW_TYPES = pa.schema([("part", pa.int32()), ("kind", pa.string()), ("number", pa.int64()), ("words", pa.binary()),
                        ("sizes", pa.binary()), ("followers", pa.binary()), ("amounts", pa.binary())])
_ANSWER = "batch long, ids binary, rows binary, sums binary"
_ANSWER_TYPES = pa.schema([("batch", pa.int64()), ("ids", pa.binary()), ("rows", pa.binary()), ("sums", pa.binary())])


def tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, row, word, next word) for blocks of texts.

    Each text runs in a circle from its end token through its words and back,
    so every token occurs once as a context and once as a follower.
    """
    for block in word_blocks(column, lower=True):
        rows = block.last - block.first
        at = np.repeat(np.arange(rows), np.diff(block.ptr)) + np.arange(len(block.codes))
        word = np.full(len(block.codes) + rows, END, np.uint64)
        follower = word.copy()
        word[at + 1] = block.codes
        follower[at] = block.codes
        yield block.first, np.repeat(np.arange(rows), np.diff(block.ptr) + 1), word, follower


def _changes(values: np.ndarray) -> np.ndarray:
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return new


def _find(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place in ``ordered``, whether it is there) of each value."""
    if not len(ordered):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    place = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return place, ordered[place] == values


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums over consecutive groups of the given sizes, none of them empty."""
    return np.add.reduceat(values, np.cumsum(sizes) - sizes, dtype=float) if len(sizes) else np.zeros(0)


def _pack(codes: np.ndarray) -> bytes:
    return codes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_CODE_BYTES].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // _CODE_BYTES, 8), np.uint8)
    out[:, :_CODE_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, _CODE_BYTES)
    return out.view("<u8").ravel()


def _part_of(words: np.ndarray, parts: int) -> np.ndarray:
    return (((words >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int32)


def _batch(rows: list[tuple], types: pa.Schema = _ROW_TYPES) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(types), types.types)], schema=types)


def _rows(table: pa.Table | pa.RecordBatch) -> Iterator[dict]:
    """The rows one by one, with their binary values left in place."""
    for i in range(table.num_rows):
        values = {name: table[name][i] for name in table.schema.names}
        yield {name: v.as_buffer() if pa.types.is_binary(v.type) and v.is_valid else v.as_py() for name, v in values.items()}


def _dealt(word: np.ndarray, follower: np.ndarray, often: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order that brings equal pairs and parts together, where each part begins and the end, those parts).

    A pair belongs to the part of its context, or of its follower if the context is frequent.
    """
    common = _find(often, word)[1]
    key = np.where(common, follower, word)
    order = np.lexsort((np.where(common, word, follower), key))
    part = _part_of(key[order], parts)
    head = np.flatnonzero(_changes(part))
    return order, np.append(head, len(part)), part[head]


@dataclass
class Restaurants:
    """Contexts of one part in order of their words, each with its followers in order."""

    words: np.ndarray
    sizes: np.ndarray        # followers of each word
    followers: np.ndarray
    customers: np.ndarray    # of each follower
    tables: np.ndarray       # of each follower; not stored while it has one

    @classmethod
    def read(cls, row: dict | None) -> Restaurants:
        if row is None:
            return cls(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0))
        n = len(row["followers"]) // _CODE_BYTES
        tables = np.frombuffer(row["amounts"], "<f4", n, 4 * n) if len(row["amounts"]) > 4 * n else np.ones(n, np.float32)
        return cls(np.frombuffer(row["words"], "<u8"), np.frombuffer(row["sizes"], "<u4").astype(np.int64), _unpack(row["followers"]),
                   np.frombuffer(row["amounts"], "<u4", n).astype(np.int64), tables)

    def row(self, part: int) -> tuple:
        tables = b"" if (self.tables == 1).all() else self.tables.astype("<f4").tobytes()
        return (part, "seats", 0, self.words.tobytes(), self.sizes.astype("<u4").tobytes(), _pack(self.followers),
                self.customers.astype("<u4").tobytes() + tables)

    def codes(self) -> np.ndarray:
        """Every word that this part needs the parent's share of."""
        return np.unique(np.concatenate([self.followers, self.words >> _CODE_SHIFT]))


def frequent_words(docs: DataFrame, share: float) -> np.ndarray:
    """Words that make up ``share`` or more of all tokens, in order.  Only the spread of the work depends on them."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for word, _ in _held(batches):
            words, n = np.unique(word, return_counts=True)
            often = n >= share * len(word)
            yield pa.RecordBatch.from_arrays([pa.array([*words[often].view(np.int64).tolist(), None], pa.int64()),
                                              pa.array([*n[often].tolist(), len(word)], pa.int64())], ["word", "n"])

    # The row without a word counts all tokens, so it comes first.
    rows = docs.select("text").mapInArrow(tally, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")) \
        .orderBy(F.desc("n"), F.asc_nulls_first("word")).limit(int(1 / share) + 1).collect()
    total = max((r.n for r in rows), default=0)
    return np.sort(np.array([r.word for r in rows if r.word is not None and r.n >= share * total], np.int64).view(np.uint64))


def _joined(held: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """The arrays end to end; the list is emptied, so that they aren't kept twice."""
    columns = [list(c) for c in zip(*held)]
    held.clear()
    return tuple(np.concatenate(columns.pop(0)) for _ in range(len(columns)))


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word, next word) of all texts, about ``HELD_TOKENS`` at a time."""
    held, size = [], 0
    for batch in batches:
        for _, _, word, follower in tokens(batch["text"]):
            held.append((word, follower))
            size += len(word)
            if size >= HELD_TOKENS:
                yield _joined(held)
                size = 0
    if held:
        yield _joined(held)


def count_words(docs: DataFrame, often: np.ndarray, parts: int) -> DataFrame:
    """The restaurants of each part, with one table for every word in each of its contexts."""
    def grouped(word: np.ndarray, follower: np.ndarray, customers: np.ndarray) -> Restaurants:
        order = np.lexsort((follower, word))
        word, follower = word[order], follower[order]
        new = np.flatnonzero(_changes(word) | _changes(follower))
        customers = np.add.reduceat(customers[order], new)
        word, follower = word[new], follower[new]
        head = np.flatnonzero(_changes(word))
        return Restaurants(word[head], np.diff(np.append(head, len(word))), follower, customers, np.ones(len(word)))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for word, follower in _held(batches):
            order, cut, part = _dealt(word, follower, often, parts)
            word, follower = word[order], follower[order] >> _CODE_SHIFT
            del order
            for p, a, b in zip(part, cut, cut[1:]):
                yield _batch([grouped(word[a:b], follower[a:b], np.ones(b - a, np.uint32)).row(int(p))])

    def merge(group: pa.Table) -> pa.Table:
        found = map(Restaurants.read, _rows(group))
        merged = grouped(*_joined([(np.repeat(r.words, r.sizes), r.followers, r.customers.astype(np.uint32)) for r in found]))
        return pa.Table.from_batches([_batch([merged.row(group["part"][0].as_py())])])

    return docs.select("text").mapInArrow(tally, _ROW).groupBy("part").applyInArrow(merge, _ROW)


def seat(customers: np.ndarray, appeal: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables after seating ``customers`` one after the other.

    ``appeal`` weighs a new table; a taken one weighs its customers less the
    discount.  After ``EXACT_SEATS`` customers the rest sit down in groups that
    grow by an eighth, each group with the chances of its middle.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    active, seated = np.flatnonzero(customers > 1), 1
    while len(active):
        group = 1 if seated < EXACT_SEATS else seated // 8
        size = np.minimum(group, customers[active] - seated)
        chance = appeal[active] / (appeal[active] + seated + (size - 1) / 2 - DISCOUNT * tables[active])
        tables[active] += rng.random(len(active)) < chance if group == 1 else rng.binomial(size, np.minimum(chance, 1.0))
        seated += group
        active = active[customers[active] > seated]
    return tables


@dataclass
class Totals:
    """Sums over all restaurants and what concerns frequent words alone; their size doesn't grow with the corpus."""

    often: np.ndarray
    tokens: int
    vocabulary: int
    customers: np.ndarray       # of each frequent context
    followers: np.ndarray       # different ones of each frequent context
    tables: np.ndarray          # in each frequent context
    own: np.ndarray             # customers less discount of each frequent word in each frequent context
    guests: float = 0.0         # customers of the parent
    shared: float = 0.0         # tables of the parent
    shares: np.ndarray | None = None    # the parent's customers less discount of each frequent word

    def chance(self, shares: np.ndarray) -> np.ndarray:
        """Probability of words in the parent, where one more place is kept for all unknown words."""
        return (shares + (STRENGTH + DISCOUNT * self.shared) / (self.vocabulary + 1)) / (STRENGTH + self.guests)

    def context_sums(self, found: Restaurants) -> tuple[np.ndarray, np.ndarray]:
        """(customers, tables) of each context, those of frequent ones over all parts."""
        place, common = _find(self.often, found.words)
        customers, tables = _sums(found.customers, found.sizes), _sums(found.tables, found.sizes)
        if common.any():
            customers[common], tables[common] = self.customers[place[common]], self.tables[place[common]]
        return customers, tables


def add_totals(seats: DataFrame, often: np.ndarray) -> Totals:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                found = Restaurants.read(row)
                place, common = _find(often, found.words)
                sums = np.zeros((3, len(often)))
                for i, values in enumerate([_sums(found.customers, found.sizes), found.sizes, _sums(found.tables, found.sizes)]):
                    sums[i, place[common]] = values[common]
                after, known = _find(often >> _CODE_SHIFT, found.followers)
                both = np.flatnonzero(np.repeat(common, found.sizes) & known)
                pair = np.repeat(place, found.sizes)[both] * len(often) + after[both]
                own = (found.customers - DISCOUNT * found.tables)[both]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(found.customers.sum())]), pa.array([int((~common).sum())])]
                    + [pa.array([x.tobytes()], pa.binary()) for x in (sums, pair.astype(np.int64), own)], ["tokens", "words", "sums", "pairs", "own"])

    n, words, sums, own = 0, len(often), np.zeros((3, len(often))), np.zeros(len(often) ** 2)
    for row in seats.mapInArrow(count, "tokens long, words long, sums binary, pairs binary, own binary").toLocalIterator():
        n, words, sums = n + row.tokens, words + row.words, sums + np.frombuffer(row.sums).reshape(3, -1)
        own[np.frombuffer(row.pairs, np.int64)] += np.frombuffer(row.own)
    return Totals(often, n, words, *sums, own.reshape(len(often), -1) if len(often) else own.reshape(0, 0))


def seat_parent(seats: DataFrame, totals: Totals, parts: int, before: float) -> DataFrame:
    """Seat everyone who opened a table in a context in the parent, which had ``before`` tables.

    Returns each part's shares of the words it asked for, and sets the parent's totals.
    """
    often, appeal = totals.often, (STRENGTH + DISCOUNT * before) / (totals.vocabulary + 1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                found = Restaurants.read(row)
                codes = found.codes()
                guests = np.bincount(np.searchsorted(codes, found.followers), found.tables, len(codes)).astype("<f4")
                part = _part_of(codes << _CODE_SHIFT, parts)
                head = np.flatnonzero(_changes(part))
                yield _batch([(int(part[a]), "guests", row["part"], None, None, _pack(codes[a:b]), guests[a:b].tobytes())
                              for a, b in zip(head, np.append(head[1:], len(part)))])

    def share(group: pa.Table) -> pa.Table:
        rows, part = list(_rows(group)), group["part"][0].as_py()
        codes, place = np.unique(np.concatenate([_unpack(r["followers"]) for r in rows]), return_inverse=True)
        guests = np.bincount(place, np.concatenate([np.frombuffer(r["amounts"], "<f4") for r in rows]), len(codes))
        tables = seat(guests.astype(np.int64), np.full(len(codes), appeal), np.random.default_rng([part, 1]))
        shares = guests - DISCOUNT * tables
        at, known = _find(codes, often >> _CODE_SHIFT)
        sums = np.concatenate([[guests.sum(), tables.sum()], np.where(known, shares[at], 0.0)])
        edge = np.cumsum([0] + [len(r["followers"]) // _CODE_BYTES for r in rows])
        return pa.Table.from_batches([_batch(
            [(r["number"], "shares", part, None, None, None, shares[place[a:b]].astype("<f4").tobytes()) for r, a, b in zip(rows, edge, edge[1:])]
            + [(-1, "totals", part, None, None, None, sums.tobytes())])])

    shares = _stored(seats.mapInArrow(send, _ROW).groupBy("part").applyInArrow(share, _ROW))
    sums = np.zeros(2 + len(often))
    for row in shares.where("kind = 'totals'").select("amounts").toLocalIterator():
        sums = sums + np.frombuffer(row.amounts)
    totals.guests, totals.shared, totals.shares = float(sums[0]), float(sums[1]), sums[2:]
    return shares.where("kind = 'shares'")


def _with_parent(rows: list[dict], totals: Totals) -> tuple[Restaurants, np.ndarray, np.ndarray]:
    """(restaurants, parent's probability of each follower, and of each context's own word) from the rows of one part."""
    found = Restaurants.read(next((r for r in rows if r["kind"] == "seats"), None))
    shares = [np.frombuffer(r["amounts"], "<f4") for r in sorted((r for r in rows if r["kind"] == "shares"), key=lambda r: r["number"])]
    chance, codes = totals.chance(np.concatenate([np.zeros(0), *shares])), found.codes()
    return found, chance[np.searchsorted(codes, found.followers)], chance[np.searchsorted(codes, found.words >> _CODE_SHIFT)]


def seat_contexts(seats: DataFrame, shares: DataFrame, totals: Totals) -> DataFrame:
    """The restaurants with their mean tables over the last ``SAMPLES`` sweeps."""
    def sweep(group: pa.Table) -> pa.Table:
        part = group["part"][0].as_py()
        found, chance, _ = _with_parent(list(_rows(group)), totals)
        # The followers of a frequent context that are kept here stand for all of them.
        place, common = _find(totals.often, found.words)
        spread = np.ones(len(found.words))
        spread[common] = totals.followers[place[common]] / found.sizes[common]
        rng, mean = np.random.default_rng([part, 0]), np.zeros(len(found.tables))
        for number in range(BURN_IN + SAMPLES):
            appeal = STRENGTH + DISCOUNT * spread * _sums(found.tables, found.sizes)
            found.tables = seat(found.customers, np.repeat(appeal, found.sizes) * chance, rng)
            if number >= BURN_IN:
                mean += found.tables / SAMPLES
        found.tables = mean
        return pa.Table.from_batches([_batch([found.row(part)])])

    return seats.unionByName(shares).groupBy("part").applyInArrow(sweep, _ROW)


def score_texts(docs: DataFrame, seats: DataFrame, shares: DataFrame, totals: Totals, parts: int) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) for every row of ``docs``.

    A word's probability after its context is the parent's, times the weight that
    the context leaves to the parent, times a gain if the pair was seen.  The first
    two belong to single words, and only the gain to pairs.
    """
    often, size = totals.often, np.log10(totals.tokens + totals.vocabulary + 1)
    left = STRENGTH + DISCOUNT * totals.tables
    often_alone = np.log10(totals.chance(totals.shares) * left / (STRENGTH + totals.customers))
    often_gain = np.log10(1 + totals.own / (left[:, None] * totals.chance(totals.shares))).astype("<f4")
    often_base = np.log10(totals.customers + 1) - size

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for i in range(0, len(batch), BATCH_TEXTS):
                yield from questions(batch.slice(i, BATCH_TEXTS), number)
                number += 1

    def questions(batch: pa.RecordBatch, number: int) -> Iterator[pa.RecordBatch]:
        sums, held = np.zeros((4, len(batch))), []
        for first, row, word, follower in tokens(batch["text"]):
            row = row + first
            sums[0] += np.bincount(row, minlength=len(batch))
            (place, common), (after, known) = _find(often, word), _find(often, follower)
            both = common & known
            if len(often):
                at = place[common]
                sums[1] += np.bincount(row[common], minlength=len(batch))
                sums[2] += np.bincount(row[common], often_base[at], len(batch))
                sums[3] += np.bincount(row[common], often_alone[at], len(batch))
                sums[3] += np.bincount(row[both], often_gain[place[both], after[both]], len(batch))
            held.append((word[~both], follower[~both], row[~both].astype("<u2")))
        word, follower, row = _joined(held)
        order, cut, part = _dealt(word, follower, often, parts)
        word, follower, row = word[order], follower[order] >> _CODE_SHIFT, row[order]
        del order
        for p, a, b in zip(part, cut, cut[1:]):
            head = np.flatnonzero(_changes(word[a:b]))
            yield _batch([(int(p), "texts", number, word[a:b][head].tobytes(), np.diff(np.append(head, b - a)).astype("<u4").tobytes(),
                           _pack(follower[a:b]), row[a:b].tobytes())])
        # What is known here travels along to the sums of the batch, by way of any part.
        ids = pa.array(batch["doc_id"]).fill_null(-(1 << 63)).to_numpy()
        yield _batch([(number % parts, "known", number, None, None, None, np.concatenate([ids.view(np.float64), sums.ravel()]).tobytes())])

    def answer(group: pa.Table) -> pa.Table:
        rows = list(_rows(group))
        out = [(r["number"], r["amounts"].to_pybytes(), b"", b"") for r in rows if r["kind"] == "known"]
        found, chance, own_chance = _with_parent(rows, totals)
        customers, tables = totals.context_sums(found)
        weight = STRENGTH + DISCOUNT * tables
        alone = np.log10(own_chance * weight / (STRENGTH + customers))
        gain = np.log10(1 + (found.customers - DISCOUNT * found.tables) / (np.repeat(weight, found.sizes) * chance))
        bits = np.uint64(8 * _CODE_BYTES)
        pairs = np.repeat(np.arange(len(found.words), dtype=np.uint64) << bits, found.sizes) | found.followers
        unknown = np.log10(totals.chance(np.zeros(1)))[0]
        for r in rows:
            if r["kind"] != "texts":
                continue
            word, times = np.frombuffer(r["words"], "<u8"), np.frombuffer(r["sizes"], "<u4")
            place, known = _find(found.words, word)
            values = np.zeros((3, len(word)))
            values[1:] = [[-size], [unknown]]
            values[:, known] = np.ones(known.sum()), np.log10(customers[place[known]] + 1) - size, alone[place[known]]
            values[:, _find(often, word)[1]] = 0    # Already known where the text is.
            values = np.repeat(values, times, axis=1)
            at, met = _find(pairs, np.repeat(place.astype(np.uint64) << bits, times) | _unpack(r["followers"]))
            met &= np.repeat(known, times)
            values[2, met] += gain[at[met]]
            used, row = np.unique(np.frombuffer(r["amounts"], "<u2"), return_inverse=True)
            out.append((r["number"], None, used.tobytes(), np.stack([np.bincount(row, v, len(used)) for v in values]).tobytes()))
        return pa.Table.from_batches([_batch(out, _ANSWER_TYPES)])

    def add_up(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        head = np.frombuffer(next(r["ids"] for r in rows if r["ids"] is not None)).reshape(5, -1)
        ids, sums = head[0].view(np.int64), head[1:].copy()
        for r in rows:
            if r["ids"] is None:
                used = np.frombuffer(r["rows"], "<u2")
                sums[1:, used] += np.frombuffer(r["sums"]).reshape(3, -1)
        return pa.table({"doc_id": pa.array(ids, mask=ids == -(1 << 63)), "n_tokens": sums[0].astype(np.int64),
                         "n_known": sums[1].astype(np.int64), "base_score": sums[2], "score": sums[3]})

    asked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(ask, _ROW)
    answers = asked.unionByName(seats).unionByName(shares).groupBy("part").applyInArrow(answer, _ANSWER)
    return answers.groupBy("batch").applyInArrow(
        add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def is_held_out(doc_id: Column) -> Column:
    """A seventh of all documents, by a checksum of their ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def _stored(rows: DataFrame) -> DataFrame:
    path = work_folder(rows.sparkSession, "language-model")
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(_ROW).parquet(path)


def score_corpus(docs: DataFrame, parts: int | None = None, frequent: float = FREQUENT) -> DataFrame:
    """Learn from the documents that aren't held out and score all of them."""
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    learned = docs.where(~is_held_out(F.col("doc_id")))
    often = frequent_words(learned, frequent)
    seats = _stored(count_words(learned, often, parts))
    first = add_totals(seats, often)
    shares = seat_parent(seats, first, parts, first.vocabulary)
    seated = _stored(seat_contexts(seats, shares, first))
    remove_stored(seats)
    remove_stored(shares)
    totals = add_totals(seated, often)
    shares = seat_parent(seated, totals, parts, first.shared)
    return score_texts(docs, seated, shares, totals, parts).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(totals.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def text_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's log10 probability under the model and under plain word counts."""
    return score_corpus(spark.read.parquet(f"{sf_dir}/documents.parquet"))
