"""Sampled SentencePiece segmentations that decode back to the text.

A text is cut into chunks: a word with the space before it, or one space or
line feed, at most ``CHUNK`` characters long.  Each distinct chunk of a block of
texts becomes a lattice whose arcs are the vocabulary's pieces; a character
without a piece of its own gets an arc of byte pieces.  Forward filtering adds
up the weight of all paths to every place.  Backward sampling then walks from
the end and draws an arc in proportion to the weight that passes through it, so
every segmentation comes up with its own probability.

The random numbers are a function of the seed, the row's key and the chunk's
place in the text.  A row therefore gets the same pieces however the table is
partitioned, also when a task runs again.

BPE vocabularies list pieces by rank, without probabilities.  A piece of rank r
weighs ``(r + 10) ** -sharpness``: longer, more frequent pieces prevail, and a
larger ``sharpness`` brings segmentations closer to the best one.

A null text counts as empty and has no pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import mix

CHUNK = 48
BLOCK_CHARS = 2 << 20
SPACE = "▁"
_CHUNKS = re.compile(rf" ?[^ \n]{{1,{CHUNK}}}|[ \n]")
_CHAR = np.uint64(1 << 21)


@dataclass
class Vocabulary:
    """Pieces as a trie whose steps are sorted keys of (node, character)."""

    steps: np.ndarray        # node * 2^21 + character, sorted
    targets: np.ndarray      # node that each step leads to
    piece: np.ndarray        # piece that ends at a node, or -1
    weight: np.ndarray       # log weight of each piece
    byte_piece: np.ndarray   # piece of each of the 256 bytes
    surface: list[bytes]     # text of each piece


@lru_cache(maxsize=4)
def load_vocabulary(path: str, sharpness: float = 1.0) -> Vocabulary:
    """Read a SentencePiece model with byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    nodes: dict[tuple[int, int], int] = {}
    ends: dict[int, int] = {}
    byte_piece, surface, rank = np.zeros(256, np.int64), [], 0
    weight = np.zeros(model.get_piece_size())
    for i in range(model.get_piece_size()):
        name = model.id_to_piece(i)
        if model.is_byte(i):
            value = int(name[3:5], 16)
            byte_piece[value] = i
            surface.append(bytes([value]))
            weight[i] = -sharpness * np.log(model.get_piece_size())
            continue
        if model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            surface.append(b"")
            continue
        weight[i] = -sharpness * np.log(rank + 10.0)
        rank += 1
        surface.append(name.replace(SPACE, " ").encode())
        node = 0
        for c in name.replace(SPACE, " "):
            node = nodes.setdefault((node, ord(c)), len(nodes) + 1)
        ends[node] = i
    steps = np.array([n * (1 << 21) + c for n, c in nodes], np.uint64)
    order = np.argsort(steps)
    piece = np.full(len(nodes) + 1, -1)
    piece[list(ends)] = list(ends.values())
    return Vocabulary(steps[order], np.array(list(nodes.values()))[order], piece, weight, byte_piece, surface)


@dataclass
class Lattices:
    """Arcs of many chunks, sorted by the place where they end."""

    first: np.ndarray    # place where each chunk begins
    last: np.ndarray     # place where it ends
    source: np.ndarray   # place where each arc begins
    code: np.ndarray     # its piece, or number of pieces + character for byte pieces
    chance: np.ndarray   # ending place + cumulated probability of the arc among those that end there


def build_lattices(chunks: list[str], vocabulary: Vocabulary) -> Lattices:
    """Arcs of all chunks with their backward-sampling probabilities, from one forward filter."""
    lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
    chars = np.frombuffer("".join(chunks).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    # A chunk of n characters has n + 1 places.
    last = np.cumsum(lengths + 1) - 1
    first = last - lengths
    begin = np.arange(len(chars)) + np.repeat(np.arange(len(chunks)), lengths)
    room = np.repeat(last, lengths) - begin
    at, node, span = np.arange(len(chars)), np.zeros(len(chars), np.uint64), 0
    source, size, code = [], [], []
    single = np.zeros(len(chars), bool)
    while len(at):
        key = node * _CHAR + chars[at + span]
        found = np.minimum(np.searchsorted(vocabulary.steps, key), len(vocabulary.steps) - 1)
        ok = vocabulary.steps[found] == key
        at, target = at[ok], vocabulary.targets[found[ok]]
        span += 1
        piece = vocabulary.piece[target]
        has = piece >= 0
        source.append(begin[at[has]])
        size.append(np.full(int(has.sum()), span))
        code.append(piece[has])
        if span == 1:
            single[at[has]] = True
        more = room[at] > span
        at, node = at[more], target[more].astype(np.uint64)
    alone = np.flatnonzero(~single)
    source.append(begin[alone])
    size.append(np.ones(len(alone), np.int64))
    code.append(len(vocabulary.weight) + chars[alone].astype(np.int64))
    source, size, code = map(np.concatenate, (source, size, code))
    bytes_each = 1 + (code >= len(vocabulary.weight) + 0x80) + (code >= len(vocabulary.weight) + 0x800) \
        + (code >= len(vocabulary.weight) + 0x10000)
    spelled = code >= len(vocabulary.weight)
    weight = np.where(spelled, bytes_each * vocabulary.weight[vocabulary.byte_piece[0]],
                      vocabulary.weight[np.where(spelled, 0, code)])
    order = np.argsort((source + size).astype(np.int32), kind="stable")
    source, code, weight, end = source[order], code[order], weight[order], (source + size)[order]
    heads = np.flatnonzero(np.concatenate([[True], end[1:] != end[:-1]])) if len(end) else np.zeros(0, int)
    # Places are filtered in the order of their distance from the chunk's beginning.
    distance = (end - np.repeat(first, lengths + 1)[end]).astype(np.uint8)
    order = np.argsort(distance, kind="stable")
    total = np.zeros(int(last[-1]) + 1 if len(last) else 0)
    through = np.empty(len(source))
    cuts = np.concatenate([[0], np.cumsum(np.bincount(distance))])
    for i, j in zip(cuts, cuts[1:]):
        if i < j:
            arcs = order[i:j]
            until = end[arcs]
            value = total[source[arcs]] + weight[arcs]
            starts = np.flatnonzero(np.concatenate([[True], until[1:] != until[:-1]]))
            total[until[starts]] = np.logaddexp.reduceat(value, starts)
            through[arcs] = value
    share = np.exp(through - total[end])
    run = np.cumsum(share)
    before = np.repeat(run[heads] - share[heads], np.diff(np.append(heads, len(end))))
    chance = end + np.minimum(run - before, 1.0)
    chance[np.append(heads[1:], len(end))[:len(heads)] - 1] = end[heads] + 1.0
    return Lattices(first, last, source, code, chance)


def sample_paths(lattices: Lattices, which: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(piece codes in reading order, number of codes) of one sampled path for each chunk ``which``."""
    place, active = lattices.last[which], np.arange(len(which))
    count, drawn = np.zeros(len(which), np.int64), []
    step = 0
    while len(active):
        draw = (mix(keys[active] + np.uint64(step)) >> np.uint64(11)).astype(np.float64) / (1 << 53)
        arc = np.searchsorted(lattices.chance, place + draw, "right")
        drawn.append((active, lattices.code[arc]))
        count[active] += 1
        place = lattices.source[arc]
        more = place > lattices.first[which[active]]
        place, active = place[more], active[more]
        step += 1
    out, ends = np.empty(int(count.sum()), np.int64), np.cumsum(count)
    for back, (rows, code) in enumerate(drawn):
        out[ends[rows] - 1 - back] = code
    return out, count


def _spell(codes: np.ndarray, count: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters that have no piece by the pieces of their bytes."""
    size = len(vocabulary.weight)
    odd = np.flatnonzero(codes >= size)
    if not len(odd):
        return codes, count
    spelled = [chr(c - size).encode("utf-8", "surrogatepass") for c in codes[odd].tolist()]
    width = np.ones(len(codes), np.int64)
    width[odd] = list(map(len, spelled))
    out = np.repeat(codes, width)
    out[np.repeat(codes >= size, width)] = vocabulary.byte_piece[np.frombuffer(b"".join(spelled), np.uint8)]
    ends = np.concatenate([[0], np.cumsum(width)])
    edges = np.concatenate([[0], np.cumsum(count)])
    return out, np.diff(ends[edges])


def encode(texts: list[str], keys: np.ndarray, vocabulary: Vocabulary) -> list[np.ndarray]:
    """Sampled piece ids of each text; ``keys`` are 64-bit numbers that seed the rows."""
    known: dict[str, int] = {}
    which, per_text = [], []
    for text in texts:
        chunks = _CHUNKS.findall(" " + text) if text else []
        which.extend([known.setdefault(c, len(known)) for c in chunks])
        per_text.append(len(chunks))
    if not known:
        return [np.zeros(0, np.int32) for _ in texts]
    per_text = np.array(per_text)
    within = np.arange(len(which)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    seeds = mix(np.repeat(mix(keys), per_text) + (within.astype(np.uint64) << np.uint64(8)))
    codes, count = sample_paths(build_lattices(list(known), vocabulary), np.array(which), seeds)
    ids, count = _spell(codes, count, vocabulary)
    total = np.concatenate([[0], np.cumsum(count)])[np.concatenate([[0], np.cumsum(per_text)])]
    return np.split(ids.astype(np.int32), total[1:-1])


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text of a row's pieces; the space that encoding puts before a text is taken off."""
    return b"".join(map(vocabulary.surface.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")[1:]


def encode_documents(docs: DataFrame, model: str, seed: int = 0, sharpness: float = 1.0, key: str = "doc_id") -> DataFrame:
    """(doc_id, pieces, n_pieces, lossless) for every row; ``lossless`` says that decoding gives the text back.

    Rows with equal keys and texts get equal pieces.  A null key counts as a
    key of its own.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("pieces", pa.list_(pa.int32())), ("n_pieces", pa.int64()),
                        ("lossless", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(model, sharpness)
        for batch in batches:
            names, texts = batch["doc_id"], pc.fill_null(batch["text"], "").to_pylist()
            rows = mix(pc.fill_null(names, -1).to_numpy().view(np.uint64) ^ mix(np.array([seed + 1]))[0])
            lengths = np.cumsum([0, *map(len, texts)])
            first = 0
            while first < len(texts):
                last = max(first + 1, int(np.searchsorted(lengths, lengths[first] + BLOCK_CHARS, "right")) - 1)
                part = texts[first:last]
                found = encode(part, rows[first:last], vocabulary)
                sizes = np.array([len(f) for f in found])
                pieces = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                                                  pa.array(np.concatenate(found), pa.int32()))
                same = [decode(f, vocabulary) == t for f, t in zip(found, part)]
                yield pa.RecordBatch.from_arrays([names.slice(first, last - first).cast(pa.int64()), pieces,
                                                  pa.array(sizes, pa.int64()), pa.array(same)], schema=schema)
                first = last

    return docs.select(F.col(key).cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, pieces array<int>, n_pieces long, lossless boolean")


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """(doc_id, text) from (doc_id, pieces); null pieces give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(model)
        for batch in batches:
            texts = [decode(np.array(p or [], np.int32), vocabulary) for p in batch["pieces"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(run, "doc_id long, text string")


def sampled_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sampled pieces of every document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), model)
