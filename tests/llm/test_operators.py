"""Corpus operators against brute force, round trips and odd rows.

All texts, credentials and personal data here are made up for the tests.
"""

import math
import os
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import (
    decontaminate, language_model, pieces, pii, quality, secrets, simhash, spans, substrings, token_files, toxicity)

RANDOM = random.Random(5)
VOCABULARY = ["".join(RANDOM.choice("abcdefghij") for _ in range(RANDOM.randint(2, 8))) for _ in range(400)]
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(n: int) -> str:
    return " ".join(RANDOM.choice(VOCABULARY) for _ in range(n))


PASSAGE = prose(60)
TEXTS = [prose(120), PASSAGE, f"{prose(70)} {PASSAGE} {prose(40)}", PASSAGE.upper(), prose(20), "", " \n\t ", None, "x" * 5000,
         f"{prose(30)}\x0b{PASSAGE}", 'token = "a1b2c3d4e5f6a7b8c9d0a1b2c3d4" <|endoftext|> ▁\U0001F600 Éaß',
         "write to jo@example.org or +49 30 1234567, card 4111 1111 1111 1111, host 10.0.0.1"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, one of them twice, and extra columns named like the operators' own."""
    rows = [(i, t, "a", 1) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "a", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, base string, random int")


def words(text):
    return (text or "").encode().split()


def test_token_files_hold_all_ids_in_order(docs, scratch_dir):
    from tokenizers import Tokenizer
    tokenizer, start = Tokenizer.from_file(WORDS), 0
    token_files.write_tokens(docs, f"{scratch_dir}/tokens", WORDS)
    found = sorted(map(tuple, token_files.read_tokens(docs.sparkSession, f"{scratch_dir}/tokens").collect()))
    assert len(found) == len(TEXTS) + 1
    for doc, at, n, crc, ids in found:
        expected = np.array(tokenizer.encode(TEXTS[doc] or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
        assert (at, n, crc, bytes(ids)) == (start, len(expected) // 4, zlib.crc32(expected), expected)
        start += n


def test_special_names_in_any_case_match_the_tokenizer():
    from tokenizers import Tokenizer
    tokenizer, encode = Tokenizer.from_file(WORDS), token_files._encoder(WORDS)
    names = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    pieces_of_text = [*names, *map(str.upper, names), *map(str.title, names), "<|", "|>", "Word", "ÉTÉ", "x1", " ", "\n", "end"]
    for _ in range(2000):
        text = "".join(RANDOM.choice(pieces_of_text) for _ in range(RANDOM.randint(0, 9)))
        assert np.frombuffer(encode(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_blocks_keep_outliers():
    ids = np.array([7] * 500 + [4_000_000_000, 9], np.uint32)
    assert (token_files.unpack_block(token_files.pack_block(ids)) == ids).all()


def test_sampled_pieces_decode_and_repeat(docs):
    first = pieces.encode_documents(docs, PIECES, seed=3)
    assert first.where("not lossless").count() == 0
    again = pieces.encode_documents(docs.repartition(5), PIECES, seed=3)
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))
    decoded = {r.doc_id: r.text for r in pieces.decode_documents(first, PIECES).collect()}
    assert decoded == {i: t or "" for i, t in enumerate(TEXTS)}


def test_segmentations_come_up_as_often_as_they_weigh():
    vocabulary = pieces.load_vocabulary(PIECES)
    drawn = pieces.encode(["the"] * 20_000, np.arange(20_000, dtype=np.uint64), vocabulary)
    seen = {}
    for ids in drawn:
        seen[tuple(ids.tolist())] = seen.get(tuple(ids.tolist()), 0) + 1
    weight = {k: np.exp(vocabulary.weight[list(k)].sum()) for k in seen}
    for k, n in seen.items():
        assert n / 20_000 == pytest.approx(weight[k] / sum(weight.values()), abs=0.02)


def test_simhash_components_match_all_pairs(spark, docs):
    found = {r.doc_id: (r.fp % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {i: simhash.fingerprint((t or "").encode()) for i, t in enumerate(TEXTS)}
    assert {i: f for i, (f, _) in found.items()} == prints
    assert found[5][1] == found[6][1] == found[7][1] == 5 and found[3][1] == 1


@pytest.mark.parametrize("limit", [50_000, 8])
def test_trie_join_finds_every_close_pair(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "SUBTREE_LIMIT", limit)
    base = [RANDOM.getrandbits(64) for _ in range(4)]
    keys = sorted({b ^ (1 << RANDOM.randrange(64)) ^ (1 << RANDOM.randrange(64)) for b in base for _ in range(12)} | set(base))
    group = {k: k for k in keys}

    def top(k):
        while group[k] != k:
            k = group[k]
        return k

    for a in keys:
        for b in keys:
            if (a ^ b).bit_count() <= 2:
                group[max(top(a), top(b))] = min(top(a), top(b))
    signed = [(k - (1 << 64) if k >> 63 else k,) for k in keys]
    links = simhash.linked_fingerprints(spark.createDataFrame(signed, "fp long")).collect()
    own = {k: k for k in keys}
    for _ in keys:
        for s, d in links:
            low = min(own[s % (1 << 64)], own[d % (1 << 64)])
            own[s % (1 << 64)] = own[d % (1 << 64)] = low
    assert own == {k: top(k) for k in keys}


def test_repeated_passages_match_brute_force(docs):
    first = {}
    for i, t in enumerate(TEXTS):
        w = words(t)
        for j in range(len(w) - 49):
            first.setdefault(tuple(w[j:j + 50]), i)
    for r in substrings.remove_repeats(docs).collect():
        w, gone = words(TEXTS[r.doc_id]), set()
        for j in range(len(w) - 49):
            if first[tuple(w[j:j + 50])] < r.doc_id:
                gone.update(range(j, j + 50))
        assert (r.n_words, r.n_removed) == (len(w), len(gone))
        assert r.kept.encode() == b" ".join(x for j, x in enumerate(w) if j not in gone)


def test_benchmark_texts_are_found_also_reworded(spark, docs):
    changed = PASSAGE.split()
    del changed[10], changed[30]
    extra = spark.createDataFrame([(50, f"{prose(90)} {' '.join(changed)} {prose(20)}", "a", 1)], docs.schema)
    benchmark = spark.createDataFrame([(9, PASSAGE), (8, prose(40)), (7, None), (6, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs.unionByName(extra), benchmark).collect()}
    assert found == {(i, 9) for i in (1, 2, 3, 9, 50)}
    assert decontaminate.drop_contaminated(docs, benchmark).count() == docs.count() - 4


def test_large_benchmarks_hide_no_copy(spark):
    draw = random.Random(8)
    many = ["".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(3, 8))) for _ in range(6000)]
    texts = [draw.choices(many, k=40) for _ in range(3000)]
    reworded = [[w if i % 6 else f"new{i}" for i, w in enumerate(t)] for t in texts]
    copies = [(i, " ".join(draw.choices(many, k=30) + (reworded if i % 20 else texts)[i] + draw.choices(many, k=30))) for i in range(0, 3000, 10)]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "item_id long, text string")
    found = decontaminate.contaminated(spark.createDataFrame(copies, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i, _ in copies]


def test_quotes_from_the_middle_of_long_benchmark_texts_are_found(spark):
    draw = random.Random(9)
    text = [f"{draw.choice(VOCABULARY)}{i}" for i in range(96)]
    quotes = [(1, " ".join(text[24:84])), (2, " ".join(text)), (3, " ".join(text[:20]))]
    found = decontaminate.contaminated(spark.createDataFrame(quotes, "doc_id long, text string"),
                                       spark.createDataFrame([(5, " ".join(text))], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.answer) for r in found) == [(1, 5, None), (2, 5, 1.0)]


def test_secrets_are_placed_and_masked(docs):
    found = {r.doc_id: [s.kind for s in r.base] for r in secrets.find_secrets(docs).collect()}
    assert found[10] == ["assign", "hex"] and not any(v for k, v in found.items() if k != 10)
    masked = secrets.mask_secrets(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert masked.where("doc_id = 10").first().text.startswith('[ASSIGN]" <|endoftext|>')


def test_random_keys_are_found_after_names_and_in_one_case(spark):
    # All keys are drawn for the test and open nothing.
    draw = random.Random(3)
    mixed, single = (string.ascii_letters + string.digits + "+/", string.ascii_lowercase + string.digits)
    rows = []
    for i in range(300):
        name, alphabet, end = [("AWS_SECRET_ACCESS_KEY=", mixed, ""), ("client_key=", mixed, "=="), ("see ", single, "")][i % 3]
        rows.append((i, f"{draw.choice(VOCABULARY)} {name}", "".join(draw.choices(alphabet, k=40)) + end))
    table = spark.createDataFrame([(i, f"{before}{key} {VOCABULARY[i]}") for i, before, key in rows], "doc_id long, text string")
    spans_of = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in secrets.find_secrets(table).collect()}
    for form in range(3):
        assert sum(spans_of[i] == [(len(before), len(before + key))] for i, before, key in rows[form::3]) >= 90


def test_personal_data_formats(docs):
    found = {r.doc_id: r.s for r in pii.find_personal_data(docs).select("doc_id", spans.spans_text(F.col("base")).alias("s")).collect()}
    text = TEXTS[11]
    at = {k: (text.index(v), text.index(v) + len(v)) for k, v in (
        ("email", "jo@example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+49 30 1234567"))}
    assert found[11] == ",".join(f"{k}:{a}:{b}" for k, (a, b) in at.items())
    assert not any(v for k, v in found.items() if k != 11)


def test_rare_kinds_of_personal_data_are_found_among_many_numbers(spark, monkeypatch):
    # All numbers are drawn for the test and belong to nobody.
    monkeypatch.setattr(pii, "SAMPLE", 1000)
    draw = random.Random(4)
    digits = lambda n: "".join(draw.choices("123456789", k=n))
    rows = [(i, " ".join(f"part {digits(3)}-{digits(3)}-{digits(4)}," for _ in range(60))
             + (f" ssn {digits(3)}-{digits(2)}-{digits(4)}" if i % 2 else "")) for i in range(300)]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if any(s.kind == "identity" for s in r.spans)} == set(range(1, 300, 2))
    assert all(r.spans == sorted(r.spans, key=lambda s: (s.rank, s.start)) for r in found)


def test_quality_measures_and_verdicts(docs):
    for r in quality.score_quality(docs).collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", TEXTS[r.doc_id] or "")
        windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        covered = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)}
        assert (r.m.n_words, r.m.word_chars, r.m.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert r.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w))


def test_severity_is_learned_on_held_out_rows(spark):
    rude = ["blorg", "fnark", "zwimp", "grolk"]
    rows = [(i, prose(40) + "".join(f" {w}" for w in rude[:i % 5]), int(i % 5 > 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_severity(table.select("doc_id", "text"), table.where("doc_id < 200").select("doc_id", "toxic"))
    scored = {r.doc_id: r for r in toxicity.score_severity(table, model).collect() if r.doc_id >= 200}
    assert sum((r.chance >= 0.5) == (i % 5 > 0) for i, r in scored.items()) >= 95
    assert np.mean([r.severity for i, r in scored.items() if i % 5 == 4]) > np.mean([r.severity for i, r in scored.items() if i % 5 == 1])


def test_language_model_counts_and_beats_word_counts(spark):
    pairs = dict(zip(VOCABULARY, VOCABULARY[1:]))

    def text() -> str:
        return " ".join(f"{w} {pairs[w]}" for w in RANDOM.choices(VOCABULARY[:40], k=30))

    table = spark.createDataFrame([(i, text()) for i in range(200)] + [(900, None), (None, "a")], "doc_id long, text string")
    rows = language_model.score_corpus(table).collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == 202 and {r.n_tokens for r in rows if r.doc_id == 900} == {1}
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2) for r in rows if r.doc_id is not None)
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


@pytest.mark.parametrize("frequent", [0.001, 0.02, 1.0])
def test_language_model_knows_whole_words_as_contexts(spark, frequent):
    """Made-up words with one ending, each with a follower of its own."""
    follower = {f"{a}{b}ing": f"{b}{a}ed" for a in "bcdfgklm" for b in "aeiou"}

    def text(shift: int) -> str:
        first = RANDOM.choices(list(follower), k=30)
        after = list(follower.values())
        return " ".join(f"{w} {after[(after.index(follower[w]) + shift) % len(after)]}" for w in first)

    held = [i for i in range(3000) if zlib.crc32(str(i).encode()) % 7 == 2][:40]
    learned = [i for i in range(3000) if zlib.crc32(str(i).encode()) % 7 != 2][:200]
    rows = [(i, text(0)) for i in learned] + [(i, text(n % 2)) for n, i in enumerate(held)] + [(-1, ""), (-2, "neverseen")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score_corpus(table, 3, frequent).collect()}
    right, swapped = ([found[i].score / 60 for i in held[n::2]] for n in (0, 1))
    # After a known word its follower is nearly certain, so only every second word is a choice of 40.
    assert min(right) > -1.0 and max(swapped) < -1.8
    counts = Counter(w for i, t in rows if zlib.crc32(str(i).encode()) % 7 != 2 for w in [*t.split(), None])
    n, v = sum(counts.values()), len(counts)
    for i, t in rows:
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in [*t.split(), None])
        assert (found[i].train_tokens, found[i].n_known) == (n, sum(counts[w] > 0 for w in [*t.split(), None]))
        assert found[i].base_score == pytest.approx(base)


def test_empty_tables(spark, docs, scratch_dir):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    token_files.write_tokens(none, f"{scratch_dir}/none", WORDS)
    results = [
        token_files.read_tokens(spark, f"{scratch_dir}/none"), pieces.encode_documents(none, PIECES), simhash.keep_first(none),
        substrings.remove_repeats(none), decontaminate.contaminated(none, benchmark), secrets.mask_secrets(none),
        pii.find_personal_data(none), quality.keep_good(none), language_model.score_corpus(none),
        toxicity.score_severity(none, toxicity.learn_severity(none, spark.createDataFrame([], "doc_id long, toxic int")))]
    assert [r.count() for r in results] == [0] * len(results)
