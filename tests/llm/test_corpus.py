"""Deduplication, personal data, the language model and the filter on small made-up tables."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from math import log, log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmetrics.llm import embedding_dedup, exact_dedup, jaccard_join, personal_data, quality, suffix_model


def _words(pick, n):
    return [f"w{pick.randint(0, 3000)}" for _ in range(n)]


@pytest.fixture()
def docs(spark):
    """Copies, near copies in a chain, short and blank texts, a null and a repeated id, a clashing column."""
    pick, rows = random.Random(11), []
    for group in range(12):
        words = _words(pick, 120)
        for _ in range(group + 1):
            rows.append(" ".join(words))
            words = list(words)
            words[pick.randrange(120)] = "changed"
    rows += [None, "", " \n", "two words", "Two  words", *(" ".join(_words(pick, 60)) for _ in range(20))]
    table = [(t, 100 - i, 0) for i, t in enumerate(rows)] + [(rows[5], 95, 0), (rows[5], None, 0)]
    return spark.createDataFrame(table, "text string, doc_id long, class_id int")


@pytest.mark.parametrize(("block_sets", "bucket_blocks"), [(2000, 25), (4, 25), (4, 1)])
def test_near_copies_equal_brute_force(docs, monkeypatch, block_sets, bucket_blocks):
    """Groups smaller than a block, of several blocks, and in buckets that are split again."""
    monkeypatch.setattr(jaccard_join, "BUCKET_BLOCKS", bucket_blocks)
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    sets = []
    for _, text in rows:
        words = text.lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root, links = list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                links[j] += 1
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    lowest = {r: min((rows[k][0] for k in range(len(rows)) if root[k] == r and rows[k][0] is not None), default=None) for r in set(root)}
    want = sorted((str(i), str(lowest[root[k]]), links[k]) for k, (i, _) in enumerate(rows))
    got = jaccard_join.near_duplicate_texts(docs, block_sets=block_sets).collect()
    assert sorted((str(r.doc_id), str(r.class_id), r.n_links) for r in got) == want
    assert sum(r.kept for r in got) == len(set(root))


def test_split_buckets_keep_similar_pairs(spark, monkeypatch):
    """Made-up sketches of pairs that agree on 51 of 64 values; every bucket is split as often as possible."""
    monkeypatch.setattr(jaccard_join, "BUCKET_BLOCKS", 0)
    rng = np.random.default_rng(3)
    first = rng.integers(0, 1 << 32, (1000, jaccard_join.SKETCH), dtype=np.uint32)
    second = first.copy()
    for row in second:
        row[rng.choice(jaccard_join.SKETCH, 13, replace=False)] += 1
    classes = spark.createDataFrame([(2 * i + k, bytearray(side[i].tobytes())) for i in range(1000) for k, side in enumerate((first, second))], "node long, sketch binary")
    placed = jaccard_join._place(classes, jaccard_join._runs(0.8, 0.999), 2000)
    pairs = placed.groupBy("bucket", F.floor(F.col("node") / 2).alias("pair")).count().filter("count = 2")
    assert pairs.select("pair").distinct().count() >= 990


def test_equal_texts(docs):
    got = exact_dedup.exact_duplicates(docs, F.col("doc_id") % 2 == 0).collect()
    groups = Counter(r.text or "" for r in docs.collect())
    assert sorted(r.group_size for r in got) == sorted(groups[r.text or ""] for r in docs.collect())
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_digest_clashes_are_told_apart_by_bytes(spark):
    """A digest of the first letter alone makes different texts of one length clash, inside and across both parts."""
    texts = ["ab", "ac", "ab", "ac", "ad", "b", "b", "abc", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    first_letter = lambda text: F.sha2(F.substring(text, 1, 1), 256)
    for split in (0, 2, 4, 100):
        got = exact_dedup.exact_duplicates(docs, F.col("doc_id") < split, digest=first_letter).collect()
        want = {i: max(k for k, other in enumerate(texts) if (other or "") == (text or "")) for i, text in enumerate(texts)}
        assert {r.doc_id: r.keep_id for r in got} == want
        assert all(r.kept == (r.doc_id == r.keep_id) and r.group_size == list(want.values()).count(r.keep_id) for r in got)


def test_fuse_filter_has_no_misses():
    keys = np.random.default_rng(1).integers(0, 1 << 60, 30_000).astype(np.uint64)
    held = exact_dedup.FuseFilter.build(np.unique(keys))
    assert held.may_contain(keys).all()
    assert held.may_contain(keys + np.uint64(1 << 61)).mean() < 0.01
    for n in (1, 2, 3, 50):
        assert exact_dedup.FuseFilter.build(keys[:n]).may_contain(keys[:n]).all()


def test_linked_vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(300, 24))
    close = np.repeat(centres[:40], 6, 0) + rng.normal(scale=0.25, size=(240, 24))
    vectors = [*np.vstack([centres, close, centres[:5]]).tolist(), None, [0.0] * 24, [float("nan")] * 24, [1.0], []]
    out = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    unit = np.array(vectors[:-5]) / np.linalg.norm(vectors[:-5], axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9).sum(1) - 1
    got = np.array([r.n_links for r in sorted(out, key=lambda r: r.vec_id)])
    assert (got[: len(want)] <= want).all() and got.sum() >= 0.97 * want.sum() and not got[len(want) :].any()


def test_personal_data(spark):
    """All addresses and numbers are made up; the card and account numbers are public examples."""
    text = "😀 a.b@x.org_c@y.example 300.1.1.1 10.0.0.255 card 4111 1111 1111 1111 or +1 (389) 555-5010; IBAN GB82 WEST 1234 5698 7654 32. call 389-555-5010, 389-555-5011 " + "9" * 5000
    docs = spark.createDataFrame([(1, text, 0), (2, None, 0), (3, "x" * 50_000, 0)], "doc_id long, text string, spans int")
    found = {r.doc_id: [(s["kind"], text[s["start"] : s["end"]]) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert found[1][:5] == [("email", "a.b@x.org"), ("email", "_c@y.example"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (389) 555-5010")]
    assert ("iban", "GB82 WEST 1234 5698 7654 32") in found[1] and ("local_phone", "389-555-5010") in found[1]
    assert found[2] == found[3] == []
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[1].startswith("😀 <EMAIL><EMAIL> 300.1.1.1 <IP> card <CARD> or <PHONE>; IBAN <IBAN>.") and masked[2] is None


def test_only_possible_cards_split_a_text(spark):
    # Numbers made up for this test; the long one is a common test card number.
    texts = {0: "In 1999, 12 of 1 234 567 or 3-4 came.", 1: "12 34, card 4111-1111-1111-1111, 56", 2: "", 3: None, 4: "1234 5678 9012 3"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    card = next(kind for kind in personal_data.KINDS if kind.name == "card")
    found = docs.filter("text IS NOT NULL").select("doc_id", F.regexp_extract_all("text", F.lit(card.pattern), F.lit(0)).alias("hits"))
    assert {r.doc_id: r.hits for r in found.collect()} == {0: [], 1: ["4111-1111-1111-1111"], 2: [], 4: []}
    spans = {r.doc_id: [(s["start"], s["end"]) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert spans == {0: [], 1: [(12, 31)], 2: [], 3: [], 4: []}
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked == texts | {1: "12 34, card <CARD>, 56"}


def _base_spans(text):
    """Addresses and numbers by the plain patterns and checks, with Python's own matcher."""
    digits = lambda v: re.sub("[^0-9]", "", v)
    luhn = lambda v: sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(v))) % 10 == 0
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
    }
    found = [(m.start(), k, kind, m.end()) for k, (kind, (pattern, fine)) in enumerate(kinds.items()) for m in re.finditer(pattern, text) if fine(m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_base_spans_equal_plain_matching(spark):
    """Made-up texts of fragments that run into each other, and one with thousands of addresses."""
    pick = random.Random(12)
    parts = ["a.b", "@", "x.org", "-", ".", " ", "10", "255.", "0.1", "4111 1111 1111 1111", "+1", "(389)", "555", "0123", "😀", "call "]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(1, 25))) for _ in range(1500)]
    texts.append("".join(pick.choice(["10.0.0.255 ", "é 300.1.1.1, ", "a.b@x.org "]) for _ in range(20_000)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in personal_data.find_personal_data(docs).collect():
        assert [(s["kind"], s["start"], s["end"]) for s in r.spans if s["kind"] in personal_data.BASE_KINDS] == _base_spans(texts[r.doc_id])


def test_accounts_end_by_country(spark):
    """The account numbers are public examples; the texts around them are made up."""
    accounts = ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "NO93 8601 1117 947", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]
    rows = [(i, f"IBAN {account}{after}", account) for i, (account, after) in enumerate((a, b) for a in accounts for b in (" Call me", " THEN PAY", " 2024", " GB82 WEST 1234 5698 7654 32", ""))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, account string")
    first = {r.doc_id: r.spans[0] for r in personal_data.find_personal_data(docs).collect()}
    assert all(first[i]["kind"] == "iban" and text[first[i]["start"] : first[i]["end"]] == account for i, text, account in rows)
    assert all(r.text.startswith("IBAN <IBAN>") and r.account not in r.text for r in personal_data.mask_personal_data(docs).collect())


def test_context_reaches_over_earlier_matches(spark):
    """The phone numbers are made up."""
    text = "call 389-555-5010, 389-555-5011 or 389-555-5012, not 389-555-5013"
    docs = spark.createDataFrame([(1, text), (2, text.replace("call", "part"))], "doc_id long, text string")
    found = {r.doc_id: [text[s["start"] : s["end"]] for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert found == {1: ["389-555-5010", "389-555-5011", "389-555-5012"], 2: []}
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked == {1: "call <LOCAL_PHONE>, <LOCAL_PHONE> or <LOCAL_PHONE>, not 389-555-5013", 2: text.replace("call", "part")}


def test_language_model(docs):
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    rows = [(r.doc_id, suffix_model.tokens_of(r.text or "")) for r in docs.collect()]
    counts = Counter(t for i, tokens in rows if not held(i) for t in tokens)
    mass = sum(counts.values()) + 0.5 * (len(counts) + 1)
    want = sorted((str(i), len(t), round(sum(log10((counts[w] + 0.5) / mass) for w in t), 6)) for i, t in rows)
    got = suffix_model.score_texts(docs).collect()
    assert sorted((str(r.doc_id), r.n_tokens, round(r.base_score, 6)) for r in got) == want
    seen = [r for r in got if r.held_out]
    assert sum(r.score for r in seen) > sum(r.base_score for r in seen)


def test_rare_contexts_count_in_a_large_corpus(spark):
    """Made-up texts: a phrase seen 20 times among 6 million other tokens still predicts its last word."""
    filler = " ".join(f"w{i % 997}" for i in range(20_000))
    rows = [(i, filler) for i in range(300)] + [(1000 + i, "amber lanterns drift") for i in range(20)]
    got = suffix_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), held_bucket=-1).filter("doc_id >= 1000").first()
    # Word frequencies alone give each of these words about 5 digits.
    assert got.n_tokens == 4 and got.base_score < -15 and got.score > got.base_score + 9


def _suffix_tree_score(training, text, min_count=2, min_gain=10.0, prior=4.0):
    """The score by the definition of the tree, with plain counts of word sequences."""
    grams = lambda tokens, k: [tuple(tokens[i : i + k]) for i in range(len(tokens) - k + 1)]
    counts = Counter(g for tokens in training for k in (1, 2, 3) for g in grams(tokens, k))
    total, words = sum(map(len, training)), sum(len(g) == 1 for g in counts)
    share = lambda g: counts[g] / (counts[g[:-1]] if len(g) > 1 else total)
    gain, listed = Counter(), Counter()
    for g, n in counts.items():
        if len(g) > 1 and n >= min_count:
            gain[g[:-1]] += n * log(share(g) / share(g[1:]))
            listed[g[:-1]] += n
    score = 0.0
    for i, word in enumerate(text):
        p = (counts[(word,)] + 0.5) / (total + 0.5 * (words + 1))
        for context in (tuple(text[i - k : i]) for k in (1, 2) if k <= i):
            if listed[context] and gain[context] >= min_gain:
                n = counts[(*context, word)]
                p = (p * (counts[context] - listed[context] + prior) + n * (n >= min_count)) / (counts[context] + prior)
        score += log10(p)
    return score


def test_suffix_tree_equals_its_definition_in_any_number_of_blocks(spark):
    pick = random.Random(5)
    rows = [(i, " ".join(pick.choice("abcdefgh") * pick.choice((1, 1, 2)) + " of the" * (pick.random() < 0.3) for _ in range(40))) for i in range(60)]
    docs = spark.createDataFrame([*rows, (60, None), (61, " ")], "doc_id long, text string")
    tokens = {i: suffix_model.tokens_of(text) for i, text in [*rows, (60, ""), (61, " ")]}
    for block_bytes in (1 << 20, 900):
        got = suffix_model.score_texts(docs, block_bytes=block_bytes).collect()
        training = [tokens[r.doc_id] for r in got if not r.held_out]
        assert len(got) == 62 and any(r.held_out for r in got)
        for r in got:
            assert abs(r.score - _suffix_tree_score(training, tokens[r.doc_id])) < 1e-6


def test_word_sequences_travel_in_few_bytes():
    ids = np.unique(np.random.default_rng(3).integers(0, 1 << 56, 100_000, dtype=np.uint64))
    steps = np.diff(ids, prepend=np.uint64(0))
    packed = suffix_model.pack(steps)
    # A row with a sequence's hash, its parts and its count takes over 24 bytes.
    assert len(packed) < 5.5 * len(ids) and (suffix_model.unpack(packed, len(steps), np.uint64) == steps).all()
    values = np.array([0, 0, 2.5, 0, -1], np.float32)
    assert (suffix_model.unpack(suffix_model.pack(values), 5, np.float32) == values).all()
    assert len(suffix_model.unpack(suffix_model.pack(values[:0]), 0, np.float32)) == 0


def test_words_are_hashed_as_they_are_split():
    """Made-up words of every length, some apart in one byte only, between all kinds of blanks."""
    long = "abcdefghijklmnopqrstuvwxyz"
    words = [w for n in range(1, 27) for w in (long[:n], long[: n - 1] + "\0", "\0" + long[1:n], long[: n // 2] + "-" + long[n // 2 + 1 : n])]
    pick = random.Random(4)
    texts = ["", " ", "\n\x0b", "a", " A\x1cb\xa0c ", "Ärger ÄRGER \U0001f600", long * 9, " ".join(words), "".join(w + pick.choice(" \t\n\x0b\f\r") for w in words * 2)]
    hashes, counts = suffix_model.hashed_tokens([text.encode() for text in texts])
    tokens = [suffix_model.tokens_of(text) for text in texts]
    assert counts.tolist() == [len(t) for t in tokens]
    pairs = set(zip(hashes.tolist(), [word for t in tokens for word in t], strict=True))
    assert len(pairs) == len({h for h, _ in pairs}) == len({word for _, word in pairs})


def test_short_words_are_not_hashed_one_by_one(monkeypatch):
    """A call for each different word took most of the time of scoring a large corpus."""
    calls, digest = [], suffix_model.xxhash.xxh3_64_intdigest
    monkeypatch.setattr(suffix_model.xxhash, "xxh3_64_intdigest", lambda word: calls.append(word) or digest(word))
    text = " ".join(f"word{i}" for i in range(20_000)).encode()
    rows = pa.table({"size": [len(text)], "text": [pa.compress(text, codec="zstd", asbytes=True)], "held_out": [False]})
    assert suffix_model.Block(rows, 2).lengths.tolist() == [20_001] and len(calls) < 10


def test_filter_on_held_out_documents(spark):
    """Made-up documents; the bad ones hold one of three marker words."""
    pick, rows, labels = random.Random(2), [], []
    for i in range(1500):
        bad = i % 5 == 0
        rows.append((i, " ".join([*_words(pick, 40), *([pick.choice(["foul", "vile", "rotten"])] if bad else [])]), pick.choice(["en", None]), "s", 40))
        if i < 1000:
            labels.append((i, int(not bad), None))
    docs = spark.createDataFrame([*rows, (None, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = [r for r in quality.score_quality(docs, marks).collect() if r.doc_id is not None and r.doc_id >= 1000]
    assert np.mean([r.kept == (r.doc_id % 5 != 0) for r in got]) > 0.97
    assert quality.keep_good(docs, marks.limit(0)).count() == len(rows) + 1


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    for job in (jaccard_join.near_duplicate_texts, suffix_model.score_texts, personal_data.personal_data_report):
        assert job(docs).count() == 0
    assert exact_dedup.exact_duplicates(docs, F.lit(True)).count() == 0
    assert embedding_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
