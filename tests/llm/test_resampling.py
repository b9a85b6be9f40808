"""Importance resampling against plain Python, on small made-up tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from starmetrics.llm import resampling


def _runs(text: str | None, most: int) -> tuple[int, list[str]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    return len(words), [" ".join(words[k : k + n]) for n in range(1, most + 1) for k in range(len(words) - n + 1)]


def _expected(docs, target, percent, min_words, buckets, most):
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    source, aim = [0] * buckets, [0] * buckets
    for counts, texts in ((source, [t for _, t in docs]), (aim, target)):
        for text in texts:
            for run in _runs(text, most)[1]:
                counts[bucket(run)] += 1
    gain = [math.floor(1000 * math.log((t + 1) * (sum(source) + buckets) / ((s + 1) * (sum(aim) + buckets)))) for s, t in zip(source, aim)]
    rows, long_enough = [], []
    for k, (doc_id, text) in enumerate(docs):
        words, runs = _runs(text, most)
        weight = sum(gain[bucket(r)] for r in runs)
        drawn = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight if doc_id is None else weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))
        rows.append([doc_id, len(runs), weight, score, None])
        if words >= min_words:
            long_enough.append((-score, doc_id is None, doc_id or 0, k))
    for rank, (*_, k) in enumerate(sorted(long_enough)[: percent * len(long_enough) // 100], 1):
        rows[k][4] = rank
    return rows


@pytest.mark.parametrize(("percent", "min_words", "buckets", "most"), [(10, 5, 10_000, 1), (37, 0, 50, 3), (100, 3, 1000, 2), (0, 5, 10, 1)])
def test_draw_against_plain_python(spark, percent, min_words, buckets, most):
    pick = random.Random(8)
    text = lambda: "".join(pick.choice(["Tea ", "tea-", "bread, ", "é", "ÉA ", "42\n", "中文 ", "\x85x ", "_"]) for _ in range(pick.randint(0, 40)))
    docs = [(i, text()) for i in range(600)] + [(600, None), (601, ""), (602, "tea " * 30_000), (3, "tea bread"), (None, "tea tea bread bread tea tea")]
    target = ["bread 中文 tea", None, "bread 42", ""]
    table = spark.createDataFrame([(t, i, 0) for i, t in docs], "text string, doc_id long, score int")
    aims = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(table, aims, percent, min_words, buckets, most).collect()
    order = lambda row: tuple((x is None, x or 0) for x in row)
    assert sorted(map(tuple, got), key=order) == sorted(map(tuple, _expected(docs, target, percent, min_words, buckets, most)), key=order)


def test_ties_and_repeated_rows(spark):
    """Equal scores everywhere, so that ids decide; a repeated row may be drawn once of two."""
    rows = [(i // 2 if i < 100 else None, 7, i != 0) for i in range(110)] + [(1, 9, True)]
    scored = spark.createDataFrame(rows, "doc_id long, score long, fine boolean").checkpoint()
    for wanted in (1, 2, 3, 40, 99, 105, 110):
        ranked = {r["rank"]: (r.score, r.doc_id) for r in resampling.rank_highest(scored, scored.fine, wanted).filter("rank is not null").collect()}
        order = sorted(((-s, i is None, i or 0) for i, s, fine in rows if fine))[:wanted]
        assert [ranked[k] for k in range(1, wanted + 1)] == [(-s, None if null else i) for s, null, i in order]


def test_bisection():
    values = np.sort(np.random.default_rng(2).integers(-(10**12), 10**12, 500))
    count = lambda probes: [int((values <= p).sum()) for p in probes]
    for wanted in (1, 2, 250, 500):
        assert resampling.bisect(int(values[0]), int(values[-1]), wanted, count) == values[wanted - 1]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b c"), (2, "b")], "doc_id long, text string")
    assert resampling.resample(none, some).count() == 0
    assert [r["rank"] for r in resampling.resample(some, none, 100, 3).orderBy("doc_id").collect()] == [1, None]
