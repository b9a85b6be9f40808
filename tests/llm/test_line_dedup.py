"""Removing shared lines against brute force, with ranges and batches cut small."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from starmetrics.llm import line_dedup


def _key(line: str) -> bytes:
    return line.encode().strip(b" \t\n\x0b\x0c\r").lower()


def _holders(rows):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[_key(line)].add((doc_id, text))
    return holders


@pytest.fixture()
def small_batches(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, 7)
    yield
    spark.conf.set(name, before)


def _rows():
    """Made-up documents: one line in most of them, some in a few, repeats inside a document, odd rows."""
    pick = random.Random(3)
    rows = []
    for i in range(120):
        lines = [f"own line {i}", *(pick.choice(["Menu", " menu\t", "Footer A", "footer b", "", f"rare {pick.randint(0, 60)}"]) for _ in range(pick.randint(0, 6)))]
        rows.append((i, "\n".join(lines)))
    return [*rows, (500, None), (501, ""), (502, "Menu\nMenu\nMenu"), (502, "Menu\nMenu\nMenu"), (None, "menu\nx"), (503, "é Menu\n" * 300)]


@pytest.mark.parametrize("min_documents", [2, 10, 40])
def test_report_equals_brute_force(spark, small_batches, min_documents):
    rows = _rows()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_lines int")
    holders, want = _holders(rows), []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not _key(x) or len(holders[_key(x)]) < min_documents]
        want.append((str(doc_id), len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    got = [(str(r.doc_id), r.n_lines, r.n_dropped, r.kept_sha256) for r in line_dedup.line_report(docs, min_documents).collect()]
    assert sorted(got) == sorted(want)


def test_first_occurrence_stays(spark, small_batches):
    rows = [(i, t) for i, t in _rows() if i not in (None, 502)]
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, keep string")
    holders, seen, want = _holders(rows), set(), []
    for doc_id, text in sorted(rows):
        kept = []
        for line in (text or "").split("\n"):
            key = _key(line)
            if not key or len(holders[key]) < 10 or key not in seen:
                kept.append(line)
            seen.add(key)
        want.append((doc_id, None if text is None else "\n".join(kept)))
    out = line_dedup.drop_repeated_lines(docs)
    assert out.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in out.collect()) == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.line_report(docs).count() == 0
    assert line_dedup.drop_repeated_lines(docs).count() == 0
