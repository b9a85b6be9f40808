"""Aligned tokens against the tokenizer libraries and comparing all token ends."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from starmetrics.llm import alignment, packing, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = os.path.join(FOLDER, alignment.BYTE_FILE), os.path.join(FOLDER, alignment.PIECE_FILE)


def _texts() -> list[str | None]:
    """Made-up texts: words, mixed scripts, special strings, characters that the piece vocabulary changes."""
    pick = random.Random(3)
    words = ["the", "of", "nation", "São", "12.5", "<s>", "<|endoftext|>", "中文", "😀", "\n\n", "é́", "xylograph"]
    drawn = [" ".join(pick.choice(words) for _ in range(pick.randint(1, 30))) for _ in range(150)]
    return [*drawn, None, "", " ", "a▁b", "x" + "ab" * 400, "  \t tail  ", "the the the the", "\x00", "z" * 5000]


def _expected(texts):
    first, second = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    first.encode_special_tokens = True
    table = {c: b for b, c in enumerate(token_counts.byte_symbols())}
    rows, seen = [], Counter()
    for text in texts:
        row = {"n_a": 0, "n_b": 0, "groups": [], "links": Counter()}
        rows.append(row)
        if not text:
            continue
        whole = " " + text
        a, b = first.encode(whole, add_special_tokens=False), second.encode(text)
        a_bytes = [bytes(table[c] for c in token) for token in a.tokens]
        pieces = [second.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if b"".join(a_bytes) != whole.encode() or b"".join(b_bytes) != whole.encode():
            continue
        ends = [np.cumsum(list(map(len, side))).tolist() for side in (a_bytes, b_bytes)]
        start = [0, 0]
        for cut in sorted(set(ends[0]) & set(ends[1])):
            stop = [side.index(cut) + 1 for side in ends]
            row["groups"].append((a.ids[start[0] : stop[0]], b[start[1] : stop[1]]))
            start = stop
        row |= {"n_a": len(a.ids), "n_b": len(b)}
        row["links"] = Counter((x, y) for left, right in row["groups"] for x in left for y in right)
        seen.update(row["links"].keys())
    highest = defaultdict(int)
    for (x, _), n in seen.items():
        highest[x] = max(highest[x], n)
    for row in rows:
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in row["groups"])
        links = row["links"].items()
        yield (
            row["n_a"], row["n_b"], len(row["groups"]), sum(row["links"].values()), sum(n for pair, n in links if seen[pair] == highest[pair[0]]),
            sum(n * seen[pair] for pair, n in links), hashlib.sha256(written.encode()).hexdigest() if written else "",
        )


@pytest.mark.parametrize("aligned_bytes", [alignment.ALIGNED_BYTES, 500])
def test_alignment_equals_comparing_all_ends(spark, monkeypatch, aligned_bytes):
    monkeypatch.setattr(alignment, "ALIGNED_BYTES", aligned_bytes)
    texts = _texts()
    docs = spark.createDataFrame([(t, i // 2, 5) for i, t in enumerate(texts)], "text string, doc_id long, N_A int")
    got = alignment.align_tokens(docs, *PATHS).collect()
    assert sorted(map(tuple, got)) == sorted((i // 2, *row) for i, row in enumerate(_expected(texts)))


def test_shared_cuts_of_any_sequences():
    rng = np.random.default_rng(6)
    for share in (0.02, 0.3, 0.9):
        for size in (1, 2, 3, 500, 4000):
            a, b = (np.flatnonzero(np.append(rng.random(size) < share, True)) for _ in range(2))
            places = alignment.shared_cuts(a, b)
            assert a[places[0]].tolist() == b[places[1]].tolist() == np.intersect1d(a, b).tolist()
    odd, even = np.append(np.arange(1, 200_001, 2), 200_002), np.append(np.arange(0, 200_001, 2), 200_002)
    assert [p.tolist() for p in alignment.shared_cuts(odd, even)] == [[len(odd) - 1], [len(even) - 1]]


def test_long_runs_of_blanks():
    """Runs on which the pattern search alone gives up."""
    library, encoder = Tokenizer.from_file(PATHS[0]), packing.TextEncoder(PATHS[0])
    for run in (" " * 1_000_000, "\n" * 1_000_000, " \n" * 20_000):
        for text in (run, f"a{run}", f"{run}b c", f"a{run}\x1c", f"a{run}<|endoftext|>b{run}!"):
            assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_empty_table(spark):
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *PATHS).count() == 0
