"""Token counts, byte-level BPE and packing against the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from starmetrics.llm import byte_bpe, packing, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]


def _texts() -> list[str | None]:
    """Made-up texts: mixed scripts, blanks of all kinds, special strings, long runs."""
    pick = random.Random(7)
    marks = "aAbB '.<|>\n\t\x1c\x85éΣσ1中😀ñ"
    drawn = ["".join(pick.choice(marks) for _ in range(pick.randint(0, 40))) for _ in range(400)]
    letters = ["".join(pick.choice("aeinrst") for _ in range(pick.randint(20, 300))) for _ in range(60)]
    fixed = [None, "", " ", "  a  b ", "x" * 3000, "ab" * 2000, "<|endoftext|> a<|endoftext|>b", "ΑΣ İst it's 123", "\n \n\n  x"]
    return [*drawn, *letters, *fixed, *fixed]


@pytest.fixture()
def docs(spark):
    rows = [(t, i if i % 9 else i // 9, 1) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "text string, doc_id long, N_TOKENS int")


def _rows(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_counts_equal_the_library(docs):
    path = os.path.join(FOLDER, token_counts.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    want = [(i, len(t.encode()), n := len(library.encode(t, add_special_tokens=False).ids), n > 50) for i, t in _rows(docs)]
    assert sorted(want) == sorted(map(tuple, token_counts.token_counts(docs, path, limit=50).collect()))


@pytest.mark.parametrize("leaf_bytes", [2, 5, 10])
def test_tree_encoding_equals_the_library(leaf_bytes):
    ranks = byte_bpe.read_ranks(os.path.join(FOLDER, byte_bpe.RANKS_FILE))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = byte_bpe.TextEncoder(byte_bpe.TreeCodec(ranks, leaf_bytes))
    for text in _texts():
        ids = encoder.encode(text or "")
        assert ids == library.encode_ordinary(text or "")
        assert encoder.codec.decode(ids) == (text or "").encode()


def test_long_runs_that_do_not_fall_into_step():
    ranks = byte_bpe.read_ranks(os.path.join(FOLDER, byte_bpe.RANKS_FILE))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = byte_bpe.TextEncoder(byte_bpe.TreeCodec(ranks))
    pick = random.Random(4)
    for text in ("x" + "a" * 30_001 + "y", "." + "-" * 9_999 + "!", "".join(pick.choice("etaoin") for _ in range(20_000)), "x" + "é" * 5_000):
        assert encoder.encode(text) == library.encode_ordinary(text)


def test_encoded_table_decodes_to_its_texts(docs):
    path = os.path.join(FOLDER, byte_bpe.RANKS_FILE)
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path).collect()
    assert sorted((r.doc_id, bytes(r.data)) for r in decoded) == sorted((i, t.encode()) for i, t in _rows(docs))
    digests = byte_bpe.round_trip_digests(docs, path).collect()
    assert sorted(r.decoded_sha256 for r in digests) == sorted(hashlib.sha256(t.encode()).hexdigest() for _, t in _rows(docs))


def test_packing_places_every_id_once(docs):
    path = os.path.join(FOLDER, packing.TOKENIZER_FILE)
    library, pieces, sequences = Tokenizer.from_file(path), [], defaultdict(list)
    for doc_id, text in _rows(docs):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, packing.END_ID], "<u4")
        first = (len(ids) - 1) % 64 + 1
        for k, (a, b) in enumerate(zip([0, *range(first, len(ids), 64)], range(first, len(ids) + 1, 64))):
            pieces.append((doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes())))
    packed = packing.pack_documents(docs, path, capacity=64).collect()
    assert sorted(tuple(r)[:5] for r in packed) == sorted(pieces)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]]
        assert sum(n for _, n in places) <= 64
    assert len(sequences) <= 1.05 * sum(r.length for r in packed) / 64 + 1


def test_best_fit_takes_the_tightest_bin():
    bins, offsets = packing.best_fit_decreasing(np.array([5, 7, 3, 2, 3]), 10)
    assert bins.tolist() == [1, 0, 0, 1, 1] and offsets.tolist() == [0, 0, 7, 8, 5]
