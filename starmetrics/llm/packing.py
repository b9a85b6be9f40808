"""Packing tokenized documents into training sequences of fixed capacity.

Every document becomes token ids with an end token; only documents longer than
a sequence are cut. The pieces are dealt at random into groups of bounded
size, and each group is packed best-fit decreasing: longest pieces first, each
into the open sequence with the least room that still holds it. A segment tree
over the remaining capacities finds that sequence in logarithmic time. With
tens of thousands of pieces a group wastes no more than about one sequence, so
packing in groups costs next to nothing against packing all at once.
"""

from __future__ import annotations

import json
import os
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm.batches import map_texts, read_table, texts_of
from starmetrics.llm.byte_bpe import SPLIT_PATTERN
from starmetrics.llm.token_counts import byte_symbols
from starmetrics.operators.materialize import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Tokens a sequence holds.
CAPACITY = 1024
#: Id that ends every document.
END_ID = 2
#: Pieces packed together, on average.
GROUP_PIECES = 50_000
#: Runs of blanks that are encoded as one piece without searching for matches, which fails on runs of a million.
LONG_BLANKS = re.compile(r"[^\S\x1c-\x1f]{10000,}")


class TextEncoder:
    """Ids under the byte-level vocabulary of a ``tokenizers`` file, whose ids are also its merge ranks."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        self.tokens = {
            rank: bytes(map(byte_of.__getitem__, token))
            for token, rank in spec["model"]["vocab"].items()
            if token not in special
        }
        ranks = {token: rank for rank, token in self.tokens.items()}
        self.specials = tuple(special)
        self.split = tiktoken.Encoding("split", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.whole = tiktoken.Encoding("whole", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str, with_specials: bool = True) -> np.ndarray:
        """Ids of ``text``; special tokens written out in it count as such or as plain text."""
        allowed, parts, done = "all" if with_specials else set(), [], 0
        for run in LONG_BLANKS.finditer(text):
            # The split pattern leaves the last blank before other text to what follows.
            closed = run.end() == len(text) or with_specials and text.startswith(self.specials, run.end())
            end = run.end() if closed else run.end() - 1
            parts.append(self.split.encode_to_numpy(text[done : run.start()], allowed_special=allowed, disallowed_special=()))
            parts.append(self.whole.encode_to_numpy(text[run.start() : end], disallowed_special=()))
            done = end
        parts.append(self.split.encode_to_numpy(text[done:], allowed_special=allowed, disallowed_special=()))
        return np.concatenate(parts) if len(parts) > 1 else parts[0]


def document_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of the tokenized documents: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    A document of up to ``capacity`` ids is one piece. Longer ones are cut into
    pieces of ``capacity`` ids, the first of which may be shorter. A null text
    counts as empty and holds the end token alone.
    """

    def make():
        encoder = TextEncoder(tokenizer_path)
        end = np.array([end_id], "<u4")

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            owner, piece, start, length, crc = [], [], [], [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                ids = np.append(encoder.encode(text).astype("<u4"), end)
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    owner.append(row)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(ids[a:b].tobytes()))
            return pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(owner, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

        return apply

    texts = texts_of(docs, id_col, text_col)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return map_texts(texts, make, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


class OpenBins:
    """Open bins by remaining capacity, with a segment tree over the capacities."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = bytearray(2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(self.leaves)]

    def put(self, room: int, number: int) -> None:
        """Open a bin, or put it back, with ``room`` left."""
        self.bins[room].append(number)
        node = self.leaves + room
        while node and not self.open[node]:
            self.open[node] = 1
            node >>= 1

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove the bin with the least room of at least ``size``; its room and number."""
        node = self.leaves + size
        if not self.open[node]:
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        number = self.bins[room].pop()
        if not self.bins[room]:
            self.open[node] = 0
            node >>= 1
            while node and not (self.open[2 * node] or self.open[2 * node + 1]):
                self.open[node] = 0
                node >>= 1
        return room, number


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset inside the bin of every piece."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins, used = OpenBins(capacity), 0
    for k in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[k])
        found = open_bins.take_tightest(size)
        if found is None:
            found, used = (capacity, used), used + 1
        room, number = found
        bins[k], offsets[k] = number, capacity - room
        if room > size:
            open_bins.put(room - size, number)
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (with a ``length`` of 1 to ``capacity``) plus ``sequence_id`` and ``offset``.

    Offsets of a sequence are gapless from 0. The pieces are materialized
    first: they are counted to size the groups, and a lost executor then never
    tokenizes again. Equal input rows are packed like any others.
    """
    pieces = materialize(pieces)
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        order = [c for c in ("ids_crc32", "doc_id", "piece") if c in rows]
        rows = rows.sort_values(order, kind="stable") if order else rows
        bins, offsets = best_fit_decreasing(rows["length"].to_numpy(), capacity)
        return rows.drop(columns="_group").assign(sequence_id=key[0] * (1 << 32) + bins, offset=offsets)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (
        pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
        .groupBy("_group")
        .applyInPandas(pack, f"{schema}, sequence_id long, offset long")
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize and pack ``docs``: one row per piece, with its place in its sequence."""
    return pack_pieces(document_pieces(docs, tokenizer_path, capacity), capacity)


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` packed; the vocabulary lies in the folder ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read_table(spark, data_dir, "documents"), path)
