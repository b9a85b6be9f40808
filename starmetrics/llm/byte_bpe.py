"""Byte-level BPE encoding and decoding as a tree reduction.

A piece of text (one match of the split pattern) is halved down to short
leaves. Leaves are merged directly; two encoded neighbours are joined by
encoding a window around their boundary anew and widening it until the tokens
outside cannot change. That is so as soon as each token at the window's edge
and the token next to it form a pair that encodes to itself: a token sequence
is the encoding of its bytes exactly when all its neighbouring pairs are.
Joining is associative, so the order of the joins does not matter, and a very
long piece costs little more per byte than a short one.
"""

from __future__ import annotations

import base64
import hashlib
import os
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from starmetrics.llm.batches import map_texts, read_table, spaced_chunks, texts_of

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Matches of this pattern are encoded separately.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Bytes up to which a piece is merged directly; runs this short recur, so their ids are remembered.
LEAF_BYTES = 10
#: Bytes from which pairs are kept in a heap.
HEAP_BYTES = 200
#: Chunks and token pairs a task remembers before it starts afresh.
CACHE_CHUNKS = 600_000
#: Tokens that decoding looks up at once before results are joined up the tree.
LEAF_TOKENS = 4096


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks (which are also the ids) from a rank file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class TreeCodec:
    """Encoder and decoder of one rank table."""

    def __init__(self, ranks: dict[bytes, int], leaf_bytes: int = LEAF_BYTES):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.single = [ranks[bytes([byte])] for byte in range(256)]
        # What two neighbouring tokens merge into.
        self.pairs: dict[int, int] = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.pairs[left << 32 | right] = rank
        self.leaf_bytes = leaf_bytes
        # Tuples of numbers, unlike lists, cost the garbage collector nothing.
        self.merged: dict[bytes, tuple[int, ...]] = {}
        self.stable: dict[tuple[int, int], bool] = {}

    def _merge(self, data: bytes) -> tuple[int, ...]:
        """Encoding of a short run of bytes: the lowest-ranked pair is merged until none is left."""
        known = self.merged.get(data)
        if known is not None:
            return known
        if len(data) > HEAP_BYTES:
            return self._merge_long(data)
        rank_of, none = self.pairs.get, len(self.tokens)
        parts = [self.single[byte] for byte in data]
        pairs = [rank_of(left << 32 | right, none) for left, right in pairwise(parts)]
        while pairs:
            lowest = min(pairs)
            if lowest == none:
                break
            i = pairs.index(lowest)
            parts[i] = lowest
            del parts[i + 1], pairs[i]
            if i:
                pairs[i - 1] = rank_of(parts[i - 1] << 32 | lowest, none)
            if i < len(pairs):
                pairs[i] = rank_of(lowest << 32 | parts[i + 1], none)
        ids = tuple(parts)
        if len(data) <= self.leaf_bytes:
            if len(self.merged) > CACHE_CHUNKS:
                self.merged.clear()
            self.merged[data] = ids
        return ids

    def _merge_long(self, data: bytes) -> tuple[int, ...]:
        """The same for many bytes, with the pairs in a heap by rank and place."""
        rank_of = self.pairs.get
        parts: list[int | None] = [self.single[byte] for byte in data]
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        heap = [rank << 32 | i for i, (left, right) in enumerate(pairwise(parts)) if (rank := rank_of(left << 32 | right)) is not None]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            j = after[i]
            # One of the two may have been merged into another token since.
            if parts[i] is None or j == len(parts) or rank_of(parts[i] << 32 | parts[j]) != rank:
                continue
            parts[i], parts[j], k = rank, None, after[j]
            after[i] = k
            if k < len(parts):
                before[k] = i
                if (new := rank_of(rank << 32 | parts[k])) is not None:
                    heappush(heap, new << 32 | i)
            if (h := before[i]) >= 0 and (new := rank_of(parts[h] << 32 | rank)) is not None:
                heappush(heap, new << 32 | h)
        return tuple(part for part in parts if part is not None)

    def _is_stable(self, left: int, right: int) -> bool:
        """Whether the two tokens, standing side by side, encode to themselves."""
        known = self.stable.get((left, right))
        if known is None:
            if len(self.stable) > CACHE_CHUNKS:
                self.stable.clear()
            known = self._merge(self.tokens[left] + self.tokens[right]) == (left, right)
            self.stable[left, right] = known
        return known

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """Encoding of the bytes of two encodings, one after the other."""
        if not left or not right or self._is_stable(left[-1], right[0]):
            return left + right
        widths = [1, 1]
        while True:
            a, b = max(0, len(left) - widths[0]), min(len(right), widths[1])
            window = self._merge(b"".join(self.tokens[t] for t in chain(left[a:], right[:b])))
            settled = (
                a == 0 or self._is_stable(left[a - 1], window[0]),
                b == len(right) or self._is_stable(window[-1], right[b]),
            )
            if all(settled):
                return left[:a] + window + right[b:]
            # Only the side that can still change grows, faster once it has turned out to be long.
            widths = [width if done else width * (2 if width < 64 else 8) for width, done in zip(widths, settled)]

    def _reduce(self, data: bytes) -> tuple[int, ...]:
        if len(data) <= self.leaf_bytes:
            return self._merge(data)
        middle = len(data) // 2
        return self.join(self._reduce(data[:middle]), self._reduce(data[middle:]))

    def encode(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one match of the split pattern."""
        whole = self.ranks.get(piece)
        return self._reduce(piece) if whole is None else (whole,)

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ``ids`` stand for."""
        if len(ids) <= LEAF_TOKENS:
            return b"".join(map(self.tokens.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


class _Chunks(dict):
    """Ids of chunks that follow a space, encoded when first asked for."""

    def __init__(self, encode, encode_piece):
        super().__init__()
        self.encode, self.encode_piece = encode, encode_piece

    def __missing__(self, chunk: str) -> tuple[int, ...]:
        # Plain letters after a space are one piece, whatever else a split pattern does.
        plain = chunk.isascii() and chunk.isalpha()
        ids = self[chunk] = self.encode_piece(b" " + chunk.encode()) if plain else tuple(self.encode(" " + chunk))
        return ids


class TextEncoder:
    """Encodes texts piece by piece and remembers the ids of recurring chunks."""

    def __init__(self, codec: TreeCodec, pattern: str = SPLIT_PATTERN):
        self.codec = codec
        self.pieces = regex.compile(pattern).findall
        self.known = _Chunks(self._encode_chunk, codec.encode)

    def _encode_chunk(self, chunk: str) -> list[int]:
        ids: list[int] = []
        for piece in self.pieces(chunk):
            ids += self.codec.encode(piece.encode())
        return ids

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``; no special tokens."""
        known = self.known
        if len(known) > CACHE_CHUNKS:
            known.clear()
        first, *others = spaced_chunks(text)
        ids = self._encode_chunk(first)
        ids.extend(chain.from_iterable(map(known.__getitem__, others)))
        return ids


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Token ids of every text: ``doc_id``, ``ids`` (array of int), one row per input row.

    A null or empty text has an empty array. Rows with a null or repeated id
    keep their own row; further columns are not carried.
    """

    def make():
        encoder = TextEncoder(TreeCodec(read_ranks(ranks_path)), pattern)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = [np.array(encoder.encode(t), np.int32) for t in batch["text"].to_pylist()]
            return pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"]
            )

        return apply

    texts = texts_of(docs, id_col, text_col)
    return map_texts(texts, make, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The bytes of every token sequence: ``doc_id``, ``data`` (binary); null ids give null."""

    def make():
        codec = TreeCodec(read_ranks(ranks_path))

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            data = [None if ids is None else codec.decode(ids) for ids in batch["ids"].to_pylist()]
            return pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(data, pa.binary())], ["doc_id", "data"]
            )

        return apply

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return map_texts(encoded.select("doc_id", "ids"), make, f"doc_id {kind}, data binary")


def round_trip_digests(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode every text, decode its ids again and return digests of both.

    One row per input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by commas) and ``decoded_sha256`` (of the decoded
    bytes). Ids and bytes stay in the task, so nothing but digests is written.
    A null text counts as empty.
    """

    def make():
        codec = TreeCodec(read_ranks(ranks_path))
        encoder = TextEncoder(codec, pattern)
        decimal = [str(i) for i in range(len(codec.tokens))]

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts, ids_digests, data_digests = [], [], []
            for text in batch["text"].to_pylist():
                ids = encoder.encode(text)
                listed = ",".join(map(decimal.__getitem__, ids))
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(listed.encode()).hexdigest())
                data_digests.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            return pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(data_digests, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

        return apply

    texts = texts_of(docs, id_col, text_col)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return map_texts(texts, make, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def round_trip_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the encoded and decoded ``documents``; the ranks lie in the folder ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return round_trip_digests(read_table(spark, data_dir, "documents"), path)
