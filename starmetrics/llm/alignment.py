"""Aligning the tokens of two tokenizers over the same texts.

Both token sequences of a text cover the same bytes. Wherever a token of each
ends at the same byte, the text can be cut, and what lies between two
neighbouring cuts is a group of tokens that stand for each other. The cuts are
found by divide and conquer: an interval is searched from its middle outwards
for a shared end, by bisection in the other sequence, and split there; an
interval without one is a group. All open intervals of a batch of texts advance
together as numpy arrays.

How often two token ids are linked over the whole corpus is counted per block of
texts first, then over all blocks. Each block gets back only the counts of its
own links, so no task and no broadcast ever holds the table of all of them.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm.batches import read_table, slices, texts_of
from starmetrics.llm.packing import TextEncoder
from starmetrics.sources.workspace import shared_dir

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Bytes of text aligned at once, as the arrays take many times as much, and how many such slices make a block.
ALIGNED_BYTES, BLOCK_SLICES = 1 << 20, 8


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start`` to ``start + length - 1`` of every range, joined."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in both rising sequences, equal in their last value, of all values that they share."""
    if not len(a_ends):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Each open interval is a range of ``a_ends`` before a known cut, and how far around its middle was searched.
    low = reach = np.zeros(int(len(a_ends) > 1), np.int64)
    high = low + len(a_ends) - 1
    cuts = [np.array([len(a_ends) - 1])]
    while len(low):
        middle = (low + high - 1) // 2
        start, end = np.maximum(low, middle - reach), np.minimum(high, middle + reach + 1)
        probed, sizes = _ranges(start, end - start), end - start
        shared = b_ends[np.searchsorted(b_ends, a_ends[probed])] == a_ends[probed]
        distance = np.where(shared, np.abs(probed - np.repeat(middle, sizes)) * 2 + (probed > np.repeat(middle, sizes)), 2 * len(a_ends))
        nearest = np.minimum.reduceat(distance, np.cumsum(sizes) - sizes)
        hit = nearest < 2 * len(a_ends)
        cut = (middle + np.where(nearest % 2 == 1, nearest // 2, -(nearest // 2)))[hit]
        cuts.append(cut)
        wider = ~hit & (sizes < high - low)
        low, high, reach = (
            np.concatenate([low[hit], cut + 1, low[wider]]),
            np.concatenate([cut, high[hit], high[wider]]),
            np.concatenate([np.zeros(2 * len(cut), np.int64), reach[wider] * 2 + 1]),
        )
        # In rising order, neighbouring searches touch the same memory.
        left = np.argsort(np.where(low < high, low, len(a_ends)), kind="stable")[: np.count_nonzero(low < high)]
        low, high, reach = low[left], high[left], reach[left]
    found = np.sort(np.concatenate(cuts))
    return found, np.searchsorted(b_ends, a_ends[found])


class PairAligner:
    """Tokens of both tokenizers and the links between them."""

    def __init__(self, byte_path: str, piece_path: str):
        self.bytes = TextEncoder(byte_path)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        size = self.pieces.get_piece_size()
        self.piece_bytes = np.array(
            [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(self.pieces.id_to_piece, range(size)))],
            object,
        )
        a_size = max(self.bytes.tokens) + 1
        self.sizes = [np.array([len(self.bytes.tokens.get(i, b"")) for i in range(a_size)]), np.array(list(map(len, self.piece_bytes)))]
        # How a token is written in a text's digest, within its side of a group and at the end of it.
        self.written = [np.array([b"%d" % i + mark for mark in marks for i in range(len(s))], object) for marks, s in zip(((b",", b"|"), (b",", b";")), self.sizes)]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids under both tokenizers, if both stand for exactly one space and ``text``."""
        if not text:
            return None
        whole = " " + text
        b = np.array(self.pieces.encode(text), np.int64)
        if b"".join(self.piece_bytes[b].tolist()) != whole.encode():
            return None
        return self.bytes.encode(whole, with_specials=False).astype(np.int64), b

    def align(self, texts: list[str]) -> dict[str, np.ndarray | list]:
        """Per text its figures, and the distinct linked id pairs of each with their numbers of links."""
        encoded = [self.encode(text) for text in texts]
        known = np.array([k for k, e in enumerate(encoded) if e is not None], np.int64)
        empty = np.zeros(0, np.int64)
        ids = [np.concatenate([empty, *(e[side] for e in encoded if e is not None)]) for side in (0, 1)]
        counts = [np.array([0 if e is None else len(e[side]) for e in encoded], np.int64) for side in (0, 1)]
        cuts = shared_cuts(*(np.cumsum(size[i]) for size, i in zip(self.sizes, ids)))
        # Number of tokens in each group and the group of each token, on both sides.
        held = [np.diff(np.append(-1, cut)) for cut in cuts]
        group = [np.repeat(np.arange(len(n)), n) for n in held]
        owner = np.repeat(np.arange(len(texts)), counts[0])[cuts[0]]
        groups = np.bincount(owner, minlength=len(texts))
        links = np.bincount(owner, held[0] * held[1], minlength=len(texts)).astype(np.int64)

        digests = [""] * len(texts)
        ends = [np.isin(np.arange(len(i)), cut, assume_unique=True) for i, cut in zip(ids, cuts)]
        written = np.empty(len(ids[0]) + len(ids[1]), object)
        before = [np.cumsum(n) - n for n in held]
        written[np.arange(len(ids[0])) + before[1][group[0]]] = self.written[0][ids[0] + ends[0] * len(self.sizes[0])]
        written[np.arange(len(ids[1])) + (before[0] + held[0])[group[1]]] = self.written[1][ids[1] + ends[1] * len(self.sizes[1])]
        place = np.append(0, np.cumsum(counts[0] + counts[1]))
        for k in known:
            digests[k] = hashlib.sha256(b"".join(written[place[k] : place[k + 1]].tolist())[:-1]).hexdigest()

        pair_owner, pair, times = self._pairs(ids, group, owner)
        offsets = np.append(0, np.cumsum(np.bincount(pair_owner, minlength=len(texts))))
        return {"n_a": counts[0], "n_b": counts[1], "n_groups": groups, "n_links": links, "digests": digests, "offsets": offsets, "pair": pair, "times": times}

    def _pairs(self, ids: list[np.ndarray], group: list[np.ndarray], owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, id pair and number of links, once for each text and pair."""
        sides = []
        for size, i, g in zip(self.sizes, ids, group):
            key, n = np.unique(g * len(size) + i, return_counts=True)
            sides.append((key // len(size), key % len(size), n))
        (a_group, a, a_n), (b_group, b, b_n) = sides
        distinct = np.bincount(b_group, minlength=len(owner))
        partners = _ranges((np.cumsum(distinct) - distinct)[a_group], distinct[a_group])
        spread = np.repeat(np.arange(len(a)), distinct[a_group])
        pairs = len(self.sizes[0]) * len(self.sizes[1])
        key = owner[a_group[spread]] * pairs + a[spread] * len(self.sizes[1]) + b[partners]
        order = np.argsort(key, kind="stable")
        key, times = key[order], (a_n[spread] * b_n[partners])[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        times = np.add.reduceat(times, first) if len(first) else times
        return key[first] // pairs, key[first] % pairs, times


def link_tokens(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Both tokenizations of every text, aligned.

    Per input row: ``block`` (texts handled together), ``doc_id``, ``n_a``,
    ``n_b``, ``n_groups``, ``n_links``, ``groups_sha256``, ``pair`` (each
    distinct linked pair of ids, as first id x size of the second vocabulary +
    second id) and ``times`` (links of that pair).
    """
    texts = texts_of(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = PairAligner(byte_path, piece_path)
        for number, part in enumerate(slices(batches, ALIGNED_BYTES)):
            found = aligner.align(part["text"].to_pylist())
            block = (TaskContext.get().partitionId() << 32) + number // BLOCK_SLICES
            lists = [pa.ListArray.from_arrays(pa.array(found["offsets"], pa.int32()), pa.array(found[name])) for name in ("pair", "times")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(part.num_rows, block)), part["doc_id"], *(pa.array(found[n]) for n in ("n_a", "n_b", "n_groups", "n_links")), pa.array(found["digests"], pa.string()), *lists],
                ["block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pair", "times"],
            )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"block long, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pair array<long>, times array<long>")


def pair_counts(linked: DataFrame, second_size: int) -> tuple[DataFrame, DataFrame]:
    """In how many texts each pair of ids is linked, per block and over all (``best``: no pair of the first id has more)."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            blocks = part["block"].to_numpy()
            rows = part["pair"].offsets.to_numpy()
            starts = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1])[: len(blocks)])
            for a, b in zip(starts, np.append(starts[1:], len(blocks))):
                pair, n = np.unique(part["pair"].values.to_numpy()[rows[a] : rows[b]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pair), blocks[a])), pa.array(pair), pa.array(n)], ["block", "pair", "n"])

    in_blocks = linked.select("block", "pair").mapInArrow(tally, "block long, pair long, n long")
    total = in_blocks.groupBy("pair").agg(F.sum("n").alias("n"))
    first = F.floor(F.col("pair") / second_size)
    top = total.groupBy(first.alias("first")).agg(F.max("n").alias("top"))
    return in_blocks, total.withColumn("first", first).join(top, "first").select("pair", "n", (F.col("n") == F.col("top")).alias("best"))


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in every text.

    Per input row: ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``n_links`` (pairs of tokens in one group), ``n_best`` (links whose pair of
    ids is linked in as many texts as any pair of the same first id),
    ``count_sum`` (those numbers of texts, summed over the links) and
    ``groups_sha256`` (digest of the ids, group by group). A text that is null,
    empty or not given back exactly by both vocabularies has no tokens: all
    figures are 0 and the digest is ''. Repeated rows and ids count as texts of
    their own. Further columns are not carried.
    """
    spark = docs.sparkSession
    path = shared_dir(spark, "token_alignment")
    link_tokens(docs, byte_path, piece_path, id_col, text_col).write.parquet(path)
    linked = spark.read.parquet(path)
    second_size = sentencepiece.SentencePieceProcessor(model_file=piece_path).get_piece_size()
    in_blocks, total = pair_counts(linked, second_size)
    own = in_blocks.select("block", "pair").join(total, "pair")

    def sum_up(texts: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["pair"].to_numpy())
        keys, counts, best = (known[name].to_numpy()[order] for name in ("pair", "n", "best"))
        out = []
        for part in texts.to_batches():
            pair, times = part["pair"].flatten().to_numpy(), part["times"].flatten().to_numpy()
            owner = np.repeat(np.arange(part.num_rows), np.diff(part["pair"].offsets.to_numpy()))
            at = np.searchsorted(keys, pair)
            sums = [np.zeros(part.num_rows, np.int64) for _ in range(2)]
            if len(pair):
                np.add.at(sums[0], owner, times * best[at])
                np.add.at(sums[1], owner, times * counts[at])
            columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
            out.append(pa.RecordBatch.from_arrays([*(part[c] for c in columns), *map(pa.array, sums), part["groups_sha256"]], [*columns, "n_best", "count_sum", "groups_sha256"]))
        return pa.Table.from_batches(out)

    kind = linked.schema["doc_id"].dataType.simpleString()
    return (
        linked.groupBy("block")
        .cogroup(own.groupBy("block"))
        .applyInArrow(sum_up, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
    )


def align_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of all ``documents``; the vocabularies lie in the folder ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE))
