"""Token counts of texts under a lower-casing BPE vocabulary with word ends.

Counting needs no token ids, only how many symbols of each word survive all
merges. The words that a batch brings are held as ragged numpy arrays: one
flat array of symbols and the word of each. Every round finds each word's
lowest-rank pair and applies it in all words at once; words without a known
pair leave the arrays with their count. Text between blanks repeats a lot, so
each task keeps the counts of the chunks it has seen in a bounded cache.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from starmetrics.llm.batches import map_texts, read_table, texts_of

TOKENIZER_FILE = "word_bpe_49k.json"
#: Tokens a training sequence holds; longer documents are flagged.
TOKEN_LIMIT = 2048
#: Chunks a task remembers before it starts afresh.
CACHE_CHUNKS = 400_000
#: Words merged together; bounds the memory of the ragged arrays.
MERGE_WORDS = 200_000

_NO_PAIR = np.iinfo(np.int32).max
# Characters that Python takes as blanks but the tokenizer does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_BLANKS = re.compile(r"[^\S\x1c-\x1f]+")


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class WordMerger:
    """Merge ranks of a vocabulary file, applied to many words at a time."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        symbols = byte_symbols()
        self.inner = np.array([vocab[c] for c in symbols], np.int64)
        self.last = np.array([vocab[c + end] for c in symbols], np.int64)
        self.size = max(vocab.values()) + 1
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]], np.int64)
        keys = pairs[:, 0] * self.size + pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order.astype(np.int32), pairs[:, 2]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"]).findall
        specials = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.specials = re.compile("|".join(specials)) if specials else None

    def _pair_ranks(self, ids: np.ndarray, joined: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each symbol; ``joined``: the next symbol is of the same word."""
        ranks = np.full(len(ids), _NO_PAIR, np.int32)
        at = np.flatnonzero(joined)
        wanted = ids[at] * self.size + ids[at + 1]
        found = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        known = self.keys[found] == wanted
        ranks[at[known]] = self.ranks[found[known]]
        return ranks

    def count(self, words: list[bytes]) -> np.ndarray:
        """Number of symbols that each of the (non-empty) words ends up with."""
        counts = np.fromiter(map(len, words), np.int64, len(words))
        flat = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(counts) - 1
        ids = self.inner[flat]
        ids[ends] = self.last[flat[ends]]
        word = np.repeat(np.arange(len(words)), counts)
        while len(ids):
            joined = np.append(word[1:] == word[:-1], False)
            ranks = self._pair_ranks(ids, joined)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(starts, len(word)))
            lowest = np.minimum.reduceat(ranks, starts)
            going = np.repeat(lowest != _NO_PAIR, lengths)
            hit = (ranks == np.repeat(lowest, lengths)) & going
            # "aaa" holds the pair (a, a) twice; merging from the left takes every other one.
            at = np.flatnonzero(hit)
            run = np.maximum.accumulate(np.where(np.append(True, np.diff(at) > 1), np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            ids[at] = self.merged[ranks[at]]
            going[at + 1] = False
            np.subtract.at(counts, word[at], 1)
            ids, word = ids[going], word[going]
        return counts


class ChunkCounter:
    """Token counts of texts, with the counts of blank-free chunks remembered."""

    def __init__(self, path: str):
        self.merger = WordMerger(path)
        self.known: dict[str, int] = {}

    def _chunks(self, text: str) -> list[str]:
        return _BLANKS.split(text) if _SEPARATORS.search(text) else text.split()

    def _learn(self, chunks: list[str]) -> None:
        owners, words, extra = [], [], {}
        for k, chunk in enumerate(chunks):
            pieces = [chunk]
            if self.merger.specials and "<" in chunk:
                pieces = self.merger.specials.split(chunk)
                extra[k] = len(pieces) - 1
            for piece in pieces:
                if piece.isascii():
                    piece = piece.lower()
                else:  # character by character: a final sigma is lowered like any other
                    piece = "".join(map(str.lower, unicodedata.normalize("NFC", piece)))
                found = self.merger.words(piece)
                owners += [k] * len(found)
                words += found
        totals = np.zeros(len(chunks), np.int64)
        if words:
            np.add.at(totals, owners, self.merger.count([w.encode() for w in words]))
        for k, n in extra.items():
            totals[k] += n
        self.known.update(zip(chunks, totals.tolist()))

    def count(self, texts: list[str]) -> list[int]:
        split = [self._chunks(text) for text in texts]
        if len(self.known) > CACHE_CHUNKS:
            self.known.clear()
        new = list(set(chain.from_iterable(split)) - self.known.keys())
        for start in range(0, len(new), MERGE_WORDS):
            self._learn(new[start : start + MERGE_WORDS])
        return [sum(map(self.known.__getitem__, chunks)) for chunks in split]


def token_counts(
    docs: DataFrame,
    tokenizer_path: str,
    limit: int = TOKEN_LIMIT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    Counts equal those of the ``tokenizers`` library for the file, without
    begin and end tokens; special tokens written out in a text count as one
    each. A null text counts as empty (no bytes, no tokens). Rows with a null
    or repeated id keep their own row. Further columns are not carried.
    """

    def make():
        counter = ChunkCounter(tokenizer_path)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            text = batch["text"]
            counts = np.array(counter.count(text.to_pylist()), np.int64)
            size = pc.binary_length(text.cast(pa.binary() if text.type == pa.string() else pa.large_binary()))
            return pa.RecordBatch.from_arrays(
                [batch["doc_id"], size.cast(pa.int64()), pa.array(counts), pa.array(counts > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

        return apply

    texts = texts_of(docs, id_col, text_col)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return map_texts(texts, make, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all ``documents``; the vocabulary lies in the folder ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return token_counts(read_table(spark, data_dir, "documents"), path)
