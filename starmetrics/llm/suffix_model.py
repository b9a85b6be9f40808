"""Scoring texts with a probabilistic suffix tree over words.

A context (one or more preceding words) is retained when the words after it are
distributed differently enough from those after its own suffix. A word is
scored in the state of the longest retained suffix of what precedes it; each
state's distribution is smoothed with that of its suffix, down to the root,
which knows the count of every word of the corpus.

Contexts and next words count from a fixed number of occurrences, so the tree
grows with the corpus. No task holds it whole: documents are dealt into blocks of
bounded size and sequences, by their hash, into as many ranges. Most sequences of
a corpus occur once, so the two exchange no row per sequence. A block sends each
range a packed list of its sequences; every answer is a packed list of numbers in
the same order, first the counts in the corpus, then the contexts that are retained.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm.batches import map_texts, read_table, texts_of
from starmetrics.llm.exact_dedup import mix64

#: Occurrences from which a sequence of words is an entry of the tree.
MIN_COUNT = 2
#: Preceding words in the longest context.
DEPTH = 2
#: Log-likelihood (in nats) that a context must gain over its suffix.
MIN_GAIN = 10.0
#: Weight of the suffix's distribution, in tokens.
PRIOR_TOKENS = 4.0
#: Bytes of text scored together.
BLOCK_BYTES = 16 << 20
#: The token that ends a text; words are never empty.
END = b""
END_HASH = np.uint64(xxhash.xxh3_64_intdigest(END))
#: Lowers A-Z and makes every ASCII blank a space.
PLAIN = bytes.maketrans(b"\t\n\v\f\r" + ascii_uppercase.encode(), b" " * 5 + ascii_lowercase.encode())
#: Masks for the first 0 to 8 bytes of a little-endian number.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Bits of a sequence's hash that are dropped; 55 remain, and one that tells words from longer sequences.
DROPPED_BITS = 8


def tokens_of(text: str) -> list[bytes]:
    """Words between ASCII blanks with A-Z lowered, then the end token."""
    return [*text.encode().lower().split(), END]


def hashed_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, as ``tokens_of`` gives them, and the number of tokens of each text.

    Hashing word by word in Python would take most of the model's time, so all
    words are read as whole numbers at once; the few above 16 bytes are not.
    """
    # The end token stands between the texts as the byte 255, which UTF-8 never holds.
    data = b" " + b" \xff ".join([*texts, b""]).translate(PLAIN) + bytes(8)
    codes = np.frombuffer(data, np.uint8)[:-8]
    filled = codes != ord(" ")
    edges = np.flatnonzero(filled[1:] != filled[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sizes = ends - starts
    eight_from = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(eight_from[starts] & FIRST_BYTES[np.minimum(sizes, 8)], 1)
    hashes = mix64(hashes + sizes.astype(np.uint64), 2)
    longer = np.flatnonzero(sizes > 8)
    hashes[longer] = _joined(hashes[longer], eight_from[ends[longer] - 8])
    for k in np.flatnonzero(sizes > 16).tolist():
        hashes[k] = xxhash.xxh3_64_intdigest(data[starts[k] : ends[k]])
    stops = np.flatnonzero(codes[starts] == 255)
    hashes[stops] = END_HASH
    return hashes, np.diff(stops, prepend=-1)


def _joined(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Hash of a sequence from those of its parts without the last and without the first word."""
    return mix64(mix64(contexts, 1) + suffixes, 2)


def sequences(words: np.ndarray, depth: int) -> list[np.ndarray]:
    """For 1 to ``depth + 1`` words, the hash of the sequence ending at each token; 0 where a text is too short."""
    inside, levels = words[:-1] != END_HASH, [words]
    for _ in range(depth):
        last = levels[-1]
        whole = inside & (last[:-1] != 0) & (last[1:] != 0)
        levels.append(np.append(np.uint64(0), np.where(whole, _joined(last[:-1], last[1:]), np.uint64(0))))
    return levels


def numbered(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ids, sorted, and the place of each id among them.

    Sorting plain numbers is much faster than sorting places by them, so the
    places take the last bits of the ids; the few ids that differ in these bits
    alone are put in order afterwards.
    """
    if not len(ids):
        return ids, np.zeros(0, np.int64)
    low, places = ids.min(), np.uint64((1 << len(ids).bit_length()) - 1)
    keys = ids - low
    keys <<= np.uint64(64 - max(int(keys.max()).bit_length(), 1))
    keys &= ~places
    keys |= np.arange(len(ids), dtype=np.uint64)
    keys.sort()
    keys &= places
    order = keys.astype(np.uint32) if len(ids) < 1 << 32 else keys
    del keys
    found = ids[order]
    if (found[1:] < found[:-1]).any():
        again = np.argsort(found, kind="stable")
        order, found = order[again], found[again]
        del again
    new = np.append(True, found[1:] != found[:-1])
    at = np.empty(len(ids), np.int32 if len(ids) < 1 << 31 else np.int64)
    at[order] = np.cumsum(new, dtype=at.dtype) - 1
    return found[new], at


def pack(values: np.ndarray) -> bytes:
    """The numbers compressed: which are not 0, then the first bytes of those, their second ones and so on."""
    filled = values != 0
    some = values[filled]
    parts = [np.packbits(filled), *some.view(np.uint8).reshape(-1, values.itemsize).T]
    return len(some).to_bytes(8, "little") + b"".join(pa.compress(part.tobytes(), codec="zstd", asbytes=True) for part in parts)


def unpack(data: bytes, n: int, kind: type) -> np.ndarray:
    """The ``n`` numbers of type ``kind`` that were packed."""
    size, some, marks = np.dtype(kind).itemsize, int.from_bytes(data[:8], "little"), -(-n // 8)
    plain = np.frombuffer(pa.decompress(data[8:], marks + some * size, codec="zstd"), np.uint8)
    values = np.zeros(n, kind)
    values[np.unpackbits(plain[:marks], count=n).view(bool)] = np.ascontiguousarray(plain[marks:].reshape(size, some).T).view(kind).ravel()
    return values


def _joined_lists(rows: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.concatenate([unpack(data, n, kind) for data, n in zip(rows[column].to_pylist(), rows["n"].to_pylist())])


class Block:
    """The word sequences of a block of texts: sorted ``ids``, and ``at``, the place among them of the
    sequence of 1, 2, ... words that ends at each token. Id 0 stands where a text is too short."""

    def __init__(self, rows: pa.Table, depth: int):
        found, lengths = [], []
        for batch in rows.select(["size", "text"]).to_batches(max_chunksize=100):
            packed = zip(batch["text"].to_pylist(), batch["size"].to_pylist())
            texts = [pa.decompress(text, size, codec="zstd", asbytes=True) for text, size in packed]
            words, counts = hashed_tokens(texts)
            found.append(np.stack(sequences(words, depth)))
            lengths.append(counts)
        ids, self.lengths = np.concatenate(found, axis=1), np.concatenate(lengths)
        del found
        ids >>= np.uint64(DROPPED_BITS)
        ids[0] |= np.uint64(1)
        ids[1:] &= ~np.uint64(1)
        self.ids, at = numbered(ids.ravel())
        self.at = at.reshape(ids.shape)
        self.training = np.repeat(~rows["held_out"].to_numpy(), self.lengths)

    def edges(self, ranges: int) -> list[int]:
        """Where each range of ids starts, and the end of the last."""
        firsts = np.array([(k << 64 - DROPPED_BITS) // ranges for k in range(ranges)], np.uint64)
        return [*np.searchsorted(self.ids, firsts).tolist(), len(self.ids)]

    def messages(self, rows: pa.Table, ranges: int, **columns: np.ndarray) -> pa.Table:
        """Values of all ids, packed for each range of ids."""
        edges = self.edges(ranges)
        spans = list(zip(edges, edges[1:]))
        out = {"range": list(range(ranges)), "block": [rows["block"][0].as_py()] * ranges, "n": [b - a for a, b in spans]}
        return pa.table(out | {name: pa.array([pack(v[a:b]) for a, b in spans], pa.binary()) for name, v in columns.items()})


def _counted(lists: pa.Table, min_count: int) -> tuple[np.ndarray, np.ndarray, int, int]:
    """For the listed ids of a range: their places among its different ids, the counts of those, and its tokens and words."""
    starts = np.cumsum([0, *lists["n"].to_pylist()])
    steps = _joined_lists(lists, "steps", np.uint64)
    ids = np.concatenate([np.cumsum(steps[a:b], dtype=np.uint64) for a, b in zip(starts, starts[1:])])
    ids, at = numbered(ids)
    counts = np.bincount(at, _joined_lists(lists, "seen", np.int64), len(ids)).astype(np.int64)
    of_words = counts[ids & np.uint64(1) == 1]
    counts[(ids & np.uint64(1) == 0) & (counts < min_count)] = 0
    return at, counts, int(of_words.sum()), int((of_words > 0).sum())


def _answers(lists: pa.Table, tokens: int, words: int, **columns: np.ndarray) -> pa.Table:
    """Values of the listed ids of a range, packed for each block."""
    starts = np.cumsum([0, *lists["n"].to_pylist()])
    packed = {name: pa.array([pack(v[a:b]) for a, b in zip(starts, starts[1:])], pa.binary()) for name, v in columns.items()}
    of_range = {"tokens": [tokens] * len(lists), "words": [words] * len(lists)}
    return pa.table({name: lists[name] for name in ("block", "range", "n")} | of_range | packed)


def score_texts(
    docs: DataFrame, buckets: int = 5, held_bucket: int = 1, id_col: str = "doc_id", text_col: str = "text",
    min_count: int = MIN_COUNT, depth: int = DEPTH, min_gain: float = MIN_GAIN, prior: float = PRIOR_TOKENS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Log10 probabilities of all texts, learned from those not held out.

    A document is held out when the CRC-32 of its id (as text) falls into
    ``held_bucket`` of ``buckets``. Per input row: ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (word frequencies alone, add-half smoothing with one unknown
    word) and ``score`` (the suffix tree). A null text counts as empty and holds
    the end token; a null id is never held out. Further columns are not carried.
    """
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % buckets == held_bucket, F.lit(False))
    texts = texts_of(docs, id_col, text_col).withColumn("held_out", held).withColumn("size", F.octet_length("text"))
    blocks = 1 + (texts.agg(F.sum("size")).first()[0] or 0) // block_bytes
    texts = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)))
    kind = texts.schema["doc_id"].dataType.simpleString()

    def compress():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            packed = [pa.compress(text.encode(), codec="zstd", asbytes=True) for text in batch["text"].to_pylist()]
            return batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(packed, pa.binary()))

        return apply

    def list_sequences(rows: pa.Table) -> pa.Table:
        block = Block(rows, depth)
        seen = np.bincount(block.at[:, block.training].ravel(), minlength=len(block.ids))
        seen[block.ids == 0] = 0
        steps = np.diff(block.ids, prepend=np.uint64(0))
        firsts = [k for k in block.edges(blocks) if k < len(steps)]
        steps[firsts] = block.ids[firsts]
        return block.messages(rows, blocks, steps=steps, seen=seen)

    def count(lists: pa.Table) -> pa.Table:
        at, counts, tokens, words = _counted(lists, min_count)
        return _answers(lists, tokens, words, counts=counts[at])

    def rate_contexts(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block, answers = Block(rows, depth), answers.sort_by("range")
        counts, total = _joined_lists(answers, "counts", np.int64), sum(answers["tokens"].to_pylist())
        gain, listed = np.zeros(len(block.ids)), np.zeros(len(block.ids), np.int64)
        expected = counts[block.at[0]] / max(total, 1)
        for contexts, longer in zip(block.at, block.at[1:]):
            n, share = counts[longer], np.zeros(len(longer))
            known = np.flatnonzero(n[1:]) + 1
            share[known] = n[known] / np.maximum(counts[contexts[known - 1]], 1)
            known = known[block.training[known]]
            # Each occurrence brings its part, so that the sum over all blocks weighs a sequence by its count.
            gain += np.bincount(contexts[known - 1], np.log(share[known] / expected[known]), len(gain))
            listed += np.bincount(contexts[known - 1], minlength=len(gain))
            expected = share
        return block.messages(rows, blocks, gain=gain.astype(np.float32), listed=listed)

    def retain(lists: pa.Table, rated: pa.Table) -> pa.Table:
        lists, rated = lists.sort_by("block"), rated.sort_by("block")
        at, counts, tokens, words = _counted(lists, min_count)
        gain = np.bincount(at, _joined_lists(rated, "gain", np.float32), len(counts))
        listed = np.bincount(at, _joined_lists(rated, "listed", np.int64), len(counts)).astype(np.int64)
        listed[gain < min_gain] = 0
        return _answers(lists, tokens, words, counts=counts[at], listed=listed[at])

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block, answers = Block(rows, depth), answers.sort_by("range")
        counts, listed = (_joined_lists(answers, name, np.int64) for name in ("counts", "listed"))
        total, distinct = (sum(answers[name].to_pylist()) for name in ("tokens", "words"))
        seen = counts[block.at[0]]
        root = (seen + 0.5) / (total + 0.5 * (distinct + 1))
        p = root.copy()
        for contexts, longer in zip(block.at, block.at[1:]):
            after = np.flatnonzero(listed[contexts[:-1]])
            context, n = contexts[after], counts[longer[after + 1]]
            p[after + 1] = (p[after + 1] * (counts[context] - listed[context] + prior) + n) / (counts[context] + prior)
        starts = np.cumsum(block.lengths) - block.lengths
        by_text = lambda values: np.add.reduceat(values, starts)
        return pa.table({
            "doc_id": rows["doc_id"], "held_out": rows["held_out"], "n_tokens": block.lengths, "n_known": by_text((seen > 0).astype(np.int64)),
            "train_tokens": np.full(len(rows), total), "base_score": by_text(np.log10(root)), "score": by_text(np.log10(p)),
        })

    # All in one plan: Spark writes the shuffles of the texts and of the lists once and reads them again.
    message, answer = "range long, block long, n long", "block long, range long, n long, tokens long, words long, counts binary"
    dealt = map_texts(texts, compress, f"doc_id {kind}, text binary, held_out boolean, size int, block long").repartition("block")
    lists = dealt.groupBy("block").applyInArrow(list_sequences, f"{message}, steps binary, seen binary").repartition("range")
    counted = lists.groupBy("range").applyInArrow(count, answer)
    rated = dealt.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(rate_contexts, f"{message}, gain binary, listed binary")
    tree = lists.groupBy("range").cogroup(rated.groupBy("range")).applyInArrow(retain, f"{answer}, listed binary")
    scored = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("block").cogroup(tree.groupBy("block")).applyInArrow(score, scored)


def score_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all ``documents``; a fifth of them is held out from learning."""
    return score_texts(read_table(spark, data_dir, "documents"))
