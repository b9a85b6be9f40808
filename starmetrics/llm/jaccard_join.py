"""Near-duplicate texts: a chosen-path join on word shingles.

A text is the set of its five-word shingles, sketched by min-hash values.
In each of several runs the sets are split on sampled sketch values, shared by
all sets that take the same path, so similar sets tend to stay together. A very
large bucket is split again in several ways at once, which makes up for the
pairs that a single split would part. Sets that share a bucket and look similar
by sketch form candidate groups, and inside these the exact Jaccard similarity
of the whole shingle sets decides. The number of runs follows from the recall
wanted and the splits that a pair can meet.

Texts with equal shingle sets are one class from the start. Candidate groups
are passed on as star-shaped links, never as all pairs. Buckets and groups too
large for a task are cut into blocks, and every pair of blocks is compared.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm.batches import map_texts, own_column, read_table, texts_of
from starmetrics.llm.components import connected_components, lowest_labels, pairs_within
from starmetrics.llm.exact_dedup import mix64
from starmetrics.operators.materialize import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Share of the pairs at exactly that similarity that the runs should find; closer pairs are found more surely.
RECALL = 0.999
#: Min-hash values in a sketch.
SKETCH = 64
#: Sketch values that a path is split on at first, and at most.
FIRST_SPLITS, MOST_SPLITS = 2, 5
#: Ways in which a bucket of more than ``BUCKET_BLOCKS`` blocks is split again.
SPLIT_WAYS, BUCKET_BLOCKS = 3, 25
#: Sets of one block.
BLOCK_SETS = 2000
#: Pairs of sets held in memory at once.
HELD_PAIRS = 1_000_000
#: Sets, and bytes of shingles, that a task holds on average.
TASK_SETS, TASK_BYTES = 40_000, 24 << 20
#: Words whose hashes a task remembers before it starts afresh.
CACHE_WORDS = 500_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


class Shingler:
    """Sets of hashed word shingles, and their sketches."""

    def __init__(self, width: int = SHINGLE_WORDS):
        self.width, self.words = width, _WordHashes()
        self.factors = mix64(np.arange(1, width + 1, dtype=np.uint64), 1) | np.uint64(1)
        self.sketchers = (mix64(np.arange(SKETCH, dtype=np.uint64), 2) | np.uint64(1)).astype(np.uint32)

    def shingles(self, text: str) -> np.ndarray:
        """Sorted 32-bit hashes of all shingles; a text of fewer words than a shingle is one, a blank text none."""
        words = text.lower().encode().split()
        if not words:
            return np.zeros(0, np.uint32)
        if len(self.words) > CACHE_WORDS:
            self.words.clear()
        hashes = np.fromiter(map(self.words.__getitem__, words), np.uint64, len(words))
        count = max(1, len(words) - self.width + 1)
        total = np.zeros(count, np.uint64)
        for k in range(min(self.width, len(words))):
            total += hashes[k : k + count] * self.factors[k]
        return np.unique((mix64(total, 3) >> np.uint64(32)).astype(np.uint32))

    def sketch(self, shingles: np.ndarray) -> bytes:
        """The least value of every sketch function over the set."""
        least = np.full(SKETCH, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(shingles), 8192):
            values = self.sketchers[:, None] * shingles[start : start + 8192]
            values ^= values >> np.uint32(15)
            values *= np.uint32(0x2C1B3C6D)
            np.minimum(least, values.min(1), out=least)
        return least.tobytes()


def _sketches(texts: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``high``, ``low`` (a hash of the shingle set; null if it is empty), ``size``, ``sketch``."""

    def make():
        shingler = Shingler(width)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            high, low, size, sketch = [], [], [], []
            for text in batch["text"].to_pylist():
                shingles = shingler.shingles(text)
                halves = np.frombuffer(xxhash.xxh3_128_digest(shingles.tobytes()), "<i8").tolist() if len(shingles) else (None, None)
                high.append(halves[0])
                low.append(halves[1])
                size.append(len(shingles))
                sketch.append(shingler.sketch(shingles) if len(shingles) else None)
            return pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], *(pa.array(x, pa.int64()) for x in (high, low, size)), pa.array(sketch, pa.binary())],
                ["doc_id", "text_hash", "high", "low", "size", "sketch"],
            )

        return apply

    kind = texts.schema["doc_id"].dataType.simpleString()
    return map_texts(texts, make, f"doc_id {kind}, text_hash long, high long, low long, size long, sketch binary")


def _value(position) -> F.Column:
    """One value of the sketch."""
    return F.substring("sketch", 4 * position + 1, 4) if isinstance(position, int) else F.substr("sketch", position * 4 + 1, F.lit(4))


def _runs(similarity: float, recall: float) -> int:
    """Runs that find a pair at ``similarity`` with the given recall, however often its buckets are split."""
    together = 1.0
    for _ in range(MOST_SPLITS - FIRST_SPLITS):
        together = 1 - (1 - similarity * together) ** SPLIT_WAYS
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity**FIRST_SPLITS * together)))


def _place(classes: DataFrame, runs: int, block_sets: int) -> DataFrame:
    """``node``, ``bucket`` and its number of sets ``n`` for all sets that share a bucket with another one."""

    def split(frame: DataFrame, depth: int, way: F.Column) -> DataFrame:
        # Which value is sampled depends on the path so far, so all sets on a path are split alike.
        position = (F.pmod(F.xxhash64("bucket", F.lit(depth)), F.lit(SKETCH)) + way * (SKETCH // SPLIT_WAYS)) % SKETCH
        return frame.withColumn("bucket", F.xxhash64("bucket", way, _value(position.cast("int"))))

    rows = classes.select("node", "sketch", F.explode(F.array(*map(F.lit, range(runs)))).alias("run")).withColumn("bucket", F.xxhash64("run"))
    for depth in range(FIRST_SPLITS):
        rows = split(rows, depth, F.lit(0))
    done = []
    for depth in range(FIRST_SPLITS, MOST_SPLITS + 1):
        rows = materialize(rows.select("node", "bucket"))
        rows = materialize(rows.join(rows.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1"), "bucket"))
        large = F.lit(depth < MOST_SPLITS) & (F.col("n") > block_sets * BUCKET_BLOCKS)
        done.append(rows.filter(~large))
        rows = rows.filter(large)
        if rows.isEmpty():
            break
        ways = rows.select("node", "bucket", F.explode(F.array(*map(F.lit, range(SPLIT_WAYS)))).alias("way"))
        rows = split(ways.join(classes.select("node", "sketch"), "node"), depth, F.col("way"))
    return functools.reduce(DataFrame.unionByName, done)


def _cells(rows: DataFrame, group: str, n: str, block_sets: int) -> DataFrame:
    """``rows`` dealt into cells, one for each pair of blocks of a ``group`` of ``n`` sets: ``block``, ``other`` block and ``cell``."""
    rows = rows.withColumn("blocks", F.ceil(F.col(n) / block_sets).cast("long")).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cell = F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other"))
    return rows.withColumn("cell", cell).drop("blocks")


def _candidate_pairs(rows: pd.DataFrame, near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of ``rows``, sorted by cell, that belong to their cell and are ``near``, a bounded number at a time."""
    block, other, cell = (rows[c].to_numpy() for c in ("block", "other", "cell"))
    left, right, held = [np.zeros(0, int)], [np.zeros(0, int)], 0
    for i, j in pairs_within(cell):
        # In a cell of two blocks, pairs inside one block belong to that block's own cell.
        own = (block[i] != block[j]) | (block[i] == other[i])
        i, j = i[own], j[own]
        chosen = near(i, j)
        left.append(i[chosen])
        right.append(j[chosen])
        held += len(left[-1])
        if held >= HELD_PAIRS:
            yield np.concatenate(left), np.concatenate(right)
            left, right, held = [], [], 0
    if left:
        yield np.concatenate(left), np.concatenate(right)


def _joined(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``labels`` after adding more links."""
    return lowest_labels(len(labels), np.append(left, np.arange(len(labels))), np.append(right, labels))


def _sketch_matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint32).reshape(-1, SKETCH)


def _look_similar(sketches: np.ndarray, i: np.ndarray, j: np.ndarray, least: int) -> np.ndarray:
    """Which pairs agree on at least ``least`` sketch values, a bounded number of pairs at a time."""
    out = np.zeros(len(i), bool)
    for start in range(0, len(i), 100_000):
        part = slice(start, start + 100_000)
        out[part] = (sketches[i[part]] == sketches[j[part]]).sum(1) >= least
    return out


def _sketch_links(placed: DataFrame, classes: DataFrame, least: int, block_sets: int) -> DataFrame:
    """Star-shaped links ``a``, ``b`` between sets of a bucket that look similar."""
    rows = _cells(placed, "bucket", "n", block_sets).select("node", "block", "other", "cell")
    tasks = 1 + rows.count() // TASK_SETS

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["cell", "node"], kind="stable")
        node, sketches, labels = rows["node"].to_numpy(), _sketch_matrix(rows["sketch"]), np.arange(len(rows))
        for i, j in _candidate_pairs(rows, lambda i, j: _look_similar(sketches, i, j, least)):
            labels = _joined(labels, i, j)
        linked = labels != np.arange(len(rows))
        return pd.DataFrame({"a": node[linked], "b": node[labels[linked]]})

    rows = rows.join(classes.select("node", "sketch"), "node").withColumn("task", F.pmod(F.xxhash64("cell"), F.lit(tasks)))
    return rows.groupBy("task").applyInPandas(compare, "a long, b long")


def _exact_links(units: DataFrame, tasks: int, least: int, similarity: float) -> DataFrame:
    """Links inside the cells of ``units`` (``node``, ``block``, ``other``, ``cell``, ``sketch``, ``shingles``, ``copies``).

    One row per set and cell: ``a``, the smallest set ``b`` that it reaches over
    links of this cell, and ``others``, the texts it is linked with directly.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["cell", "node"], kind="stable").reset_index(drop=True)
        node, copies, sketches = rows["node"].to_numpy(), rows["copies"].to_numpy(), _sketch_matrix(rows["sketch"])
        sizes = rows["shingles"].map(len).to_numpy() // 4
        # Shingles are numbered, so that a set can be looked up in a plain table.
        known, numbers = np.unique(np.frombuffer(b"".join(rows["shingles"]), np.uint32), return_inverse=True)
        sets, own = np.split(numbers.astype(np.int32), np.cumsum(sizes)[:-1]), np.zeros(len(known), bool)

        def near(i: np.ndarray, j: np.ndarray) -> np.ndarray:
            close = np.minimum(sizes[i], sizes[j]) >= similarity * np.maximum(sizes[i], sizes[j])
            close[close] = _look_similar(sketches, i[close], j[close], least)
            return close

        labels, others = np.arange(len(rows)), np.zeros(len(rows), np.int64)
        for left, right in _candidate_pairs(rows, near):
            order = np.argsort(left, kind="stable")
            left, right = left[order], right[order]
            linked = np.zeros(len(left), bool)
            for start, end in itertools.pairwise([*np.flatnonzero(np.diff(left, prepend=-1)), len(left)]):
                first, rest = left[start], right[start:end]
                own[sets[first]] = True
                found = own[np.concatenate([sets[k] for k in rest])]
                own[sets[first]] = False
                shared = np.add.reduceat(found, np.append(0, np.cumsum(sizes[rest])[:-1]), dtype=np.int64)
                linked[start:end] = shared >= similarity * (sizes[first] + sizes[rest] - shared) - 1e-9
            left, right = left[linked], right[linked]
            np.add.at(others, left, copies[right])
            np.add.at(others, right, copies[left])
            labels = _joined(labels, left, right)
        some = others > 0
        return pd.DataFrame({"a": node[some], "b": node[labels[some]], "others": others[some]})

    spread = units.withColumn("task", F.pmod(F.xxhash64("cell"), F.lit(tasks)))
    return spread.groupBy("task").applyInPandas(compare, "a long, b long, others long")


def near_duplicate_texts(
    docs: DataFrame,
    similarity: float = MIN_SIMILARITY,
    width: int = SHINGLE_WORDS,
    recall: float = RECALL,
    block_sets: int = BLOCK_SETS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Classes of texts connected by a Jaccard similarity of at least ``similarity``.

    One row per input row: ``doc_id``, ``text_hash`` (``xxhash64`` of the text),
    ``class_id`` (smallest id of the class), ``n_links`` (other rows similar to
    this one) and ``kept`` (true for exactly one row of a class, the one with
    the smallest id). Words are lower-cased and split at blanks. Null, empty and
    blank texts have no shingles: they link with nothing and are kept. A null
    id never names a class unless all ids of the class are null.

    A pair at ``similarity`` is found with the given ``recall`` or better,
    closer pairs more surely. Groups of any size are compared in full.
    """
    texts = texts_of(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))
    rows = materialize(_sketches(texts, width).withColumn("row", F.monotonically_increasing_id()))
    grouped = rows.filter("size > 0").groupBy("high", "low").agg(
        F.count("*").alias("copies"), F.first("sketch").alias("sketch"), F.first("size").alias("size"), F.min("row").alias("node"),
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("lowest"),
    )
    classes = materialize(grouped)
    # A sketch of a pair at the threshold agrees on fewer values only once in about 10,000 pairs.
    least = max(1, math.floor(SKETCH * similarity - 3.8 * math.sqrt(SKETCH * similarity * (1 - similarity))))
    placed = _place(classes, _runs(similarity, recall), block_sets)
    found = connected_components(_sketch_links(placed, classes, least, block_sets))
    roots = found.select(F.col("component").alias("node"), "component").distinct()
    members = materialize(found.unionByName(roots).join(classes, "node"))

    # The whole shingle sets are made again, only for texts of candidate groups.
    wanted = members.select(F.col("lowest.doc_id").alias("wanted_id"))
    again = texts.join(wanted.distinct(), F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi")

    def make():
        shingler = Shingler(width)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = [shingler.shingles(t).tobytes() for t in batch["text"].to_pylist()]
            halves = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), "<i8").reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(sets, pa.binary())], ["high", "low", "shingles"])

        return apply

    sets = map_texts(again.select("text"), make, "high long, low long, shingles binary").dropDuplicates(["high", "low"])
    sizes = members.groupBy("component").agg(F.count("*").alias("members"))
    units = _cells(members.join(sizes, "component"), "component", "members", block_sets)
    total = units.agg(F.sum(F.col("size") * 4 + 400)).first()[0] or 0
    units = units.select("node", "block", "other", "cell", "high", "low", "sketch", "copies").join(sets, ["high", "low"]).drop("high", "low")
    links = materialize(_exact_links(units, 1 + total // TASK_BYTES, least, similarity))

    degrees = links.groupBy(F.col("a").alias("node")).agg(F.sum("others").alias("others"))
    summary = classes.select("high", "low", "node", "copies", "lowest").join(degrees, "node", "left").join(connected_components(links.select("a", "b")), "node", "left")
    summary = summary.withColumn("component", F.coalesce("component", "node"))
    first = summary.groupBy("component").agg(F.min("lowest").alias("first"))
    summary = summary.join(first, "component").select("high", "low", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "first")
    classed = rows.filter("size > 0").join(summary, ["high", "low"]).select(
        "doc_id", "text_hash", F.col("first.doc_id").alias("class_id"), "n_links", (F.col("row") == F.col("first.row")).alias("kept")
    )
    blank = rows.filter("size = 0").select("doc_id", "text_hash", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"), F.lit(True).alias("kept"))
    return classed.unionByName(blank)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of every class of near-duplicate texts, all columns kept."""
    kept = near_duplicate_texts(docs, id_col=id_col, text_col=text_col, **options).filter("kept")
    kept = kept.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("n_links").alias("_links"))
    named = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    key, text = (f"c{docs.columns.index(c)}" for c in (id_col, text_col))
    named = named.withColumn("_text_hash", F.xxhash64(F.coalesce(F.col(text), F.lit(""))))
    same = F.col(key).eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash"))
    # Rows that share both id and text are the same document; blank ones all stay.
    once = named.join(kept.distinct(), same, "left_semi")
    filled = once.filter(F.col(text).rlike(r"\S")).dropDuplicates([key, "_text_hash"])
    blank = once.filter(~F.coalesce(F.col(text).rlike(r"\S"), F.lit(False)))
    return filled.unionByName(blank).drop("_text_hash").toDF(*docs.columns)


def near_duplicate_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near-duplicate ``documents``."""
    return near_duplicate_texts(read_table(spark, data_dir, "documents"))
