"""Drawing documents so that their words follow a target collection.

Every run of words falls into one of a fixed number of buckets. A bucket's gain
is the logarithm of how much more frequent it is in the target than in the
documents, and a document's weight is the sum over its runs: two array lookups
a word. A reproducible random term drawn from the document's id turns the
highest scores into a random draw in proportion to the weights.

The draw needs no sort of all documents. Counting jobs over the stored scores
bisect the score that the last drawn document has, then the id among those tied
at it. Only drawn rows are range-partitioned, to number them.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm.batches import map_texts, read_table, texts_of
from starmetrics.operators.materialize import materialize

#: Buckets that the runs of words are hashed into.
BUCKETS = 10_000
#: Words in the longest run.
RUN_WORDS = 1
#: Words from which a document can be drawn, and the percentage drawn of these.
MIN_WORDS, PERCENT = 20, 10
SEED = 2024
#: Runs whose buckets a task remembers before it starts afresh.
CACHE_RUNS = 1_000_000
#: Halvings of the range that one counting job decides.
HALVINGS = 4

# Digits, letters (A-Z lowered) and all bytes of other characters belong to words.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


class RunBuckets(dict):
    """The bucket of each run of words, remembered."""

    def __init__(self, buckets: int, run_words: int):
        self.buckets, self.run_words = buckets, run_words

    def __missing__(self, run: bytes) -> int:
        value = self[run] = zlib.crc32(run) % self.buckets
        return value

    def of(self, text: str) -> tuple[int, np.ndarray]:
        """Number of words in ``text`` and the buckets of all its runs."""
        if len(self) > CACHE_RUNS:
            self.clear()
        words = text.encode().translate(_WORD_BYTES).split()
        found = list(map(self.__getitem__, words))
        for n in range(2, self.run_words + 1):
            found += [self[b" ".join(words[k : k + n])] for k in range(len(words) - n + 1)]
        return len(words), np.array(found, np.int64)


def bucket_counts(texts: DataFrame, buckets: int, run_words: int) -> np.ndarray:
    """How many runs of all ``texts`` fall into each bucket."""

    def make():
        runs = RunBuckets(buckets, run_words)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts = np.zeros(buckets, np.int64)
            for text in batch["text"].to_pylist():
                counts += np.bincount(runs.of(text)[1], minlength=buckets)
            return pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(counts)), pa.array(counts[counts > 0])], ["bucket", "n"])

        return apply

    counts = np.zeros(buckets, np.int64)
    for row in map_texts(texts.select("text"), make, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the natural logarithm of each bucket's share in the target over that in the source, each raised by one."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def bisect(low: int, high: int, wanted: int, count_up_to: Callable[[list[int]], list[int]]) -> int:
    """The smallest value from ``low`` to ``high`` up to which at least ``wanted`` rows lie; ``high`` must be such."""
    while low < high:
        probes = sorted({low + (high - low) * k // 2**HALVINGS for k in range(1, 2**HALVINGS)} - {high})
        counts = count_up_to(probes)
        high = next((p for p, n in zip(probes, counts) if n >= wanted), high)
        low = max((p + 1 for p, n in zip(probes, counts) if n < wanted), default=low)
    return high


def _counter(rows: DataFrame, value: Column) -> Callable[[list[int]], list[int]]:
    """One job that counts the rows with a value up to each probe."""
    return lambda probes: list(rows.agg(*(F.count(F.when(value <= F.lit(p), 1)).alias(str(k)) for k, p in enumerate(probes))).first())


def rank_highest(scored: DataFrame, eligible: Column, wanted: int) -> DataFrame:
    """``scored`` with the ``rank`` of the ``wanted`` eligible rows (at least one, at most all) with the highest ``score``.

    Ties go to the smaller ``doc_id``, null ids last; other rows have no rank.
    ``scored`` must be stored, as it is counted again and again.
    """
    rows, below = scored.filter(eligible), -F.col("score")
    cut = -bisect(*rows.agg(F.min(below), F.max(below)).first(), wanted, _counter(rows, below))
    tied = rows.filter(F.col("score") == cut)
    missing = wanted - rows.filter(F.col("score") > cut).count()
    least, most, known = tied.agg(F.min("doc_id"), F.max("doc_id"), F.count("doc_id")).first()
    among_tied = F.lit(True) if missing > known else F.col("doc_id") <= bisect(least, most, missing, _counter(tied, F.col("doc_id")))
    drawn = F.coalesce(eligible & ((F.col("score") > cut) | (F.col("score") == cut) & among_tied), F.lit(False))

    # Partitions follow each other in rank, and so do the rows of each.
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    placed = scored.filter(drawn).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(placed.withColumn("place", F.monotonically_increasing_id()))
    part, row = F.shiftright("place", 33).cast("int"), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = {r["part"]: r["count"] for r in placed.groupBy(part.alias("part")).count().collect()}
    before = np.cumsum([0, *(sizes.get(k, 0) for k in range(max(sizes)))])
    # Rows alike in score and id are drawn together; the last of them may be too many.
    rank = F.lit(before)[part] + row + 1
    ranked = placed.withColumn("rank", F.when(rank <= wanted, rank)).drop("place")
    return ranked.unionByName(scored.filter(~drawn).withColumn("rank", F.lit(None).cast("long")))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, buckets: int = BUCKETS, run_words: int = RUN_WORDS,
    seed: int = SEED, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, those like ``target`` more often.

    Per input row: ``doc_id`` (a whole number), ``n_features`` (runs of up to
    ``run_words`` words), ``weight`` (summed gains in thousandths), ``score``
    (weight plus a random term that follows from ``seed`` and the id) and
    ``rank`` (1 for the highest score, ties to the smaller id; null if not
    drawn). A null text counts as empty. Rows with a null id have a random term
    of 0 and come last among ties; repeated rows are drawn one by one. Further
    columns are not carried.
    """
    texts = texts_of(docs, id_col, text_col)
    aims = texts_of(target, target_col, target_col)
    gains = bucket_gains(bucket_counts(texts, buckets, run_words), bucket_counts(aims, buckets, run_words))

    def make():
        runs = RunBuckets(buckets, run_words)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [(n, len(own), int(gains[own].sum())) for n, own in map(runs.of, batch["text"].to_pylist())]
            columns = np.array(found, np.int64).reshape(-1, 3).T
            return pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

        return apply

    kind = texts.schema["doc_id"].dataType.simpleString()
    weighed = map_texts(texts, make, f"doc_id {kind}, n_words long, n_features long, weight long")
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    chance = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(1 << 32))))
    scored = materialize(weighed.withColumn("score", F.col("weight") + F.coalesce(chance, F.lit(0))))
    long_enough = F.col("n_words") >= min_words
    wanted = percent * scored.filter(long_enough).count() // 100
    ranked = rank_highest(scored, long_enough, wanted) if wanted else scored.withColumn("rank", F.lit(None).cast("long"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def resample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the ``documents``, drawn to resemble the texts of ``benchmark``."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
