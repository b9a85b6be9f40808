"""Exact duplicates against an immutable snapshot and inside a new batch.

The digests of a finished snapshot are held in static binary-fuse filters, one
per digest bucket, of about nine bits a digest. New digests are screened
against the filter of their bucket: most are proven new without touching the
snapshot; the others join its exact bucket. Copies inside the new batch are
grouped on their own first, so a text that comes a million times is screened once.

Before that, the bytes of all texts that share a digest are compared. Texts that
differ nevertheless are told apart by their bytes from there on.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm.batches import own_column, read_table
from starmetrics.operators.materialize import materialize

#: What makes two texts equal: digest, length and, only where texts of one digest differ, their bytes.
EQUAL = ["text_sha256", "n_bytes", "told_apart"]
#: Distinct digests that share a filter, on average.
BUCKET_DIGESTS = 250_000
#: Rows of 64 bits in which repeated digests are marked.
MARK_WORDS = 1 << 19


def mix64(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit keys (the finalizer of MurmurHash3)."""
    h = keys + np.uint64(seed * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        h = (h ^ (h >> np.uint64(33))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


@dataclass(frozen=True)
class FuseFilter:
    """A static membership filter: never misses a member, passes about 1 in 256 others."""

    seed: int
    segment: int
    starts: int
    prints: np.ndarray

    @staticmethod
    def _slots(h: np.ndarray, segment: int, starts: int) -> np.ndarray:
        """Three slots a key, in three neighbouring segments."""
        first = ((h >> np.uint64(32)) * np.uint64(starts)) >> np.uint64(32)
        mask, length = np.uint64(segment - 1), np.uint64(segment)
        second = (first + length) ^ ((h >> np.uint64(18)) & mask)
        third = (first + length + length) ^ (h & mask)
        return np.stack([first, second, third]).astype(np.int64)

    @staticmethod
    def _print(h: np.ndarray) -> np.ndarray:
        return (h ^ (h >> np.uint64(32))).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Filter of distinct 64-bit ``keys``."""
        n = len(keys)
        # Segment length and spare room that let three-way fuse graphs peel (Graf and Lemire, 2022).
        segment = 1 << min(18, int(np.log(max(n, 2)) / np.log(3.33) + 2.25))
        room = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2)))
        starts = segment * max(1, -(-int(n * room) // segment) - 2)
        size = starts + 2 * segment
        for seed in range(1, 1000):
            h = mix64(keys, seed)
            slots = cls._slots(h, segment, starts)
            order = cls._peel(slots, size)
            if order is not None:
                prints = np.zeros(size, np.uint8)
                for rows, own in reversed(order):
                    prints[own] = cls._print(h[rows]) ^ np.bitwise_xor.reduce(prints[slots[:, rows]])
                return cls(seed, segment, starts, prints)
        raise ValueError("no filter found; are the keys distinct?")

    @staticmethod
    def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
        """Rounds of keys that are alone in a slot, with that slot; None if some keys never are."""
        n = slots.shape[1]
        count = np.bincount(slots.ravel(), minlength=size)
        total = np.bincount(slots.ravel(), np.tile(np.arange(n, dtype=float), 3), minlength=size).astype(np.int64)
        rounds, left, look = [], n, np.arange(size)
        while left:
            alone = look[count[look] == 1]
            if not len(alone):
                return None
            rows, at = np.unique(total[alone], return_index=True)
            rounds.append((rows, alone[at]))
            freed = slots[:, rows]
            np.subtract.at(count, freed, 1)
            np.subtract.at(total, freed, np.broadcast_to(rows, freed.shape))
            look, left = np.unique(freed), left - len(rows)
        return rounds

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        h = mix64(keys, self.seed)
        found = np.bitwise_xor.reduce(self.prints[self._slots(h, self.segment, self.starts)])
        return found == self._print(h)


def _digest_key(digest: Column) -> Column:
    """The first 60 bits of a hexadecimal digest as a number."""
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def build_filters(groups: DataFrame) -> DataFrame:
    """One filter per ``bucket`` over the distinct digests of a snapshot (columns ``bucket``, ``key``)."""

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        f = FuseFilter.build(np.unique(rows["key"].to_numpy()).astype(np.uint64))
        return pd.DataFrame({"bucket": [key[0]], "seed": [f.seed], "segment": [f.segment], "starts": [f.starts], "prints": [f.prints.tobytes()]})

    schema = "bucket long, seed int, segment int, starts long, prints binary"
    return groups.select("bucket", "key").groupBy("bucket").applyInPandas(build, schema)


def screen(groups: DataFrame, filters: DataFrame) -> DataFrame:
    """``groups`` plus ``maybe_known``: false where the snapshot surely lacks the digest."""

    def check(rows: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if not len(own):
            return rows.assign(maybe_known=False)
        f = own.iloc[0]
        held = FuseFilter(int(f["seed"]), int(f["segment"]), int(f["starts"]), np.frombuffer(f["prints"], np.uint8))
        return rows.assign(maybe_known=held.may_contain(rows["key"].to_numpy().astype(np.uint64)))

    keys = groups.select("bucket", "key", *EQUAL)
    flagged = keys.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(
        check, "bucket long, key long, text_sha256 string, n_bytes long, told_apart binary, maybe_known boolean"
    )
    return groups.join(flagged.select(*EQUAL, "maybe_known"), EQUAL)


def differing_texts(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """Pairs of ``text_sha256`` and ``n_bytes`` that stand for more than one text; ``repeated`` are those of several rows.

    A table of marked bits, at most ``MARK_WORDS`` rows however many pairs are
    repeated, tells every task which texts to send. Each sends equal ones once.
    """
    pair, key = ["text_sha256", "n_bytes"], _digest_key(F.col("text_sha256"))
    place = [F.pmod(key, F.lit(MARK_WORDS)).alias("word"), F.pmod(F.floor(key / MARK_WORDS), F.lit(64)).cast("int").alias("bit")]
    marks = repeated.select(*place).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    sent = texts.select(*pair, "bytes", *place).join(F.broadcast(marks), "word").filter("getbit(bits, bit) = 1")
    distinct = sent.groupBy(*pair, "bytes").agg(F.lit(1).alias("one"))
    return distinct.groupBy(*pair).agg(F.count("one").alias("texts")).filter("texts > 1").select(*pair)


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicates(
    docs: DataFrame, in_snapshot: Column, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Groups of equal texts over a snapshot and a new batch.

    ``in_snapshot`` is a condition on ``doc_id`` telling the rows of the
    snapshot. One row per input row: ``doc_id``, ``keep_id`` (largest id of the
    group), ``group_size`` (rows), ``kept`` and ``text_sha256``. Exactly one row
    of a group is kept, also when the same id comes several times; a null id
    counts as smaller than any other. A null text equals an empty one.
    """
    text = F.coalesce(own_column(docs, text_col), F.lit("")).cast("binary")
    texts = docs.select(own_column(docs, id_col).alias("doc_id"), digest(text).alias("text_sha256"), F.length(text).cast("long").alias("n_bytes"), text.alias("bytes"))
    row = F.monotonically_increasing_id().alias("_row")
    rows = materialize(texts.select("doc_id", "text_sha256", "n_bytes", F.lit(b"").alias("told_apart"), row))
    pairs = rows.groupBy("text_sha256", "n_bytes").agg(F.count("*").alias("n")).filter("n > 1")
    differing = materialize(differing_texts(texts, pairs))
    if not differing.isEmpty():
        marked = texts.join(differing.withColumn("differs", F.lit(True)), ["text_sha256", "n_bytes"], "left")
        told_apart = F.when(F.col("differs"), F.col("bytes")).otherwise(F.lit(b"")).alias("told_apart")
        rows = materialize(marked.select("doc_id", "text_sha256", "n_bytes", told_apart, row))
    buckets = max(1, -(-rows.count() // BUCKET_DIGESTS))

    def grouped(part: DataFrame) -> DataFrame:
        groups = part.groupBy(*EQUAL).agg(F.max(F.struct("doc_id", "_row")).alias("last"), F.count("*").alias("size"))
        key = _digest_key(F.col("text_sha256"))
        return groups.withColumn("key", key).withColumn("bucket", F.pmod("key", F.lit(buckets)))

    known = F.coalesce(in_snapshot, F.lit(True))
    snapshot, batch = grouped(rows.filter(known)), grouped(rows.filter(~known))
    screened = materialize(screen(batch, build_filters(snapshot)))
    fields = [*EQUAL, "last", "size"]
    again = screened.filter("maybe_known").select(*EQUAL, F.col("last").alias("new_last"), F.col("size").alias("new_size"))
    merged = snapshot.join(again, EQUAL, "left").select(
        *EQUAL, F.greatest("last", F.coalesce("new_last", "last")).alias("last"), (F.col("size") + F.coalesce("new_size", F.lit(0))).alias("size")
    )
    unseen = screened.filter("maybe_known").join(snapshot.select(*EQUAL), EQUAL, "left_anti")
    groups = merged.unionByName(screened.filter("not maybe_known").select(*fields)).unionByName(unseen.select(*fields))
    return rows.join(groups, EQUAL).select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("_row") == F.col("last._row")).alias("kept"), "text_sha256",
    )


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal ``documents``; the lower half of the ids is taken as the finished snapshot, the rest as the new batch."""
    docs = read_table(spark, data_dir, "documents")
    middle = docs.select(F.percentile_approx("doc_id", 0.5)).first()[0]
    return exact_duplicates(docs, F.col("doc_id") <= F.lit(middle))
