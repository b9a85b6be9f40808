"""Near-duplicate embeddings through balanced binary codes.

A rotation learned by iterative quantisation turns each vector into bits that
similar vectors mostly share. Short runs of the bits are the keys of several
Hamming tables; every code is entered under its own key and under all keys one
bit away, so two codes meet wherever they differ by at most two bits in one of
the tables. Pairs that meet are ranked again with the original vectors.

The length of the keys follows the number of vectors, which keeps the buckets
small, and the number of tables follows from the length and the recall wanted.
Equal vectors are one entry, and a bucket that is still large is compared in
blocks spread over tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm.batches import map_texts, own_column, read_table
from starmetrics.llm.components import connected_components, pairs_within
from starmetrics.operators.materialize import materialize

#: Cosine from which two vectors are linked.
MIN_COSINE = 0.9
#: Share of the links at exactly that cosine that the tables should find; closer pairs are found more surely.
RECALL = 0.99
#: Vectors from which the rotation is learned, at most.
SAMPLE_ROWS = 10_000
#: Entries of one key that are compared in one task.
BLOCK_ENTRIES = 4096
#: Entries that a task holds, on average.
TASK_ENTRIES = 400_000


def learn_rotation(unit: np.ndarray, bits: int, seed: int, steps: int = 30) -> np.ndarray:
    """Projection (dimensions x ``bits``) whose signs are balanced and lose little: iterative quantisation."""
    values, vectors = np.linalg.eigh(np.cov(unit.T, bias=True) if len(unit) > 1 else np.eye(unit.shape[1]))
    main = vectors[:, np.argsort(-values)[:bits]]
    reduced = unit @ main
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits)))[0]
    for _ in range(steps):
        left, _, right = np.linalg.svd(np.where(reduced @ rotation >= 0, 1.0, -1.0).T @ reduced)
        rotation = (left @ right).T
    return main @ rotation


@dataclass
class HammingTables:
    """Projection of vectors onto the keys of all tables."""

    mean: np.ndarray
    projection: np.ndarray
    key_bits: int
    tables: int
    most_differing: int

    @classmethod
    def learn(cls, unit: np.ndarray, count: int, cosine: float = MIN_COSINE, recall: float = RECALL) -> HammingTables:
        """Tables for ``count`` vectors, from a sample of unit vectors."""
        key_bits = min(30, max(8, round(math.log2(max(count, 2)))))
        differ = math.acos(cosine) / math.pi
        meet = sum(math.comb(key_bits, d) * differ**d * (1 - differ) ** (key_bits - d) for d in range(3))
        tables = max(1, math.ceil(math.log(1 - recall) / math.log(1 - meet)))
        mean, rotations = unit.mean(0), []
        while sum(r.shape[1] for r in rotations) < tables * key_bits:
            rotations.append(learn_rotation(unit - mean, min(unit.shape[1], 128), len(rotations)))
        # A pair at the threshold differs in more bits than this far less often than it fails to meet.
        bits = tables * key_bits
        most = math.floor(bits * differ + 4.5 * math.sqrt(bits * differ * (1 - differ)))
        return cls(mean, np.hstack(rotations)[:, :bits], key_bits, tables, most)

    def keys(self, unit: np.ndarray) -> np.ndarray:
        """One key a table for each unit vector."""
        signs = ((unit - self.mean) @ self.projection >= 0).reshape(len(unit), self.tables, self.key_bits)
        return signs @ (1 << np.arange(self.key_bits))


def _meeting_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Of the keys under which both codes are entered, the one with the lowest differing bit off."""
    lowest = (a ^ b) & -(a ^ b)
    flipped = a ^ lowest
    one_bit = (a ^ b) == lowest
    # Codes one bit apart share both keys; codes two bits apart share the two keys between them.
    return np.where(one_bit, a & ~lowest, np.where(a & lowest, flipped, b ^ lowest))


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id``, ``vector`` (array of double, null if it cannot be compared)."""
    vector = own_column(vectors, vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fine = finite & F.exists(vector, lambda x: x != 0) & own_column(vectors, id_col).isNotNull()
    return vectors.select(own_column(vectors, id_col).alias("vec_id"), F.when(fine, vector).alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors of a list column; scaled first, so that squares neither overflow nor vanish."""
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _entries(unique: DataFrame, model: HammingTables) -> DataFrame:
    """``vec_id`` and ``keys`` under every table and key, own and one bit away."""
    flips = np.append(0, 1 << np.arange(model.key_bits))

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            keys = model.keys(_matrix(batch["vector"])) if batch.num_rows else np.zeros((0, model.tables), np.int64)
            spread = (keys[:, :, None] ^ flips).reshape(len(keys), -1)
            copies = spread.shape[1]
            rows = np.repeat(np.arange(len(keys)), copies)
            own = pa.FixedSizeListArray.from_arrays(pa.array(keys[rows].astype(np.int32).ravel()), model.tables).cast(pa.list_(pa.int32()))
            table = np.tile(np.repeat(np.arange(model.tables), len(flips)), len(keys))
            return pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(rows)), pa.array(table * (1 << 32) + spread.ravel()), own], ["vec_id", "key", "keys"]
            )

        return apply

    kind = unique.schema["vec_id"].dataType.simpleString()
    return map_texts(unique.select("vec_id", "vector"), make, f"vec_id {kind}, key long, keys array<int>")


def _candidates(entries: DataFrame, model: HammingTables, tasks: int) -> DataFrame:
    """Pairs ``a``, ``b`` of ids that meet in some bucket, each pair once."""
    # Large buckets are cut into blocks; every pair of blocks is a bucket of its own.
    large = entries.groupBy("key").count().filter(F.col("count") > BLOCK_ENTRIES)
    large = large.select("key", F.ceil(F.col("count") / BLOCK_ENTRIES).cast("int").alias("blocks"))
    placed = entries.join(large, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.least("block", other) * F.col("blocks") + F.greatest("block", other))
    placed = placed.withColumn("cell", F.explode(cells)).withColumn("task", F.pmod(F.xxhash64("key", "cell"), F.lit(tasks)))

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["key", "cell", "vec_id"], kind="stable")
        key, cell, block = rows["key"].to_numpy(), rows["cell"].to_numpy(), rows["block"].to_numpy()
        bucket = np.cumsum(np.append(0, (key[1:] != key[:-1]) | (cell[1:] != cell[:-1])))
        codes = np.stack(rows["keys"].to_numpy()).astype(np.int64)
        table, plain, mixed = key >> 32, key & 0xFFFFFFFF, cell // rows["blocks"].to_numpy() != cell % rows["blocks"].to_numpy()
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for i, j in pairs_within(bucket):
            a, b = codes[i, table[i]], codes[j, table[i]]
            owned = (_meeting_key(a, b) == plain[i]) & (~mixed[i] | (block[i] != block[j]))
            i, j = i[owned], j[owned]
            differing = np.bitwise_count(codes[i] ^ codes[j])
            # An earlier table in which the codes also meet has this pair already.
            first = ((differing <= 2).argmax(1) == table[i]) & (differing.sum(1, dtype=np.int64) <= model.most_differing)
            found.append((i[first], j[first]))
        ids = rows["vec_id"].to_numpy()
        left, right = (np.concatenate([f[k] for f in found]) if found else np.zeros(0, int) for k in (0, 1))
        return pd.DataFrame({"a": ids[left], "b": ids[right]})

    kind = entries.schema["vec_id"].dataType.simpleString()
    return placed.groupBy("task").applyInPandas(meet, f"a {kind}, b {kind}")


def _cosines(pairs: DataFrame, unique: DataFrame) -> DataFrame:
    """``pairs`` with the ``cosine`` of their original vectors."""
    side = lambda name: unique.select(F.col("vec_id").alias(name), F.col("vector").alias(f"vector_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cosine = np.einsum("ij,ij->i", _matrix(batch["vector_a"]), _matrix(batch["vector_b"]))
                yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(cosine)], ["a", "b", "cosine"])

    kind = unique.schema["vec_id"].dataType.simpleString()
    return both.select("a", "b", "vector_a", "vector_b").mapInArrow(compare, f"a {kind}, b {kind}, cosine double")


def near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, recall: float = RECALL, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Links between vectors of at least ``min_cosine``, one row per input row.

    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (smallest id reachable over links, the own one included) and ``kept``
    (``vec_id = component_id``). Equal vectors are always linked; other pairs
    are found with the given recall or better, and none below the threshold.
    Vectors that are null, empty, all zero or hold null or non-finite values
    link with nothing, nor do those with a null id or of another length than
    most. Further columns are not carried.
    """
    rows = materialize(usable_vectors(vectors, id_col, vector_col))
    length = rows.filter("vector is not null").groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    comparable = rows.filter(F.size("vector") == (length["n"] if length else 0))
    unique = materialize(comparable.groupBy("vector").agg(F.min("vec_id").alias("lowest"), F.count("*").alias("copies")))
    # Two vectors can share an id by mistake; they are told apart by number.
    unique = materialize(unique.withColumn("vec_id", F.monotonically_increasing_id()))
    count = unique.count()
    plain = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if count:
        sample = unique.orderBy(F.xxhash64("vector")).limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
        values = np.stack(sample.to_numpy())
        values = values / np.abs(values).max(1, keepdims=True)
        model = HammingTables.learn(values / np.linalg.norm(values, axis=1, keepdims=True), count, min_cosine, recall)
        tasks = 1 + count * model.tables * (model.key_bits + 1) // TASK_ENTRIES
        pairs = _candidates(_entries(unique, model), model, tasks)
        links = materialize(_cosines(pairs, unique).filter(F.col("cosine") >= min_cosine).select("a", "b"))
        copies = unique.select(F.col("vec_id").alias("b"), "copies")
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        degrees = both.join(copies, "b").groupBy(F.col("a").alias("vec_id")).agg(F.sum("copies").alias("others"))
        members = connected_components(links).withColumnRenamed("node", "vec_id")
        summary = unique.join(degrees, "vec_id", "left").join(members, "vec_id", "left")
        summary = summary.withColumn("component", F.coalesce("component", "vec_id"))
        lowest = summary.groupBy("component").agg(F.min("lowest").alias("component_id"))
        summary = summary.join(lowest, "component").select("vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id")
        linked = comparable.join(summary, "vector").select("vec_id", "n_links", "component_id")
        alone = rows.filter(F.col("vector").isNull() | (F.size("vector") != length["n"]))
        plain = linked.unionByName(alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
    return plain.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors among all ``embeddings``, whatever their labels."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
