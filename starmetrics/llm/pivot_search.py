"""Nearest neighbours by largest inner product, through a permutation index.

A vector is represented by its nearest pivots in order of nearness. Inverted
files list for each pivot the vectors that have it among theirs and at which
place. Vectors that see the same pivots in much the same order are near each
other: a query's candidates are those with the smallest footrule distance (sum
of the differences in place over all pivots), which the lists of the query's own
pivots give without looking at any other vector. The candidates are ranked again
by their exact inner products.

Pivots tell directions apart, not lengths, so vectors are indexed by bands of
nearly equal length. Bands are dealt into shards of bounded size, each with
inverted files of its own, and every shard answers all queries, in blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmetrics.llm.batches import read_table
from starmetrics.llm.embedding_dedup import usable_vectors
from starmetrics.operators.materialize import materialize

#: Neighbours returned for each query.
NEIGHBOURS = 20
#: Pivots of the index, and how many of them represent a vector.
PIVOTS, PLACES = 1024, 64
#: Share of a shard's vectors that are ranked again for each query.
CANDIDATES = 0.2
#: Vectors in a shard and queries in a block, at most on average; a table is always dealt into some shards.
SHARD_ROWS, BLOCK_QUERIES, LEAST_SHARDS = 200_000, 50_000, 16
#: Bands for every doubling of the length.
BANDS = 4


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _directions(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors; scaled first, so that squares neither overflow nor vanish."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def choose_pivots(sample: np.ndarray, pivots: int) -> np.ndarray:
    """Directions of the first ``pivots`` sample vectors that are no near copies of each other."""
    chosen = np.empty((0, sample.shape[1]))
    for unit in _directions(sample):
        if len(chosen) < pivots and not (chosen @ unit > 0.9).any():
            chosen = np.vstack([chosen, unit])
    return chosen


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, places: int) -> np.ndarray:
    """Numbers of the ``places`` nearest pivots of every vector, nearest first."""
    nearness = _directions(vectors) @ pivots.T
    if places < len(pivots):
        some = np.argpartition(-nearness, places, axis=1)[:, :places]
    else:
        some = np.broadcast_to(np.arange(len(pivots)), nearness.shape)
    return np.take_along_axis(some, np.argsort(-np.take_along_axis(nearness, some, 1), axis=1, kind="stable"), 1)


class InvertedFiles:
    """For each pivot, the vectors that have it among their nearest, and at which place."""

    def __init__(self, orders: np.ndarray, pivots: int):
        self.vectors, self.places = orders.shape
        listed = np.argsort(orders, axis=None, kind="stable")
        self.rows, place = np.divmod(listed, self.places)
        self.credit = (self.places - place).astype(float)
        self.starts = np.searchsorted(orders.ravel()[listed], np.arange(pivots + 1))

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Footrule distance of every vector's pivots from ``order``; a pivot that is not listed counts as one place past the last."""
        lists = [slice(self.starts[p], self.starts[p + 1]) for p in order]
        rows = np.concatenate([self.rows[part] for part in lists])
        # Both vectors without a shared pivot are the full distance apart; sharing one saves twice the smaller credit.
        saved = np.concatenate([np.minimum(self.credit[part], self.places - place) for place, part in enumerate(lists)])
        return self.places * (self.places + 1) - 2 * np.bincount(rows, saved, self.vectors)


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, neighbours: int = NEIGHBOURS, candidates: float = CANDIDATES, least_shards: int = LEAST_SHARDS,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """The ``neighbours`` rows with the largest inner product for each query row, itself excluded.

    ``is_query`` is a condition on ``vec_id``. One row per query and neighbour:
    ``query_id``, ``rank`` (from 1, nearest first, ties to the smaller id),
    ``vec_id`` and ``score``, the inner product in double precision. Vectors that
    are null, empty, all zero or hold null or non-finite values take no part, nor
    do those with a null id or of another length than most. Of rows that share an
    id, the smallest vector counts. Further columns are not carried.
    """
    rows = usable_vectors(vectors, id_col, vector_col).filter("vector is not null")
    rows = rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    band = F.coalesce(F.round(F.log2(length) * BANDS).cast("int"), F.lit(0))
    rows = materialize(rows.withColumn("size", F.size("vector")).withColumn("band", band).withColumn("asked", is_query))
    kind = rows.schema["vec_id"].dataType.simpleString()
    # One row per size and band: the bands of all possible doubles are a few thousand.
    held = rows.groupBy("size", "band").agg(F.count("*").alias("n"), F.sum(F.col("asked").cast("long")).alias("queries")).collect()
    if not held:
        return rows.sparkSession.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    totals = {size: sum(r["n"] for r in held if r["size"] == size) for size in {r["size"] for r in held}}
    size = max(totals, key=lambda s: (totals[s], -s))
    held = sorted((r["band"], r["n"], r["queries"]) for r in held if r["size"] == size)
    rows = rows.filter(F.col("size") == size)
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(4 * PIVOTS).select("vector").toArrow()
    pivots = choose_pivots(_matrix(sample["vector"]), PIVOTS)
    places = min(PLACES, len(pivots))

    shard_rows = min(SHARD_ROWS, -(-totals[size] // least_shards))
    blocks = 1 + sum(q for *_, q in held) // BLOCK_QUERIES
    first, shards = {}, 0
    for band, n, _ in held:
        first[band] = (shards, -(-n // shard_rows))
        shards += first[band][1]
    layout = F.create_map(*(F.lit(x) for band, (start, _) in first.items() for x in (band, start)))
    widths = F.create_map(*(F.lit(x) for band, (_, width) in first.items() for x in (band, width)))
    # Both sides of the search are grouped by ``int`` numbers; a key of another type would never meet.
    shard = (layout[F.col("band")] + F.pmod(F.xxhash64("vec_id"), widths[F.col("band")])).cast("int")
    block = F.pmod(F.hash("vec_id"), F.lit(blocks))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    indexed = rows.select("vec_id", "vector", shard.alias("shard"), every(blocks).alias("block"))
    asked = rows.filter("asked").select("vec_id", "vector", every(shards).alias("shard"), block.alias("block"))

    def search(own: pa.Table, queries: pa.Table) -> pa.Table:
        ids, values = own["vec_id"].to_numpy(), _matrix(own["vector"]) if len(own) else np.zeros((0, size))
        found: list[tuple] = []
        if len(own) and len(queries):
            index = InvertedFiles(nearest_pivots(values, pivots, places), len(pivots))
            wanted = min(len(ids), neighbours + 1 + int(candidates * len(ids)))
            for batch in queries.to_batches(max_chunksize=4096):
                asking = _matrix(batch["vector"])
                for query, vector, order in zip(batch["vec_id"].to_numpy(zero_copy_only=False), asking, nearest_pivots(asking, pivots, places)):
                    distance = index.footrule(order)
                    # All vectors as near as the last candidate are ranked again, however many there are.
                    near = np.flatnonzero(distance <= np.partition(distance, wanted - 1)[wanted - 1])
                    near = near[ids[near] != query]
                    score = (values[near] * vector).sum(1)
                    best = np.lexsort((ids[near], -score))[:neighbours]
                    found.append((np.full(len(best), query), ids[near[best]], score[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [ids[:0], ids[:0], np.zeros(0)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    cells = indexed.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
    merged = cells.applyInArrow(search, f"query_id {kind}, vec_id {kind}, score double")
    nearest = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return merged.withColumn("rank", nearest).filter(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth of the ``embeddings`` among all of them."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
