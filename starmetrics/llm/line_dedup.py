"""Removing lines that many documents share.

Every line becomes a 128-bit hash of its key (edges stripped, ASCII letters
lowered). The hashes are range-partitioned and sorted by document and position
inside each hash, and every task streams over its range: a hash found in
enough documents marks its lines. The range bounds run through document and
position too, so a line that a third of all documents hold is spread over many
tasks; only the first and last hash of a range can go on in a neighbouring
range, and those few are settled afterwards. What comes back is a compressed
bitmap of lines to keep for each document, not text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm.batches import map_texts, own_column, read_table, texts_of
from starmetrics.operators.materialize import materialize

#: Documents that must hold a line for it to be dropped.
MIN_DOCUMENTS = 10

_EDGES = b" \t\n\x0b\x0c\r"
_PLACE = ["doc_id", "text_hash", "line"]


def line_occurrences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every line with a non-empty key: ``high``, ``low`` (its hash), ``doc_id``, ``text_hash``, ``line``, ``n_lines``.

    A document is known by its id and a hash of its text, so documents that
    share an id by mistake stay apart.
    """

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            owner, line, total, digests = [], [], [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                keys = [part.strip(_EDGES).lower() for part in text.encode().split(b"\n")]
                filled = [i for i, key in enumerate(keys) if key]
                owner += [row] * len(filled)
                line += filled
                total += [len(keys)] * len(filled)
                digests += [xxhash.xxh3_128_digest(keys[i]) for i in filled]
            halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            rows = pa.array(owner, pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch["doc_id"].take(rows), batch["text_hash"].take(rows), pa.array(line, pa.int32()), pa.array(total, pa.int32())],
                ["high", "low", *_PLACE, "n_lines"],
            )

        return apply

    texts = texts_of(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return map_texts(texts, make, f"high long, low long, doc_id {kind}, text_hash long, line int, n_lines int")


def _mark_runs(frames: Iterator[pd.DataFrame], min_documents: int) -> Iterator[pd.DataFrame]:
    """Stream over a range sorted by hash and place; yields the lines of repeated hashes.

    ``sure`` tells lines of hashes that reach ``min_documents`` inside this
    range. Other hashes are dropped from the stream, but for the first and the
    last of the range, which may go on outside: their lines have ``edge``. A
    last hash that is sure already is announced by a copy of its first line,
    the ``marker``. ``lead`` tells the first line of a hash in this range.
    """
    held: list[pd.DataFrame] = []  # lines of the latest hash while it has too few documents
    latest, documents, last_doc, lead_row, is_first = None, 0, None, None, True
    for frame in frames:
        if not len(frame):
            continue
        high, low = frame["high"].to_numpy(), frame["low"].to_numpy()
        ids, texts = frame["doc_id"].to_numpy(dtype=object, na_value=None), frame["text_hash"].to_numpy()
        starts = np.flatnonzero(np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])))
        sizes = np.diff(np.append(starts, len(frame)))
        new_doc = np.append(True, (ids[1:] != ids[:-1]) | (texts[1:] != texts[:-1]))
        new_doc[starts] = True
        counts = np.add.reduceat(new_doc.astype(np.int64), starts)
        lead = np.zeros(len(frame), bool)
        lead[starts] = True
        if latest == (high[0], low[0]):
            lead[0] = False
            counts[0] += documents - (last_doc == (ids[0], texts[0]))
        elif latest is not None:
            if held and is_first:
                yield pd.concat(held).assign(sure=False, edge=True)
            held, is_first = [], False
        frame = frame.assign(lead=lead, marker=False)
        many = counts >= min_documents
        if many[0] and held:
            yield pd.concat(held).assign(sure=True, edge=is_first)
            held = []
        if many.any():
            edge = np.zeros(len(starts), bool)
            edge[0] = is_first
            rows = np.repeat(many, sizes)
            yield frame[rows].assign(sure=True, edge=np.repeat(edge, sizes)[rows])
        if not many[0]:
            held.append(frame[: sizes[0]])
        if len(starts) > 1:
            if held and is_first:
                yield pd.concat(held).assign(sure=False, edge=True)
            held, is_first = [] if many[-1] else [frame[starts[-1] :]], False
        if lead[starts[-1]]:
            lead_row = frame[starts[-1] : starts[-1] + 1]
        latest, documents, last_doc = (high[-1], low[-1]), int(counts[-1]), (ids[-1], texts[-1])
    if held:
        yield pd.concat(held).assign(sure=False, edge=True)
    elif lead_row is not None:
        yield lead_row.assign(sure=True, edge=True, marker=True)


def repeated_lines(occurrences: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False) -> DataFrame:
    """Lines to drop: ``doc_id``, ``text_hash``, ``line``, ``n_lines``.

    A line goes if at least ``min_documents`` documents hold its hash; with
    ``keep_first`` its first occurrence by document and position stays.
    """
    occurrences = materialize(occurrences)  # the range bounds are found by sampling it
    order = ["high", "low", *_PLACE]
    kind = occurrences.schema["doc_id"].dataType.simpleString()
    schema = f"high long, low long, doc_id {kind}, text_hash long, line int, n_lines int, lead boolean, marker boolean, sure boolean, edge boolean"
    marked = materialize(
        occurrences.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(lambda frames: _mark_runs(frames, min_documents), schema)
    )
    # At most two hashes a range lie at its edges, so this table is bounded by the number of ranges.
    shared = marked.filter("edge").groupBy("high", "low").agg(
        F.max("sure").alias("any_sure"),
        F.count_distinct(F.struct("doc_id", "text_hash")).alias("documents"),
        F.min(F.when(F.col("lead"), F.struct(*_PLACE))).alias("first_place"),
    )
    joined = marked.filter("not marker").join(F.broadcast(shared), ["high", "low"], "left")
    drop = F.col("sure") | F.col("any_sure") | (F.col("documents") >= min_documents)
    if keep_first:
        is_first = F.col("lead") & (~F.col("edge") | (F.struct(*_PLACE) == F.col("first_place")))
        drop = drop & ~is_first
    return joined.filter(drop).select(*_PLACE, "n_lines")


def keep_bitmaps(lines: DataFrame) -> DataFrame:
    """Compressed bitmap of the lines to keep per document that loses any: ``doc_id``, ``text_hash``, ``keep``."""

    def compress(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bitmaps = []
            for total, dropped in zip(frame["n_lines"], frame["dropped"]):
                keep = np.ones(total, bool)
                keep[dropped] = False
                bitmaps.append(zlib.compress(np.packbits(keep).tobytes()))
            yield frame[["doc_id", "text_hash"]].assign(keep=bitmaps)

    grouped = lines.groupBy("doc_id", "text_hash").agg(F.first("n_lines").alias("n_lines"), F.collect_set("line").alias("dropped"))
    kind = lines.schema["doc_id"].dataType.simpleString()
    return grouped.mapInPandas(compress, f"doc_id {kind}, text_hash long, keep binary")


def _kept_lines(text: str, keep: bytes | None) -> tuple[list[str], int]:
    """The lines that stay, and how many there were."""
    lines = text.split("\n")
    if keep is None:
        return lines, len(lines)
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines))
    return [lines[i] for i in np.flatnonzero(bits)], len(lines)


def _kept_text(text: pd.Series, keep: pd.Series) -> pd.Series:
    return pd.Series([None if t is None else "\n".join(_kept_lines(t, k)[0]) for t, k in zip(text, keep)])


def _kept_digest(text: pd.Series, keep: pd.Series) -> pd.DataFrame:
    rows = []
    for t, k in zip(text, keep):
        lines, total = _kept_lines(t or "", k)
        rows.append((total, total - len(lines), hashlib.sha256("\n".join(lines).encode()).hexdigest()))
    return pd.DataFrame(rows, columns=["n_lines", "n_dropped", "kept_sha256"])


def _with_bitmaps(docs: DataFrame, min_documents: int, keep_first: bool, id_col: str, text_col: str) -> DataFrame:
    """``docs`` under positional names ``c0``, ``c1``, … plus ``keep``, null where all lines stay."""
    bitmaps = keep_bitmaps(repeated_lines(line_occurrences(docs, id_col, text_col), min_documents, keep_first))
    named = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    key, text = (named[docs.columns.index(c)] for c in (id_col, text_col))
    same = key.eqNullSafe(bitmaps["doc_id"]) & (F.xxhash64(F.coalesce(text, F.lit(""))) == bitmaps["text_hash"])
    return named.join(bitmaps, same, "left").select(*named.columns, "keep")


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without the repeated lines; all rows and columns stay, a null text stays null."""
    joined = _with_bitmaps(docs, min_documents, keep_first, id_col, text_col)
    text = f"c{docs.columns.index(text_col)}"
    changed = joined.withColumn(text, F.when(F.col("keep").isNull(), F.col(text)).otherwise(F.pandas_udf(_kept_text, "string")(text, "keep")))
    return changed.drop("keep").toDF(*docs.columns)


def line_report(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``n_lines``, ``n_dropped`` and ``kept_sha256``, the digest of what stays.

    All lines of a repeated hash go. Texts are split at line feeds; a null or
    empty text is one empty line, and empty lines always stay. One row per
    input row; copies of a row count as one document.
    """
    joined = _with_bitmaps(docs, min_documents, False, id_col, text_col)
    key, text = (f"c{docs.columns.index(c)}" for c in (id_col, text_col))
    digest = F.pandas_udf(_kept_digest, "n_lines long, n_dropped long, kept_sha256 string")
    return joined.select(F.col(key).alias("doc_id"), digest(text, "keep").alias("r")).select("doc_id", "r.*")


def line_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines shared by many ``documents``."""
    return line_report(read_table(spark, data_dir, "documents"))
