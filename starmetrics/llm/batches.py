"""Running Python code over the texts of a table, one Arrow batch at a time.

Operators pick their id and text columns under fixed internal names first, so
further columns of the input, whatever their names, never reach the Python
code and never clash with the columns an operator adds.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text handed to Python code at once, so that batches of very long
#: documents stay small in memory.
SLICE_BYTES = 8 << 20

_TWO_BLANKS = re.compile(r"\s\s")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def own_column(df: DataFrame, name: str) -> Column:
    """The column called exactly ``name``, also beside others that differ only in case."""
    return df[df.columns.index(name)]


def texts_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns ``doc_id`` and ``text`` alone; a null text becomes an empty one."""
    return docs.select(
        own_column(docs, id_col).alias("doc_id"),
        F.coalesce(own_column(docs, text_col), F.lit("")).alias("text"),
    )


def slices(batches: Iterator[pa.RecordBatch], size: int | None = None) -> Iterator[pa.RecordBatch]:
    """The batches cut so that a slice holds about ``size`` bytes of data, ``SLICE_BYTES`` unless given."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * (size or SLICE_BYTES) / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_texts(
    texts: DataFrame,
    make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply a function of record batches to every slice of ``texts``.

    ``make`` runs once per task and returns the function, so that what it sets
    up (vocabularies, caches) is shared by all batches of the task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for part in slices(batches):
            yield apply(part)

    return texts.mapInArrow(run, schema)


def spaced_chunks(text: str) -> list[str]:
    """``text`` cut at single spaces that stand between non-blank characters.

    Each chunk but the first stands for itself with one space before it. The
    split patterns of byte-level tokenizers attach such a space to what
    follows, so a tokenizer never joins anything across these cuts.
    """
    if _TWO_BLANKS.search(text):
        return _LONE_SPACE.split(text)
    return text.split(" ")
