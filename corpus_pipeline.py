"""From raw documents to packed training sequences.

Each stage takes the documents that the one before has kept, applies its
decisions to them and hands on the rest, written as Parquet in the session's
shared folder. The last stage returns the packed pieces instead of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starmetrics.llm import jaccard_join, line_dedup, packing, personal_data, quality
from starmetrics.llm.batches import read_table
from starmetrics.sources.workspace import shared_dir


def reject_bad(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the filter learned from ``labels`` finds neither poor nor toxic."""
    return quality.keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a line that many of them share left only where it comes first."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def mask_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by placeholders."""
    return personal_data.mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all document pieces in the training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("quality classifier", reject_bad),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("PII", mask_private),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    folder = shared_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
