"""Continuous ingestion of movement files into the clean labour fact.

New raw files in the landing folder are picked up by a file stream source,
cleaned with the same stateless projection as the batch load, and appended
to a Parquet file sink. The checkpoint records which files each micro-batch
read and the sink's log records which batches committed, so after a stop the
query resumes where it left off: every row lands exactly once. There is no
watermark and no aggregation state, so a row is never dropped for arriving
late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmetrics.plans.labour.prepare import CLEAN_COLUMNS, clean_movements
from starmetrics.sources.schemas import MOVEMENTS
from starmetrics.sources.tables import table_path
from starmetrics.sources.workspace import shared_dir


def movements_stream(
    spark: SparkSession, source_dir: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw movements arriving as Parquet files in ``source_dir``.

    Files count as new however old they are: by default the source would skip,
    without an error, those dated a week before the newest one.
    """
    r = spark.readStream.schema(MOVEMENTS).option("maxFileAge", "36500d")
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source_dir)


def start_ingest(
    spark: SparkSession,
    source_dir: str,
    sink_path: str,
    checkpoint_path: str,
    file_glob: str | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int = 1000,
) -> StreamingQuery:
    """Start the append-only ingest query.

    ``available_now`` processes everything present and stops (for scheduled
    runs); otherwise the query keeps polling every ``processing_time``. A
    backlog is taken in batches of ``max_files_per_trigger`` files.
    """
    clean = clean_movements(movements_stream(spark, source_dir, file_glob, max_files_per_trigger))
    w = clean.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_path)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start(sink_path)


def read_ingested(spark: SparkSession, sink_path: str) -> DataFrame:
    """The committed rows of the sink (the sink log hides partial batches)."""
    like = clean_movements(spark.createDataFrame([], MOVEMENTS))
    return spark.read.schema(like.schema).parquet(sink_path).select(*CLEAN_COLUMNS)


def stream_source(spark: SparkSession, data_dir: str, table: str = "movements") -> tuple[str, str | None]:
    """Folder and file-name filter to stream a table of ``data_dir`` from.

    A table stored as a folder of part files is streamed from that folder; a
    table stored as a single file is streamed from ``data_dir`` filtered to
    its file name (the file source watches folders, not files).
    """
    path = table_path(data_dir, table)
    name = path.rstrip("/").rsplit("/", 1)[-1]
    files = spark.read.schema(MOVEMENTS).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        return data_dir, name
    return path, None


def movements_stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the movements table of ``data_dir`` as a stream until caught up."""
    base = shared_dir(spark, "movements_stream")
    source, glob = stream_source(spark, data_dir)
    q = start_ingest(spark, source, f"{base}/sink", f"{base}/checkpoint", file_glob=glob)
    q.awaitTermination()
    return read_ingested(spark, f"{base}/sink")
