"""Net jobs per state and month, kept current while movements arrive.

Hires and separations are counted in the stream's own keyed state, which its
checkpoint keeps across restarts. After each batch the new totals of the states
and months that it touched are added to the result table under the batch's
number, and the newest total counts. A batch that is run again after a stop
brings the same totals again, so nothing is lost or doubled. There is no
watermark: a movement changes its month however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from starmetrics.plans.labour.flows import labour_flows
from starmetrics.plans.labour.prepare import clean_movements
from starmetrics.sources.sinks import read_if_any
from starmetrics.sources.workspace import shared_dir
from starmetrics.streaming.ingest import movements_stream, stream_source

FIGURES = ["hires", "separations", "net_jobs"]
RESULT_SCHEMA = StructType([
    StructField("state", StringType()), StructField("month_start", DateType()),
    *(StructField(name, LongType()) for name in (*FIGURES, "batch")),
])


def start_live_flows(
    spark: SparkSession,
    source_dir: str,
    target: str,
    checkpoint_path: str,
    file_glob: str | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int = 1000,
) -> StreamingQuery:
    """Keep the net jobs at ``target`` current with the movement files of ``source_dir``.

    ``available_now`` takes in all files present and stops; otherwise the query
    looks for new ones every ``processing_time``.
    """
    totals = labour_flows(clean_movements(movements_stream(spark, source_dir, file_glob, max_files_per_trigger)))

    def add(changed: DataFrame, batch: int) -> None:
        # States x months are few, and a single file becomes visible as a whole.
        # Only the totals meet in one task; each part of the state keeps its own.
        changed.withColumn("batch", F.lit(batch).cast("long")).repartition(1).write.mode("append").parquet(target)

    stream = totals.select("state", "month_start", *FIGURES).writeStream.outputMode("update").foreachBatch(add)
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime=processing_time)
    return stream.option("checkpointLocation", checkpoint_path).start()


def read_live_flows(spark: SparkSession, target: str) -> DataFrame:
    """The current hires, separations and net jobs per state and month; can be read while the stream runs."""
    newest = read_if_any(spark, target, RESULT_SCHEMA).groupBy("state", "month_start").agg(F.max_by(F.struct(*FIGURES), "batch").alias("now"))
    return newest.select("state", "month_start", "now.*")


def live_net_jobs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the movements of ``data_dir`` until caught up and read the figures."""
    base = shared_dir(spark, "live_net_jobs")
    source, glob = stream_source(spark, data_dir)
    start_live_flows(spark, source, f"{base}/figures", f"{base}/checkpoint", file_glob=glob).awaitTermination()
    return read_live_flows(spark, f"{base}/figures")
