"""Session settings for running the jobs at scale.

The jobs rely on adaptive query execution: shuffle partitions are coalesced
to the advisory size after each stage, a skewed join partition is split, and
a join side measured below the broadcast threshold at run time is broadcast.
The values below size partitions for executors with a few GiB per core; the
shuffle partition count is an upper bound that adaptive execution coalesces
down, so it is set from the largest expected shuffle (input bytes / 128 MiB).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
    # Remove checkpointed intermediates once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int = 4000) -> SparkSession.Builder:
    """Apply ``RECOMMENDED_CONF`` and the shuffle partition bound to ``builder``."""
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
