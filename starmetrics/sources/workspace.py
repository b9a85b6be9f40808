"""Where jobs put the tables they write.

Jobs that land, publish or checkpoint data write below the folder the cluster
names in ``spark.checkpoint.dir`` (shared storage visible to every executor).
Each run takes a fresh sub-folder, so reruns never write into a path they
read, and nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When the session names none, a folder below the table warehouse
    (``spark.sql.warehouse.dir``, shared storage on a cluster) is set as the
    checkpoint folder, so checkpoints and written tables never land in a
    machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_starmetrics_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def shared_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder ``<root>/starmetrics/<name>/<run id>``."""
    return f"{shared_root(spark)}/starmetrics/{name}/{uuid.uuid4().hex}"
