"""Materializing a small intermediate result once.

When one aggregate feeds several branches of a plan (its keys, its bounds and
a join back to it), the optimizer rewrites each branch on its own, for
example pushing a ``distinct`` of group keys below the aggregate, and every
branch then re-reads the large input. Writing the aggregate once with a
reliable checkpoint (in the session's ``spark.checkpoint.dir``, on shared
storage) makes every branch read the small materialized result instead, and
cuts the lineage, so a lost executor does not recompute the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmetrics.sources.workspace import shared_root


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the checkpoint folder."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
