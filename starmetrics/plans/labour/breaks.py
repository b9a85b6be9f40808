"""Lasting jumps and falls in net jobs."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmetrics.functions.dates import month_start_of_index
from starmetrics.operators.changepoints import level_segments
from starmetrics.plans.labour.flows import monthly_series
from starmetrics.plans.labour.prepare import clean_movements_from

SECTOR_IN_STATE = ("state", "sector")


def net_jobs_breaks(clean: DataFrame, keys: Sequence[str] = SECTOR_IN_STATE) -> DataFrame:
    """The stretches of months in which each series of net jobs kept one level, and the change from the one before.

    A month without hires and separations counts 0. Movements are summed per
    month first; what a task sees at once is the months of one series.
    """
    series = monthly_series(clean, keys).select(*keys, "m", F.coalesce("net_jobs", F.lit(0)).alias("net_jobs"))
    named = [*keys, "m"]

    def segments(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("m", ignore_index=True)
        starts = level_segments(months["net_jobs"].tolist())
        rows = months.loc[starts, named].reset_index(drop=True)
        ends = [*starts[1:], len(months)]
        return rows.assign(last=[int(months["m"][e - 1]) for e in ends], level=[months["net_jobs"][a:e].mean() for a, e in zip(starts, ends)])

    types = ", ".join(f"{c} {series.schema[c].dataType.simpleString()}" for c in named)
    found = series.groupBy(*keys).applyInPandas(segments, f"{types}, last long, level double")
    before = F.lag("level").over(Window.partitionBy(*keys).orderBy("m"))
    return found.select(
        *keys,
        month_start_of_index("m").alias("first_month"),
        month_start_of_index("last").alias("last_month"),
        F.col("level").alias("mean_net_jobs"),
        (F.col("level") - before).alias("change"),
    )


def net_jobs_breaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``net_jobs_breaks`` over the movements of ``data_dir``."""
    return net_jobs_breaks(clean_movements_from(spark, data_dir))
