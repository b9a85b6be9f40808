"""Labour figures side by side for several kinds of groups, and how they are revised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmetrics.functions.dates import month_start_of_index
from starmetrics.functions.nulls import growth
from starmetrics.operators.breakdown import long_levels
from starmetrics.operators.timeseries import on_spine, prev
from starmetrics.plans.labour.flows import dated, flow_measures
from starmetrics.plans.labour.prepare import (
    HIRE,
    SEPARATION,
    clean_movements,
    clean_movements_from,
    first_of_month,
    period_parts,
)
from starmetrics.sources.tables import read_table

GROUP = ["level", "group_name"]
LEVELS = {"sector": "sector", "macro_sector": "macro_sector", "region": "region", "education": "education_group"}


def labour_comparisons(clean: DataFrame, sectors: DataFrame) -> DataFrame:
    """Monthly flows, pay and yearly change of net jobs per sector, macro sector, region and education group.

    The movements are summed once at the finest grouping; sectors without a
    lookup row form the NULL macro sector.
    """
    kind, paid = F.col("movement_type"), F.when(F.col("salary") > 0, F.col("salary"))
    finest = dated(clean).groupBy("sector", "region", "education_group", "m").agg(
        F.count_if(kind == HIRE).alias("hires"),
        F.count_if(kind == SEPARATION).alias("separations"),
        F.sum(paid).alias("pay"),
        F.count(paid).alias("paid"),
    )
    named = finest.join(sectors.select("sector", "macro_sector"), "sector", "left")
    added = ["hires", "separations", "pay", "paid"]
    monthly = long_levels(named, LEVELS, ["m", *added]).groupBy(*GROUP, "m").agg(*[F.sum(c).alias(c) for c in added])
    counts = [F.nullif(F.col(c), F.lit(0)).alias(c) for c in ("hires", "separations")]
    mean_salary = F.try_divide(F.col("pay").cast("double"), F.col("paid").cast("double")).alias("mean_salary")
    series = monthly.select(*GROUP, "m", *counts, mean_salary).select("*", *flow_measures())
    s = on_spine(series, GROUP)
    year_ago = prev("net_jobs", GROUP, 12)
    return s.select(
        *GROUP,
        month_start_of_index("m").alias("month_start"),
        "hires",
        "separations",
        "net_jobs",
        "turnover",
        "mean_salary",
        (F.coalesce("net_jobs", F.lit(0)) - year_ago).alias("net_yoy"),
        growth("net_jobs", year_ago).alias("net_yoy_pct"),
    )


def net_jobs_revisions(raw: DataFrame) -> DataFrame:
    """Net jobs per state and month as known after each delivery that declared some of its movements.

    ``revision`` is the change since the first of these deliveries. Movements
    without a valid month or declaration month are left out.
    """
    clean = clean_movements(raw, keep=("declared_period",)).filter("period_date is not null")
    declared = first_of_month(*period_parts(F.col("declared_period")))
    keys = ["state", F.col("period_date").alias("month_start"), declared.alias("declared_month")]
    kind = F.col("movement_type")
    added = clean.filter(declared.isNotNull()).groupBy(*keys).agg(
        F.count_if(kind == HIRE).alias("hires"), F.count_if(kind == SEPARATION).alias("separations")
    )
    added = added.withColumn("net_added", F.col("hires") - F.col("separations"))
    so_far = Window.partitionBy("state", "month_start").orderBy("declared_month")
    published = F.sum("net_added").over(so_far)
    return added.select("*", published.alias("net_published"), (published - F.first("net_added").over(so_far)).alias("revision"))


def labour_comparisons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``labour_comparisons`` over the raw tables of ``data_dir``."""
    return labour_comparisons(clean_movements_from(spark, data_dir), read_table(spark, data_dir, "sectors"))


def net_jobs_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``net_jobs_revisions`` over the raw movements of ``data_dir``."""
    return net_jobs_revisions(read_table(spark, data_dir, "movements"))
