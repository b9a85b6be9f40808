"""Monthly labour flows and their comparisons over time, for any grouping.

Flows are aggregated once per (keys, month) from the clean fact, with partial
aggregation before the shuffle, so a key holding a large share of all rows
adds only one partial row per task. Every comparison (prior month, prior
year, year to date, trailing means, seasonal means, ranks, shares) then runs
over that small aggregate. ``keys`` defaults to the state; any columns of the
clean fact (region, sector, education group, ...) work the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmetrics.functions.captions import format_decimal, month_year_label
from starmetrics.functions.dates import month_index, month_start_of_index
from starmetrics.functions.nulls import blank_add, blank_sub, count_or_null, growth
from starmetrics.operators.ranking import dense_rank_desc, share_of_total
from starmetrics.operators.timeseries import on_spine, prev, trailing, year_to_date
from starmetrics.plans.labour.prepare import HIRE, SEPARATION, clean_movements_from

STATE = ("state",)
# Bounds of the net-jobs status bands.
NET_STATUS_STRONG_GROWTH = 200_000
NET_STATUS_MILD_DECLINE = -100_000


def _type():
    return F.col("movement_type")


def flow_aggs():
    """Hires and separations (NULL when none) of a group of movements."""
    return [count_or_null(_type() == HIRE).alias("hires"), count_or_null(_type() == SEPARATION).alias("separations")]


def flow_measures(hires: str = "hires", separations: str = "separations"):
    """Net jobs, mean stock and turnover from hire and separation counts.

    A NULL count is 0 in the net and the stock (NULL only if both are NULL);
    turnover is NULL without separations and rounded half up to 2 places.
    """
    mean_stock = (blank_add(hires, separations) / 2.0).alias("mean_stock")
    turnover = F.round(F.try_divide(F.col(separations) * 100.0, blank_add(hires, separations) / 2.0), 2)
    return [
        blank_sub(hires, separations).cast("long").alias("net_jobs"),
        mean_stock,
        F.when(F.col(separations).isNotNull(), turnover).alias("turnover"),
    ]


def dated(clean: DataFrame) -> DataFrame:
    """Movements with a valid period, with the month index ``m``."""
    return clean.filter(F.col("period_date").isNotNull()).withColumn("m", month_index("period_date"))


def flows(clean: DataFrame, by: Sequence[str]) -> DataFrame:
    """Hires, separations, net jobs, mean stock and turnover per ``by``."""
    agg = clean.groupBy(*by).agg(*flow_aggs())
    return agg.select(*by, "hires", "separations", *flow_measures())


def labour_flows(clean: DataFrame, keys: Sequence[str] = STATE) -> DataFrame:
    """Flows per key and month (dated movements only)."""
    f = flows(dated(clean), [*keys, "m"])
    return f.select(
        *keys,
        month_start_of_index("m").alias("month_start"),
        "hires",
        "separations",
        "net_jobs",
        "mean_stock",
        "turnover",
    )


def monthly_series(clean: DataFrame, keys: Sequence[str] = STATE) -> DataFrame:
    """Hires and net jobs per key on the spine of all dated months.

    Months without hires or separations for a key have NULL values; the
    spine runs from the first to the last dated month of the whole input.
    """
    f = flows(dated(clean), [*keys, "m"]).select(*keys, "m", "hires", "net_jobs")
    s = on_spine(f, list(keys))
    return s.withColumn("year", F.floor(F.col("m") / 12)).withColumn("cal_month", F.pmod(F.col("m"), F.lit(12)))


def net_jobs_changes(clean: DataFrame, keys: Sequence[str] = STATE) -> DataFrame:
    """Net jobs with change on the prior month, on a year earlier, and yearly growth."""
    s = monthly_series(clean, keys)
    p1, p12 = prev("net_jobs", keys, 1), prev("net_jobs", keys, 12)
    cur = F.coalesce(F.col("net_jobs"), F.lit(0))
    return s.select(
        *keys,
        month_start_of_index("m").alias("month_start"),
        "net_jobs",
        (cur - p1).alias("net_mom"),
        (cur - p12).alias("net_yoy"),
        growth("net_jobs", p12).alias("net_yoy_pct"),
    )


def net_jobs_ytd(clean: DataFrame, keys: Sequence[str] = STATE) -> DataFrame:
    """Running net jobs from January of each year."""
    s = monthly_series(clean, keys)
    return s.select(
        *keys,
        month_start_of_index("m").alias("month_start"),
        "net_jobs",
        year_to_date(F.sum("net_jobs"), keys, "year").cast("long").alias("net_ytd"),
    )


def flows_ma3(clean: DataFrame, keys: Sequence[str] = STATE) -> DataFrame:
    """Three-month means of hires and net jobs (months without flows skipped)."""
    s = monthly_series(clean, keys)
    return s.select(
        *keys,
        month_start_of_index("m").alias("month_start"),
        "hires",
        "net_jobs",
        trailing(F.avg("hires"), keys, 3).alias("hires_ma3"),
        trailing(F.avg("net_jobs"), keys, 3).alias("net_ma3"),
    )


def seasonal_index(clean: DataFrame, keys: Sequence[str] = STATE) -> DataFrame:
    """Hires over the mean hires of the same calendar month in all years.

    Computed as ``hires * n / sum`` in one division of exact integers, so a
    value that is exactly halfway (0.99375) rounds up as written, instead of
    landing just below it after dividing by a rounded mean.
    """
    s = monthly_series(clean, keys)
    same_month = Window.partitionBy(*keys, "cal_month")
    num = (F.col("hires") * F.count("hires").over(same_month)).cast("double")
    idx = F.round(F.try_divide(num, F.sum("hires").over(same_month).cast("double")), 4)
    return s.select(*keys, month_start_of_index("m").alias("month_start"), "hires", idx.alias("seasonal_index"))


def state_rank(clean: DataFrame, member: str = "state") -> DataFrame:
    """Dense rank of ``member`` values by net jobs within each month."""
    f = labour_flows(clean, [member])
    rank = dense_rank_desc("net_jobs", ["month_start"]).cast("int")
    return f.select(member, "month_start", "net_jobs", rank.alias("rank"))


def month_hires(clean: DataFrame, member: str = "sector") -> DataFrame:
    """Hires (NULL when none) per ``member`` value and month."""
    agg = dated(clean).groupBy(member, "m").agg(count_or_null(_type() == HIRE).alias("hires"))
    return agg.select(member, month_start_of_index("m").alias("month_start"), "hires")


def sector_rank(clean: DataFrame, member: str = "sector") -> DataFrame:
    """Dense rank of ``member`` values by hires within each month."""
    h = month_hires(clean, member)
    rank = dense_rank_desc("hires", ["month_start"]).cast("int")
    return h.select(member, "month_start", "hires", rank.alias("rank"))


def sector_hire_share(clean: DataFrame, member: str = "sector") -> DataFrame:
    """Each ``member`` value's share of the month's hires."""
    h = month_hires(clean, member)
    return h.select(member, "month_start", "hires", share_of_total("hires", ["month_start"]).alias("share"))


def state_net_share(clean: DataFrame, member: str = "state") -> DataFrame:
    """Each ``member`` value's share of the month's signed net jobs."""
    f = labour_flows(clean, [member])
    return f.select(member, "month_start", "net_jobs", share_of_total("net_jobs", ["month_start"]).alias("share"))


def net_jobs_status(clean: DataFrame, keys: Sequence[str] = STATE) -> DataFrame:
    """Status band of the monthly net jobs per key."""
    f = labour_flows(clean, keys)
    n = F.col("net_jobs")
    status = (
        F.when(n.isNull(), F.lit("no_data"))
        .when(n > NET_STATUS_STRONG_GROWTH, F.lit("strong_growth"))
        .when(n > 0, F.lit("moderate_growth"))
        .when(n == 0, F.lit("neutral"))
        .when(n > NET_STATUS_MILD_DECLINE, F.lit("mild_decline"))
        .otherwise(F.lit("strong_decline"))
    )
    return f.select(*keys, "month_start", "net_jobs", status.alias("status"))


def labour_kpis(clean: DataFrame, keys: Sequence[str] = STATE) -> DataFrame:
    """One KPI row per key over all dated months, with captions."""
    agg = dated(clean).groupBy(*keys).agg(
        *flow_aggs(), F.min("period_date").alias("first"), F.max("period_date").alias("last")
    )
    agg = agg.select(*keys, "hires", "separations", "first", "last", *flow_measures())
    n = F.col("net_jobs")
    net_label = F.when(n.isNull(), F.lit(None)).otherwise(
        F.concat(F.when(n >= 0, F.lit("+")).otherwise(F.lit("")), format_decimal(n, 0), F.lit(" empregos"))
    )
    period_label = F.concat(month_year_label(F.col("first")), F.lit(" a "), month_year_label(F.col("last")))
    return agg.select(
        *keys,
        "hires",
        "separations",
        "net_jobs",
        "turnover",
        net_label.alias("net_label"),
        period_label.alias("period_label"),
    )


# Jobs over a data folder --------------------------------------------------


def _job(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(clean_movements_from(spark, data_dir))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = f"{fn.__name__} over the movements of ``data_dir``."
    return job


labour_flows_job = _job(labour_flows)
net_jobs_changes_job = _job(net_jobs_changes)
net_jobs_ytd_job = _job(net_jobs_ytd)
flows_ma3_job = _job(flows_ma3)
seasonal_index_job = _job(seasonal_index)
state_rank_job = _job(state_rank)
sector_rank_job = _job(sector_rank)
sector_hire_share_job = _job(sector_hire_share)
state_net_share_job = _job(state_net_share)
net_jobs_status_job = _job(net_jobs_status)
labour_kpis_job = _job(labour_kpis)
