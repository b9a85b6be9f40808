"""Labour reports: top lists, breakdowns, pay statistics and seasonality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmetrics.functions.nulls import count_or_null
from starmetrics.operators.breakdown import grouping_sets_breakdown
from starmetrics.operators.percentiles import exact_percentiles
from starmetrics.operators.ranking import top_k
from starmetrics.plans.labour.prepare import HIRE, SEPARATION, clean_movements_from
from starmetrics.sources.tables import read_table

# Years shown as columns of the hires matrix.
MATRIX_YEARS = [2022, 2023, 2024]
SECTOR_YEAR = ("sector", "year")


def _type():
    return F.col("movement_type")


def _positive_salary():
    return F.when(F.col("salary") > 0, F.col("salary"))


def net_count():
    """Hires minus separations of a group (0 when neither occurs)."""
    return (F.count_if(_type() == HIRE) - F.count_if(_type() == SEPARATION)).alias("net_jobs")


def top_sectors(clean: DataFrame, sectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sectors with the highest net jobs, with their names."""
    net = clean.filter(F.col("sector").isNotNull()).groupBy("sector").agg(net_count())
    t = top_k(net, k, [F.col("net_jobs").desc(), F.col("sector").asc()])
    names = sectors.select("sector", "sector_name")
    j = t.join(names, "sector", "left")
    return j.select(F.col("position").cast("int"), "sector", "sector_name", "net_jobs").orderBy("position")


def top_cities(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (state, city) pairs with the highest net jobs."""
    net = clean.filter(F.col("city").isNotNull()).groupBy("state", "city").agg(net_count())
    t = top_k(net, k, [F.col("net_jobs").desc(), F.col("state").asc_nulls_first(), F.col("city").asc()])
    return t.select(F.col("position").cast("int"), "state", "city", "net_jobs")


def net_jobs_breakdown(clean: DataFrame) -> DataFrame:
    """Net jobs by sector, by state, by education group and in total, in one result."""
    finest = clean.groupBy("sector", "state", "education_group").agg(net_count())
    out = grouping_sets_breakdown(
        finest,
        [("sector", ["sector"]), ("state", ["state"]), ("education", ["education_group"]), ("total", [])],
        [F.sum("net_jobs").alias("net_jobs")],
    )
    return out.select("level", "sector", "state", "education_group", "net_jobs")


def salary_histogram(clean: DataFrame) -> DataFrame:
    """Count and share of movements per salary band."""
    c = clean.groupBy("salary_band").agg(F.count(F.lit(1)).alias("rows"))
    return c.select("salary_band", "rows", (F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("share"))


def salary_by_education(clean: DataFrame) -> DataFrame:
    """Rows and mean positive pay per education group."""
    return clean.groupBy("education_group").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(_positive_salary()).cast("double").alias("mean_salary")
    )


def sector_hires_vs_salary(clean: DataFrame, sectors: DataFrame) -> DataFrame:
    """Hires and mean positive pay per sector, with the sector name."""
    agg = clean.groupBy("sector").agg(
        count_or_null(_type() == HIRE).alias("hires"), F.avg(_positive_salary()).cast("double").alias("mean_salary")
    )
    names = sectors.select("sector", "sector_name")
    j = agg.join(names, agg["sector"] == names["sector"], "left")
    return j.select(agg["sector"], names["sector_name"], agg["hires"], agg["mean_salary"])


def hires_month_by_year(clean: DataFrame, years=MATRIX_YEARS) -> DataFrame:
    """Hires with calendar months as rows and the given years as columns."""
    d = clean.filter(F.col("period_date").isNotNull() & F.col("year").isin(*years) & (_type() == HIRE))
    p = d.groupBy("month").pivot("year", list(years)).agg(F.count(F.lit(1)))
    months = clean.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month"))
    j = months.join(p, "month", "left")
    return j.select(
        "month", *[F.nullif(F.col(str(y)), F.lit(0)).cast("long").alias(f"hires_{y}") for y in years]
    ).orderBy("month")


def seasonal_profile(clean: DataFrame) -> DataFrame:
    """Mean monthly hires per calendar month against the mean of all monthly means."""
    d = clean.filter(F.col("period_date").isNotNull())
    monthly = d.groupBy("year", "month").agg(F.count_if(_type() == HIRE).alias("hires")).filter(F.col("hires") > 0)
    per_month = monthly.groupBy("month").agg(F.avg("hires").alias("mean_hires"))
    return per_month.select(
        "month", "mean_hires", (F.col("mean_hires") / F.avg("mean_hires").over(Window.partitionBy())).alias("index")
    )


def sector_yoy(clean: DataFrame) -> DataFrame:
    """Yearly net jobs per sector against the sector's previous year."""
    d = clean.filter(F.col("period_date").isNotNull())
    yearly = d.groupBy("sector", "year").agg(net_count())
    w = Window.partitionBy("sector").orderBy("year").rangeBetween(-1, -1)
    prior = F.max("net_jobs").over(w)
    change = (F.col("net_jobs") - prior).alias("change")
    return yearly.select("sector", "year", "net_jobs", prior.alias("prior_net"), change)


def salary_stats(clean: DataFrame, by: Sequence[str] = SECTOR_YEAR) -> DataFrame:
    """Mean, exact median and exact 90th percentile of positive pay per ``by``.

    Dated movements of every type count. Groups without a positive salary
    keep a row with NULL statistics.
    """
    by = list(by)
    d = clean.filter(F.col("period_date").isNotNull()).select(*by, _positive_salary().alias("pay"))
    pct = exact_percentiles(
        d,
        "pay",
        {"median_salary": "0.5", "p90_salary": "0.9"},
        by=by,
        mean_col="mean_salary",
        keep_empty_groups=True,
    )
    return pct.select(
        *by,
        "mean_salary",
        F.col("median_salary").cast("double").alias("median_salary"),
        F.col("p90_salary").cast("double").alias("p90_salary"),
    )


def approx_salary_percentiles(
    clean: DataFrame, by: Sequence[str] = SECTOR_YEAR, accuracy: int = 1_000
) -> DataFrame:
    """Sketch-based median and 90th percentile of positive pay per ``by``.

    ``percentile_approx`` keeps a fixed-size summary per group and merges
    partial summaries, so memory does not grow with the group; the rank error
    is at most ``n / accuracy`` (0.1 % of the group by default). Both
    percentiles are read from one summary per group.
    """
    d = clean.filter(F.col("period_date").isNotNull()).select(*by, _positive_salary().cast("double").alias("pay"))
    agg = d.groupBy(*by).agg(
        F.count("pay").alias("positive_count"),
        F.percentile_approx("pay", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select(
        *by,
        "positive_count",
        F.col("q")[0].alias("median_salary"),
        F.col("q")[1].alias("p90_salary"),
    )


def education_premium(clean: DataFrame, by: Sequence[str] = ("state",)) -> DataFrame:
    """Mean positive pay of tertiary over below-primary education per ``by``."""
    g = F.col("education_group")
    agg = clean.groupBy(*by).agg(
        F.avg(F.when(g == "tertiary", _positive_salary())).cast("double").alias("tertiary_mean"),
        F.avg(F.when(g == "below_primary", _positive_salary())).cast("double").alias("below_primary_mean"),
    )
    return agg.select(
        *by,
        "tertiary_mean",
        "below_primary_mean",
        F.round(F.try_divide(F.col("tertiary_mean"), F.col("below_primary_mean")), 2).alias("premium"),
    )


# Jobs over a data folder --------------------------------------------------


def _job(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(clean_movements_from(spark, data_dir))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = f"{fn.__name__} over the movements of ``data_dir``."
    return job


def top_sectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``top_sectors`` over the raw tables of ``data_dir``."""
    return top_sectors(clean_movements_from(spark, data_dir), read_table(spark, data_dir, "sectors"))


def sector_hires_vs_salary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``sector_hires_vs_salary`` over the raw tables of ``data_dir``."""
    return sector_hires_vs_salary(clean_movements_from(spark, data_dir), read_table(spark, data_dir, "sectors"))


top_cities_job = _job(top_cities)
net_jobs_breakdown_job = _job(net_jobs_breakdown)
salary_histogram_job = _job(salary_histogram)
salary_by_education_job = _job(salary_by_education)
hires_month_by_year_job = _job(hires_month_by_year)
seasonal_profile_job = _job(seasonal_profile)
sector_yoy_job = _job(sector_yoy)
salary_stats_job = _job(salary_stats)
approx_salary_percentiles_job = _job(approx_salary_percentiles)
education_premium_job = _job(education_premium)
