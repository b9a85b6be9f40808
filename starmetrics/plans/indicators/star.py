"""The indicator star: merged observations, calendar, catalog, fact and view.

Observations arrive from a loader and may be revised: the same (entity,
code, date) comes again with a later load time. The current series keeps,
per key, the row of the latest load. That reduction is an aggregation with a
partial step, so replays and batches in any order give the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmetrics.functions.captions import PT_MONTH_ABBR
from starmetrics.functions.dates import month_index
from starmetrics.sources.tables import read_table

KEY = ["entity", "code", "obs_date"]
FACT_START = dt.date(2019, 1, 1)
FACT_END = dt.date(2026, 12, 31)
# Months between consecutive observations, by catalog periodicity.
PERIOD_LAG = {"monthly": 1, "quarterly": 3}

# Portuguese month names, January to December.
PT_MONTH_NAMES = [
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
]

# Traffic-light bounds (inclusive upper bounds for green, yellow, orange).
TRAFFIC_LIGHT_BOUNDS = {"IPCA": (0.30, 0.60, 1.00), "DESEMPREGO": (7, 10, 13)}


def latest_observations(obs: DataFrame) -> DataFrame:
    """One row per (entity, code, obs_date): the value of the latest load.

    The winner is the maximum of ``struct(loaded_at, value)``, so a NULL
    value of the latest load still wins, and rows equal in key and load time
    (exact repeats) collapse.
    """
    latest = obs.groupBy(*KEY).agg(F.max(F.struct("loaded_at", "value")).alias("l"))
    return latest.select(*KEY, F.col("l.value").alias("value"), F.col("l.loaded_at").alias("loaded_at"))


def calendar_dim(spark: SparkSession, start: dt.date = FACT_START, end: dt.date = FACT_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` with its calendar attributes."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    d = F.col("date")
    q, y, m = F.quarter(d), F.year(d), F.month(d)
    half = F.when(m <= 6, F.lit(1)).otherwise(F.lit(2))
    weekday = F.weekday(d) + 1
    return days.select(
        (y * 10000 + m * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        "date",
        y.alias("year"),
        m.alias("month"),
        F.element_at(F.array(*[F.lit(n) for n in PT_MONTH_NAMES]), m).alias("month_name"),
        F.element_at(F.array(*[F.lit(n) for n in PT_MONTH_ABBR]), m).alias("month_abbr"),
        q.alias("quarter"),
        half.alias("half"),
        F.concat(F.lit("T"), q.cast("string")).alias("quarter_label"),
        F.concat(F.lit("S"), half.cast("string")).alias("half_label"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.concat(y.cast("string"), F.lit(" T"), q.cast("string")).alias("year_quarter"),
        weekday.cast("int").alias("weekday"),
        (weekday >= 6).alias("is_weekend"),
    )


def date_key(d: Column) -> Column:
    """The ``yyyyMMdd`` integer key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def fact_rows(merged: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fact rows with their code, date and periodicity still attached."""
    cat = catalog.select("indicator_key", "code", "periodicity")
    f = merged.join(cat, "code", "inner").withColumn("m", month_index("obs_date"))
    w = Window.partitionBy("entity", "code").orderBy("m")
    prev = None
    for periodicity, lag in PERIOD_LAG.items():
        value_then = F.max("value").over(w.rangeBetween(-lag, -lag))
        cond = F.col("periodicity") == periodicity
        prev = F.when(cond, value_then) if prev is None else prev.when(cond, value_then)
    f = f.withColumn("previous_value", prev)
    f = f.filter(F.col("obs_date").between(F.lit(FACT_START), F.lit(FACT_END)))
    return f.select(
        "entity",
        "code",
        "obs_date",
        date_key(F.col("obs_date")).alias("date_key"),
        "indicator_key",
        "value",
        "previous_value",
        (F.col("value") - F.col("previous_value")).alias("change_pp"),
        "loaded_at",
    )


FACT_COLUMNS = ["entity", "date_key", "indicator_key", "value", "previous_value", "change_pp", "loaded_at"]


def indicator_fact(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Surrogate-keyed fact with the previous period's value and the change."""
    return fact_rows(latest_observations(obs), catalog).select(*FACT_COLUMNS)


def traffic_light(code: Column, value: Column) -> Column:
    """green / yellow / orange / red for the banded codes; NULL value is red."""
    expr = None
    for c, (g, y, o) in TRAFFIC_LIGHT_BOUNDS.items():
        band = (
            F.when(value.isNull(), F.lit("red"))
            .when(value <= g, F.lit("green"))
            .when(value <= y, F.lit("yellow"))
            .when(value <= o, F.lit("orange"))
            .otherwise(F.lit("red"))
        )
        expr = F.when(code == c, band) if expr is None else expr.when(code == c, band)
    return expr


def indicator_view(fact: DataFrame, calendar: DataFrame, catalog: DataFrame) -> DataFrame:
    """The fact joined to calendar and catalog attributes, with a traffic light."""
    cal = calendar.select("date_key", "date", "year", "month", "month_name", "quarter", "year_month", "year_quarter")
    cat = catalog.select(
        "indicator_key",
        F.col("code").alias("indicator"),
        F.col("name").alias("indicator_name"),
        "category",
        "unit",
        "source",
    )
    j = fact.join(cal, "date_key", "inner").join(cat, "indicator_key", "inner")
    return j.select(
        "entity",
        "date",
        "year",
        "month",
        "month_name",
        "quarter",
        "year_month",
        "year_quarter",
        "indicator",
        "indicator_name",
        "category",
        "unit",
        "source",
        "value",
        "previous_value",
        "change_pp",
        traffic_light(F.col("indicator"), F.col("value")).alias("traffic_light"),
    )


def fact_slice(
    fact: DataFrame,
    calendar: DataFrame,
    catalog: DataFrame,
    years: tuple[int, int] = (2022, 2024),
    category: str = "inflation",
) -> DataFrame:
    """Fact rows restricted by calendar years and indicator category.

    Semi joins: a fact row passes at most once whatever the dimensions hold.
    """
    days = calendar.filter(F.col("year").between(*years)).select("date_key")
    inds = catalog.filter(F.col("category") == category).select("indicator_key")
    kept = fact.join(days, "date_key", "left_semi").join(inds, "indicator_key", "left_semi")
    return kept.select(*fact.columns)


# Codes shown side by side in the monthly pivot, with their column names.
PIVOT_CODES = {"IPCA": "ipca_monthly_pct", "SELIC": "selic_pct_year", "CAMBIO_USD": "usd_rate"}


def indicator_pivot(rows: DataFrame, years: tuple[int, int] = (2022, 2024)) -> DataFrame:
    """Per year-month: largest inflation, policy rate and exchange rate, in order."""
    r = rows.filter(F.year("obs_date").between(*years)).withColumn("year_month", F.date_format("obs_date", "yyyy-MM"))
    p = r.groupBy("year_month").pivot("code", list(PIVOT_CODES)).agg(F.max("value"))
    for code in PIVOT_CODES:
        if code not in p.columns:
            p = p.withColumn(code, F.lit(None).cast("decimal(12,4)"))
    return p.select("year_month", *[F.col(c).alias(n) for c, n in PIVOT_CODES.items()]).orderBy("year_month")


def inflation_status_of(value: Column) -> Column:
    """Inflation status band of a monthly value (inclusive upper bounds)."""
    return (
        F.when(value.isNull(), F.lit("no_data"))
        .when(value <= 0.3, F.lit("controlled"))
        .when(value <= 0.6, F.lit("watch"))
        .when(value <= 1.0, F.lit("high"))
        .otherwise(F.lit("critical"))
    )


def latest_indicator_snapshot(view: DataFrame) -> DataFrame:
    """Per entity and indicator: the latest row with a value, and its status."""
    v = view.filter(F.col("value").isNotNull())
    last = v.groupBy("entity", "indicator").agg(
        F.max_by(F.struct("date", "value", "change_pp", "traffic_light"), F.col("date")).alias("l")
    )
    return last.select(
        "entity",
        "indicator",
        F.col("l.date").alias("date"),
        F.col("l.value").alias("value"),
        F.col("l.change_pp").alias("change_pp"),
        F.col("l.traffic_light").alias("traffic_light"),
        F.when(F.col("indicator") == "IPCA", inflation_status_of(F.col("l.value"))).alias("status"),
    )


def latest_data_date(obs: DataFrame) -> DataFrame:
    """Per entity: latest observation date of any code, and as ``dd/MM/yyyy``."""
    agg = obs.groupBy("entity").agg(F.max("obs_date").alias("latest_date"))
    return agg.select("entity", "latest_date", F.date_format("latest_date", "dd/MM/yyyy").alias("latest_label"))


# Jobs over a data folder --------------------------------------------------


def _obs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "indicator_obs"), read_table(spark, data_dir, "indicator_catalog")


def indicator_fact_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``indicator_fact_rows`` over the raw tables of ``data_dir``."""
    obs, cat = _obs(spark, data_dir)
    return fact_rows(latest_observations(obs), cat)


def indicator_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``indicator_view`` over the raw tables of ``data_dir``."""
    obs, cat = _obs(spark, data_dir)
    return indicator_view(indicator_fact(obs, cat), calendar_dim(spark), cat)


def fact_slice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``fact_slice`` over the raw tables of ``data_dir``."""
    obs, cat = _obs(spark, data_dir)
    return fact_slice(indicator_fact(obs, cat), calendar_dim(spark), cat)


def indicator_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``indicator_pivot`` over the raw tables of ``data_dir``."""
    return indicator_pivot(indicator_fact_rows_job(spark, data_dir))


def latest_indicator_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``latest_indicator_snapshot`` over the raw tables of ``data_dir``."""
    return latest_indicator_snapshot(indicator_view_job(spark, data_dir))


def latest_data_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``latest_data_date`` over the raw tables of ``data_dir``."""
    return latest_data_date(read_table(spark, data_dir, "indicator_obs"))
