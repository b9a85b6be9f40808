"""Indicator time series: changes, compounding, moving averages, KPIs.

Each measure reduces the merged observations to one value per entity and
month, places it on a month spine shared by all entities (so a missing month
is NULL and is never bridged by an older one), and evaluates window frames
over the month index partitioned by entity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.functions.captions import format_decimal, month_year_label
from starmetrics.functions.dates import month_index, month_start_of_index
from starmetrics.functions.nulls import blank_sub, single_value
from starmetrics.operators.materialize import materialize
from starmetrics.operators.stats import pearson
from starmetrics.operators.timeseries import (
    factor_to_pct,
    growth_factor,
    month_bounds,
    on_spine,
    prev,
    trailing,
    year_to_date,
)
from starmetrics.plans.indicators.star import latest_observations
from starmetrics.sources.tables import read_table

INFLATION, POLICY_RATE = "IPCA", "SELIC"
PRICE_INDEXES = ("IPCA", "IGPM")
UNEMPLOYMENT, GDP_GROWTH = "DESEMPREGO", "PIB_VARIACAO"
E = ["entity"]

# Inflation status bands (inclusive upper bounds) and their colour codes.
INFLATION_BANDS = [(0.3, "controlled"), (0.6, "watch"), (1.0, "high")]
INFLATION_COLOURS = {
    "no_data": "#CCCCCC",
    "controlled": "#22C55E",
    "watch": "#F59E0B",
    "high": "#F97316",
    "critical": "#EF4444",
}
# Unemployment status bands (inclusive upper bounds).
UNEMPLOYMENT_BANDS = [(7, "low"), (10, "moderate"), (13, "high")]


def code_series(merged: DataFrame, code: str) -> DataFrame:
    """(entity, m, value) of one code."""
    return merged.filter(F.col("code") == code).select("entity", month_index("obs_date").alias("m"), "value")


def inflation_monthly(merged: DataFrame, by: list[str] | tuple[str, ...] = ("entity", "year", "month")) -> DataFrame:
    """Monthly inflation of each group: the value when the group holds a
    single value (one month of one entity), NULL for wider groups."""
    s = merged.filter(F.col("code") == INFLATION).select(
        "entity", F.year("obs_date").alias("year"), F.month("obs_date").alias("month"), "value"
    )
    return s.groupBy(*by).agg(single_value("value").alias("ipca"))


def inflation_on_spine(merged: DataFrame) -> DataFrame:
    """Monthly inflation per entity on the spine of all inflation months."""
    s = code_series(merged, INFLATION).withColumnRenamed("value", "ipca")
    return on_spine(s, E).withColumn("year", F.floor(F.col("m") / 12))


def inflation_changes(merged: DataFrame) -> DataFrame:
    """Monthly inflation with its change in points on the prior month and a year earlier."""
    s = inflation_on_spine(merged)
    ipca = F.col("ipca")
    return s.select(
        "entity",
        month_start_of_index("m").alias("month_start"),
        "ipca",
        (ipca - prev("ipca", E, 1)).alias("mom_pp"),
        (ipca - prev("ipca", E, 12)).alias("yoy_pp"),
    )


def inflation_ytd(merged: DataFrame) -> DataFrame:
    """Inflation compounded from January through each month; missing months skipped."""
    s = inflation_on_spine(merged)
    return s.select(
        "entity",
        month_start_of_index("m").alias("month_start"),
        factor_to_pct(year_to_date(growth_factor(F.col("ipca")), E, "year")).alias("ipca_ytd"),
    )


def inflation_12m(merged: DataFrame) -> DataFrame:
    """Inflation compounded over the trailing twelve calendar months (partial windows allowed)."""
    s = inflation_on_spine(merged)
    return s.select(
        "entity",
        "m",
        month_start_of_index("m").alias("month_start"),
        factor_to_pct(trailing(growth_factor(F.col("ipca")), E, 12)).alias("ipca_12m"),
    )


def price_index_inflation(merged: DataFrame, codes: Sequence[str] = PRICE_INDEXES) -> DataFrame:
    """Each price index per entity and month: its rate, compounded over the year so far and over 12 months.

    All series cover the months from the first to the last value of any of
    the ``codes``; missing months are skipped when compounding.
    """
    keys = ["code", "entity"]
    s = merged.filter(F.col("code").isin(*codes)).select(*keys, month_index("obs_date").alias("m"), "value")
    s = on_spine(s, keys).withColumn("year", F.floor(F.col("m") / 12))
    factor = growth_factor(F.col("value"))
    return s.select(
        *keys,
        month_start_of_index("m").alias("month_start"),
        F.col("value").alias("rate"),
        factor_to_pct(year_to_date(factor, keys, "year")).alias("rate_ytd"),
        factor_to_pct(trailing(factor, keys, 12)).alias("rate_12m"),
    )


def price_index_measures(merged: DataFrame, codes: Sequence[str] = PRICE_INDEXES) -> DataFrame:
    """Value, changes, compounded rates and moving averages of each price index.

    Every index covers the months from its own first to its own last
    observation, for each entity that has any.
    """
    keys = ["entity", "code"]
    s = materialize(merged.filter(F.col("code").isin(*codes)).select(*keys, month_index("obs_date").alias("m"), "value"))
    bounds = s.groupBy("code").agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    months = s.select(*keys).distinct().join(bounds, "code").select(*keys, F.explode(F.sequence("lo", "hi")).alias("m"))
    s = months.join(s, [*keys, "m"], "left").withColumn("year", F.floor(F.col("m") / 12))
    value, factor = F.col("value"), growth_factor(F.col("value"))
    return s.select(
        *keys,
        month_start_of_index("m").alias("month_start"),
        "value",
        (value - prev("value", keys, 1)).alias("mom_pp"),
        (value - prev("value", keys, 12)).alias("yoy_pp"),
        factor_to_pct(year_to_date(factor, keys, "year")).alias("rate_ytd"),
        factor_to_pct(trailing(factor, keys, 12)).alias("rate_12m"),
        trailing(F.avg(value.cast("double")), keys, 3).alias("ma3"),
        trailing(F.avg(value.cast("double")), keys, 12).alias("ma12"),
    )


def inflation_moving_averages(merged: DataFrame) -> DataFrame:
    """Three- and twelve-month means of the monthly inflation values present."""
    s = inflation_on_spine(merged)
    return s.select(
        "entity",
        "m",
        month_start_of_index("m").alias("month_start"),
        "ipca",
        trailing(F.avg(F.col("ipca").cast("double")), E, 3).alias("ipca_ma3"),
        trailing(F.avg(F.col("ipca").cast("double")), E, 12).alias("ipca_ma12"),
    )


def inflation_status(merged: DataFrame) -> DataFrame:
    """Monthly inflation status band and its colour code."""
    c = inflation_changes(merged)
    ipca = F.col("ipca")
    status = F.when(ipca.isNull(), F.lit("no_data"))
    for bound, label in INFLATION_BANDS:
        status = status.when(ipca <= bound, F.lit(label))
    status = status.otherwise(F.lit("critical"))
    colour = F.element_at(F.create_map(*[F.lit(x) for kv in INFLATION_COLOURS.items() for x in kv]), F.col("status"))
    return c.select("entity", "month_start", "ipca", status.alias("status")).withColumn("colour", colour)


def real_rate(merged: DataFrame) -> DataFrame:
    """Policy rate deflated by 12-month inflation (Fisher equation), 2 places."""
    i12 = inflation_12m(merged)
    selic = code_series(merged, POLICY_RATE).withColumnRenamed("value", "selic")
    j = i12.join(selic, ["entity", "m"], "left")
    real = (
        (F.lit(1.0) + F.col("selic").cast("double") / 100.0) / (F.lit(1.0) + F.col("ipca_12m") / 100.0) - 1.0
    ) * 100.0
    return j.select("entity", "month_start", "selic", "ipca_12m", F.round(real, 2).alias("real_rate"))


def recent_months(merged: DataFrame, months: int = 24, rate_months: int = 12) -> DataFrame:
    """The last ``months`` spine months of inflation and its 3-month mean,
    with the policy rate in the last ``rate_months``. Averages are computed
    before the restriction, so the first rows still see older months."""
    ma = inflation_moving_averages(merged)
    hi = month_bounds(ma).select(F.col("hi"))
    selic = code_series(merged, POLICY_RATE).withColumnRenamed("value", "selic")
    j = ma.crossJoin(F.broadcast(hi)).filter(F.col("m") > F.col("hi") - months)
    j = j.join(selic, ["entity", "m"], "left")
    return j.select(
        "entity",
        "month_start",
        "ipca",
        "ipca_ma3",
        F.when(F.col("m") > F.col("hi") - rate_months, F.col("selic")).alias("selic"),
    )


def policy_rate(merged: DataFrame) -> DataFrame:
    """Per entity and year: latest non-NULL policy rate and the highest."""
    s = merged.filter(F.col("code") == POLICY_RATE)
    v = F.col("value")
    agg = s.groupBy("entity", F.year("obs_date").alias("year")).agg(
        F.max_by(v, F.when(v.isNotNull(), F.col("obs_date"))).alias("policy_rate"),
        F.max(v).alias("policy_rate_max"),
    )
    return agg


def yearly_activity(merged: DataFrame) -> DataFrame:
    """Mean unemployment rate and mean quarterly GDP growth per entity and year."""
    s = merged.filter(F.col("code").isin(UNEMPLOYMENT, GDP_GROWTH))
    code, v = F.col("code"), F.col("value")
    return s.groupBy("entity", F.year("obs_date").alias("year")).agg(
        F.avg(F.when(code == UNEMPLOYMENT, v).cast("double")).alias("unemployment_rate"),
        F.avg(F.when(code == GDP_GROWTH, v).cast("double")).alias("gdp_growth"),
    )


def unemployment_status(merged: DataFrame) -> DataFrame:
    """Unemployment status band per entity and year."""
    y = yearly_activity(merged)
    r = F.col("unemployment_rate")
    status = F.when(r.isNull(), F.lit("no_data"))
    for bound, label in UNEMPLOYMENT_BANDS:
        status = status.when(r <= bound, F.lit(label))
    return y.select("entity", "year", "unemployment_rate", status.otherwise(F.lit("very_high")).alias("status"))


def quarterly_series(merged: DataFrame) -> DataFrame:
    """Unemployment and GDP growth per entity and month index."""
    s = merged.filter(F.col("code").isin(UNEMPLOYMENT, GDP_GROWTH))
    code, v = F.col("code"), F.col("value")
    return s.groupBy("entity", month_index("obs_date").alias("m")).agg(
        F.max(F.when(code == UNEMPLOYMENT, v)).alias("unemployment"),
        F.max(F.when(code == GDP_GROWTH, v)).alias("gdp_growth"),
    )


def quarterly_changes(merged: DataFrame) -> DataFrame:
    """Unemployment and GDP growth per quarter with year-on-year changes.

    Quarters are those that start between the first and the last observation.
    """
    q = materialize(quarterly_series(merged))
    b = month_bounds(q).select(
        (F.col("lo") + F.pmod(-F.col("lo"), F.lit(3))).alias("lo"),
        (F.col("hi") - F.pmod(F.col("hi"), F.lit(3))).alias("hi"),
    ).filter("lo <= hi")
    s = on_spine(q, E, bounds=b, step=3)
    u, g = F.col("unemployment"), F.col("gdp_growth")
    return s.select(
        "entity",
        month_start_of_index("m").alias("quarter_start"),
        "unemployment",
        blank_sub(u, prev("unemployment", E, 12)).cast("decimal(13,4)").alias("unemployment_yoy_pp"),
        "gdp_growth",
        (g - prev("gdp_growth", E, 12)).alias("gdp_yoy_pp"),
        trailing(F.avg(u.cast("double")), E, 10).alias("unemployment_ma4q"),
    )


def unemployment_gdp_corr(merged: DataFrame) -> DataFrame:
    """Pearson correlation of unemployment and GDP growth paired by date, per entity."""
    q = merged.filter(F.col("code").isin(UNEMPLOYMENT, GDP_GROWTH))
    code, v = F.col("code"), F.col("value")
    per_date = q.groupBy("entity", "obs_date").agg(
        F.max(F.when(code == UNEMPLOYMENT, v)).alias("u"), F.max(F.when(code == GDP_GROWTH, v)).alias("g")
    )
    return per_date.groupBy("entity").agg(
        F.count_if(F.col("u").isNotNull() & F.col("g").isNotNull()).alias("pairs"),
        pearson("u", "g").alias("correlation"),
    )


def indicator_kpis(merged: DataFrame) -> DataFrame:
    """Per entity: covered period caption and the 12-month inflation card."""
    span = merged.groupBy("entity").agg(
        F.trunc(F.min("obs_date"), "month").alias("first_month"),
        F.trunc(F.max("obs_date"), "month").alias("last_month"),
    )
    i12 = inflation_12m(merged).select("entity", F.col("month_start").alias("last_month"), "ipca_12m")
    j = span.join(i12, ["entity", "last_month"], "left")
    label = F.when(F.col("ipca_12m").isNull(), F.lit("Sem dados")).otherwise(
        F.concat(format_decimal(F.col("ipca_12m"), 2, thousands=False), F.lit("% nos últimos 12 meses"))
    )
    return j.select(
        "entity",
        "first_month",
        "last_month",
        F.concat(
            F.lit("Período: "),
            month_year_label(F.col("first_month")),
            F.lit(" a "),
            month_year_label(F.col("last_month")),
        ).alias("period_label"),
        "ipca_12m",
        label.alias("ipca_12m_label"),
    )


def drop_m(df: DataFrame) -> DataFrame:
    """The result without the internal month index column."""
    return df.drop("m")


# Jobs over a data folder --------------------------------------------------


def _job(fn, post=None):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        out = fn(latest_observations(read_table(spark, data_dir, "indicator_obs")))
        return post(out) if post else out

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = f"{fn.__name__} over the merged observations of ``data_dir``."
    return job


inflation_changes_job = _job(inflation_changes)
inflation_ytd_job = _job(inflation_ytd)
price_index_inflation_job = _job(price_index_inflation)
price_index_measures_job = _job(price_index_measures)
inflation_12m_job = _job(inflation_12m, drop_m)
inflation_moving_averages_job = _job(
    inflation_moving_averages, lambda d: d.select("entity", "month_start", "ipca_ma3", "ipca_ma12")
)
inflation_status_job = _job(inflation_status)
real_rate_job = _job(real_rate)
recent_months_job = _job(recent_months)
policy_rate_job = _job(policy_rate)
yearly_activity_job = _job(yearly_activity)
unemployment_status_job = _job(unemployment_status)
quarterly_changes_job = _job(quarterly_changes)
unemployment_gdp_corr_job = _job(unemployment_gdp_corr)
indicator_kpis_job = _job(indicator_kpis)
