"""Indicator values as they were known on any date.

Observations are revised, so each value is known for a span of time only: from
when it was loaded until the next load of the same entity, code and date. The
stored history holds two tables: all versions ever loaded, only ever added to,
and the spans that follow from them, rewritten for the years that a load
touches. A load can therefore arrive late, again, or after a stop; the spans
depend on nothing but the versions stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmetrics.functions.dates import month_index, month_start_of_index
from starmetrics.operators.materialize import materialize
from starmetrics.operators.timeseries import factor_to_pct, growth_factor, spine
from starmetrics.plans.indicators.series import INFLATION, inflation_12m
from starmetrics.plans.indicators.star import KEY
from starmetrics.sources.loads import read_current, replace_groups
from starmetrics.sources.sinks import read_back
from starmetrics.sources.tables import read_table
from starmetrics.sources.workspace import shared_dir

HISTORY_COLUMNS = [*KEY, "value", "valid_from", "valid_to"]


def value_spans(obs: DataFrame) -> DataFrame:
    """Every version of every value with the span ``valid_from`` to ``valid_to`` in which it was the known one.

    The newest version has no end. Repeated rows are one version.
    """
    versions = obs.groupBy(*KEY, F.col("loaded_at").alias("valid_from")).agg(F.max("value").alias("value"))
    following = F.lead("valid_from").over(Window.partitionBy(*KEY).orderBy("valid_from"))
    return versions.withColumn("valid_to", following).select(*HISTORY_COLUMNS)


def current_series(history: DataFrame) -> DataFrame:
    """The newest version of every value, as merged observations."""
    return history.filter("valid_to IS NULL").select(*KEY, "value", F.col("valid_from").alias("loaded_at"))


def known_at(history: DataFrame, time: Column) -> DataFrame:
    """The series as it was known at ``time``: one row per entity, code and date, as a merge of the loads up to then."""
    known = (F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time))
    return history.filter(known).select(*KEY, "value", F.col("valid_from").alias("loaded_at"))


def refresh_history(spark: SparkSession, batch: DataFrame, target: str) -> DataFrame:
    """Add a batch of observations to the history stored at ``target``; return the whole history.

    Loads of one history run one after another. A load that stopped halfway is
    made good by running it, or any later load of the same years, again.
    """
    versions = batch.select(*KEY, "value", "loaded_at", F.year("obs_date").alias("year"))
    stored = f"{target}/versions"
    versions.hint("rebalance", F.col("year")).write.partitionBy("year").mode("append").parquet(stored)
    years = [r["year"] for r in versions.select("year").distinct().collect()]
    touched = read_back(spark, stored, versions).filter(F.col("year").isin(years))
    spans = value_spans(touched).withColumn("year", F.year("obs_date"))
    replace_groups(spans, f"{target}/spans", "year", years)
    return read_current(spark, f"{target}/spans", spans, "year").select(*HISTORY_COLUMNS)


def inflation_as_known(history: DataFrame) -> DataFrame:
    """Per entity and month start, the latest 12-month inflation known then and today's figure for the same month.

    Months run from the first after the earliest load of an inflation value to
    the first after the latest. A version counts at every month start inside its
    span, so the values known then are found by an equality of months, not by
    comparing spans with dates.
    """
    versions = materialize(history.filter(F.col("code") == INFLATION))
    # A value loaded during a month is known from the start of the next one.
    first, last = month_index("valid_from") + 1, month_index("valid_to")
    bounds = versions.agg(F.min(first).alias("lo"), F.max(first).alias("hi"))
    months = spine(bounds, versions.select("entity").distinct(), m_col="known_m")

    spans = versions.filter("value IS NOT NULL").crossJoin(F.broadcast(bounds))
    spans = spans.withColumn("first", first).withColumn("last", F.coalesce(last, F.col("hi"))).filter("first <= last")
    known = spans.select("entity", "obs_date", "value", month_index("obs_date").alias("m"), F.explode(F.sequence("first", "last")).alias("known_m"))
    at = Window.partitionBy("entity", "known_m")
    known = known.withColumn("latest_month", F.max("obs_date").over(at)).filter(F.col("m") > month_index("latest_month") - 12)
    rates = known.groupBy("entity", "known_m", "latest_month").agg(factor_to_pct(growth_factor(F.col("value"))).alias("rate_known"))

    now = inflation_12m(current_series(versions)).select("entity", "m", F.col("ipca_12m").alias("rate_now"))
    rows = months.join(rates, ["entity", "known_m"], "left").withColumn("m", month_index("latest_month")).join(now, ["entity", "m"], "left")
    return rows.select(
        "entity",
        month_start_of_index("known_m").alias("known_on"),
        "latest_month",
        "rate_known",
        "rate_now",
        F.round(F.col("rate_now") - F.col("rate_known"), 6).alias("revision_pp"),
    )


def indicator_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history of all observations of ``data_dir`` in a fresh table."""
    return refresh_history(spark, read_table(spark, data_dir, "indicator_obs"), shared_dir(spark, "indicator_history"))


def inflation_as_known_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``inflation_as_known`` over the observations of ``data_dir``."""
    return inflation_as_known(value_spans(read_table(spark, data_dir, "indicator_obs")))
