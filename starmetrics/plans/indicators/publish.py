"""Storing the indicator star: merged series, partitioned fact, published schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.plans.indicators.history import current_series, refresh_history
from starmetrics.plans.indicators.star import (
    FACT_COLUMNS,
    TRAFFIC_LIGHT_BOUNDS,
    calendar_dim,
    fact_rows,
    latest_observations,
)
from starmetrics.sources.catalog import publish_table
from starmetrics.sources.sinks import write_table
from starmetrics.sources.tables import read_table
from starmetrics.sources.workspace import shared_dir, shared_root


def merge_observations(spark: SparkSession, batch: DataFrame, target: str) -> DataFrame:
    """Upsert a batch of observations into the series stored at ``target``; return the current series.

    A value is replaced only by one that was loaded later, in whatever order the
    batches arrive, and re-applying a batch changes nothing. Replaced values stay
    in the history.
    """
    return current_series(refresh_history(spark, batch, target))


def write_fact(fact_with_dates: DataFrame, path: str) -> DataFrame:
    """Store the fact partitioned by calendar year; return its columns read back."""
    f = fact_with_dates.withColumn("year", F.year("obs_date")).select(*FACT_COLUMNS, "year")
    return write_table(f, path, partition_by=["year"]).select(*FACT_COLUMNS)


def _traffic_light_sql(code: str, value: str) -> str:
    parts = []
    for c, (g, y, o) in TRAFFIC_LIGHT_BOUNDS.items():
        parts.append(
            f"WHEN {code} = '{c}' THEN CASE WHEN {value} IS NULL THEN 'red' WHEN {value} <= {g} THEN 'green' "
            f"WHEN {value} <= {y} THEN 'yellow' WHEN {value} <= {o} THEN 'orange' ELSE 'red' END"
        )
    return "CASE " + " ".join(parts) + " END"


def indicator_view_sql(schema: str) -> str:
    """Definition of the analytic view over the published tables."""
    return f"""
        SELECT f.entity, c.date, c.year, c.month, c.month_name, c.quarter, c.year_month, c.year_quarter,
               i.code AS indicator, i.name AS indicator_name, i.category, i.unit, i.source,
               f.value, f.previous_value, f.change_pp,
               {_traffic_light_sql('i.code', 'f.value')} AS traffic_light
        FROM {schema}.indicator_fact f
        JOIN {schema}.calendar c ON c.date_key = f.date_key
        JOIN {schema}.indicator_catalog i ON i.indicator_key = f.indicator_key
    """


def publish_star(
    spark: SparkSession,
    obs: DataFrame,
    catalog: DataFrame,
    schema: str = "indicators",
    location: str | None = None,
) -> DataFrame:
    """Publish calendar, catalog and fact as tables of ``schema`` plus the view.

    Creates the schema if absent, replaces each table in full (the fact
    partitioned by year) by pointing it at newly written data, and creates
    or replaces the view. Table data is written below ``location`` (by
    default a folder in the session's shared checkpoint folder). Returns one
    row per published object with its row count.
    """
    location = location or f"{shared_root(spark)}/starmetrics/warehouse/{schema}.db"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{location}'")
    publish_table(spark, calendar_dim(spark), f"{schema}.calendar", location)
    publish_table(spark, catalog, f"{schema}.indicator_catalog", location)
    fact = fact_rows(latest_observations(obs), catalog).withColumn("year", F.year("obs_date"))
    publish_table(spark, fact.select(*FACT_COLUMNS, "year"), f"{schema}.indicator_fact", location, ["year"])
    spark.sql(f"CREATE OR REPLACE VIEW {schema}.indicator_view AS {indicator_view_sql(schema)}")
    objects = [
        ("calendar", "table"),
        ("indicator_catalog", "table"),
        ("indicator_fact", "table"),
        ("indicator_view", "view"),
    ]
    counts = None
    for name, kind in objects:
        c = spark.table(f"{schema}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("object_name"), F.lit(kind).alias("kind"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


# Jobs over a data folder --------------------------------------------------


def indicator_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the observations of ``data_dir`` into a fresh current-series table."""
    obs = read_table(spark, data_dir, "indicator_obs")
    return merge_observations(spark, obs, shared_dir(spark, "indicator_series"))


def indicator_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the indicator fact and store it partitioned by year."""
    obs = read_table(spark, data_dir, "indicator_obs")
    cat = read_table(spark, data_dir, "indicator_catalog")
    return write_fact(fact_rows(latest_observations(obs), cat), shared_dir(spark, "indicator_fact"))


def publish_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the indicator star of ``data_dir`` into the ``indicators`` schema."""
    obs = read_table(spark, data_dir, "indicator_obs")
    cat = read_table(spark, data_dir, "indicator_catalog")
    return publish_star(spark, obs, cat)
