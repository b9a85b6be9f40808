"""Shaping helpers: select and rename, locale casts, missing keys, single values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starmetrics.functions.nulls import single_value
from starmetrics.operators.shaping import cast_columns, drop_missing_keys, select_rename
from starmetrics.plans.indicators.series import inflation_monthly
from starmetrics.plans.indicators.star import latest_observations
from tests.builders import obs


def test_select_rename_keeps_only_mapped_columns(spark):
    df = spark.createDataFrame([("1", "x", "y")], "a string, b string, c string")
    assert select_rename(df, {"c": "third", "a": "first"}).columns == ["third", "first"]


def test_cast_columns_reads_pt_br(spark):
    df = spark.createDataFrame([("1.412,50", "31/12/2024", "7", "x"), ("n/d", "32/12/2024", "", "y")],
                               "money string, day string, n string, keep string")
    out = cast_columns(df, {"money": "decimal(19,4)", "day": "date", "n": "int"}).collect()
    assert (out[0]["money"], out[0]["day"], out[0]["n"], out[0]["keep"]) == (Decimal("1412.5000"), dt.date(2024, 12, 31), 7, "x")
    assert (out[1]["money"], out[1]["day"], out[1]["n"]) == (None, None, None)


def test_drop_missing_keys_does_not_trim(spark):
    df = spark.createDataFrame([("a", 1), ("", 1), (None, 1), (" ", 1), ("b", None)], "k string, t long")
    assert sorted(r["k"] for r in drop_missing_keys(df, ["k", "t"]).collect()) == [" ", "a"]


def test_single_value(spark):
    df = spark.createDataFrame([("a", 0.5), ("a", 0.5), ("b", 0.5), ("b", 0.6), ("c", None)], "g string, v double")
    got = {r["g"]: r["s"] for r in df.groupBy("g").agg(single_value("v").alias("s")).collect()}
    assert got == {"a": 0.5, "b": None, "c": None}


def test_inflation_monthly_is_null_above_month_grain(spark):
    m = latest_observations(obs(spark, [("E", "IPCA", "2024-01-01", 0.5), ("E", "IPCA", "2024-02-01", 0.6)]))
    per_month = {r["month"]: r["ipca"] for r in inflation_monthly(m).collect()}
    assert per_month == {1: Decimal("0.5000"), 2: Decimal("0.6000")}
    per_year = inflation_monthly(m, ("entity", "year")).first()
    assert per_year["ipca"] is None
