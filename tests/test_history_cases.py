"""Hand cases of revised indicators and of prices applied to sales."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmetrics.plans.commerce import real_sales
from starmetrics.plans.indicators import history, star
from starmetrics.sources.tables import read_table
from starmetrics.sources.workspace import shared_dir
from tests.builders import line, lines, obs, order, orders

T, D = dt.datetime, dt.date


def _spans(df):
    return sorted((r["obs_date"], r["value"], r["valid_from"], r["valid_to"]) for r in df.collect())


def test_late_load_splits_the_span_it_falls_in(spark):
    target = shared_dir(spark, "t_history")
    march, april, may = T(2024, 3, 10), T(2024, 4, 1), T(2024, 5, 5)
    first = obs(spark, [("E", "IPCA", "2024-02-01", 0.40, march), ("E", "IPCA", "2024-02-01", 0.44, may)])
    got = history.refresh_history(spark, first, target)
    day, a, b, c = D(2024, 2, 1), Decimal("0.4000"), Decimal("0.4100"), Decimal("0.4400")
    assert _spans(got) == [(day, a, march, may), (day, c, may, None)]
    late = obs(spark, [("E", "IPCA", "2024-02-01", 0.41, april)])
    for _ in range(2):  # loading it again changes nothing
        got = history.refresh_history(spark, late, target)
        assert _spans(got) == [(day, a, march, april), (day, b, april, may), (day, c, may, None)]


def test_known_values_equal_a_replay_of_the_loads(spark, odd_dir):
    rows = read_table(spark, odd_dir, "indicator_obs")
    spans = history.value_spans(rows).checkpoint()
    lo, hi = rows.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    for time in (lo - dt.timedelta(days=1), lo, lo + (hi - lo) / 3, lo + (hi - lo) / 2, hi):
        now = F.lit(time).cast("timestamp_ntz")
        known, replayed = history.known_at(spans, now), star.latest_observations(rows.filter(F.col("loaded_at") <= now))
        assert known.exceptAll(replayed).count() == replayed.exceptAll(known).count() == 0


def test_inflation_as_it_could_be_read(spark):
    rows = obs(spark, [("E", "IPCA", "2024-01-01", 1.0, T(2024, 2, 10)), ("E", "IPCA", "2024-01-01", 2.0, T(2024, 5, 5)), ("F", "IPCA", "2024-01-01", None, T(2024, 3, 1))])
    got = {(r["entity"], r["known_on"]): r for r in history.inflation_as_known(history.value_spans(rows)).collect()}
    assert sorted(k for e, k in got if e == "E") == [D(2024, m, 1) for m in (3, 4, 5, 6)] == sorted(k for e, k in got if e == "F")
    march, june = got["E", D(2024, 3, 1)], got["E", D(2024, 6, 1)]
    assert march["latest_month"] == D(2024, 1, 1) and march["rate_known"] == pytest.approx(1.0) and march["revision_pp"] == 1.0
    assert june["rate_known"] == pytest.approx(2.0) and june["revision_pp"] == 0.0
    assert tuple(got["F", D(2024, 6, 1)])[2:] == (None,) * 4


def test_sales_at_the_prices_of_the_last_month(spark):
    """A gap keeps the level before it; earlier values than the first sale count; so do months before the first value."""
    o = orders(spark, [order("a", T(2024, 1, 3)), order("b", T(2024, 2, 3)), order("c", T(2024, 3, 3))])
    li = lines(spark, [line("a", 100), line("b", 100), line("c", 100)])
    merged = star.latest_observations(obs(spark, [
        ("E", "IPCA", "2024-01-01", 1.0), ("E", "IPCA", "2024-03-01", 2.0), ("E", "IPCA", "2024-04-01", 50.0),
        ("F", "IPCA", "2023-06-01", 10.0), ("G", "IPCA", "2024-02-01", 5.0), ("H", "IPCA", "2024-02-01", None)]))
    got: dict[str, list] = {}
    for r in real_sales.constant_price_sales(o, li, merged).orderBy("month_start").collect():
        got.setdefault(r["entity"], []).append(r["real_revenue"])
    assert {e: [None if v is None else round(v, 9) for v in values] for e, values in got.items()} == {
        "E": [102.0, 102.0, 100.0], "F": [100.0] * 3, "G": [None, 100.0, 100.0]}
