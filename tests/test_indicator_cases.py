"""Hand cases of the indicator jobs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from starmetrics.plans.indicators import series, star
from tests.builders import obs


def _months(rows):
    return {r["month_start"]: r for r in rows}


def test_latest_load_wins_even_when_null(spark):
    o = obs(spark, [
        ("E", "IPCA", "2024-01-01", 0.5, dt.datetime(2024, 2, 1)),
        ("E", "IPCA", "2024-01-01", None, dt.datetime(2024, 3, 1)),
        ("E", "IPCA", "2024-01-01", 0.5, dt.datetime(2024, 2, 1)),
    ])
    r = star.latest_observations(o).collect()
    assert len(r) == 1 and r[0]["value"] is None and r[0]["loaded_at"] == dt.datetime(2024, 3, 1)


def test_compounding_year_to_date_and_12_months(spark):
    rows = [("E", "IPCA", f"2023-{m:02d}-01", 1.0) for m in range(1, 13)] + [("E", "IPCA", "2024-01-01", 1.0), ("E", "IPCA", "2024-02-01", 2.0)]
    m = star.latest_observations(obs(spark, rows))
    ytd = _months(series.inflation_ytd(m).collect())
    assert ytd[dt.date(2024, 2, 1)]["ipca_ytd"] == pytest.approx(3.02, abs=1e-9)
    i12 = _months(series.inflation_12m(m).collect())
    assert i12[dt.date(2023, 12, 1)]["ipca_12m"] == pytest.approx(12.682503, abs=1e-6)
    assert i12[dt.date(2023, 11, 1)]["ipca_12m"] == pytest.approx(11.566835, abs=1e-6)


def test_gaps_are_not_bridged(spark):
    rows = [("E", "IPCA", "2024-01-01", 1.0), ("E", "IPCA", "2024-02-01", 2.0), ("E", "IPCA", "2024-04-01", -1.0)]
    m = star.latest_observations(obs(spark, rows))
    ch = _months(series.inflation_changes(m).collect())
    assert ch[dt.date(2024, 3, 1)]["ipca"] is None
    assert ch[dt.date(2024, 4, 1)]["mom_pp"] is None
    assert ch[dt.date(2024, 2, 1)]["mom_pp"] == Decimal("1.0000")
    ma = _months(series.inflation_moving_averages(m).collect())
    assert ma[dt.date(2024, 4, 1)]["ipca_ma3"] == pytest.approx(0.5)


def test_empty_window_is_null(spark):
    rows = [("E", "IPCA", "2023-01-01", 1.0), ("E", "IPCA", "2023-02-01", None), ("E", "IPCA", "2024-06-01", 1.0)]
    m = star.latest_observations(obs(spark, rows))
    i12 = _months(series.inflation_12m(m).collect())
    assert i12[dt.date(2024, 5, 1)]["ipca_12m"] is None


def test_policy_rate_latest_and_max(spark):
    rows = [("E", "SELIC", "2024-01-01", 11.75), ("E", "SELIC", "2024-02-01", 11.25),
            ("E", "SELIC", "2024-03-01", 10.75), ("E", "SELIC", "2024-04-01", None)]
    r = series.policy_rate(star.latest_observations(obs(spark, rows))).first()
    assert (r["policy_rate"], r["policy_rate_max"]) == (Decimal("10.7500"), Decimal("11.7500"))


def test_real_rate(spark):
    rows = [("E", "IPCA", "2024-01-01", 4.5), ("E", "SELIC", "2024-01-01", 10.5)]
    r = series.real_rate(star.latest_observations(obs(spark, rows))).first()
    assert r["real_rate"] == 5.74


def test_unemployment_change_without_prior_year(spark):
    rows = [("E", "DESEMPREGO", "2024-01-01", 8.0), ("E", "PIB_VARIACAO", "2024-01-01", 1.0)]
    r = series.quarterly_changes(star.latest_observations(obs(spark, rows))).first()
    assert r["unemployment_yoy_pp"] == Decimal("8.0000") and r["gdp_yoy_pp"] is None


def test_status_bands_and_traffic_lights(spark):
    rows = [("E", "IPCA", "2024-01-01", 0.30), ("E", "IPCA", "2024-02-01", 0.31), ("E", "IPCA", "2024-03-01", None)]
    m = star.latest_observations(obs(spark, rows))
    st = {r["month_start"].month: (r["status"], r["colour"]) for r in series.inflation_status(m).collect()}
    assert st == {1: ("controlled", "#22C55E"), 2: ("watch", "#F59E0B"), 3: ("no_data", "#CCCCCC")}
    f = star.fact_rows(m, _catalog(spark))
    view = star.indicator_view(f.select(*star.FACT_COLUMNS), star.calendar_dim(spark), _catalog(spark))
    lights = {r["month"]: r["traffic_light"] for r in view.collect()}
    assert lights == {1: "green", 2: "yellow", 3: "red"}


def test_correlation_is_null_for_constant_series(spark):
    rows = []
    for i, m in enumerate((1, 4, 7, 10)):
        rows += [("E", "DESEMPREGO", f"2024-{m:02d}-01", 8.0), ("E", "PIB_VARIACAO", f"2024-{m:02d}-01", float(i))]
        rows += [("F", "DESEMPREGO", f"2024-{m:02d}-01", float(i)), ("F", "PIB_VARIACAO", f"2024-{m:02d}-01", float(2 * i))]
    got = {r["entity"]: (r["pairs"], r["correlation"]) for r in series.unemployment_gdp_corr(star.latest_observations(obs(spark, rows))).collect()}
    assert got["E"] == (4, None)
    assert got["F"][0] == 4 and got["F"][1] == pytest.approx(1.0)


def test_kpi_captions(spark):
    rows = [("E", "IPCA", f"2024-{m:02d}-01", 0.37) for m in range(1, 13)] + [("E", "SELIC", "2019-03-01", 10.0)]
    r = series.indicator_kpis(star.latest_observations(obs(spark, rows))).first()
    assert r["period_label"] == "Período: mar/2019 a dez/2024"
    assert r["ipca_12m_label"].endswith("% nos últimos 12 meses") and "," in r["ipca_12m_label"]


def test_calendar(spark):
    cal = star.calendar_dim(spark)
    assert cal.count() == 2922
    r = cal.filter("date = DATE'2024-03-02'").first()
    assert (r["date_key"], r["month_name"], r["month_abbr"], r["quarter_label"], r["half_label"],
            r["year_quarter"], r["weekday"], r["is_weekend"]) == (20240302, "Março", "mar", "T1", "S1", "2024 T1", 6, True)


def _catalog(spark):
    from starmetrics.sources import schemas
    from tests.builders import rows_of

    rows = [
        {"indicator_key": 1, "code": "IPCA", "name": "n", "unit": "u", "source": "s", "periodicity": "monthly", "category": "inflation"},
        {"indicator_key": 7, "code": "DESEMPREGO", "name": "n", "unit": "u", "source": "s", "periodicity": "quarterly", "category": "labour"},
    ]
    return rows_of(spark, schemas.INDICATOR_CATALOG, rows)


def test_each_price_index_compounds_by_itself(spark):
    rows = [("E", "IPCA", "2023-12-01", 1.0), ("E", "IPCA", "2024-01-01", 2.0), ("E", "IGPM", "2023-12-01", -1.0),
            ("E", "IGPM", "2024-02-01", 10.0), ("E", "SELIC", "2024-03-01", 9.0)]
    got = series.price_index_inflation(star.latest_observations(obs(spark, rows))).collect()
    by = {(r["code"], r["month_start"].month): r for r in got}
    assert len(got) == 6
    assert by["IPCA", 1]["rate_ytd"] == pytest.approx(2.0) and by["IPCA", 1]["rate_12m"] == pytest.approx(3.02)
    assert by["IGPM", 1]["rate"] is None and by["IGPM", 1]["rate_12m"] == pytest.approx(-1.0)
    assert by["IGPM", 2]["rate_ytd"] == pytest.approx(10.0) and by["IGPM", 2]["rate_12m"] == pytest.approx(8.9)


def test_quarters_start_with_the_first_observation(spark):
    rows = [("E", "DESEMPREGO", "2023-02-01", 9.0), ("E", "DESEMPREGO", "2023-04-01", 8.0), ("E", "PIB_VARIACAO", "2023-08-01", 1.0)]
    got = series.quarterly_changes(star.latest_observations(obs(spark, rows))).orderBy("quarter_start").collect()
    assert [(str(r["quarter_start"]), r["unemployment_ma4q"]) for r in got] == [("2023-04-01", 8.0), ("2023-07-01", 8.0)]
    assert series.quarterly_changes(star.latest_observations(obs(spark, rows[:1]))).count() == 0
