"""Hand cases of the labour jobs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from starmetrics.plans.labour import flows, prepare, reports
from tests.builders import movement, movements


def _by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_salary_parsing_and_periods(spark):
    raw = movements(spark, [
        movement(period="202401", salary="1.412,50"),
        movement(period="202413", salary="1412,00"),
        movement(period="202400", salary="n/d"),
        movement(period="", salary="1,00"),
        movement(period=None, salary="1,00"),
        movement(period="202402", salary="", movement_type=None),
        movement(period="202402", salary="0,00"),
    ])
    out = prepare.clean_movements(raw).orderBy("salary").collect()
    assert len(out) == 4
    got = {(r["year"], r["month"], r["period_date"], r["salary"]) for r in out}
    assert (2024, 1, dt.date(2024, 1, 1), Decimal("1412.5000")) in got
    assert (2024, 13, None, Decimal("1412.0000")) in got
    assert (2024, 0, None, None) in got
    assert (2024, 2, dt.date(2024, 2, 1), Decimal("0.0000")) in got


@pytest.mark.parametrize(
    "salary,band",
    [("0,00", "unknown"), (None, "unknown"), ("1412,00", "up_to_1"), ("1412,01", "1_to_2"),
     ("14120,00", "4_to_10"), ("14120,01", "above_10")],
)
def test_salary_band(spark, salary, band):
    out = prepare.clean_movements(movements(spark, [movement(salary=salary)])).first()
    assert out["salary_band"] == band


def test_education_groups_are_case_sensitive_and_untrimmed(spark):
    texts = ["Médio Completo", "MÉDIO COMPLETO", "Medio Completo", " Superior Completo ", "Analfabeto",
             "Fundamental Completo", "Doutorado", None, "5"]
    raw = movements(spark, [movement(education=t) for t in texts])
    got = {r["education"]: r["education_group"] for r in prepare.education_dim(prepare.clean_movements(raw)).collect()}
    assert got == {
        "Médio Completo": "secondary", "MÉDIO COMPLETO": "unknown", "Medio Completo": "unknown",
        " Superior Completo ": "tertiary", "Analfabeto": "below_primary", "Fundamental Completo": "primary",
        "Doutorado": "postgraduate", None: "unknown", "5": "unknown",
    }


def test_turnover_rounding_differs_between_summary_and_flows(spark):
    rows = [movement(movement_type=1) for _ in range(63)] + [movement(movement_type=2)]
    clean = prepare.clean_movements(movements(spark, rows))
    assert flows.labour_flows(clean).first()["turnover"] == 3.13
    assert prepare.movement_summary(clean).first()["turnover"] == 3.12


def test_no_separations(spark):
    clean = prepare.clean_movements(movements(spark, [movement(movement_type=1) for _ in range(5)]))
    f = flows.labour_flows(clean).first()
    assert (f["net_jobs"], f["turnover"], f["separations"]) == (5, None, None)
    s = prepare.movement_summary(clean).first()
    assert (s["separations"], s["turnover"]) == (0, 0.0)


def test_salary_statistics(spark):
    salaries = ["1000,00", "2000,00", "3000,00", "10000,00", "0,00", None]
    clean = prepare.clean_movements(movements(spark, [movement(salary=s) for s in salaries]))
    r = reports.salary_stats(clean).first()
    assert (r["mean_salary"], r["median_salary"], r["p90_salary"]) == (4000.0, 2500.0, 7900.0)
    # The load-time summary averages every non-NULL salary, zeros included.
    assert prepare.movement_summary(clean).first()["mean_salary"] == 3200.0


def test_net_jobs_yoy_growth_over_negative_prior(spark):
    rows = [movement(period="202301", movement_type=2) for _ in range(50)]
    rows += [movement(period="202401", movement_type=1) for _ in range(25)]
    clean = prepare.clean_movements(movements(spark, rows))
    got = _by(flows.net_jobs_changes(clean).collect(), "month_start")
    jan24 = got[(dt.date(2024, 1, 1),)]
    assert jan24["net_jobs"] == 25 and jan24["net_yoy"] == 75 and jan24["net_yoy_pct"] == 1.5
    # months between are on the spine with NULL nets, and the prior month is NULL
    assert got[(dt.date(2023, 12, 1),)]["net_jobs"] is None
    assert jan24["net_mom"] is None


def test_seasonal_index(spark):
    rows = []
    for year, n in (("2022", 100), ("2023", 200), ("2024", 300)):
        rows += [movement(period=f"{year}01") for _ in range(n)]
    clean = prepare.clean_movements(movements(spark, rows))
    got = {r["month_start"].year: r["seasonal_index"] for r in flows.seasonal_index(clean).collect() if r["hires"]}
    assert got == {2022: 0.5, 2023: 1.0, 2024: 1.5}


def test_state_rank_null_as_zero(spark):
    rows = [movement(state="A", movement_type=1) for _ in range(9)]
    rows += [movement(state="B", movement_type=1) for _ in range(9)]
    rows += [movement(state="C", movement_type=3)]
    rows += [movement(state="D", movement_type=2) for _ in range(4)]
    clean = prepare.clean_movements(movements(spark, rows))
    got = {r["state"]: (r["net_jobs"], r["rank"]) for r in flows.state_rank(clean).collect()}
    assert got == {"A": (9, 1), "B": (9, 1), "C": (None, 2), "D": (-4, 3)}


def test_net_share_sums_to_one_and_can_be_negative(spark):
    rows = [movement(state="A", movement_type=1) for _ in range(3)] + [movement(state="B", movement_type=2)]
    clean = prepare.clean_movements(movements(spark, rows))
    got = {r["state"]: r["share"] for r in flows.state_net_share(clean).collect()}
    assert got == {"A": 1.5, "B": -0.5}


def test_labour_kpi_captions(spark):
    rows = [movement(period="202201", state="A", movement_type=1) for _ in range(1234)]
    rows += [movement(period="202412", state="B", movement_type=2) for _ in range(2)]
    clean = prepare.clean_movements(movements(spark, rows))
    got = {r["state"]: r for r in flows.labour_kpis(clean).collect()}
    assert got["A"]["net_label"] == "+1.234 empregos" and got["A"]["period_label"] == "jan/2022 a jan/2022"
    assert got["B"]["net_label"] == "-2 empregos" and got["B"]["period_label"] == "dez/2024 a dez/2024"


def test_top_cities_break_ties_with_null_state_first(spark):
    rows = [movement(state=None, city="Z"), movement(state="A", city="Z"), movement(state="A", city="B")]
    clean = prepare.clean_movements(movements(spark, rows))
    got = [(r["position"], r["state"], r["city"]) for r in reports.top_cities(clean).orderBy("position").collect()]
    assert got == [(1, None, "Z"), (2, "A", "B"), (3, "A", "Z")]


def test_breakdown_levels_sum_to_total(spark, sf001):
    clean = prepare.clean_movements_from(spark, sf001)
    rows = reports.net_jobs_breakdown(clean).collect()
    total = [r["net_jobs"] for r in rows if r["level"] == "total"]
    assert len(total) == 1
    for level in ("sector", "state", "education"):
        assert sum(r["net_jobs"] for r in rows if r["level"] == level) == total[0]


def test_seasonal_index_rounds_exact_halves_up(spark):
    # 424, 426 and 430 hires in one calendar month: 424 / (1280 / 3) = 0.99375 exactly.
    rows = []
    for year, n in (("2022", 424), ("2023", 426), ("2024", 430)):
        rows += [movement(period=f"{year}10") for _ in range(n)]
    clean = prepare.clean_movements(movements(spark, rows))
    got = {r["month_start"].year: r["seasonal_index"] for r in flows.seasonal_index(clean).collect() if r["hires"]}
    assert got[2022] == 0.9938
