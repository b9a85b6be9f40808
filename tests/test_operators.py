"""Generic operators against brute force, and plan properties."""

from __future__ import annotations

import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmetrics.operators.distinct import approx_distinct_per_group
from starmetrics.operators.percentiles import exact_percentiles
from starmetrics.plans.commerce import sales
from starmetrics.plans.labour import flows, reports
from starmetrics.plans.labour.prepare import clean_movements_from
from starmetrics.sources.tables import read_table


def _brute_percentile(values, p):
    v = sorted(values)
    pos = 1 + Decimal(str(p)) * (len(v) - 1)
    lo = int(math.floor(pos))
    hi = min(lo + 1, len(v))
    return v[lo - 1] + (pos - lo) * (v[hi - 1] - v[lo - 1])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_percentiles_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for g in ["a", "b", None, "d"]:
        n = rnd.choice([1, 2, 5, 50, 400])
        pool = [Decimal(rnd.randint(-500000, 5000000)) / 100 for _ in range(max(1, n // 3))] + [Decimal(0)]
        rows += [(g, rnd.choice(pool)) for _ in range(n)]
        rows.append((g, None))
    schema = T.StructType([T.StructField("g", T.StringType()), T.StructField("v", T.DecimalType(12, 2))])
    df = spark.createDataFrame(rows, schema)
    probs = {"p20": "0.2", "p50": "0.5", "p90": "0.9", "p100": "1"}
    got = {r["g"]: r for r in exact_percentiles(df, "v", probs, by=["g"]).collect()}
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g and v is not None]
        for name, p in probs.items():
            assert got[g][name] == _brute_percentile(vals, p)


def test_exact_percentiles_global_integers(spark):
    df = spark.createDataFrame([(x,) for x in [1, 2, 3, 10]], "x bigint")
    r = exact_percentiles(df, "x", {"p80": "0.8", "p60": "0.6"}).first()
    assert (r["p80"], r["p60"]) == (Decimal("5.8"), Decimal("2.8"))


def test_approx_distinct_is_exact_when_small_and_close_when_large(spark):
    rows = [("small", f"c{i % 37}") for i in range(500)] + [("small", None)]
    rows += [("large", f"c{i}") for i in range(20000)] + [("large", f"c{i}") for i in range(5000)]
    df = spark.createDataFrame(rows, "k string, c string")
    got = {r["k"]: r["n"] for r in approx_distinct_per_group(df, ["k"], "c", out="n").collect()}
    assert got["small"] == 38
    assert abs(got["large"] - 20000) <= 0.05 * 20000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_unique_customers_against_exact(spark, folder):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    o = read_table(spark, d, "shop_orders")
    exact = {r["month_start"]: r["customers"] for r in sales.unique_customers(o).collect()}
    approx = {r["month_start"]: r["customers_approx"] for r in sales.approx_unique_customers(o).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        assert approx[k] == e if e < 100 else abs(approx[k] - e) <= 0.05 * e


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_salary_percentiles_rank_condition(spark, folder):
    import os

    clean = clean_movements_from(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    got = {(r["sector"], r["year"]): r for r in reports.approx_salary_percentiles(clean).collect()}
    pays = (
        clean.filter(F.col("period_date").isNotNull() & (F.col("salary") > 0))
        .groupBy("sector", "year").agg(F.sort_array(F.collect_list(F.col("salary").cast("double"))).alias("v"))
    )
    for r in pays.collect():
        g = got[(r["sector"], r["year"])]
        v, n = r["v"], len(r["v"])
        assert g["positive_count"] == n
        for col, p in (("median_salary", 0.5), ("p90_salary", 0.9)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == g[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_and_pushed_filters(spark, sf001):
    clean = clean_movements_from(spark, sf001)
    plan = _plan(flows.labour_flows(clean))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = _plan(clean.select("state"))
    assert "PushedFilters: [IsNotNull(period), Not(EqualTo(period,)), IsNotNull(movement_type)]" in scan


def test_windows_run_over_aggregates_not_facts(spark, sf001):
    clean = clean_movements_from(spark, sf001)
    df = flows.net_jobs_changes(clean)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    window_at = plan.find("Window [")
    assert window_at >= 0 and "Aggregate" in plan[window_at:]


def test_exact_percentiles_keep_groups_without_values(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("b", None), (None, 5)], "g string, v bigint")
    got = {r["g"]: (r["med"], r["n"]) for r in exact_percentiles(
        df, "v", {"med": "0.5"}, by=["g"], count_col="n", keep_empty_groups=True).collect()}
    assert got == {"a": (Decimal("2.0"), 2), "b": (None, None), None: (Decimal("5"), 1)}


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    from starmetrics.plans.commerce import delivery, prepare

    def run():
        o = read_table(spark, sf001, "shop_orders")
        return (
            sorted(map(tuple, prepare.clean_orders(o).collect())),
            sorted(map(tuple, delivery.delivery_metrics(o).collect())),
            sorted(map(tuple, sales.monthly_sales(o, read_table(spark, sf001, "order_lines")).collect())),
        )

    before = run()
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert run() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_approx_distinct_keeps_null_key_groups_exact(spark):
    df = spark.createDataFrame([(None, "a"), (None, "b"), (None, "a"), ("k", "a")], "k string, c string")
    got = {r["k"]: r["n"] for r in approx_distinct_per_group(df, ["k"], "c", out="n").collect()}
    assert got == {None: 2, "k": 1}
