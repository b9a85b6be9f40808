"""Hand cases of the shop jobs."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from itertools import chain, combinations

import pytest

from pyspark.sql import functions as F

from starmetrics.plans import city_names
from starmetrics.plans.commerce import active, baskets, comparisons, customers, delivery, prepare, reviews as rv, sales
from starmetrics.sources import schemas
from starmetrics.sources.tables import read_table
from starmetrics.sources.workspace import shared_dir
from tests.builders import line, lines, order, orders, review, reviews, rows_of

T = dt.datetime


def test_delivery_fields_use_elapsed_24_hour_periods(spark):
    o = orders(spark, [order("a", T(2024, 1, 1, 23), delivered=T(2024, 1, 2, 1), estimated=T(2024, 1, 2))])
    r = prepare.clean_orders(o).first()
    assert (r["delivery_days"], r["on_time"], r["delay_days"]) == (0, False, 0)


def test_clean_orders_drops_missing_ids_only(spark):
    o = orders(spark, [order("a", T(2024, 1, 1), status="canceled"), order("", T(2024, 1, 1)), order(None, T(2024, 1, 1))])
    assert [r["order_id"] for r in prepare.clean_orders(o).collect()] == ["a"]


def test_on_time_rate_keeps_unknowns_in_denominator(spark):
    o = orders(spark, [
        order("a", T(2024, 1, 1), delivered=T(2024, 1, 2), estimated=T(2024, 1, 5)),
        order("b", T(2024, 1, 1), delivered=T(2024, 1, 9), estimated=T(2024, 1, 5)),
        order("c", T(2024, 1, 1), delivered=None, estimated=T(2024, 1, 5)),
    ])
    r = delivery.delivery_metrics(o).first()
    assert abs(r["on_time_rate"] - 1 / 3) < 1e-12
    assert r["mean_delay_days"] == 4.0 and r["mean_delivery_days"] == 4.5


def test_ticket_and_items_per_order(spark):
    o = orders(spark, [order("a", T(2024, 1, 3)), order("b", T(2024, 1, 4))])
    li = lines(spark, [line("a", 60, 0, 1), line("a", 40, 0, 2)])
    ms = sales.monthly_sales(o, li).first()
    assert (ms["revenue"], ms["orders"], ms["avg_ticket"]) == (Decimal("100.0000"), 2, 50.0)
    ipo = sales.items_per_order(o, li).first()
    assert (ipo["items"], ipo["orders"], ipo["items_per_order"]) == (2, 2, 1.0)


def test_growth_after_an_empty_month_is_minus_one(spark):
    o = orders(spark, [order("a", T(2024, 1, 3)), order("b", T(2024, 2, 3), status="canceled"), order("c", T(2024, 3, 3))])
    li = lines(spark, [line("a", 10), line("b", 5), line("c", 30)])
    got = {r["month_start"].month: r for r in sales.monthly_sales(o, li).collect()}
    assert got[2]["revenue"] is None and got[2]["revenue_mom_pct"] == -1.0
    assert got[3]["revenue_mom_pct"] is None
    assert got[3]["revenue_ytd"] == Decimal("40.0000")


def test_revenue_moving_average_daily_and_monthly(spark):
    o = orders(spark, [order("a", T(2024, 1, 5)), order("b", T(2024, 1, 6)), order("c", T(2024, 3, 1))])
    li = lines(spark, [line("a", 100), line("b", 200), line("c", 300)])
    got = {r["month_start"].month: r for r in sales.revenue_ma3(o, li).collect()}
    assert got[3]["revenue_ma3_daily"] == 200.0 and got[3]["revenue_ma3_monthly"] == 300.0


def test_line_revenue_null_rules(spark):
    o = orders(spark, [order("a", T(2024, 1, 3)), order("b", T(2024, 1, 3))])
    li = lines(spark, [line("a", None, 5), line("b", None, None)])
    tiers = {r["order_id"]: (r["order_value"], r["tier"]) for r in prepare.order_value_tier(o, li).collect()}
    assert tiers == {"a": (None, None), "b": (None, None)}
    ms = sales.monthly_sales(o, li).first()
    assert ms["revenue"] == Decimal("5.0000")


def test_nps_examples(spark):
    def nps(scores):
        r = reviews(spark, [review(str(i), str(i), s) for i, s in enumerate(scores)])
        return rv.review_metrics(r).first()["nps"]

    assert nps([5, 5, 5, 4, 2, 1]) == 16.7
    assert nps([5, 5]) == 100.0
    assert nps([3, 4]) is None


def test_review_counts_once_per_category(spark):
    o = orders(spark, [order("a", T(2024, 1, 3))])
    li = lines(spark, [line("a", 1, 0, 1, "p1"), line("a", 1, 0, 2, "p1"), line("a", 1, 0, 3, "p2")])
    products = rows_of(spark, schemas.SHOP_PRODUCTS, [
        {"product_id": "p1", "category_raw": "x"}, {"product_id": "p2", "category_raw": None}])
    names = rows_of(spark, schemas.CATEGORY_NAMES, [{"category_raw": "x", "category_en": "Bed_X"}])
    r = reviews(spark, [review("r1", "a", 4)])
    got = {r["category_en"]: r["reviews"] for r in rv.review_by_category_month(r, o, li, products, names).collect()}
    assert got == {"Bed_X": 1, None: 1}


def test_macro_category_and_doubled_translation(spark):
    products = rows_of(spark, schemas.SHOP_PRODUCTS, [
        {"product_id": "p1", "category_raw": "x"}, {"product_id": "p2", "category_raw": None},
        {"product_id": "p3", "category_raw": "y"}])
    names = rows_of(spark, schemas.CATEGORY_NAMES, [
        {"category_raw": "x", "category_en": "fashion_sport"}, {"category_raw": "y", "category_en": "A"},
        {"category_raw": "y", "category_en": "large_ELECTRONICS"}])
    got = sorted((r["product_id"], r["category_en"], r["macro_category"]) for r in prepare.product_dim(products, names).collect())
    assert got == [("p1", "fashion_sport", "fashion"), ("p2", None, "other"),
                   ("p3", "A", "other"), ("p3", "large_ELECTRONICS", "tech")]


def test_review_terms_fold_case_and_keep_accents(spark):
    # Made-up review comments for the test.
    r = reviews(spark, [
        review("1", "a", 1, comment="NÃO chegou! não veio, o produto 😡"),
        review("2", "b", 2, comment="Produto  ruim\nnão"),
        review("3", "c", 5, comment="não"),
    ])
    got = [(x["word"], x["occurrences"]) for x in rv.negative_review_terms(r).orderBy("position").collect()]
    assert got[:2] == [("não", 3), ("produto", 2)]
    assert ("o", 1) not in got and ("veio", 1) in got


def test_on_time_rate_with_missing_times_counted_on_time(spark):
    o = orders(spark, [
        order("a", T(2024, 1, 1), delivered=T(2024, 1, 2), estimated=T(2024, 1, 5)),
        order("b", T(2024, 1, 1), delivered=T(2024, 1, 9), estimated=T(2024, 1, 5)),
        order("c", T(2024, 1, 1), delivered=None, estimated=T(2024, 1, 5)),
    ])
    r = delivery.delivery_metrics(o, missing_on_time=True).first()
    assert abs(r["on_time_rate"] - 2 / 3) < 1e-12


def test_generic_measures_agree_with_the_monthly_jobs(spark, sf001):
    from starmetrics.sources.tables import read_table

    o, li = read_table(spark, sf001, "shop_orders"), read_table(spark, sf001, "order_lines")
    generic = {r["month_start"]: r for r in sales.sales_measures(o, li, ["month_start"]).collect()}
    for r in sales.monthly_sales(o, li).collect():
        g = generic[r["month_start"]]
        assert (g["revenue"], g["orders"], g["avg_ticket"]) == (r["revenue"], r["orders"], r["avg_ticket"])
    for r in sales.items_per_order(o, li).collect():
        assert generic[r["month_start"]]["items_per_order"] == r["items_per_order"]
    for r in sales.unique_customers(o).collect():
        assert generic[r["month_start"]]["customers"] == r["customers"]
    by_state = sales.sales_measures(o, li, ["state"], read_table(spark, sf001, "shoppers"))
    total = sum(r["revenue"] for r in by_state.collect() if r["revenue"] is not None)
    assert total == sum(r["revenue"] for r in generic.values() if r["revenue"] is not None)
    rv_ = read_table(spark, sf001, "shop_reviews")
    by_score = {r["score"]: r["reviews"] for r in rv.review_measures(rv_, ["score"]).collect()}
    assert by_score == {r["score"]: r["reviews"] for r in rv.review_distribution(rv_).collect()}


def test_nps_rounds_exact_halves_up(spark):
    # One more five-star than low-star review in 400: (1 * 100) / 400 = 0.25 -> 0.3.
    scores = [5, 1] * 150 + [5] + [3] * 99
    r = reviews(spark, [review(str(i), str(i), s) for i, s in enumerate(scores)])
    assert rv.review_metrics(r).first()["nps"] == 0.3


def test_monthly_sales_of_each_state(spark):
    o = orders(spark, [
        order("a", T(2023, 12, 3), customer="sp"), order("b", T(2024, 1, 4), customer="sp"),
        order("c", T(2024, 1, 5), customer="rj"), order("d", T(2024, 1, 6), customer="unknown"),
        order("e", T(2024, 1, 7), customer="rj", status="canceled"),
    ])
    li = lines(spark, [line("a", 10), line("b", 30), line("c", 5), line("c", 7, item_no=2), line("d", 1), line("e", 99)])
    people = rows_of(spark, schemas.SHOPPERS, [
        {"customer_id": "sp", "state": "SP"}, {"customer_id": "rj", "state": "RJ"}, {"customer_id": "rj", "state": "RJ"}])
    got = {(r["state"], r["month_start"].month): r for r in sales.state_monthly_sales(o, li, people).collect()}
    assert len(got) == 6
    assert float(got["SP", 1]["revenue"]) == 30 and got["SP", 1]["revenue_mom_pct"] == 2.0
    assert float(got["SP", 1]["revenue_ytd"]) == 30
    assert (float(got["RJ", 1]["revenue"]), got["RJ", 1]["orders"], got["RJ", 1]["revenue_mom_pct"]) == (12, 1, None)
    assert got["RJ", 12]["revenue"] is None and float(got[None, 1]["revenue"]) == 1


def test_revenue_breakdown_levels_add_up(spark):
    o = orders(spark, [order("a", T(2024, 1, 3), customer="sp"), order("b", T(2024, 2, 4), customer="unknown")])
    li = lines(spark, [line("a", 10), line("a", 20, item_no=2, product="p2"), line("b", 5)])
    people = rows_of(spark, schemas.SHOPPERS, [{"customer_id": "sp", "state": "SP"}])
    products = rows_of(spark, schemas.SHOP_PRODUCTS, [{"product_id": "p1", "category_raw": "livros"}])
    names = rows_of(spark, schemas.CATEGORY_NAMES, [{"category_raw": "livros", "category_en": "books"}])
    rows = sales.revenue_breakdown(o, li, people, products, names).collect()
    got = {(r["level"], r["state"], r["category_en"]): float(r["revenue"]) for r in rows}
    assert got == {
        ("state_category", "SP", "books"): 10, ("state_category", "SP", None): 20, ("state_category", None, "books"): 5,
        ("state", "SP", None): 30, ("state", None, None): 5,
        ("category", None, "books"): 15, ("category", None, None): 20, ("total", None, None): 35,
    }


def test_on_time_rate_is_null_when_no_order_is_on_time(spark):
    late = orders(spark, [order("a", T(2024, 1, 1), delivered=T(2024, 1, 9), estimated=T(2024, 1, 5))])
    assert delivery.delivery_metrics(late).first()["on_time_rate"] is None


def test_order_counts_once_per_seller_and_category(spark):
    o = orders(spark, [order("a", T(2024, 1, 1), delivered=T(2024, 1, 3), estimated=T(2024, 1, 5)), order("b", T(2024, 2, 1))])
    li = lines(spark, [line("a", 10, 0, 1, seller="s1"), line("a", 5, 0, 2, seller="s1"), line("a", 1, 0, 3, seller="s2")])
    shop = [rows_of(spark, schema, []) for schema in (schemas.SHOPPERS, schemas.SHOP_PRODUCTS, schemas.CATEGORY_NAMES)]
    sold = {(r.level, r.group_name, r.month_start.month): (r.revenue, r.orders) for r in comparisons.sales_comparisons(o, li, *shop).collect()}
    assert sold["seller", "s1", 1] == (15, 1) and sold["seller", "s2", 1] == (1, 1) and sold["macro_category", "other", 1] == (16, 1)
    assert sold["state", None, 2] == (None, 1) and sold["seller", "s1", 2] == (None, None)
    sent = {(r.level, r.group_name, r.month_start.month): (r.delivered_orders, r.on_time_rate) for r in comparisons.delivery_comparisons(o, li, *shop).collect()}
    assert sent["seller", "s1", 1] == (1, 1.0) and sent["region", None, 2] == (1, None) and ("seller", "s1", 2) not in sent


def test_city_names_in_one_spelling(spark):
    names = ["São  Lavi ", "SAO LAVI", "são\u00a0lavi", "sa\u0303o lavi", None, "Çã"]
    df = spark.createDataFrame([(n,) for n in names], "city string")
    assert [r[0] for r in df.select(customers.plain_name(F.col("city"))).collect()] == ["sao lavi"] * 4 + [None, "ca"]


def test_waiting_orders_count_until_now(spark):
    """Arrivals after 3 and 5 days; one order has waited for 4, others never count."""
    start = T(2024, 1, 1)
    day = lambda n: start + dt.timedelta(days=n)
    o = orders(spark, [
        order("a", day(0), delivered=day(3)), order("b", day(0), delivered=day(5), customer="c2"), order("c", day(1), status="shipped"),
        order("d", day(0), status="canceled"), order("e", day(0)), order("f", day(4), delivered=day(2))])
    people = rows_of(spark, schemas.SHOPPERS, [{"customer_id": c, "zip_prefix": "1", "state": "SP"} for c in ("c1", "c2")])
    got = [tuple(r) for r in delivery.delivery_waiting_times(o, people).orderBy("day").collect()]
    assert [g[:4] for g in got] == [("SP", 3, 3, 1), ("SP", 5, 1, 1)]
    assert [g[4] for g in got] == pytest.approx([2 / 3, 0.0])


def test_active_customers_count_once_a_window(spark, sf001):
    """Few customers exactly, also when orders are summarized again; many within the sketch's error."""
    path = shared_dir(spark, "t_summaries")
    o = orders(spark, [order("a", T(2021, 3, 5)), order("b", T(2021, 4, 1)), order("c", T(2022, 6, 1), status="created", customer="c2")])
    for part in (o, o.filter("order_id = 'a'")):
        active.add_customer_summaries(part, path)
    rows = active.active_customers(spark.read.schema(active.SUMMARY_SCHEMA).parquet(path)).orderBy("month_start").collect()
    assert rows[0]["month_start"] == dt.date(2021, 3, 1)
    assert [r["active_customers"] for r in rows] == [1] * 13 + [0, 0, 1]

    many = spark.range(400_000).select(F.concat(F.lit("c"), F.col("id") % 150_000).alias("customer_id"), F.expr("timestamp_ntz'2024-01-15' + make_interval(0, cast(id % 8 as int))").alias("purchased_at"))
    path = shared_dir(spark, "t_summaries")
    active.add_customer_summaries(many, path)
    last = active.active_customers(spark.read.schema(active.SUMMARY_SCHEMA).parquet(path)).orderBy(F.desc("month_start")).first()
    assert last["active_customers"] == pytest.approx(150_000, rel=0.05)


def _rules(baskets, least):
    """All rules of sets found in ``least`` baskets, by listing every subset of every basket."""
    held = Counter(chain.from_iterable(combinations(sorted(b), n) for b in baskets for n in range(1, len(b) + 1)))
    for items, n in held.items():
        for last in items if len(items) > 1 and n >= least else ():
            rest = tuple(i for i in items if i != last)
            yield rest, last, n, n / len(baskets), n / held[rest], n / held[rest] / (held[(last,)] / len(baskets))


def test_products_bought_together(spark, sf001):
    o = orders(spark, [order(i, T(2024, 1, 1)) for i in "abcd"] + [order("x", T(2024, 1, 1), status="shipped"), order("none", T(2024, 1, 1))])
    sold = [("a", "p"), ("a", "q"), ("a", "q"), ("b", "p"), ("b", "q"), ("c", "p"), ("d", "r"), ("x", "p"), ("x", "r")]
    li = lines(spark, [line(i, 1, 0, n, product=p) for n, (i, p) in enumerate(sold)])
    got = {r["consequent"]: tuple(r) for r in baskets.bought_together(o, li).collect()}
    assert got["q"] == (["p"], "q", 2, 0.5, pytest.approx(2 / 3), pytest.approx(4 / 3)) and got["p"] == (["q"], "p", 2, 0.5, 1.0, pytest.approx(4 / 3))
    assert baskets.bought_together(o.limit(0), li).count() == 0

    # Real baskets with products folded into 6, so that larger sets recur.
    o, li = read_table(spark, sf001, "shop_orders"), read_table(spark, sf001, "order_lines")
    li = li.withColumn("product_id", (F.abs(F.hash("product_id")) % 6).cast("string"))
    held = li.join(o.filter("status = 'delivered'"), "order_id").groupBy("order_id").agg(F.collect_set("product_id").alias("p")).collect()
    want = {(a, c): r for a, c, *r in _rules([b["p"] for b in held], 2)}
    got = {(tuple(r["antecedent"]), r["consequent"]): list(r)[2:] for r in baskets.bought_together(o, li).collect()}
    assert got.keys() == want.keys() and max(len(a) for a, _ in got) > 1
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_phrases_of_bad_reviews(spark):
    """Counts 10 of 100 and 5 of 400, in made-up comments."""
    texts = [(1, "Não, recebi")] * 10 + [(5, "não recebi")] * 5 + [(2, "a b")] * 90 + [(4, "a b")] * 395 + [(None, "não recebi"), (1, "só"), (1, None)]
    r = reviews(spark, [review(str(i), "o", score, comment=text) for i, (score, text) in enumerate(texts)])
    got = {r["phrase"]: tuple(r)[1:] for r in rv.bad_review_phrases(r).collect()}
    assert got == {"não recebi": (10, 5, 15.97), "a b": (90, 395, -15.97)}


def test_misspelt_city_names(spark):
    """Every pair one edit apart, found through shared keys; made-up names."""
    names = ["sao lavi", "são levi", "Sao  Lvi", "sao lavvi", "soa lavi", "lavi", "a", "b", "", " ", "ab", "ba"]
    uses = spark.createDataFrame([(s, n) for s in ("SP", "RJ") for k, n in enumerate(names) for _ in range(1 if s == "RJ" else 20 - k)] + [("SP", None), (None, "lavj")], "state string, city string")
    got = {tuple(r)[1:] for r in city_names.city_name_suspects(uses.filter("state = 'SP'"), uses.limit(0)).collect()}
    assert got == {
        ("sao levi", "sao lavi", 19, 20), ("sao lvi", "sao lavi", 18, 20), ("sao lavvi", "sao lavi", 17, 20), ("sao lvi", "sao levi", 18, 19),
        ("b", "a", 13, 14), ("ab", "a", 10, 14), ("ab", "b", 10, 13), ("ba", "a", 9, 14), ("ba", "b", 9, 13)}
    tied = {(r["city"], r["likely_city"]) for r in city_names.city_name_suspects(uses.filter("state = 'RJ'")).collect()}
    assert ("b", "a") in tied and ("sao levi", "sao lavi") in tied and len(tied) == 9
