"""Risk of low reviews: how well it tells orders apart, and that an order's own reviews never count."""

import numpy as np
from pyspark.sql import functions as F

from starmetrics.plans.commerce.review_risk import low_review_risk
from starmetrics.sources.tables import read_table
from tests import builders as b


def test_risk_on_shop_data(spark, sf001):
    orders, customers, reviews = (read_table(spark, sf001, n) for n in ("shop_orders", "shoppers", "shop_reviews"))
    rows = low_review_risk(orders, customers, reviews).collect()
    assert len(rows) == orders.filter("status = 'delivered'").count() == len({r.order_id for r in rows})
    assert all(0 <= r.risk <= 1 for r in rows)
    low = np.array([r.risk for r in rows if r.low_review])
    fine = np.array([r.risk for r in rows if r.low_review is False])
    assert ((low[:, None] > fine).mean() + (low[:, None] == fine).mean() / 2) >= 0.6
    assert abs(np.append(low, fine).mean() - len(low) / (len(low) + len(fine))) < 0.03

    picked = [r.order_id for r in rows if r.low_review][:1]
    without = low_review_risk(orders, customers, reviews.filter(~F.col("order_id").isin(picked))).filter(F.col("order_id").isin(picked))
    (again,) = without.collect()
    assert again.low_review is None and again.risk == next(r.risk for r in rows if r.order_id == picked[0])


def test_orders_without_reviews(spark):
    """Made-up orders: no dates, no known customer, and one that was not delivered."""
    orders = b.orders(spark, [b.order("o1", None), b.order("o2", None, "shipped")])
    customers = spark.createDataFrame([], "customer_id string, state string")
    (row,) = low_review_risk(orders, customers, b.reviews(spark, [b.review("r1", "o1", None)])).collect()
    assert (row.order_id, row.risk, row.low_review) == ("o1", 0.5, None)
