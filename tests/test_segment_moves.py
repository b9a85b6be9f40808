"""Moves between segments against a replay: campaign segments of the orders known at the end of each quarter."""

import datetime as dt
import random
from starmetrics.plans.commerce.segment_moves import segment_moves
from tests import builders as b


def test_no_orders(spark):
    customers = spark.createDataFrame([("c1",)], "customer_id string")
    assert segment_moves(customers, b.orders(spark, []), b.lines(spark, [])).count() == 0
