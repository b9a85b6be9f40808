"""Small made-up raw tables for hand-computed test cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starmetrics.sources import schemas


def rows_of(spark, schema, rows: list[dict]):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def movement(period="202401", state="SP", sector="G", salary="1.412,00", education="Médio Completo",
             movement_type=1, city="Cidade", region="Sudeste", declared_period=None):
    return {
        "period": period, "region": region, "state": state, "city": city, "sector": sector,
        "subclass": "0000001", "salary": salary, "education": education, "movement_type": movement_type,
        "age": 30, "weekly_hours": 44, "declared_period": declared_period or period,
    }


def movements(spark, rows):
    return rows_of(spark, schemas.MOVEMENTS, rows)


def obs(spark, rows):
    """rows: (entity, code, 'yyyy-mm-dd', value or None[, loaded_at])."""
    out = []
    for r in rows:
        e, c, d, v = r[:4]
        loaded = r[4] if len(r) > 4 else dt.datetime(2025, 1, 1)
        out.append({
            "entity": e, "code": c, "obs_date": dt.date.fromisoformat(d),
            "value": None if v is None else Decimal(str(v)), "loaded_at": loaded,
        })
    return rows_of(spark, schemas.INDICATOR_OBS, out)


def order(order_id, purchased, status="delivered", delivered=None, estimated=None, customer="c1"):
    return {
        "order_id": order_id, "customer_id": customer, "status": status, "purchased_at": purchased,
        "approved_at": None, "shipped_at": None, "delivered_at": delivered, "estimated_at": estimated,
    }


def orders(spark, rows):
    return rows_of(spark, schemas.SHOP_ORDERS, rows)


def line(order_id, price, freight=0, item_no=1, product="p1", seller="s1"):
    return {
        "order_id": order_id, "item_no": item_no, "product_id": product, "seller_id": seller,
        "shipping_limit_at": dt.datetime(2024, 1, 1),
        "price": None if price is None else Decimal(str(price)),
        "freight": None if freight is None else Decimal(str(freight)),
    }


def lines(spark, rows):
    return rows_of(spark, schemas.ORDER_LINES, rows)


def review(review_id, order_id, score, created=dt.datetime(2024, 1, 10), comment=None, title=None):
    return {
        "review_id": review_id, "order_id": order_id, "score": score, "title": title,
        "comment": comment, "created_at": created, "answered_at": None,
    }


def reviews(spark, rows):
    return rows_of(spark, schemas.SHOP_REVIEWS, rows)
