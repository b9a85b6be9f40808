"""Counting violations of key, not-null and reference rules in raw tables.

Constraints are not enforced at write time in a data lake; this job reports
how many rows break each rule instead. Rules about the same key are counted in
one aggregation, and all of these run as branches of one plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    rule_id: str
    kind: str  # unique, not_null or reference
    table: str
    columns: tuple[str, ...]
    target_table: str | None = None
    target_column: str | None = None


# The audited rules: id, kind, table, columns and, for references, the target.
RULES = [
    Rule("r1", "unique", "shop_orders", ("order_id",)),
    Rule("r2", "unique", "shoppers", ("customer_id",)),
    Rule("r3", "unique", "shop_products", ("product_id",)),
    Rule("r4", "unique", "shop_reviews", ("review_id",)),
    Rule("r5", "unique", "order_lines", ("order_id", "item_no")),
    Rule("r6", "unique", "indicator_obs", ("entity", "code", "obs_date")),
    Rule("r7", "not_null", "order_lines", ("price",)),
    Rule("r8", "not_null", "indicator_obs", ("value",)),
    Rule("r9", "reference", "shop_orders", ("customer_id",), "shoppers", "customer_id"),
    Rule("r10", "reference", "order_lines", ("order_id",), "shop_orders", "order_id"),
    Rule("r11", "reference", "order_lines", ("product_id",), "shop_products", "product_id"),
    Rule("r12", "reference", "shop_reviews", ("order_id",), "shop_orders", "order_id"),
    Rule("r13", "reference", "indicator_obs", ("code",), "indicator_catalog", "code"),
]


def _key_of(rule: Rule, rules: Sequence[Rule]) -> tuple[str, tuple[str, ...]]:
    """Table and columns of the key by which ``rule`` is counted."""
    if rule.kind == "reference":
        return rule.target_table, (rule.target_column,)
    if rule.kind == "not_null":  # counted along with a key of the same table, if one is checked
        return next(((u.table, u.columns) for u in rules if u.kind == "unique" and u.table == rule.table), (rule.table, rule.columns))
    if rule.kind == "unique":
        return rule.table, rule.columns
    raise ValueError(f"unknown rule kind {rule.kind}")


def count_violations(table: str, columns: Sequence[str], rules: Sequence[Rule], tables: dict[str, DataFrame]) -> DataFrame:
    """One row (rule_id, table_name, rule_kind, violations) for each of the ``rules`` about one key of ``table``.

    The key's rows and all rows that refer to it are counted per key value, so
    each table is read once and nothing is joined.
    """
    keys = [f"k{i}" for i in range(len(columns))]
    empty = {r.rule_id: r.columns[0] for r in rules if r.kind == "not_null"}
    own = [F.col(c).isNull().cast("long").alias(name) for name, c in empty.items()]
    rows = tables[table].select(*[F.col(c).alias(k) for c, k in zip(columns, keys)], F.lit("").alias("source"), *own)
    for r in rules:
        if r.kind == "reference":
            none = [F.lit(0).cast("long").alias(name) for name in empty]
            rows = rows.unionByName(tables[r.table].select(F.col(r.columns[0]).alias("k0"), F.lit(r.rule_id).alias("source"), *none))
    counts = [F.count_if(F.col("source") == r.rule_id).alias(r.rule_id) for r in rules if r.kind == "reference"]
    per_key = rows.groupBy(*keys).agg(F.count_if(F.col("source") == "").alias("n"), *counts, *[F.sum(c).alias(c) for c in empty])
    complete = reduce(lambda x, y: x & y, [F.col(k).isNotNull() for k in keys])
    broken = {
        "unique": lambda r: F.when(complete & (F.col("n") > 1), F.col("n") - 1),
        "reference": lambda r: F.when(complete & (F.col("n") == 0), F.col(r.rule_id)),
        "not_null": lambda r: F.col(r.rule_id),
    }
    sums = per_key.agg(*[F.coalesce(F.sum(broken[r.kind](r)), F.lit(0)).alias(r.rule_id) for r in rules])
    named = [
        F.struct(F.lit(r.rule_id).alias("rule_id"), F.lit(r.table).alias("table_name"), F.lit(r.kind).alias("rule_kind"), F.col(r.rule_id).alias("violations"))
        for r in rules
    ]
    return sums.select(F.inline(F.array(*named)))


def constraint_audit(tables: dict[str, DataFrame], rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per rule with its violation count; rules about the same key share one aggregation."""
    by_key: dict[tuple[str, tuple[str, ...]], list[Rule]] = {}
    for r in rules:
        by_key.setdefault(_key_of(r, rules), []).append(r)
    return reduce(DataFrame.unionByName, [count_violations(*key, group, tables) for key, group in by_key.items()])


# Jobs over a data folder --------------------------------------------------


def constraint_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``constraint_audit`` over the raw tables of ``data_dir``."""
    names = {r.table for r in RULES} | {r.target_table for r in RULES if r.target_table}
    tables = {n: read_table(spark, data_dir, n) for n in names}
    return constraint_audit(tables)
