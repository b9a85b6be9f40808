"""City names that are probably misspelt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.operators.materialize import materialize
from starmetrics.plans.commerce.customers import plain_name
from starmetrics.sources.tables import read_table


def deletion_keys(name: Column) -> Column:
    """``name`` and all that is left of it when one character is taken out.

    Two names that differ by one inserted, deleted or replaced character share
    at least one of these keys.
    """
    without = lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))
    return F.array_distinct(F.array_append(F.transform(F.sequence(F.lit(1), F.length(name)), without), name))


def city_name_suspects(*places: DataFrame) -> DataFrame:
    """Pairs of city names of one state that are one edit apart, the rarer one as the suspect.

    ``places`` are tables with ``state`` and ``city``; every row is one use of
    its city. Names are compared in one spelling (``plain_name``), each only with
    those that share a deletion key. Of two names used equally often the later
    one by code point is the suspect.
    """
    uses = None
    for place in places:
        counted = place.filter("state IS NOT NULL AND city IS NOT NULL").groupBy("state", "city").agg(F.count(F.lit(1)).alias("uses"))
        uses = counted if uses is None else uses.unionByName(counted)
    named = uses.groupBy("state", plain_name(F.col("city")).alias("name")).agg(F.sum("uses").alias("uses")).filter("name != ''")
    keyed = materialize(named).select("state", "name", "uses", F.explode(deletion_keys(F.col("name"))).alias("key"))
    other = keyed.select("state", "key", F.col("name").alias("likely_city"), F.col("uses").alias("likely_uses"))
    likelier = (F.col("likely_uses") > F.col("uses")) | (F.col("likely_uses") == F.col("uses")) & (F.col("likely_city") < F.col("name"))
    pairs = keyed.join(other, ["state", "key"]).filter(likelier & (F.levenshtein("name", "likely_city") == 1))
    return pairs.select("state", F.col("name").alias("city"), "likely_city", F.col("uses").alias("city_uses"), "likely_uses").distinct()


def city_name_suspects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``city_name_suspects`` over the cities of shoppers and movements of ``data_dir``."""
    return city_name_suspects(read_table(spark, data_dir, "shoppers"), read_table(spark, data_dir, "movements"))
