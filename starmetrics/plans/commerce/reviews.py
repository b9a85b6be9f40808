"""Review measures: scores per month, distribution, categories, terms, delivery.

Reviews are one row per review and attach to orders only. Grouping them by a
product attribute goes through the distinct (order, category) bridge, so a
review counts once per category however many lines of that category the
order has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmetrics.functions.dates import month_index, month_start_of_index, whole_days_floor
from starmetrics.functions.nulls import blank_sub, count_or_null
from starmetrics.operators.materialize import materialize
from starmetrics.operators.ranking import top_k
from starmetrics.operators.stats import likelihood_ratio, pearson
from starmetrics.plans.commerce.prepare import is_delivered, product_categories
from starmetrics.sources.tables import read_table

# Portuguese stop words removed from review terms ('não' is kept on purpose).
STOP_WORDS_PT = [
    "a", "o", "e", "os", "as", "de", "da", "do", "em", "no", "na",
    "que", "um", "uma", "com", "para", "é", "foi", "mas", "meu", "minha",
]


def review_measures(reviews: DataFrame, by: Sequence[str]) -> DataFrame:
    """Review count, mean score, five-star and low-star rates and NPS per ``by``.

    Rates count rows (a NULL score stays in the denominator) and are NULL
    when their numerator is 0; NPS treats one NULL rate as 0.
    """
    score = F.col("score")
    agg = reviews.groupBy(*by).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(score).alias("mean_score"),
        count_or_null(score == 5).alias("fives"),
        count_or_null(score.isin(1, 2)).alias("lows"),
    )
    n = F.col("reviews")
    # (fives - lows) * 100 / n in one division, so exact halves round up.
    nps = F.round(blank_sub("fives", "lows") * 100.0 / n, 1)
    return agg.select(
        *by,
        "reviews",
        "mean_score",
        (F.col("fives") / n).alias("five_star_rate"),
        (F.col("lows") / n).alias("low_star_rate"),
        nps.alias("nps"),
    )


def review_metrics(reviews: DataFrame) -> DataFrame:
    """Per review month: count, mean score, five-star and low-star rates, NPS."""
    r = reviews.withColumn("m", month_index("created_at"))
    out = review_measures(r, ["m"])
    return out.select(month_start_of_index("m").alias("month_start"), *[c for c in out.columns if c != "m"])


def review_distribution(reviews: DataFrame) -> DataFrame:
    """Count and share of review rows per score (NULL score included)."""
    c = reviews.groupBy("score").agg(F.count(F.lit(1)).alias("reviews"))
    total = F.sum("reviews").over(Window.partitionBy())
    return c.select("score", "reviews", (F.col("reviews") / total).alias("share"))


def review_by_category_month(reviews, orders, lines, products, names) -> DataFrame:
    """Mean score per category and purchase month, each review once per category."""
    o = orders.select("order_id", month_index("purchased_at").alias("m"))
    bridge = (
        lines.select("order_id", "product_id")
        .join(product_categories(products, names).select("product_id", "category_en"), "product_id", "left")
        .select("order_id", "category_en")
        .distinct()
        .join(o, "order_id", "inner")
    )
    r = reviews.filter(F.col("score").isNotNull()).select("order_id", "score")
    j = r.join(bridge, "order_id", "inner")
    agg = j.groupBy("category_en", "m").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("score").alias("mean_score")
    )
    return agg.select("category_en", month_start_of_index("m").alias("month_start"), "reviews", "mean_score")


def _words(comment: str) -> Column:
    """Maximal runs of Unicode letters, lower-cased."""
    return F.regexp_extract_all(F.lower(comment), F.lit(r"\p{L}+"), 0)


def negative_review_terms(reviews: DataFrame, k: int = 20, stop_words=STOP_WORDS_PT) -> DataFrame:
    """Most frequent words in comments of reviews scored 1 or 2.

    Words are maximal runs of Unicode letters after lower-casing; the count
    is a partial aggregation per word, so a very common word costs one row
    per partition before the shuffle.
    """
    r = reviews.filter(F.col("score").isin(1, 2) & F.col("comment").isNotNull())
    words = r.select(F.explode(_words("comment")).alias("word"))
    words = words.filter(~F.col("word").isin(*stop_words))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    t = top_k(counts, k, [F.col("occurrences").desc(), F.col("word").asc()])
    return t.select(F.col("position").cast("int"), "word", "occurrences")


def bad_review_phrases(reviews: DataFrame) -> DataFrame:
    """Two-word phrases of comments scored 1 or 2, with the evidence that they belong to bad reviews.

    ``score`` is the log-likelihood ratio of the phrase's counts in bad and in
    other comments against equal shares in both; it is negative for phrases that
    bad reviews use less. Phrases are counted before anything is shuffled, so a
    very common one costs one row per task.
    """
    scored = reviews.filter(F.col("score").isNotNull() & F.col("comment").isNotNull())
    words = scored.select((F.col("score") <= 2).alias("low"), _words("comment").alias("words")).filter(F.size("words") >= 2)
    rest = F.size("words") - 1
    pairs = F.zip_with(F.slice("words", 1, rest), F.slice("words", 2, rest), lambda a, b: F.concat(a, F.lit(" "), b))
    counts = words.select("low", F.explode(pairs).alias("phrase")).groupBy("phrase")
    counts = materialize(counts.agg(F.count_if("low").alias("low_count"), F.count_if(~F.col("low")).alias("other_count")))
    totals = F.broadcast(counts.agg(F.sum("low_count").alias("low_total"), F.sum("other_count").alias("other_total")))
    return counts.filter("low_count > 0").crossJoin(totals).select(
        "phrase", "low_count", "other_count", F.round(likelihood_ratio("low_count", "other_count", "low_total", "other_total"), 2).alias("score")
    )


def delivery_vs_review(orders: DataFrame, reviews: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: delivery days against mean review score of the order."""
    per_order = (
        reviews.filter(F.col("score").isNotNull())
        .groupBy("order_id")
        .agg(F.avg("score").alias("y"))
    )
    d = orders.filter(is_delivered() & F.col("delivered_at").isNotNull()).select(
        "order_id", "customer_id", whole_days_floor("purchased_at", "delivered_at").alias("x")
    )
    pairs = d.join(per_order, "order_id", "inner").join(
        customers.select("customer_id", "state"), "customer_id", "left"
    )
    return pairs.groupBy("state").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("x").alias("mean_delivery_days"),
        F.avg("y").alias("mean_score"),
        pearson("x", "y").alias("correlation"),
    )


def review_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``review_metrics`` over the raw tables of ``data_dir``."""
    return review_metrics(read_table(spark, data_dir, "shop_reviews"))


def review_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``review_distribution`` over the raw tables of ``data_dir``."""
    return review_distribution(read_table(spark, data_dir, "shop_reviews"))


def review_by_category_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``review_by_category_month`` over the raw tables of ``data_dir``."""
    names = ("shop_reviews", "shop_orders", "order_lines", "shop_products", "category_names")
    t = [read_table(spark, data_dir, n) for n in names]
    return review_by_category_month(*t)


def negative_review_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``negative_review_terms`` over the raw tables of ``data_dir``."""
    return negative_review_terms(read_table(spark, data_dir, "shop_reviews"))


def delivery_vs_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``delivery_vs_review`` over the raw tables of ``data_dir``."""
    return delivery_vs_review(
        read_table(spark, data_dir, "shop_orders"),
        read_table(spark, data_dir, "shop_reviews"),
        read_table(spark, data_dir, "shoppers"),
    )


def bad_review_phrases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``bad_review_phrases`` over the raw reviews of ``data_dir``."""
    return bad_review_phrases(read_table(spark, data_dir, "shop_reviews"))
