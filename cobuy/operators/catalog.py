"""Product dimension derived from clean line items, and approximate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def product_catalog(clean: DataFrame) -> DataFrame:
    """One row per product name: smallest id, most common category, line count.

    The first aggregate is per (name, category) and combines map-side, so a
    hot product costs one partial row per task; the second folds categories
    per name, choosing the most frequent non-null one, ties to the smallest.
    """
    per_cat = clean.groupBy("product_name", "category").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.min("product_id").alias("pid")
    )
    return per_cat.groupBy("product_name").agg(
        F.min("pid").alias("product_id"),
        F.min(F.when(F.col("category").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("category").alias("cat"))))
        .getField("cat")
        .alias("category"),
        F.sum("n").cast("long").alias("num_lines"),
    )


def approx_overview(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct transactions, products and customers.

    One pass with a fixed-size sketch per column; with a relative standard
    deviation of 1% the estimates fall within 5% with high probability.
    """
    return raw.agg(
        F.approx_count_distinct("transaction_id", rsd).cast("double").alias("est_transactions"),
        F.approx_count_distinct("product_name", rsd).cast("double").alias("est_products"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("est_customers"),
    )


def item_frequencies(baskets: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Names held by at least ``min_share`` of the baskets, with their share.

    A single pass over exploded baskets; the hash aggregate keeps one counter
    per distinct name in each task, so memory is bounded by the vocabulary,
    not by the data, and counts are exact.
    """
    counts = baskets.select(F.posexplode("items").alias("at", "product_name")).groupBy("product_name").agg(
        F.count(F.lit(1)).alias("freq"), F.count_if(F.col("at") == 0).alias("first")
    )
    # Every basket has one item at its first position. One row per name reaches the window.
    share = F.col("freq") / F.sum("first").over(Window.partitionBy())
    return counts.select("product_name", share.alias("est_support")).filter(F.col("est_support") >= F.lit(float(min_share)))
