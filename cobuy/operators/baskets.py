"""Baskets: the set of product names bought in one transaction or order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.functions.exprs import not_blank
from cobuy.operators.clean import lines_by_transaction, survivors_of


def baskets(
    clean: DataFrame,
    group: str = "transaction_id",
    item: str = "product_name",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per group: sorted distinct item names, and their number.

    ``clean`` are clean line items (see ``dedup_lines``). Names are kept as
    stored, so two spellings are two items and two ids with one name are one.
    ``keep`` names per-transaction attributes (such as ``timestamp`` or
    ``customer_id``, equal on all lines of a transaction) carried along as
    their smallest value.
    """
    return (
        clean.groupBy(group)
        .agg(F.array_sort(F.collect_set(item)).alias("items"), *[F.min(c).alias(c) for c in keep])
        .withColumn("num_items", F.size("items"))
        .filter(F.col("num_items") > 0)
        .select(group, "items", "num_items", *keep)
    )


def _field(name: str):
    return lambda x: x[name]


def baskets_from_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw line items to baskets: cleaning and grouping in one shuffle.

    Equal to ``baskets(dedup_lines(lines))``: each transaction's valid lines
    are gathered once, survivors picked inside the array, and their names
    deduplicated and sorted, with no second aggregation.
    """
    grouped = lines_by_transaction(lines)
    surv = survivors_of()
    return grouped.select(
        "transaction_id",
        F.array_sort(F.array_distinct(F.transform(surv, lambda x: x["product_name"]))).alias("items"),
        *[F.array_min(F.transform(surv, _field(c))).alias(c) for c in keep],
    ).select("transaction_id", "items", F.size("items").alias("num_items"), *keep)


def basket_stats(clean: DataFrame) -> DataFrame:
    """Number of baskets (the support denominator N) and of distinct names."""
    return clean.agg(
        F.count_distinct("transaction_id").cast("long").alias("num_transactions"),
        F.count_distinct("product_name").cast("long").alias("num_unique_products"),
    )


def basket_stats_from_baskets(baskets_df: DataFrame) -> DataFrame:
    """``basket_stats`` read off baskets already built: their number and distinct items.

    A basket's items are the distinct surviving names of its transaction, so
    the union of all items is the set of names among clean lines. No basket is
    empty, so those at the first position count the baskets in the same pass.
    """
    return baskets_df.select(F.posexplode("items").alias("at", "name")).agg(
        F.count_if(F.col("at") == 0).cast("long").alias("num_transactions"),
        F.count_distinct("name").cast("long").alias("num_unique_products"),
    )


def clean_order_baskets(orders: DataFrame) -> DataFrame:
    """Online orders as baskets.

    Identical repeated rows count once (rows sharing an order id are copies,
    so one row per id is kept); list elements that are null or blank are
    dropped, others kept as stored; orders left with no element give no row.
    """
    distinct_orders = orders.select("order_id", "customer_id", "placed_at", "items").dropDuplicates(["order_id"])
    return (
        distinct_orders.withColumn(
            "items",
            F.array_sort(F.array_distinct(F.filter(F.col("items"), lambda x: not_blank(x)))),
        )
        .withColumn("num_items", F.size("items"))
        .filter(F.col("items").isNotNull() & (F.col("num_items") > 0))
    )
