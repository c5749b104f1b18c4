"""Product sets by the revenue that their items earn together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.operators.growth import grow_sets
from cobuy.sources.tables import cut_lineage


def basket_revenues(clean: DataFrame) -> DataFrame:
    """One row per basket: ``tail``, its items in name order with their ``revenue`` and that of all ``later`` items.

    ``clean`` are clean line items. Lines with an infinite price are left out.
    """
    lines = clean.filter(F.col("price") < float("inf")).select("transaction_id", "product_name", (F.col("quantity") * F.col("price")).alias("revenue"))
    items = lines.groupBy("transaction_id", "product_name").agg(F.sum("revenue").alias("revenue"))
    baskets = items.groupBy("transaction_id").agg(F.array_sort(F.collect_list(F.struct(F.col("product_name").alias("item"), "revenue"))).alias("own"))
    later = lambda i: F.aggregate(F.slice("own", i + 2, F.size("own")), F.lit(0.0), lambda total, x: total + x["revenue"])
    return baskets.select(F.transform("own", lambda x, i: F.struct(x["item"].alias("item"), x["revenue"].alias("revenue"), later(i).alias("later"))).alias("tail"))


def revenue_itemsets(clean: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sets whose items earn at least ``min_share`` of all revenue in the baskets that hold them together.

    A set of little revenue can grow into one of more, so counts or revenue
    cannot prune. What can is the most that a set may reach: its own revenue
    plus that of all later items in the same baskets, which no set grown from
    it exceeds. Sets are found however rare they are.
    """
    if not 0.0 < min_share <= 1.0:
        raise ValueError(f"min_share must lie in (0, 1], got {min_share!r}")
    baskets = cut_lineage(basket_revenues(clean), "revenues")
    total = baskets.agg(F.sum(F.col("tail")[0]["revenue"] + F.col("tail")[0]["later"])).first()[0] or 0.0

    def extend(rows: DataFrame) -> DataFrame:
        return rows.select("items", "earned", "tail", F.posexplode("tail").alias("at", "next")).select(
            F.concat("items", F.array("next.item")).alias("items"),
            (F.col("earned") + F.col("next.revenue")).alias("earned"),
            F.col("next.later").alias("later"),
            F.slice("tail", F.col("at") + 2, F.size("tail")).alias("tail"),
        )

    start = baskets.select(F.array().cast("array<string>").alias("items"), F.lit(0.0).alias("earned"), "tail")
    measures = [F.count("*").alias("freq"), F.sum("earned").alias("revenue"), F.sum(F.col("earned") + F.col("later")).alias("reach")]
    # Sums of doubles depend on their order, so the bound leaves a little room.
    found = grow_sets(start, extend, measures, F.col("reach") >= min_share * total * (1 - 1e-9))
    share = F.col("revenue") / F.lit(total)
    return found.filter(F.col("revenue") >= min_share * total).select("items", F.size("items").alias("num_items"), "freq", "revenue", share.alias("revenue_share"))
