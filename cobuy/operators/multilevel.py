"""Rules between products and whole categories, mined together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.functions.errors import check_thresholds
from cobuy.functions.exprs import UNKNOWN_CATEGORY
from cobuy.operators.growth import grow_sets
from cobuy.operators.mining import MinedItemsets, association_rules, min_count
from cobuy.sources.tables import cut_lineage

#: First letters that tell categories and products apart; categories sort first.
CATEGORY, PRODUCT = "c", "p"


def basket_elements(baskets: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per basket: ``tail``, its products and their categories in order.

    Each element has a ``name``, which starts with its level's letter, and its
    ``own`` categories (none for a category). Products are looked up by trimmed
    name; one that the catalog lacks is in the category ``Unknown``.
    """
    known = catalog.groupBy(F.col("product_name").alias("name")).agg(F.collect_set(F.concat(F.lit(CATEGORY), "category")).alias("own"))
    sold = baskets.select("transaction_id", F.explode("items").alias("item")).withColumn("name", F.trim("item")).join(known, "name", "left")
    own = F.coalesce("own", F.array(F.lit(CATEGORY + UNKNOWN_CATEGORY)))
    products = sold.groupBy("transaction_id").agg(F.collect_list(F.struct(F.concat(F.lit(PRODUCT), "item").alias("name"), own.alias("own"))).alias("products"))
    categories = F.transform(F.array_distinct(F.flatten("products.own")), lambda c: F.struct(c.alias("name"), F.array().cast("array<string>").alias("own")))
    return products.select(F.array_sort(F.concat(categories, "products")).alias("tail"))


def mine_elements(baskets: DataFrame, catalog: DataFrame, min_support: float) -> MinedItemsets:
    """Frequent sets of products and categories, none with a product and one of its own categories.

    Such a pair says nothing, but every basket with the product holds it, so it
    is kept from growing at all: once a set has a category, the products in it
    leave the remainder. Elements that are not frequent alone are dropped first;
    then many baskets are alike, and equal remainders are counted as one row.
    """
    rows = cut_lineage(basket_elements(baskets, catalog), "elements")
    n = rows.count()
    least = max(min_count(min_support, n), 1)
    counted = rows.select(F.explode("tail.name").alias("name")).groupBy("name").count().filter(F.col("count") >= least)
    # At most a basket's mean size divided by the support.
    frequent = [r["name"] for r in counted.select("name").collect()]
    common = rows.select(F.filter("tail", lambda x: x["name"].isin(frequent)).alias("tail"))

    def extend(remainders: DataFrame) -> DataFrame:
        return remainders.select("items", "baskets", "tail", F.posexplode("tail").alias("at", "next")).select(
            F.concat("items", F.array("next.name")).alias("items"),
            "baskets",
            F.filter(F.slice("tail", F.col("at") + 2, F.size("tail")), lambda x: ~F.array_contains(x["own"], F.col("next.name"))).alias("tail"),
        )

    def merge(remainders: DataFrame) -> DataFrame:
        return remainders.groupBy("items", "tail").agg(F.sum("baskets").alias("baskets"))

    start = common.select(F.array().cast("array<string>").alias("items"), "tail", F.lit(1).cast("long").alias("baskets"))
    found = grow_sets(merge(start), extend, [F.sum("baskets").alias("freq")], F.col("freq") >= least, merge)
    return MinedItemsets(found, counted, [], min_support, n)


def multilevel_rules(baskets: DataFrame, catalog: DataFrame, min_support: float = 0.01, min_confidence: float = 0.2) -> DataFrame:
    """Association rules whose sides may hold products and categories.

    Support, confidence and lift are those of ``association_rules``, whose rules
    are all among these. Rare products still count towards their category.
    """
    check_thresholds(min_support, min_confidence)
    rules = association_rules(mine_elements(baskets, catalog, min_support), min_confidence)

    def side(level: str):
        return F.transform(F.filter("antecedent", lambda x: F.left(x, F.lit(1)) == level), lambda x: F.substring(x, 2, 1 << 30))

    return rules.select(
        side(PRODUCT).alias("antecedent_products"),
        side(CATEGORY).alias("antecedent_categories"),
        F.substring("consequent", 2, 1 << 30).alias("consequent"),
        F.when(F.left("consequent", F.lit(1)) == PRODUCT, "product").otherwise("category").alias("consequent_level"),
        "confidence",
        "lift",
        "support",
    )
