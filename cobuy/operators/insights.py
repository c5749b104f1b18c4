"""Business insights from itemsets and rules: rankings, categories, the feed.

Every ranking is a distributed top-k (``orderBy().limit()``) in a total
order; rows are numbered after the limit, so no window ever sees more than k
rows. Category labels come from a catalog table through equi-joins.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.functions.exprs import (
    RULE_ARROW,
    UNKNOWN_CATEGORY,
    itemset_order,
    label,
    round_half_up,
    rule_order,
)
from cobuy.functions.ranking import top_k

RULE_COLUMNS = ["antecedent", "consequent", "confidence", "lift", "support"]
ITEMSET_COLUMNS = ["items", "num_items", "freq", "support"]

# Insight types of the feed, in the order their sections are stacked.
INSIGHT_TYPES = [
    "Frequent Combination",
    "Strong Association",
    "Cross-Selling Opportunity",
    "High Lift Pair",
    "Category-Level Relationship",
]


def top_combinations(itemsets: DataFrame, top_n: int = 15) -> DataFrame:
    """The ``top_n`` most frequent itemsets of two or more items."""
    return top_k(itemsets.filter(F.col("num_items") >= 2).select(*ITEMSET_COLUMNS), itemset_order(), top_n)


def strong_associations(rules: DataFrame, top_n: int = 15, min_lift: float = 1.0) -> DataFrame:
    """The ``top_n`` rules by rule order among those with lift strictly above ``min_lift``."""
    return top_k(rules.filter(F.col("lift") > F.lit(float(min_lift))).select(*RULE_COLUMNS), rule_order(), top_n)


def single_antecedent(rules: DataFrame) -> DataFrame:
    return rules.filter(F.size("antecedent") == 1)


def cross_sell(rules: DataFrame, top_n: int = 15, min_confidence: float = 0.3, min_lift: float = 1.2) -> DataFrame:
    """One-product rules with inclusive confidence and lift floors, best first."""
    kept = single_antecedent(rules).filter(
        (F.col("confidence") >= F.lit(float(min_confidence))) & (F.col("lift") >= F.lit(float(min_lift)))
    )
    ranked = top_k(kept.select(*RULE_COLUMNS), rule_order(), top_n)
    return ranked.select(
        "rank", F.col("antecedent")[0].alias("product"), "consequent", "confidence", "lift", "support"
    )


def top_lift_rules(rules: DataFrame, top_n: int = 15) -> DataFrame:
    """The ``top_n`` rules in rule order, any antecedent size."""
    return top_k(rules.select(*RULE_COLUMNS), rule_order(), top_n)


def item_categories(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Category label of each rule side.

    Each item (trimmed) is looked up by name in the catalog; an unknown item
    gets ``Unknown``. A side's label is its items' distinct categories,
    sorted and joined with ', '. The rule key is exploded into one row per
    (rule, side, item), joined to a name-to-category table of at most one row
    per (name, category), and folded back per rule.
    """
    names = catalog.select(F.col("product_name").alias("__name"), F.col("category").alias("__cat")).distinct()
    keyed = rules.select("antecedent", "consequent")
    sides = keyed.select(
        "antecedent",
        "consequent",
        F.explode(
            F.array_union(
                F.transform("antecedent", lambda x: F.struct(F.lit("a").alias("side"), x.alias("item"))),
                F.array(F.struct(F.lit("c").alias("side"), F.col("consequent").alias("item"))),
            )
        ).alias("__s"),
    ).select("antecedent", "consequent", F.col("__s.side").alias("side"), F.trim(F.col("__s.item")).alias("__name"))
    looked_up = sides.join(names, "__name", "left").withColumn(
        "__cat", F.coalesce(F.col("__cat"), F.lit(UNKNOWN_CATEGORY))
    )
    folded = looked_up.groupBy("antecedent", "consequent").agg(
        F.array_sort(F.collect_set(F.when(F.col("side") == "a", F.col("__cat")))).alias("a"),
        F.array_sort(F.collect_set(F.when(F.col("side") == "c", F.col("__cat")))).alias("c"),
    )
    return folded.select(
        "antecedent",
        "consequent",
        label("a").alias("antecedent_category"),
        label("c").alias("consequent_category"),
    )


def rule_categories(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rules with the category labels of both sides."""
    return item_categories(rules, catalog)


def category_pairs(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per unequal category-label pair: mean confidence, mean lift and rule count."""
    labelled = item_categories(rules, catalog).join(rules.select(*RULE_COLUMNS), ["antecedent", "consequent"])
    return (
        labelled.filter(F.col("antecedent_category") != F.col("consequent_category"))
        .groupBy("antecedent_category", "consequent_category")
        .agg(
            F.avg("confidence").alias("avg_confidence"),
            F.avg("lift").alias("avg_lift"),
            F.count(F.lit(1)).cast("long").alias("num_rules"),
        )
    )


def category_relationships(rules: DataFrame, catalog: DataFrame, top_n: int = 15) -> DataFrame:
    """The ``top_n`` category pairs by mean lift (rounded to 9 places), then labels."""
    order = [
        F.round(F.col("avg_lift"), 9).desc(),
        F.col("antecedent_category").asc(),
        F.col("consequent_category").asc(),
    ]
    return top_k(category_pairs(rules, catalog), order, top_n)


def category_lift_matrix(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mean lift and rule count for every unequal category-label pair."""
    return category_pairs(rules, catalog).select("antecedent_category", "consequent_category", "avg_lift", "num_rules")


def rule_detail(antecedent: str = "antecedent", consequent: str = "consequent"):
    return F.concat(label(antecedent), F.lit(RULE_ARROW), F.col(consequent))


def insight_feed(itemsets: DataFrame, rules: DataFrame, catalog: DataFrame, top_n: int = 15) -> DataFrame:
    """Five rankings stacked into one tagged table with values rounded to 4 places."""

    def section(df: DataFrame, kind: str, detail, metric: str) -> DataFrame:
        return df.select(
            F.lit(kind).alias("insight_type"),
            F.col("rank").cast("int").alias("rank"),
            detail.alias("detail"),
            F.lit(metric).alias("metric"),
            round_half_up(F.col(metric)).cast("double").alias("value"),
        )

    parts = [
        section(top_combinations(itemsets, top_n), INSIGHT_TYPES[0], label("items"), "support"),
        section(strong_associations(rules, top_n), INSIGHT_TYPES[1], rule_detail(), "lift"),
        section(
            cross_sell(rules, top_n),
            INSIGHT_TYPES[2],
            F.concat(F.col("product"), F.lit(RULE_ARROW), F.col("consequent")),
            "confidence",
        ),
        section(top_lift_rules(rules, top_n), INSIGHT_TYPES[3], rule_detail(), "lift"),
        section(
            category_relationships(rules, catalog, top_n),
            INSIGHT_TYPES[4],
            F.concat(F.col("antecedent_category"), F.lit(RULE_ARROW), F.col("consequent_category")),
            "avg_lift",
        ),
    ]
    feed = parts[0]
    for p in parts[1:]:
        feed = feed.unionByName(p)
    return feed


def insight_counts(feed: DataFrame) -> DataFrame:
    """Rows per insight type; types with no rows are absent."""
    return feed.groupBy("insight_type").agg(F.count(F.lit(1)).cast("long").alias("num_rows"))


def filter_insights(feed: DataFrame, types: Iterable[str]) -> DataFrame:
    """Rows whose type is one of ``types``, matched exactly."""
    wanted = list(types)
    if not wanted:
        return feed.limit(0)
    return feed.filter(F.col("insight_type").isin(wanted))


def rule_quality(rules: DataFrame) -> DataFrame:
    """Mean support, confidence and lift, maximum lift (4 places) and rules with lift above 1."""
    return rules.agg(
        round_half_up(F.avg("support")).cast("double").alias("avg_support"),
        round_half_up(F.avg("confidence")).cast("double").alias("avg_confidence"),
        round_half_up(F.avg("lift")).cast("double").alias("avg_lift"),
        round_half_up(F.max("lift")).cast("double").alias("max_lift"),
        F.count_if(F.col("lift") > 1.0).cast("long").alias("rules_with_lift_above_1"),
    )
