"""Exploration queries an analyst runs over mined itemsets and rules.

Filters, bounds, sorted listings, the association graph and per-product
pairings. Each takes any rules or itemsets DataFrame, so filtered or reloaded
results work as well as freshly mined ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.functions.exprs import DISPLAY_ARROW, itemset_order, rule_order
from cobuy.functions.ranking import global_rank, one_row, top_k, top_k_per_group
from cobuy.operators.insights import ITEMSET_COLUMNS, RULE_COLUMNS, single_antecedent


def overview(raw_lines: DataFrame, num_itemsets: DataFrame, num_rules: DataFrame) -> DataFrame:
    """Distinct raw transaction ids and product names next to pattern counts.

    ``num_itemsets`` and ``num_rules`` are one-row counts. Raw ids and names
    count as stored: blanks are values, nulls are not.
    """
    raw = raw_lines.agg(
        F.count_distinct("transaction_id").cast("long").alias("num_transactions"),
        F.count_distinct("product_name").cast("long").alias("num_products"),
    )
    return one_row(raw, num_itemsets, num_rules).select("num_transactions", "num_products", "num_itemsets", "num_rules")


def filter_rules(
    rules: DataFrame, min_support: float = 0.0, min_confidence: float = 0.0, min_lift: float = 0.0
) -> DataFrame:
    """Rules on or above all three floors, ranked in rule order."""
    kept = rules.filter(
        (F.col("support") >= F.lit(float(min_support)))
        & (F.col("confidence") >= F.lit(float(min_confidence)))
        & (F.col("lift") >= F.lit(float(min_lift)))
    )
    return global_rank(kept.select(*RULE_COLUMNS), rule_order())


def rule_metric_bounds(rules: DataFrame) -> DataFrame:
    """Largest support (null with no rules) and the larger of 1 and the largest lift."""
    return rules.agg(
        F.max("support").alias("max_support"),
        F.greatest(F.coalesce(F.max("lift"), F.lit(1.0)), F.lit(1.0)).alias("max_lift_bound"),
    )


def sort_itemsets(itemsets: DataFrame, sort_col: str = "support") -> DataFrame:
    """All itemsets ranked by ``sort_col`` descending, then count and label."""
    if sort_col not in ("support", "freq", "num_items"):
        raise ValueError(f"sort column must be support, freq or num_items, got {sort_col!r}")
    return global_rank(itemsets.select(*ITEMSET_COLUMNS), [F.col(sort_col).desc(), *itemset_order()])


def top_products(itemsets: DataFrame, top_n: int = 15) -> DataFrame:
    """The ``top_n`` one-item itemsets by count, then name."""
    singles = itemsets.filter(F.col("num_items") == 1).select(
        F.col("items")[0].alias("product_name"), "freq", "support"
    )
    return top_k(singles, [F.col("freq").desc(), F.col("product_name").asc()], top_n)


def network_edges(rules: DataFrame, top_n: int = 20) -> DataFrame:
    """Directed edges from one-to-one rules among the ``top_n`` rules by rule order.

    The limit is applied before the one-item filter, so fewer than ``top_n``
    edges are expected.
    """
    top = top_lift_rules_for_graph(rules, top_n)
    return single_antecedent(top).select(
        F.col("antecedent")[0].alias("src"), F.col("consequent").alias("dst"), F.col("lift").alias("weight")
    )


def top_lift_rules_for_graph(rules: DataFrame, top_n: int) -> DataFrame:
    return rules.select(*RULE_COLUMNS).orderBy(*rule_order()).limit(top_n)


def network_nodes(edges: DataFrame) -> DataFrame:
    """Every edge endpoint with its out- and in-degree."""
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("dst").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("e")
    )
    return ends.groupBy(F.col("e.node").alias("node")).agg(
        F.sum("e.o").cast("long").alias("out_degree"), F.sum("e.i").cast("long").alias("in_degree")
    )


def top_cross_sell(rules: DataFrame, top_n: int = 15) -> DataFrame:
    """The ``top_n`` one-product rules in rule order, labelled ``A → C`` for display."""
    ranked = top_k(single_antecedent(rules).select(*RULE_COLUMNS), rule_order(), top_n)
    return ranked.select(
        "rank",
        F.concat(F.col("antecedent")[0], F.lit(DISPLAY_ARROW), F.col("consequent")).alias("rule"),
        F.col("antecedent")[0].alias("product"),
        "consequent",
        "confidence",
        "lift",
        "support",
    )


def searchable_products(itemsets: DataFrame) -> DataFrame:
    """Distinct frequent single products, numbered in name order."""
    names = itemsets.filter(F.col("num_items") == 1).select(F.col("items")[0].alias("product_name")).distinct()
    return global_rank(names, [F.col("product_name").asc()], name="position")


def product_pairings(rules: DataFrame, product: str, top_n: int = 10) -> DataFrame:
    """The ``top_n`` rules whose antecedent holds ``product`` (whole, trimmed names)."""
    wanted = product.strip(" ")
    hit = rules.filter(F.exists("antecedent", lambda x: F.trim(x) == F.lit(wanted)))
    ranked = top_k(hit.select(*RULE_COLUMNS), rule_order(), top_n)
    return ranked.select(F.lit(wanted).alias("product"), "rank", *RULE_COLUMNS)


def most_frequent_product(itemsets: DataFrame) -> DataFrame:
    """One row: the single item with the highest count, ties to the smallest name."""
    singles = itemsets.filter(F.col("num_items") == 1).select(F.col("items")[0].alias("product"), "freq")
    return singles.orderBy(F.col("freq").desc(), F.col("product").asc()).limit(1).select("product")


def product_pairings_for_top_product(rules: DataFrame, itemsets: DataFrame, top_n: int = 10) -> DataFrame:
    """Pairings of the most frequent single product, chosen inside the plan.

    The product is joined in as a one-row table, so nothing is collected.
    """
    product = most_frequent_product(itemsets).select(F.trim("product").alias("product"))
    exploded = rules.select(*RULE_COLUMNS, F.explode(F.array_distinct(F.transform("antecedent", F.trim))).alias("product"))
    hit = exploded.join(F.broadcast(product), "product")
    ranked = top_k(hit.select("product", *RULE_COLUMNS), rule_order(), top_n)
    return ranked.select("product", "rank", *RULE_COLUMNS)


def product_recommendations(rules: DataFrame, top_n: int = 10) -> DataFrame:
    """For each trimmed antecedent product, its ``top_n`` rules in rule order.

    A rule is listed once under each distinct product of its antecedent. The
    per-product limit is a partitioned window, which Spark runs with a
    group limit; a hot product only has as many rows as rules mention it.
    """
    exploded = rules.select(*RULE_COLUMNS, F.explode(F.array_distinct(F.transform("antecedent", F.trim))).alias("product"))
    return top_k_per_group(exploded, ["product"], rule_order(), top_n).select("product", "rank", *RULE_COLUMNS)


def filter_rule_counts(
    rules: DataFrame, min_support: float = 0.0, min_confidence: float = 0.0, min_lift: float = 0.0
) -> DataFrame:
    """One row: rules passing the floors (``shown``) and all rules (``total``)."""
    passes = (
        (F.col("support") >= F.lit(float(min_support)))
        & (F.col("confidence") >= F.lit(float(min_confidence)))
        & (F.col("lift") >= F.lit(float(min_lift)))
    )
    return rules.agg(F.count_if(passes).cast("long").alias("shown"), F.count(F.lit(1)).cast("long").alias("total"))


def category_lift_wide(matrix: DataFrame) -> DataFrame:
    """The category lift matrix pivoted: one row per antecedent label, one column per consequent label.

    The pivot values are the distinct consequent labels, a set bounded by
    the catalog's categories.
    """
    return matrix.groupBy("antecedent_category").pivot("consequent_category").agg(F.first("avg_lift"))


def insight_types(feed: DataFrame) -> DataFrame:
    """The distinct insight types present in a feed, in name order."""
    return feed.select("insight_type").distinct().orderBy("insight_type")
