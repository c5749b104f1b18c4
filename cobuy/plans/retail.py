"""Batch analyses over a retail data folder.

Each public function takes a Spark session and the folder holding the
Parquet tables (``basket_lines``, ``order_baskets``, ``products``,
``companion_seeds``) and returns a DataFrame. They compose the operators:
raw lines are cleaned and grouped into baskets in one shuffle, baskets are
mined once and the itemsets persisted, and every ranking, roll-up and report
is a lazy plan over those itemsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.functions.errors import check_thresholds
from cobuy.functions.exprs import itemset_order, rule_order
from cobuy.functions.ranking import global_rank, one_row, rank_per_group
from cobuy.operators import baskets as B
from cobuy.operators import catalog as CAT
from cobuy.operators import clean as C
from cobuy.operators import explore as E
from cobuy.operators import insights as I
from cobuy.operators import mining as M
from cobuy.operators import missions, multilevel, placement, revenue, significance
from cobuy.operators import recommend as R
from cobuy.operators import sequences as SEQ
from cobuy.operators.backtest import backtest
from cobuy.sources import tables as T

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.2
TOP_N = 15


# ---------------------------------------------------------------- inputs


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.dedup_lines(T.line_items(spark, data_dir))


def till_baskets(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return B.baskets_from_lines(T.line_items(spark, data_dir), keep=keep)


def mined(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT) -> M.MinedItemsets:
    check_thresholds(min_support, 0.0)
    return M.mine_itemsets(till_baskets(spark, data_dir), min_support)


def itemsets_table(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    return M.frequent_itemsets(mined(spark, data_dir, min_support))


def rules_table(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    check_thresholds(min_support, min_confidence)
    return M.association_rules(mined(spark, data_dir, min_support), min_confidence)


def ranked_rules(rules: DataFrame) -> DataFrame:
    return global_rank(rules.select(*I.RULE_COLUMNS), rule_order())


# ---------------------------------------------------------------- cleaning


def check_line_items(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Validated raw line items, unchanged; raises on unusable input."""
    check_thresholds(min_support, min_confidence)
    from cobuy.sources.lines import read_line_table

    return C.check_line_items(read_line_table(spark, T.table_path(data_dir, "basket_lines")))


def valid_transaction_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.valid_transaction_id(T.line_items(spark, data_dir))


def valid_product_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.valid_product_name(T.line_items(spark, data_dir))


def valid_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.valid_quantity(T.line_items(spark, data_dir))


def valid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.valid_price(T.line_items(spark, data_dir))


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(spark, data_dir)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cleaning_funnel(T.line_items(spark, data_dir))


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return till_baskets(spark, data_dir)


def basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.basket_stats_from_baskets(till_baskets(spark, data_dir))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return CAT.product_catalog(clean_lines(spark, data_dir))


# ---------------------------------------------------------------- mining


def mine_itemsets(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    return mined(spark, data_dir, min_support).itemsets.select("items", "freq")


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    return global_rank(itemsets_table(spark, data_dir, min_support), itemset_order())


def association_rules(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    return ranked_rules(rules_table(spark, data_dir, min_support, min_confidence))


def order_basket_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.clean_order_baskets(T.order_baskets(spark, data_dir))


def clean_order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_basket_table(spark, data_dir)


def mine_order_baskets(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    check_thresholds(min_support, min_confidence)
    m = M.mine_itemsets(order_basket_table(spark, data_dir), min_support)
    return ranked_rules(M.association_rules(m, min_confidence))


def combined_channel_rules(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Rules over till baskets and online orders pooled (their ids never collide)."""
    check_thresholds(min_support, min_confidence)

    pooled = till_baskets(spark, data_dir).select("items").unionByName(order_basket_table(spark, data_dir).select("items"))
    return ranked_rules(M.association_rules(M.mine_itemsets(pooled, min_support), min_confidence))


def rules_by_channel(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Till and online-order rules side by side: each channel mined on its own.

    A full outer join on (antecedent, consequent) shows rules found in one
    channel only (null measures on the other side) and, for rules found in
    both, how much stronger they are online (``lift_diff``).
    """
    check_thresholds(min_support, min_confidence)
    till = rules_table(spark, data_dir, min_support, min_confidence)
    orders = M.mine_itemsets(order_basket_table(spark, data_dir), min_support)
    online = M.association_rules(orders, min_confidence)
    joined = till.select(
        "antecedent", "consequent", F.col("confidence").alias("till_confidence"), F.col("lift").alias("till_lift")
    ).join(
        online.select(
            "antecedent", "consequent", F.col("confidence").alias("online_confidence"), F.col("lift").alias("online_lift")
        ),
        ["antecedent", "consequent"],
        "full",
    )
    return joined.withColumn("lift_diff", F.col("online_lift") - F.col("till_lift"))


# ---------------------------------------------------------------- insights


def top_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.top_combinations(itemsets_table(spark, data_dir), TOP_N)


def strong_associations(spark: SparkSession, data_dir: str, min_lift: float = 1.0) -> DataFrame:
    return I.strong_associations(rules_table(spark, data_dir), TOP_N, min_lift)


def cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.cross_sell(rules_table(spark, data_dir), TOP_N)


def top_lift_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.top_lift_rules(rules_table(spark, data_dir), TOP_N)


def rule_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.rule_categories(rules_table(spark, data_dir), T.catalog(spark, data_dir))


def category_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.category_relationships(rules_table(spark, data_dir), T.catalog(spark, data_dir), TOP_N)


def category_lift_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.category_lift_matrix(rules_table(spark, data_dir), T.catalog(spark, data_dir))


def insight_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    m = mined(spark, data_dir)
    return I.insight_feed(M.frequent_itemsets(m), M.association_rules(m, MIN_CONFIDENCE), T.catalog(spark, data_dir), TOP_N)


def insight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.insight_counts(insight_feed(spark, data_dir))


# Insight types an analyst picks in the insight browser by default.
BROWSED_INSIGHT_TYPES = ["Cross-Selling Opportunity", "Strong Association"]


def filter_insights(spark: SparkSession, data_dir: str, types: list[str] | None = None) -> DataFrame:
    return I.filter_insights(insight_feed(spark, data_dir), BROWSED_INSIGHT_TYPES if types is None else types)


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.rule_quality(rules_table(spark, data_dir))


# ---------------------------------------------------------------- exploration


def _count_frame(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias(name))


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    m = mined(spark, data_dir)
    return E.overview(
        T.line_items(spark, data_dir),
        _count_frame(m.itemsets, "num_itemsets"),
        _count_frame(M.association_rules(m, MIN_CONFIDENCE), "num_rules"),
    )


def filter_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.015,
    min_confidence: float = 0.3,
    min_lift: float = 1.5,
) -> DataFrame:
    return E.filter_rules(rules_table(spark, data_dir), min_support, min_confidence, min_lift)


def rule_metric_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.rule_metric_bounds(rules_table(spark, data_dir))


def sort_itemsets(spark: SparkSession, data_dir: str, sort_col: str = "num_items") -> DataFrame:
    return E.sort_itemsets(itemsets_table(spark, data_dir), sort_col)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.top_products(itemsets_table(spark, data_dir), TOP_N)


def network_edges(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    return E.network_edges(rules_table(spark, data_dir), top_n)


def network_nodes(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    return E.network_nodes(network_edges(spark, data_dir, top_n))


def top_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.top_cross_sell(rules_table(spark, data_dir), TOP_N)


def searchable_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.searchable_products(itemsets_table(spark, data_dir))


def product_pairings(spark: SparkSession, data_dir: str, product: str | None = None) -> DataFrame:
    """Pairings of ``product``, or of the most frequent single product."""
    m = mined(spark, data_dir)
    rules = M.association_rules(m, MIN_CONFIDENCE)
    if product is not None:
        return E.product_pairings(rules, product, 10)
    return E.product_pairings_for_top_product(rules, M.frequent_itemsets(m), 10)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.product_recommendations(rules_table(spark, data_dir), 10)


def checkout_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    b = T.cut_lineage(till_baskets(spark, data_dir), "baskets")
    rules = M.association_rules(M.mine_itemsets(b, MIN_SUPPORT, persist_input=False), MIN_CONFIDENCE)
    return R.checkout_recommendations(b, rules, 3)


def seed_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    b = T.cut_lineage(till_baskets(spark, data_dir), "baskets")
    m = M.mine_itemsets(b, MIN_SUPPORT, persist_input=False)
    return R.seed_recovery(b, T.seeds(spark, data_dir), M.association_rules(m, MIN_CONFIDENCE), m.total)


def purchase_sequences(spark: SparkSession, data_dir: str, min_support: float = 0.05) -> DataFrame:
    """Frequent purchase sequences of up to three items across customers' baskets."""
    b = till_baskets(spark, data_dir, keep=("timestamp", "customer_id"))
    return SEQ.purchase_sequences(T.cut_lineage(b, "baskets"), min_support, 3)


def next_purchase_recommendations(spark: SparkSession, data_dir: str, min_support: float = 0.05) -> DataFrame:
    """Up to three products for each customer's next visit, from the order in which customers buy."""
    b = T.cut_lineage(till_baskets(spark, data_dir, keep=("timestamp", "customer_id")), "baskets")
    # Steps have two items, so longer patterns need not be mined.
    return SEQ.next_purchases(b, SEQ.purchase_sequences(b, min_support, max_items=2), 3)


def backtest_recommendations(spark: SparkSession, data_dir: str, since: str = "2025-10-01") -> DataFrame:
    """Monthly hit rates of checkout recommendations on baskets from ``since`` on, mined from those before."""
    b = T.cut_lineage(till_baskets(spark, data_dir, keep=("timestamp",)), "baskets")
    before = F.col("timestamp") < F.lit(since).cast("timestamp_ntz")
    training = b.filter(before)
    rules = M.association_rules(M.mine_itemsets(training, MIN_SUPPORT, persist_input=False), MIN_CONFIDENCE)
    return backtest(training, b.filter(~before), rules, 3)


def revenue_itemsets(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Product sets that bring in at least ``min_share`` of all revenue, however rare."""
    return revenue.revenue_itemsets(clean_lines(spark, data_dir), min_share)


def multilevel_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules between single products and whole categories."""
    return multilevel.multilevel_rules(till_baskets(spark, data_dir), T.catalog(spark, data_dir), MIN_SUPPORT, MIN_CONFIDENCE)


def significant_rules(spark: SparkSession, data_dir: str, false_share: float = 0.05) -> DataFrame:
    """Association rules that are neither chance finds nor explained by a simpler rule."""
    return significance.significant_rules(mined(spark, data_dir), MIN_CONFIDENCE, false_share)


def placement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shelf groups for all products, so that those bought together stand together."""
    return placement.placement_groups(T.cut_lineage(till_baskets(spark, data_dir).select("items"), "baskets"))


def shopping_missions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The mission of each basket, one of eight kinds of trips by mix of categories.

    The missions themselves, with their number of baskets and mean profile, are
    saved as Parquet in the new folder ``out``, by default one in the session's shared folder.
    """
    profiles, categories = missions.category_profiles(till_baskets(spark, data_dir), T.catalog(spark, data_dir))
    assigned, summary = missions.shopping_missions(profiles, categories)
    summary.coalesce(1).write.parquet(out or T.scratch_dir(spark, "missions"))
    return assigned


# ---------------------------------------------------------------- summaries


def evaluation_summary(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Parameters, dataset counts, pattern counts and rule quality in one row."""
    check_thresholds(min_support, min_confidence)
    raw = T.line_items(spark, data_dir)
    b = T.cut_lineage(till_baskets(spark, data_dir), "baskets")
    m = M.mine_itemsets(b, min_support, persist_input=False)
    return summary_row(raw, b, m, M.association_rules(m, min_confidence), min_support, min_confidence)


def summary_row(
    raw: DataFrame, baskets_df: DataFrame, m: M.MinedItemsets, rules: DataFrame, min_support: float, min_confidence: float
) -> DataFrame:
    """The evaluation summary: funnel counts from the raw lines, the rest from baskets and patterns."""
    from cobuy.functions.schemas import SUMMARY_COLUMNS

    funnel = C.cleaning_funnel(raw).select("raw_row_count", "clean_row_count", "duplicates_removed")
    stats = B.basket_stats_from_baskets(baskets_df)
    row = one_row(
        funnel,
        stats,
        _count_frame(m.itemsets, "num_frequent_itemsets"),
        _count_frame(rules, "num_association_rules"),
        I.rule_quality(rules),
    )
    row = row.withColumn("min_support", F.lit(float(min_support))).withColumn(
        "min_confidence", F.lit(float(min_confidence))
    )
    return row.select(*[F.col(n).cast(t).alias(n) for n, t in SUMMARY_COLUMNS])


def approx_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return CAT.approx_overview(T.line_items(spark, data_dir))


def approx_item_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return CAT.item_frequencies(till_baskets(spark, data_dir), 0.01)


def sampled_rules(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.25,
    seed: int = 42,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Rules mined from a deterministic hash sample of whole baskets.

    Each basket is kept when a hash of (seed, transaction id) falls below
    ``fraction``, so the sample is the same on every run and cluster. The
    measures are those of the sample; ``sample_baskets`` reports its size.
    """
    from cobuy.functions.exprs import hash_unit

    check_thresholds(min_support, min_confidence)
    sample = till_baskets(spark, data_dir).filter(hash_unit(F.lit(seed), "transaction_id") < F.lit(float(fraction)))
    m = M.mine_itemsets(sample, min_support)
    rules = ranked_rules(M.association_rules(m, min_confidence))
    return rules.withColumn("sample_fraction", F.lit(float(fraction))).withColumn(
        "sample_baskets", F.lit(m.total).cast("long")
    )


__all__ = [name for name in dir() if not name.startswith("_")]
