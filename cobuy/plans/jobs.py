"""End-to-end jobs: mining, insights and the full analysis, with saved outputs.

``run_analysis`` is the batch job a data team schedules: it checks the
thresholds before reading anything, validates the line items, cleans and
groups them, mines itemsets and rules, builds the insight feed and the
evaluation summary, and publishes all of them together. A failed run leaves the
outputs of the run before as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.functions.errors import MissingResultError, check_thresholds
from cobuy.functions.exprs import itemset_order
from cobuy.functions.ranking import global_rank
from cobuy.operators import baskets as B
from cobuy.operators import clean as C
from cobuy.operators import explore as E
from cobuy.operators import insights as I
from cobuy.operators import mining as M
from cobuy.plans import retail, synthetic
from cobuy.sources import results as RS
from cobuy.sources import tables as T
from cobuy.sources.lines import read_line_table


def _mine_lines(lines: DataFrame, min_support: float):
    baskets = B.baskets_from_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    mined = M.mine_itemsets(baskets, min_support, persist_input=False)
    return baskets, mined


def run_mining(
    spark: SparkSession,
    lines_path: str,
    out_dir: str,
    min_support: float = retail.MIN_SUPPORT,
    min_confidence: float = retail.MIN_CONFIDENCE,
) -> DataFrame:
    """Raw line items to saved frequent itemsets and rules; returns the saved rules."""
    check_thresholds(min_support, min_confidence)
    lines = C.check_line_items(read_line_table(spark, lines_path))
    baskets, mined = _mine_lines(lines, min_support)
    itemsets = global_rank(M.frequent_itemsets(mined), itemset_order())
    rules = retail.ranked_rules(M.association_rules(mined, min_confidence))
    RS.write_results({"itemsets": itemsets, "rules": rules}, out_dir)
    baskets.unpersist()
    return RS.read_result(spark, out_dir, "rules", empty_ok=True)


def run_insights(spark: SparkSession, results_dir: str, catalog: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Insight feed from saved itemsets and rules, saved back; no mining.

    Raises ``MissingResultError`` naming the file when a saved result is
    missing or empty. The rows per insight type are saved beside the feed, as
    ``insight_counts``.
    """
    itemsets = RS.read_result(spark, results_dir, "itemsets")
    rules = RS.read_result(spark, results_dir, "rules")
    feed = T.cut_lineage(I.insight_feed(itemsets, rules, catalog), "insights")
    target = out_dir or results_dir
    RS.write_results({"insights": feed, "insight_counts": I.insight_counts(feed)}, target)
    return RS.read_result(spark, target, "insights", empty_ok=True)


def run_analysis(
    spark: SparkSession,
    lines_path: str,
    catalog: DataFrame,
    out_dir: str,
    min_support: float = retail.MIN_SUPPORT,
    min_confidence: float = retail.MIN_CONFIDENCE,
) -> DataFrame:
    """The whole batch job; returns the evaluation summary row read back from disk.

    Outputs under ``out_dir``: ``itemsets``, ``rules``, ``insights`` (Parquet)
    and ``summary`` (JSON), in a folder of their own that becomes the current run
    once all are complete; until then readers see the run before. With no rules
    the feed is written empty with its columns. A rerun gives the same outputs.
    """
    check_thresholds(min_support, min_confidence)
    lines = C.check_line_items(read_line_table(spark, lines_path))
    baskets, mined = _mine_lines(lines, min_support)
    rules_raw = M.association_rules(mined, min_confidence).persist(StorageLevel.MEMORY_AND_DISK)
    itemsets_plain = M.frequent_itemsets(mined)
    itemsets = global_rank(itemsets_plain, itemset_order())
    rules = retail.ranked_rules(rules_raw)
    feed = I.insight_feed(itemsets_plain, rules_raw, catalog)
    summary = retail.summary_row(lines, baskets, mined, rules_raw, min_support, min_confidence)
    RS.write_results({"itemsets": itemsets, "rules": rules, "insights": feed}, out_dir, summary=summary)
    rules_raw.unpersist()
    baskets.unpersist()
    return RS.read_summary(spark, RS.saved_path(spark, out_dir, "summary"))


def run_first_analysis(
    spark: SparkSession,
    lines_path: str,
    catalog: DataFrame,
    seeds: DataFrame,
    out_dir: str,
    min_support: float = 0.005,
    min_confidence: float = retail.MIN_CONFIDENCE,
    n: int = synthetic.N_TRANSACTIONS,
    seed: int = synthetic.SEED,
) -> DataFrame:
    """``run_analysis`` for a path that may not exist yet, so that a new user sees every output.

    Without a file there, stand-in line items are generated from the catalog and
    the seeds and saved at ``lines_path``, which must end in ``.csv``. An existing
    file is analysed as it is.
    """
    check_thresholds(min_support, min_confidence)
    if not lines_path.endswith(".csv"):
        raise ValueError(f"stand-in line items are saved as CSV, got {lines_path!r}")
    synthetic.build_line_items_csv(spark, catalog, seeds, lines_path, n, seed)
    return run_analysis(spark, lines_path, catalog, out_dir, min_support, min_confidence)


def overview_of_saved(spark: SparkSession, results_dir: str) -> DataFrame:
    """Headline counts from saved results, without the line items.

    Transactions and products are those of the saved summary, so after
    cleaning; both are null if none was saved. Missing itemsets or rules raise
    ``MissingResultError``; empty ones count 0.
    """
    counts = {f"num_{name}": RS.read_result(spark, results_dir, name, empty_ok=True).count() for name in ("itemsets", "rules")}
    try:
        dataset = RS.read_summary(spark, RS.saved_path(spark, results_dir, "summary")).first()
    except MissingResultError:
        dataset = None
    row = (dataset and dataset["num_transactions"], dataset and dataset["num_unique_products"], *counts.values())
    return spark.createDataFrame([row], "num_transactions bigint, num_products bigint, num_itemsets bigint, num_rules bigint")


#: The dashboard's charts and how each fills the common columns; what is left out is null, or '' for names.
CHARTS = {
    "Top Products": {"items": "array(product_name)", "support": "support"},
    "Top Itemsets": {"items": "items", "support": "support"},
    "Association Rules": {"items": "antecedent", "target": "consequent", "support": "support", "confidence": "confidence", "lift": "lift"},
    "Association Network": {"items": "array(src)", "target": "dst", "lift": "weight"},
    "Category Relationships": {"items": "array(antecedent_category)", "target": "consequent_category", "lift": "avg_lift"},
    "Cross-Selling": {"items": "array(product)", "target": "consequent", "support": "support", "confidence": "confidence", "lift": "lift"},
    "Product Search": {"product": "product", "items": "antecedent", "target": "consequent", "support": "support", "confidence": "confidence", "lift": "lift"},
}


def run_dashboard(spark: SparkSession, results_dir: str, catalog: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Everything that the charts and the product search show, from saved itemsets and rules.

    Each chart is saved as a table of its own, named like ``top_products``, and all become
    current together. Returns them as one table. Missing itemsets or rules raise
    ``MissingResultError``; empty ones give empty charts.
    """
    itemsets = RS.read_result(spark, results_dir, "itemsets", empty_ok=True)
    rules = RS.read_result(spark, results_dir, "rules", empty_ok=True)
    sources = {
        "Top Products": E.top_products(itemsets, retail.TOP_N),
        "Top Itemsets": I.top_combinations(itemsets, retail.TOP_N),
        "Association Rules": rules,
        "Association Network": E.network_edges(rules),
        "Category Relationships": I.category_lift_matrix(rules, catalog),
        "Cross-Selling": E.top_cross_sell(rules, retail.TOP_N),
        "Product Search": E.product_recommendations(rules),
    }
    names = {chart: chart.lower().replace(" ", "_").replace("-", "_") for chart in sources}
    target = out_dir or results_dir
    RS.write_results({names[chart]: source for chart, source in sources.items()}, target)

    def common(chart: str) -> DataFrame:
        filled = {"product": F.lit(""), "target": F.lit("")} | {k: F.lit(None).cast("double") for k in ("support", "confidence", "lift")}
        filled |= {k: F.expr(c) for k, c in CHARTS[chart].items()}
        order = ("product", "items", "target", "support", "confidence", "lift")
        return RS.read_result(spark, target, names[chart], empty_ok=True).select(F.lit(chart).alias("chart"), *[filled[k].alias(k) for k in order])

    return reduce(DataFrame.unionByName, map(common, sources))


# ------------------------------------------------------------ data-folder entry points


def analyze(spark: SparkSession, data_dir: str) -> DataFrame:
    out = T.scratch_dir(spark, "analyze")
    return run_analysis(spark, T.table_path(data_dir, "basket_lines"), T.catalog(spark, data_dir), out)


def mine_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = T.scratch_dir(spark, "mining")
    return run_mining(spark, T.table_path(data_dir, "basket_lines"), out)


def insights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = T.scratch_dir(spark, "insights")
    run_mining(spark, T.table_path(data_dir, "basket_lines"), out)
    return run_insights(spark, out, T.catalog(spark, data_dir))


def analyze_without_input(spark: SparkSession, data_dir: str) -> DataFrame:
    out = T.scratch_dir(spark, "first-run")
    return run_first_analysis(spark, f"{out}/line_items.csv", T.catalog(spark, data_dir), T.seeds(spark, data_dir), f"{out}/results")


def saved_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    out = T.scratch_dir(spark, "overview")
    run_analysis(spark, T.table_path(data_dir, "basket_lines"), T.catalog(spark, data_dir), out)
    return overview_of_saved(spark, out)


def dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = T.scratch_dir(spark, "dashboard")
    run_mining(spark, T.table_path(data_dir, "basket_lines"), out)
    return run_dashboard(spark, out, T.catalog(spark, data_dir))


def write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    out = T.scratch_dir(spark, "results")
    mined = retail.mined(spark, data_dir)
    itemsets, rules = M.frequent_itemsets(mined), M.association_rules(mined, retail.MIN_CONFIDENCE)
    return RS.write_results(
        {
            "itemsets": global_rank(itemsets, itemset_order()),
            "rules": retail.ranked_rules(rules),
            "insights": I.insight_feed(itemsets, rules, T.catalog(spark, data_dir), retail.TOP_N),
        },
        out,
        csv_copy=True,
    )


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    out = T.scratch_dir(spark, "results")
    RS.write_results({"rules": retail.association_rules(spark, data_dir)}, out)
    return RS.read_result(spark, out, "rules")


def write_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{T.scratch_dir(spark, 'summary')}/summary"
    RS.write_summary(retail.evaluation_summary(spark, data_dir), path)
    return RS.read_summary(spark, path)


def read_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_summary(spark, data_dir)


def run_quarantine(spark: SparkSession, lines: DataFrame, quarantine_path: str, clean_path: str) -> DataFrame:
    """Split line items: invalid rows with their reason to one table, clean lines to another.

    The reason is computed once per row; the clean side is then deduplicated
    as in ``dedup_lines``. Both tables are overwritten. Returns the
    quarantine table read back.
    """
    valid, bad = C.split_quarantine(lines)
    bad.write.mode("overwrite").parquet(quarantine_path)
    C.dedup_lines(valid).write.mode("overwrite").parquet(clean_path)
    return spark.read.parquet(quarantine_path)


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    out = T.scratch_dir(spark, "quarantine")
    return run_quarantine(spark, T.line_items(spark, data_dir), f"{out}/quarantine", f"{out}/clean_lines")
