"""Rules per segment of the data: month, weekday, growing slices, threshold grids.

Baskets carry a segment key and are grouped once; each segment is then mined
with its own basket count N and bound ``ceil(min_support * N)`` (see
``cobuy.operators.mining``).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.functions.errors import check_thresholds
from cobuy.functions.exprs import rule_order
from cobuy.functions.ranking import rank_per_group
from cobuy.operators import clean as C
from cobuy.operators import mining as M
from cobuy.operators.baskets import baskets, baskets_from_lines
from cobuy.operators.sequences import purchase_sequences
from cobuy.plans import retail
from cobuy.sources import tables as T

RULE_COLUMNS = ["antecedent", "consequent", "confidence", "lift", "support"]


def _timed_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets_from_lines(T.line_items(spark, data_dir), keep=("timestamp",))


def _month_mined(spark: SparkSession, data_dir: str, min_support: float) -> M.MinedItemsets:
    b = _timed_baskets(spark, data_dir).withColumn("month", F.date_format("timestamp", "yyyy-MM"))
    return M.mine_itemsets(b, min_support, group_cols=["month"])


def rules_by_month(
    spark: SparkSession, data_dir: str, min_support: float = 0.02, min_confidence: float = retail.MIN_CONFIDENCE
) -> DataFrame:
    """Rules per purchase month (yyyy-MM of the transaction time)."""
    return _month_rules(_month_mined(spark, data_dir, min_support), min_confidence)


def _month_rules(mined: M.MinedItemsets, min_confidence: float) -> DataFrame:
    rules = M.association_rules(mined, min_confidence)
    return rank_per_group(rules, ["month"], rule_order()).select("month", "rank", *RULE_COLUMNS)


def rules_by_weekday(
    spark: SparkSession, data_dir: str, min_support: float = retail.MIN_SUPPORT, min_confidence: float = retail.MIN_CONFIDENCE
) -> DataFrame:
    """Rules per purchase weekday, 1 = Monday through 7 = Sunday."""
    b = _timed_baskets(spark, data_dir).withColumn("weekday", ((F.dayofweek("timestamp") + 5) % 7 + 1).cast("int"))
    mined = M.mine_itemsets(b, min_support, group_cols=["weekday"])
    rules = M.association_rules(mined, min_confidence)
    return rank_per_group(rules, ["weekday"], rule_order()).select("weekday", "rank", *RULE_COLUMNS)


def purchase_sequences_by_month(spark: SparkSession, data_dir: str, min_support: float = 0.02) -> DataFrame:
    """Frequent purchase sequences of each calendar month, over the customers who bought in it.

    Baskets are saved in one folder per month, as mining a month reads them several times.
    """
    b = retail.till_baskets(spark, data_dir, keep=("timestamp", "customer_id")).filter(F.col("customer_id").isNotNull())
    folder = T.scratch_dir(spark, "month-baskets")
    dated = b.withColumn("month", F.date_format("timestamp", "yyyy-MM"))
    dated.write.partitionBy("month").parquet(folder)
    saved = spark.read.schema(dated.schema).parquet(folder)
    months = sorted(r["month"] for r in saved.select("month").distinct().collect())

    def mine(month: str) -> DataFrame:
        own = spark.read.schema(b.schema).parquet(f"{folder}/month={month}")
        return purchase_sequences(own, min_support).select(F.lit(month).alias("month"), "*")

    with ThreadPoolExecutor(4) as pool:
        found = list(pool.map(mine, months))
    if not found:
        return purchase_sequences(saved, min_support).select(F.lit("").alias("month"), "*")
    return reduce(DataFrame.unionByName, found)


def rule_drift(spark: SparkSession, data_dir: str, min_support: float = 0.02, min_confidence: float = retail.MIN_CONFIDENCE) -> DataFrame:
    """Each month's rules against the previous month's: new, gone or kept.

    Last month's rules are relabelled with the following month and joined
    to this month's on (month, antecedent, consequent) with a full outer
    join; only months whose previous calendar month has baskets are kept.
    """
    mined = _month_mined(spark, data_dir, min_support)
    by_month = _month_rules(mined, min_confidence)
    months = mined.counts.filter(F.col("n") > 0).select("month")
    next_month = F.date_format(F.add_months(F.to_date(F.concat(F.col("month"), F.lit("-01"))), 1), "yyyy-MM")
    curr = by_month.select("month", "antecedent", "consequent", F.col("lift").alias("lift_curr"))
    prev = by_month.select(next_month.alias("month"), "antecedent", "consequent", F.col("lift").alias("lift_prev"))
    pairs = months.select(next_month.alias("month")).join(months, "month")
    joined = curr.join(prev, ["month", "antecedent", "consequent"], "full").join(F.broadcast(pairs), "month")
    status = (
        F.when(F.col("lift_prev").isNull(), F.lit("new"))
        .when(F.col("lift_curr").isNull(), F.lit("gone"))
        .otherwise(F.lit("kept"))
    )
    return joined.select(
        "month",
        "antecedent",
        "consequent",
        status.alias("status"),
        "lift_prev",
        "lift_curr",
        (F.col("lift_curr") - F.col("lift_prev")).alias("lift_change"),
    )


# Slice sizes of the growth profile: the first 1, 3, 6 and 12 months of the year.
PROFILE_MONTHS = [1, 3, 6, 12]


def scale_profile(
    spark: SparkSession,
    data_dir: str,
    year: int = 2025,
    sizes: list[int] | None = None,
    min_support: float = retail.MIN_SUPPORT,
    min_confidence: float = retail.MIN_CONFIDENCE,
) -> DataFrame:
    """Counts of rows, baskets, products, itemsets and rules on nested time slices.

    Each raw row is tagged with every slice it falls in (at most four) and
    exploded, so all slices are cleaned, counted and mined in the same jobs.
    """
    check_thresholds(min_support, min_confidence)
    sizes = sizes or PROFILE_MONTHS
    raw = T.line_items(spark, data_dir)
    in_year = F.year("timestamp") == F.lit(year)
    member = F.filter(F.array(*[F.lit(k) for k in sizes]), lambda k: F.month("timestamp") <= k)
    tagged = raw.filter(in_year).withColumn("months", F.explode(member))
    raw_counts = tagged.groupBy("months").agg(F.count(F.lit(1)).cast("long").alias("raw_row_count"))
    clean = T.cut_lineage(C.dedup_lines(raw.filter(in_year)).select("transaction_id", "product_name", "timestamp"), "clean-lines")
    b = baskets(clean, keep=("timestamp",)).withColumn("months", F.explode(member))
    names = (
        clean.select("product_name", F.explode(member).alias("months"))
        .groupBy("months")
        .agg(F.count_distinct("product_name").cast("long").alias("num_unique_products"))
    )
    mined = M.mine_itemsets(b, min_support, group_cols=["months"])
    sets = mined.itemsets.groupBy("months").agg(F.count(F.lit(1)).cast("long").alias("num_frequent_itemsets"))
    rules = M.association_rules(mined, min_confidence).groupBy("months").agg(
        F.count(F.lit(1)).cast("long").alias("num_association_rules")
    )
    grid = spark.createDataFrame([(k,) for k in sizes], "months int")
    out = (
        grid.join(raw_counts, "months", "left")
        .join(mined.counts.select("months", F.col("n").alias("num_transactions")), "months", "left")
        .join(names, "months", "left")
        .join(sets, "months", "left")
        .join(rules, "months", "left")
    )
    zero = F.lit(0).cast("long")
    return out.select(
        F.col("months").cast("int").alias("months"),
        F.coalesce("raw_row_count", zero).alias("raw_row_count"),
        F.coalesce("num_transactions", zero).alias("num_transactions"),
        F.coalesce("num_unique_products", zero).alias("num_unique_products"),
        F.coalesce("num_frequent_itemsets", zero).alias("num_frequent_itemsets"),
        F.coalesce("num_association_rules", zero).alias("num_association_rules"),
    )


# Grid of the threshold sweep.
SWEEP_SUPPORTS = [0.005, 0.01, 0.02, 0.05]
SWEEP_CONFIDENCES = [0.1, 0.2, 0.5]


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    supports: list[float] | None = None,
    confidences: list[float] | None = None,
) -> DataFrame:
    """Itemset and rule counts for every (min_support, min_confidence) pair.

    Mining runs once at the lowest support. Each itemset and each rule is
    tagged with the grid points it passes (an array filter over the grid,
    not a join), exploded and counted; grid points with nothing get 0.
    """
    supports = sorted(supports or SWEEP_SUPPORTS)
    confidences = sorted(confidences or SWEEP_CONFIDENCES)
    for s in supports:
        for c in confidences:
            check_thresholds(s, c)
    m = retail.mined(spark, data_dir, supports[0])
    n = m.total
    bounds = [(float(s), M.min_count(s, n)) for s in supports]
    sup_grid = F.array(*[F.struct(F.lit(s).alias("s"), F.lit(b).cast("long").alias("b")) for s, b in bounds])
    pair_grid = F.array(
        *[
            F.struct(F.lit(s).alias("s"), F.lit(float(c)).alias("c"), F.lit(b).cast("long").alias("b"))
            for s, b in bounds
            for c in confidences
        ]
    )
    set_counts = (
        m.itemsets.select(F.explode(F.filter(sup_grid, lambda g: F.col("freq") >= g["b"])).alias("g"))
        .groupBy(F.col("g.s").alias("min_support"))
        .agg(F.count(F.lit(1)).cast("long").alias("num_itemsets"))
    )
    rules = M.association_rules(m, confidences[0], keep_counts=True)
    rule_counts = (
        rules.select(
            F.explode(
                F.filter(pair_grid, lambda g: (F.col("f_xy") >= g["b"]) & (F.col("confidence") >= g["c"]))
            ).alias("g")
        )
        .groupBy(F.col("g.s").alias("min_support"), F.col("g.c").alias("min_confidence"))
        .agg(F.count(F.lit(1)).cast("long").alias("num_rules"))
    )
    grid = (
        m.counts.select(F.explode(pair_grid).alias("g"))
        .select(F.col("g.s").alias("min_support"), F.col("g.c").alias("min_confidence"))
    )
    zero = F.lit(0).cast("long")
    return (
        grid.join(set_counts, "min_support", "left")
        .join(rule_counts, ["min_support", "min_confidence"], "left")
        .select(
            "min_support",
            "min_confidence",
            F.coalesce("num_itemsets", zero).alias("num_itemsets"),
            F.coalesce("num_rules", zero).alias("num_rules"),
        )
    )
