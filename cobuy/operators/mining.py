"""Frequent itemsets and association rules.

Mining uses MLlib's parallel FP-growth, which never enumerates candidate
subsets of a basket: each basket is sent once per item partition as a
conditional transaction, and each partition grows its own FP-tree. Rules are
then derived from the itemsets with DataFrame joins, so they stay distributed.

Grouped mining (one rule set per month, weekday or data slice) fits each group
at its own bound ``ceil(min_support * N_g)``, so a group of few baskets costs no
more than it would alone.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from cobuy.functions.errors import check_thresholds
from cobuy.sources.tables import cut_lineage



@dataclass
class MinedItemsets:
    """Frequent itemsets with the basket counts they were measured against.

    ``itemsets`` has the group columns, ``items`` (sorted) and ``freq``;
    ``counts`` has the group columns, ``n`` (baskets) and ``min_count``.
    The itemsets are saved in the session's shared folder.
    """

    itemsets: DataFrame
    counts: DataFrame
    group_cols: list[str]
    min_support: float
    total: int = 0

    def with_n(self, df: DataFrame) -> DataFrame:
        """Attach the basket count ``n`` of each row's group.

        Without groups N is a literal; with groups it is an equi-join to the
        per-group counts, one row per group.
        """
        if self.group_cols:
            return df.join(self.counts.select(*self.group_cols, "n"), self.group_cols)
        return df.withColumn("n", F.lit(self.total).cast("long"))


def _fp_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


def _empty_itemsets(spark, group_schema: list[StructField]) -> DataFrame:
    schema = StructType(group_schema + [StructField("items", ArrayType(StringType())), StructField("freq", LongType())])
    return spark.createDataFrame([], schema)


def mine_itemsets(
    baskets: DataFrame,
    min_support: float = 0.01,
    items_col: str = "items",
    group_cols: Sequence[str] = (),
    num_partitions: int | None = None,
    persist_input: bool = True,
) -> MinedItemsets:
    """Every itemset contained in at least ``ceil(min_support * N)`` baskets.

    ``baskets`` holds one row per basket with distinct items. With
    ``group_cols`` the bound and N are taken per group, and each group is a fit
    of its own, so one small group cannot lower the bound of the others. Group
    by columns of few values, such as months. Only the per-group basket counts
    are collected to the driver.
    """
    check_thresholds(min_support, 0.0)
    group_cols = list(group_cols)
    spark = baskets.sparkSession
    held: list[DataFrame] = []
    source = baskets.select(*group_cols, F.col(items_col).alias("items"))
    if persist_input:
        source = source.persist(StorageLevel.MEMORY_AND_DISK)
        held.append(source)

    if group_cols:
        counts = source.groupBy(*group_cols).agg(F.count(F.lit(1)).cast("long").alias("n"))
    else:
        counts = source.agg(F.count(F.lit(1)).cast("long").alias("n"))
    counts = counts.withColumn("min_count", F.ceil(F.lit(float(min_support)) * F.col("n")).cast("long"))
    count_rows = counts.collect()
    counts = spark.createDataFrame(count_rows, counts.schema)
    total = sum(r["n"] for r in count_rows)
    group_schema = [f for f in source.schema.fields if f.name in group_cols]

    if total == 0:
        for df in held:
            df.unpersist()
        return MinedItemsets(_empty_itemsets(spark, group_schema), counts, group_cols, min_support, 0)

    parts = num_partitions or _fp_partitions(source)
    if group_cols:

        def fit(row) -> DataFrame:
            same = [F.col(c).eqNullSafe(F.lit(row[c])) for c in group_cols]
            support = (max(row["min_count"], 1) - 0.5) / row["n"]
            model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=0.0, numPartitions=parts).fit(
                source.filter(reduce(and_, same)).select("items")
            )
            group = [F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in group_schema]
            return model.freqItemsets.select(*group, F.array_sort("items").alias("items"), F.col("freq").cast("long").alias("freq"))

        with ThreadPoolExecutor(4) as pool:
            itemsets = reduce(DataFrame.unionByName, pool.map(fit, [r for r in count_rows if r["n"] > 0]))
    else:
        model = FPGrowth(itemsCol="items", minSupport=float(min_support), minConfidence=0.0, numPartitions=parts).fit(
            source
        )
        itemsets = model.freqItemsets.select(
            F.array_sort("items").alias("items"), F.col("freq").cast("long").alias("freq")
        )

    itemsets = cut_lineage(itemsets, "itemsets")
    for df in held:
        df.unpersist()
    return MinedItemsets(itemsets, counts, group_cols, min_support, total)


def frequent_itemsets(mined: MinedItemsets) -> DataFrame:
    """Itemsets with ``num_items``, ``freq`` and ``support = freq / N``."""
    g = mined.group_cols
    return mined.with_n(mined.itemsets).select(
        *g,
        "items",
        F.size("items").alias("num_items"),
        "freq",
        (F.col("freq") / F.col("n")).alias("support"),
    )


def association_rules(mined: MinedItemsets, min_confidence: float = 0.2, keep_counts: bool = False) -> DataFrame:
    """Rules X -> y with one-item consequents, from every frequent Z = X + y.

    ``support = f(Z) / N``, ``confidence = f(Z) / f(X)`` and
    ``lift = confidence / (f(y) / N)``, evaluated in that order in double
    precision. Rules with ``confidence >= min_confidence`` are kept; there is
    no lift filter. Both lookups are equi-joins on (group, itemset); the
    itemset table is small next to the baskets, and adaptive execution picks
    a broadcast only when its measured size allows.
    """
    check_thresholds(mined.min_support, min_confidence)
    g = mined.group_cols
    sets = mined.itemsets
    multi = (
        sets.filter(F.size("items") >= 2)
        .select(*g, "items", F.col("freq").alias("f_xy"), F.explode("items").alias("consequent"))
        .withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    )
    ante = sets.select(*g, F.col("items").alias("antecedent"), F.col("freq").alias("f_x"))
    single = sets.filter(F.size("items") == 1).select(*g, F.col("items")[0].alias("consequent"), F.col("freq").alias("f_y"))
    joined = mined.with_n(multi.join(ante, [*g, "antecedent"]).join(single, [*g, "consequent"]))
    confidence = F.col("f_xy") / F.col("f_x")
    counts = ["f_xy", "f_x", "f_y", "n"] if keep_counts else []
    return (
        joined.select(
            *g,
            "antecedent",
            "consequent",
            confidence.alias("confidence"),
            (confidence / (F.col("f_y") / F.col("n"))).alias("lift"),
            (F.col("f_xy") / F.col("n")).alias("support"),
            *counts,
        )
        .filter(F.col("confidence") >= F.lit(float(min_confidence)))
    )


def min_count(min_support: float, n: int) -> int:
    """The inclusive count bound ``ceil(min_support * n)`` in double precision."""
    return int(math.ceil(float(min_support) * n))
