"""Frequent purchase sequences across each customer's baskets.

A pattern is a list of item sets with at most ``max_items`` items in total;
a customer's sequence (baskets ordered by time, then transaction id)
contains it when baskets at increasing positions hold each set in turn.
Its frequency is the number of customers whose sequence contains it.

MLlib's PrefixSpan needs each sequence as one row, which is fine for
ordinary customers but not for a hot one such as the guest id, whose
"sequence" grows with the data. Customers with more than ``hot_baskets``
baskets take a separate, fully distributed path:

1. Ordinary customers are mined with PrefixSpan at count ``t - H`` (t the
   final bound, H the number of hot customers). A pattern reaching t
   overall must reach ``t - H`` there, so this yields every candidate.
2. For each hot customer and candidate, containment is decided from basket
   positions (a distributed rank). One set needs an occurrence; two sets
   need ``first(S1) < last(S2)``; three sets need an occurrence of S2
   strictly between ``first(S1)`` and ``last(S3)``, found as the next
   occurrence after ``first(S1)``. That search looks inside one position
   chunk and then at a running minimum over later chunks, so no group ever
   holds more than one chunk of a hot customer's baskets.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobuy.functions.exprs import label
from cobuy.functions.ranking import global_rank, top_k_per_group
from cobuy.sources.tables import cut_lineage

# Baskets above which a customer's sequence takes the distributed path.
HOT_BASKETS = 2000
# Baskets per position chunk on the distributed path.
CHUNK = 4096
# Item sets that are sent to every task, at most.
BROADCAST_SETS = 100_000


def _pattern_label(c):
    return F.array_join(F.transform(c, lambda s: F.concat(F.lit("{"), label(s), F.lit("}"))), " ")


def customer_sequences(baskets: DataFrame) -> DataFrame:
    """(customer_id, sequence): baskets in time order, then transaction id."""
    return baskets.groupBy("customer_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("timestamp", "transaction_id", "items"))), lambda x: x["items"]
        ).alias("sequence")
    )


def _hot_containment(hot: DataFrame, patterns: DataFrame, chunk: int) -> DataFrame:
    """(pattern_id, hot_freq): hot customers whose sequence contains each pattern."""
    pos = global_rank(
        hot.select("customer_id", "timestamp", "transaction_id", "items"),
        [F.col("customer_id"), F.col("timestamp"), F.col("transaction_id")],
        name="pos",
        kind="long",
    )
    elems = patterns.select("pattern_id", F.posexplode("pattern").alias("k", "set"))
    sets = cut_lineage(global_rank(elems.select("set").distinct(), [label("set")], name="set_id"), "sets")
    elems = elems.join(sets, "set")
    by_item = sets.select("set_id", "set", F.col("set")[0].alias("item"))
    if by_item.count() <= BROADCAST_SETS:
        by_item = F.broadcast(by_item)
    hits = (
        pos.select("customer_id", "pos", "items", F.explode("items").alias("item"))
        .join(by_item, "item")
        .filter(F.forall("set", lambda x: F.array_contains("items", x)))
        .select("customer_id", "set_id", "pos")
    )
    chunked = hits.withColumn("c", F.floor((F.col("pos") - 1) / chunk))
    per_chunk = cut_lineage(
        chunked.groupBy("customer_id", "set_id", "c").agg(F.min("pos").alias("cmin"), F.max("pos").alias("cmax")), "chunks"
    )
    ends = per_chunk.groupBy("customer_id", "set_id").agg(F.min("cmin").alias("first"), F.max("cmax").alias("last"))
    shape = elems.groupBy("pattern_id").agg(
        F.count(F.lit(1)).alias("m"),
        F.max(F.when(F.col("k") == 0, F.col("set_id"))).alias("s1"),
        F.max(F.when(F.col("k") == 1, F.col("set_id"))).alias("s2"),
        F.max(F.when(F.col("k") == 2, F.col("set_id"))).alias("s3"),
    )
    first1 = ends.select("customer_id", F.col("set_id").alias("s1"), F.col("first").alias("a"))
    last2 = ends.select("customer_id", F.col("set_id").alias("s2"), F.col("last").alias("last2"))
    last3 = ends.select("customer_id", F.col("set_id").alias("s3"), F.col("last").alias("b"))
    base = shape.join(first1, "s1")
    one = base.filter(F.col("m") == 1).select("pattern_id", "customer_id")
    two = (
        base.filter(F.col("m") == 2)
        .join(last2, ["customer_id", "s2"])
        .filter(F.col("a") < F.col("last2"))
        .select("pattern_id", "customer_id")
    )
    three_q = (
        base.filter(F.col("m") == 3)
        .join(last3, ["customer_id", "s3"])
        .filter(F.col("a") < F.col("b"))
        .select("pattern_id", "customer_id", "s2", "a", "b", F.floor((F.col("a") - 1) / chunk).alias("ca"))
    )
    within = (
        three_q.join(
            chunked.select("customer_id", F.col("set_id").alias("s2"), F.col("c").alias("ca"), "pos"),
            ["customer_id", "s2", "ca"],
        )
        .filter(F.col("pos") > F.col("a"))
        .groupBy("pattern_id", "customer_id")
        .agg(F.min("pos").alias("w"))
    )
    marks = per_chunk.select(
        "customer_id", F.col("set_id").alias("s2"), F.col("c").cast("double").alias("key"), F.col("cmin").alias("val"),
        F.lit(None).cast("long").alias("pattern_id"), F.lit(None).cast("long").alias("b"),
    ).unionByName(
        three_q.select(
            "customer_id", "s2", (F.col("ca") + 0.5).alias("key"), F.lit(None).cast("long").alias("val"),
            F.col("pattern_id").cast("long"), F.col("b").cast("long"),
        )
    )
    run_min = F.min("val").over(
        Window.partitionBy("customer_id", "s2").orderBy(F.col("key").desc()).rowsBetween(Window.unboundedPreceding, 0)
    )
    later = (
        marks.withColumn("smin", run_min)
        .filter(F.col("pattern_id").isNotNull())
        .select("pattern_id", "customer_id", "b", "smin")
    )
    within = within.withColumn("pattern_id", F.col("pattern_id").cast("long"))
    nxt = later.join(within, ["pattern_id", "customer_id"], "left").select(
        "pattern_id", "customer_id", "b", F.least("w", "smin").alias("next")
    )
    three = nxt.filter(F.col("next") < F.col("b")).select("pattern_id", "customer_id")
    contained = one.unionByName(two).unionByName(three)
    return contained.groupBy("pattern_id").agg(F.count(F.lit(1)).cast("long").alias("hot_freq"))


def purchase_sequences(
    baskets: DataFrame,
    min_support: float = 0.05,
    max_items: int = 3,
    hot_baskets: int = HOT_BASKETS,
    chunk: int = CHUNK,
) -> DataFrame:
    """Frequent sequential patterns over customers' baskets.

    ``baskets`` has ``customer_id``, ``timestamp``, ``transaction_id`` and
    ``items``. Baskets without a customer are left out. Only the customer
    count and the number of hot customers reach the driver.
    """
    b = baskets.filter(F.col("customer_id").isNotNull()).select("customer_id", "timestamp", "transaction_id", "items")
    sizes = b.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    stats = sizes.agg(F.count(F.lit(1)).alias("c"), F.count_if(F.col("n") > hot_baskets).alias("h")).first()
    c, h = int(stats["c"]), int(stats["h"])
    spark = baskets.sparkSession
    out_schema = "pattern array<array<string>>, num_items int, freq bigint, support double"
    if c == 0:
        return spark.createDataFrame([], out_schema)
    t = math.ceil(float(min_support) * c)
    # Candidates come from the other customers, so fewer than t may be hot; the longest histories come first.
    h = min(h, t - 1)
    longest = [F.col("n").desc(), F.col("customer_id")]
    hot_ids = cut_lineage(sizes.filter(F.col("n") > hot_baskets).orderBy(*longest).limit(h).select("customer_id"), "hot") if h else None
    regular = b.join(hot_ids, "customer_id", "left_anti") if h else b
    c_reg = c - h
    min_count = max(t - h, 1)
    # PrefixSpan reads the sequences several times, so they are dealt out once.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    seqs = customer_sequences(regular).repartition(tasks)
    spans = PrefixSpan(
        minSupport=(min_count - 0.5) / c_reg,
        maxPatternLength=max_items,
        maxLocalProjDBSize=1,  # count where the sequences are; else one task gathers all that hold a popular item
        sequenceCol="sequence",
    ).findFrequentSequentialPatterns(seqs)
    cand = spans.select(F.transform("sequence", lambda s: F.array_sort(s)).alias("pattern"), F.col("freq").cast("long"))
    cand = cand.filter(F.aggregate("pattern", F.lit(0), lambda acc, s: acc + F.size(s)) <= max_items)
    if h:
        ranked = global_rank(cand, [_pattern_label(F.col("pattern"))], name="pattern_id")
        hot = b.join(hot_ids, "customer_id", "left_semi")
        extra = _hot_containment(hot, ranked.select("pattern_id", "pattern"), chunk)
        cand = ranked.join(extra, "pattern_id", "left").select(
            "pattern", (F.col("freq") + F.coalesce("hot_freq", F.lit(0))).alias("freq")
        )
    return cand.filter(F.col("freq") >= t).select(
        "pattern",
        F.aggregate("pattern", F.lit(0), lambda acc, s: acc + F.size(s)).cast("int").alias("num_items"),
        F.col("freq").cast("long"),
        (F.col("freq") / F.lit(c)).alias("support"),
    )


def next_purchases(baskets: DataFrame, patterns: DataFrame, top_n: int = 3) -> DataFrame:
    """What customers who bought the items of a customer's last basket went on to buy.

    ``patterns`` are those of ``purchase_sequences`` over the same ``baskets``. A
    step is a frequent pattern of two items bought one after the other. Its
    ``confidence`` is the share of customers who bought the first item and later
    the second; ``lift`` compares it with the share who ever bought the second.
    A step applies if the last basket holds the first item but not the second.
    Per customer, the best step for each product counts, in order of lift,
    confidence and names, and the first ``top_n`` products are returned.

    Each item's steps go to every task as one sorted array. No more than the first
    ``top_n`` that apply can count, so an item adds at most that many rows.
    """
    order = [F.col("lift").desc(), F.col("confidence").desc(), F.col("bought").asc(), F.col("product_name").asc()]
    single = patterns.filter(F.col("num_items") == 1).select(F.col("pattern")[0][0].alias("item"), "freq", "support")
    steps = (
        patterns.filter((F.size("pattern") == 2) & (F.col("num_items") == 2))
        .select(F.col("pattern")[0][0].alias("bought"), F.col("pattern")[1][0].alias("product_name"), F.col("freq").alias("both"))
        .filter(F.col("bought") != F.col("product_name"))
        .join(single.select(F.col("item").alias("bought"), F.col("freq").alias("first")), "bought")
        .join(single.select(F.col("item").alias("product_name"), F.col("support").alias("share")), "product_name")
        .withColumn("confidence", F.col("both") / F.col("first"))
        .withColumn("lift", F.col("confidence") / F.col("share"))
        .select("bought", "product_name", "confidence", "lift")
    )
    ranked = global_rank(steps, order, name="step")
    by_item = ranked.groupBy("bought").agg(F.array_sort(F.collect_list(F.struct("step", "product_name", "confidence", "lift"))).alias("steps"))
    last = baskets.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.max_by("items", F.struct("timestamp", "transaction_id")).alias("items"))
    lacking = F.filter("steps", lambda x: ~F.array_contains("items", x["product_name"]))
    applies = (
        last.select("customer_id", "items", F.explode("items").alias("bought"))
        .join(F.broadcast(by_item), "bought")
        .select("customer_id", "bought", F.explode(F.slice(lacking, 1, top_n)).alias("s"))
        .select("customer_id", "s.product_name", F.struct("s.step", "bought", "s.confidence", "s.lift").alias("s"))
    )
    best = applies.groupBy("customer_id", "product_name").agg(F.min("s").alias("s"))
    return top_k_per_group(best, ["customer_id"], [F.col("s.step")], top_n).select(
        "customer_id", "rank", "product_name", "s.bought", "s.confidence", "s.lift"
    )
