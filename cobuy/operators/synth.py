"""Distributed generator of stand-in line items with planted co-purchases and dirt.

Every random choice is a hash of (seed, row key, purpose), so the output is
the same for any partitioning and on any cluster. Baskets start from
``spark.range``, catalog lookups are equi-joins on a product index, and the
"exactly k rows" choices of the noise step use a distributed rank by hash,
never a driver-side sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.functions.exprs import hash_int, hash_unit
from cobuy.functions.ranking import global_rank

# Largest number of distinct products drawn for one stand-in basket.
MAX_BASE_ITEMS = 6
# Largest basket after companions are added.
MAX_BASKET_ITEMS = 8
# Purchase times are whole seconds in [2024-01-01 00:00:00, 2024-12-31 00:00:00).
TIME_START = "2024-01-01 00:00:00"
TIME_SECONDS = 365 * 86400
# Quantities 1..4; prices within 10% of the list price.
QUANTITY_RANGE = (1, 4)
PRICE_SPREAD = 0.1
# Share of rows touched by each kind of dirt.
NOISE_RATE = 0.005
# Values a bad quantity takes.
BAD_QUANTITIES = [0, -1, -3]


def indexed_catalog(catalog: DataFrame) -> DataFrame:
    """Distinct catalog names numbered 0..C-1 in name order."""
    names = catalog.select("product_name").distinct()
    return global_rank(names, [F.col("product_name").asc()], name="idx").withColumn("idx", F.col("idx") - 1)


def sample_baskets(spark: SparkSession, catalog: DataFrame, n: int = 10000, seed: int = 42) -> DataFrame:
    """n transactions, each with k ~ U{1..6} distinct catalog names drawn uniformly.

    The k indexes come from Floyd's algorithm, run per row as an array
    ``aggregate``: for j from C-k to C-1 draw t in [0, j]; keep t unless it
    is taken, else keep j. That gives every k-subset equal probability with
    exactly k draws.
    """
    idx = indexed_catalog(catalog)
    size = idx.count()
    tx = spark.range(1, n + 1).withColumnRenamed("id", "tno")
    k = F.least(hash_int(1, MAX_BASE_ITEMS, F.lit(seed), "tno", F.lit("size")), F.lit(size))
    steps = F.sequence(F.lit(size) - k, F.lit(size - 1))

    def step(acc, j):
        t = F.floor(hash_unit(F.lit(seed), F.col("tno"), j, F.lit("pick")) * (j + 1)).cast("int")
        return F.when(F.array_contains(acc, t), F.array_append(acc, j.cast("int"))).otherwise(F.array_append(acc, t))

    picks = tx.select(
        "tno",
        F.explode(F.aggregate(steps, F.array().cast("array<int>"), step)).alias("idx"),
    )
    named = picks.join(idx, "idx")
    return named.groupBy("tno").agg(F.array_sort(F.collect_list("product_name")).alias("base_items")).select(
        F.format_string("T%08d", F.col("tno")).alias("transaction_id"), "base_items"
    )


def add_companions(base: DataFrame, seeds: DataFrame, seed: int = 42) -> DataFrame:
    """Each seed whose trigger is in ``base_items`` adds its companion with the seed's probability.

    One hop only: added companions trigger nothing. The distinct union is
    cut to a uniformly random 8 names when larger, by the smallest hashes.
    """
    s = seeds.select("trigger_name", "companion_name", "probability")
    exploded = base.select("transaction_id", F.explode("base_items").alias("item"))
    added = (
        exploded.join(s, exploded["item"] == s["trigger_name"])
        .filter(hash_unit(F.lit(seed), "transaction_id", "trigger_name", "companion_name", F.lit("companion")) < F.col("probability"))
        .select("transaction_id", F.col("companion_name").alias("item"))
    )
    pooled = exploded.unionByName(added).groupBy("transaction_id").agg(F.collect_set("item").alias("items"))
    keyed = F.transform(
        "items", lambda x: F.struct(hash_unit(F.lit(seed), F.col("transaction_id"), x, F.lit("cut")).alias("h"), x.alias("name"))
    )
    cut = F.when(
        F.size("items") > MAX_BASKET_ITEMS,
        F.transform(F.slice(F.array_sort(keyed), 1, MAX_BASKET_ITEMS), lambda e: e["name"]),
    ).otherwise(F.col("items"))
    return pooled.select("transaction_id", F.array_sort(cut).alias("items"))


def generate_line_items(baskets: DataFrame, catalog: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """One line per (transaction, item) with customer, time, id, category, quantity and price."""
    per_name = catalog.groupBy("product_name").agg(
        F.min(F.struct("product_id", "category", "base_price")).alias("p")
    )
    customers = max(200, n // 8)
    lines = baskets.select("transaction_id", F.explode("items").alias("product_name"))
    cust = hash_int(1, customers, F.lit(seed), "transaction_id", F.lit("customer"))
    second = F.floor(hash_unit(F.lit(seed), "transaction_id", F.lit("time")) * F.lit(TIME_SECONDS)).cast("long")
    u = F.lit(1.0 - PRICE_SPREAD) + hash_unit(F.lit(seed), "transaction_id", "product_name", F.lit("price")) * F.lit(
        2 * PRICE_SPREAD
    )
    return lines.join(per_name, "product_name").select(
        "transaction_id",
        F.format_string("C%06d", cust).alias("customer_id"),
        F.timestamp_add("SECOND", second, F.lit(TIME_START).cast("timestamp_ntz")).alias("timestamp"),
        F.col("p.product_id").alias("product_id"),
        "product_name",
        F.col("p.category").alias("category"),
        hash_int(*QUANTITY_RANGE, F.lit(seed), "transaction_id", "product_name", F.lit("quantity")).alias("quantity"),
        F.round(F.col("p.base_price") * u, 2).alias("price"),
    )


def _kth_smallest(df: DataFrame, order, k: int):
    """The k-th smallest value of ``order`` in ``df``, found with a distributed rank."""
    ranked = global_rank(df.select(order.alias("o")), [F.col("o")], "r")
    row = ranked.filter(F.col("r") == k).select("o").first()
    return None if row is None else row["o"]


def _at_most(order, bound) -> "F.Column":
    if bound is None:
        return F.lit(False)
    return order <= F.struct(F.lit(bound["h"]).alias("h"), F.lit(bound["key"]).alias("key"))


def inject_noise(lines: DataFrame, seed: int = 42, rate: float = NOISE_RATE) -> DataFrame:
    """Append k exact copies, then null k names, spoil k quantities and negate k prices.

    k = max(1, floor(rate * R)). Each choice of k distinct rows orders all
    rows by (purpose hash, row key) and keeps those up to the k-th smallest,
    which a distributed rank finds; only that one bound reaches the driver.
    The rows are checkpointed once so the four choices read saved data.
    """
    from cobuy.sources.tables import cut_lineage

    cols = lines.columns
    base = cut_lineage(lines.withColumn("copy", F.lit(0)), "noise")
    r = base.count()
    k = max(1, int(rate * r))
    key = F.concat_ws("|", "transaction_id", "product_name", F.col("copy").cast("string"))

    def order(purpose: str):
        return F.struct(hash_unit(F.lit(seed), key, F.lit(purpose)).alias("h"), key.alias("key"))

    dup_bound = _kth_smallest(base, order("duplicate"), k)
    allrows = base.unionByName(base.filter(_at_most(order("duplicate"), dup_bound)).withColumn("copy", F.lit(1)))
    bounds = {p: _kth_smallest(allrows, order(p), k) for p in ("name", "quantity", "price")}
    bad_qty = F.element_at(
        F.array(*[F.lit(v) for v in BAD_QUANTITIES]),
        hash_int(1, len(BAD_QUANTITIES), F.lit(seed), F.lit("bad_quantity")),  # one value for all spoiled rows
    )
    changed = {
        "product_name": F.when(_at_most(order("name"), bounds["name"]), F.lit(None).cast("string")),
        "quantity": F.when(_at_most(order("quantity"), bounds["quantity"]), bad_qty),
        "price": F.when(_at_most(order("price"), bounds["price"]), -F.col("price")),
    }
    return allrows.select(
        *[changed[c].otherwise(F.col(c)).alias(c) if c in changed else F.col(c) for c in cols]
    )
