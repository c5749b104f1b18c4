"""Streaming jobs over arriving line items.

Each ``run_*`` function processes what has arrived under ``source`` (an
``availableNow`` trigger, so it also works as a scheduled incremental job)
and returns when done; calling it again with the same checkpoint resumes
where it stopped, without loss or double counting. Each ``*_table``
function reads the job's current result.

Progress lives in the checkpoint: offsets, and the state store of
transactions. Outputs are either Spark's exactly-once file sink or per-batch
folders that a replayed batch overwrites (see ``cobuy.streaming.logs``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.functions.exprs import rule_order
from cobuy.functions.ranking import global_rank
from cobuy.operators import clean as C
from cobuy.operators import mining as M
from cobuy.operators.recommend import checkout_recommendations, ranked_for_lookup
from cobuy.streaming import logs as L
from cobuy.streaming.lines import NAME_FIELDS, read_line_stream, state_baskets, transaction_state, with_event_time

RULE_COLUMNS = ["antecedent", "consequent", "confidence", "lift", "support"]


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(spark: SparkSession, writer, checkpoint: str, name: str) -> None:
    """Process what has arrived. A new stream keeps its state on disk, as transactions outgrow memory."""
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ON_DISK)
    try:
        query = writer.option("checkpointLocation", checkpoint).queryName(name).trigger(availableNow=True).start()
    finally:
        spark.conf.set(_STATE_STORE, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------ baskets


def run_stream_baskets(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files: int | None = None,
    lateness: str | None = None,
) -> None:
    """Keep the basket table current: every touched transaction's whole basket is upserted.

    Each version carries the transaction's surviving lines, so views such as
    daily item counts are derived from the same log.
    """
    state = transaction_state(read_line_stream(spark, source, max_files), lateness)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        L.write_batch(state_baskets(batch), f"{out_dir}/baskets_log", batch_id)

    _run(spark, state.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, "stream_baskets")


def current_baskets(spark: SparkSession, out_dir: str) -> DataFrame:
    return L.latest(L.read_log(spark, f"{out_dir}/baskets_log"), ["transaction_id"])


def basket_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_baskets(spark, out_dir).select("transaction_id", "items", "num_items")


# ------------------------------------------------------------ daily item counts


def run_stream_daily_item_counts(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files: int | None = None,
    lateness: str | None = None,
) -> None:
    """Maintain the basket log that daily item counts are read from.

    A late line updates its transaction's version in the log, and with it
    the count of the day it was bought on.
    """
    run_stream_baskets(spark, source, out_dir, checkpoint, max_files, lateness)


def daily_item_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per (purchase day of the line, product name): transactions holding it."""
    lines = current_baskets(spark, out_dir).select("transaction_id", F.explode("lines").alias("l"))
    return (
        lines.select("transaction_id", F.to_date("l.timestamp").alias("day"), F.col("l.product_name").alias("product_name"))
        .groupBy("day", "product_name")
        .agg(F.count_distinct("transaction_id").cast("long").alias("num_baskets"))
    )


# ------------------------------------------------------------ checkout recommendations


def run_stream_checkout(
    spark: SparkSession,
    source: str,
    rules: DataFrame,
    out_dir: str,
    checkpoint: str,
    max_files: int | None = None,
    top_n: int = 3,
    lateness: str | None = None,
) -> None:
    """Recommendations for every basket touched by a batch, from rules fixed beforehand.

    The rules are ranked and saved once, before the stream first starts; when it
    resumes, it keeps to them and ignores ``rules``. Each touched transaction gets one row holding its current
    list (possibly empty), which replaces earlier lists for it.
    """
    rules_path = f"{out_dir}/rules_in_use"
    ranked_for_lookup(rules).write.mode("ignore").parquet(rules_path)
    fixed = spark.read.parquet(rules_path)
    state = transaction_state(read_line_stream(spark, source, max_files), lateness)

    def recommend(batch: DataFrame, batch_id: int) -> None:
        baskets = state_baskets(batch).persist(StorageLevel.MEMORY_AND_DISK)
        recs = checkout_recommendations(baskets, fixed, top_n)
        packed = recs.groupBy("transaction_id").agg(
            F.collect_list(F.struct("rank", "consequent", "antecedent", "confidence", "lift")).alias("recs")
        )
        rows = baskets.select("transaction_id").join(packed, "transaction_id", "left").select(
            "transaction_id", F.coalesce("recs", F.array().cast(packed.schema["recs"].dataType)).alias("recs")
        )
        L.write_batch(rows, f"{out_dir}/recs_log", batch_id)
        baskets.unpersist()

    _run(spark, state.writeStream.outputMode("update").foreachBatch(recommend), checkpoint, "stream_checkout")


def checkout_table(spark: SparkSession, out_dir: str) -> DataFrame:
    log = L.read_log(spark, f"{out_dir}/recs_log")
    return (
        L.latest(log, ["transaction_id"])
        .select("transaction_id", F.explode("recs").alias("r"))
        .select("transaction_id", "r.rank", "r.consequent", "r.antecedent", "r.confidence", "r.lift")
    )


# ------------------------------------------------------------ rules refresh


def run_stream_rules_refresh(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files: int | None = None,
    min_support: float = 0.01,
    min_confidence: float = 0.2,
    lateness: str | None = None,
) -> None:
    """After each batch, re-mine the current basket table and replace the saved rules.

    Rules need the names in a basket alone, so state and log hold nothing else of its lines.
    """
    state = transaction_state(read_line_stream(spark, source, max_files), lateness, NAME_FIELDS)
    log_root = f"{out_dir}/baskets_log"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        L.write_batch(state_baskets(batch).select("transaction_id", "items"), log_root, batch_id)
        current = L.latest(L.read_log(spark, log_root), ["transaction_id"]).select("items")
        mined = M.mine_itemsets(current, min_support)
        rules = global_rank(M.association_rules(mined, min_confidence).select(*RULE_COLUMNS), rule_order())
        rules.write.mode("overwrite").parquet(f"{out_dir}/rules")

    _run(spark, state.writeStream.outputMode("update").foreachBatch(refresh), checkpoint, "stream_rules_refresh")


def rules_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/rules").select("rank", *RULE_COLUMNS)


# ------------------------------------------------------------ cleaning funnel


def run_stream_cleaning_funnel(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files: int | None = None,
    lateness: str | None = None,
) -> None:
    """Two incremental queries: running check counts, and distinct valid keys.

    The counts need no per-key state. Distinct (transaction, product) keys
    among valid rows come from a streaming deduplication, so a duplicate
    arriving days after its twin is still recognised. With ``lateness`` the
    purchase time joins the key and a watermark bounds the state.
    """
    lines = read_line_stream(spark, source, max_files)
    c1 = C.transaction_id_ok()
    c2 = c1 & C.product_name_ok()
    c3 = c2 & C.quantity_ok()
    c4 = c3 & C.price_ok()
    counts = lines.agg(
        F.count(F.lit(1)).alias("raw_row_count"),
        F.count_if(c1).alias("after_transaction_id_validation"),
        F.count_if(c2).alias("after_product_name_validation"),
        F.count_if(c3).alias("after_quantity_validation"),
        F.count_if(c4).alias("after_price_validation"),
    )
    valid = with_event_time(lines.filter(c4))
    if lateness:
        deduped = valid.withWatermark("event_time", lateness).dropDuplicates(["transaction_id", "product_id", "event_time"])
    else:
        deduped = valid.dropDuplicates(["transaction_id", "product_id"])
    keys = deduped.agg(F.count(F.lit(1)).alias("clean_row_count"))

    def save(path: str):
        def write(batch: DataFrame, batch_id: int) -> None:
            L.write_batch(batch, path, batch_id)

        return write

    _run(spark, counts.writeStream.outputMode("complete").foreachBatch(save(f"{out_dir}/funnel_counts")), f"{checkpoint}/counts", "funnel_counts")
    _run(spark, keys.writeStream.outputMode("complete").foreachBatch(save(f"{out_dir}/funnel_keys")), f"{checkpoint}/keys", "funnel_keys")


def cleaning_funnel_table(spark: SparkSession, out_dir: str) -> DataFrame:
    def last(path: str) -> DataFrame:
        log = L.read_log(spark, path)
        top = log.agg(F.max("batch_id").alias("batch_id"))
        return log.join(top, "batch_id").drop("batch_id")

    counts = last(f"{out_dir}/funnel_counts")
    keys = last(f"{out_dir}/funnel_keys")
    from cobuy.functions.ranking import one_row

    row = one_row(counts, keys)
    cols = [
        "raw_row_count",
        "after_transaction_id_validation",
        "after_product_name_validation",
        "after_quantity_validation",
        "after_price_validation",
    ]
    return row.select(
        *[F.col(c).cast("long").alias(c) for c in cols],
        (F.col("after_price_validation") - F.col("clean_row_count")).cast("long").alias("duplicates_removed"),
        F.col("clean_row_count").cast("long"),
    )


# ------------------------------------------------------------ quarantine


def run_stream_quarantine(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Invalid rows with their first failed check to a quarantine table; valid rows onward.

    Both sides use the exactly-once Parquet file sink, so a replayed batch
    or a restart neither loses nor repeats rows.
    """
    lines = read_line_stream(spark, source, max_files).withColumn("reason", C.quarantine_reason())
    bad = lines.filter(F.col("reason").isNotNull())
    good = lines.filter(F.col("reason").isNull()).drop("reason")
    _run(spark, bad.writeStream.format("parquet").option("path", f"{out_dir}/quarantine"), f"{checkpoint}/quarantine", "quarantine")
    _run(spark, good.writeStream.format("parquet").option("path", f"{out_dir}/clean_side"), f"{checkpoint}/clean_side", "clean_side")


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/quarantine")
