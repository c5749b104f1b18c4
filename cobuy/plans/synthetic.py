"""Generator jobs over a data folder's catalog and companion seeds."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.operators import synth as S
from cobuy.sources import tables as T
from cobuy.sources.lines import read_line_items, write_line_items_csv

# Size and seed of the stand-in data set.
N_TRANSACTIONS = 10000
SEED = 42

GENERATED_COLUMNS = ["transaction_id", "customer_id", "timestamp", "product_id", "product_name", "category", "quantity", "price"]


def sample_baskets(spark: SparkSession, data_dir: str, n: int = N_TRANSACTIONS, seed: int = SEED) -> DataFrame:
    return S.sample_baskets(spark, T.catalog(spark, data_dir), n, seed)


def add_companions(spark: SparkSession, data_dir: str, n: int = N_TRANSACTIONS, seed: int = SEED) -> DataFrame:
    return S.add_companions(sample_baskets(spark, data_dir, n, seed), T.seeds(spark, data_dir), seed)


def generate_line_items(spark: SparkSession, data_dir: str, n: int = N_TRANSACTIONS, seed: int = SEED) -> DataFrame:
    return S.generate_line_items(add_companions(spark, data_dir, n, seed), T.catalog(spark, data_dir), n, seed)


def inject_noise(spark: SparkSession, data_dir: str, n: int = N_TRANSACTIONS, seed: int = SEED) -> DataFrame:
    return S.inject_noise(generate_line_items(spark, data_dir, n, seed), seed).select(*GENERATED_COLUMNS)


def build_line_items_csv(
    spark: SparkSession,
    catalog: DataFrame,
    seeds: DataFrame,
    path: str,
    n: int = N_TRANSACTIONS,
    seed: int = SEED,
    noise: bool = True,
    rebuild: bool = False,
) -> DataFrame:
    """Write the generated line items as a headed CSV at ``path`` and read them back.

    An existing file is kept unless ``rebuild`` is set. Rows are sorted
    before writing, so one seed always gives the same file content.
    """
    exists = True
    try:
        spark.read.text(path).limit(1).collect()
    except AnalysisException:
        exists = False
    if rebuild or not exists:
        lines = S.generate_line_items(S.add_companions(S.sample_baskets(spark, catalog, n, seed), seeds, seed), catalog, n, seed)
        if noise:
            lines = S.inject_noise(lines, seed)
        ordered = lines.select(*GENERATED_COLUMNS).orderBy(
            "transaction_id", F.col("product_name").asc_nulls_first(), "product_id", "quantity", "price"
        )
        write_line_items_csv(ordered, path, GENERATED_COLUMNS)
    return read_line_items(spark, path).select(*GENERATED_COLUMNS)


def synthesize_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{T.scratch_dir(spark, 'synthetic')}/line_items_csv"
    return build_line_items_csv(spark, T.catalog(spark, data_dir), T.seeds(spark, data_dir), path, rebuild=True)
