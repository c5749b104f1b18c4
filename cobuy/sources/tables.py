"""Parquet tables of a data folder, read with their declared column types."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.functions.schemas import (
    CATALOG_SCHEMA,
    LINE_ITEM_SCHEMA,
    ORDER_BASKET_SCHEMA,
    SEED_SCHEMA,
)

_SCHEMAS = {
    "basket_lines": LINE_ITEM_SCHEMA,
    "order_baskets": ORDER_BASKET_SCHEMA,
    "products": CATALOG_SCHEMA,
    "companion_seeds": SEED_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, casting known tables to their schema.

    Columns are selected by name and cast, so a file with extra columns or a
    different column order still reads; filters and projections written later
    reach the Parquet scan.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    schema = _SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name in df.columns])


def line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "basket_lines")


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_baskets")


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "companion_seeds")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the session's shared checkpoint folder.

    Jobs that must save intermediate tables write them here, so the files
    live on storage every executor can reach. The folder is named for the
    purpose with a random suffix, so runs never share one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return f"{root.rstrip('/')}/cobuy-{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``df`` on shared storage and continue from the saved copy.

    Uses a reliable checkpoint when the session has a checkpoint folder and
    otherwise writes Parquet under the shared scratch folder. Either way a
    lost executor re-reads the saved rows instead of recomputing the lineage.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = scratch_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
