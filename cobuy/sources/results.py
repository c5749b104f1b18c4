"""Saving and reloading mined results and the evaluation summary.

Results are saved as Parquet folders, which keep arrays and doubles exactly,
with an optional human-readable CSV copy where lists are rendered as names
joined with ', '. The summary is a nested JSON document with explicit nulls.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cobuy.functions.errors import MissingResultError
from cobuy.functions.exprs import label
from cobuy.functions.schemas import (
    INSIGHT_SCHEMA,
    ITEMSET_SCHEMA,
    RULE_SCHEMA,
    SUMMARY_COLUMNS,
    SUMMARY_DOCUMENT_GROUPS,
    SUMMARY_DOCUMENT_SCHEMA,
)
from cobuy.sources.lines import CSV_OPTIONS

RESULT_SCHEMAS = {"itemsets": ITEMSET_SCHEMA, "rules": RULE_SCHEMA, "insights": INSIGHT_SCHEMA}

#: Its presence marks a run whose outputs are all written.
PUBLISHED = "_PUBLISHED"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_results(results: dict[str, DataFrame], out_dir: str, csv_copy: bool = False, summary: DataFrame | None = None) -> DataFrame:
    """Save results under ``out_dir`` and make them the current ones, all at once.

    They go to a folder of their own, a run, which readers ignore until one
    small file marks it as complete; a failure before that leaves what was saved
    earlier as it is. Results that this call does not save keep their latest version.
    ``itemsets``, ``rules`` and ``insights`` are conformed to their declared schemas, so
    an empty result still has its columns. ``summary`` is saved as a document.
    Returns (name, num_rows) per result.
    """
    spark = next(iter(results.values())).sparkSession
    run_dir = f"{out_dir.rstrip('/')}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    counts = []
    for name, df in results.items():
        schema = RESULT_SCHEMAS.get(name)
        (conform(df, schema) if schema else df).write.parquet(f"{run_dir}/{name}")
        saved = spark.read.parquet(f"{run_dir}/{name}")
        counts.append((name, saved.count()))
        if csv_copy:
            write_readable_csv(saved, f"{run_dir}/{name}_csv")
    if summary is not None:
        write_summary(summary, f"{run_dir}/summary")
    fs, marker = _jvm_fs(spark, f"{run_dir}/{PUBLISHED}")
    fs.create(marker, False).close()
    return spark.createDataFrame(counts, "name string, num_rows bigint")


def write_readable_csv(df: DataFrame, path: str) -> None:
    """A headed CSV copy with list columns rendered as names joined by ', '."""
    cols = [label(f.name).alias(f.name) if isinstance(f.dataType, ArrayType) else F.col(f.name) for f in df.schema.fields]
    df.select(*cols).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def saved_path(spark: SparkSession, out_dir: str, name: str) -> str:
    """Where the latest complete run that saved ``name`` keeps it; without one, its place in the folder itself."""
    out_dir = out_dir.rstrip("/")

    def runs_with(file: str) -> set[str]:
        fs, path = _jvm_fs(spark, f"{out_dir}/run-*/{file}")
        return {str(s.getPath().getParent()) for s in fs.globStatus(path) or []}

    return f"{max(runs_with(PUBLISHED) & runs_with(name), default=out_dir)}/{name}"


def read_result(spark: SparkSession, out_dir: str, name: str, empty_ok: bool = False) -> DataFrame:
    """Reload the latest save of a result with its declared types.

    A missing result raises, and so does an empty one unless ``empty_ok``.
    """
    path = saved_path(spark, out_dir, name)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        raise MissingResultError(f"saved {name} not found at {path}") from exc
    if not empty_ok and df.isEmpty():
        raise MissingResultError(f"saved {name} at {path} is empty")
    return conform(df, RESULT_SCHEMAS[name]) if name in RESULT_SCHEMAS else df


def summary_document(row: DataFrame, algorithm: str = "FP-Growth", notes: str | None = None) -> DataFrame:
    """Nest a flat summary row into the groups of the saved document."""
    groups = [
        F.struct(*[F.col(flat).alias(saved) for saved, flat in fields]).alias(group)
        for group, fields in SUMMARY_DOCUMENT_GROUPS.items()
    ]
    note = notes or "Support = freq / baskets; confidence = f(X and y) / f(X); lift = confidence / support(y)."
    return row.select(F.lit(algorithm).alias("algorithm"), *groups, F.lit(note).alias("evaluation_notes"))


def write_summary(row: DataFrame, path: str) -> None:
    """Write the nested summary document as one JSON file, nulls kept explicit."""
    summary_document(row).coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """Load a summary document (one line or pretty-printed) and flatten it."""
    try:
        doc = spark.read.schema(SUMMARY_DOCUMENT_SCHEMA).option("multiLine", "true").json(path)
    except AnalysisException as exc:
        raise MissingResultError(f"summary document not found at {path}") from exc
    flat = []
    for group, fields in SUMMARY_DOCUMENT_GROUPS.items():
        for saved, name in fields:
            flat.append(F.col(f"{group}.{saved}").alias(name))
    out = doc.select(*flat)
    return out.select(*[F.col(n).cast(t).alias(n) for n, t in SUMMARY_COLUMNS])
