"""Daily incremental load of baskets, merged by transaction id.

The basket table is a series of loads (``loads/<number>``). A load holds the new
version of every transaction that its lines touch, with the surviving lines.
Since the survivor of a product is a minimum, keeping only survivors is enough
for the rule of ``dedup_lines`` to hold across loads, and taking in the same lines
twice changes nothing. Each load lists the older versions that it takes the place
of (``replaced/<number>``), so stored lines move only where they change: a merge looks
up transaction ids and fetches the lines of the few that are stored already.
After some loads a base (``bases/<number>``) gathers the latest version of every
transaction, so a merge reads one base and a bounded number of loads, however
long the history is.

Days that wait are merged together, so catching up costs a few jobs and not one
a day. A day counts as loaded once its marker (``days/<date>``) is there. The
markers follow the load; if a load stops in between, its days are merged again,
to the same result. Only one process at a time may load into a table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, IntegerType, StringType, StructType

from cobuy.functions.schemas import LINE_ITEM_SCHEMA
from cobuy.operators.clean import line_is_valid, survivors_of
from cobuy.streaming.lines import LINE_FIELDS

#: Waiting days that are merged in one job, at most.
DAYS_TOGETHER = 28
#: Loads after which a new base is written.
LOADS_A_BASE = 14

_LINE = StructType([LINE_ITEM_SCHEMA[c] for c in LINE_FIELDS])
VERSION_SCHEMA = (
    StructType()
    .add("transaction_id", StringType())
    .add("items", ArrayType(StringType()))
    .add("num_items", IntegerType())
    .add("updated_on", DateType())
    .add("lines", ArrayType(_LINE))
)
BASKET_COLUMNS = VERSION_SCHEMA.names[:-1]
REPLACED_SCHEMA = StructType().add("transaction_id", StringType()).add("load", StringType())


def _fs(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _names(spark: SparkSession, pattern: str) -> list[str]:
    """Sorted names of the folders or files whose paths match."""
    fs, path = _fs(spark, pattern)
    return sorted(s.getPath().getName() for s in fs.globStatus(path) or [])


def _complete(spark: SparkSession, folder: str) -> list[str]:
    """Numbers of the folder's finished writes, ascending."""
    fs, path = _fs(spark, f"{folder}/*/_SUCCESS")
    return sorted(s.getPath().getParent().getName() for s in fs.globStatus(path) or [])


def _latest(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest version of every transaction, with the number of its ``load``."""
    base = _complete(spark, f"{table}/bases")[-1:]
    loads = [n for n in _complete(spark, f"{table}/loads") if [n] > base]
    paths = [f"{table}/bases/{n}" for n in base] + [f"{table}/loads/{n}" for n in loads]
    if not paths:
        return None
    number = F.regexp_extract(F.col("_metadata.file_path"), r"/(?:bases|loads)/(\d+)/[^/]*$", 1)
    versions = spark.read.schema(VERSION_SCHEMA).parquet(*paths).withColumn("load", number)
    if not loads:
        return versions
    replaced = spark.read.schema(REPLACED_SCHEMA).parquet(*[f"{table}/replaced/{n}" for n in loads])
    return versions.join(replaced, REPLACED_SCHEMA.names, "left_anti")


def merge_lines(spark: SparkSession, lines: DataFrame, table: str) -> None:
    """Merge line items into the basket table at ``table``, as one load.

    The valid lines are pooled with the stored survivors of the same
    transactions and regrouped once per transaction. Stored versions are found by
    transaction id alone, so an id that is used again after months is exact.
    """
    table = table.rstrip("/")
    new = lines.filter(line_is_valid()).select("transaction_id", F.struct(*LINE_FIELDS).alias("line"))
    number = f"{int(max(_names(spark, f'{table}/{{loads,replaced}}/*'), default=0)) + 1:09d}"
    replaced = f"{table}/replaced/{number}"
    stored = _latest(spark, table)
    if stored is None:
        spark.createDataFrame([], REPLACED_SCHEMA).write.parquet(replaced)
    else:
        known = stored.select(*REPLACED_SCHEMA.names).join(new.select("transaction_id").distinct(), "transaction_id", "left_semi")
        known.write.parquet(replaced)
        touched = stored.join(spark.read.schema(REPLACED_SCHEMA).parquet(replaced), REPLACED_SCHEMA.names, "left_semi")
        new = new.unionByName(touched.select("transaction_id", F.explode("lines").alias("line")))
    kept = new.groupBy("transaction_id").agg(F.array_sort(F.collect_list("line")).alias("every")).select("transaction_id", survivors_of("every").alias("lines"))
    items = F.array_sort(F.array_distinct("lines.product_name"))
    kept.select(
        "transaction_id",
        items.alias("items"),
        F.size(items).alias("num_items"),
        F.to_date(F.array_max("lines.received_at")).alias("updated_on"),
        "lines",
    ).write.parquet(f"{table}/loads/{number}")


def write_base(spark: SparkSession, table: str) -> None:
    """Gather the latest version of every transaction, up to the latest load."""
    table = table.rstrip("/")
    last = _complete(spark, f"{table}/loads")[-1:]
    if last and last != _complete(spark, f"{table}/bases")[-1:]:
        _latest(spark, table).select(*VERSION_SCHEMA.names).write.mode("overwrite").parquet(f"{table}/bases/{last[0]}")


def loaded_days(spark: SparkSession, table: str) -> list[dt.date]:
    return [dt.date.fromisoformat(name) for name in _names(spark, f"{table.rstrip('/')}/days/*")]


def load_days(
    spark: SparkSession,
    sources: dict[dt.date, str],
    table: str,
    again: bool = False,
    days_together: int = DAYS_TOGETHER,
    loads_a_base: int = LOADS_A_BASE,
) -> None:
    """Merge the Parquet folder of each arrival day that is not loaded yet, in date order.

    ``again`` merges days that are loaded too.
    """
    table = table.rstrip("/")
    done = set() if again else set(loaded_days(spark, table))
    waiting = sorted(set(sources) - done)
    for at in range(0, len(waiting), days_together):
        days = waiting[at : at + days_together]
        merge_lines(spark, spark.read.schema(LINE_ITEM_SCHEMA).parquet(*[sources[d] for d in days]), table)
        for day in days:
            fs, marker = _fs(spark, f"{table}/days/{day.isoformat()}")
            fs.create(marker, True).close()
        base = _complete(spark, f"{table}/bases")[-1:]
        if sum([n] > base for n in _complete(spark, f"{table}/loads")) >= loads_a_base:
            write_base(spark, table)


def basket_table(spark: SparkSession, table: str) -> DataFrame:
    """The merged basket table: each transaction's latest version."""
    latest = _latest(spark, table.rstrip("/"))
    return (spark.createDataFrame([], VERSION_SCHEMA) if latest is None else latest).select(*BASKET_COLUMNS)
