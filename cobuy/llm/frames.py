"""Helpers that the corpus operators share: reading texts, Arrow slices and saved steps."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.sources.tables import scratch_dir, table_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def id_and_text(docs: DataFrame) -> DataFrame:
    """The id and the whole text of every row; a null text counts as empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Later steps then start from files, so a lost executor repeats one task and
    not the steps before, and what a step decided is fixed once.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], chars: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each slice holds about ``chars`` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).to_pylist()
        start, held = 0, 0
        for i, size in enumerate(sizes):
            if held and held + size > chars:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


def as_spans(findings: Column, kinds: list[str], start_first: bool) -> Column:
    """``kind:start:end`` of findings (``start``, ``end``, ``rule``) of the listed kinds, comma-joined.

    They are ordered by start and then by kind, or the other way round. A
    version after ``@`` in the rule's name is left out.
    """
    order = F.array(*[F.lit(k) for k in kinds])

    def keyed(x: Column) -> Column:
        kind = F.split_part(x["rule"], F.lit("@"), F.lit(1))
        place = F.array_position(order, kind)
        return F.struct(*([x["start"].alias("a"), place.alias("b")] if start_first else [place.alias("a"), x["start"].alias("b")]), F.concat_ws(":", kind, x["start"], x["end"]).alias("span"))

    listed = F.filter(F.transform(findings, keyed), lambda x: x["b" if start_first else "a"] > 0)
    return F.array_join(F.transform(F.array_sort(listed), lambda x: x["span"]), ",")


def numbered(docs: DataFrame, number: str) -> DataFrame:
    """``docs``, saved, with a number for every row that rises with ``doc_id``; rows without one come last.

    Rows that share an id, or have none, thus keep apart. The hash of the text
    spreads them over the partitions.
    """
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return saved(docs.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn(number, F.monotonically_increasing_id()), "numbered")


def kept_rows(docs: DataFrame, decide: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``decide`` keeps.

    ``decide`` gets ``doc_id`` and ``text``, with a number of its own as each
    row's ``doc_id``, and returns the ``doc_id`` of the rows to keep.
    """
    number = f"row_{uuid.uuid4().hex[:8]}"
    rows = numbered(docs, number)
    kept = decide(rows.select(F.col(number).alias("doc_id"), "text")).select(F.col("doc_id").alias(number))
    return rows.join(kept, number, "left_semi").select(docs.columns)
