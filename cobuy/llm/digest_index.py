"""Exact duplicates against an index of digests that is kept between loads.

The index is a table bucketed and sorted by the SHA-256 of the text without
white space. A load is reduced to its distinct digests, merged with the index
by an anti-join that moves only the new rows, and the digests that the index
lacks are appended. Of equal texts in the load that brings them first, the one
with the most characters stays, then the one with the smallest id; in later
loads all copies go.

Null texts count as empty, and all texts without other characters are equal.
Rows without a ``doc_id`` are left out, since no decision could name them.
Rows with equal ids and texts share one decision.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm.frames import id_and_text, saved

WHITE_SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "digest binary, keep_id long"
#: A new index gets a bucket for every so many different texts of its first load, and at least ``FEWEST_BUCKETS``.
TEXTS_PER_BUCKET = 4_000_000
FEWEST_BUCKETS = 64


def without_white_space(text: Column) -> Column:
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


@dataclass(frozen=True)
class DigestIndex:
    """The index named ``table``, with its files in the shared folder ``path``.

    ``buckets`` sets the number of buckets of a new index, else its first load does.
    An index keeps the number that it was made with.
    """

    spark: SparkSession
    table: str
    path: str
    buckets: int | None = None

    def _buckets(self) -> int:
        described = self.spark.sql(f"DESCRIBE EXTENDED {self.table}").filter("col_name = 'Num Buckets'")
        return int(described.first()["data_type"])

    def _write(self, rows: DataFrame, buckets: int) -> None:
        one_file_a_bucket = rows.repartition(buckets, "digest")
        one_file_a_bucket.write.bucketBy(buckets, "digest").sortBy("digest").option("path", self.path).mode("append").saveAsTable(self.table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Take in a load; return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

        ``group_size`` counts the equal texts of this load.
        """
        rows = saved(
            id_and_text(docs).filter("doc_id IS NOT NULL").select(
                "doc_id", F.unhex(F.sha2(without_white_space(F.col("text")), 256)).alias("digest"), F.char_length("text").alias("chars")),
            "digests",
        )
        best = F.min(F.struct((-F.col("chars")).alias("chars"), "doc_id"))
        load = saved(rows.groupBy("digest").agg(best["doc_id"].alias("keep_id"), F.count("*").alias("group_size")), "load")
        if not self.spark.catalog.tableExists(self.table):
            buckets = self.buckets or max(FEWEST_BUCKETS, -(-load.count() // TEXTS_PER_BUCKET))
            self._write(self.spark.createDataFrame([], SCHEMA), buckets)
        self._write(load.select("digest", "keep_id").join(self.spark.table(self.table), "digest", "left_anti"), self._buckets())
        index = self.spark.table(self.table)
        # Saved, so that adaptive execution can split the rows of a text with very many copies.
        decided = saved(load.drop("keep_id").join(index, "digest"), "decided")
        return rows.join(decided, "digest").select(
            "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
        )
