"""From raw documents to packed training sequences, one saved stage after another.

``STAGES`` lists the stages in order. Each takes the session, the documents that
the stage before kept and the data folder, and returns a DataFrame that is
written as Parquet and read again for the next stage. All but the last return
the columns of documents. The duplicate stages decide row by row, so rows without
a ``doc_id``, or with one that other rows share, go only if their text repeats.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm import packing, personal_data, simhash, toxicity
from cobuy.llm.digest_index import DigestIndex
from cobuy.llm.frames import documents, kept_rows, saved
from cobuy.sources.tables import read_table, scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity network rejects go."""
    return toxicity.without_toxic(docs, toxicity.train(docs, read_table(spark, data_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text stays, compared without white space."""
    index = DigestIndex(spark, f"digests_{uuid.uuid4().hex[:12]}", scratch_dir(spark, "digest-index"))
    return kept_rows(docs, lambda rows: index.add(rows).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays, the one with the smallest id."""
    return kept_rows(docs, lambda rows: simhash.groups(rows).filter("component_id = doc_id"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Personal data gives way to its kind, like ``<EMAIL>``."""
    clean = personal_data.redact(docs, personal_data.train(docs))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document with their place in training sequences."""
    return packing.packed_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents of a data folder."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
