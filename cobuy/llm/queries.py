"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm import bpe, edit_fingerprints, line_dedup, packing, passages, personal_data, simhash, toxicity, url_filter
from cobuy.llm.digest_index import DigestIndex
from cobuy.llm.frames import as_spans, documents, saved
from cobuy.llm.secret_ledger import RULES, SecretLedger
from cobuy.sources.tables import read_table, scratch_dir


def _count(findings: Column, kind: str) -> Column:
    return F.size(F.filter(findings, lambda x: F.split_part(x["rule"], F.lit("@"), F.lit(1)) == kind)).cast("long").alias(f"n_{kind}")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike each document is to an edited version of itself and to the next document, and its first near copy."""
    return edit_fingerprints.near_copies(saved(edit_fingerprints.with_edits(documents(spark, data_dir)), "compared"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    found = simhash.groups(documents(spark, data_dir))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences."""
    return packing.packed_documents(documents(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, taken into a new digest index."""
    index = DigestIndex(spark, f"digests_{uuid.uuid4().hex[:12]}", scratch_dir(spark, "digest-index"))
    return index.add(documents(spark, data_dir))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return bpe.round_trip_digests(documents(spark, data_dir))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens in each document, by a new ledger of scanned contents."""
    found = SecretLedger(spark, scratch_dir(spark, "secret-ledger")).add(documents(spark, data_dir))
    kinds = [r.kind for r in RULES]
    counts = [_count(F.col("findings"), k) for k in kinds[:3]]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(as_spans(F.col("findings"), kinds[:3], start_first=True), 256).alias("base_sha256"),
        as_spans(F.col("findings"), kinds, start_first=True).alias("spans"),
    )


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address may be crawled."""
    return url_filter.judge(read_table(spark, data_dir, "pages"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of each document that repeat an earlier line of the corpus, up to one edit."""
    return line_dedup.dropped_by_document(documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in each document."""
    docs, kinds = documents(spark, data_dir), list(personal_data.KINDS)
    found = personal_data.find(docs, personal_data.train(docs))
    fixed = F.filter("spans", lambda x: ~x["learned"])
    counts = [_count(fixed, k) for k in kinds]
    return found.select("doc_id", *counts, F.sha2(as_spans(fixed, kinds, start_first=False), 256).alias("base_sha256"), as_spans(F.col("spans"), kinds, start_first=False).alias("spans"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document, from a network trained on the labels that are not held out."""
    docs = documents(spark, data_dir)
    scored = toxicity.score(docs, toxicity.train(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat a passage of an earlier one, and a digest of the others."""
    found = passages.without_repeats(documents(spark, data_dir))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", "n_words", gone.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
