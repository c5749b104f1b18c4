"""Secrets in versioned texts, scanned once per content and rule version.

Every version of every text is named by the SHA-256 of its content, its blob.
A ledger keeps which rule versions each blob was scanned with and what they
found. A run scans only the pairs that the ledger lacks, appends them, and
joins the findings back to all rows that hold the blob. A changed rule gets a
new version number and is then run over old blobs too, alone.

A ``doc_id`` may come with several texts, its historical versions; each row
gets the findings of its own text. Null texts count as empty. Rows without a
``doc_id`` are left out. Offsets count characters (code points), end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm.frames import id_and_text, saved, slices

SPANS = "array<struct<start: int, end: int, rule: string>>"
LEDGER = f"blob binary, rules array<string>, findings {SPANS}"


@dataclass(frozen=True)
class Rule:
    """What a kind of secret looks like; a match that ``accepts`` refuses is dropped."""

    kind: str
    version: int
    pattern: re.Pattern
    accepts: Callable[[re.Match], bool] = lambda match: True

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: The first three are reported with counts; the others cover well-known key formats.
RULES = (
    Rule("assign", 1, re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), lambda m: len(m[2]) >= 6),
    Rule("access", 1, re.compile(r"AKIA[A-Z0-9]{16,}")),
    Rule("hex", 1, re.compile(r"[0-9a-f]{24,}")),
    Rule("private_key", 1, re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]*PRIVATE KEY-----)?")),
    Rule("web_token", 2, re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}")),
    Rule("url_login", 1, re.compile(r"://[^\s/:@]{1,64}:[^\s/:@]{3,64}@")),
)


def scan(text: str, rules: list[Rule]) -> list[dict]:
    return [{"start": m.start(), "end": m.end(), "rule": r.name} for r in rules for m in r.pattern.finditer(text) if r.accepts(m)]


@dataclass(frozen=True)
class SecretLedger:
    """The ledger whose Parquet files lie in the shared folder ``path``."""

    spark: SparkSession
    path: str
    rules: tuple[Rule, ...] = RULES

    def seen(self) -> DataFrame:
        """For each blob, every rule version it was scanned with and all findings."""
        rows = self.spark.read.schema(LEDGER).parquet(self.path)
        return rows.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("rules"), F.flatten(F.collect_list("findings")).alias("findings"))

    def add(self, docs: DataFrame) -> DataFrame:
        """Scan what the ledger lacks; return ``doc_id`` and the ``findings`` of each row."""
        self.spark.createDataFrame([], LEDGER).write.mode("append").parquet(self.path)
        texts = id_and_text(docs).filter("doc_id IS NOT NULL").withColumn("blob", F.unhex(F.sha2("text", 256)))
        rows = saved(texts.select("doc_id", "blob"), "blobs")
        wanted = F.array(*[F.lit(r.name) for r in self.rules])
        blobs = rows.groupBy("blob").agg(F.min("doc_id").alias("doc_id"))
        todo = blobs.join(self.seen(), "blob", "left").select(
            "blob", "doc_id", F.array_except(wanted, F.coalesce("rules", F.array().cast("array<string>"))).alias("rules"))
        new = texts.join(todo.filter(F.size("rules") > 0), ["doc_id", "blob"]).select("blob", "text", "rules")
        new.mapInArrow(scanner(self.rules), LEDGER).dropDuplicates(["blob"]).write.mode("append").parquet(self.path)
        current = F.filter("findings", lambda x: F.array_contains(wanted, x["rule"]))
        # Saved, so that adaptive execution can split the rows of a text with very many copies.
        found = saved(self.seen().select("blob", current.alias("findings")).filter(F.size("findings") > 0), "findings")
        return rows.join(found, "blob", "left").select("doc_id", F.coalesce("findings", F.array().cast(SPANS)).alias("findings"))


def scanner(rules: tuple[Rule, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scans each row's ``text`` with the ``rules`` named there."""
    kind = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "rule": pa.string()}))
    by_name = {r.name: r for r in rules}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            found = [scan(t, [by_name[n] for n in names]) for t, names in zip(rows.column("text").to_pylist(), rows.column("rules").to_pylist())]
            yield pa.record_batch([rows.column("blob"), rows.column("rules"), pa.array(found, kind)], ["blob", "rules", "findings"])

    return run
