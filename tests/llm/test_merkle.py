"""The document manifest against a tree that is built in memory."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cobuy.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, at int, found string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def root_of(digests):
    while len(digests) > 1:
        digests = [digest("".join(digests[i : i + 8])) for i in range(0, len(digests), 8)]
    return digests[0]


@pytest.fixture(scope="module")
def rows():
    # Made up for the test: languages of 1 to 700 documents, one of them without a name, and odd fields.
    sizes = {"en": 700, None: 65, "": 1, "é": 9, **{f"l{i}": 2 for i in range(10)}}
    made = [(lang, k) for lang, n in sizes.items() for k in range(n)]
    found = [(i * 7 % 1009, "s" if i % 4 else None, lang, i if i % 5 else None, [None, "", "Ünï\n", "word " * 50][k % 4]) for i, (lang, k) in enumerate(made)]
    return found


def test_proofs_lead_to_the_root(spark, rows):
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], SCHEMA).repartition(4)
    docs = docs.withColumn("found", merkle.row_digest(text=F.when(F.col("doc_id") % 2 == 0, F.lit("changed")).otherwise(F.col("text"))))
    manifest = merkle.build(docs, keep=["found"])
    trees = {}
    for row in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(row[2], []).append(leaf(row))
    names = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    root = root_of([root_of(trees[name]) for name in names])
    assert [tuple(r) for r in manifest.root.collect()] == [(root,)]
    proofs = merkle.proofs(manifest).withColumns({"own": merkle.folded(F.col("leaf")), "other": merkle.folded(F.col("found"))}).collect()
    known = {row[0]: row for row in rows}
    assert {p.doc_id for p in proofs} == set(known) and len(proofs) == len(rows)
    for p in proofs:
        assert (p.leaf, p.subroot, p.root, p.own) == (leaf(known[p.doc_id]), root_of(trees[known[p.doc_id][2]]), root, root)
        assert (p.other == root) == (p.doc_id % 2 == 1)


@pytest.mark.parametrize("n", [0, 1])
def test_tables_without_levels(spark, n):
    row = (None, None, None, None, None)
    manifest = merkle.build(spark.createDataFrame([(*row, 1, "x")] * n, SCHEMA))
    assert [p.root for p in merkle.proofs(manifest).collect()] == [leaf(row)] * n
    assert manifest.root.count() == n


def test_repeated_rows(spark):
    row = (5, "s", "en", 3, "abc")
    proofs = merkle.proofs(merkle.build(spark.createDataFrame([(*row, 1, "x")] * 9, SCHEMA)))
    assert proofs.select(merkle.folded(F.col("leaf")) == F.col("root")).distinct().collect() == [(True,)] and proofs.count() == 9
