"""Repeated passages against a plain search for equal runs of words."""

import random
import re

import pytest

from cobuy.llm.passages import without_repeats

SCHEMA = "doc_id long, text string, chunk int, kept string"


def plain(rows, window):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in rows]
    first = {}
    for i, own in sorted(words, key=lambda x: x[0]):
        for at in range(len(own) - window + 1):
            first.setdefault(tuple(own[at : at + window]), i)
    found = []
    for i, own in words:
        gone = {at + k for at in range(len(own) - window + 1) if first[tuple(own[at : at + window])] < i for k in range(window)}
        found.append((i, len(own), sorted(gone), " ".join(w for at, w in enumerate(own) if at not in gone)))
    return sorted(found)


@pytest.mark.parametrize("chunk", [300, 10**7])
def test_equals_plain_search(spark, chunk):
    # Made up for the test: few words, so runs repeat by chance, one passage in a third of all texts, odd texts.
    draw = random.Random(5)
    common = " ".join(f"shared{i}" for i in range(9))
    texts = [" ".join(draw.choices("ab cd é 漢字 x.".split(), k=draw.randint(0, 40))) for _ in range(150)]
    texts = [f"{t}\n{common} {i}" if i % 3 == 0 else t for i, t in enumerate(texts)]
    texts += [None, "", " \t\n", "a\x85b \x1c   c", "long " * 5000, "long " * 5000, texts[0]]
    ids = draw.sample(range(-50, 1000), len(texts))
    rows = [*zip(ids, texts), (ids[0], texts[0]), (ids[3], texts[1])]
    docs = spark.createDataFrame([(*r, 7, "clash") for r in [*rows, (None, common)]], SCHEMA).repartition(3)
    got = []
    for r in without_repeats(docs, window=5, chunk=chunk).collect():
        edges = [(x.start, x.end) for x in r.removed]
        assert all(a < b for a, b in edges) and all(b < c for (_, b), (c, _) in zip(edges, edges[1:]))
        got.append((r.doc_id, r.n_words, [at for a, b in edges for at in range(a, b)], r.kept))
    assert sorted(got) == plain(rows, 5)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
