"""Hard negatives against a plain ranking of all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cobuy.llm.hard_negatives import mine

SCHEMA = "vec_id long, label int, embedding array<float>, score long, anchor int"


def plain(rows, step):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for at, (i, label, own) in enumerate(usable):
        if i % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, v)), j, other) for j, other, v in usable)
        for minus, positive, _ in [x for x in scored if x[2] == label and x[1] != i][:5]:
            near = [x for x in scored if x[2] != label and 80 * -minus <= 100 * -x[0] <= 100 * -minus][:5]
            found += [(i, positive, rank, j, -minus, -s) for rank, (s, j, _) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("anchors_a_pass", [3, 1000])
def test_equals_plain_ranking(spark, anchors_a_pass):
    # Made up for the test: vectors around a few centres, many exact copies, and odd vectors.
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(4, 6))
    rows = [(i, int(draw.integers(3)), (centres[i % 4] + draw.normal(size=6) * 0.3).astype("f4").tolist()) for i in range(400)]
    rows += [(i, i % 3, rows[0][2]) for i in range(400, 600)]
    rows += [(600, 1, None), (610, None, rows[1][2]), (620, 1, [1.0, None]), (630, 1, [float("nan")] * 6), (640, 1, [float("inf")] * 6)]
    rows += [(650, 2, []), (660, 2, [0.0] * 6), (670, 0, [0.5, 0.25]), (680, 7, [1.0] * 6), (690, 0, [3e6] * 6), (None, 1, [1.0] * 6)]
    table = spark.createDataFrame([(*r, 5, 6) for r in rows], SCHEMA).repartition(5)
    got = mine(table, F.col("vec_id") % 10 == 0, anchors_a_pass=anchors_a_pass)
    assert sorted(map(tuple, got.collect())) == plain(rows, 10)


def test_without_anchors(spark):
    table = spark.createDataFrame([(1, 1, [1.0], 0, 0)], SCHEMA)
    assert mine(table, F.lit(False)).collect() == [] == mine(table.limit(0), F.lit(True)).collect()
