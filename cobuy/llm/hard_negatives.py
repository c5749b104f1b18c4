"""Hard negatives: rows of another label that score nearly as high as a true match.

For each anchor, the rows of its own label with the highest inner product are
its positives. A positive's hard negatives are the highest-scoring rows of
other labels that score no higher than it, but at least ``least`` times as
high. All answers are exact.

Anchors are clustered by direction. For each cluster, a block of rows is sorted
once by the highest score that any row at its angle from the cluster's centre can
reach with a member, in units of the member's length. All members walk this one
list, and each stops where the bound falls below what it still needs.

Anchors are taken in passes of about ``PASS``, so what goes to the tasks is
bounded however many anchors there are. Each pass reads all rows twice, for the
positives and for their negatives, and shuffles only the best of each task.

Components are multiplied by ``SCALE`` and rounded down, so scores are exact
integers; they must fit in 64 bits. A shorter vector counts as if zeros followed.
Rows without an id, label or vector, or with a component that is null, infinite or
not a number, take no part. Rows with equal ids each count, but are never each
other's positives. Equal scores are ordered by id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobuy.llm.frames import saved
from cobuy.sources.tables import scratch_dir

SCALE = 256
#: Anchors that are sent to the tasks together: 16 MB of vectors with 64 components.
PASS = 32_768
NEVER = np.iinfo(np.int64).max
ALWAYS = -NEVER
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors in whole numbers, one row each."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(lists.offsets.to_numpy())
    flat = np.floor(SCALE * lists.flatten().to_numpy(zero_copy_only=False).astype(float))
    found = np.zeros((len(sizes), sizes.max(initial=0)))
    found[np.arange(found.shape[1]) < sizes[:, None]] = flat
    return found


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` and ``b``; in floating point only where that is exact."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * width < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Angles between all rows of ``a`` and ``b``; rows of zeros have a right angle with all."""
    width = min(a.shape[1], b.shape[1])
    lengths = _lengths(a)[:, None] * _lengths(b)
    return np.arccos(np.clip(a[:, :width] @ b[:, :width].T / np.where(lengths > 0, lengths, 1), -1, 1))


@dataclass
class Anchors:
    """Some anchors and what each looks for: in each of its slots, the best rows with scores in a range.

    ``low`` and ``high`` have a row for each anchor and a column for each slot.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    best: int

    def __post_init__(self) -> None:
        self.lengths = _lengths(self.vectors)
        # Spherical k-means; any centres give exact answers, good ones let walks end sooner.
        k = max(1, math.isqrt(len(self.ids)) // 2)
        self.centres = self.vectors[np.linspace(0, len(self.ids) - 1, k).astype(int)]
        for _ in range(4):
            self.cluster = np.argmin(_angles(self.vectors, self.centres), axis=1)
            sums = np.zeros_like(self.centres)
            np.add.at(sums, self.cluster, self.vectors / np.maximum(self.lengths, 1)[:, None])
            self.centres = np.where(np.bincount(self.cluster, minlength=k)[:, None] > 0, sums, self.centres)
        angles = _angles(self.vectors, self.centres)[np.arange(len(self.ids)), self.cluster]
        self.spread = np.zeros(k)
        np.maximum.at(self.spread, self.cluster, angles)

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best rows of all ``batches`` for every slot."""
        slots = self.low.shape[1]
        scores = np.full((len(self.ids), slots, self.best), ALWAYS)
        found = np.zeros_like(scores)
        needed = self.low.min(axis=1)
        members = [np.flatnonzero(self.cluster == c) for c in range(len(self.centres))]

        def offer(anchor: np.ndarray, score: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
            fits = (labels == self.labels[anchor]) == self.same_label
            if self.same_label:
                fits &= ids != self.ids[anchor]
            anchor, score, ids = anchor[fits], score[fits], ids[fits]
            at, slot = np.nonzero((score[:, None] >= np.maximum(self.low[anchor], scores[anchor, :, -1])) & (score[:, None] <= self.high[anchor]))
            if not len(at):
                return
            touched, place = np.unique(anchor[at] * slots + slot, return_inverse=True)
            a, s = touched // slots, touched % slots
            every = np.concatenate([place, np.repeat(np.arange(len(touched)), self.best)])
            score = np.concatenate([score[at], scores[a, s].ravel()])
            ids = np.concatenate([ids[at], found[a, s].ravel()])
            order = np.lexsort((ids, -score, every))
            opens = np.searchsorted(every[order], np.arange(len(touched)))
            first = order[opens[:, None] + np.arange(self.best)]
            scores[a, s], found[a, s] = score[first], ids[first]
            changed = np.unique(a)
            needed[changed] = np.maximum(self.low[changed], scores[changed, :, -1]).min(axis=1)

        for rows in batches:
            ids, labels, vectors = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), _vectors(rows.column("embedding"))
            lengths, angles = _lengths(vectors), _angles(self.centres, vectors)
            for c, walking in enumerate(members):
                # The bound is a little high, so that rounding never ends a walk too soon.
                bound = lengths * (np.cos(np.maximum(angles[c] - self.spread[c], 0)) + 1e-6)
                listed = np.argsort(-bound)
                start, step = 0, 64
                while start < len(listed):
                    walking = walking[self.lengths[walking] * bound[listed[start]] >= needed[walking]]
                    if not len(walking):
                        break
                    block = listed[start : start + step]
                    products = _products(self.vectors[walking], vectors[block])
                    one, other = np.nonzero(products >= needed[walking, None])
                    offer(walking[one], products[one, other], ids[block[other]], labels[block[other]])
                    start, step = start + step, min(2 * step, 4096)
        anchor, slot, place = np.nonzero(scores > ALWAYS)
        columns = [pa.array(anchor.astype(np.int32)), pa.array(slot.astype(np.int32)), pa.array(found[anchor, slot, place]), pa.array(scores[anchor, slot, place])]
        yield pa.record_batch(columns, ["anchor", "slot", "id", "score"])


def _best(rows: DataFrame, anchors: Anchors) -> DataFrame:
    """``anchor``, ``slot``, ``rank``, ``id`` and ``score`` of the best rows for each slot."""
    sent = rows.sparkSession.sparkContext.broadcast(anchors)
    found = rows.mapInArrow(lambda batches: sent.value.search(batches), "anchor int, slot int, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.col("score").desc(), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= anchors.best)


def mine(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: tuple[int, int] = (4, 5), anchors_a_pass: int = PASS) -> DataFrame:
    """Hard negatives for the first ``positives`` positives of each anchor, ranked by score.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``. ``least`` is the
    lowest share of the positive's score, as a fraction. Positives without a hard
    negative have no row.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    rows = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    queries = saved(rows.filter(is_anchor).withColumn("number", F.monotonically_increasing_id()), "anchors")
    passes = math.ceil(queries.count() / anchors_a_pass)
    spark, path = embeddings.sparkSession, scratch_dir(embeddings.sparkSession, "hard-negatives")
    spark.createDataFrame([], RESULT).write.parquet(path)
    for i in range(passes):
        some = queries.filter(F.pmod(F.xxhash64("number"), F.lit(passes)) == i).toArrow()
        if len(some):
            _mine_some(rows, some, positives, negatives, least).write.mode("append").parquet(path)
    return spark.read.schema(RESULT).parquet(path)


def _mine_some(rows: DataFrame, some: pa.Table, positives: int, negatives: int, least: tuple[int, int]) -> DataFrame:
    own = (some["vec_id"].to_numpy(), some["label"].to_numpy(), _vectors(some["embedding"]))
    anywhere = np.full((len(some), 1), ALWAYS)
    nearest = _best(rows, Anchors(*own, anywhere, -anywhere, True, positives)).toArrow()
    anchor, slot = nearest["anchor"].to_numpy(), nearest["rank"].to_numpy() - 1
    low, high = np.full((len(some), positives), NEVER), np.full((len(some), positives), ALWAYS)
    high[anchor, slot] = nearest["score"].to_numpy()
    part, whole = least
    low[anchor, slot] = -(-part * high[anchor, slot] // whole)
    pairs = pa.table({"anchor": nearest["anchor"], "slot": pa.array(slot.astype(np.int32)), "anchor_id": own[0][anchor], "positive_id": nearest["id"], "positive_score": nearest["score"]})
    found = _best(rows, Anchors(*own, low, high, False, negatives))
    return found.join(rows.sparkSession.createDataFrame(pairs), ["anchor", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
