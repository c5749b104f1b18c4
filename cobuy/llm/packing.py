"""Packing tokenised documents into training sequences of one fixed capacity.

Only the histogram of lengths decides how sequences are filled, and it has at
most ``capacity`` entries whatever the corpus holds:

1. patterns of two lengths that fill a sequence exactly, and of three whose middle
   one is a multiple of ``STEP``, get a repeat count by non-negative least squares against the histogram;
2. the counts are rounded, never beyond the pieces there are;
3. what is left is packed best fit, longest first, by whole groups of equal
   sequences.

Pieces then find their place with joins: the n-th piece of a length takes the
n-th place of that length. A document longer than a sequence is cut into full
pieces and a rest; no other document is cut.

Null texts count as empty, and an empty text is a piece that holds the end id
alone. Repeated rows are packed as often as they occur. An empty table gives
an empty result.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobuy.llm.bpe import default_vocabulary, ids_column, task_encoder
from cobuy.llm.frames import id_and_text, saved, slices

CAPACITY = 2048
#: Patterns of three lengths are listed where the middle length is a multiple of this.
STEP = 16

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


def token_pieces(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """The documents' token ids, each ended by ``end_id``, cut into pieces of at most ``capacity``.

    ``nth`` numbers the pieces of one length within the task ``part`` that made them.
    """
    path = vocabulary or default_vocabulary()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), Counter()
        with task_encoder(path) as own_encoder:
            for rows in slices(batches):
                found, ids = [], []
                encoded = own_encoder.encode(rows.column("text").cast(pa.binary()).to_pylist())
                for doc_id, own in zip(rows.column("doc_id").to_pylist(), encoded):
                    own += end
                    for piece, at in enumerate(range(0, len(own), 4 * capacity)):
                        held = own[at : at + 4 * capacity]
                        length = len(held) // 4
                        found.append((doc_id, piece, at // 4, length, zlib.crc32(held), part, seen[length]))
                        seen[length] += 1
                        if with_ids:
                            ids.append(held)
                columns = [pa.array(x, kind) for x, kind in zip(zip(*found), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()))]
                yield pa.record_batch(columns + [ids_column(ids)] * with_ids, [*(x.split()[0] for x in PIECE.split(", ")), *["ids"] * with_ids])

    return id_and_text(docs).mapInArrow(run, PIECE + ", ids array<int>" * with_ids)


def exact_patterns(lengths: np.ndarray, capacity: int = CAPACITY, step: int = STEP) -> np.ndarray:
    """Rows of three lengths, ascending, 0 for none, that fill a sequence exactly."""
    there = np.zeros(capacity + 1, bool)
    there[lengths] = True
    there[0] = True
    small, middle = np.meshgrid(np.arange(capacity // 3 + 1), np.arange(capacity // 2 + 1), indexing="ij")
    large = capacity - small - middle
    fits = (small <= middle) & (middle <= large) & ((small == 0) | (middle % step == 0)) & there[small] & there[middle] & there[large]
    return np.stack([small[fits], middle[fits], large[fits]], axis=1)


def repeat_counts(patterns: np.ndarray, wanted: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative counts x that bring the lengths used by the patterns closest to ``wanted``.

    Multiplicative least-squares updates: they keep every count non-negative
    and never increase the squared error.
    """

    def used(x: np.ndarray) -> np.ndarray:
        total = np.bincount(patterns.ravel(), np.repeat(x, 3), len(wanted))
        total[0] = 0
        return total

    target = np.where(np.arange(len(wanted)) > 0, wanted, 0).astype(float)
    gain = target[patterns].sum(1)
    x = np.full(len(patterns), target.sum() / max(1, 3 * len(patterns)))
    for _ in range(rounds):
        x *= gain / np.maximum(used(x)[patterns].sum(1), 1e-12)
    return x


def plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[tuple[int, int]]]]:
    """Groups of equal sequences: how many, and the (length, number) pairs that each holds."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    groups = []
    if left[capacity]:
        groups.append((int(left[capacity]), [(capacity, 1)]))
        left[capacity] = 0
    patterns = exact_patterns(np.flatnonzero(left), capacity)
    if len(patterns):
        counts = repeat_counts(patterns, left)
        for i in np.argsort(-counts, kind="stable"):
            held = Counter(int(x) for x in patterns[i] if x)
            n = min(int(np.ceil(counts[i] - 0.5)), *(int(left[x]) // k for x, k in held.items()))
            if n > 0:
                groups.append((n, sorted(held.items(), reverse=True)))
                for x, k in held.items():
                    left[x] -= n * k
    return groups + best_fit(left, capacity)


def best_fit(left: np.ndarray, capacity: int = CAPACITY) -> list[tuple[int, list[tuple[int, int]]]]:
    """Best fit, longest first, for all pieces of a length at once."""
    free: dict[int, list[tuple[int, list]]] = {capacity: [(1 << 62, [])]}  # by free room; unopened sequences last
    for length in range(capacity, 0, -1):
        n = int(left[length])
        for room in sorted(r for r in free if r >= length) if n else []:
            while n and free[room]:
                count, held = free[room].pop()
                each = min(room // length, n)
                taken = min(count, n // each)
                if count > taken:
                    free[room].append((count - taken, held))
                free.setdefault(room - each * length, []).append((taken, [*held, (length, each)]))
                n -= taken * each
            if not n:
                break
    return [(count, held) for groups in free.values() for count, held in groups if held]


def places(groups: list[tuple[int, list[tuple[int, int]]]]) -> pa.Table:
    """For each length, which of its pieces go to which sequences, and where in them."""
    rows, taken, sequence = [], Counter(), 0
    for count, held in groups:
        offset = 0
        for length, each in held:
            rows.append((length, taken[length], taken[length] + count * each, sequence, each, offset))
            taken[length] += count * each
            offset += length * each
        sequence += count
    names = ["length", "from", "to", "sequence", "each", "at"]
    return pa.table({n: pa.array([r[i] for r in rows], pa.int64()) for i, n in enumerate(names)})


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces numbered by ``token_pieces``.

    The pieces are read several times and must not change in between: save them first.
    """
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    # At most `capacity` lengths and some 20,000 patterns: a few MB at any corpus size.
    place = F.broadcast(pieces.sparkSession.createDataFrame(places(plan(histogram, capacity))).withColumnRenamed("length", "of"))
    ranked = pieces.join(base, ["part", "length"]).withColumn("rank", F.col("base") + F.col("nth"))
    nth = F.col("rank") - F.col("from")
    return (
        ranked.join(place, (F.col("length") == F.col("of")) & (F.col("rank") >= F.col("from")) & (F.col("rank") < F.col("to")))
        .withColumn("sequence_id", F.col("sequence") + F.floor(nth / F.col("each")))
        .withColumn("offset", F.col("at") + (nth % F.col("each")) * F.col("length"))
        .select(*[c for c in pieces.columns if c not in ("part", "nth")], "sequence_id", "offset")
    )


def packed_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """One row per piece with its place; ``with_ids`` adds the token ids themselves."""
    return pack(saved(token_pieces(docs, vocabulary, capacity, with_ids=with_ids), "pieces"), capacity)
