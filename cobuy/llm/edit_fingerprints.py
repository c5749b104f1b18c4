"""Short fingerprints that keep the edit distance between texts.

A text is walked with random steps that all texts share: at step ``j`` the
character under the pointer is written out, and a table decides from ``j``
and the character whether the pointer moves on. Two texts that differ in a few
places soon walk in step again, so a small edit distance becomes a small
Hamming distance between what they write. The fingerprint keeps 64 sampled
bits of each octave of steps (0-127, 128-255, 256-511, ...), so short and long
texts are compared at the same steps, and its size grows only with the
logarithm of the length. One walk runs through the whole text, however long, so
walks that an insertion put out of step have to meet again only once.

``near_copies`` finds near copies by bit-sampled bands of the fingerprints
and verifies them on all their bits.

Null texts count as empty; two empty texts are alike (1.0), an empty and
another text are not (0.0). Equal texts always have equal fingerprints. Rows
without a ``doc_id`` have no place in the order of ids and are left out; rows
with equal ids follow each other by text.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.llm.frames import id_and_text, saved, slices

LEVELS = 40
#: Steps after which the table of moves starts again.
PERIOD = 8192
#: Fewer texts than this are walked one by one, which is then faster than side by side.
FEW = 80

_random = np.random.default_rng(20)
#: For each step and class of characters: bit 0 moves the pointer on, bit 1 is what may be sampled.
WALK = _random.integers(0, 4, (PERIOD, 256), np.uint8)
WALK[:, 0] = 0  # class 0: past the end
_MOVES = [row.tobytes() for row in WALK & 1]
#: 64 sampled steps in each octave.
SAMPLED = np.stack([np.sort(_random.choice(b - a, 64, replace=False)) + a for a, b in [(0, 128), *((64 << i, 128 << i) for i in range(1, LEVELS))]])


def fingerprints(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lengths, and one row of 64-bit words per text: a word for each octave of steps."""
    lengths = np.array([len(t) for t in texts], np.int64)
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = ((points * np.uint32(2654435761)) >> np.uint32(24)).astype(np.uint8) % 255 + 1
    # Each text is a lane that ends with class 0.
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    lanes = np.zeros(int(starts[-1]), np.uint8)
    inside = np.ones(len(lanes), bool)
    inside[starts[1:] - 1] = False
    lanes[inside] = classes
    levels = octaves(lengths)
    steps = SAMPLED[: levels.max(initial=1)].ravel()
    bits = np.zeros((len(steps), len(texts)), np.uint8)
    at, lane, step, sample = starts[:-1].copy(), np.arange(len(texts)), 0, 0
    while len(at) >= FEW:
        moves = WALK[step % PERIOD].take(lanes.take(at))
        if sample < len(steps) and steps[sample] == step:
            bits[sample, lane] = moves >> 1
            sample += 1
        at += moves & 1
        step += 1
        if step % 128 == 0:
            going = lanes.take(at) > 0
            at, lane = at[going], lane[going]
    for i, start in zip(lane.tolist(), at.tolist()):
        bits[sample:, i] = _walk_on(lanes[start : starts[i + 1]].tobytes(), step, steps[sample:].tolist())
    words = np.zeros((len(texts), LEVELS), np.uint64)
    packed = np.packbits(bits.reshape(-1, 64, len(texts)), axis=1, bitorder="little")  # octave, byte, lane
    words[:, : len(packed)] = np.ascontiguousarray(packed.transpose(2, 0, 1)).view("<u8")[:, :, 0]
    words[np.arange(LEVELS) >= levels[:, None]] = 0  # a walk may run a few steps into the next octave
    return lengths, words


def _walk_on(rest: bytes, step: int, steps: list[int]) -> np.ndarray:
    """What a walk that is at the start of ``rest`` at ``step`` writes at ``steps``."""
    found, at = np.zeros(len(steps), np.uint8), 0
    for i, sampled in enumerate(steps):
        while step < sampled and rest[at]:
            first = step % PERIOD
            last = min(first + sampled - step, PERIOD)
            for moves in _MOVES[first:last]:
                at += moves[rest[at]]
            step += last - first
        if not rest[at]:
            break
        found[i] = WALK[sampled % PERIOD, rest[at]] >> 1
    return found


def octaves(lengths: np.ndarray) -> np.ndarray:
    """How many octaves of steps texts of these lengths reach."""
    return np.maximum(1, 1 + np.ceil(np.log2(np.maximum(lengths, 1) / 64))).astype(int)


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Estimated share of steps at which two texts write the same, row by row, from 0 to 1."""
    upto = 128.0 * 2.0 ** np.arange(LEVELS)
    low = np.concatenate([[0], upto[:-1]])
    covered = [np.clip(2.0 * n[:, None] - low, 0, upto - low) for n in (a[0], b[0])]
    both, either = np.minimum(*covered), np.maximum(*covered)
    equal = 1 - np.bitwise_count(a[1] ^ b[1]) / 64
    # Past both ends bits agree always; past one end, or where texts differ, half the time.
    same = np.clip((2 * equal - 1) * (upto - low) - (upto - low - either), 0, both).sum(1)
    total = either.sum(1)
    alike = np.where(total > 0, same / np.maximum(total, 1), 1.0)
    return np.where((a[0] == b[0]) & (a[1] == b[1]).all(1), 1.0, np.clip(alike, 0, 1))


def as_text(found: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """``length:words`` in hexadecimal, without the octaves that the text never reaches."""
    return [f"{n:x}:" + "".join(f"{w:016x}" for w in row[:k]) for n, row, k in zip(found[0].tolist(), found[1].tolist(), octaves(found[0]))]


def from_text(found: list[str]) -> tuple[np.ndarray, np.ndarray]:
    lengths, words = np.zeros(len(found), np.int64), np.zeros((len(found), LEVELS), np.uint64)
    for i, one in enumerate(found):
        n, _, row = one.partition(":")
        lengths[i] = int(n, 16)
        words[i, : len(row) // 16] = [int(row[k : k + 16], 16) for k in range(0, len(row), 16)]
    return lengths, words


def fingerprint(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            yield pa.record_batch([rows.column("doc_id"), pa.array(as_text(fingerprints(rows.column("text").to_pylist())))], ["doc_id", "fingerprint"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, fingerprint string")


def in_order(docs: DataFrame) -> DataFrame:
    """Texts dealt into blocks of neighbouring ids, sorted, each ending with the next block's first row.

    Blocks start at quantiles of the ids, one per partition, so only as many
    numbers as there are partitions reach the driver.
    """
    rows = id_and_text(docs).filter("doc_id IS NOT NULL")
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = np.unique(np.array(rows.agg(F.percentile_approx("doc_id", [i / n for i in range(n)], 100 * n)).first()[0] or [0], np.int64))

    @F.pandas_udf("int")
    def near(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids, "right").astype("int32"))

    # The quantiles are approximate; a block starts at the smallest id in it.
    firsts = rows.groupBy(near("doc_id").alias("near")).agg(F.min("doc_id").alias("first")).collect()
    starts = np.array(sorted(r["first"] for r in firsts) or [0], np.int64)

    @F.pandas_udf("array<int>")
    def blocks(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(starts, ids, "right") - 1
        return pd.Series([[b, ~((b - 1) % len(starts))] if opens else [b] for b, opens in zip(own.tolist(), starts[own] == ids)])

    return (
        rows.withColumn("block", F.explode(blocks("doc_id")))
        .withColumns({"closing": F.col("block") < 0, "block": F.when(F.col("block") < 0, F.bitwise_not("block")).otherwise(F.col("block"))})
        .repartitionById(len(starts), F.col("block"))
        .sortWithinPartitions("closing", "doc_id", "text")
    )


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by the beginning of the following text."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text, of its edited text, and how alike it is to that and to the next text.

    The next text is that of the next ``doc_id``; after the last comes the first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        texts: list[str] = []
        for rows in slices(batches):
            closing = rows.column("closing").to_pylist()
            if closing[0] and ids and len(texts) > len(ids):
                break
            upto = closing.index(True) + 1 if True in closing else len(closing)
            ids += rows.column("doc_id").to_pylist()[: upto - closing[upto - 1]]
            texts += rows.column("text").to_pylist()[:upto]
            if len(texts) > 1:
                yield compared(ids[: len(texts) - 1], texts)
            if closing[upto - 1]:
                break
            ids, texts = ids[-1:], texts[-1:]

    def compared(ids: list[int], texts: list[str]) -> pa.RecordBatch:
        changed = [edited(a, b) for a, b in zip(texts, texts[1:])]
        lengths, words = fingerprints(texts + changed)
        own, following, other = (slice(0, len(ids)), slice(1, len(texts)), slice(len(texts), None))
        of = lambda rows: (lengths[rows], words[rows])
        columns = {
            "doc_id": pa.array(ids, pa.int64()),
            "n_chars": pa.array(lengths[own]),
            "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed]),
            "fingerprint": pa.array(as_text(of(own))),
            "edited_fingerprint": pa.array(as_text(of(other))),
            "near_edited": pa.array(likeness(of(own), of(other))),
            "near_next": pa.array(likeness(of(own), of(following))),
        }
        return pa.record_batch(list(columns.values()), list(columns))

    kinds = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return in_order(docs).select("doc_id", "text", "closing").mapInArrow(run, kinds)


def band_shape(n: int) -> tuple[int, int]:
    """How many bands to use among ``n`` fingerprints, and how many bits in each.

    A band's bits grow with the logarithm of ``n``, so unrelated texts that share
    a value stay equally rare in a corpus of any size. The number of bands then
    makes up for it: nine in ten copies with a likeness of 0.85 share a value.
    """
    width = max(n, 1).bit_length() + 5
    return math.ceil(math.log(0.1) / math.log(1 - ((1 + 0.85) / 2) ** width)), width


def near_copies(prints: DataFrame, least: float = 0.8, shape: tuple[int, int] | None = None) -> DataFrame:
    """``prints`` with ``near_id``: the smallest id among the near copies that a text's bands led to, or its own.

    ``prints`` has ``doc_id`` and ``fingerprint``. Each band samples bits of the two
    longest octaves that a text fills; ``shape`` is the number of bands and their
    bits, by default that of ``band_shape``. Equal fingerprints count once. Values
    that only one text has are dropped first. Texts that share a band's value are
    verified against the first of them; those that fail get the first among
    themselves, until none is left. The first two turns are joins, which split
    large groups over tasks; the few that are left then finish value by value.
    """
    own_key = F.unhex(F.md5("fingerprint"))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    distinct = saved(distinct.withColumn("row", F.monotonically_increasing_id()), "prints")
    bands, width = shape or band_shape(distinct.count())
    rng = np.random.default_rng(12)
    sampled = np.stack([rng.choice(128, width, replace=False) for _ in range(bands)])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            lengths, words = from_text(rows.column("fingerprint").to_pylist())
            octave = lambda n: np.maximum(np.floor(np.log2(np.maximum(n, 1) / 64)).astype(int), 0)
            every, found = np.arange(len(lengths)), []
            for top in (octave(lengths), octave(lengths * least)):  # a shorter near copy may lie an octave below
                two = np.stack([words[every, np.maximum(top - 1, 0)], words[every, top]], axis=1)
                bits = np.unpackbits(two.view(np.uint8), axis=1, bitorder="little")
                for band, places in enumerate(sampled):
                    value = bits[:, places].astype(np.int64) @ (1 << np.arange(width))
                    found.append((top * bands + band << width) + value)
            yield pa.record_batch([rows.column("first"), rows.column("row"), pa.array(np.stack(found, axis=1).tolist(), pa.list_(pa.int64()))], ["first", "row", "keys"])

    @F.pandas_udf("double")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(likeness(from_text(a.tolist()), from_text(b.tolist())))

    def finish(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("first", "ascending"), ("row", "ascending")])
        lengths, words = from_text(rows["fingerprint"].to_pylist())
        leader, waiting = np.arange(len(lengths)), np.arange(len(lengths))
        while len(waiting) > 1:
            first, others = waiting[:1], waiting[1:]
            close = likeness((lengths[others], words[others]), (lengths[first], words[first])) >= least
            leader[others[close]] = first
            waiting = others[~close]
        return pa.table({"row": rows["row"], "near": rows["first"].take(pa.array(leader))})

    every = distinct.mapInArrow(keys, "first long, row long, keys array<long>").select("first", "row", F.explode(F.array_distinct("keys")).alias("key"))
    shared = saved(every.groupBy("key").count().filter("count > 1").select("key"), "shared")
    left = saved(every.join(shared, "key"), "bands")
    links = []
    own, other = distinct.select("row", "fingerprint"), distinct.select(F.col("row").alias("lead"), F.col("fingerprint").alias("lead_print"))
    for _ in range(2):
        leaders = left.groupBy("key").agg(F.min(F.struct("first", "row")).alias("leader"), F.count("*").alias("n")).filter("n > 1")
        leaders = saved(leaders.select("key", F.col("leader.first").alias("near"), F.col("leader.row").alias("lead")), "leaders")
        met = saved(left.join(leaders, "key").filter("row <> lead"), "met")
        pairs = saved(met.select("row", "lead", "near").distinct(), "pairs")
        verified = saved(pairs.join(own, "row").join(other, "lead").select("row", "lead", "near", (alike("fingerprint", "lead_print") >= least).alias("close")), "verified")
        links.append(verified.filter("close").select("row", "near"))
        left = saved(met.join(verified.filter("NOT close").select("row", "lead"), ["row", "lead"]).select("first", "row", "key"), "left")
    links.append(left.join(own, "row").groupBy("key").applyInArrow(finish, "row long, near long"))
    near = reduce(DataFrame.union, links).groupBy("row").agg(F.min("near").alias("near"))
    # Only texts with a copy need to be looked up, by a short key in place of the fingerprint.
    near = distinct.join(near, "row", "left").select(own_key.alias("own_key"), F.least("near", "first").alias("near_id"), "copies", "first")
    near = saved(near.filter("copies > 1 OR near_id <> first").select("own_key", "near_id"), "near")
    found = prints.withColumn("own_key", own_key).join(near, "own_key", "left")
    return found.select(*prints.columns, F.coalesce("near_id", "doc_id").alias("near_id"))
