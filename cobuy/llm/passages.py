"""Passages that repeat text of an earlier document.

A passage is a run of words, by default 13. Every run of every text gets a
Rabin-Karp hash, and all hashes of the corpus meet in the shuffle, where each
finds the smallest ``doc_id`` that has it. A word goes if it lies in a run that
also starts in a document with a smaller id; overlapping runs merge into one
interval.

Texts are dealt into chunks, which hold about ``CHUNK`` bytes or one longer
text. A chunk sends each distinct hash once, sorted and packed, with its first
document, to the task that owns this range of hashes; back comes one bit for
each. So a passage that a third of all documents share costs one hash a chunk.
The hashes have 64 bits: among 10^12 different runs, some 30,000 meet another by chance.

Words are what white space (space, tab, line feed, vertical tab, form feed,
carriage return) separates, compared as they are. Null texts have none. Rows
without a ``doc_id`` have no place in the order and are left out; rows with equal
ids never take words from each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.llm.frames import id_and_text

#: Bytes of text that are hashed together. A task needs some ten times as much memory;
#: larger chunks send fewer, longer packets, whose number is the square of the chunks'.
CHUNK = 16_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)


class _Codes(dict):
    """A 64-bit code for every word."""

    def __missing__(self, word: bytes) -> int:
        code = self[word] = xxhash.xxh64_intdigest(word)
        return code


class _Chunk:
    """The distinct runs of some documents."""

    def __init__(self, rows: pa.Table, window: int):
        rows = rows.sort_by("doc_id")
        self.ids = rows["doc_id"].to_numpy()
        self.texts, self.window = rows["text"], window
        known = _Codes()
        codes = [np.fromiter(map(known.__getitem__, words), np.uint64, len(words)) for words in self.words()]
        self.lengths = np.array([len(c) for c in codes])
        every = np.concatenate(codes)
        del known, codes
        hashes = np.zeros(max(len(every) - window + 1, 0), np.uint64)
        for j in range(window):
            hashes *= BASE
            hashes += every[j : j + len(hashes)]
        del every
        hashes ^= hashes >> np.uint64(32)
        row = np.repeat(np.arange(len(self.ids), dtype=np.int32), self.lengths)
        # Runs lie within one document.
        self.starts = np.flatnonzero(row[: len(hashes)] == row[window - 1 : window - 1 + len(hashes)]).astype(np.int32)
        self.row, hashes = row[self.starts], hashes[self.starts]
        # A stable order, so that the first of equal runs is that of the smallest id.
        order = np.argsort(hashes, kind="stable").astype(np.int32)
        hashes = hashes[order]
        opens = np.diff(hashes, prepend=~hashes[:1]) != 0
        self.hashes = hashes[opens]
        #: The first document of each distinct run, and which distinct run each run is.
        self.first = self.ids[self.row[order[opens]]]
        self.which = np.empty(len(order), np.int32)
        self.which[order] = np.cumsum(opens, dtype=np.int32) - 1

    def words(self) -> Iterator[list[bytes]]:
        return (text.as_py().encode("utf-8", "surrogatepass").split() for text in self.texts)

    def cuts(self, ranges: int) -> np.ndarray:
        """Where each of equally wide ranges of hashes begins among the distinct runs, and the end."""
        edges = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)
        return np.concatenate([[0], np.searchsorted(self.hashes, edges), [len(self.hashes)]])

    def repeated(self, earlier: np.ndarray) -> np.ndarray:
        """Which words lie in a run that an earlier document has; ``earlier`` says which runs other chunks have first."""
        hit = self.starts[earlier[self.which] | (self.ids[self.row] > self.first[self.which])]
        depth = np.zeros(int(self.lengths.sum()) + 1, np.int32)
        np.add.at(depth, hit, 1)
        np.add.at(depth, hit + self.window, -1)
        return np.cumsum(depth[:-1], dtype=np.int32) > 0


def _planes(values: np.ndarray) -> bytes:
    """Sorted 64-bit numbers byte by byte, highest first: what they have in common then compresses well."""
    return values.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(packed: list[bytes]) -> np.ndarray:
    return np.concatenate([np.frombuffer(p, np.uint8).reshape(8, -1).T.copy().view(">u8").ravel() for p in packed]).astype(np.uint64)


def without_repeats(docs: DataFrame, window: int = 13, chunk: int = CHUNK) -> DataFrame:
    """Each document less its repeated passages.

    Returns ``doc_id``, ``n_words``, ``removed`` (intervals of word numbers from
    0, the end not included) and ``kept`` (the other words, joined by a space).
    """
    rows = id_and_text(docs).filter("doc_id IS NOT NULL")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = math.ceil((size + 1) / chunk)
    dealt = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int"))

    def send(group: pa.Table) -> pa.Table:
        runs, own = _Chunk(group, window), group["chunk"][0].as_py()
        cuts = runs.cuts(chunks)
        parts = [(i, slice(a, b)) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        columns = {
            "part": pa.array([i for i, _ in parts], pa.int32()),
            "chunk": pa.array([own] * len(parts), pa.int32()),
            "hashes": pa.array([_planes(runs.hashes[s]) for _, s in parts], pa.binary()),
            "first": pa.array([_planes(runs.first[s].view(np.uint64)) for _, s in parts], pa.binary()),
        }
        return pa.table(columns)

    def count(group: pa.Table) -> pa.Table:
        packed = group["hashes"].to_pylist()
        hashes, first = _from_planes(packed), _from_planes(group["first"].to_pylist()).view(np.int64)
        order = np.argsort(hashes, kind="stable")
        opens = np.concatenate([[True], np.diff(hashes[order]) > 0])
        smallest = np.minimum.reduceat(first[order], np.flatnonzero(opens))
        earlier = np.empty(len(hashes), bool)
        earlier[order] = smallest[np.cumsum(opens) - 1] < first[order]
        ends = np.cumsum([len(p) // 8 for p in packed])
        bits = [np.packbits(e).tobytes() for e in np.split(earlier, ends[:-1])]
        return pa.table({"part": group["part"], "chunk": group["chunk"], "bits": pa.array(bits, pa.binary())})

    def remove(group: pa.Table, replies: pa.Table) -> pa.Table:
        runs = _Chunk(group, window)
        cuts, earlier = runs.cuts(chunks), np.zeros(len(runs.hashes), bool)
        for part, bits in zip(replies["part"].to_pylist(), replies["bits"].to_pylist()):
            a, b = cuts[part], cuts[part + 1]
            earlier[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
        gone = runs.repeated(earlier)
        edges, kept, end = [], [], 0
        for words, n in zip(runs.words(), runs.lengths.tolist()):
            own, end = gone[end : end + n], end + n
            edges.append(np.flatnonzero(np.diff(own, prepend=False, append=False)))
            kept.append(b" ".join(compress(words, (~own).tolist())).decode("utf-8", "surrogatepass"))
        offsets = pa.array(np.cumsum([0, *(len(e) // 2 for e in edges)]), pa.int32())
        flat = np.concatenate(edges)
        removed = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(flat[::2]), pa.array(flat[1::2])], ["start", "end"]))
        return pa.table({"doc_id": runs.ids, "n_words": runs.lengths, "removed": removed, "kept": pa.array(kept, pa.string())})

    sent = dealt.groupBy("chunk").applyInArrow(send, "part int, chunk int, hashes binary, first binary")
    replies = sent.groupBy("part").applyInArrow(count, "part int, chunk int, bits binary")
    # Both uses of the dealt texts share one shuffle.
    return dealt.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(
        remove, "doc_id long, n_words long, removed array<struct<start: long, end: long>>, kept string"
    )
