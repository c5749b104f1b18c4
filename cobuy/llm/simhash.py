"""Near duplicates by SimHash: texts whose 64-bit fingerprints differ in few bits.

A bit of the fingerprint is set if it is set in more than half of the hashes
of the text's word shingles (XXH64, seed 42; A-Z lower-cased; repeated shingles
count again). Texts link when their fingerprints differ in at most
``distance`` bits, and linked texts form groups.

Fingerprints are searched in BK-trees, whose nodes keep their children by
Hamming distance, so a search follows only edges within the radius. Each tree
holds one shard. Shards come from cutting the 64 bits into eight blocks: two
fingerprints within the distance agree on all but ``distance`` blocks, so each
goes to the shard of every choice of that many whole blocks, and no pair is
missed. With two bits, members of a shard agree on 48 bits, so a tree has at
most 65,536 nodes, however many copies there are. Equal fingerprints count once.

Null texts count as empty. Texts without words have fingerprint zero and link
like any other. Rows without a ``doc_id`` are left out, since no group could
name them. Rows with equal ids belong to one node.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.llm.components import smallest_reachable
from cobuy.llm.frames import id_and_text, saved, slices

SHINGLE = 3
DISTANCE = 2
BLOCKS = 8

_LOW_BITS = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, words: int = SHINGLE) -> list[int]:
    own = text.lower().split()  # of bytes, both know ASCII alone
    if len(own) < words:
        return [xxhash.xxh64_intdigest(b" ".join(own), 42)] if own else []
    return [xxhash.xxh64_intdigest(b" ".join(x), 42) for x in zip(*(own[i:] for i in range(words)))]


def majority_bits(hashes: list[list[int]]) -> np.ndarray:
    """For each list of 64-bit hashes, the bits set in more than half of them."""
    sizes = np.array([len(h) for h in hashes], np.int64)
    found = np.zeros(len(hashes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return found
    every = np.array([x for h in hashes for x in h], np.uint64)
    starts = np.concatenate([[0], np.cumsum(sizes[full])])
    # The eight bytes of a word count one bit each; 255 hashes at a time can't overflow them.
    runs = np.concatenate([np.arange(a, b, 255) for a, b in zip(starts, starts[1:])])
    first = np.searchsorted(runs, starts[:-1])
    bits = np.zeros((len(full), 8, 8), np.uint8)
    for bit in range(8):
        counts = np.add.reduceat((every >> np.uint64(bit)) & _LOW_BITS, runs).view(np.uint8).reshape(-1, 8)
        bits[:, :, bit] = 2 * np.add.reduceat(counts.astype(np.int64), first) > sizes[full][:, None]
    found[full] = np.packbits(bits, axis=2, bitorder="little").reshape(-1, 8).copy().view("<u8")[:, 0]
    return found


def fingerprints(docs: DataFrame, words: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``fingerprint`` as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            found = majority_bits([shingle_hashes(t, words) for t in rows.column("text").cast(pa.binary()).to_pylist()])
            yield pa.record_batch([rows.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return id_and_text(docs).filter("doc_id IS NOT NULL").mapInArrow(run, "doc_id long, fingerprint long")


class BKTree:
    """Numbers by Hamming distance: a node is [number, {distance: child}]."""

    def __init__(self) -> None:
        self.root: list | None = None

    def add(self, number: int) -> None:
        if self.root is None:
            self.root = [number, {}]
            return
        node = self.root
        while (child := node[1].get(d := (node[0] ^ number).bit_count())) is not None:
            node = child
        node[1][d] = [number, {}]

    def within(self, number: int, radius: int) -> list[int]:
        found, waiting = [], [self.root] if self.root else []
        while waiting:
            own, children = waiting.pop()
            d = (own ^ number).bit_count()
            if d <= radius:
                found.append(own)
            waiting += [child for at, child in children.items() if d - radius <= at <= d + radius]
        return found


def shard_links(members: list[tuple[int, int]], distance: int) -> list[tuple[int, int]]:
    """Links that join the shard's (fingerprint, id) members as all their close pairs would."""
    tree, ids, above, links = BKTree(), dict(members), {}, []

    def top(x: int) -> int:
        while above[x] != x:
            above[x] = x = above[above[x]]
        return x

    for number in ids:
        above[number] = number
        for other in tree.within(number, distance):
            if (a := top(number)) != (b := top(other)):
                above[a] = b
                links.append((ids[number], ids[other]))
        tree.add(number)
    return links


def close_pairs(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` between the ids of distinct fingerprints (``fingerprint``, ``first``)."""
    width = 64 // BLOCKS
    block = [F.shiftrightunsigned("fingerprint", width * i).bitwiseAND((1 << width) - 1) for i in range(BLOCKS)]
    keys = []
    for n, whole in enumerate(combinations(range(BLOCKS), BLOCKS - distance)):
        key = F.lit(n).cast("long")
        for i in whole:
            key = F.shiftleft(key, width).bitwiseOR(block[i])
        keys.append(key)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 3), np.int64)
        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns], axis=1)
            held = np.concatenate([held, rows])
            starts = np.flatnonzero(np.diff(held[:, 0], prepend=~held[0, 0]))
            yield linked(held, starts)  # the last shard may go on in the next batch
            held = held[starts[-1] :]
        if len(held):
            yield linked(held, np.array([0, len(held)]))

    def linked(rows: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        links = []
        for i in np.flatnonzero(np.diff(starts) > 1):
            shard = rows[starts[i] : starts[i + 1]]
            links += shard_links(list(zip(shard[:, 1].view(np.uint64).tolist(), shard[:, 2].tolist())), distance)
        a, b = zip(*links) if links else ((), ())
        return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    shards = distinct.select(F.explode(F.array(*keys)).alias("key"), "fingerprint", "first")
    return shards.repartition("key").sortWithinPartitions("key", "fingerprint").mapInArrow(run, "a long, b long")


def groups(docs: DataFrame, words: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id that links lead to."""
    prints = saved(fingerprints(docs, words), "fingerprints")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    roots = smallest_reachable(close_pairs(distinct, distance))
    group = saved(
        distinct.join(roots, distinct["first"] == roots.node, "left").select("fingerprint", F.coalesce("root", "first").alias("component_id")), "groups"
    )
    return prints.join(group, "fingerprint").select("doc_id", "fingerprint", "component_id")
