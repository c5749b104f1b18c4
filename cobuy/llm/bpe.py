"""Exact BPE encoding and decoding of whole texts of any length.

The vocabulary is a ``tokenizers`` JSON file whose words end at white space.
White space therefore splits a text into runs that are encoded one by one,
and repeated runs are looked up. A long run without white space (a paragraph
of Chinese, a data URI) is encoded as a tree: both halves on their own, in
parallel, then a window around the cut is encoded again and widened until it
agrees with a token of the left half and with one of the right half. Since
BPE accepts a sequence exactly when it accepts every pair of neighbours, the
joined tokens are those of the undivided run.

Null texts count as empty; an empty text has no ids and decodes to an empty
text. Rows are independent, so repeated rows and ids keep their own results.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers import pre_tokenizers as split

from cobuy.llm.frames import id_and_text, slices

#: Runs longer than this many characters are encoded as a tree of halves.
LEAF = 4096
#: A task keeps at most this many looked-up runs, some 60 MB; beyond it the later, rarer half goes.
REMEMBERED = 300_000

#: One Latin word, at most one mark after it: its ids are those of both parts.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]{1,64})([.,]?)")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Encoder:
    """Ids of texts under one vocabulary file, as little-endian 32-bit numbers."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.words = Tokenizer(self.library.model)  # for lower-case words alone
        self.words.pre_tokenizer = split.Sequence([split.WhitespaceSplit(), split.ByteLevel(add_prefix_space=False, use_regex=False)])
        size = self.library.get_vocab_size()
        self.ends_word = np.array([(self.library.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        self.marks = {m: self._run(m) for m in (".", ",")} | {"": b""}
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text."""
        runs = [t.split() for t in texts]
        found = [list(map(self.known.get, r)) for r in runs]
        self._learn({run for r, f in zip(runs, found) if None in f for run, ids in zip(r, f) if ids is None})
        for r, f in zip(runs, found):
            if None in f:
                f[:] = [self.known[run] if ids is None else ids for run, ids in zip(r, f)]
        if len(self.known) > REMEMBERED:
            self.known = dict(islice(self.known.items(), REMEMBERED // 2))
        return list(map(b"".join, found))

    def _learn(self, runs: set[bytes]) -> None:
        plain: dict[str, list[tuple[bytes, str]]] = {}
        for run in runs:
            text = run.decode()
            if match := _PLAIN.fullmatch(text):
                plain.setdefault(match[1].lower(), []).append((run, match[2]))
            else:
                self.known[run] = self._run(text)
        words = list(plain)
        groups = [words[i : i + 32] for i in range(0, len(words), 32)]
        for group, found in zip(groups, self.words.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            start = 0
            for word, end in zip(group, (np.flatnonzero(self.ends_word[ids]) + 1).tolist()):
                own = ids[start:end].tobytes()
                for run, mark in plain[word]:
                    self.known[run] = own + self.marks[mark]
                start = end

    def _run(self, text: str) -> bytes:
        if len(text) <= LEAF:
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return np.array([token[0] for token in self.tree(text)], "<u4").tobytes()

    def tree(self, text: str, leaf: int = LEAF) -> list[tuple[int, int, int]]:
        """Tokens (id, start, end) of a run without white space, from halves joined upwards."""
        cuts = [0, len(text)]
        while cuts[1] - cuts[0] > leaf:
            cuts = sorted({*cuts, *((a + b) // 2 for a, b in zip(cuts, cuts[1:]))})
        found = self.library.encode_batch([text[a:b] for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)
        parts = [_tokens(x, a) for x, a in zip(found, cuts)]
        while len(parts) > 1:
            parts = [self._join(text, cuts[2 * i : 2 * i + 3], *parts[2 * i : 2 * i + 2]) for i in range(len(parts) // 2)]
            cuts = cuts[::2]
        return parts[0]

    def _join(self, text: str, cuts: list[int], left: list, right: list) -> list:
        """Replace the tokens around the cut by those of a window that agrees with both sides."""
        first, cut, last = cuts
        width = 64
        while True:
            low, high = max(first, cut - width), min(last, cut + width)
            window = _tokens(self.library.encode(text[low:high], add_special_tokens=False), low)
            begin = 0 if low == first else _shared(window, left, low, cut)
            # The last token of a window or half may end a word only because the text was cut there.
            end = len(window) if high == last else _shared(window[:-1], right, cut, high)
            if begin is not None and end is not None:
                before = [] if low == first else [t for t in left if t[1] < window[begin][1]]
                after = [] if high == last else [t for t in right if t[1] >= window[end][1]]
                return before + window[begin:end] + after
            width *= 2


def _tokens(found, at: int) -> list[tuple[int, int, int]]:
    return [(i, a + at, b + at) for i, (a, b) in zip(found.ids, found.offsets)]


def _shared(window: list, side: list, low: int, high: int) -> int | None:
    """Where the window has two neighbouring tokens that the side has at the same place."""
    there = {t for t in side if low <= t[1] and t[2] <= high}
    for i in range(1, len(window) - 1):
        a, b = window[i], window[i + 1]
        # A character may yield several tokens with one place; cut only between characters.
        if a in there and b in there and window[i - 1][2] <= a[1] < a[2] <= b[1] and b[2] < high:
            return i
    return None


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder, kept between tasks."""
    return Encoder(path)


@contextmanager
def task_encoder(path: str) -> Iterator[Encoder]:
    """The worker's encoder for one task, whose looked-up runs are forgotten afterwards."""
    try:
        yield encoder(path)
    finally:
        encoder(path).known.clear()


def ids_column(encoded: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(x) // 4 for x in encoded)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def encode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``, the text's token ids without added special tokens."""
    path = vocabulary or default_vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with task_encoder(path) as own:
            for rows in slices(batches):
                texts = rows.column("text").cast(pa.binary()).to_pylist()
                yield pa.record_batch([rows.column("doc_id"), ids_column(own.encode(texts))], ["doc_id", "ids"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The given ``doc_id`` and ``ids`` with ``decoded``, the text that the ids stand for."""
    path = vocabulary or default_vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                ids = [x or [] for x in rows.column("ids").to_pylist()]
                texts = encoder(path).library.decode_batch(ids, skip_special_tokens=False)
                yield pa.record_batch([rows.column("doc_id"), rows.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def round_trip(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` in one pass, so that each worker holds one encoder."""
    path = vocabulary or default_vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with task_encoder(path) as own:
            for rows in slices(batches, 1_000_000):
                encoded = own.encode(rows.column("text").cast(pa.binary()).to_pylist())
                ids = [np.frombuffer(x, "<u4").tolist() for x in encoded]
                texts = own.library.decode_batch(ids, skip_special_tokens=False)
                yield pa.record_batch([rows.column("doc_id"), ids_column(encoded), pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def round_trip_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of each document."""
    decimal = F.array_join(F.col("ids").cast("array<string>"), " ")
    return round_trip(docs, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(decimal, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
