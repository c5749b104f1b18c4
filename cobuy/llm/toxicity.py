"""Toxic texts, found by a small convolutional network over words.

Words are hashed to learned embeddings. Filters one, two and three words wide
slide over the whole text, the strongest answer of each filter is kept, and a
linear layer turns these into a score. The network is trained in numpy on a
bounded sample of labelled documents; scoring is one pass over the corpus in
which no row leaves its task.

Languages differ in how sure the network is, so each has its own threshold.
The language is guessed from frequent small words of the text itself. Scores
are shifted so that every threshold lies at 0.7.

Null texts count as empty and, like texts without words, get the score of a
text that says nothing. Rows without a ``doc_id`` are scored too but never
trained on. Repeated rows get equal scores. Without labels of both kinds the
score is 0.0 and nothing is toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.llm.frames import id_and_text, slices

THRESHOLD = 0.7
#: Labelled documents to learn from, at most, and the longest text among them.
TRAINED_ON, LONGEST = 6000, 100_000
BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 16, 8, 8, (1, 2, 3)
GAP = max(WIDTHS)
SMALL_WORDS = {
    "en": "the of and to in is that was for with are this from",
    "de": "der die und das ist nicht von den mit ein des im dem",
    "fr": "le les et des une dans que est pour pas sur du au",
    "es": "el los y las una por que con para del se lo es",
}

_WORD = re.compile(r"[^\W\d_]+")


class Words(dict):
    """Checksums of the words in lower case of each run without white space, as bytes, 0 for none; a bounded number of short runs are kept."""

    def __missing__(self, run: str) -> bytes:
        found = np.array([crc32(w.encode()) for w in _WORD.findall(run.lower())] or [0], np.uint32).tobytes()
        if len(run) <= 100:
            if len(self) > 200_000:
                self.clear()
            self[run] = found
        return found


_words = Words()


@dataclass
class Texts:
    """Checksums of the words of many texts in one row, with gaps that no filter reaches across."""

    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Texts:
        found = [b"".join(map(_words.__getitem__, t.split())) for t in texts]
        ends = np.cumsum([len(f) // 4 + GAP for f in found], dtype=np.int64) - GAP
        gap = bytes(4 * GAP)
        return cls(np.frombuffer(gap.join([*found, bytes(4)]), np.uint32), np.concatenate([[0], ends[:-1] + GAP]).astype(np.int64), ends)

    @classmethod
    def of_many(cls, texts: list[str], at_once: int = 250) -> Texts:
        """Like ``of``, with the runs of only a few texts in memory at a time."""
        parts = [cls.of(texts[i : i + at_once]) for i in range(0, len(texts), at_once)]
        words = [p.words[: p.ends[-1] + GAP] for p in parts]
        before = np.cumsum([0, *map(len, words)])
        return cls(np.concatenate([*words, [0]]).astype(np.uint32), *(np.concatenate([getattr(p, k) + b for p, b in zip(parts, before)]) for k in ("starts", "ends")))

    def take(self, chosen: np.ndarray) -> Texts:
        sizes = self.ends[chosen] - self.starts[chosen]
        ends = np.cumsum(sizes + GAP) - GAP
        return Texts(np.concatenate([self.words[self.starts[i] : self.ends[i] + GAP] for i in chosen]), ends - sizes, ends)

    def languages(self) -> np.ndarray:
        """The index in ``SMALL_WORDS`` whose words each text has most of, the first if none."""
        small = np.array([(crc32(w.encode()), i) for i, words in enumerate(SMALL_WORDS.values()) for w in words.split()], np.int64)
        small = small[small[:, 0].argsort(kind="stable")]
        n = len(SMALL_WORDS)
        place = np.minimum(np.searchsorted(small[:, 0], self.words), len(small) - 1)
        at = np.flatnonzero(small[place, 0] == self.words)
        text = np.searchsorted(self.starts, at, "right") - 1
        return np.bincount(text * n + small[place[at], 1], minlength=n * len(self.starts)).reshape(-1, n).argmax(1)


class Network:
    """Embeddings, filters and the last layer, with their training."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.embeddings = np.zeros((BUCKETS, SIZE), np.float32)
        self.owners = np.zeros(BUCKETS, np.uint32)  # the word trained in each bucket; others in it say nothing
        self.filters = {w: rng.normal(0, 0.5, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS}
        self.last = rng.normal(0, 0.5, len(WIDTHS) * FILTERS).astype(np.float32)
        self.bias = np.float32(-2)
        self.thresholds = np.zeros(len(SMALL_WORDS), np.float32)

    def buckets(self, words: np.ndarray) -> np.ndarray:
        found = words % BUCKETS
        return np.where(self.owners[found] == words, found, 0)

    def answers(self, buckets: np.ndarray) -> Iterator[np.ndarray]:
        """What each filter says at each word, by width."""
        words = self.embeddings[buckets]
        for width, filters in self.filters.items():
            n = len(buckets) - width + 1
            total = words[:n] @ filters[0]
            for i in range(1, width):
                total += words[i : i + n] @ filters[i]
            yield total

    def logits(self, texts: Texts) -> np.ndarray:
        # An empty text is judged by the gap after it.
        bounds = np.stack([texts.starts, np.maximum(texts.ends, texts.starts + 1)], axis=1).ravel()
        best = [np.maximum.reduceat(answers, bounds)[::2] for answers in self.answers(self.buckets(texts.words))]
        return np.maximum(np.concatenate(best, axis=1), 0) @ self.last + self.bias

    def train(self, texts: Texts, labels: np.ndarray, epochs: int = 10, batch: int = 32, rate: float = 0.02) -> None:
        """Adam on the logistic loss; a maximum passes its gradient to the words that gave it.

        Learned are words that one kind of text has far more often than the other
        (four standard errors), and very common ones, which give them context. A
        rare word would only stand for the texts that it was seen in.
        """
        rng = np.random.default_rng(1)
        each = [np.unique(texts.words[a:b]) for a, b in zip(texts.starts, texts.ends)]
        words, place, found_in = np.unique(np.concatenate(each), return_inverse=True, return_counts=True)
        toxic_in = np.bincount(place, np.repeat(labels, [len(x) for x in each]))
        share = labels.mean()
        apart = np.abs(toxic_in - found_in * share) / np.sqrt(found_in * share * (1 - share))
        learned = (words > 0) & (found_in >= 3) & ((apart > 4) | (found_in > 0.1 * len(labels)))
        words = words[learned][np.argsort(found_in[learned], kind="stable")]
        self.owners[words % BUCKETS] = words  # the most common word owns a bucket
        self.owners[0] = 0
        used = np.flatnonzero(self.owners)
        self.embeddings[used] = rng.normal(0, 0.1, (len(used), SIZE))
        rare = np.float32(np.sqrt((1 - labels.mean()) / max(labels.mean(), 1e-3)))
        state: dict[str, list[np.ndarray]] = {}
        steps = 0
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for at in range(0, len(order), batch):
                chosen = order[at : at + batch]
                some, wanted = texts.take(chosen), labels[chosen]
                buckets = self.buckets(some.words)
                places, best = [], []
                for answers in self.answers(buckets):
                    where = np.stack([a + answers[a : max(b, a + 1)].argmax(0) for a, b in zip(some.starts, some.ends)])
                    places.append(where)
                    best.append(answers[where, np.arange(FILTERS)])
                pooled = np.concatenate(best, axis=1)
                held = np.maximum(pooled, 0)
                error = (1 / (1 + np.exp(-(held @ self.last + self.bias))) - wanted) * np.where(wanted == 1, rare, 1) / len(chosen)
                back = (error[:, None] * self.last * (pooled > 0)).astype(np.float32)
                steps += 1
                words_grad: dict[str, list[np.ndarray]] = {"at": [], "by": []}
                for i, (width, filters) in enumerate(self.filters.items()):
                    own, grad = back[:, i * FILTERS : (i + 1) * FILTERS], np.zeros_like(filters)
                    for k in range(width):
                        under = buckets[places[i] + k]  # text, filter
                        grad[k] = np.einsum("tfs,tf->sf", self.embeddings[under], own)
                        words_grad["at"].append(under.ravel())
                        words_grad["by"].append((own[:, :, None] * filters[k].T[None]).reshape(-1, SIZE))
                    self._step(state, f"filters{width}", filters, grad, steps, rate)
                self._step(state, "last", self.last, held.T @ error, steps, rate)
                self.bias -= np.float32(rate * error.sum())
                used, place = np.unique(np.concatenate(words_grad["at"]), return_inverse=True)
                total = np.zeros((len(used), SIZE), np.float32)
                np.add.at(total, place, np.concatenate(words_grad["by"]))
                self._step(state, "words", self.embeddings, total, steps, rate, used)
                self.embeddings[0] = 0

    @staticmethod
    def _step(state: dict, name: str, held: np.ndarray, grad: np.ndarray, steps: int, rate: float, rows: np.ndarray | slice = slice(None)) -> None:
        mean, square = state.setdefault(name, [np.zeros_like(held), np.zeros_like(held)])
        mean[rows] = 0.9 * mean[rows] + 0.1 * grad
        square[rows] = 0.99 * square[rows] + 0.01 * grad**2
        held[rows] -= rate * (mean[rows] / (1 - 0.9**steps)) / (np.sqrt(square[rows] / (1 - 0.99**steps)) + 1e-6)

    def calibrate(self, held: Texts, labels: np.ndarray) -> None:
        """For each language the threshold with the best F1 on texts not trained on, drawn towards that of all."""
        logits, languages = self.logits(held), held.languages()
        every = best_threshold(logits, labels)
        for i in range(len(self.thresholds)):
            own = languages == i
            weight = min(1.0, labels[own].sum() / 20)
            self.thresholds[i] = every if not weight else weight * best_threshold(logits[own], labels[own]) + (1 - weight) * every

    def scores(self, texts: list[str]) -> np.ndarray:
        held = Texts.of(texts)
        above = self.logits(held) - self.thresholds[held.languages()]
        return 1 / (1 + np.exp(-np.clip(above + np.log(THRESHOLD / (1 - THRESHOLD)), -30, 30).astype(float)))


def best_threshold(logits: np.ndarray, labels: np.ndarray) -> float:
    """Halfway below the last text taken, where precision and recall are best together."""
    if not labels.any():
        return float(logits.max()) + 1
    order = np.argsort(-logits, kind="stable")
    hits = np.cumsum(labels[order])
    at = int((2 * hits / (np.arange(1, len(hits) + 1) + labels.sum())).argmax())
    following = logits[order[at + 1]] if at + 1 < len(order) else logits[order[at]] - 1
    return float((logits[order[at]] + following) / 2)


def held_out():
    """Rows kept for testing: a third, by the checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINED_ON, longest: int = LONGEST) -> Network | None:
    """A network from at most ``most`` labelled documents that are not held out."""
    chosen = labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).select(F.col("doc_id").cast("long").alias("doc_id"), "toxic")
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))  # 16 bytes a row
    rows = id_and_text(docs).filter(F.char_length("text") <= longest).join(chosen, "doc_id").toArrow().sort_by("doc_id")
    toxic = rows["toxic"].to_numpy()[:most].astype(np.float32)
    kept = np.arange(len(toxic)) % 4 == 3
    if len(set(toxic[~kept].tolist())) < 2 or not kept.any():
        return None
    texts, network = Texts.of_many(rows["text"].to_pylist()[:most]), Network()
    network.train(texts.take(np.flatnonzero(~kept)), toxic[~kept])
    network.calibrate(texts.take(np.flatnonzero(kept)), toxic[kept])
    _words.clear()
    return network


def score(docs: DataFrame, network: Network | None) -> DataFrame:
    """``doc_id`` and ``toxicity``, from 0 to 1, of every row."""
    if network is None:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(0.0).alias("toxicity"))
    shared = docs.sparkSession.sparkContext.broadcast(network)  # some 2 MB, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            yield pa.record_batch([rows.column("doc_id"), pa.array(shared.value.scores(rows.column("text").to_pylist()))], ["doc_id", "toxicity"])
        _words.clear()  # the worker lives on

    return id_and_text(docs).mapInArrow(run, "doc_id long, toxicity double")


def without_toxic(docs: DataFrame, network: Network | None) -> DataFrame:
    """The rows of ``docs`` whose text scores below the threshold, unchanged."""
    if network is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            scores = shared.value.scores([t or "" for t in rows.column("text").to_pylist()])
            yield rows.filter(pa.array(scores < THRESHOLD))
        _words.clear()

    return docs.mapInArrow(run, docs.schema)
