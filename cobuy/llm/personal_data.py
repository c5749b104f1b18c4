"""Personal data in whole texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find the regular forms. A character-level network finds forms
that the patterns miss, such as a phone number without its country code: an LSTM
reads each window in both directions, and transition scores (a CRF) choose
the best sequence of tags. It is trained in numpy on windows around spans that
the patterns labelled, some of them rewritten in looser forms.

Every one of these spans holds a digit or ``@``, so only windows with one are
read. Windows overlap, and all their proposals for a text are reconciled at
once: pattern spans stay, and of the rest the set without overlaps that scores
highest is taken.

Null texts count as empty and have no spans. Rows are independent; all their
other columns are kept as they are. Offsets count characters (code points).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobuy.llm.frames import id_and_text, slices

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<start: int, end: int, rule: string, learned: boolean>>"
WINDOW, STRIDE = 96, 48
#: Texts from which training windows are taken, at most, and the windows.
TRAINED_ON, WINDOWS = 4000, 3000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TELLING = re.compile("[0-9@]")

Span = tuple[int, int, str]


def digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def passes_luhn(number: list[int]) -> bool:
    return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(number))) % 10 == 0


def valid(kind: str, text: str) -> bool:
    if kind == "ip":
        parts = text.split(".")
        return len(parts) == 4 and all(p.isascii() and p.isdigit() and len(own := p.lstrip("0")) <= 3 and int(own or 0) <= 255 for p in parts)
    if kind == "card":
        return 16 <= len(number := digits(text)) <= 19 and passes_luhn(number)
    return 8 <= len(digits(text)) <= 15 if kind == "phone" else "@" in text[1:-3]


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by kind and start; matches that fail their test are dropped."""
    found, free = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append((start, m.end(), "email"))
            free = m.end()
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if valid(kind, m[0])]
    return found


#: Classes of characters: 0 past the end, then one for each mark, digits, small, capital and other letters.
_MARKS = " \n@.+-()_%,:;/'\"=|#*"
CLASSES = len(_MARKS) + 5
_CLASS_OF = np.full(128, len(_MARKS) + 4, np.int64)
_CLASS_OF[[ord(c) for c in _MARKS]] = np.arange(1, len(_MARKS) + 1)
_CLASS_OF[48:58], _CLASS_OF[65:91], _CLASS_OF[97:123] = (len(_MARKS) + i for i in (1, 2, 3))


def classes(windows: list[str]) -> np.ndarray:
    """Character classes, one column per window."""
    points = np.frombuffer("".join(w[:WINDOW].ljust(WINDOW, "\0") for w in windows).encode("utf-32-le", "surrogatepass"), np.uint32)
    found = np.where(points == 0, 0, _CLASS_OF[np.minimum(points, 127)])
    return found.reshape(-1, WINDOW).T


def tags(spans: list[Span], start: int) -> np.ndarray:
    """Tag of each character of the window at ``start``: 0 outside, then first and further characters by kind."""
    found = np.zeros(WINDOW, np.int64)
    for a, b, kind in spans:
        if (low := max(a - start, 0)) < (high := min(b - start, WINDOW)):
            found[low:high] = 2 * KINDS.index(kind) + 2
            if a >= start:
                found[low] -= 1
    return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis, keepdims=True)
    return (most + np.log(np.exp(x - most).sum(axis, keepdims=True))).squeeze(axis)


class Tagger:
    """A bidirectional LSTM with CRF transitions."""

    TAGS = 2 * len(KINDS) + 1

    def __init__(self, size: int = 8, hidden: int = 16, seed: int = 3):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(0, 1, shape) / np.sqrt(shape[0])).astype(np.float32)
        self.hidden = hidden
        self.weights = {"letters": draw(CLASSES, size) * 2, "out": draw(2 * hidden, self.TAGS), "out_bias": np.zeros(self.TAGS, np.float32), "moves": np.zeros((self.TAGS, self.TAGS), np.float32)}
        for way in ("forth", "back"):
            self.weights[way] = draw(size + hidden, 4 * hidden)
            self.weights[f"{way}_bias"] = np.repeat(np.array([0, 1, 0, 0], np.float32), hidden)

    def _read(self, letters: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States after each character (time, window, hidden) and what training needs again."""
        n, h, weights, bias = letters.shape[1], self.hidden, self.weights[way], self.weights[f"{way}_bias"]
        state, cell, kept = np.zeros((n, h), np.float32), np.zeros((n, h), np.float32), []
        states = np.empty((len(letters), n, h), np.float32)
        for t in range(len(letters)) if way == "forth" else range(len(letters) - 1, -1, -1):
            given = np.concatenate([letters[t], state], axis=1)
            gates = given @ weights + bias
            opened = _sigmoid(gates[:, : 3 * h])  # in, keep, out
            new = np.tanh(gates[:, 3 * h :])
            before, cell = cell, opened[:, h : 2 * h] * cell + opened[:, :h] * new
            shown = np.tanh(cell)
            state = states[t] = opened[:, 2 * h :] * shown
            kept.append((t, given, opened, new, before, shown))
        return states, kept

    def emissions(self, seen: np.ndarray) -> tuple[np.ndarray, tuple]:
        letters = self.weights["letters"][seen]
        forth, kept_forth = self._read(letters, "forth")
        back, kept_back = self._read(letters, "back")
        both = np.concatenate([forth, back], axis=2)
        return both @ self.weights["out"] + self.weights["out_bias"], (both, kept_forth, kept_back)

    def gradients(self, seen: np.ndarray, wanted: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the wanted tags, and its gradients."""
        scores, (both, *kept) = self.emissions(seen)
        moves, (steps, n, _) = self.weights["moves"], scores.shape
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = scores[t] + _logsumexp(ahead[t - 1][:, :, None] + moves, 1)
        for t in range(steps - 2, -1, -1):
            behind[t] = _logsumexp(moves + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _logsumexp(ahead[-1], 1)
        error = np.exp(ahead + behind - total[None, :, None])
        at, window = np.indices(wanted.shape)
        error[at, window, wanted] -= 1
        pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores[1:] + behind[1:])[:, :, None, :] - total[None, :, None, None]).sum((0, 1))
        np.subtract.at(pairs, (wanted[:-1], wanted[1:]), 1)
        loss = total.sum() - scores[at, window, wanted].sum() - moves[wanted[:-1], wanted[1:]].sum()
        error /= n
        found = {"moves": pairs / n, "out": np.einsum("tnh,tnk->hk", both, error), "out_bias": error.sum((0, 1)), "letters": np.zeros_like(self.weights["letters"])}
        above, h = error @ self.weights["out"].T, self.hidden
        size = self.weights["letters"].shape[1]
        for way, part, steps_kept in (("forth", above[:, :, :h], kept[0]), ("back", above[:, :, h:], kept[1])):
            weights, grad = self.weights[way], np.zeros_like(self.weights[way])
            bias, state, cell = np.zeros(4 * h, np.float32), np.zeros((n, h), np.float32), np.zeros((n, h), np.float32)
            for t, given, opened, new, before, shown in reversed(steps_kept):
                state = state + part[t]
                cell = cell + state * opened[:, 2 * h :] * (1 - shown**2)
                gates = np.concatenate([cell * new, cell * before, state * shown], axis=1) * opened * (1 - opened)
                gates = np.concatenate([gates, cell * opened[:, :h] * (1 - new**2)], axis=1)
                grad += given.T @ gates
                bias += gates.sum(0)
                under = gates @ weights.T
                np.add.at(found["letters"], seen[t], under[:, :size])
                state, cell = under[:, size:], cell * opened[:, h : 2 * h]
            found[way], found[f"{way}_bias"] = grad, bias
        return float(loss) / n, found

    def train(self, windows: list[str], wanted: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01) -> float:
        """Adam; returns the mean loss of the last epoch."""
        rng, steps, last = np.random.default_rng(2), 0, 0.0
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        seen = classes(windows)
        for _ in range(epochs):
            order, losses = rng.permutation(len(windows)), []
            for at in range(0, len(order), batch):
                chosen = order[at : at + batch]
                loss, found = self.gradients(seen[:, chosen], wanted[:, chosen])
                losses.append(loss)
                steps += 1
                length = np.sqrt(sum(float((g**2).sum()) for g in found.values()))
                for k, w in self.weights.items():
                    g = found[k] * min(1.0, 5 / max(length, 1e-9))
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g**2
                    w -= (rate * (mean[k] / (1 - 0.9**steps)) / (np.sqrt(square[k] / (1 - 0.99**steps)) + 1e-8)).astype(np.float32)
            last = float(np.mean(losses))
        return last

    def best_tags(self, windows: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The best tag of each character, and how much better than "outside" the network finds it."""
        scores, _ = self.emissions(classes(windows))
        moves, best, came = self.weights["moves"], scores[0], []
        for t in range(1, len(scores)):
            ways = best[:, :, None] + moves
            came.append(ways.argmax(1))
            best = ways.max(1) + scores[t]
        path = [best.argmax(1)]
        for before in reversed(came):
            path.append(before[np.arange(len(windows)), path[-1]])
        found = np.stack(path[::-1])
        at, window = np.indices(found.shape)
        return found, scores[at, window, found] - scores[:, :, 0]


def window_starts(text: str) -> list[int]:
    """Windows of the overlapping grid that hold a digit or ``@``."""
    found: list[int] = []
    at = 0
    while m := _TELLING.search(text, at):
        grid = m.start() // STRIDE
        found += [s for s in ((grid - 1) * STRIDE, grid * STRIDE) if s >= 0 and (not found or s > found[-1])]
        at = (grid + 1) * STRIDE
    return found


def proposals(text: str, start: int, found: np.ndarray, better: np.ndarray) -> list[tuple[float, Span]]:
    """Spans that one window's tags describe, with their weight."""
    spans, at = [], 0
    while at < WINDOW:
        if not (tag := int(found[at])):
            at += 1
            continue
        kind, end = (tag - 1) // 2, at + 1
        while end < WINDOW and found[end] == 2 * kind + 2:
            end += 1
        spans.append((float(better[at:end].sum()), (start + at, min(start + end, len(text)), KINDS[kind])))
        at = end
    return [(w, s) for w, s in spans if w > 0 and valid(s[2], text[s[0] : s[1]])]


def reconcile(fixed: list[Span], proposed: list[tuple[float, Span]]) -> list[Span]:
    """The proposals without overlaps, among themselves or with fixed spans, whose weights sum highest."""
    taken = [(a, b) for a, b, _ in fixed]
    free = sorted({p for p in proposed if not any(p[1][0] < b and a < p[1][1] for a, b in taken)}, key=lambda p: (p[1][1], p[1][0], p[1][2], p[0]))
    ends = [p[1][1] for p in free]
    best: list[tuple[float, int]] = [(0.0, -1)]
    for i, (weight, (start, _, _)) in enumerate(free):
        before = int(np.searchsorted(ends[:i], start, "right"))
        best.append(max((best[i][0], -1), (best[before][0] + weight, before)))
    chosen, i = [], len(free)
    while i:
        before = best[i][1]
        if before >= 0:
            chosen.append(free[i - 1][1])
        i = before if before >= 0 else i - 1
    return chosen[::-1]


@dataclass
class Finder:
    """Finds the spans of whole texts; without a tagger by the patterns alone."""

    tagger: Tagger | None

    def spans(self, texts: list[str]) -> list[list[dict]]:
        fixed = [pattern_spans(t) if _TELLING.search(t) else [] for t in texts]
        proposed: list[list[tuple[float, Span]]] = [[] for _ in texts]
        windows = [(i, s) for i, t in enumerate(texts) for s in window_starts(t)] if self.tagger else []
        for at in range(0, len(windows), 1024):
            some = windows[at : at + 1024]
            found, better = self.tagger.best_tags([texts[i][s : s + WINDOW] for i, s in some])
            for k in np.flatnonzero(found.any(0)):
                i, s = some[k]
                proposed[i] += proposals(texts[i], s, found[:, k], better[:, k])
        return [
            [{"start": a, "end": b, "rule": kind, "learned": learned} for learned, own in ((False, f), (True, reconcile(f, p))) for a, b, kind in own]
            for f, p in zip(fixed, proposed)
        ]


def loosened(text: str, kind: str, rng: np.random.Generator) -> str:
    """A span as people also write it, beyond what the patterns know."""
    if kind == "phone":
        return re.sub(r"^\+[0-9]{1,3}[ .-]?", "", text) if rng.random() < 0.5 else re.sub(r"[() .-]+", str(rng.choice([" ", "-", "."])), text.lstrip("+"))
    return text.replace("@", " @ ") if kind == "email" else text


def train(docs: DataFrame, most: int = TRAINED_ON, windows: int = WINDOWS, loose: float = 0.3) -> Tagger | None:
    """A tagger from windows around the pattern spans of at most ``most`` texts; none if there are no spans.

    A share ``loose`` of the spans is rewritten first, with its label.
    """
    telling = id_and_text(docs).filter(F.col("text").rlike("[0-9]{3}|@"))
    ids = F.broadcast(telling.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))  # 8 bytes a row

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            found = []
            for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()):
                found += [(doc_id, a, b, kind, text[max(0, a - WINDOW) : b + WINDOW]) for a, b, kind in pattern_spans(text) if b - a <= WINDOW]
            columns = list(zip(*found)) or [()] * 5
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.string()))], ["doc_id", "start", "end", "kind", "around"])

    labelled = telling.join(ids, "doc_id").mapInArrow(around, "doc_id long, start int, end int, kind string, around string")
    # Spans of each kind in turn, so that none crowds out the others.
    turn = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("doc_id", "start"), "doc_id", "start"))
    rows = labelled.withColumn("turn", turn).filter(F.col("turn") <= windows).orderBy("turn", "kind").limit(windows).collect()
    if not rows:
        return None
    rng, texts, wanted = np.random.default_rng(4), [], []
    for row in rows:
        low = min(row.start, WINDOW)
        before, own, after = row.around[:low], row.around[low : low + row.end - row.start], row.around[low + row.end - row.start :]
        if rng.random() < loose:
            own = loosened(own, row.kind, rng)
        start = max(0, low - int(rng.integers(0, WINDOW - 8)))
        others = [(a, b, k) for a, b, k in pattern_spans(before) + [(a + low + len(own), b + low + len(own), k) for a, b, k in pattern_spans(after)]]
        texts.append((before + own + after)[start : start + WINDOW])
        wanted.append(tags([*others, (low, low + len(own), row.kind)], start))
    tagger = Tagger()
    tagger.train(texts, np.stack(wanted, axis=1))
    return tagger


def find(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``doc_id`` and the ``spans`` of every text; ``learned`` marks those that the tagger added."""
    shared = docs.sparkSession.sparkContext.broadcast(Finder(tagger))  # some 20 KB
    kind = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "rule": pa.string(), "learned": pa.bool_()}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            found = shared.value.spans(rows.column("text").to_pylist())
            yield pa.record_batch([rows.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])

    return id_and_text(docs).mapInArrow(run, f"doc_id long, spans {SPANS}")


def redacted(text: str, spans: list[dict]) -> str:
    """The text with each span replaced by its kind, like ``<EMAIL>``; of overlapping ones by the first."""
    parts, at = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= at:
            parts += [text[at : s["start"]], f"<{s['rule'].upper()}>"]
        at = max(at, s["end"])
    return "".join([*parts, text[at:]])


def redact(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; null texts stay null."""
    shared = docs.sparkSession.sparkContext.broadcast(Finder(tagger))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            texts = rows.column("text").to_pylist()
            found = shared.value.spans([t or "" for t in texts])
            clean = [redacted(t, s) if s else t for t, s in zip(texts, found)]
            yield rows.set_column(rows.schema.get_field_index("text"), "text", pa.array(clean, rows.column("text").type))

    return docs.mapInArrow(run, docs.schema)
