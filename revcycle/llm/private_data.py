"""Personal data in text: exact patterns, and a character-level BiLSTM-CRF for what they miss.

Four kinds are found: email addresses, IP addresses, payment cards and telephone
numbers.  Patterns with checks (octets up to 255, the Luhn sum, digit counts)
find the regular ones.  A bidirectional LSTM over characters with CRF transitions
adds irregular ones, such as a telephone number without its plus or an address
with spaces around the @.  It is trained in numpy on spans that the patterns
label in the corpus, partly rewritten into irregular forms with the same label.

The network reads a text in overlapping windows.  Each window is decoded on its
own; where two overlap, each character takes its tag from the window in which it
stands farther from the edge, and spans are read off the tags of the whole text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.words import slices

KINDS = ["email", "ip", "card", "phone"]
PATTERNS = [re.compile(p) for p in (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+",
    r"[0-9](?:[\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]")]

# What a text with a span of each kind holds, for a quick choice of texts to learn from.
SIGNS = [r"[A-Za-z0-9._%+-]@[A-Za-z0-9-]+\.[A-Za-z0-9-]", r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
         r"[0-9](?:[\x20-]?[0-9]){11}", r"\+[0-9][\x20().0-9-]{7}"]

TRAINING_TEXTS = 2000
TRAINING_LETTERS = 10_000
WINDOW, OVERLAP = 128, 32
UNITS = 12
FEWEST = {"email": 6, "ip": 7, "card": 12, "phone": 7}  # letters or digits of a span that the network may add

Span = tuple[int, int, int]  # start, end, number of the kind


def _valid(kind: int, text: str) -> bool:
    if kind == 0:
        return True
    if kind == 1:
        return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in text.split("."))
    digits = [int(c) for c in text if c.isdigit()]
    if kind == 3:
        return 9 <= len(digits) <= 15
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


# An address that begins where no other character of one stands: searching only there takes linear time.
_fresh_email = re.compile(r"(?<![A-Za-z0-9._%+-])" + PATTERNS[0].pattern)


def _matches(kind: int, text: str) -> Iterator[re.Match]:
    if kind:
        yield from PATTERNS[kind].finditer(text)
    elif "@" in text:
        at = 0
        while match := PATTERNS[0].match(text, at) or _fresh_email.search(text, at):
            yield match
            at = match.end()


def pattern_spans(text: str) -> list[Span]:
    """Spans of the four patterns that pass their checks, by start and kind; kinds may overlap."""
    found = [(m.start(), m.end(), kind) for kind in range(len(KINDS)) for m in _matches(kind, text) if _valid(kind, m.group())]
    return sorted(found, key=lambda s: (s[0], s[2]))


# Characters as the network sees them: single punctuation marks, digits, and letters by case and origin.
MARKS = " @.+-()_%:/=\"'"
DIGIT, LOWER, UPPER, OTHER, PAD = len(MARKS), len(MARKS) + 1, len(MARKS) + 2, len(MARKS) + 3, len(MARKS) + 4
_classes = np.full(128, OTHER, np.uint8)
_classes[[ord(c) for c in MARKS]] = np.arange(len(MARKS))
_classes[ord("0") : ord("9") + 1] = DIGIT
_classes[ord("a") : ord("z") + 1] = LOWER
_classes[ord("A") : ord("Z") + 1] = UPPER
_classes[[9, 10, 11, 12, 13]] = 0


def character_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.where(codes < 128, _classes[np.minimum(codes, 127)], LOWER).astype(np.uint8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Tagger:
    """A BiLSTM with a linear-chain CRF over the tags none, email, ip, card and phone."""

    TAGS = len(KINDS) + 1

    def __init__(self, seed: int = 2):
        random = np.random.default_rng(seed)
        size = lambda *shape: (random.standard_normal(shape) / np.sqrt(UNITS)).astype(np.float32)
        self.weights = {f"{part}{way}": size(*shape) for way in "fb"
                        for part, shape in (("input", (PAD + 1, 4 * UNITS)), ("state", (UNITS, 4 * UNITS)))}
        self.weights |= {"output": size(2 * UNITS, self.TAGS), "bias": np.zeros(self.TAGS, np.float32),
                         "moves": np.eye(self.TAGS, dtype=np.float32)}
        self.weights["inputf"][:, UNITS : 2 * UNITS] += 1  # start by remembering
        self.weights["inputb"][:, UNITS : 2 * UNITS] += 1

    def _run(self, x: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """Hidden states (time, window, unit) of one direction; gates in the order input, forget, output, candidate."""
        order = range(len(x)) if way == "f" else range(len(x) - 1, -1, -1)
        entry, state = self.weights[f"input{way}"], self.weights[f"state{way}"]
        h = c = np.zeros((x.shape[1], UNITS), np.float32)
        out = np.empty((len(x), x.shape[1], UNITS), np.float32)
        for t in order:
            gates = entry[x[t]] + h @ state
            three = _sigmoid(gates[:, : 3 * UNITS])
            candidate = np.tanh(gates[:, 3 * UNITS :])
            before, last = c, h
            c = three[:, UNITS : 2 * UNITS] * before + three[:, :UNITS] * candidate
            bent = np.tanh(c)
            h = three[:, 2 * UNITS :] * bent
            out[t] = h
            if trace is not None:
                trace.append((t, three, candidate, before, last, bent))
        return out

    def emissions(self, x: np.ndarray) -> np.ndarray:
        """Tag scores (time, window, tag) for windows of character classes (time, window)."""
        hidden = np.concatenate([self._run(x, "f"), self._run(x, "b")], axis=2)
        return hidden @ self.weights["output"] + self.weights["bias"]

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The likeliest tags of each window, by the Viterbi recursion."""
        scores, moves = self.emissions(x), self.weights["moves"]
        best = scores[0]
        back = np.empty((len(x), x.shape[1], self.TAGS), np.int8)
        for t in range(1, len(x)):
            ways = best[:, :, None] + moves
            back[t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[t]
        tags = np.empty(x.shape, np.int8)
        tags[-1] = best.argmax(axis=1)
        rows = np.arange(x.shape[1])
        for t in range(len(x) - 1, 0, -1):
            tags[t - 1] = back[t, rows, tags[t]]
        return tags

    def _slopes(self, x: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log likelihood of the tags."""
        traces = {"f": [], "b": []}
        hidden = np.concatenate([self._run(x, way, traces[way]) for way in "fb"], axis=2)
        scores, moves = hidden @ self.weights["output"] + self.weights["bias"], self.weights["moves"]
        forward, backward = np.empty_like(scores), np.zeros_like(scores)
        forward[0] = scores[0]
        for t in range(1, len(x)):
            forward[t] = scores[t] + np.logaddexp.reduce(forward[t - 1][:, :, None] + moves, axis=1)
        for t in range(len(x) - 2, -1, -1):
            backward[t] = np.logaddexp.reduce(moves + (backward[t + 1] + scores[t + 1])[:, None, :], axis=2)
        total = np.logaddexp.reduce(forward[-1], axis=1)
        share = np.exp(forward + backward - total[None, :, None])
        pairs = np.exp(forward[:-1, :, :, None] + moves + (backward + scores)[1:, :, None, :] - total[None, :, None, None])
        count = x.size
        error = (share - np.eye(self.TAGS, dtype=np.float32)[tags]) / count
        slopes = {"output": np.einsum("twh,twk->hk", hidden, error), "bias": error.sum(axis=(0, 1)),
                  "moves": (pairs.sum(axis=(0, 1)) - np.bincount((tags[:-1] * self.TAGS + tags[1:]).ravel(), minlength=self.TAGS**2)
                            .reshape(self.TAGS, self.TAGS)) / count}
        back = error @ self.weights["output"].T
        for k, way in enumerate("fb"):
            slopes |= self._through_time(x, back[:, :, k * UNITS : (k + 1) * UNITS], way, traces[way])
        return slopes

    def _through_time(self, x: np.ndarray, error: np.ndarray, way: str, trace: list) -> dict[str, np.ndarray]:
        entry, state = np.zeros_like(self.weights[f"input{way}"]), np.zeros_like(self.weights[f"state{way}"])
        dh = dc = np.zeros((x.shape[1], UNITS), np.float32)
        for t, three, candidate, before, last, bent in reversed(trace):
            let, keep, show = three[:, :UNITS], three[:, UNITS : 2 * UNITS], three[:, 2 * UNITS :]
            dh = dh + error[t]
            dc = dc + dh * show * (1 - bent**2)
            gates = np.concatenate([dc * candidate * let * (1 - let), dc * before * keep * (1 - keep),
                                    dh * bent * show * (1 - show), dc * let * (1 - candidate**2)], axis=1)
            np.add.at(entry, x[t], gates)
            state += last.T @ gates
            dh, dc = gates @ self.weights[f"state{way}"].T, dc * keep
        return {f"input{way}": entry, f"state{way}": state}

    def train(self, x: np.ndarray, tags: np.ndarray, steps: int = 500, batch: int = 64, rate: float = 0.02) -> None:
        """Fit to windows (time, window) by Adam."""
        random = np.random.default_rng(5)
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            rows = random.integers(0, x.shape[1], batch)
            pace = rate * min(1, 2 * (1 - step / (steps + 1)))
            for k, slope in self._slopes(x[:, rows], tags[:, rows]).items():
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope**2
                self.weights[k] -= (pace * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)


def _irregular(kind: int, text: str, random: np.random.Generator) -> str:
    """The same personal data as people also write it."""
    if kind == 0:
        return text.replace("@", [" @ ", "@ ", " @"][random.integers(3)])
    if kind == 1:
        return text.replace(".", " . ")
    if kind == 2:
        return "".join(c for c in text if c.isdigit())
    return [text.lstrip("+"), text.lstrip("+").split(" ", 1)[-1], text.replace(" ", ".")][random.integers(3)]


def around_spans(text: str) -> list[str]:
    """A short text whole; of a long one the surroundings of its spans, up to TRAINING_LETTERS characters from all over it."""
    if len(text) <= TRAINING_LETTERS:
        return [text]
    spans = pattern_spans(text)
    if not spans:
        return [text[:TRAINING_LETTERS]]
    pieces, left = [], TRAINING_LETTERS
    for k in np.random.default_rng(len(text)).permutation(len(spans)).tolist():
        start, end, _ = spans[k]
        if end - start + 2 * WINDOW <= left:
            pieces.append(text[max(0, start - WINDOW) : end + WINDOW])
            left -= len(pieces[-1])
    return pieces


def training_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Windows of character classes and tags around pattern spans, some made irregular, and from plain text."""
    random = np.random.default_rng(7)
    windows, tags = [], []
    for text in texts:
        spans = pattern_spans(text)
        for start, end, kind in 3 * spans or [(random.integers(0, len(text) + 1),) * 2 + (0,)]:
            lead = int(random.integers(0, WINDOW - 40))
            before, own, after = text[max(0, start - lead) : start], text[start:end], text[end : end + WINDOW]
            if own and random.random() < 0.4:
                own = _irregular(kind, own, random)
            window = before + own + after
            row = np.zeros(len(window), np.int8)
            for a, b, other in pattern_spans(window):
                row[a:b] = other + 1
            if own:
                row[len(before) : len(before) + len(own)] = kind + 1
            x = np.full(WINDOW, PAD, np.uint8)
            y = np.zeros(WINDOW, np.int8)
            size = min(WINDOW, len(window))
            x[:size], y[:size] = character_classes(window)[:size], row[:size]
            windows.append(x)
            tags.append(y)
    return np.array(windows).reshape(-1, WINDOW).T, np.array(tags).reshape(-1, WINDOW).T


def tag_texts(tagger: Tagger, texts: list[str]) -> list[np.ndarray]:
    """A tag per character of each text, from overlapping windows.

    Every kind needs an @ or digits, so windows without either have no tags.
    """
    step = WINDOW - OVERLAP
    sizes = np.array([len(t) for t in texts])
    counts = np.maximum(1, -(-(sizes - OVERLAP) // step))
    row = np.full(int((counts * step).sum()) + OVERLAP, PAD, np.uint8)
    starts = np.cumsum(counts * step) - counts * step
    # Texts lie one after another; a window that reaches into the next text sees it as more context.
    for start, text in zip(starts.tolist(), texts):
        row[start : start + len(text)] = character_classes(text)
    windows = np.lib.stride_tricks.sliding_window_view(row, WINDOW)[::step].T
    tags = np.zeros(windows.shape, np.int8)
    telling = np.flatnonzero(((windows == DIGIT) | (windows == MARKS.index("@"))).any(axis=0))
    if len(telling):
        tags[:, telling] = tagger.decode(np.ascontiguousarray(windows[:, telling]))
    half = OVERLAP // 2
    joined = np.concatenate([tags[:half, 0], tags[half : half + step].T.ravel(), tags[half + step :, -1]])
    return [joined[a : a + n] for a, n in zip(starts.tolist(), sizes.tolist())]


def added_spans(text: str, tags: np.ndarray, base: list[Span]) -> list[Span]:
    """Runs of one tag that touch no pattern span and hold enough letters or digits for their kind."""
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    found = []
    for start, end in zip(edges.tolist(), edges[1:].tolist()):
        kind = int(tags[start]) - 1
        if kind < 0:
            continue
        own = text[start:end]
        start, end = start + len(own) - len(own.lstrip()), end - len(own) + len(own.rstrip())
        symbols = sum(c.isalnum() if kind == 0 else c.isdigit() for c in own)
        fits = "@" in own if kind == 0 else not any(map(str.isalpha, own))
        if fits and symbols >= FEWEST[KINDS[kind]] and not any(a < end and start < b for a, b, _ in base):
            found.append((start, end, kind))
    return found


def private_spans(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, text, base and spans, lists of (start, end, kind) in code points.

    base are the pattern spans and spans adds the network's, by start and then kind
    in the order email, ip, card, phone; ends are exclusive.  `documents` needs doc_id
    (long) and text; other columns are ignored.  A null text is empty and has no
    spans.  The network learns from at most TRAINING_TEXTS texts, an equal share for each
    kind, and from up to TRAINING_LETTERS characters of each; without any it adds nothing.
    """
    picks = [documents.where(F.col("text").rlike(sign)).select("doc_id")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS // len(SIGNS)) for sign in SIGNS]
    chosen = reduce(DataFrame.union, picks).distinct()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = [around_spans(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(pieces, pa.list_(pa.string()))], ["doc_id", "pieces"])

    sample = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .mapInArrow(cut, "doc_id long, pieces array<string>").orderBy("doc_id").collect())
    tagger = None
    if sample:
        tagger = Tagger()
        tagger.train(*training_windows([piece for row in sample for piece in row.pieces]))
    shared = documents.sparkSession.sparkContext.broadcast(tagger)
    kind = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()}))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=1 << 18):
                texts = [text or "" for text in part.column("text").to_pylist()]
                base = [pattern_spans(text) for text in texts]
                spans = base
                if shared.value:
                    tags = tag_texts(shared.value, texts)
                    spans = [sorted(own + added_spans(*each, own), key=lambda s: (s[0], s[2]))
                             for own, each in zip(base, zip(texts, tags))]
                rows = [[[{"start": a, "end": b, "kind": KINDS[k]} for a, b, k in own] for own in each] for each in (base, spans)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(texts, pa.string()), *(pa.array(r, kind) for r in rows)],
                                                 ["doc_id", "text", "base", "spans"])

    span = "array<struct<start: int, end: int, kind: string>>"
    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id long, text string, base {span}, spans {span}")


def without_private_data(documents: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind in brackets, such as [email]; all columns are kept.

    Overlapping spans are replaced together, by the kind of the first.  Null texts stay null.
    """
    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                pieces, done = [], 0
                for span in spans:
                    if span["start"] >= done:
                        pieces += [text[done : span["start"]], f"[{span['kind']}]"]
                    done = max(done, span["end"])
                texts.append("".join([*pieces, text[done:]]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "masked"])

    found = private_spans(documents).where("size(spans) > 0").select("doc_id", "text", "spans")
    masked = found.mapInArrow(mask, "doc_id long, masked string")
    text = F.coalesce(masked["masked"], documents["text"]).alias("text")
    return documents.join(masked, "doc_id", "left").select(*[text if c == "text" else documents[c] for c in documents.columns])


def private_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the pattern spans, a digest of them and all spans, over all of `documents`."""
    found = private_spans(spark.read.parquet(f"{root}/documents.parquet"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, spans = ([[f"{s['kind']}:{s['start']}:{s['end']}" for s in row] for row in batch.column(c).to_pylist()]
                           for c in ("base", "spans"))
            counts = [pa.array([sum(s.startswith(kind) for s in row) for row in base], pa.int64()) for kind in KINDS]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, pa.array([hashlib.sha256(",".join(row).encode()).hexdigest() for row in base], pa.string()),
                 pa.array([",".join(row) for row in spans], pa.string())],
                ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return found.select("doc_id", "base", "spans").mapInArrow(digest, f"doc_id long, {counts}, base_sha256 string, spans string")
