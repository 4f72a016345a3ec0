"""Language-model likelihood of documents from a lattice of words and subwords.

A word can be produced whole, by its count in the training documents, or spelled
from the pieces of an existing subword vocabulary.  Its probability sums over
all these ways: a forward recursion in log space adds up every segmentation into
pieces, and the words' counts give way to it by absolute discounting:

    p(word) = (max(c - d, 0) + d * V * spelled(word)) / N

A document also repeats itself: after i words, of which r were this one, its
probability is (r + S * p(word)) / (i + S), a Dirichlet prior of strength S.

The pieces start from the vocabulary's own scores, which rank them; Zipf's law
turns ranks into probabilities.  Rounds of expectation maximization over all
distinct training words then fit them to the corpus.

Counts are a grouped sum over all documents.  The most frequent words are sent
to every task; they cover most tokens, and the others are joined by word.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.labels import held_out
from revcycle.llm.storage import stored
from revcycle.llm.words import slices, words_of

VOCABULARY_FILE = "piece_bpe_32k.model"
FOLDS = 10
FREQUENT_WORDS = 200_000
COUNTED_WORDS = 300_000
ROUNDS = 2
BYTE_SHARE = 0.01
WORDS_AT_ONCE = 100_000
STRENGTH = 1000.0

PARTS = "doc_id long, word string, repeats long, place long, tokens long, known long, base double, score double"


class Pieces:
    """Subword pieces with log probabilities; a word is spelled after one leading space."""

    def __init__(self, scores: dict[bytes, float]):
        """`scores` order the pieces, the highest first; every single byte can also stand alone."""
        order = sorted(scores, key=lambda piece: (-scores[piece], piece))
        weight = {piece: 1 / (rank + 2.7) for rank, piece in enumerate(order, 1)}
        total = sum(weight.values())
        chance = {bytes([b]): BYTE_SHARE / 256 for b in range(256)}
        for piece, own in weight.items():
            chance[piece] = chance.get(piece, 0.0) + (1 - BYTE_SHARE) * own / total
        hashes = {self._hash(piece): piece for piece in chance}
        self.hashes = np.array(sorted(hashes), np.uint64)
        self.logs = np.log([chance[hashes[h]] for h in self.hashes.tolist()])
        self.longest = max(map(len, chance))
        self.likely = np.zeros(1 << 22, bool)  # whether any piece's hash begins with these 22 bits
        self.likely[self.hashes >> np.uint64(42)] = True

    FACTOR = 0x9E3779B97F4A7C15

    def _hash(self, piece: bytes) -> int:
        value = 0
        for byte in piece:
            value = (value * self.FACTOR + byte + 1) & 0xFFFFFFFFFFFFFFFF
        return value

    def _arcs(self, letters: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(start, end, words, pieces) for every piece found in words of equal length, by start."""
        for start in range(letters.shape[1]):
            value = np.zeros(len(letters), np.uint64)
            for end in range(start + 1, min(start + self.longest, letters.shape[1]) + 1):
                value = value * np.uint64(self.FACTOR) + letters[:, end - 1]
                rows = np.flatnonzero(self.likely[value >> np.uint64(42)])
                place = np.minimum(np.searchsorted(self.hashes, value[rows]), len(self.hashes) - 1)
                known = self.hashes[place] == value[rows]
                if known.any():
                    yield start, end, rows[known], place[known]

    def spelled(self, words: list[bytes], expected: np.ndarray | None = None) -> np.ndarray:
        """The log probability of each word over all its segmentations.

        `expected` gets added how often each piece is used, over all segmentations of all words.
        """
        result = np.zeros(len(words))
        sizes = np.array([len(w) for w in words])
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            letters = np.frombuffer(b"".join(words[k] for k in at), np.uint8).reshape(len(at), size)
            letters = np.concatenate([np.full((len(at), 1), 32, np.uint8), letters], axis=1).astype(np.uint64) + np.uint64(1)
            forward = np.full((size + 2, len(at)), -np.inf)
            forward[0] = 0
            arcs = []
            for start, end, rows, pieces in self._arcs(letters):
                forward[end, rows] = np.logaddexp(forward[end, rows], forward[start, rows] + self.logs[pieces])
                if expected is not None:
                    arcs.append((start, end, rows, pieces))
            result[at] = forward[-1]
            if expected is not None:
                backward = np.full_like(forward, -np.inf)
                backward[-1] = 0
                for start, end, rows, pieces in reversed(arcs):
                    through = self.logs[pieces] + backward[end, rows]
                    backward[start, rows] = np.logaddexp(backward[start, rows], through)
                    used = np.exp(forward[start, rows] + through - forward[-1, rows])
                    expected += np.bincount(pieces, used, len(expected))
        return result

    def refit(self, expected: np.ndarray) -> None:
        """Take on the expected shares, with a little of the present ones so that no piece vanishes."""
        self.logs = np.log(expected + np.exp(self.logs)) - math.log(expected.sum() + np.exp(self.logs).sum())


def read_pieces(path: str) -> Pieces:
    """The pieces of a sentencepiece model, folded to lower case, by their scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores: dict[bytes, float] = {}
    for k in range(model.get_piece_size()):
        if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k)):
            piece = model.id_to_piece(k).replace("▁", " ").encode().lower()
            scores[piece] = max(model.get_score(k), scores.get(piece, -math.inf))
    return Pieces(scores)


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, count): all words with A-Z in lower case, and their number in training documents (0 if only in others)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained, others = Counter(), set()
        for batch in batches:
            for part in slices(batch):
                for text, held in zip(part.column("text").to_pylist(), part.column("held_out").to_pylist()):
                    words = (text or "").encode().lower().split()
                    (others if held else trained).update(words)
                if len(trained) + len(others) > COUNTED_WORDS:
                    yield packed(trained, others)
                    trained, others = Counter(), set()
        yield packed(trained, others)

    def packed(trained: Counter, others: set) -> pa.RecordBatch:
        words = [*trained, *others.difference(trained)]
        counts = np.zeros(len(words), np.int64)
        counts[: len(trained)] = list(trained.values())
        return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(counts)], ["word", "count"])

    texts = documents.select("text", held_out(FOLDS).alias("held_out"))
    return texts.mapInArrow(count, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))


def gathered(batches: Iterator[pa.RecordBatch], rows: int = WORDS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Join small batches: the lattice is walked once for all words of a length, so more words cost little more."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def fitted(pieces: Pieces, words: DataFrame) -> Pieces:
    """Fit the pieces' probabilities to the distinct training words."""
    for _ in range(ROUNDS):
        shared = words.sparkSession.sparkContext.broadcast(pieces)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            expected = np.zeros(len(shared.value.logs))
            for batch in gathered(batches):
                shared.value.spelled(batch.column("word").cast(pa.binary()).to_pylist(), expected)
            used = np.flatnonzero(expected)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(expected[used])], ["piece", "used"])

        sums = words.where("count > 0").select("word").mapInArrow(expect, "piece long, used double").groupBy("piece").agg(F.sum("used"))
        expected = np.zeros(len(pieces.logs))
        for piece, used in sums.collect():
            expected[piece] = used
        pieces.refit(expected)
    return pieces


def most_frequent(words: DataFrame, limit: int = FREQUENT_WORDS) -> DataFrame:
    """The rows with the highest counts: as many whole steps of an eighth of an octave as hold at most `limit` rows."""
    step = F.floor(8 * F.log2(F.col("count") + 1))
    least, held = None, 0
    for row in words.groupBy(step.alias("step")).agg(F.count("*").alias("rows")).orderBy(F.desc("step")).collect():
        held += row.rows
        if held > limit:
            break
        least = row.step
    return words.where(step >= least) if least is not None else words.limit(0)


def likelihood(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Score all documents, learning from those outside the held-out fold; one row per document.

    - doc_id, held_out; n_tokens: words and one end; n_known: those seen in training
    - train_tokens: tokens of all training documents
    - base_score: log10 probability by word counts with 0.1 added to each
    - score: log10 probability by the lattice

    `documents` needs a unique doc_id (long) and text; other columns are ignored.  A
    null, empty or blank text is one end.  `vocabulary` is a sentencepiece model file.
    """
    spark = documents.sparkSession
    ends = documents.where(~held_out(FOLDS)).count()
    words = stored(word_counts(documents))
    total, distinct, once, twice = words.where("count > 0").agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*"), F.count_if(F.col("count") == 1), F.count_if(F.col("count") == 2)).first()
    pieces = spark.sparkContext.broadcast(fitted(read_pieces(vocabulary), words))
    total, distinct = total + ends, distinct + (ends > 0)
    discount = min(0.95, max(0.05, (once + 1) / (once + 2 * twice + 2)))

    def base(count):
        return np.log10((count + 0.1) / (total + 0.1 * (distinct + 1)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches):
            count = batch.column("count").to_numpy()
            spelled = pieces.value.spelled(batch.column("word").cast(pa.binary()).to_pylist())
            whole = np.log(np.maximum(count - discount, 1e-300))
            score = np.logaddexp(whole, math.log(discount * (distinct + 1)) + spelled) - math.log(total + 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("count"), pa.array(base(count)), pa.array(score / math.log(10))],
                ["word", "count", "base", "score"])

    weighed = stored(words.mapInArrow(weigh, "word string, count long, base double, score double"))
    frequent = most_frequent(weighed).collect()
    hashes = words_of(pa.array([r.word for r in frequent], pa.string()), fold=True).hashes
    order = np.argsort(hashes)
    values = np.array([(r["count"] > 0, r.base, r.score) for r in frequent], float).reshape(-1, 3)[order]
    table = spark.sparkContext.broadcast((hashes[order], values))
    end = [float(ends > 0), float(base(ends)), math.log10((ends + 1) / (total + 1))]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield from _scored(part, *table.value, end)

    parts = documents.select("doc_id", "text").mapInArrow(score, PARTS)
    whole = parts.where("word is null").select("doc_id", "tokens", "known", "base", "score")
    adapted = F.log10((F.col("repeats") + STRENGTH * F.pow(F.lit(10.0), weighed["score"])) / (F.col("place") + STRENGTH))
    rare = (parts.where("word is not null").select("doc_id", "word", "repeats", "place").join(weighed, "word")
            .select("doc_id", F.lit(0).cast("long").alias("tokens"), (F.col("count") > 0).cast("long").alias("known"), "base",
                    adapted.alias("score")))
    return (whole.union(rare).groupBy("doc_id")
            .agg(*[F.sum(c).alias(c) for c in ("tokens", "known", "base", "score")])
            .select("doc_id", held_out(FOLDS).alias("held_out"), F.col("tokens").alias("n_tokens"), F.col("known").alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score"))


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """How often each word has stood in its text before."""
    order = np.lexsort((hashes, owner))  # stable: equal words stay in text order
    hashes, owner = hashes[order], owner[order]
    fresh = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])))
    earlier = np.empty(len(order), np.int64)
    earlier[order] = np.arange(len(order)) - np.repeat(fresh, np.diff(np.append(fresh, len(order))))
    return earlier


def _scored(part: pa.RecordBatch, hashes: np.ndarray, values: np.ndarray, end: list[float]) -> Iterator[pa.RecordBatch]:
    """One row per document with the sums of its frequent words, and one row per other word."""
    words = words_of(part.column("text"), fold=True)
    names = [f.split()[0] for f in PARTS.split(", ")]
    sizes = np.diff(words.first)
    none = pa.nulls(part.num_rows, pa.int64())
    sums = np.tile(np.array(end), (part.num_rows, 1))
    sums[:, 2] += np.log10(STRENGTH / (sizes + STRENGTH))
    if not len(hashes):  # no word is frequent: one that no text holds keeps the lookups below simple
        hashes, values = np.zeros(1, np.uint64), np.zeros((1, 3))
    if len(words.hashes):
        owner = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(owner)) - words.first[owner]
        repeats = _repeats(words.hashes, owner)
        known = np.minimum(np.searchsorted(hashes, words.hashes), len(hashes) - 1)
        found = hashes[known] == words.hashes
        own = values[known]
        own[:, 2] = np.log10((repeats + STRENGTH * 10 ** own[:, 2]) / (place + STRENGTH))
        has = np.flatnonzero(sizes)
        sums[has] += np.add.reduceat(own * found[:, None], words.first[has])
        rest = np.flatnonzero(~found)
        data = words.data.tobytes().lower()
        texts = [data[a:b] for a, b in zip(words.starts[rest].tolist(), words.ends[rest].tolist())]
        nil = pa.nulls(len(rest), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").take(pa.array(owner[rest])), pa.array(texts, pa.binary()).cast(pa.string()),
             pa.array(repeats[rest]), pa.array(place[rest]), nil, nil, nil.cast(pa.float64()), nil.cast(pa.float64())], names)
    yield pa.RecordBatch.from_arrays(
        [part.column("doc_id"), none.cast(pa.string()), none, none, pa.array(sizes + 1), pa.array(np.rint(sums[:, 0]).astype(np.int64)),
         pa.array(sums[:, 1]), pa.array(sums[:, 2])], names)


def likelihood_of_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Language-model scores of all `documents`.

    `tokenizers` is the folder of the vocabulary file, by default the one TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return likelihood(spark.read.parquet(f"{root}/documents.parquet"), path)
