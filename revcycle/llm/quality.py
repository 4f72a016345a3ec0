"""Text quality: random-indexing word vectors, pooled per document, scored by a small network.

Random indexing gives every word a sparse random index vector; a word's meaning
vector is the sum of the index vectors of its neighbours over the whole corpus.
Words are hashed into WORD_ROWS rows, so the table of meaning vectors has a fixed
size and can be sent to every task, while its sums cover all documents.

A document is the mean of its words' vectors.  A network with one hidden layer,
trained in numpy, gives a logit, and a temperature fitted on rows kept apart
from training turns it into a calibrated probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.labels import held_out, probability, training_rows
from revcycle.llm.storage import stored
from revcycle.llm.words import mix, slices, words_of

TRAINING_ROWS = 20_000
WORD_ROWS = 1 << 13
SIZE = 64
NONZEROS = 2
REACH = 2
HIDDEN = 32
THRESHOLD = 0.3


def _index_cells(rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places and signs of the nonzero entries in the index vectors of these rows."""
    for k in range(NONZEROS):
        code = mix(np.arange(WORD_ROWS, dtype=np.uint64) + np.uint64(7919 * (k + 1)))
        yield (code % np.uint64(SIZE)).astype(np.int64)[rows], np.where(code >> np.uint64(63), 1.0, -1.0)[rows]


def _rows_of(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The table row of each word, and where each text's words begin."""
    words = words_of(part.column("text"))
    return (words.hashes % np.uint64(WORD_ROWS)).astype(np.int64), words.first


def word_vectors(documents: DataFrame) -> np.ndarray:
    """The meaning vectors (WORD_ROWS x SIZE), of length 1 or 0, from all documents."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(WORD_ROWS * SIZE)
        for batch in batches:
            for part in slices(batch):
                rows, first = _rows_of(part)
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                cells = list(_index_cells(rows))
                for step in range(1, REACH + 1):
                    near = text[step:] == text[:-step]
                    for places, signs in cells:
                        for a, b in ((slice(None, -step), slice(step, None)), (slice(step, None), slice(None, -step))):
                            table += np.bincount(rows[a] * SIZE + places[b], signs[b] * near, len(table))
        used = np.flatnonzero(table.reshape(WORD_ROWS, SIZE).any(axis=1))
        sums = [table[r * SIZE : (r + 1) * SIZE] for r in used]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums, pa.list_(pa.float64()))], ["row", "sums"])

    parts = documents.select("text").mapInArrow(gather, "row long, sums array<double>")
    total = parts.groupBy("row").agg(F.array(*[F.sum(F.col("sums")[k]) for k in range(SIZE)]).alias("sums"))
    table = np.zeros((WORD_ROWS, SIZE))
    for row, sums in total.collect():
        table[row] = sums
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def document_vectors(documents: DataFrame, vectors: np.ndarray) -> DataFrame:
    """(doc_id, features): the mean of each document's word vectors, and the logarithm of its number of words."""
    shared = documents.sparkSession.sparkContext.broadcast(vectors.astype(np.float32))

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows, first = _rows_of(part)
                sizes = np.diff(first)
                features = np.zeros((len(sizes), SIZE + 1), np.float32)
                has = np.flatnonzero(sizes)
                if len(has):
                    features[has, :SIZE] = np.add.reduceat(shared.value[rows], first[has]) / sizes[has, None]
                features[:, SIZE] = np.log1p(sizes)
                offsets = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * (SIZE + 1))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(features.ravel()))], ["doc_id", "features"])

    return documents.select("doc_id", "text").mapInArrow(pool, "doc_id long, features array<float>")


class Network:
    """Two layers: tanh units over standardized features, then a logit divided by a temperature."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, rounds: int = 60, batch: int = 256, rate: float = 0.01):
        random = np.random.default_rng(9)
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-6
        self.temperature = 1.0
        x = (features - self.mean) / self.scale
        order = random.permutation(len(x))
        tested, trained = order[: len(x) // 5], order[len(x) // 5 :]
        share = labels.mean()
        self.weights = [random.standard_normal((x.shape[1], HIDDEN)) / np.sqrt(x.shape[1]), np.zeros(HIDDEN),
                        np.zeros(HIDDEN), np.array(np.log(share / (1 - share)))]
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        step = 0
        for _ in range(rounds):
            random.shuffle(trained)
            for start in range(0, len(trained), batch):
                rows, step = trained[start : start + batch], step + 1
                for k, slope in enumerate(self._slopes(x[rows], labels[rows])):  # Adam
                    slope = slope + 1e-3 * self.weights[k] * (k in (0, 2))
                    first[k] = 0.9 * first[k] + 0.1 * slope
                    second[k] = 0.999 * second[k] + 0.001 * slope**2
                    self.weights[k] = self.weights[k] - rate * (first[k] / (1 - 0.9**step)) / (
                        np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        if len(tested) >= 20:
            logits = self._logits(x[tested])
            self.temperature = min(np.geomspace(0.25, 8, 61), key=lambda t: _loss(logits / t, labels[tested]))

    def _logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh(x @ a + b) @ c + d

    def _slopes(self, x: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        a, b, c, d = self.weights
        hidden = np.tanh(x @ a + b)
        error = (probability(hidden @ c + d) - labels) / len(x)
        back = error[:, None] * c * (1 - hidden**2)
        return x.T @ back, back.sum(axis=0), hidden.T @ error, error.sum()

    def score(self, features: np.ndarray) -> np.ndarray:
        return probability(self._logits((features - self.mean) / self.scale) / self.temperature)


def _loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - labels * logits))


def quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1), predicted (1 from THRESHOLD on).

    `documents` needs a unique doc_id (long) and text, `labels` doc_id and quality (0
    or 1); other columns are ignored.  A null, empty or blank text is scored as a
    document of no words.  Labels of held-out documents are not read, and at most
    TRAINING_ROWS others are; with only one kind of label, that kind's share is the score.
    """
    features = stored(document_vectors(documents, word_vectors(documents)))
    chosen = training_rows(documents, labels, "quality", TRAINING_ROWS).select("doc_id", "label")
    rows = features.join(F.broadcast(chosen), "doc_id").select("features", "label").collect()
    known = np.array([r.label for r in rows])
    network = Network(np.array([r.features for r in rows]), known) if len(set(known)) == 2 else None
    share = float(known.mean()) if len(known) else 0.5

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.float64)
                scores = network.score(x) if network else np.full(len(x), share)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    scored = features.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def quality_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all `documents`, learned from `labels`."""
    return quality(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
