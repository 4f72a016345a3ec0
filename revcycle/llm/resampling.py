"""Importance resampling of documents towards a target distribution.

Each text becomes a bag of hashed word runs.  A bucket's gain is the log ratio of
its smoothed shares in the target texts and in all documents; a document's weight
is the sum of its buckets' gains.  Gumbel noise on the weights turns "take the
highest scores" into a draw without replacement in proportion to the importance
ratio.

A slice of texts is split into words at once: the texts are joined with a separator
byte that no text can hold, one regular expression finds all words and separators,
and the separators' positions mask the runs that would cross from one text into
the next.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.storage import stored
from revcycle.llm.words import slices

BUCKETS = 10_000
LONGEST_RUN = 1
FEWEST_WORDS = 20
PERCENT = 10
SEED = 2024

SEPARATOR = b"\xff"  # never part of UTF-8
_tokens = re.compile(rb"[0-9a-z\x80-\xf4]+|\xff")


def features(texts: pa.Array, longest_run: int = LONGEST_RUN, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and the text of every run of 1 to `longest_run` words, and each text's number of words.

    Words are runs of ASCII letters and digits and of all other characters beyond
    ASCII; A-Z count as a-z.  A run's bucket is the CRC-32 of its words, joined by
    one space, modulo `buckets`.
    """
    joined = SEPARATOR.join([text or b"" for text in texts.cast(pa.binary()).to_pylist()] + [b""]).lower()
    tokens = _tokens.findall(joined)
    ends = np.empty(len(texts), np.int64)
    at = -1
    for k in range(len(texts)):
        at = ends[k] = tokens.index(SEPARATOR, at + 1)
    owner = np.searchsorted(ends, np.arange(len(tokens)))  # a separator belongs to the text that it ends
    word = np.ones(len(tokens), bool)
    word[ends] = False
    sums = np.fromiter(map(zlib.crc32, tokens), np.uint32, len(tokens))
    found, owners = [sums[word]], [owner[word]]
    if longest_run > 1:
        following = [b" " + token for token in tokens]
    for length in range(2, longest_run + 1):
        # The checksum of a longer run goes on from that of the run without its last word.
        count = max(0, len(tokens) - length + 1)
        sums = np.fromiter(map(zlib.crc32, following[length - 1 :], sums.tolist()), np.uint32, count)
        whole = word[:count] & (owner[:count] == owner[length - 1 :]) & word[length - 1 :]
        found.append(sums[whole])
        owners.append(owner[:count][whole])
    words = np.diff(ends, prepend=-1) - 1
    return np.concatenate(found).astype(np.int64) % buckets, np.concatenate(owners), words


def bucket_counts(texts: DataFrame, longest_run: int, buckets: int) -> np.ndarray:
    """How many features of all `texts` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch):
                totals += np.bincount(features(part.column("text"), longest_run, buckets)[0], minlength=buckets)
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], ["bucket", "features"])

    counts = texts.select("text").mapInArrow(count, "bucket long, features long").groupBy("bucket").agg(F.sum("features"))
    totals = np.zeros(buckets, np.int64)
    for bucket, total in counts.collect():  # at most `buckets` rows
        totals[bucket] = total
    return totals


def bucket_gains(ours: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to its share in our texts, rounded down.

    Every bucket counts once more than it was seen, so no share is zero.
    """
    ours, target = ours.tolist(), target.tolist()
    all_ours, all_target = sum(ours) + len(ours), sum(target) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_ours / ((s + 1) * all_target))) for s, t in zip(ours, target)])


def weights(documents: DataFrame, gains: np.ndarray, longest_run: int) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found, owner, words = features(part.column("text"), longest_run, len(shared.value))
                count = np.bincount(owner, minlength=len(words))
                weight = np.bincount(owner, shared.value[found], minlength=len(words)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, (words, count, weight))],
                                                 ["doc_id", "n_words", "n_features", "weight"])

    return documents.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def ranked(scored: DataFrame, drawn: Column, order: list[Column], limit: int) -> DataFrame:
    """Add rank: 1, 2, 3... by `order` to the first `limit` rows for which `drawn` holds, null to all others.

    Rows are sorted over all tasks; a row's place is its place in its task's share plus
    the sizes of the shares before it, so no task sees all rows.
    """
    spread = scored.withColumn("drawn", drawn).orderBy(F.desc("drawn"), *order)
    placed = stored(spread.withColumn("place", F.monotonically_increasing_id()))
    share, within = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(share.cast("int").alias("share")).count().orderBy("share").collect()  # a row per task
    before, starts = 0, []
    for number, size in sizes:
        starts.append((number, before))
        before += size
    starts = placed.sparkSession.createDataFrame(starts, "share int, before long")
    rank = F.col("before") + within + 1
    return (placed.withColumn("share", share.cast("int")).join(F.broadcast(starts), "share")
            .withColumn("rank", F.when(F.col("drawn") & (rank <= limit), rank)).drop("share", "before", "place", "drawn"))


def resample(documents: DataFrame, target: DataFrame, percent: int = PERCENT, fewest_words: int = FEWEST_WORDS,
             longest_run: int = LONGEST_RUN, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Draw documents that look like the `target` texts: one row per document with these columns.

    - doc_id; n_words; n_features: runs of 1 to `longest_run` words, repeats counted
    - weight: thousandths of the log importance ratio; score: weight plus Gumbel noise that depends on `seed` and doc_id
    - rank: 1 for the highest score; null for documents that are not drawn

    `percent` of all documents with at least `fewest_words` words are drawn, rounded
    down; ties go to the smaller doc_id.  `documents` needs a unique doc_id (long) and
    text, `target` text; other columns are ignored.  A null or empty text has no
    features and the weight 0.  An empty target makes all buckets equally wanted.
    """
    gains = bucket_gains(bucket_counts(documents, longest_run, buckets), bucket_counts(target, longest_run, buckets))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296)))
    scored = stored(weights(documents, gains, longest_run).withColumn("score", F.col("weight") + noise))
    enough = F.col("n_words") >= fewest_words
    return ranked(scored, enough, [F.desc("score"), F.asc("doc_id")], scored.where(enough).count() * percent // 100)


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of `documents`, drawn towards the `benchmark` texts."""
    drawn = resample(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
