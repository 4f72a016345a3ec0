"""Removing text passages that an earlier document already holds.

Every run of 13 consecutive words is hashed by a rolling polynomial.  A word is
removed when a run covering it also starts in a document with a smaller id, so
overlapping repeated runs merge into maximal intervals and one copy of every
passage stays.  Runs are judged on the input, not on what is left of it.

One row per word would shuffle several times the text.  Instead a task packs the
distinct run hashes of a slice of documents, each with the smallest document that
holds it, into one array per bucket of hashes.  A run found in a third of all
documents therefore counts once per slice, and what one slice repeats within
itself is settled there.  The buckets compare the slices and name the repeated
runs of each document; texts and findings meet in blocks of documents, where the
words under repeated runs go.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.words import mix, slices, windows, words_of

WINDOW_WORDS = 13
BUCKET_BYTES = 8 << 20
SLICE_BYTES = 8 << 20
BLOCK_BYTES = 4 << 20

KEPT = pa.schema({"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.string()})


def _settled(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by hash and document; third: where the hash has a smaller document before it."""
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    fresh = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    least = docs[fresh][np.cumsum(fresh) - 1] if len(hashes) else docs
    return hashes, docs, least < docs


def _by_block(hashes: np.ndarray, docs: np.ndarray, blocks: int) -> pa.RecordBatch:
    """Pack pairs of run hash and document into one row per block of documents."""
    block = docs % blocks
    order = np.argsort(block, kind="stable")
    hashes, docs, block = hashes[order], docs[order], block[order]
    cuts = np.flatnonzero(np.append(True, block[1:] != block[:-1])[: len(block)])
    ends = [*cuts[1:], len(block)]
    return pa.RecordBatch.from_arrays(
        [pa.array(block[cuts]), pa.array([docs[i:j].tobytes() for i, j in zip(cuts, ends)], pa.binary()),
         pa.array([hashes[i:j].tobytes() for i, j in zip(cuts, ends)], pa.binary())], ["block", "docs", "runs"])


def _run_hashes(batch: pa.RecordBatch, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The run hashes of a batch's texts and the document of each."""
    found, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part in slices(batch):
        words = words_of(part.column("text"))
        hashes, at = windows(words.hashes, words.first, n)
        found.append(hashes)
        docs.append(part.column("doc_id").to_numpy()[np.searchsorted(words.first, at, "right") - 1])
    return np.concatenate(found), np.concatenate(docs)


def packed_runs(documents: DataFrame, bits: int, n: int = WINDOW_WORDS) -> DataFrame:
    """(bucket, docs, runs) per slice of documents and bucket: distinct run hashes with their smallest document.

    A bucket holds the hashes that agree in their first `bits` bits.
    Rows with a null bucket hold what the slice settles by itself: runs of a
    document that a smaller document of the same slice has too.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                hashes, docs, later = _settled(*_run_hashes(part, n))
                rows = [(None, docs[later].tobytes(), hashes[later].tobytes())] if later.any() else []
                once = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
                hashes, docs = hashes[once], docs[once]
                bucket = (hashes >> np.uint64(1) >> np.uint64(63 - bits)).astype(np.int64)
                cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)])
                for a, b in zip(cuts, [*cuts[1:], len(bucket)]):
                    order = np.argsort(docs[a:b], kind="stable")  # neighbours with one document compress well
                    rows.append((bucket[a], docs[a:b][order].tobytes(), hashes[a:b][order].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary()),
                     pa.array([r[2] for r in rows], pa.binary())], ["bucket", "docs", "runs"])

    return documents.select("doc_id", "text").mapInArrow(pack, "bucket long, docs binary, runs binary")


def repeated_runs(packed: DataFrame, blocks: int) -> DataFrame:
    """(block, docs, runs): pairs of a document and a run that a document with a smaller id has too."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, []
        for batch in batches:
            for bucket, docs, runs in zip(*(batch.column(k).to_pylist() for k in range(3))):
                pair = np.frombuffer(runs, np.uint64), np.frombuffer(docs, np.int64)
                if bucket is None:
                    yield _by_block(*pair, blocks)
                    continue
                if bucket != last and held:  # sorted by bucket: the one before is complete
                    yield settle(held)
                    held = []
                last = bucket
                held.append(pair)
        if held:
            yield settle(held)

    def settle(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        hashes, docs, later = _settled(*map(np.concatenate, zip(*held)))
        return _by_block(hashes[later], docs[later], blocks)

    spread = packed.repartition("bucket", F.when(F.col("bucket").isNull(), F.xxhash64("docs")))
    return spread.sortWithinPartitions("bucket").mapInArrow(compare, "block long, docs binary, runs binary")


def _prime(least: int) -> int:
    """The first prime from `least` on: a prime number of blocks spreads ids of any stride evenly."""
    while least < 2 or any(least % k == 0 for k in range(2, math.isqrt(least) + 1)):
        least += 1
    return least


def without_repeats(documents: DataFrame, n: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept (the words left, joined by one space).

    `documents` needs a unique doc_id (long) and text; other columns are ignored.
    A null, empty or blank text has no words and keeps an empty text.  A document
    with fewer than n words loses nothing.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = (2 * size // BUCKET_BYTES).bit_length()
    blocks = _prime(size // BLOCK_BYTES)

    def drop(texts: pa.Table, repeated: pa.Table) -> pa.Table:
        docs = np.frombuffer(b"".join(repeated["docs"].to_pylist()), np.int64)
        runs = np.frombuffer(b"".join(repeated["runs"].to_pylist()), np.uint64)
        gone = np.sort(_pairs(runs, docs))
        parts = [_kept(part, gone, n) for batch in texts.to_batches() for part in slices(batch)]
        return pa.Table.from_batches(parts, KEPT)

    texts = documents.select("doc_id", "text", F.pmod("doc_id", F.lit(blocks)).alias("block"))
    repeated = repeated_runs(packed_runs(documents, bits, n), blocks)
    return (texts.groupBy("block").cogroup(repeated.groupBy("block"))
            .applyInArrow(drop, "doc_id long, n_words long, n_removed long, kept string"))


def _pairs(runs: np.ndarray, docs: np.ndarray) -> np.ndarray:
    return mix(runs ^ mix(docs.view(np.uint64)))


def _kept(part: pa.RecordBatch, gone: np.ndarray, n: int) -> pa.RecordBatch:
    """Drop the words under the runs in `gone`, sorted marks of a run and its document."""
    words = words_of(part.column("text"))
    hashes, at = windows(words.hashes, words.first, n)
    owner = np.searchsorted(words.first, at, "right") - 1
    marks = _pairs(hashes, part.column("doc_id").to_numpy()[owner])
    found = np.searchsorted(gone, marks)
    starts = at[np.append(gone, 0)[found] == marks] if len(gone) else at[:0]
    cover = np.zeros(len(words.hashes) + 1, np.int64)  # +1 where a removed run starts, -1 past its end
    cover[starts] += 1
    cover[starts + n] -= 1
    stays = np.cumsum(cover)[:-1] == 0
    data, texts = words.data.tobytes(), []
    for a, b in zip(words.first, words.first[1:]):
        own = stays[a:b]
        starts, ends = words.starts[a:b][own], words.ends[a:b][own]
        texts.append(b" ".join([data[i:j] for i, j in zip(starts.tolist(), ends.tolist())]))
    counts = np.diff(words.first)
    left = np.diff(np.append(0, np.cumsum(stays))[words.first])
    return pa.RecordBatch.from_arrays(
        [part.column("doc_id"), pa.array(counts), pa.array(counts - left), pa.array(texts, pa.binary()).cast(pa.string())],
        schema=KEPT)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Word counts and a SHA-256 of the words left, over all of `documents`."""
    kept = without_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
