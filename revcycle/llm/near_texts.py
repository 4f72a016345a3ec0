"""Near-duplicate texts: a Jaccard join on word shingles by MinHash banding.

Two texts are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.8.  The join runs in these steps:

1. One pass over the texts hashes the shingles and takes band hashes of their
   MinHash signature.  Texts with equal shingle sets become one class, whose
   smallest id goes on alone.
2. Classes are shuffled on their band hashes; buckets with one member go.
3. Only classes with company fetch their full shingle sets, and are compared
   within their buckets (`revcycle.llm.buckets`).
4. The links' connected components are the groups of near duplicates.

Words are runs of characters other than ASCII white space, taken unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.buckets import in_cells, linked, shared_buckets
from revcycle.llm.components import components
from revcycle.llm.storage import stored
from revcycle.llm.words import mix, shingles, slices, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
ORDINARY_SHINGLES = 4000  # a longer text takes the place of several in a cell: 1,000 such sets are 32 MB
RECALL = 0.999
MAX_HASHES = 150


def banding(similarity: float, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows): the most selective bands that find a pair of this similarity with this chance.

    A band of r rows agrees with chance similarity**r.  More rows make fewer false
    candidates but need more bands; bands * rows stays within max_hashes if it can.
    """
    def bands(rows: int) -> int:
        return max(1, math.ceil(math.log(1 - recall) / math.log(1 - min(similarity**rows, 1 - 1e-12))))

    rows = 1
    while bands(rows + 1) * (rows + 1) <= max_hashes:
        rows += 1
    return bands(rows), rows


def signatures(documents: DataFrame, bands: int, rows: int, n: int = SHINGLE_WORDS) -> DataFrame:
    """(id, set_a, set_b, size, buckets) per text that has words: its shingle set's 128-bit mark and size, and its band hashes."""
    seeds = np.random.default_rng(4).integers(1, 1 << 63, (bands * rows, 2), np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, bounds = shingles(words_of(part.column("text")), n)
                has = np.flatnonzero(np.diff(bounds))
                if len(has):
                    yield _signed(part.column("doc_id").take(pa.array(has)), values, bounds[has], seeds, bands)

    return documents.select("doc_id", "text").mapInArrow(sign, "id long, set_a long, set_b long, size long, buckets array<long>")


def _signed(ids: pa.Array, values: np.ndarray, starts: np.ndarray, seeds: np.ndarray, bands: int) -> pa.RecordBatch:
    buckets = np.zeros((len(starts), bands), np.uint64)
    for k, (mask, factor) in enumerate(seeds):
        band, row = k % bands, k // bands
        least = np.minimum.reduceat((values ^ mask) * factor, starts)
        buckets[:, band] = mix(buckets[:, band] + least + np.uint64(band * 31 + row + 1))
    marks = []
    owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(values))))
    order = np.lexsort((values, owner))
    repeated = np.append(False, (values[order][1:] == values[order][:-1]) & (owner[order][1:] == owner[order][:-1]))
    once = np.ones(len(values), np.uint64)
    once[order[repeated]] = 0
    for salt in (3, 5):
        marks.append(np.add.reduceat(mix(values + np.uint64(salt)) * once, starts).view(np.int64))
    offsets = pa.array(np.arange(len(starts) + 1, dtype=np.int32) * bands)
    lists = pa.ListArray.from_arrays(offsets, pa.array(buckets.ravel().view(np.int64)))
    marks.append(np.add.reduceat(once, starts).view(np.int64))
    return pa.RecordBatch.from_arrays([ids, *map(pa.array, marks), lists], ["id", "set_a", "set_b", "size", "buckets"])


def shingle_sets(texts: DataFrame, n: int = SHINGLE_WORDS) -> DataFrame:
    """Replace `text` by `grams`: its distinct shingle hashes, sorted, as packed 64-bit integers."""
    names = [c for c in texts.columns if c != "text"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, bounds = shingles(words_of(part.column("text")), n)
                grams = [np.unique(values[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(grams, pa.binary())],
                                                 [*names, "grams"])

    schema = ", ".join(f"{c} {t}" for c, t in texts.select(names).dtypes)
    return texts.mapInArrow(pack, f"{schema}, grams binary")


def jaccard_at_least(similarity: float):
    """The exact test of `buckets.linked` for packed shingle sets."""
    def similar(rows: pa.Table) -> np.ndarray:
        sets = [np.frombuffer(g, np.uint64) for g in rows["grams"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        common = _common(sets)
        return common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-9

    return similar


def _common(sets: list[np.ndarray], at_once: int = 1 << 20) -> np.ndarray:
    """The size of every pair's intersection, summed over ranges of hashes that hold about `at_once` of them."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    ranges = max(1, -(-sum(map(len, sets)) // at_once))
    bounds = np.array([k * (1 << 64) // ranges for k in range(1, ranges)], np.uint64)
    cuts = [[0, *np.searchsorted(s, bounds).tolist(), len(s)] for s in sets]
    return sum(_common_in_range([s[cut[k]:cut[k + 1]] for s, cut in zip(sets, cuts)]) for k in range(ranges))


def _common_in_range(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """The size of every pair's intersection, from products of slices of the incidence matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    place = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        common += held @ held.T
    return common


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, n: int = SHINGLE_WORDS) -> DataFrame:
    """Group near-duplicate texts: one row per document with these columns.

    - doc_id; class_id: smallest doc_id with the same shingle set
    - group_id: smallest doc_id reachable over links, the document's own if it has none
    - n_links: other documents linked to it directly, copies included; kept: doc_id = group_id

    `documents` needs a unique doc_id (long) and text; other columns are ignored.
    Null, empty and blank texts link with nothing.  Banding finds a pair at the
    threshold with chance 0.999 and more similar pairs almost surely; no found
    link is below it.
    """
    bands, rows = banding(similarity)
    signed = stored(signatures(documents, bands, rows, n))
    classes = signed.groupBy("set_a", "set_b").agg(
        F.min("id").alias("class_id"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("buckets").alias("buckets"))
    classes = stored(classes)
    weight = F.ceil(F.col("size") / ORDINARY_SHINGLES).alias("weight")
    sharing = shared_buckets(classes.select(F.col("class_id").alias("id"), weight, "buckets"))
    sharing = sharing.join(classes.select(F.col("class_id").alias("id"), "copies"), "id")
    texts = documents.select(F.col("doc_id").alias("id"), "text").join(sharing, "id")
    links = stored(linked(in_cells(shingle_sets(texts, n)), jaccard_at_least(similarity)))
    groups = components(links.select("id", "low")).toDF("class_id", "group_id")
    counts = links.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "class_id")
    grouped = classes.drop("buckets", "size").join(groups, "class_id", "left").join(counts, "class_id", "left")
    found = signed.select("id", "set_a", "set_b").join(grouped, ["set_a", "set_b"])
    found = found.select(F.col("id").alias("doc_id"), "class_id", "group_id", "copies", "links")
    group = F.coalesce("group_id", "class_id", "doc_id")
    return documents.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), group.alias("group_id"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        (F.col("doc_id") == group).alias("kept"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate texts over all of `documents`."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
