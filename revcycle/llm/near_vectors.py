"""Near-duplicate vectors by spherical-cap filters from a random product code.

A filter is a direction, and a vector falls into every filter whose cap holds it.
The directions are a product code: the rotated space is cut into three parts,
each with its own codebook of unit vectors, and every triple of codewords is a
direction.  The filters near a vector are found by list decoding: the parts'
scores are sorted, and only prefixes that can still reach the cap's height are
joined.  Vectors that share a filter are then compared by their exact cosine.

The codebooks grow with the cube root of the number of vectors.  The caps' height
follows from them, so that two vectors right at the cosine to find share about as
many filters at every size.  For that a vector falls into slowly more filters as the
table grows: in 64 dimensions about 50 for 10,000 vectors, and 140 for 30 million.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.buckets import in_cells, linked, shared_buckets
from revcycle.llm.components import components
from revcycle.llm.storage import stored
from revcycle.llm.words import mix

COSINE = 0.9
PARTS = 3
SHARED_FILTERS = 9
MOST_FILTERS = 200


def code_size(vectors: int) -> int:
    """Codewords per part for this many vectors."""
    return max(16, math.ceil(4 * vectors ** (1 / PARTS)))


def _in_both(heights: np.ndarray, dimensions: int, angle: float) -> np.ndarray:
    """The share of all directions whose caps of these heights hold both of two vectors at this angle."""
    steps = 1000
    turn = angle / 2 + (np.arange(steps) + 0.5) / steps * (math.pi - angle) / 2  # in the vectors' plane, from the farther one
    reach = np.minimum(1, heights[:, None] / np.cos(turn))  # the least length of a direction's shadow on that plane
    return ((1 - reach**2) ** (max(dimensions - 2, 1) / 2)).mean(axis=1) * (math.pi - angle) / (2 * math.pi)


@lru_cache(maxsize=8)
def caps(words: int, dimensions: int, cosine: float) -> tuple[int, float, int]:
    """Codewords per part, the caps' height, and the fewest filters that a vector should have.

    At that height two vectors at `cosine` share SHARED_FILTERS filters on average.  The
    fewest are two thirds of what one vector has on average: directions are not spread
    evenly, and where they are rare near vectors would share too few.  In few dimensions
    a vector would have very many filters, so there the codebooks are smaller than `words`.
    """
    heights = np.linspace(0, 1, 2001)[1:]
    both = _in_both(heights, dimensions, math.acos(max(-1.0, min(1.0, cosine))))
    one = _in_both(heights, dimensions, 0.0)
    while True:
        filters = words ** min(PARTS, dimensions)
        at = max(0, np.count_nonzero(filters * both >= min(SHARED_FILTERS, filters / 8)) - 1)
        if filters * one[at] <= MOST_FILTERS or words <= 16:
            return words, float(heights[at]), math.ceil(filters * one[at] * 2 / 3)
        words = max(16, words * 9 // 10)


@lru_cache(maxsize=8)
def _code(dimensions: int, words: int) -> tuple[np.ndarray, list[tuple[slice, np.ndarray]]]:
    """A random rotation, and each part's coordinates with its codebook."""
    random = np.random.default_rng([8, dimensions, words])
    rotation, _ = np.linalg.qr(random.standard_normal((dimensions, dimensions)))
    cuts = np.linspace(0, dimensions, min(PARTS, dimensions) + 1).astype(int)
    parts = []
    for a, b in zip(cuts, cuts[1:]):
        book = random.standard_normal((words, b - a))
        parts.append((slice(a, b), book / np.linalg.norm(book, axis=1, keepdims=True)))
    return rotation, parts


def decode(vectors: np.ndarray, words: int, cosine: float = COSINE) -> list[np.ndarray]:
    """For each unit vector, the numbers of all filters whose cap holds it, at least as many as `caps` says."""
    words, height, fewest = caps(words, vectors.shape[1], cosine)
    rotation, parts = _code(vectors.shape[1], words)
    turned = vectors @ rotation
    scores = [turned[:, at] @ book.T for at, book in parts]
    need = height * math.sqrt(len(parts))
    best = np.array([s.max(axis=1) for s in scores])
    rest = best[::-1].cumsum(axis=0)[::-1]  # the most that this part and those after it can add
    found = []
    for k in range(len(vectors)):
        height, numbers = need, np.zeros(0, np.int64)
        while len(numbers) < fewest:  # a vector far from all directions takes lower caps
            numbers = _above(height, [score[k] for score in scores], rest[:, k], words)
            height -= 0.04 * need
        found.append(numbers)
    return found


def _above(height: float, scores: list[np.ndarray], rest: np.ndarray, words: int) -> np.ndarray:
    """The filters whose parts' scores add up to at least `height`."""
    sums, numbers = np.zeros(1), np.zeros(1, np.int64)
    for score, after in zip(scores, [*rest[1:], 0.0]):
        joined = sums[:, None] + score[None, :]
        a, b = np.nonzero(joined >= height - after)
        sums, numbers = joined[a, b], numbers[a] * words + b
    return numbers


def _units(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and unit vectors, for each length of vector in the batch."""
    vectors = batch.column("embedding")
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        values = flat[starts[rows][:, None] + np.arange(size)]
        values = values / np.abs(values).max(axis=1, keepdims=True)  # no overflow in the squares
        yield rows, values / np.linalg.norm(values, axis=1, keepdims=True)


def in_filters(vectors: DataFrame, words: int, cosine: float) -> DataFrame:
    """(id, copies, embedding) with `buckets`, the filters that hold each vector."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            buckets: list[np.ndarray] = [np.zeros(0, np.int64)] * batch.num_rows
            for rows, units in _units(batch):
                for row, numbers in zip(rows, decode(units, words, cosine)):
                    buckets[row] = mix(numbers.astype(np.uint64) * np.uint64(4099) + np.uint64(units.shape[1])).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(buckets, pa.list_(pa.int64()))],
                                             [*batch.schema.names, "buckets"])

    return vectors.mapInArrow(fill, "id long, copies long, embedding array<double>, buckets array<long>")


def cosine_at_least(cosine: float):
    """The exact test of `buckets.linked` for vectors of one length."""
    def similar(rows: pa.Table) -> np.ndarray:
        (_, units), = _units(rows.combine_chunks().to_batches()[0])
        return units @ units.T >= cosine

    return similar


def near_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors of equal length by their cosine: one row per vector with these columns.

    vec_id; n_links: other vectors linked to it directly; component_id: smallest
    vec_id reachable over links, its own if it has none; kept: vec_id = component_id.

    `embeddings` needs a unique vec_id (long) and embedding (array of numbers); other
    columns are ignored.  Vectors that are null, empty or zero, or hold a null, NaN
    or infinite component, link with nothing.  Equal vectors are compared once.
    """
    values = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = (F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
              & F.exists("embedding", lambda x: x != 0))
    marked = values.withColumn("mark", F.when(usable, F.struct(F.xxhash64("embedding"), F.md5(F.array_join("embedding", ",")))))
    classes = stored(marked.where("mark is not null").groupBy("mark").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")))
    words = code_size(classes.count())
    filled = stored(in_filters(classes.select("id", "copies", "embedding"), words, cosine))
    items = filled.drop("buckets").join(shared_buckets(filled.select("id", "buckets")), "id")
    links = stored(linked(in_cells(items), cosine_at_least(cosine)))
    groups = components(links.select("id", "low"))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = (classes.drop("embedding").join(groups, "id", "left").join(counts, "id", "left")
             .withColumn("component", F.coalesce("component", "id")).drop("id"))
    component = F.coalesce("component", "vec_id")
    return marked.select("vec_id", "mark").join(found, "mark", "left").select(
        "vec_id", (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and components over all of `embeddings`."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
