"""Finding benchmark items in training text: BM25 search with block-max WAND, then overlap.

The benchmark's items are the indexed collection and every passage of every
document is a query.  An item counts as found in a document when

1. a passage's BM25 score for the item reaches a share of the item's score for
   its own text, and
2. the document holds both of its halves, the question that opens it and the
   answer that closes it: most of a half's five-word shingles, or all of its words
   in order but for a few edits.  One edit breaks up to five shingles, which may be
   most of a short half.

The inverted index holds, per term, the items with their score contributions,
and the largest contribution within each block of items.  Summed over a passage's
terms these maxima bound every score in the block, so almost all blocks are
skipped without looking at an item; the others are searched with WAND pivots.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.words import Words, slices, windows, words_of

PASSAGE_WORDS = 64
PASSAGE_STEP = 32
PASSAGES_AT_ONCE = 256
SCORE_SHARE = 0.5
OVERLAP = 0.6
SHINGLE_WORDS = 5
WORDS_PER_EDIT = 10  # edits this far apart leave about OVERLAP of the shingles whole
BLOCK_ITEMS = 4
SHARD_ITEMS = 4000
K1, B = 1.2, 0.75

FOUND = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


class Index:
    """An inverted index over benchmark items, with block maxima and each item's halves.

    Terms are hashes of words with A-Z in lower case.
    """

    def __init__(self, ids: list[int], texts: list[str], idf: dict[int, float], mean_length: float):
        words = words_of(pa.array(texts, pa.string()), fold=True)
        self.ids = np.array(ids, np.int64)
        lengths = np.diff(words.first)
        owner = np.repeat(np.arange(len(ids)), lengths)
        pairs, counts = np.unique(np.stack([words.hashes, owner.astype(np.uint64)], axis=1), axis=0, return_counts=True)
        terms, items = pairs[:, 0], pairs[:, 1].astype(np.int64)
        weight = np.array([idf[t] for t in terms.view(np.int64).tolist()])
        part = weight * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[items] / mean_length))
        self.terms, first = np.unique(terms, return_index=True)
        self.bounds = np.append(first, len(terms))
        self.items, self.parts = items, part
        # No passage can hold more of a long item than its own length.
        reach = np.minimum(1, PASSAGE_WORDS / np.maximum(lengths, 1))
        self.least = SCORE_SHARE * reach * np.bincount(items, part, len(ids))
        blocks = -(-len(ids) // BLOCK_ITEMS)
        self.block_least = np.minimum.reduceat(self.least, np.arange(0, len(ids), BLOCK_ITEMS))
        term = np.repeat(np.arange(len(self.terms)), np.diff(self.bounds))
        order = np.lexsort((items // BLOCK_ITEMS, term))
        cell = term[order] * blocks + items[order] // BLOCK_ITEMS
        cells, at = np.unique(cell, return_index=True)
        # Block maxima as a sparse table: for each term, the blocks it occurs in.
        self.cell_block, self.cell_most = cells % blocks, np.maximum.reduceat(part[order], at)
        self.cell_bounds = np.searchsorted(cells, np.arange(len(self.terms) + 1) * blocks)
        self.blocks = blocks
        self.sizes = np.minimum(SHINGLE_WORDS, lengths).tolist()  # a shorter item is one shingle of its own length
        self.halves = [_halves(words, k, size) for k, size in enumerate(self.sizes)]

    def candidates(self, terms: np.ndarray, passage: np.ndarray, passages: int) -> Iterator[tuple[int, int]]:
        """Pairs of passage and block whose bound reaches the block's least threshold.

        `terms` are numbers of index terms, each once per passage, and `passage`, which rises, is where each
        stands.  A few passages at a time are summed, so that a long text takes no more memory than a short one.
        """
        for low in range(0, passages, PASSAGES_AT_ONCE):
            count = min(PASSAGES_AT_ONCE, passages - low)
            own = slice(*np.searchsorted(passage, [low, low + count]))
            sizes = np.diff(self.cell_bounds)[terms[own]]
            starts = np.repeat(self.cell_bounds[terms[own]] - np.cumsum(sizes) + sizes, sizes)
            cells = starts + np.arange(sizes.sum())
            key = np.repeat(passage[own] - low, sizes) * self.blocks + self.cell_block[cells]
            most = np.bincount(key, self.cell_most[cells], count * self.blocks)
            hit = np.flatnonzero(most.reshape(count, self.blocks) >= self.block_least[None, :] - 1e-9)
            yield from zip((low + hit // self.blocks).tolist(), (hit % self.blocks).tolist())

    def search(self, terms: np.ndarray, block: int) -> list[tuple[int, float]]:
        """The items of a block that reach their threshold for these terms, by WAND."""
        low, high = block * BLOCK_ITEMS, (block + 1) * BLOCK_ITEMS
        lists = []
        for term in terms.tolist():
            a, b = self.bounds[term], self.bounds[term + 1]
            a, b = a + np.searchsorted(self.items[a:b], [low, high])
            if a < b:
                lists.append([self.items[a:b].tolist(), self.parts[a:b].tolist(), self.parts[a:b].max(), 0])
        found, least = [], self.block_least[block] - 1e-9
        while lists:
            lists.sort(key=lambda x: x[0][x[3]])
            bound, pivot = 0.0, None
            for items, _, most, at in lists:
                bound += most
                if bound >= least:
                    pivot = items[at]
                    break
            if pivot is None:
                break
            score = 0.0
            for entry in lists:  # bring the lists up to the pivot, and past it once it is scored
                items, parts, _, at = entry
                while at < len(items) and items[at] < pivot:
                    at += 1
                if at < len(items) and items[at] == pivot:
                    score += parts[at]
                    at += 1
                entry[3] = at
            if score >= self.least[pivot] - 1e-9:
                found.append((pivot, score))
            lists = [x for x in lists if x[3] < len(x[0])]
        return found


class Half(NamedTuple):
    """Half of an item: its distinct shingles, and its words in order."""

    grams: np.ndarray
    words: np.ndarray

    def overlap(self, grams: np.ndarray, text: np.ndarray) -> float:
        """The share of the shingles that a text holds, or of the words if only few of them are edited."""
        share = float(np.isin(self.grams, grams).mean()) if len(self.grams) else 0.0
        size = len(self.words)
        allowed = max(1, size // WORDS_PER_EDIT) if size >= SHINGLE_WORDS else 0
        if share >= OVERLAP or np.count_nonzero(~np.isin(self.words, text)) > allowed:
            return share
        edits = fewest_edits(self.words, text)
        return max(share, 1 - edits / size) if edits <= allowed else share


def fewest_edits(words: np.ndarray, text: np.ndarray) -> int:
    """How many words to change, add or drop so that `words` stand in one run somewhere in the text."""
    at = np.arange(len(text) + 1)
    edits = np.zeros(len(text) + 1, np.int64)  # for the words so far, with the run ending at each place
    for word in words:
        longer = edits + 1
        longer[1:] = np.minimum(longer[1:], edits[:-1] + (text != word))
        edits = np.minimum.accumulate(longer - at) + at
    return int(edits.min())


def _halves(words: Words, k: int, size: int) -> tuple[Half, Half]:
    """An item's first and second half, in shingles of `size` words."""
    own = words.hashes[words.first[k] : words.first[k + 1]]
    grams, _ = windows(own, np.array([0, len(own)]), size)
    if len(grams) < 2:
        return Half(grams, own), Half(grams, own)
    middle = (len(grams) + 1) // 2
    return Half(np.unique(grams[:middle]), own[: middle + size - 1]), Half(np.unique(grams[middle:]), own[middle:])


def _passages(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping runs of words that cover each text: text, first word and end of each."""
    sizes = np.diff(words.first)
    counts = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - PASSAGE_WORDS) // PASSAGE_STEP)), 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = words.first[text] + nth * PASSAGE_STEP
    return text, starts, np.minimum(starts + PASSAGE_WORDS, words.first[text + 1])


def _found(part: pa.RecordBatch, index: Index) -> Iterator[tuple[int, int, float, float, float]]:
    """(document, item, score, question overlap, answer overlap) for a slice of documents."""
    words = words_of(part.column("text"), fold=True)
    place = np.searchsorted(index.terms, words.hashes)
    place[place == len(index.terms)] = 0
    known = np.flatnonzero(index.terms[place] == words.hashes)
    text, starts, ends = _passages(words)
    a, b = np.searchsorted(known, starts), np.searchsorted(known, ends)
    sizes = b - a
    at = np.repeat(a - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    key = np.unique(np.repeat(np.arange(len(text)), sizes) * len(index.terms) + place[known[at]])
    passage, terms = key // len(index.terms), key % len(index.terms)
    bounds = np.searchsorted(passage, np.arange(len(text) + 1))
    best: dict[tuple[int, int], float] = {}
    for p, block in index.candidates(terms, passage, len(text)):
        for item, score in index.search(terms[bounds[p] : bounds[p + 1]], block):
            pair = int(text[p]), item
            best[pair] = max(score, best.get(pair, 0.0))
    ids = part.column("doc_id").to_pylist()
    grams: dict[tuple[int, int], np.ndarray] = {}
    for (k, item), score in sorted(best.items()):
        own = words.hashes[words.first[k] : words.first[k + 1]]
        size = index.sizes[item]
        if (k, size) not in grams:
            grams[k, size] = windows(own, np.array([0, len(own)]), size)[0]
        question, answer = (half.overlap(grams[k, size], own) for half in index.halves[item])
        if min(question, answer) >= OVERLAP:
            yield ids[k], int(index.ids[item]), score, question, answer


def indexes(benchmark: DataFrame) -> Iterator[Index]:
    """The index of the benchmark, in shards of at most SHARD_ITEMS items.

    Term weights come from all items, so an item scores the same in any shard.
    """
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = words_of(batch.column("text"), fold=True)
            lists = pa.LargeListArray.from_arrays(pa.array(words.first), pa.array(words.hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists.cast(pa.list_(pa.int64()))], [*batch.schema.names, "terms"])

    items = benchmark.select(F.col("item_id").cast("long"), "text").where("trim(text) != ''").distinct()
    items = items.mapInArrow(terms, "item_id long, text string, terms array<long>").where("size(terms) > 0")
    total, mean = items.agg(F.count("*"), F.avg(F.size("terms"))).first()
    if not total:
        return
    shards = -(-total // (SHARD_ITEMS // 2))
    frequency = items.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").count()
    for shard in range(shards):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard)
        rows = own.select("item_id", "text").orderBy("item_id", "text").collect()
        if not rows:
            continue
        used = own.select(F.explode("terms").alias("term")).distinct()
        counts = frequency.join(used, "term", "left_semi").collect()
        idf = {t: float(np.log(1 + (total - n + 0.5) / (n + 0.5))) for t, n in counts}
        yield Index([r[0] for r in rows], [r[1] for r in rows], idf, mean)


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: one row per document and item, as FOUND lists.

    `documents` needs doc_id (long) and text, `benchmark` item_id (integer) and text;
    other columns are ignored.  Null, empty and blank texts on either side match
    nothing; items of fewer than five words must stand in a document unedited.  Items that share an id are all searched, and the best match is reported.
    The benchmark is read by the driver in shards of bounded size, one search each.
    """
    found = documents.sparkSession.createDataFrame([], FOUND)
    for index in indexes(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            schema = pa.schema({"doc_id": pa.int64(), "item_id": pa.int64(), "score": pa.float64(),
                                "question_overlap": pa.float64(), "answer_overlap": pa.float64()})
            for batch in batches:
                for part in slices(batch):
                    rows = list(_found(part, shared.value))
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

        found = found.union(documents.select("doc_id", "text").mapInArrow(search, FOUND))
    best = F.max(F.struct("score", "question_overlap", "answer_overlap")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Items of `benchmark` found in any of `documents`."""
    return contaminated(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
