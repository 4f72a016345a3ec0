"""Fingerprints of texts from spot signatures.

Common words like "the" or "is" run through prose, but hardly through menus,
lists and adverts.  Each common word is an anchor: with the next content words
after it, it makes a signature, and a text's signatures are its fingerprint.  Texts
are as alike as the Jaccard similarity of their fingerprints.

To find all similar texts, fingerprints are partitioned by their size, as sets
of very different sizes can't be similar; and within neighbouring partitions only
those meet that share one of their first signatures.

Words are runs of ASCII letters, digits and all characters beyond ASCII; A-Z count
as a-z.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.buckets import in_cells, linked, shared_buckets
from revcycle.llm.components import components
from revcycle.llm.near_texts import jaccard_at_least
from revcycle.llm.storage import stored
from revcycle.llm.words import PUNCTUATION, mix, slices, words_of

# Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be but by for from has have in is it not of on or that the this to was were will with "
    "als am auf aus bei das dem den der des die ein eine einen einer es für im ist mit nach nicht sich sie sind und von war zu zum "
    "au aux avec ce dans de des du elle en est et il la le les ne par pas pour que qui se son sur un une "
    "como con del el ella las lo los más no para por pero su una y"
).split()
CHAIN = 2
FARTHEST = 8
SIMILARITY = 0.8

_STEP = np.uint64(0xD1342543DE82EF97)


def signatures(texts: pa.Array, anchors: list[str] = ANCHORS, chain: int = CHAIN) -> list[np.ndarray]:
    """The sorted 32-bit signatures of each text.

    An anchor's signature holds the next `chain` words that are no anchors.  Where no
    common word stands among FARTHEST words, the last of them is an anchor too, so
    lists and other languages have signatures; and a text's first word makes one alone.
    """
    common = words_of(pa.array(anchors), True, PUNCTUATION).hashes
    words = words_of(texts, True, PUNCTUATION)
    count, ends = len(words.hashes), words.first[1:]
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    plain = ~np.isin(words.hashes, common)
    at = np.arange(count)
    last = np.maximum(np.maximum.accumulate(np.where(plain, -1, at)), words.first[:-1][owner] - 1) if count else at
    spots = np.flatnonzero(~plain | ((at - last) % FARTHEST == 0))
    content = np.flatnonzero(plain)
    following = np.cumsum(plain)[spots]  # of the content words, the first one after each spot
    whole = following + chain <= len(content)
    spots, following = spots[whole], following[whole]
    whole = content[following + chain - 1] < ends[owner[spots]]
    spots, following = spots[whole], following[whole]
    values = words.hashes[spots].copy()
    for k in range(chain):
        values = values * _STEP + words.hashes[content[following + k]]
    begun = np.flatnonzero(np.diff(words.first))
    values = mix(np.append(values, words.hashes[words.first[begun]])) >> np.uint64(32)
    owner = np.append(owner[spots], begun)
    both = np.unique(owner.astype(np.uint64) << np.uint64(32) | values)
    cuts = np.searchsorted(both >> np.uint64(32), np.arange(1, len(texts)))
    return np.split(both.astype(np.uint32), cuts)


def fingerprint(own: np.ndarray) -> str:
    """Signatures as text: eight hexadecimal digits each, in rising order."""
    return own.astype(">u4").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """The Jaccard similarity of two sorted sets, or 0 if it can't reach `least` by their sizes; 1 if both are empty."""
    few, many = sorted((len(a), len(b)))
    if not many:
        return 1.0
    if few < least * many:
        return 0.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (few + many - common)


def with_next(documents: DataFrame) -> DataFrame:
    """(doc_id, text, borrowed) sorted within partitions, so that each document is followed by the next by doc_id.

    Each partition holds one range of ids, and ends with a borrowed copy of the next
    range's first document; the last range borrows the first document of all.
    """
    spark = documents.sparkSession
    parts = max(documents.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranges = (documents.select("doc_id").repartitionByRange(parts, "doc_id").withColumn("part", F.spark_partition_id())
              .groupBy("part").agg(F.min("doc_id").alias("least")).collect())  # an id per partition
    firsts = np.sort(np.array([r.least for r in ranges], np.int64))

    @F.pandas_udf("array<int>")
    def homes(ids):
        """The range of an id, and the one before for its first id."""
        own = np.searchsorted(firsts, ids.to_numpy(), "right") - 1
        first = firsts[own] == ids.to_numpy()
        return type(ids)([[k, (k - 1) % len(firsts)] if lent else [k] for k, lent in zip(own.tolist(), first)])

    dealt = documents.select("doc_id", "text", F.posexplode(homes("doc_id")).alias("copy", "part"))
    return (dealt.repartitionById(max(1, len(firsts)), "part").withColumn("borrowed", F.col("copy") == 1)
            .sortWithinPartitions("borrowed", "doc_id").select("doc_id", "text", "borrowed"))


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Fingerprint each text, and compare it with the next text and with a mixture of both.

    One row per document: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next.  The edited text has its last half, rounded down, replaced by
    as many characters from the start of the next document by doc_id, or all it has; the
    last document is followed by the first.

    `documents` needs a unique doc_id (long) and text; other columns are ignored.  A null
    text counts as empty.  Texts without words have an empty fingerprint and are alike.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, borrowed, prints = [], [], [], []
        for batch in batches:
            for part in slices(batch):
                ids += part.column("doc_id").to_pylist()
                texts += [text or "" for text in part.column("text").to_pylist()]
                borrowed += part.column("borrowed").to_pylist()
                prints += signatures(part.column("text"))
                if len(ids) > 1:
                    yield pairs(ids, texts, borrowed, prints)
                ids, texts, borrowed, prints = ids[-1:], texts[-1:], borrowed[-1:], prints[-1:]

    def pairs(ids: list[int], texts: list[str], borrowed: list[bool], prints: list[np.ndarray]) -> pa.RecordBatch:
        own = [k for k in range(len(ids) - 1) if not borrowed[k]]
        edited = [texts[k][: len(texts[k]) - len(texts[k]) // 2] + texts[k + 1][: len(texts[k]) // 2] for k in own]
        changed = signatures(pa.array(edited, pa.large_string()))
        rows = [(ids[k], len(texts[k]), hashlib.sha256(text.encode()).hexdigest(), fingerprint(prints[k]), fingerprint(new),
                 likeness(prints[k], new), likeness(prints[k], prints[k + 1])) for k, text, new in zip(own, edited, changed)]
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 7, kinds)], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return with_next(documents).mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                                    "edited_fingerprint string, near_edited double, near_next double")


def size_class(size: int, similarity: float) -> int:
    """The partition of sets of this size; similar sets lie in the same or in neighbouring ones."""
    return math.floor(math.log(size) / -math.log(similarity) + 1e-9)


def similar_texts(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group texts whose fingerprints' Jaccard similarity reaches `similarity` (below 1): doc_id, n_links, group_id, kept.

    n_links counts the documents linked to it directly, group_id is the smallest doc_id
    reachable over links, and kept tells whether that is its own.  Every link is found.
    `documents` needs a unique doc_id (long) and text.  Texts without words link with nothing.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                prints = [own.astype(np.uint64) for own in signatures(part.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([own.tobytes() for own in prints], pa.binary()),
                     pa.array([first(own) for own in prints], pa.list_(pa.int64()))], ["id", "grams", "buckets"])

    def first(own: np.ndarray) -> np.ndarray:
        """Two similar sets share one of these signatures, in a partition that both are in."""
        if not len(own):
            return np.zeros(0, np.int64)
        lead = own[: len(own) - math.ceil(similarity * len(own) - 1e-9) + 1]
        home = size_class(len(own), similarity)
        return mix(np.concatenate([lead << np.uint64(16) | np.uint64(k) for k in (home, home + 1)])).view(np.int64)

    prints = stored(documents.select("doc_id", "text").mapInArrow(mark, "id long, grams binary, buckets array<long>"))
    classes = stored(prints.where("length(grams) > 0").groupBy("grams").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("buckets").alias("buckets")))
    items = classes.drop("buckets").join(shared_buckets(classes.select("id", "buckets")), "id")
    links = stored(linked(in_cells(items), jaccard_at_least(similarity)))
    groups = components(links.select("id", "low"))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = classes.select("id", "grams", "copies").join(groups, "id", "left").join(counts, "id", "left")
    found = found.select("grams", "copies", "links", F.coalesce("component", "id").alias("component"))
    group = F.coalesce("component", "doc_id")
    return prints.select(F.col("id").alias("doc_id"), "grams").join(found, "grams", "left").select(
        "doc_id", (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        group.alias("group_id"), (F.col("doc_id") == group).alias("kept"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all `documents` and of their edited texts."""
    return compare_with_next(spark.read.parquet(f"{root}/documents.parquet"))
