"""Byte-level BPE encoding and decoding by replaying the merges over a vocabulary.

A text is cut into pieces by a split pattern, and all distinct new pieces of a
slice of texts are encoded together.  An index maps mergeable pairs, by rank, to
the positions where they stand; merges are applied in rank order over all pieces
together, and each one updates only the two neighbours it touches.  The ids of a
text are then the ids of its pieces in a row.

The vocabulary is a `.tiktoken` rank file: one base64 token and its rank per
line.  Any two neighbours whose bytes together are a token can merge, the lowest
rank first and the leftmost of equal ranks first.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from revcycle.llm.words import slices

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# The split pattern published with the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

split = regex.compile(PATTERN).findall
_loose_space = regex.compile(r" (?!\S)").search

CACHED_BYTES = 24_000_000
ENTRY_BYTES = 180  # what a short chunk and its ids take beyond their own length
SLICE_BYTES = 1 << 20
BANDS = 24
LONG_PIECE = 64

ENCODED = "doc_id long, ids binary, decoded string"


def read_ranks(lines: bytes) -> list[bytes]:
    """The tokens of a rank file, by rank."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines.splitlines() if line)}
    return [ranks[i] for i in range(len(ranks))]


class Merges:
    """The merges of a vocabulary, and the encoding of pieces by them."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.rank = {token: rank for rank, token in enumerate(tokens)}
        # Two values that are no token: between pieces, and where a token was merged into its left one.
        self.gap, self.gone = len(tokens), len(tokens) + 1
        self.none = len(tokens)  # the rank of a pair that can't merge
        self.stride = len(tokens) + 2
        pairs = {}  # left * stride + right -> the token they merge into
        for token, merged in self.rank.items():
            for cut in range(1, len(token)):
                left, right = self.rank.get(token[:cut]), self.rank.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.stride + right] = merged
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[pair] for pair in self.pairs.tolist()], np.int64)
        self.byte = np.array([*(self.rank[bytes([b])] for b in range(256)), self.gap])

    def encode(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """The ids of each piece, packed as little-endian unsigned 32-bit integers."""
        ids = {piece: self.rank[piece].to_bytes(4, "little") for piece in pieces if piece in self.rank}
        pieces = [piece for piece in pieces if piece and piece not in ids]
        # A pass makes one merge in each piece, so a long piece would need many of them.
        ids.update((piece, self._replay_one(piece)) for piece in pieces if len(piece) > LONG_PIECE)
        pieces = [piece for piece in pieces if len(piece) <= LONG_PIECE]
        if not pieces:
            return ids
        ends = np.cumsum([len(piece) + 1 for piece in pieces])
        row = np.full(ends[-1] + 1, 256)  # all pieces in one row with gaps around them
        row[np.delete(np.arange(ends[-1]), np.append(0, ends[:-1]))] = np.frombuffer(b"".join(pieces), np.uint8)
        merged = self._replay(self.byte[row])
        merged = merged[merged != self.gone]
        gaps = np.flatnonzero(merged == self.gap).tolist()
        packed = merged.astype("<u4").tobytes()
        ids.update(zip(pieces, [packed[4 * a + 4 : 4 * b] for a, b in zip(gaps, gaps[1:])]))
        return ids

    def _merges_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """What each pair of tokens merges into, or `none`."""
        pairs = left * self.stride + right
        place = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[place] == pairs, self.merged[place], self.none)

    def _replay(self, ids: np.ndarray) -> np.ndarray:
        """Merge a row of pieces; `gone` stands where a token went into its left one.

        The index keeps the positions of each pair under a band of neighbouring ranks.
        Bands are replayed in order.  Pieces don't touch each other, so a pass over a
        band makes the next merge of every piece that has one there.
        """
        piece = np.cumsum(ids == self.gap)
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        best = np.append(self._merges_of(ids[:-1], ids[1:]), self.none)  # the merge of each position with the next one
        index: list[list[np.ndarray]] = [[] for _ in range(BANDS + 1)]
        width = -(-self.none // BANDS)

        def enter(places: np.ndarray, least: int) -> None:
            """Put positions into the index; a merge that comes before the present band goes first in it."""
            band = np.maximum(best[places] // width, least)
            order = np.argsort(band.astype(np.uint8), kind="stable")
            cuts = np.searchsorted(band[order], np.arange(least, BANDS + 1))
            places = places[order]
            for k, (a, b) in enumerate(zip(cuts.tolist(), cuts[1:].tolist()), least):
                if a < b:
                    index[k].append(places[a:b])

        enter(np.flatnonzero(best < self.none), 0)
        for band in range(BANDS):
            while index[band]:
                places = np.sort(np.concatenate(index[band]))
                index[band] = []
                places = places[best[places] < min((band + 1) * width, self.none)]  # others were merged away
                if not len(places):
                    break
                # The lowest rank of each piece, the leftmost of equal ones.
                owner = piece[places]
                first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
                at = np.minimum.reduceat(best[places] << 40 | places, first) & ((1 << 40) - 1)
                right = after[at]
                left, following = before[at], after[right]
                ids[at], ids[right], best[right] = best[at], self.gone, self.none
                after[at], before[following] = following, at
                best[left] = self._merges_of(ids[left], ids[at])
                best[at] = self._merges_of(ids[at], ids[following])
                if len(first) < len(places):
                    index[band].append(places)
                touched = np.concatenate([left, at])
                enter(touched[best[touched] < self.none], band)
        return ids

    def _replay_one(self, piece: bytes) -> bytes:
        """The packed ids of one long piece, merge by merge from a queue of ranks and positions."""
        tokens: list[bytes | None] = [piece[k : k + 1] for k in range(len(piece))]
        after, before = list(range(1, len(piece) + 1)), list(range(-1, len(piece) - 1))
        queue = [(self.rank[piece[k : k + 2]], k, piece[k : k + 2]) for k in range(len(piece) - 1) if piece[k : k + 2] in self.rank]
        heapq.heapify(queue)
        while queue:
            _, at, merged = heapq.heappop(queue)
            right = after[at]
            if tokens[at] is None or right == len(piece) or tokens[at] + tokens[right] != merged:
                continue  # another merge took one of the two
            tokens[at], tokens[right] = merged, None
            after[at] = following = after[right]
            if following < len(piece):
                before[following] = at
            for a, b in ((before[at], at), (at, following)):
                if a >= 0 and b < len(piece) and (both := tokens[a] + tokens[b]) in self.rank:
                    heapq.heappush(queue, (self.rank[both], a, both))
        return np.array([self.rank[t] for t in tokens if t is not None], "<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def chunks(text: str) -> list[str]:
    """Cut a text where pieces end anyway, into strings that repeat often and have the same pieces alone.

    A piece always starts at a space before a visible character.  A text with
    other spaces is cut into its pieces.
    """
    if _loose_space(text):
        return split(text)
    first, *words = text.split(" ")
    return [first, *[" " + word for word in words]]


def encode_texts(documents: DataFrame, ranks_path: str) -> DataFrame:
    """One row per document: doc_id, ids (packed little-endian unsigned 32-bit integers), decoded.

    `documents` needs doc_id (long) and text; other columns are ignored.  A null or
    empty text has no ids.  `ranks_path` is a file on the driver's machine, which
    Spark hands to every executor.  Special tokens are ordinary text.
    """
    documents.sparkSession.sparkContext.addFile(ranks_path)
    name = os.path.basename(ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(SparkFiles.get(name), "rb") as lines:
            merges = Merges(read_ranks(lines.read()))
        known: dict[str, bytes] = {}
        held = 0
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                texts = [chunks(text or "") for text in part.column("text").to_pylist()]
                if held > CACHED_BYTES:
                    known, held = {}, 0
                new = {chunk: split(chunk) for chunk in set().union(*texts).difference(known)}
                pieces = {piece: piece.encode() for piece in set().union(*new.values()).difference(known)}
                encoded = merges.encode(list(pieces.values()))
                held += 3 * sum(map(len, new)) + ENTRY_BYTES * (len(new) + len(pieces))
                known.update({piece: encoded[own] for piece, own in pieces.items()})
                known.update({chunk: b"".join([known[piece] for piece in own]) for chunk, own in new.items()})
                ids = [b"".join(map(known.__getitem__, own)) for own in texts]
                decoded = pa.array(map(merges.decode, ids), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary()), decoded],
                                                 ["doc_id", "ids", "decoded"])

    return documents.select("doc_id", "text").mapInArrow(encode, ENCODED)


def encoded_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text, over all of `documents`.

    `tokenizers` is the folder of the rank file, by default the one TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    encoded = encode_texts(spark.read.parquet(f"{root}/documents.parquet"), path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, decoded = batch.column("ids").to_pylist(), batch.column("decoded").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()),
                 pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()),
                 pa.array([hashlib.sha256(t.encode()).hexdigest() for t in decoded], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
