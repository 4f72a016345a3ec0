"""Words of a batch of texts as 64-bit hashes, computed on the Arrow buffers.

A word is a maximal run of bytes other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return); a null text has no words.
Everything here works on whole arrays, so a batch costs a few passes of numpy
over its bytes and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\v\f\r"
# All of ASCII but letters and digits.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())
SLICE_BYTES = 1 << 19

# Bases of the byte-level and word-level rolling hashes; 3 modulo 4 keeps
# reordered texts apart under arithmetic modulo 2**64.
_BYTE_BASE = 0x9E3779B97F4A7C17
_WORD_BASE = 0xD1342543DE82EF97


class Words(NamedTuple):
    """hashes: one per word; starts, ends: its bytes in `data`; first: the index
    of each text's first word, closed by the number of words."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about `limit` bytes of text; a longer text is a run of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and where each text starts, closed by the total."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i below size."""
    inverse = pow(base, -1, 1 << 64)
    out = []
    for factor in (base, inverse):
        powers = np.full(size, factor, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


@lru_cache(maxsize=4)
def _letters(fold: bool, breaks: bytes) -> np.ndarray:
    """A random 64-bit value per byte, 0 for `breaks`; `fold` gives A-Z the values of a-z."""
    table = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    table[list(breaks)] = 0
    if fold:
        table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    return table


def words_of(texts: pa.Array, fold: bool = False, breaks: bytes = SPACES) -> Words:
    """Find and hash the words of each text, which `breaks` part; `fold` ignores the case of A-Z."""
    data, bounds = text_bytes(texts)
    codes = _letters(fold, breaks)[data]
    inside = codes != 0
    fresh = np.ones(len(data) + 1, bool)  # a byte before which no word can go on
    fresh[1:] = ~np.append(inside, False)[:-1]
    fresh[bounds] = True
    starts = np.flatnonzero(inside & fresh[:-1])
    closing = np.ones(len(data), bool)
    closing[:-1] = ~inside[1:]
    closing[bounds[1:][bounds[1:] > 0] - 1] = True
    ends = np.flatnonzero(inside & closing) + 1
    if len(starts):
        size = 1 << max(19, int(len(data) - 1).bit_length())
        powers, inverses = _powers(_BYTE_BASE, size)
        codes *= powers[: len(codes)]
        hashes = mix(np.add.reduceat(codes, starts) * inverses[starts])
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(data, hashes, starts, ends, np.searchsorted(starts, bounds))


def windows(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of n consecutive words of one text.

    Returns the hashes and the index of each run's first word.  The value is the
    polynomial of the word hashes, so equal runs get equal values anywhere.
    """
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rolled = hashes[:count].copy()
    for k in range(1, n):
        rolled *= np.uint64(_WORD_BASE)
        rolled += hashes[k : k + count]
    last = np.repeat(first[1:], np.diff(first))[:count]
    at = np.flatnonzero(np.arange(count) + n <= last)
    return mix(rolled[at]), at


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's n-word shingles, and where each text's begin, closed by the total.

    A text of 1 to n-1 words has one shingle, all its words; an empty one has none.
    """
    values, at = windows(words.hashes, words.first, n)
    owner = np.searchsorted(words.first, at, "right") - 1
    sizes = np.diff(words.first)
    short = np.flatnonzero((sizes > 0) & (sizes < n))
    if len(short):
        extra = np.zeros(len(short), np.uint64)
        for k in range(n - 1):
            has = sizes[short] > k
            extra[has] = extra[has] * np.uint64(_WORD_BASE) + words.hashes[words.first[short[has]] + k]
        owner = np.append(owner, short)
        order = np.argsort(owner, kind="stable")
        owner, values = owner[order], np.append(values, mix(extra + sizes[short].astype(np.uint64)))[order]
    return values, np.searchsorted(owner, np.arange(len(sizes) + 1))
