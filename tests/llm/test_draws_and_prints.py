"""Resampling, whitening and fingerprints against plain versions in Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from revcycle.llm.resampling import features, resample
from revcycle.llm.spot_signatures import ANCHORS, compare_with_next, likeness, signatures, similar_texts
from revcycle.llm.whitening import whiten
from tests.llm.rows import ODD_TEXTS, documents, prose

LOWER = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})


def runs(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_features_never_cross_texts(longest):
    texts = ["One two, THREE-four", "", None, "é漢字 x\x00y", "a", "b c"]
    found, owner, words = features(pa.array(texts), longest, 997)
    for k, text in enumerate(texts):
        assert Counter(found[owner == k].tolist()) == Counter(zlib.crc32(r.encode()) % 997 for r in runs(text, longest))
    assert words.tolist() == [len(runs(text, 1)) for text in texts]


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_equals_plain_version(spark, longest):
    texts = [*ODD_TEXTS, *(prose(k, 10 + k) for k in range(90)), prose(1, 40), prose(1, 40)]
    target = [prose(k, 50) for k in range(4)] + [None, ""]
    buckets = 500
    own = [[zlib.crc32(r.encode()) % buckets for r in runs(t, longest)] for t in texts]
    ours = Counter(b for found in own for b in found)
    wanted = Counter(zlib.crc32(r.encode()) % buckets for t in target for r in runs(t, longest))
    share = (sum(ours.values()) + buckets) / (sum(wanted.values()) + buckets)
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * share / (ours[b] + 1))) for b in range(buckets)]
    expected = {}
    for k, found in enumerate(own):
        draw = int(hashlib.sha256(f"2024:{k}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        expected[k] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))))
    able = sorted((k for k in expected if len(runs(texts[k], 1)) >= 20), key=lambda k: (-expected[k][2], k))
    rank = {k: n for n, k in enumerate(able[: len(able) * 30 // 100], 1)}
    benchmark = spark.createDataFrame(list(enumerate(target)), "item_id long, text string")
    rows = resample(documents(spark, texts), benchmark, percent=30, longest_run=longest, buckets=buckets).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score) for r in rows} == expected
    assert {r.doc_id: r.rank for r in rows if r.rank} == rank and len(rank) > 20


def test_resampling_of_empty_tables(spark):
    docs = documents(spark, [prose(k, 30) for k in range(10)])
    assert resample(docs.limit(0), docs).count() == 0
    assert resample(docs, docs.limit(0)).where("rank = 1").count() == 1


def vectors(spark, rows):
    return spark.createDataFrame([(k, v, "x", 1) for k, v in enumerate(rows)], "vec_id long, embedding array<double>, size string, slot int").repartition(3)


def test_whitening(spark):
    random_values = np.random.default_rng(3)
    values = random_values.standard_normal((300, 6)) @ random_values.standard_normal((6, 6)) + 5
    odd = [None, [], [1.0, None, 2.0, 3.0, 4.0, 5.0], [math.nan] * 6, [math.inf] * 6]
    table = whiten(vectors(spark, [*values.tolist(), *odd]), components=4).toPandas()
    assert len(table) == 300 * 4 and set(table.component) == {1, 2, 3, 4} and set(table.n) == {300}
    grid = np.floor(64 * values).astype(int)
    assert [int(d) for d in table[table.component == 1].sort_values("vec_id").deviation] == ((300 * grid - grid.sum(0)) ** 2).sum(1).tolist()
    variances, axes = np.linalg.eigh(np.cov(grid.T, bias=True))
    expected = (grid - grid.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    white = table.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(white), np.abs(expected)) and table.identity_error.max() < 1e-9
    assert np.allclose(table.groupby("component").explained.first(), variances[::-1][:4] / variances.sum())


def test_whitening_of_unusual_tables(spark):
    same = whiten(vectors(spark, [[1.0, 2.0]] * 3 + [[7.0]])).collect()  # no variance, and another length
    assert sorted((r.vec_id, r.component) for r in same) == [(k, c) for k in range(3) for c in (1, 2)] + [(3, 1)]
    assert {(r.whitened, r.explained, r.identity_error) for r in same} == {(None, 0.0, 0.0)}
    assert whiten(vectors(spark, [[1.0]]).limit(0)).count() == 0
    far = {r.vec_id: int(r.deviation) for r in whiten(vectors(spark, [[1e11], [0.0], [-3.0]])).collect()}
    grid = [64 * 10**11, 0, -192]
    assert far == {k: (3 * x - sum(grid)) ** 2 for k, x in enumerate(grid)}


def written(seed, words):
    """Made-up prose with common words in it."""
    pick = random.Random(seed)
    return " ".join(pick.choice(ANCHORS[:12]) if pick.random() < 0.3 else word for word in prose(seed, words).split())


def plain_signatures(text):
    """The words of each signature."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    found, last = {tuple(words[:1])} if words else set(), -1
    for k, word in enumerate(words):
        if word in ANCHORS:
            last = k
        if word in ANCHORS or (k - last) % 8 == 0:
            chain = [w for w in words[k + 1 :] if w not in ANCHORS][:2]
            if len(chain) == 2:
                found.add((word, *chain))
    return found


def test_fingerprints_equal_plain_version(spark):
    texts = [*ODD_TEXTS, "The.", "THE the", *(written(k, 5 * k) for k in range(25)), written(3, 15), "last"]
    rows = {r.doc_id: r for r in compare_with_next(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    texts = [text or "" for text in texts]
    prints = [plain_signatures(text) for text in texts]

    def alike(a, b):
        return len(a & b) / len(a | b) if a | b else 1.0

    for k, text in enumerate(texts):
        after = (k + 1) % len(texts)
        edited = text[: len(text) - len(text) // 2] + texts[after][: len(text) // 2]
        row = rows[k]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (len(row.fingerprint), len(row.edited_fingerprint)) == (8 * len(prints[k]), 8 * len(plain_signatures(edited)))
        assert math.isclose(row.near_edited, alike(prints[k], plain_signatures(edited)))
        assert math.isclose(row.near_next, alike(prints[k], prints[after]))
    one = compare_with_next(documents(spark, ["abcd efgh"])).collect()
    assert [r.near_next for r in one] == [1.0] and compare_with_next(documents(spark, ["x"]).limit(0)).count() == 0


def test_similar_texts_equal_brute_force(spark):
    pick = random.Random(4)
    texts = list(ODD_TEXTS)
    for seed in range(12):
        base = written(seed, 150).split()
        for edits in (0, 0, 1, 2, 4, 9, 20):
            words = list(base)
            for _ in range(edits):
                words[pick.randrange(len(words))] = prose(pick.random(), 1)
            texts.append(" ".join(words))
    prints = signatures(pa.array(texts))
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if len(prints[a]) and likeness(prints[a], prints[b], 0.8) >= 0.8]
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    rows = similar_texts(documents(spark, texts)).collect()
    assert {r.doc_id: r.group_id for r in rows} == dict(enumerate(group))
    assert {r.doc_id: r.n_links for r in rows} == {k: sum(k in pair for pair in links) for k in range(len(texts))}
