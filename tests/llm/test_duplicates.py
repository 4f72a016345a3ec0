"""Near-duplicate texts and vectors, repeated passages and components against brute force."""

from __future__ import annotations

import math
import random
import re
from itertools import combinations

import numpy as np
import pytest

from revcycle.llm.buckets import in_cells, linked, shared_buckets
from revcycle.llm.components import components
from revcycle.llm.near_texts import _common, banding, near_duplicates
from revcycle.llm.near_vectors import code_size, decode, near_vectors
from revcycle.llm.repeats import without_repeats
from tests.llm.rows import ODD_TEXTS, documents, prose


def smallest_reachable(ids, links):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    pick = random.Random(1)
    texts = list(ODD_TEXTS)
    for seed in range(25):
        base = prose(seed, 120).split()
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 4, 8):
            words = list(base)
            for _ in range(edits):
                words[pick.randrange(len(words))] = prose(pick.random(), 1)
            texts.append("  ".join(words))
    sets = [shingle_set(t) for t in texts]
    # Pairs right at the threshold may be missed by the index, so none is built there.
    alike = {(a, b): len(sets[a] & sets[b]) / max(1, len(sets[a] | sets[b])) for a, b in combinations(range(len(texts)), 2)}
    links = [pair for pair, share in alike.items() if share >= 0.8]
    group = smallest_reachable(range(len(texts)), links)
    degree = {k: sum(k in pair for pair in links) for k in range(len(texts))}
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.group_id for r in rows} == group
    assert {r.doc_id: r.n_links for r in rows} == degree
    assert all(r.kept == (r.doc_id == r.group_id) for r in rows) and len(rows) == len(texts)


def test_banding_reaches_its_recall():
    for similarity in (0.5, 0.8, 0.95):
        bands, rows = banding(similarity)
        assert 1 - (1 - similarity**rows) ** bands >= 0.999


def test_large_buckets_are_compared_in_blocks(spark):
    """Every pair of one bucket is compared once however the bucket is cut."""
    members = spark.range(50).selectExpr("id", "array(7L, 7L, id % 2) as buckets")
    items = shared_buckets(members).selectExpr("id", "shared", "1L as copies")
    found = linked(in_cells(items, block_items=8), lambda rows: np.ones((len(rows), len(rows)), bool))
    links = dict(found.groupBy("id").sum("links").collect())
    assert links == {k: 49 for k in range(50)}
    assert {r.component for r in components(found.select("id", "low")).collect()} == {0}


def test_heavy_items_get_smaller_blocks(spark):
    members = spark.range(40).selectExpr("id", "if(id < 4, 20, 1) as weight", "array(7L) as buckets")
    items = shared_buckets(members).selectExpr("id", "shared", "1L as copies")
    assert {r.shared[0].size for r in items.collect()} == {116}
    assert in_cells(items, block_items=30).select("a", "b").distinct().count() == 10
    found = linked(in_cells(items, block_items=30), lambda rows: np.ones((len(rows), len(rows)), bool))
    assert dict(found.groupBy("id").sum("links").collect()) == {k: 39 for k in range(40)}


def test_intersections_are_the_same_over_any_number_of_ranges():
    random_ = np.random.default_rng(6)
    pool = random_.integers(0, 1 << 63, 400, np.uint64) * np.uint64(2)
    sets = [np.unique(random_.choice(pool, size)) for size in (1, 5, 80, 200, 300)] + [np.zeros(0, np.uint64)]
    expected = {(a, b): len(np.intersect1d(sets[a], sets[b])) for a, b in combinations(range(len(sets)), 2)}
    for at_once in (7, 100, 1 << 20):
        common = _common(sets, at_once)
        assert {pair: common[pair] for pair in expected} == expected


def test_components_of_chains_and_stars(spark):
    pick = random.Random(3)
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(200, 260)] + [(5, 5), (None, 1)]
    links += [(pick.randrange(300, 340), pick.randrange(300, 340)) for _ in range(25)]
    known = [p for p in links if None not in p and p[0] != p[1]]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == smallest_reachable({i for p in known for i in p}, known)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_passages_equal_brute_force(spark):
    shared = [prose(900 + k, 30) for k in range(4)]
    texts = list(ODD_TEXTS)
    for seed in range(40):
        texts.append(f"{prose(seed, 20)} {shared[seed % 4]}\n{prose(seed + 500, 25)} {shared[(seed + 1) % 3]}")
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first, expected = {}, {}
    for k, own in enumerate(words):
        for i in range(len(own) - 12):
            first.setdefault(tuple(own[i : i + 13]), k)
    for k, own in enumerate(words):
        gone = {j for i in range(len(own) - 12) if first[tuple(own[i : i + 13])] < k for j in range(i, i + 13)}
        expected[k] = (len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone))
    rows = without_repeats(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in rows} == expected
    assert sum(r.n_removed for r in rows) > 1000


def test_near_vectors_equal_brute_force(spark):
    random_ = np.random.default_rng(4)
    centres = random_.standard_normal((30, 24))
    vectors = [c / np.linalg.norm(c) + random_.standard_normal(24) * 0.03 for c in centres for _ in range(6)]
    vectors = [v.tolist() for v in vectors] + [vectors[0].tolist(), (vectors[1] * 1e200).tolist()]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [0.0] * 23, [1.0, 2.0], [2.0, 4.0]]
    rows = list(enumerate(vectors + odd))
    found = near_vectors(spark.createDataFrame([(k, v, 1) for k, v in rows], "vec_id long, embedding array<double>, id int")).collect()
    unit = np.array([np.array(v) / np.abs(v).max() for v in vectors])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = [(a, b) for a, b in combinations(range(len(vectors)), 2) if unit[a] @ unit[b] >= 0.9]
    links.append((len(rows) - 2, len(rows) - 1))
    reached = sum(r.n_links for r in found) / (2 * len(links))
    assert 0.9 <= reached <= 1
    group = smallest_reachable(range(len(rows)), links)
    assert np.mean([r.component_id == group[r.vec_id] for r in found]) > 0.95 and len(found) == len(rows)
    assert all(r.n_links == 0 for r in found if len(vectors) <= r.vec_id < len(rows) - 2)


@pytest.mark.parametrize("vectors", [1000, 10_000, 3_000_000, 30_000_000])
def test_pairs_at_the_threshold_share_a_filter(vectors):
    """The filters depend on the size of the table alone, so a few pairs tell the recall in a large one."""
    random_ = np.random.default_rng(6)
    one, other = random_.standard_normal((2, 1000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other = 0.9 * one + math.sqrt(1 - 0.9**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    found = [decode(side, code_size(vectors)) for side in (one, other)]
    assert np.mean([len(np.intersect1d(a, b)) > 0 for a, b in zip(*found)]) >= 0.94


@pytest.mark.parametrize("operator", [near_duplicates, without_repeats])
def test_empty_table(spark, operator):
    assert operator(documents(spark, ["x"]).limit(0)).count() == 0


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
