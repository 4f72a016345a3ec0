"""Encoding, contamination, main text, personal data, likelihood and the learned scores."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken

from revcycle.llm.byte_bpe import PATTERN, RANKS_FILE, Merges, chunks, encode_texts, read_ranks, split
from revcycle.llm.contamination import contaminated
from revcycle.llm.likelihood import VOCABULARY_FILE, likelihood
from revcycle.llm.main_text import extract_text, main_text, minimum_cut
from revcycle.llm.private_data import pattern_spans, private_spans, without_private_data
from revcycle.llm.quality import quality
from revcycle.llm.toxicity import Lexicon, toxicity
from tests.llm.rows import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def junk(seed: int) -> str:
    pick = random.Random(seed)
    return "".join(pick.choices("aab  bc'sé\n\t漢1🙂　,", k=pick.randrange(60)))


def test_encoding_equals_tiktoken(spark, tokenizers):
    path = os.path.join(tokenizers, RANKS_FILE)
    with open(path, "rb") as lines:
        tokens = read_ranks(lines.read())
    public = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks={t: k for k, t in enumerate(tokens)}, special_tokens={})
    texts = [*ODD_TEXTS, "<|endoftext|>", *(prose(k, 30) for k in range(20)), *("a" * k for k in range(40)), *map(junk, range(300))]
    rows = encode_texts(documents(spark, texts), path).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == {k: public.encode_ordinary(t or "") for k, t in enumerate(texts)}
    assert {r.doc_id: r.decoded for r in rows} == {k: t or "" for k, t in enumerate(texts)}


def test_chunks_keep_the_pieces():
    for text in map(junk, range(3000)):
        assert [piece for chunk in chunks(text) for piece in split(chunk)] == split(text)


def test_a_better_merge_goes_first():
    """Merging "c" and "d" makes a pair that ranks before what still waits."""
    tokens = [bytes([b]) for b in range(256)] + [b"bcd", b"cd", b"ab"]
    merges = Merges(tokens)
    assert np.frombuffer(merges.encode([b"abcdcd"])[b"abcdcd"], "<u4").tolist() == [97, 256, 257]


def test_long_pieces_merge_like_short_ones(tokenizers):
    with open(os.path.join(tokenizers, RANKS_FILE), "rb") as lines:
        merges = Merges(read_ranks(lines.read()))
    pick = random.Random(5)
    pieces = {bytes(pick.choices(b"aehtn ", k=k)) for k in range(2, 60) for _ in range(20)} | {b"a" * k for k in range(1, 60)}
    ids = merges.encode(list(pieces))
    assert all(ids[piece] == merges._replay_one(piece) for piece in pieces if piece not in merges.rank)
    assert merges.decode(merges.encode([b"ha" * 5000])[b"ha" * 5000]) == b"ha" * 5000


def test_contamination(spark):
    items = [prose(1000 + k, 25 + k) for k in range(40)] + [None, "", "  "]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [*ODD_TEXTS, *(prose(k, 400) for k in range(20))]
    planted = {}
    for k in range(20):  # whole items, in other case, and a half of one that does not count
        planted[len(texts)] = k
        texts.append(f"{prose(50 + k, 60)} {items[k].upper() if k % 2 else items[k]} {prose(90 + k, 200)}")
    texts.append(f"{prose(7, 50)} {' '.join(items[30].split()[:27])} {prose(8, 50)}")
    found = contaminated(documents(spark, texts), benchmark).collect()
    assert {r.doc_id: r.item_id for r in found} == planted and len(found) == len(planted)
    assert contaminated(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_one_edit_does_not_hide_a_short_item(spark):
    items = [prose(2000 + k, 14 + k) for k in range(15)]
    texts = []
    for k, item in enumerate(items):  # a word changed, added or dropped in the middle of each half
        words = item.split()
        for at in (3 * len(words) // 4, len(words) // 4):
            words[at : at + (k % 3 > 0)] = [["extra"], ["changed"], []][k % 3]
        texts.append(f"{prose(k, 60)} {' '.join(words)} {prose(90 + k, 80)}")
    found = contaminated(documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k in range(len(items))}


def test_items_of_few_words(spark):
    items = [prose(3000 + k, k + 1) for k in range(6)]
    texts = [*(f"{prose(k, 70)} {item} {prose(90 + k, 80)}" for k, item in enumerate(items)), *items]
    texts.append(" x ".join(" ".join(items[1:4]).split()))  # their words, but never in a row
    found = contaminated(documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    held = {(d, k) for d, text in enumerate(texts) for k, item in enumerate(items) if f" {item} " in f" {text} "}
    assert {(r.doc_id, r.item_id) for r in found} == held and len(held) >= 12


PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><a href=/>Home</a> <a href=/x>News</a></nav>
<div class="cookie-notice">We use cookies to make this page better for you and our many partners.</div>
<article><h1>Fish &amp; chips</h1><p>The first <b>para</b>graph of the\n   article says rather a lot about fish.<br>And chips.
<p>Short.<p>The last one says even more about chips than the first one did about fish.
<div id="comments"><p>First! I like this article very much and would read it again any time.</p></div></article>
<aside><p>Read also these other long and interesting articles about our favourite food.</p></aside><footer>&copy; 2024</footer>"""


def test_main_text(spark):
    text = ("Fish & chips The first paragraph of the article says rather a lot about fish. And chips. Short. "
            "The last one says even more about chips than the first one did about fish.")
    assert main_text(PAGE) == text
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<p"), (5, "<nav>x</nav>")], "page_id long, html string")
    assert [r.text for r in extract_text(pages).orderBy("page_id").collect()] == [text, "", "", "", ""]


SENTENCE = "The first paragraph of the article says rather a lot about fish and chips, and more about peas."


@pytest.mark.parametrize("before", [
    '<body class="home has-sidebar">', '<div class="content with-sidebar">', '<div class="page-with-sidebar">', "<![foo[x]]>",
    '<main class="page search-ready">', '<form id="search"><main>', "<!doctype html><!foo><![endif]-->"])
def test_wrappers_and_broken_markup_keep_the_text(before):
    assert main_text(f"{before}<p>{SENTENCE}</p>") == SENTENCE


def test_short_paragraphs_and_neighbours():
    assert main_text("<div><p>Two words.</p><p>Three more words.</p></div>") == "Two words. Three more words."
    assert main_text(f"<p>{SENTENCE}</p><![ x") == SENTENCE
    assert main_text(f'<div class="siteComments"><p>{SENTENCE}</p></div>') == ""
    # Alone, a short line without a paragraph of its own is dropped; within an article's text the cut keeps it.
    assert main_text("<div><div>Short line</div></div>") == ""
    long = f"{SENTENCE} {SENTENCE}"
    assert main_text(f"<div><div>{long}</div><div>Short line</div><div>{long}</div></div>") == f"{long} Short line {long}"


def test_pages_of_very_many_blocks():
    assert main_text(f"<p>{SENTENCE} {SENTENCE}</p><nav>x</nav>" * 30_000) == " ".join([SENTENCE] * 60_000)


def test_minimum_cut_is_the_cheapest_labelling():
    pick = random.Random(2)
    for _ in range(100):
        n = pick.randrange(1, 9)
        odds, edges = [pick.uniform(-3, 3) for _ in range(n)], [pick.uniform(0, 2) for _ in range(n - 1)]

        def cost(labels):
            return (sum(abs(o) for o, own in zip(odds, labels) if (o > 0) != own)
                    + sum(e for e, a, b in zip(edges, labels, labels[1:]) if a != b))

        best = min(cost([bool(mask >> k & 1) for k in range(n)]) for mask in range(1 << n))
        assert math.isclose(cost(minimum_cut(odds, edges)), best, abs_tol=1e-6)


def test_personal_data(spark):
    """Addresses and numbers are made up for the test."""
    plain = "mail ab.c@x.example.com, from 10.20.30.40 or 300.1.1.1; card 4111 1111 1111 1111 not 4111 1111 1111 1112, tel +1 (555) 555-0100"
    kinds = [(plain[a:b], k) for a, b, k in pattern_spans(plain)]
    assert kinds == [("ab.c@x.example.com", 0), ("10.20.30.40", 1), ("4111 1111 1111 1111", 2), ("+1 (555) 555-0100", 3)]
    assert [s[:2] for s in pattern_spans("a@b.com_x@y.org")] == [(0, 7), (7, 15)]
    texts = [*ODD_TEXTS, *(f"{prose(k, 20)} u{k}@host{k}.example.com {prose(k + 99, 9)} 10.0.{k}.7 {prose(k, 5)}" for k in range(60))]
    rows = private_spans(documents(spark, texts)).collect()
    assert all({tuple(s) for s in r.base} <= {tuple(s) for s in r.spans} for r in rows)
    docs = documents(spark, texts)
    masked = without_private_data(docs)
    assert masked.columns == docs.columns
    found = {r.doc_id: r.text for r in masked.collect()}
    assert all("[email]" in found[k] and "[ip]" in found[k] and "@" not in found[k] for k in range(len(ODD_TEXTS), len(texts)))
    assert [found[k] for k in range(len(ODD_TEXTS))] == ODD_TEXTS


def test_telephone_numbers_are_learned_without_addresses(spark):
    """All numbers are made up for the test; they stand far into their texts, and no text has an @."""
    number = "1 555 {:03d} 01{:02d}"
    texts = [f"{prose(k, 2200)} +{number.format(k + 200, k)} {prose(k + 99, 9)}" for k in range(60)]
    texts += [f"{prose(k, 20)} {number.format(k + 300, k)} {prose(k + 99, 9)}" for k in range(20)]
    assert min(text.find("+") for text in texts[:60]) > 10_000
    rows = private_spans(documents(spark, texts)).where("doc_id >= 60").collect()
    assert sum(not r.base and any(s.kind == "phone" for s in r.spans) for r in rows) >= 15


def test_likelihood_base_equals_counts(spark, tokenizers):
    texts = [*ODD_TEXTS, *(prose(k, 80) for k in range(60))]
    low = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})
    tokens = {k: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(low)), None] for k, t in enumerate(texts)}
    held = {k: zlib.crc32(str(k).encode()) % 10 == 0 for k in tokens}
    counts = Counter(w for k, own in tokens.items() if not held[k] for w in own)
    total = sum(counts.values())
    rows = likelihood(documents(spark, texts), os.path.join(tokenizers, VOCABULARY_FILE)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(w in counts for w in own), total)
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and -math.inf < r.score < 0
    assert likelihood(documents(spark, ["x"]).limit(0), os.path.join(tokenizers, VOCABULARY_FILE)).count() == 0


def test_lexicon_finds_one_edit():
    words = ["blarg", "blargs", "blrag", "bl4rg", "xblarg", "blag", "blaarg", "blooorg", "", "zonk", "zonks", "zomk"]
    assert Lexicon(["blarg", "zonk"]).match(words).tolist() == [0, 0, 2, 1, 1, 1, 1, 2, 2, 0, 0, 2]


def scored(rows, truth, held=True):
    return np.mean([r.predicted == truth[r.doc_id] for r in rows if r.doc_id in truth and r.held_out == held])


def test_learned_scores_on_held_out_rows(spark):
    """Made-up insults mark toxic texts, and bars between words mark bad ones."""
    pick = random.Random(6)
    texts, toxic, good = list(ODD_TEXTS), {}, {}
    for seed in range(400):
        words = prose(seed, 60).split()
        toxic[len(texts)], good[len(texts)] = int(seed % 4 == 0), int(seed % 3 > 0)
        if seed % 4 == 0:
            words[pick.randrange(60)] = pick.choice(["blarghead", "snorkface", "snorkfaces,"])
        texts.append(" ".join(words) if seed % 3 else " | ".join(words))
    labels = spark.createDataFrame([(k, toxic[k], good[k]) for k in toxic], "doc_id long, toxic int, quality int")
    docs = documents(spark, texts)
    for operator, truth in ((toxicity, toxic), (quality, good)):
        rows = operator(docs, labels).collect()
        assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
        assert scored(rows, truth) > 0.95
        assert operator(docs, labels.limit(0)).count() == len(texts)
        assert operator(docs.limit(0), labels).count() == 0
