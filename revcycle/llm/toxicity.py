"""Toxic documents: misspelling-tolerant lexicon matches, weighed by their context.

The lexicon is learned from labelled documents: word beginnings ("stems") that
occur in toxic documents and hardly in others, so inflected forms match too.
Stems form a trie.  A Levenshtein automaton of distance 1 for every distinct word
of a slice of texts runs over the trie, all words at once: its state is the band
of edit distances at a trie node, and a word leaves a branch when no distance in
its band is within reach.

Each match is then judged by the words around it: inside quotation marks or
after a word of reporting it counts as a quotation, otherwise as abuse.  A
logistic regression on the counts gives the score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.labels import fit_logistic, held_out, probability, training_rows
from revcycle.llm.words import slices

TRAINING_ROWS = 20_000
LEXICON_FORMS = 20_000
SHORTEST_STEM = 4
SHORTEST_MISSPELLED = 5
LONGEST_STEM = 12
CONTEXT_WORDS = 5
CACHED_WORDS = 200_000

QUOTES = "\"'“”„«»‹›‘’`"
# Words that announce another person's speech.
REPORTING = {"said", "says", "wrote", "called", "quoted", "quote", "word", "term", "zitat", "sagte", "citation", "dijo"}
TRIM = QUOTES + ".,;:!?()[]{}<>*_~|-"

# Weights before any label is seen: stems, misspelled stems, both when quoted, and the intercept.
PRIOR = np.array([3.0, 2.0, 0.5, 0.3, -3.0])


class Lexicon:
    """A trie of stems; `match` finds the distance of many words to them."""

    def __init__(self, stems: list[str]):
        self.stems = stems
        self.trie: dict = {}
        for number, stem in enumerate(stems):
            node = self.trie
            for letter in stem:
                node = node.setdefault(letter, {})
            node[""] = number

    def match(self, words: list[str]) -> np.ndarray:
        """For each word: 0 if it begins with a stem, 1 if with one misspelled by one edit, else 2."""
        found = np.full(len(words), 2, np.int8)
        if not words or not self.stems:
            return found
        width = LONGEST_STEM + 3
        letters = np.array([w[:width] for w in words], f"U{width}").view(np.uint32).reshape(len(words), width)
        letters = np.concatenate([np.zeros((len(words), 1), np.uint32), letters], axis=1)
        # The distances of the empty stem to the first -1, 0 and 1 letters of each word.
        start = np.tile(np.array([2, 0, 1], np.int8), (len(words), 1))
        self._walk(self.trie, 0, letters, np.arange(len(words)), start, found)
        return found

    def _walk(self, node: dict, depth: int, letters: np.ndarray, rows: np.ndarray, band: np.ndarray, found: np.ndarray) -> None:
        """`band` holds the distances of the stem so far, `depth` letters, to depth-1, depth and depth+1 letters of each word."""
        for letter, child in node.items():
            if letter == "":
                fuzzy = depth >= SHORTEST_MISSPELLED
                least = band.min(axis=1) if fuzzy else np.where(band[:, 1] == 0, 0, 2)
                found[rows] = np.minimum(found[rows], least)
                continue
            code = ord(letter)
            own = letters[rows]
            # To the same number of letters: replace or keep; one less: drop; one more: insert.
            same = band[:, 1] + (own[:, depth + 1] != code)
            fewer = np.minimum(band[:, 0] + (own[:, depth] != code), band[:, 1] + 1)
            same = np.minimum(np.minimum(same, fewer + 1), band[:, 2] + 1)
            more = np.minimum(band[:, 2] + (own[:, depth + 2] != code), same + 1)
            new = np.stack([fewer, same, more], axis=1)
            alive = new.min(axis=1) <= 1
            if alive.any():
                self._walk(child, depth + 1, letters, rows[alive], new[alive].astype(np.int8), found)


def learn_lexicon(rows: DataFrame) -> Lexicon:
    """Stems that tell toxic from other rows (doc_id, text, label); equal texts count once."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                seen = Counter(), Counter()
                for text, label in zip(part.column("text").to_pylist(), part.column("label").to_pylist()):
                    words = {w.strip(TRIM) for w in set(text.lower().split())}
                    seen[int(label)].update({w[:k] for w in words for k in range(SHORTEST_STEM, min(len(w), LONGEST_STEM) + 1)})
                forms = list(seen[0] | seen[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(forms, pa.string()), pa.array([seen[0][f] for f in forms], pa.int64()),
                     pa.array([seen[1][f] for f in forms], pa.int64())], ["form", "clean", "toxic"])

    texts = rows.where("text is not null").groupBy("text").agg(F.max("label").alias("label"))
    sizes = {label: n for label, n in texts.groupBy("label").count().collect()}
    clean, toxic = sizes.get(0.0, 0), sizes.get(1.0, 0)
    forms = (texts.mapInArrow(count, "form string, clean long, toxic long").groupBy("form")
             .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where((F.col("toxic") >= max(5, toxic // 200))
                    & ((F.col("toxic") + 0.5) / (toxic + 1) > 20 * (F.col("clean") + 0.5) / (clean + 1))))
    rows = forms.orderBy(F.desc("toxic"), "form").limit(LEXICON_FORMS).collect()
    return Lexicon(longest_stems({r.form: r.toxic for r in rows}))


def longest_stems(counts: dict[str, int]) -> list[str]:
    """One stem per family of forms: its shortest form, prolonged while nearly all its documents agree."""
    stems = []
    for form in sorted(counts):
        if form[:-1] in counts:
            continue
        longer = [f for f in counts if f.startswith(form)]
        stems.append(max((f for f in longer if counts[f] >= 0.9 * counts[form]), key=len))
    return stems


def _quoted(words: list[str], at: int) -> bool:
    """Whether the word stands in quotation marks or shortly after a word of reporting."""
    before, after = words[max(0, at - CONTEXT_WORDS) : at], words[at + 1 : at + 1 + CONTEXT_WORDS]
    if any(w.strip(TRIM) in REPORTING for w in before):
        return True
    word = words[at]
    opened = word[0] in QUOTES or any(w[0] in QUOTES and w[-1:] not in QUOTES for w in before)
    return opened and (word.rstrip(".,;:!?")[-1:] in QUOTES or any(w.rstrip(".,;:!?")[-1:] in QUOTES for w in after))


def match_counts(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Keep all columns but text; add `matches`: counts of stems, misspelled ones, and both when quoted."""
    names = [c for c in documents.columns if c != "text"]
    shared = documents.sparkSession.sparkContext.broadcast(lexicon)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[str] = set()
        distance: dict[str, int] = {}
        for batch in batches:
            for part in slices(batch):
                texts = [(text or "").lower().split() for text in part.column("text").to_pylist()]
                if len(known) > CACHED_WORDS:
                    known.clear()
                new = list(set().union(*texts).difference(known))
                known.update(new)
                found = shared.value.match([w.lstrip(TRIM) for w in new])
                distance.update((new[k], int(found[k])) for k in np.flatnonzero(found < 2))
                counts = []
                for words in texts:
                    own = [0.0] * 4
                    if not distance.keys().isdisjoint(words):
                        for at, word in enumerate(words):
                            if word in distance:
                                own[distance[word] + 2 * _quoted(words, at)] += 1
                    counts.append(own)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(counts, pa.list_(pa.float64()))],
                                                 [*names, "matches"])

    schema = ", ".join(f"`{c}` {t}" for c, t in documents.select(names).dtypes)
    return documents.mapInArrow(count, f"{schema}, matches array<double>")


def toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1), predicted (1 from 0.5 on).

    `documents` needs a unique doc_id (long) and text, `labels` doc_id and toxic (0 or
    1); other columns are ignored.  A null, empty or blank text gets the score of a
    text without matches.  Labels of held-out documents are not read, and at most
    TRAINING_ROWS others are; without any, the weights stay at their prior.
    """
    rows = training_rows(documents, labels, "toxic", TRAINING_ROWS)
    lexicon = learn_lexicon(rows)
    fitted = match_counts(rows, lexicon).select("matches", "label").collect()
    weights = PRIOR
    if len({r.label for r in fitted}) == 2:
        weights = fit_logistic(np.log1p([r.matches for r in fitted]), np.array([r.label for r in fitted]), PRIOR)
    counts = match_counts(documents.select("doc_id", "text"), lexicon)
    logit = F.lit(float(weights[-1]))
    for k, weight in enumerate(weights[:-1]):
        logit += F.lit(float(max(weight, 0.0))) * F.log1p(F.col("matches")[k])
    score = 1 / (1 + F.exp(-logit))
    return counts.select("doc_id", held_out().alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all `documents`, learned from `labels`."""
    return toxicity(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
