"""Toxicity from a learned lexicon, matched in spite of misspellings.

The lexicon holds word beginnings that are far commoner in toxic than in clean
training texts. It is kept as a trie, and a Levenshtein automaton for each new
word is run against it, so that a long term is also found with one letter
changed, added, left out or swapped for its neighbour. A term inside a
quotation is reported speech and counts less than the same term outside.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import nsmallest
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import in_slices, keyed_text, map_columns
from tillroll.llm.training import held_out, training_sample
from tillroll.llm.wordwise import in_parts
from tillroll.session import materialise

WORD = re.compile(r"[^\W\d_]+")
QUOTES = frozenset('"“”„«»')
# Words on either side of a term in which a quotation must open and close.
CONTEXT_WORDS = 12
QUOTED_WEIGHT = 0.3
# Shorter terms are matched as they are: one edit makes too many other words of them.
LEAST_FUZZY = 5
# Letters of the longest term. Longer words are matched by their first letters, as all words are.
LONGEST_TERM = 40
THRESHOLD = 0.5
# Labelled documents to learn from, for toxic and for clean ones each.
TRAINING_ROWS = 4_000
STRETCHES_KEPT = 300_000
SKETCH_SIZE = 16


def _start_sketches():
    def sketch(text: str) -> list[int]:
        words = text.lower().split()
        shingles = {crc32(" ".join(words[i : i + 5]).encode()) for i in range(max(1, len(words) - 4))}
        return nsmallest(SKETCH_SIZE, shingles)

    return lambda number, text: {"number": number, "sketch": [sketch(t.as_py()) for t in text]}


def without_copies(examples: DataFrame) -> DataFrame:
    """One text of each group of near copies among the rows (text, toxic).

    Copies of one toxic text would make every rare word in it look like a toxic
    term. A text is a copy if earlier texts hold more than four fifths of its sketch,
    the smallest hashes of its five-word shingles. Only sketches reach the driver.
    """
    numbered = examples.select("text", "toxic").orderBy("toxic", "text")
    numbered = materialise(numbered.withColumn("number", F.monotonically_increasing_id()), "training-texts")
    sketches = map_columns(numbered.select("number", "text"), "number bigint, sketch array<bigint>", _start_sketches)
    seen, copies = set(), []
    for number, sketch in sketches.orderBy("number").collect():
        if 5 * len(seen.intersection(sketch)) > 4 * len(sketch):
            copies.append((number,))
        seen.update(sketch)
    copies = numbered.sparkSession.createDataFrame(copies, "number bigint")
    return numbered.join(F.broadcast(copies), "number", "left_anti").select("text", "toxic")


def word_counts(examples: DataFrame) -> DataFrame:
    """In how many toxic and in how many clean texts each word stands."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    toxic = F.col("toxic").cast("bigint")
    return examples.select(F.explode(words).alias("word"), toxic.alias("toxic")).groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
    )


def learn_terms(words: DataFrame, least_ratio: float = 8.0, least_excess: float = 5.0) -> dict[str, float]:
    """Word beginnings of 4 letters or more with their log odds of standing in toxic texts.

    Each distinct word counts once per text. A beginning must be `least_ratio`
    times as common in toxic texts as in clean ones, and stand `least_excess`
    standard errors above what clean texts let expect. Of beginnings that
    nearly always go on in the same way, the longest is the term. Only beginnings
    that pass both tests reach the driver.
    """
    toxic, clean = words.agg(F.sum("toxic"), F.sum("clean")).first()
    share = ((toxic or 0) + 1) / ((clean or 0) + 1)
    lengths = F.sequence(F.lit(4), F.least(F.length("word"), F.lit(LONGEST_TERM)))
    starts = words.where("length(word) >= 4").select(
        F.explode(F.transform(lengths, lambda k: F.substring("word", F.lit(1), k))).alias("start"),
        "toxic", "clean",
    )
    n, expected = F.col("toxic"), F.col("expected")
    passing = (
        starts.groupBy("start").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(n > 0).withColumn("expected", (F.col("clean") + 0.5) * share)
        .where((n + 0.5 >= least_ratio * expected) & (n - expected >= least_excess * F.sqrt(expected + 1)))
    )
    seen, good = {}, {}
    for row in passing.collect():
        seen[row.start], good[row.start] = row.toxic, math.log((row.toxic + 0.5) / row.expected)
    onward = Counter()
    for start in good:
        onward[start[:-1]] = max(onward[start[:-1]], seen[start])
    whole = {start for start in good if onward[start] < 0.9 * seen[start]}
    return {s: good[s] for s in sorted(whole) if not any(s[:k] in whole for k in range(4, len(s)))}


@dataclass
class LexiconTrie:
    """Terms by letter. A term matches the start of a word."""

    terms: dict[str, float]
    fuzzy: frozenset[str] = frozenset()
    root: dict = field(default_factory=dict)

    def __post_init__(self):
        for term in self.terms:
            node = self.root
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = term
        # One edit leaves the first or the second half of a term as it was, unless it swaps the
        # letters at the middle; that beginning is listed as well.
        halves = [(t, len(t) // 2) for t in self.fuzzy]
        self.fronts = {(len(t), t[:h]) for t, h in halves}
        self.backs = {(len(t), t[h:]) for t, h in halves}
        self.swapped = {(len(t), t[: h - 1] + t[h] + t[h - 1]) for t, h in halves}
        self.lengths = frozenset(len(t) for t in self.fuzzy)

    def exact(self, word: str) -> str | None:
        node = self.root
        for letter in word:
            node = node.get(letter)
            if node is None:
                return None
            if "" in node:
                return node[""]
        return None

    def keeps_half(self, word: str) -> bool:
        """Whether the word has the half that one edit leaves of some fuzzy term."""
        n = len(word)
        for size in (n - 1, n, n + 1):
            half = size // 2
            if size in self.lengths and (
                (size, word[:half]) in self.fronts
                or (size, word[half - size :]) in self.backs
                or (size, word[: half + 1]) in self.swapped
            ):
                return True
        return False

    def near(self, word: str) -> str | None:
        """A fuzzy term one edit away from the whole word."""
        if not self.keeps_half(word):
            return None
        # Rows of the automaton: edits so far for each prefix of the word, for this and the last letter.
        todo = [(self.root, "", list(range(len(word) + 1)), None)]
        while todo:
            node, last, row, before = todo.pop()
            for letter, child in node.items():
                if letter == "":
                    if row[-1] == 1 and child in self.fuzzy:
                        return child
                    continue
                new = [row[0] + 1]
                for i, own in enumerate(word, 1):
                    cost = min(new[i - 1] + 1, row[i] + 1, row[i - 1] + (own != letter))
                    if before and i > 1 and own == last and word[i - 2] == letter:
                        cost = min(cost, before[i - 2] + 1)
                    new.append(cost)
                if min(new) <= 1:
                    todo.append((child, letter, new, row))
        return None

    def weight(self, word: str) -> float:
        term = self.exact(word) or self.near(word)
        return self.terms[term] if term else 0.0


class ToxicityModel:
    """A lexicon and a logistic curve over the density of its terms in context."""

    def __init__(self, trie: LexiconTrie, curve: tuple[float, float, float] = (-3.0, 1.0, 0.0)):
        self.trie, self.curve = trie, curve
        self.store: dict[str, float] = {}

    def stretch_weight(self, stretch: str) -> float:
        """Weight of the terms in a stretch without spaces, plus 1000 if it has a quotation mark."""
        if stretch.isalpha():
            return self.trie.weight(stretch)
        weight = sum(map(self.trie.weight, WORD.findall(stretch)))
        return weight + 1000.0 * (not QUOTES.isdisjoint(stretch))

    def density(self, texts: list[str]) -> np.ndarray:
        """Weight of terms per word, terms within quotations counted less."""
        return np.concatenate([np.zeros(0), *map(self._densities, in_parts(texts, 1_000_000))])

    def _densities(self, texts: list[str]) -> np.ndarray:
        if len(self.store) > STRETCHES_KEPT:
            self.store.clear()
        split = [text.lower().split() for text in texts]
        for stretch in set(chain.from_iterable(split)).difference(self.store):
            self.store[stretch] = self.stretch_weight(stretch)
        out = np.zeros(len(texts))
        for k, parts in enumerate(split):
            found = np.fromiter(map(self.store.__getitem__, parts), dtype=float, count=len(parts))
            marks, weights = np.flatnonzero(found >= 1000), found % 1000
            hits = np.flatnonzero(weights)
            if len(marks):
                quoted = self.in_quotes(marks, hits)
                weights[hits[quoted]] *= QUOTED_WEIGHT
            out[k] = weights.sum() / (len(parts) + 20)
        return out

    @staticmethod
    def in_quotes(marks: np.ndarray, hits: np.ndarray) -> np.ndarray:
        """Whether an odd number of marks stands before a term, with marks near on both sides.

        A mark in the term's own stretch may open or close the quotation.
        """
        quoted = np.zeros(len(hits), dtype=bool)
        for side in ("left", "right"):
            before = np.searchsorted(marks, hits, side=side)
            near = lambda i: np.abs(marks[np.clip(i, 0, len(marks) - 1)] - hits) <= CONTEXT_WORDS
            quoted |= (before % 2 == 1) & (before < len(marks)) & near(before - 1) & near(before)
        return quoted

    def score(self, texts: list[str]) -> np.ndarray:
        return self.at(self.density(texts))

    def at(self, density: np.ndarray) -> np.ndarray:
        bias, slope, any_term = self.curve
        z = bias + slope * np.log1p(200 * density) + any_term * (density > 0)
        return 1 / (1 + np.exp(-z))


def train_toxicity(examples: DataFrame) -> ToxicityModel:
    """Learn the lexicon, which terms may be misspelled, and the curve, from rows (text, toxic).

    A term is matched fuzzily only if its misspellings hardly occur in clean texts.
    The texts stay on the executors.
    """
    examples = without_copies(examples)
    words = materialise(word_counts(examples), "training-words")
    terms = learn_terms(words)
    long = frozenset(term for term in terms if len(term) >= LEAST_FUZZY)
    trie = LexiconTrie(terms, long)

    def start_misspelled():
        found = lambda word: {trie.near(w) for w in word.to_pylist() if not trie.exact(w)} - {None}
        return lambda word: {"term": list(found(word))}

    common = map_columns(words.where("clean > 0").select("word"), "term string", start_misspelled).distinct()
    model = ToxicityModel(LexiconTrie(terms, long - {row.term for row in common.collect()}))

    def start_density():
        return lambda text, toxic: {"density": model.density(text.to_pylist()), "toxic": toxic}

    found = map_columns(examples, "density double, toxic double", start_density).orderBy("toxic", "density").collect()
    if not found:
        return model
    density, label = np.array(found, dtype=float).T
    x = np.column_stack([np.ones(len(density)), np.log1p(200 * density), density > 0])
    w = np.array(model.curve)
    for _ in range(30):  # Newton steps with a small penalty, which keeps separable data finite
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (label - p) - 0.1 * w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
    model.curve = tuple(w.tolist())
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from at most `training_rows` toxic and as many clean documents, none of them held out."""
    examples, weights = training_sample(docs, labels, "toxic", training_rows)
    model = train_toxicity(examples)
    bias, slope, any_term = model.curve
    model.curve = (bias + weights.get(1, 0.0) - weights.get(0, 0.0), slope, any_term)
    return model


def score_toxicity(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """Probability that each document is toxic, NULL texts read as empty.

    Only the text enters a score. Repeated rows give repeated results.
    """
    model = fit_toxicity(docs, labels, training_rows)

    def start():
        return lambda doc_id, text: {"doc_id": doc_id, "score": model.score(text.to_pylist())}

    scored = map_columns(keyed_text(docs), "doc_id bigint, score double", start)
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, with all their columns and no shuffle."""
    model = fit_toxicity(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = batch.column("text").fill_null("").to_pylist()
            yield batch.filter(pa.array(model.score(texts) < threshold))

    return docs.mapInArrow(keep, docs.schema)
