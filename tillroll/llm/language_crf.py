"""Language of texts from a linear-chain conditional random field over words.

Each word scores every language by its character trigrams, its beginning and
end, and itself as an entry of a lexicon. Learned transitions say how seldom a
text changes its language from one word to the next. Forward and backward
passes give each word's probabilities, also in code-switched text; a text's
language is the one with the largest mean probability over its words.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import keyed_text, map_columns
from tillroll.llm.training import held_out, training_texts
from tillroll.llm.wordwise import in_parts

FEATURE_BITS = 18
# Words in a chain; a longer text is a row of chains, which all count.
CHAIN = 32
# Documents to learn from for each language.
TRAINING_ROWS = 2_000
WORDS_DRAWN = 160
PASSES = 6
STRETCHES_KEPT = 500_000
UNDETERMINED = "und"


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words in a row, and where each word's features start.

    A word stands between zero bytes, so that the trigrams at its ends are its
    affixes. One more feature stands for the word as a whole.
    """
    data = [b"\0" + word.encode() + b"\0" for word in words]
    sizes = np.fromiter(map(len, data), dtype=np.int64, count=len(data))
    text = np.frombuffer(b"".join(data) + b"\0\0", dtype=np.uint8).astype(np.uint64)
    trigram = (text[:-2] << np.uint64(16)) | (text[1:-1] << np.uint64(8)) | text[2:]
    starts = np.cumsum(sizes) - sizes
    place = (np.arange(len(trigram)) - np.repeat(starts, sizes)).astype(np.uint64)
    mixed = (trigram + np.uint64(1)) * (place * np.uint64(2) + np.uint64(0x9E3779B97F4A7C15))
    whole = np.add.reduceat(mixed, starts) if len(words) else mixed
    # The trigram that would reach into the next word gives its place to the lexicon entry.
    trigram[starts + sizes - 1] = whole
    hashed = (trigram * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - FEATURE_BITS)
    return hashed.astype(np.int64), starts


class LanguageField:
    """Feature weights, transitions, and inference over padded chains."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.weights = np.zeros((1 << FEATURE_BITS, len(languages)), dtype=np.float32)
        self.change = np.zeros((len(languages), len(languages)))
        # Log odds of each language at the start of a chain.
        self.start = np.zeros(len(languages))
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((0, len(languages)))

    def emissions(self, words: list[str]) -> np.ndarray:
        features, starts = word_features(words)
        return np.add.reduceat(self.weights[features], starts, axis=0)

    def transitions(self) -> np.ndarray:
        """Rows sum to one, so that padding after a chain's end changes nothing."""
        raised = np.exp(self.change - self.change.max(axis=1, keepdims=True))
        return raised / raised.sum(axis=1, keepdims=True)

    def marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward. scores: (chains, words, languages). Also gives the summed pair marginals."""
        move, steps = self.transitions(), scores.shape[1]
        lift = np.exp(np.minimum(scores - scores.max(axis=2, keepdims=True), 0))
        lift[:, 0] *= np.exp(self.start - self.start.max())
        forward, backward = np.empty_like(lift), np.ones_like(lift)
        forward[:, 0] = lift[:, 0] / lift[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, steps):
            f = (forward[:, t - 1] @ move) * lift[:, t]
            forward[:, t] = f / f.sum(axis=1, keepdims=True)
        for t in range(steps - 2, -1, -1):
            b = (backward[:, t + 1] * lift[:, t + 1]) @ move.T
            backward[:, t] = b / b.sum(axis=1, keepdims=True)
        both = forward * backward
        ahead = (backward * lift)[:, 1:]
        pairs = np.einsum("cti,ctj->ctij", forward[:, :-1], ahead) * move
        pairs /= pairs.sum(axis=(2, 3), keepdims=True)
        return both / both.sum(axis=2, keepdims=True), pairs.sum(axis=(0, 1))

    def word_rows(self, split: list[list[str]]) -> np.ndarray:
        """Rows of `scores` for all words; row 0 is a word without letters, which says nothing."""
        if len(self.rows) > STRETCHES_KEPT or not len(self.scores):
            self.rows, self.scores = {}, np.zeros((1, len(self.languages)))
        new = list(set(chain.from_iterable(split)).difference(self.rows))
        if new:
            spoken = [w for w in new if any(map(str.isalpha, w))]
            self.rows.update(dict.fromkeys(new, 0))
            self.rows.update(zip(spoken, range(len(self.scores), len(self.scores) + len(spoken))))
            if spoken:
                self.scores = np.vstack([self.scores, self.emissions(spoken)])
        return np.fromiter(map(self.rows.__getitem__, chain.from_iterable(split)), dtype=np.int64)

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its mean probability over the words."""
        split = [text.lower().split() for text in texts]
        found = self.word_rows(split)
        sizes = np.array([len(words) for words in split])
        chains = -(-sizes // CHAIN)
        padded = np.zeros(chains.sum() * CHAIN, dtype=np.int64)
        shift = np.repeat((np.cumsum(chains) - chains) * CHAIN - (np.cumsum(sizes) - sizes), sizes)
        padded[np.arange(len(found)) + shift] = found
        spoken = (padded > 0).reshape(-1, CHAIN)
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        if not spoken.any() or not self.languages:
            return names, scores
        sums = np.empty((len(spoken), len(self.languages)))
        for at in range(0, len(spoken), 2048):
            here = slice(at, at + 2048)
            likely, _ = self.marginals(self.scores[padded.reshape(-1, CHAIN)[here]])
            sums[here] = (likely * spoken[here, :, None]).sum(axis=1)
        owner = np.repeat(np.arange(len(texts)), chains)
        totals = np.zeros((len(texts), len(self.languages)))
        np.add.at(totals, owner, sums)
        words = np.bincount(owner, weights=spoken.sum(axis=1), minlength=len(texts))
        for k in np.flatnonzero(words):
            best = int(totals[k].argmax())
            names[k], scores[k] = self.languages[best], min(1.0, float(totals[k, best] / words[k]))
        return names, scores


def train_field(examples: list[tuple[str, str]], passes: int = PASSES) -> LanguageField:
    """Maximise the likelihood of word labels, each word carrying its text's language.

    Half of the chains are spliced from two texts, so that the transitions
    learn what a change of language looks like.
    """
    field = LanguageField(sorted({language for _, language in examples}))
    number = {language: i for i, language in enumerate(field.languages)}
    texts = [(words, number[lang]) for text, lang in examples if (words := text.lower().split())]
    rng = np.random.default_rng(2)
    squares = np.full_like(field.weights, 1e-3)
    for _ in range(passes if texts else 0):
        pieces = []
        for k in rng.permutation(len(texts)):
            words, label = texts[k]
            start = int(rng.integers(0, max(1, len(words) - WORDS_DRAWN + 1)))
            drawn = words[start : start + WORDS_DRAWN]
            half = CHAIN // 2
            pieces += [(drawn[i : i + half], label) for i in range(0, len(drawn) - half + 1, half)] or [
                ((drawn * half)[:half], label)
            ]
        # Neighbouring pieces of one text, or pieces of two texts.
        apart = rng.permutation(len(pieces) // 2)
        left, right = pieces[0 : 2 * len(apart) : 2], pieces[1 : 2 * len(apart) : 2]
        right = [right[apart[i]] if i % 2 else right[i] for i in range(len(right))]
        for at in range(0, len(left), 128):
            batch = list(zip(left[at : at + 128], right[at : at + 128]))
            words = [w for (a, _), (b, _) in batch for w in (*a, *b)]
            gold = np.repeat([[a, b] for (_, a), (_, b) in batch], CHAIN // 2, axis=1)
            features, starts = word_features(words)
            scores = np.add.reduceat(field.weights[features], starts, axis=0)
            likely, pairs = field.marginals(scores.reshape(len(batch), CHAIN, -1))
            truth = np.eye(len(field.languages))[gold]
            error = (truth - likely).reshape(len(words), -1).astype(np.float32)
            step = np.zeros_like(field.weights)
            np.add.at(step, features, np.repeat(error, np.diff([*starts, len(features)]), axis=0))
            touched = np.unique(features)
            squares[touched] += step[touched] ** 2
            field.weights[touched] += 0.1 * step[touched] / np.sqrt(squares[touched])
            moved = np.einsum("cti,ctj->ij", truth[:, :-1], truth[:, 1:])
            missed = moved - pairs
            missed -= missed.sum(axis=1, keepdims=True) * field.transitions()  # rows sum to one
            field.change += 5.0 * missed / moved.sum()
    return field


def identify_languages(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """lang_pred and its score for every document; `und` and 0 for texts without a letter.

    The field learns from at most `training_rows` documents of each known
    language, none of them held out. Only the text enters a prediction.
    """
    known = docs.select("doc_id", "lang")
    examples, weights = training_texts(docs.select("doc_id", "text"), known, "lang", training_rows)
    field = train_field(examples)
    field.start = np.array([weights[language] for language in field.languages])

    def start():
        def work(doc_id, text):
            found = [field.predict(part) for part in in_parts(text.to_pylist())]
            names, scores = (list(chain.from_iterable(x)) for x in zip(*found))
            return {"doc_id": doc_id, "lang_pred": names, "score": scores}

        return work

    found = map_columns(keyed_text(docs), "doc_id bigint, lang_pred string, score double", start)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
