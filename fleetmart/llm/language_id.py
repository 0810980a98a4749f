"""Language identification with unigram models summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.
The probability of a word is the sum, over every way to cut it into pieces, of
the product of their probabilities; a forward pass over the word's characters
computes that sum.  A text's score is the product over all of its words, and
the language with the highest score wins.

The piece probabilities are fitted by expectation maximisation on word counts of
a bounded sample of labelled texts.  Scoring reads whole texts, one row at a
time, without a shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.samples import sample_per_label

UNDETERMINED = "und"
WORD_START = "▁"  # marks a word's start in the piece vocabulary
LONGEST_WORD = 24  # a longer run of letters is scored as several words
LONGEST_PIECE = 6
WORDS_AT_ONCE = 2_000
CACHED_WORDS = 300_000

_runs = re.compile(r"[^\W\d_]{1,%d}" % LONGEST_WORD).findall
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _letters(text: str) -> list[str]:
    """The words of a text, letters only."""
    found = _runs(text)
    if not found or "".join(found).isalpha():
        return found
    # Numerals such as ² and ① also count as word characters.
    return [part for word in found for part in "".join(c if c.isalpha() else " " for c in word).split()]


def read_vocabulary(model_file: str) -> list[str]:
    """The pieces of a public SentencePiece model that hold letters only."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=model_file)
    texts = {pieces.id_to_piece(i).lower() for i in range(pieces.get_piece_size())}
    return sorted(p for p in texts if len(p) <= LONGEST_PIECE and p.removeprefix(WORD_START).isalpha())


def _codes(words: list[str]) -> np.ndarray:
    """One row of code points per word, with the start mark first and zeros after the end."""
    width = max(map(len, words)) + 1
    return np.array([WORD_START + w for w in words], f"U{width}").view(np.uint32).reshape(len(words), width)


def _hashes(codes: np.ndarray) -> Iterator[np.ndarray]:
    """For each piece length 1, 2, ...: the hash of the piece that starts at each position."""
    letters = codes.astype(np.uint64) + np.uint64(1)
    hashed = letters
    yield hashed
    for length in range(2, min(LONGEST_PIECE, codes.shape[1]) + 1):
        hashed = hashed[:, :-1] * _FACTOR + letters[:, length - 1 :]
        yield hashed


@dataclass
class LanguageModel:
    """Piece probabilities: one row per vocabulary piece, then "no such piece" and "unknown letter"."""

    languages: list[str]
    pieces: np.ndarray
    chances: np.ndarray

    def _pieces_at(self, codes: np.ndarray) -> list[np.ndarray]:
        known = len(self.pieces)
        found = []
        for length, hashed in enumerate(_hashes(codes), 1):
            at = np.minimum(np.searchsorted(self.pieces, hashed), known - 1)
            missing = known + 1 if length == 1 else known
            found.append(np.where(self.pieces[at] == hashed, at, missing))
        return found

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word under each language, over all segmentations."""
        scores = np.zeros((len(words), len(self.languages)))
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        for start in range(0, len(words), WORDS_AT_ONCE):
            rows = order[start : start + WORDS_AT_ONCE]
            chosen = [words[i] for i in rows]
            forward = self._forward(self._pieces_at(_codes(chosen)))
            ends = np.array([len(w) + 1 for w in chosen])
            scores[rows] = np.log(forward[ends, np.arange(len(rows))])
        return scores

    def _forward(self, found: list[np.ndarray]) -> np.ndarray:
        n, width = found[0].shape
        forward = np.zeros((width + 1, n, self.chances.shape[1]))
        forward[0] = 1
        for end in range(1, width + 1):
            for length in range(1, min(len(found), end) + 1):
                forward[end] += forward[end - length] * self.chances[found[length - 1][:, end - length]]
        return forward

    def classify(self, texts: Iterable[str | None], cache: dict[str, int], known: list[np.ndarray]) -> list[tuple[str, float]]:
        """Language and its probability for each text; ``cache`` and ``known`` keep word scores between calls."""
        if len(cache) > CACHED_WORDS:
            cache.clear()
            known.clear()
        number = defaultdict(count(len(cache)).__next__, cache)
        words = [[number[w] for w in _letters((text or "").lower())] for text in texts]
        if len(number) > len(cache):
            known.append(self.word_scores(list(number)[len(cache) :]))
            cache.update(number)
        table = np.concatenate(known) if known else np.zeros((0, len(self.languages)))
        known[:] = [table]
        return [self._best(table[np.array(w)].sum(axis=0)) if w else (UNDETERMINED, 0.0) for w in words]

    def _best(self, logs: np.ndarray) -> tuple[str, float]:
        best = int(np.argmax(logs))
        return self.languages[best], float(1 / np.exp(logs - logs[best]).sum())


def fit(word_counts: pd.DataFrame, vocabulary: list[str], rounds: int = 4) -> LanguageModel:
    """Fit piece probabilities to rows of ``lang``, ``word`` and ``n`` by expectation maximisation."""
    languages = sorted(word_counts["lang"].unique())
    codes = [np.array([[ord(c) for c in p]], np.uint32) for p in vocabulary]
    pieces = np.unique(np.array([list(_hashes(c))[-1][0, 0] for c in codes], np.uint64))
    known = len(pieces)
    chances = np.full((known + 2, len(languages)), 1.0 / known)
    chances[known] = 0
    for column, language in enumerate(languages):
        rows = word_counts[word_counts["lang"] == language]
        model = LanguageModel([language], pieces, chances[:, [column]])
        words, times = list(rows["word"]), rows["n"].to_numpy(float)
        order = np.argsort([len(w) for w in words], kind="stable")
        blocks = [order[i : i + WORDS_AT_ONCE] for i in range(0, len(order), WORDS_AT_ONCE)]
        for _ in range(rounds):
            expected = np.full(known + 2, 0.1)
            for block in blocks:
                expected += _expected_pieces(model, [words[i] for i in block], times[block])
            expected[known] = 0
            model.chances[:, 0] = expected / expected.sum()
        chances[:, column] = model.chances[:, 0]
    return LanguageModel(languages, pieces, chances)


def _expected_pieces(model: LanguageModel, words: list[str], times: np.ndarray) -> np.ndarray:
    """How often each piece is expected in ``words``, over all segmentations."""
    found = model._pieces_at(_codes(words))
    n, width = found[0].shape
    forward = model._forward(found)[:, :, 0]
    ends = np.array([len(w) + 1 for w in words])
    backward = np.zeros((width + 1, n))
    backward[ends, np.arange(n)] = times / forward[ends, np.arange(n)]
    expected = np.zeros(len(model.chances))
    for start in range(width - 1, -1, -1):
        for length in range(1, min(len(found), width - start) + 1):
            piece = found[length - 1][:, start]
            chance = model.chances[piece, 0] * backward[start + length]
            backward[start] += chance
            expected += np.bincount(piece, chance * forward[start], len(expected))
    return expected


def fit_on_documents(
    documents: DataFrame,
    vocabulary: list[str],
    rows_per_language: int = 300,
    most_words: int = 200_000,
) -> LanguageModel | None:
    """Learn from the ``text`` of rows with a ``lang``; None if there are none.

    The sample holds about ``rows_per_language`` whole texts per language.  Spark
    counts their words; the ``most_words`` most frequent ones reach the driver.
    """
    sample = sample_per_label(documents.select("lang", "text"), "lang", ["text"], rows_per_language)
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{1,%d})" % LONGEST_WORD))
    counts = (
        sample.select("lang", F.explode(words).alias("word"))
        .groupBy("lang", "word")
        .agg(F.count("*").alias("n"))
        .orderBy(F.desc("n"), "lang", "word")
        .limit(most_words)
        .toPandas()
    )
    return fit(counts, vocabulary) if len(counts) else None


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for each text.

    Null texts and texts without a letter get language ``und`` and score 0, as
    does every text when there was nothing to learn from.  Equal scores go to the
    language that sorts first.
    """
    if model is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))

    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        cache: dict[str, int] = {}
        known: list[np.ndarray] = []
        for texts in batches:
            found = []
            for start in range(0, len(texts), 500):
                found += model.classify(texts.iloc[start : start + 500], cache, known)
            yield pd.DataFrame(found, columns=["lang", "score"])

    # Marked as not deterministic so that a filter on the result does not run the model a second time.
    return F.pandas_udf(classify, "lang string, score double").asNondeterministic()(text)
