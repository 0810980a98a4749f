"""Toxicity scores from a small convolutional text classifier.

A word's vector is the sum of the embeddings that its letter 4-grams, its first
letters and the word itself hash to.  The first letters stand for its stem, which
tells insults apart in languages that change a word's ending.  Filters one, two and
three words wide slide over the whole text, each filter keeps its highest response,
and a linear layer turns those into one number.

All labelled texts take part in training.  They are dealt into shards, which learn side
by side from the same model; after each pass, every number becomes the mean over the
shards that changed it.  So only models travel to the driver, never texts.

A raw output does not mean the same in every language, so each language has its
own threshold, chosen on texts that training did not see.  Scores are shifted so
that the threshold always lies at :data:`TOXIC_FROM`.  The language is guessed from
how often each letter occurs in the text; no other column is read.
"""

from __future__ import annotations

import math
import pickle
import re
from collections import defaultdict
from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.components import saved

TOXIC_FROM = 0.3  # texts that score this much or more count as toxic
BUCKETS = 1 << 15
SIZE = 12  # numbers in a word's vector
WIDTHS = (1, 2, 3)
FILTERS = 8  # for each width
GRAM = 4
STEMS = range(4, 11)  # numbers of first letters that are looked up
LONGEST_WORD = 20  # a longer run of letters counts as several words
LETTERS = 0x250  # letters beyond this code point count as one
TEXTS_AT_ONCE = 200  # in scoring
WORDS_AT_ONCE = 5000  # in hashing
TEXTS_A_STEP = 32  # in training
SHARD_TEXTS, SHARD_LETTERS = 6000, 20_000_000  # about as much as one shard holds at most
ID_BITS = 1 << 26
HIDDEN = 0.3  # share of words left out in each training step, so that the model doesn't rely on a few of them

_words = re.compile(r"[^\W\d_]{1,%d}" % LONGEST_WORD).findall
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _buckets(words: list[str]) -> np.ndarray:
    """For each word the embedding rows to add up; row 0 is all zeros and fills the rest."""
    width = max(map(len, words)) + 2
    return np.concatenate([_hashed(words[i : i + WORDS_AT_ONCE], width) for i in range(0, len(words), WORDS_AT_ONCE)])


def _hashed(words: list[str], width: int) -> np.ndarray:
    codes = np.array([f"<{w}>" for w in words], f"U{width}").view(np.uint32).reshape(len(words), width).astype(np.uint64)
    whole = np.zeros(len(words), np.uint64)
    stems = []
    for at, letters in enumerate(codes.T):
        whole = np.where(letters > 0, whole * _FACTOR + letters, whole)
        if at in STEMS:
            stems.append(np.where(letters > ord(">"), whole, 0))
    grams = np.zeros((len(words), max(1, width - GRAM + 1)), np.uint64)
    if width >= GRAM:
        for i in range(GRAM):
            grams = grams * _FACTOR + codes[:, i : width - GRAM + 1 + i]
        grams[codes[:, GRAM - 1 :] == 0] = 0
    hashed = np.column_stack([whole, *stems, grams])
    rows = 1 + ((hashed * _FACTOR) >> np.uint64(40)).astype(np.int64) % (BUCKETS - 1)
    return np.where(hashed == 0, 0, rows).astype(np.uint16)


class Texts:
    """Texts as numbers: the words of all texts in one array, each text followed by padding."""

    def __init__(self, texts: list[str | None]):
        number: dict[str, int] = defaultdict(count(1).__next__)
        rows = [np.array([number[w] for w in _words((t or "").lower())] or [0], np.int32) for t in texts]
        self.lengths = np.array([len(r) for r in rows])
        pad = len(WIDTHS) - 1
        self.starts = np.cumsum(self.lengths + pad) - self.lengths - pad
        self.words = np.zeros(int((self.lengths + pad).sum()), np.int32)
        for start, row in zip(self.starts, rows):
            self.words[start : start + len(row)] = row
        self.buckets = np.zeros((1, 1), np.uint16)
        if number:
            known = _buckets(list(number))
            self.buckets = np.vstack([np.zeros((1, known.shape[1]), np.uint16), known])

    def some(self, which: np.ndarray, hidden: float, random: np.random.Generator) -> Texts:
        """The texts at the places ``which``, with padding in place of a share of their words."""
        part = copy(self)
        part.lengths = self.lengths[which]
        sizes = part.lengths + len(WIDTHS) - 1
        part.starts = np.cumsum(sizes) - sizes
        words = self.words[np.arange(sizes.sum()) + np.repeat(self.starts[which] - part.starts, sizes)]
        used = np.zeros(len(self.buckets), bool)
        used[words] = True
        kept = np.flatnonzero(used)
        kept = kept[(kept == 0) | (random.random(len(kept)) >= hidden)]
        number = np.zeros(len(self.buckets), np.int64)
        number[kept] = np.arange(len(kept))
        part.words, part.buckets = number[words], self.buckets[kept]
        return part


@dataclass
class ToxicityModel:
    embeddings: np.ndarray  # BUCKETS x SIZE
    filters: list[np.ndarray]  # for each width: width x SIZE x FILTERS
    biases: np.ndarray
    weights: np.ndarray
    offset: float
    letters: np.ndarray  # log frequency of each letter in each language
    thresholds: np.ndarray  # raw output from which texts of each language are toxic

    def responses(self, texts: Texts) -> tuple[np.ndarray, list[np.ndarray]]:
        """Word vectors, and each width's filter responses at every word."""
        vectors = np.zeros((len(texts.buckets), SIZE), np.float32)
        for column in texts.buckets.T:
            vectors += self.embeddings.take(column, axis=0)
        found = []
        for filters in self.filters:
            total = (vectors @ filters[0]).take(texts.words, axis=0)
            for i in range(1, len(filters)):
                total[:-i] += (vectors @ filters[i]).take(texts.words[i:], axis=0)
            found.append(total)
        return vectors, found

    def raw(self, texts: Texts) -> np.ndarray:
        _, found = self.responses(texts)
        bounds = np.column_stack([texts.starts, texts.starts + texts.lengths]).ravel()
        if bounds[-1] == len(texts.words):
            bounds = bounds[:-1]
        highest = np.hstack([np.maximum.reduceat(x, bounds, axis=0)[::2] for x in found])
        return np.maximum(highest + self.biases, 0) @ self.weights + self.offset

    def language(self, texts: list[str | None]) -> np.ndarray:
        return np.array([int(np.argmax(self.letters @ letter_counts(t))) for t in texts])

    def score(self, texts: list[str | None]) -> np.ndarray:
        """0 to 1; :data:`TOXIC_FROM` is the threshold of the text's language."""
        shifted = self.raw(Texts(texts)) - self.thresholds[self.language(texts)] + np.log(TOXIC_FROM / (1 - TOXIC_FROM))
        return 1 / (1 + np.exp(-np.clip(shifted, -50, 50)))


def letter_counts(text: str | None) -> np.ndarray:
    codes = np.frombuffer((text or "").lower().encode("utf-16-le", "surrogatepass"), np.uint16)
    counts = np.bincount(np.minimum(codes, LETTERS - 1), minlength=LETTERS).astype(float)
    counts[: ord("a")] = 0
    return counts


class _Numbers:
    """All numbers that training changes, in rows of ``SIZE``, each with the sum of its squared gradients.

    The first rows are the embeddings; the others hold filters, biases, weights and offset.
    """

    def __init__(self, seed: int):
        random = np.random.default_rng(seed)
        filters = [random.normal(0, 0.5, w * SIZE * FILTERS) for w in WIDTHS]
        total = FILTERS * len(WIDTHS)
        others = np.concatenate([*filters, np.zeros(total), random.normal(0.3, 0.1, total), [-1.0]])
        others = np.pad(others, (0, -len(others) % SIZE)).reshape(-1, SIZE)
        values = np.vstack([random.normal(0, 0.1, (BUCKETS, SIZE)), others])
        values[0] = 0
        self.both = np.stack([values, np.full_like(values, 1e-6)]).astype(np.float32)

    def parts(self, which: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        """Views of embeddings, filters, biases, weights and offset: their values (0) or squared gradients (1)."""
        total = FILTERS * len(WIDTHS)
        ends = np.cumsum([w * SIZE * FILTERS for w in WIDTHS] + [total, total, 1])
        *filters, biases, weights, offset, _ = np.split(self.both[which, BUCKETS:].reshape(-1), ends)
        return self.both[which, :BUCKETS], [f.reshape(-1, SIZE, FILTERS) for f in filters], biases, weights, offset

    def model(self, letters: np.ndarray) -> ToxicityModel:
        embeddings, filters, biases, weights, offset = self.parts(0)
        return ToxicityModel(embeddings, filters, biases, weights, float(offset[0]), letters, np.zeros(len(letters)))


class _Steps:
    """Adagrad steps for one array."""

    def __init__(self, values: np.ndarray, seen: np.ndarray, rate: float):
        self.values, self.seen, self.rate = values, seen, rate

    def take(self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        self.seen[rows] += gradient**2
        self.values[rows] -= self.rate * gradient / np.sqrt(self.seen[rows])


def _learn(numbers: _Numbers, texts: Texts, wanted: np.ndarray, toxic_share: float, random: np.random.Generator) -> None:
    """One pass over ``texts``; both kinds weigh the same, whatever their share of all texts."""
    balance = np.where(wanted == 1, 0.5 / toxic_share, 0.5 / (1 - toxic_share))
    model = numbers.model(np.zeros((1, LETTERS)))
    values, seen = numbers.parts(0), numbers.parts(1)
    embeddings = _Steps(values[0], seen[0], 0.1)
    filters = [_Steps(v, s, 0.03) for v, s in zip(values[1], seen[1])]
    biases, weights, offset = (_Steps(v, s, 0.03) for v, s in zip(values[2:], seen[2:]))
    order = random.permutation(len(wanted))
    for first in range(0, len(order), TEXTS_A_STEP):
        block = order[first : first + TEXTS_A_STEP]
        data = texts.some(block, HIDDEN, random)
        vectors, found = model.responses(data)
        everywhere = np.hstack(found)
        places = np.array([s + everywhere[s : s + n].argmax(axis=0) for s, n in zip(data.starts, data.lengths)])
        highest = np.take_along_axis(everywhere, places, axis=0) + biases.values
        active = np.maximum(highest, 0)
        output = np.clip(active @ weights.values + offset.values, -50, 50)
        error = ((1 / (1 + np.exp(-output)) - wanted[block]) * balance[block] / len(block)).astype(np.float32)
        back = (error[:, None] * weights.values) * (highest > 0)
        to_words = np.zeros_like(vectors)
        for k, step in enumerate(filters):
            part = slice(k * FILTERS, (k + 1) * FILTERS)
            gradient = np.empty_like(step.values)
            for i in range(len(step.values)):
                words = data.words[places[:, part] + i]
                gradient[i] = np.einsum("bf,bfs->sf", back[:, part], vectors[words])
                np.add.at(to_words, words, back[:, part, None] * step.values[i].T[None])
            step.take(gradient + 1e-5 * step.values)
        touched = np.flatnonzero(np.abs(to_words).sum(axis=1))
        used, into = np.unique(data.buckets[touched], return_inverse=True)
        sums = np.zeros((len(used), SIZE), np.float32)
        np.add.at(sums, into.reshape(len(touched), data.buckets.shape[1]), to_words[touched][:, None, :])
        embeddings.take(sums[used > 0], used[used > 0])
        weights.take(error @ active + 1e-4 * weights.values)
        biases.take(back.sum(axis=0))
        offset.take(error.sum(keepdims=True))


def _letters_by_language(rows: pd.DataFrame) -> pd.DataFrame:
    """How often each letter occurs in the texts of each ``lang``, null included."""
    found = []
    for lang, texts in rows.groupby("lang", dropna=False)["text"]:
        counts = sum(letter_counts(t) for t in texts)
        letters = np.arange(LETTERS)
        found.append(pd.DataFrame({"lang": None if pd.isna(lang) else lang, "letter": letters, "n": counts.astype(np.int64)}))
    return pd.concat(found)


def _letter_profiles(counts: pd.DataFrame) -> np.ndarray:
    """Log frequencies for each language; texts of unknown language count only if there are no others."""
    named = counts[counts["lang"].notna()]
    table = (named if len(named) else counts.assign(lang="")).pivot_table(index="lang", columns="letter", values="n", aggfunc="sum")
    smoothed = table.to_numpy(float) + 0.5
    return np.log(smoothed / smoothed.sum(axis=1, keepdims=True))


def _outputs(model: ToxicityModel, rows: pd.DataFrame) -> pd.DataFrame:
    """Guessed language and raw output, in thousandths, of each text."""
    texts = list(rows["text"])
    raw = [model.raw(Texts(texts[i : i + TEXTS_AT_ONCE])) for i in range(0, len(texts), TEXTS_AT_ONCE)]
    output = np.rint(np.concatenate(raw) * 1000).astype(np.int64)
    return pd.DataFrame({"language": model.language(texts), "output": output, "toxic": rows["toxic"].to_numpy(np.int64)})


def _calibrate(model: ToxicityModel, found: pd.DataFrame, least: int = 10) -> None:
    """Per language the threshold with the best F1; of all languages together where one has few toxic rows.

    ``found`` has the number ``n`` of texts for each ``language``, ``output`` and ``toxic``.
    """
    model.thresholds = np.full(len(model.letters), _best_threshold(found))
    for language, own in found.groupby("language"):
        toxic = own["n"][own["toxic"] == 1].sum()
        if min(toxic, own["n"].sum() - toxic) >= least:
            model.thresholds[language] = _best_threshold(own)


def _best_threshold(found: pd.DataFrame) -> float:
    """Halfway between the two outputs that the best cut (by F1) separates."""
    texts = found.assign(hits=found["n"] * found["toxic"]).groupby("output")[["n", "hits"]].sum().sort_index(ascending=False)
    toxic = texts["hits"].sum()
    if toxic in (0, texts["n"].sum()):
        return 0.0
    f1 = (2 * texts["hits"].cumsum() / (texts["n"].cumsum() + toxic)).to_numpy()
    best = int(np.argmax(f1))
    return float(texts.index[best] + texts.index[min(best + 1, len(texts) - 1)]) / 2000


def fit(rows: pd.DataFrame, rounds: int = 8, seed: int = 7) -> ToxicityModel:
    """Train on columns ``text``, ``lang`` and ``toxic`` in memory; every fifth row only sets thresholds."""
    rows = rows.sample(frac=1, random_state=seed).reset_index(drop=True)
    held = np.arange(len(rows)) % 5 == 4
    numbers, learned = _Numbers(seed), rows[~held]
    texts, wanted = Texts(list(learned["text"])), learned["toxic"].to_numpy(np.float32)
    for turn in range(rounds):
        _learn(numbers, texts, wanted, _share(wanted.sum(), len(wanted)), np.random.default_rng([seed, turn]))
    model = numbers.model(_letter_profiles(_letters_by_language(rows)))
    _calibrate(model, _outputs(model, rows[held] if held.any() else rows).assign(n=1))
    return model


def _share(toxic: float, texts: int) -> float:
    return min(max(toxic / texts, 5e-4), 1 - 5e-4)


def fit_on_documents(documents: DataFrame, labels: DataFrame, rounds: int = 8, seed: int = 7) -> ToxicityModel | None:
    """Learn from all documents that ``labels`` marks 0 or 1 in ``toxic``; None without both kinds.

    A fifth of them, chosen by a hash, only sets thresholds.
    """
    marked = labels.select("doc_id", "toxic").filter(F.col("toxic").isin(0, 1))
    place = F.xxhash64("doc_id", "text").alias("place")
    # A merge join, as the labels may be too many for one machine.
    rows = saved(_perhaps_labelled(documents, marked).join(marked.hint("merge"), "doc_id").select("text", "lang", "toxic", place), "toxicity-texts")
    texts, toxic, letters = rows.agg(F.count("*"), F.sum("toxic"), F.sum(F.length("text"))).first()
    if not texts or toxic in (0, texts):
        return None
    held = F.pmod("place", F.lit(5)) == 4
    shards = _shards(rows.filter(~held), math.ceil(max(texts / SHARD_TEXTS, (letters or 0) / SHARD_LETTERS)))
    numbers = _Numbers(seed)
    for turn in range(rounds):
        _learn_side_by_side(numbers, shards, _share(toxic, texts), [seed, turn])

    def count_letters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_letters_by_language(batch) for batch in batches if len(batch))

    counts = rows.select("lang", "text").mapInPandas(count_letters, "lang string, letter int, n long")
    model = numbers.model(_letter_profiles(counts.groupBy("lang", "letter").agg(F.sum("n").alias("n")).toPandas()))

    def outputs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_outputs(model, batch) for batch in batches if len(batch))

    def found(part: DataFrame) -> pd.DataFrame:
        each = part.select("text", "toxic").mapInPandas(outputs, "language int, output long, toxic long")
        return each.groupBy("language", "output", "toxic").agg(F.count("*").alias("n")).toPandas()

    unseen = found(rows.filter(held))
    _calibrate(model, unseen if len(unseen) else found(rows))
    return model


def _perhaps_labelled(documents: DataFrame, marked: DataFrame) -> DataFrame:
    """All labelled documents and few others, so that a join need not move the texts of the rest.

    Each labelled id sets one of ``ID_BITS`` bits; documents whose bit is not set are left out.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(ID_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    words = marked.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    found = documents.select("doc_id", "text", "lang", F.shiftright(place, 6).alias("word")).join(F.broadcast(words), "word")
    return found.filter(F.getbit("bits", (place % 64).cast("int")) == 1).drop("word", "bits")


def _shards(rows: DataFrame, number: int) -> DataFrame:
    """The texts dealt into ``number`` shards, each stored as one row, split into words once for all passes.

    Rows are compressed here and not by Parquet, as each executor would hold every one of them in full several times.
    """

    def prepare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["place", "toxic"])
        arrays = pickle.dumps(vars(Texts(list(part["text"]))))
        packed = len(arrays), pa.compress(arrays, "zstd", asbytes=True)
        content = pickle.dumps((packed, part["toxic"].to_numpy(np.float32)))
        return pd.DataFrame({"shard": part["shard"].iloc[:1], "content": [content]})

    shard = F.pmod(F.shiftright("place", 8), F.lit(number)).cast("int").alias("shard")
    dealt = rows.select(shard, "place", "text", "toxic").groupBy("shard")
    return saved(dealt.applyInPandas(prepare, "shard int, content binary"), "toxicity-shards", compression="none")


def _learn_side_by_side(numbers: _Numbers, shards: DataFrame, toxic_share: float, seed: list[int]) -> None:
    """One pass over all shards, each starting from ``numbers``, which then become the mean of what changed."""
    exact = 2.0**20  # whole numbers add up to the same mean in any order

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, content in zip(batch["shard"], batch["content"]):
                (size, arrays), wanted = pickle.loads(content)
                texts = Texts([])
                vars(texts).update(pickle.loads(pa.decompress(arrays, size, "zstd")))
                own = copy(numbers)
                own.both = numbers.both.copy()
                _learn(own, texts, wanted, toxic_share, np.random.default_rng([*seed, shard]))
                changed = np.flatnonzero((own.both != numbers.both).any(axis=(0, 2)))
                values = np.rint(np.hstack(own.both[:, changed]) * exact).astype(np.int64)
                yield pd.DataFrame({"row": changed, "values": list(values)})

    means = [F.avg(F.col("values")[i]).alias(f"mean{i}") for i in range(2 * SIZE)]
    merged = shards.mapInPandas(learn, "row int, values array<long>").groupBy("row").agg(*means).toPandas()
    values = merged.drop(columns="row").to_numpy(float) / exact
    numbers.both[:, merged["row"]] = np.stack(np.split(values, 2, axis=1))


def toxicity(text: Column, model: ToxicityModel | None) -> Column:
    """Score of each whole text, 0 to 1; null and empty texts count as texts without words.

    Without a model (no labels to learn from) every score is 0.
    """
    if model is None:
        return F.lit(0.0)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [model.score(list(texts.iloc[i : i + TEXTS_AT_ONCE])) for i in range(0, len(texts), TEXTS_AT_ONCE)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    # Marked as not deterministic so that a filter on the result does not run the model a second time.
    return F.pandas_udf(score, "double").asNondeterministic()(text)
