"""Language and toxicity models on made-up texts, with rows held out from learning."""

from __future__ import annotations

import math
import os
import pickle
import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetmart.llm import language_id, toxicity
from rows import documents

SENTENCES = {
    "de": "der hund und die katze schlafen nicht weil es heute noch so warm ist",
    "en": "the dog and the cat do not sleep because it is still so warm today",
    "fr": "le chien et le chat ne dorment pas parce que nous avons encore chaud",
}
ODD_TEXTS = [None, "", "12 %% -- ² ³ ½ ① Ⅷ", "x" * 100_000, "漢字 かな"]


def text(lang: str, seed: int, n: int = 30) -> str:
    return " ".join(random.Random(seed).choices(SENTENCES[lang].split(), k=n))


@pytest.fixture(scope="module")
def vocabulary():
    return language_id.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_word_probability_sums_all_segmentations():
    vocabulary = ["▁", "▁a", "a", "b", "ab", "ba", "bab"]
    model = language_id.fit(pd.DataFrame({"lang": ["x"] * 3, "word": ["ab", "abab", "b"], "n": [5, 2, 1]}), vocabulary)
    chance = {}
    for piece in vocabulary:
        hashed = list(language_id._hashes(np.array([[ord(c) for c in piece]], np.uint32)))[-1][0, 0]
        chance[piece] = model.chances[np.searchsorted(model.pieces, hashed), 0]

    def total(rest: str) -> float:
        return 1.0 if not rest else sum(p * total(rest[len(piece) :]) for piece, p in chance.items() if rest.startswith(piece))

    for word in ("ab", "abab", "babab"):
        assert model.word_scores([word])[0, 0] == pytest.approx(math.log(total("▁" + word)))


def test_languages_of_held_out_texts(spark, vocabulary):
    rows = [(i, text(lang, i), lang) for i, lang in enumerate(list(SENTENCES) * 40)]
    learned = documents(spark, [(*r, None) for r in rows[:60]] + [(900, "not labelled", None, None), (901, None, "en", None)])
    model = language_id.fit_on_documents(learned, vocabulary)
    asked = documents(spark, rows[60:] + [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)]).withColumn("score", F.lit("kept"))
    found = {r.doc_id: r for r in asked.select("*", language_id.language_of(F.col("text"), model).alias("found")).collect()}
    assert all(found[i].found.lang == lang and 0 < found[i].found.score <= 1 for i, _, lang in rows[60:])
    assert [found[1000 + i].found.lang for i in range(3)] == ["und"] * 3
    assert all(found[1000 + i].found.lang in SENTENCES and found[1000].score == "kept" for i in (3, 4))


def test_words_are_letters_only():
    assert language_id._letters("x² is ½ of_it, 3rd Ⅷ été") == ["x", "is", "of", "it", "rd", "été"]


def test_language_without_anything_to_learn(spark, vocabulary):
    rows = documents(spark, [(1, "some text")])
    assert language_id.fit_on_documents(rows, vocabulary) is None
    assert rows.select(language_id.language_of(F.col("text"), None)["lang"]).first()[0] == "und"
    assert language_id.fit_on_documents(documents(spark, []), vocabulary) is None


def test_toxicity_of_held_out_texts(spark):
    draw = random.Random(5)

    def row(i: int) -> tuple:
        lang, bad = list(SENTENCES)[i % 3], i % 4 == 0
        parts = text(lang, i, 40).split()
        if bad:  # made-up insults: one stem with changing endings
            parts[draw.randrange(40)] = "grumblo" + draw.choice(["a", "en", "ing", "t", "s"])
        return i, " ".join(parts), lang, None

    rows = [row(i) for i in range(700)]
    labels = spark.createDataFrame([(i, None, int(i % 4 == 0)) for i in range(500)] + [(None, 1, 1), (3, 1, None)], "doc_id long, quality int, toxic int")
    model = toxicity.fit_on_documents(documents(spark, rows[:500]), labels)
    asked = documents(spark, rows[500:] + [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)])
    found = {r.doc_id: r.s for r in asked.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("s")).collect()}
    wrong = [i for i, s in found.items() if i < 1000 and (s >= toxicity.TOXIC_FROM) != (i % 4 == 0)]
    assert len(wrong) <= 4
    assert all(0 <= s <= 1 for s in found.values())
    assert found[1000] == found[1001] < toxicity.TOXIC_FROM


def test_toxicity_learns_from_every_labelled_text(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SHARD_TEXTS", 1500)
    toxic = [i % 2 for i in range(5000)]  # "grumblo" is a made-up insult
    rows = [(i, text("en", i, 6) + " grumblo" * toxic[i], "en", None) for i in range(5000)]
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    learned = []
    pass_over_shards = toxicity._learn_side_by_side
    monkeypatch.setattr(toxicity, "_learn_side_by_side", lambda n, shards, *rest: learned.append(shards) or pass_over_shards(n, shards, *rest))
    model = toxicity.fit_on_documents(documents(spark, rows), labels, rounds=2)
    counts = sum(toxicity.letter_counts(r[1]) for r in rows) + 0.5
    assert model.letters[0] == pytest.approx(np.log(counts / counts.sum()))
    sizes = [len(pickle.loads(r.content)[1]) for r in learned[0].collect()]
    places = documents(spark, rows).select(F.xxhash64("doc_id", "text")).collect()
    assert len(sizes) == 4 and sum(sizes) == sum(place % 5 != 4 for (place,) in places)  # the others set thresholds
    assert [s >= toxicity.TOXIC_FROM for s in model.score([r[1] for r in rows[:100]])] == [t == 1 for t in toxic[:100]]


def test_convolution_and_pooling_equal_a_plain_loop():
    rows = pd.DataFrame({"text": [text("en", i, 12) for i in range(40)], "lang": "en", "toxic": [i % 2 for i in range(40)]})
    model = toxicity.fit(rows, rounds=1)
    texts = ["", None, "dog", "the dog sleeps", "warm " * 9, text("de", 1), "x" * 50]
    for value, raw in zip(texts, model.raw(toxicity.Texts(texts))):
        split = toxicity._words((value or "").lower())
        vectors = [sum(model.embeddings[row] for row in toxicity._buckets([w])[0]) for w in split] or [np.zeros(toxicity.SIZE)]
        vectors += [np.zeros(toxicity.SIZE)] * 2  # a filter may reach beyond the last word
        highest = []
        for filters in model.filters:
            for f in range(toxicity.FILTERS):
                places = range(len(vectors) - 2)
                highest.append(max(sum(vectors[at + i] @ filters[i][:, f] for i in range(len(filters))) for at in places))
        expected = np.maximum(np.array(highest) + model.biases, 0) @ model.weights + model.offset
        assert raw == pytest.approx(expected, abs=1e-4)


def test_many_different_words_take_little_memory():
    letters = "abcdefghij"
    words = ["".join(letters[int(d)] for d in str(i)) + "xyz" for i in range(10**5, 2 * 10**5)]
    tracemalloc.start()
    try:
        texts = toxicity.Texts([" ".join(words)])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(texts.buckets) == len(words) + 1
    assert peak < 500 * len(words)
    some = [0, 4_999, 5_000, 99_999]  # on both sides of a block's end
    assert all((texts.buckets[1 + i] == toxicity._buckets([words[i]])[0]).all() for i in some)


def test_a_word_is_known_by_its_stem():
    first, second = (set(row) - {0} for row in toxicity._buckets(["grumbloing", "grumbloed"]))
    assert len(first & second) == 5 + 4  # letter 4-grams from "<gru" to "mblo", stems from "grum" to "grumblo"


def test_toxicity_without_labels(spark):
    rows = documents(spark, [(1, "some text")])
    model = toxicity.fit_on_documents(rows, spark.createDataFrame([], "doc_id long, toxic int"))
    assert model is None and rows.select(toxicity.toxicity(F.col("text"), model)).first()[0] == 0
