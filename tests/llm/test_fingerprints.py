from __future__ import annotations

import re

from pyspark.sql import functions as F

from fleetmart.llm import fingerprints as fp
from rows import documents, words


def winnowed(text: str, piece_hashes: dict[str, int]) -> list[tuple[int, int]]:
    """Rightmost smallest hash of every window with its position, as plain loops."""
    values = [0] * (fp.GRAM - 1) + [piece_hashes[p] for p in pieces(text)]
    grams = []
    for i in range(fp.GRAM - 1, len(values)):
        rolled = 0
        for value in values[i - fp.GRAM + 1 : i + 1]:
            rolled = (rolled * fp.BASE + value) % fp.PRIME
        grams.append(rolled)
    found = []
    for end in range(1, len(grams) + 1):
        start = max(0, end - fp.WINDOW)
        smallest = min(grams[start:end])
        place = max(i for i in range(start, end) if grams[i] == smallest)
        if (smallest, place) not in found:
            found.append((smallest, place))
    last = (grams[-1], len(grams) - 1) if grams else None
    return found + [last] * (last is not None and last not in found)


def pieces(text: str) -> list[str]:
    cut = []
    for word in re.findall(r"[^\s\u0e00-\U0010ffff]+|[\u0e00-\U0010ffff]", text.lower()):
        cut += [word[i : i + fp.PIECE] for i in range(0, len(word), fp.PIECE)]
    return cut


def test_windows_choose_the_rightmost_smallest_hash(spark):
    texts = [" ".join(words(i, n, 6)) for i, n in enumerate([1, 2, 3, 4, 5, 6, 7, 30, 200])] + ["aaaa" * 40, "Überlänge 漢字かな \U0001f600x", ""]
    every = spark.createDataFrame([(p,) for p in sorted({p for t in texts for p in pieces(t)})], "piece string")
    hashes = {r.piece: r.h for r in every.select("piece", F.pmod(F.xxhash64("piece"), F.lit(fp.PRIME)).alias("h")).collect()}
    for r in fp.fingerprint_documents(documents(spark, list(enumerate(texts)))).collect():
        assert [(c.hash, c.position) for c in r.chosen] == winnowed(texts[r.doc_id], hashes)


def test_a_small_addition_changes_little_at_any_length(spark):
    texts = [" ".join(words(i, n, 10**6)) for i, n in enumerate(range(24, 80))]
    added = "some more new words."
    rows = spark.createDataFrame([(t, t + " " + added, added + " " + t, t[:90] + added + t[90:]) for t in texts], "a string, b string, c string, d string")
    for r in fp.compare_texts(rows, "a", ["b", "c", "d"]).collect():
        assert min(r.near_b, r.near_c, r.near_d) > 0.7, (len(r.a), r.near_b, r.near_c, r.near_d)


def test_shared_passages_share_a_hash(spark):
    shared = words(1, fp.GRAM + fp.WINDOW - 1)
    pairs = [(i, " ".join(words(10 + i, 20) + shared + words(40 + i, 9)), " ".join(words(70 + i, i) + shared)) for i in range(25)]
    rows = spark.createDataFrame(pairs, "id long, a string, b string")
    assert fp.compare_texts(rows, "a", ["b"]).filter("near_b = 0").count() == 0


def test_texts_that_keep_their_first_half_stay_alike(spark):
    unspaced = "".join(chr(0x4E00 + 37 * i % 5000) for i in range(2000))
    texts = ["One word", "Three short words", " ".join(words(1, 9)), " ".join(words(2, 14)), " ".join(["x" * 19 + str(i % 10) for i in range(15)]), unspaced]
    rows = spark.createDataFrame([(t, t[: (len(t) + 1) // 2] + "~" * (len(t) // 2)) for t in texts], "a string, b string")
    near = [r.near_b for r in fp.compare_texts(rows, "a", ["b"]).collect()]
    assert all(0 < n < 1 for n in near), near


def test_odd_texts(spark):
    rows = spark.createDataFrame([(None, ""), (" \n", None), ("A  b", "a\nB"), ("a", "b"), ("z" * 50_000, "")], "text string, other string")
    found = fp.compare_texts(rows, "text", ["other"]).select("near_other", fp.digest(F.col("text_hashes")).alias("d")).collect()
    assert [r.near_other for r in found] == [1, 1, 1, 0, 0]
    assert found[0].d == found[1].d != found[2].d
    assert fp.fingerprint_documents(documents(spark, [])).count() == 0
