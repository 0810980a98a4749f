from __future__ import annotations

import pytest

from fleetmart.llm import source_mix
from rows import documents


def expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Reshare by weight until no source is above three times its size."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        rest = sum(weight[s] for s in names if s not in full)
        share = {s: 3.0 * sizes[s] if s in full else left * weight[s] / rest for s in names}
        over = {s for s in names if s not in full and share[s] > 3 * sizes[s]}
        if not over:
            return share
        full |= over


@pytest.fixture(scope="module")
def corpus(spark):
    rows = []
    for source, n, length in [("a", 300, 20), ("b", 2000, 7), ("é", 5, 3), ("Z", 40, 100), (None, 60, 11), ("", 3, 0)]:
        rows += [(len(rows) + i, "x\t" * length, "en", source) for i in range(n)]
    return documents(spark, [*rows, (90_000, None, None, "a"), (90_001, "one", None, "b"), (90_001, "one", None, "b")])


def test_targets_and_taken_words(spark, corpus):
    rows = source_mix.mix_sources(corpus).collect()
    assert len(rows) == corpus.count()
    sizes, taken, targets = {}, {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        targets[r.source] = r.target
        assert 0 <= r.taken <= 3 * r["size"]
    assert targets == pytest.approx(expected_targets(sizes))
    assert taken == {s: pytest.approx(t, abs=1) for s, t in targets.items()}
    assert all(r.source_size == sizes[r.source] for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, source_mix.mix_sources(corpus.repartition(7)).collect()))


def test_mixed_documents_keep_columns_and_repeat(spark, corpus):
    mixed = source_mix.mixed_documents(corpus.selectExpr("*", "1 AS copies", "2 AS copy"))
    assert mixed.columns == [*corpus.columns, "copies", "copy"]
    words = mixed.filter("source = 'Z'").count() * 100
    target = source_mix.mix_sources(corpus).filter("source = 'Z'").first().target
    assert abs(words - target) <= 100


def test_rows_without_an_id_are_repeated_by_their_own_share(spark):
    rows = [(None, f"{source}{i} " + "x " * 9, None, source) for source, n in (("a", 10), ("b", 100)) for i in range(n)]
    mixed = source_mix.mixed_documents(documents(spark, rows))
    assert {r.source: r["count"] for r in mixed.groupBy("source").count().collect()} == {"a": 30, "b": 80}


def test_no_documents_and_no_words(spark):
    assert source_mix.mix_sources(documents(spark, [])).count() == 0
    assert [r.taken for r in source_mix.mix_sources(documents(spark, [(1, None), (2, " ")])).collect()] == [0, 0]
