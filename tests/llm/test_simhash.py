from __future__ import annotations

import random

import numpy as np
import pytest

from fleetmart.llm import simhash
from fleetmart.llm.components import component_of_nodes
from rows import documents, words


def reference_fingerprint(text: str | None) -> int:
    """The fingerprint as a plain loop over shingles and bits."""
    from xxhash import xxh64

    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        lowered = lowered.replace(space, " ")
    parts = [w for w in lowered.split(" ") if w]
    if not parts:
        return 0
    shingles = [" ".join(parts[i : i + 4]) for i in range(max(1, len(parts) - 3))]
    hashes = [xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(bits: dict[int, int], most: int) -> dict[int, int]:
    """Compares all pairs."""
    low = {i: i for i in bits}
    changed = True
    while changed:
        changed = False
        for i in bits:
            for j in bits:
                if (bits[i] ^ bits[j]).bit_count() <= most and low[j] < low[i]:
                    low[i], changed = low[j], True
    return low


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b c", "A\tb\x0bc\x0cd e", "É é İ   x y z", "a " * 5000])
def test_fingerprint_by_definition(text):
    assert simhash.fingerprint(text, 4) == reference_fingerprint(text)


@pytest.mark.parametrize("most", [2, 3, 4, 6])
def test_every_near_pair_shares_a_key(most):
    draw = random.Random(most)
    masks = simhash.chain_masks(most)
    for _ in range(3000):
        apart = sum(1 << b for b in draw.sample(range(64), draw.randint(0, most)))
        assert any(not apart & m for m in masks)


def test_groups_match_all_pairs(spark):
    text = words(1, 400)
    rows = [(10, " ".join(text)), (7, " ".join(text)), (7, " ".join(text)), (8, None), (3, ""), (9, "  ")]
    for i in range(40):  # near copies: chains of small edits
        text = text.copy()
        text[(37 * i) % 400] = f"edit{i}"
        rows.append((100 - i, " ".join(text)))
    rows += [(200 + i, " ".join(words(50 + i, 80))) for i in range(30)]
    found = simhash.near_duplicate_groups(documents(spark, rows)).collect()
    bits = {i: reference_fingerprint(t) for i, t in rows}
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found} == smallest_reachable(bits, 4)
    assert all(r.simhash % (1 << 64) == bits[r.doc_id] for r in found)


def test_one_document_of_each_group_stays(spark):
    copy = " ".join(words(2, 60))
    rows = documents(spark, [(5, copy), (4, copy), (4, copy), (6, " ".join(words(3, 60))), (None, copy)]).selectExpr("*", "1 AS simhash", "2 AS component_id")
    kept = simhash.one_per_group(rows)
    assert kept.columns == rows.columns
    assert sorted(r.doc_id for r in kept.collect()) == [4, 6]


def test_missing_and_repeated_ids_neither_keep_copies_nor_lose_texts(spark):
    a, b, c = (" ".join(words(i, 60)) for i in (2, 3, 4))
    kept = simhash.one_per_group(documents(spark, [(None, a), (None, a), (None, b), (7, b), (7, c), (8, c)]))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(0, a), (7, b), (7, c)])


def test_no_documents(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(7, 7)]
    found = {r.node: r.root for r in component_of_nodes(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(101, 161)}, **{i: 7 for i in range(200, 260)}}


def test_frequent_keys_lose_no_link(monkeypatch):
    draw = np.random.default_rng(3)
    for most in (2, 16):
        monkeypatch.setattr(simhash, "MOST_COMPARED", most)
        centres = draw.integers(0, 1 << 36, 9)
        bits = np.unique([int(c) ^ sum(1 << int(b) for b in draw.integers(0, 36, 4)) for c in centres for _ in range(60)]).astype(np.uint64)

        def groups(links) -> set:
            root = {int(b): int(b) for b in bits}

            def find(x: int) -> int:
                while root[x] != x:
                    x = root[x]
                return x

            for a, b in links:
                root[find(int(a))] = find(int(b))
            members: dict = {}
            for b in root:
                members.setdefault(find(b), set()).add(b)
            return {frozenset(m) for m in members.values()}

        every = [(a, b) for i, a in enumerate(bits) for b in bits[:i] if int(a ^ b).bit_count() <= 4]
        assert groups(zip(*simhash._links_within_keys(np.zeros(len(bits), np.int64), bits, 4))) == groups(every)
