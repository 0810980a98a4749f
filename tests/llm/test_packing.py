from __future__ import annotations

import os
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from fleetmart.llm import packing
from rows import documents, words


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_token_lies_in_one_piece(spark, vocabulary_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary_file)
    texts = [None, "", " ", "a", "don't  stop\n\n now ½ 12³ <|endoftext|> é漢字 \U0001f600", "x" * 9000, " ".join(words(1, 9000))]
    texts += [" ".join(words(i, 5 * i)) for i in range(60)]
    rows = packing.pack_documents(documents(spark, list(enumerate(texts))).selectExpr("*", "1 AS start", "2 AS length"), vocabulary_file).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at == 1024 or (at < 1024 and at & (at - 1) == 0)


def test_closest_fill_matches_all_choices():
    counts = {9: 2, 7: 1, 5: 3}
    for capacity in range(0, 45):
        best = max(s for n in product(range(3), range(2), range(4)) if (s := 9 * n[0] + 7 * n[1] + 5 * n[2]) <= capacity)
        taken = packing.closest_fill(counts, capacity)
        assert sum(k * n for k, n in taken.items()) == best
        assert all(n <= counts[k] for k, n in taken.items())


def test_no_documents(spark, vocabulary_file):
    assert packing.pack_documents(documents(spark, []), vocabulary_file).count() == 0
