from __future__ import annotations

import os

import pytest

from fleetmart.llm import token_counts
from rows import documents, words


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


TEXTS = [
    None,
    "",
    " ",
    "   ",
    "a",
    "it's  what   we'll\n say\n \n now,  \t  isn't it?  ",
    "a  b  c  d\x1c e \x85f",
    "end  <|endoftext|>  of <|endoftext|>text <|endo",
    "½ 12³ é漢字 \U0001f600 ́x",
    "x" * 30_000,
    " ".join(words(3, 20_000)),
    "the same words the same words",
    "the same words the same words",
]


@pytest.mark.parametrize(("table_size", "held"), [(1 << 15, 1 << 18), (5, 20), (0, 1)])
def test_counts_are_those_of_the_tokenizer(spark, vocabulary_file, monkeypatch, table_size, held):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_counts, "MOST_HELD", held)
    tokenizer = Tokenizer.from_file(vocabulary_file)
    texts = TEXTS + [" ".join(words(i, 3 * i, 50)) for i in range(40)]
    table = documents(spark, list(enumerate(texts))).selectExpr("*", "1 AS n_tokens", "2 AS n_bytes").repartition(3)
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(table, vocabulary_file, 100, table_size).collect()}
    for doc_id, text in enumerate(texts):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert found[doc_id] == (len((text or "").encode()), n, n > 100), text and text[:50]


def test_frequent_words_of_all_tasks(spark):
    rows = [(i, "x common common rare%d" % i) for i in range(50)]
    assert token_counts.frequent_pretokens(documents(spark, rows).repartition(7), 1) == ["common"]


def test_no_documents(spark, vocabulary_file):
    assert token_counts.count_tokens(documents(spark, []), vocabulary_file).count() == 0
