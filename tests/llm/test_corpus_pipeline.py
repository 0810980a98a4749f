from __future__ import annotations

import corpus_pipeline
from rows import documents, words


def test_documents_stay_when_none_names_its_language(spark):
    rows = documents(spark, [(1, "some text"), (2, "漢字"), (3, "12 %% --"), (4, ""), (5, None)])
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, rows, "").collect()) == [1, 2]


def test_all_stages_on_odd_and_empty_tables(spark, scratch):
    lines = {"en": "the dog and the cat do not sleep because it is still warm ", "de": "der hund und die katze schlafen nicht weil es warm ist "}
    rows = [(i, lines[lang] + " ".join(words(i, 30)), lang, f"s{i % 3}") for i, lang in enumerate(["en", "de"] * 20)]
    rows += [(50, rows[0][1], None, "s1"), (51, None), (52, ""), (53, "12 --"), (None, lines["de"] + "sehr", None, None), rows[1]]
    labels = "doc_id long, quality int, toxic int"
    for name, table in {"odd": rows, "empty": []}.items():
        documents(spark, table).write.parquet(f"{scratch}/{name}/documents.parquet")
        spark.createDataFrame([(1, 1, 0)], labels).limit(len(table)).write.parquet(f"{scratch}/{name}/labels.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, f"{scratch}/odd").collect()}
    assert packed <= {None, *range(40)} and len(packed) > 20  # the copy, and texts without letters, are gone
    assert corpus_pipeline.run(spark, f"{scratch}/empty").count() == 0


def test_the_caller_can_name_the_languages(spark):
    rows = [(i, text, lang) for i in range(30) for text, lang in [("the dog and the cat", "en"), ("der hund und die katze", "de")]]
    table = documents(spark, [(*r, None) for r in [*rows, (99, "die katze und der hund", None)]])
    kept = corpus_pipeline.keep_known_languages(spark, table, "", ["de"]).collect()
    assert len(kept) == 31 and {r.lang for r in kept} == {"de"}
