"""Stages of the document pipeline on small made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(12)) for x in "abcd")
    rows = [(None, a), (7, a), (7, c), (1, a), (5, b), (5, b), (None, d), (None, d), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, a), (5, b), (7, c), (None, d), (None, None)], key=str)


def test_clear_texts_decide_the_language(spark):
    draw = random.Random(1)
    words = {"aa": ["banana", "bandana", "ananas", "panama"], "bb": ["kiwi", "wiki", "kilo", "tiki"]}
    rows = [(lang, " ".join(draw.choices(words[lang], k=30))) for lang in words for _ in range(20)]
    odd = [("bb", rows[0][1]), (None, rows[30][1]), ("aa", "x"), ("bb", "x"), ("aa", "12 !"), ("aa", None)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows + odd)], "doc_id long, lang string, text string")
    got = {r.doc_id: r.lang for r in corpus_pipeline.language(spark, docs, "").collect()}
    assert got == {i: lang for i, lang in enumerate([r[0] for r in rows] + ["aa", "bb", "aa", "bb"])}


def test_stages_keep_columns_that_have_names_of_their_own(spark, tmp_path):
    names = ["lang_pred", "text_bytes", "row_id", "clean_text", "size", "weight", "source_size", "document", "a.b"]
    text = "banana bandana ananas panama kiwi wiki kilo tiki lemon melon"
    rows = [(i, f"{text} w{i} x{i} y{i} z{i} u{i} v{i}", "aa", f"s{i % 2}", *[f"{n}{i}" for n in names]) for i in range(8)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, str(tmp_path)).collect()
        assert got and all(tuple(r) in rows for r in got), name
        assert stage(spark, docs.where("doc_id > 9"), str(tmp_path)).collect() == [], name
