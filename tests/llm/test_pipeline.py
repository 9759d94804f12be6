"""The corpus pipeline from documents to token ids, on made-up rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from clickwise.llm import ngram_join

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def made_up_documents(labelled: bool) -> list[tuple]:
    rng = random.Random(3)
    words = {lang: ["".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(300)]
             for lang, letters in (("en", "abcdefgh"), ("xx", "stuvwxyzé"))}
    text = lambda lang, n: " ".join(rng.choice(words[lang]) for _ in range(n))
    rows = [(i, text(lang, 80), lang if labelled and i % 5 else None, "s", 0) for i in range(40) for lang in [("en", "xx")[i % 2]]]
    passage = text("en", 60)
    rows += [(100, None, None, None, None), (101, "", "en", "s", 0), (102, "12 34 !", "en", "s", 0), (None, text("en", 70), "en", None, 1),
             (103, rows[0][1], None, "s", 0), (104, rows[1][1] + " end", None, "s", 0), rows[2], rows[2], (3, "a smaller row of this id", None, None, 0),
             (105, f"{text('en', 20)}\n{passage}", None, "s", 0), (106, f"{text('xx', 20)}\n{passage}\n{text('xx', 9)}", None, "s", 0),
             (107, text("xx", 40) + " an item of the benchmark that leaked into a document word by word " + text("xx", 40), None, "s", 0)]
    return rows


@pytest.mark.parametrize("labelled", [True, False])
def test_all_stages(spark, tmp_path, labelled):
    spark.createDataFrame(made_up_documents(labelled), SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "An item of the benchmark that leaked into a document, word by word.")], "item_id bigint, text string") \
        .write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = [r.doc_id for r in got]
    assert sorted(i for i in ids if i is not None) == [*range(40), 105, 106] and ids.count(None) == 1
    assert all(r.n_tokens > 0 for r in got)
    if labelled:
        assert all(r.lang == ("en", "xx")[r.doc_id % 2] for r in got if r.doc_id is not None and r.doc_id < 40 and r.doc_id != 3)


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def python_steps(df, capsys) -> int:
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    return plan.count("ArrowEvalPython") + plan.count("MapInPandas")


def test_languages_are_predicted_once(spark, capsys):
    docs = spark.createDataFrame(made_up_documents(True), SCHEMA)
    assert python_steps(corpus_pipeline.keep_known_languages(spark, docs, ""), capsys) == 1


def test_near_duplicates_keep_one_python_worker_for_a_task(spark, capsys, monkeypatch):
    steps, materialize = [], ngram_join.materialize

    def seen(df):
        steps.append(python_steps(df, capsys))
        return materialize(df)

    monkeypatch.setattr(ngram_join, "materialize", seen)
    docs = spark.createDataFrame(made_up_documents(True), SCHEMA)
    assert ngram_join.near_duplicates(docs).count() == docs.count()
    assert max(steps) == 1
