"""Periodic runs, source divergence and vector near duplicates against plain versions."""

from __future__ import annotations

import os
import random

import duckdb
import numpy as np
import pytest

from clickwise.llm import periodic_runs, queries, source_divergence, vector_dedup
from tests.llm import brute


def looping_texts(seed: int) -> list[str | None]:
    """Made-up texts over few words, half of them with a sequence repeated up to nine times."""
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", " \n\t ", "a", "a " * 5, "a " * 6, "　 a b " * 4, "x y " * 5000 + "x"]
    for _ in range(200):
        words = [rng.choice("abcdefgh"[:rng.randint(1, 8)]) for _ in range(rng.randint(0, 60))]
        if rng.random() < 0.5:
            words[5:5] = words[:rng.randint(1, 6)] * rng.randint(1, 9)
        texts.append(rng.choice((" ", "\n", " \t")).join(words))
    return texts


@pytest.mark.parametrize("repeats", [2, 3, 4])
def test_runs_match_a_plain_search(repeats):
    texts = [(t or "").encode().split() for t in looping_texts(repeats)]
    assert periodic_runs.find_runs(texts, 6, repeats) == [brute.runs(t, 6, repeats) for t in texts]


def test_collapsed_texts_keep_the_first_period(spark):
    texts = looping_texts(1)
    rows = [(None if i == 9 else i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id bigint, text string, runs string, start int").repartition(3)
    for row in periodic_runs.collapse_runs(docs).collect():
        words = (texts[9 if row.doc_id is None else row.doc_id] or "").encode().split()
        runs = [(r.start, r.length, r.period) for r in row.runs]
        assert runs == brute.runs(words, 6, 4)
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert row.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.run_report(docs.limit(0)).collect() == []


def sources_match(spark, docs) -> int:
    con = duckdb.connect()
    con.register("documents", docs.select("text", "lang", "source").toPandas())
    got = [tuple(r) for r in source_divergence.audit_sources(docs).collect()]
    assert sorted(got) == sorted(con.sql(source_divergence.SOURCE_DIVERGENCE_SQL).fetchall())
    return len(got)


def test_source_divergence_matches_sql(spark, odd, monkeypatch):
    docs = queries.documents(spark, odd)
    assert sources_match(spark, docs) > 0
    rng = random.Random(2)
    rows = [(" ".join(rng.choice(["Aa", "aA", "é", "b1c", "d-e", "f" * 99, "g"]) for _ in range(rng.randint(0, 9))),
             rng.choice(["x", None, ""]), rng.choice(["s", "t", None, "é"]), "n", 1) for _ in range(60)]
    rows += [(None, "x", "silent", "n", 1), ("once", "rare", "a", "n", 1), ("only", "rare", "b", "n", 1)]
    made_up = spark.createDataFrame(rows, "text string, lang string, source string, term string, shard int")
    assert sources_match(spark, made_up) > 0
    monkeypatch.setattr(source_divergence, "SHARD_CELLS", 4)  # many small shards
    assert sources_match(spark, made_up) > 0
    assert source_divergence.audit_sources(made_up.limit(0)).collect() == []


def test_shares_are_exact_beyond_64_bits():
    count, size = np.array([0, 10**12, 3 * 10**14]), np.array([7, 3 * 10**12, 10**15])
    assert source_divergence.share(count, size).tolist() == [1 + 10**9 * (int(c) + 1) // int(s) for c, s in zip(count, size)]


def made_up_vectors() -> list[tuple[int | None, list[float | None] | None]]:
    """Random directions, copies, groups around a centre, pairs just above and below the limit, and unusable vectors."""
    rng = np.random.default_rng(4)
    unit = lambda x: x / np.linalg.norm(x)
    base = [unit(rng.normal(size=20)) for _ in range(700)]
    vectors = list(base)
    for k, cosine in enumerate(np.repeat([0.9005, 0.93, 0.97, 0.899], 100)):
        side = rng.normal(size=20)
        side = unit(side - (side @ base[k]) * base[k])
        vectors.append((cosine * base[k] + np.sqrt(1 - cosine**2) * side) * 10.0 ** rng.integers(-3, 4))
    vectors += [base[0]] * 50 + [unit(base[1] + 0.05 * rng.normal(size=20)) for _ in range(150)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    return rows + [(5000, None), (5001, []), (5002, [0.0] * 20), (5003, [1.0, None]), (5004, [float("nan")] * 20),
                   (5005, [float("inf"), 1.0]), (5006, [1e300, 1e300]), (5007, [1e-300, 1e-300]), (None, rows[0][1])]


def test_linked_vectors_match_all_cosines(spark, monkeypatch):
    rows = made_up_vectors()
    monkeypatch.setattr(vector_dedup, "LIST_ROWS", 60)
    monkeypatch.setattr(vector_dedup, "BLOCK", 40)
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id bigint, embedding array<double>, root int, list string")
    got = {r.vec_id: r for r in vector_dedup.near_duplicates(table.repartition(4)).collect()}
    links = brute.vector_links([(i, v) for i, v in rows if i is not None], 0.9)
    assert sum(r.n_links for r in got.values()) >= 0.99 * sum(map(len, links.values()))
    assert all(got[i].n_links <= len(near) for i, near in links.items())
    assert got[5006].component_id == got[5007].component_id == 5006 and got[5002].kept
    assert len({got[i].component_id for i in range(1100, 1150)} | {got[0].component_id}) == 1
    assert all(r.kept == (r.component_id == i) for i, r in got.items() if i is not None)
    assert vector_dedup.near_duplicates(table.limit(0)).collect() == []


def test_stored_vectors_give_a_row_each(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert queries.near_duplicate_vectors(spark, base).count() == spark.read.parquet(f"{base}/embeddings.parquet").count()
