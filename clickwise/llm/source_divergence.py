"""How far the vocabularies of a language's sources lie apart, and which terms set a source off.

Terms are letters in a row. Every source gives each term of its language a smoothed share of its own terms; two
sources are compared by the squared differences of these shares, and a source with its whole language term by term.

A term's counts in all sources stay together in one of many shards. There, each source's counts form a segment tree over
the shard's term ids, and equal subtrees of all trees are one node. Two trees are walked together from their
roots: the same pair of nodes, wherever it occurs, is visited and priced once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickwise.llm.tasks import prepare
from clickwise.session import stored

MIN_DOCS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000  # shares are whole billionths
SHARD_CELLS = 1 << 18  # terms times sources in one shard, about
HELD_TERMS = 500_000  # counted in a task before they are handed on
# What each byte of a text stands for: A-Z count as a-z, a-z and all beyond ASCII as themselves, and other signs part terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

# Plain formulation over ``documents``, with the same columns.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents),
words AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*)::HUGEINT AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
langs AS (SELECT lang, count(term)::HUGEINT AS v, coalesce(sum(n), 0)::HUGEINT AS total
          FROM (SELECT DISTINCT lang FROM docs) LEFT JOIN kept USING (lang) GROUP BY lang),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*)::HUGEINT AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
cells AS (SELECT s.lang, s.source, k.term, coalesce(c.n, 0) AS n, sum(coalesce(c.n, 0)) OVER (PARTITION BY s.lang, s.source) AS size, k.n AS all_n
          FROM sources s JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)),
shares AS (SELECT lang, source, term, n, 1 + 1000000000 * (n + 1) // (size + v)::HUGEINT AS p,
                  1 + 1000000000 * (all_n + 1) // (total + v)::HUGEINT AS q FROM cells JOIN langs USING (lang)),
pairs AS (SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
          FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(p.value, 0)::BIGINT AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, ((p - q) * (p - q) // q)::BIGINT FROM shares WHERE n > 0 AND p > q),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank FROM found)
SELECT * FROM ranked WHERE part = 'pair' OR rank <= 200
"""


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its ``n`` occurrences there, and in how many ``docs``. Needs text, lang and source."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def rows() -> pd.DataFrame:
            """One row per language and source, with its terms in arrays."""
            part = pd.DataFrame([(*at, [t.decode("utf-8", "surrogatepass") for t in n], list(n.values()), list(map(holders.__getitem__, n))) for at, (n, holders) in found.items()],
                                columns=["lang", "source", "term", "n", "docs"])
            found.clear()
            return part

        for batch in batches:
            for text, lang, source in zip(batch["text"], batch["lang"], batch["source"]):
                occurrences, holders = found.setdefault((lang, source), (Counter(), Counter()))
                words = text.encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()
                occurrences.update(words)
                holders.update(set(words))
            if sum(len(n) for n, _ in found.values()) > HELD_TERMS:
                yield rows()
        yield rows()

    parts = docs.mapInPandas(count, "lang string, source string, term array<string>, n array<bigint>, docs array<bigint>")
    parts = parts.select("lang", "source", F.inline(F.arrays_zip("term", "n", "docs")))
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def shared_trees(leaves: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Segment trees over the rows of ``leaves``, whose length is a power of two, with equal subtrees as one node.

    Returns the values of the lowest nodes, the left and right children of the nodes of each level above, and the roots.
    """
    values, nodes = np.unique(leaves, return_inverse=True)
    nodes, levels = nodes.reshape(leaves.shape), []
    while nodes.shape[1] > 1:
        size = int(nodes.max()) + 1
        children, above = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
        levels.append((children // size, children % size))
        nodes = above.reshape(len(nodes), -1)
    return values, levels, nodes[:, 0]


def share(count: np.ndarray, size: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * (count + 1) / size), by long division so that no product leaves 64 bits."""
    result, rest = np.zeros_like(count), count + 1
    for _ in range(3):
        rest = rest * 1000
        result, rest = result * 1000 + rest // size, rest % size
    return result + 1


def tree_prices(tree: int, levels: list, roots: np.ndarray, values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """What one tree differs from each, summed over their leaves; leaves below 0 stand for no term."""
    other, a, b = np.arange(len(roots)), np.full(len(roots), roots[tree]), roots
    times = np.ones(len(roots), np.int64)
    for left, right in reversed(levels):
        other, times = np.tile(other, 2), np.tile(times, 2)
        a, b = np.concatenate([left[a], right[a]]), np.concatenate([left[b], right[b]])
        width = int(max(a.max(), b.max())) + 1
        _, first, same = np.unique((other * width + a) * width + b, return_index=True, return_inverse=True)
        summed = np.zeros(len(first), np.int64)
        np.add.at(summed, same, times)
        other, a, b, times = other[first], a[first], b[first], summed
    here = values[a] >= 0
    other, times = other[here], times[here]
    p, q = share(values[a[here]], sizes[tree]), share(values[b[here]], sizes[other])
    prices = np.zeros(len(roots), np.int64)
    np.add.at(prices, other, (p - q) ** 2 // q * times)
    return prices


def _price_shard(terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Every source against every other one of its language, over the terms of one shard."""
    names, sizes = sources["source"].to_numpy(), sources["size"].to_numpy(np.int64)
    row = pd.Series(np.arange(len(names)), names)
    # Terms in order of their total: rare ones, which most sources lack, lie together.
    order = terms.groupby("term")["n"].sum().sort_values(kind="stable").index
    column = pd.Series(np.arange(len(order)), order)
    leaves = np.full((len(names), 1 << max(0, len(order) - 1).bit_length()), -1, np.int64)
    leaves[:, :len(order)] = 0
    leaves[row[terms["source"]].to_numpy(), column[terms["term"]].to_numpy()] = terms["n"]
    values, levels, roots = shared_trees(leaves)
    found = []
    for k, name in enumerate(names):
        others = np.arange(len(names)) != k
        found.append(pd.DataFrame({"source": name, "item": names[others],
                                   "value": tree_prices(k, levels, roots, values, sizes)[others]}))
    return pd.concat(found).assign(lang=sources["lang"].iat[0])[["lang", "source", "item", "value"]]


def _share(count: str, size: str) -> Column:
    return F.expr(f"1 + CAST({SCALE} AS DECIMAL(18,0)) * CAST({count} + 1 AS DECIMAL(20,0)) div {size}")


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """What sets the sources of each language apart: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    A language keeps the terms that ``min_docs`` of its documents hold. Of part ``pair``, the item is another source of the
    language and the value their distance over all kept terms. Of part ``term``, it is a term more frequent in the source than
    in its language, and only the first ``top_terms`` are listed. Higher values come first, then smaller items. Null texts,
    languages and sources count as empty ones; each row is a document of its own. Languages without kept terms
    have pairs of distance 0, and an empty table gives no rows. Needs text, lang and source; other columns are ignored.
    """
    prepare(docs.sparkSession)
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    everywhere = Window.partitionBy("lang", "term")
    kept = stored(term_counts(texts).select("lang", "source", "term", "n", F.sum("n").over(everywhere).alias("all_n"),
                                            F.sum("docs").over(everywhere).alias("all_docs")).filter(F.col("all_docs") >= min_docs), "terms")
    found = texts.select("lang", "source").distinct().join(
        kept.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
    langs = found.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"), F.coalesce(F.sum("n"), F.lit(0)).alias("all_n")).join(
        kept.select("lang", "term").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left")
    terms = F.coalesce("terms", F.lit(0))
    sources = stored(found.join(langs, "lang").select(
        "lang", "source", (F.coalesce("n", F.lit(0)) + terms).alias("size"), (F.col("all_n") + terms).alias("all_size"),
        (1 + F.floor(terms * F.col("sources") / SHARD_CELLS)).cast("int").alias("shards")), "sources")

    shards = sources.select("lang", "shards").distinct()
    dealt = kept.join(shards, "lang").select("lang", "source", "term", "n", F.pmod(F.xxhash64("term"), "shards").cast("int").alias("shard"))
    every = sources.select("lang", "source", "size", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"))
    pairs = (dealt.groupBy("lang", "shard").cogroup(every.groupBy("lang", "shard"))
             .applyInPandas(_price_shard, "lang string, source string, item string, value bigint")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    higher = (kept.join(sources, ["lang", "source"])
              .select("lang", "source", "term", _share("n", "size").alias("p"), _share("all_n", "all_size").alias("q")).filter("p > q"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    marks = higher.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                          F.expr("(p - q) * (p - q) div q").alias("value")).withColumn("rank", F.row_number().over(order))
    return pairs.unionByName(marks.filter(F.col("rank") <= top_terms))
