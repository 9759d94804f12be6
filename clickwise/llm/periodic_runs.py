"""Periodic runs of words: places where a text repeats a short sequence over and over.

Generated and scraped texts get stuck in loops. A run is a stretch of words with a smallest period that no neighbouring
word extends. It ends in a square ww whose next word breaks the period, so the suffixes at both halves share exactly
|w| words. The enhanced suffix array lists such pairs without a tree: each LCP value parts an interval of suffixes in two, and for
the suffixes of the smaller side the inverse array tells whether the one |w| words on or back lies on the other side. Rotating
a square to the left as long as it stays one gives the whole run.

Only words in sequences that a text holds twice take part, which leaves most texts without a suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.shingles import mix
from clickwise.llm.tasks import in_parts, prepare

MIN_LENGTH = 6
MIN_REPEATS = 4
PART_CHARS = 1 << 20  # of texts searched together
CHUNK = 1 << 20  # suffixes looked up together


def gram_length(min_length: int, min_repeats: int) -> int:
    """How long a sequence may be so that each one inside a run occurs twice in it."""
    return min(max(min_length, min_repeats * q) - 2 * q + 1 for q in range(1, min_length + 1))


def repeating_words(words: np.ndarray, gram: int) -> np.ndarray:
    """Which words lie in a sequence of ``gram`` words that occurs more than once. Equal hashes only add words."""
    hashes = np.zeros(max(0, len(words) - gram + 1), np.uint64)
    for k in range(gram):
        hashes = mix(hashes + words[k:k + len(hashes)].astype(np.uint64) + np.uint64(1))
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    inside = np.zeros(len(words) + 1, np.int64)
    if len(twice):
        at = np.flatnonzero(np.isin(hashes, twice))
        inside[at] += 1
        inside[at + gram] -= 1
    return np.cumsum(inside[:-1]) > 0


def suffix_order(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array and its inverse, by ranking prefixes of twice the length in each turn."""
    rank, width = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while True:
        following = np.zeros_like(rank)
        following[:-width] = rank[width:] + 1
        key = rank * (len(text) + 1) + following
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.concatenate([[False], np.diff(key[order]) != 0]))
        if rank[order[-1]] == len(text) - 1 or width >= len(text):
            return order, rank
        width = min(2 * width, len(text))


def common_prefixes(text: list[int], order: list[int], rank: list[int]) -> list[int]:
    """For each place in the order, how many words its suffix shares with the one before; -1 for the first."""
    shared, h, n = [-1] * len(text), 0, len(text)
    for i, r in enumerate(rank):
        if r:
            j = order[r - 1]
            while i + h < n and j + h < n and text[i + h] == text[j + h]:
                h += 1
            shared[r] = h
            h = max(0, h - 1)
        else:
            h = 0
    return shared


def _intervals(shared: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each place k the interval that ``shared[k]`` parts: suffixes left[k] to k - 1, and k to right[k] - 1."""
    left, right, stack = [0] * len(shared), [len(shared)] * len(shared), [0]
    for k in range(1, len(shared)):
        while shared[stack[-1]] > shared[k]:
            right[stack.pop()] = k
        left[k] = stack[-1]
        stack.append(k)
    return np.array(left), np.array(right)


def last_squares(text: np.ndarray) -> Iterator[tuple[int, int]]:
    """``(end, period)`` of every square whose next word breaks its period."""
    order, rank = suffix_order(text)
    shared = common_prefixes(text.tolist(), order.tolist(), rank.tolist())
    left, right = _intervals(shared)
    depth = np.array(shared)
    parted = np.flatnonzero(depth > 0)
    left_smaller = parted - left[parted] <= right[parted] - parted
    # The smaller side is walked, the other one is where the partner has to be.
    first, last = np.where(left_smaller, (left[parted], parted), (parted, right[parted]))
    low, high = np.where(left_smaller, (parted, right[parted]), (left[parted], parted))
    sizes = last - first
    turns = np.cumsum(sizes) // CHUNK
    for part in np.split(np.arange(len(parted)), np.flatnonzero(np.diff(turns)) + 1):
        each = np.repeat(part, sizes[part])
        place = np.arange(len(each)) - np.repeat(np.cumsum(sizes[part]) - sizes[part], sizes[part]) + first[each]
        start, period = order[place], depth[parted[each]]
        for shift in (period, -period):
            partner = start + shift
            inside = np.flatnonzero((partner >= 0) & (partner < len(text)))
            met = rank[partner[inside]]
            hit = inside[(met >= low[each[inside]]) & (met < high[each[inside]])]
            yield from zip((np.maximum(start, partner)[hit] + period[hit]).tolist(), period[hit].tolist())


def merged_runs(text: list[int], squares: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """``(start, end, period)`` of the runs that squares belong to; a square of several periods adds none."""
    before, found = -1, []
    for end, period in sorted(squares):
        if end != before:
            before, found = end, []
        start = end - 2 * period
        if any(period % q == 0 and s <= start for s, q in found):
            continue
        while start and text[start - 1] == text[start - 1 + period]:
            start -= 1
        found.append((start, period))
        yield start, end, period


def find_runs(texts: list[list[bytes]], min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> list[list[tuple[int, int, int]]]:
    """For each text, given as words, its runs as (start, length, period) by start, then period."""
    gram, parts, origins, used = gram_length(min_length, min_repeats), [], [], 0
    for k, words in enumerate(texts):
        if len(words) < min_length:
            continue
        ids: dict[bytes, int] = {}
        text = np.array([ids.setdefault(w, len(ids)) for w in words])
        edges = np.flatnonzero(np.diff(repeating_words(text, gram), prepend=False, append=False))
        text, used = text + used, used + len(ids)  # words of different texts get different numbers
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            parts += [text[a:b], [used]]  # each stretch ends with a sign of its own
            origins.append((k, a, b - a + 1))
            used += 1
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not parts:
        return found
    joined = np.concatenate(parts)
    starts = np.cumsum([0, *(size for _, _, size in origins)])
    for start, end, period in merged_runs(joined.tolist(), last_squares(joined)):
        if end - start >= max(min_length, min_repeats * period):
            part = int(np.searchsorted(starts, start, side="right")) - 1
            k, a, _ = origins[part]
            found[k].append((start - int(starts[part]) + a, end - start, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = MIN_LENGTH,
                  min_repeats: int = MIN_REPEATS) -> DataFrame:
    """One row per document: the id, its ``runs`` (start, length, period; in words from 0), and the ``collapsed`` text.

    A run has ``min_length`` words and ``min_repeats`` periods at least (2 or more). The collapsed text keeps the first period of each
    run and joins all words left by one space. Words stand between ASCII white space and compare exactly. Null, empty and
    blank texts have no runs and an empty text. Each row is judged on its own, so ids may be null or repeat. Other columns
    are ignored.
    """
    prepare(docs.sparkSession)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in (part for batch in batches for part in in_parts(batch.fillna("").tolist(), PART_CHARS)):
            texts = [t.encode("utf-8", "surrogatepass").split() for t in part]
            found = find_runs(texts, min_length, min_repeats)
            yield pd.DataFrame({
                "runs": [[{"start": s, "length": n, "period": p} for s, n, p in runs] for runs in found],
                "collapsed": [_collapse(words, runs).decode("utf-8", "surrogatepass") for words, runs in zip(texts, found)]})

    collapsed = F.pandas_udf(run, "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    return docs.select(F.col(id_col), collapsed(F.col(text_col)).alias("r")).select(id_col, "r.runs", "r.collapsed")


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the number of runs, the longest one (the first of equals), and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs, id_col, text_col).withColumn("longest", longest)
    return found.select(
        id_col, F.size("runs").cast("bigint").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
