"""Removal of runs of lines that occurred earlier in the corpus.

A run counts from ``min_lines`` lines on if these hold ``run_words`` words, so closing braces and list marks stay. With fewer lines it
counts if they hold ``min_words`` words: where a line is a paragraph, one or two are a passage of their own. Each document's lines are hashed, and the smallest hash of every such window of lines
is chosen as a fingerprint, so two places that share a window share a fingerprint. Fingerprints
seen once rule out their windows. The remaining windows extend the fingerprint both ways to a whole
run; runs that are equal join, and all but the first by (id, line) are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.functions.columns import computed_once
from clickwise.session import stored

MIN_LINES = 3
MIN_WORDS = 50
RUN_WORDS = 10
# Thai to Tibetan, Burmese, Khmer, kana and Han: written without spaces, so each letter counts as a word.
UNSPACED = r"\u0E00-\u0FFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
WORD = rf"[^\s{UNSPACED}]+|[{UNSPACED}]"


def _windows(docs: DataFrame, id_col: str, text_col: str, min_lines: int, min_words: int, run_words: int) -> DataFrame:
    """Every window of a document: its start and size, its fingerprint and where that is, and the digest of its lines."""
    text = F.coalesce(F.col(text_col), F.lit(""))

    def line(content: Column, i: Column) -> Column:
        return F.struct(F.xxhash64(F.trim(content)).alias("hash"), i.alias("at"), F.regexp_count(content, F.lit(WORD)).alias("words"))

    hashed = computed_once(docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), F.transform(F.split(text, "\n"), line).alias("lines")))

    def windows(size: int) -> Column:
        def counts(start: Column) -> Column:
            words = F.aggregate(F.slice("lines", start, size)["words"], F.lit(0), lambda a, b: a + b)
            return (start + size - 1 <= F.size("lines")) & (words >= (run_words if size >= min_lines else min_words))

        def window(start: Column) -> Column:
            rows = F.slice("lines", start, size)
            return F.struct((start - 1).alias("start"), F.lit(size).alias("size"), F.array_min(rows).alias("mark"),
                            F.xxhash64(rows["hash"]).alias("run"))

        return F.transform(F.filter(F.sequence(F.lit(1), F.size("lines")), counts), window)

    return (hashed.select("id", "version", F.inline(F.concat(*map(windows, range(1, min_lines + 1)))))
            .select("id", "version", "start", "size", F.col("mark.hash").alias("mark"), F.col("mark.at").alias("mark_at"), "run"))


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_lines: int = MIN_LINES, min_words: int = MIN_WORDS, run_words: int = RUN_WORDS) -> DataFrame:
    """Windows that repeat an earlier one: ``id``, ``version`` (the text's hash) and the ``windows`` (start, size) in it."""
    windows = stored(_windows(docs, id_col, text_col, min_lines, min_words, run_words))  # read three times; splitting and counting cost most
    place = F.struct("id", "start")
    # Windows next to each other mostly share their fingerprint, so places are counted, not windows.
    marks = windows.select("mark", F.xxhash64("id", "mark_at").alias("place"))
    shared = (marks.groupBy("mark").agg(F.min("place").alias("a"), F.max("place").alias("b"))
              .filter(F.col("a") != F.col("b")).select("mark"))
    candidates = windows.join(shared, "mark").select("id", "version", "start", "size", "run")
    first = (candidates.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .filter(F.col("first") != F.col("last")).select("run", "first"))
    # Where a run overlaps its own first copy, as in a line that stands five times in a row, the first copy stays whole.
    apart = ~F.col("id").eqNullSafe(F.col("first.id")) | (F.col("start") >= F.col("first.start") + F.col("size"))
    return (candidates.join(first, "run").filter((place > F.col("first")) & apart)
            .groupBy("id", "version").agg(F.collect_set(F.struct("start", "size")).alias("windows")))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_lines: int = MIN_LINES,
                min_words: int = MIN_WORDS, run_words: int = RUN_WORDS) -> DataFrame:
    """The documents with later copies of repeated runs deleted from the text.

    A line goes if it lies in ``min_lines`` lines with ``run_words`` words, or in fewer lines with ``min_words`` words, that occurred before,
    in a smaller id or further up; lines are equal when they are so after trimming spaces. Every deleted line stays at an earlier
    place. Returns all columns and rows, plus ``n_lines`` and ``n_deleted`` (columns of these names are replaced). Null text stays as it is. Rows that repeat an id and text are one document and are treated alike; null ids
    come first in the order.
    """
    runs = repeated_runs(docs, id_col, text_col, min_lines, min_words, run_words).select(
        F.col("id").alias("_run_id"), F.col("version").alias("_run_version"), F.col("windows").alias("_windows"))
    joined = docs.join(runs, F.col(id_col).eqNullSafe(F.col("_run_id"))
                       & (F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))) == F.col("_run_version")), "left")
    inside = F.flatten(F.transform("_windows", lambda w: F.sequence(w["start"], w["start"] + w["size"] - 1)))
    lines = computed_once(joined.withColumn("_lines", F.split(text_col, "\n")).withColumn("_gone", F.array_distinct(inside)))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_gone"))
    text = F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n"))
    return lines.select(*[text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c not in ("n_lines", "n_deleted")],
                        F.coalesce(F.size("_lines"), F.lit(0)).alias("n_lines"),
                        F.coalesce(F.size("_gone"), F.lit(0)).alias("n_deleted"))


def line_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: lines, lines deleted, and the SHA-256 of the text that is left."""
    return dedup_lines(docs.select(id_col, text_col), id_col, text_col).select(
        id_col, F.greatest("n_lines", F.lit(0)).alias("n_lines"), F.greatest("n_deleted", F.lit(0)).alias("n_deleted"),
        F.sha2(F.coalesce(text_col, F.lit("")), 256).alias("kept_sha256"))
