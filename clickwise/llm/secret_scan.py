"""Secret scanning of every historical version of a text, each content scanned once.

Versions are addressed by the digest of their content (a blob). A ledger holds the findings of each
blob and rule version, also empty ones. A scan reads only the blobs that lack a current rule version, appends
what it finds, and joins the ledger back to every path that ever held the blob. Changing a rule's pattern
takes a new version number; old findings stay in the ledger and are no longer reported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.functions.columns import computed_once
from clickwise.llm.exact_dedup import digest
from clickwise.session import materialize, new_run_dir

LEDGER = "blob binary, rule string, spans array<struct<start:int,rank:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, leftmost and not overlapping, whose ``group`` has ``least`` or more characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


# Assigned credentials, cloud access key ids, and long hexadecimal runs.
RULES = (
    Rule("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)


def spans(text: Column, rule: Rule, rank: int) -> Column:
    """Start, rank and end of every match in code points.

    Splitting the text at the matches gives the gaps before them, so positions are running sums of lengths.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"),
        F.slice(F.split(text, rule.pattern, -1), 1, F.regexp_count(text, pattern)).alias("gap"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["whole"])
        found = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.length(x["part"]) >= rule.least, F.concat(state["found"], found))
                        .otherwise(state["found"]).alias("found"))

    walked = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda s: s["found"])
    return F.when(text.rlike(rule.pattern), walked).otherwise(none)


def scan(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, path_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Findings of every version: one row per input row with the path and ``spans``.

    ``ledger`` is the ledger's folder, new or continued. ``spans`` holds the matches of all current rules
    by start, then rule. Null text counts as empty and has none. Repeated rows, and paths that are null,
    each get their row. An empty table gives no rows. Other columns are ignored.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    texts = versions.select(F.col(path_col).alias("path"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    blobs = texts.select("path", digest(F.col("text")).alias("blob"))
    pairs = (blobs.groupBy("blob").agg(F.min("path").alias("path"))
             .select("blob", "path", F.explode(F.array(*[F.lit(r.name) for r in rules])).alias("rule")))
    unseen = (pairs.join(spark.read.schema(LEDGER).parquet(ledger), ["blob", "rule"], "left_anti")
              .groupBy("blob", "path").agg(F.collect_set("rule").alias("rules")))
    todo = materialize(unseen)

    # A text has to meet the blobs still to scan; if those are few, Spark sends them to the texts instead.
    keyed = texts.withColumn("blob", digest(F.col("text")))
    fresh = keyed.join(todo.select("blob", F.col("path").alias("at"), "rules"),
                       (keyed["path"].eqNullSafe(F.col("at"))) & (keyed["blob"] == todo["blob"])).select(
                           todo["blob"], "text", "rules")
    found = computed_once(fresh.select("blob", *[
        F.when(F.array_contains("rules", r.name), spans(F.col("text"), r, k)).alias(r.kind)
        for k, r in enumerate(rules)]))
    rows = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.col(r.kind).alias("spans")) for r in rules])
    (found.select("blob", F.inline(rows)).filter(F.col("spans").isNotNull())
     .dropDuplicates(["blob", "rule"]).write.mode("append").parquet(ledger))

    current = (spark.read.schema(LEDGER).parquet(ledger).filter(F.col("rule").isin([r.name for r in rules]))
               .groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans")))
    return blobs.join(current, "blob").select(F.col("path").alias(path_col), "spans")


def scan_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in every document: counts per kind, and the spans as ``kind:start:end`` text with its digest."""
    found = scan(docs, new_run_dir(docs.sparkSession, "secret-ledger"), RULES, id_col, text_col)
    kinds = F.array(*[F.lit(r.kind) for r in RULES])
    written = F.array_join(F.transform("spans", lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda k: F.size(F.filter("spans", lambda s: s["rank"] == k)).cast("long")
    return found.select(id_col, *[count(k).alias(f"n_{r.kind}") for k, r in enumerate(RULES)],
                        F.sha2(written, 256).alias("base_sha256"), written.alias("spans"))
