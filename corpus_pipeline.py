"""Turn raw documents into token ids for language-model training, in five stages.

Each stage takes the session, the documents that the stage before kept, and the folder of stored tables. Its result is
written to the cluster's shared folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm import byte_bpe, decontaminate, language_id, line_dedup, ngram_join
from clickwise.llm.queries import TOKEN_FILE, documents
from clickwise.session import new_run_dir, stored


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """Of rows that repeat an id, only the smallest one. Rows without an id all stay.

    Ids alone are counted first. They are written as a table, so that Spark knows its size and broadcasts a small one; texts
    are shuffled only where very many ids repeat.
    """
    repeated = stored(docs.groupBy("doc_id").count().filter("doc_id IS NOT NULL AND count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return docs
    smallest = docs.join(repeated, "doc_id").groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(smallest)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: null texts and texts without a letter.

    Documents without a language get the predicted one. If none has a language, there is nothing to learn from: they stay as they are.
    Rows that repeat an id are removed first.
    """
    docs = one_row_per_id(docs)
    model = language_id.train(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    known = language_id.predict(docs, model).filter(F.col("lang_pred") != language_id.UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that stand earlier in the corpus; documents with nothing else go."""
    cleaned = line_dedup.dedup_lines(docs).filter((F.col("n_deleted") <= 0) | (F.trim("text") != ""))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = ngram_join.near_duplicates(docs)
    return docs.join(groups.filter("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    items = spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet"))
    return docs.join(decontaminate.find_leaks(docs, items).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text; documents whose ids don't decode to the text again would raise an error."""
    vocabulary = byte_bpe.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], TOKEN_FILE))
    coded = byte_bpe.encode(docs, vocabulary)
    same = F.coalesce("text", F.lit("")).cast("binary") == F.col("decoded")
    return coded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.when(same, F.col("token_ids")).otherwise(F.raise_error(F.lit("ids don't decode to the text")))
                        .alias("token_ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents: ids, labels and token ids of those that stay."""
    folder, docs = new_run_dir(spark, "corpus"), documents(spark, sf_dir)
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
