"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest, with one row for
every distinct text seen so far. A load reduces its documents to one row per
digest before any shuffle of groups, keeps the digests that a sort-merge
anti-join does not find in the index, and appends those.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.session import materialize, new_run_dir


@dataclass(frozen=True)
class DigestIndex:
    """One row per known text: ``digest`` (SHA-256) and ``keep_id``, the document that stays.

    ``path`` is the folder of the index, in storage that the cluster shares. Opening it again, also
    from another session, continues the same index if ``buckets`` is the same.
    """

    spark: SparkSession
    path: str
    buckets: int
    id_type: str = "bigint"
    table: str = field(default_factory=lambda: f"text_digests_{uuid.uuid4().hex}")

    def __post_init__(self) -> None:
        self.spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id {self.id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{self.path}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, rows: DataFrame) -> None:
        """Add digests; one file per bucket, since rows arrive partitioned as the buckets are."""
        rows.select("digest", "keep_id").repartition(self.buckets, "digest").write.insertInto(self.table)


def digest(text) -> F.Column:
    """SHA-256 of the text in UTF-8; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def ingest(index: DigestIndex, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add a load of documents to the index and report which of them stay.

    Returns one row per input row: the id, ``keep_id`` (the document that stays for this text),
    ``group_size`` (rows of this load with the text), ``kept`` and ``text_sha256``. A text already in
    the index keeps its earlier document; within a load the largest id stays. Rows with a null id stay
    only if no row of the same text has an id. Repeated rows with one id are one document and get the
    same answer, so loading the same documents again changes nothing. An empty table gives no rows.
    Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), digest(F.col(text_col)).alias("digest"))
    groups = materialize(rows.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("n")))
    index.append(groups.join(index.rows().hint("merge"), "digest", "left_anti"))
    # Written down, so that Spark can split the join with the documents where one text is very common.
    known = materialize(groups.select("digest", "n").join(index.rows().hint("merge"), "digest"))
    return (rows.join(known, "digest")
            .select(F.col("id").alias(id_col), "keep_id", F.col("n").alias("group_size"),
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``ingest`` of one table into an index of its own."""
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = DigestIndex(spark, new_run_dir(spark, "digest-index"), buckets, docs.schema[id_col].dataType.simpleString())
    return ingest(index, docs, id_col, text_col)
