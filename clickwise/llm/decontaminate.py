"""Search for benchmark items inside documents of any length.

An item counts as leaked into a document that holds at least ``containment`` of the item's word shingles. Whole-document
MinHash signatures cannot show that a document of 20,000 words holds an item of 30, so the sketches are sized by
item: items are partitioned by their number of shingles, and an item of a partition is represented by its k smallest
shingle hashes (a bottom-k MinHash), where k is one more than the shingles a leaked item may lack. Any document with
enough of the item holds one of them. Only these candidates are then verified, by counting all shingles they share.

Each letter of a script without spaces counts as a word. An item with fewer words than a shingle is one shingle, its whole
sequence, which a document holds where the sequence fills a line: inside a sentence, a few words prove nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm.bitmaps import build_bitmap, maybe_in
from clickwise.llm.line_dedup import UNSPACED
from clickwise.llm.shingles import PLAIN_WORDS, Powers, shingle_sets
from clickwise.llm.tasks import prepare
from clickwise.session import materialize

WORDS = 5
CONTAINMENT = 80  # per cent


def plain_text(text: Column) -> Column:
    """Lower case, with spaces around letters of scripts that have none between words."""
    return F.regexp_replace(F.lower(text), f"([{UNSPACED}])", " $1 ")


def item_shingles(items: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """``item``, its sorted shingle hashes, and ``short``: it has fewer words than a shingle. Items without words are left out."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers = Powers()
        for batch in batches:
            sets = [x.view(np.int64) for x in shingle_sets(batch["text"].tolist(), words, PLAIN_WORDS, powers)]
            yield pd.DataFrame({"item": batch["item"], "shingles": sets, "short": batch["n_words"] < words})

    texts = items.select(F.col(id_col).alias("item"), plain_text(F.col(text_col)).alias("text"))
    counted = texts.withColumn("n_words", F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))).filter("n_words > 0")
    return counted.mapInPandas(run, f"item {items.schema[id_col].dataType.simpleString()}, shingles array<bigint>, short boolean")


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", words: int = WORDS, containment: int = CONTAINMENT) -> DataFrame:
    """One row per document and item found in it: the two ids, ``n_shared``, ``n_shingles`` of the item, ``containment``.

    Words are compared in lower case and without punctuation. Null and empty texts hold nothing; items with fewer words
    than a shingle are found where they fill a line. Rows that repeat an id and text count once. Null ids are kept.
    """
    prepare(docs.sparkSession)
    sets = materialize(item_shingles(items, item_col, item_text_col, words).distinct().withColumn("wording", F.xxhash64("shingles")))
    by_line = not sets.filter("short").isEmpty()
    size = F.size("shingles")
    # Partitions double in size; the largest size in each sets how many hashes its items need.
    largest = F.least(F.pow(F.lit(2), F.ceil(F.log2(size))), F.lit(1 << 30)).cast("int")
    lacking = F.floor(largest * (100 - containment) / 100).cast("int") + 1
    by_hash = F.array_sort(F.transform("shingles", lambda s: F.struct(F.xxhash64(s).alias("rank"), s.alias("shingle"))))
    sketch = sets.select("item", "wording", F.explode(F.slice(by_hash, 1, F.least(lacking, size))["shingle"]).alias("shingle"))
    content = sets.select(F.explode("shingles").alias("shingle"))
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((build_bitmap(sketch, "shingle"), build_bitmap(content, "shingle")))

    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (in_sketch, in_items), powers = shared.value, Powers()
        for batch in batches:
            rows, texts = [], batch["text"].tolist()
            for doc, text, found in zip(batch["doc"], texts, shingle_sets(texts, words, PLAIN_WORDS, powers)):
                if by_line and text:
                    found = np.unique(np.concatenate([found, *shingle_sets(text.split("\n"), words, PLAIN_WORDS, powers)]))
                if maybe_in(in_sketch, found).any():
                    rows.append((doc, found[maybe_in(in_items, found)].view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc", "shingles"])

    doc_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).cast("string").alias("doc"), plain_text(F.col(text_col)).alias("text"))
    held = materialize(texts.mapInPandas(hits, "doc string, shingles array<bigint>").distinct().withColumn("version", F.xxhash64("shingles")))
    candidates = (held.select("doc", "version", F.explode("shingles").alias("shingle")).join(sketch, "shingle")
                  .select("doc", "version", "item", "wording").distinct())
    pairs = (candidates.alias("k").join(held.alias("d"), F.col("k.doc").eqNullSafe(F.col("d.doc")) & (F.col("k.version") == F.col("d.version")))
             .join(sets.alias("i"), F.col("k.item").eqNullSafe(F.col("i.item")) & (F.col("k.wording") == F.col("i.wording")))
             .select("k.doc", "k.item", F.size("i.shingles").alias("n_shingles"),
                     F.size(F.array_intersect("d.shingles", "i.shingles")).cast("bigint").alias("n_shared")))
    found = pairs.filter(F.col("n_shared") * 100 >= F.col("n_shingles") * containment)
    return found.groupBy("doc", "item", "n_shingles").agg(F.max("n_shared").alias("n_shared")).select(
        F.col("doc").cast(doc_type).alias(id_col), F.col("item").alias(item_col), "n_shared", "n_shingles",
        (F.col("n_shared") / F.col("n_shingles")).alias("containment"))
