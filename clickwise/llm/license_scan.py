"""Licences found by looking up canonical digests of entire texts.

A text is made canonical (case, copyright lines, punctuation, equivalent spellings, white space), hashed, and
joined with the digests of known licence texts made canonical by the same expressions. The units looked
up are the whole document, its paragraphs, its lines, and runs of as many paragraphs as a known text has, so a licence
or notice inside a document counts too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.functions.columns import computed_once
from clickwise.llm.known_licenses import KNOWN_LICENSES, SAME_WORDS

# Not a line of a licence's own text that happens to start with the word, or its item (c).
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\n]*(?:copyright\b(?![\",.]* *(?:notice|holder|owner|law|licen[cs]e|permission|statement|interest|treaty"
                  r"|doctrine|disclaimer|patent|the (?:library|software),|(?:also|and|are|if|line|on|those)\b))|\(c\)(?! *(?:you|under)\b)|©)[^\n]*$")


def canonical(text: Column) -> Column:
    """Lower case words with single spaces; line breaks stay, copyright lines go."""
    text = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_LINE, "")
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def one_line(text: Column) -> Column:
    """Canonical text without line breaks, and with one spelling for words that may have had a break inside."""
    text = F.trim(F.regexp_replace(text, r"[\s]+", " "))
    for spelling, usual in SAME_WORDS:
        text = F.replace(text, F.lit(spelling), F.lit(usual))
    return text


def digests(parts: Column) -> Column:
    """The digest of each part of a canonical text that has words."""
    return F.transform(F.filter(F.transform(parts, one_line), lambda part: part != ""), lambda part: F.sha2(part, 256))


def paragraphs(text: Column) -> Column:
    return digests(F.split(text, r"\n[ \n]*\n"))


def known_digests(spark, licenses=KNOWN_LICENSES) -> DataFrame:
    """One row per canonical digest of the given ``(license_id, text)`` pairs, with the digests of its paragraphs.

    A text that comes with different paragraph breaks has several lists of them in ``runs``.
    """
    table = spark.createDataFrame(list(licenses), "license_id string, text string")
    texts = computed_once(table.select("license_id", canonical(F.col("text")).alias("text")))
    return (texts.select(F.sha2(one_line(F.col("text")), 256).alias("digest"), "license_id", paragraphs(F.col("text")).alias("run"))
            .groupBy("digest").agg(F.min("license_id").alias("license_id"), F.collect_set("run").alias("runs")))


def license_matches(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and licence: the id, ``license_id``, and ``whole_text``.

    ``known`` comes from ``known_digests``. ``whole_text`` tells that the entire document is the licence. A
    document without a known licence, or with null or blank text, has no row. Rows that repeat an id count as one
    document; a null id keeps its rows. Other columns are ignored.
    """
    texts = computed_once(docs.select(F.col(id_col).alias("id"), canonical(F.col(text_col)).alias("text")))
    # All known texts of several paragraphs, in one row that every task gets.
    runs = (known.select("digest", F.explode("runs").alias("run")).filter(F.size("run") > 1)
            .agg(F.collect_list(F.struct("digest", "run")).alias("runs")))
    split = computed_once(texts.filter(F.trim("text") != "").select(
        "id", digests(F.array("text")).alias("whole"), paragraphs(F.col("text")).alias("own"), digests(F.split("text", r"\n")).alias("lines"))
        .crossJoin(F.broadcast(runs)))

    def held(known_text: Column) -> Column:
        run = known_text["run"]
        return F.array_contains("own", run[0]) & F.exists(
            F.sequence(F.lit(1), F.size("own")), lambda at: F.slice("own", at, F.size(run)) == run)

    inside = F.array_union(F.array_union("own", "lines"), F.filter("runs", held)["digest"])
    unit = lambda whole: lambda digest: F.struct(F.lit(whole).alias("whole"), digest.alias("digest"))
    units = split.select("id", F.inline(F.concat(F.transform("whole", unit(True)), F.transform(inside, unit(False)))))
    return (units.join(known, "digest").groupBy("id", "license_id").agg(F.max("whole").alias("whole_text"))
            .withColumnRenamed("id", id_col))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``license_matches`` with the built-in licence texts."""
    return license_matches(docs, known_digests(docs.sparkSession), id_col, text_col)
