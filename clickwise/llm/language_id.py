"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts n-grams of all labelled documents in Spark: each task sums its own texts, and the sums
meet per language and bucket. The log-probability matrix has ``buckets`` rows and one column per
language, so its size doesn't depend on the corpus. Prediction sends it to the tasks once and
scores whole batches in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.tasks import in_parts, prepare


ORDERS = (1, 2, 3)
BUCKETS = 1 << 15
MAX_LANGUAGES = 500
CHUNK_CHARS = 1 << 18
UNKNOWN = "und"
MIXERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_prob: np.ndarray  # buckets x languages
    log_prior: np.ndarray


def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or a space for all that is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            table[code] = ord(low) if len(low := char.lower()) == 1 else code
    return table


def _grams(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams that start at each character (one row per order), and where each text starts.

    Spaces stand before each text, so that no n-gram reaches into the next one.
    """
    gap = " " * (max(ORDERS) - 1)
    joined = gap + "".join(t + gap for t in texts)
    chars = letters[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    starts = np.cumsum([0, *(len(t) + len(gap) for t in texts)])
    n, rows = int(starts[-1]), []
    mixed = np.zeros(n, np.uint32)
    for k in range(max(ORDERS)):
        mixed = (mixed + chars[k:k + n]) * np.uint32(MIXERS[k % 3])
        mixed ^= mixed >> np.uint32(15)
        if k + 1 in ORDERS:
            rows.append(mixed % np.uint32(BUCKETS))
    return np.stack(rows), starts


def train(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", smoothing: float = 0.5) -> LanguageModel:
    """Fit on every row with a language and a text; with none, the model knows no language."""
    prepare(docs.sparkSession)
    table = docs.sparkSession.sparkContext.broadcast(_letters())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, sums = table.value, {}
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                total = sums.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for texts in in_parts(part["text"].tolist(), CHUNK_CHARS):
                    total += np.bincount(_grams(texts, letters)[0].ravel(), minlength=BUCKETS)
        for lang, total in sums.items():
            at = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": at, "n": total[at]})

    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    priors = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).limit(MAX_LANGUAGES + 1).collect()}
    if len(priors) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages; the model is kept small enough to send to every task")
    languages = tuple(sorted(priors))
    counts = np.full((BUCKETS, len(languages)), smoothing)
    if languages:
        sums = (rows.mapInPandas(count, "lang string, bucket int, n bigint")
                .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())  # at most buckets x languages
        columns = np.searchsorted(languages, sums["lang"].to_numpy(zero_copy_only=False).astype(str))
        counts[sums["bucket"].to_numpy(), columns] += sums["n"].to_numpy()
    n = np.array([priors[x] for x in languages], float)
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32), np.log(n / max(n.sum(), 1)))


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang_pred",
            score_col: str = "score") -> DataFrame:
    """All columns plus the predicted language and its posterior probability; columns of these names are replaced.

    ``und`` with score 0 stands for null text, text without a letter, and a model without languages.
    Ties go to the language first in the alphabet.
    """
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.log_prob, model.log_prior, _letters()))

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages, log_prob, log_prior, letters = shared.value
        for batch in batches:
            texts = batch.fillna("").tolist()
            langs, scores = [], []
            for part in in_parts(texts, CHUNK_CHARS):
                likely = np.zeros((len(part), len(languages)))
                if languages:
                    rows, starts = _grams(part, letters)
                    for row in rows:
                        for k, column in enumerate(log_prob.T):
                            likely[:, k] += np.add.reduceat(column[row], starts[:-1], dtype=np.float64)
                    likely += log_prior
                for text, row in zip(part, likely):
                    if not len(row) or not any(map(str.isalpha, text)):
                        langs.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    best = int(row.argmax())
                    langs.append(languages[best])
                    scores.append(float(1 / np.exp(row - row[best]).sum()))
            yield pd.DataFrame({"lang": langs, "score": scores})

    # Otherwise Spark would move a filter on the language below this step and predict twice, with two Python workers for every task.
    guess = F.pandas_udf(score, "lang string, score double").asNondeterministic()
    return (docs.withColumn("_guess", guess(F.col(text_col)))
            .select(*[F.col(f"`{c}`") for c in docs.columns if c not in (lang_col, score_col)], F.col("_guess.lang").alias(lang_col),
                    F.col("_guess.score").alias(score_col)))


def identify(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Train on four fifths of the labelled documents and predict the language of all.

    ``held_out`` marks the fifth, dealt by a checksum of the id, whose labels the model never saw. A null id counts
    as held out. Repeated rows each get their row.
    """
    fold = F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5, F.lit(0)) == 0
    model = train(docs.filter(~fold), lang_col, text_col)
    texts = docs.select(id_col, fold.alias("held_out"), text_col)
    return predict(texts, model, text_col).drop(text_col)
