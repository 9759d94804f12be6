"""Settings for Python code that runs on documents inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession

from clickwise.functions.shipping import ship_by_value

BATCH_ROWS = 500
BATCH_BYTES = 16 << 20


def prepare(spark: SparkSession) -> None:
    """Send the package's functions along, and hand documents to Python in small batches.

    Texts are long, so Spark's usual batch of 10,000 rows could take hundreds of MB in every task.
    """
    ship_by_value()
    for key, most in (("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS), ("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)):
        spark.conf.set(key, str(most))


def in_parts(texts: list[str], most: int) -> Iterator[list[str]]:
    """Runs of texts of up to ``most`` characters in all; a longer text comes alone."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > most:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part
