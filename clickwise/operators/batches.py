"""Processing-time batches: the arrival instant decides the batch, never event_time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.config import BATCH_INTERVAL_SECONDS, PREVIEW_ROWS
from clickwise.functions.time import batch_end
from clickwise.sources.tables import distinct_messages
from pyspark.sql.window import Window


def with_batch_time(df: DataFrame, interval_seconds: int = BATCH_INTERVAL_SECONDS,
                    ts: str = "arrival_time") -> DataFrame:
    """Add ``batch_time``, the end of the aligned window holding the arrival time."""
    return df.withColumn("batch_time", batch_end(F.col(ts), interval_seconds))


def assign_batches(raw: DataFrame, interval_seconds: int = BATCH_INTERVAL_SECONDS) -> DataFrame:
    """One row per distinct message with its batch, whatever its payload."""
    msgs = distinct_messages(raw.select("seq", "arrival_time"))
    return with_batch_time(msgs, interval_seconds).select("seq", "arrival_time", "batch_time")


def latest_batch_time(raw: DataFrame, interval_seconds: int = BATCH_INTERVAL_SECONDS) -> DataFrame:
    """One row, one column ``now``: the largest batch end over all messages."""
    return raw.agg(batch_end(F.max("arrival_time"), interval_seconds).alias("now"))


def batch_preview(clean: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``rows`` clean events of every batch by ``seq``.

    A rank filter over a window: Spark applies the group limit on each map
    task before the shuffle, so a busy batch never reaches one task whole.
    """
    w = Window.partitionBy("batch_time").orderBy("seq")
    return (clean.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") <= rows).drop("_rank"))
