"""Repair of rejected behavior messages that fail only through stray spaces or foreign digits.

Some clients write numbers in the digits of their own script, or pad fields with spaces that the log's trim
does not know. Both can be undone without guessing; every other fault stays a fault.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.config import ACTIONS
from clickwise.operators.export import export_behavior_log
from clickwise.operators.lines import FIELD_COUNT, annotate_lines, rejected_lines, split_fields
from clickwise.schemas import EVENT_FIELDS

REPAIRED_FIELDS = ("user_id", "action", "duration")
WHITE_SPACE = r"[\x00-\x20\p{IsWhite_Space}]+"
SENT = "seq bigint, value string"


def ascii_digits(text: Column) -> Column:
    """``text`` with the decimal digits of every script written as ASCII digits."""
    foreign = [chr(code) for code in range(0x80, sys.maxunicode + 1) if unicodedata.category(chr(code)) == "Nd"]
    return F.translate(text, "".join(foreign), "".join(str(unicodedata.decimal(digit)) for digit in foreign))


def repair_rejected_lines(raw: DataFrame, actions: Sequence[str] = ACTIONS) -> DataFrame:
    """The rejected messages that are valid once repaired, with the rule they failed and the repaired line."""
    rejected = rejected_lines(raw, actions).withColumn("fields", split_fields(F.col("value"))).filter(F.size("fields") == FIELD_COUNT)
    mended = [ascii_digits(F.regexp_replace(field, WHITE_SPACE, "")) if name in REPAIRED_FIELDS else field
              for name, field in ((name, F.get("fields", F.lit(at))) for at, name in enumerate(EVENT_FIELDS))]
    again = annotate_lines(rejected.select("seq", "reason", F.concat_ws("\t", *mended).alias("value")), actions)
    valid = again.filter(F.col("reject_reason").isNull()).select("seq", "reason", *EVENT_FIELDS)
    return export_behavior_log(valid, "reason").select("seq", "reason", F.col("line").alias("value"))


def send_repaired(repaired: DataFrame, path: str) -> None:
    """Add the repaired messages to a folder of unkeyed messages, leaving out those that it holds already."""
    spark = repaired.sparkSession
    spark.createDataFrame([], SENT).write.mode("append").parquet(path)  # so that the first run finds a folder
    sent = spark.read.schema(SENT).parquet(path)
    repaired.select("seq", "value").join(sent, "seq", "left_anti").write.mode("append").parquet(path)
