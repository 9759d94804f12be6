"""Validation and parsing of behavior log messages.

A behavior message is one line of ten tab-separated fields with no header or
quoting: user_id, user_name, action, page, event_time, region, device, source,
duration, user_level. The rules, applied in this order, are

1. the payload is not null;
2. after every trailing tab is removed it splits into exactly ten fields;
3. user_id is a 64-bit and duration a 32-bit integer, written strictly
   (optional sign, ASCII digits, nothing else);
4. after stripping U+0000..U+0020 at both ends, user_name, action, region,
   device, source and user_level are non-empty;
5. (for events that are counted) the action is one of the twelve known ones.

Everything is a narrow projection and filter, so the whole check runs in one
code-generated stage next to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.config import ACTIONS
from clickwise.functions.columns import computed_once
from clickwise.functions.text import strict_int, strict_long, strip_ascii
from clickwise.schemas import EVENT_FIELDS
from clickwise.sources.tables import distinct_log

FIELD_COUNT = 10
REQUIRED_TEXT_FIELDS = ("user_name", "action", "region", "device", "source", "user_level")
TEXT_FIELDS = tuple(name for name in EVENT_FIELDS if name not in ("user_id", "duration"))

# Reasons of rejection, in the order the rules are applied.
REJECT_REASONS = ("null_payload", "field_count", "bad_number", "missing_field", "unknown_action")

PARSED_COLUMNS = ("seq", "arrival_time") + EVENT_FIELDS


def split_fields(value: Column) -> Column:
    """The tab-separated fields of a message without its trailing tabs."""
    return F.split(F.rtrim(value, F.lit("\t")), "\t", -1)


def annotate_lines(raw: DataFrame, actions: Sequence[str] = ACTIONS) -> DataFrame:
    """Add the parsed fields and the first failed rule (``reject_reason``) to each message.

    ``reject_reason`` is null for a line that passes every rule including the
    action check. Parsed columns are only meaningful where the field count
    holds.
    """
    with_fields = raw.withColumn("_fields", split_fields(F.col("value")))
    raw_field = {name: F.get(F.col("_fields"), i) for i, name in enumerate(EVENT_FIELDS)}
    parsed = [F.col(c) for c in raw.columns] + [
        F.coalesce(F.size("_fields") == FIELD_COUNT, F.lit(False)).alias("_count_ok"),
        strict_long(raw_field["user_id"]).alias("user_id"),
        strict_int(raw_field["duration"]).alias("duration"),
    ] + [strip_ascii(raw_field[name]).alias(name) for name in TEXT_FIELDS]
    out = with_fields.select(*parsed)
    numbers_ok = F.col("user_id").isNotNull() & F.col("duration").isNotNull()
    required_ok = F.lit(True)
    for name in REQUIRED_TEXT_FIELDS:
        required_ok = required_ok & (F.col(name) != "")
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_payload"))
        .when(~F.col("_count_ok"), F.lit("field_count"))
        .when(~numbers_ok, F.lit("bad_number"))
        .when(~required_ok, F.lit("missing_field"))
        .when(~F.col("action").isin(list(actions)), F.lit("unknown_action"))
    )
    return computed_once(out.withColumn("reject_reason", reason))


def field_count_check(raw: DataFrame) -> DataFrame:
    """Messages whose payload has exactly ten fields once trailing tabs are removed."""
    msgs = distinct_log(raw.select("seq", "value"))
    return msgs.filter(F.size(split_fields(F.col("value"))) == FIELD_COUNT).select("seq", "value")


def numeric_field_check(raw: DataFrame) -> DataFrame:
    """Ten-field messages whose user id and duration are strictly written integers."""
    annotated = annotate_lines(raw.select("seq", "value"))
    return (annotated
            .filter(F.col("_count_ok") & F.col("user_id").isNotNull() & F.col("duration").isNotNull())
            .select("seq", "user_id", "duration").distinct())


def required_field_check(raw: DataFrame) -> DataFrame:
    """Numerically valid messages whose six required text fields are non-empty."""
    annotated = annotate_lines(raw.select("seq", "value"))
    passed = F.col("reject_reason").isNull() | (F.col("reject_reason") == "unknown_action")
    return annotated.filter(passed).select("seq", *REQUIRED_TEXT_FIELDS).distinct()


def parse_lines(raw: DataFrame) -> DataFrame:
    """Typed events of the lines that pass the field-count, number and required-field rules.

    Does not deduplicate; see :func:`parse_behavior_log`.
    """
    annotated = annotate_lines(raw)
    passed = F.col("reject_reason").isNull() | (F.col("reject_reason") == "unknown_action")
    return annotated.filter(passed).select(*[c for c in raw.columns if c != "value"], *EVENT_FIELDS)


def parse_behavior_log(raw: DataFrame) -> DataFrame:
    """Typed events, one per distinct message whose payload is a valid line."""
    return parse_lines(distinct_log(raw.select("seq", "arrival_time", "value"))).select(*PARSED_COLUMNS)


def filter_valid_actions(events: DataFrame, actions: Sequence[str] = ACTIONS) -> DataFrame:
    """Keep events whose action is one of the known actions, matched exactly."""
    return events.filter(F.col("action").isin(list(actions)))


def valid_action_filter(raw: DataFrame, actions: Sequence[str] = ACTIONS) -> DataFrame:
    """Parsed events of distinct messages with a known action."""
    return filter_valid_actions(parse_behavior_log(raw), actions)


def rejected_lines(raw: DataFrame, actions: Sequence[str] = ACTIONS) -> DataFrame:
    """Each distinct rejected message with the first rule it fails: the quarantine rows."""
    annotated = annotate_lines(raw.select("seq", "arrival_time", "value"), actions)
    return (annotated.filter(F.col("reject_reason").isNotNull())
            .select("seq", "arrival_time", "value", F.col("reject_reason").alias("reason")).distinct())


def line_reject_report(raw: DataFrame, actions: Sequence[str] = ACTIONS) -> DataFrame:
    """Number of rejected messages per first failed rule."""
    rejected = annotate_lines(raw.select("seq", "value"), actions).filter(F.col("reject_reason").isNotNull())
    return (rejected.select("seq", F.col("reject_reason").alias("reason")).distinct().groupBy("reason")
            .agg(F.count(F.lit(1)).alias("messages")))


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Write rejected messages with their reason, partitioned by reason."""
    rejected.write.mode("overwrite").partitionBy("reason").parquet(path)
