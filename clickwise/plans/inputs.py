"""The derived tables most jobs start from, built from the stored inputs.

Every job reads its inputs from one folder of Parquet tables; these helpers
compose the common first steps so each job states only what is its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.config import DEFAULT, Settings
from clickwise.operators.batches import latest_batch_time, with_batch_time
from clickwise.operators.blacklist import asof_gate, command_changelog
from clickwise.operators.commands import normalize_block_requests
from clickwise.operators.lines import filter_valid_actions, parse_lines
from clickwise.schemas import CLEAN_EVENT_COLUMNS
from clickwise.sources import tables as t


def raw_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return t.read_table(spark, base_dir, t.BEHAVIOR_LINES)


def raw_commands(spark: SparkSession, base_dir: str) -> DataFrame:
    return t.read_table(spark, base_dir, t.BLACKLIST_COMMANDS)


def accepted_events(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Parsed events with a known action and their batch; copies not yet removed."""
    events = filter_valid_actions(parse_lines(lines), settings.actions)
    return with_batch_time(events, settings.interval_seconds)


def gate_events(events: DataFrame, commands: DataFrame, settings: Settings = DEFAULT,
                columns: Sequence[str] = CLEAN_EVENT_COLUMNS) -> DataFrame:
    """The clean event log from accepted events and raw command messages.

    Copies of a message are identical rows, so they are removed last, on the ``columns`` needed and ``seq`` alone.
    """
    changelog = command_changelog(commands, settings.interval_seconds)
    return asof_gate(events, changelog).select(*dict.fromkeys(("seq", *columns))).distinct()


def clean_events(spark: SparkSession, base_dir: str, *columns: str, settings: Settings = DEFAULT) -> DataFrame:
    """The clean event log over the complete stored streams: ``seq`` and the given columns, or all."""
    return gate_events(accepted_events(raw_lines(spark, base_dir), settings), raw_commands(spark, base_dir), settings,
                       columns or CLEAN_EVENT_COLUMNS)


def user_events(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Clean events with what presence needs. Copies stay: they share user, batch and ``seq``, so they change nothing."""
    events = asof_gate(accepted_events(raw_lines(spark, base_dir), settings), changelog(spark, base_dir, settings))
    return events.select("seq", "batch_time", "user_id", "user_name", "user_level", "region")


def changelog(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return command_changelog(raw_commands(spark, base_dir), settings.interval_seconds)


def now(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> Column:
    """The last batch end over every behavior message, as a scalar column."""
    return latest_batch_time(raw_lines(spark, base_dir), settings.interval_seconds).scalar()


def block_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize_block_requests(t.read_table(spark, base_dir, t.BLOCK_REQUESTS))


# The stored tables hold one row per key, so they are read without deduplication.

def registry(spark: SparkSession, base_dir: str) -> DataFrame:
    return t.read_table(spark, base_dir, t.BLACKLIST_REGISTRY)


def user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return t.read_table(spark, base_dir, t.USER_PROFILES)


def counter_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return t.read_table(spark, base_dir, t.COUNTER_SNAPSHOT)


def lit_now(value) -> Column:
    return F.to_timestamp_ltz(F.lit(value + " UTC"), F.lit("yyyy-MM-dd HH:mm:ss z"))
