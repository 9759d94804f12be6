"""Batch reads of the service's stored tables and message logs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickwise import schemas

BEHAVIOR_LINES = "behavior_lines"
BLACKLIST_COMMANDS = "blacklist_commands"
BLOCK_REQUESTS = "block_requests"
BLACKLIST_REGISTRY = "blacklist_registry"
USER_PROFILES = "user_profiles"
COUNTER_SNAPSHOT = "counter_snapshot"

LOG_ROWS = 500_000  # rows of a log that one task looks at together

TABLE_SCHEMAS = {
    BEHAVIOR_LINES: schemas.MESSAGE,
    BLACKLIST_COMMANDS: schemas.MESSAGE,
    BLOCK_REQUESTS: schemas.BLOCK_REQUESTS,
    BLACKLIST_REGISTRY: schemas.BLACKLIST_REGISTRY,
    USER_PROFILES: schemas.USER_PROFILES,
    COUNTER_SNAPSHOT: schemas.COUNTER_SNAPSHOT,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table with its fixed schema (Parquet, pruned and pushed down)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def log_tasks(log: DataFrame) -> int:
    """Tasks to deal a stored log to, so that each one's rows, and the memory they take, stay the same however long it gets."""
    return max(log.sparkSession.sparkContext.defaultParallelism, 1 + log.count() // LOG_ROWS)


def distinct_log(log: DataFrame) -> DataFrame:
    """``distinct_messages`` of a stored log of any length: dealt out by ``seq`` first, so that no task holds more as it grows."""
    return distinct_messages(log.repartition(log_tasks(log), "seq"))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Keep each message once: rows sharing ``seq`` are one message read twice.

    Copies of a message are identical rows, so this is a hash aggregate over
    the whole row; copies collapse map-side before the shuffle even when one
    message is repeated very often, and no sort is needed.
    """
    return messages.distinct()
