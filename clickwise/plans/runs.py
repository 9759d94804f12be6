"""Batch jobs that write their outputs, for scheduled runs over a folder of tables.

Each run writes under ``out_dir`` and replaces what an earlier run of the
same state wrote there, so rerunning a run changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickwise.config import DEFAULT
from clickwise.operators import blacklist as bl
from clickwise.operators import export as ex
from clickwise.operators import lines as ln
from clickwise.operators import presence as pr
from clickwise.operators import traffic as tr
from clickwise.plans import batch
from clickwise.plans import inputs as i
from clickwise.sources import result_store as rs
from clickwise.store.versions import replace_by_key


def run_line_checks(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Quarantine every rejected behavior message with its reason; returns the counts."""
    quarantine = os.path.join(out_dir, "quarantine")
    ln.write_quarantine(ln.rejected_lines(i.raw_lines(spark, base_dir), DEFAULT.actions), quarantine)
    return spark.read.parquet(quarantine).groupBy("reason").count()


def run_blacklist_admin(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Apply the admin requests: write the registry, announce changes, report rejects."""
    registry, requests = i.registry(spark, base_dir), i.block_requests(spark, base_dir)
    bl.apply_admin_requests(registry, requests).write.mode("overwrite") \
        .parquet(os.path.join(out_dir, "blacklist"))
    ex.write_keyed_messages(bl.export_commands(bl.applied_requests(registry, requests)),
                            os.path.join(out_dir, "command_messages"))
    bl.rejected_requests(requests).write.mode("overwrite").parquet(os.path.join(out_dir, "rejected_requests"))
    return spark.read.parquet(os.path.join(out_dir, "blacklist"))


def run_traffic_counters(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the five counter tables on top of the stored snapshot."""
    counters = batch.traffic_counters_job(spark, base_dir)
    path = os.path.join(out_dir, "counters")
    counters.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    for name, dim, key, count in (("region_stats", "region", "region", "visit_count"),
                                  ("behavior_distribution", "action", "action_type", "count"),
                                  ("device_stats", "device", "device_type", "count"),
                                  ("source_stats", "source", "source_type", "count"),
                                  ("user_level_stats", "level", "level_type", "count")):
        tr.counters_of(stored, dim, key, count).write.mode("overwrite").parquet(os.path.join(out_dir, name))
    return stored


def run_user_presence(spark: SparkSession, base_dir: str, out_dir: str,
                      previous_gauges: DataFrame | None = None) -> DataFrame:
    """Merge clean activity into the stored users; write users and the online gauges.

    The gauges replace earlier values of the same gauge key.
    """
    now = i.now(spark, base_dir)
    users_path = os.path.join(out_dir, "users")
    pr.merge_user_profiles(i.user_profiles(spark, base_dir), i.user_events(spark, base_dir), now,
                           DEFAULT.timeout_seconds).write.mode("overwrite").parquet(users_path)
    users = spark.read.parquet(users_path)
    gauges = pr.online_gauges(users, now, DEFAULT.levels)
    if previous_gauges is not None:
        gauges = replace_by_key(previous_gauges, gauges, ["gauge"])
    gauges.write.mode("overwrite").parquet(os.path.join(out_dir, "online_gauges"))
    return users


def run_all(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Every batch run plus the nine result tables, all under ``out_dir``."""
    run_line_checks(spark, base_dir, out_dir)
    run_blacklist_admin(spark, base_dir, out_dir)
    run_traffic_counters(spark, base_dir, out_dir)
    run_user_presence(spark, base_dir, out_dir)
    state = batch.final_state(spark, base_dir)
    rs.write_tables(rs.result_tables(state["counters"], state["users"], state["registry"],
                                     state["now"]), os.path.join(out_dir, "results"))
