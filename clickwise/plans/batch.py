"""Batch jobs over one folder of stored tables.

Each function takes a session and the folder holding the stored inputs and
returns a DataFrame; nothing runs until the caller acts on it. They cover
cleaning, the blacklist, traffic counters, users and presence, and the read
model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.config import DEFAULT, DIMENSION_COLUMNS
from clickwise.operators import batches as b
from clickwise.operators import blacklist as bl
from clickwise.operators import commands as cm
from clickwise.operators import export as ex
from clickwise.operators import lines as ln
from clickwise.operators import presence as pr
from clickwise.operators import reports as rp
from clickwise.operators import traffic as tr
from clickwise.plans import inputs as i
from clickwise.session import materialize, new_run_dir, stored
from clickwise.sources import result_store as rs
from clickwise.sources import tables as t

# What the traffic counters need of a clean event.
COUNTED = ("batch_time", *(column for _, column in DIMENSION_COLUMNS))
# The user whose registry entry the lookup job reports.
LOOKUP_USER_ID = 1000000017
# The instant the inactivity expiry job judges presence at.
EXPIRY_NOW = "2026-03-02 12:00:00"


# --- cleaning -----------------------------------------------------------------

def parse_behavior_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return ln.parse_behavior_log(i.raw_lines(spark, base_dir))


def field_count_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return ln.field_count_check(i.raw_lines(spark, base_dir))


def numeric_field_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return ln.numeric_field_check(i.raw_lines(spark, base_dir))


def required_field_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return ln.required_field_check(i.raw_lines(spark, base_dir))


def valid_action_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return ln.valid_action_filter(i.raw_lines(spark, base_dir), DEFAULT.actions)


def line_reject_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return ln.line_reject_report(i.raw_lines(spark, base_dir), DEFAULT.actions)


def assign_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return b.assign_batches(i.raw_lines(spark, base_dir), DEFAULT.interval_seconds)


def blacklist_asof_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    return i.clean_events(spark, base_dir)


def batch_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return b.batch_preview(i.clean_events(spark, base_dir))


def export_behavior_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.export_behavior_log(i.clean_events(spark, base_dir))


# --- commands and the blacklist -------------------------------------------------

def parse_commands(spark: SparkSession, base_dir: str) -> DataFrame:
    return cm.parse_commands(i.raw_commands(spark, base_dir))


def classify_commands(spark: SparkSession, base_dir: str) -> DataFrame:
    return cm.classify_commands(i.raw_commands(spark, base_dir))


def normalize_block_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return i.block_requests(spark, base_dir)


def command_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct command messages per status: the monitoring view of bad commands."""
    return cm.command_report(cm.classify_commands(i.raw_commands(spark, base_dir)))


def rejected_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admin requests whose id or body is invalid, so they change nothing."""
    return bl.rejected_requests(i.block_requests(spark, base_dir)) \
        .select("request_id", "received_at", "op")


def blacklist_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return bl.blacklist_lookup(i.registry(spark, base_dir), LOOKUP_USER_ID)


def blacklist_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return bl.blacklist_state(i.changelog(spark, base_dir))


def drop_final_blacklisted(spark: SparkSession, base_dir: str) -> DataFrame:
    events = ln.valid_action_filter(i.raw_lines(spark, base_dir), DEFAULT.actions)
    return bl.drop_blacklisted(events, bl.blacklist_state(i.changelog(spark, base_dir))) \
        .select(*ln.PARSED_COLUMNS)


def blacklist_add(spark: SparkSession, base_dir: str) -> DataFrame:
    return bl.blacklist_add(i.registry(spark, base_dir), i.block_requests(spark, base_dir))


def blacklist_remove(spark: SparkSession, base_dir: str) -> DataFrame:
    return bl.blacklist_remove(i.registry(spark, base_dir), i.block_requests(spark, base_dir))


def blacklist_admin_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return bl.apply_admin_requests(i.registry(spark, base_dir), i.block_requests(spark, base_dir))


def export_commands(spark: SparkSession, base_dir: str) -> DataFrame:
    applied = bl.applied_requests(i.registry(spark, base_dir), i.block_requests(spark, base_dir))
    return bl.export_commands(applied)


def blacklist_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.blacklist_listing(blacklist_admin_job(spark, base_dir))


def registry_from_commands(spark: SparkSession, base_dir: str) -> DataFrame:
    return bl.registry_from_commands(i.changelog(spark, base_dir))


def blacklist_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    return bl.blacklist_intervals(i.changelog(spark, base_dir))


def blacklist_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return bl.blacklist_drift(blacklist_admin_job(spark, base_dir),
                              bl.blacklist_state(i.changelog(spark, base_dir)))


def blocked_event_report(spark: SparkSession, base_dir: str) -> DataFrame:
    events = i.accepted_events(i.raw_lines(spark, base_dir)).select("seq", "user_id", "batch_time").distinct()
    return bl.blocked_event_report(events, i.changelog(spark, base_dir))


# --- traffic counters -------------------------------------------------------------

def region_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.region_stats(i.clean_events(spark, base_dir, "region"))


def behavior_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.behavior_distribution(i.clean_events(spark, base_dir, "action"), DEFAULT.actions)


def device_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.device_stats(i.clean_events(spark, base_dir, "device"))


def source_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.source_stats(i.clean_events(spark, base_dir, "source"))


def user_level_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.user_level_stats(i.clean_events(spark, base_dir, "user_level"))


def traffic_counters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.traffic_counters(i.counter_snapshot(spark, base_dir),
                               i.clean_events(spark, base_dir, *COUNTED), DEFAULT.actions)


def counter_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.counter_upsert(i.counter_snapshot(spark, base_dir),
                             tr.clean_counts(i.clean_events(spark, base_dir, *COUNTED)))


def seed_missing_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.seed_missing_counters(i.counter_snapshot(spark, base_dir), DEFAULT.actions)


def running_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.running_counters(i.clean_events(spark, base_dir, *COUNTED))


def total_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.total_visits(traffic_counters_job(spark, base_dir))


def behavior_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.share(traffic_counters_job(spark, base_dir), "action", "action_type")


def source_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.share(traffic_counters_job(spark, base_dir), "source", "source_type")


def counter_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.counter_reconciliation(i.counter_snapshot(spark, base_dir),
                                     i.clean_events(spark, base_dir, *COUNTED), DEFAULT.actions)


def region_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = tr.counters_of(traffic_counters_job(spark, base_dir), "region", "region", "visit_count")
    return rp.ranking(rows, "region", "visit_count")


def behavior_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = tr.counters_of(traffic_counters_job(spark, base_dir), "action", "action_type")
    return rp.ranking(rows, "action_type", "count")


def device_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = tr.counters_of(traffic_counters_job(spark, base_dir), "device", "device_type")
    return rp.ranking(rows, "device_type", "count")


def source_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = tr.counters_of(traffic_counters_job(spark, base_dir), "source", "source_type")
    return rp.ranking(rows, "source_type", "count")


def level_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = tr.counters_of(traffic_counters_job(spark, base_dir), "level", "level_type")
    return rp.ranking(rows, "level_type", "count")


# --- users and presence ---------------------------------------------------------------

def batch_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.batch_active_users(i.user_events(spark, base_dir))


def batch_first_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.batch_first_profile(i.user_events(spark, base_dir))


def user_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.user_dimension(i.user_events(spark, base_dir), i.now(spark, base_dir),
                             DEFAULT.timeout_seconds)


def user_presence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.merge_user_profiles(i.user_profiles(spark, base_dir), i.user_events(spark, base_dir),
                                  i.now(spark, base_dir), DEFAULT.timeout_seconds)


def expire_inactive(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.expire_inactive(i.user_events(spark, base_dir), i.lit_now(EXPIRY_NOW),
                              DEFAULT.timeout_seconds)


def online_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.online_count(user_presence_job(spark, base_dir))


def online_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.online_by_level(user_presence_job(spark, base_dir), DEFAULT.levels)


def total_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.total_users(user_presence_job(spark, base_dir))


def online_level_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.online_level_pivot(online_by_level(spark, base_dir), DEFAULT.levels)


def online_gauge(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.online_gauge(online_count(spark, base_dir), i.now(spark, base_dir))


def online_gauge_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.online_gauges(materialize(user_presence_job(spark, base_dir)), i.now(spark, base_dir),
                            DEFAULT.levels)


def online_level_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.online_level_ranking(online_by_level(spark, base_dir), i.now(spark, base_dir))


def online_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.online_timeline(i.user_events(spark, base_dir), i.now(spark, base_dir),
                              DEFAULT.interval_seconds, DEFAULT.timeout_seconds)


def approx_online_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.approx_online_timeline(i.user_events(spark, base_dir), i.now(spark, base_dir),
                                     DEFAULT.interval_seconds, DEFAULT.timeout_seconds)


def online_peak(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.online_peak(online_timeline(spark, base_dir))


# --- read model ---------------------------------------------------------------------------

def final_state(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The state after all batches and requests, each table computed once.

    The clean log, counters and user table are checkpointed in the shared
    folder, so every figure derived from them reads the same rows.
    """
    clean = stored(i.clean_events(spark, base_dir, *COUNTED, "user_id", "user_name"), "clean-events")
    now = i.now(spark, base_dir)
    counters = materialize(tr.traffic_counters(i.counter_snapshot(spark, base_dir), clean,
                                               DEFAULT.actions))
    users = materialize(pr.merge_user_profiles(i.user_profiles(spark, base_dir), clean, now,
                                               DEFAULT.timeout_seconds))
    registry = bl.apply_admin_requests(i.registry(spark, base_dir), i.block_requests(spark, base_dir))
    return {"clean": clean, "now": now, "counters": counters, "users": users, "registry": registry}


def dashboard_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    state = final_state(spark, base_dir)
    return spark.range(1).select(
        tr.total_visits(state["counters"]).scalar().alias("total_visits"),
        pr.total_users(state["users"]).scalar().alias("total_users"),
        pr.online_count(state["users"]).scalar().alias("online_users"))


def dashboard_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    state = final_state(spark, base_dir)
    return rp.overview_of(state["counters"], state["users"], state["registry"], state["now"], DEFAULT.levels)


def result_table_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the nine result tables (Parquet under the shared folder) and scan them back.

    Returns one row per stored table with its row count, read from the store.
    """
    state = final_state(spark, base_dir)
    folder = new_run_dir(spark, "result-tables")
    rs.write_tables(rs.result_tables(state["counters"], state["users"], state["registry"],
                                     state["now"]), folder)
    counts = [rs.read_table(spark, name, folder).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), "rows") for name in rs.RESULT_TABLES]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out
