"""Jobs over one folder of stored tables that report on visits and keep the log's side tables.

Like those in ``batch.py``, each takes a session and the folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.config import DEFAULT
from clickwise.functions.time import batch_end
from clickwise.operators import blacklist as bl
from clickwise.operators import export as ex
from clickwise.operators import history as hs
from clickwise.operators import lines as ln
from clickwise.operators import repair as rr
from clickwise.operators import suspects as sp
from clickwise.operators import traffic as tr
from clickwise.operators import visits as vs
from clickwise.plans import inputs as i
from clickwise.plans.batch import COUNTED
from clickwise.session import new_run_dir, stored
from clickwise.sources.tables import log_tasks


def quarantine_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rejected behavior message and the first rule it fails, written and read again."""
    rejected, folder = ln.rejected_lines(i.raw_lines(spark, base_dir), DEFAULT.actions), new_run_dir(spark, "quarantine")
    ln.write_quarantine(rejected, f"{folder}/rows")
    return spark.read.schema(rejected.schema).parquet(f"{folder}/rows").select(*rejected.columns)


def restore_exported_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean events written as messages, and the event table rebuilt from those alone."""
    folder = new_run_dir(spark, "exported-log")
    ex.write_behavior_lines(ex.export_behavior_log(i.clean_events(spark, base_dir)), f"{folder}/messages")
    return ex.read_behavior_lines(spark, f"{folder}/messages")


def hourly_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    return vs.hourly_traffic(i.clean_events(spark, base_dir, *COUNTED), DEFAULT.interval_seconds)


def unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    return vs.unique_visitors(i.clean_events(spark, base_dir, *COUNTED, "user_id"))


def page_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    return vs.page_traffic(i.clean_events(spark, base_dir, "user_id", "page", "duration"))


def returning_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return vs.returning_users(i.user_profiles(spark, base_dir), i.user_events(spark, base_dir))


def user_peak_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    events = i.accepted_events(i.raw_lines(spark, base_dir)).select("seq", "user_id", "batch_time").distinct()
    return vs.user_peak_minute(events, bl.blacklist_state(i.changelog(spark, base_dir)), DEFAULT.interval_seconds)


def resent_events(spark: SparkSession, base_dir: str) -> DataFrame:
    events = i.accepted_events(i.raw_lines(spark, base_dir).withColumn("payload", F.col("value")))
    columns = ("user_id", "arrival_time", "payload")
    return vs.resent_events(i.gate_events(events, i.raw_commands(spark, base_dir), columns=columns))


def event_delay_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return vs.event_delay_report(i.clean_events(spark, base_dir, "device", "event_time", "arrival_time"))


def purchase_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return vs.purchase_funnel(i.clean_events(spark, base_dir, "user_id", "batch_time", "action", "source"))


def user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return vs.user_sessions(i.clean_events(spark, base_dir, "user_id", "batch_time", "action", "page"),
                            DEFAULT.interval_seconds, DEFAULT.timeout_seconds)


def profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history table, written and read again."""
    events = i.clean_events(spark, base_dir, "user_id", "batch_time", *vs.PROFILE)
    return stored(vs.profile_history(events), "profile-history")


def purge_blocked_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corrected counters, written and read again. They start from the snapshot, so a second run removes nothing twice."""
    blocked = bl.blacklist_state(i.changelog(spark, base_dir))
    events = i.clean_events(spark, base_dir, *COUNTED, "user_id")
    return stored(vs.purge_blocked_traffic(i.counter_snapshot(spark, base_dir), events, blocked, DEFAULT.actions), "corrected-counters")


def repair_rejected_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected messages that only had stray spaces or foreign digits, repaired and sent again."""
    repaired = stored(rr.repair_rejected_lines(i.raw_lines(spark, base_dir), DEFAULT.actions), "repaired")
    rr.send_repaired(repaired, f"{new_run_dir(spark, 'repaired-messages')}/messages")
    return repaired


def enforcement_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users who were counted while listed in the registry, or dropped while not."""
    lines = i.raw_lines(spark, base_dir)
    events = i.accepted_events(lines).select("seq", "user_id", "batch_time").distinct()
    first = batch_end(lines.agg(F.min("arrival_time")).scalar(), DEFAULT.interval_seconds)
    listings = bl.registry_changelog(i.registry(spark, base_dir), i.block_requests(spark, base_dir), first, DEFAULT.interval_seconds)
    return bl.enforcement_audit(events, i.changelog(spark, base_dir), listings)


def traffic_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and visitors for every combination of the five counter columns, written as a table."""
    return stored(tr.traffic_cube(i.clean_events(spark, base_dir, *COUNTED, "user_id")), "traffic-cube")


def action_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """What users do next, and with which actions they arrive and leave."""
    return vs.action_flow(i.clean_events(spark, base_dir, "user_id", "batch_time", "action"), DEFAULT.actions)


def overview_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's overview record as it stood at every full hour, written as a table."""
    clean = stored(i.clean_events(spark, base_dir, *COUNTED, "user_id", "user_name"), "clean-events")
    history = hs.overview_history(
        i.counter_snapshot(spark, base_dir), i.user_profiles(spark, base_dir), i.registry(spark, base_dir), i.block_requests(spark, base_dir),
        clean, hs.full_hours(i.raw_lines(spark, base_dir), DEFAULT.interval_seconds), DEFAULT.actions, DEFAULT.levels,
        DEFAULT.interval_seconds, DEFAULT.timeout_seconds)
    return stored(history, "overview-history")


def suspect_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users not blocked yet, scored by how much they behave like those who are."""
    lines = i.raw_lines(spark, base_dir)
    tasks = log_tasks(lines)
    events = i.accepted_events(lines).select("seq", "user_id", "batch_time", "action", "duration")
    events = events.repartition(tasks, "user_id", "batch_time").distinct()  # where they are counted per batch, too
    behavior = stored(sp.user_behavior(events, DEFAULT.actions, tasks), "behavior")
    blocked = stored(sp.past_blocks(i.changelog(spark, base_dir), i.registry(spark, base_dir)), "blocked")
    return sp.suspect_scores(sp.learn_suspects(behavior, blocked), behavior, blocked)
