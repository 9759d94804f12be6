"""Each batch job equals its independent DuckDB formulation on the stored tables."""

from __future__ import annotations

import pytest

from clickwise.plans import batch as q
from clickwise.plans import reference_sql as ref
from tests.compare import assert_same, duck

CASES = {
    "parse_behavior_log": (q.parse_behavior_log, ref.PARSED_BEHAVIOR_LOG_SQL),
    "field_count_check": (q.field_count_check, ref.FIELD_COUNT_CHECK_SQL),
    "numeric_field_check": (q.numeric_field_check, ref.NUMERIC_FIELD_CHECK_SQL),
    "required_field_check": (q.required_field_check, ref.REQUIRED_FIELD_CHECK_SQL),
    "valid_action_filter": (q.valid_action_filter, ref.VALID_ACTION_EVENTS_SQL),
    "line_reject_report": (q.line_reject_report, ref.LINE_REJECT_COUNTS_SQL),
    "assign_batches": (q.assign_batches, ref.BATCH_ASSIGNMENT_SQL),
    "blacklist_asof_gate": (q.blacklist_asof_gate, ref.CLEAN_EVENTS_SQL),
    "batch_preview": (q.batch_preview, ref.BATCH_PREVIEW_SQL),
    "export_behavior_log": (q.export_behavior_log, ref.EXPORTED_LINES_SQL),
    "parse_commands": (q.parse_commands, ref.PARSED_COMMANDS_SQL),
    "classify_commands": (q.classify_commands, ref.COMMAND_STATUS_SQL),
    "normalize_block_requests": (q.normalize_block_requests, ref.NORMALIZED_REQUESTS_SQL),
    "blacklist_lookup": (q.blacklist_lookup, ref.REGISTRY_LOOKUP_SQL),
    "blacklist_state": (q.blacklist_state, ref.FINAL_BLOCKED_USERS_SQL),
    "drop_final_blacklisted": (q.drop_final_blacklisted, ref.EVENTS_WITHOUT_FINAL_BLOCKED_SQL),
    "blacklist_add": (q.blacklist_add, ref.REGISTRY_AFTER_POSTS_SQL),
    "blacklist_remove": (q.blacklist_remove, ref.REGISTRY_AFTER_DELETES_SQL),
    "blacklist_admin_job": (q.blacklist_admin_job, ref.ADMIN_REGISTRY_SQL),
    "blacklist_listing": (q.blacklist_listing, ref.REGISTRY_LISTING_SQL),
    "registry_from_commands": (q.registry_from_commands, ref.REGISTRY_FROM_CHANGELOG_SQL),
    "blacklist_intervals": (q.blacklist_intervals, ref.BLOCKED_PERIODS_SQL),
    "blacklist_drift": (q.blacklist_drift, ref.REGISTRY_DRIFT_SQL),
    "blocked_event_report": (q.blocked_event_report, ref.BLOCKED_EVENT_COUNTS_SQL),
    "region_stats": (q.region_stats, ref.REGION_COUNTS_SQL),
    "behavior_distribution": (q.behavior_distribution, ref.ACTION_COUNTS_SQL),
    "device_stats": (q.device_stats, ref.DEVICE_COUNTS_SQL),
    "source_stats": (q.source_stats, ref.SOURCE_COUNTS_SQL),
    "user_level_stats": (q.user_level_stats, ref.LEVEL_COUNTS_SQL),
    "traffic_counters_job": (q.traffic_counters_job, ref.TRAFFIC_COUNTERS_SQL),
    "counter_upsert": (q.counter_upsert, ref.UPSERTED_COUNTERS_SQL),
    "seed_missing_counters": (q.seed_missing_counters, ref.SEEDED_SNAPSHOT_SQL),
    "running_counters": (q.running_counters, ref.RUNNING_COUNTS_SQL),
    "total_visits": (q.total_visits, ref.TOTAL_VISITS_SQL),
    "behavior_share": (q.behavior_share, ref.ACTION_SHARE_SQL),
    "source_share": (q.source_share, ref.SOURCE_SHARE_SQL),
    "counter_reconciliation": (q.counter_reconciliation, ref.COUNTER_CHECK_SQL),
    "region_ranking": (q.region_ranking, ref.REGION_RANKING_SQL),
    "behavior_ranking": (q.behavior_ranking, ref.ACTION_RANKING_SQL),
    "device_ranking": (q.device_ranking, ref.DEVICE_RANKING_SQL),
    "source_ranking": (q.source_ranking, ref.SOURCE_RANKING_SQL),
    "level_ranking": (q.level_ranking, ref.LEVEL_RANKING_SQL),
    "batch_active_users": (q.batch_active_users, ref.BATCH_USERS_SQL),
    "batch_first_profile": (q.batch_first_profile, ref.BATCH_FIRST_PROFILE_SQL),
    "user_dimension": (q.user_dimension, ref.CLEAN_USER_TABLE_SQL),
    "user_presence_job": (q.user_presence_job, ref.MERGED_USER_TABLE_SQL),
    "expire_inactive": (q.expire_inactive, ref.INACTIVE_EXPIRY_SQL),
    "online_count": (q.online_count, ref.ONLINE_USERS_SQL),
    "online_by_level": (q.online_by_level, ref.ONLINE_BY_LEVEL_SQL),
    "total_users": (q.total_users, ref.USER_TOTAL_SQL),
    "online_level_pivot": (q.online_level_pivot, ref.ONLINE_PIVOT_SQL),
    "online_gauge": (q.online_gauge, ref.ONLINE_GAUGE_SQL),
    "online_gauge_table": (q.online_gauge_table, ref.ONLINE_GAUGE_ROWS_SQL),
    "online_level_ranking": (q.online_level_ranking, ref.ONLINE_LEVEL_RANKING_SQL),
    "online_timeline": (q.online_timeline, ref.ONLINE_TIMELINE_SQL),
    "online_peak": (q.online_peak, ref.ONLINE_PEAK_SQL),
    "dashboard_totals": (q.dashboard_totals, ref.DASHBOARD_TOTALS_SQL),
}


@pytest.fixture(scope="module")
def cons(sf01, odd):
    return {"sf0.01": (sf01, duck(sf01)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, cons, name, scale):
    base, con = cons[scale]
    job, sql = CASES[name]
    assert_same(job(spark, base), con, sql)


EXTRA = {
    "command_report": (q.command_report, ref.COMMAND_STATUS_COUNTS_SQL),
    "rejected_requests": (q.rejected_requests, ref.REJECTED_REQUESTS_SQL),
}


@pytest.mark.parametrize("name", sorted(EXTRA))
def test_report_matches_sql(spark, cons, name):
    base, con = cons["odd"]
    job, sql = EXTRA[name]
    assert_same(job(spark, base), con, sql)
