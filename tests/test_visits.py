"""Each report on visits equals its independent DuckDB formulation on the stored tables."""

from __future__ import annotations

import pytest

from clickwise.plans import reference_sql as ref
from clickwise.plans import visits as q
from tests.compare import assert_same, duck

CASES = {
    "quarantine_lines": ref.QUARANTINED_LINES_SQL,
    "restore_exported_log": ref.RESTORED_EVENTS_SQL,
    "hourly_traffic": ref.HOURLY_COUNTS_SQL,
    "unique_visitors": ref.KEY_VISITORS_SQL,
    "page_traffic": ref.PAGE_VIEWS_SQL,
    "returning_users": ref.RETURNED_USERS_SQL,
    "user_peak_minute": ref.BUSIEST_MINUTES_SQL,
    "resent_events": ref.RESENT_PAYLOADS_SQL,
    "event_delay_report": ref.EVENT_DELAYS_SQL,
    "purchase_funnel": ref.FUNNEL_SQL,
    "user_sessions": ref.SESSIONS_SQL,
    "profile_history": ref.PROFILE_VERSIONS_SQL,
    "purge_blocked_traffic": ref.PURGED_COUNTERS_SQL,
    "traffic_cube": ref.TRAFFIC_CUBE_SQL,
    "action_flow": ref.ACTION_FLOW_SQL,
    "enforcement_audit": ref.ENFORCEMENT_AUDIT_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, sf01, odd, name, scale):
    base = {"sf0.01": sf01, "odd": odd}[scale]
    assert_same(getattr(q, name)(spark, base), duck(base), CASES[name])
