"""The estimated online timeline stays within its error bound of the exact one."""

from __future__ import annotations

from clickwise.plans import batch as q


def test_estimate_within_bound(spark, sf01):
    exact = {r.batch_time: r.online_users for r in q.online_timeline(spark, sf01).collect()}
    approx = {r.batch_time: r.online_users for r in q.approx_online_timeline(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    for b, e in exact.items():
        assert abs(approx[b] - e) <= max(2, 0.05 * e), b
        if e == 0:
            assert approx[b] == 0


def test_peak_is_first_maximum(spark, sf01):
    timeline = sorted((r.batch_time, r.online_users) for r in q.online_timeline(spark, sf01).collect())
    top = max(v for _, v in timeline)
    first = next(b for b, v in timeline if v == top)
    peak = q.online_peak(spark, sf01).collect()[0]
    assert (peak.peak_online, peak.peak_batch) == (top, first)
