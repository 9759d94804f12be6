"""Batch runs write what the corresponding jobs return, and reruns change nothing."""

from __future__ import annotations

import os
import tempfile

from clickwise.plans import batch as q
from clickwise.plans import runs


def test_gauges_replace_by_key(spark, sf001):
    out = tempfile.mkdtemp(prefix="clickwise-gauges-")
    stale = spark.createDataFrame([("all", 99, None), ("old", 1, None)],
                                  "gauge string, online bigint, update_time timestamp")
    runs.run_user_presence(spark, sf001, out, previous_gauges=stale)
    got = {r.gauge: r.online for r in spark.read.parquet(os.path.join(out, "online_gauges")).collect()}
    fresh = {r.gauge: r.online for r in q.online_gauge_table(spark, sf001).collect()}
    assert got == {**fresh, "old": 1}
