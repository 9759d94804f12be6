"""Each hour of the overview's history equals the overview of what had arrived by then."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clickwise.plans import batch, visits
from clickwise.sources.tables import table_path
from tests.compare import spark_rows
from tests.conftest import TABLES

ARRIVAL = {"behavior_lines": "arrival_time", "blacklist_commands": "arrival_time", "block_requests": "received_at"}


def tables_before(spark, base, hour, folder):
    """The tables in ``base`` as they were at ``hour``, with one invalid message just before it so that the clock stands there."""
    for name in TABLES:
        rows = spark.read.parquet(table_path(base, name))
        if name in ARRIVAL:
            rows = rows.filter(F.col(ARRIVAL[name]) < F.lit(hour))
        if name == "behavior_lines":
            last = spark.createDataFrame([(-1, hour - dt.timedelta(seconds=1))], "seq bigint, arrival_time timestamp")
            rows = rows.unionByName(last, allowMissingColumns=True)
        rows.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hours_equal_the_overview_of_their_time(spark, sf001, odd, scale, tmp_path):
    base = {"sf0.001": sf001, "odd": odd}[scale]
    history = visits.overview_history(spark, base)
    hours = [r.hour.astimezone(dt.timezone.utc) for r in history.select("hour").orderBy("hour").collect()]
    assert len(hours) > 2 and {b - a for a, b in zip(hours, hours[1:])} == {dt.timedelta(hours=1)}
    for hour in (hours[0], hours[len(hours) // 2], hours[-1]):
        then = batch.dashboard_overview(spark, tables_before(spark, base, hour, tmp_path / f"{hour:%d%H}"))
        now = history.filter(F.col("hour") == F.lit(hour)).drop("hour")
        assert now.columns == then.columns
        assert spark_rows(now) == spark_rows(then)
