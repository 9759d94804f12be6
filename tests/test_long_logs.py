"""However long a log gets, no task holds more of it. All messages are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickwise.operators import lines as ln
from clickwise.plans import visits
from clickwise.sources import tables


def made_up_log(spark, rows: int):
    """Every message twice."""
    value = F.concat_ws("\t", F.col("seq") % 5000, F.lit("张伟"), F.lit("浏览"), F.lit("/"), F.lit(""), F.lit("北京"), F.lit("手机"),
                        F.lit("直接访问"), F.lit("30"), F.lit("新用户"))
    return spark.range(2 * rows).select((F.col("id") % rows).alias("seq")).select(
        "seq", F.timestamp_seconds(F.col("seq")).alias("arrival_time"), value.alias("value"))


def largest_share(rows) -> int:
    return rows.groupBy(F.spark_partition_id().alias("task")).count().agg(F.max("count")).first()[0]


def test_parsing_deals_a_long_log_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(tables, "LOG_ROWS", 500)
    for parsed in (ln.parse_behavior_log(made_up_log(spark, 20_000)), ln.valid_action_filter(made_up_log(spark, 20_000))):
        assert parsed.count() == 20_000
        assert largest_share(parsed) <= 500


def test_scoring_deals_users_of_a_long_log_to_more_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(tables, "LOG_ROWS", 500)
    made_up_log(spark, 20_000).write.parquet(str(tmp_path / "behavior_lines.parquet"))
    shares = []
    stored = visits.stored

    def seen(df, name):
        if name == "behavior":
            shares.append(largest_share(df))
        return stored(df, name)

    monkeypatch.setattr(visits, "stored", seen)
    monkeypatch.setattr(visits.i, "changelog", lambda *_: spark.createDataFrame([], "user_id bigint, op string, arrival_time timestamp, seq bigint"))
    monkeypatch.setattr(visits.i, "registry", lambda *_: spark.createDataFrame([(7,)], "user_id bigint"))
    assert visits.suspect_scores(spark, str(tmp_path)).count() == 4999
    assert shares and shares[0] <= 250
