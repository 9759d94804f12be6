"""Suspect scores: crawlers that nobody has blocked yet rank above people."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickwise.config import ACTIONS
from clickwise.operators import suspects as sp
from clickwise.plans import visits


def made_up_events(spark):
    """Made up for the test: of 200 users, every tenth sends 20 quick views a batch; the others act now and then and stay longer."""
    user, step = F.col("id") % 200, F.floor(F.col("id") / 200)
    crawls = user % 10 == 0
    rows = spark.range(200 * 60).select(user.alias("user_id"), step.alias("step"), crawls.alias("crawls")).filter("crawls OR step < 3 + user_id % 9")
    return rows.select("user_id", F.timestamp_seconds(10 * F.when(F.col("crawls"), F.floor(F.col("step") / 20)).otherwise(F.col("step"))).alias("batch_time"),
                       F.when(F.col("crawls"), F.lit(ACTIONS[0])).otherwise(F.get(F.lit(list(ACTIONS)), (F.col("step") * 7 + F.col("user_id")) % 12)).alias("action"),
                       F.when(F.col("crawls"), 1).otherwise(20 + F.col("user_id") % 50).cast("int").alias("duration"))


def test_unblocked_crawlers_score_highest(spark):
    behavior = sp.user_behavior(made_up_events(spark)).cache()
    blocked = behavior.filter("user_id % 20 = 0").select("user_id")  # half of the crawlers
    scores = {r.user_id: r.score for r in sp.suspect_scores(sp.learn_suspects(behavior, blocked), behavior, blocked).collect()}
    assert len(scores) == 190
    crawlers = {u for u in scores if u % 10 == 0}
    assert min(scores[u] for u in crawlers) > max(scores[u] for u in scores.keys() - crawlers)


def test_without_blocks_there_is_no_score(spark):
    behavior = sp.user_behavior(made_up_events(spark))
    nobody = behavior.filter("false").select("user_id")
    rows = sp.suspect_scores(sp.learn_suspects(behavior, nobody), behavior, nobody).collect()
    assert len(rows) == 200 and {r.score for r in rows} == {None}


def test_job_scores_everyone_not_blocked(spark, sf001, odd):
    for base in (sf001, odd):
        rows = visits.suspect_scores(spark, base).collect()
        assert rows and len({r.user_id for r in rows}) == len(rows) and all(0 <= r.score <= 1 for r in rows)
