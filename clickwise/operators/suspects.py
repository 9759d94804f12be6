"""Users who behave like those that were blocked before, for admins to check next.

A logistic regression learns from what users send, never from who they are: how much, how fast, how long they stay and what they do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.config import ACTIONS

VOLUME = ("log_events", "events_per_batch", "log_peak", "log_stay")


def past_blocks(changelog: DataFrame, registry: DataFrame) -> DataFrame:
    """Users blocked by a command or listed in the registry, without those whose last command took the block back."""
    last = changelog.groupBy("user_id").agg(F.max_by("op", F.struct("arrival_time", "seq")).alias("op"))
    listed = registry.select("user_id").join(last, "user_id", "left_anti")
    return last.filter("op = 'add'").select("user_id").unionByName(listed)


def user_behavior(events: DataFrame, actions: Sequence[str] = ACTIONS, tasks: int | None = None) -> DataFrame:
    """Per user: events, the most in one batch, the mean stay in seconds, and the features made of these and the mix of actions.

    ``events`` has one row per accepted event, blocked ones included. They are counted per batch first.
    ``tasks`` is the number of tasks to deal users to, for logs with so many that Spark's usual number would hold too much each.
    """
    mix = [f"action_{at}" for at in range(len(actions))]
    per_batch = events.groupBy("user_id", "batch_time").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.greatest("duration", F.lit(0)).cast("bigint")).alias("stay"),
        *[F.count_if(F.col("action") == action).alias(name) for action, name in zip(actions, mix)])
    if tasks:
        per_batch = per_batch.repartition(tasks, "user_id")
    users = per_batch.groupBy("user_id").agg(
        F.sum("n").alias("events"), F.max("n").alias("peak_events"), F.count(F.lit(1)).alias("batches"),
        F.sum("stay").alias("stay"), *[F.sum(name).alias(name) for name in mix])
    stay = F.col("stay") / F.col("events")
    features = (F.log1p("events"), F.col("events") / F.col("batches"), F.log1p("peak_events"), F.log1p(stay))
    return users.select("user_id", "events", "peak_events", stay.alias("mean_stay"), *[f.alias(name) for f, name in zip(features, VOLUME)],
                        *[(F.col(name) / F.col("events")).alias(name) for name in mix])


def learn_suspects(behavior: DataFrame, blocked: DataFrame) -> PipelineModel | None:
    """A model of how blocked users differ from all others; None if there is nobody to tell apart.

    Both groups weigh the same, however few were blocked.
    """
    labelled = behavior.join(blocked.select("user_id", F.lit(1.0).alias("label")), "user_id", "left").na.fill(0.0, ["label"])
    users, positives = labelled.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).first()
    if positives in (0, users):
        return None
    weight = F.when(F.col("label") == 1, users / positives).otherwise(users / (users - positives))
    names = [name for name in behavior.columns if name in VOLUME or name.startswith("action_")]
    steps = [VectorAssembler(inputCols=names, outputCol="features"), LogisticRegression(weightCol="weight", regParam=0.01, maxIter=50)]
    return Pipeline(stages=steps).fit(labelled.withColumn("weight", weight))


def suspect_scores(model: PipelineModel | None, behavior: DataFrame, blocked: DataFrame) -> DataFrame:
    """Every user not blocked yet with a score from 0 to 1 and the figures to check first; without a model the score is null."""
    others = behavior.join(blocked, "user_id", "left_anti")
    if model is None:
        scored = others.withColumn("score", F.lit(None).cast("double"))
    else:
        scored = model.transform(others).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
    return scored.select("user_id", "score", "events", "peak_events", "mean_stay")
