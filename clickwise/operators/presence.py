"""Users and presence: the user table, exact online counts and the online timeline.

A user's visits are active batches, not events. A user is online when their
last active batch is at most the timeout before "now" (inclusive). Per-user
work is done on one row per ``(user, batch)`` first, so a user who sends a
large share of all events costs no more than their number of batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from clickwise.config import BATCH_INTERVAL_SECONDS, LEVELS, ONLINE_TIMEOUT_SECONDS
from clickwise.functions.columns import running_sums
from clickwise.functions.time import seconds_before
from clickwise.session import materialize

USER_COLUMNS = ("user_id", "user_name", "user_level", "region", "first_seen",
                "last_seen", "total_visits", "is_online", "status")

PROFILE = ("user_name", "user_level", "region")


def batch_active_users(clean: DataFrame) -> DataFrame:
    """Distinct ``(batch_time, user_id)`` of clean events."""
    return clean.select("batch_time", "user_id").distinct()


def batch_first_profile(clean: DataFrame) -> DataFrame:
    """Per user and batch: name, level and region of the lowest-``seq`` clean event."""
    first = clean.groupBy("batch_time", "user_id").agg(
        F.min_by(F.struct(*PROFILE), F.col("seq")).alias("_p"))
    return first.select("batch_time", "user_id", *[F.col(f"_p.{c}").alias(c) for c in PROFILE])


def user_activity(clean: DataFrame) -> DataFrame:
    """Per user: first-sight profile, first and last active batch, number of active batches.

    Two partial aggregates: per ``(user, batch)`` and then per user.
    """
    per_batch = batch_first_profile(clean)
    return per_batch.groupBy("user_id").agg(
        F.min_by(F.struct(*PROFILE), F.col("batch_time")).alias("_p"),
        F.min("batch_time").alias("first_seen"),
        F.max("batch_time").alias("last_seen"),
        F.count(F.lit(1)).alias("visits"),
    ).select("user_id", *[F.col(f"_p.{c}").alias(c) for c in PROFILE],
             "first_seen", "last_seen", "visits")


def online_flag(last_seen: Column, now: Column, timeout_seconds: int,
                upper_bound: bool = False) -> Column:
    """1 when ``now - timeout <= last_seen`` (and ``<= now`` if asked), else 0; null counts as 0."""
    cond = last_seen >= seconds_before(now, timeout_seconds)
    if upper_bound:
        cond = cond & (last_seen <= now)
    return F.coalesce(cond, F.lit(False)).cast("int")


def user_dimension(clean: DataFrame, now: Column,
                   timeout_seconds: int = ONLINE_TIMEOUT_SECONDS) -> DataFrame:
    """The user table from clean events alone; ``now`` is a timestamp column or scalar."""
    a = user_activity(clean)
    return a.select(
        "user_id", *PROFILE, "first_seen", "last_seen",
        F.col("visits").cast("bigint").alias("total_visits"),
        online_flag(F.col("last_seen"), now, timeout_seconds).alias("is_online"),
        F.lit("active").alias("status"))


def merge_user_profiles(stored: DataFrame, clean: DataFrame, now: Column,
                        timeout_seconds: int = ONLINE_TIMEOUT_SECONDS) -> DataFrame:
    """Merge clean-event activity into the stored user table by ``user_id``.

    Stored users keep profile, ``first_seen`` and ``status``; ``last_seen``
    moves to the later of stored and active; visits add active batches. New
    users come in at first sight. Every online flag is recomputed at ``now``.
    Both sides hold one row per user, so the full join has no hot key.
    """
    a = user_activity(clean).select(
        "user_id", *[F.col(c).alias(f"_a_{c}") for c in PROFILE],
        F.col("first_seen").alias("_a_first"), F.col("last_seen").alias("_a_last"),
        F.col("visits").alias("_a_visits"))
    s = stored.select("user_id", *[F.col(c).alias(f"_s_{c}") for c in USER_COLUMNS[1:]],
                      F.lit(True).alias("_stored"))
    m = s.join(a, "user_id", "full")
    is_stored = F.col("_stored").isNotNull()
    last_seen = F.when(is_stored, F.greatest(F.col("_s_last_seen"), F.col("_a_last"))).otherwise(F.col("_a_last"))
    visits = F.when(is_stored, F.col("_s_total_visits") + F.coalesce(F.col("_a_visits"), F.lit(0))) \
        .otherwise(F.col("_a_visits"))
    return m.select(
        "user_id",
        *[F.when(is_stored, F.col(f"_s_{c}")).otherwise(F.col(f"_a_{c}")).alias(c) for c in PROFILE],
        F.when(is_stored, F.col("_s_first_seen")).otherwise(F.col("_a_first")).alias("first_seen"),
        last_seen.alias("last_seen"),
        visits.cast("bigint").alias("total_visits"),
        online_flag(last_seen, now, timeout_seconds, upper_bound=True).alias("is_online"),
        F.when(is_stored, F.col("_s_status")).otherwise(F.lit("active")).alias("status"),
    )


def expire_inactive(clean: DataFrame, now: Column,
                    timeout_seconds: int = ONLINE_TIMEOUT_SECONDS) -> DataFrame:
    """Per user with clean events up to ``now``: last active batch and online flag at ``now``."""
    seen = (clean.filter(F.col("batch_time") <= now).groupBy("user_id")
            .agg(F.max("batch_time").alias("last_seen")))
    return seen.select("user_id", "last_seen",
                       online_flag(F.col("last_seen"), now, timeout_seconds).alias("is_online"))


def online_count(users: DataFrame) -> DataFrame:
    """One row: the exact number of users online."""
    return users.agg(F.count(F.when(F.col("is_online") == 1, F.lit(1))).alias("online_users"))


def level_domain(spark, levels: Sequence[str] = LEVELS) -> DataFrame:
    return spark.createDataFrame([(lv,) for lv in levels],
                                 T.StructType([T.StructField("level_type", T.StringType())]))


def online_by_level(users: DataFrame, levels: Sequence[str] = LEVELS) -> DataFrame:
    """Online users per known stored level; always one row per known level."""
    counts = (users.filter((F.col("is_online") == 1) & F.col("user_level").isin(list(levels)))
              .groupBy(F.col("user_level").alias("level_type"))
              .agg(F.count(F.lit(1)).alias("online_count")))
    return (level_domain(users.sparkSession, levels).join(counts, "level_type", "left")
            .select("level_type", F.coalesce(F.col("online_count"), F.lit(0)).cast("bigint")
                    .alias("online_count")))


def total_users(users: DataFrame) -> DataFrame:
    """One row: every user in the table, blocked ones included."""
    return users.agg(F.count(F.lit(1)).alias("total_users"))


def online_level_pivot(by_level: DataFrame, levels: Sequence[str] = LEVELS) -> DataFrame:
    """The per-level online counts as one row of three columns, 0 when missing."""
    names = ("level_new", "level_regular", "level_vip")
    pivoted = by_level.groupBy().pivot("level_type", list(levels)).agg(F.sum("online_count"))
    return pivoted.select(*[F.coalesce(F.col(f"`{lv}`"), F.lit(0)).cast("bigint").alias(name)
                            for lv, name in zip(levels, names)])


def online_gauges(users: DataFrame, now: Column, levels: Sequence[str] = LEVELS) -> DataFrame:
    """The stored gauges after the last batch: ``all`` and one per known level."""
    overall = online_count(users).select(F.lit("all").alias("gauge"),
                                         F.col("online_users").alias("online"))
    per_level = online_by_level(users, levels).select(F.col("level_type").alias("gauge"),
                                                      F.col("online_count").alias("online"))
    return overall.unionByName(per_level).withColumn("update_time", now)


def presence_changes(active: DataFrame, online: DataFrame | None, now: Column, interval_seconds: int = BATCH_INTERVAL_SECONDS,
                     timeout_seconds: int = ONLINE_TIMEOUT_SECONDS) -> tuple[DataFrame, DataFrame]:
    """Who comes online and goes offline up to ``now``, and the users to remember with their last active batch.

    ``active`` has the new (user, batch) pairs, ``online`` the users online before. A user's rows are their active batches, so the
    window costs no more than these.
    """
    lasts = timeout_seconds + interval_seconds  # the first batch end beyond the timeout
    rows = active.select("user_id", "batch_time", F.lit(False).alias("carried"))
    if online is not None:
        rows = rows.unionByName(online.filter("is_online").select("user_id", F.col("last_batch").alias("batch_time"), F.lit(True).alias("carried")))
    order = Window.partitionBy("user_id").orderBy("batch_time")
    ends = F.col("batch_time") + F.make_dt_interval(secs=F.lit(lasts))
    rows = (rows.withColumn("before", F.lag(ends).over(order)).withColumn("next", F.lead("batch_time").over(order))
            .withColumn("ends", ends))
    comes = ~F.col("carried") & (F.col("before").isNull() | (F.col("before") < F.col("batch_time")))
    goes = (F.col("ends") <= now) & (F.col("next").isNull() | (F.col("next") > F.col("ends")))
    moves = F.array(F.struct(F.col("batch_time").alias("change_time"), F.lit(True).alias("online"), comes.alias("real")),
                    F.struct(F.col("ends").alias("change_time"), F.lit(False).alias("online"), goes.alias("real")))
    changes = rows.select("user_id", F.inline(moves)).filter("real").drop("real")
    last = rows.filter("next IS NULL").withColumn("is_online", F.col("ends") > now).filter("NOT carried OR NOT is_online")
    return changes, last.select("user_id", F.col("batch_time").alias("last_batch"), "is_online")


def online_moves(changes: DataFrame) -> DataFrame:
    """By how much the number of online users changes at each batch end."""
    return changes.groupBy(F.col("change_time").alias("batch_time")).agg(
        F.sum(F.when(F.col("online"), 1).otherwise(-1)).alias("online_users"))


def batch_series(start: Column, end: Column, interval_seconds: int, anchor: DataFrame) -> DataFrame:
    """Every batch end from ``start`` to ``end`` inclusive, generated in parallel.

    Days are listed first and each day is then expanded on its own, so a long
    span is not generated by one task.
    """
    day = 86_400
    days = anchor.select(
        F.explode(F.sequence(F.lit(0).cast("bigint"),
                             F.floor((F.unix_seconds(end) - F.unix_seconds(start)) / day))).alias("d"),
        start.alias("_start"), end.alias("_end"))
    days = days.repartition("d")
    first = F.col("_start") + F.make_dt_interval(secs=F.col("d") * F.lit(day))
    last = F.least(F.col("_end"), first + F.make_dt_interval(secs=F.lit(day - interval_seconds)))
    return days.select(F.explode(F.sequence(first, last, F.expr(
        f"INTERVAL {interval_seconds} SECONDS"))).alias("batch_time"))


def online_timeline(clean: DataFrame, now: Column,
                    interval_seconds: int = BATCH_INTERVAL_SECONDS,
                    timeout_seconds: int = ONLINE_TIMEOUT_SECONDS) -> DataFrame:
    """The online gauge after every batch, including batches without events.

    ``online_users`` at ``b`` counts distinct users with a clean batch in
    ``[b - timeout, b]``. Each user adds one where a period online starts and
    takes one away where it ends; the gauge is the running sum of these.
    """
    changes, _ = presence_changes(batch_active_users(clean), None, now, interval_seconds, timeout_seconds)
    moves = materialize(online_moves(changes))  # two rows a batch end at most
    start = moves.agg(F.min("batch_time").alias("_first"))
    series = batch_series(F.col("_first"), now, interval_seconds, start)
    rows = series.join(moves, "batch_time", "left").na.fill(0)
    return running_sums(rows, "batch_time", ["online_users"]).select("batch_time", "online_users")


def approx_online_timeline(clean: DataFrame, now: Column,
                           interval_seconds: int = BATCH_INTERVAL_SECONDS,
                           timeout_seconds: int = ONLINE_TIMEOUT_SECONDS,
                           lg_config_k: int = 14) -> DataFrame:
    """An estimated online timeline with memory bounded per batch.

    Each batch keeps one HyperLogLog sketch of its users; the estimate at
    ``b`` is the union of the sketches of the batches in ``[b - timeout, b]``.
    No per-user rows are spread or deduplicated.
    """
    per_batch = materialize(
        clean.groupBy("batch_time").agg(F.hll_sketch_agg("user_id", lg_config_k).alias("_sk")))
    start = per_batch.agg(F.min("batch_time").alias("_first"))
    steps = timeout_seconds // interval_seconds
    spread = per_batch.select(
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(steps)), lambda k: F.col("batch_time")
                              + F.make_dt_interval(secs=k * F.lit(interval_seconds)))).alias("b"), "_sk")
    est = (spread.groupBy(F.col("b").alias("batch_time"))
           .agg(F.hll_sketch_estimate(F.hll_union_agg("_sk")).alias("_n")))
    series = batch_series(F.col("_first"), now, interval_seconds, start)
    return (series.join(est, "batch_time", "left")
            .select("batch_time", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("online_users")))


def online_peak(timeline: DataFrame) -> DataFrame:
    """The highest gauge value and the earliest batch that reached it."""
    best = timeline.agg(F.max(F.struct(F.col("online_users"),
                                       (-F.unix_micros("batch_time")).alias("_neg"))).alias("_m"))
    return best.select(F.col("_m.online_users").alias("peak_online"),
                       F.timestamp_micros(-F.col("_m._neg")).alias("peak_batch"))
