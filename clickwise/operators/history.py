"""The dashboard's overview as it stood at every full hour.

The log is reduced once to what each hour changed: counts per key, users first seen, users active shortly before the hour,
and how long each entry of the registry lasted. Every hour's record follows from these small tables, so the cost of the log does
not grow with the number of hours. Hours are numbered from the epoch; an event belongs to the first full hour at or after its batch end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickwise.config import ACTIONS, BATCH_INTERVAL_SECONDS, LEVELS, ONLINE_TIMEOUT_SECONDS
from clickwise.functions.time import batch_end, seconds_before
from clickwise.operators import blacklist as bl
from clickwise.operators import presence as pr
from clickwise.operators import traffic as tr
from clickwise.session import stored

HOUR_MICROS = 3_600_000_000
# Per dimension: the record's field, and the names of key and count in it.
RANKINGS = {"region": ("regions", "region", "visitCount"), "action": ("behaviors", "actionType", "count"),
            "device": ("devices", "deviceType", "count"), "source": ("sources", "sourceType", "count"),
            "level": ("levels", "levelType", "count")}


def hour_from(time: Column) -> Column:
    """The number of the first full hour at or after ``time``."""
    return F.ceil(F.unix_micros(time) / F.lit(HOUR_MICROS)).cast("bigint")


def hour_time(hour: Column) -> Column:
    return F.timestamp_micros(hour * F.lit(HOUR_MICROS))


def full_hours(lines: DataFrame, interval_seconds: int = BATCH_INTERVAL_SECONDS) -> tuple[int, int]:
    """The first and last full hour between the earliest and latest batch end; the last comes before the first if there is none."""
    end = lambda time: F.unix_micros(batch_end(time, interval_seconds))
    first, last = lines.agg(end(F.min("arrival_time")), end(F.max("arrival_time"))).first()
    return (0, -1) if first is None else (-(-first // HOUR_MICROS), last // HOUR_MICROS)


def _through(rows: DataFrame, until: Column, last: int) -> DataFrame:
    """Each row once for every hour from its own ``hour`` until before ``until``, or through the last one."""
    end = F.coalesce(until, F.lit(last + 1)) - 1
    return (rows.withColumn("_end", F.least(end, F.lit(last))).filter(F.col("hour") <= F.col("_end"))
            .withColumn("hour", F.explode(F.sequence("hour", "_end"))).drop("_end"))


def hourly_counters(snapshot: DataFrame, clean: DataFrame, first: int, last: int, actions: Sequence[str] = ACTIONS) -> DataFrame:
    """The stored counters as of every hour: per key the snapshot and all clean events up to then."""
    start = tr.seed_missing_counters(snapshot, actions).select(
        F.lit(first).alias("hour"), "dimension", "key", "count", F.lit(None).cast("timestamp").alias("counted"), "update_time")
    added = (tr.dimension_rows(clean).groupBy(hour_from(F.col("batch_time")).alias("hour"), "dimension", "key")
             .agg(F.count(F.lit(1)).alias("count"), F.max("batch_time").alias("counted"))
             .withColumn("update_time", F.lit(None).cast("timestamp")))
    steps = start.unionByName(added).groupBy("dimension", "key", "hour").agg(
        F.sum("count").alias("count"), F.max("counted").alias("counted"), F.max("update_time").alias("update_time"))
    order = Window.partitionBy("dimension", "key").orderBy("hour")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = steps.select("hour", "dimension", "key", F.sum("count").over(upto).alias("count"),
                          F.coalesce(F.max("counted").over(upto), F.max("update_time").over(upto)).alias("update_time"),
                          F.lead("hour").over(order).alias("until"))
    return _through(summed, F.col("until"), last).drop("until")


def hourly_users(profiles: DataFrame, clean: DataFrame, last: int,
                 timeout_seconds: int = ONLINE_TIMEOUT_SECONDS) -> tuple[DataFrame, DataFrame]:
    """Per hour: users who first appear, and users online by their stored level.

    Stored users count from the start (a null ``hour``). Only activity within the timeout before a full hour is looked at.
    """
    known = profiles.select("user_id", F.col("user_level").alias("stored_level"), F.col("last_seen").alias("stored_seen"), F.lit(True).alias("known"))
    users = stored(pr.user_activity(clean).select("user_id", "user_level", "first_seen").join(known, "user_id", "full").select(
        "user_id", F.when(F.col("known"), F.col("stored_level")).otherwise(F.col("user_level")).alias("user_level"), "stored_seen",
        F.when(F.col("known").isNull(), hour_from(F.col("first_seen"))).alias("hour")), "users")
    appeared = users.groupBy("hour").agg(F.count(F.lit(1)).alias("users"))
    seen = clean.select("user_id", F.col("batch_time").alias("seen")).unionByName(
        profiles.select("user_id", F.col("last_seen").alias("seen")))
    recent = (seen.withColumn("hour", hour_from(F.col("seen"))).filter(F.col("hour") <= last)
              .filter(F.col("seen") >= seconds_before(hour_time(F.col("hour")), timeout_seconds)).select("user_id", "hour").distinct())
    # A stored user last seen after the hour was not online at it: the stored table already knows a later visit.
    online = (recent.join(users.drop("hour"), "user_id")
              .filter(F.col("stored_seen").isNull() | (F.col("stored_seen") <= hour_time(F.col("hour"))))
              .groupBy("hour", F.col("user_level").alias("level_type")).agg(F.count(F.lit(1)).alias("online")))
    return appeared, online


def hourly_registry(registry: DataFrame, requests: DataFrame, first: int, last: int,
                    interval_seconds: int = BATCH_INTERVAL_SECONDS) -> DataFrame:
    """The registry as of every hour. An entry lasts from the request that made it until the user's next unblock request."""
    hour = hour_from(batch_end(F.col("received_at"), interval_seconds))
    applied = bl.applied_requests(registry, requests).select("*", hour.alias("hour"))
    order = Window.partitionBy("user_id").orderBy("received_at", "request_id")
    made = (applied.withColumn("until", F.lead("hour").over(order)).filter("op = 'add'")
            .select("user_id", "user_name", "reason", F.col("received_at").alias("create_time"),
                    F.greatest("hour", F.lit(first)).alias("hour"), "until"))
    removed = applied.filter("op = 'remove'").groupBy("user_id").agg(F.min("hour").alias("until"))
    entries = registry.join(removed, "user_id", "left").select(*bl.REGISTRY_COLUMNS, F.lit(first).alias("hour"), "until")
    return _through(entries.unionByName(made), F.col("until"), last).drop("until")


def _listed(order: Sequence[Column], fields: Column) -> Column:
    """The fields of a group's rows as an array in the given order."""
    return F.transform(F.array_sort(F.collect_list(F.struct(F.struct(*order).alias("at"), fields.alias("row")))), lambda e: e["row"])


def overview_history(snapshot: DataFrame, profiles: DataFrame, registry: DataFrame, requests: DataFrame, clean: DataFrame,
                     hours: tuple[int, int], actions: Sequence[str] = ACTIONS, levels: Sequence[str] = LEVELS,
                     interval_seconds: int = BATCH_INTERVAL_SECONDS, timeout_seconds: int = ONLINE_TIMEOUT_SECONDS) -> DataFrame:
    """One overview record per full hour of ``hours``, quiet ones included.

    ``clean`` is read several times and should be a stored table.
    """
    first, last = hours
    spark = clean.sparkSession
    series = spark.range(first, last + 1).withColumnRenamed("id", "hour")
    clean = clean.filter(hour_from(F.col("batch_time")) <= last)
    now = hour_time(F.col("hour"))

    counters = hourly_counters(snapshot, clean, first, last, actions)
    ranked = counters.groupBy("hour", "dimension").agg(_listed(
        [-F.col("count"), F.col("key")], F.struct("key", "count", F.col("update_time").alias("updateTime"))).alias("rows"))
    by_dimension = ranked.groupBy("hour").pivot("dimension", list(RANKINGS)).agg(F.first("rows"))
    rankings = [F.coalesce(F.col(dimension), F.array()).cast(
        f"array<struct<{key}:string,{count}:bigint,updateTime:timestamp>>").alias(field) for dimension, (field, key, count) in RANKINGS.items()]

    appeared, online = (stored(rows, "hourly") for rows in hourly_users(profiles, clean, last, timeout_seconds))
    totals = (series.withColumn("users", F.lit(0)).unionByName(appeared.select(F.coalesce("hour", F.lit(first)).alias("hour"), "users"))
              .groupBy("hour").agg(F.sum("users").alias("users"))
              .select("hour", F.sum("users").over(Window.orderBy("hour")).alias("totalUsers")))  # one row an hour
    everyone = online.groupBy("hour").agg(F.sum("online").alias("online"))
    per_level = (series.withColumn("level_type", F.explode(F.lit(list(levels)))).join(online, ["hour", "level_type"], "left").na.fill(0)
                 .groupBy("hour").agg(_listed([-F.col("online"), F.col("level_type")], F.struct(
                     F.col("level_type").alias("levelType"), F.col("online").alias("onlineCount"), now.alias("updateTime"))).alias("levelOnline")))

    entry = F.struct(F.col("user_id").alias("userId"), F.col("user_name").alias("userName"), "reason", F.col("create_time").alias("createTime"))
    newest = F.coalesce(-F.unix_micros("create_time"), F.lit(2**63 - 1))  # entries without a time come last
    listing = hourly_registry(registry, requests, first, last, interval_seconds).groupBy("hour").agg(
        _listed([newest, F.col("user_id")], entry).alias("blacklist"))

    record = series
    for part in (by_dimension, everyone, per_level, totals, listing):
        record = record.join(part, "hour", "left")
    gauge = F.struct(F.lit(1).alias("id"), F.coalesce("online", F.lit(0)).cast("bigint").alias("onlineUsers"), now.alias("updateTime"))
    fields = {"online": gauge, "levelOnline": F.col("levelOnline"), "totalUsers": F.col("totalUsers"),
              "blacklist": F.coalesce("blacklist", F.array().cast(listing.schema["blacklist"].dataType))}
    regions, *others = rankings
    return record.select(now.alias("hour"), regions, fields["online"].alias("online"), *others,
                         *[fields[name].alias(name) for name in ("levelOnline", "totalUsers", "blacklist")])
