"""Traffic counters: clean events counted by region, action, device, source and level.

Counts are events, not users; equal payloads under different ``seq`` each
count. Keys compare exactly (case, width, spacing and script variants are
separate keys). Every count is a hash aggregate with a map-side partial
stage, so a hot key never moves more than one row per map task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from clickwise.config import ACTIONS, DIMENSION_COLUMNS
from clickwise.functions.shipping import ship_by_value
from clickwise.session import materialize

COUNTER_COLUMNS = ("dimension", "key", "count", "update_time")


def count_by(clean: DataFrame, column: str, key_name: str, count_name: str = "count") -> DataFrame:
    """Clean events per value of one column."""
    return clean.groupBy(F.col(column).alias(key_name)).agg(F.count(F.lit(1)).alias(count_name))


def region_stats(clean: DataFrame) -> DataFrame:
    return count_by(clean, "region", "region", "visit_count")


def device_stats(clean: DataFrame) -> DataFrame:
    return count_by(clean, "device", "device_type")


def source_stats(clean: DataFrame) -> DataFrame:
    return count_by(clean, "source", "source_type")


def user_level_stats(clean: DataFrame) -> DataFrame:
    """Events per level written on each event (not the stored profile level)."""
    return count_by(clean, "user_level", "level_type")


def action_domain(spark: SparkSession, actions: Sequence[str] = ACTIONS) -> DataFrame:
    """The fixed list of known actions as a one-column table."""
    return spark.createDataFrame([(a,) for a in actions],
                                 T.StructType([T.StructField("action_type", T.StringType())]))


def behavior_distribution(clean: DataFrame, actions: Sequence[str] = ACTIONS) -> DataFrame:
    """Events per known action, every action listed, 0 for unseen ones.

    The domain is a fixed twelve-row table; the counts have at most one row
    per known action, so this join is small on both sides.
    """
    counts = count_by(clean.filter(F.col("action").isin(list(actions))), "action", "action_type")
    domain = action_domain(clean.sparkSession, actions)
    return (domain.join(counts, "action_type", "left")
            .select("action_type", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def dimension_rows(clean: DataFrame) -> DataFrame:
    """Each clean event as five ``(dimension, key)`` rows, with its batch."""
    pairs = F.array(*[F.struct(F.lit(dim).alias("dimension"), F.col(col).alias("key"))
                      for dim, col in DIMENSION_COLUMNS])
    return clean.select("batch_time", F.inline(pairs))


def clean_counts(clean: DataFrame) -> DataFrame:
    """Per ``(dimension, key)``: clean events and the latest batch that had one."""
    return (dimension_rows(clean).groupBy("dimension", "key")
            .agg(F.count(F.lit(1)).alias("count"), F.max("batch_time").alias("update_time")))


def first_of_choices(rows: pd.DataFrame, choices: Sequence[tuple[str, ...]]) -> np.ndarray:
    """A bit per choice of columns, set on the first of a user's rows with the same values there. Needs all rows of its users.

    A choice comes after the one that it continues by a column.
    """
    codes = {name: pd.factorize(rows[name])[0] + 1 for name in rows.columns}  # 0: null
    groups, first_of = {}, np.zeros(len(rows), np.int64)
    for at, kept in enumerate(choices):
        group = groups[kept[:-1]] * (len(rows) + 1) + codes[kept[-1]] if kept else codes["user_id"]
        _, first, groups[kept] = np.unique(group, return_index=True, return_inverse=True)
        first_of[first] |= 1 << at
    return first_of


def whole_users(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches of rows in order of ``user_id``, cut again so that no user is in two of them."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        user = batch["user_id"].to_numpy()
        last = int(np.searchsorted(user, user[-1]))  # where the last user begins
        if last or held and held[-1]["user_id"].iloc[-1] != user[-1]:
            yield pd.concat([*held, batch[:last]], ignore_index=True)
            held, batch = [], batch[last:]
        held.append(batch)
    if held:
        yield pd.concat(held, ignore_index=True)


def traffic_cube(clean: DataFrame) -> DataFrame:
    """Events and distinct visitors for every choice of region, action, device, source and level; null stands for all values.

    A user has one row per full combination, and the first of them with the same values of a choice counts as the visitor
    there. So rows are summed by full combination first, and only these few sums are spread over the 32 choices, never the users.
    """
    ship_by_value()
    names = [dimension for dimension, _ in DIMENSION_COLUMNS]
    choices = [kept for size in range(len(names) + 1) for kept in combinations(names, size)]
    per_user = (clean.groupBy("user_id", *[F.col(column).alias(dimension) for dimension, column in DIMENSION_COLUMNS])
                .agg(F.count(F.lit(1)).alias("events")))

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_users(batches):
            yield rows[[*names, "events"]].assign(first_of=first_of_choices(rows[["user_id", *names]], choices))

    marked = per_user.repartition("user_id").sortWithinPartitions("user_id").mapInPandas(
        mark, ", ".join(f"{name} string" for name in names) + ", events bigint, first_of bigint")
    visitors = [F.count_if(F.col("first_of").bitwiseAND(F.lit(1 << at)) != 0) for at in range(len(choices))]
    sums = marked.groupBy(*names).agg(F.sum("events").alias("events"), F.array(*visitors).alias("visitors"))
    cells = F.array(*[F.struct(*[(F.col(name) if name in kept else F.lit(None).cast("string")).alias(name) for name in names],
                               "events", F.col("visitors")[at].alias("visitors")) for at, kept in enumerate(choices)])
    return sums.select(F.inline(cells)).groupBy(*names).agg(F.sum("events").alias("events"), F.sum("visitors").alias("visitors"))


def running_counters(clean: DataFrame) -> DataFrame:
    """Each key's cumulative count after every batch that changed it.

    Per-batch counts are aggregated first; the running sum then walks one
    row per (key, batch), so a hot key costs its number of batches, not its
    number of events.
    """
    per_batch = (dimension_rows(clean).groupBy("batch_time", "dimension", "key")
                 .agg(F.count(F.lit(1)).alias("_n")))
    w = (Window.partitionBy("dimension", "key").orderBy("batch_time")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_batch.select("batch_time", "dimension", "key",
                            F.sum("_n").over(w).cast("bigint").alias("count"))


def _merge_counts(snapshot: DataFrame, delta: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """Stored counts plus a delta, in one union and one small aggregate.

    Snapshot rows (source 0), delta rows (source 1) and optional zero seed
    rows (source 2) are unioned and summed per key; ``update_time`` is the
    delta's when the key is in the delta, else the snapshot's, else null.
    No full outer join and no self-join, so each input is computed once.
    """
    parts = [
        snapshot.select("dimension", "key", "count", "update_time", F.lit(0).alias("_src")),
        delta.select("dimension", "key", "count", "update_time", F.lit(1).alias("_src")),
    ]
    if seed is not None:
        parts.append(seed.select("dimension", "key", F.lit(0).cast("bigint").alias("count"),
                                 F.lit(None).cast("timestamp").alias("update_time"),
                                 F.lit(2).alias("_src")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    in_delta = F.max(F.when(F.col("_src") == 1, F.lit(True)))
    merged = rows.groupBy("dimension", "key").agg(
        F.sum("count").cast("bigint").alias("count"),
        in_delta.alias("_in_delta"),
        F.max(F.when(F.col("_src") == 1, F.col("update_time"))).alias("_d_time"),
        F.max(F.when(F.col("_src") == 0, F.col("update_time"))).alias("_s_time"),
        F.max(F.when(F.col("_src") != 2, F.lit(True))).alias("_real"))
    if seed is not None:
        merged = merged.filter(F.col("_real").isNotNull() | (F.col("dimension") == "action"))
    return merged.select(
        "dimension", "key", "count",
        F.when(F.col("_in_delta").isNotNull(), F.col("_d_time")).otherwise(F.col("_s_time"))
        .alias("update_time"))


def counter_upsert(snapshot: DataFrame, delta: DataFrame) -> DataFrame:
    """Add a delta of counts to stored counters.

    New keys are inserted, existing ones added to; only touched rows get the
    delta's ``update_time``. No zero rows are seeded.
    """
    return _merge_counts(snapshot, delta)


def _action_seed(spark: SparkSession, actions: Sequence[str]) -> DataFrame:
    return action_domain(spark, actions).select(F.lit("action").alias("dimension"),
                                                F.col("action_type").alias("key"))


def seed_missing_counters(counters: DataFrame, actions: Sequence[str] = ACTIONS) -> DataFrame:
    """Add a zero row for every known action missing under dimension ``action``."""
    missing = (_action_seed(counters.sparkSession, actions)
               .join(counters.select("dimension", "key"), ["dimension", "key"], "left_anti")
               .select("dimension", "key", F.lit(0).cast("bigint").alias("count"),
                       F.lit(None).cast("timestamp").alias("update_time")))
    return counters.select(*COUNTER_COLUMNS).unionByName(missing)


def traffic_counters(snapshot: DataFrame, clean: DataFrame,
                     actions: Sequence[str] = ACTIONS) -> DataFrame:
    """The five stored counters after adding the clean events, actions seeded at 0."""
    return add_counts(snapshot, clean_counts(clean), actions)


def add_counts(snapshot: DataFrame, delta: DataFrame, actions: Sequence[str] = ACTIONS) -> DataFrame:
    """The stored counters after adding counts per (dimension, key), actions seeded at 0."""
    return _merge_counts(snapshot, delta, _action_seed(snapshot.sparkSession, actions))


def counters_of(counters: DataFrame, dimension: str, key_name: str,
                count_name: str = "count") -> DataFrame:
    """The rows of one dimension, named as its result table names them."""
    return (counters.filter(F.col("dimension") == dimension)
            .select(F.col("key").alias(key_name), F.col("count").alias(count_name), "update_time"))


def share(counters: DataFrame, dimension: str, key_name: str) -> DataFrame:
    """Each key's percentage of its dimension's total, 2 decimals, halves away from zero.

    Rounded exactly in integers: ``round(100 * c / t, 2) * 100`` is
    ``(20000 * c + t) div (2 * t)`` for non-negative counts. The total is a
    one-row aggregate read back as a scalar subquery, so the rows are never
    gathered into one partition. Null when the total is 0.
    """
    rows = materialize(counters.filter(F.col("dimension") == dimension))
    total = rows.agg(F.sum("count").alias("_total")).scalar()
    rows = rows.withColumn("_total", total.cast("decimal(20,0)"))
    hundredths = F.expr("(20000 * cast(count AS decimal(20,0)) + _total) div (2 * nullif(_total, 0))")
    return rows.select(F.col("key").alias(key_name), "count", (hundredths / F.lit(100)).cast("decimal(5,2)").alias("pct"))


def total_visits(counters: DataFrame) -> DataFrame:
    """Sum of the region counts; 0 when there are none."""
    return (counters.filter(F.col("dimension") == "region")
            .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total_visits")))


def counter_reconciliation(snapshot: DataFrame, clean: DataFrame,
                           actions: Sequence[str] = ACTIONS) -> DataFrame:
    """Per dimension: did the counters grow by exactly the number of clean events?

    The clean events are counted by themselves, apart from the counters they are held against.
    """
    spark = clean.sparkSession
    delta = materialize(clean_counts(clean))
    counters = _merge_counts(snapshot, delta, _action_seed(spark, actions))
    dims = spark.createDataFrame([(d,) for d, _ in DIMENSION_COLUMNS], "dimension string")
    after = counters.groupBy("dimension").agg(F.sum("count").alias("_after"))
    before = snapshot.groupBy("dimension").agg(F.sum("count").alias("_before"))
    events = clean.agg(F.count(F.lit(1))).scalar()
    out = (dims.join(after, "dimension", "left").join(before, "dimension", "left")
           .select("dimension", events.alias("clean_events"),
                   (F.coalesce(F.col("_after"), F.lit(0)) - F.coalesce(F.col("_before"), F.lit(0)))
                   .cast("bigint").alias("counted")))
    return out.withColumn("match", F.col("counted") == F.col("clean_events"))
