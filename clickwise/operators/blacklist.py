"""The blacklist: a changelog of add/remove commands and what follows from it.

Commands take effect in order of ``(arrival_time, seq)``. A user is blocked at
batch ``b`` when their last valid command among those with ``batch_time <= b``
is ``add``, so within a batch commands apply before events. Blocking never
removes earlier events and unblocking restores none.

The as-of gate follows from the commands alone: they give the spans in which each user
is blocked, cut into hours. Events meet the spans of their own user and hour, so the log is read once and
a crawler that sends a large share of the traffic is spread over its hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickwise.config import BATCH_INTERVAL_SECONDS
from clickwise.functions.text import json_string_literal
from clickwise.functions.time import format_utc, seconds_before
from clickwise.operators.batches import with_batch_time
from clickwise.operators.commands import parse_commands, valid_commands

REGISTRY_COLUMNS = ("user_id", "user_name", "reason", "create_time")


def _command_order():
    return F.struct("arrival_time", "seq")


def command_changelog(raw_commands: DataFrame,
                      interval_seconds: int = BATCH_INTERVAL_SECONDS) -> DataFrame:
    """Valid commands of distinct messages with their batch: the changelog."""
    return with_batch_time(valid_commands(parse_commands(raw_commands)), interval_seconds)


def blacklist_state(changelog: DataFrame) -> DataFrame:
    """Users whose last valid command is ``add``: the final blocked set.

    ``max_by`` is combined map-side, so a user with very many commands is
    folded before the shuffle.
    """
    last = changelog.groupBy("user_id").agg(F.max_by("op", _command_order()).alias("op"))
    return last.filter(F.col("op") == "add").select("user_id")


def batch_command_state(changelog: DataFrame) -> DataFrame:
    """The last valid command of every user in every batch where they have one."""
    return (changelog.groupBy("user_id", "batch_time")
            .agg(F.max_by("op", _command_order()).alias("op")))


def blocked_spans(changelog: DataFrame) -> DataFrame:
    """From which batch (``_from``) until before which (``_until``, null if still so) each user is blocked.

    The window runs over a user's command batches, which are few next to the events.
    """
    following = F.lead("batch_time").over(Window.partitionBy("user_id").orderBy("batch_time"))
    return (batch_command_state(changelog).withColumn("_until", following).filter(F.col("op") == "add")
            .select("user_id", F.col("batch_time").alias("_from"), "_until"))


def with_blocked(events: DataFrame, changelog: DataFrame) -> DataFrame:
    """Add ``_blocked``: whether the event's user is blocked as of the event's own batch.

    Each event matches one span at most, since a user's spans don't overlap.
    """
    spans = blocked_spans(changelog)
    hour = lambda column: F.date_trunc("hour", column)
    lasting = spans.filter(F.col("_until").isNull()).select("user_id", F.col("_from").alias("_since"))
    ended = spans.filter(F.col("_until").isNotNull()).withColumn(
        "_hour", F.explode(F.sequence(hour("_from"), hour("_until"), F.expr("INTERVAL 1 HOUR"))))
    in_span = ((events["user_id"] == ended["user_id"]) & (hour(events["batch_time"]) == F.col("_hour"))
               & (events["batch_time"] >= F.col("_from")) & (events["batch_time"] < F.col("_until")))
    joined = events.join(ended, in_span, "left").drop(ended["user_id"]).join(lasting, "user_id", "left")
    blocked = F.col("_hour").isNotNull() | F.coalesce(F.col("batch_time") >= F.col("_since"), F.lit(False))
    return joined.select(*events.columns, blocked.alias("_blocked"))


def asof_gate(events: DataFrame, changelog: DataFrame) -> DataFrame:
    """Drop each event whose user is blocked as of the event's own batch."""
    return with_blocked(events, changelog).filter(~F.col("_blocked")).drop("_blocked")


def blocked_events(events: DataFrame, changelog: DataFrame) -> DataFrame:
    """The events the as-of gate drops."""
    return with_blocked(events, changelog).filter("_blocked").drop("_blocked")


def drop_blacklisted(events: DataFrame, blocked_users: DataFrame) -> DataFrame:
    """Drop every event of the given users, whenever it happened.

    An anti join on ``user_id``: a hot user's partition is split by adaptive
    skew-join handling, and a blocked set measured small is broadcast.
    """
    return events.join(blocked_users.select("user_id"), "user_id", "left_anti")


def blocked_event_report(events: DataFrame, changelog: DataFrame) -> DataFrame:
    """Per user: how many events the gate dropped, and the first and last such batch."""
    return (blocked_events(events, changelog).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("dropped_events"),
                 F.min("batch_time").alias("first_batch"),
                 F.max("batch_time").alias("last_batch")))


def registry_changelog(registry: DataFrame, requests: DataFrame, start: Column,
                       interval_seconds: int = BATCH_INTERVAL_SECONDS) -> DataFrame:
    """Who was listed in the registry since when, in the changelog's own terms.

    Valid requests list and unlist users as of their batch; stored entries count as listed from before ``start``, a
    batch no later than any event's.
    """
    valid = requests.filter("valid")
    edits = valid.select("user_id", "op", F.col("received_at").alias("arrival_time"), F.col("request_id").alias("seq"))
    edits = with_batch_time(edits, interval_seconds)
    earliest = F.least(start, edits.agg(F.min("batch_time")).scalar())
    before = seconds_before(earliest, interval_seconds)
    entries = registry.select("user_id", F.lit("add").alias("op"), before.alias("arrival_time"),
                              F.lit(None).cast(edits.schema["seq"].dataType).alias("seq"), before.alias("batch_time"))
    return edits.select(*entries.columns).unionByName(entries)


def enforcement_audit(events: DataFrame, changelog: DataFrame, listings: DataFrame) -> DataFrame:
    """Users whose events counted although they were listed, or were dropped although they were not.

    ``events`` has one row per accepted event, ``listings`` comes from :func:`registry_changelog`. Both are judged as of the
    event's batch, so a command that came late, broken or never shows up here.
    """
    dropped = with_blocked(events, changelog).withColumnRenamed("_blocked", "dropped")
    judged = with_blocked(dropped, listings).filter(F.col("_blocked") != F.col("dropped"))
    return judged.groupBy("user_id").agg(
        F.count_if("_blocked").alias("counted_listed"), F.count_if("dropped").alias("dropped_unlisted"),
        F.min("batch_time").alias("first_batch"), F.max("batch_time").alias("last_batch"))


def blacklist_intervals(changelog: DataFrame) -> DataFrame:
    """Blocked periods per user: from an add while unblocked to the next remove.

    Adds while blocked and removes while unblocked change nothing. Periods
    are numbered 1, 2, ... per user in command order; an open period has a
    null ``blocked_until``.
    """
    order = Window.partitionBy("user_id").orderBy("arrival_time", "seq")
    prev = F.lag("op").over(order)
    flagged = (changelog.withColumn("_prev", prev)
               .withColumn("_start", (F.col("op") == "add")
                           & (F.col("_prev").isNull() | (F.col("_prev") != "add")))
               .withColumn("_end", (F.col("op") == "remove") & (F.col("_prev") == "add")))
    transitions = flagged.filter(F.col("_start") | F.col("_end"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = transitions.withColumn(
        "period", F.sum(F.col("_start").cast("int")).over(running).cast("int"))
    starts = numbered.filter("_start").select(
        "user_id", "period", F.col("arrival_time").alias("blocked_from"), "reason")
    ends = numbered.filter("_end").select(
        "user_id", "period", F.col("arrival_time").alias("blocked_until"))
    return (starts.join(ends, ["user_id", "period"], "left")
            .select("user_id", "period", "blocked_from", "blocked_until", "reason"))


def registry_from_commands(changelog: DataFrame) -> DataFrame:
    """The registry implied by the changelog: one entry per blocked user.

    The entry comes from the first add after the user's last remove, so later
    repeated adds change nothing.
    """
    order = _command_order()
    last_remove = (changelog.filter(F.col("op") == "remove").groupBy("user_id")
                   .agg(F.max(order).alias("_last_remove")))
    adds = (changelog.filter(F.col("op") == "add")
            .join(last_remove, "user_id", "left")
            .filter(F.col("_last_remove").isNull() | (order > F.col("_last_remove"))))
    first = adds.groupBy("user_id").agg(
        F.min_by(F.struct("user_name", "reason", "arrival_time"), order).alias("_e"))
    return first.select("user_id", F.col("_e.user_name").alias("user_name"),
                        F.col("_e.reason").alias("reason"),
                        F.col("_e.arrival_time").alias("create_time"))


def blacklist_lookup(registry: DataFrame, user_id: int) -> DataFrame:
    """The registry entry of one user: zero or one row."""
    return registry.filter(F.col("user_id") == F.lit(user_id).cast("bigint"))


def _request_order():
    return F.struct("received_at", "request_id")


def blacklist_add(registry: DataFrame, requests: DataFrame) -> DataFrame:
    """Insert valid block requests in bulk; a listed user keeps the existing entry.

    ``requests`` are normalized requests. The first valid POST per user (by
    ``received_at``, then ``request_id``) gives the new entry.
    """
    posts = requests.filter(F.col("valid") & (F.col("op") == "add"))
    first = posts.groupBy("user_id").agg(
        F.min_by(F.struct("user_name", "reason", "received_at"), _request_order()).alias("_e"))
    new = (first.join(registry.select("user_id"), "user_id", "left_anti")
           .select("user_id", F.col("_e.user_name").alias("user_name"),
                   F.col("_e.reason").alias("reason"), F.col("_e.received_at").alias("create_time")))
    return registry.select(*REGISTRY_COLUMNS).unionByName(new)


def blacklist_remove(registry: DataFrame, requests: DataFrame) -> DataFrame:
    """Delete the entries of valid unblock requests in bulk; unknown ids are ignored."""
    deletes = requests.filter(F.col("valid") & (F.col("op") == "remove")).select("user_id")
    return registry.join(deletes, "user_id", "left_anti").select(*REGISTRY_COLUMNS)


def apply_admin_requests(registry: DataFrame, requests: DataFrame) -> DataFrame:
    """The registry after applying block and unblock requests in order.

    Per user only two facts matter: their last valid DELETE, and the first
    valid POST after it (or the first POST if never deleted). Both are plain
    aggregates, so the requests are never sorted per user.
    """
    order = _request_order()
    valid = requests.filter("valid")
    last_delete = (valid.filter(F.col("op") == "remove").groupBy("user_id")
                   .agg(F.max(order).alias("_last_delete")))
    posts = (valid.filter(F.col("op") == "add").join(last_delete, "user_id", "left")
             .filter(F.col("_last_delete").isNull() | (order > F.col("_last_delete"))))
    first_post = posts.groupBy("user_id").agg(
        F.min_by(F.struct("user_name", "reason", "received_at"), order).alias("_e"))
    kept = registry.join(last_delete.select("user_id"), "user_id", "left_anti").select(*REGISTRY_COLUMNS)
    added = (first_post.join(kept.select("user_id"), "user_id", "left_anti")
             .select("user_id", F.col("_e.user_name").alias("user_name"),
                     F.col("_e.reason").alias("reason"), F.col("_e.received_at").alias("create_time")))
    return kept.unionByName(added)


def applied_requests(registry: DataFrame, requests: DataFrame) -> DataFrame:
    """The requests that change the registry, in the command stream's terms.

    A valid POST applies when the user is not listed at that moment: their
    previous valid request was a DELETE, or they have none and are not in the
    stored registry. Every valid DELETE is announced.
    """
    valid = requests.filter("valid")
    listed = registry.select("user_id", F.lit(True).alias("_stored"))
    w = Window.partitionBy("user_id").orderBy("received_at", "request_id")
    with_prev = (valid.join(listed, "user_id", "left")
                 .withColumn("_prev", F.lag("op").over(w)))
    applies_post = (F.col("op") == "add") & (
        (F.col("_prev") == "remove") | (F.col("_prev").isNull() & F.col("_stored").isNull()))
    return (with_prev.filter(applies_post | (F.col("op") == "remove"))
            .select("request_id", "received_at", "op", "user_id", "user_name", "reason"))


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests that change nothing because their id or body is invalid."""
    return requests.filter(~F.col("valid"))


def export_commands(applied: DataFrame) -> DataFrame:
    """Command messages for applied registry changes, keyed by user id.

    Compact JSON with keys in the order type, userId, then userName and reason
    for adds, then timestamp (UTC, ``yyyy-MM-dd HH:mm:ss``).
    """
    ts = json_string_literal(format_utc(F.col("received_at")))
    user_id = F.col("user_id").cast("string")
    add_msg = F.concat(
        F.lit('{"type":"add","userId":'), user_id,
        F.lit(',"userName":'), json_string_literal(F.coalesce(F.col("user_name"), F.lit(""))),
        F.lit(',"reason":'), json_string_literal(F.coalesce(F.col("reason"), F.lit(""))),
        F.lit(',"timestamp":'), ts, F.lit("}"))
    remove_msg = F.concat(F.lit('{"type":"remove","userId":'), user_id,
                          F.lit(',"timestamp":'), ts, F.lit("}"))
    message = F.when(F.col("op") == "add", add_msg).otherwise(remove_msg)
    return applied.select("request_id", user_id.alias("key"), message.alias("message"))


def blacklist_drift(registry: DataFrame, blocked_users: DataFrame) -> DataFrame:
    """Users listed but not blocked (``listed_only``) or blocked but not listed (``blocked_only``)."""
    listed = registry.select("user_id", F.lit(True).alias("_listed")).distinct()
    blocked = blocked_users.select("user_id", F.lit(True).alias("_blocked")).distinct()
    both = listed.join(blocked, "user_id", "full")
    drift = (F.when(F.col("_listed").isNotNull() & F.col("_blocked").isNull(), F.lit("listed_only"))
             .when(F.col("_listed").isNull() & F.col("_blocked").isNotNull(), F.lit("blocked_only")))
    return both.select("user_id", drift.alias("drift")).filter(F.col("drift").isNotNull())
