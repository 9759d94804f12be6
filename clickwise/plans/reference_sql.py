"""Independent DuckDB formulations of the batch jobs.

The tests run these over the same stored tables (registered as views under
their table names) and compare them with the Spark jobs. They are written
differently on purpose where SQL allows: the blacklist gate is an ASOF join,
the online timeline a range join, the admin registry a walk over each user's
previous request.
"""

from __future__ import annotations

from clickwise.config import ACTIONS, DIMENSION_COLUMNS, LEVELS

_ACTIONS = ", ".join(f"'{a}'" for a in ACTIONS)
_LEVELS = ", ".join(f"'{lv}'" for lv in LEVELS)
_INTEGER = "'[+-]?[0-9]+'"


def _trim(x: str) -> str:
    return rf"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _batch(ts: str) -> str:
    return f"make_timestamp((epoch_us({ts}) // 10000000 + 1) * 10000000)"


def _json_id(j: str) -> str:
    return (f"CASE WHEN json_type({j}, '$.userId') IN ('BIGINT', 'UBIGINT', 'VARCHAR') "
            f"AND regexp_full_match(json_extract_string({j}, '$.userId'), {_INTEGER}) "
            f"THEN TRY_CAST(json_extract_string({j}, '$.userId') AS BIGINT) END")


def _json_object(text: str) -> str:
    return (f"CASE WHEN coalesce(json_valid({text}), false) AND json_type({text}::JSON) = 'OBJECT' "
            f"THEN {text}::JSON END")


BASE = f"""
line_msgs AS (
  SELECT seq, any_value(arrival_time) AS arrival_time, any_value(value) AS value
  FROM behavior_lines GROUP BY seq),
line_fields AS (
  SELECT seq, arrival_time, value, string_split(rtrim(value, chr(9)), chr(9)) AS fs FROM line_msgs),
line_parsed AS (
  SELECT seq, timezone('UTC', arrival_time) AS arrival_time, value,
    coalesce(len(fs) = 10, false) AS count_ok,
    CASE WHEN regexp_full_match(fs[1], {_INTEGER}) THEN TRY_CAST(fs[1] AS BIGINT) END AS user_id,
    {_trim('fs[2]')} AS user_name, {_trim('fs[3]')} AS action, {_trim('fs[4]')} AS page,
    {_trim('fs[5]')} AS event_time, {_trim('fs[6]')} AS region, {_trim('fs[7]')} AS device,
    {_trim('fs[8]')} AS source,
    CASE WHEN regexp_full_match(fs[9], {_INTEGER}) THEN TRY_CAST(fs[9] AS INTEGER) END AS duration,
    {_trim('fs[10]')} AS user_level
  FROM line_fields),
line_checked AS (
  SELECT *, CASE
    WHEN value IS NULL THEN 'null_payload'
    WHEN NOT count_ok THEN 'field_count'
    WHEN user_id IS NULL OR duration IS NULL THEN 'bad_number'
    WHEN user_name = '' OR action = '' OR region = '' OR device = '' OR source = ''
         OR user_level = '' THEN 'missing_field'
    WHEN action NOT IN ({_ACTIONS}) THEN 'unknown_action' END AS reason
  FROM line_parsed),
parsed_events AS (
  SELECT seq, arrival_time, user_id, user_name, action, page, event_time, region, device,
         source, duration, user_level
  FROM line_checked WHERE reason IS NULL OR reason = 'unknown_action'),
valid_events AS (SELECT * FROM parsed_events WHERE action IN ({_ACTIONS})),
events_b AS (SELECT *, {_batch('arrival_time')} AS batch_time FROM valid_events),
cmd_msgs AS (
  SELECT seq, any_value(arrival_time) AS arrival_time, any_value(value) AS value
  FROM blacklist_commands GROUP BY seq),
cmd_json AS (SELECT seq, timezone('UTC', arrival_time) AS arrival_time, {_json_object('value')} AS j FROM cmd_msgs),
cmd_typed AS (
  SELECT seq, arrival_time, j IS NOT NULL AS wf, json_extract_string(j, '$.type') AS op,
    {_json_id('j')} AS user_id,
    coalesce(json_extract_string(j, '$.userName'), '') AS user_name,
    coalesce(json_extract_string(j, '$.reason'), '') AS reason,
    json_extract_string(j, '$.timestamp') AS issued_at
  FROM cmd_json),
commands AS (
  SELECT seq, arrival_time, op, user_id, user_name, reason, issued_at
  FROM cmd_typed WHERE wf AND user_id IS NOT NULL),
changelog AS (
  SELECT *, {_batch('arrival_time')} AS batch_time FROM commands WHERE op IN ('add', 'remove')),
cmd_batch_last AS (
  SELECT user_id, batch_time, op FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, batch_time
                                 ORDER BY arrival_time DESC, seq DESC) AS rn FROM changelog)
  WHERE rn = 1),
gated AS (
  SELECT e.*, c.op AS state FROM events_b e
  ASOF LEFT JOIN cmd_batch_last c ON e.user_id = c.user_id AND e.batch_time >= c.batch_time),
clean AS (
  SELECT seq, batch_time, user_id, user_name, action, page, event_time, region, device, source,
         duration, user_level
  FROM gated WHERE state IS NULL OR state <> 'add'),
final_state AS (
  SELECT user_id, op FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY arrival_time DESC, seq DESC) AS rn
    FROM changelog) WHERE rn = 1),
blocked_final AS (SELECT user_id FROM final_state WHERE op = 'add'),
now_t AS (SELECT {_batch('max(arrival_time)')} AS now FROM behavior_lines),
dims AS (
  SELECT 'region' AS dimension, region AS key, batch_time FROM clean UNION ALL
  SELECT 'action', action, batch_time FROM clean UNION ALL
  SELECT 'device', device, batch_time FROM clean UNION ALL
  SELECT 'source', source, batch_time FROM clean UNION ALL
  SELECT 'level', user_level, batch_time FROM clean),
delta AS (SELECT dimension, key, count(*) AS cnt, max(batch_time) AS last_batch FROM dims GROUP BY ALL),
snapshot AS (SELECT dimension, key, count, timezone('UTC', update_time) AS update_time FROM counter_snapshot),
upserted AS (
  SELECT coalesce(s.dimension, d.dimension) AS dimension, coalesce(s.key, d.key) AS key,
    CAST(coalesce(s.count, 0) + coalesce(d.cnt, 0) AS BIGINT) AS count,
    CASE WHEN d.cnt IS NOT NULL THEN d.last_batch ELSE s.update_time END AS update_time
  FROM snapshot s FULL JOIN delta d ON s.dimension = d.dimension AND s.key = d.key),
action_domain AS (SELECT unnest([{_ACTIONS}]) AS key),
counters AS (
  SELECT * FROM upserted UNION ALL
  SELECT 'action', a.key, CAST(0 AS BIGINT), CAST(NULL AS TIMESTAMP) FROM action_domain a
  WHERE NOT EXISTS (SELECT 1 FROM upserted u WHERE u.dimension = 'action' AND u.key = a.key)),
user_first AS (
  SELECT user_id, user_name, user_level, region FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY batch_time, seq) AS rn FROM clean)
  WHERE rn = 1),
user_act AS (
  SELECT user_id, min(batch_time) AS first_seen, max(batch_time) AS last_seen,
         count(DISTINCT batch_time) AS visits FROM clean GROUP BY user_id),
user_dim AS (
  SELECT a.user_id, f.user_name, f.user_level, f.region, a.first_seen, a.last_seen,
    CAST(a.visits AS BIGINT) AS total_visits,
    CASE WHEN a.last_seen >= (SELECT now FROM now_t) - INTERVAL 60 SECOND THEN 1 ELSE 0 END AS is_online,
    'active' AS status
  FROM user_act a JOIN user_first f USING (user_id)),
stored AS (
  SELECT user_id, user_name, user_level, region, timezone('UTC', first_seen) AS first_seen,
         timezone('UTC', last_seen) AS last_seen, total_visits, status FROM user_profiles),
presence_raw AS (
  SELECT coalesce(s.user_id, d.user_id) AS user_id, s.user_id IS NOT NULL AS is_stored,
    CASE WHEN s.user_id IS NOT NULL THEN s.user_name ELSE d.user_name END AS user_name,
    CASE WHEN s.user_id IS NOT NULL THEN s.user_level ELSE d.user_level END AS user_level,
    CASE WHEN s.user_id IS NOT NULL THEN s.region ELSE d.region END AS region,
    CASE WHEN s.user_id IS NOT NULL THEN s.first_seen ELSE d.first_seen END AS first_seen,
    CASE WHEN s.user_id IS NULL THEN d.last_seen
         WHEN s.last_seen IS NULL THEN d.last_seen
         WHEN d.last_seen IS NULL THEN s.last_seen
         WHEN d.last_seen > s.last_seen THEN d.last_seen ELSE s.last_seen END AS last_seen,
    CASE WHEN s.user_id IS NOT NULL THEN s.total_visits + coalesce(d.total_visits, 0)
         ELSE d.total_visits END AS total_visits,
    CASE WHEN s.user_id IS NOT NULL THEN s.status ELSE 'active' END AS status
  FROM stored s FULL JOIN user_dim d ON s.user_id = d.user_id),
presence AS (
  SELECT user_id, user_name, user_level, region, first_seen, last_seen,
    CAST(total_visits AS BIGINT) AS total_visits,
    CASE WHEN last_seen >= (SELECT now FROM now_t) - INTERVAL 60 SECOND
          AND last_seen <= (SELECT now FROM now_t) THEN 1 ELSE 0 END AS is_online, status
  FROM presence_raw),
level_domain AS (SELECT unnest([{_LEVELS}]) AS level_type),
online_levels AS (
  SELECT l.level_type, CAST(count(p.user_id) AS BIGINT) AS online_count
  FROM level_domain l LEFT JOIN presence p ON p.user_level = l.level_type AND p.is_online = 1
  GROUP BY l.level_type),
req_json AS (
  SELECT request_id, timezone('UTC', received_at) AS received_at, method, path,
         {_json_object('body')} AS j FROM block_requests),
req_norm AS (
  SELECT request_id, received_at,
    CASE method WHEN 'POST' THEN 'add' WHEN 'DELETE' THEN 'remove' END AS op,
    CASE WHEN method = 'POST' AND j IS NOT NULL THEN {_json_id('j')}
         WHEN method = 'DELETE' AND regexp_full_match(path, '/api/blacklist/[+-]?[0-9]+')
         THEN TRY_CAST(substr(path, 16) AS BIGINT) END AS uid,
    CASE WHEN method = 'POST' THEN coalesce(json_extract_string(j, '$.userName'), '') ELSE '' END AS uname,
    CASE WHEN method = 'POST' THEN coalesce(json_extract_string(j, '$.reason'), '') ELSE '' END AS ureason
  FROM req_json),
requests AS (
  SELECT request_id, received_at, op, uid AS user_id,
    CASE WHEN uid IS NOT NULL THEN uname END AS user_name,
    CASE WHEN uid IS NOT NULL THEN ureason END AS reason,
    uid IS NOT NULL AS valid FROM req_norm),
registry AS (
  SELECT user_id, user_name, reason, timezone('UTC', create_time) AS create_time FROM blacklist_registry),
vreq AS (
  SELECT *, lag(op) OVER (PARTITION BY user_id ORDER BY received_at, request_id) AS prev_op,
         row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC, request_id DESC) AS rn_desc
  FROM requests WHERE valid),
applied AS (
  SELECT v.* FROM vreq v LEFT JOIN registry r USING (user_id)
  WHERE v.op = 'remove' OR (v.op = 'add' AND (v.prev_op = 'remove'
        OR (v.prev_op IS NULL AND r.user_id IS NULL)))),
last_req AS (SELECT user_id, op FROM vreq WHERE rn_desc = 1),
last_applied_post AS (
  SELECT user_id, user_name, reason, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC, request_id DESC) AS rn
    FROM applied WHERE op = 'add') WHERE rn = 1),
admin_registry AS (
  SELECT r.* FROM registry r LEFT JOIN last_req l USING (user_id)
  WHERE l.user_id IS NULL OR (l.op = 'add'
        AND NOT EXISTS (SELECT 1 FROM last_applied_post p WHERE p.user_id = r.user_id))
  UNION ALL
  SELECT p.user_id, p.user_name, p.reason, p.received_at FROM last_applied_post p
  JOIN last_req l USING (user_id) WHERE l.op = 'add'),
pairs AS (SELECT DISTINCT batch_time, user_id FROM clean),
series AS (
  SELECT unnest(generate_series((SELECT min(batch_time) FROM clean), (SELECT now FROM now_t),
                                INTERVAL 10 SECOND)) AS b),
timeline AS (
  SELECT s.b AS batch_time, CAST(count(DISTINCT p.user_id) AS BIGINT) AS online_users
  FROM series s LEFT JOIN pairs p
    ON p.batch_time >= s.b - INTERVAL 60 SECOND AND p.batch_time <= s.b
  GROUP BY s.b)
"""


def _with(select: str) -> str:
    return "WITH " + BASE.strip() + "\n" + select.strip() + "\n"


def _ranked(dimension: str, key: str, count: str) -> str:
    return _with(f"""
SELECT key AS {key}, count AS {count}, update_time,
  CAST(row_number() OVER (ORDER BY count DESC, key ASC) AS INTEGER) AS position
FROM counters WHERE dimension = '{dimension}'""")


def _share(dimension: str, key: str) -> str:
    return _with(f"""
SELECT key AS {key}, count,
  CASE WHEN total <> 0 THEN CAST(CAST((20000 * count + total) // (2 * total) AS DECIMAL(9, 0))
       * 0.01 AS DECIMAL(5, 2)) END AS pct
FROM (SELECT key, count, sum(count) OVER () AS total FROM counters WHERE dimension = '{dimension}')""")


def _count(col: str, key: str, count: str = "count") -> str:
    return _with(f"SELECT {col} AS {key}, CAST(count(*) AS BIGINT) AS {count} FROM clean GROUP BY {col}")


_CLEAN_COLUMNS = ("seq, batch_time, user_id, user_name, action, page, event_time, region, device, "
                  "source, duration, user_level")
_PARSED_COLUMNS = ("seq, arrival_time, user_id, user_name, action, page, event_time, region, device, "
                   "source, duration, user_level")

PARSED_BEHAVIOR_LOG_SQL = _with(f"SELECT {_PARSED_COLUMNS} FROM parsed_events")
FIELD_COUNT_CHECK_SQL = _with("SELECT seq, value FROM line_parsed WHERE count_ok")
NUMERIC_FIELD_CHECK_SQL = _with(
    "SELECT seq, user_id, duration FROM line_parsed WHERE count_ok AND user_id IS NOT NULL "
    "AND duration IS NOT NULL")
REQUIRED_FIELD_CHECK_SQL = _with(
    "SELECT seq, user_name, action, region, device, source, user_level FROM line_checked "
    "WHERE reason IS NULL OR reason = 'unknown_action'")
VALID_ACTION_EVENTS_SQL = _with(f"SELECT {_PARSED_COLUMNS} FROM valid_events")
LINE_REJECT_COUNTS_SQL = _with(
    "SELECT reason, CAST(count(*) AS BIGINT) AS messages FROM line_checked WHERE reason IS NOT NULL "
    "GROUP BY reason")
BATCH_ASSIGNMENT_SQL = _with(
    f"SELECT seq, timezone('UTC', arrival_time) AS arrival_time, {_batch('arrival_time')} AS batch_time "
    "FROM line_msgs")
CLEAN_EVENTS_SQL = _with(f"SELECT {_CLEAN_COLUMNS} FROM clean")
BATCH_PREVIEW_SQL = _with(f"""
SELECT {_CLEAN_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_time ORDER BY seq) AS rn FROM clean) WHERE rn <= 5""")
EXPORTED_LINES_SQL = _with("""
SELECT seq, concat_ws(chr(9), CAST(user_id AS VARCHAR), user_name, action, page, event_time, region,
  device, source, CAST(duration AS VARCHAR), user_level) AS line FROM clean""")
PARSED_COMMANDS_SQL = _with(
    "SELECT seq, arrival_time, op, user_id, user_name, reason, issued_at FROM commands")
COMMAND_STATUS_SQL = _with("""
SELECT seq, CASE WHEN NOT wf OR user_id IS NULL THEN 'unparseable'
  WHEN op IN ('add', 'remove') THEN op ELSE 'unknown' END AS status,
  CASE WHEN wf THEN user_id END AS user_id FROM cmd_typed""")
NORMALIZED_REQUESTS_SQL = _with(
    "SELECT request_id, received_at, op, user_id, user_name, reason, valid FROM requests")
REGISTRY_LOOKUP_SQL = _with("SELECT * FROM registry WHERE user_id = 1000000017")
FINAL_BLOCKED_USERS_SQL = _with("SELECT user_id FROM blocked_final")
EVENTS_WITHOUT_FINAL_BLOCKED_SQL = _with(
    f"SELECT {_PARSED_COLUMNS} FROM valid_events WHERE user_id NOT IN (SELECT user_id FROM blocked_final)")
REGISTRY_AFTER_POSTS_SQL = _with("""
SELECT * FROM registry UNION ALL
SELECT user_id, user_name, reason, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY received_at, request_id) AS rn
  FROM requests WHERE valid AND op = 'add') f
WHERE rn = 1 AND user_id NOT IN (SELECT user_id FROM registry)""")
REGISTRY_AFTER_DELETES_SQL = _with("""
SELECT * FROM registry WHERE user_id NOT IN (
  SELECT user_id FROM requests WHERE valid AND op = 'remove')""")
ADMIN_REGISTRY_SQL = _with("SELECT user_id, user_name, reason, create_time FROM admin_registry")
REGISTRY_LISTING_SQL = _with("""
SELECT *, CAST(row_number() OVER (ORDER BY create_time DESC NULLS LAST, user_id) AS INTEGER) AS position
FROM admin_registry""")
REGISTRY_FROM_CHANGELOG_SQL = _with("""
SELECT user_id, user_name, reason, arrival_time AS create_time FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY arrival_time DESC, seq DESC) AS rn FROM (
    SELECT *, lag(op) OVER (PARTITION BY user_id ORDER BY arrival_time, seq) AS prev_op FROM changelog)
  WHERE op = 'add' AND coalesce(prev_op, 'remove') = 'remove')
WHERE rn = 1 AND user_id IN (SELECT user_id FROM blocked_final)""")
BLOCKED_PERIODS_SQL = _with("""
SELECT s.user_id, CAST(s.period AS INTEGER) AS period, s.arrival_time AS blocked_from,
       e.arrival_time AS blocked_until, s.reason FROM (
  SELECT *, sum(CASE WHEN is_start THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY arrival_time, seq
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period FROM (
    SELECT *, op = 'add' AND coalesce(prev_op, 'remove') <> 'add' AS is_start,
              op = 'remove' AND prev_op = 'add' AS is_end FROM (
      SELECT *, lag(op) OVER (PARTITION BY user_id ORDER BY arrival_time, seq) AS prev_op FROM changelog))
  WHERE is_start OR is_end) s
LEFT JOIN (
  SELECT user_id, arrival_time, sum(CASE WHEN is_start THEN 1 ELSE 0 END) OVER (PARTITION BY user_id
         ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period, is_end FROM (
    SELECT *, op = 'add' AND coalesce(prev_op, 'remove') <> 'add' AS is_start,
              op = 'remove' AND prev_op = 'add' AS is_end FROM (
      SELECT *, lag(op) OVER (PARTITION BY user_id ORDER BY arrival_time, seq) AS prev_op FROM changelog))
  WHERE is_start OR is_end) e ON e.user_id = s.user_id AND e.period = s.period AND e.is_end
WHERE s.is_start""")
REGISTRY_DRIFT_SQL = _with("""
SELECT user_id, 'listed_only' AS drift FROM admin_registry WHERE user_id NOT IN (SELECT user_id FROM blocked_final)
UNION ALL
SELECT user_id, 'blocked_only' FROM blocked_final WHERE user_id NOT IN (SELECT user_id FROM admin_registry)""")
BLOCKED_EVENT_COUNTS_SQL = _with("""
SELECT user_id, CAST(count(*) AS BIGINT) AS dropped_events, min(batch_time) AS first_batch,
       max(batch_time) AS last_batch
FROM gated WHERE state = 'add' GROUP BY user_id""")
REGION_COUNTS_SQL = _count("region", "region", "visit_count")
DEVICE_COUNTS_SQL = _count("device", "device_type")
SOURCE_COUNTS_SQL = _count("source", "source_type")
LEVEL_COUNTS_SQL = _count("user_level", "level_type")
ACTION_COUNTS_SQL = _with("""
SELECT a.key AS action_type, CAST(count(c.seq) AS BIGINT) AS count
FROM action_domain a LEFT JOIN clean c ON c.action = a.key GROUP BY a.key""")
TRAFFIC_COUNTERS_SQL = _with("SELECT dimension, key, count, update_time FROM counters")
UPSERTED_COUNTERS_SQL = _with("SELECT dimension, key, count, update_time FROM upserted")
SEEDED_SNAPSHOT_SQL = _with("""
SELECT * FROM snapshot UNION ALL
SELECT 'action', a.key, CAST(0 AS BIGINT), CAST(NULL AS TIMESTAMP) FROM action_domain a
WHERE NOT EXISTS (SELECT 1 FROM snapshot s WHERE s.dimension = 'action' AND s.key = a.key)""")
RUNNING_COUNTS_SQL = _with("""
SELECT batch_time, dimension, key, CAST(sum(n) OVER (PARTITION BY dimension, key ORDER BY batch_time
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS count
FROM (SELECT batch_time, dimension, key, count(*) AS n FROM dims GROUP BY ALL)""")
TOTAL_VISITS_SQL = _with(
    "SELECT CAST(coalesce(sum(count), 0) AS BIGINT) AS total_visits FROM counters WHERE dimension = 'region'")
ACTION_SHARE_SQL = _share("action", "action_type")
SOURCE_SHARE_SQL = _share("source", "source_type")
COUNTER_CHECK_SQL = _with("""
SELECT d.dimension, (SELECT CAST(count(*) AS BIGINT) FROM clean) AS clean_events,
  CAST(coalesce((SELECT sum(count) FROM counters c WHERE c.dimension = d.dimension), 0)
     - coalesce((SELECT sum(count) FROM snapshot s WHERE s.dimension = d.dimension), 0) AS BIGINT) AS counted,
  CAST(coalesce((SELECT sum(count) FROM counters c WHERE c.dimension = d.dimension), 0)
     - coalesce((SELECT sum(count) FROM snapshot s WHERE s.dimension = d.dimension), 0) AS BIGINT)
   = (SELECT count(*) FROM clean) AS match
FROM (SELECT unnest(['region', 'action', 'device', 'source', 'level']) AS dimension) d""")
REGION_RANKING_SQL = _ranked("region", "region", "visit_count")
ACTION_RANKING_SQL = _ranked("action", "action_type", "count")
DEVICE_RANKING_SQL = _ranked("device", "device_type", "count")
SOURCE_RANKING_SQL = _ranked("source", "source_type", "count")
LEVEL_RANKING_SQL = _ranked("level", "level_type", "count")
BATCH_USERS_SQL = _with("SELECT batch_time, user_id FROM pairs")
BATCH_FIRST_PROFILE_SQL = _with("""
SELECT batch_time, user_id, user_name, user_level, region FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_time, user_id ORDER BY seq) AS rn FROM clean) WHERE rn = 1""")
CLEAN_USER_TABLE_SQL = _with("SELECT * FROM user_dim")
MERGED_USER_TABLE_SQL = _with("SELECT * FROM presence")
INACTIVE_EXPIRY_SQL = _with("""
SELECT user_id, max(batch_time) AS last_seen,
  CASE WHEN max(batch_time) >= TIMESTAMP '2026-03-02 12:00:00' - INTERVAL 60 SECOND THEN 1 ELSE 0 END AS is_online
FROM clean WHERE batch_time <= TIMESTAMP '2026-03-02 12:00:00' GROUP BY user_id""")
ONLINE_USERS_SQL = _with("SELECT CAST(count(*) FILTER (WHERE is_online = 1) AS BIGINT) AS online_users FROM presence")
ONLINE_BY_LEVEL_SQL = _with("SELECT level_type, online_count FROM online_levels")
USER_TOTAL_SQL = _with("SELECT CAST(count(*) AS BIGINT) AS total_users FROM presence")
ONLINE_PIVOT_SQL = _with("""
SELECT max(CASE WHEN level_type = '新用户' THEN online_count END) AS level_new,
       max(CASE WHEN level_type = '普通用户' THEN online_count END) AS level_regular,
       max(CASE WHEN level_type = 'VIP用户' THEN online_count END) AS level_vip FROM online_levels""")
ONLINE_GAUGE_SQL = _with("""
SELECT 1 AS id, (SELECT CAST(count(*) FILTER (WHERE is_online = 1) AS BIGINT) FROM presence) AS online_users,
  (SELECT now FROM now_t) AS update_time""")
ONLINE_GAUGE_ROWS_SQL = _with("""
SELECT 'all' AS gauge, (SELECT CAST(count(*) FILTER (WHERE is_online = 1) AS BIGINT) FROM presence) AS online,
  (SELECT now FROM now_t) AS update_time
UNION ALL SELECT level_type, online_count, (SELECT now FROM now_t) FROM online_levels""")
ONLINE_LEVEL_RANKING_SQL = _with("""
SELECT level_type, online_count, (SELECT now FROM now_t) AS update_time,
  CAST(row_number() OVER (ORDER BY online_count DESC, level_type) AS INTEGER) AS position FROM online_levels""")
ONLINE_TIMELINE_SQL = _with("SELECT batch_time, online_users FROM timeline")
ONLINE_PEAK_SQL = _with("""
SELECT online_users AS peak_online, batch_time AS peak_batch FROM timeline
ORDER BY online_users DESC, batch_time LIMIT 1""")
DASHBOARD_TOTALS_SQL = _with("""
SELECT (SELECT CAST(coalesce(sum(count), 0) AS BIGINT) FROM counters WHERE dimension = 'region') AS total_visits,
  (SELECT CAST(count(*) AS BIGINT) FROM presence) AS total_users,
  (SELECT CAST(count(*) FILTER (WHERE is_online = 1) AS BIGINT) FROM presence) AS online_users""")
DISTINCT_BEHAVIOR_MESSAGES_SQL = (
    "SELECT DISTINCT seq, timezone('UTC', arrival_time) AS arrival_time, value FROM behavior_lines")
DISTINCT_COMMAND_MESSAGES_SQL = (
    "SELECT DISTINCT seq, timezone('UTC', arrival_time) AS arrival_time, value FROM blacklist_commands")
CLEAN_EVENT_COUNTS_SQL = _with(
    "SELECT dimension, key, CAST(count(*) AS BIGINT) AS count FROM dims GROUP BY dimension, key")
COMMAND_STATUS_COUNTS_SQL = _with("""
SELECT status, CAST(count(*) AS BIGINT) AS messages FROM (
  SELECT CASE WHEN NOT wf OR user_id IS NULL THEN 'unparseable'
    WHEN op IN ('add', 'remove') THEN op ELSE 'unknown' END AS status FROM cmd_typed)
GROUP BY status""")
REJECTED_REQUESTS_SQL = _with("SELECT request_id, received_at, op FROM requests WHERE NOT valid")

# --- visits and side tables ---------------------------------------------------------------

QUARANTINED_LINES_SQL = _with(
    "SELECT seq, arrival_time, value, reason FROM line_checked WHERE reason IS NOT NULL")
RESTORED_EVENTS_SQL = _with("""
SELECT user_id, user_name, action, page, event_time, region, device, source, duration, user_level FROM clean""")
HOURLY_COUNTS_SQL = _with("""
SELECT date_trunc('hour', batch_time - INTERVAL 1 MICROSECOND) AS hour, dimension, key, count(*) AS count
FROM dims GROUP BY ALL""")
KEY_VISITORS_SQL = _with(" UNION ALL ".join(
    f"SELECT '{dim}' AS dimension, {col} AS key, count(DISTINCT user_id) AS visitors FROM clean GROUP BY {col}"
    for dim, col in DIMENSION_COLUMNS))
PAGE_VIEWS_SQL = _with("""
SELECT split_part(page, '?', 1) AS page, count(*) AS views, count(DISTINCT user_id) AS visitors,
  avg(duration) FILTER (duration >= 0) AS avg_seconds FROM clean GROUP BY 1""")
RETURNED_USERS_SQL = _with("""
SELECT month, count(*) AS stored_users, count(*) FILTER (back) AS returned_users,
  CAST(round(CAST(count(*) FILTER (back) AS DECIMAL(18,0)) * 10000 / count(*)) / 100 AS DECIMAL(5,2)) AS return_pct
FROM (SELECT CAST(date_trunc('month', timezone('UTC', first_seen)) AS DATE) AS month,
        user_id IN (SELECT user_id FROM clean) AS back FROM user_profiles)
GROUP BY month""")
BUSIEST_MINUTES_SQL = _with("""
, sums AS (
  SELECT a.user_id, a.batch_time, count(*) AS n
  FROM (SELECT DISTINCT user_id, batch_time FROM events_b) a
  JOIN events_b b ON a.user_id = b.user_id AND b.batch_time <= a.batch_time
   AND b.batch_time > a.batch_time - INTERVAL 60 SECOND
  GROUP BY ALL)
SELECT user_id, max(n) AS peak_events, arg_min(batch_time, (-n, batch_time)) AS peak_batch,
  user_id IN (SELECT user_id FROM blocked_final) AS blocked FROM sums GROUP BY user_id""")
RESENT_PAYLOADS_SQL = _with("""
, sent AS (SELECT c.seq, c.user_id, l.arrival_time, l.value FROM clean c JOIN line_parsed l USING (seq))
SELECT seq, resend_of, user_id FROM (
  SELECT seq, user_id, arrival_time, lag(seq) OVER w AS resend_of, lag(arrival_time) OVER w AS before
  FROM sent WINDOW w AS (PARTITION BY value ORDER BY arrival_time, seq))
WHERE before >= arrival_time - INTERVAL 30 SECOND""")
EVENT_DELAYS_SQL = _with("""
, delays AS (
  SELECT c.device, epoch_us(date_trunc('second', l.arrival_time)) // 1000000
    - epoch_us(CASE WHEN regexp_full_match(c.event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
               THEN TRY_CAST(c.event_time AS TIMESTAMP) END) // 1000000 AS d
  FROM clean c JOIN line_parsed l USING (seq))
SELECT device, count(*) AS events, count(*) FILTER (d IS NULL) AS unreadable, count(*) FILTER (d < 0) AS ahead,
  quantile_disc(d, 0.5) AS p50_seconds, quantile_disc(d, 0.95) AS p95_seconds, quantile_disc(d, 0.99) AS p99_seconds,
  max(d) AS max_seconds FROM delays GROUP BY device""")
FUNNEL_SQL = _with("""
, marked AS (
  SELECT *, min(CASE WHEN action = '浏览' THEN n END) OVER (PARTITION BY user_id) AS v
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY batch_time, seq) AS n FROM clean)),
carted AS (SELECT *, min(CASE WHEN action = '加购' AND n > v THEN n END) OVER (PARTITION BY user_id) AS k FROM marked)
SELECT source, count(*) AS viewers, count(k) AS carters, count(b) AS buyers FROM (
  SELECT user_id, max(source) FILTER (n = v) AS source, any_value(k) AS k, min(n) FILTER (action = '购买' AND n > k) AS b
  FROM carted WHERE v IS NOT NULL GROUP BY user_id)
GROUP BY source""")
SESSIONS_SQL = _with("""
, gaps AS (
  SELECT *, coalesce(batch_time - lag(batch_time) OVER w > INTERVAL 70 SECOND, true) AS opens
  FROM clean WINDOW w AS (PARTITION BY user_id ORDER BY batch_time, seq)),
numbered AS (
  SELECT *, CAST(sum(CAST(opens AS INTEGER)) OVER (PARTITION BY user_id ORDER BY batch_time, seq) AS INTEGER) AS session FROM gaps)
SELECT user_id, session, min(batch_time) AS started, max(batch_time) AS ended, count(*) AS events,
  count(*) FILTER (action = '购买') AS purchases, first(page ORDER BY batch_time, seq) AS entry_page,
  last(page ORDER BY batch_time, seq) AS exit_page FROM numbered GROUP BY user_id, session""")
PROFILE_VERSIONS_SQL = _with("""
, changed AS (
  SELECT * FROM clean WINDOW w AS (PARTITION BY user_id ORDER BY batch_time, seq)
  QUALIFY lag(seq) OVER w IS NULL OR lag(user_name) OVER w <> user_name OR lag(user_level) OVER w <> user_level
    OR lag(region) OVER w <> region)
SELECT user_id, row_number() OVER w AS version, user_name, user_level, region, batch_time AS valid_from,
  lead(batch_time) OVER w AS valid_until FROM changed WINDOW w AS (PARTITION BY user_id ORDER BY batch_time, seq)""")
PURGED_COUNTERS_SQL = _with("""
, gone AS (""" + " UNION ALL ".join(
    f"SELECT '{dim}' AS dimension, {col} AS key FROM clean WHERE user_id IN (SELECT user_id FROM blocked_final)"
    for dim, col in DIMENSION_COLUMNS) + """)
SELECT c.dimension, c.key, count(g.key) AS removed, any_value(c.count) - count(g.key) AS count
FROM counters c LEFT JOIN gone g ON c.dimension = g.dimension AND c.key = g.key GROUP BY c.dimension, c.key""")

# --- what the live job leaves ---
BATCH_LOG_SQL = _with(f"""
SELECT b AS batch_time, coalesce(m.n, 0)::BIGINT AS messages, (coalesce(m.n, 0) - coalesce(v.n, 0))::BIGINT AS rejected,
  (coalesce(v.n, 0) - coalesce(c.n, 0))::BIGINT AS blocked, coalesce(c.n, 0)::BIGINT AS clean, coalesce(c.users, 0)::BIGINT AS active_users,
  ((SELECT coalesce(sum(count), 0) FROM snapshot WHERE dimension = 'region') + sum(coalesce(c.n, 0)) OVER (ORDER BY b))::BIGINT AS total_visits,
  ((SELECT count(*) FROM user_profiles) + sum(coalesce(f.n, 0)) OVER (ORDER BY b))::BIGINT AS total_users,
  coalesce(t.online_users, 0)::BIGINT AS online_users
FROM (SELECT unnest(generate_series((SELECT {_batch('min(arrival_time)')} FROM behavior_lines), (SELECT now FROM now_t), INTERVAL 10 SECOND)) AS b) s
LEFT JOIN (SELECT {_batch('arrival_time')} AS b, count(*) AS n FROM line_msgs GROUP BY 1) m USING (b)
LEFT JOIN (SELECT batch_time AS b, count(*) AS n FROM events_b GROUP BY 1) v USING (b)
LEFT JOIN (SELECT batch_time AS b, count(*) AS n, count(DISTINCT user_id) AS users FROM clean GROUP BY 1) c USING (b)
LEFT JOIN (SELECT first AS b, count(*) AS n FROM (SELECT user_id, min(batch_time) AS first FROM clean GROUP BY user_id)
           WHERE user_id NOT IN (SELECT user_id FROM user_profiles) GROUP BY 1) f USING (b)
LEFT JOIN (SELECT batch_time AS b, online_users FROM timeline) t USING (b)""")
PRESENCE_LOG_SQL = _with("""
SELECT user_id, batch_time AS change_time, true AS online
FROM (SELECT *, lag(batch_time) OVER (PARTITION BY user_id ORDER BY batch_time) AS before FROM pairs)
WHERE before IS NULL OR batch_time > before + INTERVAL 70 SECOND
UNION ALL
SELECT user_id, batch_time + INTERVAL 70 SECOND, false
FROM (SELECT *, lead(batch_time) OVER (PARTITION BY user_id ORDER BY batch_time) AS next FROM pairs)
WHERE next IS NULL OR next > batch_time + INTERVAL 70 SECOND""")
TRAFFIC_CUBE_SQL = _with("""
SELECT region, action, device, source, user_level AS level, count(*) AS events, count(DISTINCT user_id) AS visitors
FROM clean GROUP BY CUBE (region, action, device, source, user_level)""")
ACTION_FLOW_SQL = _with("""
, steps AS (
  SELECT user_id, action, lead(action) OVER w AS next_action, lag(action) OVER w AS previous FROM clean
  WINDOW w AS (PARTITION BY user_id ORDER BY batch_time, seq))
SELECT action, next_action, count(*) AS transitions, count(DISTINCT user_id) AS users FROM (
  SELECT user_id, action, next_action FROM steps UNION ALL
  SELECT user_id, NULL, action FROM steps WHERE previous IS NULL)
GROUP BY ALL""")
ENFORCEMENT_AUDIT_SQL = _with(f"""
, edits AS (
  SELECT user_id, {_batch('received_at')} AS batch_time, arg_max(op, (received_at, request_id)) AS op
  FROM requests WHERE valid GROUP BY ALL),
judged AS (
  SELECT g.user_id, g.batch_time, coalesce(g.state = 'add', false) AS dropped,
    coalesce(e.op = 'add', g.user_id IN (SELECT user_id FROM registry)) AS listed
  FROM gated g ASOF LEFT JOIN edits e ON g.user_id = e.user_id AND g.batch_time >= e.batch_time)
SELECT user_id, count(*) FILTER (listed) AS counted_listed, count(*) FILTER (dropped) AS dropped_unlisted,
  min(batch_time) AS first_batch, max(batch_time) AS last_batch
FROM judged WHERE listed <> dropped GROUP BY user_id""")
