"""Validation rules, the as-of gate and presence on small rows built here.

All names, ids and messages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickwise import schemas
from clickwise.operators import blacklist as bl
from clickwise.operators import commands as cm
from clickwise.operators import lines as ln
from clickwise.operators import presence as pr
from clickwise.operators import traffic as tr
from clickwise.plans.inputs import accepted_events, gate_events

T0 = dt.datetime(2024, 1, 1)
BASE = ["10001", "张伟", "浏览", "index.html", "2024-01-01 00:00:01", "北京", "手机", "直接访问", "30", "新用户"]


def line(**changes) -> str:
    fields = list(BASE)
    names = ["user_id", "user_name", "action", "page", "event_time", "region", "device", "source",
             "duration", "user_level"]
    for k, v in changes.items():
        fields[names.index(k)] = v
    return "\t".join(fields)


LINE_CASES = [
    ("plain", line(), "kept"),
    ("two trailing tabs", line() + "\t\t", "kept"),
    ("trailing carriage return", line() + "\r", "kept"),
    ("padded action", line(action="  浏览 "), "kept"),
    ("plus sign", line(user_id="+7"), "kept"),
    ("minus sign", line(user_id="-7"), "kept"),
    ("negative duration", line(duration="-5"), "kept"),
    ("empty page", line(page=""), "kept"),
    ("junk event time", line(event_time="junk"), "kept"),
    ("ideographic space region", line(region="　"), "kept"),
    ("tab and x", line() + "\tx", "field_count"),
    ("tab and space", line() + "\t ", "field_count"),
    ("nine fields", "\t".join(BASE[:9]), "field_count"),
    ("empty last field", "\t".join(BASE[:9]) + "\t", "field_count"),
    ("empty line", "", "field_count"),
    ("leading space id", line(user_id=" 1"), "bad_number"),
    ("id overflow", line(user_id="9223372036854775808"), "bad_number"),
    ("decimal duration", line(duration="1.0"), "bad_number"),
    ("duration overflow", line(duration="2147483648"), "bad_number"),
    ("full-width id", line(user_id="１２"), "bad_number"),
    ("empty name", line(user_name=""), "missing_field"),
    ("space level", line(user_level=" "), "missing_field"),
    ("english action", line(action="browse"), "unknown_action"),
    ("inner space action", line(action="浏 览"), "unknown_action"),
    ("trailing ideographic space action", line(action="浏览　"), "unknown_action"),
]


def _messages(spark, values):
    rows = [(i + 1, T0 + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.MESSAGE)


def test_line_rules(spark):
    values = [v for _, v, _ in LINE_CASES] + [None]
    raw = _messages(spark, values)
    got = {r.seq: r.reason for r in ln.rejected_lines(raw).collect()}
    for seq, (name, _, want) in enumerate(LINE_CASES, start=1):
        assert got.get(seq, "kept") == want, name
    assert got[len(values)] == "null_payload"


def test_parsed_values_are_trimmed_and_typed(spark):
    raw = _messages(spark, [line(action="  浏览 ", user_id="+007") + "\r"])
    row = ln.parse_behavior_log(raw).collect()[0]
    assert (row.user_id, row.action, row.user_level, row.duration) == (7, "浏览", "新用户", 30)


def test_copies_of_a_message_count_once(spark):
    rows = [(1, T0, line()), (1, T0, line()), (2, T0, line())]
    raw = spark.createDataFrame(rows, schemas.MESSAGE)
    assert ln.parse_behavior_log(raw).count() == 2


COMMAND_CASES = [
    ('{"type":"add","userId":1,"reason":"x"}', "add", 1, "x"),
    ('{"type":"remove","userId":1}', "remove", 1, ""),
    ('{"type":"add","userId":1,"reason":null}', "add", 1, ""),
    ('{"type":"add","userId":"2"}', "add", 2, ""),
    ('{"type":"ADD","userId":1}', "unknown", 1, None),
    ('{"userId":1}', "unknown", 1, None),
    ('{"type":"add"}', "unparseable", None, None),
    ('{"type":"add","userId":"x"}', "unparseable", None, None),
    ('{"type":"add","userId":1,"reason":"a"b"}', "unparseable", None, None),
    ("junk", "unparseable", None, None),
    ("null", "unparseable", None, None),
    ('{"type":"add","userId":1} trailing', "unparseable", None, None),
    ('{"type":"add","userId":12.5}', "unparseable", None, None),
    ('{ "timestamp" : "t", "userId" : 20, "type" : "add", "reason" : "\\u8bc4" }', "add", 20, "评"),
]


def test_command_rules(spark):
    raw = _messages(spark, [c[0] for c in COMMAND_CASES] + [None])
    status = {r.seq: (r.status, r.user_id) for r in cm.classify_commands(raw).collect()}
    parsed = {r.seq: r for r in cm.parse_commands(raw).collect()}
    for seq, (text, want, uid, reason) in enumerate(COMMAND_CASES, start=1):
        assert status[seq] == (want, uid), text
        if want in ("add", "remove"):
            assert parsed[seq].reason == reason, text
    assert status[len(COMMAND_CASES) + 1] == ("unparseable", None)


def test_block_requests(spark):
    rows = [
        (1, T0, "POST", "/api/blacklist", '{"userId":5,"userName":"u5","reason":"r"}'),
        (2, T0, "POST", "/api/blacklist", '{"userId":"6"}'),
        (3, T0, "POST", "/api/blacklist", '{"userId":"6x","reason":"r"}'),
        (4, T0, "POST", "/api/blacklist", '{"userId":7,"reason":"含"引号"的原因"}'),
        (5, T0, "DELETE", "/api/blacklist/8", None),
        (6, T0, "DELETE", "/api/blacklist/8L", None),
        (7, T0, "POST", "/api/blacklist", '{"userId":9,"userName":null,"reason":null}'),
    ]
    req = spark.createDataFrame(rows, schemas.BLOCK_REQUESTS)
    got = {r.request_id: (r.op, r.user_id, r.user_name, r.reason, r.valid)
           for r in cm.normalize_block_requests(req).collect()}
    assert got == {
        1: ("add", 5, "u5", "r", True), 2: ("add", 6, "", "", True),
        3: ("add", None, None, None, False), 4: ("add", None, None, None, False),
        5: ("remove", 8, "", "", True), 6: ("remove", None, None, None, False),
        7: ("add", 9, "", "", True),
    }


# Golden scenario: interval 10 s, timeout 60 s; t is seconds after T0 and also seq.
EVENTS = [
    (1, 1, "A", "浏览", "北京", "手机", "直接访问", "新用户"),
    (2, 1, "A2", "点击", "上海", "电脑", "搜索引擎", "VIP用户"),
    (3, 2, "B", "购买", "北京", "手机", "广告投放", "普通用户"),
    (11, 2, "B", "浏览", "北京", "手机", "直接访问", "普通用户"),
    (12, 3, "C", "浏览", "杭州", "平板", "直接访问", "访客"),
    (65, 3, "C", "搜索", "杭州", "平板", "搜索引擎", "访客"),
    (75, 3, "C", "浏览", "北京", "手机", "直接访问", "访客"),
    (195, 2, "B", "点击", "北京", "手机", "直接访问", "普通用户"),
    (201, 2, "B", "登录", "上海", "手机", "直接访问", "VIP用户"),
]
COMMANDS = [(19, "add", 2, "spam"), (25, "add", 2, "again"), (208, "add", 1, "bot"), (209, "remove", 2, "")]


def _at(seconds: int) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def golden(spark):
    lines = [(t, T0 + dt.timedelta(seconds=t),
              "\t".join([str(u), n, a, "p.html", "2024-01-01 00:00:00", r, d, s, "5", lv]))
             for t, u, n, a, r, d, s, lv in EVENTS]
    cmds = [(t, T0 + dt.timedelta(seconds=t),
             f'{{"type":"{op}","userId":{u},"reason":"{why}"}}') for t, op, u, why in COMMANDS]
    raw_lines = spark.createDataFrame(lines, schemas.MESSAGE)
    raw_cmds = spark.createDataFrame(cmds, schemas.MESSAGE)
    clean = gate_events(accepted_events(raw_lines), raw_cmds)
    return raw_lines, raw_cmds, clean


def test_gate_blocks_as_of_each_batch(golden):
    _, _, clean = golden
    assert sorted(r.seq for r in clean.collect()) == [1, 2, 3, 12, 65, 75, 201]


def test_golden_counters(golden):
    _, _, clean = golden
    regions = {r.region: r.visit_count for r in tr.region_stats(clean).collect()}
    assert regions == {"北京": 3, "上海": 2, "杭州": 2}
    actions = {r.action_type: r["count"] for r in tr.behavior_distribution(clean).collect()}
    assert len(actions) == 12 and actions["浏览"] == 3 and actions["分享"] == 0
    levels = {r.level_type: r["count"] for r in tr.user_level_stats(clean).collect()}
    assert levels == {"访客": 3, "VIP用户": 2, "新用户": 1, "普通用户": 1}


def test_golden_users(golden):
    _, _, clean = golden
    now = F.lit(T0 + dt.timedelta(seconds=210))
    users = {r.user_id: r for r in pr.user_dimension(clean, now).collect()}
    at = _at
    assert (users[1].user_name, users[1].user_level, users[1].region) == ("A", "新用户", "北京")
    assert (users[1].first_seen, users[1].last_seen, users[1].total_visits, users[1].is_online) == \
        (at(10), at(10), 1, 0)
    assert (users[2].first_seen, users[2].last_seen, users[2].total_visits, users[2].is_online) == \
        (at(10), at(210), 2, 1)
    assert (users[3].first_seen, users[3].last_seen, users[3].total_visits, users[3].is_online) == \
        (at(20), at(80), 3, 0)


def test_golden_online_timeline(golden):
    raw_lines, _, clean = golden
    now = F.lit(T0 + dt.timedelta(seconds=210))
    timeline = {r.batch_time: r.online_users for r in pr.online_timeline(clean, now).collect()}
    at = _at
    assert [timeline[at(s)] for s in (10, 20, 30, 70, 80, 200, 210)] == [2, 3, 3, 3, 1, 0, 1]
    assert len(timeline) == 21


def test_golden_registry_and_intervals(golden):
    _, raw_cmds, _ = golden
    log = bl.command_changelog(raw_cmds)
    assert [r.user_id for r in bl.blacklist_state(log).collect()] == [1]
    entry = bl.registry_from_commands(log).collect()
    assert [(r.user_id, r.reason) for r in entry] == [(1, "bot")]
    periods = sorted((r.user_id, r.period, r.reason, r.blocked_until is None)
                     for r in bl.blacklist_intervals(log).collect())
    assert periods == [(1, 1, "bot", True), (2, 1, "spam", False)]


def test_export_commands_round_trip(spark):
    rows = [(1, T0, "add", 5, 'say "hi"\\', "tab\there\u0001"), (2, T0, "remove", 5, "", "")]
    applied = spark.createDataFrame(rows, "request_id long, received_at timestamp, op string, "
                                          "user_id long, user_name string, reason string")
    msgs = bl.export_commands(applied)
    first = {r.request_id: r.message for r in msgs.collect()}
    assert first[2] == '{"type":"remove","userId":5,"timestamp":"2024-01-01 00:00:00"}'
    assert "\\u0009" in first[1] and "\\u0001" in first[1]
    raw = msgs.select("request_id", F.lit(T0).alias("arrival_time"), F.col("message").alias("value")) \
        .withColumnRenamed("request_id", "seq")
    back = {r.seq: (r.op, r.user_id, r.user_name, r.reason) for r in cm.parse_commands(raw).collect()}
    assert back == {1: ("add", 5, 'say "hi"\\', "tab\there\u0001"), 2: ("remove", 5, "", "")}


def test_empty_input(spark):
    raw = spark.createDataFrame([], schemas.MESSAGE)
    clean = gate_events(accepted_events(raw), raw)
    dist = tr.behavior_distribution(clean).collect()
    assert len(dist) == 12 and all(r["count"] == 0 for r in dist)
    users = pr.user_dimension(clean, F.lit(T0))
    assert sorted(tuple(r) for r in pr.online_by_level(users).collect()) == \
        sorted([("新用户", 0), ("普通用户", 0), ("VIP用户", 0)])
    assert pr.online_count(users).collect()[0].online_users == 0


def test_only_one_complete_json_object_counts(spark):
    # Commands written wrongly on purpose.
    texts = ['{"type":"add","userId":1}', ' {"type":"add","userId":"1"} \n', "{'type':'add','userId':1}", '{"type":"add","userId":1}}',
             '{"type":"add","userId":1}{"type":"add","userId":2}', '{"type":"add","userId":1},{"a":1}', '{"type":"add","userId":NaN}',
             '{"type":"add","userId":1', '[{"type":"add","userId":1}]', '{"type":"add","userId":1,"end_mark":"1"}', "", None]
    raw = spark.createDataFrame([(k, None, x) for k, x in enumerate(texts)], "seq bigint, arrival_time timestamp, value string")
    assert {r.seq for r in cm.classify_commands(raw).filter("status = 'add'").collect()} == {0, 1, 9}


def test_share_rounds_once(spark):
    rows = [("source", "a", 6_667_001, None), ("source", "b", 13_333_002, None)]
    counters = spark.createDataFrame(rows, "dimension string, key string, count bigint, update_time timestamp")
    assert {r.key: str(r.pct) for r in tr.share(counters, "source", "key").collect()} == {"a": "33.33", "b": "66.67"}
