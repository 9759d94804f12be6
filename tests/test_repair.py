"""Repaired messages: which faults are mended, and that none is sent twice."""

from __future__ import annotations

import datetime as dt

from clickwise.operators.lines import valid_action_filter
from clickwise.operators.repair import repair_rejected_lines, send_repaired
from clickwise.plans import inputs

MESSAGE = "seq bigint, arrival_time timestamp, value string"


def line(user="7", action="浏览", duration="30", name="Ann"):
    return "\t".join([user, name, action, "/home", "2026-03-02 10:00:00", "北京", "PC", "搜索", duration, "VIP用户"])


# Made up for the test: each line, and the user, action and duration it should be repaired to.
LINES = [
    (line(), None),                                                      # valid already
    (line(user="１２３"), ("123", "浏览", "30")),                          # full-width digits
    (line(user="٤٢", duration=" ३ ०"), ("42", "浏览", "30")),             # Arabic and Devanagari digits, inner space
    (line(user="\U0001d7d7\U0001d7d8"), ("90", "浏览", "30")),           # digits beyond 16 bits
    (line(action="　浏 览　"), ("7", "浏览", "30")),
    (line(duration=" +5\u0085"), ("7", "浏览", "5")),
    (line(duration="3.5"), None),
    (line(user="１２x"), None),
    (line(name="\x01 "), None),                                          # an empty name stays a fault
    (line(action="逛街"), None),
    (line(user="１").replace("\t/home", ""), None),                       # nine fields
    (line(user="　"), None),
    (None, None), ("", None),
]


def test_only_spaces_and_digits_are_repaired(spark, tmp_path):
    at = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)
    raw = spark.createDataFrame([(n, at, text) for n, (text, _) in enumerate(LINES)] * 2, MESSAGE)
    repaired = repair_rejected_lines(raw)
    rows = repaired.collect()
    assert {r.seq: tuple(r.value.split("\t")[k] for k in (0, 2, 8)) for r in rows} == {
        n: want for n, (_, want) in enumerate(LINES) if want}
    assert len(rows) == len({r.seq for r in rows})
    assert {r.reason for r in rows} == {"bad_number", "unknown_action"}

    folder = str(tmp_path / "messages")
    send_repaired(repaired.filter("seq < 3"), folder)
    send_repaired(repaired, folder)
    send_repaired(repaired, folder)
    assert sorted(r.seq for r in spark.read.parquet(folder).collect()) == sorted(r.seq for r in rows)


def test_repaired_lines_of_the_log_are_valid(spark, sf01):
    raw = inputs.raw_lines(spark, sf01)
    repaired = repair_rejected_lines(raw).cache()
    assert repaired.count() > 0
    again = repaired.selectExpr("seq", "timestamp'2026-03-02 10:00:00' AS arrival_time", "value")
    assert valid_action_filter(again).count() == repaired.count()
    assert repaired.join(valid_action_filter(raw), "seq").count() == 0
