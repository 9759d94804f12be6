"""The traffic cube counts visitors where their rows are, and sends no row per user and choice of columns to other machines."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pandas as pd

from clickwise.operators.traffic import traffic_cube, whole_users

COLUMNS = ("region", "action", "device", "source", "user_level")


def test_cube_counts_users_over_many_batches(spark):
    # Made-up events: user 0 has more combinations than a batch has rows.
    events = [(user, f"r{n % 7}", f"a{n % 5}", f"d{n % 3}", f"s{n % 2}", f"l{user % 2}")
              for user in range(30) for n in range(400 if user == 0 else user)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    try:
        cube = traffic_cube(spark.createDataFrame(events, ", ".join(["user_id bigint", *(f"{c} string" for c in COLUMNS)])))
        plan = cube._jdf.queryExecution().optimizedPlan().toString()
        found = {tuple(row)[:5]: tuple(row)[5:] for row in cube.collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    count, users = Counter(), defaultdict(set)
    for user, *values in events:
        for size in range(6):
            for kept in combinations(range(5), size):
                cell = tuple(value if at in kept else None for at, value in enumerate(values))
                count[cell] += 1
                users[cell].add(user)
    assert found == {cell: (n, len(users[cell])) for cell, n in count.items()}
    assert "Expand" not in plan  # it would copy every user's rows 32 times before they are shuffled


def test_batches_are_cut_between_users():
    batches = [[1, 1, 2], [2, 2], [], [2], [3], [4, 5, 5], [5, 6]]
    cut = list(whole_users(pd.DataFrame({"user_id": pd.Series(users, dtype="int64")}) for users in batches))
    assert [list(part["user_id"]) for part in cut] == [[1, 1], [2, 2, 2, 2], [3, 4], [5, 5, 5], [6]]
