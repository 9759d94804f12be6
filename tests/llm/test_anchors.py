"""Anchors of repeated passages: what is counted as shared, and which runs are looked at closely. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd

from clickwise.llm import suffix_dedup
from clickwise.llm.shingles import Powers


def test_anchors_that_share_half_their_bits_are_not_taken_as_one():
    alike = np.array([5, 5 + (1 << 32), 5 + (1 << 63), 9, 9, 9, 1 << 40], np.uint64)
    packed = pd.concat([suffix_dedup.packed_anchors(alike), suffix_dedup.packed_anchors(np.array([1 << 40, 7], np.uint64))])
    again = [a for _, part in packed.groupby("part") for a in suffix_dedup.repeated_anchors(part)["anchor"]]
    assert sorted(again) == [9, 1 << 40]


def test_runs_without_a_common_window_are_left_out_and_no_window_is_lost():
    rng = random.Random(3)

    def letters(n: int) -> bytes:
        return bytes(rng.choices(b"abcdefgh", k=n))

    phrase, passages = letters(24), [letters(rng.randint(45, 56)) for _ in range(40)]
    texts = [letters(30) + rng.choice([phrase, *passages]) + letters(30) for _ in range(400)]
    found = pd.concat(suffix_dedup.runs(texts, 50, Powers())).sort_values("row").drop_duplicates("run")
    found = found.assign(doc=found["row"], text=[texts[r][a:b + 49] for r, a, b in zip(found["row"], found["start"], found["stop"])])
    kept = suffix_dedup.may_share(found, 50)
    windows = [{t[k:k + 50] for k in range(len(t) - 49)} for t in found["text"]]
    times = pd.Series([w for some in windows for w in some]).value_counts()
    shared = np.array([any(times[w] > 1 for w in some) for some in windows])
    assert shared.any() and not (shared & ~kept).any()
    assert kept.mean() < 0.5
