"""URL verdicts from path rules and from a cascade of Bloom filters over hosts.

The cascade answers exactly for every host of the corpus it was built on. Its first level encodes the listed hosts;
each next level encodes the keys that the level before let through by mistake, in turn hosts that are not listed
and hosts that are. The level at which a host drops out tells its side. Levels shrink by a constant factor, so the
whole cascade has a few bytes per listed host, and a scan of the pages needs no join.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm.bitmaps import build_bitmap, maybe_in
from clickwise.llm.tasks import prepare
from clickwise.session import materialize

BITS_PER_KEY = 8
PROBES = 5
MAX_BITS = 1 << 30  # of one level: 128 MiB; more listed hosts are split into several cascades


@dataclass(frozen=True)
class Rule:
    """``allow`` or ``block`` for a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
# Words in host names that put a host on the list: gambling, adult content, and offers of free goods.
LISTED_WORDS = ("bet", "bets", "casino", "poker", "slots", "porn", "xxx", "adult", "sex", "escort", "pills", "warez", "crack")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...], value: str) -> Column:
    """``value`` (``name`` or ``verdict``) of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(getattr(rule, value))).otherwise(found)
    return found


def has_listed_word(host: Column, words: tuple[str, ...] = LISTED_WORDS) -> Column:
    """Whether a part of the host between dots and hyphens is one of the words."""
    return host.rlike(r"(?:^|[.-])(?:" + "|".join(map(re.escape, words)) + r")(?:[.-]|$)")


def _bits(keys: int) -> int:
    return max(1 << 15, 1 << (BITS_PER_KEY * keys - 1).bit_length()) if keys else 1 << 15


def _probe(key: Column, level: int, probe: int) -> Column:
    return F.xxhash64(F.lit(level), F.lit(probe), key)


def _passes(level_bits: np.ndarray, hashes: list[pd.Series]) -> np.ndarray:
    found = np.ones(len(hashes[0]), bool)
    for column in hashes:
        found &= maybe_in(level_bits, column.to_numpy(np.int64))
    return found


def _filter_by(df: DataFrame, level_bits: np.ndarray, level: int) -> DataFrame:
    """Rows whose key passes a level."""
    shared = df.sparkSession.sparkContext.broadcast(level_bits)

    def test(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for hashes in batches:
            yield pd.Series(_passes(shared.value, hashes))

    passes = F.pandas_udf(test, "boolean")
    return df.filter(passes(*[_probe(F.col("key"), level, p) for p in range(PROBES)]))


def build_cascade(keys: DataFrame) -> list[np.ndarray]:
    """Levels of a cascade over the complete universe ``keys``: distinct ``key`` and whether it is ``listed``.

    Raises ValueError if the listed keys don't fit a level of ``MAX_BITS``: build one cascade for each of several
    hash ranges of the keys then.
    """
    prepare(keys.sparkSession)
    inside, outside = materialize(keys.filter("listed").select("key")), materialize(keys.filter("NOT listed").select("key"))
    levels: list[np.ndarray] = []
    while (n := inside.count()) > 0:
        if _bits(n) > MAX_BITS:
            raise ValueError(f"{n} keys in one level; split the keys by hash into several cascades")
        level = len(levels)
        probes = inside.select(F.explode(F.array(*[_probe(F.col("key"), level, p) for p in range(PROBES)])).alias("hash"))
        levels.append(build_bitmap(probes, "hash", _bits(n)))
        inside, outside = materialize(_filter_by(outside, levels[-1], level)), inside
    return levels


def in_cascade(key: Column, levels: list[np.ndarray], spark) -> Column:
    """Whether the key is listed; exact for keys of the universe. An empty cascade lists nothing."""
    if not levels:
        return F.lit(False)
    prepare(spark)
    shared = spark.sparkContext.broadcast(levels)

    def test(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for hashes in batches:
            # The first level that a key fails settles it: odd levels hold listed keys, even ones the others.
            listed = np.full(len(hashes[0]), len(shared.value) % 2 == 1)
            for level in reversed(range(len(shared.value))):
                listed[~_passes(shared.value[level], hashes[level * PROBES:(level + 1) * PROBES])] = level % 2 == 1
            yield pd.Series(listed)

    return F.pandas_udf(test, "boolean")(*[_probe(key, level, p) for level in range(len(levels)) for p in range(PROBES)])


def judge_urls(pages: DataFrame, listed: Column | None = None, rules: tuple[Rule, ...] = RULES, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """One row per page: id, host, path, the rule that decides (else null), and the verdict.

    The longest rule that fits decides. Without one, a page of a listed host is blocked and any other is allowed.
    ``listed`` is a condition on the column ``key``, a host; by default, hosts named after a listed word. Null URLs and
    URLs without ``://`` have an empty host and path. Every input row has its row, also repeated ones.
    """
    url = F.col(url_col)
    parts = pages.select(F.col(id_col), host_of(url).alias("host"), path_of(url).alias("path"))
    hosts = parts.select(F.col("host").alias("key")).distinct()
    levels = build_cascade(hosts.withColumn("listed", has_listed_word(F.col("key")) if listed is None else listed))
    host, path = F.col("host"), F.col("path")
    by_list = F.when(in_cascade(host, levels, pages.sparkSession), "block").otherwise("allow")
    return parts.select(id_col, "host", "path", longest_rule(host, path, rules, "name").alias("rule"),
                        F.coalesce(longest_rule(host, path, rules, "verdict"), by_list).alias("verdict"))
