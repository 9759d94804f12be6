"""Plain single-process versions of the corpus operators, to compare with."""

from __future__ import annotations

import math
import re

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text: str | None, k: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def near_groups(rows: list[tuple[int, str | None]], k: int, percent: int) -> dict[int, tuple[int, int, int]]:
    """Per id: the size of its set, the smallest id its links lead to, and its number of links."""
    sets = {i: shingles(t, k) for i, t in rows}
    links = {i: {j for j, b in sets.items() if i != j and a and b and 100 * len(a & b) >= percent * len(a | b)} for i, a in sets.items()}
    root = {i: i for i in sets}
    for _ in sets:
        root = {i: min([root[i], *(root[j] for j in links[i])]) for i in sets}
    return {i: (len(sets[i]), root[i], len(links[i])) for i in sets}


def without_repeats(rows: list[tuple[int, str | None]], length: int) -> dict[int, tuple[int, int, int, bytes]]:
    seen: set[bytes] = set()
    out = {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone, own = [False] * len(data), set()
        for k in range(len(data) - length + 1):
            if data[k:k + length] in seen:
                gone[k:k + length] = [True] * length
            own.add(data[k:k + length])
        seen |= own
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)
    return out


def without_repeated_lines(rows: list[tuple[int, str | None]], run: int, words: int, run_words: int) -> dict[int, str | None]:
    seen: dict[tuple[str, ...], tuple[int, int]] = {}
    out = {}
    for i, text in sorted(rows):
        lines = (text or "").split("\n")
        gone: set[int] = set()
        for size in range(1, run + 1):
            for k in range(len(lines) - size + 1):
                window = tuple(line.strip(" ") for line in lines[k:k + size])
                if len(" ".join(window).split()) < (words if size < run else run_words):
                    continue
                doc, first = seen.setdefault(window, (i, k))
                if doc != i or k >= first + size:
                    gone |= set(range(k, k + size))
        out[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone) if gone else text
    return out


def secrets(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every match that is long enough."""
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = []
    for kind, (pattern, group, least) in enumerate(((assign, 2, 6), (r"AKIA[A-Z0-9]+", 0, 20), (r"[0-9a-f]+", 0, 24))):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return sorted(found)


def runs(words: list[bytes], min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every periodic run, by trying each period at each place."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if i > start and length >= max(min_length, min_repeats * period):
                found.setdefault((start, length), period)
            i += i == start
    return sorted((s, n, p) for (s, n), p in found.items())


def vector_links(rows: list[tuple[int, list[float | None] | None]], cosine: float) -> dict[int, set[int]]:
    """The ids that each vector has a high enough cosine with."""
    usable = {i: v for i, v in rows if v and None not in v and all(map(math.isfinite, v)) and any(v)}
    size = max(map(len, usable.values()))
    unit = {}
    for i, v in usable.items():
        scaled = [x / max(map(abs, v)) for x in v] + [0.0] * (size - len(v))
        length = math.sqrt(sum(x * x for x in scaled))
        unit[i] = [x / length for x in scaled]
    return {i: {j for j, b in unit.items() if i != j and math.sumprod(a, b) >= cosine} for i, a in unit.items()}


def benchmark_leaks(docs: list[tuple[int, str]], items: list[tuple[int | None, str]], size: int, percent: int) -> dict[tuple, tuple[int, int]]:
    """(document, item) -> shared shingles and shingles of the item; an item of fewer words has to fill a line."""
    def shingles(text: str) -> set[tuple[str, ...]]:
        words = re.findall(r"[\u0e00-\u0fff\u3040-\u9fff]|[^\W_\u0e00-\u0fff\u3040-\u9fff]+", text.lower())
        return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} - {()}

    found = {}
    for doc, text in docs:
        held = shingles(text).union(*map(shingles, text.split("\n")))
        for item, wanted in items:
            wanted = shingles(wanted)
            if wanted and 100 * len(held & wanted) >= percent * len(wanted):
                found[doc, item] = len(held & wanted), len(wanted)
    return found
