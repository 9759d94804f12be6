"""Suffix arrays by induced sorting, vectorised over buckets.

Suffixes are classified by whether they are smaller or larger than the next one. The leftmost smaller ones are sorted first;
they induce the order of all larger suffixes in one scan from the left, and those the order of all smaller ones in one scan
from the right. Each scan takes a bucket (suffixes with the same first byte) at a time.
"""

from __future__ import annotations

import numpy as np


def _deal(parts: list[list[np.ndarray]], suffixes: np.ndarray, text: np.ndarray) -> None:
    """Append suffixes to the buckets of their first bytes, in the order given."""
    if not len(suffixes):
        return
    first = text[suffixes]
    order = np.argsort(first, kind="stable")
    first, suffixes = first[order], suffixes[order]
    cuts = np.flatnonzero(np.diff(first)) + 1
    for byte, part in zip(first[np.concatenate([[0], cuts])].tolist(), np.split(suffixes, cuts)):
        parts[byte].append(part)


def _scan(buckets, seeds: list[list[np.ndarray]], after: list[np.ndarray], text: np.ndarray, larger: bool) -> list[np.ndarray]:
    """Fill the buckets with the larger (or smaller) suffixes that those already placed induce."""
    placed = [np.empty(0, np.int64)] * len(seeds)
    for byte in buckets:
        layers, layer = [], np.concatenate(seeds[byte]) if seeds[byte] else placed[byte]
        while len(layer):  # a layer precedes the suffixes it induces in its own bucket
            layers.append(layer)
            before = layer[layer > 0] - 1
            same = text[before] == byte
            layer = before[same]
        if layers:
            placed[byte] = np.concatenate(layers)
        for source in (placed[byte], after[byte]):
            before = source[source > 0] - 1
            _deal(seeds, before[text[before] > byte if larger else text[before] < byte], text)
    return placed


def _induce(text: np.ndarray, leftmost: np.ndarray, size: int) -> np.ndarray:
    """Order all suffixes, given the leftmost smaller ones in order."""
    start: list[list[np.ndarray]] = [[] for _ in range(size)]
    _deal(start, leftmost, text)
    none = np.empty(0, np.int64)
    ends = [np.concatenate(x) if x else none for x in start]
    larger = _scan(range(size), [[] for _ in range(size)], ends, text, True)
    smaller = _scan(reversed(range(size)), [[] for _ in range(size)], [x[::-1] for x in larger], text, False)
    smaller[0] = np.array([len(text) - 1])  # the end mark
    return np.concatenate([x for a, b in zip(larger, smaller) for x in (a, b[::-1])])


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``data`` (bytes) by the order of the suffixes there, exact in their first ``depth`` bytes at least."""
    if not len(data):
        return np.empty(0, np.int64)
    text = np.concatenate([data.astype(np.int16) + 1, [0]]).astype(np.int16)
    n = len(text)
    # A suffix is smaller than the next one if the next byte that differs is larger.
    differs = np.flatnonzero(text[1:] != text[:-1])
    smaller = np.concatenate([(text[differs + 1] > text[differs])[np.searchsorted(differs, np.arange(n - 1))], [True]])
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        leftmost = leftmost[_order_parts(text, leftmost, depth)]
    return _induce(text, leftmost, 257)[1:]


def _order_parts(text: np.ndarray, leftmost: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes at ``leftmost``: sort and name the parts between them, then ever longer runs of names.

    Parts reach to the next leftmost smaller suffix. Where one ends and another goes on, the one that ends is the larger.
    """
    padded = np.concatenate([text, np.zeros(8, np.int16)]).astype(np.uint64)
    ends = np.concatenate([leftmost[1:], leftmost[-1:]]) + 1
    rank, at, length = np.zeros(len(leftmost), np.int64), leftmost.copy(), 0
    longest = int((ends - leftmost).max())
    while length < min(longest, depth + 1):  # seven signs at a time
        sign = sum(np.where(at + k < ends, padded[np.minimum(at + k, len(text))], np.uint64(511)) << np.uint64(9 * (6 - k))
                   for k in range(7))
        order = np.lexsort((sign, rank))
        new = np.concatenate([[False], (np.diff(rank[order]) != 0) | (np.diff(sign[order]) != 0)])
        rank[order] = np.cumsum(new)
        at, length = at + 7, length + 7
    runs = 1
    while runs <= depth and int(rank.max()) + 1 < len(rank):
        following = np.concatenate([rank[runs:] + 1, np.zeros(min(runs, len(rank)), np.int64)])[:len(rank)]
        key = rank * (len(rank) + 1) + following
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.concatenate([[False], np.diff(key[order]) != 0]))
        runs *= 2
    return np.argsort(rank, kind="stable")


def equal_prefixes(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Per position, whether its first ``length`` (8 or more) bytes equal those of the suffix before it in the order."""
    before = np.empty(len(data), np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = -1
    padded = np.concatenate([data, np.zeros(length + 8, np.uint8)]).astype(np.uint64)
    eight = sum(padded[k:k + len(data) + length] << np.uint64(8 * k) for k in range(8))
    here = np.flatnonzero((before >= 0) & (np.maximum(np.arange(len(data)), before) + length <= len(data)))
    for k in [*range(0, length - 8, 8), length - 8]:
        here = here[eight[here + k] == eight[before[here] + k]]
    equal = np.zeros(len(data), bool)
    equal[here] = True
    return equal
