"""Hashed word shingles of whole batches of texts, in numpy.

A shingle is a run of consecutive words, written as a 64-bit hash. Two different shingles share a hash about once in
10^19 pairs, so equal hashes count as equal shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CHUNK_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
FACTORS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3,
                    0x1D8E4E27C47D124F, 0xEB44ACCAB455D165, 0x9C6E6877736C46E3], np.uint64)

# Words are what stands between the white space U+0009 to U+000D and U+0020; A-Z count as a-z.
SPACED_WORDS = np.array([b not in b" \t\n\v\f\r" for b in range(256)])
# Words are ASCII letters and digits and everything beyond ASCII; other signs separate them.
PLAIN_WORDS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
LETTER_HASHES = BYTE_HASHES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]  # A-Z count as a-z


class Powers:
    """Powers of the base and of its inverse, grown to the longest chunk so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            self.up, self.down = (np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, x, np.uint64)]))
                                  for x in (np.uint64(BASE), np.uint64(pow(BASE, -1, 1 << 64))))
        return self.up[:n], self.down[:n]


def _chunks(texts: list[str | None]) -> Iterator[list[bytes]]:
    part, size = [], 0
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass")
        if part and size + len(raw) > CHUNK_BYTES:
            yield part
            part, size = [], 0
        part.append(raw)
        size += len(raw)
    if part:
        yield part


def shingle_sets(texts: list[str | None], words: int, word_bytes: np.ndarray, powers: Powers) -> Iterator[np.ndarray]:
    """For each text its distinct shingles, as sorted hashes.

    A text with fewer words has one shingle, its whole sequence; a null text and one without words have none.
    """
    for part in _chunks(texts):
        data = np.frombuffer(b"\n".join(part) + b"\n", np.uint8)
        firsts = np.cumsum([0, *(len(x) + 1 for x in part)])
        edges = np.flatnonzero(np.diff(word_bytes[data], prepend=False, append=False))
        start, end = edges[::2], edges[1::2]
        up, down = powers.upto(len(data) + 1)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(LETTER_HASHES[data] * down[:len(data)], dtype=np.uint64)])
        word = mix((sums[end] - sums[start]) * up[start])
        padded = np.concatenate([word, np.zeros(words, np.uint64)])
        runs = mix(sum(padded[k:k + len(word)] * FACTORS[k] for k in range(words))) if len(word) else word
        bounds = np.searchsorted(start, firsts).tolist()
        for a, b in zip(bounds, bounds[1:]):
            if b - a >= words:
                found = np.sort(runs[a:b - words + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            elif b > a:
                yield mix(np.sum(word[a:b] * FACTORS[:b - a], keepdims=True, dtype=np.uint64))
            else:
                yield word[:0]
