"""Words of texts as arrays of 64-bit hashes, computed for a whole batch of texts at once.

A word is a run of bytes other than space and the control characters tab to carriage return.
Hashes are sums of per-byte random values times powers of an odd number, then mixed, so they are
the same in every process and need no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORD = r"[^\x20\x09-\x0D]+"
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

_IS_WORD = np.ones(256, bool)
_IS_WORD[[32, *range(9, 14)]] = False
_BYTE = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SEGMENT = 1 << 20
_BATCH = 4 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit affects every output bit."""
    x = x.astype(np.uint64)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def _segment(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of a byte array."""
    at = np.flatnonzero(_IS_WORD[data])
    if not len(at):
        return at, np.zeros(0, np.uint64)
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    length = np.diff(first, append=len(at))
    power = np.cumprod(np.full(length.max(), _BASE))
    inside = np.arange(len(at)) - np.repeat(first, length)
    return at[first], mix(np.add.reduceat(_BYTE[data[at]] * power[inside], first))


def hash_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(byte position, hash) of each word of a text, in order, in bounded pieces."""
    data, starts, hashes, at = np.frombuffer(text, np.uint8), [], [], 0
    while at < len(data):
        end = at + _SEGMENT
        while end < len(data) and _IS_WORD[data[end]]:
            end += 1
        s, h = _segment(data[at:end])
        starts.append(s + at)
        hashes.append(h)
        at = end
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def word_batches(texts: list[bytes | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, word counts, word hashes) for runs of texts of a few MB together."""
    i = 0
    while i < len(texts):
        j, size = i, 0
        while j < len(texts) and (j == i or size + len(texts[j] or b"") <= _BATCH):
            size += len(texts[j] or b"") + 1
            j += 1
        group = [t or b"" for t in texts[i:j]]
        begins = np.cumsum([0] + [len(t) + 1 for t in group])
        starts, hashes = hash_words(b"\n".join(group))
        yield i, np.diff(np.searchsorted(starts, begins)), hashes
        i = j


def shingle_sets(counts: np.ndarray, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, shingle hash), distinct and in ascending order, for each run of ``width`` words.

    A text of fewer words has its whole word sequence as its only shingle; one without words none.
    """
    ends = np.cumsum(counts)
    owner = np.repeat(np.arange(len(counts)), counts)
    n = len(hashes)
    left = np.repeat(ends, counts) - np.arange(n)
    value, more = np.zeros(n, np.uint64), np.ones(n, bool)
    for k in range(width):
        here = left > k
        value[here] = (value[here] + hashes[np.flatnonzero(here) + k]) * _BASE + np.uint64(k + 1)
        more = here
    short = np.repeat(counts < width, counts) & (left == np.repeat(counts, counts))
    keep = np.flatnonzero(more | short)
    value = mix(value[keep])
    order = np.lexsort((value, owner[keep]))
    value, owner = value[order], owner[keep][order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], value[new]
