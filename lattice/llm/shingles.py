"""Hashed word shingles of texts in numpy, for use inside tasks.

Words are runs of anything but ASCII white space, with A-Z in lower case. A
word's hash is a polynomial over its UTF-8 bytes, read off running sums, so the
cost is a few passes over the bytes whatever the words look like. Very long
texts are taken in blocks that end between words.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

BLOCK = 1 << 20
#: Bytes of texts that are hashed together, few enough for the processor's cache.
TOGETHER = 1 << 16
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = x + _U((seed * 0xD1B54A32D192ED03 + 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base % 2**64, dtype=_U)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_is_space = np.zeros(256, dtype=bool)
_is_space[[0x20, *range(0x09, 0x0E)]] = True
_value = mix(np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=_U), 11)
_tables: dict[str, np.ndarray] = {}


def _tables_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables.get("up", ())) < n:
        size = max(n, 1 << 16)
        _tables["up"] = _powers(_BASE, size)
        _tables["down"] = _powers(pow(_BASE, -1, 2**64), size)
    return _tables["up"], _tables["down"]


def _block_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and its hash."""
    space = _is_space[data]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).astype(np.int8)))
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return starts, np.empty(0, dtype=_U)
    up, down = _tables_for(len(data))
    sums = np.concatenate((np.zeros(1, dtype=_U), np.cumsum(_value[data] * up[: len(data)], dtype=_U)))
    return starts, mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash for each word of ``text``, in order."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    if len(data) <= BLOCK:
        return _block_words(data)[1]
    parts, at = [], 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        if end < len(data):
            gap = np.flatnonzero(_is_space[data[end:]])[:1]
            end = end + int(gap[0]) if len(gap) else len(data)
        parts.append(_block_words(data[at:end])[1])
        at = end
    return np.concatenate(parts)


def _windows(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for each ``n`` words in a row."""
    total = np.full(len(words) - n + 1, n, dtype=_U)
    for j, weight in enumerate(_powers(0xC2B2AE3D27D4EB4F, n + 1)[1:]):
        total += words[j : len(words) - n + 1 + j] * weight
    return mix(total)


def _distinct(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    new = np.ones(len(hashes), dtype=bool)
    np.not_equal(hashes[1:], hashes[:-1], out=new[1:])
    return hashes[new]


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """The distinct shingles of ``width`` words, ascending; a shorter text is one shingle."""
    words = word_hashes(text)
    return _distinct(_windows(words, min(width, len(words)))) if len(words) else words


def _together(texts: list[bytes], width: int) -> list[np.ndarray]:
    starts, words = _block_words(np.frombuffer(b" ".join(texts), dtype=np.uint8))
    ends = np.cumsum([len(t) + 1 for t in texts])
    last = np.searchsorted(starts, ends).tolist()
    windows = _windows(words, width) if len(words) >= width else words
    sets = []
    for a, b in zip([0, *last], last):
        if b - a >= width:
            sets.append(_distinct(windows[a : b - width + 1]))
        else:
            sets.append(_windows(words[a:b], b - a) if b > a else words[:0])
    return sets


def shingle_sets(texts: Iterable[str | None], width: int = 5) -> list[np.ndarray]:
    """``shingle_set`` of every text. Texts are hashed many at a time, as most of them are short."""
    sets, some, size = [], [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if some and size + len(data) >= TOGETHER:
            sets += _together(some, width)
            some, size = [], 0
        if len(data) >= TOGETHER:
            sets.append(shingle_set(text, width))
        else:
            some.append(data)
            size += len(data) + 1
    return sets + (_together(some, width) if some else [])
