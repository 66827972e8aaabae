"""Words and word-sequence hashes of many texts at once, as numpy arrays.

A word is a run of bytes other than ASCII white space. All hashes depend on
the word sequence alone, so equal passages hash alike in every text, task and
run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

CHUNK_BYTES = 1 << 20
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``base`` and of its inverse, modulo 2**64."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = 1 << max(n - 1, 1).bit_length()
        both = [np.full(size, b, dtype=np.uint64) for b in (base, pow(base, -1, 1 << 64))]
        for p in both:
            p[0] = 1
            np.multiply.accumulate(p, out=p)
        _powers[base] = (both[0], both[1])
    return _powers[base][0][:n], _powers[base][1][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, first: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """A hash of ``values[first:end]`` for each pair of bounds, whatever its position."""
    up, down = powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mixed((sums[end] - sums[first]) * down[first])


def chunks(texts: Iterable[bytes | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts in lists of about ``CHUNK_BYTES``, each with its first text's position."""
    first, size, part = 0, 0, []
    for i, text in enumerate(texts):
        part.append(text or b"")
        size += len(part[-1])
        if size >= CHUNK_BYTES:
            yield first, part
            first, size, part = i + 1, 0, []
    if part:
        yield first, part


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every word of ``texts`` in order: its text's position in the list, and its hash."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    gap = np.ones(len(data) + 1, dtype=np.int8)
    gap[1:] = _SPACE[data]
    turns = np.flatnonzero(np.diff(gap))
    first, end = turns[::2], turns[1::2]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return np.searchsorted(text_ends, first, side="right"), range_hashes(data.astype(np.uint64) + np.uint64(1), first, end, _BYTE_BASE)


def sequence_hashes(words: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the word sequence ``words[first:end]`` for each pair of bounds."""
    return range_hashes(words, first, end, _WORD_BASE)
