"""Hashes of word shingles for many texts at once.

Words are runs of characters other than blanks and control spaces, in lower
case.  Each word's hash comes from running sums of a polynomial over the
bytes of the whole buffer, so no text is split into Python strings.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS = 5
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over all 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _multipliers(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)


def _powers(base: int, n: int, known: dict = {}) -> np.ndarray:
    """base ** 0, base ** 1, ... below 2 ** 64; kept for the next call."""
    if len(known.get(base, ())) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        known[base] = np.multiply.accumulate(steps)
    return known[base][:n]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of every text in order, and how many words each text has (none for a null)."""
    lower = pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.large_string())
    n = len(lower)
    _, offsets, data = lower.buffers()
    offsets = np.frombuffer(offsets, np.int64)[lower.offset : lower.offset + n + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(n, np.int64)
    space = _IS_SPACE[data]
    new_text = np.zeros(len(data) + 1, bool)
    new_text[offsets] = True
    starts = np.flatnonzero(~space & (np.append(True, space[:-1]) | new_text[:-1]))
    ends = np.flatnonzero(~space & (np.append(space[1:], True) | new_text[1:])) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts])
    return hashes, np.diff(np.searchsorted(starts, offsets))


def shingles(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """One hash per run of ``words`` words of every text in order, and how many runs each text has.

    A text with fewer words has one shingle of all of them; a text without words has none.
    """
    hashes, counts = word_hashes(texts)
    factors = _multipliers(words)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    runs = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        runs += padded[k : k + len(hashes)] * factors[k]
    ends = np.cumsum(counts)
    made = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    for i in np.flatnonzero((counts > 0) & (counts < words)):
        own = hashes[ends[i] - counts[i] : ends[i]]
        runs[ends[i] - counts[i]] = (own * factors[: len(own)]).sum(dtype=np.uint64)
    keep = np.repeat(ends - counts + made, counts) > np.arange(len(hashes))
    return mix(runs[keep]), made
