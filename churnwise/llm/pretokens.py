"""Vectorised pre-tokenisation of byte-level BPE texts, without regular expressions.

The split rule is the one that byte-level vocabularies were trained with::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Every character gets a small class number from its code point and its next
one or two characters.  A finite automaton over those classes tells where a
piece begins.  The automaton's transitions are functions from state to state;
composing two of them gives a third, and the composition is associative, so
the state before every character of a large buffer comes from a prefix scan:
blocks are scanned side by side, then the blocks' own functions.  The
functions that can occur are few and are numbered once, which makes a
composition one table lookup.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Unicode White_Space.
_SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Character classes: end of a text; letter; number; other sign; blank before a
# non-space; other space before a non-space; space before a space or the end;
# apostrophe that may open a contraction of two or three characters.
END, LETTER, NUMBER, SIGN, BLANK, LAST_SPACE, SPACE, SHORT, LONG = range(9)
# States: between pieces; in letters, numbers, signs; after a joining blank;
# in spaces; one or two characters of a contraction still to come.
FREE, IN_LETTERS, IN_NUMBERS, IN_SIGNS, AFTER_BLANK, IN_SPACES, ONE_MORE, TWO_MORE = range(8)
_BLOCK = 256


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The next state, and whether a piece begins at this character."""
    if state == TWO_MORE:
        return ONE_MORE, False
    if state == ONE_MORE:
        return FREE, False
    if kind in (SHORT, LONG) and state not in (IN_SIGNS, AFTER_BLANK):
        return (ONE_MORE if kind == SHORT else TWO_MORE), True
    stays = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, SIGN: IN_SIGNS, SHORT: IN_SIGNS, LONG: IN_SIGNS}
    if kind in stays:
        return stays[kind], state not in (stays[kind], AFTER_BLANK)
    if kind == SPACE:
        return IN_SPACES, state != IN_SPACES
    return (AFTER_BLANK if kind == BLANK else FREE), True


@lru_cache(maxsize=1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(composition table, states by function, function of each class, piece begins by state and class)."""
    steps = [tuple(_step(s, k)[0] for s in range(8)) for k in range(9)]
    known = {tuple(range(8)): 0}
    order = list(known)
    for f in order:  # grows while it is read: all compositions of the nine steps
        for g in steps:
            if (h := tuple(g[s] for s in f)) not in known:
                known[h] = len(order)
                order.append(h)
    maps = np.array(order, dtype=np.uint8)
    compose = np.array([[known[tuple(maps[g][maps[f]])] for g in range(len(order))] for f in range(len(order))], np.uint16)
    begins = np.array([[_step(s, k)[1] for k in range(9)] for s in range(8)])
    return compose, maps, np.array([known[f] for f in steps], np.uint16), begins


@lru_cache(maxsize=1)
def _code_point_classes() -> np.ndarray:
    """LETTER, NUMBER, SPACE or SIGN for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x110000)), np.uint8, 0x110000)
    table[_SPACES] = SPACE
    return table


def _scan(functions: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """For each position, the composition of all functions before it."""
    n, m = len(functions), len(compose)
    flat = compose.ravel()
    if n <= _BLOCK:
        out, acc = np.zeros(n, np.uint16), 0
        for i, f in enumerate(functions.tolist()):
            out[i] = acc
            acc = int(flat[acc * m + f])
        return out
    rows = -(-n // _BLOCK)
    padded = np.zeros(rows * _BLOCK, np.uint16)
    padded[:n] = functions
    columns = np.ascontiguousarray(padded.reshape(rows, _BLOCK).T)
    before = np.empty_like(columns)
    acc = np.zeros(rows, np.uint16)
    for j in range(_BLOCK):  # all blocks advance together
        before[j] = acc
        acc = flat.take(acc * np.int64(m) + columns[j])
    start = _scan(acc, compose) * np.int64(m)
    for j in range(_BLOCK):
        columns[j] = flat.take(start + before[j])
    return columns.T.reshape(-1)[:n]


def classify(points: np.ndarray, is_end: np.ndarray) -> np.ndarray:
    """Character classes of a code-point array; ``is_end`` marks the separators between texts."""
    kinds = _code_point_classes()[points]
    kinds[is_end] = END
    spaces = np.flatnonzero(kinds == SPACE)
    after = kinds[np.minimum(spaces + 1, len(kinds) - 1)]
    last = spaces[(after != SPACE) & (after != END)]
    kinds[last] = np.where(points[last] == 0x20, BLANK, LAST_SPACE)
    quotes = np.flatnonzero((points == 0x27) & ~is_end)
    if len(quotes):
        padded = np.concatenate([points[1:], np.zeros(2, points.dtype)])
        one, two = padded[quotes], padded[np.minimum(quotes + 1, len(padded) - 1)]
        kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pairs = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
        kinds[quotes[np.logical_or.reduce(pairs)]] = LONG
    return kinds


def pieces(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """All pieces of the texts in order (binary slices of one buffer), and how many each text has.

    An empty text has no piece.  The pieces of a text joined together are the text.
    """
    if not texts:
        return pa.array([], pa.binary()), np.zeros(0, np.int64)
    joined = "\0".join(texts) + "\0"
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
    is_end = np.zeros(len(points), bool)
    is_end[ends] = True
    compose, maps, steps, begins = _automaton()
    kinds = classify(points, is_end)
    states = maps[_scan(steps[kinds], compose), FREE]
    starts = np.flatnonzero(begins.ravel()[states.astype(np.int32) * 9 + kinds])
    data = joined.encode()
    offsets = starts
    if len(data) > len(points):
        wide = np.flatnonzero(points >= 0x80)
        extra = np.cumsum(1 + (points[wide] >= 0x800).astype(np.int32) + (points[wide] >= 0x10000))
        offsets = starts + np.append(0, extra)[np.searchsorted(wide, starts)]
    bounds = np.append(offsets, len(data)).astype(np.int32)
    found = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    keep = ~is_end[starts]
    counts = np.diff(np.searchsorted(starts, ends), prepend=-1) - 1
    return found.filter(pa.array(keep)), counts
