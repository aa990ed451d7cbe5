"""Byte-pair merging with a heap of pairs over a linked list of symbols."""

from __future__ import annotations

from collections.abc import Callable
from heapq import heapify, heappop, heappush


def heap_merge(piece: bytes, rank: Callable[[bytes, bytes], int | None]) -> tuple[int, list[int]]:
    """Pop the adjacent pair of lowest rank, leftmost first, and join it, until no pair has a rank.

    Returns the number of merges, and for each byte position the end of the
    symbol that begins there (0 where a symbol was joined to its left one).
    """
    n = len(piece)
    ends, after, before = list(range(1, n + 1)), list(range(1, n + 1)), list(range(-1, n - 1))
    symbols = [piece[i : i + 1] for i in range(n)]
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(symbols[i], symbols[i + 1])) is not None]
    heapify(heap)
    merges = 0
    while heap:
        _, i, end = heappop(heap)
        j = after[i]
        if not ends[i] or j >= n or ends[j] != end:
            continue  # one of the two symbols has changed since
        symbols[i] += symbols[j]
        ends[i], ends[j] = end, 0
        merges += 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (r := rank(symbols[i], symbols[k])) is not None:
                heappush(heap, (r, i, ends[k]))
        if (h := before[i]) >= 0 and (r := rank(symbols[h], symbols[i])) is not None:
            heappush(heap, (r, h, end))
    return merges, ends
