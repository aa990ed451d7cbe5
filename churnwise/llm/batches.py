"""Small helpers for Arrow batches inside tasks: bounded slices, gathers and caches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this many UTF-8 bytes, so the arrays
# of a task stay small however many rows an Arrow batch has.
SLICE_BYTES = 8 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece has about ``slice_bytes`` of text (one row at least)."""
    for batch in batches:
        ends = np.cumsum(string_lengths(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + slice_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def string_lengths(texts: pa.Array) -> np.ndarray:
    """UTF-8 bytes of each text; a null has none."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def gather_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``values[s:s + n]`` for each run (s, n), without a Python loop."""
    total = int(lengths.sum())
    if not total:
        return values[:0]
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


class TwoGenerationCache:
    """Remembers what was made for a key; holds about twice ``limit`` entries and forgets the older half."""

    def __init__(self, limit: int = 400_000):
        self.limit, self.young, self.old = limit, {}, {}

    def get_all(self, keys: list, make: Callable[[list], Iterable]) -> list:
        """The value of every key; ``make`` gets the distinct unknown keys at once and returns their values."""
        found = list(map(self.young.get, keys))
        unknown = [i for i, value in enumerate(found) if value is None]
        for i in unknown:
            found[i] = self.old.get(keys[i])
        if new := [i for i in unknown if found[i] is None]:
            for i, value in zip(new, make([keys[i] for i in new])):
                found[i] = value
        if len(self.young) + len(unknown) > self.limit:
            self.old, self.young = self.young, {}
        self.young.update((keys[i], found[i]) for i in unknown)
        return found
