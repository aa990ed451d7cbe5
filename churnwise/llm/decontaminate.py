"""Benchmark decontamination: find short test items inside long documents.

An item of q shingles is a small part of a long document, so their Jaccard
similarity says nothing.  The items are therefore partitioned by size, and a
document is compared window by window: for the items of up to u shingles it
is cut into windows of 2u shingles, a new one every u.  An item that stands in
the text lies wholly in one window and makes up at least a quarter of it, a
similarity at which one equal value among SIGNATURE MinHash values is all but
certain.  The minima of large windows come from those of small ones, so each
shingle is hashed once per value for all sizes.  Every candidate is then
checked exactly: the share of the item's shingles that the document contains.
Items of fewer than FEW shingles are too small a part of the smallest window;
they are looked up by the shingles themselves, and items with fewer words than a
shingle by runs of as many words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.batches import text_slices
from churnwise.llm.rows import whole_row
from churnwise.llm.shingles import WORDS, _multipliers, shingles, word_hashes

# Values per signature; a miss at the lowest similarity of a true match, a fifth, has odds of 0.8 ** 64.
SIGNATURE = 64
SMALLEST = 16
FEW = SMALLEST // 2
THRESHOLD = 0.8
# Item characters searched for at once: their shingles are sent to every task, about 60 MB at most.
BLOCK_CHARS = 40_000_000
_FILTER_BITS = 20


class ItemIndex:
    """MinHash values of test items by size class, and their exact shingles."""

    def __init__(self, texts: list[str | None]):
        values, counts = shingles(pa.array(texts, pa.string()))
        self.sets = [np.unique(x) for x in np.split(values, np.cumsum(counts)[:-1])] if texts else []
        sizes = np.array([len(s) for s in self.sets], np.int64)
        levels = np.ceil(np.log2(np.maximum(sizes, SMALLEST) / SMALLEST)).astype(np.int64)
        self.classes = []  # (level, item numbers, sorted (value, item) for each signature position, filter)
        words = word_hashes(pa.array(texts, pa.string()))[1]
        self.brief = {n: np.flatnonzero(words == n) for n in range(1, WORDS) if (words == n).any()}
        few = np.flatnonzero((sizes > 0) & (sizes < FEW) & (words >= WORDS))
        single = np.concatenate([np.zeros(0, np.uint64), *(self.sets[i] for i in few)])
        order = np.argsort(single, kind="stable")
        self.few = single[order], np.repeat(few, sizes[few])[order]  # sorted shingles of small items, and whose they are
        for level in np.unique(levels[sizes >= FEW]):
            items = np.flatnonzero((levels == level) & (sizes >= FEW))
            columns = []
            for factor in _multipliers(SIGNATURE):
                low = np.array([_values(self.sets[i], factor).min() for i in items])
                order = np.argsort(low, kind="stable")
                may = np.zeros(1 << _FILTER_BITS, bool)
                may[low >> np.uint32(32 - _FILTER_BITS)] = True
                columns.append((low[order], items[order], may))
            self.classes.append((int(level), columns))

    def candidates(self, values: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Distinct (text, item) pairs in which a window and an item share a MinHash value, or a small item a shingle."""
        single, whose = self.few
        first, last = (np.searchsorted(single, values, side) for side in ("left", "right"))
        n = last - first
        at = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
        found = [np.stack([np.repeat(np.repeat(np.arange(len(counts)), counts), n), whose[at]], 1)]
        levels = {level: columns for level, columns in self.classes}
        for position, factor in enumerate(_multipliers(SIGNATURE)):
            low, blocks = _block_minima(_values(values, factor), counts, SMALLEST)
            for level in range(max(levels, default=-1) + 1):
                if level:
                    low, blocks = _block_minima(low, blocks, 2)
                if level in levels and len(low):
                    sorted_low, items, may = levels[level][position]
                    owner = np.repeat(np.arange(len(blocks)), blocks)
                    after = np.append(low[1:], low[-1:])
                    after[np.cumsum(blocks)[blocks > 0] - 1] = np.uint32(0xFFFFFFFF)
                    windows = np.minimum(low, after)
                    some = np.flatnonzero(may[windows >> np.uint32(32 - _FILTER_BITS)])
                    first, last = (np.searchsorted(sorted_low, windows[some], side) for side in ("left", "right"))
                    n = last - first
                    at = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
                    found.append(np.stack([np.repeat(owner[some], n), items[at]], 1))
        return np.unique(np.concatenate(found), axis=0)

    def matches(self, texts: pa.Array, threshold: float) -> Iterator[tuple[int, int, float]]:
        """(text, item, share of the item's shingles in the text) from ``threshold`` on."""
        for n, items in self.brief.items():
            runs, counts = shingles(texts, n)
            wanted = np.concatenate([self.sets[i] for i in items])
            at = np.flatnonzero(np.isin(runs, wanted))
            owner = np.repeat(np.arange(len(counts)), counts)[at]
            for text, run in np.unique(np.stack([owner.astype(np.uint64), runs[at]], 1), axis=0):
                yield from ((int(text), int(item), 1.0) for item in items[wanted == run])
        values, counts = shingles(texts)
        ends = np.cumsum(counts)
        last, own = -1, None
        for text, item in self.candidates(values, counts).tolist():
            if text != last:
                last, own = text, np.unique(values[ends[text] - counts[text] : ends[text]])
            wanted = self.sets[item]
            at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
            share = float((own[at] == wanted).mean())
            if share >= threshold:
                yield text, item, share


def _values(values: np.ndarray, factor: np.uint64) -> np.ndarray:
    """One hash function of the family: the upper half of a product with an odd number."""
    return ((values * factor) >> np.uint64(32)).astype(np.uint32)


def _block_minima(values: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest value of each ``size`` consecutive ones within a text, and how many blocks each text has."""
    blocks = -(-counts // size)
    firsts = np.repeat(np.cumsum(counts) - counts - (np.cumsum(blocks) - blocks) * size, blocks)
    starts = firsts + np.arange(blocks.sum()) * size
    return (np.minimum.reduceat(values, starts) if len(starts) else values[:0]), blocks


def find_items(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs of a document and a test item whose shingles it contains: doc_id, item_id, containment.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Texts that are null or have no words match nothing; an
    item of under five words is found where these words stand in a row.  Repeated documents and
    repeated items give a row each.  Items are searched for in blocks of bounded size, so their number is not limited.
    """
    named = items.select(F.col("item_id").cast("bigint"), "text")
    blocks = 1 + (named.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    wanted = docs.select(F.col("doc_id").cast("bigint"), "text")
    return reduce(DataFrame.unionAll, (_search(wanted, named.filter(block == i), threshold) for i in range(blocks)))


def _search(docs: DataFrame, items: DataFrame, threshold: float) -> DataFrame:
    rows = items.collect()  # one block, of bounded size
    shared = docs.sparkSession.sparkContext.broadcast(([r.item_id for r in rows], [r.text for r in rows]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = shared.value
        index = ItemIndex(texts)
        for batch in text_slices(batches, "text", 2 << 20):
            found = list(index.matches(batch.column("text"), threshold))
            doc, item, share = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(doc, pa.int64())),
                    pa.array([ids[i] for i in item], pa.int64()),
                    pa.array(share, pa.float64()),
                ],
                names=["doc_id", "item_id", "containment"],
            )

    return docs.mapInArrow(run, "doc_id bigint, item_id bigint, containment double")


def remove_contaminated(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that contain no test item, with all their columns.

    A document is known by its text here, so a null or repeated doc_id never removes another text.  Null and empty texts
    stay, and so do all rows of a clean text.
    """
    found = find_items(docs.select(F.xxhash64("text").alias("doc_id"), "text"), items, threshold)
    leaks = found.select(F.col("doc_id").alias("key")).distinct()
    return docs.select(F.xxhash64("text").alias("key"), whole_row(docs)).join(leaks, "key", "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document and benchmark item it contains, over the whole tables."""
    return find_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
