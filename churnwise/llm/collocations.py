"""Phrases whose words stand together more often than their parts suggest.

All counts of phrases are read from suffix trees that are cut off at a depth of
four words.  The suffixes of all texts are put in order, and ranges of that
order that fit the memory of a task are built and counted on their own.  A very
frequent opening gets several ranges, a rare one shares its range with others.
Where a branch is cut by the end of a range, both sides report their part of its
leaves, and the parts are added up.

Words are 64-bit hashes of language and word until the end.  A phrase is no more
frequent than its rarest word, so suffixes end before a word that is too rare;
tasks look these words up in a bit table of fixed size, which may let a rare word
pass but never stops a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.batches import gather_runs, text_slices
from churnwise.llm.shingles import mix
from churnwise.session import new_work_dir

DEPTH = 4
MIN_COUNT = 30
TOP = 2000
# Suffixes that one task puts in order at once, and sampled suffixes that place the end of each such range.
RANGE_WORDS, SAMPLES = 1 << 20, 32
# Texts are cut into words in slices of about this many bytes.
SLICE_BYTES = 3 << 20
# Bits of the table of frequent words: 8 MB, whatever the vocabulary.
TABLE_BITS = 1 << 26
# Bytes of a word that are hashed eight at a time; longer words, which are few, one by one.
LONG_WORD = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_WORD, _BLANK, _BREAK = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _BLANK
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass
class Words:
    """The words of some texts in order."""

    data: np.ndarray  # all texts in lower case
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray  # index of each word's text
    piece: np.ndarray  # changes wherever a phrase must end
    symbol: np.ndarray  # hash of language and word, never 0


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes."""
    padded = np.append(data, np.zeros(8, np.uint8))
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    length = ends - starts
    out = mix(length.astype(np.uint64) + np.uint64(1))
    for skip in range(0, LONG_WORD, 8):
        at = np.flatnonzero(length > skip)
        if not len(at):
            break
        out[at] = mix(mix(out[at]) + (eight[starts[at] + skip] & _LOW_BYTES[np.minimum(length[at] - skip, 8)]))
    for i in np.flatnonzero(length > LONG_WORD):
        out[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]].tobytes())
    return out


def split_words(texts: pa.Array, languages: np.ndarray) -> Words:
    """Cut texts into words; ``languages`` has a 64-bit hash of each text's language."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    data = _LOWER[data]
    kind = _KIND[data]
    new_text = np.zeros(len(data) + 1, bool)
    new_text[offsets] = True
    is_word = kind == _WORD
    starts = np.flatnonzero(is_word & (np.append(True, ~is_word)[:-1] | new_text[:-1]))
    ends = np.flatnonzero(is_word & (np.append(~is_word, True)[1:] | new_text[1:])) + 1
    text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    piece = np.cumsum((kind == _BREAK) | new_text[:-1])[starts]
    symbol = mix(_hashes(data, starts, ends) + mix(languages.astype(np.uint64))[text])
    return Words(data, starts, ends, text, piece, np.maximum(symbol, np.uint64(1)))


def _rows(docs: DataFrame) -> DataFrame:
    language = F.coalesce("lang", F.lit("und"))
    return docs.select(language.alias("lang"), F.xxhash64(language).alias("language"), F.coalesce("text", F.lit("")).alias("text"))


def _language_hashes(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("language").to_numpy().view(np.uint64)


def word_counts(rows: DataFrame) -> DataFrame:
    """Every word of every language: symbol, lang, word, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            words = split_words(batch.column("text"), _language_hashes(batch))
            symbols, at, counts = np.unique(words.symbol, return_index=True, return_counts=True)
            sizes = words.ends[at] - words.starts[at]
            bounds = np.append(0, np.cumsum(sizes)).astype(np.int32)
            letters = gather_runs(words.data, words.starts[at], sizes)
            spelled = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
            languages = batch.column("lang").take(pa.array(words.text[at]))
            yield pa.RecordBatch.from_arrays([pa.array(symbols.view(np.int64)), languages, spelled, pa.array(counts)], ["symbol", "lang", "word", "n"])

    counted = rows.mapInArrow(run, "symbol bigint, lang string, word string, n bigint")
    return counted.groupBy("symbol", "lang", "word").agg(F.sum("n").alias("n"))


def _bit_table(symbols: DataFrame) -> np.ndarray:
    """A table of TABLE_BITS bits, in bytes, with the bit of every symbol set."""
    bit = F.pmod("symbol", F.lit(TABLE_BITS)) + 1
    parts = symbols.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    table = np.zeros(TABLE_BITS // 8, np.uint8)
    for part, bits in parts.collect():
        table[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def suffixes(words: Words, table: np.ndarray) -> np.ndarray:
    """The next DEPTH symbols from each word on, one column a word, 0 after the end; suffixes of one word are left out."""
    bit = (words.symbol.view(np.int64) % TABLE_BITS).astype(np.int64)
    known = (table[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
    out = np.zeros((DEPTH, len(bit)), np.uint64)
    goes_on = known
    for k in range(DEPTH):
        n = max(0, len(bit) - k)
        goes_on = goes_on[:n] & known[k:] & (words.piece[k:] == words.piece[:n])
        out[k, :n] = np.where(goes_on, words.symbol[k:], 0)
    return out[:, out[1] > 0]


def _in_order(rows: np.ndarray) -> np.ndarray:
    """Columns of symbols, and of counts where there are any below them, in the order of the symbols."""
    return rows[:, np.lexsort(rows[DEPTH - 1 :: -1])]


def _heads(rows: np.ndarray, depth: int) -> np.ndarray:
    """Where the first ``depth`` symbols of sorted columns change."""
    new = np.zeros(rows.shape[1], bool)
    new[:1] = True
    for k in range(depth):
        new[1:] |= rows[k, 1:] != rows[k, :-1]
    return np.flatnonzero(new)


def _place(rows: np.ndarray, limit: np.ndarray) -> int:
    """How many sorted columns come before ``limit``."""
    low, high = 0, rows.shape[1]
    for k in range(DEPTH):
        low, high = (low + int(np.searchsorted(rows[k, low:high], limit[k], side)) for side in ("left", "right"))
    return low


def _limits(rows: DataFrame, table, n_words: int, range_words: int) -> np.ndarray:
    """Suffixes, one a column, that cut all suffixes into ranges of about ``range_words``.

    They come from a random sample, which decides only where a suffix is counted.
    """
    n_ranges = -(-n_words // range_words)
    if n_ranges < 2:
        return np.zeros((DEPTH, 0), np.uint64)
    wanted = n_ranges * SAMPLES
    # A tenth of the sample's words each from ten times as many texts, so no text weighs much.
    share = min(1.0, 10 * wanted / n_words)
    kept = min(1.0, wanted / (share * n_words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(0)
        for batch in text_slices(batches, "text", SLICE_BYTES):
            found = suffixes(split_words(batch.column("text"), _language_hashes(batch)), table.value)
            found = found[:, random.random(found.shape[1]) < kept]
            yield pa.RecordBatch.from_arrays([pa.array([found.T.tobytes()], pa.binary())], ["found"])

    found = b"".join(row.found for row in rows.sample(share, seed=0).mapInArrow(run, "found binary").collect())
    ordered = _in_order(np.frombuffer(found, np.uint64).reshape(-1, DEPTH).T)
    return ordered[:, np.arange(1, n_ranges) * ordered.shape[1] // n_ranges] if ordered.shape[1] else ordered


def phrase_counts(rows: DataFrame, words: DataFrame, min_count: int = MIN_COUNT, range_words: int = RANGE_WORDS) -> DataFrame:
    """Every phrase of 2 to DEPTH words with ``min_count`` occurrences or more: phrase (its symbols), n."""
    context = rows.sparkSession.sparkContext
    frequent = words.filter(F.col("n") >= min_count)
    table = context.broadcast(_bit_table(frequent))
    limits = context.broadcast(_limits(rows, table, frequent.agg(F.sum("n")).first()[0] or 0, range_words))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            found = _in_order(suffixes(split_words(batch.column("text"), _language_hashes(batch)), table.value))
            heads = _heads(found, DEPTH)
            counted = np.vstack([found[:, heads], np.diff(np.append(heads, found.shape[1])).astype(np.uint64)])
            bounds = [0, *(_place(counted, limit) for limit in limits.value.T), counted.shape[1]]
            parts = [(k, counted[:, i:j].tobytes()) for k, (i, j) in enumerate(zip(bounds, bounds[1:])) if i < j]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in parts], pa.int32()), pa.array([p for _, p in parts], pa.binary())], ["range", "suffixes"])

    def tree(part: pa.Table) -> pa.Table:
        found = _in_order(np.hstack([np.frombuffer(x.as_buffer(), np.uint64).reshape(DEPTH + 1, -1) for x in part.column("suffixes")]))
        phrases, counts = [], []
        for depth in range(2, DEPTH + 1):
            heads = _heads(found, depth)
            leaves = np.add.reduceat(found[DEPTH], heads)
            # The first and the last branch may go on in the next range.
            keep = leaves >= min_count
            keep[[0, -1]] = True
            keep &= found[depth - 1, heads] > 0
            phrases += found[:depth, heads[keep]].T.view(np.int64).tolist()
            counts.append(leaves[keep].astype(np.int64))
        return pa.table({"phrase": pa.array(phrases, pa.list_(pa.int64())), "n": pa.array(np.concatenate(counts))})

    dealt = rows.mapInArrow(cut, "range int, suffixes binary")
    counted = dealt.groupBy("range").applyInArrow(tree, "phrase array<bigint>, n bigint")
    return counted.groupBy("phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, range_words: int = RANGE_WORDS) -> DataFrame:
    """The strongest phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are in lower case (A-Z), phrases end at ``.,;:!?`` and line breaks, words at blanks.  A phrase of 2 to 4 words
    with ``a`` occurrences, ``min_count`` at least, scores floor(2000000 * a / (l + r)) at its weakest cut into parts with
    ``l`` and ``r`` occurrences; of equal cuts the first counts.  A phrase is left out if a longer one that holds it has
    80 % or more of its occurrences.  ``n`` counts all words of the language.  Ranks go by score, then ``a``, then the
    phrase's bytes.  A null language is ``und``, a null text has no words, repeated rows count again, and other columns are
    not read.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "collocations")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    rows = _rows(docs)
    words = written(word_counts(rows), "words")
    phrases = written(phrase_counts(rows, words, min_count, range_words), "phrases")

    frequent = words.filter(F.col("n") >= min_count)
    parts = phrases.filter(F.size("phrase") < DEPTH).unionAll(frequent.select(F.array("symbol"), "n"))
    cuts = phrases.select("phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.expr("slice(phrase, 1, k)"), "rest": F.expr("slice(phrase, k + 1, size(phrase) - k)")})
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.select(F.col("phrase").alias(part), F.col("n").alias(count)), part)
    score = F.expr("(cast(a as decimal(19, 0)) * 2000000) div (l + r)")
    weakest = cuts.groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    shorter = F.expr("flatten(transform(sequence(2, size(phrase) - 1), m -> transform(sequence(1, size(phrase) - m + 1), i -> slice(phrase, i, m))))")
    inside = phrases.filter(F.size("phrase") > 2).select(F.explode(shorter).alias("phrase"), "n").groupBy("phrase").agg(F.max("n").alias("longer"))
    kept = weakest.join(inside, "phrase", "left").filter("longer is null or 100 * longer < 80 * a")

    spelled = kept.select("phrase", F.posexplode("phrase").alias("at", "symbol")).join(frequent.select("symbol", "lang", "word"), "symbol")
    spelled = spelled.groupBy("phrase").agg(F.min("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
    named = kept.join(spelled, "phrase").select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of every language of the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
