"""Language-model scores by a small causal self-attention model over subword ids.

The probability of a word is that of its first subword, given the words before
it, times that of the word among those with the same first subword.  One layer
of masked self-attention in numpy predicts the first subword out of the whole
vocabulary; a word before enters as its first and last subword.  The words with
one first subword are counted over all training documents by Spark.  A text is
scored in windows that overlap by CONTEXT words, and each word is scored once.

A subword is predicted as a path of left and right turns through a binary tree
in which frequent subwords have short paths, so a prediction takes some seven
products instead of one for each of 50,000 subwords, and all probabilities
still add up to 1.  Before the fit every turn has the probability that the
counts give it; the fit adds what the context tells.

Texts are split once and written in slices of about SLICE_BYTES: the distinct
words of the slice, and for each token the number of its word.  What Spark
counts is the distinct words of slices, so a frequent word is one row a slice,
however often it occurs.  Texts are scored where they lie: tasks know the counts
of frequent words, and only the other words are joined with theirs.

Weights are fitted by data-parallel rounds: every task starts from the same
weights, takes its share of the windows of all its training documents, and the
results are averaged by Spark.  These windows don't overlap, and each is used in
one round, so every token is learnt from once.  So the fit
grows with the corpus, and what reaches the driver is one set of weights, whose
size depends on the vocabulary only.
"""

from __future__ import annotations

import base64
import heapq
import math
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding

from churnwise.llm.batches import TwoGenerationCache, text_slices
from churnwise.llm.byte_bpe import share_file
from churnwise.session import new_work_dir

WIDTH, WINDOW, CONTEXT = 16, 64, 16
ROUNDS, RATE, BATCH = 2, 0.1, 32
SLICE_BYTES = 4 << 20
# Every task holds the counts of so many words; those of others are joined.
FREQUENT = 1 << 19
# All weights are rows of one matrix: places, the three attention maps, the start of a text, subwords, and turns of the
# tree. Its columns are WIDTH weights, the bias of a turn, and the sum of the row's squared gradients.
QUERY, KEY, VALUE, START = (WINDOW + i * WIDTH for i in range(4))
COLUMNS = WIDTH + 2
_SLICE = "slice bigint, doc_ids array<bigint>, held_out array<boolean>, counts array<bigint>, words array<string>, trained array<bigint>, first array<int>, last array<int>, tokens binary"


class Tree(NamedTuple):
    """Paths to all subwords, one after the other: rows of the turns, their directions (1 or -1), and where each path lies."""

    rows: np.ndarray
    turns: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def initial_model(shares: np.ndarray) -> tuple[Tree, np.ndarray]:
    """The tree with the shortest mean path for subwords of these shares, and weights that predict just the shares."""
    n = len(shares)
    heap, above, weight = [(s, i) for i, s in enumerate(shares.tolist())], np.zeros(2 * n - 1, np.int64), np.zeros(2 * n - 1)
    heapq.heapify(heap)
    turn = np.ones(2 * n - 1, np.float32)
    weight[:n] = shares
    for new in range(n, 2 * n - 1):
        (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
        above[[left, right]], turn[left], weight[new] = new, -1, a + b
        heapq.heappush(heap, (a + b, new))
    paths, at = [], np.arange(n)
    owner = at
    while len(owner := owner[at < 2 * n - 2]):
        at = at[at < 2 * n - 2]
        paths.append((owner, above[at], turn[at]))
        at = above[at]
    owner, nodes, turns = (np.concatenate(x) for x in zip(*paths))
    order, lengths = np.argsort(owner, kind="stable"), np.bincount(owner, minlength=n)
    first_turn = START + 1 + n
    tree = Tree((nodes[order] - n + first_turn).astype(np.int32), turns[order], np.cumsum(lengths) - lengths, lengths)

    w = np.zeros((first_turn + n - 1, COLUMNS), np.float32)
    w[:first_turn, :WIDTH] = np.random.default_rng(0).normal(0, 0.1, (first_turn, WIDTH))
    w[QUERY:START] *= 2
    right = np.flatnonzero(turn[:-1] > 0)
    w[above[right] - n + first_turn, WIDTH] = np.log(weight[right] / (weight[above[right]] - weight[right]))
    w[:, -1] = 1e-3
    return tree, w


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Lower-case words of every text and an end for each, and the number of tokens of each text."""
    # On bytes, lower and split know A-Z and the six ASCII spaces only.
    lists = [(t or b"").lower().split() + [b"\n"] for t in texts.cast(pa.binary()).to_pylist()]
    return pa.array([w for words in lists for w in words], pa.binary()).dictionary_encode(), np.array([len(x) for x in lists], np.int64)


@lru_cache(maxsize=1)
def subword_library(rank_file: bytes) -> tuple[Encoding, TwoGenerationCache]:
    """The tokenizer library over a rank file, and a cache; a word is cut every 32 characters, so long ones take no longer."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in rank_file.splitlines() if line.strip())}
    return Encoding("words", pat_str="(?s).{1,32}", mergeable_ranks=ranks, special_tokens={}), TwoGenerationCache(200_000)


def word_ends(words: list[str], library: Encoding, cache: TwoGenerationCache) -> np.ndarray:
    """(first, last) subword id of each word."""

    def ends(word: str) -> int:
        ids = library.encode_ordinary(" " + word)
        return ids[0] << 32 | ids[-1]

    return np.stack(np.divmod(np.array(cache.get_all(words, lambda new: map(ends, new)), np.int64), 1 << 32), 1)


def write_slices(docs: DataFrame, codec_file: str, path: str) -> DataFrame:
    """Split the texts of docs (doc_id, text, held_out) into words and write them in slices, one a row."""
    shared = share_file(docs.sparkSession, codec_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library, part = subword_library(shared.value), TaskContext.get().partitionId()
        for i, batch in enumerate(text_slices(batches, "text", SLICE_BYTES)):
            coded, counts = split_words(batch.column("text"))
            words, tokens = coded.dictionary.cast(pa.string()).to_pylist(), coded.indices.to_numpy().astype("<i4")
            ends = word_ends(words, *library)
            learnt = ~np.repeat(batch.column("held_out").to_numpy(zero_copy_only=False), counts)
            values = {
                "slice": (part << 32) + i,
                "doc_ids": batch.column("doc_id").to_pylist(),
                "held_out": batch.column("held_out").to_pylist(),
                "counts": counts,
                "words": words,
                "trained": np.bincount(tokens[learnt], minlength=len(words)),
                "first": ends[:, 0],
                "last": ends[:, 1],
                "tokens": pa.compress(tokens, "zstd", asbytes=True),
            }
            yield pa.RecordBatch.from_pylist([values], _ARROW_SLICE)

    docs.mapInArrow(run, _SLICE).write.options(**_ROW_GROUPS).parquet(path)
    return docs.sparkSession.read.parquet(path)


# A reader holds a whole row group of such long rows, so a group ends after a few of them, however large the file is.
_ROW_GROUPS = {"parquet.block.row.count.limit": "3"}

_ARROW_SLICE = pa.schema(
    [("slice", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("counts", pa.list_(pa.int64()))]
    + [("words", pa.list_(pa.string())), ("trained", pa.list_(pa.int64())), ("first", pa.list_(pa.int32())), ("last", pa.list_(pa.int32())), ("tokens", pa.binary())]
)


def attend(w: np.ndarray, before: np.ndarray) -> dict[str, np.ndarray]:
    """What the layer makes of windows of the rows of (first, last) subwords before each place."""
    n = before.shape[1]
    x = w[before[..., 0], :WIDTH] + w[before[..., 1], :WIDTH] + w[:n, :WIDTH]
    q, k, v = (x @ w[i : i + WIDTH, :WIDTH] for i in (QUERY, KEY, VALUE))
    a = _exp((q * _SCALE) @ k.transpose(0, 2, 1))
    a *= _PAST[:n, :n]
    a /= a.sum(2, keepdims=True)
    return {"x": x, "q": q, "k": k, "v": v, "a": a, "y": x + a @ v}


_SCALE = np.float32(WIDTH**-0.5)
_PAST = np.tri(WINDOW, dtype=np.float32)


def _exp(x: np.ndarray) -> np.ndarray:
    """Exponentials in place; beyond 40 either way they stay as they are there, so no sum over- or underflows."""
    return np.exp(np.clip(x, -40, 40, out=x), out=x)


def follow(w: np.ndarray, tree: Tree, y: np.ndarray, ids: np.ndarray) -> dict[str, np.ndarray]:
    """The turns to subwords ``ids`` and their probabilities, from one row of ``y`` for each."""
    lengths = tree.lengths[ids]
    starts = np.cumsum(lengths) - lengths
    at = np.arange(lengths.sum()) + np.repeat(tree.starts[ids] - starts, lengths)
    rows, turns, y = tree.rows[at], tree.turns[at], np.repeat(y, lengths, axis=0)
    weights = w[rows]
    z = np.einsum("ij,ij->i", weights[:, :WIDTH], y) + weights[:, WIDTH]
    return {"starts": starts, "rows": rows, "turns": turns, "y": y, "weights": weights, "p": 1 / (1 + _exp(-z * turns))}


def gradients(w: np.ndarray, tree: Tree, before: np.ndarray, ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows of weights and gradients of the negative log probability of ``ids``; places with an id below 0 don't count.

    A row that is used more than once is listed as often.
    """
    f, real = attend(w, before), np.flatnonzero(ids.ravel() >= 0)
    t = follow(w, tree, f["y"].reshape(-1, WIDTH)[real], ids.ravel()[real])
    error = ((t["p"] - 1) * t["turns"])[:, None]
    dy = np.zeros_like(f["y"])
    dy.reshape(-1, WIDTH)[real] = np.add.reduceat(t["weights"][:, :WIDTH] * error, t["starts"])
    dv = f["a"].transpose(0, 2, 1) @ dy
    ds = dy @ f["v"].transpose(0, 2, 1)
    ds -= (dy * (f["y"] - f["x"])).sum(2, keepdims=True)
    ds *= f["a"]
    dq, dk = ds @ f["k"] * _SCALE, ds.transpose(0, 2, 1) @ f["q"] * _SCALE
    found, dx = [(t["rows"], np.hstack([t["y"] * error, error]))], dy
    for start, d in ((QUERY, dq), (KEY, dk), (VALUE, dv)):
        found.append((np.arange(start, start + WIDTH), f["x"].reshape(-1, WIDTH).T @ d.reshape(-1, WIDTH)))
        dx = dx + d @ w[start : start + WIDTH, :WIDTH].T
    # Places after the last real one of a window have no gradient, as nothing later looks back at them.
    used = dx.reshape(-1, WIDTH)[real]
    return [*found, (np.arange(dx.shape[1]), dx.sum(0))] + [(before[..., i].ravel()[real], used) for i in (0, 1)]


def learn(w: np.ndarray, rows: np.ndarray, g: np.ndarray) -> None:
    """Take a step against the gradients; the more a row has learnt, the smaller its steps."""
    low = rows.min()
    # Numpy sorts numbers of 16 bits much faster.
    order = np.argsort((rows - low).astype(np.uint16 if rows.max() - low < 1 << 16 else np.int64), kind="stable")
    rows = rows[order]
    heads = np.flatnonzero(np.diff(rows, prepend=-1))
    rows, g = rows[heads], np.add.reduceat(g.take(order, 0), heads)
    w[rows, -1] += np.einsum("ij,ij->i", g, g) / g.shape[1]
    w[rows, : g.shape[1]] -= g * (RATE / np.sqrt(w[rows, -1]))[:, None]


def windows_of(counts: np.ndarray, context: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over texts of so many tokens each, overlapping by ``context``: the text, the number within it, and the first token."""
    step = WINDOW - context
    windows = np.maximum(1, -(-(counts - context) // step))
    owner = np.repeat(np.arange(len(counts)), windows)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    return owner, number, (np.cumsum(counts) - counts)[owner] + number * step


class SliceTokens:
    """The tokens of one slice: for each its word, its first subword, and the rows of the subwords of the word before it."""

    def __init__(self, tokens: bytes, first: np.ndarray, last: np.ndarray, counts: np.ndarray):
        self.counts, self.ends = counts, np.cumsum(counts)
        self.word = np.frombuffer(pa.decompress(tokens, 4 * int(counts.sum()), "zstd"), "<i4")
        self.first = first[self.word]
        self.before = np.full((len(self.word), 2), START, np.int32)
        self.before[1:] += np.stack([first, last], 1)[self.word[:-1]] + 1
        self.before[self.ends - counts] = START

    def window(self, context: int, owner: np.ndarray, number: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the subwords before each place, and its own first subword, or -1 where another window has the place."""
        at = start[:, None] + np.arange(WINDOW)
        real = (at < self.ends[owner, None]) & ((np.arange(WINDOW) >= context) | (number[:, None] == 0))
        at = np.minimum(at, len(self.word) - 1)
        return self.before[at], np.where(real, self.first[at], -1)


def log_probabilities(w: np.ndarray, tree: Tree, tokens: SliceTokens) -> np.ndarray:
    """Sum over each text of log10 of the probability of its words' first subwords; each word is scored in one window."""
    windows = windows_of(tokens.counts, CONTEXT)
    total = np.zeros(len(tokens.counts))
    for i in range(0, len(windows[0]), BATCH):
        some = [x[i : i + BATCH] for x in windows]
        before, ids = tokens.window(CONTEXT, *some)
        real = np.flatnonzero(ids.ravel() >= 0)
        t = follow(w, tree, attend(w, before)["y"].reshape(-1, WIDTH)[real], ids.ravel()[real])
        total += np.bincount(some[0][real // WINDOW], np.add.reduceat(np.log10(t["p"]), t["starts"]), len(total))
    return total


def fit(slices: DataFrame, shares: np.ndarray) -> tuple[Tree, np.ndarray]:
    """The tree and the weights from all windows of the training documents, starting from the subwords' shares of all words."""
    tree, weights = initial_model(shares)
    names = [f"c{i}" for i in range(COLUMNS)]
    for turn in range(ROUNDS):
        shared = slices.sparkSession.sparkContext.broadcast((tree, weights))  # its size depends on the vocabulary only

        def run(batches: Iterator[pa.RecordBatch], turn=turn, shared=shared) -> Iterator[pa.RecordBatch]:
            tree, start = shared.value
            w = start.copy()
            for row in (row for batch in batches for row in _rows(batch)):
                tokens = SliceTokens(row["tokens"], row["first"], row["last"], row["counts"])
                windows = windows_of(tokens.counts, 0)
                own = np.flatnonzero(~row["held_out"][windows[0]] & (windows[1] % ROUNDS == turn))
                for i in range(0, len(own), BATCH):
                    for rows, g in gradients(w, tree, *tokens.window(0, *(x[own[i : i + BATCH]] for x in windows))):
                        learn(w, rows, g)
            learnt = w[:, -1] - start[:, -1]
            rows = np.flatnonzero(learnt > 0)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (rows, learnt[rows], *w[rows].T)], ["row", "learnt", *names])

        # A task counts for a row of weights by what it has learnt about it: most know nothing of a rare subword.
        results = slices.mapInArrow(run, "row bigint, learnt float, " + ", ".join(f"{c} float" for c in names))
        means = results.groupBy("row").agg(*((F.sum(F.col(c) * F.col("learnt").cast("double")) / F.sum("learnt")).cast("float").alias(c) for c in names))
        found = means.toArrow()  # at most one set of weights
        weights = weights.copy()
        weights[found["row"].to_numpy()] = np.stack([found[c].to_numpy() for c in names], 1)
    return tree, weights


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Rows of a batch; lists as numpy arrays, but for doc_ids, which may have nulls."""
    for i in range(batch.num_rows):
        row = {name: batch.column(name)[i] for name in batch.schema.names}
        yield {n: x.values.to_numpy(zero_copy_only=False) if isinstance(x, pa.ListScalar) and n != "doc_ids" else x.as_py() for n, x in row.items()}


def score(docs: DataFrame, held_out: Column, codec_file: str) -> DataFrame:
    """Per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score (log10 probabilities).

    ``held_out`` is the condition for documents that nothing is learnt from.  A null or empty text is one end token.
    Repeated rows get a row each.  Without training documents every word is unknown.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "attention-scores")
    own = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    slices = write_slices(own, codec_file, f"{work}/slices")

    # A word is one row a slice, and counts are summed before the shuffle.
    entries = slices.select(F.explode(F.arrays_zip("words", "trained", "first")).alias("w")).select("w.*").filter("trained > 0")
    entries.groupBy(F.col("words").alias("word"), "first").agg(F.sum("trained").alias("c")).write.parquet(f"{work}/counts")
    totals = spark.read.parquet(f"{work}/counts")

    # One row a subword. Each has room for its words, one more count for each of them, and one for an unknown word.
    sizes = totals.groupBy("first").agg(F.sum("c").alias("n"), F.count("*").alias("v")).toArrow()
    n, v = (int(sizes[x].to_numpy().sum()) for x in ("n", "v"))
    with open(codec_file, "rb") as file:
        room = np.ones(subword_library(file.read())[0].n_vocab)
    room[sizes["first"].to_numpy()] += sizes["n"].to_numpy() + sizes["v"].to_numpy()
    frequent = frequent_words(totals)
    model = spark.sparkContext.broadcast((*fit(slices.select("held_out", "counts", "first", "last", "tokens"), room), np.log10(room), frequent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, weights, log_room, frequent = model.value
        for row in (row for batch in batches for row in _rows(batch)):
            tokens = SliceTokens(row["tokens"], row["first"], row["last"], row["counts"])
            c = np.array([frequent.get(word, 0) for word in row["words"]], np.int64)
            total = lambda per_word: np.add.reduceat(per_word[tokens.word], tokens.ends - tokens.counts)
            known, others = total((c > 0).astype(np.int64)), tokens.word[c[tokens.word] == 0]
            values = {
                "slice": np.full(len(known), row["slice"]),
                "place": np.arange(len(known)),
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "held_out": row["held_out"],
                "n_tokens": tokens.counts,
                "n_frequent": known,
                "log_counts": total(np.log10(c + 1)),
                "log_shares": log_probabilities(weights, tree, tokens) - total(log_room[row["first"]]),
                "others": pa.ListArray.from_arrays(np.append(0, np.cumsum(tokens.counts - known)).astype(np.int32), pa.array(row["words"][others], pa.string())),
            }
            yield pa.RecordBatch.from_pydict(values)

    # Texts stay where they are: only words that are not frequent are sent to their counts, and a sum for each text comes back.
    slices.drop("trained").mapInArrow(run, _SCORED).write.parquet(f"{work}/scored")
    scored, text = spark.read.parquet(f"{work}/scored"), ["slice", "place"]
    found = scored.select(*text, F.explode("others").alias("word")).join(totals.select("word", "c"), "word")
    found = found.groupBy(*text).agg(F.count("*").alias("n_found"), F.sum(F.log10(F.col("c") + 1)).alias("log_found"))
    log_counts = F.col("log_counts") + F.coalesce("log_found", F.lit(0.0))
    return scored.join(found, text, "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_found", F.lit(0))).alias("n_known"),
        F.lit(n).cast("bigint").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * math.log10(n + v + 1)).alias("base_score"),
        (log_counts + F.col("log_shares")).alias("score"),
    )


_SCORED = "slice bigint, place bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_frequent bigint, log_counts double, log_shares double, others array<string>"


def frequent_words(totals: DataFrame) -> dict[str, int]:
    """Counts of the most frequent words, FREQUENT at most; words of about the same count are in it together or not at all."""
    level = F.floor(F.log2("c") * 8)
    least, words = None, 0
    for row in totals.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # eight rows for each doubling
        if (words := words + row["count"]) > FREQUENT:
            break
        least = row["level"]
    if least is None:
        return {}
    found = totals.filter(level >= least).select("word", "c").toArrow()
    return dict(zip(found["word"].to_pylist(), found["c"].to_pylist()))


def document_scores(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Scores of all documents by a model that leaves out every seventh document, by a checksum of its id."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score(spark.read.parquet(f"{folder}/documents.parquet"), held_out, path)
