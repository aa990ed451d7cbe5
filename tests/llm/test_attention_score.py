"""The attention model's gradients, its scores on held-out text, and the counted base score."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from churnwise.llm import attention_score as A
from churnwise.llm.token_counts import english_tokenizer


def small_model(draw):
    tree, w = A.initial_model(np.array([5.0, 1, 9, 2, 2, 30]))
    w = w.astype(np.float64)
    w[:, :-1] += draw.normal(0, 0.3, w[:, :-1].shape)
    return tree, w


def test_gradients_match_differences():
    draw = np.random.default_rng(1)
    tree, w = small_model(draw)
    before, ids = A.START + draw.integers(0, 7, (3, 7, 2)), draw.integers(0, 6, (3, 7))
    ids[0, 4:] = ids[2, 1:] = -1
    real = ids.ravel() >= 0

    def loss():
        y = A.attend(w, before)["y"].reshape(-1, A.WIDTH)[real]
        return -np.log(A.follow(w, tree, y, ids.ravel()[real])["p"]).sum()

    whole = np.zeros_like(w)
    for rows, g in A.gradients(w, tree, before, ids):
        np.add.at(whole[:, : g.shape[1]], rows, g)
    for part in (slice(0, 7), *(slice(i, i + A.WIDTH) for i in (A.QUERY, A.KEY, A.VALUE)), slice(A.START, A.START + 7), slice(A.START + 7, None)):
        at = np.unravel_index(np.abs(whole[part]).argmax(), whole[part].shape)
        here = w[part]
        here[at] += 1e-4
        up = loss()
        here[at] -= 2e-4
        assert abs((up - loss()) / 2e-4 - whole[part][at]) < 1e-3 * max(1, abs(whole[part][at]))
        here[at] += 1e-4


def test_probabilities_of_all_subwords_add_up_to_one():
    shares = np.array([5.0, 1, 9, 2, 2, 30])
    for (tree, w), y in ((A.initial_model(shares), np.zeros(A.WIDTH)), (small_model(np.random.default_rng(2)), np.ones(A.WIDTH))):
        t = A.follow(w, tree, np.tile(y, (6, 1)), np.arange(6))
        p = np.multiply.reduceat(t["p"], t["starts"])
        assert math.isclose(p.sum(), 1, rel_tol=1e-5)
        assert y.any() or np.allclose(p, shares / shares.sum())


def test_main_turns_and_the_rest_make_the_whole_path():
    tree, w = small_model(np.random.default_rng(4))
    y, ids = np.random.default_rng(5).normal(0, 1, (6, A.WIDTH)), np.arange(6)
    log_p = lambda tree, some: np.add.reduceat(np.log10((t := A.follow(w, tree, y[some], ids[some]))["p"]), t["starts"])
    main = tree._replace(starts=tree.starts + tree.lengths - 1, lengths=np.ones_like(tree.lengths))  # paths end at the root
    side = tree._replace(lengths=tree.lengths - 1)
    some = np.flatnonzero(side.lengths)
    parts = log_p(main, ids)
    parts[some] += log_p(side, some)
    assert len(some) and len(set(main.starts.tolist())) == 6 and len(set(tree.rows[main.starts].tolist())) == 1
    assert np.allclose(parts, log_p(tree, ids))


def test_scores_do_not_depend_on_which_words_are_frequent(spark, monkeypatch):
    texts = [" ".join("abcdefgh"[: 1 + i % 8]) + f" only{i} pair{i // 2}" for i in range(60)] + [None, "Unseen unseen a"]
    table = spark.createDataFrame([(i % 61, t) for i, t in enumerate(texts)], "doc_id bigint, text string").coalesce(1)
    path = english_tokenizer().replace(".json", ".tiktoken")
    found = []
    for frequent in (1 << 19, 5, 0):
        monkeypatch.setattr(A, "FREQUENT", frequent)
        found.append(sorted(A.score(table, F.col("doc_id") % 7 == 2, path).collect()))
    assert len(found[0]) == len(texts)
    for rows in found[1:]:
        for one, other in zip(found[0], rows, strict=True):
            assert one[:5] == other[:5] and np.allclose(one[5:], other[5:])


def test_texts_are_not_shuffled(spark):
    table = spark.createDataFrame([(i, "a b c") for i in range(20)], "doc_id bigint, text string")
    plan = A.score(table, F.col("doc_id") % 7 == 2, english_tokenizer().replace(".json", ".tiktoken"))._jdf.queryExecution().toString()
    assert not re.search(r"(?<!_)tokens#|CoGroup", plan)


def test_scores(spark):
    draw = random.Random(6)
    follow = {w: draw.sample("abcdefghijklmnop", 2) for w in "abcdefghijklmnop"}

    def chain(n):
        words = ["a"]
        while len(words) < n:
            words.append(draw.choice(follow[words[-1]]))
        return " ".join(words)

    texts = [chain(150) for _ in range(600)] + [None, "", "A b\tÉ unseen"]
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, row int").repartition(2)
    path = english_tokenizer().replace(".json", ".tiktoken")
    rows = {r.doc_id: r for r in A.score(table, F.col("doc_id") % 7 == 2, path).collect()}
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")
    tokens = [lower(t).split() + ["\n"] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 7 != 2 for w in t)
    n, v = sum(counts.values()), len(counts)
    for i, t in enumerate(tokens):
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(t), sum(w in counts for w in t), n)
        assert math.isclose(rows[i].base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t))
    held = [r for r in rows.values() if r.held_out and r.n_tokens > 9]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)  # it has learnt what follows what


def test_a_reader_holds_few_slices_at_a_time(spark, tmp_path):
    draw = np.random.default_rng(3)
    rows = [(i, " ".join(map(str, draw.integers(0, 100_000, 700_000))), False) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, held_out boolean").coalesce(1)
    slices = A.write_slices(docs, english_tokenizer().replace(".json", ".tiktoken"), str(tmp_path / "slices"))
    files = [pq.ParquetFile(f).metadata for f in (tmp_path / "slices").glob("*.parquet")]
    assert slices.count() == 6
    assert max(f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)) <= 3


def test_windows_count_each_token_once():
    counts = np.array([1, 16, 17, 64, 65, 112, 113, 500])
    none = np.zeros(1, np.int32)
    slice_of = A.SliceTokens(pa.compress(np.zeros(counts.sum(), "<i4"), "zstd", asbytes=True), none, none, counts)
    for context in (0, A.CONTEXT):
        windows = A.windows_of(counts, context)
        real = slice_of.window(context, *windows)[1] >= 0
        places = (windows[2][:, None] + np.arange(A.WINDOW))[real]
        assert sorted(places.tolist()) == list(range(counts.sum()))


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id bigint, text string")
    path = english_tokenizer().replace(".json", ".tiktoken")
    assert A.score(table, F.col("doc_id") % 7 == 2, path).collect() == []
