"""Exact copies against a plain dictionary, with texts cut into slices and without."""

import hashlib

import pytest
from pyspark.sql import functions as F

from churnwise.llm import exact_copies as X

# Made-up texts: copies in odd numbers, near misses, a long text, empty and missing ones, repeated rows and ids.
LONG = "a long text " * 20_000
ROWS = [(i, "common") for i in range(1, 40)] + [
    (50, "Common"), (51, "common "), (52, LONG), (53, LONG + "x"), (54, LONG), (60, ""), (61, None), (62, " "),
    (70, "same row"), (70, "same row"), (70, "other text"), (None, "no id"), (None, "no id"), (None, "common"), (80, "no id"),
]


def expected(rows, pick):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = pick([i for i in ids if i is not None], default=None)
        at = ids.index(keep)
        sha = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, keep, len(ids), k == at, sha) for k, i in enumerate(ids)]
    return sorted(out, key=str)


@pytest.mark.parametrize("slice_rows", [3, 250])
@pytest.mark.parametrize("largest", [True, False])
def test_copies(spark, monkeypatch, slice_rows, largest):
    monkeypatch.setattr(X, "SLICE_ROWS", slice_rows)
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string").repartition(5)
    got = sorted(map(tuple, X.exact_copies(docs, keep_largest=largest).collect()), key=str)
    assert got == expected(ROWS, max if largest else min)


def test_normalised_texts_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "A b", 7, "x"), (2, "a B", 8, "y"), (3, "c", 9, "z")], "doc_id bigint, text string, hash int, kept string")
    got = {r.doc_id: r for r in X.exact_copies(docs, normalise=F.lower).collect()}
    assert [got[i].keep_id for i in (1, 2, 3)] == [1, 1, 3] and got[2].group_size == 2
    assert sorted(map(tuple, X.drop_copies(docs).collect())) == sorted(map(tuple, docs.collect()))


def test_one_document_of_each_text_stays(spark):
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string").withColumn("place", F.lit("extra"))
    kept = X.drop_copies(docs).collect()
    assert len(kept) == len({text or "" for _, text in ROWS})
    assert {(r.doc_id, r.place) for r in kept if r.text == "common"} == {(1, "extra")}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert X.exact_copies(docs).count() == X.drop_copies(docs).count() == 0
