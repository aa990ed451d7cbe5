"""Token counts, encoding and decoding against the tokenizer libraries."""

import hashlib
import os
import random

import numpy as np
import pytest
import regex
import tiktoken
from tokenizers import Tokenizer

from churnwise.llm import byte_bpe, pretokens, token_counts
from churnwise.llm.heap_merge import heap_merge

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD_TEXTS = [
    None, "", " ", "\n\n  x", "it's we'll they're'd 'sue \"'s' O'Neill", "a\0b", "x" * 5000, "  " * 700 + "end",
    "中文 and 12345 ½ 😀😀!", "tail  \t", " em space", "<|endoftext|>a<|endoftext|><|endoftext|> b", "same text", "same text",
]


def docs(spark, texts):
    """Made-up documents with columns that clash with the operators' own names."""
    rows = [(i if i != 3 else None, t, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string, n_tokens int")


def test_pieces_equal_the_split_pattern():
    rule, draw = regex.compile(SPLIT), random.Random(1)
    letters = [*"abstrevlmd'  \n\t12!é中😀\0S", " ", "\x85", "\x1c"]
    for size in (0, 5, 40, 900):
        for _ in range(60):
            texts = ["".join(draw.choices(letters, k=draw.randint(0, size))) for _ in range(5)]
            found, counts = pretokens.pieces(texts)
            found, ends = [p.decode() for p in found.to_pylist()], np.cumsum(counts)
            assert [found[e - n : e] for e, n in zip(ends, counts)] == [rule.findall(t) for t in texts]


def test_heap_merge_equals_repeated_search():
    ranks = {b"ab": 0, b"bc": 1, b"abc": 2, b"aa": 3, b"aaaa": 4}
    ranks |= {bytes([c]): 10 + i for i, c in enumerate(b"abc")}
    draw = random.Random(2)
    for _ in range(300):
        piece = bytes(draw.choices(b"abc", k=draw.randint(1, 30)))
        ids = byte_bpe.merge(piece, ranks)
        assert byte_bpe.merge_long(piece, ranks) == ids
        assert len(piece) - heap_merge(piece, lambda a, b: ranks.get(a + b))[0] == len(ids)


def test_counts_equal_the_tokenizer_library(spark):
    path = token_counts.english_tokenizer()
    expected = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in ODD_TEXTS], add_special_tokens=False)]
    rows = token_counts.count_tokens(docs(spark, ODD_TEXTS), path, limit=20).collect()
    assert [r.n_tokens for r in rows] == expected
    assert [r.over_limit for r in rows] == [n > 20 for n in expected]
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in ODD_TEXTS]
    assert rows[3].doc_id is None


def test_encoding_equals_the_library_and_decodes(spark):
    path = byte_bpe.multilingual_ranks()
    ranks = byte_bpe.Codec(open(path, "rb").read()).ranks
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.encode_decode(docs(spark, ODD_TEXTS), path).collect()
    digests = byte_bpe.encoding_digests(docs(spark, ODD_TEXTS), path).collect()
    tokens = {v: k for k, v in ranks.items()}
    for text, row, digest in zip(ODD_TEXTS, rows, digests):
        data, ids = (text or "").encode(), library.encode_ordinary(text or "")
        assert row.ids == ids and bytes(row.decoded) == data and digest.n_tokens == len(ids)
        assert all(data[at:].startswith(tokens[i]) for i, at in zip(row.ids, row.token_offsets))
        assert digest.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert digest.decoded_sha256 == hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("query", [token_counts.document_token_counts, byte_bpe.document_encodings])
def test_queries_keep_every_document(spark, data_root, query):
    folder = os.path.join(data_root, "sf0.001")
    assert query(spark, folder).count() == spark.read.parquet(f"{folder}/documents.parquet").count()


def test_empty_tables(spark):
    none = docs(spark, [])
    assert token_counts.count_tokens(none, token_counts.english_tokenizer()).count() == 0
    assert byte_bpe.encode_decode(none, byte_bpe.multilingual_ranks()).count() == 0
