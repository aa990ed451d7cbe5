"""Packed token files: exact round trips, random access and order."""

import zlib

import numpy as np
import pytest
from test_tokens import ODD_TEXTS, docs
from tokenizers import Tokenizer

from churnwise.llm import packed_ids as P
from churnwise.llm.token_counts import english_tokenizer


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_pack_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000, dtype=np.uint64)
    assert (P.unpack(P.pack(ids, bits), bits)[:1000] == ids).all()
    assert len(P.pack(ids, bits)) == 16 * bits


def test_bits_for_vocabulary():
    assert [P.bits_for(n) for n in (1, 2, 3, 256, 257, 50257)] == [1, 1, 2, 8, 9, 16]


def test_files_hold_the_library_ids_in_document_order(spark, tmp_path):
    library = Tokenizer.from_file(english_tokenizer())
    texts = ODD_TEXTS + ["long text " * 30000]
    table = docs(spark, texts).repartition(5)
    manifest = P.write_token_files(table, str(tmp_path / "ids"), english_tokenizer())
    rows = sorted(P.read_token_files(manifest).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *(i for i in range(len(texts)) if i != 3)]
    start = 0
    for row in rows:
        text = texts[3 if row.doc_id is None else row.doc_id] or ""
        expected = [*library.encode(text, add_special_tokens=False).ids, 0]
        assert row.ids == expected and row.n_tokens == len(expected) and row.start == start
        assert row.ids_crc32 == zlib.crc32(np.array(expected, "<u4").tobytes())
        start += len(expected)
    for item in manifest.collect():
        file = P.TokenFile(item.path)
        for k in range(file.n_docs):
            stored = next(r for r in rows if r.doc_id == (None if file.nulls[k] else file.doc_ids[k]))
            assert file.document(k).tolist() == stored.ids


def test_no_documents(spark, tmp_path):
    manifest = P.write_token_files(docs(spark, []), str(tmp_path / "none"), english_tokenizer())
    assert P.read_token_files(manifest).count() == 0
