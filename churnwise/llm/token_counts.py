"""Exact token counts without token ids.

A count needs only the number of merges: each piece of a text starts as one
symbol per byte, and every merge removes one.  The pairs wait in a heap and
the symbols in a linked list (:mod:`.heap_merge`), so a very long piece costs
little more per byte than a short one.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.batches import TwoGenerationCache, string_lengths, text_slices
from churnwise.llm.heap_merge import heap_merge
from churnwise.llm.pretokens import pieces


def byte_letters() -> dict[str, int]:
    """The printable stand-in of every byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters from 256 on, in order.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Counter:
    """Counts tokens as the byte-level BPE vocabulary in a tokenizer JSON file makes them."""

    def __init__(self, tokenizer_json: str):
        made = json.loads(tokenizer_json)
        letters = byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in made["model"]["merges"])
        self.ranks = {(raw(a), raw(b)): i for i, (a, b) in enumerate(pairs)}
        # Added tokens that stand in a text count as one token each, as the tokenizer library does by default.
        added = sorted((t["content"] for t in made["added_tokens"]), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added))) if added else None
        self.cache = TwoGenerationCache()

    def piece(self, piece: bytes) -> int:
        merges, _ = heap_merge(piece, lambda left, right: self.ranks.get((left, right)))
        return len(piece) - merges

    def texts(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        parts, owner, extra = texts, None, 0
        if self.added and any(self.added.search(t) for t in texts):
            split = [self.added.split(t) for t in texts]
            owner = np.repeat(np.arange(len(texts)), [len(s) for s in split])
            extra = np.array([len(s) - 1 for s in split])
            parts = [p for s in split for p in s]
        found, per_part = pieces(parts)
        coded = found.dictionary_encode()
        distinct = self.cache.get_all(coded.dictionary.to_pylist(), lambda new: map(self.piece, new))
        counts = np.array(distinct, np.int64)
        sums = np.append(0, np.cumsum(counts[coded.indices.to_numpy(zero_copy_only=False)]))
        per_part = np.diff(sums[np.cumsum(per_part)], prepend=0)
        if owner is None:
            return per_part
        return np.bincount(owner, per_part, len(texts)).astype(np.int64) + extra


@lru_cache(maxsize=2)
def _counter(tokenizer_json: str) -> Counter:
    return Counter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens, and over_limit (more than ``limit`` tokens).

    A null text counts as empty: no bytes and no tokens.  Repeated rows are all kept; other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in text_slices(batches, "text"):
            texts = batch.column("text")
            counts = counter.texts([t or "" for t in texts.to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(string_lengths(texts)), pa.array(counts), pa.array(counts > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, with those over a 512-token context marked."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), english_tokenizer(tokenizer_dir))


def english_tokenizer(tokenizer_dir: str | None = None) -> str:
    """Path of the byte-level tokenizer file; the folder defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
