"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut into pieces without regular expressions (:mod:`.pretokens`),
the distinct pieces of a slice are merged once by their ranks and cached, and
the ids of all texts are gathered from them in one step.  Decoding looks every
id's bytes up again; the byte offset of each token is kept, so a token can be
traced back to its place in the text.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.batches import TwoGenerationCache, gather_runs, text_slices
from churnwise.llm.heap_merge import heap_merge
from churnwise.llm.pretokens import pieces


class Encoded(NamedTuple):
    """Ids of several texts in a row: ``ids``, how many each text has, and each token's byte offset in its text."""

    ids: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: join the adjacent pair of lowest rank, leftmost first, until none has a rank."""
    if piece in ranks:
        return [ranks[piece]]
    parts = [piece[i : i + 1] for i in range(len(piece))]
    pairs = [ranks.get(a + b, _NO_RANK) for a, b in zip(parts, parts[1:])]
    while pairs and (best := min(pairs)) != _NO_RANK:
        i = pairs.index(best)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], _NO_RANK)
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], _NO_RANK)
    return [ranks[p] for p in parts]


_NO_RANK = 1 << 60
# Pieces longer than this are merged with a heap, whose time does not grow with the square of the length.
LONG_PIECE = 256


class Codec:
    """Encoder and decoder over a rank file's content (one base64 token and its rank a line)."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens = {rank: token for token, rank in self.ranks.items()}
        size = max(tokens) + 1
        self.sizes = np.fromiter((len(tokens.get(i, b"")) for i in range(size)), np.int64, size)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(size)), np.uint8)
        self.cache = TwoGenerationCache()

    def _piece_ids(self, piece: bytes) -> bytes:
        ids = merge(piece, self.ranks) if len(piece) <= LONG_PIECE else merge_long(piece, self.ranks)
        return np.array(ids, np.uint32).tobytes()

    def encode(self, texts: list[str]) -> Encoded:
        found, counts = pieces(texts)
        coded = found.dictionary_encode()
        distinct = self.cache.get_all(coded.dictionary.to_pylist(), lambda new: map(self._piece_ids, new))
        lengths = np.fromiter(map(len, distinct), np.int64, len(distinct)) // 4
        which = coded.indices.to_numpy(zero_copy_only=False)
        per_piece = lengths[which]
        ids = gather_runs(np.frombuffer(b"".join(distinct), np.uint32), (np.cumsum(lengths) - lengths)[which], per_piece)
        ends = np.append(0, np.cumsum(per_piece))[np.cumsum(counts)]
        ids_per_text = np.diff(ends, prepend=0)
        sizes = self.sizes[ids]
        at = np.cumsum(sizes) - sizes
        first = np.append(at, 0)[ends - ids_per_text]
        return Encoded(ids, ids_per_text, at - np.repeat(first, ids_per_text))

    def decode(self, ids: np.ndarray) -> bytes:
        return gather_runs(self.bytes, self.starts[ids], self.sizes[ids]).tobytes()


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same ids as :func:`merge`, in a time that hardly grows faster than the piece."""
    _, ends = heap_merge(piece, lambda left, right: ranks.get(left + right))
    starts = [0, *filter(None, ends)]
    return [ranks[piece[i:j]] for i, j in zip(starts, starts[1:])]


@lru_cache(maxsize=2)
def _codec(content: bytes) -> Codec:
    return Codec(content)


def codec_of(shared: Broadcast) -> Codec:
    """The codec of a broadcast rank file; a Python worker builds it once and keeps its cache between tasks."""
    return _codec(shared.value)


def encode_decode(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (array of int), ``token_offsets`` (byte offset of each token) and ``decoded`` (binary) to each row.

    A null text counts as empty; an empty text has no ids.  Rows keep their other columns; columns of ``docs``
    that are already called like the three new ones are replaced.  Repeated rows are all kept.
    """
    shared = share_file(docs.sparkSession, rank_file)
    new = {"ids": pa.list_(pa.int32()), "token_offsets": pa.list_(pa.int64()), "decoded": pa.binary()}
    rest = docs.drop(*new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared)
        for batch in text_slices(batches, text):
            done = codec.encode([t or "" for t in batch.column(text).to_pylist()])
            ends = np.cumsum(done.counts)
            decoded = [codec.decode(done.ids[e - n : e]) for e, n in zip(ends, done.counts)]
            bounds = pa.array(np.append(0, ends).astype(np.int32))
            ids = pa.ListArray.from_arrays(bounds, pa.array(done.ids.astype(np.int32)))
            offsets = pa.ListArray.from_arrays(bounds, pa.array(done.offsets))
            values = [*batch.columns, ids, offsets, pa.array(decoded, pa.binary())]
            yield pa.RecordBatch.from_arrays(values, names=[*batch.schema.names, *new])

    return rest.mapInArrow(run, _with(rest, "ids array<int>, token_offsets array<bigint>, decoded binary"))


def encoding_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per document: doc_id, n_tokens, and SHA-256 of its ids (little-endian unsigned 32-bit) and of the decoded bytes.

    Rows follow the rules of :func:`encode_decode`; ids and bytes are hashed where they are made, so neither travels.
    """
    shared = share_file(docs.sparkSession, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared)
        for batch in text_slices(batches, "text"):
            done = codec.encode([t or "" for t in batch.column("text").to_pylist()])
            ends = np.cumsum(done.counts)
            each = [done.ids[e - n : e] for e, n in zip(ends, done.counts)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(done.counts),
                    pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in each]),
                    pa.array([hashlib.sha256(codec.decode(x)).hexdigest() for x in each]),
                ],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def document_encodings(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document with the multilingual vocabulary and report digests of both."""
    return encoding_digests(spark.read.parquet(f"{folder}/documents.parquet"), multilingual_ranks(tokenizer_dir))


def multilingual_ranks(tokenizer_dir: str | None = None) -> str:
    """Path of the multilingual rank file; the folder defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def share_file(spark: SparkSession, path: str) -> Broadcast:
    """The vocabulary file, read once and sent to the workers (about a megabyte, whatever the corpus)."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _with(docs: DataFrame, more: str) -> str:
    """The schema of ``docs`` and more columns, as DDL."""
    own = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return f"{own}, {more}" if own else more
