"""Token alignment between two tokenizers.

Both tokenizers cut the same bytes, so each gives a rising list of token ends.
Where a byte offset ends a token of both, the tokens since the last such offset
form a group.  Finding these offsets is a merge of the two lists.  Its path
through the grid of both lists is cut at evenly spaced diagonals, each found by
a binary search; the pieces between them hold equally many tokens and are merged
side by side, one step of all pieces at a time.  A piece looks back at the token
before its first, so an end that two pieces share is found, and groups run
across pieces.

The last tokens of a group are linked.  One of the two ends with the bytes of
the other, so the vocabularies alone bound the number of different links, and a
table of their counts stays small whatever the corpus.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.batches import TwoGenerationCache, gather_runs, text_slices
from churnwise.llm.byte_bpe import share_file
from churnwise.llm.packed_ids import LibraryEncoder
from churnwise.llm.token_counts import byte_letters, english_tokenizer
from churnwise.session import new_work_dir

# Tokens of both lists that one piece of a merge has.
PIECE = 64
# Texts are aligned in slices of about this many bytes.
TEXT_BYTES = 2 << 20
# Words that each of the two encoders remembers.
CACHED = 200_000


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Places i and j of all values that two strictly rising arrays share: a[i] == b[j]."""
    diagonal = np.arange(0, len(a) + len(b), piece)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    # Of two equal values, the one of a comes first on the path.
    while (still := np.flatnonzero(low < high)).size:
        middle = (low[still] + high[still]) // 2
        before = a[middle] <= b[diagonal[still] - middle - 1]
        low[still[before]] = middle[before] + 1
        high[still[~before]] = middle[~before]
    i, j = low, diagonal - low
    # Ends that no value reaches, so a path that has used up one list goes on in the other.
    a, b = np.append(a, np.iinfo(np.int64).max), np.append(b, np.iinfo(np.int64).max - 1)
    found, at_a, at_b = (np.zeros((len(diagonal), piece), kind) for kind in (bool, np.int64, np.int64))
    for step in range(piece):
        next_a, next_b = a[i], b[j]
        from_a = next_a <= next_b
        found[:, step] = ~from_a & (i > 0) & (a[i - 1] == next_b)
        at_a[:, step], at_b[:, step] = i - 1, j
        i, j = np.minimum(i + from_a, len(a) - 1), np.minimum(j + ~from_a, len(b) - 1)
    return at_a[found], at_b[found]


class Vocabulary:
    """The bytes of every token of a vocabulary, in one array."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return gather_runs(self.bytes, self.starts[ids], self.sizes[ids])


class PieceEncoder:
    """Ids as a sentencepiece model gives them; equal words of a slice are encoded once.

    No piece has a blank after another character, so no token reaches over the start of a run of blanks.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.vocab_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("a piece of this model reaches over a blank")
        as_byte = lambda i, p: bytes([int(p[3:-1], 16)]) if self.library.is_byte(i) else p.replace("▁", " ").encode()
        self.vocabulary = Vocabulary([as_byte(i, p) for i, p in enumerate(pieces)])
        self.blank = self.library.piece_to_id("▁")
        self.cache = TwoGenerationCache(CACHED)

    def _encode(self, new: list[bytes]) -> Iterator[bytes]:
        # The library puts back the blank that a word starts with, but not in an empty text.
        made = self.library.encode([w[1:].decode() for w in new], num_threads=1)
        return (array("i", ids or [self.blank]).tobytes() for ids in made)

    def encode(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of texts that lie one after another in ``data``, each starting with a blank, and how many each has."""
        blank = data == 0x20
        start = blank & ~np.append(False, blank[:-1])
        start[np.append(0, ends[:-1])] = True
        starts = np.flatnonzero(start)
        bounds = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, bounds, pa.py_buffer(data)]).dictionary_encode()
        distinct = self.cache.get_all(words.dictionary.to_pylist(), self._encode)
        lengths = np.fromiter(map(len, distinct), np.int64, len(distinct)) // 4
        which = words.indices.to_numpy(zero_copy_only=False)
        ids = gather_runs(np.frombuffer(b"".join(distinct), np.int32), (np.cumsum(lengths) - lengths)[which], lengths[which])
        so_far = np.append(0, np.cumsum(lengths[which]))[np.searchsorted(starts, ends)]
        return ids, np.diff(so_far, prepend=0)


class Aligner:
    """Encodes texts with both tokenizers and groups their tokens."""

    def __init__(self, tokenizer_json: str, model: bytes):
        self.a, self.b = LibraryEncoder(tokenizer_json), PieceEncoder(model)
        # Strings of special tokens in a text are plain text.
        self.a.library.encode_special_tokens, self.a.added = True, []
        self.a.cache = TwoGenerationCache(CACHED)
        letters, known = byte_letters(), self.a.library.get_vocab()
        tokens = [b""] * (max(known.values()) + 1)
        for token, i in known.items():
            tokens[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self.vocabulary = Vocabulary(tokens)

    def align(self, texts: list[str]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Values in order and how many each text has, for a_ids, b_ids, a_sizes and b_sizes."""
        spaced = [f" {t}" for t in texts]
        coded = [t.encode() for t in spaced]
        ends = np.cumsum([len(c) for c in coded])
        data = np.frombuffer(b"".join(coded), np.uint8)
        a, n_a = self.a.encode(spaced)
        a = a.astype(np.int64)
        b, n_b = self.b.encode(data, ends)
        good = np.array([t != "" for t in texts])
        for vocabulary, ids, counts in ((self.vocabulary, a, n_a), (self.b.vocabulary, b, n_b)):
            spelled = vocabulary.spell(ids)
            if len(spelled) != len(data) or not np.array_equal(spelled, data):
                stops = np.append(0, np.cumsum(vocabulary.sizes[ids]))[np.cumsum(counts)]
                good &= [spelled[i:j].tobytes() == c for i, j, c in zip(np.append(0, stops[:-1]), stops, coded)]
        a, b = a[np.repeat(good, n_a)], b[np.repeat(good, n_b)]
        n_a, n_b = n_a * good, n_b * good
        i, j = common_ends(np.cumsum(self.vocabulary.sizes[a]), np.cumsum(self.b.vocabulary.sizes[b]))
        # Every text ends a group, as both tokenizers end a token there.
        groups = np.diff(np.searchsorted(i, np.cumsum(n_a)), prepend=0)
        return {"a_ids": (a, n_a), "b_ids": (b, n_b), "a_sizes": (np.diff(i, prepend=-1), groups), "b_sizes": (np.diff(j, prepend=-1), groups)}


@lru_cache(maxsize=2)
def _aligner(tokenizer_json: bytes, model: bytes) -> Aligner:
    return Aligner(tokenizer_json.decode(), model)


def align_tokens(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """Per document: doc_id, a_ids, b_ids, a_sizes, b_sizes.

    ``a_ids`` are the tokens of a blank and the text by the byte-level tokenizer, ``b_ids`` those of the text by the
    sentencepiece model, which adds the blank itself.  Group k has the next ``a_sizes[k]`` and ``b_sizes[k]`` of them.
    A null or empty text, and one whose tokens don't spell it exactly, has no tokens and no groups.  Repeated rows give a
    row each; other columns are not read.
    """
    tokenizer, model = (share_file(docs.sparkSession, path) for path in (tokenizer_file, model_file))
    names = ["a_ids", "b_ids", "a_sizes", "b_sizes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer.value, model.value)
        for batch in text_slices(batches, "text", TEXT_BYTES):
            made = aligner.align([t or "" for t in batch.column("text").to_pylist()])
            lists = [pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)), pa.int32()), pa.array(x, pa.int32())) for x, n in map(made.get, names)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists], ["doc_id", *names])

    schema = "doc_id bigint, " + ", ".join(f"{name} array<int>" for name in names)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def _links(part: dict[str, tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The linked ids of every group as one number: the A id in the upper 32 bits, the B id in the lower."""
    (a, _), (b, _), (a_sizes, _), (b_sizes, _) = part.values()
    return (a[np.cumsum(a_sizes) - 1] << 32) | b[np.cumsum(b_sizes) - 1]


def _group_texts(part: dict[str, tuple[np.ndarray, np.ndarray]]) -> Iterator[bytes]:
    """The groups of each document as text, such as ``5,7|9;12|3``."""
    (a, n_a), (b, n_b), (a_sizes, _), (b_sizes, _) = part.values()
    last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    last_a[np.cumsum(a_sizes) - 1], last_b[np.cumsum(b_sizes) - 1] = 1, 2
    # An A token has the B tokens of all earlier groups before it, a B token also the A tokens of its own group.
    place_a = np.arange(len(a)) + np.repeat(np.cumsum(b_sizes) - b_sizes, a_sizes)
    place_b = np.arange(len(b)) + np.repeat(np.cumsum(a_sizes), b_sizes)
    codes = np.empty(len(a) + len(b), np.int64)
    codes[place_a], codes[place_b] = a * 3 + last_a, b * 3 + last_b
    spelling = _spelling(1 << int(codes.max(initial=0)).bit_length())
    text = spelling.spell(codes).tobytes()
    ends = np.append(0, np.cumsum(spelling.sizes[codes]))[np.cumsum(n_a + n_b)]
    return (text[i : max(i, j - 1)] for i, j in zip(np.append(0, ends[:-1]), ends))


@lru_cache(maxsize=2)
def _spelling(codes: int) -> Vocabulary:
    """Ids in decimal with the mark that follows them: code 3 * id + 0, 1 or 2 stands for the id and a comma, bar or semicolon."""
    return Vocabulary([b"%d%c" % (code // 3, b",|;"[code % 3]) for code in range(codes)])


def token_links(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """Per document: doc_id, n_a, n_b, groups_sha256, links.

    Documents are aligned as in :func:`align_tokens`, but groups are hashed where they are made, so only ``links``
    travel: for every group the last A id in the upper and the last B id in the lower 32 bits.  Where there are no tokens
    the hash is an empty string.
    """
    tokenizer, model = (share_file(docs.sparkSession, path) for path in (tokenizer_file, model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer.value, model.value)
        for batch in text_slices(batches, "text", TEXT_BYTES):
            made = aligner.align([t or "" for t in batch.column("text").to_pylist()])
            digests = [hashlib.sha256(text).hexdigest() if text else "" for text in _group_texts(made)]
            bounds = pa.array(np.append(0, np.cumsum(made["a_sizes"][1])), pa.int32())
            values = [pa.array(made["a_ids"][1]), pa.array(made["b_ids"][1]), pa.array(digests), pa.ListArray.from_arrays(bounds, pa.array(_links(made)))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *values], ["doc_id", "n_a", "n_b", "groups_sha256", "links"])

    schema = "doc_id bigint, n_a bigint, n_b bigint, groups_sha256 string, links array<bigint>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def link_counts(linked: DataFrame) -> DataFrame:
    """How often each link of :func:`token_links` occurs in all documents: link, times, best (no link of its B id has more)."""
    counted = linked.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("times"))
    most = F.max("times").over(Window.partitionBy(F.col("link").bitwiseAND(0xFFFFFFFF)))
    return counted.select("link", "times", (F.col("times") == most).alias("best"))


def alignment_digests(linked: DataFrame, counts: DataFrame) -> DataFrame:
    """Per document of :func:`token_links`: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``counts`` is :func:`link_counts` of the corpus.  ``n_best`` counts a document's links that are the most frequent of
    their B id, ``count_sum`` adds up the counts of all its links.
    """
    own = ["row", "doc_id", "n_a", "n_b", "groups_sha256"]
    each = linked.withColumn("row", F.monotonically_increasing_id()).select(*own, F.explode_outer("links").alias("link"))
    # The vocabularies bound this table, see above.
    summed = each.join(F.broadcast(counts), "link", "left").groupBy(*own).agg(
        F.count("link").alias("n_links"), F.count_if("best").alias("n_best"), F.coalesce(F.sum("times"), F.lit(0)).alias("count_sum")
    )
    return summed.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignments(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of the byte-level and the sentencepiece vocabulary line up in every document."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    work = new_work_dir(spark, "alignment")
    token_links(spark.read.parquet(f"{folder}/documents.parquet"), english_tokenizer(tokenizer_dir), model).write.parquet(f"{work}/links")
    linked = spark.read.parquet(f"{work}/links")
    link_counts(linked).write.parquet(f"{work}/counts")
    return alignment_digests(linked, spark.read.parquet(f"{work}/counts"))
