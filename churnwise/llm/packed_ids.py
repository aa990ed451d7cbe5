"""Token files with fixed-width bit packing.

A vocabulary of V ids needs b = ceil(log2 V) bits an id.  64 ids fill exactly
b 64-bit words, so packing and unpacking are a few numpy shifts over whole
arrays, and the place of any id in a file is known without reading the ids
before it.  File layout, all little-endian::

    blocks of BLOCK_IDS packed ids | byte offset of each block and the end (u8)
    | document ids (i8) | document id is null (u1) | end of each document in ids (u8)
    | trailer: magic, bits, ids per block, ids, documents (see TRAILER)

Files are written in ascending document order, one per Spark partition.  A
task writes a file under a name of its own, and only the names that finished
tasks report enter the manifest, so a repeated task leaves no wrong file in
it.  Paths may be on any store that pyarrow opens.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.batches import TwoGenerationCache, gather_runs, text_slices
from churnwise.llm.pretokens import pieces
from churnwise.llm.token_counts import english_tokenizer
from churnwise.session import new_work_dir

MAGIC = b"PACKIDS1"
TRAILER = struct.Struct("<8sIIQQ")
BLOCK_IDS = 1 << 16
READ_IDS = 1 << 21


def bits_for(vocabulary: int) -> int:
    """Fewest bits that hold every id of a vocabulary of this size."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> np.ndarray:
    """Pack ids into 64-bit words; the last group of 64 is filled up with zeros."""
    groups = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    groups.ravel()[: len(ids)] = ids
    words = np.zeros((len(groups), bits), np.uint64)
    for k in range(64):
        word, shift = divmod(k * bits, 64)
        words[:, word] |= groups[:, k] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= groups[:, k] >> np.uint64(64 - shift)
    return words.ravel()


def unpack(words: np.ndarray, bits: int) -> np.ndarray:
    """All ids of packed words, padding included."""
    words = words.reshape(-1, bits)
    groups = np.empty((len(words), 64), np.uint32)
    mask = np.uint64((1 << bits) - 1)
    for k in range(64):
        word, shift = divmod(k * bits, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            value = value | (words[:, word + 1] << np.uint64(64 - shift))
        groups[:, k] = value & mask
    return groups.ravel()


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


class TokenFileWriter:
    """Writes one token file block by block; memory holds one block and 17 bytes a document."""

    def __init__(self, stream, bits: int):
        self.stream, self.bits = stream, bits
        self.waiting: list[np.ndarray] = []
        self.pending = self.n_ids = self.written = 0
        self.blocks, self.doc_ids, self.nulls, self.ends = [0], [], [], []

    def _flush(self, last: bool = False) -> None:
        if not self.pending or self.pending < BLOCK_IDS and not last:
            return
        ids = np.concatenate(self.waiting)
        cut = len(ids) if last else len(ids) // BLOCK_IDS * BLOCK_IDS
        self.stream.write(data := pack(ids[:cut], self.bits).astype("<u8").tobytes())
        step = BLOCK_IDS // 64 * self.bits * 8
        self.blocks += [self.written + min(len(data), at + step) for at in range(0, len(data), step)]
        self.written += len(data)
        self.waiting, self.pending = [ids[cut:]], len(ids) - cut

    def add(self, doc_ids: np.ndarray, nulls: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        self.doc_ids.append(doc_ids)
        self.nulls.append(nulls)
        self.ends.append(self.n_ids + np.cumsum(counts))
        self.n_ids += len(ids)
        self.waiting.append(ids)
        self.pending += len(ids)
        self._flush()

    def close(self) -> tuple[int, int]:
        self._flush(last=True)
        doc_ids = np.concatenate(self.doc_ids) if self.doc_ids else np.zeros(0, np.int64)
        for part, kind in (([self.blocks], "<u8"), ([doc_ids], "<i8"), (self.nulls, "u1"), (self.ends, "<u8")):
            for x in part:
                self.stream.write(np.asarray(x).astype(kind).tobytes())
        self.stream.write(TRAILER.pack(MAGIC, self.bits, BLOCK_IDS, self.n_ids, len(doc_ids)))
        return len(doc_ids), self.n_ids


class TokenFile:
    """Random access to one token file."""

    def __init__(self, path: str):
        store, name = open_store(path)
        self.file = store.open_input_file(name)
        size = self.file.size()
        magic, self.bits, self.block_ids, self.n_ids, self.n_docs = TRAILER.unpack(self.file.read_at(TRAILER.size, size - TRAILER.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        n_blocks = -(-self.n_ids // self.block_ids)
        kinds = (("<u8", n_blocks + 1), ("<i8", self.n_docs), ("u1", self.n_docs), ("<u8", self.n_docs))
        at = size - TRAILER.size - sum(np.dtype(k).itemsize * n for k, n in kinds)
        index = []
        for kind, n in kinds:
            index.append(np.frombuffer(self.file.read_at(np.dtype(kind).itemsize * n, at), kind))
            at += np.dtype(kind).itemsize * n
        self.blocks, self.doc_ids, nulls, ends = index
        self.nulls, self.ends = nulls.astype(bool), ends.astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids from ``start`` to before ``stop``; only their blocks are read."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        first, last = start // self.block_ids, -(-stop // self.block_ids)
        data = self.file.read_at(int(self.blocks[last] - self.blocks[first]), int(self.blocks[first]))
        skip = first * self.block_ids
        return unpack(np.frombuffer(data, "<u8"), self.bits)[start - skip : stop - skip]

    def document(self, k: int) -> np.ndarray:
        """Ids of the k-th document of the file."""
        return self.ids(int(self.ends[k - 1]) if k else 0, int(self.ends[k]))

    def runs(self, n_ids: int = READ_IDS) -> Iterator[tuple[int, int, np.ndarray]]:
        """The whole file in order, as (first document, document after the last, their ids), about ``n_ids`` at a time."""
        k, start = 0, 0
        while k < self.n_docs:
            stop = max(k + 1, int(np.searchsorted(self.ends, start + n_ids, side="right")))
            yield k, stop, self.ids(start, end := int(self.ends[stop - 1]))
            k, start = stop, end


class LibraryEncoder:
    """Ids as the tokenizer library gives them; equal pieces of a slice are encoded once."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self.library = Tokenizer.from_str(tokenizer_json)
        self.added = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
        self.vocabulary = self.library.get_vocab_size()
        self.cache = TwoGenerationCache()

    def _encode_pieces(self, new: list[bytes]) -> Iterator[bytes]:
        made = self.library.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)
        return (array("I", one.ids).tobytes() for one in made)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many each text has."""
        # A text that spells out an added token is the library's to split: it goes there whole.
        whole = {i: t for i, t in enumerate(texts) if any(a in t for a in self.added)}
        found, per_text = pieces([("" if i in whole else t) for i, t in enumerate(texts)])
        coded = found.dictionary_encode()
        distinct = self.cache.get_all(coded.dictionary.to_pylist(), self._encode_pieces)
        lengths = np.fromiter(map(len, distinct), np.int64, len(distinct)) // 4
        which = coded.indices.to_numpy(zero_copy_only=False)
        per_piece = lengths[which]
        ids = gather_runs(np.frombuffer(b"".join(distinct), np.uint32), (np.cumsum(lengths) - lengths)[which], per_piece)
        ends = np.append(0, np.cumsum(per_piece))[np.cumsum(per_text)]
        counts = np.diff(ends, prepend=0)
        if whole:
            parts = np.split(ids, ends[:-1])
            for i, text in whole.items():
                parts[i] = np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
            ids, counts = np.concatenate(parts), np.array([len(p) for p in parts])
        return ids, counts


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> LibraryEncoder:
    return LibraryEncoder(tokenizer_json)


def write_token_files(docs: DataFrame, out_dir: str, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Encode every text, end it with ``end_id``, write packed files in ascending doc_id order; return their manifest.

    Manifest rows: part (file order), path, n_docs, n_ids.  A null text counts as empty and gets the end id alone;
    null doc_ids come first; repeated doc_ids are all kept, ordered by a hash of the text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        part = TaskContext.get().partitionId()
        path = f"{out_dir}/part-{part:05d}-{uuid.uuid4().hex}.ids"
        store, name = open_store(path)
        store.create_dir(os.path.dirname(name), recursive=True)
        with store.open_output_stream(name) as stream:
            writer = TokenFileWriter(stream, bits_for(encoder.vocabulary))
            for batch in text_slices(batches, "text"):
                ids, counts = encoder.encode(batch.column("text").to_pylist())
                ids = np.insert(ids, np.cumsum(counts), end_id)
                doc_ids = batch.column("doc_id")
                writer.add(doc_ids.fill_null(0).to_numpy(), doc_ids.is_null().to_numpy(zero_copy_only=False), ids, counts + 1)
            n_docs, n_ids = writer.close()
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_docs": [n_docs], "n_ids": [n_ids]})

    files = ordered.mapInArrow(run, "part bigint, path string, n_docs bigint, n_ids bigint")
    files.write.parquet(f"{out_dir}/manifest")
    return docs.sparkSession.read.parquet(f"{out_dir}/manifest")


def read_token_files(manifest: DataFrame, with_ids: bool = True) -> DataFrame:
    """Read the files of a manifest back: doc_id, start (ids of all documents before it), n_tokens, ids_crc32, ids.

    ``ids_crc32`` is the unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers.  ``ids`` is left out
    where ``with_ids`` is false.
    """
    # One row a file: the running sum over them is small whatever the corpus.
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = manifest.filter("n_docs > 0").select("path", F.coalesce(before, F.lit(0)).alias("base"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["path"])
                for k, stop, ids in file.runs():
                    ends = file.ends[k:stop]
                    starts = np.append(file.ends[k - 1] if k else 0, ends[:-1])
                    data, cuts = ids.astype("<u4"), ends - starts[0]
                    each = [data[a:b] for a, b in zip(starts - starts[0], cuts)]
                    values = {
                        "doc_id": pa.array(file.doc_ids[k:stop], mask=file.nulls[k:stop]),
                        "start": pa.array(starts + row["base"]),
                        "n_tokens": pa.array(ends - starts),
                        "ids_crc32": pa.array([zlib.crc32(x) for x in each], pa.int64()),
                    }
                    if with_ids:
                        values["ids"] = pa.ListArray.from_arrays(pa.array(np.append(0, cuts), pa.int32()), pa.array(ids.astype(np.int32)))
                    yield pa.RecordBatch.from_pydict(values)

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return files.repartition(max(1, manifest.count()), "path").mapInArrow(run, schema)


def document_token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as packed token files and report what reading them back gives per document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    manifest = write_token_files(docs, new_work_dir(spark, "token-files"), english_tokenizer(tokenizer_dir))
    return read_token_files(manifest, with_ids=False)
