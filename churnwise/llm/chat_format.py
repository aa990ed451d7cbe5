"""Chat formatting with loss masks that are aligned by character offsets.

A conversation is rendered as one string, encoded once with the offsets of
its tokens, and the tokens of each assistant text are found by binary search
of the text's span among the token spans.  The turn marks are special tokens,
so no token reaches over the edge of a text.  A text cannot forge a mark:
after every ``<`` that a bar follows, with or without backslashes between,
one more backslash is written, and reading takes it away again.

Words come back all the time, so the tokenizer library encodes each distinct
piece of the texts once and its tokens are put in place wherever it stands.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnwise.llm.batches import TwoGenerationCache, gather_runs, text_slices
from churnwise.llm.pretokens import pieces
from churnwise.llm.token_counts import english_tokenizer

START, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
_MARK = re.compile("(" + "|".join(map(re.escape, (START, TEXT, END))) + ")")
# Rendered conversations are encoded together up to about this many bytes.
_SLICE_BYTES = 1 << 20
_TURN = re.compile(rf"{re.escape(START)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]], learn: str = "assistant") -> tuple[str, np.ndarray]:
    """The conversation as one string, and the start and end of each text to learn from."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{TEXT}", escape(text)
        if role == learn and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


@lru_cache(maxsize=2)
def _library(tokenizer_json: str) -> Tokenizer:
    library = Tokenizer.from_str(tokenizer_json)
    library.add_special_tokens([START, TEXT, END])
    return library


class OffsetEncoder:
    """Ids and character offsets as the tokenizer library gives them; equal pieces of texts are encoded once."""

    def __init__(self, tokenizer_json: str):
        self.library = _library(tokenizer_json)
        added = [START, TEXT, END, *(t["content"] for t in json.loads(tokenizer_json)["added_tokens"])]
        self.added = re.compile("|".join(map(re.escape, added)))
        self.cache = TwoGenerationCache()

    def _encode(self, new: list[bytes]) -> Iterator[bytes]:
        """Id, start and end of the tokens of each piece."""
        made = [self.library.encode(piece.decode(), add_special_tokens=False) for piece in new]
        ends = np.cumsum([len(one) for one in made], dtype=np.int64) * 12
        ids = np.fromiter(chain.from_iterable(one.ids for one in made), np.int32)
        offsets = np.array([*chain.from_iterable(one.offsets for one in made)], np.int32).reshape(-1, 2)
        data = np.column_stack([ids, offsets]).tobytes()
        return (data[a:b] for a, b in zip([0, *ends], ends))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all tokens, and where each starts and ends in the joined texts."""
        parts = [part for text in texts for part in _MARK.split(text) if part]
        # Marks and texts that spell out another added token are the library's to split: they go there whole.
        whole = {i: part.encode() for i, part in enumerate(parts) if self.added.search(part)}
        found, per_part = pieces(["" if i in whole else part for i, part in enumerate(parts)])
        coded = found.dictionary_encode()
        place = {part: k for k, part in enumerate(dict.fromkeys(whole.values()), len(coded.dictionary))}
        known = [*self.cache.get_all(coded.dictionary.to_pylist(), self._encode), *self._encode([*place])]
        which = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        before = np.append(0, np.cumsum(per_part))[np.fromiter(whole, np.int64)]
        which = np.insert(which, before, [place[part] for part in whole.values()])

        tokens = np.frombuffer(b"".join(known), np.int32).reshape(-1, 3)
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 12
        ends = np.cumsum(sizes)
        width = tokens[ends - 1, 2].astype(np.int64)[which]
        made = gather_runs(tokens, (ends - sizes)[which], sizes[which])
        return made[:, 0], made[:, 1:] + np.repeat(np.cumsum(width) - width, sizes[which])[:, None]


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> OffsetEncoder:
    return OffsetEncoder(tokenizer_json)


def mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Whether each token lies in one of the spans; both are sorted and spans do not overlap."""
    first = np.searchsorted(offsets[:, 1], spans[:, 0], side="right")
    last = np.searchsorted(offsets[:, 0], spans[:, 1], side="left")
    steps = np.zeros(len(offsets) + 1, np.int64)
    np.add.at(steps, first, 1)
    np.add.at(steps, last, -1)
    return np.cumsum(steps[:-1]) > 0


def format_conversations(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per conversation: conv_id, formatted, ids, loss_mask (one flag a token, true for assistant texts).

    ``turns`` has conv_id, turn, role and text.  Null roles and texts count as empty; rows with an equal turn number are
    ordered by role and text, and all kept; a null conv_id is a conversation like any other.  A conversation is one
    training example and is rendered as a whole, so it has to fit into a task's memory.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = turns.sparkSession.sparkContext.broadcast(file.read())
    turn = F.struct(F.col("turn").cast("bigint"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
            made = [render([(t["role"], t["text"]) for t in turns]) for turns in batch.column("turns").to_pylist()]
            texts, spans = pa.array([text for text, _ in made], pa.string()), pa.array([s.ravel() for _, s in made], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), texts, spans], names=["conv_id", "formatted", "spans"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in text_slices(rendered(batches), "formatted", _SLICE_BYTES):
            texts, spans = batch.column("formatted").to_pylist(), batch.column("spans")
            ends = np.cumsum([len(text) for text in texts])
            ids, offsets = encoder.encode(texts)
            shift = np.repeat(np.append(0, ends[:-1]), spans.value_lengths().to_numpy() // 2)
            learnt = mask(offsets, spans.flatten().to_numpy().reshape(-1, 2) + shift[:, None])
            bounds = pa.array(np.append(0, np.searchsorted(offsets[:, 1], ends, side="right")), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("conv_id"),
                    batch.column("formatted"),
                    pa.ListArray.from_arrays(bounds, pa.array(ids)),
                    pa.ListArray.from_arrays(bounds, pa.array(learnt)),
                ],
                names=["conv_id", "formatted", "ids", "loss_mask"],
            )

    return whole.mapInArrow(run, "conv_id bigint, formatted string, ids array<int>, loss_mask array<boolean>")


def read_conversations(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """Read formatted conversations back and report, for each, digests of what they hold.

    conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of each turn), loss_chars and loss_sha256 (all text
    under the loss mask, decoded from the tokens), formatted_chars.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = formatted.sparkSession.sparkContext.broadcast(file.read())
    sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _library(shared.value)
        for batch in batches:
            rows = []
            for conv_id, text, ids, learn in zip(*(batch.column(c) for c in ("conv_id", "formatted", "ids", "loss_mask"))):
                ids, text = ids.values.to_numpy(), text.as_py()
                turns, flags = parse(text), np.concatenate([[False], learn.values.to_numpy(zero_copy_only=False), [False]])
                edges = np.flatnonzero(flags[1:] != flags[:-1]).reshape(-1, 2)
                texts = [library.decode(ids[a:b].tolist(), skip_special_tokens=False) for a, b in edges]
                learnt = "".join(map(unescape, texts))
                told = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((conv_id.as_py(), len(turns), sha256(told), len(learnt), sha256(learnt), len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return formatted.mapInArrow(run, schema)


def conversation_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format all conversations and report what reading them back gives."""
    path = english_tokenizer(tokenizer_dir)
    return read_conversations(format_conversations(turns, path), path)
