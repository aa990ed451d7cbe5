"""Token alignment against the tokenizer libraries and plain Python loops."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer
from sentencepiece import SentencePieceProcessor

from churnwise.llm import alignment as A
from churnwise.llm.token_counts import byte_letters, english_tokenizer

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up texts: scripts, runs of blanks, control characters, special strings, one without blanks and a long one.
TEXTS = [
    "Plain words, then more.", "  two  blanks  ", " ", "\t\n\r\n x", "naïve café – 東京 🙂🙂", "<|endoftext|> <s> </s> <unk>", "a▁b", "", None,
    "x" * 3000, "zero\0byte", "same text", "same text", "word and number 12345 " * 5000, "ﬁ ligature and　space",
]


def test_common_ends_match_a_set_intersection():
    for seed in range(100):
        random = np.random.default_rng(seed)
        a, b = (np.unique(random.integers(0, 300, random.integers(0, 200))) for _ in "ab")
        i, j = A.common_ends(a, b, piece=1 + seed % 9)
        shared = np.intersect1d(a, b)
        assert np.array_equal(a[i], shared) and np.array_equal(b[j], shared)


def plain(texts):
    library, pieces = Tokenizer.from_file(english_tokenizer()), SentencePieceProcessor(model_file=MODEL)
    library.encode_special_tokens = True
    letters = byte_letters()
    names = {i: token for token, i in library.get_vocab().items()}
    bytes_a = lambda i: bytes(letters[c] for c in names[i])
    bytes_b = lambda i: bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    docs, counts = [], Counter()
    for text in texts:
        whole = f" {text or ''}"
        sides = []
        for ids, spell in ((library.encode(whole, add_special_tokens=False).ids, bytes_a), (pieces.encode(text or ""), bytes_b)):
            spelled = [spell(i) for i in ids]
            sides.append((ids, np.cumsum([len(s) for s in spelled]).tolist(), b"".join(spelled) == whole.encode()))
        (a, ends_a, good_a), (b, ends_b, good_b) = sides
        if not text or not good_a or not good_b:
            docs.append(None)
            continue
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            to_i, to_j = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, a[i:to_i])) + "|" + ",".join(map(str, b[j:to_j])))
            links.append((a[to_i - 1], b[to_j - 1]))
            i, j = to_i, to_j
        docs.append((len(a), len(b), groups, links))
        counts.update(links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    out = []
    for k, doc in enumerate(docs):
        if doc is None:
            out.append((k, 0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = doc
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        out.append((k, n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest))
    return out


def test_alignment_matches_plain_loops(spark):
    texts = [t for t in TEXTS if t is None or len(t) < 10_000] + ["word and number 12345 " * 100]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    linked = A.token_links(docs, english_tokenizer(), MODEL).checkpoint()
    got = sorted(map(tuple, A.alignment_digests(linked, A.link_counts(linked)).collect()))
    assert got == plain(texts)


def test_long_texts_and_empty_tables(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    rows = {r.doc_id: r for r in A.align_tokens(docs, english_tokenizer(), MODEL).collect()}
    for k, text in enumerate(TEXTS):
        assert sum(rows[k].a_sizes) == len(rows[k].a_ids) and sum(rows[k].b_sizes) == len(rows[k].b_ids)
        assert bool(rows[k].a_ids) == bool(text and text != "a▁b")
    none = A.token_links(docs.limit(0), english_tokenizer(), MODEL)
    assert A.alignment_digests(none, A.link_counts(none)).count() == 0
