"""Collocations against counts of all phrases in plain Python dictionaries."""

import random
import re
from collections import Counter, defaultdict

import pytest

from churnwise.llm.collocations import collocations

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def made_up_documents():
    """Words of very uneven frequency, set phrases, odd separators, and rows without text or language."""
    pick = random.Random(5)
    words = [f"w{k}" for k in range(30) for _ in range(30 - k)] + ["Ä", "é" * 40, "long-word" * 12, "new york city", "NEW YORK", "a b"]
    docs = []
    for i in range(150):
        parts = [pick.choice(words) + pick.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]) for _ in range(pick.randrange(200))]
        docs.append((i, "".join(parts), pick.choice(["en", "de", "", None]), "extra"))
    docs += [(1, None, "en", None), (None, "", "en", None), (7, "one", "xx", None), docs[0], docs[0]]
    docs.append((9, "again and " * 30_000, "long", None))
    return docs


def expected(docs, min_count, top):
    found, n = defaultdict(Counter), Counter()
    for _, text, lang, _ in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, 5):
                found[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in found.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        inside = {p[i : i + m] for p, a in phrases.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if 100 * a >= 80 * phrases[p[i : i + m]]}
        ranked = []
        for p, a in phrases.items():
            if p not in inside:
                score, _, l, r = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


@pytest.mark.parametrize("range_words, top", [(1 << 20, 2000), (700, 2000), (5000, 7)])
def test_collocations_match_plain_counts(spark, range_words, top):
    docs = made_up_documents()
    table = spark.createDataFrame(docs, "doc_id bigint, text string, lang string, n string").repartition(4)
    got = sorted(map(tuple, collocations(table, min_count=6, top=top, range_words=range_words).collect()))
    want = expected(docs, 6, top)
    assert len(want) > 20 and got == want


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "doc_id bigint, text string, lang string")).count() == 0
