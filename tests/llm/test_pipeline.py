"""Every stage of the corpus pipeline on odd rows, and on none."""

import random
import tempfile

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string"


def prose(draw, words):
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 9))) for _ in range(words))


def folder_of(spark, texts, items):
    folder = tempfile.mkdtemp(prefix="churnwise-corpus-")
    rows = [(i, t, lang, source, len(t or ""), "own") for i, t, lang, source in texts]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_keeps_what_it_should(spark):
    draw = random.Random(1)
    clean = [prose(draw, 60) for _ in range(12)]
    item, passage = prose(draw, 30), prose(draw, 12)
    texts = [(i, t, "en", "web") for i, t in enumerate(clean)]
    texts += [(20, clean[0], "en", "web"), (20, clean[0], "en", "web")]  # a copy, twice with one id
    texts += [(21, clean[1] + " " + item, None, None), (22, prose(draw, 50) + "\n" + passage, "en", "web"), (23, prose(draw, 50) + "\n" + passage, "en", "web")]
    texts += [(30, None, "en", "web"), (31, "", None, "web"), (32, "too short", "en", None), (None, prose(draw, 40), "en", "web"), (33, prose(draw, 20_000), "en", "web")]
    folder = folder_of(spark, texts, [(1, item), (2, None)])
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder).checkpoint()
        assert result.columns == docs.columns and {r.key for r in result.collect()} == {"own"}, name
        docs = result
        kept.append(sorted((r.doc_id for r in docs.collect()), key=str))
    good, lines, near, clear = kept
    assert not {30, 31, 32} & set(good) and {*range(12), 20, 21, 22, 23, 33, None} == set(good) and lines == good
    # All lines of the copies went in the stage before; of texts without words one stays.
    assert near == sorted({*range(12), 20, 21, 22, 23, 33, None}, key=str) and clear == [i for i in near if i != 21]
    found = {r.doc_id: r for r in docs.collect()}
    assert found[20].text == "" and passage in found[22].text and passage not in found[23].text and found[23].n_chars == len(found[23].text)
    coded = corpus_pipeline.run(spark, folder)
    assert {r.doc_id: bytes(r.decoded).decode() for r in coded.collect()} == {i: r.text for i, r in found.items()}


def test_empty_tables(spark):
    folder = folder_of(spark, [], [])
    assert corpus_pipeline.run(spark, folder).count() == 0
