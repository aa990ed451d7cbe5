"""Exact copies of texts, found by a content sort.

Rows are dealt out by ranges of their text's opening characters and a hash,
whose limits Spark takes from a sample, and each partition is sorted on disk
where memory is short.  Equal texts then stand next to each other, and a text
is compared in full with its neighbour only where opening and hash agree.

A text that makes up a large part of all rows is cut into slices by document
id first, so no task gets it whole.  Each slice gives one summary row, and
these rows are put together at the end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.rows import whole_row
from churnwise.session import new_work_dir

# Characters of a text that the ranges are made of; the hash tells texts with the same opening apart.
OPENING = 16
# A text is cut into slices where it has more rows than this, and more than one in HEAVY_TEXTS of all rows.
SLICE_ROWS = 250
# So many texts at most can be that frequent, whatever the corpus; their list is small enough for every task.
HEAVY_TEXTS = 10_000


def exact_copies(docs: DataFrame, keep_largest: bool = False, normalise: Callable[[Column], Column] | None = None) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they agree in full after ``normalise``, which changes a text column (by default nothing).  Of equal
    texts the row with the smallest doc_id stays, or the largest with ``keep_largest``; ``keep_id`` is its doc_id and
    ``group_size`` the rows with that text.  A null text counts as empty.  A null doc_id stays only where no row of the
    text has another; of rows that agree in text and doc_id one is ``kept``.  Other columns are not read.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), (normalise(text) if normalise else text).alias("text"))
    rows = rows.withColumn("hash", F.xxhash64("text"))
    slice_rows = max(SLICE_ROWS, docs.count() // HEAVY_TEXTS)
    frequent = rows.groupBy("hash").agg(F.count("*").alias("rows")).filter(F.col("rows") > slice_rows)
    slices = frequent.select("hash", F.ceil(F.col("rows") / slice_rows).alias("slices"))
    cut = rows.join(F.broadcast(slices), "hash", "left")
    cut = cut.withColumn("slice", F.coalesce(F.pmod(F.xxhash64("doc_id"), "slices"), F.lit(0)))

    place = [F.substring("text", 1, OPENING).alias("opening"), "hash", "slice"]
    dealt = cut.select("*", place[0]).repartitionByRange("opening", "hash", "slice")
    # The window is finer than the ranges, so it reads them as they are: rows move once.
    equal = Window.partitionBy("opening", "hash", "slice", "text")
    order = equal.orderBy(F.desc_nulls_last("doc_id") if keep_largest else F.asc_nulls_last("doc_id"))
    found = dealt.select(
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        F.row_number().over(order).alias("place"),
        F.first("doc_id").over(order).alias("keep_id"),
        F.count("*").over(equal).alias("group_size"),
        F.col("slices").isNotNull().alias("sliced"),
    )
    work = new_work_dir(spark, "exact-copies")
    found.write.parquet(f"{work}/sorted")
    found = spark.read.parquet(f"{work}/sorted")

    best = F.max("keep_id") if keep_largest else F.min("keep_id")
    whole = found.filter("sliced and place = 1").groupBy("text_sha256").agg(best.alias("best"), F.sum("group_size").alias("size"))
    joined = found.join(F.broadcast(whole), "text_sha256", "left")
    keep_id = F.when(F.col("size").isNull(), F.col("keep_id")).otherwise(F.col("best"))
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("size", "group_size").alias("group_size"),
        ((F.col("place") == 1) & F.col("doc_id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, keep_largest: bool = False) -> DataFrame:
    """One document of each text, with all its columns; which one stays is as in :func:`exact_copies`."""
    keyed = docs.select(F.col("doc_id").cast("bigint").alias("id"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha"), whole_row(docs))
    kept = exact_copies(docs, keep_largest).filter("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("sha"))
    same = (keyed["sha"] == kept["sha"]) & keyed["id"].eqNullSafe(kept["kept_id"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["sha"]).select("row.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The copies of every document; of equal texts the newest document, with the largest id, stays."""
    return exact_copies(spark.read.parquet(f"{folder}/documents.parquet"), keep_largest=True)
