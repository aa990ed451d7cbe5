"""Quality rules: fixed rules first, then robust multivariate outliers per language and source.

Each document that passes the fixed rules becomes a short vector of
transformed text statistics.  For every language and source the centre and
covariance are those of the half of documents with the smallest determinant
(minimum covariance determinant, by concentration steps), so junk cannot
shift them.  Documents whose Mahalanobis distance from their own group is too
large are rejected.

A concentration step needs one pass: documents are summed by group and
distance bin, the bins are small tables, and the closest ones that hold the
half give the next estimate.  No group is ever gathered in one task.
Everything here is DataFrame operations.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.rows import whole_row
from churnwise.operators.common import bounded_broadcast
from churnwise.session import new_work_dir

_SPACE = r"[ \t-\r]"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
# Words of typical text added to each rate, so that short texts do not scatter more than long ones.
PRIOR_WORDS = 50
STATISTICS = ("word_length", "symbols", "marks", "repeated_lines", "repeated_words")
# Least standard deviation of each statistic: smaller differences never make an outlier.
LEAST_SPREAD = (0.05, 0.05, 0.1, 0.1, 0.1)
STEPS = 4
BINS_PER_DOUBLING = 4
# Squared distance, in units of the group's median one, from which a document is an outlier.
MAX_DISTANCE = 80.0
# So many groups of language and source at most have their estimates sent to every task; more are joined by a shuffle.
GROUPS = 50_000


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """Words in windows of WINDOW words that occur twice or more in the text.

    Windows are sorted by their 64-bit hash, so equal ones are neighbours; the places of those are sorted again, and
    each adds the words up to the next place, WINDOW at most.
    """
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def places(window: Column) -> Column:
        pairs = F.array_sort(F.transform(window, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = lambda p: F.filter(
            p, lambda x, k: (x["h"] == F.get(p, k - 1)["h"]) | (x["h"] == F.get(p, k + 1)["h"])
        )
        return _let(pairs, lambda p: F.array_sort(F.transform(again(p), lambda x: x["i"])))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda n, x: n + x)

    several = lambda window: F.when(F.size(F.array_distinct(window)) == F.size(window), 0).otherwise(_let(places(window), covered))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(_let(hashes, several))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_marks and base_failed; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    without = lambda characters: F.length(text) - F.length(F.translate(text, characters, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    counted = docs.withColumns(
        {
            "__words": F.array_remove(F.split(text, f"{_SPACE}+"), ""),
            "word_chars": (F.length(text) - without(" \t\n\x0b\x0c\r")).cast("long"),
            "n_symbols": without("#*$%&|<>").cast("long"),
            "n_marks": F.length(F.regexp_replace(text, r"[\p{L}\p{N}\s]+", "")).cast("long"),
            "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        }
    )
    counted = counted.withColumns(
        {"n_words": F.size("__words").cast("long"), "n_repeat_words": _let(F.col("__words"), _repeated_words).cast("long")}
    ).drop("__words")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def _vector() -> list[Column]:
    """The transformed statistics: a logarithm for lengths, square roots for rates that are mostly near zero."""
    words = F.col("n_words") + PRIOR_WORDS
    return [
        F.log((F.col("word_chars") + 6 * PRIOR_WORDS) / words),
        F.sqrt(F.col("n_symbols") / words),
        F.sqrt(F.col("n_marks") / words),
        F.sqrt(F.col("n_dup_lines") / (F.col("n_dup_lines") + 5)),
        F.sqrt(F.col("n_repeat_words") / words),
    ]


def _distance(centre: list[Column], factor: list[list[Column]], x: list[Column]) -> Column:
    """Squared Mahalanobis distance, by solving with the Cholesky factor row by row."""
    solved: list[Column] = []
    for i, row in enumerate(factor):
        rest = reduce(add, (row[j] * solved[j] for j in range(i)), F.lit(0.0))
        solved.append((x[i] - centre[i] - rest) / row[i])
    return reduce(add, (s * s for s in solved))


def _estimates(groups: DataFrame, keys: list[str]) -> DataFrame:
    """Centre m0.. and Cholesky factor l00, l10.. of each group from its sums n, s0.., p00, p10..."""
    size = range(len(STATISTICS))
    groups = groups.select(*keys, "n", *((F.col(f"s{i}") / F.col("n")).alias(f"m{i}") for i in size), *(f"p{i}{j}" for i in size for j in range(i + 1)))
    for j in size:
        for i in range(j, len(STATISTICS)):
            value = F.col(f"p{i}{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}")
            value = reduce(lambda v, k: v - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j), value)
            if i == j:  # never less than the least spread
                groups = groups.withColumn(f"l{j}{j}", F.sqrt(F.greatest(value, F.lit(0.0)) + LEAST_SPREAD[j] ** 2))
            else:
                groups = groups.withColumn(f"l{i}{j}", value / F.col(f"l{j}{j}"))
    return groups.select(*keys, *(f"m{i}" for i in size), *(f"l{i}{j}" for i in size for j in range(i + 1)))


def robust_distances(vectors: DataFrame, keys: list[str], work: str) -> DataFrame:
    """Add ``distance``: squared Mahalanobis distance from the group's robust estimate, in units of its median.

    ``vectors`` has the statistics x0.. and the group's key columns, none of them null.
    """
    spark = vectors.sparkSession
    size = range(len(STATISTICS))
    x = [F.col(f"x{i}") for i in size]
    sums = [F.count("*").alias("n"), *(F.sum(x[i]).alias(f"s{i}") for i in size), *(F.sum(x[i] * x[j]).alias(f"p{i}{j}") for i in size for j in range(i + 1))]
    names = ["n", *(f"s{i}" for i in size), *(f"p{i}{j}" for i in size for j in range(i + 1))]
    # The first centre is the median of each statistic, with the least spreads as scales.
    centre = vectors.groupBy(keys).agg(*(F.percentile_approx(x[i], 0.5, 1000).alias(f"m{i}") for i in size))
    scales = {f"l{i}{j}": F.lit(LEAST_SPREAD[i] if i == j else 0.0) for i in size for j in range(i + 1)}
    estimate = centre.withColumns(scales)
    inner = Window.partitionBy(keys).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    for step in range(STEPS + 1):
        estimate.write.parquet(f"{work}/estimate-{step}")  # a row a group: later steps start from it
        estimate = spark.read.parquet(f"{work}/estimate-{step}")
        own = _distance([F.col(f"m{i}") for i in size], [[F.col(f"l{i}{j}") for j in range(i + 1)] for i in size], x)
        far = vectors.join(bounded_broadcast(estimate, GROUPS), keys).withColumn("d", own)
        bins = far.withColumn("bin", F.floor(F.log2(F.col("d") + 1e-6) * BINS_PER_DOUBLING)).groupBy(*keys, "bin").agg(*sums)
        bins = bins.withColumn("before", F.coalesce(F.sum("n").over(inner), F.lit(0)))
        bins = bins.withColumn("all", F.sum("n").over(Window.partitionBy(keys)))
        half = bins.filter(2 * F.col("before") < F.col("all"))
        if step < STEPS:
            estimate = _estimates(half.groupBy(keys).agg(*(F.sum(name).alias(name) for name in names)), keys)
    # The bin that completes the half holds the median distance.
    median = half.groupBy(keys).agg(F.pow(F.lit(2.0), (F.max("bin") + 1) / BINS_PER_DOUBLING).alias("median"))
    median.write.parquet(f"{work}/median")
    return far.join(bounded_broadcast(spark.read.parquet(f"{work}/median"), GROUPS), keys).withColumn("distance", F.col("d") / F.greatest("median", F.lit(1.0)))


def judge(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, distance.

    Documents that fail the fixed rules are not kept and have no distance.  A null language or source is a group like
    any other.  A group of one or a few documents has a spread of at least LEAST_SPREAD, so its members are kept.
    Repeated rows get a row each.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "quality")
    keys = ["lang", "source"]
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    groups = [F.coalesce(F.col(k).cast("string"), F.lit("\0")).alias(k) for k in keys]
    counted = text_statistics(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", *groups))
    counted.select(*names, *keys, *(v.alias(f"x{i}") for i, v in enumerate(_vector()))).write.parquet(f"{work}/statistics")
    counted = spark.read.parquet(f"{work}/statistics")
    judged = robust_distances(counted.filter("not base_failed"), keys, work)
    passed = judged.select(*names, (F.col("distance") <= MAX_DISTANCE).alias("kept"), "distance")
    failed = counted.filter("base_failed").select(*names, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance"))
    return passed.unionAll(failed)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that :func:`judge` keeps, with all their columns.

    Rows are matched by a key of text, language and source, which decide the verdict alone.
    """
    key = F.xxhash64("text", "lang", "source")
    judged = judge(docs.select(key.alias("doc_id"), "text", "lang", "source"))
    good = judged.filter("kept").select(F.col("doc_id").alias("key")).distinct()
    return docs.select(key.alias("key"), whole_row(docs)).join(good, "key", "left_semi").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every document, with the statistics behind it."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet"))
