"""Personal data in texts: fixed patterns, and identifiers found by their context.

E-mail addresses, IP addresses, payment cards and phone numbers have a form of
their own.  They also serve as seeds, and so do long mixtures of letters and digits,
as keys and tokens have them.  What stands around a seed is a lexical pattern:
the word and the signs before it and the sign after it, as in ``key = "..."``,
or two words before and one after where there are no such signs.

Patterns and identifiers make a graph.  In each round a pattern is as reliable as
the identifiers in it, seeds counting fully, and an identifier as reliable as the
patterns around it.  A pattern needs several different identifiers that are
reliable already.  Everything in the patterns that end up reliable is added as a
span of the kind ``id``, whatever its form.

Everything here is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.session import new_work_dir

# Where a pattern could begin at each of many characters in a row, a look behind lets it begin at the first only.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_NEEDS = {"email": "@", "phone": "+"}
# A run of letters, digits and signs that keys have, with a digit; it can only begin where a run begins.
_FIELD = r"(?<![A-Za-z0-9_/+-])[A-Za-z_/+-]*+[0-9][A-Za-z0-9_/+-]*+"
# An identifier of unknown form has at least so many characters and digits, and one that serves as a seed so many characters.
MIN_LENGTH, MIN_DIGITS, SEED_LENGTH = 8, 3, 20
ROUNDS = 3
# A pattern counts from so many different reliable identifiers on, and both are reliable from MIN_RELIABILITY on.
MIN_SEEDS = 5
MIN_RELIABILITY = 0.8


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return ~value.rlike(r"(?:^|\.)0*(?:[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _matches(text: Column, pattern: str) -> Column:
    """All matches as (start, end, value), in code points: the texts between them give the places."""
    entry = "array<struct<start:int,end:int,value:string>>"
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def placed(pairs: Column, start: Column) -> Column:
        def add(done: Column, pair: Column) -> Column:
            at = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], start) + F.length(pair["gap"])
            one = F.struct(at.alias("start"), (at + F.length(pair["value"])).alias("end"), pair["value"].alias("value"))
            return F.concat(done, F.array(one))

        return F.aggregate(pairs, F.array().cast(entry), add)

    def in_parts(pairs: Column) -> Column:
        # Each step copies what it has so far, so many matches are placed in as many parts as a part has matches.
        width = F.ceil(F.sqrt(F.size(pairs))).cast("int")
        parts = F.transform(F.sequence(F.lit(0), width - 1), lambda k: F.slice(pairs, k * width + 1, width))
        return _with(parts, lambda parts: F.flatten(F.zip_with(parts, starts(parts), placed)))

    def starts(parts: Column) -> Column:
        size = lambda part: F.aggregate(part, F.lit(0), lambda sum, p: sum + F.length(p["gap"]) + F.length(p["value"]))
        add = lambda done, part: F.concat(done, F.array(F.element_at(done, -1) + size(part)))
        return F.slice(F.aggregate(parts, F.array(F.lit(0)), add), 1, F.size(parts))

    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), found.alias("value")), lambda p: p["value"].isNotNull())
    return _with(pairs, lambda pairs: F.when(F.size(pairs) <= 50, placed(pairs, F.lit(0))).otherwise(in_parts(pairs)))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once."""
    return F.transform(F.array(value), use)[0]


def fixed_spans(text: Column) -> Column:
    """Spans of the four fixed kinds by start, then kind: array of (start, rank, kind, end, value)."""

    def spans(rank: int, kind: str) -> Column:
        def entry(m: Column) -> Column:
            named = {"start": m["start"], "rank": F.lit(rank), "kind": F.lit(kind), "end": m["end"], "value": m["value"]}
            return F.struct(*(value.alias(name) for name, value in named.items()))

        valid = F.filter(_matches(text, KINDS[kind]), lambda m: _valid(kind, m["value"]))
        may = text.contains(_NEEDS[kind]) if kind in _NEEDS else text.rlike("[0-9]")
        return F.when(may, F.transform(valid, entry)).otherwise(F.array().cast(_SPANS))

    return F.array_sort(F.concat(*(spans(rank, kind) for rank, kind in enumerate(KINDS))))


_SPANS = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


def _pattern(text: Column, start: Column, end: Column) -> Column:
    """What stands around a place, in lower case; NULL where there are neither telling signs nor two words before it."""
    left = F.lower(F.substring(text, F.greatest(start - 59, F.lit(1)), F.least(start, F.lit(60))))
    right = F.lower(F.substring(text, end + 1, F.lit(30)))
    word, signs = (F.regexp_extract(left, r"([\p{L}\p{N}_]+)([^\p{L}\p{N}_]*)$", k) for k in (1, 2))
    marked = F.concat(word, F.regexp_replace(signs, r"\s+", " "), F.lit("_"), F.regexp_extract(right, r"^[^\p{L}\p{N}\s]", 0))
    words = F.regexp_extract(left, r"([\p{L}\p{N}_]+\s+[\p{L}\p{N}_]+)\s+$", 1)
    plain = F.concat(F.regexp_replace(words, r"\s+", " "), F.lit(" _ "), F.regexp_extract(right, r"^\s+([\p{L}\p{N}]+)", 1))
    return F.when((word != "") & signs.rlike(r"""[=:"'`(<\[{#]"""), marked).when(words != "", plain)


def _reliable_patterns(edges: DataFrame) -> DataFrame:
    """Patterns whose identifiers are to be reported, from the graph of (pattern, value, seed, n)."""
    values = edges.groupBy("value").agg(F.max(F.col("seed").cast("double")).alias("reliability"))
    for turn in range(ROUNDS):
        weighed = edges.join(values, "value").groupBy("pattern").agg(
            (F.sum(F.col("reliability") * F.col("n")) / F.sum("n")).alias("confidence"),
            F.count_if(F.col("reliability") >= MIN_RELIABILITY).alias("known"),
        )
        patterns = weighed.filter(F.col("known") >= MIN_SEEDS).drop("known")
        if turn < ROUNDS - 1:
            mean = F.sum(F.coalesce("confidence", F.lit(0.0)) * F.col("n")) / F.sum("n")
            values = edges.join(patterns, "pattern", "left").groupBy("value").agg(F.when(F.max("seed"), 1.0).otherwise(mean).alias("reliability"))
    return patterns.filter(F.col("confidence") >= MIN_RELIABILITY).select("pattern")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: doc_id and spans, an array of (start, rank, kind, end) in code points, the end exclusive.

    Spans are sorted by start, then by kind (email, ip, card, phone, id).  A null or empty text has none.  Repeated rows
    get a row each.  A found identifier never overlaps a span of a fixed kind.
    """
    spark = docs.sparkSession
    work = f"{new_work_dir(spark, 'personal-data')}/spans"
    text = F.coalesce("text", F.lit(""))
    marked = docs.select(F.col("doc_id").cast("bigint"), text.alias("text"), F.explode(F.array(fixed_spans(text))).alias("fixed"))

    def unknown(found: Column) -> Column:
        long = lambda m: F.length(m["value"]) >= MIN_LENGTH
        digits = lambda m: F.length(F.regexp_replace(m["value"], "[^0-9]", "")) >= MIN_DIGITS
        apart = lambda m: ~F.exists("fixed", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))
        return F.filter(found, lambda m: long(m) & digits(m) & apart(m))

    letters = lambda m: m["value"].rlike("[A-Za-z]")
    seed = lambda m: (F.length(m["value"]) >= SEED_LENGTH) & letters(m)

    def nodes(found: Column, is_seed: Callable[[Column], Column]) -> Column:
        around = lambda m: _pattern(F.col("text"), m["start"], m["end"])
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.xxhash64(m["value"]).alias("value"), around(m).alias("pattern"), is_seed(m).alias("seed")))

    others = F.when(F.col("text").rlike("[0-9]"), nodes(unknown(_matches(F.col("text"), _FIELD)), seed))
    marked.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "fixed", nodes(F.col("fixed"), lambda m: F.lit(True)).alias("seeds"), others.alias("others")
    ).write.parquet(work)
    found = spark.read.parquet(work)
    edges = found.select(F.explode("seeds").alias("v")).unionAll(found.select(F.explode("others"))).filter("v.pattern is not null")
    edges = edges.groupBy("v.pattern", "v.value", "v.seed").agg(F.count("*").alias("n"))
    new = found.select("row", F.explode("others").alias("v")).join(_reliable_patterns(edges), F.col("v.pattern") == F.col("pattern"))
    entry = F.struct(F.col("v.start").alias("start"), F.lit(len(KINDS)).alias("rank"), F.lit("id").alias("kind"), F.col("v.end").alias("end"))
    new = new.groupBy("row").agg(F.collect_list(entry).alias("new"))
    fixed = F.transform("fixed", lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["kind"].alias("kind"), s["end"].alias("end")))
    spans = F.array_sort(F.when(F.col("new").isNull(), fixed).otherwise(F.concat(fixed, "new")))
    return found.join(new, "row", "left").select("doc_id", spans.alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the fixed kinds, a digest of their spans, and all spans as text."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    fixed = F.filter("spans", lambda s: s["kind"] != "id")
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    digest, all_spans = F.sha2(told(fixed), 256).alias("base_sha256"), told(F.col("spans")).alias("spans")
    return found.select("doc_id", *map(count, KINDS), digest, all_spans, F.size("spans").cast("long").alias("n_spans"))
