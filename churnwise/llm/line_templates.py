"""Removal of lines that follow a template found in several documents.

Lines are sorted into a tree of fixed depth: by their number of tokens, then
by their first LEAD tokens.  A token with a digit is a variable field there
and counts as the same as any other.  The commonest line of a leaf is a
template; a line that has equal tokens in at least SIMILAR of all places
belongs to it, and the places that differ are variable fields as well.  The
commonest line that is left is the next template, until every line has one.

The first document with a template, by doc_id, keeps its lines, and those of
later documents go, so copies of a document never wipe out each other's text.
Lines of fewer than SHORTEST tokens have too few fixed places for variable
fields, so each is a template of lines with just its tokens.  Ordinary short
sentences also recur, so a short line counts only if COMMON documents have it
and they are more than BEYOND times as many as its words would meet by chance.
A line of one word always meets as often as its word, and stays.

Everything here is DataFrame operations.  Only numbers are written and dealt
out for each line.  The tokens are needed again where a leaf holds different
lines of several documents, and only those lines are cut from the texts anew.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.rows import whole_row
from churnwise.session import new_work_dir

LEAD = 3
SHORTEST = 5
SIMILAR = 0.7
COMMON, BEYOND = 5, 10
# Commonest lines of a leaf that become templates at once at first; each further round takes this many times more.
AT_ONCE = 16
_TOKEN = r"[^ \t-\r]"
# A whole token with a digit in it; it can only begin where a token begins.
_FIELD = rf"(?<!{_TOKEN})[^ \t-\r0-9]*+[0-9]{_TOKEN}*+"
_OTHER_SPACE = r"[\t\x0B-\r]"


def _split_lines(text: Column) -> Column:
    """Lines of a text, with blanks as their only white space."""
    return F.split(F.when(text.rlike(_OTHER_SPACE), F.regexp_replace(text, _OTHER_SPACE, " ")).otherwise(text), "\n")


def _tokens(line: Column) -> Column:
    """Tokens of a line, variable fields replaced by a star."""
    masked = F.when(line.rlike("[0-9]"), F.regexp_replace(line, _FIELD, "<*>")).otherwise(line)
    return F.array_remove(F.split(masked, " "), "")


def _text_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _lines(docs: DataFrame) -> DataFrame:
    """document, text_key, place, leaf and own (the line's masked tokens) of every line of SHORTEST tokens or more.

    Lines of two tokens up to there have their exact tokens as ``short`` and neither leaf nor own.

    Rows that share a doc_id count as one document; one without a doc_id is known by its text.
    """

    def numbers(tokens: Column) -> Column:
        leaf = F.xxhash64(F.size(tokens), F.slice(tokens, 1, LEAD)).alias("leaf")
        return F.when(F.size(tokens) >= SHORTEST, F.struct(leaf, F.xxhash64(tokens).alias("own")))

    def exact(line: Column, of: Column) -> Column:
        tokens = F.array_remove(F.split(line, " "), "")
        return F.when(of.isNull() & F.size(tokens).between(2, SHORTEST - 1), tokens)

    def entry(line: Column, place: Column) -> Column:
        of = F.element_at(F.transform(F.array(_tokens(line)), numbers), 1)  # tokens are made once
        return F.element_at(F.transform(F.array(of), lambda of: F.struct(place.alias("place"), of.alias("of"), exact(line, of).alias("short"))), 1)

    document = F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text")).alias("document")
    split = docs.select(document, _text_key().alias("text_key"), F.explode(F.transform(_split_lines(F.col("text")), entry)).alias("l"))
    return split.filter("l.of is not null or l.short is not null").select("document", "text_key", "l.place", "l.of.*", "l.short")


def _common_short(lines: DataFrame) -> DataFrame:
    """short of the short lines that more documents have than chance explains."""
    found = lines.select("document", "short").distinct().groupBy("short").agg(F.count("*").alias("n"))
    words = found.select("short", "n", F.size("short").alias("size"), F.posexplode("short").alias("at", "word"))
    shares = words.groupBy("size", "at", "word").agg(F.sum("n").alias("with_word"))
    totals = F.broadcast(found.groupBy(F.size("short").alias("size")).agg(F.sum("n").alias("total")))  # a row a length
    common = words.filter(F.col("n") >= COMMON).join(shares, ["size", "at", "word"]).join(totals, "size")
    chance = F.exp(F.sum(F.log(F.col("with_word") / F.col("total")))) * F.first("total")
    return common.groupBy("short", "n").agg(chance.alias("chance")).filter(F.col("n") > BEYOND * F.col("chance")).select("short")


def _with_tokens(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """The given lines with their tokens, cut from the texts."""
    wanted = lines.groupBy("text_key").agg(F.collect_set(F.struct("document", "place", "leaf", "own")).alias("wanted"))
    texts = docs.select(_text_key().alias("text_key"), "text").join(wanted, "text_key")
    cut = lambda split: F.transform("wanted", lambda w: F.struct(w.alias("w"), F.get(split, w["place"]).alias("line")))
    found = texts.select("text_key", F.explode(F.element_at(F.transform(F.array(_split_lines(F.col("text"))), cut), 1)).alias("l"))
    return found.select("text_key", "l.w.*", _tokens(F.col("l.line")).alias("tokens"))


def _alike(a: Column, b: Column) -> Column:
    """Whether two lines of one length have equal tokens in enough places."""
    equal = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return equal >= SIMILAR * F.size(a)


def _templates(lines: DataFrame, written: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """own and template (the own of its template) of distinct lines: leaf, own, n, tokens."""
    found, most, turn = [], AT_ONCE, 0
    while not found or not lines.isEmpty():
        rank = F.row_number().over(Window.partitionBy("leaf").orderBy(F.desc("n"), F.desc("own")))
        top = lines.withColumn("rank", rank).filter(F.col("rank") <= most)
        ordered = top.groupBy("leaf").agg(F.sort_array(F.collect_list(F.struct("rank", "own", "tokens"))).alias("top"))
        add = lambda done, x: F.when(F.exists(done, lambda t: _alike(t["tokens"], x["tokens"])), done).otherwise(F.concat(done, F.array(x)))
        chosen = ordered.select("leaf", F.aggregate("top", F.slice("top", 1, 1), add).alias("chosen"))
        first = F.get(F.filter("chosen", lambda t: _alike(t["tokens"], F.col("tokens"))), F.lit(0))["own"]
        placed = written(lines.join(written(chosen, f"chosen-{turn}"), "leaf").select(*lines.columns, first.alias("template")), f"placed-{turn}")
        found.append(placed.filter("template is not null").select("own", "template"))
        lines, most, turn = placed.filter("template is null").drop("template"), most * AT_ONCE, turn + 1
    return reduce(DataFrame.unionAll, found)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines to leave out: text_key (of doc_id and text), places (line numbers from 0)."""
    spark = docs.sparkSession
    work = new_work_dir(spark, "line-templates")

    def written(table: DataFrame, name: str) -> DataFrame:
        """Cut here: a side of a join that is read from files can be split where a leaf or template is hot."""
        table.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    every = written(_lines(docs), "lines")
    lines, short = every.filter("short is null").drop("short"), every.filter("short is not null")
    several, varied = F.min("document") < F.max("document"), F.min("own") < F.max("own")
    leaves = lines.groupBy("leaf").agg(several.alias("several"), varied.alias("varied")).filter("several").drop("several")
    shared = written(lines.join(written(leaves, "leaves"), "leaf"), "shared")
    tokens = written(_with_tokens(docs, shared.filter("varied").drop("varied")), "tokens")
    of_own = tokens.groupBy("leaf", "own").agg(F.count("*").alias("n"), F.max("tokens").alias("tokens"))
    template = written(_templates(written(of_own, "distinct"), written), "leaf-templates")
    place = ["document", "text_key", "place"]
    same = shared.filter("not varied").select(*place, F.col("leaf").alias("template"))
    common = short.join(written(_common_short(short), "common-short"), "short").select(*place, F.xxhash64("short").alias("template"))
    placed = written(same.unionAll(common).unionAll(tokens.join(template, "own").select(*place, "template")), "templates")
    first = placed.groupBy("template").agg(several.alias("several"), F.min("document").alias("first")).filter("several").drop("several")
    again = placed.join(written(first, "first"), "template").filter(F.col("document") > F.col("first"))
    return again.groupBy("text_key").agg(F.collect_set("place").alias("places"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """All documents with their columns, ``text`` without lines whose template an earlier document has.

    ``docs`` has doc_id and text.  A null text stays null, an empty one empty; a document may lose all its lines and
    then has an empty text.  A template that only one document has is left as it is, and so are repetitions within the
    first document.
    """
    drops = repeated_lines(docs)
    kept = F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains("places", i))
    text = F.when(F.col("places").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    joined = docs.select(_text_key().alias("text_key"), whole_row(docs)).join(drops, "text_key", "left")
    return joined.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that repeat a template of another document: doc_id, text."""
    return drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
