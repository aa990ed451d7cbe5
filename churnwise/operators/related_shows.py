"""Shows that the same viewers watch, to choose what to offer a subscriber next."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEPT = 10

# Viewing rows whose pairs of shows are made and counted in one task; a row makes about as many pairs as its viewer has shows.
ROWS_PER_TASK = 100_000


def association(shared: Column, a: Column, b: Column, n: Column) -> Column:
    """Log-likelihood ratio of two shows with ``a`` and ``b`` of ``n`` viewers, ``shared`` of them in common.

    The terms are added in one order whichever show comes first, so both sides get exactly the same number.
    """
    few, many = F.least(a, b), F.greatest(a, b)
    total = n.cast("double")
    groups = [
        (shared, few * (many / total)),
        (few - shared, few * ((n - many) / total)),
        (many - shared, many * ((n - few) / total)),
        (n - few - many + shared, (n - few) * ((n - many) / total)),
    ]
    terms = [F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0.0) for seen, expected in groups]
    return 2 * (terms[0] + terms[1] + terms[2] + terms[3])


def related_shows(video_sessions: DataFrame) -> DataFrame:
    """Per show, the KEPT shows most strongly watched by the same viewers (devices), from all days.

    Two shows are related if more viewers watched both than chance makes likely.  Ties go to the smaller id in byte order.
    Rows without a show or a viewer don't count, and repeated rows change nothing.

    Shows with exactly the same viewers relate to all others alike, so one of them stands for all while pairs are counted.
    A viewer of very many shows that hardly anyone else watches then gives few pairs; pairs are counted before the shuffle.
    Viewers are dealt over tasks by the number of rows: their lists of shows are small, but the pairs made from them are not.
    """
    watched = video_sessions.select("container_id", "uuid").filter("container_id IS NOT NULL AND uuid IS NOT NULL").distinct()
    # The same viewers: as many, with the same two checksums of 64 bits.
    alike = ["viewers", "sum_1", "sum_2"]
    sums = [F.bit_xor(F.xxhash64("uuid", F.lit(i))).alias(f"sum_{i}") for i in (1, 2)]
    shows = watched.groupBy("container_id").agg(F.count("*").alias("viewers"), *sums)
    in_class = F.row_number().over(Window.partitionBy(*alike).orderBy("container_id"))
    # A show isn't related to itself, so one more than KEPT is needed of its own class.
    members = shows.withColumn("_place", in_class).filter(F.col("_place") <= KEPT + 1)
    leaders = members.filter("_place = 1").select(F.col("container_id").alias("leader"), *alike)
    members = members.join(leaders, alike).select(F.col("leader").alias("other"), F.col("container_id").alias("related_id"))

    seen = watched.join(leaders.select(F.col("leader").alias("container_id"), "viewers"), "container_id")
    tasks = max(1, math.ceil(video_sessions.count() / ROWS_PER_TASK))
    per_viewer = seen.repartition(tasks, "uuid").groupBy("uuid").agg(F.sort_array(F.collect_list(F.struct("container_id", "viewers"))).alias("shows"))
    first = per_viewer.select("shows", F.posexplode("shows").alias("at", "x"))
    # From the show itself on: its pair with itself stands for the other shows of its class.
    both = first.select("x", F.explode(F.slice("shows", F.col("at") + 1, F.size("shows"))).alias("y"))
    # Plain columns take less memory per counted pair than the two structs.
    both = both.select(F.col("x.container_id").alias("x"), F.col("x.viewers").alias("a"), F.col("y.container_id").alias("y"), F.col("y.viewers").alias("b"))
    pairs = both.groupBy("x", "a", "y", "b").agg(F.count("*").alias("shared"))
    n = watched.agg(F.count_distinct("uuid").alias("n")).scalar()
    a, b = F.col("a"), F.col("b")
    pairs = pairs.withColumn("n", n).filter(F.col("shared") * F.col("n") > a * b)
    pairs = pairs.select("x", "y", "shared", association(F.col("shared"), a, b, F.col("n")).alias("strength"))

    sides = F.when(F.col("x") == F.col("y"), F.array(F.struct("x", "y"))).otherwise(F.array(F.struct("x", "y"), F.struct(F.col("y").alias("x"), F.col("x").alias("y"))))
    directed = pairs.select(F.explode(sides).alias("p"), "shared", "strength").select(F.col("p.x").alias("leader"), F.col("p.y").alias("other"), "shared", "strength")

    def strongest(rows: DataFrame, by: str) -> DataFrame:
        order = Window.partitionBy("leader").orderBy(F.desc("strength"), by)
        return rows.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= KEPT + 1)

    # A class has no member before its leader, so the strongest shows are in the strongest classes.
    found = strongest(strongest(directed, "other").drop("place").join(members, "other"), "related_id")
    lists = found.groupBy("leader").agg(F.sort_array(F.collect_list(F.struct("place", "related_id", "shared", "strength"))).alias("related"))
    own = F.slice(F.filter("related", lambda r: r["related_id"] != F.col("container_id")), 1, KEPT)
    every = shows.join(leaders, alike).join(lists, "leader").select("container_id", F.posexplode(own).alias("at", "r"))
    return every.select("container_id", "r.related_id", (F.col("at") + 1).alias("position"), "r.shared", "r.strength")


RELATED_SHOWS_SQL = """
WITH watched AS (
  SELECT DISTINCT container_id, uuid FROM video_sessions WHERE container_id IS NOT NULL AND uuid IS NOT NULL
), shows AS (
  SELECT container_id, count(*) AS viewers FROM watched GROUP BY 1
), pairs AS (
  SELECT x.container_id, y.container_id AS related_id, count(*) AS o1
  FROM watched x JOIN watched y ON x.uuid = y.uuid AND x.container_id != y.container_id
  GROUP BY 1, 2
), counts AS (
  SELECT p.*, least(a.viewers, b.viewers) AS few, greatest(a.viewers, b.viewers) AS many,
         (SELECT count(DISTINCT uuid) FROM watched) AS n
  FROM pairs p JOIN shows a USING (container_id) JOIN shows b ON b.container_id = p.related_id
), groups AS (
  SELECT *, few - o1 AS o2, many - o1 AS o3, n - few - many + o1 AS o4 FROM counts WHERE o1 * n > few * many
), scored AS (
  SELECT container_id, related_id, o1 AS shared, 2 * (
      o1 * ln(o1 * n / (few * many))
      + CASE WHEN o2 > 0 THEN o2 * ln(o2 * n / (few * (n - many))) ELSE 0 END
      + CASE WHEN o3 > 0 THEN o3 * ln(o3 * n / (many * (n - few))) ELSE 0 END
      + CASE WHEN o4 > 0 THEN o4 * ln(o4 * n / ((n - few) * (n - many))) ELSE 0 END) AS strength
  FROM groups
)
SELECT container_id, related_id, row_number() OVER (
    PARTITION BY container_id ORDER BY strength DESC, related_id)::INTEGER AS position, shared, strength
FROM scored QUALIFY position <= 10
"""
