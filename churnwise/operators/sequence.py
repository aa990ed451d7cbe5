"""Ordered neighbours within a key, safe for hot keys.

Event logs are read in order per key (user, subscription): the previous and
next event, and the position of each event.  A plain window partitioned by
the key sends every event of a key to one task, and a single client that
resends thousands of receipts would make that task hold a large share of the
log.  Here each key is cut into chunks of a coarse, order-preserving value
(for example the day of the event):

1. a window over (key, chunk) gives the local previous/next values and the
   local position;
2. an aggregate gives one row per (key, chunk) with the chunk's size, first
   and last event (combined map-side, so only partial summaries are
   shuffled, not the events a second time), and a window over these small
   rows per key links each chunk to the neighbouring chunks and sums the
   sizes of the chunks before it;
3. the chunk rows are joined back on (key, chunk), the partitioning the
   events already have, which fixes the first and last event of each chunk
   and turns local positions into positions within the key.

The result equals a window over the key ordered by ``order``, while the
largest unit of work is one chunk of one key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_seq_chunk"
_POS = "_seq_pos"


def ordered_neighbours(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    *,
    lag: Mapping[str, str] | None = None,
    lead: Mapping[str, str] | None = None,
    position: str | None = None,
) -> DataFrame:
    """Add previous/next values and positions within each key.

    ``order`` names columns sorted ascending; they must hold no NULL and make
    the order total (end with a unique tie-break).  ``chunk`` must not
    decrease along that order within a key.  ``lag``/``lead`` map an output
    column to the source column read from the previous/next row; a NULL
    ``key`` value forms its own group.  ``position`` names a 1-based row
    number column.
    """
    lag = dict(lag or {})
    lead = dict(lead or {})
    sources = sorted(set(lag.values()) | set(lead.values()))
    # Keys are made NULL-free (flag plus value) so that the join back is a
    # plain equi-join on the columns the data is already partitioned by.
    key_cols: list[str] = []
    key_exprs = []
    for i, k in enumerate(key):
        key_exprs += [F.col(k).isNull().alias(f"_seq_k{i}n"), F.coalesce(F.col(k), _neutral(df, k)).alias(f"_seq_k{i}v")]
        key_cols += [f"_seq_k{i}n", f"_seq_k{i}v"]
    keyed = df.select("*", *key_exprs, chunk.alias(_CHUNK))

    part = [*key_cols, _CHUNK]
    w = Window.partitionBy(*part).orderBy(*order)
    payload = F.struct(*[F.col(c) for c in sources]) if sources else F.lit(None)
    # One shuffle of the rows on (key, chunk); every function below shares
    # that partitioning and sort, so they run in a single window operator.
    local = keyed.select(
        "*",
        F.row_number().over(w).alias(_POS),
        *[F.lag(src).over(w).alias(f"_seq_lag_{out}") for out, src in lag.items()],
        *[F.lead(src).over(w).alias(f"_seq_lead_{out}") for out, src in lead.items()],
    )
    # The chunk summary is an aggregate: each input split sends one partial
    # row per (key, chunk), so the events are shuffled only once.
    by = F.struct(*[F.col(c) for c in order])
    summary = keyed.groupBy(*part).agg(
        F.count(F.lit(1)).alias("_seq_n"),
        F.min_by(payload, by).alias("_seq_first"),
        F.max_by(payload, by).alias("_seq_last"),
    )
    wk = Window.partitionBy(*key_cols).orderBy(_CHUNK)
    chunks = summary.select(
        *part,
        "_seq_n",
        F.lag("_seq_last").over(wk).alias("_seq_prev"),
        F.lead("_seq_first").over(wk).alias("_seq_next"),
        F.coalesce(F.sum("_seq_n").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_seq_off"),
    )

    joined = local.join(chunks, on=[*key_cols, _CHUNK], how="inner")
    is_first = F.col(_POS) == 1
    is_last = F.col(_POS) == F.col("_seq_n")
    outputs = [
        *[F.when(is_first, F.col("_seq_prev")[src]).otherwise(F.col(f"_seq_lag_{name}")).alias(name)
          for name, src in lag.items()],
        *[F.when(is_last, F.col("_seq_next")[src]).otherwise(F.col(f"_seq_lead_{name}")).alias(name)
          for name, src in lead.items()],
    ]
    if position:
        outputs.append((F.col("_seq_off") + F.col(_POS)).cast("bigint").alias(position))
    return joined.select(*df.columns, *outputs)


def _neutral(df: DataFrame, name: str) -> Column:
    """A constant of the column's type to stand in for NULL next to a flag."""
    dtype = df.schema[name].dataType.simpleString()
    if dtype == "string":
        return F.lit("")
    if dtype in ("bigint", "int", "smallint", "tinyint"):
        return F.lit(0).cast(dtype)
    if dtype.startswith("timestamp"):
        return F.lit("1970-01-01 00:00:00").cast(dtype)
    if dtype == "date":
        return F.lit("1970-01-01").cast("date")
    return F.lit(None).cast(dtype)


def day_chunk(c: str) -> Column:
    """Days since 1970 of a time: the default chunk of an event log."""
    return F.datediff(F.to_date(F.col(c)), F.lit("1970-01-01").cast("date"))


def running_max_before(
    df: DataFrame, key: str, order: str, value: str, out: str, chunks: int = 4096
) -> DataFrame:
    """The greatest ``value`` among earlier rows of the same key (``order`` ascending, unique).

    ``order`` is numeric.  Its range is cut into at most ``chunks`` equal
    slices: a window over (key, slice) gives the running maximum inside the
    slice, and a window over the per-slice maxima of each key (at most
    ``chunks`` rows per key) gives the maximum of all earlier slices.  NULL
    keys are not grouped (the key must be non-NULL).
    """
    bounds = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return df.withColumn(out, F.lit(None).cast(df.schema[value].dataType))
    width = max(1, -(-(hi - lo + 1) // chunks))
    sliced = df.withColumn(_CHUNK, F.floor((F.col(order) - F.lit(lo)) / F.lit(width)))
    w = Window.partitionBy(key, _CHUNK).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("_seq_local", F.max(value).over(w))
    per_slice = sliced.groupBy(key, _CHUNK).agg(F.max(value).alias("_seq_max"))
    ws = Window.partitionBy(key).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    per_slice = per_slice.select(key, _CHUNK, F.max("_seq_max").over(ws).alias("_seq_before"))
    joined = local.join(per_slice, [key, _CHUNK], "inner")
    return joined.withColumn(out, F.greatest("_seq_local", "_seq_before")).drop(
        _CHUNK, "_seq_local", "_seq_before"
    )
