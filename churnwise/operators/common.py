"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on equal keys where NULL matches NULL; the right keys are dropped."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a lookup table only after checking that it is small.

    The row count is one cheap job over the lookup table.  Above the bound
    the table is returned as it is and the planner picks a shuffled join.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
