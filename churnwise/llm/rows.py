"""Whole rows as one column, so helper columns beside them can't clash with the names of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_row(docs: DataFrame) -> Column:
    """All columns of a table as the struct ``row``; ``select("row.*")`` gives them back."""
    return F.struct(*(F.col(f"`{name.replace('`', '``')}`") for name in docs.columns)).alias("row")
