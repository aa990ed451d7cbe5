"""Composing reference SQL from named parts.

Reference SQL states what a query returns in plain DuckDB SQL over the
source tables; the test suite runs it beside the Spark job and compares.
"""

from __future__ import annotations


def with_parts(*parts: tuple[str, str], final: str) -> str:
    """``WITH name AS (body), ... final`` from (name, body) pairs, in order."""
    if not parts:
        return final
    body = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in parts)
    return f"WITH {body}\n{final}"


def local_day(col: str, hours: int = 8) -> str:
    return f"CAST({col} + INTERVAL {hours} HOUR AS DATE)"
