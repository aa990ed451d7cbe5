"""Reading source tables under their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.sources.schemas import SCHEMAS, SOURCE_TABLES


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def _check(name: str, found: T.StructType, declared: T.StructType) -> None:
    types = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in types:
            problems.append(f"missing column {field.name}")
        elif types[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str | None, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one source table and check it against its declared schema.

    ``root`` is a folder of ``<name>.parquet`` datasets; ``None`` reads the
    catalog table ``name`` instead.  The stored schema (file footers or the
    catalog) is compared with the declaration before any job runs, so a
    missing column or a changed type fails at once rather than turning into
    silent NULLs.  The same relation is then narrowed to the declared
    columns: files are listed once, only the columns a query touches are
    read, and its filters are pushed into the Parquet reader.
    """
    declared = schema or SCHEMAS[name]
    df = spark.table(name) if root is None else spark.read.parquet(table_path(root, name))
    _check(name, df.schema, declared)
    return df.select(*declared.fieldNames())


class Sources:
    """Lazy access to the source tables of one folder (or the catalog).

    Each table is checked and scanned on first use; the result is a plain
    DataFrame, so Catalyst prunes columns and pushes filters per query.
    """

    def __init__(self, spark: SparkSession, root: str | None, overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]


def source_row_counts(spark: SparkSession, root: str | None, tables: Iterable[str] = SOURCE_TABLES) -> DataFrame:
    """Rows per source table and rows whose first column is NULL.

    Every table is read with its declared schema, so a missing or retyped
    column fails the job.  Each table contributes one partial aggregate; the
    union of the one-row results is tiny.
    """
    parts = []
    for name in tables:
        df = read_table(spark, root, name)
        first = df.columns[0]
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col(first).isNull()).alias("null_first"),
            ).select(F.lit(name).alias("table_name"), "rows", "null_first")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
