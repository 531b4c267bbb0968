"""Typed scans of the crawler's tables.

Each table is one Parquet dataset ``<location>/<name>.parquet``. Reads use the declared
schema, so Spark prunes columns and pushes filters into the scan, and a file whose
columns are missing or of another type fails the read instead of yielding NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlkit.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def _check(name: str, declared, found) -> None:
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, name: str, location: str, schema=None,
               strict: bool = True) -> DataFrame:
    """Scan table ``name`` under ``location`` with its declared schema.

    With ``strict`` the Parquet footer is compared with the declared schema first.
    """
    declared = schema if schema is not None else TABLES[name]
    path = table_path(location, name)
    if strict:
        _check(name, declared, spark.read.parquet(path).schema)
    return spark.read.schema(declared).parquet(path)


def read_tables(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    """Scan several tables of one location."""
    return [read_table(spark, n, location) for n in names]
