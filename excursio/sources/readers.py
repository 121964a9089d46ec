"""Readers for the raw tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .schemas import schema_of


class MissingColumns(ValueError):
    """A raw table lacks columns that its declared schema names."""


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw table stored as Parquet under ``root`` with its declared schema.

    The file's own schema is compared with the declared one first: a column that the file lacks, perhaps
    because it was renamed, raises ``MissingColumns`` instead of being read as NULLs.  A type that does
    not fit makes the scan fail.  Columns that are not declared are left out.
    """
    path, declared = os.path.join(root, f"{name}.parquet"), schema_of(name)
    stored = {c.lower() for c in spark.read.parquet(path).columns}
    missing = [c for c in declared.names if c.lower() not in stored]
    if missing:
        raise MissingColumns(f"{path} has no column {', '.join(missing)}")
    return spark.read.schema(declared).parquet(path)


def load_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a headed CSV with a declared schema: empty fields are NULL, timestamps may carry offsets.

    ``FAILFAST`` makes a value that does not fit its type fail the read.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]")
        .csv(path)
    )


class Sources:
    """Lazy accessor for the raw tables of one warehouse root; each table is scanned once per plan."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root"):
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.root, name)
        return self._cache[name]
