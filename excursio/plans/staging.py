"""Typed staging of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import is_cancelled
from ..sources.schemas import schema_of


def conform(df: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Cast every declared column to its declared type, in declared order.

    Under ANSI mode a value that does not fit fails the job instead of becoming NULL.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def stage(df: DataFrame, source: str) -> DataFrame:
    """Stage one raw table: declared columns and types, every row kept."""
    out = conform(df, schema_of(source))
    if source == "bookings":
        out = out.withColumn("is_cancelled", is_cancelled("booking_status"))
    return out


def stage_bookings(bookings: DataFrame) -> DataFrame:
    """Bookings with ``is_cancelled``: true for an exact cancelled status, NULL for a NULL status."""
    return stage(bookings, "bookings")


def stage_suppliers(suppliers: DataFrame) -> DataFrame:
    """One row per supplier: its row with the lowest destination id, a NULL id sorting first.

    Rows with equal supplier and destination are identical, so the pick is never ambiguous.  The
    rank filter lets Spark keep only the first row of each supplier before the shuffle.
    """
    w = Window.partitionBy("supplier_id").orderBy(F.col("destination_id").asc_nulls_first())
    return (conform(suppliers, schema_of("suppliers"))
            .withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1)
            .drop("_rank"))
