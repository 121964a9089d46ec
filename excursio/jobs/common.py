"""Shared plumbing of the published jobs: session settings, staged inputs and run parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..plans import staging
from ..session import use_utc
from ..sources import Sources

# The run time the jobs stand for: midnight UTC at the start of 2025, just after all change logs end.
AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def open_sources(spark: SparkSession, root: str) -> Sources:
    """UTC session plus a lazy reader of the raw tables under ``root``."""
    use_utc(spark)
    return Sources(spark, root)


def staged(src: Sources, name: str) -> DataFrame:
    """A raw table conformed to its declared schema (bookings gain ``is_cancelled``)."""
    return staging.stage(src.table(name), name)
