"""Date spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The metric calendar: from 2020-01-01 up to, not including, 2026-12-31.
METRIC_SPINE_START = dt.date(2020, 1, 1)
METRIC_SPINE_END = dt.date(2026, 12, 31)

# The lifecycle calendar: every day of 2024.
LIFECYCLE_SPINE_START = dt.date(2024, 1, 1)
LIFECYCLE_SPINE_END = dt.date(2024, 12, 31)


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, column: str = "date_day",
               end_inclusive: bool = False) -> DataFrame:
    """One row per day from ``start`` to ``end``; ``end`` is excluded unless ``end_inclusive``."""
    days = (end - start).days + (1 if end_inclusive else 0)
    return spark.range(0, max(days, 0), numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(column)
    )


def metric_time_spine(spark: SparkSession) -> DataFrame:
    """The metric calendar: 2020-01-01 to 2026-12-30, one ``date_day`` per day (2,556 rows)."""
    return date_spine(spark, METRIC_SPINE_START, METRIC_SPINE_END)


def lifecycle_spine(spark: SparkSession, start: dt.date = LIFECYCLE_SPINE_START,
                    end: dt.date = LIFECYCLE_SPINE_END) -> DataFrame:
    """The lifecycle calendar as ``date_id``: every day from ``start`` to ``end`` inclusive."""
    return date_spine(spark, start, end, column="date_id", end_inclusive=True)
