"""The bucketed next-row operator against a plain window over each whole key."""

from __future__ import annotations

import datetime as dt
import random

from compare import spark_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from excursio.operators import temporal as T

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 3, 1, tzinfo=UTC)


def _log(spark):
    """Change-log rows: one hot key over many hours, ties, NULL times, a NULL key, a key of NULL times only."""
    rnd = random.Random(11)
    rows = []
    for i in range(400):                                   # hot key: most rows, spread over ~3 days
        rows.append((1, BASE + dt.timedelta(minutes=rnd.randrange(0, 4000)), rnd.randrange(3)))
    rows += [(1, None, 0), (1, None, 2)]                   # NULL times sort first
    rows += [(2, BASE, 1), (2, BASE, 0), (2, BASE + dt.timedelta(hours=5), 0)]   # tie at one instant
    rows += [(None, BASE, 0), (None, BASE + dt.timedelta(days=2), 1)]            # NULL key is one key
    rows += [(3, None, 0), (3, None, 1)]                   # only NULL times
    rows += [(4, BASE + dt.timedelta(days=30), 0)]         # a single row
    return spark.createDataFrame(rows, "k bigint, ts timestamp, tie int")


def _as_set(df):
    return spark_rows(df, ["k", "ts", "tie", "nxt"])


def test_next_in_order_equals_lead_over_whole_key(spark):
    log = _log(spark)
    w = Window.partitionBy("k").orderBy(F.col("ts").asc_nulls_first(), F.col("tie").asc_nulls_first())
    expected = log.withColumn("nxt", F.lead("ts").over(w))
    got = T.next_in_order(log, ["k"], "ts", ["tie"], "nxt", bucket_minutes=7)
    assert got.columns == expected.columns
    assert _as_set(got) == _as_set(expected)


def test_next_in_order_default_only_after_last_row(spark):
    log = _log(spark)
    end = dt.datetime(9999, 12, 31, tzinfo=UTC)
    w = Window.partitionBy("k").orderBy(F.col("ts").asc_nulls_first(), F.col("tie").asc_nulls_first())
    expected = log.withColumn("nxt", F.lead("ts", 1, end).over(w).cast("timestamp"))
    got = T.next_in_order(log, ["k"], "ts", ["tie"], "nxt", default=end, bucket_minutes=60)
    assert _as_set(got) == _as_set(expected)


def test_positions_equal_row_number_over_whole_key(spark):
    log = _log(spark)
    w = Window.partitionBy("k").orderBy(F.col("ts").asc_nulls_first(), F.col("tie").asc_nulls_first())
    expected = log.withColumn("nxt", F.row_number().over(w).cast("long"))
    got = T.next_in_order(log, ["k"], "ts", ["tie"], "_n", bucket_minutes=5, number="nxt").drop("_n")
    assert _as_set(got) == _as_set(expected)
