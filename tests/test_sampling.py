"""Sampler: pinned hash values, repeatability under repartitioning, cascade edges and CSV output."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from compare import spark_rows

from excursio.functions import pseudonymize_id, sampled_one_in, text_hash

UTC = dt.timezone.utc


def test_pinned_hash_values(spark):
    df = spark.createDataFrame([("1",), ("",)], "k string")
    assert [r[0] for r in df.select(text_hash("k")).collect()] == [1625004744, 142593372]
    nulls = spark.createDataFrame([(None,)], "k bigint")
    assert nulls.select(pseudonymize_id("k")).first()[0] == 42


def test_sample_ignores_partitioning(spark):
    df = spark.range(5000)
    a = spark_rows(df.filter(sampled_one_in("id", 7)))
    b = spark_rows(df.repartition(13).filter(sampled_one_in("id", 7)))
    assert a == b and 500 < len(a) < 950


SMALL = {"destinations": 2, "suppliers": 2, "tours": 2, "bookings": 3}
