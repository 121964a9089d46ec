"""Models are evaluated on held-out data: cancellation AUC, forecast error against naive baselines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Observation
from pyspark.sql import functions as F

from excursio.jobs import models as jobs
from excursio.jobs.bookings import booking_fact
from excursio.jobs.common import open_sources, staged
from excursio.plans import models as M


def test_cancellation_scores_every_later_booking_and_ranks_well(spark, sf001):
    scored = jobs.predict_booking_cancellation(spark, sf001)
    bookings = staged(open_sources(spark, sf001), "bookings").withColumn("_d", F.to_date("checkout_at"))
    later = bookings.filter(F.col("_d") >= F.lit(M.CANCEL_CUTOFF))
    assert scored.count() == later.count() == scored.select("booking_id").distinct().count()
    assert scored.filter((F.col("cancel_probability") < 0) | (F.col("cancel_probability") > 1)).count() == 0
    auc = M.roc_auc(scored.join(later.select("booking_id", "is_cancelled"), "booking_id"),
                    "cancel_probability", "is_cancelled")
    assert auc >= 0.60, auc


def test_tour_catalog_is_not_broadcast_to_bookings(spark, sf0001):
    src = open_sources(spark, sf0001)
    features = M.cancellation_features(staged(src, "bookings"), staged(src, "tours"))
    assert "Broadcast" not in features._jdf.queryExecution().executedPlan().toString()


def test_boosting_reads_merged_partitions(spark, sf0001, monkeypatch):
    src, fitted = open_sources(spark, sf0001), []
    fit = M.Pipeline.fit
    monkeypatch.setattr(M.Pipeline, "fit", lambda self, rows: fitted.append((rows.rdd.getNumPartitions(), rows.count())) or fit(self, rows))
    cores = spark.sparkContext.defaultParallelism
    bookings = staged(src, "bookings").repartition(cores + 20)
    spark.conf.set("spark.sql.shuffle.partitions", cores + 20)
    try:
        M.predict_cancellation(bookings, staged(src, "tours"), iterations=1)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert fitted[0][0] <= cores and fitted[0][1] == bookings.filter(
        (F.to_date("checkout_at") < F.lit(M.CANCEL_CUTOFF)) & F.col("is_cancelled").isNotNull()).count()


def test_forecast_beats_zero_and_is_dense(spark, sf001):
    daily = M.daily_counts(booking_fact(spark, sf001))
    err = M.forecast_error(daily, holdout_days=28)
    assert err < 0.6, err
    fc = jobs.forecast_daily_bookings(spark, sf001)
    groups = daily.select("group").distinct().count()
    assert fc.count() == groups * 28
    assert fc.filter("forecast_bookings < 0 OR lower_95 > forecast_bookings").count() == 0


def test_dormancy_risk_scores_online_tours_after_an_observed_query(spark, sf001):
    rows = Observation()
    spark.range(3).observe(rows, F.count(F.lit(1)).alias("rows")).collect()
    assert rows.get == {"rows": 3} and jobs.tour_dormancy_risk(spark, sf001).filter("dormancy_risk >= 0").count() > 0


def test_dormancy_risk_scores_online_tours(spark, sf001):
    risk = jobs.tour_dormancy_risk(spark, sf001)
    n = risk.count()
    assert n > 0 and risk.select("tour_id").distinct().count() == n
    assert risk.filter("dormancy_risk < 0 OR dormancy_risk > 1").count() == 0


def test_month_ends():
    assert M.month_ends(2024)[1] == dt.date(2024, 2, 29) and M.month_ends(2024)[-1] == dt.date(2024, 12, 31)
