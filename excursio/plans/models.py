"""Learned and forecast outputs: cancellation scores, daily demand forecasts and dormancy risk.

Features are built with DataFrame expressions and joins; models are Spark ML estimators, so
training and scoring run distributed.  Every model is fitted on a time-based cut of the data
and applied only to rows after the cut.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored_model
from .analytics import lead_band
from .lifecycle import CHURNED, DORMANT

CANCEL_CUTOFF = dt.date(2024, 7, 1)

# Training rows that one task reads in each boosting pass.
ROWS_PER_TASK = 1_000_000


# --- Cancellation ---------------------------------------------------------------------------

def cancellation_features(bookings: DataFrame, tours: DataFrame) -> DataFrame:
    """Features known at checkout: lead time, party size, price, rate, calendar and tour attributes.

    Booking status, cancellation time and the status log are never used.  The tour catalog grows with the
    business, so it is merged with the bookings and not broadcast, however small its files look.
    """
    lead = F.datediff(F.to_date("travel_at"), F.to_date("checkout_at"))
    t = tours.select("tour_id", "tour_category", F.col("price_in_cents").alias("_list_price"),
                     F.col("duration_minutes").alias("_duration"))
    return (bookings.join(t.hint("merge"), "tour_id", "left")
            .select("booking_id", "tour_id", "supplier_id", "is_cancelled", F.to_date("checkout_at").alias("_day"),
                    F.coalesce(lead, F.lit(0)).cast("double").alias("lead_days"),
                    F.coalesce(lead_band(lead), F.lit("unknown")).alias("lead_band"),
                    F.coalesce(F.col("tour_category"), F.lit("unknown")).alias("category"),
                    F.upper(F.coalesce(F.col("currency_code"), F.lit("unknown"))).alias("currency"),
                    F.log1p(F.greatest(F.coalesce("number_of_participants", F.lit(0)), F.lit(0))
                            .cast("double")).alias("log_participants"),
                    F.log1p(F.greatest(F.coalesce("total_price_in_cents", F.lit(0)), F.lit(0))
                            .cast("double")).alias("log_price"),
                    F.coalesce(F.col("commission_rate").cast("double"), F.lit(0.25)).alias("rate"),
                    F.coalesce(F.dayofweek("checkout_at"), F.lit(0)).cast("string").alias("weekday"),
                    F.coalesce(F.hour("checkout_at"), F.lit(0)).cast("double").alias("hour"),
                    F.log1p(F.greatest(F.coalesce("_duration", F.lit(0)), F.lit(0)).cast("double")).alias("log_duration"),
                    F.log1p(F.greatest(F.coalesce("_list_price", F.lit(0)), F.lit(0)).cast("double"))
                    .alias("log_list_price")))


def predict_cancellation(bookings: DataFrame, tours: DataFrame, cutoff: dt.date = CANCEL_CUTOFF,
                         iterations: int = 30, seed: int = 7) -> DataFrame:
    """Cancellation probability for every booking checked out on or after ``cutoff``.

    Gradient-boosted trees are trained on labelled bookings before ``cutoff`` over lead time,
    party size, price, commission rate, checkout hour and weekday, tour attributes and
    currency.  (Per-tour rates of the training period leak the label into training rows and
    make the trees overfit, so they are not used.)  The training rows are cached for the
    boosting passes and released after the fit.  Every task of the several hundred passes reports
    to the driver, so partitions are merged up to ``ROWS_PER_TASK``, but not below one for each core.
    """
    feats = cancellation_features(bookings, tours)
    train = (feats.filter((F.col("_day") < F.lit(cutoff)) & F.col("is_cancelled").isNotNull())
             .withColumn("label", F.col("is_cancelled").cast("double")))
    score = feats.filter(F.col("_day") >= F.lit(cutoff))
    cats = ["lead_band", "category", "currency", "weekday"]
    numeric = ["lead_days", "log_participants", "log_price", "rate", "hour", "log_duration", "log_list_price"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    stages.append(VectorAssembler(inputCols=numeric + [f"{c}_ix" for c in cats], outputCol="features"))
    stages.append(GBTClassifier(maxIter=iterations, maxDepth=4, maxBins=64, labelCol="label", seed=seed))
    train = train.cache()
    try:
        tasks = max(train.sparkSession.sparkContext.defaultParallelism, math.ceil(train.count() / ROWS_PER_TASK))
        model = Pipeline(stages=stages).fit(train.coalesce(tasks))
    finally:
        train.unpersist()
    return model.transform(score).select("booking_id",
                                         vector_to_array("probability")[1].alias("cancel_probability"))


def roc_auc(scored: DataFrame, score: str, label: str) -> float:
    """Area under the ROC curve of ``score`` against a boolean ``label`` (rows with a NULL label skipped)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    rows = scored.filter(F.col(label).isNotNull()).select(F.col(score).alias("rawPrediction"),
                                                           F.col(label).cast("double").alias("label"))
    return BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0).evaluate(rows)


# --- Demand forecast ------------------------------------------------------------------------

def daily_counts(fact: DataFrame, group: str = "destination_continent") -> DataFrame:
    """Bookings per group and checkout day, dense from each group's first to the overall last day."""
    counts = (fact.filter(F.col("checkout_date").isNotNull())
              .groupBy(F.coalesce(F.col(group), F.lit("Unknown")).alias("group"), F.col("checkout_date").alias("day"))
              .agg(F.count(F.lit(1)).alias("bookings")))
    last_day = counts.agg(F.max("day")).first()[0]
    days = (counts.groupBy("group").agg(F.min("day").alias("_s"))
            .select("group", F.explode(F.sequence("_s", F.lit(last_day))).alias("day")))
    return days.join(counts, ["group", "day"], "left").fillna({"bookings": 0})


def forecast_daily(daily: DataFrame, horizon_days: int = 28, history_weeks: int = 8) -> DataFrame:
    """Seasonal forecast per group: the recent daily level times a day-of-week factor.

    The level is the mean of the last ``history_weeks`` weeks; each weekday's factor is its
    mean over the same weeks divided by the level.  Forecasts cover the ``horizon_days`` days
    after the group's last observed day.
    """
    last = daily.groupBy("group").agg(F.max("day").alias("_last"))
    recent = (daily.join(last, "group")
              .filter(F.col("day") > F.date_sub("_last", history_weeks * 7)))
    level = recent.groupBy("group").agg(F.avg("bookings").alias("level"))
    weekday = (recent.groupBy("group", F.dayofweek("day").alias("dow")).agg(F.avg("bookings").alias("_wd"))
               .join(level, "group")
               .withColumn("factor", F.when(F.col("level") > 0, F.col("_wd") / F.col("level")).otherwise(1.0)))
    future = last.select("group", F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon_days)))
                         .alias("forecast_date"))
    spread = recent.groupBy("group").agg(F.stddev_pop("bookings").alias("_sd"))
    out = (future.withColumn("dow", F.dayofweek("forecast_date"))
           .join(weekday.select("group", "dow", "level", "factor"), ["group", "dow"], "left")
           .join(spread, "group", "left")
           .withColumn("forecast_bookings", F.coalesce(F.col("level") * F.col("factor"), F.lit(0.0))))
    return out.select(F.col("group").alias("destination_continent"), "forecast_date", "forecast_bookings",
                      F.greatest(F.col("forecast_bookings") - 1.96 * F.coalesce("_sd", F.lit(0.0)), F.lit(0.0))
                      .alias("lower_95"),
                      (F.col("forecast_bookings") + 1.96 * F.coalesce("_sd", F.lit(0.0))).alias("upper_95"))


def forecast_error(daily: DataFrame, holdout_days: int = 28, history_weeks: int = 8) -> float:
    """Weighted absolute percentage error of the forecast on the last ``holdout_days`` days, held out."""
    cut = daily.agg(F.date_sub(F.max("day"), holdout_days)).first()[0]
    fc = forecast_daily(daily.filter(F.col("day") <= F.lit(cut)), holdout_days, history_weeks)
    actual = daily.filter(F.col("day") > F.lit(cut)).select(F.col("group").alias("destination_continent"),
                                                             F.col("day").alias("forecast_date"), "bookings")
    joined = actual.join(fc, ["destination_continent", "forecast_date"], "left").fillna({"forecast_bookings": 0.0})
    r = joined.agg(F.sum(F.abs(F.col("bookings") - F.col("forecast_bookings"))).alias("e"),
                   F.sum("bookings").alias("a")).first()
    return (r["e"] or 0.0) / r["a"] if r["a"] else 0.0


# --- Dormancy risk --------------------------------------------------------------------------

def _snapshots_where(days: list[dt.date], cond) -> F.Column:
    """The snapshot days satisfying ``cond(snapshot)`` for the current row, as an array to explode."""
    return F.filter(F.array(*[F.lit(d) for d in days]), cond)


def tour_snapshots(stage_daily: DataFrame, bookings: DataFrame, reviews: DataFrame, days: list[dt.date],
                   horizon: int = 90) -> DataFrame:
    """Per tour and snapshot day: online state and recency, recent bookings and reviews, and the label
    "becomes Dormant or Churned within ``horizon`` days".

    Each row finds the few snapshot days it belongs to from a literal array, so rows meet
    snapshots without any range join.  The daily stages are read once: a tour's day counts for the snapshot
    of that day and, when idle, for the labels of the snapshots before it.
    """
    idle, then = F.col("lifecycle_stage").isin(DORMANT, CHURNED), F.col("date") == F.col("snap")
    at = (stage_daily.withColumn("idle", idle).filter(F.col("date").isin(*days) | F.col("idle"))
          .select("*", F.explode(_snapshots_where(
              days, lambda s: (F.col("date") == s) | (F.col("idle") & (F.col("date") > s) & (F.col("date") <= F.date_add(s, horizon))))).alias("snap"))
          .groupBy("tour_id", "snap").agg(
              F.count_if(then).alias("_owners"), F.bool_or(F.when(then, F.col("is_online"))).alias("online"),
              F.max(F.when(then, F.col("last_online_date"))).alias("last_online"),
              F.bool_or(F.when(then, F.col("is_ever_activated"))).alias("activated"),
              F.max(F.when(~then, 1.0)).alias("label"))
          .filter("_owners > 0"))
    recent = (bookings.select("tour_id", F.to_date("checkout_at").alias("d"))
              .select("tour_id", F.explode(_snapshots_where(
                  days, lambda s: (F.col("d") <= s) & (F.col("d") > F.date_sub(s, 90)))).alias("snap"))
              .groupBy("tour_id", "snap").agg(F.count(F.lit(1)).alias("bookings_90d")))
    rev = (reviews.filter(F.col("status") == "active")
           .select(F.col("activity_id").alias("tour_id"), F.col("date").alias("d"))
           .select("tour_id", F.explode(_snapshots_where(days, lambda s: F.col("d") <= s)).alias("snap"))
           .groupBy("tour_id", "snap").agg(F.count(F.lit(1)).alias("active_reviews")))
    return (at.join(recent, ["tour_id", "snap"], "left")
            .join(rev, ["tour_id", "snap"], "left")
            .select("tour_id", "snap", "online", "activated",
                    F.coalesce(F.datediff("snap", "last_online"), F.lit(9999)).cast("double").alias("days_idle"),
                    F.coalesce("bookings_90d", F.lit(0)).cast("double").alias("bookings_90d"),
                    F.coalesce("active_reviews", F.lit(0)).cast("double").alias("active_reviews"),
                    F.coalesce("label", F.lit(0.0)).alias("label")))


def month_ends(year: int) -> list[dt.date]:
    return [(dt.date(year, m, 28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1) for m in range(1, 13)]


def dormancy_risk(stage_daily: DataFrame, bookings: DataFrame, reviews: DataFrame, last_day: dt.date,
                  horizon: int = 90, materialize: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Risk that each tour online on ``last_day`` turns Dormant (or worse) within ``horizon`` days.

    A logistic regression is fitted on month-end snapshots whose label window ends by
    ``last_day``, then applied to the snapshot at ``last_day``.  ``materialize`` stores the
    snapshots (at most one row per tour and snapshot day) once, so fitting and scoring do not
    each rebuild them from the daily stages.
    """
    train_days = [d for d in month_ends(last_day.year) if d + dt.timedelta(days=horizon) <= last_day]
    snaps = tour_snapshots(stage_daily, bookings, reviews, train_days + [last_day], horizon)
    prepared = snaps.select("*", F.log1p("days_idle").alias("log_idle"), F.log1p("bookings_90d").alias("log_b"),
                            F.log1p("active_reviews").alias("log_r"),
                            F.coalesce(F.col("activated").cast("double"), F.lit(0.0)).alias("act"))
    prepared = materialize(prepared)
    assembler = VectorAssembler(inputCols=["log_idle", "log_b", "log_r", "act"], outputCol="features")
    train = prepared.filter((F.col("snap") < F.lit(last_day)) & F.col("online"))
    current = prepared.filter((F.col("snap") == F.lit(last_day)) & F.col("online"))
    model = Pipeline(stages=[assembler, LogisticRegression(maxIter=50, regParam=0.01)]).fit(train)
    return stored_model(model, current.sparkSession).transform(current).select(
        "tour_id", F.col("days_idle").cast("int").alias("days_since_online"), F.col("bookings_90d").cast("long"),
        F.col("active_reviews").cast("long"), vector_to_array("probability")[1].alias("dormancy_risk"))
