"""Semantic layer: named measures, dimensions and metrics over the booking fact and the review fact.

A query names measures or metrics and the dimensions to group by; the result is one
``groupBy().agg()`` over the fact, so Spark aggregates partially before the shuffle.  Derived
metrics are computed from group totals after grouping, never from finer rates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import month_start
from ..operators.grouping import sum_by_names

# Measures of the booking semantic model.
BOOKING_MEASURES: dict[str, Callable[[], Column]] = {
    "bookings_count": lambda: F.count("booking_id"),
    "confirmed_bookings_count": lambda: F.count(F.when(~F.col("is_cancelled"), 1)),
    "cancelled_bookings_count": lambda: F.count(F.when(F.col("is_cancelled"), 1)),
    "gross_bookings_in_cents": lambda: F.sum("total_price_in_cents"),
    "net_bookings_in_cents": lambda: F.sum(F.when(~F.col("is_cancelled"), F.col("total_price_in_cents"))
                                           .otherwise(F.lit(0).cast("long"))),
    "total_commission_in_cents": lambda: F.sum("commission_in_cents"),
    "total_participants": lambda: F.sum(F.col("number_of_participants").cast("long")),
}

# Dimensions of the booking semantic model; time dimensions are UTC.
BOOKING_DIMENSIONS: dict[str, Callable[[], Column]] = {
    "metric_day": lambda: F.to_date("checkout_at"),
    "metric_month": lambda: month_start("checkout_at"),
    "travel_date": lambda: F.to_date("travel_at"),
    "booking_status": lambda: F.col("booking_status"),
    "is_cancelled": lambda: F.col("is_cancelled"),
    "currency_code": lambda: F.col("currency_code"),
    "tour_category": lambda: F.col("tour_category"),
    "destination_country": lambda: F.col("destination_country"),
    "destination_continent": lambda: F.col("destination_continent"),
    "destination_name": lambda: F.col("destination_name"),
}

# Simple metrics: each is one booking measure under a public name.
SIMPLE_METRICS = {
    "gross_bookings": "gross_bookings_in_cents",
    "net_bookings": "net_bookings_in_cents",
    "booking_count": "bookings_count",
    "cancelled_bookings_metric": "cancelled_bookings_count",
}

# Additive measures of the pre-aggregated daily table and the daily columns they re-sum.
DAILY_MEASURES = {
    "daily_total_bookings": "total_bookings",
    "daily_confirmed_bookings": "confirmed_bookings",
    "daily_gross_in_cents": "gross_bookings_in_cents",
    "daily_net_in_cents": "net_bookings_in_cents",
}

REVIEW_MEASURES: dict[str, Callable[[], Column]] = {
    "reviews_count": lambda: F.count("review_id"),
    "active_reviews_count": lambda: F.count(F.when(F.col("is_active"), 1)),
}

REVIEW_DIMENSIONS: dict[str, Callable[[], Column]] = {
    "metric_month": lambda: month_start("created_at"),
    "metric_day": lambda: F.to_date("created_at"),
    "review_status": lambda: F.col("review_status"),
    "is_active": lambda: F.col("is_active"),
    "tour_name": lambda: F.col("tour_name"),
}


def _dims(names: Sequence[str], catalog: dict[str, Callable[[], Column]]) -> list[Column]:
    return [catalog[n]().alias(n) if n in catalog else F.col(n) for n in names]


def _booking_sums(fact: DataFrame, measures: Sequence[Column], by: Sequence[str],
                  names: Mapping[str, DataFrame] | None) -> DataFrame:
    named = {c for table in (names or {}).values() for c in table.columns}
    own = {n: BOOKING_DIMENSIONS[n]() for n in by if n in BOOKING_DIMENSIONS and n not in named}
    return sum_by_names(fact.withColumns(own), by, measures, names)


def booking_measures(fact: DataFrame, measures: Sequence[str], by: Sequence[str],
                     names: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """The named booking measures grouped by entities and dimensions; NULL values form groups.

    ``names`` maps ids to the tables with those dimensions that the fact lacks."""
    return _booking_sums(fact, [BOOKING_MEASURES[m]().alias(m) for m in measures], by, names)


def simple_metrics(fact: DataFrame, metrics: Sequence[str], by: Sequence[str], where: Column | None = None,
                   names: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Simple metrics by dimensions, optionally filtered first; ``names`` as in ``booking_measures``."""
    if where is not None:
        fact = fact.filter(where)
    return _booking_sums(fact, [BOOKING_MEASURES[SIMPLE_METRICS[m]]().alias(m) for m in metrics], by, names)


def cancellation_rate(fact: DataFrame, by: Sequence[str]) -> DataFrame:
    """Derived metric: cancelled / all bookings per group, NULL when the group has no bookings."""
    out = simple_metrics(fact, ["booking_count", "cancelled_bookings_metric"], by)
    return out.withColumn("cancellation_rate", F.try_divide(F.col("cancelled_bookings_metric").cast("double"),
                                                            F.col("booking_count").cast("double")))


def metric_time_series(fact: DataFrame, metrics: Sequence[str], spine: DataFrame, day: str = "date_day",
                       grain: str = "day") -> DataFrame:
    """Metrics on the checkout day (or a coarser grain) over a dense calendar.

    Facts are aggregated per day before the calendar join; days without facts keep NULL
    metrics and days outside the calendar drop out.  The per-day aggregate has one row per
    checkout day whatever the size of the facts, so it is the broadcast (build) side of the
    calendar's outer join.
    """
    daily = simple_metrics(fact, metrics, ["metric_day"])
    series = spine.select(F.col(day).alias("metric_day")).join(F.broadcast(daily), "metric_day", "left")
    if grain == "day":
        return series
    return (series.groupBy(F.date_trunc(grain, "metric_day").cast("date").alias("metric_day"))
            .agg(*[F.sum(m).alias(m) for m in metrics]))


def daily_measures_rollup(daily: DataFrame, grain: str = "month") -> DataFrame:
    """Re-sum the additive measures of the daily aggregate to a coarser calendar grain."""
    return daily.groupBy(F.trunc("checkout_date", grain).alias(f"checkout_{grain}")).agg(
        *[F.sum(src).alias(name) for name, src in DAILY_MEASURES.items()])


def review_measures(reviews: DataFrame, measures: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Counts of all and of active reviews by review, tour, supplier, time, status or tour name."""
    return reviews.groupBy(*_dims(by, REVIEW_DIMENSIONS)).agg(
        *[REVIEW_MEASURES[m]().alias(m) for m in measures])


# DuckDB statements over the raw tables (the booking fact statement comes from the booking plans).

def _month(ts: str) -> str:
    return f"CAST(date_trunc('month', CAST(timezone('UTC', {ts}) AS DATE)) AS DATE)"


def _sql():
    from .bookings import FACT_SQL
    measures = """
      count(booking_id) AS bookings_count,
      count(CASE WHEN NOT is_cancelled THEN 1 END) AS confirmed_bookings_count,
      count(CASE WHEN is_cancelled THEN 1 END) AS cancelled_bookings_count,
      CAST(sum(total_price_in_cents) AS BIGINT) AS gross_bookings_in_cents,
      CAST(sum(CASE WHEN NOT is_cancelled THEN total_price_in_cents ELSE 0 END) AS BIGINT) AS net_bookings_in_cents,
      CAST(sum(commission_in_cents) AS BIGINT) AS total_commission_in_cents,
      CAST(sum(number_of_participants) AS BIGINT) AS total_participants"""
    by_continent_category = f"""
SELECT {_month('checkout_at')} AS metric_month, destination_continent, tour_category, {measures}
FROM ({FACT_SQL}) GROUP BY 1, 2, 3
"""
    simple = f"""
SELECT {_month('checkout_at')} AS metric_month, destination_continent,
       CAST(sum(total_price_in_cents) AS BIGINT) AS gross_bookings,
       CAST(sum(CASE WHEN NOT is_cancelled THEN total_price_in_cents ELSE 0 END) AS BIGINT) AS net_bookings,
       count(booking_id) AS booking_count, count(CASE WHEN is_cancelled THEN 1 END) AS cancelled_bookings_metric
FROM ({FACT_SQL}) GROUP BY 1, 2
"""
    rate = f"""
SELECT supplier_id, {_month('checkout_at')} AS metric_month, count(booking_id) AS booking_count,
       count(CASE WHEN is_cancelled THEN 1 END) AS cancelled_bookings_metric,
       CASE WHEN count(booking_id) = 0 THEN NULL
            ELSE count(CASE WHEN is_cancelled THEN 1 END) / count(booking_id) END AS cancellation_rate
FROM (SELECT *, booking_status IN ('canceled', 'deleted', 'deleted_by_customer', 'deleted_by_daemon') AS is_cancelled
      FROM bookings) GROUP BY 1, 2
"""
    series = """
WITH spine AS (SELECT CAST(range AS DATE) AS metric_day
               FROM range(DATE '2020-01-01', DATE '2026-12-31', INTERVAL 1 DAY)),
daily AS (SELECT CAST(timezone('UTC', checkout_at) AS DATE) AS metric_day,
                 CAST(sum(total_price_in_cents) AS BIGINT) AS gross_bookings, count(booking_id) AS booking_count
          FROM bookings GROUP BY 1)
SELECT s.metric_day, d.gross_bookings, d.booking_count FROM spine s LEFT JOIN daily d USING (metric_day)
"""
    reviews = f"""
SELECT t.supplier_id, {_month('r.created_at')} AS metric_month, count(r.review_id) AS reviews_count,
       count(CASE WHEN r.status = 'active' THEN 1 END) AS active_reviews_count
FROM reviews r LEFT JOIN tours t ON r.activity_id = t.tour_id GROUP BY 1, 2
"""
    return by_continent_category, simple, rate, series, reviews


(MEASURES_BY_CONTINENT_CATEGORY_SQL, SIMPLE_METRICS_MONTHLY_SQL, CANCELLATION_RATE_BY_SUPPLIER_SQL,
 METRIC_TIME_SERIES_DAILY_SQL, REVIEW_MEASURES_BY_SUPPLIER_MONTH_SQL) = _sql()
