"""Booking facts, milestones, snapshots and aggregates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import commission_split, epoch_seconds_between, measures
from ..operators.grouping import sum_by_names
from .places import dim_destinations

MILESTONE_STATUSES = ("pending", "confirmed", "cancellation_requested", "cancelled")

BOOKING_COLUMNS = [
    "booking_id", "tour_id", "customer_id", "supplier_id", "destination_id", "booking_status", "is_cancelled",
    "number_of_participants", "total_price_in_cents", "currency_code", "commission_rate",
]

FACT_COLUMNS = BOOKING_COLUMNS + [
    "commission_in_cents", "supplier_payout_in_cents", "checkout_at", "travel_at", "created_at", "cancelled_at",
    "tour_name", "tour_category", "tour_list_price_in_cents", "tour_duration_minutes",
    "destination_name", "destination_city", "destination_country", "destination_continent",
    "checkout_date", "travel_date",
]

FACT_DESCRIPTION = "Booking fact: one row per booking with tour and destination attributes and the commission split."


def bookings_enriched(bookings: DataFrame, tours: DataFrame | None = None,
                      destinations: DataFrame | None = None) -> DataFrame:
    """Booking fact: each staged booking with its tour, its own destination and the commission split.

    Both lookups are left joins on the dimension key, so no booking is lost.  The tour side is
    pruned to five columns before the join; Spark broadcasts it when its measured size allows
    and otherwise splits the hot tour's partition with adaptive skew handling.  A lookup that is
    not given is not joined, and its columns are missing: measures alone need neither.
    """
    commission, payout = commission_split()
    joined = bookings
    if tours is not None:
        joined = joined.join(tours.select(
            "tour_id", "tour_name", "tour_category",
            F.col("price_in_cents").alias("tour_list_price_in_cents"),
            F.col("duration_minutes").alias("tour_duration_minutes"),
        ), "tour_id", "left")
    if destinations is not None:
        joined = joined.join(dim_destinations(destinations).select(
            "destination_id", "destination_name", "destination_city", "destination_country", "destination_continent",
        ), "destination_id", "left")
    fact = joined.withColumns({
        "commission_in_cents": commission, "supplier_payout_in_cents": payout,
        "checkout_date": F.to_date("checkout_at"), "travel_date": F.to_date("travel_at"),
    })
    return fact.select(*[c for c in FACT_COLUMNS if c in fact.columns])


def booking_milestones(changes: DataFrame) -> DataFrame:
    """One row per booking in the status log with the first time of each milestone.

    Built from order-free aggregates only, so replayed rows and arrival order cannot change it,
    and the partial aggregate runs before the shuffle.  ``cancelled_by`` is the greatest actor
    of the cancelled events, taken from the set of distinct actors (a few per booking): a
    string ``max`` would make Spark sort every event instead of hashing it.
    """
    status = F.col("booking_status")
    firsts = [F.min(F.when(status == s, F.col("changed_at"))).alias(f"{s}_at") for s in MILESTONE_STATUSES]
    out = changes.groupBy("booking_id").agg(
        *firsts,
        F.array_max(F.collect_set(F.when(status == "cancelled", F.col("changed_by")))).alias("cancelled_by"),
    )
    return out.select(
        "booking_id", "pending_at", "confirmed_at", "cancellation_requested_at", "cancelled_at", "cancelled_by",
        F.col("confirmed_at").isNotNull().alias("is_confirmed"),
        F.col("cancelled_at").isNotNull().alias("is_cancelled"),
        epoch_seconds_between("confirmed_at", "pending_at").alias("seconds_pending_to_confirmed"),
        epoch_seconds_between("cancelled_at", "cancellation_requested_at").alias("seconds_request_to_cancellation"),
    )


MILESTONE_COLUMNS = [
    "pending_at", "confirmed_at", "cancellation_requested_at", "cancelled_at", "cancelled_by", "is_confirmed",
    "is_cancelled", "seconds_pending_to_confirmed", "seconds_request_to_cancellation",
]


def bookings_accumulating_snapshot(bookings: DataFrame, milestones: DataFrame) -> DataFrame:
    """Every booking with its milestones and the furthest milestone reached, time order ignored."""
    stage = (F.when(F.col("cancelled_at").isNotNull(), "cancelled")
             .when(F.col("cancellation_requested_at").isNotNull(), "cancellation_requested")
             .when(F.col("confirmed_at").isNotNull(), "confirmed")
             .when(F.col("pending_at").isNotNull(), "pending")
             .otherwise("unknown"))
    return (
        bookings.select("booking_id", "tour_id", "customer_id", "supplier_id", "destination_id",
                        "number_of_participants", "total_price_in_cents", "currency_code")
        .join(milestones, "booking_id", "left")
        .select("booking_id", "tour_id", "customer_id", "supplier_id", "destination_id", "number_of_participants",
                "total_price_in_cents", "currency_code", *MILESTONE_COLUMNS, stage.alias("current_lifecycle_stage"))
    )


def bookings_with_cancellation(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Each booking with its first logged cancellation, seconds from creation and days before travel."""
    first = (changes.filter(F.col("booking_status") == "cancelled")
             .groupBy("booking_id").agg(F.min("changed_at").alias("first_cancelled_at")))
    return (
        bookings.join(first, "booking_id", "left")
        .select(
            "booking_id", "tour_id", "customer_id", "supplier_id", "destination_id", "booking_status", "is_cancelled",
            "number_of_participants", "total_price_in_cents", "currency_code", "checkout_at", "travel_at",
            "created_at", "first_cancelled_at",
            epoch_seconds_between("first_cancelled_at", "created_at").alias("seconds_to_cancellation"),
            F.datediff(F.to_date("travel_at"), F.to_date("first_cancelled_at")).alias("days_before_travel_cancelled"),
        )
    )


def reconcile_cancellations(bookings: DataFrame, milestones: DataFrame) -> DataFrame:
    """Bookings whose own status and status log disagree about cancellation, with the value at stake."""
    logged = milestones.select("booking_id", F.col("is_cancelled").alias("_logged"),
                               F.col("cancelled_at").alias("logged_cancelled_at"))
    return (bookings.drop("cancelled_at").join(logged, "booking_id").filter(F.col("is_cancelled") != F.col("_logged"))
            .select("booking_id", F.when(F.col("_logged"), "only in log").otherwise("only in bookings").alias("conflict"),
                    "booking_status", "supplier_id", "currency_code", "total_price_in_cents", "logged_cancelled_at"))


SNAPSHOT_COLUMNS = [
    "booking_id", "tour_id", "customer_id", "supplier_id", "destination_id", "booking_status",
    "number_of_participants", "total_price_in_cents", "currency_code", "commission_rate", "commission_in_cents",
    "supplier_payout_in_cents", "checkout_at", "travel_at", "created_at", "destination_name", "destination_country",
]


def bookings_confirmed_snapshot(fact: DataFrame, as_of: dt.datetime, status: str = "confirmed") -> DataFrame:
    """Fact rows whose status is exactly ``status``, stamped with the run's as-of instant and UTC date."""
    stamp = F.lit(as_of).cast("timestamp")
    return fact.filter(F.col("booking_status") == status).select(
        stamp.alias("snapshot_at"), F.to_date(stamp).alias("snapshot_date"), *SNAPSHOT_COLUMNS)


def agg_bookings_checkout_daily(fact: DataFrame) -> DataFrame:
    """Base measures per checkout date, with the cancellation rate (0 for an empty day)."""
    return (fact.groupBy("checkout_date").agg(*measures.base_measures())
            .withColumn("cancellation_rate",
                        measures.rate_or_zero("cancelled_bookings", "total_bookings", "cancellation_rate")))


def agg_bookings_destination_daily(fact: DataFrame, names: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Base measures per checkout date and destination; ``names`` holds the destinations of a fact without them."""
    return sum_by_names(fact, ["checkout_date", "destination_id", "destination_name", "destination_country",
                               "destination_continent"], measures.base_measures(), names)


def agg_bookings_supplier_monthly(fact: DataFrame) -> DataFrame:
    """Base measures and total payout per checkout month (a midnight timestamp) and supplier."""
    return (fact.withColumn("checkout_month", F.date_trunc("month", F.col("checkout_date").cast("timestamp")))
            .groupBy("checkout_month", "supplier_id")
            .agg(*measures.base_measures(),
                 F.sum("supplier_payout_in_cents").alias("total_supplier_payout_in_cents")))


def agg_bookings_tour_category_monthly(fact: DataFrame, names: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Base measures, average booking value and cancellation rate per checkout month and tour category.

    ``names`` holds the tours of a fact without their categories."""
    monthly = fact.withColumn("checkout_month", F.date_trunc("month", F.col("checkout_date").cast("timestamp")))
    valued = F.count("total_price_in_cents").alias("_valued")
    average = F.try_divide(F.col("gross_bookings_in_cents").cast("double"), F.col("_valued").cast("double"))
    return (sum_by_names(monthly, ["checkout_month", "tour_category"], [*measures.base_measures(), valued], names)
            .withColumn("avg_booking_value_in_cents", average).drop("_valued")
            .withColumn("cancellation_rate",
                        measures.rate_or_zero("cancelled_bookings", "total_bookings", "cancellation_rate")))


# ---------------------------------------------------------------------------------------------
# DuckDB statements of the same results, over the raw tables registered under their names.

UTC_DATE = "CAST(timezone('UTC', {0}) AS DATE)"

STAGED_BOOKINGS_SQL = """
SELECT *, booking_status IN ('canceled', 'deleted', 'deleted_by_customer', 'deleted_by_daemon') AS is_cancelled
FROM bookings
"""

BOOKING_FACT_SQL = f"""
SELECT b.booking_id, b.tour_id, b.customer_id, b.supplier_id, b.destination_id, b.booking_status,
       b.is_cancelled, b.number_of_participants, b.total_price_in_cents, b.currency_code, b.commission_rate,
       CAST(trunc(CAST(b.total_price_in_cents AS DECIMAL(20,0)) * b.commission_rate) AS BIGINT)
           AS commission_in_cents,
       CAST(trunc(CAST(b.total_price_in_cents AS DECIMAL(20,0)) * (1 - b.commission_rate)) AS BIGINT)
           AS supplier_payout_in_cents,
       b.checkout_at, b.travel_at, b.created_at, b.cancelled_at,
       t.tour_name, t.tour_category, t.price_in_cents AS tour_list_price_in_cents,
       t.duration_minutes AS tour_duration_minutes,
       d.destination_name, d.destination_city, d.destination_country, d.destination_continent,
       {UTC_DATE.format('b.checkout_at')} AS checkout_date, {UTC_DATE.format('b.travel_at')} AS travel_date
FROM ({STAGED_BOOKINGS_SQL}) b
LEFT JOIN tours t ON b.tour_id = t.tour_id
LEFT JOIN (SELECT destination_id, destination_name, destination_city, destination_country, destination_continent
           FROM ({{parsed_destinations}})) d ON b.destination_id = d.destination_id
"""


def _fact_sql() -> str:
    from .places import PARSED_DESTINATIONS_SQL
    return BOOKING_FACT_SQL.replace("{parsed_destinations}", PARSED_DESTINATIONS_SQL)


FACT_SQL = _fact_sql()
