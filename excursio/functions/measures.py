"""Booking measures shared by the aggregates and the metrics layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_bookings(alias: str = "total_bookings") -> Column:
    """Number of bookings (non-NULL booking ids)."""
    return F.count("booking_id").alias(alias)


def confirmed_bookings(alias: str = "confirmed_bookings") -> Column:
    """Bookings whose cancellation flag is false; a NULL flag counts in neither subtotal."""
    return F.count(F.when(~F.col("is_cancelled"), F.lit(1))).alias(alias)


def cancelled_bookings(alias: str = "cancelled_bookings") -> Column:
    """Bookings whose cancellation flag is true."""
    return F.count(F.when(F.col("is_cancelled"), F.lit(1))).alias(alias)


def total_participants(alias: str = "total_participants") -> Column:
    return F.sum(F.col("number_of_participants").cast("long")).alias(alias)


def gross_bookings(alias: str = "gross_bookings_in_cents") -> Column:
    """Sum of booking value over every status; currencies are not converted."""
    return F.sum("total_price_in_cents").alias(alias)


def net_bookings(alias: str = "net_bookings_in_cents") -> Column:
    """Sum of booking value of non-cancelled bookings; other rows add 0."""
    return F.sum(F.when(~F.col("is_cancelled"), F.col("total_price_in_cents")).otherwise(F.lit(0).cast("long"))
                 ).alias(alias)


def total_commission(alias: str = "total_commission_in_cents") -> Column:
    """Sum of commission over all bookings, cancelled ones included."""
    return F.sum("commission_in_cents").alias(alias)


def base_measures() -> list[Column]:
    """The seven base measures of every booking aggregate, in their published order."""
    return [total_bookings(), confirmed_bookings(), cancelled_bookings(), total_participants(),
            gross_bookings(), net_bookings(), total_commission()]


def rate_or_zero(numerator: str, denominator: str, alias: str) -> Column:
    """``numerator / denominator`` as a double, 0 when the denominator is 0."""
    return (F.when(F.col(denominator) == 0, F.lit(0.0))
            .otherwise(F.col(numerator).cast("double") / F.col(denominator))).alias(alias)


def rate_or_null(numerator: str, denominator: str, alias: str) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0."""
    return F.try_divide(F.col(numerator).cast("double"), F.col(denominator).cast("double")).alias(alias)
