"""Published metric and analysis jobs over the booking and review facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import analytics as A
from ..plans import bookings as booking_plan
from ..plans import metrics as M
from ..plans import supply as supply_plan
from ..sources import metric_time_spine
from .bookings import booking_fact, booking_names
from ..session import cut_lineage
from .common import open_sources, staged


def booking_measures_by_continent_category(spark: SparkSession, root: str) -> DataFrame:
    return M.booking_measures(booking_fact(spark, root, lookups=()), list(M.BOOKING_MEASURES),
                              ["metric_month", "destination_continent", "tour_category"],
                              names=booking_names(spark, root, "tour_id", "destination_id"))


def simple_metrics_monthly(spark: SparkSession, root: str) -> DataFrame:
    return M.simple_metrics(booking_fact(spark, root, lookups=()), list(M.SIMPLE_METRICS),
                            ["metric_month", "destination_continent"], names=booking_names(spark, root, "destination_id"))


def cancellation_rate_by_supplier(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    return M.cancellation_rate(staged(src, "bookings"), ["supplier_id", "metric_month"])


def metric_time_series_daily(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    return M.metric_time_series(staged(src, "bookings"), ["gross_bookings", "booking_count"], metric_time_spine(spark))


def daily_measures_monthly_rollup(spark: SparkSession, root: str) -> DataFrame:
    return M.daily_measures_rollup(booking_plan.agg_bookings_checkout_daily(booking_fact(spark, root, lookups=())))


def review_measures_by_supplier_month(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    reviews = supply_plan.review_facts(staged(src, "reviews"), staged(src, "tours"))
    return M.review_measures(reviews, list(M.REVIEW_MEASURES), ["supplier_id", "metric_month"])


def top_destinations_monthly(spark: SparkSession, root: str) -> DataFrame:
    return A.top_destinations_monthly(booking_fact(spark, root, lookups=("destinations",)))


def tour_performance_scorecard(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    return A.tour_performance_scorecard(staged(src, "tours"), staged(src, "bookings"), staged(src, "reviews"),
                                        staged(src, "care_tickets"))


def care_contact_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    return A.care_contact_rate_by_category(staged(src, "bookings"), staged(src, "tours"), staged(src, "care_tickets"))


def booking_lead_time_profile(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    return A.booking_lead_time_profile(staged(src, "bookings"), staged(src, "tours"))


def repeat_customer_share(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    return A.repeat_customer_share(staged(src, "bookings"), staged(src, "destinations"))


def approx_distinct_customers_by_destination_month(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    return A.approx_distinct_customers(staged(src, "bookings"))


def approx_booking_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    return A.approx_booking_value_quantiles(staged(src, "bookings"), staged(src, "tours"))


def supplier_ownership_components(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    return A.supplier_ownership_components(staged(src, "tour_history"), cut_lineage)


def customer_booking_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Shopping sessions of every customer over the whole bookings table (the final result)."""
    from ..plans import sessions
    src = open_sources(spark, root)
    return sessions.sessionize(staged(src, "bookings"))


def lifecycle_stage_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often tours and suppliers move between lifecycle stages, and how long the new stage lasts."""
    from .lifecycle import supplier_history, tour_history
    tour_runs = cut_lineage(tour_history(spark, root))
    tours = A.stage_transitions(tour_runs, ["tour_id", "supplier_id"], "tour")
    suppliers = A.stage_transitions(supplier_history(spark, root, tour_runs), ["supplier_id"], "supplier")
    return tours.unionByName(suppliers)


def supplier_stage_transitions_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly supplier moves between lifecycle stages (e.g. Activated to Churned), to follow churn flows."""
    from .lifecycle import supplier_history
    return A.stage_transitions_monthly(supplier_history(spark, root), ["supplier_id"], "supplier")


def booking_milestone_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Monthly funnel of logged booking milestones: pending, confirmed, cancellation requested, cancelled."""
    src = open_sources(spark, root)
    return A.booking_milestone_funnel(staged(src, "bookings"),
                                      booking_plan.booking_milestones(staged(src, "booking_status_history")))


def customer_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return A.customer_retention_cohorts(staged(open_sources(spark, root), "bookings"))


def reconcile_cancellations(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    return booking_plan.reconcile_cancellations(staged(src, "bookings"),
                                                booking_plan.booking_milestones(staged(src, "booking_status_history")))


def bookings_with_supplier_version(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    return supply_plan.bookings_with_supplier_version(staged(src, "bookings"),
                                                      supply_plan.dim_suppliers_history(staged(src, "supplier_history")))


def next_tours_booked(spark: SparkSession, root: str) -> DataFrame:
    return A.next_tours_booked(staged(open_sources(spark, root), "bookings"))
