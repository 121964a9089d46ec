"""Published lifecycle jobs: daily online state, tour and supplier stage histories and their uses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import lifecycle as L
from ..sources import save_table
from .common import AS_OF, open_sources, staged

YEAR_START, YEAR_END = dt.date(2024, 1, 1), dt.date(2024, 12, 31)


def tour_state_daily(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    return L.tour_state_daily(staged(src, "tour_history"), AS_OF, YEAR_START, YEAR_END)


def tour_bookable_daily(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    return L.tour_bookable_daily(staged(src, "option_bookable_history"), AS_OF, first_day=YEAR_START, last_day=YEAR_END)


def online_daily(spark: SparkSession, root: str, close_on_offline: bool = False) -> DataFrame:
    src = open_sources(spark, root)
    return L.tour_online_daily(L.tour_state_ranges(staged(src, "tour_history"), AS_OF, YEAR_START, YEAR_END),
                               L.tour_bookable_ranges(staged(src, "option_bookable_history"), AS_OF, close_on_offline, YEAR_START, YEAR_END))


def tour_online_daily(spark: SparkSession, root: str) -> DataFrame:
    return save_table(online_daily(spark, root), "int_tour_online_daily",
                      comment="Daily online state of each tour and owner in 2024.")


def tour_online_daily_close_on_offline(spark: SparkSession, root: str) -> DataFrame:
    return online_daily(spark, root, close_on_offline=True)


def tour_activation_dates(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    return L.tour_activation_dates(staged(src, "reviews"))


def tour_history(spark: SparkSession, root: str, split_on_gap: bool = False) -> DataFrame:
    src = open_sources(spark, root)
    return L.tour_lifecycle_history(staged(src, "tour_history"), L.bookable_periods(staged(src, "option_bookable_history"), AS_OF),
                                    L.tour_activation_dates(staged(src, "reviews")), AS_OF, split_on_gap, YEAR_START, YEAR_END)


def tour_lifecycle_history_split_on_gap(spark: SparkSession, root: str) -> DataFrame:
    """Tour stage runs that also break where an owner's days are not consecutive.

    An ownership round trip (owner A, then B, then A again) gives A two runs instead of one run
    spanning B's days, so the runs of every owner tile exactly the days it held the tour.
    """
    return tour_history(spark, root, split_on_gap=True)


def tour_lifecycle_history(spark: SparkSession, root: str) -> DataFrame:
    return save_table(tour_history(spark, root), "dim_tour_lifecycle_stage_history",
                      comment="SCD2 history of tour lifecycle stages per tour and owner.")


def tour_lifecycle_current(spark: SparkSession, root: str) -> DataFrame:
    return save_table(L.tour_lifecycle_current(tour_history(spark, root)), "dim_tour_lifecycle_stage",
                      comment="Current lifecycle stage of each tour.")


def supplier_universe(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    return L.supplier_universe(staged(src, "supplier_accounts"))


def supplier_deactivation_windows(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    return L.supplier_deactivation_windows(staged(src, "supplier_status_history"), AS_OF)


def supplier_stages(spark: SparkSession, root: str, tours: DataFrame | None = None) -> DataFrame:
    """Supplier stages by stretches of days; ``tours`` is a tour stage history already built in this run, if any."""
    src = open_sources(spark, root)
    return L.supplier_stages(L.supplier_universe(staged(src, "supplier_accounts")),
                             L.supplier_deactivation_windows(staged(src, "supplier_status_history"), AS_OF),
                             tour_history(spark, root) if tours is None else tours, YEAR_START, YEAR_END)


def supplier_stage_daily(spark: SparkSession, root: str) -> DataFrame:
    return L.supplier_stage_daily(supplier_stages(spark, root))


def supplier_history(spark: SparkSession, root: str, tours: DataFrame | None = None) -> DataFrame:
    return L.supplier_lifecycle_history(supplier_stages(spark, root, tours))


def supplier_lifecycle_history(spark: SparkSession, root: str) -> DataFrame:
    return save_table(supplier_history(spark, root), "dim_supplier_lifecycle_stage_history",
                      comment="SCD2 history of supplier lifecycle stages with churn flags.")


def supplier_lifecycle_current(spark: SparkSession, root: str) -> DataFrame:
    return save_table(L.supplier_lifecycle_current(supplier_history(spark, root)), "dim_supplier_lifecycle_stage",
                      comment="Current lifecycle stage of each tracked supplier.")


def supplier_activation_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Per registration month: tracked suppliers, those ever activated and those churned now."""
    universe = supplier_universe(spark, root)
    current = L.supplier_lifecycle_current(supplier_history(spark, root)).select(
        "supplier_id", "is_ever_activated", "lifecycle_stage")
    return (universe.join(current, "supplier_id", "left")
            .groupBy(F.trunc("registration_date", "month").alias("registration_month"))
            .agg(F.count("supplier_id").alias("suppliers"),
                 F.count(F.when(F.col("is_ever_activated"), 1)).alias("activated"),
                 F.count(F.when(F.col("lifecycle_stage") == L.CHURNED, 1)).alias("churned_now"))
            .withColumn("activated_share", F.col("activated") / F.col("suppliers")))


def revenue_by_supplier_stage(spark: SparkSession, root: str) -> DataFrame:
    """2024 bookings and net revenue by the supplier's lifecycle stage on the checkout day."""
    src = open_sources(spark, root)
    bookings = (staged(src, "bookings")
                .withColumn("date", F.to_date("checkout_at"))
                .filter((F.col("date") >= F.lit(YEAR_START)) & (F.col("date") <= F.lit(YEAR_END))))
    stages = supplier_stage_daily(spark, root).select("supplier_id", "date", "lifecycle_stage")
    return (bookings.join(stages, ["supplier_id", "date"], "left")
            .groupBy(F.coalesce(F.col("lifecycle_stage"), F.lit("untracked")).alias("lifecycle_stage"))
            .agg(F.count("booking_id").alias("total_bookings"),
                 F.count(F.when(F.col("is_cancelled"), 1)).alias("cancelled_bookings"),
                 F.sum(F.when(~F.col("is_cancelled"), F.col("total_price_in_cents")).otherwise(F.lit(0).cast("long")))
                 .alias("net_bookings_in_cents")))
