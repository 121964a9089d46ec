"""Published booking jobs: staging, fact, milestones, snapshots and daily/monthly aggregates.

Each function takes ``(spark, root)``, where ``root`` holds the raw tables as Parquet, and
returns the job's result.  Jobs that publish a table write it (replacing the previous one)
and return it as read back from the catalog.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..plans import bookings as plan
from ..plans import places, staging
from ..sources import MARKETPLACE_NAMES, holds_tables, save_table
from ..sources.schemas import SOURCE_DESCRIPTIONS
from .common import AS_OF, open_sources, staged


def booking_fact(spark: SparkSession, root: str, lookups: tuple[str, ...] = ("tours", "destinations")) -> DataFrame:
    """The booking fact, built lazily from the raw bookings and the ``lookups`` whose columns are wanted."""
    src = open_sources(spark, root)
    return plan.bookings_enriched(staged(src, "bookings"), **{name: staged(src, name) for name in lookups})


@holds_tables
def load_sources(spark: SparkSession, root: str) -> DataFrame:
    """Stage every raw table with its declared schema into ``stg_<name>`` and report rows read.

    Each table is scanned once: the staged copy is written, then counted from the written table.
    """
    src = open_sources(spark, root)
    counts = []
    for name in MARKETPLACE_NAMES:
        table = save_table(staged(src, name), f"stg_{name}", comment=SOURCE_DESCRIPTIONS[name])
        counts.append((name, table.count()))
    return spark.createDataFrame(counts, "table_name string, rows_read bigint")


def stage_bookings(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    return staging.stage_bookings(src.bookings)


def stage_suppliers(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    return staging.stage_suppliers(src.suppliers)


def build_booking_fact(spark: SparkSession, root: str) -> DataFrame:
    """Write ``fct_bookings`` with its descriptions and return it."""
    return save_table(booking_fact(spark, root), "fct_bookings", comment=plan.FACT_DESCRIPTION)


def booking_milestones(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    return plan.booking_milestones(staged(src, "booking_status_history"))


def bookings_accumulating_snapshot(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    out = plan.bookings_accumulating_snapshot(staged(src, "bookings"),
                                              plan.booking_milestones(staged(src, "booking_status_history")))
    return save_table(out, "fct_bookings_accumulating_snapshot",
                      comment="Accumulating snapshot: every booking with its milestones and current stage.")


def bookings_confirmed_snapshot(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Replace ``fct_bookings_snapshot`` with this run's confirmed bookings."""
    out = plan.bookings_confirmed_snapshot(booking_fact(spark, root), as_of)
    return save_table(out, "fct_bookings_snapshot", comment="Confirmed bookings as of the run time.")


def bookings_with_cancellation(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    return plan.bookings_with_cancellation(staged(src, "bookings"), staged(src, "booking_status_history"))


def booking_names(spark: SparkSession, root: str, *ids: str) -> dict[str, DataFrame]:
    """The tables that hold the attributes of a booking's ``tour_id`` and ``destination_id``, by id."""
    src = open_sources(spark, root)
    tables = {"tour_id": lambda: staged(src, "tours").select("tour_id", "tour_category"),
              "destination_id": lambda: places.dim_destinations(staged(src, "destinations")).select(
                  "destination_id", "destination_name", "destination_country", "destination_continent")}
    return {key: tables[key]() for key in ids}


def agg_bookings_checkout_daily(spark: SparkSession, root: str) -> DataFrame:
    out = plan.agg_bookings_checkout_daily(booking_fact(spark, root, lookups=()))
    return save_table(out, "agg_bookings_checkout_daily", comment="Daily booking measures by checkout date.")


def agg_bookings_destination_daily(spark: SparkSession, root: str) -> DataFrame:
    return plan.agg_bookings_destination_daily(booking_fact(spark, root, lookups=()), booking_names(spark, root, "destination_id"))


def agg_bookings_supplier_monthly(spark: SparkSession, root: str) -> DataFrame:
    return plan.agg_bookings_supplier_monthly(booking_fact(spark, root, lookups=()))


def agg_bookings_tour_category_monthly(spark: SparkSession, root: str) -> DataFrame:
    return plan.agg_bookings_tour_category_monthly(booking_fact(spark, root, lookups=()), booking_names(spark, root, "tour_id"))


def classify_destination_names(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    return places.classify_destination_names(staged(src, "destinations"))


def dim_destinations(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    return save_table(places.dim_destinations(staged(src, "destinations")), "dim_destinations", comment="Destination dimension, one row per catalog location.")
