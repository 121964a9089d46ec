"""Published build jobs: validated staging, keyed status upserts, the day-partitioned fact and the full build."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..plans import analytics, bookings as booking_plan, incremental as inc, lifecycle as L, metrics
from ..operators import quality as Q
from ..plans import places, staging, supply
from ..sources import SOURCE_NAMES, UndescribedColumns, holds_tables, metric_time_spine, save_table, save_view
from ..sources.schemas import SOURCE_DESCRIPTIONS
from ..session import cut_lineage
from .bookings import booking_fact
from .common import AS_OF, open_sources, staged

# Raw tables keyed by booking; the warehouse buckets their staged copies by booking_id.
BOOKING_KEYED = ("bookings", "booking_status_history")


def quarantine_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Write clean bookings to ``stg_bookings_clean`` and failing rows with their rules to
    ``bookings_quarantine``; return one row per failing row and broken rule."""
    src = open_sources(spark, root)
    clean, quarantined, violations = inc.quarantine_bookings(staging.stage_bookings(src.bookings))
    save_table(clean, "stg_bookings_clean", comment="Bookings that pass every error-level test.")
    save_table(quarantined, "bookings_quarantine", comment="Bookings that break error-level tests, with the rules.")
    return spark.table("bookings_quarantine").select("booking_id", F.explode("failed_rules").alias("failed_rule"))


def upsert_booking_status(spark: SparkSession, root: str, table: str = "booking_current_status",
                          batches: Sequence[DataFrame] | None = None, reset: bool = True) -> DataFrame:
    """Merge status events into the keyed current-status table.

    With ``reset`` (the default) the table is seeded from the bookings' own statuses; without it
    an existing table is continued, finishing an interrupted swap first.  Each batch (by
    default the whole log) is merged latest-wins and swapped in; re-applying a batch changes
    nothing.
    """
    src = open_sources(spark, root)
    inc.recover(spark, table)
    if reset or not inc.table_exists(spark, table):
        inc.swap_in(inc.initial_booking_status(staged(src, "bookings")), table)
    for batch in batches if batches is not None else [staged(src, "booking_status_history")]:
        inc.swap_in(inc.merge_latest_status(spark.table(table), batch), table)
    return spark.table(table)


def incremental_booking_fact_by_day(spark: SparkSession, root: str, days: Sequence[dt.date] | None = None,
                                    include_null: bool = True, table: str = "fct_bookings_by_day") -> DataFrame:
    """Build the booking fact for a set of checkout days into a table partitioned by day.

    Only the days processed are replaced, so days can be run in any order, re-run, or resumed
    after a stop; a day that has lost all its bookings loses its rows.  Without ``days`` every day is
    processed.  A day list is also turned into a checkout-time range, so the scan of bookings skips row groups
    outside it; an empty list with ``include_null`` processes the bookings without a checkout day alone.
    """
    fact, replaced = booking_fact(spark, root), None
    if days is not None:
        replaced = inc.processed_days(sorted(days), include_null)
        span = F.lit(False)
        if days:
            span = F.col("checkout_at").between(F.lit(min(days)).cast("timestamp"), F.lit(max(days) + dt.timedelta(days=1)).cast("timestamp"))
        fact = fact.filter(span | F.col("checkout_at").isNull() if include_null else span).filter(replaced)
    elif not include_null:
        replaced = F.col("checkout_date").isNotNull()
        fact = fact.filter(replaced)
    inc.write_day_partitions(fact, table, replaced)
    return spark.table(table).select(*fact.columns)


# The tables that readers outside the warehouse rely on: the name each is published under, the table and its key.
PUBLISHED: dict[str, tuple[str, tuple[str, ...]]] = {
    "build_booking_fact": ("fct_bookings", ("booking_id",)),
    "bookings_accumulating_snapshot": ("fct_bookings_accumulating_snapshot", ("booking_id",)),
    "bookings_confirmed_snapshot": ("fct_bookings_snapshot", ("booking_id",)),
    "review_facts": ("fct_reviews", ("review_id",)),
    "dim_care_tickets": ("dim_care_tickets", ("ticket_id",)),
    "dim_customers": ("dim_customers", ("customer_id",)),
    "dim_destinations": ("dim_destinations", ("destination_id",)),
    "dim_tours": ("dim_tours", ("tour_id",)),
    "tours_with_supplier_context": ("tours_with_supplier_context", ("tour_id",)),
    "tour_lifecycle_current": ("dim_tour_lifecycle_stage", ("tour_id",)),
    "supplier_lifecycle_current": ("dim_supplier_lifecycle_stage", ("supplier_id",)),
    "dim_suppliers_history": ("dim_suppliers_history", ("supplier_id", "version_number")),
    "tour_lifecycle_history": ("dim_tour_lifecycle_stage_history", ("tour_id", "supplier_id", "valid_from")),
    "supplier_lifecycle_history": ("dim_supplier_lifecycle_stage_history", ("supplier_id", "valid_from")),
    "agg_bookings_checkout_daily": ("agg_bookings_checkout_daily", ("checkout_date",)),
    "agg_bookings_destination_daily": ("agg_bookings_destination_daily", ("checkout_date", "destination_id")),
    "agg_bookings_supplier_monthly": ("agg_bookings_supplier_monthly", ("checkout_month", "supplier_id")),
    "agg_bookings_tour_category_monthly": ("agg_bookings_tour_category_monthly", ("checkout_month", "tour_category")),
    "metric_time_spine": ("metric_time_spine", ("date_day",)),
}


@holds_tables
def write_warehouse(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                    booking_buckets: int | None = None) -> dict[str, dict[str, int]]:
    """Build every staging, intermediate, fact, dimension, aggregate and lifecycle table in order.

    Each table is written before the tables that read it are built, and later steps read the
    written tables, so each step's lineage starts at its inputs.  Booking-keyed tables are
    bucketed by ``booking_id`` into ``booking_buckets`` buckets (default: the session's shuffle
    partitions).  Returns for each table its ``rows`` and the NULLs of each column, counted while it was
    written.  A column without a description stops the build.
    """
    src = open_sources(spark, root)
    counts: dict[str, Observation] = {}

    def publish(df: DataFrame, name: str, comment: str, **kw) -> DataFrame:
        counts[name] = Observation(name)
        return save_table(df, name, comment=comment, counts=counts[name], **kw)

    # Booking-keyed tables share one bucketing, so milestones, cancellations and the accumulating
    # snapshot group and join on booking_id without shuffling either side.
    by_booking = {"bucket_by": ["booking_id"], "buckets": booking_buckets}
    stg = {n: publish(staging.stage(src.table(n), n), f"stg_{n}", SOURCE_DESCRIPTIONS[n],
                      **(by_booking if n in BOOKING_KEYED else {}))
           for n in SOURCE_NAMES}
    publish(staging.stage_suppliers(stg["suppliers"]), "stg_suppliers_one_per_supplier",
            "One row per supplier, lowest destination id.")
    publish(metric_time_spine(spark), "metric_time_spine", "Days of the metric calendar.")
    publish(places.dim_destinations(stg["destinations"]), "dim_destinations", "Destination dimension.")
    fact = publish(booking_plan.bookings_enriched(stg["bookings"], stg["tours"], stg["destinations"]), "fct_bookings",
                   booking_plan.FACT_DESCRIPTION)
    milestones = publish(booking_plan.booking_milestones(stg["booking_status_history"]), "int_bookings_with_milestones",
                         "First time of each booking milestone.", **by_booking)
    publish(booking_plan.bookings_with_cancellation(stg["bookings"], stg["booking_status_history"]),
            "int_bookings_with_cancellation", "Bookings with their first logged cancellation.")
    publish(booking_plan.bookings_accumulating_snapshot(stg["bookings"], milestones),
            "fct_bookings_accumulating_snapshot", "Accumulating snapshot of bookings.")
    publish(booking_plan.bookings_confirmed_snapshot(fact, as_of), "fct_bookings_snapshot",
            "Confirmed bookings as of the run time.")
    daily = publish(booking_plan.agg_bookings_checkout_daily(fact), "agg_bookings_checkout_daily",
                    "Daily booking measures.")
    publish(booking_plan.agg_bookings_destination_daily(fact), "agg_bookings_destination_daily",
            "Daily booking measures per destination.")
    publish(booking_plan.agg_bookings_supplier_monthly(fact), "agg_bookings_supplier_monthly",
            "Monthly booking measures per supplier.")
    publish(booking_plan.agg_bookings_tour_category_monthly(fact), "agg_bookings_tour_category_monthly",
            "Monthly booking measures per tour category.")
    publish(metrics.daily_measures_rollup(daily), "agg_bookings_checkout_monthly", "Daily measures re-summed by month.")
    publish(supply.dim_tours(stg["tours"], stg["suppliers"], stg["destinations"]), "dim_tours", "Tour dimension.")
    save_view(spark, "tours_with_supplier_context", "dim_tours", "Each tour with its supplier and destination.")
    counts["tours_with_supplier_context"] = counts["dim_tours"]
    publish(supply.review_facts(stg["reviews"], stg["tours"]), "fct_reviews", "Review fact.")
    publish(supply.dim_care_tickets(stg["care_tickets"]), "dim_care_tickets", "Care ticket dimension.")
    publish(supply.dim_customers(stg["customers"], as_of), "dim_customers", "Customer accounts with the days since signup.")
    publish(supply.dim_suppliers_history(stg["supplier_history"]), "dim_suppliers_history", "Supplier versions.")
    publish(L.tour_online_daily(L.tour_state_ranges(stg["tour_history"], as_of),
                                L.tour_bookable_ranges(stg["option_bookable_history"], as_of)),
            "int_tour_online_daily", "Daily online state of tours.")
    tours_hist = publish(L.tour_lifecycle_history(stg["tour_history"], L.bookable_periods(stg["option_bookable_history"], as_of),
                                                  L.tour_activation_dates(stg["reviews"]), as_of),
                         "dim_tour_lifecycle_stage_history", "Tour lifecycle runs.")
    publish(L.tour_lifecycle_current(tours_hist), "dim_tour_lifecycle_stage", "Current tour stage.")
    stages = cut_lineage(L.supplier_stages(L.supplier_universe(stg["supplier_accounts"]),
                                           L.supplier_deactivation_windows(stg["supplier_status_history"], as_of), tours_hist))
    publish(L.supplier_stage_daily(stages), "int_supplier_stage_daily", "Daily supplier stage.")
    sup_hist = publish(L.supplier_lifecycle_history(stages), "dim_supplier_lifecycle_stage_history",
                       "Supplier lifecycle runs.")
    publish(L.supplier_lifecycle_current(sup_hist), "dim_supplier_lifecycle_stage", "Current supplier stage.")
    publish(analytics.top_destinations_monthly(fact), "rpt_top_destinations_monthly", "Top destinations per month.")
    return {name: found.get for name, found in counts.items()}


def build_warehouse(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                    booking_buckets: int | None = None) -> DataFrame:
    """Write all tables of the warehouse (see ``write_warehouse``) and return the rows of each."""
    built = write_warehouse(spark, root, as_of, booking_buckets)
    return spark.createDataFrame([(name, found["rows"]) for name, found in built.items()],
                                 "table_name string, rows_written bigint")


def key_reports(spark: SparkSession) -> DataFrame:
    """Test the declared key of every published table as it is stored now.

    Tables are tested one after another, so no plan spans all of them, and only the finished reports are
    returned: they can still be read when a later build has replaced the tables.
    """
    reports = [row for name, (table, key) in PUBLISHED.items() for row in Q.key_report(spark.table(table), name, key).collect()]
    return spark.createDataFrame(reports, "table_name string, key_columns string, total_rows bigint, null_key_rows bigint, "
                                          "repeated_keys bigint, outcome string")


@holds_tables
def test_built_tables(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse, then test the keys of the written tables; one row per published table.

    Rows are returned whatever their outcome.  ``python -m excursio test`` shows them and ends with an error
    when a key does not hold.
    """
    write_warehouse(spark, root)
    return key_reports(spark)


@holds_tables
def publish_data_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse and list every column of its published tables.

    Names, types and descriptions are read back from the written tables; the missing values were counted
    while the rows were written, so no table is read again.
    """
    built = write_warehouse(spark, root)
    rows = []
    for name, (table, _) in PUBLISHED.items():
        for position, field in enumerate(spark.table(table).schema, start=1):
            text = field.metadata.get("comment", "").strip()
            if not text:
                raise UndescribedColumns(f"{table}: no description for {field.name}")
            rows.append((name, field.name, position, field.dataType.simpleString(), text, built[table][field.name]))
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string, "
                                       "description string, null_rows bigint")
