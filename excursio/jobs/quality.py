"""Published data-quality jobs: the declared checks, the suite report, audits and the scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import audit
from ..plans import bookings as booking_plan
from ..plans import quality as plan
from ..plans import staging
from ..plans import supply as supply_plan
from ..sources import MARKETPLACE_NAMES, holds_tables
from ..session import cut_lineage
from .bookings import agg_bookings_checkout_daily, booking_fact
from .common import open_sources, staged
from .warehouse import write_warehouse


def _tables(spark: SparkSession, root: str, names=MARKETPLACE_NAMES) -> dict[str, DataFrame]:
    src = open_sources(spark, root)
    return {n: staged(src, n) for n in names}


def _checked_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    tables = _tables(spark, root, ("bookings", "booking_status_history", "tours", "destinations", "care_tickets",
                                   "reviews", "supplier_accounts", "suppliers", "supplier_history"))
    tables["suppliers"] = staging.stage_suppliers(tables["suppliers"])
    return tables


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return plan.check_not_null(_checked_tables(spark, root))


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    return plan.check_unique_keys(_checked_tables(spark, root))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return plan.check_accepted_values(_checked_tables(spark, root))


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    return plan.check_relationships(_checked_tables(spark, root))


def check_cancellation_rate_range(spark: SparkSession, root: str) -> DataFrame:
    return plan.check_cancellation_rate_range(agg_bookings_checkout_daily(spark, root))


def check_agg_reconciles(spark: SparkSession, root: str) -> DataFrame:
    """Compare the daily table as it was written with the bookings themselves."""
    return plan.check_agg_reconciles(agg_bookings_checkout_daily(spark, root), booking_fact(spark, root, lookups=()))


def check_milestone_ordering(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    return plan.check_milestone_ordering(booking_plan.booking_milestones(staged(src, "booking_status_history")))


def check_scd2_overlap(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    return plan.check_scd2_overlap(supply_plan.dim_suppliers_history(staged(src, "supplier_history")))


def test_tables(spark: SparkSession) -> DataFrame:
    """Run every declared check on the warehouse's tables as they are stored now; only the finished report is returned."""
    tables = {name: spark.table(f"stg_{name}") for name in MARKETPLACE_NAMES}
    tables["suppliers"] = spark.table("stg_suppliers_one_per_supplier")
    daily, fact = spark.table("agg_bookings_checkout_daily"), spark.table("fct_bookings")
    report = plan.run_data_tests({
        "check_not_null": plan.check_not_null(tables),
        "check_unique_keys": plan.check_unique_keys(tables),
        "check_accepted_values": plan.check_accepted_values(tables),
        "check_relationships": plan.check_relationships(tables),
        "check_cancellation_rate_range": plan.check_cancellation_rate_range(daily),
        "check_agg_reconciles": plan.check_agg_reconciles(daily, fact),
        "check_milestone_ordering": plan.check_milestone_ordering(spark.table("int_bookings_with_milestones")),
        "check_scd2_overlap": plan.check_scd2_overlap(spark.table("dim_suppliers_history")),
    })
    return spark.createDataFrame(report.collect(), report.schema)


@holds_tables
def run_data_tests(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse, then report every declared check on the written tables.

    ``python -m excursio test`` does the same and ends with an error when an error-level check fails.
    """
    write_warehouse(spark, root)
    return test_tables(spark)


def audit_keys(spark: SparkSession, root: str) -> DataFrame:
    return audit.audit_keys(_tables(spark, root))


def profile_enums(spark: SparkSession, root: str) -> DataFrame:
    return audit.profile_enums(_tables(spark, root))


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return audit.audit_foreign_keys(_tables(spark, root))


def quality_scorecard(spark: SparkSession, root: str, suppressions: DataFrame | None = None) -> DataFrame:
    """Scorecard of the four data rules over the twelve raw tables."""
    tables = _tables(spark, root)
    checked = _checked_tables(spark, root)
    results = plan.rule_results(audit.audit_keys(tables), audit.audit_foreign_keys(tables),
                                plan.check_accepted_values(checked), plan.check_not_null(checked), list(tables))
    # The per-table rows and the ALL row both read the (table x rule) results; store them once
    # so the tables are scanned for one of them only.
    return plan.quality_scorecard(cut_lineage(results), suppressions)
