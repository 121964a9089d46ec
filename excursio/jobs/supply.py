"""Published supply jobs: tour, care and customer dimensions, review fact and supplier versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..plans import supply as plan
from ..sources import save_table
from .common import AS_OF, open_sources, staged


def dim_tours(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    out = plan.dim_tours(staged(src, "tours"), staged(src, "suppliers"), staged(src, "destinations"))
    return save_table(out, "dim_tours", comment="Tour dimension with supplier and destination context.")


def review_facts(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    out = plan.review_facts(staged(src, "reviews"), staged(src, "tours"))
    return save_table(out, "fct_reviews", comment="Review fact: one row per review with the reviewed tour.")


def dim_care_tickets(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    out = plan.dim_care_tickets(staged(src, "care_tickets"))
    return save_table(out, "dim_care_tickets", comment="Care tickets with response and resolution times.")


def dim_customers(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    src = open_sources(spark, root)
    out = plan.dim_customers(staged(src, "customers"), as_of)
    return save_table(out, "dim_customers", comment="Customer accounts with the days since their signup.")


def signup_source_performance(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    return plan.signup_source_performance(staged(src, "customers"), staged(src, "bookings"))


def close_supplier_versions(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    return plan.close_supplier_versions(staged(src, "supplier_history"))


def suppliers_history(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    return plan.dim_suppliers_history(staged(src, "supplier_history"))


def dim_suppliers_history(spark: SparkSession, root: str) -> DataFrame:
    return save_table(suppliers_history(spark, root), "dim_suppliers_history",
                      comment="Supplier versions with half-open validity, current flag and surrogate key.")


def supplier_current_from_versions(spark: SparkSession, root: str) -> DataFrame:
    return plan.supplier_current_from_versions(suppliers_history(spark, root))
