"""Supply dimensions and supplier versions."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_matches_sql, spark_rows

from excursio.jobs import bookings as booking_jobs
from excursio.jobs import supply as jobs
from excursio.plans import supply as plan
from excursio.plans.staging import stage_suppliers
from excursio.sources.schemas import RAW_SCHEMAS

UTC = dt.timezone.utc


@pytest.mark.parametrize("job,sql", [
    (jobs.dim_tours, plan.DIM_TOURS_SQL),
    (jobs.review_facts, plan.REVIEW_FACTS_SQL),
    (jobs.dim_care_tickets, plan.DIM_CARE_TICKETS_SQL),
    (jobs.close_supplier_versions, plan.CLOSE_VERSIONS_SQL),
    (jobs.suppliers_history, plan.DIM_SUPPLIERS_HISTORY_SQL),
    (booking_jobs.stage_suppliers, plan.STAGED_SUPPLIERS_SQL),
])
def test_matches_duckdb(spark, sf001, duck001, job, sql):
    assert_matches_sql(job(spark, sf001), duck001, sql, job.__name__)


def test_stage_suppliers_lowest_destination_null_first(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [(1, "a", "e", 10, True, True, t, t), (1, "a", "e", 9, True, True, t, t),
            (2, "b", "e", None, True, True, t, t), (2, "b", "e", 9, True, True, t, t)]
    got = spark_rows(stage_suppliers(spark.createDataFrame(rows, RAW_SCHEMAS["suppliers"])),
                     ["supplier_id", "destination_id"])
    assert got == [(1, 9), (2, None)]


def test_versions_with_null_starts(spark):
    t = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows = [(1, "a", "e", None, True, True, None, "insert"), (1, "b", "e", None, True, True, None, "update"),
            (1, "c", "e", None, True, True, t, "update")]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["supplier_history"])
    got = plan.dim_suppliers_history(df).orderBy("version_number").collect()
    assert [r.valid_to is None for r in got] == [True, False, False]
    assert got[1].valid_to.replace(tzinfo=None) == dt.datetime(2024, 3, 1) or got[1].valid_to.year == 2024
    assert [r.is_current_version for r in got] == [False, False, True]
    assert got[2].valid_to.year == 9999
    import hashlib
    assert got[0].supplier_version_id == hashlib.md5(b"1-1").hexdigest()


def test_each_supplier_has_one_current_version(spark, sf001):
    df = jobs.suppliers_history(spark, sf001)
    from pyspark.sql import functions as F
    bad = df.groupBy("supplier_id").agg(F.count_if("is_current_version").alias("n")).filter("n != 1")
    assert bad.count() == 0


def test_care_ticket_resolution_is_exact(spark):
    t = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows = [(1, None, None, None, None, "Closed", t, None, t), (2, None, None, None, None, "resolved", t, t, t),
            (3, None, None, None, None, None, t, None, None)]
    got = spark_rows(plan.dim_care_tickets(spark.createDataFrame(rows, RAW_SCHEMAS["care_tickets"])),
                     ["ticket_id", "is_resolved", "first_response_seconds"])
    assert got == [(1, False, None), (2, True, 0), (3, None, None)]


def test_current_from_versions_keeps_deletes(spark):
    t1, t2 = dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 2, 1, tzinfo=UTC)
    rows = [(1, "a", "e", None, True, True, t1, "insert"), (1, "a", "e", None, True, False, t2, "delete")]
    versions = plan.dim_suppliers_history(spark.createDataFrame(rows, RAW_SCHEMAS["supplier_history"]))
    (row,) = plan.supplier_current_from_versions(versions).collect()
    assert row.is_deleted and row.operation == "delete"


def test_dim_customers_has_every_account(spark, sf0001):
    accounts = spark.read.parquet(f"{sf0001}/customers.parquet")
    found = jobs.dim_customers(spark, sf0001)
    assert found.drop("days_since_signup").exceptAll(accounts).isEmpty() and found.count() == accounts.count()
    assert found.filter("days_since_signup != datediff(date'2025-01-01', to_date(created_at))").isEmpty()
