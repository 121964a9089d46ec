"""Retention, supplier versions at checkout and cancellation conflicts, against DuckDB or plain loops."""

from __future__ import annotations

import collections

from excursio.jobs import analysis, supply


def test_retention_counts_returning_customers(spark, sf0001):
    months = collections.defaultdict(set)
    for r in spark.read.parquet(f"{sf0001}/bookings.parquet").select("customer_id", "checkout_at").collect():
        if r.customer_id is not None and r.checkout_at is not None:
            months[r.customer_id].add(12 * r.checkout_at.year + r.checkout_at.month - 1)
    sizes = collections.Counter(min(m) for m in months.values())
    active = collections.Counter((min(m), x - min(m)) for m in months.values() for x in m)
    got = {(12 * r.cohort_month.year + r.cohort_month.month - 1, r.months_later): (r.cohort_customers, r.active_customers, r.retention_rate)
           for r in analysis.customer_retention_cohorts(spark, sf0001).collect()}
    assert got == {k: (sizes[k[0]], n, n / sizes[k[0]]) for k, n in active.items()}


def test_supplier_version_at_checkout(spark, sf0001):
    versions = collections.defaultdict(list)
    for v in supply.dim_suppliers_history(spark, sf0001).collect():
        versions[v.supplier_id].append(v)
    rows = analysis.bookings_with_supplier_version(spark, sf0001).collect()
    assert len(rows) == spark.read.parquet(f"{sf0001}/bookings.parquet").count()
    for r in rows:
        valid = [v.version_number for v in versions[r.supplier_id] if r.supplier_id is not None and r.checkout_at is not None
                 and v.valid_from is not None and v.valid_to is not None and v.valid_from <= r.checkout_at < v.valid_to]
        assert [r.version_number] == (valid or [None])


def test_cancellation_conflicts(spark, sf0001):
    logged = {}
    for e in spark.read.parquet(f"{sf0001}/booking_status_history.parquet").collect():
        logged.setdefault(e.booking_id, set()).add(e.booking_status)
    cancelled = {"canceled", "deleted", "deleted_by_customer", "deleted_by_daemon"}
    expected = sorted((b.booking_id, "only in log" if "cancelled" in logged[b.booking_id] else "only in bookings")
                      for b in spark.read.parquet(f"{sf0001}/bookings.parquet").collect()
                      if b.booking_id in logged and b.booking_status is not None
                      and (b.booking_status in cancelled) != ("cancelled" in logged[b.booking_id]))
    assert sorted((r.booking_id, r.conflict) for r in analysis.reconcile_cancellations(spark, sf0001).collect()) == expected
