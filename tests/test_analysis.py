"""Metrics and analyses against DuckDB statements, brute force and laws."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_matches_sql, spark_rows

from excursio.jobs import analysis as jobs
from excursio.plans import analytics as A
from excursio.plans import metrics as M

UTC = dt.timezone.utc


@pytest.mark.parametrize("job,sql", [
    (jobs.booking_measures_by_continent_category, M.MEASURES_BY_CONTINENT_CATEGORY_SQL),
    (jobs.simple_metrics_monthly, M.SIMPLE_METRICS_MONTHLY_SQL),
    (jobs.cancellation_rate_by_supplier, M.CANCELLATION_RATE_BY_SUPPLIER_SQL),
    (jobs.metric_time_series_daily, M.METRIC_TIME_SERIES_DAILY_SQL),
    (jobs.review_measures_by_supplier_month, M.REVIEW_MEASURES_BY_SUPPLIER_MONTH_SQL),
    (jobs.top_destinations_monthly, A.TOP_DESTINATIONS_MONTHLY_SQL),
    (jobs.next_tours_booked, A.NEXT_TOURS_BOOKED_SQL),
    (jobs.tour_performance_scorecard, A.TOUR_SCORECARD_SQL),
    (jobs.care_contact_rate_by_category, A.CARE_CONTACT_RATE_SQL),
    (jobs.booking_lead_time_profile, A.LEAD_TIME_PROFILE_SQL),
    (jobs.repeat_customer_share, A.REPEAT_CUSTOMER_SHARE_SQL),
])
def test_matches_duckdb(spark, sf001, duck001, job, sql):
    assert_matches_sql(job(spark, sf001), duck001, sql, job.__name__)


def test_time_series_is_dense(spark, sf0001):
    df = jobs.metric_time_series_daily(spark, sf0001)
    assert df.count() == 2556


def test_approx_distinct_within_bound(spark, sf001, duck001):
    got = {(r.checkout_month, r.destination_id): (r.approx_customers, r.bookings)
           for r in jobs.approx_distinct_customers_by_destination_month(spark, sf001).collect()}
    exact = duck001.sql("""
        SELECT CAST(date_trunc('month', CAST(timezone('UTC', checkout_at) AS DATE)) AS DATE), destination_id,
               count(DISTINCT customer_id), count(*)
        FROM bookings WHERE customer_id IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    for month, dest, n, b in exact:
        approx, bookings = got[(month, dest)]
        assert bookings == b
        assert approx == n if n <= 100 else abs(approx - n) <= 0.05 * n


def test_distinct_customers_of_a_large_group(spark):
    rows = spark.range(20000).selectExpr("id AS customer_id", "1L AS destination_id",
                                         "TIMESTAMP '2024-01-05 10:00:00' AS checkout_at")
    (r,) = A.approx_distinct_customers(rows).collect()
    assert (r.approx_customers, r.bookings) == (20000, 20000)


def test_quantiles_are_values_within_rank_error(spark, sf001):
    from excursio.jobs.common import open_sources, staged
    src = open_sources(spark, sf001)
    got = {r.tour_category: r for r in jobs.approx_booking_value_quantiles(spark, sf001).collect()}
    values = {}
    for r in (staged(src, "bookings").join(staged(src, "tours").select("tour_id", "tour_category"), "tour_id", "left")
              .filter("total_price_in_cents IS NOT NULL").select("tour_category", "total_price_in_cents").collect()):
        values.setdefault(r[0], []).append(r[1])
    assert set(got) == set(values)
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cat].n == n
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= max(0.01 * n, 1), (cat, q)


def test_components_brute_force(spark):
    log = spark.createDataFrame(
        [(1, 10), (1, 11), (2, 11), (2, 12), (3, 20), (4, 30), (4, 30), (5, 12), (5, 13), (6, None)],
        "tour_id bigint, user_id bigint")
    got = spark_rows(A.supplier_ownership_components(log))
    assert got == [(10, 10, 4, 3), (11, 10, 4, 3), (12, 10, 4, 3), (13, 10, 4, 3), (20, 20, 1, 1), (30, 30, 1, 1)]


def test_top_destinations_rank_ties_by_id(spark):
    d = dt.date(2024, 1, 3)
    rows = [(i, dest, 100, False, d, f"d{dest}") for i, dest in enumerate([5, 4, 3, 3])]
    fact = spark.createDataFrame(rows, "booking_id bigint, destination_id bigint, total_price_in_cents bigint, "
                                       "is_cancelled boolean, checkout_date date, destination_name string")
    got = spark_rows(A.top_destinations_monthly(fact, k=2), ["rank", "destination_id"])
    assert got == [(1, 3), (2, 4)]


def test_stage_transitions_count_runs(spark):
    rows = [(1, 7, "01. Created", None, 3), (1, 7, "02. Pre-Activated", "01. Created", 5),
            (2, 7, "02. Pre-Activated", "01. Created", 9), (2, 7, "03. Activated", "02. Pre-Activated", 1)]
    df = spark.createDataFrame(rows, "tour_id bigint, supplier_id bigint, lifecycle_stage string, "
                                     "previous_stage string, days_in_stage int")
    got = spark_rows(A.stage_transitions(df, ["tour_id", "supplier_id"], "tour"))
    assert got == [("tour", "01. Created", "02. Pre-Activated", 2, 2, 7.0),
                   ("tour", "02. Pre-Activated", "03. Activated", 1, 1, 1.0)]


def test_stage_transitions_monthly_by_new_stage_start(spark):
    d = dt.date.fromisoformat
    rows = [(1, "03. Activated", "02. Pre-Activated", d("2024-02-03"), 4),
            (1, "05. Churned", "03. Activated", d("2024-02-20"), 10),
            (1, "03. Activated", "05. Churned", d("2024-03-01"), 2),
            (1, "05. Churned", "03. Activated", d("2024-03-09"), 6),
            (2, "05. Churned", "03. Activated", d("2024-03-31"), 1),
            (3, "01. Created", None, d("2024-01-01"), 30)]
    df = spark.createDataFrame(rows, "supplier_id bigint, lifecycle_stage string, previous_stage string, "
                                     "valid_from date, days_in_stage int")
    got = spark_rows(A.stage_transitions_monthly(df, ["supplier_id"], "supplier"))
    assert got == [("supplier", d("2024-02-01"), "02. Pre-Activated", "03. Activated", 1, 1, 4.0),
                   ("supplier", d("2024-02-01"), "03. Activated", "05. Churned", 1, 1, 10.0),
                   ("supplier", d("2024-03-01"), "03. Activated", "05. Churned", 2, 2, 3.5),
                   ("supplier", d("2024-03-01"), "05. Churned", "03. Activated", 1, 1, 2.0)]


def test_milestone_funnel_counts(spark, sf001, duck001):
    got = {r.checkout_month: r for r in jobs.booking_milestone_funnel(spark, sf001).collect()}
    expected = duck001.sql("""
        WITH m AS (SELECT booking_id, min(CASE WHEN booking_status = 'confirmed' THEN changed_at END) AS c
                   FROM booking_status_history GROUP BY 1)
        SELECT CAST(date_trunc('month', CAST(timezone('UTC', b.checkout_at) AS DATE)) AS DATE), count(*), count(m.c)
        FROM bookings b LEFT JOIN m USING (booking_id) GROUP BY 1""").fetchall()
    assert len(got) == len(expected)
    for month, n, confirmed in expected:
        assert (got[month].bookings, got[month].confirmed) == (n, confirmed)
