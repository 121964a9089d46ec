"""Lifecycle building blocks against DuckDB statements on the shared tables."""

from __future__ import annotations

import pytest
from compare import assert_matches_sql

from excursio.jobs import lifecycle as jobs
from excursio.plans import lifecycle as L


@pytest.mark.parametrize("job,sql", [
    (jobs.tour_state_daily, L.TOUR_STATE_DAILY_SQL),
    (jobs.tour_bookable_daily, L.TOUR_BOOKABLE_DAILY_SQL),
    (jobs.online_daily, L.TOUR_ONLINE_DAILY_SQL),
    (jobs.tour_activation_dates, L.TOUR_ACTIVATION_DATES_SQL),
    (jobs.supplier_universe, L.SUPPLIER_UNIVERSE_SQL),
    (jobs.supplier_deactivation_windows, L.DEACTIVATION_WINDOWS_SQL),
])
def test_matches_duckdb(spark, sf001, duck001, job, sql):
    assert_matches_sql(job(spark, sf001), duck001, sql, job.__name__)


def test_supplier_runs_tile_days(spark, sf0001):
    daily = jobs.supplier_stage_daily(spark, sf0001)
    runs = jobs.supplier_history(spark, sf0001)
    assert runs.selectExpr("sum(days_in_stage)").first()[0] == daily.count()
    assert runs.filter("is_current").count() == runs.select("supplier_id").distinct().count()


def test_split_runs_tile_owner_days(spark, sf001):
    runs = jobs.tour_lifecycle_history_split_on_gap(spark, sf001)
    owner_days = jobs.online_daily(spark, sf001).select("tour_id", "supplier_id", "date").distinct().count()
    assert runs.selectExpr("sum(days_in_stage)").first()[0] == owner_days
    assert runs.count() >= jobs.tour_history(spark, sf001).count()
