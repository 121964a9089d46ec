"""Tour and supplier lifecycles on a small hand-made scenario with hand-derived runs."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import spark_rows

from excursio.plans import lifecycle as L
from excursio.sources.schemas import RAW_SCHEMAS

UTC = dt.timezone.utc


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s if len(s) > 5 else "2024-" + s)


def ts(s: str) -> dt.datetime:
    day = d(s)
    return dt.datetime(day.year, day.month, day.day, 12, tzinfo=UTC)


# tour -> (owner, tour log [(day, online)], options {id: [(day, bookable)]}, active review days)
SCENARIO = {
    1001: (501, [("2023-11-01", False), ("01-05", True), ("06-15", False)],
           {1: [("01-05", True), ("06-15", False)], 2: [("01-06", True), ("06-10", False)]}, ["02-01", "03-01"]),
    1002: (501, [("2023-12-01", False), ("01-10", True)], {3: [("01-10", True), ("12-31", True)]},
           ["02-01", "02-15", "03-01"]),
    1003: (502, [("2023-10-15", False), ("02-01", True), ("04-01", False), ("07-01", True)],
           {4: [("02-01", True), ("04-01", False), ("07-01", True)]}, ["03-01", "03-15", "04-15"]),
    1004: (502, [("2023-09-01", False), ("03-01", True)], {5: [("03-01", True), ("12-31", True)]},
           ["04-01", "05-01"]),
    1005: (503, [("01-01", False)], {}, []),
    1006: (504, [("2023-08-01", False), ("2023-09-01", True), ("01-15", False)],
           {6: [("2023-09-01", True), ("01-15", False)]}, []),
    1007: (505, [("2023-06-01", False), ("2023-07-01", True), ("2023-08-01", False)],
           {7: [("2023-07-01", True), ("2023-08-01", False)]}, []),
}

DEFAULT_TOUR_RUNS = {
    1001: [(L.CREATED, "01-01", "01-04", 4), (L.PRE_ACTIVATED, "01-05", "12-31", 362)],
    1002: [(L.CREATED, "01-01", "01-09", 9), (L.PRE_ACTIVATED, "01-10", "02-29", 51),
           (L.ACTIVATED, "03-01", "12-31", 306)],
    1003: [(L.CREATED, "01-01", "01-31", 31), (L.PRE_ACTIVATED, "02-01", "04-14", 74),
           (L.ACTIVATED, "04-15", "12-31", 261)],
    1004: [(L.CREATED, "01-01", "02-29", 60), (L.PRE_ACTIVATED, "03-01", "12-31", 306)],
    1005: [(L.CREATED, "01-01", "12-31", 366)],
    1006: [(L.PRE_ACTIVATED, "01-01", "12-31", 366)],
    1007: [(L.PRE_ACTIVATED, "01-01", "12-31", 366)],
}

CLOSING_TOUR_RUNS = {
    **DEFAULT_TOUR_RUNS,
    1001: [(L.CREATED, "01-01", "01-04", 4), (L.PRE_ACTIVATED, "01-05", "09-12", 252),
           (L.DORMANT, "09-13", "12-31", 110)],
    1003: [(L.CREATED, "01-01", "01-31", 31), (L.PRE_ACTIVATED, "02-01", "04-14", 74),
           (L.ACTIVATED, "04-15", "06-29", 76), (L.DORMANT, "06-30", "06-30", 1), (L.ACTIVATED, "07-01", "12-31", 184)],
    1006: [(L.PRE_ACTIVATED, "01-01", "04-13", 104), (L.DORMANT, "04-14", "12-31", 262)],
    1007: [(L.CREATED, "01-01", "12-31", 366)],
}

DEFAULT_SUPPLIER_RUNS = {
    501: [(L.CREATED, "01-01", "01-04", 4), (L.PRE_ACTIVATED, "01-05", "02-29", 56),
          (L.ACTIVATED, "03-01", "12-31", 306)],
    502: [(L.CREATED, "01-01", "01-31", 31), (L.PRE_ACTIVATED, "02-01", "04-14", 74),
          (L.ACTIVATED, "04-15", "12-31", 261)],
    503: [(L.CREATED, "01-01", "12-31", 366)],
    504: [(L.PRE_ACTIVATED, "01-01", "01-31", 31), (L.CHURNED, "02-01", "12-31", 335)],
    505: [(L.PRE_ACTIVATED, "01-01", "12-31", 366)],
}

CLOSING_SUPPLIER_RUNS = {
    **DEFAULT_SUPPLIER_RUNS,
    502: [(L.CREATED, "01-01", "01-31", 31), (L.PRE_ACTIVATED, "02-01", "04-14", 74),
          (L.ACTIVATED, "04-15", "06-29", 76), (L.PRE_ACTIVATED, "06-30", "06-30", 1),
          (L.ACTIVATED, "07-01", "12-31", 184)],
    505: [(L.CREATED, "01-01", "12-31", 366)],
}


def scenario_frames(spark):
    tour_log, option_log, reviews = [], [], []
    rid = 0
    for tour, (owner, log, options, review_days) in SCENARIO.items():
        tour_log += [(tour, owner, online, ts(day)) for day, online in log]
        for opt, events in options.items():
            option_log += [(tour, opt, ts(day), ok, "active", "active", "active") for day, ok in events]
        for day in review_days:
            rid += 1
            reviews.append((rid, tour, "active", ts(day), d(day)))
    reviews.append((99, 1002, "inactive", ts("03-10"), d("03-10")))
    accounts = [(s, "supplier", f"Company {s}", ts("2023-06-01"), "active") for s in range(501, 506)]
    status = [(504, "deactivated", 1, ts("02-01"))]
    return (spark.createDataFrame(tour_log, RAW_SCHEMAS["tour_history"]),
            spark.createDataFrame(option_log, RAW_SCHEMAS["option_bookable_history"]),
            spark.createDataFrame(reviews, RAW_SCHEMAS["reviews"]),
            spark.createDataFrame(accounts, RAW_SCHEMAS["supplier_accounts"]),
            spark.createDataFrame(status, RAW_SCHEMAS["supplier_status_history"]))


def tour_history_of(spark, close_on_offline):
    tour_log, option_log, reviews, _, _ = scenario_frames(spark)
    online = L.tour_online_daily(L.tour_state_daily(tour_log),
                                 L.tour_bookable_daily(option_log, close_on_offline=close_on_offline))
    return online, L.tour_lifecycle_history(tour_log, L.bookable_periods(option_log, close_on_offline=close_on_offline),
                                            L.tour_activation_dates(reviews))


def _expected(runs):
    return sorted((k, stage, d(a), d(b), n) for k, rs in runs.items() for stage, a, b, n in rs)


@pytest.mark.parametrize("close_on_offline,expected", [(False, DEFAULT_TOUR_RUNS), (True, CLOSING_TOUR_RUNS)])
def test_tour_runs(spark, close_on_offline, expected):
    online, history = tour_history_of(spark, close_on_offline)
    assert online.count() == 7 * 366
    got = spark_rows(history, ["tour_id", "lifecycle_stage", "valid_from", "valid_to", "days_in_stage"])
    assert got == _expected(expected)
    current = spark_rows(history.filter("is_current"), ["tour_id"])
    assert current == [(t,) for t in sorted(expected)]


@pytest.mark.parametrize("close_on_offline,expected", [(False, DEFAULT_SUPPLIER_RUNS),
                                                       (True, CLOSING_SUPPLIER_RUNS)])
def test_supplier_runs(spark, close_on_offline, expected):
    _, history = tour_history_of(spark, close_on_offline)
    _, _, _, accounts, status = scenario_frames(spark)
    runs = L.supplier_lifecycle_history(
        L.supplier_stages(L.supplier_universe(accounts), L.supplier_deactivation_windows(status), history))
    got = spark_rows(runs, ["supplier_id", "lifecycle_stage", "valid_from", "valid_to", "days_in_stage"])
    assert got == _expected(expected)
    churned = runs.filter("supplier_id = 504 AND lifecycle_stage = '05. Churned'").first()
    assert churned.is_self_deactivated and not churned.is_tours_vanished


def test_activation_and_previous_stage(spark):
    _, history = tour_history_of(spark, False)
    rows = {(r.tour_id, r.stage_run_id): r for r in history.collect()}
    assert rows[(1002, 3)].activation_date == d("03-01") and rows[(1002, 3)].previous_stage == L.PRE_ACTIVATED
    assert rows[(1002, 1)].previous_stage is None
    assert rows[(1001, 1)].activation_date is None


def test_idle_thresholds(spark):
    # A tour online on one day only, then idle: 89 days -> earlier stage, 90 -> Dormant, 365 -> Churned.
    log = spark.createDataFrame([(1, 9, True, ts("2023-12-31")), (1, 9, False, ts("2024-01-01"))],
                                RAW_SCHEMAS["tour_history"])
    empty = spark.createDataFrame([], RAW_SCHEMAS["option_bookable_history"])
    online = L.tour_online_daily(L.tour_state_daily(log, first_day=d("2024-01-01"), last_day=d("2025-01-05"),
                                                    as_of=dt.datetime(2025, 1, 6, tzinfo=UTC)),
                                 L.tour_bookable_daily(empty))
    no_reviews = spark.createDataFrame([], "tour_id bigint, activation_date date")
    daily = {r.date: r.lifecycle_stage for r in L.tour_stage_daily(online, no_reviews).collect()}
    assert daily[d("2024-03-30")] == L.PRE_ACTIVATED      # 89 days after 01-01
    assert daily[d("2024-03-31")] == L.DORMANT            # 90 days
    assert daily[d("2024-12-30")] == L.DORMANT            # 364 days
    assert daily[d("2024-12-31")] == L.CHURNED            # 365 days


def test_owner_moves_back_is_one_run_unless_split(spark):
    log = spark.createDataFrame([(1, 7, True, ts("01-01")), (1, 8, True, ts("01-10")), (1, 7, True, ts("01-20"))],
                                RAW_SCHEMAS["tour_history"])
    empty = spark.createDataFrame([], RAW_SCHEMAS["option_bookable_history"])
    no_reviews = spark.createDataFrame([], "tour_id bigint, activation_date date")
    one = L.tour_lifecycle_history(log, L.bookable_periods(empty), no_reviews).filter("supplier_id = 7").count()
    two = L.tour_lifecycle_history(log, L.bookable_periods(empty), no_reviews, split_on_gap=True).filter("supplier_id = 7").count()
    assert (one, two) == (1, 2)


def test_deactivation_windows(spark):
    rows = [(1, "deactivated", 1, ts("03-01")), (1, "active", None, ts("03-01")),   # same day: stays open
            (1, "active", None, ts("03-05")),
            (2, "deactivated", 2, ts("03-01")),                                      # other reason: no window
            (3, "deactivated", 3, ts("03-01")), (3, "deactivated", 3, ts("03-02")),  # two in a row
            (3, "deactivated", 3, ts("03-02"))]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["supplier_status_history"])
    got = spark_rows(L.supplier_deactivation_windows(df))
    assert got == [(1, d("03-01"), d("03-05")), (3, d("03-01"), d("2025-01-02")), (3, d("03-02"), d("2025-01-02"))]


def test_vanished_tours_become_churned(spark):
    # The supplier's only tour moves to another owner: from the next day the supplier has no tours.
    accounts = spark.createDataFrame([(7, "supplier", None, ts("2023-01-01"), "active")],
                                     RAW_SCHEMAS["supplier_accounts"])
    log = spark.createDataFrame([(1, 7, True, ts("01-01")), (1, 8, True, ts("01-10"))], RAW_SCHEMAS["tour_history"])
    empty = spark.createDataFrame([], RAW_SCHEMAS["option_bookable_history"])
    no_reviews = spark.createDataFrame([], "tour_id bigint, activation_date date")
    no_status = spark.createDataFrame([], RAW_SCHEMAS["supplier_status_history"])
    history = L.tour_lifecycle_history(log, L.bookable_periods(empty), no_reviews)
    stages = L.supplier_stages(L.supplier_universe(accounts), L.supplier_deactivation_windows(no_status), history)
    runs = spark_rows(L.supplier_lifecycle_history(stages),
                      ["lifecycle_stage", "valid_from", "valid_to", "is_tours_vanished"])
    assert runs == [(L.PRE_ACTIVATED, d("01-01"), d("01-10"), False), (L.CHURNED, d("01-11"), d("12-31"), True)]


def test_universe_excludes_internal_and_unregistered(spark):
    rows = [(1, "supplier", "Acme", ts("01-01"), "active"), (2, "supplier", "TOURLOOP Ops", ts("01-01"), "active"),
            (3, "supplier", None, ts("01-01"), "active"), (4, "internal", "Acme", ts("01-01"), "active"),
            (5, "supplier", "Acme", None, "active")]
    got = spark_rows(L.supplier_universe(spark.createDataFrame(rows, RAW_SCHEMAS["supplier_accounts"])))
    assert got == [(1, d("01-01")), (3, d("01-01"))]
