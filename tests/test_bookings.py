"""Booking fact, milestones and aggregates against DuckDB and hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from compare import assert_matches_sql, assert_same, normalize, spark_rows
from pyspark.sql import functions as F

from excursio.jobs import bookings as jobs
from excursio.operators.grouping import sum_by_names
from excursio.plans import bookings as plan
from excursio.plans import places
from excursio.plans.staging import stage_bookings
from excursio.sources.schemas import RAW_SCHEMAS

UTC = dt.timezone.utc


def _bookings(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["bookings"])


def _row(booking_id, status="active", price=1000, rate="0.2000", checkout=None, **kw):
    checkout = checkout or dt.datetime(2024, 3, 1, 12, tzinfo=UTC)
    base = dict(booking_id=booking_id, tour_id=kw.get("tour_id", 1), customer_id=kw.get("customer_id", 7),
                supplier_id=kw.get("supplier_id", 3), destination_id=kw.get("destination_id", 5),
                booking_status=status, number_of_participants=kw.get("participants", 2), total_price_in_cents=price,
                currency_code="EUR", commission_rate=None if rate is None else Decimal(rate), checkout_at=checkout,
                travel_at=kw.get("travel", checkout), created_at=checkout, cancelled_at=None)
    return tuple(base.values())


@pytest.mark.parametrize("job,sql", [
    (jobs.booking_fact, plan.FACT_SQL),
    (jobs.classify_destination_names, places.CLASSIFIED_DESTINATIONS_SQL),
    (jobs.dim_destinations, places.DIM_DESTINATIONS_SQL),
])
def test_matches_duckdb(spark, sf001, duck001, job, sql):
    assert_matches_sql(job(spark, sf001), duck001, sql, job.__name__)


def test_commission_truncates_each_part_separately(spark):
    fact = stage_bookings(_bookings(spark, [_row(1, price=999, rate="0.2500"), _row(2, price=-999, rate="0.2500"),
                                            _row(3, price=None), _row(4, rate=None)]))
    from excursio.functions import commission_split
    c, p = commission_split()
    got = spark_rows(fact.select("booking_id", c, p))
    assert got == [(1, 249, 749), (2, -249, -749), (3, None, None), (4, None, None)]


def test_cancellation_flag_is_exact(spark):
    rows = [_row(i, status=s) for i, s in enumerate(
        ["canceled", "deleted", "deleted_by_customer", "deleted_by_daemon", "Canceled", " active", "confirmed", None])]
    got = spark_rows(stage_bookings(_bookings(spark, rows)).select("booking_id", "is_cancelled"))
    assert got == [(0, True), (1, True), (2, True), (3, True), (4, False), (5, False), (6, False), (7, None)]


def test_null_status_counts_in_total_and_gross_only(spark):
    fact = stage_bookings(_bookings(spark, [_row(1, status=None, price=500), _row(2, status="canceled", price=300),
                                            _row(3, price=200)]))
    fact = fact.withColumn("commission_in_cents", fact.total_price_in_cents).withColumn(
        "checkout_date", fact.checkout_at.cast("date"))
    (row,) = plan.agg_bookings_checkout_daily(fact).collect()
    assert (row.total_bookings, row.confirmed_bookings, row.cancelled_bookings) == (3, 1, 1)
    assert (row.gross_bookings_in_cents, row.net_bookings_in_cents) == (1000, 200)
    assert row.cancellation_rate == pytest.approx(1 / 3)


def test_checkout_month_is_a_utc_timestamp(spark):
    # 00:30 at +01:00 is the previous UTC day.
    checkout = dt.datetime(2024, 1, 1, 0, 30, tzinfo=dt.timezone(dt.timedelta(hours=1)))
    fact = stage_bookings(_bookings(spark, [_row(1, checkout=checkout)]))
    fact = fact.withColumn("commission_in_cents", fact.total_price_in_cents).withColumn(
        "supplier_payout_in_cents", fact.total_price_in_cents).withColumn("checkout_date", fact.checkout_at.cast("date"))
    (row,) = plan.agg_bookings_supplier_monthly(fact).collect()
    assert dict(plan.agg_bookings_supplier_monthly(fact).dtypes)["checkout_month"] == "timestamp"
    assert normalize([(row.checkout_month,)]) == [(dt.datetime(2023, 12, 1),)]
    assert fact.select("checkout_date").first()[0] == dt.date(2023, 12, 31)


def test_milestones_ignore_replays_and_order(spark):

    def t(m):
        return dt.datetime(2024, 5, 1, 10, m, tzinfo=UTC)

    events = [(1, "pending", t(5), "system"), (1, "confirmed", t(1), "agent"), (1, "cancelled", t(9), "customer"),
              (1, "cancelled", t(7), "system"), (1, "cancelled", t(7), "system"), (2, "amended", t(0), "agent")]
    df = spark.createDataFrame(events, RAW_SCHEMAS["booking_status_history"])
    got = {r.booking_id: r for r in plan.booking_milestones(df).collect()}
    one = got[1]
    assert one.cancelled_by == "system" and one.seconds_pending_to_confirmed == -240
    assert normalize([(one.cancelled_at,)]) == [(dt.datetime(2024, 5, 1, 10, 7),)]
    assert got[2].pending_at is None and got[2].is_confirmed is False


def test_accumulating_snapshot_stage_and_missing_log(spark):
    bookings = stage_bookings(_bookings(spark, [_row(1), _row(2)]))
    t = dt.datetime(2024, 5, 1, tzinfo=UTC)
    log = spark.createDataFrame([(1, "confirmed", t, "agent"), (1, "cancellation_requested", t, "customer"),
                                 (9, "pending", t, "agent")], RAW_SCHEMAS["booking_status_history"])
    out = plan.bookings_accumulating_snapshot(bookings, plan.booking_milestones(log))
    got = spark_rows(out, ["booking_id", "current_lifecycle_stage", "is_confirmed"])
    assert_same(got, [(1, "cancellation_requested", True), (2, "unknown", None)])


def test_confirmed_snapshot_replaces_previous(spark, sf0001):
    first = jobs.bookings_confirmed_snapshot(spark, sf0001, as_of=dt.datetime(2025, 1, 1, tzinfo=UTC))
    n = first.count()
    again = jobs.bookings_confirmed_snapshot(spark, sf0001, as_of=dt.datetime(2025, 2, 1, tzinfo=UTC))
    assert again.count() == n
    assert {r[0] for r in again.select("snapshot_date").distinct().collect()} == {dt.date(2025, 2, 1)}


def test_fact_table_has_descriptions(spark, sf0001):
    from excursio.sources.sinks import table_comment
    jobs.build_booking_fact(spark, sf0001)
    assert table_comment(spark, "fct_bookings") == plan.FACT_DESCRIPTION
    assert "comment" in spark.table("fct_bookings").schema["commission_in_cents"].metadata


def test_place_names(spark):
    rows = [(1, "Austin, Texas, United States"), (2, "Atlantis"), (3, None), (4, "Berlin,Germany"),
            (5, "Paris, France "), (6, "Lima, Peru")]
    df = spark.createDataFrame(rows, "destination_id bigint, destination_name string")
    got = spark_rows(places.classify_destination_names(df))
    assert got == [
        (1, "Austin, Texas, United States", "Austin", "Texas, United States", "North America"),
        (2, "Atlantis", "Atlantis", "Unknown", "Other"), (3, None, None, "Unknown", "Other"),
        (4, "Berlin,Germany", "Berlin,Germany", "Unknown", "Other"),
        (5, "Paris, France ", "Paris", "France ", "Other"), (6, "Lima, Peru", "Lima", "Peru", "South America"),
    ]


def test_aggregates_of_hand_made_bookings(spark):
    from excursio.functions import commission_split
    april = dt.datetime(2024, 4, 2, 9, tzinfo=UTC)
    staged = stage_bookings(_bookings(spark, [
        _row(1, price=1000), _row(2, status="canceled", price=500), _row(3, price=300, checkout=april, participants=1)]))
    commission, payout = commission_split()
    fact = staged.select("*", commission.alias("commission_in_cents"), payout.alias("supplier_payout_in_cents"), F.to_date("checkout_at").alias("checkout_date"), F.lit("walks").alias("tour_category"),
                         *[F.lit("x").alias(f"destination_{c}") for c in ("name", "country", "continent")])
    march, second = dt.date(2024, 3, 1), dt.date(2024, 4, 2)
    # total, confirmed, cancelled, participants, gross, net, commission
    first_day, second_day = (2, 1, 1, 4, 1500, 1000, 300), (1, 1, 0, 1, 300, 300, 60)
    measures = ["total_bookings", "confirmed_bookings", "cancelled_bookings", "total_participants",
                "gross_bookings_in_cents", "net_bookings_in_cents", "total_commission_in_cents"]
    daily = plan.agg_bookings_checkout_daily(fact)
    assert spark_rows(daily, ["checkout_date", *measures, "cancellation_rate"]) == [
        (march, *first_day, 0.5), (second, *second_day, 0.0)]
    for by_group in (plan.agg_bookings_destination_daily, plan.agg_bookings_supplier_monthly, plan.agg_bookings_tour_category_monthly):
        assert sorted(map(tuple, by_group(fact).select(*measures).collect())) == sorted([first_day, second_day])
    assert [r[0] for r in plan.agg_bookings_supplier_monthly(fact).orderBy("checkout_month")
            .select("total_supplier_payout_in_cents").collect()] == [1200, 240]


def test_milestones_of_hand_made_events(spark):
    def at(minute):
        return dt.datetime(2024, 1, 1, 0, minute, tzinfo=UTC)

    events = spark.createDataFrame([
        (1, "pending", at(1), "system"), (1, "confirmed", at(3), "supplier"), (1, "confirmed", at(2), "supplier"),
        (1, "cancelled", at(9), "agent"), (1, "cancelled", at(8), "customer"), (2, "amended", at(5), "agent")],
        RAW_SCHEMAS["booking_status_history"])
    got = plan.booking_milestones(events).orderBy("booking_id").select(
        "is_confirmed", "is_cancelled", "cancelled_by", "seconds_pending_to_confirmed", "seconds_request_to_cancellation")
    assert [tuple(r) for r in got.collect()] == [(True, True, "customer", 60, None), (False, False, None, None, None)]


def test_measures_without_names_join_nothing(spark, sf0001):
    from excursio.jobs import analysis

    for query in (jobs.agg_bookings_supplier_monthly, analysis.daily_measures_monthly_rollup):
        assert "Join" not in query(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()


def test_bookings_are_summed_before_names_are_joined(spark, sf0001):
    from excursio.jobs import analysis

    for query in (jobs.agg_bookings_destination_daily, jobs.agg_bookings_tour_category_monthly,
                  analysis.simple_metrics_monthly, analysis.booking_measures_by_continent_category):
        lines = query(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString().split("\n")
        join = next(i for i, line in enumerate(lines) if "Join LeftOuter" in line)
        below = [line for line in lines[join + 1:] if "Aggregate" in line]
        assert below and "booking_id" in "".join(below), query


def test_sums_by_names_equal_those_of_joined_rows(spark):
    rows = spark.createDataFrame([(1, "a", 5), (1, "a", None), (2, "b", 7), (3, "a", 1), (None, "a", 2), (4, "b", None)], "k int, own string, v long")
    # Key 2 is listed twice, 3 is not listed, and 1 and 4 share a name.
    table = spark.createDataFrame([(1, "x"), (2, "y"), (2, "z"), (4, "x"), (None, "never")], "k int, name string")
    sums = [F.count("v").alias("n"), F.sum("v").alias("total")]
    expected = rows.join(table, "k", "left").groupBy("own", "name").agg(*sums)
    assert spark_rows(sum_by_names(rows, ["own", "name"], sums, {"k": table})) == spark_rows(expected)
