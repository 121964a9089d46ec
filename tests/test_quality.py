"""Data-quality checks fire on planted violations and stay quiet on clean rows."""

from __future__ import annotations

import datetime as dt
import random

from compare import spark_rows
from pyspark.sql import functions as F

from excursio.jobs import quality as jobs
from excursio.operators import audit
from excursio.operators import quality as Q
from excursio.plans import quality as plan

UTC = dt.timezone.utc


def test_not_null_reports_every_column(spark):
    df = spark.createDataFrame([(1, None), (None, None), (None, 3)], "a bigint, b bigint")
    assert spark_rows(Q.check_not_null(df, "t", ["a", "b"])) == [("t", "a", 2), ("t", "b", 2)]


def test_unique_and_accepted_values(spark):
    df = spark.createDataFrame([(1, "active"), (1, "Active"), (None, None), (None, " active"), (2, "canceled")],
                               "k bigint, s string")
    assert spark_rows(Q.check_unique(df, "t", "k")) == [("t", "k", "1", 2)]
    got = spark_rows(Q.check_accepted_values(df, "t", "s", ["active", "canceled"]))
    assert got == [("t", "s", " active", 1), ("t", "s", "Active", 1)]


def test_relationships_count_child_rows(spark):
    child = spark.createDataFrame([(1,), (5,), (5,), (None,)], "tour_id bigint")
    parent = spark.createDataFrame([(1,)], "tour_id bigint")
    orphans = Q.check_relationships(child, "c", "tour_id", parent, "tour_id")
    assert spark_rows(orphans) == [("c", "tour_id", "5", 2)]
    assert "Broadcast" not in orphans._jdf.queryExecution().executedPlan().toString()


def test_reconciles_only_reports_differences(spark):
    agg = spark.createDataFrame([(2,), (3,)], "confirmed_bookings bigint")
    fact = spark.createDataFrame([(False,)] * 5 + [(True,), (None,)], "is_cancelled boolean")
    assert Q.check_reconciles(agg, "confirmed_bookings", fact, "is_cancelled = false").count() == 0
    fact6 = fact.union(spark.createDataFrame([(False,)], "is_cancelled boolean"))
    assert spark_rows(Q.check_reconciles(agg, "confirmed_bookings", fact6, "is_cancelled = false")) == [(5, 6)]


def test_between_and_ordering(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 1.0), (3, 1.5), (4, None), (5, -0.1)], "d int, r double")
    assert spark_rows(Q.check_between(df, "r", 0.0, 1.0, keep=["d"])) == [(3, 1.5), (5, -0.1)]

    def t(h):
        return dt.datetime(2024, 1, 1, h, tzinfo=UTC)

    m = spark.createDataFrame([(1, t(2), t(1)), (2, t(1), t(1)), (3, None, t(1))],
                              "booking_id bigint, pending_at timestamp, confirmed_at timestamp")
    assert [r[0] for r in spark_rows(Q.check_ordering(m, "booking_id", "pending_at", "confirmed_at"))] == [1]


def test_overlap_pairs_both_ways_and_touching_passes(spark):

    def t(d):
        return dt.datetime(2024, 1, d, tzinfo=UTC)

    rows = [(1, 1, t(1), t(5)), (1, 2, t(5), t(9)),            # touching: passes
            (2, 1, t(1), t(5)), (2, 2, t(3), t(9)),            # overlapping: two rows
            (3, 1, None, t(5)), (3, 2, t(1), t(9))]            # NULL bound: passes
    df = spark.createDataFrame(rows, "supplier_id bigint, version_number int, valid_from timestamp, "
                                     "valid_to timestamp")
    got = [(r[0], r[1], r[2]) for r in spark_rows(plan.check_scd2_overlap(df))]
    assert got == [(2, 1, 2), (2, 2, 1)]


def test_overlap_pairs_equal_plain_self_join(spark):
    """Random versions (ties, touching, empty and inverted windows, NULL bounds) against every pair."""
    rnd = random.Random(5)

    def t(h):
        return None if h is None else dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(hours=h)

    rows = []
    for sup in range(1, 6):
        for v in range(1, 41 if sup == 1 else 8):          # supplier 1 holds most versions
            s = rnd.choice([None] + list(range(0, 60, 3)) * 3)
            e = rnd.choice([None, s, (s or 0) - 2] + [(s or 0) + rnd.randrange(1, 20) for _ in range(6)])
            rows.append((sup, v, t(s), t(e)))
    rows += [(None, 1, t(0), t(5)), (None, 2, t(1), t(6))]  # NULL supplier: never paired
    df = spark.createDataFrame(rows, "supplier_id bigint, version_number int, valid_from timestamp, "
                                     "valid_to timestamp")
    a, b = df.alias("a"), df.alias("b")
    expected = a.join(b, (F.col("a.supplier_id") == F.col("b.supplier_id"))
                      & (F.col("a.version_number") != F.col("b.version_number"))
                      & (F.col("a.valid_from") < F.col("b.valid_to")) & (F.col("b.valid_from") < F.col("a.valid_to")))
    expected = expected.select("a.supplier_id", F.col("a.version_number").alias("version_a"),
                               F.col("b.version_number").alias("version_b"), F.col("a.valid_from").alias("valid_from_a"),
                               F.col("a.valid_to").alias("valid_to_a"), F.col("b.valid_from").alias("valid_from_b"),
                               F.col("b.valid_to").alias("valid_to_b"))
    whole = spark_rows(expected)
    assert whole
    # All versions in one stretch of time, and versions that reach over many.
    for got in (plan.check_scd2_overlap(df), Q.check_no_overlap(df, "supplier_id", "version_number", "valid_from", "valid_to", bucket_minutes=240)):
        assert got.columns == expected.columns
        assert spark_rows(got) == whole


def test_suite_outcomes(spark, sf0001):
    report = {r.check_name: r for r in jobs.run_data_tests(spark, sf0001).collect()}
    assert len(report) == 8
    assert report["check_relationships"].severity == "warn"
    assert all(r.outcome == ("pass" if r.failures == 0 else ("warn" if r.severity == "warn" else "fail"))
               for r in report.values())
    assert report["check_accepted_values"].outcome == "fail"   # 'confirmed' is outside the declared list


def test_key_choice():
    assert audit.key_column("bookings", ["booking_id", "tour_id"]) == "booking_id"
    assert audit.key_column("supplier_history", ["supplier_id", "destination_id"]) == "supplier_id"
    assert audit.key_column("care_tickets", ["ticket_id", "booking_id"]) == "ticket_id"
    assert audit.key_column("supplier_accounts", ["user_id"]) == "user_id"
    assert audit.enum_columns(["ticket_status", "user_type", "deactivation_reason_id", "status_at", "tier"]) == \
        ["ticket_status", "user_type", "tier"]


def test_audits_measure_the_data(spark):
    a = spark.createDataFrame([(1, 7), (1, 8), (None, 9)], "booking_id bigint, tour_id bigint")
    tours = spark.createDataFrame([(7, "x")], "tour_id bigint, tour_type string")
    keys = {r.table_name: r for r in audit.audit_keys({"bookings": a, "tours": tours}).collect()}
    assert (keys["bookings"].null_keys, keys["bookings"].repeated_keys, keys["bookings"].holds) == (1, 1, False)
    fks = spark_rows(audit.audit_foreign_keys({"bookings": a, "tours": tours}))
    assert fks == [("bookings", "tour_id", "tours", 2, "DEVIATES")]
    prof = spark_rows(audit.profile_enums({"tours": tours.union(spark.createDataFrame([(8, None)], tours.schema))}))
    assert prof == [("tours", "tour_type", "x", 1), ("tours", "tour_type", None, 1)]


def test_scorecard_suppression(spark):
    results = spark.createDataFrame([("t", "primary_key", "PASS"), ("t", "not_null", "DEVIATES"),
                                     ("u", "primary_key", "DEVIATES")], "table_name string, rule string, status string")
    sup = spark.createDataFrame([("u", "primary_key", "log table")], "table_name string, rule string, "
                                                                      "justification string")
    rows = {r.table_name: r for r in plan.quality_scorecard(results, sup).collect()}
    assert rows["u"].primary_key == "SUPPRESSED" and rows["u"].justifications == "primary_key: log table"
    assert rows["t"].compliance_rate == 0.5 and rows["u"].compliance_rate == 0.0
    assert rows["ALL"].pass_count == 1 and rows["ALL"].deviates_count == 1
