"""Quarantine, keyed upserts, day-partitioned rebuilds and the full build."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from compare import assert_same, spark_rows
from pyspark.sql import functions as F

from excursio.jobs import bookings as booking_jobs
from excursio.jobs import warehouse as jobs
from excursio.plans import bookings as B
from excursio.plans import incremental as inc
from excursio.sources.schemas import RAW_SCHEMAS

UTC = dt.timezone.utc


def test_quarantine_splits_every_row_once(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)

    def row(bid, tour, cust, status):
        return (bid, tour, cust, 3, 4, status, 2, 100, "EUR", Decimal("0.2"), t, t, t, None)

    rows = [row(1, 1, 1, "active"), row(2, None, None, "confirmed"), row(3, 1, 1, "Canceled"), row(3, 1, 1, "active"),
            row(None, 1, 1, None), row(4, 1, 1, "active"), row(4, 1, 1, "active")]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["bookings"])
    clean, quarantined, violations = inc.quarantine_bookings(df)
    assert clean.count() + quarantined.count() == len(rows)
    got = spark_rows(violations)
    expected = [(2, "tour_id_null"), (2, "customer_id_null"), (2, "status_not_accepted"),
                (3, "booking_id_repeated"), (3, "booking_id_repeated"), (3, "status_not_accepted"),
                (None, "booking_id_null"), (4, "booking_id_repeated"), (4, "booking_id_repeated")]
    assert_same(got, sorted(expected, key=lambda r: (r[0] is None, r[0] or 0, r[1])))
    assert [r.booking_id for r in clean.collect()] == [1]


def test_upsert_is_order_free_and_idempotent(spark, sf0001):
    from excursio.jobs.common import open_sources, staged
    src = open_sources(spark, sf0001)
    log = staged(src, "booking_status_history")
    whole = spark_rows(jobs.upsert_booking_status(spark, sf0001, table="status_whole"))
    first, second = log.randomSplit([0.5, 0.5], seed=7)
    split = jobs.upsert_booking_status(spark, sf0001, table="status_split", batches=[second, first, second])
    assert spark_rows(split) == whole
    again = jobs.upsert_booking_status(spark, sf0001, table="status_split", batches=[first], reset=False)
    assert spark_rows(again) == whole
    n_bookings = staged(src, "bookings").count()
    assert len(whole) == n_bookings


def test_upsert_ties_go_to_greatest_status(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    state = inc.initial_booking_status(spark.createDataFrame([(1, "active")], "booking_id bigint, booking_status string"))
    events = spark.createDataFrame([(1, "cancelled", t, "a"), (1, "confirmed", t, "b"), (2, "pending", t, "c")],
                                   RAW_SCHEMAS["booking_status_history"])
    (row,) = inc.merge_latest_status(state, events).collect()
    assert (row.current_status, row.status_source) == ("confirmed", "log")


def test_day_partitions_rebuild_equals_fact(spark, sf0001):
    fact = booking_jobs.booking_fact(spark, sf0001)
    days = sorted(r[0] for r in fact.select("checkout_date").distinct().collect() if r[0] is not None)
    half = len(days) // 2
    table = "fct_by_day_test"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    jobs.incremental_booking_fact_by_day(spark, sf0001, days[half:], include_null=False, table=table)
    jobs.incremental_booking_fact_by_day(spark, sf0001, days[:half], include_null=True, table=table)
    out = jobs.incremental_booking_fact_by_day(spark, sf0001, days[:3], include_null=False, table=table)
    assert out.columns == fact.columns
    assert_same(spark_rows(out), spark_rows(fact))


def test_emptied_days_lose_their_rows(spark, sf0001, scratch):
    for name in ("tours", "destinations"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    all_bookings = spark.read.parquet(f"{sf0001}/bookings.parquet")
    undated = all_bookings.limit(3).withColumn("checkout_at", F.lit(None).cast("timestamp"))
    all_bookings.unionByName(undated).write.parquet(f"{scratch}/bookings.parquet")
    table, days = "fct_emptied_days", [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    before = jobs.incremental_booking_fact_by_day(spark, scratch, table=table)
    assert before.filter(F.col("checkout_date").isin(days)).count() > 0 and before.filter("checkout_date IS NULL").count() >= 3
    left = all_bookings.filter(~F.coalesce(F.to_date("checkout_at").isin(days), F.lit(False))).dropna(subset=["checkout_at"])
    left.write.mode("overwrite").parquet(f"{scratch}/bookings.parquet")
    jobs.incremental_booking_fact_by_day(spark, scratch, days[:1], include_null=False, table=table)
    assert [r[0] for r in spark.table(table).filter(F.col("checkout_date").isin(days)).select("checkout_date").distinct().collect()] == days[1:]
    jobs.incremental_booking_fact_by_day(spark, scratch, [], table=table)   # the undated bookings alone
    assert spark.table(table).filter("checkout_date IS NULL").isEmpty()
    assert_same(spark_rows(jobs.incremental_booking_fact_by_day(spark, scratch, table=table)), spark_rows(booking_jobs.booking_fact(spark, scratch)))


def test_build_warehouse(spark, sf0001):
    report = {r.table_name: r.rows_written for r in jobs.build_warehouse(spark, sf0001).collect()}
    assert report["fct_bookings"] == report["stg_bookings"]
    assert report["dim_tour_lifecycle_stage_history"] > 0 and report["dim_supplier_lifecycle_stage"] > 0


def test_booking_tables_join_without_shuffle(spark, sf0001):
    jobs.build_warehouse(spark, sf0001, booking_buckets=4)
    snapshot = B.bookings_accumulating_snapshot(spark.table("stg_bookings"),
                                                B.booking_milestones(spark.table("stg_booking_status_history")))
    # Large tables are not broadcast; the sort-merge join must then read co-located buckets.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = snapshot._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    built = spark.table("fct_bookings_accumulating_snapshot")
    assert built.count() == spark.table("stg_bookings").count()
    assert_same(spark_rows(built), spark_rows(snapshot), "accumulating snapshot")
