"""The written warehouse: its keys, its dictionary, its views and what happens when something is wrong."""

from __future__ import annotations

import pytest

from excursio import __main__ as command
from excursio.jobs import supply, warehouse
from excursio.operators import quality
from excursio.plans.supply import SIGNUP_SOURCE_PERFORMANCE_SQL
from excursio.sources import MissingColumns, UndescribedColumns, read_source, save_table


@pytest.fixture(scope="module")
def catalog(spark, sf0001):
    return warehouse.publish_data_catalog(spark, sf0001).collect()


def test_catalog_describes_every_published_column(spark, catalog):
    assert {r.table_name for r in catalog} == set(warehouse.PUBLISHED)
    for name, (table, _) in warehouse.PUBLISHED.items():
        stored = spark.table(table)
        rows = sorted((r for r in catalog if r.table_name == name), key=lambda r: r.position)
        assert [(r.column_name, r.data_type) for r in rows] == stored.dtypes
        assert all(r.description.strip() and r.description.lower() != r.column_name for r in rows)
        nulls = stored.selectExpr(*[f"count_if(`{c}` IS NULL)" for c in stored.columns]).first()
        assert [r.null_rows for r in rows] == list(nulls)


def test_views_are_read_by_other_sessions(spark, catalog):
    other = spark.newSession()
    assert other.table("tours_with_supplier_context").exceptAll(other.table("dim_tours")).isEmpty()


def test_key_report_counts_composite_keys(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (1, "b"), (2, None), (None, None), (3, "c"), (3, "c"), (3, "c")], "x int, y string")
    assert tuple(quality.key_report(rows, "t", ("x", "y")).first()) == ("t", "x, y", 8, 2, 2, "fail")
    assert tuple(quality.key_report(rows.limit(0), "t", "x").first()) == ("t", "x", 0, 0, 0, "pass")
    assert [tuple(r)[1:] for r in quality.check_unique(rows, "t", ("x", "y")).orderBy("key_value").collect()] == [
        ("x, y", "1, b", 2), ("x, y", "3, c", 3)]


def test_key_reports_outlast_the_tables_they_tested(spark, catalog):
    reports = warehouse.key_reports(spark)
    save_table(save_table(spark.table("dim_destinations"), "copied"), "dim_destinations")
    assert {r.table_name for r in reports.collect()} == set(warehouse.PUBLISHED)


def test_a_damaged_table_fails_the_run(spark, catalog, sf0001, monkeypatch):
    before = {r.table_name: r.outcome for r in warehouse.key_reports(spark).collect()}
    assert before["dim_care_tickets"] == "pass"
    whole = spark.table("agg_bookings_checkout_daily")
    # The damage is made up for the test: a confirmed booking too many on every day.
    save_table(save_table(whole.withColumn("confirmed_bookings", whole.confirmed_bookings + 1), "damaged"), "agg_bookings_checkout_daily")
    save_table(save_table(spark.table("dim_care_tickets").unionAll(spark.table("dim_care_tickets").limit(1)), "damaged"),
               "dim_care_tickets")
    after = {r.table_name: r for r in warehouse.key_reports(spark).collect()}
    assert (after["dim_care_tickets"].repeated_keys, after["dim_care_tickets"].outcome) == (1, "fail")
    from excursio.jobs.quality import test_tables
    assert {r.check_name: r.outcome for r in test_tables(spark).collect()}["check_agg_reconciles"] == "fail"
    monkeypatch.setattr(warehouse, "build_warehouse", lambda spark, root: spark.range(0))
    assert command.main(["test", sf0001], spark) == 1 and command.main(["build", sf0001], spark) == 0


def test_undescribed_columns_are_not_published(spark):
    with pytest.raises(UndescribedColumns, match="mystery"):
        save_table(spark.range(1).toDF("mystery"), "undescribed", comment="A table.")
    assert not spark.catalog.tableExists("undescribed")


def test_a_missing_column_fails_the_read(spark, sf0001, scratch):
    tours = spark.read.parquet(f"{sf0001}/tours.parquet")
    tours.withColumnRenamed("is_active", "active").write.parquet(f"{scratch}/tours.parquet")
    with pytest.raises(MissingColumns, match="is_active"):
        read_source(spark, scratch, "tours")


def test_signup_sources_match_sql(spark, sf001, duck001):
    from compare import assert_matches_sql
    assert_matches_sql(supply.signup_source_performance(spark, sf001), duck001, SIGNUP_SOURCE_PERFORMANCE_SQL, "signup sources")
