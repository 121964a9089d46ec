"""Published tables and components at sizes and in states that earlier runs may leave."""

from __future__ import annotations

import os
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor

from excursio.jobs import bookings, warehouse
from excursio.operators.graph import link_components
from excursio.sources import save_table

PUBLISH = """
import sys
from excursio.session import build_session
from excursio.sources import save_table
spark = build_session(master="local[1]", extra={"spark.sql.warehouse.dir": sys.argv[1]})
print("rows", save_table(spark.range(int(sys.argv[2])).toDF("n"), "numbers").count())
"""


def test_table_is_replaced_from_another_process(scratch):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    for rows in ("3", "5"):
        done = subprocess.run([sys.executable, "-c", PUBLISH, os.path.join(scratch, "shared"), rows], cwd=scratch,
                              env=os.environ | {"PYTHONPATH": repo}, capture_output=True, text=True)
        assert f"rows {rows}" in done.stdout, done.stderr[-2000:]


def test_table_outlives_a_build_in_another_process(spark, scratch):
    numbers, repo = save_table(spark.range(4).toDF("n"), "numbers"), os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", PUBLISH, spark.conf.get("spark.sql.warehouse.dir"), "7"], cwd=scratch,
                          env=os.environ | {"PYTHONPATH": repo}, capture_output=True, text=True)
    assert "rows 7" in done.stdout, done.stderr[-2000:]
    assert numbers.agg({"n": "sum"}).first()[0] == 6


def test_builds_in_several_threads_take_turns(spark, sf0001):
    jobs = (warehouse.test_built_tables, bookings.load_sources)
    with ThreadPoolExecutor(len(jobs)) as threads:
        reports, loaded = threads.map(lambda job: job(spark, sf0001).collect(), jobs)
    assert {r.table_name for r in reports} == set(warehouse.PUBLISHED) and all(r.total_rows for r in reports)
    assert all(r.rows_read for r in loaded)


def test_long_chain_is_one_component(spark):
    chain = spark.range(1000).selectExpr("id * 8 % 1001 AS src", "(id + 1) * 8 % 1001 AS dst")
    found = link_components(chain, lambda df: df.checkpoint())
    assert found.count() == 1001 and {r[0] for r in found.select("component_id").distinct().collect()} == {0}
