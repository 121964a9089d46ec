"""Command line: build the warehouse, test its written tables, or print its data dictionary.

    python -m excursio build|test|catalog <folder with the raw tables> [--master local[8]]
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from .jobs import quality, warehouse
from .session import build_session


def _show(rows: DataFrame) -> list:
    found = rows.collect()
    print("\t".join(rows.columns))
    for row in found:
        print("\t".join(map(str, row)))
    return found


def test(spark: SparkSession) -> bool:
    """Report the keys and the declared checks of the stored tables; False when an error-level one fails."""
    outcomes = [r.outcome for r in [*_show(warehouse.key_reports(spark)), *_show(quality.test_tables(spark))]]
    return "fail" not in outcomes


def main(arguments: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status: 1 when a test fails, else 0."""
    parser = argparse.ArgumentParser(prog="excursio", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=("build", "test", "catalog"), help="test builds the tables first")
    parser.add_argument("root", help="folder that holds the raw tables")
    parser.add_argument("--master", default="local[*]")
    chosen = parser.parse_args(arguments)
    spark = spark or build_session(chosen.master)
    if chosen.command == "catalog":
        _show(warehouse.publish_data_catalog(spark, chosen.root))
        return 0
    _show(warehouse.build_warehouse(spark, chosen.root))
    return 0 if chosen.command == "build" or test(spark) else 1


if __name__ == "__main__":
    sys.exit(main())
