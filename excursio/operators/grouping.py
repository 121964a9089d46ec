"""Aggregates by attributes that rows name by id only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_by_names(rows: DataFrame, by: Sequence[str], measures: Sequence[Column],
                 names: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Additive ``measures`` (counts and sums) of ``rows`` per value of ``by``.

    ``names`` maps an id column of ``rows`` to a table that has it and the columns of ``by`` that
    ``rows`` lacks.  Rows are summed per id first and the tables joined to these sums, so an id that
    a large share of all rows holds crosses no join.  The result is that of a left join of every row:
    ids without an entry count under NULL, ids with several entries under each.
    """
    if not names:
        return rows.groupBy(*by).agg(*measures)
    attributes = {c for key, table in names.items() for c in table.columns if c != key}
    keys = list(dict.fromkeys([*(c for c in by if c not in attributes), *names]))
    sums = rows.groupBy(*keys).agg(*measures)
    totals = [F.sum(c).alias(c) for c in sums.columns[len(keys):]]
    for key, table in names.items():
        sums = sums.join(table.select(key, *[c for c in table.columns if c in by and c != key]), key, "left")
    return sums.groupBy(*by).agg(*totals)
