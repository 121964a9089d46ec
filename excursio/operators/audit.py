"""Convention-driven audits of any set of tables: keys, enum-like columns and foreign keys.

Column roles are chosen from names, the way the warehouse names them; the measures come from
the data, one aggregate per table.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENUM_WORDS = ("status", "type", "category", "priority", "level", "tier")
NOT_ENUM_SUFFIXES = ("_id", "_at", "_date")


def singular(table: str) -> str:
    """Table name to its entity: ``bookings`` -> ``booking``, ``supplier_history`` unchanged."""
    return table[:-1] if table.endswith("s") else table


def key_column(table: str, columns: list[str], declared: str | None = None) -> str | None:
    """The declared key, else ``<singular>_id`` if present, else the first column ending in ``_id``."""
    if declared:
        return declared
    own = singular(table) + "_id"
    if own in columns:
        return own
    return next((c for c in columns if c.endswith("_id")), None)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def audit_keys(tables: Mapping[str, DataFrame], declared: Mapping[str, str] | None = None) -> DataFrame:
    """Per table: the chosen key, its NULLs, distinct values and repeats, and whether it holds."""
    rows = []
    for name, df in tables.items():
        key = key_column(name, df.columns, (declared or {}).get(name))
        rows.append(df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col(key).isNull()).alias("null_keys"),
                           F.count_distinct(F.col(key)).alias("distinct_keys"))
                    .select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
                            F.col("total_rows").cast("long"), F.col("null_keys").cast("long"),
                            F.col("distinct_keys").cast("long")))
    out = _union(rows).withColumn("repeated_keys", F.col("total_rows") - F.col("null_keys") - F.col("distinct_keys"))
    return out.withColumn("holds", (F.col("null_keys") == 0) & (F.col("repeated_keys") == 0))


def enum_columns(columns: list[str]) -> list[str]:
    pattern = re.compile("|".join(ENUM_WORDS))
    return [c for c in columns if pattern.search(c) and not c.endswith(NOT_ENUM_SUFFIXES)]


def profile_enums(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Value frequencies of every enum-like column; NULL is one value, booleans read ``true``/``false``."""
    frames = []
    for name, df in tables.items():
        cols = enum_columns(df.columns)
        if not cols:
            continue
        pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols)
        long = df.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, value)")
        frames.append(long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))
                      .select(F.lit(name).alias("table_name"), "column_name", "value", "occurrences"))
    return _union(frames)


def audit_foreign_keys(tables: Mapping[str, DataFrame], declared: Mapping[str, str] | None = None) -> DataFrame:
    """Orphan counts of every non-key ``<entity>_id`` column against the table ``<entity>s``.

    Values are made distinct on both sides before the anti join.  Columns without a target
    table are reported as not applicable.
    """
    rows = []
    for name, df in tables.items():
        key = key_column(name, df.columns, (declared or {}).get(name))
        for column in df.columns:
            if not column.endswith("_id") or column == key:
                continue
            target = column[: -len("_id")] + "s"
            ident = F.lit(name).alias("table_name"), F.lit(column).alias("column_name")
            if target in tables and column in tables[target].columns:
                values = df.select(F.col(column).alias("_v")).filter(F.col("_v").isNotNull()).distinct()
                parents = tables[target].select(F.col(column).alias("_v")).distinct()
                orphans = values.join(parents, "_v", "left_anti").agg(F.count(F.lit(1)).cast("long").alias("n"))
                rows.append(orphans.select(*ident, F.lit(target).alias("target_table"),
                                           F.col("n").alias("orphan_values")))
            else:
                rows.append(df.sparkSession.range(1).select(*ident, F.lit(None).cast("string").alias("target_table"),
                                                            F.lit(None).cast("long").alias("orphan_values")))
    out = _union(rows)
    status = (F.when(F.col("target_table").isNull(), "NA").when(F.col("orphan_values") == 0, "PASS")
              .otherwise("DEVIATES"))
    return out.withColumn("status", status)
