"""Generic data-quality checks.  Each returns the violating rows (or counts); an empty result passes.

Every check is one scan of its table: row-level conditions are folded into a single aggregate,
and key checks aggregate by value before any join, so a hot key is pre-aggregated on the map
side and never crosses the shuffle row by row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .temporal import next_in_order, running_total


def check_not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per column with its NULL count, including columns that have none."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {stacked}) AS (column_name, null_rows)").select(
        F.lit(table).alias("table_name"), "column_name", F.col("null_rows").cast("long"))


def _columns(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def check_unique(df: DataFrame, table: str, key: str | Sequence[str]) -> DataFrame:
    """Values of ``key``, one column or several, that more than one row holds, with their row counts.

    Rows in which a column of the key is NULL are left out.  Several columns are named and shown joined by ", "."""
    columns = _columns(key)
    return (df.dropna(subset=columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(", ".join(columns)).alias("column_name"),
                    F.concat_ws(", ", *[F.col(c).cast("string") for c in columns]).alias("key_value"), "occurrences"))


def key_report(df: DataFrame, table: str, key: str | Sequence[str]) -> DataFrame:
    """One row on whether ``key`` identifies the rows of a table.

    ``null_key_rows`` have a NULL in the key; ``repeated_keys`` are the values without one that several rows
    hold; the outcome is 'pass' when there are neither.  Rows are counted per value before anything else.
    """
    columns = _columns(key)
    incomplete = F.lit(False)
    for column in columns:
        incomplete = incomplete | F.col(column).isNull()
    values = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows")).select("_rows", incomplete.alias("_incomplete"))
    total = lambda rows: F.coalesce(F.sum(rows), F.lit(0))
    counts = values.agg(total("_rows").alias("total_rows"), total(F.when(F.col("_incomplete"), F.col("_rows"))).alias("null_key_rows"),
                        F.count_if(~F.col("_incomplete") & (F.col("_rows") > 1)).alias("repeated_keys"))
    passed = (F.col("null_key_rows") == 0) & (F.col("repeated_keys") == 0)
    return counts.select(F.lit(table).alias("table_name"), F.lit(", ".join(columns)).alias("key_columns"), "total_rows",
                         "null_key_rows", "repeated_keys", F.when(passed, "pass").otherwise("fail").alias("outcome"))


def check_accepted_values(df: DataFrame, table: str, column: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact match), with their row counts."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"), "occurrences"))


def check_relationships(child: DataFrame, child_table: str, child_column: str, parent: DataFrame,
                        parent_column: str) -> DataFrame:
    """Distinct non-NULL child keys with no parent row, with the number of child rows holding each.

    The child is counted per key first, so the anti join sees one row per distinct key.  The parents' keys are
    merged with these, not broadcast: there are as many as the parent table has rows.
    """
    per_key = (child.filter(F.col(child_column).isNotNull()).groupBy(F.col(child_column).alias("_k"))
               .agg(F.count(F.lit(1)).alias("occurrences")))
    parents = parent.select(F.col(parent_column).alias("_k")).filter(F.col("_k").isNotNull())
    return (per_key.join(parents.hint("merge"), "_k", "left_anti")
            .select(F.lit(child_table).alias("child_table"), F.lit(child_column).alias("child_column"),
                    F.col("_k").cast("string").alias("key_value"), "occurrences"))


def check_between(df: DataFrame, column: str, low: float, high: float, keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose non-NULL value lies outside the inclusive bounds."""
    return df.filter(F.col(column).isNotNull() & ~F.col(column).between(low, high)).select(*keep, column)


def check_reconciles(agg: DataFrame, agg_expr: str, fact: DataFrame, fact_condition: str) -> DataFrame:
    """One row ``(agg_total, fact_total)`` when the aggregate's total and the fact's count differ.

    Both totals come from one global aggregate over the union of the two inputs; a NULL total
    passes.
    """
    both = (agg.select(F.expr(agg_expr).cast("long").alias("_a"), F.lit(None).cast("int").alias("_f"))
            .unionByName(fact.select(F.lit(None).cast("long").alias("_a"),
                                     F.when(F.expr(fact_condition), 1).alias("_f"))))
    totals = both.agg(F.sum("_a").alias("agg_total"), F.count("_f").alias("fact_total"))
    return totals.filter(F.col("agg_total").isNotNull() & F.col("fact_total").isNotNull()
                         & (F.col("agg_total") != F.col("fact_total")))


def check_ordering(df: DataFrame, key: str, earlier: str, later: str) -> DataFrame:
    """Rows where ``later`` is strictly before ``earlier``; NULLs and equal instants pass."""
    return df.filter(F.col(later) < F.col(earlier)).select(key, earlier, later)


def check_no_overlap(df: DataFrame, key: str, version: str, start: str, end: str,
                     bucket_minutes: int = 7 * 24 * 60) -> DataFrame:
    """Ordered pairs of distinct versions of one key whose half-open windows overlap.

    Work follows the number of overlapping pairs, not the square of a key's versions.  Versions
    are numbered per key by (start, version); the versions starting inside a version's window
    are then the next ``k`` positions, where ``k`` is the count of the key's starts before its end
    minus its own position.  That count comes from one ordered pass over starts and ends, and
    each candidate partner is fetched by an equi-join on (key, position).  Each pair is found
    from its earlier version and mirrored.  Positions and counts are worked out within
    ``bucket_minutes`` of a key's time and carried from one such bucket to the next, so a key with
    a large share of all versions is ordered by many tasks.
    """
    bounded = df.filter(F.col(start).isNotNull() & F.col(end).isNotNull()).select(key, version, start, end)
    numbered = next_in_order(bounded, [key], start, [version, end], "_next", bucket_minutes=bucket_minutes, number="_pos").drop("_next")
    # Ends sort before starts at the same instant, so a running count of starts at an end counts
    # the starts strictly before it.
    marks = (numbered.select(key, "_pos", F.col(end).alias("_t"), F.lit(0).alias("_is_start"))
             .unionByName(numbered.select(key, "_pos", F.col(start).alias("_t"), F.lit(1).alias("_is_start"))))
    before_end = (running_total(marks, [key], "_t", "_is_start", "_starts_before", ["_is_start"], bucket_minutes)
                  .filter(F.col("_is_start") == 0).select(key, "_pos", "_starts_before"))
    a = (numbered.join(before_end, [key, "_pos"])
         .filter(F.col("_starts_before") > F.col("_pos"))
         .select(F.col(key), F.col(version).alias("version_a"), F.col(start).alias("_sa"), F.col(end).alias("_ea"),
                 F.explode(F.sequence(F.col("_pos") + 1, F.col("_starts_before"))).alias("_pos")))
    b = numbered.select(key, "_pos", F.col(version).alias("version_b"), F.col(start).alias("_sb"),
                        F.col(end).alias("_eb"))
    forward = (a.join(b, [key, "_pos"])
               .filter((F.col("_sa") < F.col("_eb")) & (F.col("_sb") < F.col("_ea"))
                       & (F.col("version_a") != F.col("version_b"))))
    cols = {"version_a": "version_b", "version_b": "version_a", "_sa": "_sb", "_ea": "_eb", "_sb": "_sa", "_eb": "_ea"}
    mirrored = forward.select(key, *[F.col(v).alias(k) for k, v in cols.items()])
    pairs = forward.select(key, *cols).unionByName(mirrored)
    return pairs.select(key, "version_a", "version_b", F.col("_sa").alias(f"{start}_a"), F.col("_ea").alias(f"{end}_a"),
                        F.col("_sb").alias(f"{start}_b"), F.col("_eb").alias(f"{end}_b"))


def check_suite(results: Mapping[str, tuple[DataFrame, str, str | None]]) -> DataFrame:
    """One row per check: failures, severity and outcome.

    ``results`` maps a check name to ``(violations, severity, count_column)``: failures is the
    sum of ``count_column`` when given, else the number of violation rows.
    """
    rows = []
    for name, (violations, severity, count_column) in results.items():
        total = (F.coalesce(F.sum(count_column), F.lit(0)) if count_column else F.count(F.lit(1))).cast("long")
        rows.append(violations.agg(total.alias("failures"))
                    .select(F.lit(name).alias("check_name"), "failures", F.lit(severity).alias("severity")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    outcome = (F.when(F.col("failures") == 0, "pass").when(F.col("severity") == "warn", "warn").otherwise("fail"))
    return out.withColumn("outcome", outcome)
