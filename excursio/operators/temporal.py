"""Generic temporal operators: versions, periods, daily expansion, n-th events and runs.

All of them are window or aggregate plans partitioned by the entity key, so Spark sorts each
entity's rows once and chained steps over the same key reuse one hash partitioning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

# End of the open version of a half-open SCD2 window.
OPEN_END = dt.datetime(9999, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc)

ColumnLike = str | Column


def _c(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asc_nulls_first(cols: Sequence[ColumnLike]) -> list[Column]:
    return [_c(c).asc_nulls_first() for c in cols]


# Bucket of the rows whose timestamp is NULL; it sorts before every real bucket.
NULL_BUCKET = -(2 ** 63)


def _null_safe_key(df: DataFrame, key: Sequence[str]) -> dict[str, Column]:
    """Columns that group like ``key`` with NULL as its own value, usable as plain equi-join keys."""
    out = {}
    for i, k in enumerate(key):
        dtype = df.schema[k].dataType
        if isinstance(dtype, NumericType):
            zero = F.lit(0).cast(dtype)
        elif isinstance(dtype, StringType):
            zero = F.lit("")
        elif isinstance(dtype, BooleanType):
            zero = F.lit(False)
        else:
            dtype, zero = StringType(), F.lit("")
        out[f"_kv{i}"] = F.coalesce(F.col(k).cast(dtype), zero)
        out[f"_kn{i}"] = F.col(k).isNull()
    return out


def next_in_order(df: DataFrame, key: Sequence[str], ts: str, tie_breakers: Sequence[ColumnLike] = (),
                  alias: str = "_next", default: dt.datetime | None = None,
                  bucket_minutes: int = 365 * 24 * 60, number: str | None = None) -> DataFrame:
    """Add ``alias``: the ``ts`` of each row's next row within its key, in (``ts``, ``tie_breakers``)
    order with NULLs first; ``default`` for a key's last row.  ``number`` also adds the row's
    position in that order (1, 2, ...).

    The same values as ``lead(ts)`` and ``row_number()`` over the whole key, but no task sorts a
    whole key: rows are cut into ``bucket_minutes`` time buckets per key (NULL times form the
    first bucket) and ordered only inside a bucket.  A bucket's last row takes the earliest time
    of the key's next bucket, and positions are offset by the rows of earlier buckets, both from
    one small row per key and bucket, so a key holding a large share of all rows is spread over
    as many tasks as it has buckets.  The default of a year leaves few small rows for most logs.  NULL keys form one key, as in a window.  The raw rows are
    shuffled once: the in-bucket window reuses the partitioning of the join to the bucket rows.
    """
    width = bucket_minutes * 60 * 1_000_000
    safe = _null_safe_key(df, key)
    parts = [*safe, "_b"]
    rows = df.withColumns({**safe, "_b": F.coalesce(F.floor(F.unix_micros(F.col(ts)) / width),
                                                     F.lit(NULL_BUCKET))})
    per_key = Window.partitionBy(*safe).orderBy("_b")
    following = (rows.groupBy(*parts).agg(F.min(ts).alias("_first"), F.count(F.lit(1)).alias("_rows"))
                 .withColumn("_following", F.lead("_first").over(per_key))
                 .withColumn("_before", F.coalesce(F.sum("_rows").over(
                     per_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                 .select(*parts, "_following", "_before"))
    in_bucket = Window.partitionBy(*parts).orderBy(*asc_nulls_first([ts, *tie_breakers]))
    last_in_bucket = F.lead(F.lit(1)).over(in_bucket).isNull()
    after = F.coalesce(F.col("_following"), F.lit(default).cast("timestamp")) if default else F.col("_following")
    # Merged, not broadcast: there is a row for every key, and the window needs the rows dealt by key anyway.
    out = (rows.join(following.hint("merge"), parts, "left")
           .withColumn(alias, F.when(last_in_bucket, after).otherwise(F.lead(ts).over(in_bucket))))
    if number:
        out = out.withColumn(number, F.col("_before") + F.row_number().over(in_bucket))
    return out.drop(*safe, "_b", "_following", "_before")


def running_total(df: DataFrame, key: Sequence[str], ts: str, value: str, alias: str, tie_breakers: Sequence[ColumnLike] = (),
                  bucket_minutes: int = 365 * 24 * 60) -> DataFrame:
    """Add ``alias``: the sum of ``value`` over the key's rows up to each row, in (``ts``, ``tie_breakers``) order.

    As in ``next_in_order``, rows are ordered only within (key, time bucket), and each bucket starts
    from the total that the earlier ones carry over, so no task orders a whole key.
    """
    safe = _null_safe_key(df, key)
    parts = [*safe, "_b"]
    rows = df.withColumns({**safe, "_b": F.coalesce(F.floor(F.unix_micros(F.col(ts)) / (bucket_minutes * 60 * 1_000_000)),
                                                     F.lit(NULL_BUCKET))})
    earlier = Window.partitionBy(*safe).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy(*parts).agg(F.sum(value).alias("_total"))
               .select(*parts, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_carried")))
    so_far = (Window.partitionBy(*parts).orderBy(*asc_nulls_first([ts, *tie_breakers]))
              .rowsBetween(Window.unboundedPreceding, 0))
    return (rows.join(carried, parts, "left").withColumn(alias, F.col("_carried") + F.coalesce(F.sum(value).over(so_far), F.lit(0)))
            .drop(*parts, "_carried"))


def close_versions(df: DataFrame, key: Sequence[str], valid_from: str, tie_breakers: Sequence[str] = (),
                   valid_to: str = "valid_to", open_end: dt.datetime = OPEN_END) -> DataFrame:
    """Half-open versions: each row ends where the key's next row (by ``valid_from``, NULL first) starts.

    The last row of a key ends at ``open_end``.  A next row with a NULL start gives a NULL end,
    and a tie gives an empty window, exactly as the ordered log says.
    """
    return next_in_order(df, key, valid_from, tie_breakers, valid_to, default=open_end)


def log_to_periods(log: DataFrame, key: Sequence[str], ts: str, as_of: dt.datetime,
                   order: Sequence[ColumnLike] = (), start: str = "period_start",
                   end: str = "period_end") -> DataFrame:
    """Each event opens a period ending at the key's next event (in ``ts`` then ``order``), or at ``as_of``."""
    return (next_in_order(log, key, ts, order, "_next")
            .withColumn(start, F.col(ts))
            .withColumn(end, F.coalesce(F.col("_next"), F.lit(as_of).cast("timestamp")))
            .drop("_next"))


def clip_to_days(periods: DataFrame, start: str, end: str, first_day: dt.date, last_day: dt.date,
                 end_exclusive: bool = False) -> DataFrame:
    """Add ``first_day`` and ``last_day``, the UTC days of each period within the calendar given by the two dates.

    Periods outside the calendar are dropped; ``end_exclusive`` treats the end day as not covered."""
    until = F.date_sub(F.to_date(end), 1) if end_exclusive else F.to_date(end)
    return (periods.withColumns({"first_day": F.greatest(F.to_date(start), F.lit(first_day)), "last_day": F.least(until, F.lit(last_day))})
            .filter(F.col("first_day") <= F.col("last_day")))


def merge_day_ranges(ranges: DataFrame, key: Sequence[str]) -> DataFrame:
    """Join the day ranges (``first_day``, ``last_day``) of each key that overlap or follow each other.

    Equal ranges are dropped first, so a key has no more rows than its calendar has pairs of days."""
    so_far = Window.partitionBy(*key).orderBy("first_day", "last_day").rowsBetween(Window.unboundedPreceding, -1)
    apart = F.col("first_day") > F.date_add(F.max("last_day").over(so_far), 1)
    numbered = ranges.select(*key, "first_day", "last_day").distinct().withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
    upto = Window.partitionBy(*key).orderBy("first_day", "last_day").rowsBetween(Window.unboundedPreceding, 0)
    return (numbered.withColumn("_range", F.sum("_new").over(upto)).groupBy(*key, "_range")
            .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")).drop("_range"))


def spread_by(ranges: DataFrame, key: str) -> DataFrame:
    """Deal rows by ``key`` over all shuffle partitions of the session.

    Adaptive execution merges partitions that look small; ranges of days grow many times over when they are
    expanded, so the number of partitions is fixed before."""
    return ranges.repartition(int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def each_day(ranges: DataFrame, day: str = "date") -> DataFrame:
    """One row per day from ``first_day`` to ``last_day``; rows stay where they are."""
    return ranges.withColumn(day, F.explode(F.sequence("first_day", "last_day"))).drop("first_day", "last_day")


def nth_event(df: DataFrame, key: Sequence[str], order: Sequence[ColumnLike], n: int) -> DataFrame:
    """The ``n``-th row of each key in ``order`` (ascending, NULL first); keys with fewer rows give none.

    The rank filter becomes a per-partition group limit before the shuffle, so even a very hot
    key ships at most ``n`` rows from each input partition.
    """
    w = Window.partitionBy(*key).orderBy(*asc_nulls_first(order))
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n).filter(
        F.col("_rank") == n).drop("_rank")


def collapse_runs(df: DataFrame, keys: Sequence[str], order: str, state: Sequence[str],
                  any_true: Sequence[str] = (), carry_max: Sequence[str] = (), run_id: str = "run_id",
                  valid_from: str = "valid_from", valid_to: str = "valid_to",
                  days: str | None = "days_in_stage", break_on_gap: bool = False, until: str | None = None) -> DataFrame:
    """Gaps and islands: collapse ordered rows of each key into maximal runs of equal ``state``.

    A run starts at a key's first row and wherever any state column differs from the row
    before; date gaps do not break a run unless ``break_on_gap``.  Each run gives its first and last ``order`` value,
    ``days`` = their difference plus one, ``any_true`` flags OR-ed over the run, ``carry_max``
    columns' maxima and ``run_id`` numbered 1, 2, ... per key.  Rows are single days, or stretches of
    days up to and with ``until``.
    """
    last = until or order
    w = Window.partitionBy(*keys).orderBy(order)
    changed = F.row_number().over(w) == 1
    for s in state:
        changed = changed | ~F.lag(s).over(w).eqNullSafe(F.col(s))
    if break_on_gap:
        changed = changed | (F.datediff(F.col(order), F.lag(last).over(w)) > 1)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = (df.withColumn("_start", F.when(changed, 1).otherwise(0))
                .withColumn(run_id, F.sum("_start").over(running).cast("long")))
    aggs = [F.min(order).alias(valid_from), F.max(last).alias(valid_to)]
    aggs += [F.bool_or(F.coalesce(F.col(c), F.lit(False))).alias(c) for c in any_true]
    aggs += [F.max(c).alias(c) for c in carry_max]
    out = numbered.groupBy(*keys, run_id, *state).agg(*aggs)
    if days:
        out = out.withColumn(days, (F.datediff(valid_to, valid_from) + 1).cast("int"))
    return out


def previous_in_run_order(df: DataFrame, keys: Sequence[str], run_id: str, value: str, alias: str) -> DataFrame:
    """The prior run's ``value`` per key, NULL for the first run."""
    return df.withColumn(alias, F.lag(value).over(Window.partitionBy(*keys).orderBy(run_id)))


def is_latest(df: DataFrame, keys: Sequence[str], value: str, alias: str) -> DataFrame:
    """True on the rows whose ``value`` equals the key's maximum (several rows may tie)."""
    return df.withColumn(alias, F.col(value) == F.max(value).over(Window.partitionBy(*keys)))


def first_strictly_later(events: DataFrame, key: Sequence[str], day: str, flag: str, alias: str) -> DataFrame:
    """Forward as-of match: for each row, the earliest ``day`` of a ``flag`` row of the same key on a
    strictly later day, as a range frame over day numbers (no self join).

    Days run backwards, so the frame only grows and each row is added to it once."""
    num = F.unix_date(F.col(day))
    w = (Window.partitionBy(*key).orderBy(num.cast("long").desc())
         .rangeBetween(Window.unboundedPreceding, -1))
    return events.withColumn(alias, F.min(F.when(F.col(flag), F.col(day))).over(w))
