"""Incremental and validated loads: quarantine, keyed upserts and day-partitioned rebuilds.

Without a transactional table format, a keyed merge is expressed as "old state left-joined to
the batch's per-key result, written to a staging table and swapped in".  Every merge here is
idempotent (latest-wins on a total order), so re-applying a batch or resuming after a stop
cannot double count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import ACCEPTED_BOOKING_STATUSES
from ..sources.sinks import holds_tables, save_table

QUARANTINE_RULES = ("booking_id_null", "booking_id_repeated", "tour_id_null", "customer_id_null",
                    "status_not_accepted")


def booking_rule_failures(bookings: DataFrame) -> DataFrame:
    """Each booking row with ``failed_rules``: the error-level rules it breaks, in rule order.

    Only the repeated ids are joined back, so rows without an id are never gathered in one task."""
    repeated = (bookings.filter(F.col("booking_id").isNotNull()).groupBy("booking_id").agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1))
    status = F.col("booking_status")
    checks = {
        "booking_id_null": F.col("booking_id").isNull(),
        "booking_id_repeated": F.col("_n").isNotNull(),
        "tour_id_null": F.col("tour_id").isNull(),
        "customer_id_null": F.col("customer_id").isNull(),
        "status_not_accepted": status.isNotNull() & ~status.isin(*ACCEPTED_BOOKING_STATUSES),
    }
    rules = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]), lambda x: x.isNotNull())
    return bookings.join(repeated, "booking_id", "left").select(*bookings.columns, rules.alias("failed_rules"))


def quarantine_bookings(bookings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split bookings into clean rows, quarantined rows (with their rules) and one row per broken rule."""
    checked = booking_rule_failures(bookings)
    clean = checked.filter(F.size("failed_rules") == 0).drop("failed_rules")
    quarantined = checked.filter(F.size("failed_rules") > 0)
    violations = quarantined.select("booking_id", F.explode("failed_rules").alias("failed_rule"))
    return clean, quarantined, violations


def initial_booking_status(bookings: DataFrame) -> DataFrame:
    """Current-status state before any log is merged: each booking's own status."""
    return bookings.select("booking_id", F.col("booking_status").alias("current_status"),
                           F.lit(None).cast("timestamp").alias("status_changed_at"),
                           F.lit("booking").alias("status_source"))


def merge_latest_status(state: DataFrame, events: DataFrame) -> DataFrame:
    """Merge a batch of status events into the current-status state, latest event winning.

    The batch is reduced to its latest event per booking first (ties at one instant go to the
    greatest status), then each booking keeps whichever of its state and the batch's event is
    later.  The merge is idempotent and order-free, and events of unknown bookings are ignored.
    """
    latest = (events.groupBy("booking_id")
              .agg(F.max(F.struct("changed_at", "booking_status")).alias("_e"))
              .select("booking_id", F.col("_e.changed_at").alias("_at"), F.col("_e.booking_status").alias("_st")))
    joined = state.join(latest, "booking_id", "left")
    newer = F.col("_at").isNotNull() & (
        (F.col("status_source") == "booking")
        | (F.col("_at") > F.col("status_changed_at"))
        | ((F.col("_at") == F.col("status_changed_at")) & (F.col("_st") > F.col("current_status"))))
    return joined.select(
        "booking_id",
        F.when(newer, F.col("_st")).otherwise(F.col("current_status")).alias("current_status"),
        F.when(newer, F.col("_at")).otherwise(F.col("status_changed_at")).alias("status_changed_at"),
        F.when(newer, F.lit("log")).otherwise(F.col("status_source")).alias("status_source"))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


@holds_tables
def swap_in(df: DataFrame, name: str) -> DataFrame:
    """Replace table ``name`` with ``df`` even when ``df`` reads ``name``.

    The new state is written in full to ``<name>__next`` before ``name`` is replaced from it.  After a
    stop between the two, ``recover`` finishes the replacement on the next run.
    """
    return save_table(save_table(df, f"{name}__next"), name)


def recover(spark: SparkSession, name: str) -> None:
    """Finish a swap that stopped while the table was being replaced."""
    if not table_exists(spark, name) and table_exists(spark, f"{name}__next"):
        save_table(spark.table(f"{name}__next"), name)


def write_day_partitions(fact: DataFrame, name: str, replaced: Column | None = None, day: str = "checkout_date") -> None:
    """Write fact rows into table ``name`` partitioned by ``day``, replacing only the days processed.

    ``replaced`` says of a stored day whether it was processed (default: all were): one that has no rows any
    more is emptied.  The first write creates the table; later writes use dynamic partition overwrite, so a
    re-run replaces its own days and leaves every other day untouched.  Rows are rebalanced by
    day first, so each day lands in few files while adaptive execution still splits a day
    too large for one task.
    """
    spark = fact.sparkSession
    if not table_exists(spark, name):
        save_table(fact.hint("rebalance", day), name, partition_by=[day])
        return
    stored, columns = spark.table(name), spark.table(name).columns
    processed = stored.select(day).distinct() if replaced is None else stored.select(day).distinct().filter(replaced)
    emptied = [r[0] for r in processed.exceptAll(fact.select(day).distinct().intersect(processed)).collect()]
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        fact.hint("rebalance", day).select(*columns).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(key, previous)
    rest = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in stored.schema if f.name != day)
    for gone in emptied:
        value = "NULL" if gone is None else f"DATE '{gone}'"
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({day} = {value}) SELECT {rest} WHERE false")


def processed_days(days: Sequence, include_null: bool = False, day: str = "checkout_date") -> Column:
    """True for the given days, and for the NULL day when asked."""
    chosen = F.coalesce(F.col(day).isin(*days), F.lit(False)) if days else F.lit(False)
    return chosen | F.col(day).isNull() if include_null else chosen
