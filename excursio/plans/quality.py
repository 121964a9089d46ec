"""The warehouse's declared data tests, run as DataFrame checks, and the compliance scorecard."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import ACCEPTED_BOOKING_STATUSES, ACCEPTED_REVIEW_STATUSES
from ..operators import quality as Q

NOT_NULL = {
    "bookings": ("booking_id", "tour_id", "customer_id"),
    "booking_status_history": ("booking_id", "booking_status", "changed_at"),
}

UNIQUE_KEYS = (
    ("bookings", "booking_id"), ("tours", "tour_id"), ("destinations", "destination_id"),
    ("care_tickets", "ticket_id"), ("reviews", "review_id"), ("supplier_accounts", "user_id"),
    ("suppliers", "supplier_id"),
)

ACCEPTED = (
    ("bookings", "booking_status", ACCEPTED_BOOKING_STATUSES),
    ("reviews", "status", ACCEPTED_REVIEW_STATUSES),
)

RELATIONSHIPS = (
    ("bookings", "tour_id", "tours", "tour_id"),
    ("bookings", "destination_id", "destinations", "destination_id"),
    ("reviews", "activity_id", "tours", "tour_id"),
    ("care_tickets", "booking_id", "bookings", "booking_id"),
)

SEVERITY = {"check_relationships": "warn"}


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([Q.check_not_null(tables[t], t, cols) for t, cols in NOT_NULL.items()])


def check_unique_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Repeated declared keys; ``tables['suppliers']`` must already be one row per supplier."""
    return _union([Q.check_unique(tables[t], t, c) for t, c in UNIQUE_KEYS])


def check_accepted_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([Q.check_accepted_values(tables[t], t, c, v) for t, c, v in ACCEPTED])


def check_relationships(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([Q.check_relationships(tables[c], c, cc, tables[p], pc) for c, cc, p, pc in RELATIONSHIPS])


def check_cancellation_rate_range(daily: DataFrame) -> DataFrame:
    return Q.check_between(daily, "cancellation_rate", 0.0, 1.0, keep=["checkout_date"])


def check_agg_reconciles(daily: DataFrame, fact: DataFrame) -> DataFrame:
    return Q.check_reconciles(daily, "confirmed_bookings", fact, "is_cancelled = false")


def check_milestone_ordering(milestones: DataFrame) -> DataFrame:
    return Q.check_ordering(milestones, "booking_id", "pending_at", "confirmed_at")


def check_scd2_overlap(versions: DataFrame) -> DataFrame:
    return Q.check_no_overlap(versions, "supplier_id", "version_number", "valid_from", "valid_to")


def run_data_tests(checks: Mapping[str, DataFrame]) -> DataFrame:
    """Failure count, severity and outcome of each check; NULL counts are summed for the not-null check."""
    return Q.check_suite({name: (df, SEVERITY.get(name, "error"), "null_rows" if name == "check_not_null" else None)
                          for name, df in checks.items()})


# --- Compliance scorecard -------------------------------------------------------------------

PASS, DEVIATES, NA, SUPPRESSED = "PASS", "DEVIATES", "NA", "SUPPRESSED"
RULES = ("primary_key", "foreign_keys", "accepted_values", "not_null")

# Deviations that are known and meant to be, with the reason.
SUPPRESSIONS = (
    ("suppliers", "primary_key", "one row per supplier and destination it serves"),
    ("supplier_history", "primary_key", "a log with a row per change"),
    ("booking_status_history", "primary_key", "a log with a row per status event"),
    ("supplier_status_history", "primary_key", "a log with a row per change"),
    ("tour_history", "primary_key", "a log with a row per change"),
    ("option_bookable_history", "primary_key", "a log with a row per change"),
)


def rule_results(keys: DataFrame, foreign_keys: DataFrame, enum_violations: DataFrame,
                 not_null: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Long table ``(table_name, rule, status)`` of four data rules for every table.

    * ``primary_key``: the convention-chosen key has no NULLs and no repeats.
    * ``foreign_keys``: no orphan values in any entity-id column with a target; NA without one.
    * ``accepted_values``: no value outside a declared list; NA for tables without lists.
    * ``not_null``: no NULL in declared not-null columns; NA for tables without declarations.
    """
    spark = keys.sparkSession
    pk = keys.select("table_name", F.lit("primary_key").alias("rule"),
                     F.when(F.col("holds"), PASS).otherwise(DEVIATES).alias("status"))
    fk = (foreign_keys.groupBy("table_name")
          .agg(F.count_if(F.col("status") == DEVIATES).alias("_bad"), F.count_if(F.col("status") == PASS).alias("_ok"))
          .select("table_name", F.lit("foreign_keys").alias("rule"),
                  F.when(F.col("_bad") > 0, DEVIATES).when(F.col("_ok") > 0, PASS).otherwise(NA).alias("status")))
    listed = spark.createDataFrame([(t,) for t, _, _ in ACCEPTED], "table_name string").distinct()
    bad_values = enum_violations.groupBy("table_name").agg(F.count(F.lit(1)).alias("_bad"))
    av = (listed.join(bad_values, "table_name", "left")
          .select("table_name", F.lit("accepted_values").alias("rule"),
                  F.when(F.coalesce(F.col("_bad"), F.lit(0)) > 0, DEVIATES).otherwise(PASS).alias("status")))
    nn = (not_null.groupBy("table_name").agg(F.sum("null_rows").alias("_n"))
          .select("table_name", F.lit("not_null").alias("rule"),
                  F.when(F.col("_n") > 0, DEVIATES).otherwise(PASS).alias("status")))
    grid = spark.createDataFrame([(t, r) for t in tables for r in RULES], "table_name string, rule string")
    found = _union([pk, fk, av, nn])
    return (grid.join(found, ["table_name", "rule"], "left")
            .select("table_name", "rule", F.coalesce(F.col("status"), F.lit(NA)).alias("status")))


def quality_scorecard(results: DataFrame, suppressions: DataFrame | None = None) -> DataFrame:
    """Table x rule matrix of PASS, DEVIATES, NA and SUPPRESSED with justifications and compliance rates.

    ``suppressions`` holds ``(table_name, rule, justification)``, by default the declared ones; a
    suppressed cell is neither passing nor deviating.  The rate is pass / (pass + deviates), 0 when both are 0, per table
    and on a final ``ALL`` row.
    """
    spark = results.sparkSession
    if suppressions is None:
        suppressions = spark.createDataFrame(SUPPRESSIONS, "table_name string, rule string, justification string")
    cells = (results.join(suppressions, ["table_name", "rule"], "left")
             .withColumn("status", F.when(F.col("justification").isNotNull(), SUPPRESSED).otherwise(F.col("status"))))
    rules = sorted(RULES)

    def summary(df: DataFrame, label=None) -> DataFrame:
        keys = ["table_name"] if label is None else []
        out = df.groupBy(*keys).agg(
            *[F.max(F.when(F.col("rule") == r, F.col("status"))).alias(r) for r in rules],
            F.count_if(F.col("status") == PASS).alias("pass_count"),
            F.count_if(F.col("status") == DEVIATES).alias("deviates_count"),
            F.count_if(F.col("status") == NA).alias("na_count"),
            F.count_if(F.col("status") == SUPPRESSED).alias("suppressed_count"),
            F.concat_ws("; ", F.sort_array(F.collect_list(
                F.when(F.col("justification").isNotNull(),
                       F.concat(F.col("rule"), F.lit(": "), F.col("justification")))))).alias("justifications"))
        if label is not None:
            out = out.select(F.lit(label).alias("table_name"), *out.columns)
            for r in rules:
                out = out.withColumn(r, F.lit(None).cast("string"))
        return out

    both = summary(cells).unionByName(summary(cells, "ALL"))
    denom = F.col("pass_count") + F.col("deviates_count")
    return both.withColumn("compliance_rate",
                           F.when(denom == 0, F.lit(0.0)).otherwise(F.col("pass_count") / denom))
