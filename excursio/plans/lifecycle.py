"""Tour and supplier lifecycles: daily online state, stages and SCD2 stage histories.

Change logs become periods, clipped to the calendar.  Stage histories are worked out on stretches of days
on which nothing changes, so their size follows the number of changes and not the length of the
calendar; only results that are wanted by the day are expanded to days, as their last step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators import temporal as T
from ..sources.calendars import LIFECYCLE_SPINE_END, LIFECYCLE_SPINE_START

CREATED = "01. Created"
PRE_ACTIVATED = "02. Pre-Activated"
ACTIVATED = "03. Activated"
DORMANT = "04. Dormant"
CHURNED = "05. Churned"
STAGES = (CREATED, PRE_ACTIVATED, ACTIVATED, DORMANT, CHURNED)

# Supplier roll-up: the best tour stage wins, in this order.
ROLLUP_PRIORITY = (ACTIVATED, PRE_ACTIVATED, DORMANT, CHURNED, CREATED)

# Deactivation reasons that mean the supplier deactivated itself.
SELF_DEACTIVATION_REASONS = (1, 3, 5, 6, 16)

# The operator's own brand word; accounts whose company name contains it are internal.
OPERATOR_BRAND = "tourloop"

DORMANT_AFTER_DAYS = 90
CHURNED_AFTER_DAYS = 365

AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def tour_state_ranges(tour_log: DataFrame, as_of: dt.datetime = AS_OF, first_day: dt.date = LIFECYCLE_SPINE_START,
                      last_day: dt.date = LIFECYCLE_SPINE_END) -> DataFrame:
    """Per tour and owner, ranges of calendar days on which the tour log says the same: ``first_day`` to ``last_day``.

    Each event opens a period that ends at the tour's next event (any owner, any state), ties at
    one instant ordered by owner then state, NULL first; the last ends at ``as_of``.  A change
    day belongs to both periods.  Periods add 1 to counters on their first day and take it back after their
    last, so days that several periods touch are told from the counters' running sums.
    """
    periods = T.log_to_periods(tour_log, ["tour_id"], "update_timestamp_org", as_of, order=["user_id", "is_online"])
    owned = (T.clip_to_days(periods, "period_start", "period_end", first_day, last_day)
             .groupBy("tour_id", F.col("user_id").alias("supplier_id"), "first_day", "last_day").agg(F.bool_or("is_online").alias("is_online")))
    both = F.array(F.struct(F.col("first_day").alias("day"), F.lit(1).alias("step")),
                   F.struct(F.date_add("last_day", 1).alias("day"), F.lit(-1).alias("step")))
    counted = {"_held": F.lit(True), "_known": F.col("is_online").isNotNull(), "_online": F.col("is_online")}
    changes = (T.spread_by(owned, "tour_id").select("tour_id", "supplier_id", "is_online", F.inline(both))
               .groupBy("tour_id", "supplier_id", "day")
               .agg(*[F.sum(F.when(counts, F.col("step")).otherwise(0)).alias(name) for name, counts in counted.items()]))
    in_order = Window.partitionBy("tour_id", "supplier_id").orderBy("day")
    some = {name: F.sum(name).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) > 0 for name in counted}
    return (changes.select("tour_id", "supplier_id", F.col("day").alias("first_day"), F.date_sub(F.lead("day").over(in_order), 1).alias("last_day"),
                           F.when(some["_online"], True).when(some["_known"], False).alias("is_online_dim_tour"), some["_held"].alias("_held"))
            .filter("_held").drop("_held"))


def tour_state_daily(tour_log: DataFrame, as_of: dt.datetime = AS_OF, first_day: dt.date = LIFECYCLE_SPINE_START,
                     last_day: dt.date = LIFECYCLE_SPINE_END) -> DataFrame:
    """Per tour, owner and calendar day: was the tour marked online in any period touching the day (see ``tour_state_ranges``)."""
    return T.each_day(tour_state_ranges(tour_log, as_of, first_day, last_day)).select("date", "tour_id", "supplier_id", "is_online_dim_tour")


def _bookable(c: str = "bookable_status") -> Column:
    return (F.coalesce(F.col(c), F.lit(False))
            & (F.col("supplier_status") == "active") & (F.col("tour_status") == "active")
            & (F.col("tour_option_status") == "active"))


def bookable_periods(option_log: DataFrame, as_of: dt.datetime = AS_OF, close_on_offline: bool = False) -> DataFrame:
    """``tour_id``, ``period_start`` and ``period_end`` of the times at which an option, its tour and supplier were all active.

    By default only bookable events are kept before periods are formed, so a later offline
    event never ends a period.  ``close_on_offline`` forms periods over all events of the option
    first, so the next event of any kind ends a bookable period.
    """
    if close_on_offline:
        periods = T.log_to_periods(option_log, ["tour_option_id"], "binlog_timestamp", as_of,
                                   order=["bookable_status", "supplier_status", "tour_status", "tour_option_status"])
        periods = periods.filter(_bookable())
    else:
        periods = T.log_to_periods(option_log.filter(_bookable()), ["tour_option_id"], "binlog_timestamp", as_of)
    return periods.select("tour_id", "period_start", "period_end")


def tour_bookable_ranges(option_log: DataFrame, as_of: dt.datetime = AS_OF, close_on_offline: bool = False,
                         first_day: dt.date = LIFECYCLE_SPINE_START,
                         last_day: dt.date = LIFECYCLE_SPINE_END) -> DataFrame:
    """Ranges of days, none overlapping, on which a tour had a bookable option (see ``bookable_periods``)."""
    periods = bookable_periods(option_log, as_of, close_on_offline)
    return T.merge_day_ranges(T.clip_to_days(periods, "period_start", "period_end", first_day, last_day), ["tour_id"])


def tour_bookable_daily(option_log: DataFrame, as_of: dt.datetime = AS_OF, close_on_offline: bool = False,
                        first_day: dt.date = LIFECYCLE_SPINE_START,
                        last_day: dt.date = LIFECYCLE_SPINE_END) -> DataFrame:
    """Days on which a tour had a bookable option (see ``bookable_periods``)."""
    ranges = T.spread_by(tour_bookable_ranges(option_log, as_of, close_on_offline, first_day, last_day), "tour_id")
    return T.each_day(ranges).select("date", "tour_id", F.lit(True).alias("is_online_bookable"))


def tour_online_daily(state: DataFrame, bookable: DataFrame) -> DataFrame:
    """Tour-log days, online when the log says so or an option was bookable that day (NULL is false).

    Both inputs have a row per day (``date``) or per range of days (``first_day`` to ``last_day``).  Ranges
    meet tour by tour and become days last, so no row per day is sent between machines.
    """
    state, bookable = (df.withColumns({"first_day": F.col("date"), "last_day": F.col("date")}).drop("date") if "date" in df.columns else df
                       for df in (state, bookable))
    booked = (T.merge_day_ranges(bookable, ["tour_id"]).groupBy("tour_id")
              .agg(F.collect_list(F.struct("first_day", "last_day")).alias("booked")))
    bookable_then = F.exists("booked", lambda r: F.col("date").between(r["first_day"], r["last_day"]))
    # A row for each tour is too much to broadcast, however small the logs look.
    return (T.each_day(state.join(booked.hint("merge"), "tour_id", "left"))
            .select("date", "tour_id", "supplier_id",
                    (F.coalesce(F.col("is_online_dim_tour"), F.lit(False)) | F.coalesce(bookable_then, F.lit(False))).alias("is_online")))


def tour_activation_dates(reviews: DataFrame, n: int = 3) -> DataFrame:
    """The review date of each tour's ``n``-th review with status exactly ``active``, by creation time then id."""
    active = reviews.filter(F.col("status") == "active").select("activity_id", "created_at", "review_id", "date")
    nth = T.nth_event(active, ["activity_id"], ["created_at", "review_id"], n)
    return nth.select(F.col("activity_id").alias("tour_id"), F.col("date").alias("activation_date"))


def classify_tour_stage(days_idle: Column, ever_online: Column, activated: Column,
                        dormant: int = DORMANT_AFTER_DAYS, churned: int = CHURNED_AFTER_DAYS) -> Column:
    """First match: never online, churned, dormant, activated, else pre-activated."""
    return (F.when(~ever_online, CREATED)
            .when(days_idle >= churned, CHURNED)
            .when(days_idle >= dormant, DORMANT)
            .when(activated, ACTIVATED)
            .otherwise(PRE_ACTIVATED))


def tour_stage_daily(online_daily: DataFrame, activation: DataFrame, dormant: int = DORMANT_AFTER_DAYS,
                     churned: int = CHURNED_AFTER_DAYS) -> DataFrame:
    """Daily stage of each tour and owner from running online history and the activation date."""
    w = (Window.partitionBy("tour_id").orderBy("date", F.col("supplier_id").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    df = online_daily.join(activation, "tour_id", "left")
    df = (df.withColumn("has_ever_been_online", F.coalesce(F.max("is_online").over(w), F.lit(False)))
          .withColumn("last_online_date", F.max(F.when(F.col("is_online"), F.col("date"))).over(w))
          .withColumn("is_ever_activated", F.coalesce(F.col("date") >= F.col("activation_date"), F.lit(False))))
    stage = classify_tour_stage(F.datediff("date", "last_online_date"), F.col("has_ever_been_online"),
                                F.col("is_ever_activated"), dormant, churned)
    return df.withColumn("lifecycle_stage", stage)


def _unchanged_stretches(owned: DataFrame, bookable: DataFrame, activation: DataFrame) -> DataFrame:
    """For each tour and owner, the stretches ``since`` to before ``until`` in which no day differs from the others.

    ``is_online`` holds for the owner on all of a stretch's days.  A tour's stretches begin where any of
    its ranges begins or has ended and where it was activated, so they are the same for all its owners.
    """
    booked = T.merge_day_ranges(bookable, ["tour_id"])
    edges = (owned.select("tour_id", "first_day", "last_day").unionByName(booked)
             .select("tour_id", F.explode(F.array("first_day", F.date_add("last_day", 1))).alias("edge"))
             .unionByName(activation.select("tour_id", F.col("activation_date").alias("edge")).dropna()))
    steps = F.array_sort(F.collect_set("edge"))
    tours = (edges.groupBy("tour_id").agg(steps.alias("edges"))
             .join(booked.groupBy("tour_id").agg(F.collect_list(F.struct("first_day", "last_day")).alias("booked")), "tour_id", "left")
             .join(activation, "tour_id", "left")
             .withColumn("steps", F.transform("edges", lambda edge, i: F.struct(edge.alias("since"), F.get("edges", i + 1).alias("until")))))
    inside = F.filter("steps", lambda s: (s["since"] >= F.col("first_day")) & (s["since"] <= F.col("last_day")))
    bookable_then = F.coalesce(F.exists("booked", lambda r: (r["first_day"] <= F.col("step.since")) & (F.col("step.since") <= r["last_day"])), F.lit(False))
    return (owned.join(tours, "tour_id").withColumn("step", F.explode(inside))
            .select("tour_id", "supplier_id", "step.since", "step.until", "activation_date", (F.col("is_online") | bookable_then).alias("is_online"))
            .groupBy("tour_id", "supplier_id", "since", "until", "activation_date").agg(F.bool_or("is_online").alias("is_online")))


def tour_lifecycle_history(tour_log: DataFrame, bookable: DataFrame, activation: DataFrame, as_of: dt.datetime = AS_OF,
                           split_on_gap: bool = False, first_day: dt.date = LIFECYCLE_SPINE_START,
                           last_day: dt.date = LIFECYCLE_SPINE_END, dormant: int = DORMANT_AFTER_DAYS,
                           churned: int = CHURNED_AFTER_DAYS) -> DataFrame:
    """SCD2 runs of tour stages per tour and owner, from the tour log and the tours' ``bookable_periods``.

    The stages are those of ``tour_stage_daily``, found without a row per day: while a tour is offline its
    stage can only change ``dormant`` and ``churned`` days after it was last online.  ``previous_stage`` and
    run numbers are per tour and owner; ``is_current`` marks the runs that end on the tour's last day over all
    owners.  ``split_on_gap`` also breaks a run where the owner's days are not consecutive.
    """
    periods = T.log_to_periods(tour_log, ["tour_id"], "update_timestamp_org", as_of, order=["user_id", "is_online"])
    owned = (T.clip_to_days(periods, "period_start", "period_end", first_day, last_day)
             .groupBy("tour_id", F.col("user_id").alias("supplier_id"), "first_day", "last_day")
             .agg(F.coalesce(F.bool_or("is_online"), F.lit(False)).alias("is_online")))
    stretches = _unchanged_stretches(owned, T.clip_to_days(bookable, "period_start", "period_end", first_day, last_day), activation)

    # On one day, owners count in the order of their ids: a later owner's online day is seen from the next day on.
    same_days = Window.partitionBy("tour_id", "since")
    so_far = same_days.orderBy(F.col("supplier_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("tour_id").orderBy(F.unix_date("since")).rangeBetween(Window.unboundedPreceding, -1)
    known = stretches.withColumns({
        "last_online": F.max(F.when(F.col("is_online"), F.date_sub("until", 1))).over(before),
        "idle_until": F.when(F.max("is_online").over(so_far), F.col("since"))
        .when(F.max("is_online").over(same_days), F.date_add("since", 1)).otherwise(F.col("until")),
        "is_ever_activated": F.coalesce(F.col("since") >= F.col("activation_date"), F.lit(False))})

    live = F.when(F.col("is_ever_activated"), ACTIVATED).otherwise(PRE_ACTIVATED)
    idle_for = lambda days: F.date_add("last_online", days)
    part = lambda stage, since, until: F.struct(stage.alias("lifecycle_stage"), since.alias("since"), until.alias("until"))
    once_online = lambda piece: F.when(F.col("last_online").isNotNull(), piece)
    pieces = F.array(
        F.when(F.col("last_online").isNull(), part(F.lit(CREATED), F.col("since"), F.col("idle_until"))),
        once_online(part(live, F.col("since"), F.least(idle_for(dormant), F.col("idle_until")))),
        once_online(part(F.lit(DORMANT), F.greatest(idle_for(dormant), F.col("since")), F.least(idle_for(churned), F.col("idle_until")))),
        once_online(part(F.lit(CHURNED), F.greatest(idle_for(churned), F.col("since")), F.col("idle_until"))),
        part(live, F.col("idle_until"), F.col("until")))
    staged = (known.select("tour_id", "supplier_id", "activation_date", "is_ever_activated", F.explode(pieces).alias("piece"))
              .filter("piece.since < piece.until")
              .select("tour_id", "supplier_id", "activation_date", "is_ever_activated", "piece.lifecycle_stage", "piece.since",
                      F.date_sub("piece.until", 1).alias("upto")))
    runs = T.collapse_runs(staged, ["tour_id", "supplier_id"], "since", ["lifecycle_stage"],
                           any_true=["is_ever_activated"], carry_max=["activation_date"], run_id="stage_run_id",
                           break_on_gap=split_on_gap, until="upto")
    runs = T.is_latest(runs, ["tour_id"], "valid_to", "is_current")
    runs = T.previous_in_run_order(runs, ["tour_id", "supplier_id"], "stage_run_id", "lifecycle_stage",
                                   "previous_stage")
    return runs.select("tour_id", "supplier_id", "lifecycle_stage", "valid_from", "valid_to", "is_current",
                       "days_in_stage", "is_ever_activated", "activation_date", "previous_stage", "stage_run_id")


def tour_lifecycle_current(history: DataFrame) -> DataFrame:
    """Current runs: one per tour, or several when owners' runs end on the same last day."""
    return history.filter(F.col("is_current")).select(
        "tour_id", "supplier_id", "lifecycle_stage", F.col("valid_from").alias("stage_start_date"), "days_in_stage",
        "previous_stage", "is_ever_activated", "activation_date")


def supplier_universe(accounts: DataFrame, brand: str = OPERATOR_BRAND) -> DataFrame:
    """Supplier accounts with a registration date whose company name lacks the operator's brand."""
    name = F.lower(F.coalesce(F.col("company_name"), F.lit("")))
    return (accounts.filter((F.col("user_type") == "supplier") & F.col("date_of_registration").isNotNull()
                            & ~name.contains(brand.lower()))
            .select(F.col("user_id").alias("supplier_id"),
                    F.to_date("date_of_registration").alias("registration_date")))


def supplier_deactivation_windows(status_log: DataFrame, as_of: dt.datetime = AS_OF,
                                  reasons: tuple[int, ...] = SELF_DEACTIVATION_REASONS) -> DataFrame:
    """Half-open date windows of self-deactivation, each ending at the first reactivation on a later day.

    Events are reduced to one row per supplier and day first, then a forward range frame over
    day numbers finds the next reactivation day; the open window ends the day after ``as_of``.
    """
    deact = (F.col("account_status") == "deactivated") & F.col("deactivation_reason_id").isin(*reasons)
    days = (status_log.select(F.col("user_id").alias("supplier_id"), F.to_date("update_timestamp").alias("day"),
                              F.coalesce(deact, F.lit(False)).alias("is_deact"),
                              (F.col("account_status") == "active").alias("is_active"))
            .groupBy("supplier_id", "day")
            .agg(F.bool_or("is_deact").alias("is_deact"), F.bool_or("is_active").alias("is_active")))
    matched = T.first_strictly_later(days, ["supplier_id"], "day", "is_active", "next_active")
    end_default = F.date_add(F.to_date(F.lit(as_of).cast("timestamp")), 1)
    return matched.filter(F.col("is_deact")).select(
        "supplier_id", F.col("day").alias("deactivated_from"),
        F.coalesce(F.col("next_active"), end_default).alias("deactivated_to"))


def supplier_stages(universe: DataFrame, windows: DataFrame, tour_history: DataFrame,
                    first_day: dt.date = LIFECYCLE_SPINE_START, last_day: dt.date = LIFECYCLE_SPINE_END) -> DataFrame:
    """Stage of each tracked supplier from its tours' runs, self-deactivation and vanished tours.

    One row per stretch of days, ``since`` to ``upto``, in which none of the supplier's tours changes its stage
    and no deactivation begins or ends.  Every run and window adds 1 to a counter on its first day and takes it
    back after its last; running sums of the counters say which stages the supplier's tours are in.
    """
    begin = F.greatest("registration_date", F.lit(first_day))
    tracked = universe.select("supplier_id", begin.alias("_begin")).filter(F.col("_begin") <= F.lit(last_day))

    def changes(ranges: DataFrame, since: Column, until: Column, counter: Column, lasting: Column) -> DataFrame:
        kept = (ranges.join(tracked, "supplier_id")
                .withColumns({"_since": F.greatest(since, F.col("_begin")), "_until": F.least(until, F.date_add(F.lit(last_day), 1))})
                .filter(F.col("_since") < F.col("_until")))
        both = F.array(F.struct(F.col("_since").alias("day"), F.lit(1).alias("step"), lasting.cast("int").alias("activated")),
                       F.struct(F.col("_until").alias("day"), F.lit(-1).alias("step"), F.lit(0).alias("activated")))
        return kept.select("supplier_id", counter.alias("counter"), F.explode(both).alias("c")).select("supplier_id", "counter", "c.*")

    of_tours = changes(tour_history, F.col("valid_from"), F.date_add("valid_to", 1), F.col("lifecycle_stage"), F.col("is_ever_activated"))
    of_account = changes(windows, F.col("deactivated_from"), F.col("deactivated_to"), F.lit("deactivated"), F.lit(False))
    start = tracked.select("supplier_id", F.lit("start").alias("counter"), F.col("_begin").alias("day"), F.lit(0).alias("step"), F.lit(0).alias("activated"))
    counters = (*ROLLUP_PRIORITY, "deactivated")
    days = (of_tours.unionByName(of_account).unionByName(start).groupBy("supplier_id", "day")
            .agg(*[F.sum(F.when(F.col("counter") == c, F.col("step")).otherwise(0)).alias(f"_{i}") for i, c in enumerate(counters)],
                 F.sum("activated").alias("_activated")))
    in_order = Window.partitionBy("supplier_id").orderBy("day")
    upto = in_order.rowsBetween(Window.unboundedPreceding, 0)
    some = [F.sum(f"_{i}").over(upto) > 0 for i in range(len(counters))]
    best = F.coalesce(*[F.when(some[i], stage) for i, stage in enumerate(ROLLUP_PRIORITY)], F.lit(CREATED))
    stages = days.select(
        "supplier_id", F.col("day").alias("since"), F.date_sub(F.coalesce(F.lead("day").over(in_order), F.date_add(F.lit(last_day), 1)), 1).alias("upto"),
        some[-1].alias("is_self_deactivated"), F.when(some[-1], CHURNED).otherwise(best).alias("_stage"),
        (F.sum("_activated").over(upto) > 0).alias("is_ever_activated")).filter(F.col("since") <= F.lit(last_day))
    earlier = Window.partitionBy("supplier_id").orderBy("since").rowsBetween(Window.unboundedPreceding, -1)
    vanished = (F.col("_stage") == CREATED) & F.coalesce(F.max(F.col("_stage") != CREATED).over(earlier), F.lit(False))
    return stages.withColumn("is_tours_vanished", vanished).select(
        "supplier_id", "since", "upto", F.when(F.col("is_tours_vanished"), CHURNED).otherwise(F.col("_stage")).alias("lifecycle_stage"),
        "is_ever_activated", "is_self_deactivated", "is_tours_vanished")


def supplier_stage_daily(stages: DataFrame) -> DataFrame:
    """The ``supplier_stages`` with a row per day."""
    return stages.select(F.explode(F.sequence("since", "upto")).alias("date"), "supplier_id", "lifecycle_stage",
                         "is_ever_activated", "is_self_deactivated", "is_tours_vanished")


def supplier_lifecycle_history(stages: DataFrame) -> DataFrame:
    """SCD2 runs of ``supplier_stages``; a run also breaks when either churn flag changes."""
    runs = T.collapse_runs(stages, ["supplier_id"], "since",
                           ["lifecycle_stage", "is_self_deactivated", "is_tours_vanished"],
                           any_true=["is_ever_activated"], run_id="stage_run_id", until="upto")
    runs = T.is_latest(runs, ["supplier_id"], "valid_to", "is_current")
    runs = T.previous_in_run_order(runs, ["supplier_id"], "stage_run_id", "lifecycle_stage", "previous_stage")
    return runs.select("supplier_id", "lifecycle_stage", "valid_from", "valid_to", "is_current", "days_in_stage",
                       "is_ever_activated", "is_self_deactivated", "is_tours_vanished", "previous_stage",
                       "stage_run_id")


def supplier_lifecycle_current(history: DataFrame) -> DataFrame:
    return history.filter(F.col("is_current")).select(
        "supplier_id", "lifecycle_stage", F.col("valid_from").alias("stage_start_date"), "days_in_stage",
        "previous_stage", "is_ever_activated", "is_self_deactivated", "is_tours_vanished")


# DuckDB statements in the plain calendar-join form, over the raw tables.

CALENDAR_2024_SQL = "SELECT CAST(range AS DATE) AS date FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY)"

TOUR_STATE_DAILY_SQL = f"""
WITH periods AS (
  SELECT tour_id, user_id, is_online, CAST(timezone('UTC', update_timestamp_org) AS DATE) AS start_day,
         CAST(timezone('UTC', coalesce(lead(update_timestamp_org) OVER (PARTITION BY tour_id
              ORDER BY update_timestamp_org, user_id ASC NULLS FIRST, is_online ASC NULLS FIRST),
              TIMESTAMPTZ '2025-01-01 00:00:00+00')) AS DATE) AS end_day
  FROM tour_history)
SELECT c.date, p.tour_id, p.user_id AS supplier_id, bool_or(p.is_online) AS is_online_dim_tour
FROM periods p JOIN ({CALENDAR_2024_SQL}) c ON c.date BETWEEN p.start_day AND p.end_day
GROUP BY 1, 2, 3
"""

TOUR_BOOKABLE_DAILY_SQL = f"""
WITH kept AS (
  SELECT * FROM option_bookable_history
  WHERE bookable_status AND supplier_status = 'active' AND tour_status = 'active' AND tour_option_status = 'active'),
periods AS (
  SELECT tour_id, CAST(timezone('UTC', binlog_timestamp) AS DATE) AS start_day,
         CAST(timezone('UTC', coalesce(lead(binlog_timestamp) OVER (PARTITION BY tour_option_id
              ORDER BY binlog_timestamp), TIMESTAMPTZ '2025-01-01 00:00:00+00')) AS DATE) AS end_day
  FROM kept)
SELECT DISTINCT c.date, p.tour_id, true AS is_online_bookable
FROM periods p JOIN ({CALENDAR_2024_SQL}) c ON c.date BETWEEN p.start_day AND p.end_day
"""

TOUR_ONLINE_DAILY_SQL = f"""
SELECT s.date, s.tour_id, s.supplier_id,
       coalesce(s.is_online_dim_tour, false) OR coalesce(b.is_online_bookable, false) AS is_online
FROM ({TOUR_STATE_DAILY_SQL}) s LEFT JOIN ({TOUR_BOOKABLE_DAILY_SQL}) b ON s.tour_id = b.tour_id AND s.date = b.date
"""

TOUR_ACTIVATION_DATES_SQL = """
SELECT activity_id AS tour_id, date AS activation_date
FROM (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY created_at ASC NULLS FIRST,
                                   review_id ASC NULLS FIRST) AS rk
      FROM reviews WHERE status = 'active')
WHERE rk = 3
"""

SUPPLIER_UNIVERSE_SQL = """
SELECT user_id AS supplier_id, CAST(timezone('UTC', date_of_registration) AS DATE) AS registration_date
FROM supplier_accounts
WHERE user_type = 'supplier' AND date_of_registration IS NOT NULL
  AND NOT contains(lower(coalesce(company_name, '')), 'tourloop')
"""

DEACTIVATION_WINDOWS_SQL = """
WITH ev AS (SELECT user_id AS supplier_id, CAST(timezone('UTC', update_timestamp) AS DATE) AS day, account_status,
                   deactivation_reason_id FROM supplier_status_history),
d AS (SELECT DISTINCT supplier_id, day FROM ev
      WHERE account_status = 'deactivated' AND deactivation_reason_id IN (1, 3, 5, 6, 16))
SELECT d.supplier_id, d.day AS deactivated_from,
       coalesce((SELECT min(a.day) FROM ev a WHERE a.supplier_id = d.supplier_id AND a.account_status = 'active'
                 AND a.day > d.day), DATE '2025-01-02') AS deactivated_to
FROM d
"""
