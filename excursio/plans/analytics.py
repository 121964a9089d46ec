"""Marketplace analyses over the facts: rankings, scorecards, rates, profiles and approximations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import measures, month_start, split_place_name
from ..operators.graph import connected_components
from ..operators.temporal import next_in_order
from ..session import cut_lineage

LEAD_BANDS = (("negative", None, -1), ("0", 0, 0), ("1-6", 1, 6), ("7-29", 7, 29), ("30-89", 30, 89), ("90+", 90, None))


def top_destinations_monthly(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` destinations with the highest net bookings per checkout month (ties by id).

    The rank filter is planned as a group limit, so each month ships at most ``k`` rows per
    input partition into the final sort.
    """
    # The name is a grouping key of the first (hash) aggregate, so no string maximum is taken over
    # fact rows; the second aggregate folds the few (id, name) groups of an id into one.
    by_name = (fact.filter(F.col("checkout_date").isNotNull() & F.col("destination_id").isNotNull())
               .groupBy(F.trunc("checkout_date", "month").alias("checkout_month"), "destination_id",
                        "destination_name")
               .agg(measures.net_bookings(), measures.total_bookings()))
    monthly = (by_name.groupBy("checkout_month", "destination_id")
               .agg(F.sum("net_bookings_in_cents").alias("net_bookings_in_cents"),
                    F.sum("total_bookings").alias("total_bookings"),
                    F.max("destination_name").alias("destination_name")))
    w = Window.partitionBy("checkout_month").orderBy(F.col("net_bookings_in_cents").desc_nulls_last(),
                                                     F.col("destination_id").asc())
    return (monthly.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("checkout_month", "rank", "destination_id", "destination_name", "net_bookings_in_cents",
                    "total_bookings"))


def tour_performance_scorecard(tours: DataFrame, bookings: DataFrame, reviews: DataFrame,
                               tickets: DataFrame) -> DataFrame:
    """One row per catalog tour: bookings, cancellations, net revenue, active reviews and tickets.

    Every side is aggregated to one row per tour before it meets the catalog, so the hot tour
    is reduced by partial aggregation instead of being joined row by row.
    """
    per_tour = bookings.groupBy("tour_id").agg(measures.total_bookings(), measures.cancelled_bookings(),
                                               measures.net_bookings())
    active = (reviews.filter(F.col("status") == "active").groupBy(F.col("activity_id").alias("tour_id"))
              .agg(F.count(F.lit(1)).alias("active_reviews")))
    ticket_tours = (tickets.filter(F.col("booking_id").isNotNull()).groupBy("booking_id")
                    .agg(F.count(F.lit(1)).alias("_n"))
                    .join(bookings.select("booking_id", "tour_id"), "booking_id")
                    .groupBy("tour_id").agg(F.sum("_n").alias("tickets")))
    zero = F.lit(0).cast("long")
    out = (tours.select("tour_id", "tour_name").join(per_tour, "tour_id", "left").join(active, "tour_id", "left")
           .join(ticket_tours, "tour_id", "left"))
    return out.select(
        "tour_id", "tour_name",
        F.coalesce("total_bookings", zero).alias("total_bookings"),
        F.coalesce("cancelled_bookings", zero).alias("cancelled_bookings"),
        F.try_divide(F.col("cancelled_bookings").cast("double"), F.col("total_bookings").cast("double"))
        .alias("cancellation_rate"),
        F.coalesce("net_bookings_in_cents", zero).alias("net_bookings_in_cents"),
        F.coalesce("active_reviews", zero).alias("active_reviews"),
        F.coalesce(F.col("tickets").cast("long"), zero).alias("tickets"))


def care_contact_rate_by_category(bookings: DataFrame, tours: DataFrame, tickets: DataFrame) -> DataFrame:
    """Tickets per booking and share of bookings with a ticket, per tour category."""
    per_booking = (tickets.filter(F.col("booking_id").isNotNull()).groupBy("booking_id")
                   .agg(F.count(F.lit(1)).alias("_tickets")))
    df = (bookings.select("booking_id", "tour_id").join(tours.select("tour_id", "tour_category"), "tour_id", "left")
          .join(per_booking, "booking_id", "left"))
    out = df.groupBy("tour_category").agg(
        F.count("booking_id").alias("bookings"),
        F.coalesce(F.sum("_tickets"), F.lit(0)).cast("long").alias("tickets"),
        F.count(F.when(F.col("_tickets") > 0, 1)).alias("bookings_with_ticket"))
    return (out.withColumn("tickets_per_booking", F.col("tickets") / F.col("bookings"))
            .withColumn("contact_share", F.col("bookings_with_ticket") / F.col("bookings")))


def lead_band(days: F.Column) -> F.Column:
    band = None
    for name, low, high in LEAD_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (days >= low)
        if high is not None:
            cond = cond & (days <= high)
        band = F.when(cond, name) if band is None else band.when(cond, name)
    return band


def booking_lead_time_profile(bookings: DataFrame, tours: DataFrame) -> DataFrame:
    """Bookings and cancelled share by tour category and lead-time band (travel day minus checkout day)."""
    days = F.datediff(F.to_date("travel_at"), F.to_date("checkout_at"))
    df = (bookings.filter(F.col("travel_at").isNotNull() & F.col("checkout_at").isNotNull())
          .withColumn("lead_band", lead_band(days))
          .join(tours.select("tour_id", "tour_category"), "tour_id", "left"))
    out = df.groupBy("tour_category", "lead_band").agg(F.count(F.lit(1)).alias("bookings"),
                                                       F.count(F.when(F.col("is_cancelled"), 1))
                                                       .alias("cancelled_bookings"))
    return out.withColumn("cancelled_share", F.col("cancelled_bookings") / F.col("bookings"))


def repeat_customer_share(bookings: DataFrame, destinations: DataFrame) -> DataFrame:
    """Per destination country: distinct customers and the share with two or more bookings there.

    Counted in two aggregation steps (country x customer, then country), so no group's
    customers are ever gathered in one place.
    """
    _, country = split_place_name("destination_name")
    dest = destinations.select("destination_id", country.alias("destination_country"))
    per_customer = (bookings.filter(F.col("customer_id").isNotNull()).join(dest, "destination_id")
                    .groupBy("destination_country", "customer_id").agg(F.count(F.lit(1)).alias("_n")))
    out = per_customer.groupBy("destination_country").agg(F.count(F.lit(1)).alias("customers"),
                                                          F.count(F.when(F.col("_n") >= 2, 1)).alias("repeat_customers"))
    return out.withColumn("repeat_share", F.col("repeat_customers") / F.col("customers"))


def approx_distinct_customers(bookings: DataFrame) -> DataFrame:
    """Distinct customers per checkout month and destination.

    Two hash aggregates, by customer and then by group, cost less than one sketch per group in every
    task and make every count exact.
    """
    per_customer = (bookings.filter(F.col("customer_id").isNotNull())
                    .groupBy(month_start("checkout_at").alias("checkout_month"), "destination_id", "customer_id")
                    .agg(F.count(F.lit(1)).alias("_n")))
    return per_customer.groupBy("checkout_month", "destination_id").agg(
        F.count(F.lit(1)).alias("approx_customers"), F.sum("_n").alias("bookings"))


def customer_retention_cohorts(bookings: DataFrame) -> DataFrame:
    """Retention triangle: customers by month of first checkout, and how many came back months later.

    Bookings are first reduced to one row per customer and month, so a customer's window holds no
    more rows than there are months.
    """
    months = (bookings.filter(F.col("customer_id").isNotNull() & F.col("checkout_at").isNotNull())
              .select("customer_id", month_start("checkout_at").alias("_month")).distinct()
              .withColumn("cohort_month", F.min("_month").over(Window.partitionBy("customer_id"))))
    later = 12 * (F.year("_month") - F.year("cohort_month")) + F.month("_month") - F.month("cohort_month")
    active = months.groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("active_customers"))
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_customers", everyone).select(
        "cohort_month", "months_later", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention_rate"))


def approx_booking_value_quantiles(bookings: DataFrame, tours: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of booking value per tour category.

    ``percentile_approx`` keeps a bounded sketch per group; its rank error is at most
    ``n / accuracy`` and every answer is one of the group's values.
    """
    df = (bookings.filter(F.col("total_price_in_cents").isNotNull())
          .join(tours.select("tour_id", "tour_category"), "tour_id", "left"))
    q = F.percentile_approx("total_price_in_cents", [0.5, 0.9, 0.99], accuracy)
    out = df.groupBy("tour_category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("tour_category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def next_tours_booked(bookings: DataFrame, kept: int = 10) -> DataFrame:
    """For each tour, the ``kept`` tours that its customers most often book next, with their share of all moves.

    A move is two bookings of different tours that follow each other directly in a customer's history.  Every
    booking is numbered within its customer (in time buckets, so no task sorts a whole customer) and joined with
    the one of the next number.  Ties go to the lower tour id.
    """
    rows = bookings.select("customer_id", "tour_id", "checkout_at", "booking_id").dropna(subset=["customer_id", "tour_id", "checkout_at"])
    numbered = next_in_order(rows, ["customer_id"], "checkout_at", ["booking_id"], number="number").select("customer_id", "number", "tour_id")
    later = numbered.select("customer_id", (F.col("number") - 1).alias("number"), F.col("tour_id").alias("next_tour_id"))
    moves = (numbered.join(later, ["customer_id", "number"]).filter("tour_id != next_tour_id")
             .groupBy("tour_id", "next_tour_id").agg(F.count(F.lit(1)).alias("moves")))
    order = Window.partitionBy("tour_id").orderBy(F.desc("moves"), "next_tour_id")
    best = moves.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= kept)
    return (best.join(moves.groupBy("tour_id").agg(F.sum("moves").alias("all_moves")), "tour_id")
            .select("tour_id", "position", "next_tour_id", "moves", (F.col("moves") / F.col("all_moves")).alias("move_share")))


NEXT_TOURS_BOOKED_SQL = """
WITH ordered AS (
  SELECT tour_id, lead(tour_id) OVER (PARTITION BY customer_id ORDER BY checkout_at, booking_id) AS next_tour_id
  FROM bookings WHERE customer_id IS NOT NULL AND tour_id IS NOT NULL AND checkout_at IS NOT NULL),
moves AS (SELECT tour_id, next_tour_id, count(*) AS moves FROM ordered WHERE next_tour_id <> tour_id GROUP BY 1, 2)
SELECT * FROM (
  SELECT tour_id, CAST(row_number() OVER (PARTITION BY tour_id ORDER BY moves DESC, next_tour_id) AS INTEGER) AS position,
         next_tour_id, moves, moves / sum(moves) OVER (PARTITION BY tour_id) AS move_share
  FROM moves) WHERE position <= 10
"""


def supplier_ownership_components(tour_log: DataFrame,
                                  cut_lineage: Callable[[DataFrame], DataFrame] = cut_lineage) -> DataFrame:
    """Suppliers linked by tours that moved between them, grouped into connected components."""
    owners = tour_log.select("tour_id", F.col("user_id").alias("supplier_id")).filter(F.col("supplier_id").isNotNull())
    labels = connected_components(owners, "tour_id", "supplier_id", cut_lineage)
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    tours = (owners.filter(F.col("tour_id").isNotNull()).join(labels, "supplier_id")
             .select("component_id", "tour_id").distinct()
             .groupBy("component_id").agg(F.count(F.lit(1)).alias("tours")))
    return (labels.join(sizes, "component_id").join(tours, "component_id", "left")
            .select("supplier_id", "component_id", F.col("component_size").cast("long"),
                    F.coalesce(F.col("tours"), F.lit(0)).cast("long").alias("tours")))


# DuckDB statements over the raw tables.

def _sql():
    from .bookings import FACT_SQL, STAGED_BOOKINGS_SQL
    top = f"""
SELECT checkout_month, CAST(rk AS INTEGER) AS rank, destination_id, destination_name, net_bookings_in_cents,
       total_bookings
FROM (SELECT *, row_number() OVER (PARTITION BY checkout_month ORDER BY net_bookings_in_cents DESC NULLS LAST,
                                   destination_id) AS rk
      FROM (SELECT CAST(date_trunc('month', checkout_date) AS DATE) AS checkout_month, destination_id,
                   max(destination_name) AS destination_name,
                   CAST(sum(CASE WHEN NOT is_cancelled THEN total_price_in_cents ELSE 0 END) AS BIGINT)
                       AS net_bookings_in_cents,
                   count(booking_id) AS total_bookings
            FROM ({FACT_SQL}) WHERE checkout_date IS NOT NULL AND destination_id IS NOT NULL GROUP BY 1, 2))
WHERE rk <= 10
"""
    scorecard = f"""
WITH b AS ({STAGED_BOOKINGS_SQL}),
pb AS (SELECT tour_id, count(booking_id) AS total_bookings, count(CASE WHEN is_cancelled THEN 1 END) AS cancelled,
              CAST(sum(CASE WHEN NOT is_cancelled THEN total_price_in_cents ELSE 0 END) AS BIGINT) AS net
       FROM b GROUP BY tour_id),
r AS (SELECT activity_id AS tour_id, count(*) AS active_reviews FROM reviews WHERE status = 'active' GROUP BY 1),
tk AS (SELECT b.tour_id, count(*) AS tickets FROM care_tickets c JOIN b ON c.booking_id = b.booking_id GROUP BY 1)
SELECT t.tour_id, t.tour_name, coalesce(pb.total_bookings, 0) AS total_bookings,
       coalesce(pb.cancelled, 0) AS cancelled_bookings,
       CASE WHEN coalesce(pb.total_bookings, 0) = 0 THEN NULL ELSE pb.cancelled / pb.total_bookings END
           AS cancellation_rate,
       coalesce(pb.net, 0) AS net_bookings_in_cents, coalesce(r.active_reviews, 0) AS active_reviews,
       coalesce(tk.tickets, 0) AS tickets
FROM tours t LEFT JOIN pb USING (tour_id) LEFT JOIN r USING (tour_id) LEFT JOIN tk USING (tour_id)
"""
    contact = f"""
WITH pbk AS (SELECT booking_id, count(*) AS n FROM care_tickets WHERE booking_id IS NOT NULL GROUP BY 1)
SELECT t.tour_category, count(b.booking_id) AS bookings, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS tickets,
       count(CASE WHEN p.n > 0 THEN 1 END) AS bookings_with_ticket,
       coalesce(sum(p.n), 0) / count(b.booking_id) AS tickets_per_booking,
       count(CASE WHEN p.n > 0 THEN 1 END) / count(b.booking_id) AS contact_share
FROM bookings b LEFT JOIN tours t ON b.tour_id = t.tour_id LEFT JOIN pbk p ON b.booking_id = p.booking_id
GROUP BY 1
"""
    lead = f"""
WITH b AS (SELECT *, CAST(timezone('UTC', travel_at) AS DATE) - CAST(timezone('UTC', checkout_at) AS DATE) AS d
           FROM ({STAGED_BOOKINGS_SQL}) WHERE travel_at IS NOT NULL AND checkout_at IS NOT NULL)
SELECT t.tour_category,
       CASE WHEN d < 0 THEN 'negative' WHEN d = 0 THEN '0' WHEN d <= 6 THEN '1-6' WHEN d <= 29 THEN '7-29'
            WHEN d <= 89 THEN '30-89' ELSE '90+' END AS lead_band,
       count(*) AS bookings, count(CASE WHEN is_cancelled THEN 1 END) AS cancelled_bookings,
       count(CASE WHEN is_cancelled THEN 1 END) / count(*) AS cancelled_share
FROM b LEFT JOIN tours t ON b.tour_id = t.tour_id GROUP BY 1, 2
"""
    from .places import PARSED_DESTINATIONS_SQL
    repeat = f"""
WITH pc AS (SELECT d.destination_country, b.customer_id, count(*) AS n
            FROM bookings b JOIN ({PARSED_DESTINATIONS_SQL}) d ON b.destination_id = d.destination_id
            WHERE b.customer_id IS NOT NULL GROUP BY 1, 2)
SELECT destination_country, count(*) AS customers, count(CASE WHEN n >= 2 THEN 1 END) AS repeat_customers,
       count(CASE WHEN n >= 2 THEN 1 END) / count(*) AS repeat_share
FROM pc GROUP BY 1
"""
    return top, scorecard, contact, lead, repeat


(TOP_DESTINATIONS_MONTHLY_SQL, TOUR_SCORECARD_SQL, CARE_CONTACT_RATE_SQL, LEAD_TIME_PROFILE_SQL,
 REPEAT_CUSTOMER_SHARE_SQL) = _sql()


def stage_transitions(history: DataFrame, keys: list[str], entity: str) -> DataFrame:
    """Counts of moves from one lifecycle stage to the next, from an SCD2 stage history."""
    return _transitions(history, keys, entity, {})


def stage_transitions_monthly(history: DataFrame, keys: list[str], entity: str) -> DataFrame:
    """Moves between lifecycle stages per month in which the new stage starts (its ``valid_from``)."""
    return _transitions(history, keys, entity, {"transition_month": F.trunc("valid_from", "month")})


def _transitions(history: DataFrame, keys: list[str], entity: str, by: dict[str, Column]) -> DataFrame:
    moves = history.filter(F.col("previous_stage").isNotNull())
    groups = [c.alias(n) for n, c in by.items()]
    out = (moves.groupBy(*groups, F.col("previous_stage").alias("from_stage"),
                         F.col("lifecycle_stage").alias("to_stage"))
           .agg(F.count(F.lit(1)).alias("transitions"),
                F.countDistinct(*keys).alias("entities"),
                F.avg("days_in_stage").alias("avg_days_in_new_stage")))
    return out.select(F.lit(entity).alias("entity_type"), *by, "from_stage", "to_stage", "transitions",
                      "entities", "avg_days_in_new_stage")


def booking_milestone_funnel(bookings: DataFrame, milestones: DataFrame) -> DataFrame:
    """Per checkout month: bookings reaching each logged milestone and the step conversion rates.

    Durations are summarised by approximate medians (bounded sketches per month).
    """
    df = bookings.select("booking_id", month_start("checkout_at").alias("checkout_month")).join(
        milestones, "booking_id", "left")
    out = df.groupBy("checkout_month").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count("pending_at").alias("pending"),
        F.count("confirmed_at").alias("confirmed"),
        F.count("cancellation_requested_at").alias("cancellation_requested"),
        F.count("cancelled_at").alias("cancelled"),
        F.percentile_approx("seconds_pending_to_confirmed", 0.5, 1000).alias("median_seconds_to_confirm"))
    return (out.withColumn("logged_share", F.try_divide(F.col("pending").cast("double"), F.col("bookings")))
            .withColumn("confirm_rate", F.try_divide(F.col("confirmed").cast("double"), F.col("pending")))
            .withColumn("cancel_rate", F.try_divide(F.col("cancelled").cast("double"), F.col("confirmed"))))
