"""Supply side: tour dimension, reviews, care tickets, customers and supplier versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import epoch_seconds_between, surrogate_key
from ..operators.temporal import OPEN_END, close_versions, next_in_order
from .places import dim_destinations
from .staging import stage_suppliers

VERSION_TIE_BREAKERS = ("supplier_name", "supplier_email", "destination_id", "is_verified", "is_active", "operation")

VERSION_COLUMNS = ["supplier_id", "supplier_name", "supplier_email", "destination_id", "is_verified", "is_active",
                   "valid_from", "valid_to", "operation"]


def tours_with_supplier_context(tours: DataFrame, suppliers: DataFrame, destinations: DataFrame) -> DataFrame:
    """Each tour with its supplier's name and flags and its destination's name, country and region."""
    sup = stage_suppliers(suppliers).select(
        "supplier_id", "supplier_name", F.col("is_verified").alias("is_supplier_verified"),
        F.col("is_active").alias("is_supplier_active"))
    dest = dim_destinations(destinations).select(
        "destination_id", "destination_name", "destination_country", "destination_continent",
        F.col("is_active").alias("is_destination_active"))
    return (tours.join(sup, "supplier_id", "left").join(dest, "destination_id", "left")
            .select("tour_id", "tour_name", "supplier_id", "destination_id", "tour_category", "price_in_cents",
                    "currency_code", "duration_minutes", F.col("is_active").alias("is_tour_active"),
                    F.col("created_at").alias("tour_created_at"), F.col("updated_at").alias("tour_updated_at"),
                    "supplier_name", "is_supplier_verified", "is_supplier_active", "destination_name",
                    "destination_country", "destination_continent", "is_destination_active"))


def dim_tours(tours: DataFrame, suppliers: DataFrame, destinations: DataFrame) -> DataFrame:
    """Tour dimension: the supplier context without the destination's active flag."""
    return tours_with_supplier_context(tours, suppliers, destinations).drop("is_destination_active")


def review_facts(reviews: DataFrame, tours: DataFrame) -> DataFrame:
    """Each review with its status flag and the reviewed tour's current name, supplier and destination."""
    tour = tours.select(F.col("tour_id").alias("activity_id"), "tour_name", "supplier_id", "destination_id")
    return reviews.join(tour, "activity_id", "left").select(
        "review_id", F.col("activity_id").alias("tour_id"), F.col("status").alias("review_status"),
        (F.col("status") == "active").alias("is_active"), "created_at", F.col("date").alias("review_date"),
        "tour_name", "supplier_id", "destination_id")


def dim_care_tickets(tickets: DataFrame, resolved_statuses: tuple[str, ...] = ("resolved",)) -> DataFrame:
    """Tickets with seconds to first response and to resolution and an exact resolved flag."""
    return tickets.select(
        "*",
        epoch_seconds_between("first_response_at", "created_at").alias("first_response_seconds"),
        epoch_seconds_between("resolved_at", "created_at").alias("resolution_seconds"),
        F.col("ticket_status").isin(*resolved_statuses).alias("is_resolved"),
    )


def dim_customers(customers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Customer dimension: every account with the days from its signup to the day of ``as_of``."""
    return customers.withColumn("days_since_signup",
                                F.datediff(F.to_date(F.lit(as_of).cast("timestamp")), F.to_date("created_at")))


def signup_source_performance(customers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Accounts, share that ever booked, bookings and net value per UTC signup month and signup source.

    Bookings are summed per customer first, so a customer with very many of them is one row in the join.
    Sources are compared exactly; missing months and sources form their own groups.  Bookings of customers
    without an account are left out, those from before the signup are not.
    """
    net = F.when(~F.col("is_cancelled"), F.col("total_price_in_cents"))
    booked = (bookings.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("_bookings"), F.sum(net).alias("_net")))
    return (customers.join(booked, "customer_id", "left")
            .groupBy(F.trunc(F.to_date("created_at"), "month").alias("signup_month"), "signup_source")
            .agg(F.count(F.lit(1)).alias("customers"), F.count("_bookings").alias("booking_customers"),
                 F.coalesce(F.sum("_bookings"), F.lit(0)).alias("bookings"),
                 F.coalesce(F.sum("_net"), F.lit(0)).alias("net_bookings_in_cents"))
            .withColumn("booking_share", F.col("booking_customers") / F.col("customers")))


def close_supplier_versions(history: DataFrame) -> DataFrame:
    """Supplier change log as half-open versions: each row ends where the supplier's next one begins."""
    return close_versions(history, ["supplier_id"], "valid_from", VERSION_TIE_BREAKERS).select(*VERSION_COLUMNS)


def dim_suppliers_history(history: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Numbered supplier versions with a current flag and an MD5 surrogate key.

    Numbers and ends follow the supplier's rows by ``valid_from`` (NULL first) and the tie
    breakers, found in time buckets so no task sorts a whole supplier; the current flag marks
    the open end.  ``carry`` names extra input columns to keep.
    """
    versions = (next_in_order(history, ["supplier_id"], "valid_from", VERSION_TIE_BREAKERS, "valid_to",
                              default=OPEN_END, number="version_number")
                .withColumn("version_number", F.col("version_number").cast("int")))
    return versions.select(
        surrogate_key("supplier_id", "version_number").alias("supplier_version_id"),
        *VERSION_COLUMNS,
        F.coalesce(F.col("valid_to") == F.lit(OPEN_END).cast("timestamp"), F.lit(False)).alias("is_current_version"),
        "version_number", *carry,
    )


def bookings_with_supplier_version(bookings: DataFrame, versions: DataFrame) -> DataFrame:
    """Every booking with the supplier version that was valid at its checkout, NULL where none was.

    An equi-join on the supplier with the validity as a join condition: a supplier with a large share
    of all bookings is split by adaptive execution, and no pair outside its validity leaves the join.
    """
    at = versions.filter(F.col("valid_from") < F.col("valid_to")).select(
        F.col("supplier_id").alias("_supplier"), "valid_from", "valid_to", "supplier_version_id", "version_number",
        "supplier_name", "is_verified", "is_active", "operation")
    valid = ((F.col("supplier_id") == F.col("_supplier")) & (F.col("valid_from") <= F.col("checkout_at"))
             & (F.col("checkout_at") < F.col("valid_to")))
    return bookings.select("booking_id", "supplier_id", "checkout_at").join(at, valid, "left").drop(
        "_supplier", "valid_from", "valid_to")


def supplier_current_from_versions(versions: DataFrame) -> DataFrame:
    """Current state per supplier from its open version; a trailing delete is kept and flagged."""
    return versions.filter(F.col("is_current_version")).select(
        "supplier_id", "supplier_name", "supplier_email", "is_verified", "is_active", "operation", "valid_from",
        (F.col("operation") == "delete").alias("is_deleted"))


# DuckDB statements over the raw tables.

CLOSE_VERSIONS_SQL = """
SELECT supplier_id, supplier_name, supplier_email, destination_id, is_verified, is_active, valid_from,
       lead(valid_from, 1, TIMESTAMPTZ '9999-12-31 23:59:59+00') OVER w AS valid_to, operation
FROM supplier_history
WINDOW w AS (PARTITION BY supplier_id ORDER BY valid_from ASC NULLS FIRST, supplier_name ASC NULLS FIRST,
             supplier_email ASC NULLS FIRST, destination_id ASC NULLS FIRST, is_verified ASC NULLS FIRST,
             is_active ASC NULLS FIRST, operation ASC NULLS FIRST)
"""

DIM_SUPPLIERS_HISTORY_SQL = """
SELECT md5(CAST(supplier_id AS VARCHAR) || '-' || CAST(version_number AS VARCHAR)) AS supplier_version_id,
       supplier_id, supplier_name, supplier_email, destination_id, is_verified, is_active, valid_from, valid_to,
       operation, coalesce(valid_to = TIMESTAMPTZ '9999-12-31 23:59:59+00', false) AS is_current_version,
       version_number
FROM (SELECT *, lead(valid_from, 1, TIMESTAMPTZ '9999-12-31 23:59:59+00') OVER w AS valid_to,
             CAST(row_number() OVER w AS INTEGER) AS version_number
      FROM supplier_history
      WINDOW w AS (PARTITION BY supplier_id ORDER BY valid_from ASC NULLS FIRST, supplier_name ASC NULLS FIRST,
             supplier_email ASC NULLS FIRST, destination_id ASC NULLS FIRST, is_verified ASC NULLS FIRST,
             is_active ASC NULLS FIRST, operation ASC NULLS FIRST))
"""

STAGED_SUPPLIERS_SQL = """
SELECT supplier_id, supplier_name, supplier_email, destination_id, is_verified, is_active, created_at, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY destination_id ASC NULLS FIRST) AS rk
      FROM suppliers)
WHERE rk = 1
"""

DIM_TOURS_SQL = f"""
SELECT t.tour_id, t.tour_name, t.supplier_id, t.destination_id, t.tour_category, t.price_in_cents, t.currency_code,
       t.duration_minutes, t.is_active AS is_tour_active, t.created_at AS tour_created_at,
       t.updated_at AS tour_updated_at, s.supplier_name, s.is_verified AS is_supplier_verified,
       s.is_active AS is_supplier_active, d.destination_name, d.destination_country, d.destination_continent
FROM tours t
LEFT JOIN ({STAGED_SUPPLIERS_SQL}) s ON t.supplier_id = s.supplier_id
LEFT JOIN ({{parsed_destinations}}) d ON t.destination_id = d.destination_id
"""

REVIEW_FACTS_SQL = """
SELECT r.review_id, r.activity_id AS tour_id, r.status AS review_status, r.status = 'active' AS is_active,
       r.created_at, r.date AS review_date, t.tour_name, t.supplier_id, t.destination_id
FROM reviews r LEFT JOIN tours t ON r.activity_id = t.tour_id
"""

SIGNUP_SOURCE_PERFORMANCE_SQL = """
WITH booked AS (
  SELECT customer_id, count(*) AS bookings,
         sum(CASE WHEN booking_status NOT IN ('canceled', 'deleted', 'deleted_by_customer', 'deleted_by_daemon')
             THEN total_price_in_cents END) AS net
  FROM bookings WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT CAST(date_trunc('month', CAST(timezone('UTC', c.created_at) AS DATE)) AS DATE) AS signup_month, c.signup_source,
       count(*) AS customers, count(b.bookings) AS booking_customers, CAST(coalesce(sum(b.bookings), 0) AS BIGINT) AS bookings,
       CAST(coalesce(sum(b.net), 0) AS BIGINT) AS net_bookings_in_cents, count(b.bookings) / count(*) AS booking_share
FROM customers c LEFT JOIN booked b ON c.customer_id = b.customer_id GROUP BY 1, 2
"""

DIM_CARE_TICKETS_SQL = """
SELECT *, CAST(floor(epoch(first_response_at)) AS BIGINT) - CAST(floor(epoch(created_at)) AS BIGINT)
              AS first_response_seconds,
          CAST(floor(epoch(resolved_at)) AS BIGINT) - CAST(floor(epoch(created_at)) AS BIGINT) AS resolution_seconds,
          ticket_status = 'resolved' AS is_resolved
FROM care_tickets
"""


def _with_places(sql: str) -> str:
    from .places import PARSED_DESTINATIONS_SQL
    return sql.replace("{parsed_destinations}", PARSED_DESTINATIONS_SQL)


DIM_TOURS_SQL = _with_places(DIM_TOURS_SQL)
