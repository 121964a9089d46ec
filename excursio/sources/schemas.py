"""Declared schemas of the raw marketplace tables.

Tables are always read with these schemas; nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_SCHEMAS: dict[str, str] = {
    "destinations": (
        "destination_id bigint, destination_name string, location_type string, location_status string, "
        "created_at timestamp, updated_at timestamp"
    ),
    "suppliers": (
        "supplier_id bigint, supplier_name string, supplier_email string, destination_id bigint, "
        "is_verified boolean, is_active boolean, created_at timestamp, updated_at timestamp"
    ),
    "supplier_history": (
        "supplier_id bigint, supplier_name string, supplier_email string, destination_id bigint, "
        "is_verified boolean, is_active boolean, valid_from timestamp, operation string"
    ),
    "tours": (
        "tour_id bigint, tour_name string, supplier_id bigint, destination_id bigint, tour_category string, "
        "price_in_cents bigint, currency_code string, duration_minutes int, is_active boolean, "
        "created_at timestamp, updated_at timestamp"
    ),
    "bookings": (
        "booking_id bigint, tour_id bigint, customer_id bigint, supplier_id bigint, destination_id bigint, "
        "booking_status string, number_of_participants int, total_price_in_cents bigint, currency_code string, "
        "commission_rate decimal(5,4), checkout_at timestamp, travel_at timestamp, created_at timestamp, "
        "cancelled_at timestamp"
    ),
    "booking_status_history": (
        "booking_id bigint, booking_status string, changed_at timestamp, changed_by string"
    ),
    "care_tickets": (
        "ticket_id bigint, booking_id bigint, customer_id bigint, ticket_category string, ticket_priority string, "
        "ticket_status string, created_at timestamp, first_response_at timestamp, resolved_at timestamp"
    ),
    "reviews": "review_id bigint, activity_id bigint, status string, created_at timestamp, date date",
    "supplier_accounts": (
        "user_id bigint, user_type string, company_name string, date_of_registration timestamp, "
        "account_status string"
    ),
    "supplier_status_history": (
        "user_id bigint, account_status string, deactivation_reason_id int, update_timestamp timestamp"
    ),
    "tour_history": "tour_id bigint, user_id bigint, is_online boolean, update_timestamp_org timestamp",
    "option_bookable_history": (
        "tour_id bigint, tour_option_id bigint, binlog_timestamp timestamp, bookable_status boolean, "
        "supplier_status string, tour_status string, tour_option_status string"
    ),
    "customers": (
        "customer_id bigint, customer_email string, customer_country string, signup_source string, "
        "is_verified boolean, created_at timestamp, updated_at timestamp"
    ),
}

SOURCE_NAMES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# The tables of the marketplace itself, without the customer accounts.
MARKETPLACE_NAMES: tuple[str, ...] = tuple(n for n in RAW_SCHEMAS if n != "customers")

# One-line descriptions stored with each staged table.
SOURCE_DESCRIPTIONS: dict[str, str] = {
    "destinations": "Location catalog, one row per location.",
    "suppliers": "Suppliers, one row per supplier and destination it serves.",
    "supplier_history": "Supplier change log, one row per captured change.",
    "tours": "Tour catalog, one row per tour.",
    "bookings": "Bookings, one row per booking, with the cancellation flag.",
    "booking_status_history": "Booking status events, one row per event.",
    "care_tickets": "Customer care tickets, one row per ticket.",
    "reviews": "Tour reviews, one row per review.",
    "supplier_accounts": "Latest state of each supplier account.",
    "supplier_status_history": "Supplier account status log, one row per change.",
    "tour_history": "Tour online and owner log, one row per change.",
    "option_bookable_history": "Tour option bookability log, one row per captured change.",
    "customers": "Customer accounts in their current state, one row per account.",
}


def schema_of(name: str) -> T.StructType:
    """The declared ``StructType`` of a raw table."""
    return T._parse_datatype_string(RAW_SCHEMAS[name])
