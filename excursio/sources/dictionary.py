"""The data dictionary: what each column of the warehouse's tables holds."""

from __future__ import annotations

from collections.abc import Iterable

# Descriptions by column name; a column means the same in every table unless ``SPECIFIC`` says otherwise.
COLUMNS: dict[str, str] = {
    "account_status": "State of the supplier account: active, deactivated or pending_review.",
    "activation_date": "Review date of the tour's third active review, from which the tour counts as activated.",
    "activity_id": "Tour that was reviewed.",
    "avg_booking_value_in_cents": "Mean price of the group's bookings in cents.",
    "binlog_timestamp": "Time at which the change of the tour option was captured (UTC).",
    "bookable_status": "True when the option could be booked after the change.",
    "booking_id": "Key of the booking.",
    "booking_status": "Status of the booking as stored by the booking system.",
    "cancel_probability": "Probability from 0 to 1 that the booking will be cancelled.",
    "cancellation_rate": "Cancelled bookings as a share of all bookings of the group.",
    "cancellation_requested_at": "First time at which a cancellation was requested in the status log (UTC).",
    "cancelled_at": "Time at which the booking was cancelled (UTC); can be missing for cancelled bookings.",
    "cancelled_bookings": "Number of cancelled bookings in the group.",
    "cancelled_by": "Who cancelled the booking according to the status log; the last name in the alphabet if several did.",
    "changed_at": "Time of the status change (UTC).",
    "changed_by": "Who changed the status: customer, supplier, system or agent.",
    "checkout_at": "Time at which the customer checked out (UTC).",
    "checkout_date": "UTC day on which the customer checked out.",
    "checkout_month": "First day of the UTC month of checkout.",
    "commission_in_cents": "Price times commission rate, in cents cut off toward zero.",
    "commission_rate": "Share of the price that the marketplace keeps.",
    "company_name": "Registered company name of the account.",
    "confirmed_at": "First time at which the booking was confirmed in the status log (UTC).",
    "confirmed_bookings": "Number of bookings in the group that are not cancelled.",
    "created_at": "Time at which the record was created (UTC).",
    "currency_code": "Currency of the price, as stored.",
    "current_lifecycle_stage": "Furthest milestone that the booking reached, or unknown without one.",
    "customer_country": "Two-letter country code of the customer, as stored.",
    "customer_email": "Email address of the customer account.",
    "customer_id": "Customer account.",
    "daily_confirmed_bookings": "Bookings of the period that are not cancelled, summed from the daily table.",
    "daily_gross_in_cents": "Value of all bookings of the period in cents, summed from the daily table.",
    "daily_net_in_cents": "Value of the bookings that are not cancelled in cents, summed from the daily table.",
    "daily_total_bookings": "All bookings of the period, summed from the daily table.",
    "date": "Calendar day (UTC).",
    "date_day": "Day of the metric calendar.",
    "date_of_registration": "Time at which the account registered (UTC).",
    "days_before_travel_cancelled": "Days between the first logged cancellation and travel; negative after travel.",
    "days_in_stage": "Days from the first to the last day of the stage, both included.",
    "days_since_signup": "Days between the account's creation and the run date.",
    "deactivation_reason_id": "Reason given for a deactivation; missing while active.",
    "destination_city": "Text of the location's name before its first comma and blank.",
    "destination_continent": "World region of the country at the end of the location's name, or Other.",
    "destination_country": "Text of the location's name after its first comma and blank, or Unknown.",
    "destination_id": "Location in the destination catalog.",
    "destination_name": "Full name of the location.",
    "duration_minutes": "Length of the tour in minutes.",
    "failed_rules": "Names of the tests that the row does not pass.",
    "first_cancelled_at": "First cancellation of the booking in the status log (UTC).",
    "first_response_at": "Time of the first answer to the ticket (UTC).",
    "first_response_seconds": "Seconds from the ticket's creation to its first answer.",
    "gross_bookings_in_cents": "Value of all bookings of the group in cents.",
    "is_active": "True while the record is active.",
    "is_cancelled": "True when the booking is cancelled.",
    "is_confirmed": "True when the status log holds a confirmation.",
    "is_current": "True for the stages that end on the last day recorded.",
    "is_current_version": "True for the version that no later change has closed.",
    "is_ever_activated": "True once the third active review had been reached by then.",
    "is_online": "True when the tour was online.",
    "is_resolved": "True when the ticket's status is exactly resolved.",
    "is_self_deactivated": "True while the supplier had deactivated its own account.",
    "is_supplier_active": "True when the tour's supplier is active.",
    "is_supplier_verified": "True when the tour's supplier is verified.",
    "is_tour_active": "True when the tour is active in the catalog.",
    "is_tours_vanished": "True when the supplier has no tours left after having had some.",
    "is_verified": "True when the account is verified.",
    "lifecycle_stage": "One of 01. Created, 02. Pre-Activated, 03. Activated, 04. Dormant and 05. Churned.",
    "location_status": "State of the location: active, inactive or deleted.",
    "location_type": "Kind of location: city, region, poi or country.",
    "net_bookings_in_cents": "Value of the bookings that are not cancelled, in cents.",
    "number_of_participants": "Number of people the booking is for.",
    "operation": "Kind of captured change: insert, update or delete.",
    "pending_at": "First time at which the booking was pending in the status log (UTC).",
    "previous_stage": "Lifecycle stage before this one; missing for the first.",
    "price_in_cents": "List price of the tour in cents.",
    "rank": "Position by net bookings within the month, from 1.",
    "resolution_seconds": "Seconds from the ticket's creation to its resolution.",
    "resolved_at": "Time at which the ticket was resolved (UTC).",
    "review_date": "Date that the review gives.",
    "review_id": "Key of the review.",
    "review_status": "Status of the review, as stored.",
    "seconds_pending_to_confirmed": "Seconds from the first pending to the first confirmed event.",
    "seconds_request_to_cancellation": "Seconds from the first cancellation request to the first cancellation.",
    "seconds_to_cancellation": "Seconds from the booking's creation to its first logged cancellation.",
    "signup_source": "Channel through which the account signed up, as stored.",
    "snapshot_at": "Run time that the snapshot stands for (UTC).",
    "snapshot_date": "UTC day of the snapshot.",
    "stage_run_id": "Number of the stage in order of time, from 1.",
    "stage_start_date": "First day of the current stage.",
    "status": "Status of the review, as stored.",
    "supplier_email": "Contact address of the supplier.",
    "supplier_id": "Supplier account.",
    "supplier_name": "Name of the supplier.",
    "supplier_payout_in_cents": "Price times one minus the commission rate, in cents cut off toward zero.",
    "supplier_status": "State of the supplier after the change.",
    "supplier_version_id": "MD5 key of the supplier and its version number.",
    "ticket_category": "Subject of the ticket.",
    "ticket_id": "Key of the care ticket.",
    "ticket_priority": "Urgency of the ticket, as stored.",
    "ticket_status": "State of the ticket, as stored.",
    "total_bookings": "Number of bookings in the group.",
    "total_commission_in_cents": "Commission of all bookings of the group in cents.",
    "total_participants": "Number of people in all bookings of the group.",
    "total_price_in_cents": "Price of the booking in cents.",
    "total_supplier_payout_in_cents": "Payout to the supplier for all bookings of the group in cents.",
    "tour_category": "Category of the tour, as stored.",
    "tour_created_at": "Time at which the tour was created (UTC).",
    "tour_duration_minutes": "Length of the booked tour in minutes.",
    "tour_id": "Tour in the catalog.",
    "tour_list_price_in_cents": "List price of the booked tour in cents.",
    "tour_name": "Title of the tour.",
    "tour_option_id": "Bookable option of the tour.",
    "tour_option_status": "State of the option after the change.",
    "tour_status": "State of the tour after the change.",
    "tour_updated_at": "Time of the tour's last change (UTC).",
    "travel_at": "Time at which the tour takes place (UTC).",
    "travel_date": "UTC day on which the tour takes place.",
    "update_timestamp": "Time of the change (UTC).",
    "update_timestamp_org": "Time of the change (UTC).",
    "updated_at": "Time of the record's last change (UTC).",
    "user_id": "Supplier account.",
    "user_type": "Kind of account: supplier, internal or affiliate.",
    "valid_from": "Time from which the version holds (UTC).",
    "valid_to": "Time at which the next version begins (UTC); the end of 9999 for the open one.",
    "version_number": "Number of the supplier's version in order of time, from 1.",
}

_STAGE_DAYS = {"valid_from": "First day of the stage.", "valid_to": "Last day of the stage."}

SPECIFIC: dict[str, dict[str, str]] = {
    "dim_customers": {"customer_id": "Key of the customer account.", "created_at": "Time at which the customer signed up (UTC)."},
    "dim_destinations": {"destination_id": "Key of the location.", "is_active": "True when the location's status is active."},
    "dim_tours": {"tour_id": "Key of the tour."},
    "fct_reviews": {"is_active": "True when the review's status is exactly active."},
    "fct_bookings_accumulating_snapshot": {"cancelled_at": "First cancellation in the status log (UTC).",
                                           "is_cancelled": "True when the status log holds a cancellation."},
    "int_bookings_with_milestones": {"cancelled_at": "First cancellation in the status log (UTC).",
                                     "is_cancelled": "True when the status log holds a cancellation."},
    "dim_tour_lifecycle_stage_history": _STAGE_DAYS,
    "dim_supplier_lifecycle_stage_history": _STAGE_DAYS,
    "stg_reviews": {"date": "Date that the review gives."},
}


class UndescribedColumns(ValueError):
    """A table is to be published with columns that the dictionary does not describe."""


def descriptions(table: str, columns: Iterable[str], complete: bool = False) -> dict[str, str]:
    """The description of each column of ``table``; with ``complete``, a missing one raises an error."""
    found = COLUMNS | SPECIFIC.get(table, {})
    missing = [c for c in columns if not found.get(c, "").strip()]
    if missing and complete:
        raise UndescribedColumns(f"{table}: no description for {', '.join(missing)}")
    return {c: found[c] for c in columns if c not in missing}
