"""Column expressions shared by many jobs."""

from . import measures
from .columns import (
    ACCEPTED_BOOKING_STATUSES, ACCEPTED_REVIEW_STATUSES, CANCELLED_STATUSES, CONTINENT_COUNTRIES,
    classify_continent, commission_split, epoch_seconds_between, is_cancelled, month_start,
    pseudonymize_id, redact_email, sampled_one_in, split_place_name, surrogate_key, text_hash,
)

__all__ = [
    "ACCEPTED_BOOKING_STATUSES", "ACCEPTED_REVIEW_STATUSES", "CANCELLED_STATUSES", "CONTINENT_COUNTRIES",
    "classify_continent", "commission_split", "epoch_seconds_between", "is_cancelled", "measures",
    "month_start", "pseudonymize_id", "redact_email", "sampled_one_in", "split_place_name",
    "surrogate_key", "text_hash",
]
