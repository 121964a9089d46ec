"""Column expressions shared by many jobs: money, time, places, keys and masking."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Booking statuses that mean the booking was cancelled (exact, case-sensitive).
CANCELLED_STATUSES = ("canceled", "deleted", "deleted_by_customer", "deleted_by_daemon")

# Booking statuses the booking source accepts.
ACCEPTED_BOOKING_STATUSES = ("active", "canceled", "deleted", "deleted_by_customer", "deleted_by_daemon")

# Review statuses the review source accepts.
ACCEPTED_REVIEW_STATUSES = ("active", "inactive")

# World regions and the country names that place a location in them, matched as the ", <country>" suffix.
CONTINENT_COUNTRIES: dict[str, tuple[str, ...]] = {
    "Europe": (
        "Germany", "France", "Spain", "Italy", "Netherlands", "Poland", "Portugal", "Austria", "Belgium",
        "Ireland", "United Kingdom", "Greece", "Czech Republic", "Sweden", "Norway", "Denmark", "Finland",
        "Switzerland", "Croatia", "Hungary", "Romania", "Iceland", "Turkey",
    ),
    "North America": ("United States", "Canada", "Mexico"),
    "South America": ("Brazil", "Argentina", "Colombia", "Chile", "Peru"),
    "Asia": (
        "Japan", "Thailand", "Indonesia", "Vietnam", "India", "China", "South Korea", "Singapore", "Malaysia",
        "Philippines", "Taiwan",
    ),
    "Oceania": ("Australia", "New Zealand"),
    "Africa": ("Egypt", "South Africa", "Morocco", "Kenya", "Ethiopia", "Tanzania"),
    "Middle East": ("UAE", "Israel", "Jordan", "Saudi Arabia", "Qatar"),
}

# Placeholder the common SQL surrogate-key macro substitutes for a NULL part.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

# Modulus of pseudonymized ids: the largest 32-bit signed integer.
PSEUDONYM_MODULUS = 2147483647


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_cancelled(status: str | Column = "booking_status",
                 statuses: Sequence[str] = CANCELLED_STATUSES) -> Column:
    """True for an exact cancelled status, false for any other value, NULL for a NULL status."""
    return col_(status).isin(*statuses)


def commission_split(amount: str | Column = "total_price_in_cents",
                     rate: str | Column = "commission_rate") -> tuple[Column, Column]:
    """Commission and supplier payout in whole cents.

    Each is computed exactly in decimal arithmetic and truncated toward zero separately, so
    999 cents at 0.2500 gives 249 and 749 and a cent can be lost.
    """
    exact = col_(amount).cast("decimal(20,0)")
    commission = (exact * col_(rate)).cast("long")
    payout = (exact * (F.lit(1).cast("decimal(1,0)") - col_(rate))).cast("long")
    return commission, payout


def epoch_seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole epoch seconds of ``later`` minus those of ``earlier``; fractions are dropped first."""
    return F.unix_seconds(col_(later)) - F.unix_seconds(col_(earlier))


def month_start(ts_or_date: str | Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(col_(ts_or_date)), "month")


def split_place_name(name: str | Column = "destination_name") -> tuple[Column, Column]:
    """City and country of a place name, split at the first ``", "``.

    Without the separator the city is the whole name and the country ``Unknown``; nothing is
    trimmed or recased.
    """
    name = col_(name)
    pos = F.instr(name, ", ")
    city = F.when(pos > 0, F.substr(name, F.lit(1), pos - 1)).otherwise(name)
    country = F.when(pos > 0, F.substr(name, pos + 2, F.length(name))).otherwise(F.lit("Unknown"))
    return city, country


def classify_continent(name: str | Column = "destination_name",
                       mapping: Mapping[str, Sequence[str]] = CONTINENT_COUNTRIES) -> Column:
    """World region from the last ``", <country>"`` suffix of a place name, else ``Other``.

    The country lists are disjoint, so a lookup on the text after the last separator is the
    same as testing the regions in order.
    """
    name = col_(name)
    pairs = []
    for region, countries in mapping.items():
        for country in countries:
            pairs += [F.lit(country), F.lit(region)]
    lookup = F.create_map(*pairs)
    suffix = F.when(F.instr(name, ", ") > 0, F.substring_index(name, ", ", -1))
    return F.coalesce(F.try_element_at(lookup, suffix), F.lit("Other"))


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the parts as text joined by ``-``; a NULL part becomes a fixed placeholder."""
    parts = [F.coalesce(col_(c).cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def text_hash(key: str | Column) -> Column:
    """Spark's 32-bit Murmur3 hash (seed 42) of the key's decimal text, widened to 64 bits."""
    return F.hash(col_(key).cast("string")).cast("long")


def sampled_one_in(key: str | Column, modulus: int) -> Column:
    """Repeatable 1-in-N sample: ``abs(hash(text))``, taken in 64 bits, divides by N.

    The predicate depends on the key alone, so it ignores partitioning and file order.
    """
    return F.abs(text_hash(key)) % F.lit(modulus) == 0


def pseudonymize_id(key: str | Column, modulus: int = PSEUDONYM_MODULUS, salt: str | None = None) -> Column:
    """``abs(hash(text)) mod 2147483647`` in 64 bits; a NULL key hashes as NULL text.

    This is a stable pseudonym, not anonymisation: the hash is public and 31 bits collide.  A
    salt, when given, is prepended to the text.
    """
    text = col_(key).cast("string")
    if salt is not None:
        text = F.concat(F.lit(salt), text)
    return F.abs(F.hash(text).cast("long")) % F.lit(modulus)


def redact_email(key: str | Column, prefix: str) -> Column:
    """Replace an address with ``<prefix>_<id>@redacted.example``."""
    return F.concat(F.lit(prefix + "_"), col_(key).cast("string"), F.lit("@redacted.example"))
