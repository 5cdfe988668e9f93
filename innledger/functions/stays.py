"""Column expressions for bookings."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, expr

from innledger.functions.dates import date_literal
from innledger.schema.spec import MONEY

# Booking status codes used in report logic.
CHECKED_IN = "CHECKED_IN"
COMPLETED = "COMPLETED"
CANCELLED = "CANCELLED"
NO_SHOW = "NO_SHOW"


def has_status(*statuses: str) -> Column:
    return col("status_code").isin(*statuses)


def is_live() -> Column:
    """Check whether the booking reserves a room and earns revenue (not cancelled or a no-show)."""
    return ~has_status(CANCELLED, NO_SHOW)


def is_stayed() -> Column:
    """Check whether the guest is checked in or has completed the stay."""
    return has_status(COMPLETED, CHECKED_IN)


def has_nights() -> Column:
    return expr("check_out_date > check_in_date")


def nights() -> Column:
    return datediff("check_out_date", "check_in_date")


def nightly_rate() -> Column:
    """Return the price per night, rounded to the cent, or null for a zero-night stay.

    Equivalent to ``ratio``, but a single price fits in a bigint, which divides several times faster.
    """
    rate_mills_sql = "bigint(total_price * 1000) div nullif(datediff(check_out_date, check_in_date), 0)"
    return expr(f"({rate_mills_sql}) * 0.001").cast(MONEY)


def lead_days() -> Column:
    """Return the lead time in days from the booking date to check-in."""
    return datediff("check_in_date", "booked_at")


def overlaps(arrival: date, departure: date) -> Column:
    """Check whether the stay overlaps ``[arrival, departure)``. Check-out dates are exclusive."""
    starts_before_departure = col("check_in_date") < date_literal(departure)
    return starts_before_departure & (col("check_out_date") > date_literal(arrival))
