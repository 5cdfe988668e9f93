"""Checks for stored bookings that satisfy all declared constraints but still distort reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from innledger.functions.dates import date_literal
from innledger.functions.money import total
from innledger.functions.stays import is_live
from innledger.operators.joins import lookup
from innledger.operators.star import with_room
from innledger.sources.scratch import Scratch
from innledger.sources.sizing import broadcast_lookup

_STAY_DEDUP_KEY = ["guest_code", "room_id", "check_in_date", "check_out_date"]


def find_duplicate_stays(bookings: DataFrame) -> DataFrame:
    """Find live bookings with the same guest, room and dates as an earlier one but a new code.

    Loads deduplicate by code, so each duplicate counts as revenue again. Duplicates reference the
    earliest booking and are never paired with each other.
    """
    stays = bookings.where(is_live())
    originals = Scratch(bookings.sparkSession, "originals").save(
        stays.groupBy(*_STAY_DEDUP_KEY)
        .agg(
            F.min(struct("booked_at", "booking_code"))["booking_code"].alias(
                "original_code"
            ),
            count("*").alias("times_booked"),
        )
        .where("times_booked > 1")
    )
    return (
        lookup(stays, originals, _STAY_DEDUP_KEY, "booking_code", "inner")
        .where("booking_code != original_code")
        .select(
            "booking_code",
            "original_code",
            *_STAY_DEDUP_KEY,
            "total_price",
            "times_booked"
        )
    )


def summarize_overdue_statuses(
    bookings: DataFrame, rooms: DataFrame, booking_statuses: DataFrame, as_of: date
) -> DataFrame:
    """Summarize stays that ended before ``as_of`` but are still open, by hotel and status.

    Reports on completed stays miss their revenue. An unknown status counts as open.
    """
    terminal_statuses = broadcast_lookup(booking_statuses.where("is_terminal"))
    past_stays = bookings.where(col("check_out_date") < date_literal(as_of))
    return (
        with_room(
            past_stays.join(terminal_statuses, "status_code", "left_anti"),
            rooms,
            "hotel_code",
        )
        .groupBy("hotel_code", "status_code")
        .agg(
            count("*").alias("bookings"),
            total("total_price").alias("open_revenue"),
            F.min("check_out_date").alias("oldest_check_out"),
        )
    )
