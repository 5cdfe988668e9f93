"""Build booking and payment facts by resolving dimension keys and adding measures.

Lookups never drop rows. Every source row is returned with ``reasons``, a comma-separated list of
rejection reasons, which is the empty string if the row can be loaded.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, to_date

from innledger.functions.dates import DateRange, date_key
from innledger.functions.money import net_amount
from innledger.functions.stays import nightly_rate, nights
from innledger.functions.text import matching_condition_names
from innledger.operators.history import current_versions
from innledger.operators.joins import lookup
from innledger.operators.keys import highest_key
from innledger.operators.star import with_hotel, with_room
from innledger.sources.scratch import Scratch
from innledger.sources.sizing import (
    broadcast_lookup,
    is_small,
    may_be_small_relative_to,
)
from innledger.sources.tables import Table, Tables

OUTSIDE_CALENDAR = "calendar"
TOO_MANY_NIGHTS = "too_many_nights"

STAY_CODES = ("booking_code", "guest_code", "room_id")
"""The booking columns required to build payment facts."""

_MISSING_DIMENSION_CONDITIONS = {
    "room": "room_type_code IS NULL",
    "hotel": "room_type_code IS NOT NULL AND hotel_key IS NULL",
    "guest": "guest_key IS NULL",
}


def keyed_stays(
    bookings: DataFrame,
    rooms: DataFrame,
    dimensions: Tables,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add ``hotel_key``, ``room_type_code`` and the current ``guest_key`` to each booking.

    These are the only joins from bookings to large tables; the bridge and both facts reuse them.
    If ``scratch`` is given, a large rooms table is first materialized with only its key columns,
    which may make it small enough to broadcast.
    """
    keyed_rooms = with_hotel(rooms, dimensions["dim_hotel"], "hotel_key", how="left")
    if scratch and not (is_small(keyed_rooms) or is_small(bookings)):
        room_keys = keyed_rooms.select("room_id", "hotel_key", "room_type_code")
        keyed_rooms = scratch.save(room_keys, wide=True)
    bookings_with_room = with_room(
        bookings, keyed_rooms, "hotel_key", "room_type_code", how="left"
    )
    guest_keys = _get_current_guest_keys(dimensions["dim_guest"])
    return lookup(
        bookings_with_room, guest_keys, "guest_code", "booking_code", profile=bookings
    )


def booking_facts(
    stays: DataFrame, dimensions: Tables, calendar: DateRange
) -> DataFrame:
    """Add the remaining booking fact columns to the output of :func:`keyed_stays`.

    ``first_day`` and ``last_day`` give the date range that the calendar must cover for each fact.
    """
    room_types = dimensions["dim_room_type"].select("room_type_code", "room_type_key")
    statuses = dimensions["dim_booking_status"].select("status_code", "status_key")
    dates_sql = "date(booked_at), check_in_date, check_out_date"
    facts = (
        stays.join(broadcast_lookup(room_types), "room_type_code", "left")
        .join(broadcast_lookup(statuses), "status_code", "left")
        .withColumns(
            {
                "booked_date_key": date_key("booked_at"),
                "check_in_date_key": date_key("check_in_date"),
                "check_out_date_key": date_key("check_out_date"),
                "nights": nights().try_cast("smallint"),
                "avg_price_per_night": nightly_rate(),
                "first_day": expr(f"least({dates_sql})"),
                "last_day": expr(f"greatest({dates_sql})"),
            }
        )
    )
    rejection_conditions = {
        **_MISSING_DIMENSION_CONDITIONS,
        "room_type": "room_type_code IS NOT NULL AND room_type_key IS NULL",
        "status": "status_key IS NULL",
        "date_order": "check_out_date <= check_in_date",
        TOO_MANY_NIGHTS: "check_out_date > check_in_date AND nights IS NULL",
        OUTSIDE_CALENDAR: _outside_calendar_sql(calendar),
    }
    return facts.withColumn("reasons", matching_condition_names(rejection_conditions))


def with_method_keys(payments: DataFrame, dim_payment_method: DataFrame) -> DataFrame:
    methods = dim_payment_method.selectExpr(
        "method_code AS payment_method", "payment_method_key"
    )
    return payments.join(broadcast_lookup(methods), "payment_method", "left")


def payment_facts(
    payments: DataFrame,
    stays: DataFrame,
    calendar: DateRange,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Add the remaining payment fact columns to the output of :func:`with_method_keys`.

    Hotel and guest keys come from the matching booking in :func:`keyed_stays`. The booking's status
    and dates are ignored, so it need not be a valid fact. ``profile`` is passed to :func:`lookup`.
    """
    stays = stays.select(
        "booking_code",
        "hotel_key",
        "guest_key",
        matching_condition_names(_MISSING_DIMENSION_CONDITIONS).alias("inherited"),
    )
    rejection_conditions = {
        "booking": "inherited IS NULL",
        "method": "payment_method_key IS NULL",
        OUTSIDE_CALENDAR: _outside_calendar_sql(calendar),
    }
    payment_date = to_date("payment_date")
    should_prefilter = may_be_small_relative_to(payments, stays)
    return (
        lookup(
            payments,
            stays,
            "booking_code",
            "payment_code",
            profile=profile,
            prefilter=should_prefilter,
        )
        .withColumns(
            {"payment_date_key": date_key(payment_date), "net_amount": net_amount()}
        )
        .withColumns({"first_day": payment_date, "last_day": payment_date})
        .withColumn("own", matching_condition_names(rejection_conditions))
        .withColumn("reasons", expr("btrim(concat_ws(',', inherited, own), ',')"))
    )


def booking_guest_links(bookings: DataFrame, dim_guest: DataFrame) -> DataFrame:
    """Build bridge rows linking each booking to its guest's current version, marked as primary.

    Bookings with no matching guest are dropped.
    """
    booking_guests = bookings.select("booking_code", "guest_code")
    return build_booking_guest_links(
        lookup(
            booking_guests,
            _get_current_guest_keys(dim_guest),
            "guest_code",
            "booking_code",
            "inner",
        )
    )


def build_booking_guest_links(stays: DataFrame) -> DataFrame:
    """Build primary-guest bridge rows for bookings that already have a ``guest_key``."""
    matched_stays = stays.where("guest_key IS NOT NULL")
    return matched_stays.selectExpr("booking_code", "guest_key", "true AS is_primary")


def get_versions_since_bridge_load(dim_guest: DataFrame, bridge: Table) -> DataFrame:
    """Return the guest versions that may have been added since the last bridge load.

    Surrogate keys only increase, so the bridge's highest key serves as a high-water mark.
    """
    return dim_guest.where(col("guest_key") > highest_key(bridge, "guest_key"))


def _get_current_guest_keys(dim_guest: DataFrame) -> DataFrame:
    return current_versions(dim_guest).select("guest_code", "guest_key")


def _outside_calendar_sql(calendar: DateRange) -> str:
    return f"first_day < DATE '{calendar.first}' OR last_day > DATE '{calendar.last}'"
