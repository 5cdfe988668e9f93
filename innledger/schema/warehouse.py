"""Schemas for the dimensional model: seven dimensions, a bridge table and two fact tables."""

from dataclasses import replace

from innledger.schema.operational import (
    BOOKINGS,
    BOOKING_STATUSES,
    CITIES,
    COUNTRIES,
    GUESTS,
    HOTELS,
    HOTEL_CATEGORIES,
    PAYMENTS,
    ROOM_TYPES,
)
from innledger.schema.spec import MONEY, Field, ForeignKey, TableSpec, text

_RUN_LINEAGE = (Field("loaded_on", "date"),)


def _copy_fields(source: TableSpec, *names: str) -> tuple[Field, ...]:
    """Copy the named fields (all by default) from an operational table, dropping length limits.

    Length limits are enforced when loading that table, so the warehouse does not recheck them.
    """
    return tuple(
        replace(source.field(name), max_length=None) for name in names or source.columns
    )


def _make_fields(data_type: str, *names: str) -> tuple[Field, ...]:
    return tuple(Field(name, data_type) for name in names)


DIM_DATE = TableSpec(
    "dim_date",
    (
        Field("date_key", "int"),
        Field("full_date", "date"),
        Field("day_of_week", "smallint"),
        text("day_name"),
        *_make_fields(
            "smallint", "day_of_month", "day_of_year", "week_of_year", "month_num"
        ),
        text("month_name"),
        *_make_fields("smallint", "quarter", "year"),
        Field("is_weekend", "boolean"),
        Field("is_holiday", "boolean", default="false"),
    ),
    alternate_key=("full_date",),
)

DIM_LOCATION = TableSpec(
    "dim_location",
    (
        Field("location_key", "bigint"),
        *_copy_fields(CITIES),
        *_copy_fields(COUNTRIES, "country_name"),
    ),
    alternate_key=("city_code",),
    lineage=_RUN_LINEAGE,
)

DIM_HOTEL = TableSpec(
    "dim_hotel",
    (
        Field("hotel_key", "bigint"),
        *_copy_fields(HOTELS, "hotel_code", "hotel_name"),
        *_copy_fields(HOTEL_CATEGORIES),
        Field("location_key", "bigint"),
    ),
    alternate_key=("hotel_code",),
    foreign_keys=(ForeignKey("location_key", DIM_LOCATION),),
    lineage=_RUN_LINEAGE,
)

DIM_ROOM_TYPE = TableSpec(
    "dim_room_type",
    (
        Field("room_type_key", "bigint"),
        *_copy_fields(ROOM_TYPES, "room_type_code", "type_name", "max_guests"),
    ),
    alternate_key=("room_type_code",),
    lineage=_RUN_LINEAGE,
)

DIM_GUEST = TableSpec(
    "dim_guest",
    (
        Field("guest_key", "bigint"),
        *_copy_fields(
            GUESTS, "guest_code", "first_name", "last_name", "email", "country_code"
        ),
        text("country_name", required=False),
        text("loyalty_tier"),
        Field("loyalty_points", "int"),
        Field("eff_start_date", "date"),
        Field("eff_end_date", "date", required=False),
        Field("is_current", "boolean", default="true"),
    ),
)
"""SCD Type 2 dimension with one row per guest version. Both effective dates are inclusive."""

DIM_PAYMENT_METHOD = TableSpec(
    "dim_payment_method",
    (Field("payment_method_key", "bigint"), text("method_code"), text("method_name")),
    alternate_key=("method_code",),
    lineage=_RUN_LINEAGE,
)

DIM_BOOKING_STATUS = TableSpec(
    "dim_booking_status",
    (Field("status_key", "bigint"), *_copy_fields(BOOKING_STATUSES)),
    alternate_key=("status_code",),
    lineage=_RUN_LINEAGE,
)

BRIDGE_BOOKING_GUESTS = TableSpec(
    "bridge_booking_guests",
    (
        *_copy_fields(BOOKINGS, "booking_code"),
        Field("guest_key", "bigint"),
        Field("is_primary", "boolean", default="false"),
    ),
    key_width=2,
    foreign_keys=(ForeignKey("guest_key", DIM_GUEST),),
)

FACT_BOOKINGS = TableSpec(
    "fact_bookings",
    (
        Field("booking_fact_id", "bigint"),
        *_copy_fields(BOOKINGS, "booking_code"),
        *_make_fields("bigint", "hotel_key", "room_type_key", "guest_key"),
        *_make_fields(
            "int", "booked_date_key", "check_in_date_key", "check_out_date_key"
        ),
        Field("status_key", "bigint"),
        *_make_fields("smallint", "nights", "guests_count"),
        *_make_fields(MONEY, "total_price", "avg_price_per_night"),
    ),
    alternate_key=("booking_code",),
    foreign_keys=(
        ForeignKey("hotel_key", DIM_HOTEL),
        ForeignKey("room_type_key", DIM_ROOM_TYPE),
        ForeignKey("guest_key", DIM_GUEST),
        ForeignKey("booked_date_key", DIM_DATE),
        ForeignKey("check_in_date_key", DIM_DATE),
        ForeignKey("check_out_date_key", DIM_DATE),
        ForeignKey("status_key", DIM_BOOKING_STATUS),
    ),
    lineage=_RUN_LINEAGE,
    sorted_by=("check_in_date_key",),
    filed_by="check_in_date_key div 10000",
)

FACT_PAYMENTS = TableSpec(
    "fact_payments",
    (
        Field("payment_fact_id", "bigint"),
        *_copy_fields(PAYMENTS, "payment_code", "booking_code"),
        *_make_fields("bigint", "hotel_key", "guest_key"),
        Field("payment_date_key", "int"),
        Field("payment_method_key", "bigint"),
        *_copy_fields(PAYMENTS, "amount", "is_refund"),
        Field("net_amount", MONEY),
    ),
    alternate_key=("payment_code",),
    foreign_keys=(
        ForeignKey("hotel_key", DIM_HOTEL),
        ForeignKey("guest_key", DIM_GUEST),
        ForeignKey("payment_date_key", DIM_DATE),
        ForeignKey("payment_method_key", DIM_PAYMENT_METHOD),
    ),
    lineage=_RUN_LINEAGE,
    sorted_by=("payment_date_key",),
    filed_by="payment_date_key div 10000",
)

WAREHOUSE_TABLES = (
    DIM_DATE,
    DIM_LOCATION,
    DIM_HOTEL,
    DIM_ROOM_TYPE,
    DIM_GUEST,
    DIM_PAYMENT_METHOD,
    DIM_BOOKING_STATUS,
    BRIDGE_BOOKING_GUESTS,
    FACT_BOOKINGS,
    FACT_PAYMENTS,
)
"""Warehouse tables in dependency order, with parents before children."""
