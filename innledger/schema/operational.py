"""Schemas for the booking system's ten normalized tables and the two feeds that update them."""

from innledger.schema.spec import (
    MONEY,
    RUN_TIME,
    Field,
    ForeignKey,
    TableSpec,
    greater_than,
    at_least,
    between,
    date_order,
    one_of,
    text,
)

# The payment methods that the booking system accepts.
PAYMENT_METHODS = (
    "credit_card",
    "debit_card",
    "cash",
    "bank_transfer",
    "online_wallet",
)

_RECORD_LINEAGE = (Field("record_id", "bigint", required=False),)
_UPDATE_LINEAGE = (
    Field("changed_at", "timestamp_ntz", required=False),
    Field("update_id", "bigint", required=False),
)

COUNTRIES = TableSpec(
    "countries",
    (text("country_code", 2), text("country_name", 100)),
    alternate_key=("country_name",),
    lineage=_RECORD_LINEAGE,
)

CITIES = TableSpec(
    "cities",
    (text("city_code", 10), text("city_name", 100), text("country_code", 2)),
    alternate_key=("city_name", "country_code"),
    foreign_keys=(ForeignKey("country_code", COUNTRIES),),
    lineage=_RECORD_LINEAGE,
)

HOTEL_CATEGORIES = TableSpec(
    "hotel_categories",
    (
        text("category_code", 10),
        text("category_name", 50),
        Field("stars", "smallint", required=False),
    ),
    alternate_key=("category_name",),
    checks=(between("stars", 1, 5),),
    lineage=_RECORD_LINEAGE,
)

HOTELS = TableSpec(
    "hotels",
    (
        text("hotel_code", 10),
        text("hotel_name", 150),
        text("city_code", 10),
        text("category_code", 10),
        text("address", 255, required=False),
        text("phone", 30, required=False),
        text("email", 100, required=False),
        Field("check_in_time", "time", default="14:00:00"),
        Field("check_out_time", "time", default="12:00:00"),
    ),
    foreign_keys=(
        ForeignKey("city_code", CITIES),
        ForeignKey("category_code", HOTEL_CATEGORIES),
    ),
    lineage=_RECORD_LINEAGE,
)

ROOM_TYPES = TableSpec(
    "room_types",
    (
        text("room_type_code", 10),
        text("type_name", 50),
        Field("max_guests", "smallint"),
        text("description", required=False),
    ),
    alternate_key=("type_name",),
    checks=(greater_than("max_guests", 0),),
    lineage=_RECORD_LINEAGE,
)

ROOMS = TableSpec(
    "rooms",
    (
        Field("room_id", "bigint"),
        text("hotel_code", 10),
        text("room_number", 10),
        text("room_type_code", 10),
        Field("floor", "smallint", required=False),
        Field("price_per_night", "decimal(10,2)"),
        Field("is_active", "boolean", default="true"),
    ),
    alternate_key=("hotel_code", "room_number"),
    checks=(greater_than("price_per_night", 0),),
    foreign_keys=(
        ForeignKey("hotel_code", HOTELS),
        ForeignKey("room_type_code", ROOM_TYPES),
    ),
    lineage=_RECORD_LINEAGE,
)

BOOKING_STATUSES = TableSpec(
    "booking_statuses",
    (
        text("status_code", 20),
        text("status_name", 50),
        Field("is_terminal", "boolean", default="false"),
    ),
    alternate_key=("status_name",),
    lineage=_RECORD_LINEAGE,
)

GUESTS = TableSpec(
    "guests",
    (
        text("guest_code", 20),
        text("first_name", 80),
        text("last_name", 80),
        text("email", 100),
        text("phone", 30, required=False),
        Field("date_of_birth", "date", required=False),
        text("country_code", 2, required=False),
        Field("loyalty_points", "int", default="0"),
        Field("registered_at", "timestamp_ntz", default=RUN_TIME),
    ),
    alternate_key=("email",),
    checks=(at_least("loyalty_points", 0),),
    foreign_keys=(ForeignKey("country_code", COUNTRIES),),
    lineage=_RECORD_LINEAGE + _UPDATE_LINEAGE,
)

BOOKINGS = TableSpec(
    "bookings",
    (
        text("booking_code", 20),
        text("guest_code", 20),
        Field("room_id", "bigint"),
        Field("check_in_date", "date"),
        Field("check_out_date", "date"),
        Field("guests_count", "smallint", default="1"),
        Field("total_price", MONEY),
        text("status_code", 20),
        Field("booked_at", "timestamp_ntz", default=RUN_TIME),
        text("notes", required=False),
    ),
    checks=(
        greater_than("guests_count", 0),
        at_least("total_price", 0),
        date_order("check_in_date", "check_out_date"),
    ),
    foreign_keys=(
        ForeignKey("guest_code", GUESTS),
        ForeignKey("room_id", ROOMS),
        ForeignKey("status_code", BOOKING_STATUSES),
    ),
    lineage=_RECORD_LINEAGE,
    sorted_by=("check_in_date",),
)

PAYMENTS = TableSpec(
    "payments",
    (
        text("payment_code", 30),
        text("booking_code", 20),
        Field("amount", MONEY),
        text("payment_method", 30),
        Field("payment_date", "timestamp_ntz", default=RUN_TIME),
        Field("is_refund", "boolean", default="false"),
        text("notes", required=False),
    ),
    checks=(greater_than("amount", 0), one_of("payment_method", PAYMENT_METHODS)),
    foreign_keys=(ForeignKey("booking_code", BOOKINGS),),
    lineage=_RECORD_LINEAGE,
)

OPERATIONAL_TABLES = (
    COUNTRIES,
    CITIES,
    HOTEL_CATEGORIES,
    HOTELS,
    ROOM_TYPES,
    ROOMS,
    BOOKING_STATUSES,
    GUESTS,
    BOOKINGS,
    PAYMENTS,
)
"""Operational tables in dependency order, with parents before children."""

GUEST_UPDATES = TableSpec(
    "guest_updates",
    (
        Field("update_id", "bigint"),
        *GUESTS.fields,
        Field("changed_at", "timestamp_ntz"),
        Field("received_at", "timestamp_ntz"),
    ),
)
"""CDC feed of full guest rows after each change. Delivery is at-least-once and may be late."""

CSV_RECORDS = TableSpec(
    "csv_records",
    (
        Field("record_id", "bigint"),
        text("file_name"),
        text("target_table"),
        Field("line_no", "bigint"),
        text("raw_text"),
        Field("received_at", "timestamp_ntz"),
    ),
)
"""Raw records from incoming CSV files. ``record_id`` defines the load order."""

FEEDS = (GUEST_UPDATES, CSV_RECORDS)
