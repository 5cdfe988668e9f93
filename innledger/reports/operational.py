"""Reports that read the operational tables. Hotels with the same name are grouped together."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    zeroifnull,
)

from innledger.functions.dates import month_start
from innledger.functions.money import percent, ratio, total
from innledger.functions.stays import (
    CANCELLED,
    COMPLETED,
    has_status,
    is_live,
    nights,
    overlaps,
)
from innledger.functions.text import full_name
from innledger.operators.star import with_hotel, with_room
from innledger.sources.sizing import broadcast_lookup

# Default date range for the availability report.
DEFAULT_ARRIVAL = date(2024, 6, 1)
DEFAULT_DEPARTURE = date(2024, 6, 7)


def monthly_hotel_revenue(
    bookings: DataFrame, rooms: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Aggregate live booking counts, revenue and nights by hotel name and booking month."""
    rooms_with_hotel = with_hotel(rooms, hotels, "hotel_name")
    return (
        with_room(bookings.where(is_live()), rooms_with_hotel, "hotel_name")
        .groupBy("hotel_name", month_start("booked_at").alias("booking_month"))
        .agg(
            count("*").alias("total_bookings"),
            total("total_price").alias("gross_revenue"),
            ratio(F.sum("total_price"), count("*"), places=6).alias(
                "avg_booking_value"
            ),
            F.sum(nights()).alias("total_nights_sold"),
        )
        .orderBy("booking_month", desc("gross_revenue"))
    )


def top_guests(
    guests: DataFrame, bookings: DataFrame, countries: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` guests by spend on completed stays. Guests with none rank last."""
    guest_totals = (
        bookings.where(has_status(COMPLETED))
        .groupBy("guest_code")
        .agg(
            count("*").alias("stays"),
            total("total_price").alias("lifetime_spend"),
            F.max("check_in_date").alias("last_stay"),
        )
    )
    return (
        guests.join(guest_totals, "guest_code", "left")
        .join(broadcast_lookup(countries), "country_code", "left")
        .orderBy(desc_nulls_last("lifetime_spend"), "guest_code")
        .limit(k)
        .select(
            "guest_code",
            full_name().alias("guest_name"),
            "email",
            "country_name",
            "loyalty_points",
            zeroifnull("stays").alias("total_bookings"),
            "lifetime_spend",
            ratio("lifetime_spend", "stays", places=6).alias("avg_booking_value"),
            "last_stay",
        )
    )


def available_rooms(
    rooms: DataFrame,
    hotels: DataFrame,
    room_types: DataFrame,
    bookings: DataFrame,
    arrival: date = DEFAULT_ARRIVAL,
    departure: date = DEFAULT_DEPARTURE,
) -> DataFrame:
    """Return active rooms with no live booking between ``arrival`` and ``departure``."""
    booked_room_ids = (
        bookings.where(is_live() & overlaps(arrival, departure))
        .select("room_id")
        .distinct()
    )
    return (
        with_hotel(rooms.where("is_active"), hotels, "hotel_name")
        .join(booked_room_ids, "room_id", "left_anti")
        .join(broadcast_lookup(room_types), "room_type_code")
        .withColumnRenamed("type_name", "room_type")
        .select("hotel_name", "room_number", "room_type", "price_per_night", "floor")
        .orderBy("hotel_name", "price_per_night")
    )


def cancellation_rates(
    bookings: DataFrame, rooms: DataFrame, hotels: DataFrame, room_types: DataFrame
) -> DataFrame:
    """Compute cancellation rates by hotel name and room type. No-shows are not cancellations."""
    counts_by_room = bookings.groupBy("room_id").agg(
        count("*").alias("booked"), count_if(has_status(CANCELLED)).alias("called_off")
    )
    return (
        counts_by_room.join(with_hotel(rooms, hotels, "hotel_name"), "room_id")
        .join(broadcast_lookup(room_types), "room_type_code")
        .groupBy("hotel_name", col("type_name").alias("room_type"))
        .agg(
            F.sum("booked").alias("total_bookings"),
            F.sum("called_off").alias("cancelled"),
        )
        .withColumn(
            "cancellation_rate_pct",
            percent("cancelled", "total_bookings", 1, precision=4),
        )
        .orderBy(desc_nulls_last("cancellation_rate_pct"))
    )


def payment_refunds(payments: DataFrame) -> DataFrame:
    """Aggregate payments and refunds by method. A sum over no rows gives a null total and rate."""
    is_refund = col("is_refund")
    refund_rate = percent("total_refunded", "total_collected", 2, precision=22)
    return (
        payments.groupBy("payment_method")
        .agg(
            count_if(~is_refund).alias("total_payments"),
            total("amount", where=~is_refund).alias("total_collected"),
            count_if(is_refund).alias("total_refunds"),
            total("amount", where=is_refund).alias("total_refunded"),
        )
        .withColumn("refund_rate_pct", refund_rate)
        .orderBy(desc_nulls_first("total_collected"))
    )
