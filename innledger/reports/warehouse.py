"""Reports that read the warehouse fact and dimension tables.

Facts are pre-aggregated by key before joining to the hotel and guest dimensions, which grow with
the data. This reduces the join input and prevents skew from a hot hotel or guest key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from innledger.functions.loyalty import tier_level
from innledger.functions.money import percent, ratio, total
from innledger.functions.stays import COMPLETED, has_status, is_stayed
from innledger.operators.star import filter_booking_facts_by_status, join_date_dimension
from innledger.sources.sizing import broadcast_lookup
from innledger.sources.tables import Tables

# Number of days per month assumed by the occupancy report.
NOMINAL_MONTH_DAYS = 30


def quarterly_revenue(warehouse: Tables) -> DataFrame:
    """Aggregate completed stays by check-in quarter, hotel country and hotel category."""
    completed_stays = filter_booking_facts_by_status(
        warehouse, has_status(COMPLETED) & col("is_terminal")
    )
    stays_with_dates = join_date_dimension(
        completed_stays, warehouse, "check_in_date_key"
    )
    return (
        _sum_booking_measures(stays_with_dates, "hotel_key", "year", "quarter")
        .join(warehouse["dim_hotel"], "hotel_key")
        .join(broadcast_lookup(warehouse["dim_location"]), "location_key")
        .groupBy("year", "quarter", "country_name", "category_name")
        .agg(
            F.sum("bookings").alias("bookings"),
            total("revenue").alias("total_revenue"),
            F.sum("nights").alias("total_nights"),
            _mean_nightly_rate(),
        )
        .orderBy("year", "quarter", desc("total_revenue"))
    )


def loyalty_tier_analysis(warehouse: Tables) -> DataFrame:
    """Aggregate bookings of all statuses by the guest's loyalty tier at load time.

    A guest whose tier changed between loads is counted in both tiers.
    """
    return (
        _sum_booking_measures(warehouse["fact_bookings"], "guest_key")
        .join(warehouse["dim_guest"], "guest_key")
        .groupBy("loyalty_tier")
        .agg(
            count_distinct("guest_code").alias("unique_guests"),
            F.sum("bookings").alias("total_bookings"),
            total("revenue").alias("total_revenue"),
        )
        .select(
            "loyalty_tier",
            "unique_guests",
            "total_bookings",
            ratio("total_bookings", "unique_guests", 2).alias("avg_bookings_per_guest"),
            "total_revenue",
            ratio("total_revenue", "total_bookings", 2, precision=12).alias(
                "avg_booking_value"
            ),
        )
        .orderBy(tier_level().desc())
    )


def monthly_payment_trends(warehouse: Tables) -> DataFrame:
    """Aggregate transactions, net revenue and refunds by payment month and method."""
    daily_totals = (
        warehouse["fact_payments"]
        .groupBy("payment_date_key", "payment_method_key")
        .agg(
            count("*").alias("transactions"),
            total("net_amount").alias("net"),
            total("amount", where=col("is_refund")).alias("refunds"),
        )
    )
    return (
        join_date_dimension(daily_totals, warehouse, "payment_date_key")
        .join(warehouse["dim_payment_method"], "payment_method_key")
        .groupBy("year", "month_name", "month_num", "method_name")
        .agg(
            F.sum("transactions").alias("transaction_count"),
            total("net").alias("net_revenue"),
            total("refunds").alias("refunded"),
        )
        .orderBy("year", "month_num", desc("net_revenue"))
    )


def hotel_occupancy(warehouse: Tables, rooms: DataFrame) -> DataFrame:
    """Compute occupancy by hotel and check-in month from nights stayed and currently active rooms.

    This is an approximation: all nights count toward the check-in month and every month has 30
    days, so the rate can exceed 100%. See ``hotel_monthly_kpis`` for exact night-level occupancy.
    """
    stays = join_date_dimension(
        filter_booking_facts_by_status(warehouse, is_stayed()),
        warehouse,
        "check_in_date_key",
    )
    capacity = (
        rooms.where("is_active")
        .groupBy("hotel_code")
        .agg(count("*").alias("room_count"))
    )
    room_nights = col("room_count") * NOMINAL_MONTH_DAYS
    return (
        _sum_booking_measures(stays, "hotel_key", "year", "month_num", "month_name")
        .join(warehouse["dim_hotel"].join(capacity, "hotel_code"), "hotel_key")
        .orderBy("hotel_name", "year", "month_num")
        .select(
            "hotel_name",
            "year",
            "month_name",
            col("nights").alias("nights_booked"),
            "room_count",
            percent("nights", room_nights, 1).alias("occupancy_rate_pct"),
        )
    )


def room_type_revenue_mix(warehouse: Tables) -> DataFrame:
    """Aggregate bookings of all statuses by room type, with each type's share of total revenue."""
    grand_total_revenue = F.sum("total_revenue").over(Window.partitionBy())
    return (
        _sum_booking_measures(warehouse["fact_bookings"], "room_type_key")
        .join(warehouse["dim_room_type"], "room_type_key")
        .groupBy("type_name")
        .agg(
            F.sum("bookings").alias("bookings"),
            F.sum("nights").alias("total_nights"),
            total("revenue").alias("total_revenue"),
            _mean_nightly_rate(),
        )
        .withColumn(
            "revenue_share_pct", percent("total_revenue", grand_total_revenue, 1)
        )
        .orderBy(desc("total_revenue"))
    )


def _sum_booking_measures(facts: DataFrame, *group_keys: str) -> DataFrame:
    """Sum the additive booking measures by ``group_keys``. The optimizer prunes unused ones."""
    return facts.groupBy(*group_keys).agg(
        count("*").alias("bookings"),
        total("total_price").alias("revenue"),
        F.sum("nights").alias("nights"),
        total("avg_price_per_night").alias("nightly_rates"),
    )


def _mean_nightly_rate() -> Column:
    """Return the mean of the bookings' rounded nightly rates, not weighted by nights."""
    mean = ratio(F.sum("nightly_rates"), F.sum("bookings"), places=2, precision=12)
    return mean.alias("avg_nightly_rate")
