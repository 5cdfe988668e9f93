"""Entry points that run each analysis directly on an extract with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from innledger.analytics import (
    estimates,
    guests,
    payments,
    reassignment,
    revenue,
    rooms,
)
from innledger.plans.replay import (
    FINAL_RUN_DATE,
    build_single_run_warehouse,
    create_temporary_warehouse,
)
from innledger.schema.warehouse import FACT_BOOKINGS, FACT_PAYMENTS
from innledger.sources.layers import read_tables


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of bookings for the same room that overlap by at least one night."""
    return rooms.double_bookings(*read_tables(spark, data_dir, "bookings"))


def oversold_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nights when a room is oversold, with the number of overlapping bookings."""
    return rooms.oversold_nights(*read_tables(spark, data_dir, "bookings"))


def front_desk_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hotel's daily arrivals, departures and in-house guests."""
    return rooms.daily_front_desk_activity(
        *read_tables(spark, data_dir, "bookings", "rooms")
    )


def over_capacity_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live bookings whose guest count exceeds the room's capacity."""
    tables = read_tables(spark, data_dir, "bookings", "rooms", "room_types")
    return rooms.over_capacity_bookings(*tables)


def availability_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vacant room counts and their lowest price per hotel, room type and night of 2024."""
    return rooms.availability_calendar(
        *read_tables(spark, data_dir, "rooms", "bookings")
    )


def room_vacancy_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each active room's vacancy intervals in 2024."""
    return rooms.room_vacancy_gaps(*read_tables(spark, data_dir, "rooms", "bookings"))


def hotel_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute occupancy, average daily rate and revenue per available room from room nights."""
    return rooms.hotel_monthly_kpis(*read_tables(spark, data_dir, "bookings", "rooms"))


def overbooking_reassignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign displaced bookings to vacant rooms of the same hotel and room type."""
    return reassignment.reassign_rooms(
        *read_tables(spark, data_dir, "bookings", "rooms")
    )


def top_hotels_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three hotels by live revenue per country and booking month."""
    tables = read_tables(spark, data_dir, "bookings", "rooms", "hotels", "cities")
    return revenue.top_hotels_per_month(*tables)


def cancellation_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cancellations, no-shows and lost revenue by booking lead time."""
    tables = read_tables(spark, data_dir, "bookings", "rooms", "hotels")
    return revenue.cancellation_by_lead_time(*tables)


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hotel's booking pace at 90, 60, 30, 7 and 0 days before each stay month."""
    return revenue.booking_pace(*read_tables(spark, data_dir, "bookings", "rooms"))


def revenue_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile booked, live and completed revenue per stay month."""
    return revenue.revenue_waterfall(*read_tables(spark, data_dir, "bookings"))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly revenue and distinct guests by hotel, city, country and overall."""
    return revenue.revenue_rollup(
        build_single_run_warehouse(spark, data_dir, FACT_BOOKINGS)
    )


def billed_vs_collected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare billed revenue with net payments per hotel and month, using both fact tables."""
    return revenue.billed_vs_collected(
        build_single_run_warehouse(spark, data_dir, FACT_BOOKINGS, FACT_PAYMENTS)
    )


def booking_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each booking's balance, and include payments with no matching booking."""
    return payments.booking_balances(
        *read_tables(spark, data_dir, "bookings", "payments")
    )


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum checked-out guests' unpaid balances per hotel and aging bucket as of 1 July 2025."""
    tables = read_tables(spark, data_dir, "bookings", "payments", "rooms")
    return payments.receivables_aging(*tables, FINAL_RUN_DATE)


def payment_method_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly net revenue, revenue share and year-over-year growth per payment method."""
    return payments.payment_method_growth(*read_tables(spark, data_dir, "payments"))


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges repeated under a new payment code within ten minutes."""
    return payments.duplicate_charges(*read_tables(spark, data_dir, "payments"))


def top_guests_per_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotel's top ten guests by spend on completed stays."""
    return guests.top_guests_per_hotel(
        *read_tables(spark, data_dir, "bookings", "rooms", "guests")
    )


def loyalty_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count guests and sum their loyalty points per home country and tier."""
    return guests.tier_membership(*read_tables(spark, data_dir, "guests"))


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loyalty tier transitions per month."""
    return guests.tier_transitions(
        *read_tables(spark, data_dir, "guests", "guest_updates")
    )


def revenue_by_tier_at_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by the guest's tier as of the booking time."""
    tables = read_tables(spark, data_dir, "bookings", "guests", "guest_updates")
    return guests.revenue_by_tier_at_booking(*tables)


def guest_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly guest retention per cohort (month of first completed stay)."""
    return guests.guest_cohort_retention(*read_tables(spark, data_dir, "bookings"))


def guest_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts by transitive matches on email, or on phone and date of birth."""
    return guests.guest_identity_clusters(*read_tables(spark, data_dir, "guests"))


def approx_unique_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store guest sketches per city and month, then merge them to estimate distinct guests."""
    tables = read_tables(spark, data_dir, "bookings", "rooms", "hotels")
    sketch_table = create_temporary_warehouse(spark).side_table(
        estimates.GUEST_SKETCHES
    )
    sketch_table.append(estimates.guest_sketches(*tables))
    return estimates.unique_guests(sketch_table.read())


def approx_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate nightly rate percentiles per hotel category, room type and year."""
    return estimates.rate_percentiles(
        *read_tables(spark, data_dir, "bookings", "rooms", "hotels")
    )


def approx_heavy_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts, such as agencies and operators, with over 0.2% of bookings."""
    return estimates.frequent_guests(*read_tables(spark, data_dir, "bookings"))
