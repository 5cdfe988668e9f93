"""Entry points that run the ten reports directly on an extract.

Each warehouse report first loads the tables it needs into a temporary warehouse. To report on an
existing warehouse, pass its layer to the functions in :mod:`innledger.reports.warehouse`.
"""

from pyspark.sql import DataFrame, SparkSession

from innledger.plans.replay import build_single_run_warehouse, replay_warehouse_loads
from innledger.reports import operational, warehouse
from innledger.schema.warehouse import FACT_BOOKINGS, FACT_PAYMENTS
from innledger.sources.layers import read_tables


def monthly_hotel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate booking counts, revenue and nights sold by hotel name and booking month."""
    tables = read_tables(spark, data_dir, "bookings", "rooms", "hotels")
    return operational.monthly_hotel_revenue(*tables)


def top_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten guests by spend on completed stays."""
    return operational.top_guests(
        *read_tables(spark, data_dir, "guests", "bookings", "countries")
    )


def available_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active rooms that are available from 1 to 7 June 2024."""
    tables = read_tables(spark, data_dir, "rooms", "hotels", "room_types", "bookings")
    return operational.available_rooms(*tables)


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cancellation rates by hotel name and room type."""
    tables = read_tables(spark, data_dir, "bookings", "rooms", "hotels", "room_types")
    return operational.cancellation_rates(*tables)


def payment_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate collected and refunded amounts by payment method."""
    return operational.payment_refunds(*read_tables(spark, data_dir, "payments"))


def quarterly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue from completed stays by check-in quarter, country and hotel category."""
    return warehouse.quarterly_revenue(
        build_single_run_warehouse(spark, data_dir, FACT_BOOKINGS)
    )


def loyalty_tier_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate guests, bookings and spend by loyalty tier after the initial and final runs."""
    return warehouse.loyalty_tier_analysis(
        replay_warehouse_loads(spark, data_dir, FACT_BOOKINGS)
    )


def monthly_payment_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions, net revenue and refunds by payment month and method."""
    return warehouse.monthly_payment_trends(
        build_single_run_warehouse(spark, data_dir, FACT_PAYMENTS)
    )


def hotel_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly occupancy per hotel from booking facts and currently active rooms."""
    (rooms,) = read_tables(spark, data_dir, "rooms")
    return warehouse.hotel_occupancy(
        build_single_run_warehouse(spark, data_dir, FACT_BOOKINGS), rooms
    )


def room_type_revenue_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bookings, nights, revenue and share of total revenue by room type."""
    return warehouse.room_type_revenue_mix(
        build_single_run_warehouse(spark, data_dir, FACT_BOOKINGS)
    )
