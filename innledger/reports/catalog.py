"""Registry of the ten reports by name. Each takes the operational tables and the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from innledger.reports import operational, warehouse

Report = Callable[..., DataFrame]


def _wrap_operational_report(report: Report, *table_names: str) -> Report:
    return lambda source, _, **options: report(
        *(source[name] for name in table_names), **options
    )


def _wrap_warehouse_report(report: Report, *table_names: str) -> Report:
    return lambda source, warehouse_tables: report(
        warehouse_tables, *(source[name] for name in table_names)
    )


OPERATIONAL_REPORTS: dict[str, Report] = {
    "monthly_hotel_revenue": _wrap_operational_report(
        operational.monthly_hotel_revenue, "bookings", "rooms", "hotels"
    ),
    "top_guests": _wrap_operational_report(
        operational.top_guests, "guests", "bookings", "countries"
    ),
    "available_rooms": _wrap_operational_report(
        operational.available_rooms, "rooms", "hotels", "room_types", "bookings"
    ),
    "cancellation_rates": _wrap_operational_report(
        operational.cancellation_rates, "bookings", "rooms", "hotels", "room_types"
    ),
    "payment_refunds": _wrap_operational_report(
        operational.payment_refunds, "payments"
    ),
}

WAREHOUSE_REPORTS: dict[str, Report] = {
    "quarterly_revenue": _wrap_warehouse_report(warehouse.quarterly_revenue),
    "loyalty_tier_analysis": _wrap_warehouse_report(warehouse.loyalty_tier_analysis),
    "monthly_payment_trends": _wrap_warehouse_report(warehouse.monthly_payment_trends),
    "hotel_occupancy": _wrap_warehouse_report(warehouse.hotel_occupancy, "rooms"),
    "room_type_revenue_mix": _wrap_warehouse_report(warehouse.room_type_revenue_mix),
}

REPORTS = OPERATIONAL_REPORTS | WAREHOUSE_REPORTS
