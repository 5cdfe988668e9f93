"""Boundary tests with hand-calculated results for rows on either side of each boundary."""

from datetime import date
from decimal import Decimal

import pytest

from innledger.analytics import queries
from innledger.models.queries import demand_forecast
from innledger.quality.queries import overdue_statuses
from tests.inn import booking, inn, payment, room
from tests.support import get_query_plan, collect_sorted_rows

FEBRUARY = date(2024, 2, 1)
MARCH = date(2024, 3, 1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: collect_sorted_rows(
        query(spark, inn(spark, tmp_path, **tables).path)
    )


def test_pace_counts_bookings_made_before_snapshot_date(run):
    booking_times = (
        "2024-02-22 23:59:59",
        "2024-02-23 00:00:00",
        "2024-03-01 00:00:00",
    )
    bookings = [
        booking(f"B{n}", booked_at=timestamp)
        for n, timestamp in enumerate(booking_times)
    ]
    pace = run(
        queries.booking_pace, bookings=[*bookings, booking("off", status="CANCELLED")]
    )
    assert pace[:3] == [
        ("H1", MARCH, 0, 2, 400, 3, Decimal("66.7")),
        ("H1", MARCH, 7, 1, 200, 3, Decimal("33.3")),
        ("H1", MARCH, 30, 0, 0, 3, 0),
    ]


def test_kpis_split_nights_by_month_and_deduplicate_occupancy(run):
    cross_month = booking("B1", stay=("2024-02-28", "2024-03-02"), price="300.00")
    leap_night = booking("B2", stay=("2024-02-29", "2024-03-01"), price="40.00")
    rooms = [room(1), room(2, active=False)]
    assert run(
        queries.hotel_monthly_kpis, bookings=[cross_month, leap_night], rooms=rooms
    ) == [
        ("H1", FEBRUARY, 3, 2, 29, 240, 200 / 29, 80, 240 / 29),
        ("H1", MARCH, 1, 1, 31, 100, 100 / 31, 100, 100 / 31),
    ]


def test_yoy_growth_requires_positive_prior_year_month(run):
    payments = [
        payment("P1", amount="50.00", at="2020-03-01 00:00:00"),
        payment("P2", amount="80.00", at="2022-03-31 23:59:59", refund=True),
        payment("P3", amount="80.00", at="2023-03-01 00:00:00"),
        payment("P4", amount="90.00", at="2024-03-01 00:00:00"),
        payment("P5", amount="30.00", at="2024-03-31 23:59:59", method="debit_card"),
    ]
    assert [
        row[2:] for row in run(queries.payment_method_growth, payments=payments)
    ] == [
        (50, 100, None, None),
        (-80, 100, None, None),
        (80, 100, -80, None),
        (90, 75, 80, Decimal("12.5")),
        (30, 25, None, None),
    ]


def test_same_day_check_out_and_check_in_do_not_overlap(run):
    day_ranges = [(1, 3), (3, 6), (4, 8), (5, 5)]
    bookings = [
        booking(f"B{a}", stay=(f"2024-03-0{a}", f"2024-03-0{b}")) for a, b in day_ranges
    ]
    assert run(queries.oversold_nights, bookings=bookings) == [
        (1, date(2024, 3, 4), 2, 2)
    ]
    assert [
        (row[1].day, *row[2:])
        for row in run(queries.front_desk_days, bookings=bookings)
    ] == [
        (1, 1, 0, 1, 1),
        (3, 1, 1, 1, 1),
        (4, 1, 0, 2, 2),
        (6, 0, 1, 1, 1),
        (8, 0, 1, 0, 0),
    ]


def test_aging_starts_day_after_check_out_and_ignores_payments_past_cutoff(run):
    check_outs = [
        "2025-07-01",
        "2025-06-30",
        "2025-06-01",
        "2025-05-31",
        "2025-04-02",
        "2025-04-01",
    ]
    bookings = [
        booking(f"B{n}", stay=("2025-03-01", day)) for n, day in enumerate(check_outs)
    ]
    payments = [
        payment("P1", "B1", "150.00", at="2025-06-30 23:59:59"),
        payment("P2", "B3", at="2025-07-01 00:00:00"),
    ]
    assert run(queries.receivables_aging, bookings=bookings, payments=payments) == [
        ("H1", "1-30", 2, 250),
        ("H1", "31-60", 1, 200),
        ("H1", "61-90", 1, 200),
        ("H1", "91+", 1, 200),
    ]


def test_status_is_overdue_from_day_after_check_out(run):
    cases = [
        ("CONFIRMED", "07-01"),
        ("CONFIRMED", "06-30"),
        ("COMPLETED", "06-01"),
        ("X", "06-02"),
    ]
    bookings = [
        booking(day, stay=("2025-05-01", f"2025-{day}"), status=code)
        for code, day in cases
    ]
    assert run(overdue_statuses, bookings=bookings) == [
        ("H1", "CONFIRMED", 1, 200, date(2025, 6, 30)),
        ("H1", "X", 1, 200, date(2025, 6, 2)),
    ]


def test_date_filters_are_pushed_down_to_scan(spark, sample_dir):
    aging_plan = get_query_plan(
        queries.receivables_aging(spark, sample_dir), "formatted"
    )
    assert "LessThan(check_out_date,2025-07-01)" in aging_plan
    forecast_plan = get_query_plan(demand_forecast(spark, sample_dir), "formatted")
    assert "GreaterThanOrEqual(check_in_date,2023-01-01)" in forecast_plan
    assert "LessThan(check_in_date,2025-07-01)" in forecast_plan
