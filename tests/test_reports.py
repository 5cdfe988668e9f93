from datetime import date
from decimal import Decimal

import pytest

from innledger.functions.dates import MONTH_NAMES, DateRange
from innledger.operators.star import filter_facts_to_period
from innledger.plans.replay import build_single_run_warehouse
from innledger.reports import operational, queries
from innledger.reports.catalog import REPORTS
from innledger.schema.warehouse import FACT_BOOKINGS, FACT_PAYMENTS
from innledger.sources.layers import Extract
from tests.inn import booking, guest, hotel, inn, payment, room
from tests.support import assert_matches_sql, get_query_plan, collect_sorted_rows

REPORT_SORT_KEYS = {
    "monthly_hotel_revenue": lambda row: (row.booking_month, -row.gross_revenue),
    "top_guests": lambda row: (-row.lifetime_spend, row.guest_code),
    "available_rooms": lambda row: (row.hotel_name, row.price_per_night),
    "cancellation_rates": lambda row: -row.cancellation_rate_pct,
    "payment_refunds": lambda row: -row.total_collected,
    "quarterly_revenue": lambda row: (row.year, row.quarter, -row.total_revenue),
    "loyalty_tier_analysis": lambda row: "PGSB".index(row.loyalty_tier[0]),
    "monthly_payment_trends": lambda row: (row.year, row.month_num, -row.net_revenue),
    "hotel_occupancy": lambda row: (
        *row[:2],
        MONTH_NAMES.index(row.month_name.strip()),
    ),
    "room_type_revenue_mix": lambda row: -row.total_revenue,
}


@pytest.fixture(scope="module")
def sample_layers(spark, sample_dir):
    return Extract(spark, sample_dir), build_single_run_warehouse(
        spark, sample_dir, FACT_BOOKINGS, FACT_PAYMENTS
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_match_reference_sql(spark, data_dir, sql, name):
    assert_matches_sql(getattr(queries, name)(spark, data_dir), sql[name], data_dir)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_are_ordered(sample_layers, name):
    sort_keys = [
        REPORT_SORT_KEYS[name](row) for row in REPORTS[name](*sample_layers).collect()
    ]
    assert len(sort_keys) > 1
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("name", ["quarterly_revenue", "monthly_payment_trends"])
def test_year_filter_is_pushed_down_to_fact_scan(sample_layers, name):
    source, warehouse = sample_layers
    filtered_df = REPORTS[name](
        source, filter_facts_to_period(warehouse, DateRange.years(2024, 2024))
    )
    assert "_date_key,20241231)" in get_query_plan(filtered_df, "formatted")
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        REPORTS[name](source, warehouse).where("year = 2024")
    )


def test_available_rooms_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_query_plan(queries.available_rooms(spark, sample_dir), "formatted")
    assert "LessThan(check_in_date,2024-06-07)" in plan
    assert "total_price" not in plan


def test_available_rooms_ignores_adjacent_and_cancelled_bookings(spark, tmp_path):
    bookings = [
        booking("before", room_id=1, stay=("2024-08-01", "2024-08-10")),
        booking("after", room_id=1, stay=("2024-08-12", "2024-08-20")),
        booking(
            "off", room_id=2, stay=("2024-08-10", "2024-08-12"), status="CANCELLED"
        ),
        booking("during", room_id=3, stay=("2024-08-11", "2024-08-12")),
    ]
    rooms = [room(1), room(2), room(3), room(4, active=False)]
    source = inn(spark, tmp_path, bookings=bookings, rooms=rooms)
    tables = (source[name] for name in ("rooms", "hotels", "room_types", "bookings"))
    available_df = operational.available_rooms(
        *tables, date(2024, 8, 10), date(2024, 8, 12)
    )
    assert collect_sorted_rows(available_df, "room_number") == [("1",), ("2",)]


def test_guest_without_completed_stays_ranks_last(spark, tmp_path):
    source = inn(
        spark,
        tmp_path,
        guests=[guest("G0", country=None), guest()],
        bookings=[booking()],
    )
    top_guest, guest_without_stays = queries.top_guests(spark, source.path).collect()
    assert (top_guest.guest_name, top_guest.country_name, top_guest.lifetime_spend) == (
        "Ana Voss",
        "Vesland",
        200,
    )
    assert (guest_without_stays.country_name, *guest_without_stays[-4:]) == (
        None,
        0,
        None,
        None,
        None,
    )


def test_refund_only_payment_method_sorts_first(spark, tmp_path):
    payments = [payment(), payment("P2", method="voucher", refund=True)]
    source = inn(spark, tmp_path, payments=payments)
    assert [
        tuple(row) for row in queries.payment_refunds(spark, source.path).collect()
    ] == [
        ("voucher", 0, None, 1, 200, None),
        ("cash", 1, 200, 0, None, None),
    ]


def test_reports_handle_duplicate_hotel_names_and_long_zero_price_stays(
    spark, tmp_path
):
    forty_night_stay = ("2024-01-30", "2024-03-10")
    source = inn(
        spark,
        tmp_path,
        hotels=[hotel("H1"), hotel("H2")],
        rooms=[room(1, "H1"), room(2, "H2")],
        bookings=[
            booking(f"B{n}", room_id=n, stay=forty_night_stay, price="0.00")
            for n in (1, 2)
        ],
    )
    layers = source, build_single_run_warehouse(spark, source.path, FACT_BOOKINGS)
    assert collect_sorted_rows(
        REPORTS["monthly_hotel_revenue"](*layers), "total_bookings"
    ) == [(2,)]
    assert collect_sorted_rows(REPORTS["hotel_occupancy"](*layers)) == 2 * [
        ("Quay Inn", 2024, "January  ", 40, 1, Decimal("133.3"))
    ]
    assert collect_sorted_rows(
        REPORTS["room_type_revenue_mix"](*layers), "revenue_share_pct"
    ) == [(None,)]
