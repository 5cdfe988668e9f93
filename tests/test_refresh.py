from dataclasses import replace
from datetime import date
from decimal import Decimal
from itertools import count
from unittest.mock import patch

import pytest

from innledger.functions.dates import DateRange
from innledger.operators.constraints import ConstraintError
from innledger.operators.history import close_versions
from innledger.operators.star import read_with_dimension_columns
from innledger.plans import queries
from innledger.plans.dimensions import build_calendar
from innledger.plans.facts import keyed_stays
from innledger.plans.guest_timeline import backfill_guest_history
from innledger.plans.refresh import Refresh, get_rejected_fact_rows, set_aside
from innledger.plans.restate import restate_facts
from innledger.quality.warehouse import compute_guest_totals, find_status_drift
from innledger.schema.warehouse import (
    DIM_DATE,
    DIM_GUEST,
    DIM_HOTEL,
    FACT_BOOKINGS,
    FACT_PAYMENTS,
    WAREHOUSE_TABLES,
)
from innledger.sources.layers import warehouse_layer
from innledger.sources.tables import WriteConflict
from tests.inn import booking, guest, hotel, inn, payment
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    stop_before_publishing,
)

JANUARY, JULY = date(2025, 1, 1), date(2025, 7, 1)
VERSION_COLUMNS = (
    "guest_code",
    "eff_start_date",
    "eff_end_date",
    "is_current",
    "loyalty_points",
)

KEYED_TABLES = {
    queries.dim_location: "location_members",
    queries.dim_room_type: "room_type_members",
    queries.dim_booking_status: "status_members",
    queries.dim_payment_method: "method_members",
    queries.dim_guest_initial: "first_guest_versions",
    queries.dim_guest_scd2: "guest_versions",
    queries.dim_guest_backfill: "nightly_guest_versions",
    queries.fact_bookings: "booking_fact_rows",
    queries.fact_payments: "payment_fact_rows",
    queries.fact_bookings_incremental: "replayed_booking_facts",
    queries.fact_payments_incremental: "replayed_payment_facts",
}


@pytest.fixture
def warehouse(spark, tmp_path):
    return warehouse_layer(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def refresh(spark, tmp_path, warehouse):
    """Return a factory that builds a refresh of the test hotel from a run date and tables."""
    run_ids = count()

    def make_refresh(run_date, **tables):
        return Refresh(
            inn(spark, tmp_path / f"source{next(run_ids)}", **tables),
            warehouse,
            run_date,
        )

    return make_refresh


@pytest.mark.parametrize("query", KEYED_TABLES)
def test_tables_match_sql(spark, odd_dir, sql, query):
    result_df = query(spark, odd_dir)
    assert_matches_sql(
        result_df, sql[KEYED_TABLES[query]], odd_dir, key=result_df.columns[0]
    )


@pytest.mark.parametrize("query", [queries.fact_bookings, queries.fact_payments])
def test_facts_match_sql_with_skew_handling(spark, sample_dir, sql, as_if_large, query):
    result_df = query(spark, sample_dir)
    assert_matches_sql(
        result_df, sql[KEYED_TABLES[query]], sample_dir, key=result_df.columns[0]
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.dim_date,
        queries.bridge_booking_guests,
        queries.warehouse_build,
        queries.warehouse_build_strict,
        queries.refresh_warehouse,
        queries.restate_facts,
    ],
)
def test_warehouse_runs_match_sql(spark, odd_dir, sql, query):
    assert_matches_sql(query(spark, odd_dir), sql[query.__name__], odd_dir)


def test_reset_truncates_only_warehouse_tables(spark, odd_dir):
    counts = collect_sorted_rows(queries.reset_warehouse(spark, odd_dir))
    assert [row_count > 0 for *_, row_count in counts] == [True] * 10 + [False] * 10
    assert ("operational", "bookings", 10, 600) in counts
    assert ("warehouse", "fact_bookings", 13, 0) in counts


def test_calendar_has_iso_weeks_and_padded_names(spark):
    days = collect_sorted_rows(
        build_calendar(spark, DateRange(date(2023, 1, 1), date(2024, 12, 30)))
    )
    assert days[0][2:] == (
        7,
        "Sunday   ",
        1,
        1,
        52,
        1,
        "January  ",
        1,
        2023,
        True,
        False,
    )
    assert days[-1][2:] == (
        1,
        "Monday   ",
        30,
        365,
        1,
        12,
        "December ",
        4,
        2024,
        False,
        False,
    )


def test_calendar_retains_existing_dates_and_has_no_gaps(warehouse):
    for year in (2020, 2022, 2021):
        Refresh({}, warehouse, JANUARY, DateRange.years(year, year)).load([DIM_DATE])
    assert warehouse["dim_date"].count() == DateRange.years(2020, 2022).days


def test_existing_hotel_keeps_surrogate_key_and_attributes(refresh, warehouse):
    refresh(JANUARY).load([DIM_HOTEL])
    changed_hotels = [
        hotel("H0"),
        hotel("H1", name="Renamed"),
        hotel("H2", city="nowhere"),
    ]
    refresh(JULY, hotels=changed_hotels).load([DIM_HOTEL])
    assert collect_sorted_rows(
        warehouse["dim_hotel"], "hotel_key", "hotel_code", "hotel_name"
    ) == [
        (1, "H1", "Quay Inn"),
        (2, "H0", "Quay Inn"),
    ]


def test_only_tier_change_creates_new_scd2_version(refresh, warehouse):
    refresh(JANUARY, guests=[guest("down", 500), guest("gone"), guest("same", 1)]).load(
        [DIM_GUEST]
    )
    original_keys = collect_sorted_rows(
        warehouse["dim_guest"], "guest_key", "guest_code"
    )
    refresh(JULY, guests=[guest("down", 499), guest("new"), guest("same", 499)]).load(
        [DIM_GUEST]
    )
    assert collect_sorted_rows(warehouse["dim_guest"], *VERSION_COLUMNS) == [
        ("down", JANUARY, date(2025, 6, 30), False, 500),
        ("down", JULY, None, True, 499),
        ("gone", JANUARY, None, True, 0),
        ("new", JULY, None, True, 0),
        ("same", JANUARY, None, True, 1),
    ]
    assert (
        collect_sorted_rows(warehouse["dim_guest"], "guest_key", "guest_code")[:3]
        == original_keys
    )


def test_same_day_change_closes_version_before_its_start_date(refresh, warehouse):
    for points in (0, 500):
        refresh(JANUARY, guests=[guest(points=points)]).load([DIM_GUEST])
    assert collect_sorted_rows(warehouse["dim_guest"], *VERSION_COLUMNS) == [
        ("G1", JANUARY, None, True, 500),
        ("G1", JANUARY, date(2024, 12, 31), False, 0),
    ]


def test_creates_current_guest_version_when_missing(refresh, warehouse):
    refresh(JANUARY).load([DIM_GUEST])
    dim_guest = warehouse.tables["dim_guest"]
    dim_guest.replace(
        close_versions(dim_guest.read(), dim_guest.read(), "guest_code", JULY)
    )
    refresh(JULY).load([DIM_GUEST])
    versions = collect_sorted_rows(dim_guest.read(), "eff_start_date", "is_current")
    assert versions == [(JANUARY, False), (JULY, True)]


def test_backfill_raises_when_dimension_is_already_loaded(refresh, warehouse):
    run = refresh(JANUARY)
    run.load([DIM_GUEST])
    source_dfs = (run.source[name] for name in ("guests", "guest_updates", "countries"))
    with pytest.raises(ValueError, match="reset the warehouse"):
        backfill_guest_history(warehouse.tables["dim_guest"], *source_dfs)


def test_facts_are_append_only_and_rejected_rows_are_retried(refresh, warehouse):
    late_guest_booking = booking("B2", guest_code="G2")
    orphan_booking = booking("B3", room_id=9, status="UNHEARD")
    refresh(
        JANUARY,
        bookings=[booking(status="CONFIRMED"), late_guest_booking, orphan_booking],
    ).load([FACT_BOOKINGS])
    initial_rows = collect_sorted_rows(warehouse["fact_bookings"])
    fact_table = warehouse.tables["fact_bookings"]
    assert collect_sorted_rows(set_aside(fact_table)) == [
        ("B2", "guest"),
        ("B3", "room,status"),
    ]

    cancelled_booking = booking(status="CANCELLED", price="1.00")
    run = refresh(
        JULY,
        bookings=[cancelled_booking, late_guest_booking, orphan_booking],
        guests=[guest(points=600), guest("G2")],
    )
    run.load([FACT_BOOKINGS])
    assert collect_sorted_rows(warehouse["fact_bookings"])[:-1] == initial_rows
    assert collect_sorted_rows(set_aside(fact_table)) == [("B3", "room,status")]
    facts_df = read_with_dimension_columns(warehouse, FACT_BOOKINGS, "is_current")
    assert collect_sorted_rows(facts_df, "booking_code", "is_current") == [
        ("B1", False),
        ("B2", True),
    ]
    assert collect_sorted_rows(
        find_status_drift(run.source["bookings"], warehouse)
    ) == [("B1", "H1", Decimal(200), "CONFIRMED", "CANCELLED")]


def test_strict_run_rejects_only_fact_table_with_invalid_rows(refresh, warehouse):
    bookings = [booking(), booking("B2", stay=("2027-12-31", "2028-01-01"))]
    run = refresh(JANUARY, bookings=bookings, payments=[payment()])
    (rejection,) = replace(run, strict=True).load([FACT_BOOKINGS, FACT_PAYMENTS])
    assert (rejection.table_name, rejection.offending_rows) == ("fact_bookings", 1)
    assert "2028-01-01" in str(rejection)
    assert (warehouse["fact_bookings"].count(), warehouse["fact_payments"].count()) == (
        0,
        1,
    )


def test_rerun_completes_interrupted_refresh(refresh, warehouse):
    refresh(JANUARY, bookings=[booking()]).load(WAREHOUSE_TABLES)
    run = refresh(
        JULY,
        guests=[guest(points=600)],
        bookings=[booking(), booking("B2")],
        payments=[payment()],
    )
    with stop_before_publishing(warehouse.tables["fact_bookings"]):
        run.run()
    guest_versions = collect_sorted_rows(warehouse["dim_guest"])
    assert (len(guest_versions), warehouse["fact_bookings"].count()) == (2, 1)

    assert dict(collect_sorted_rows(run.run().row_counts))["bridge_booking_guests"] == 3
    assert collect_sorted_rows(warehouse["dim_guest"]) == guest_versions
    assert collect_sorted_rows(compute_guest_totals(warehouse)) == [
        ("G1", 2, 1, 2, Decimal(400), 1, Decimal(200))
    ]


def test_batch_violating_unique_constraint_is_not_published(refresh, warehouse):
    duplicate_key_bookings = [booking(guest_code="G1"), booking(guest_code="G2")]
    with pytest.raises(ConstraintError, match="fact_bookings unique booking_code"):
        refresh(
            JANUARY, bookings=duplicate_key_bookings, guests=[guest("G1"), guest("G2")]
        ).run()
    assert warehouse["fact_bookings"].isEmpty()


def test_large_dimensions_are_looked_up_once_for_bridge_and_fact_tables(
    spark, odd_dir, sql, as_if_large
):
    with patch("innledger.plans.facts.keyed_stays", wraps=keyed_stays) as lookup_spy:
        assert_matches_sql(
            queries.warehouse_build(spark, odd_dir), sql["warehouse_build"], odd_dir
        )
    assert lookup_spy.call_count == 1


def test_write_conflict_aborts_load_and_rerun_inserts_remaining_rows(
    refresh, warehouse
):
    concurrent_run = refresh(JANUARY, bookings=[booking("B1"), booking("B2")])
    slow_run = replace(
        refresh(JULY, bookings=[booking("B2"), booking("B3")]), attempts=1
    )
    slow_run.load(FACT_BOOKINGS.parents)
    concurrent_write_patch = patch.object(
        Refresh, "_validate", lambda *_: concurrent_run.load([FACT_BOOKINGS])
    )
    error_pattern = r"booking_fact_id is stored already \(2 rows.*booking_code is stored already \(1 rows"
    with concurrent_write_patch, pytest.raises(WriteConflict, match=error_pattern):
        slow_run.load([FACT_BOOKINGS], with_parents=False, validate=True)
    assert warehouse["fact_bookings"].count() == 2

    slow_run.load([FACT_BOOKINGS], validate=True)
    keys = collect_sorted_rows(
        warehouse["fact_bookings"], "booking_fact_id", "booking_code"
    )
    assert keys == [(1, "B1"), (2, "B2"), (3, "B3")]


def test_batch_with_existing_surrogate_key_is_not_published(refresh, warehouse):
    refresh(JANUARY).load([DIM_HOTEL])
    stale_max_key_patch = patch("innledger.operators.keys.highest_key", return_value=0)
    with stale_max_key_patch, pytest.raises(
        ConstraintError, match="dim_hotel hotel_key is stored already"
    ):
        refresh(JULY, hotels=[hotel("H2")]).load([DIM_HOTEL], validate=True)
    assert warehouse["dim_hotel"].count() == 1


def test_restated_facts_keep_ids_and_guest_versions_or_are_rejected(refresh, warehouse):
    payments = [payment(f"P{n}", f"B{n}") for n in (1, 2, 3)]
    bookings = [booking(f"B{n}") for n in (1, 2, 3)]
    refresh(JANUARY, bookings=bookings, payments=payments).load(WAREHOUSE_TABLES)
    original_ids = collect_sorted_rows(
        warehouse["fact_bookings"], "booking_code", "booking_fact_id"
    )
    bookings = [
        booking("B1", price="9.00"),
        booking("B2", "G2"),
        booking("B3", room_id=9),
    ]
    run = refresh(
        JULY,
        bookings=bookings,
        payments=payments,
        guests=[guest(points=600), guest("G2")],
    )
    booking_codes_df = run.source["bookings"].select("booking_code")
    restate_facts(
        run, booking_codes_df, run.source["payments"].select("payment_code").limit(0)
    )

    assert (
        collect_sorted_rows(
            warehouse["fact_bookings"], "booking_code", "booking_fact_id"
        )
        == original_ids[:2]
    )
    for spec, amount_column, expected_amount in (
        (FACT_BOOKINGS, "total_price", 9),
        (FACT_PAYMENTS, "amount", 200),
    ):
        facts_df = read_with_dimension_columns(
            warehouse, spec, "guest_code", "is_current"
        )
        actual_rows = collect_sorted_rows(
            facts_df, "booking_code", "guest_code", "is_current", amount_column
        )
        assert actual_rows == [
            ("B1", "G1", False, expected_amount),
            ("B2", "G2", True, 200),
        ]
    rejected_rows = collect_sorted_rows(
        get_rejected_fact_rows(warehouse), "row_code", "reasons"
    )
    assert rejected_rows == [("B3", "room"), ("P3", "room")]
    assert warehouse["bridge_booking_guests"].where("booking_code = 'B2'").count() == 1
