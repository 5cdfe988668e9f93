"""Tests that an incremental refresh produces the same result as a full-scan refresh."""

from dataclasses import replace
from datetime import date
from unittest.mock import patch

import pytest

from innledger.functions.dates import DateRange
from innledger.operators.star import read_with_dimension_columns
from innledger.plans import facts, queries
from innledger.plans.corrections import apply_guest_updates
from innledger.plans.progress import LoadProgress
from innledger.plans.refresh import Refresh, get_rejected_fact_rows
from innledger.schema.operational import GUEST_UPDATES
from innledger.schema.warehouse import (
    BRIDGE_BOOKING_GUESTS,
    FACT_BOOKINGS,
    FACT_PAYMENTS,
    WAREHOUSE_TABLES,
)
from innledger.session import session_settings
from innledger.sources.layers import clone_extract, warehouse_layer
from tests.inn import booking, guest, hotel, inn, payment, room
from tests.support import assert_matches_sql, make_df, collect_sorted_rows

JANUARY, JULY = date(2025, 1, 1), date(2025, 7, 1)
NEW_YEAR_2028 = ("2027-12-31", "2028-01-01")


@pytest.fixture
def nightly(spark, tmp_path):
    """Return a refresh of a small dataset where three bookings and a payment cannot load yet."""
    bookings = [
        booking("B1"),
        booking("B2", guest_code="G2"),
        booking("B3", room_id=2),
        booking("B4", stay=NEW_YEAR_2028),
    ]
    extract = inn(
        spark, tmp_path, bookings=bookings, payments=[payment(), payment("P2", "B5")]
    )
    operational = clone_extract(extract, str(tmp_path / "operational"))
    return Refresh(
        operational, warehouse_layer(spark, str(tmp_path / "warehouse")), JANUARY
    )


def add(layer, **rows_by_table):
    for name, rows in rows_by_table.items():
        layer.tables[name].append(make_df(layer.spark, layer.tables[name].spec, *rows))


def tiers(warehouse, spec, key_column):
    return collect_sorted_rows(
        read_with_dimension_columns(warehouse, spec, "loyalty_tier"),
        key_column,
        "loyalty_tier",
    )


def test_refresh_after_deliveries_matches_sql(spark, odd_dir, sql):
    counts_df = queries.refresh_after_deliveries(spark, odd_dir)
    assert_matches_sql(counts_df, sql["refresh_after_deliveries"], odd_dir)


def test_refresh_loads_new_rows_late_arriving_parents_and_tier_changes(spark, nightly):
    source = nightly.source
    warehouse = nightly.warehouse
    nightly.load(WAREHOUSE_TABLES)
    add(
        source,
        hotels=[hotel("H2")],
        rooms=[room(2, "H2")],
        guests=[guest("G2")],
        bookings=[booking("B5")],
        payments=[payment("P3", method="debit_card")],
    )
    tier_upgrade = (1, *guest(points=600), "2025-02-01 00:00:00", "2025-02-01 00:00:00")
    apply_guest_updates(
        source.tables["guests"], make_df(spark, GUEST_UPDATES, tier_upgrade)
    )
    second_run = replace(nightly, run_date=JULY)
    second_run.load(WAREHOUSE_TABLES)

    booking_tiers = [
        ("B1", "Bronze"),
        ("B2", "Bronze"),
        ("B3", "Silver"),
        ("B5", "Silver"),
    ]
    assert tiers(warehouse, FACT_BOOKINGS, "booking_code") == booking_tiers
    payment_tiers = [("P1", "Bronze"), ("P2", "Silver"), ("P3", "Silver")]
    assert tiers(warehouse, FACT_PAYMENTS, "payment_code") == payment_tiers
    bridge_only_tiers = [
        ("B1", "Silver"),
        ("B3", "Bronze"),
        ("B4", "Bronze"),
        ("B4", "Silver"),
    ]
    assert tiers(warehouse, BRIDGE_BOOKING_GUESTS, "booking_code") == sorted(
        booking_tiers + bridge_only_tiers
    )
    assert collect_sorted_rows(get_rejected_fact_rows(warehouse)) == [
        ("fact_bookings", "B4", "calendar")
    ]
    with warehouse.expecting_no_change():
        replace(second_run, full_scan=True).load(WAREHOUSE_TABLES)


def test_small_batch_is_loaded_and_validated_against_large_tables(spark, nightly):
    ids = range(10, 3_000)
    add(
        nightly.source,
        guests=[guest(f"G{n}") for n in ids],
        bookings=[booking(f"B{n}", f"G{n}") for n in ids],
    )
    nightly.load([FACT_PAYMENTS])
    add(nightly.source, payments=[payment("P3", "B77")])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "12k"}):
        nightly.load([FACT_PAYMENTS], validate=True)
    payments_df = read_with_dimension_columns(
        nightly.warehouse, FACT_PAYMENTS, "guest_code"
    )
    assert collect_sorted_rows(payments_df, "payment_code", "guest_code") == [
        ("P1", "G1"),
        ("P3", "G77"),
    ]


def test_refresh_skips_loaded_bookings_and_unchanged_tables(nightly):
    nightly.load([BRIDGE_BOOKING_GUESTS])
    add(nightly.source, bookings=[booking("B5")])
    with patch.object(
        facts, "booking_guest_links", wraps=facts.booking_guest_links
    ) as links_spy:
        for _ in range(2):
            nightly.load([BRIDGE_BOOKING_GUESTS])
    assert [
        collect_sorted_rows(call.args[0], "booking_code")
        for call in links_spy.call_args_list
    ] == [[("B5",)]]


def test_rejected_rows_are_retried_without_rereading_source_batch(nightly, tmp_path):
    nightly.load([FACT_BOOKINGS])
    # Corrupt the old batch so that any attempt to read it fails.
    (tmp_path / "bookings.parquet").write_bytes(b"not Parquet")
    add(nightly.source, guests=[guest("G2")])
    nightly.load([FACT_BOOKINGS])
    assert collect_sorted_rows(nightly.warehouse["fact_bookings"], "booking_code") == [
        ("B1",),
        ("B2",),
    ]


def test_rejected_rows_fail_strict_run_and_load_after_calendar_is_extended(nightly):
    nightly.load([FACT_BOOKINGS])
    (rejection,) = replace(nightly, strict=True).load([FACT_BOOKINGS])
    assert rejection.offending_rows == 1
    replace(nightly, calendar=DateRange.years(2023, 2028)).load([FACT_BOOKINGS])
    assert collect_sorted_rows(nightly.warehouse["fact_bookings"], "booking_code") == [
        ("B1",),
        ("B4",),
    ]


def test_interruption_before_recording_progress_creates_no_duplicates(nightly):
    specs = [FACT_BOOKINGS, BRIDGE_BOOKING_GUESTS]
    nightly.load(specs)
    add(nightly.source, guests=[guest("G2")], bookings=[booking("B5")])
    with patch.object(LoadProgress, "record"):
        nightly.load(specs)
    with nightly.warehouse.expecting_no_change():
        nightly.load(specs)
    assert nightly.warehouse["fact_bookings"].count() == 3


def test_refresh_detects_source_or_warehouse_reset(nightly):
    nightly.load([BRIDGE_BOOKING_GUESTS])
    nightly.source.tables["bookings"].reset()
    add(nightly.source, bookings=[booking("B5")])
    nightly.load([BRIDGE_BOOKING_GUESTS])
    assert nightly.warehouse["bridge_booking_guests"].count() == 4

    nightly.warehouse.reset()
    nightly.load([BRIDGE_BOOKING_GUESTS])
    assert collect_sorted_rows(
        nightly.warehouse["bridge_booking_guests"], "booking_code"
    ) == [("B5",)]
