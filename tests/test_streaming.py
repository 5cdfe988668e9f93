"""Streaming tests. Jobs stop after each set of input files and resume from their checkpoints."""

from datetime import date, datetime
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from innledger.operators.star import read_with_dimension_columns
from innledger.plans.load import quarantine
from innledger.plans.refresh import Refresh, set_aside
from innledger.plans.replay import (
    build_single_run_warehouse,
    create_temporary_operational,
    create_temporary_warehouse,
)
from innledger.schema.operational import BOOKINGS, CSV_RECORDS, GUEST_UPDATES, PAYMENTS
from innledger.schema.spec import Field, TableSpec
from innledger.schema.warehouse import (
    DIM_GUEST,
    DIM_HOTEL,
    FACT_PAYMENTS,
    WAREHOUSE_TABLES,
)
from innledger.sources.layers import clone_extract
from innledger.sources.tables import Table
from innledger.streaming import loads, totals, unpaid
from innledger.streaming.jobs import run_job
from innledger.streaming.results import UpsertTable, RunningTotalsTable
from innledger.streaming.runner import run_available_now, read_landing
from tests.inn import booking, guest, inn, payment, records
from tests.support import make_arrow_table, collect_sorted_rows, values

PAIRS = TableSpec("pairs", (Field("k", "int"), Field("v", "int")))


class LandingZone:
    """Test landing zone with one input directory per table and a single checkpoint."""

    def __init__(self, spark, base_dir, monkeypatch):
        self._spark = spark
        self._folder = base_dir
        self._monkeypatch = monkeypatch
        self._files = count()

    def stream(self, spec, files_per_batch=None):
        (self._folder / spec.name).mkdir(parents=True)
        return read_landing(
            self._spark, str(self._folder / spec.name), spec, files_per_batch
        )

    def drop(self, spec, *rows):
        file_path = self._folder / spec.name / f"{next(self._files)}.parquet"
        pq.write_table(make_arrow_table(spec, rows), file_path)

    def run(self, job):
        run_available_now(self._spark, job, str(self._folder / "checkpoint"))

    def run_twice(self, job, table_name):
        """Fail the job just after it commits to `table_name`, then restart to replay the batch."""
        original_publish = Table.publish

        def publish_and_fail(table, *args):
            original_publish(table, *args)
            if table.spec.name == table_name:
                raise OSError("stopped by the test")

        with self._monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(Table, "publish", publish_and_fail)
            self.run(job)
        self.run(job)


@pytest.fixture
def landing(spark, tmp_path, monkeypatch):
    return LandingZone(spark, tmp_path / "landing", monkeypatch)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def test_new_bookings_are_loaded_exactly_once(spark, tmp_path, landing, either_size):
    def make_line(booking_code, guest_code, note):
        common_fields = "2024-05-01,2024-05-03,1,10,CONFIRMED,2019-04-01 09:00:00"
        return "bookings", f"{booking_code},{guest_code},1,{common_fields},{note}"

    layer = create_temporary_operational(inn(spark, tmp_path, bookings=[booking("B0")]))
    job = loads.load_bookings(landing.stream(CSV_RECORDS), layer)
    initial_lines = [
        make_line("B0", "G1", "stored"),
        make_line("B1", "G9", "orphan"),
        make_line("B1", "G1", "kept"),
    ]
    landing.drop(
        CSV_RECORDS,
        *records(*initial_lines, ("bookings", "too,short"), ("guests", "other")),
    )
    landing.run_twice(job, "bookings")
    later_records = records(
        make_line("B1", "G1", "again"), make_line("B2", "G1", "new"), first_id=10
    )
    landing.drop(CSV_RECORDS, *later_records)
    landing.run(job)

    assert collect_sorted_rows(layer["bookings"], "booking_code", "notes") == [
        ("B0", None),
        ("B1", "kept"),
        ("B2", "new"),
    ]
    assert collect_sorted_rows(quarantine(layer), "record_id", "outcome") == [
        (2, "orphan"),
        (4, "malformed"),
    ]


def test_payment_facts_are_loaded_exactly_once(spark, tmp_path, landing):
    source = inn(spark, tmp_path, bookings=[booking()])
    warehouse = build_single_run_warehouse(spark, source.path, DIM_HOTEL, DIM_GUEST)
    operational = create_temporary_operational(source)
    job = loads.load_both_layers(
        {"payments": landing.stream(PAYMENTS)}, operational, warehouse
    )
    landing.drop(
        PAYMENTS, payment("P1"), payment("P1"), payment("P2", booking_code="B9")
    )
    landing.run(job)
    out_of_range_payment = payment("P4", at="2000-01-01 00:00:00")
    landing.drop(
        PAYMENTS,
        payment("P1"),
        payment("P3", method="gift_card", refund=True),
        out_of_range_payment,
    )
    landing.run_twice(job, "fact_payments")

    facts_df = read_with_dimension_columns(warehouse, FACT_PAYMENTS, "method_name")
    assert collect_sorted_rows(
        facts_df, "payment_code", "method_name", "net_amount"
    ) == [
        ("P1", "Cash", 200),
        ("P3", "Gift Card", -200),
    ]
    assert collect_sorted_rows(set_aside(warehouse.tables["fact_payments"])) == [
        ("P2", "booking"),
        ("P4", "calendar"),
    ]
    assert operational["payments"].count() == 4


def test_early_payment_stays_pending_across_refresh_and_is_restored_after_reset(
    spark, tmp_path, landing, either_size
):
    extract = inn(spark, tmp_path)
    warehouse = create_temporary_warehouse(spark)
    operational = create_temporary_operational(extract)
    run_refresh = partial(
        Refresh(operational, warehouse, date(2025, 1, 1)).load, WAREHOUSE_TABLES
    )
    run_stream = partial(
        run_job, "facts", str(tmp_path / "landing"), operational, warehouse
    )
    for spec in (BOOKINGS, PAYMENTS):
        landing.stream(spec)

    def collect_loaded_and_pending():
        loaded_rows = collect_sorted_rows(warehouse["fact_payments"], "payment_code")
        return loaded_rows, collect_sorted_rows(
            set_aside(warehouse.tables["fact_payments"]), "payment_code"
        )

    run_refresh()
    landing.drop(BOOKINGS, booking("B1"))
    landing.drop(PAYMENTS, payment("P1"), payment("P2", "B2"), payment("P3", "B3"))
    run_stream()
    run_refresh()
    assert collect_loaded_and_pending() == ([("P1",)], [("P2",), ("P3",)])
    landing.drop(BOOKINGS, booking("B2"))
    run_stream()
    expected = [("P1",), ("P2",)], [("P3",)]
    assert collect_loaded_and_pending() == expected

    warehouse.reset()
    run_refresh()
    assert collect_loaded_and_pending() == expected
    operational.reset()
    clone_extract(extract, operational.path)
    run_stream()
    assert (operational["payments"].count(), collect_loaded_and_pending()) == (
        3,
        expected,
    )


def test_late_or_duplicate_update_does_not_overwrite_newer_state(
    spark, tmp_path, landing
):
    def make_update(update_id, points, month):
        return (
            update_id,
            *guest(points=points),
            f"2024-{month}-01 00:00:00",
            "2025-01-01 00:00:00",
        )

    tiers_table = UpsertTable(spark, str(tmp_path / "tiers"), totals.GUEST_TIERS)
    job = totals.track_guest_tiers(landing.stream(GUEST_UPDATES), tiers_table)
    landing.drop(GUEST_UPDATES, make_update(1, 600, "06"))
    landing.run(job)
    assert collect_sorted_rows(tiers_table.read()) == [
        ("G1", 600, "Silver", "Silver", datetime(2024, 6, 1), 1)
    ]
    landing.drop(GUEST_UPDATES, make_update(1, 600, "06"), make_update(2, 9_000, "01"))
    landing.run_twice(job, "guest_tiers")
    assert collect_sorted_rows(tiers_table.read()) == [
        ("G1", 600, "Silver", "Platinum", datetime(2024, 6, 1), 2)
    ]


def test_late_booking_is_counted_once_on_its_booking_date(spark, tmp_path, landing):
    revenue_table = RunningTotalsTable(
        spark, str(tmp_path / "daily"), totals.DAILY_HOTEL_REVENUE
    )
    bookings_stream = landing.stream(BOOKINGS, files_per_batch=1)
    job = totals.track_daily_revenue(
        bookings_stream, inn(spark, tmp_path)["rooms"], revenue_table
    )
    landing.drop(BOOKINGS, booking("B1"), booking("B2", room_id=9))
    landing.drop(
        BOOKINGS, booking("B3", status="CANCELLED", booked_at="2025-06-01 00:00:00")
    )
    landing.run(job)
    landing.drop(BOOKINGS, booking("B4"))
    landing.run_twice(job, "daily_hotel_revenue")
    assert collect_sorted_rows(revenue_table.read()) == [
        ("H1", date(2024, 1, 1), 2, 0, 400, 4),
        ("H1", date(2025, 6, 1), 1, 1, 0, 0),
    ]


def test_payments_are_matched_to_bookings_in_any_arrival_order(
    spark, tmp_path, landing, either_size
):
    unpaid_table = UpsertTable(spark, str(tmp_path / "flagged"), unpaid.UNPAID_BOOKINGS)
    ledger_table = Table(spark, str(tmp_path / "ledger"), unpaid.LEDGER)
    streams = landing.stream(BOOKINGS), landing.stream(PAYMENTS)
    job = unpaid.flag_unpaid_bookings(*streams, ledger_table, unpaid_table)
    columns = ("booking_code", "payments", "shortfall")

    landing.drop(
        BOOKINGS, booking("late"), booking("short"), booking("off", status="CANCELLED")
    )
    landing.drop(PAYMENTS, payment("P1", "early"))
    landing.run(job)
    assert collect_sorted_rows(unpaid_table.read(), *columns) == [
        ("late", 0, 200),
        ("short", 0, 200),
    ]

    landing.drop(BOOKINGS, booking("early"))
    landing.drop(
        PAYMENTS,
        payment("P2", "late", at="2024-01-02 10:00:00"),
        payment("P3", "short", amount="150.00"),
        payment("P4", "short", at="2024-01-02 10:00:01"),
        payment("P5", "short", refund=True),
    )
    landing.run_twice(job, "payment_ledger")
    assert collect_sorted_rows(unpaid_table.read(), *columns) == [("short", 1, 50)]


def test_compaction_keeps_latest_row_per_key(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), PAIRS, max_batches=2)
    for rows in ("(1, 1), (2, 1), (3, 1)", "(1, 2), (2, 0)", "(3, 0)", "(3, 4)"):
        table.upsert(values(spark, "k, v", rows), delete_if=col("v") == 0)
    assert collect_sorted_rows(table.read()) == [(1, 2), (3, 4)]


def test_batch_replay_is_idempotent_after_compaction(spark, tmp_path):
    table = RunningTotalsTable(spark, str(tmp_path), PAIRS, max_batches=1)
    for batch_id in (0, 1, 1):
        table.add(values(spark, "k, v", "(1, 5)"), batch_id)
    assert collect_sorted_rows(table.read()) == [(1, 10)]
