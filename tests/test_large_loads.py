"""Test that large loads compare keys and shuffle full rows only when needed. Data is synthetic."""

import re
from datetime import date
from hashlib import sha512
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from innledger.operators import constraints, merge, star
from innledger.plans import facts, load
from innledger.plans.refresh import Refresh, set_aside
from innledger.quality.warehouse import compare_fact_snapshots
from innledger.schema.spec import Field, TableSpec, text
from innledger.schema.warehouse import FACT_BOOKINGS, FACT_PAYMENTS, WAREHOUSE_TABLES
from innledger.session import session_settings
from innledger.sources.layers import clone_extract, operational_layer, warehouse_layer
from innledger.sources.scratch import Scratch
from innledger.sources.sizing import estimate_input_rows
from tests.inn import booking, inn, payment, records, room
from tests.support import (
    make_df,
    logged_events,
    get_query_plan,
    extract_query_plans,
    collect_sorted_rows,
    count_rows_read,
    shuffled_columns,
    values,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

JANUARY = date(2025, 1, 1)
CODES = TableSpec(
    "codes", (Field("id", "bigint"), text("code")), alternate_key=("code",)
)


def write_guest_csv_folder(folder, *guests):
    """Write guests.csv from (code, email, country) tuples and return the folder path and lines."""
    lines = [
        f"{code},Bo,Voss,{email},,,{country},0,2024-01-01 00:00:00"
        for code, email, country in guests
    ]
    folder.mkdir()
    (folder / "guests.csv").write_text("\n".join(["header", *lines]))
    return str(folder), lines


def test_valid_export_loads_and_reloads_without_shuffling_full_rows(spark, tmp_path):
    csv_dir, _ = write_guest_csv_folder(
        tmp_path / "csv", *((f"G{n}", f"{n}@a.example", "") for n in range(9))
    )
    for outcome in ("inserted", "skipped"):
        with shuffled_columns() as shuffled:
            result = load.load_csv_folder(spark, csv_dir, str(tmp_path / "layer"))
        assert collect_sorted_rows(result.outcomes, "outcome") == [(outcome,)] * 9
        assert "guest_code" in shuffled
        assert "last_name" not in shuffled


def test_initial_load_records_outcomes_and_quarantines_raw_text(spark, tmp_path):
    outcome_by_guest = {
        ("G1", "a@a.example", ""): "inserted",
        ("G1", "b@a.example", ""): "skipped",
        ("G2", "b@a.example", ""): "inserted",
        ("G3", "c@a.example", "C9"): "orphan",
        ("G5", "c@a.example", ""): "not_unique",
        ("G4", "c@a.example", ""): "inserted",
        ("G6", "", ""): "missing_value",
        ("G7", "d@a.example", ""): "inserted",
    }
    csv_dir, lines = write_guest_csv_folder(tmp_path / "csv", *outcome_by_guest)
    layer = operational_layer(spark, str(tmp_path / "layer"))
    outcomes = load.load_csv_folder(spark, csv_dir, layer.path).outcomes
    assert [
        row[1] for row in collect_sorted_rows(outcomes, "record_id", "outcome")
    ] == [*outcome_by_guest.values()]
    assert collect_sorted_rows(
        load.quarantine(layer), "line_no", "raw_text", "detail"
    ) == [
        (5, lines[3], None),
        (6, lines[4], None),
        (8, lines[6], "email: missing"),
    ]


def booking_record(code, day, guest_code="G1"):
    stay_dates = f"2024-03-0{day},2024-03-09"
    return (
        "bookings",
        f"{code},{guest_code},1,{stay_dates},1,9.00,COMPLETED,2024-01-01 00:00:00,",
    )


def test_load_sorts_full_rows_only_for_inserted_bookings(spark, tmp_path):
    payment_record = ("payments", "P1,B1,9.00,cash,2024-01-01 00:00:00,false,")
    lines = [booking_record(f"B{day}", day) for day in (3, 1, 2)]
    extract = inn(
        spark, tmp_path / "extract", csv_records=records(*lines, payment_record)
    )
    layer = clone_extract(extract, str(tmp_path / "layer"))
    broadcast_settings = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}
    )
    with broadcast_settings, logged_events(spark, tmp_path) as events:
        load.load_deliveries(layer, extract["csv_records"])
    sort_nodes = re.findall(r"\) Sort.*\nInput.*", extract_query_plans(events))
    sort_input_columns = set(re.findall(r"(\w+)#", " ".join(sort_nodes)))
    assert "total_price" in sort_input_columns
    assert not sort_input_columns & {"file_name", "raw_text", "amount"}
    (file,) = (tmp_path / "layer" / "bookings").glob("*/part=rows/*.parquet")
    assert pq.ParquetFile(file).read()["booking_code"].to_pylist() == ["B1", "B2", "B3"]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_sorted_table_load_reports_one_outcome_per_record(
    spark, tmp_path, broadcast_limit
):
    lines = [
        booking_record("B1", 2),
        booking_record("B1", 1),
        booking_record("", 1),
        booking_record("B2", 1, "G9"),
        ("bookings", ""),
    ]
    extract = inn(spark, tmp_path / "extract", csv_records=records(*lines))
    layer = clone_extract(extract, str(tmp_path / "layer"))
    for first_outcome in ("inserted", "skipped"):
        expected = enumerate(
            [first_outcome, "skipped", "missing_value", "orphan", "malformed"], start=1
        )
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
        ):
            outcomes = load.load_deliveries(layer, extract["csv_records"]).outcomes
        assert collect_sorted_rows(outcomes) == [
            (n, "bookings.csv", "bookings", outcome) for n, outcome in expected
        ]
        stored = layer.tables["bookings"].read(lineage=True)
        assert collect_sorted_rows(stored, "booking_code", "record_id") == [("B1", 1)]


@pytest.mark.parametrize(
    "known", [[], [3, 3, 900], [*range(500)], [None, *range(7), *range(9, 2000)]]
)
def test_new_row_filter_preserves_duplicates_and_null_keys(spark, known):
    rows = [(key, index) for index, key in enumerate([None, None, 8, *range(1000)])]
    with Scratch(spark, "test") as scratch:
        batch = scratch.save(spark.createDataFrame(rows, "k int, place int"))
        stored = scratch.save(spark.createDataFrame([(key,) for key in known], "k int"))
        actual = collect_sorted_rows(
            merge.filter_new_wide_rows(batch, stored, "k", scratch), "place"
        )
    assert actual == [
        (index,) for key, index in rows if key is None or key not in known
    ]


def test_incremental_refresh_looks_up_bookings_only_for_missing_facts(spark, tmp_path):
    bookings = [booking(f"B{n}") for n in range(3000)]
    looked_up_codes = set()
    warehouse = warehouse_layer(spark, str(tmp_path / "warehouse"))
    original_keyed_stays = facts.keyed_stays
    initial_extract = inn(
        spark, tmp_path / "first", bookings=bookings[:-1], payments=[payment()]
    )
    Refresh(initial_extract, warehouse, JANUARY).load(WAREHOUSE_TABLES)

    def spy_keyed_stays(bookings_df, *args):
        looked_up_codes.update(collect_sorted_rows(bookings_df, "booking_code"))
        return original_keyed_stays(bookings_df, *args)

    payments = [payment(), payment("P2", "B7")]
    updated_extract = inn(
        spark, tmp_path / "later", bookings=bookings, payments=payments
    )
    with patch.object(facts, "keyed_stays", spy_keyed_stays):
        Refresh(updated_extract, warehouse, JANUARY).load(
            WAREHOUSE_TABLES[-3:], with_parents=False
        )
    assert looked_up_codes == {("B2999",), ("B7",)}
    assert [warehouse[spec.name].count() for spec in WAREHOUSE_TABLES[-3:]] == [
        3000,
        3000,
        2,
    ]


def test_conflict_check_compares_only_keys_within_stored_range(spark):
    stored = values(
        spark, "booking_fact_id, booking_code", "(1, 'B1'), (2, 'B3'), (3, 'B5')"
    )
    batch = values(
        spark, "booking_fact_id, booking_code", "(4, 'B4'), (5, 'B5'), (6, 'B6')"
    )
    with patch.object(constraints, "probing", wraps=constraints.probing) as probing_spy:
        message = constraints.describe_key_conflicts(batch, stored, FACT_BOOKINGS)
    assert message == "fact_bookings booking_code is stored already (1 rows)"
    assert [
        collect_sorted_rows(call.args[1]) for call in probing_spy.call_args_list
    ] == [[("B4",), ("B5",)]]


def test_snapshot_comparison_looks_up_unchanged_facts_once(spark, tmp_path):
    bookings = [booking(code) for code in ("B1", "B2", "B3", "twice", "twice", None)]
    warehouse = warehouse_layer(spark, str(tmp_path / "warehouse"))
    Refresh(inn(spark, tmp_path, bookings=bookings), warehouse, JANUARY).load(
        WAREHOUSE_TABLES
    )
    old_snapshot = warehouse.pinned()
    new_price = lit(9).cast("decimal(12,2)")
    warehouse.tables["fact_bookings"].update(
        values(spark, "booking_code", "('B2'), ('B3')"),
        lambda df: df.where("booking_code = 'B2'").withColumn("total_price", new_price),
    )
    with patch.object(star, "lookup", wraps=star.lookup) as lookup_spy:
        comparison = compare_fact_snapshots(old_snapshot, warehouse)
    assert collect_sorted_rows(
        comparison, "row_code", "old_amount", "new_amount", "new_guest_code"
    ) == [
        (None, None, 200, "G1"),
        (None, 200, None, None),
        ("B1", 200, 200, "G1"),
        ("B2", 200, 9, "G1"),
        ("B3", 200, None, None),
        *[("twice", 200, 200, "G1")] * 4,
    ]
    guest_lookup_dfs = (
        call.kwargs["profile"]
        for call in lookup_spy.mock_calls
        if "guest_key" in call.args
    )
    assert sum(df.where("booking_code = 'B1'").count() for df in guest_lookup_dfs) == 1


def test_stored_batches_use_zstd_compression(spark, tmp_path):
    extract = inn(spark, tmp_path / "extract", bookings=[booking()])
    layer = operational_layer(spark, str(tmp_path / "layer"))
    layer.tables["bookings"].append(extract["bookings"])
    (file,) = (tmp_path / "layer").rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
    assert collect_sorted_rows(layer["bookings"]) == collect_sorted_rows(
        extract["bookings"]
    )


def test_insert_ignore_shuffles_full_rows_only_on_key_conflicts(spark, tmp_path):
    table = operational_layer(spark, str(tmp_path)).tables["payments"]

    def insert_rows(*rows):
        with Scratch(spark, "test") as scratch, shuffled_columns() as shuffled:
            batch = scratch.save(make_df(spark, table.spec, *rows))
            load.insert_ignore(table, batch, "booking_code", scratch)
        return shuffled

    assert insert_rows(payment("P1", "B5"), payment("P3")) == {"payment_code", "count"}
    duplicates = [
        payment(code, booking_code)
        for code in (None, "P1", "P2")
        for booking_code in ("B3", "B2")
    ]
    insert_rows(*duplicates, payment("P4"))
    expected = [(None, "B2"), ("P1", "B5"), ("P2", "B2"), ("P3", "B1"), ("P4", "B1")]
    assert collect_sorted_rows(table.read(), "payment_code", "booking_code") == expected


def test_pending_fact_detection_shuffles_only_keys(spark, tmp_path):
    source = clone_extract(
        inn(spark, tmp_path, bookings=[booking("B2")]), str(tmp_path / "source")
    )
    refresh = Refresh(
        source, warehouse_layer(spark, str(tmp_path / "warehouse")), JANUARY
    )
    refresh.load([FACT_BOOKINGS])
    bookings = source.tables["bookings"]
    original_pending = Refresh._pending
    all_shuffled = set()
    bookings.append(make_df(spark, bookings.spec, booking("B1"), booking("B3")))

    def spy_pending(*args):
        with shuffled_columns() as shuffled:
            pending = original_pending(*args)
        all_shuffled.update(shuffled)
        return pending

    with patch.object(Refresh, "_pending", spy_pending):
        refresh.load([FACT_BOOKINGS])
    assert "booking_code" in all_shuffled
    assert "total_price" not in all_shuffled
    assert collect_sorted_rows(refresh.warehouse["fact_bookings"], "booking_code") == [
        ("B1",),
        ("B2",),
        ("B3",),
    ]


def test_bookings_are_not_shuffled_by_room_when_room_keys_can_be_broadcast(
    spark, tmp_path
):
    labels = [sha512(b"%d" % n).hexdigest() for n in range(3000)]
    rooms = [(*room(n)[:2], label, *room(n)[3:]) for n, label in enumerate(labels)]
    bookings = [booking(label, room_id=n + 1) for n, label in enumerate(labels)]
    extract = inn(spark, tmp_path, rooms=rooms, bookings=bookings)
    refresh = Refresh(
        extract, warehouse_layer(spark, str(tmp_path / "warehouse")), JANUARY
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "30k"}):
        refresh.load(FACT_BOOKINGS.parents)
        facts_df = refresh.booking_facts(extract["bookings"], Scratch(spark, "test"))
        assert "hashpartitioning(room_id" not in get_query_plan(facts_df)
        assert collect_sorted_rows(facts_df.groupBy("reasons").count()) == [
            ("", 2999),
            ("room", 1),
        ]


def test_prefilter_is_skipped_when_payments_reference_most_bookings(spark, tmp_path):
    bookings = [
        (*booking(f"B{n}")[:-1], sha512(b"%d" % n).hexdigest()) for n in range(1000)
    ]
    payments = [payment(f"P{n}", f"B{n}") for n in range(996)]
    payments += [
        payment("P1", "B1"),
        payment(None),
        payment("lost", "B-1"),
        payment("bare", None),
    ]
    warehouse = warehouse_layer(spark, str(tmp_path / "warehouse"))
    refresh = Refresh(
        inn(spark, tmp_path, bookings=bookings, payments=payments), warehouse, JANUARY
    )
    refresh.load(FACT_PAYMENTS.parents)
    with logged_events(spark, tmp_path) as events:
        refresh.load([FACT_PAYMENTS], with_parents=False)
    # Expect three scans to detect hot keys (rooms, guests, bookings) and two for the join inputs.
    assert (count_rows_read(events) - refresh.calendar.days) // 1000 == 5
    fact_table = warehouse.tables["fact_payments"]
    assert fact_table.read().count() == 998
    assert collect_sorted_rows(set_aside(fact_table)) == [
        ("bare", "booking"),
        ("lost", "booking"),
    ]


def test_row_count_is_estimated_from_parquet_footers_without_spark_job(spark, tmp_path):
    folder = tmp_path / "my 100% table"
    spark.range(0, 500, numPartitions=3).write.parquet(str(folder))
    (folder / "empty.parquet").touch()
    stored = spark.read.schema("id bigint").parquet(str(folder))
    with logged_events(spark, tmp_path) as events:
        assert estimate_input_rows(stored) == 500
        assert estimate_input_rows(stored.union(spark.range(1))) is None
    assert not extract_query_plans(events)


def make_sequential_codes(spark, start, end):
    return spark.range(start, end).selectExpr("id", "'C' || id AS code")


def test_conflict_check_scans_only_batch_when_keys_exceed_stored_range(spark, tmp_path):
    with Scratch(spark, "test") as scratch:
        stored = scratch.save(make_sequential_codes(spark, 1000, 5000))
        batch = scratch.save(make_sequential_codes(spark, 5000, 5100))
        with logged_events(spark, tmp_path) as events:
            assert constraints.describe_key_conflicts(batch, stored, CODES) == ""
    assert count_rows_read(events) == 100


@pytest.mark.parametrize(
    ("offered", "taken"),
    [
        ([], {}),
        ([(None, None)], {}),
        ([(0, ""), (4, "C"), (6, "Z")], {}),
        ([(None, "B"), (None, "B"), (9, None)], {"code": 2}),
        ([(1, "Z"), (5, None), (9, "D")], {"id": 2, "code": 1}),
    ],
)
def test_key_conflicts_count_duplicates_and_ignore_nulls(spark, offered, taken):
    stored_rows = [(1, "B"), (1, "B"), (None, "D"), (5, None)]
    with Scratch(spark, "test") as scratch:
        batch, stored = (
            scratch.save(make_df(spark, CODES, *rows))
            for rows in (offered, stored_rows)
        )
        message = constraints.describe_key_conflicts(batch, stored, CODES)
    expected = (
        f"codes {key} is stored already ({count} rows)" for key, count in taken.items()
    )
    assert message == "; ".join(expected)


def test_not_null_check_scans_only_files_with_nulls(spark, tmp_path):
    folder = str(tmp_path / "codes")
    make_sequential_codes(spark, 0, 1000).write.parquet(folder)
    invalid_df = make_df(spark, CODES, (None, None), (-1, None), (-1, None))
    invalid_df.write.parquet(folder, mode="append")
    with logged_events(spark, tmp_path) as events:
        violations = collect_sorted_rows(
            constraints.violations({"codes": spark.read.parquet(folder)}, [CODES])
        )
    assert [row[1:] for row in violations] == [
        ("not_null code", "", 1),
        *[("not_null code", "-1", 1)] * 2,
        ("not_null id", "", 1),
        ("primary_key id", "-1", 2),
    ]
    assert count_rows_read(events) == 1003 + 3
