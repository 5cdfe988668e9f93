"""Tests for the operational loads. The invalid records here are synthetic."""

from datetime import datetime

import pytest

from innledger.plans import corrections, load, queries
from innledger.plans.audit import ROW_COUNT_LOG, count_rows_by_origin
from innledger.schema.operational import CSV_RECORDS, GUEST_UPDATES, OPERATIONAL_TABLES
from innledger.sources.csv_files import write_csv
from innledger.sources.layers import Extract, clone_extract, operational_layer
from tests.inn import guest, inn, records
from tests.support import (
    assert_matches_sql,
    make_df,
    collect_sorted_rows,
    stop_before_publishing,
)

STAY_CSV_SUFFIX = "2024-05-01,2024-05-03,1,10.005,CONFIRMED,2024-04-01 09:00:00,"
SIGN_UP_CSV_SUFFIX = ",,,0,2024-01-01 00:00:00"


@pytest.fixture
def layer(spark, tmp_path):
    return clone_extract(inn(spark, tmp_path / "extract"), str(tmp_path / "layer"))


def make_csv_records_df(spark, *lines):
    return make_df(spark, CSV_RECORDS, *records(*lines))


@pytest.mark.parametrize(
    "query",
    [
        queries.load_deliveries,
        queries.load_all_or_nothing,
        queries.csv_to_quarterly_revenue,
    ],
)
def test_end_to_end_loads_match_sql(spark, odd_dir, sql, query):
    assert_matches_sql(query(spark, odd_dir), sql[query.__name__], odd_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.insert_ignore_bookings,
        queries.upsert_guests,
        queries.update_booking_statuses,
        queries.assign_keys,
    ],
)
def test_merges_match_sql(spark, data_dir, sql, query):
    assert_matches_sql(query(spark, data_dir), sql[query.__name__], data_dir)


@pytest.mark.parametrize("whole_files", [False, True])
def test_load_outcomes_match_sql_with_large_table_plans(
    spark, odd_dir, tmp_path, sql, as_if_large, whole_files
):
    extract = Extract(spark, odd_dir)
    layer = clone_extract(extract, str(tmp_path))
    outcomes_df = load.load_deliveries(
        layer, extract["csv_records"], whole_files=whole_files
    ).outcomes
    if whole_files:
        file_summary_df = load.summarize_files(outcomes_df).drop(
            "first_offender", "reason"
        )
        assert_matches_sql(file_summary_df, sql["load_all_or_nothing"], odd_dir)
    else:
        assert_matches_sql(
            outcomes_df.drop("file_name"), sql["load_deliveries"], odd_dir
        )


def test_every_record_gets_an_outcome_and_rerun_is_idempotent(spark, layer):
    cases = [
        ("bookings", f"B1,G2,1,{STAY_CSV_SUFFIX}", "inserted"),
        ("bookings", f"B1,G1,1,{STAY_CSV_SUFFIX}", "skipped"),
        ("bookings", f"B2,G3,1,{STAY_CSV_SUFFIX}", "orphan"),
        ("bookings", f"B2,G1,1,{STAY_CSV_SUFFIX}", "skipped"),
        ("bookings", f"B3,G1,one,{STAY_CSV_SUFFIX}", "bad_type"),
        ("bookings", f"B4,,1,{STAY_CSV_SUFFIX}", "missing_value"),
        (
            "bookings",
            f"B5,G1,1,{STAY_CSV_SUFFIX.replace('10.005', '-1')}",
            "failed_check",
        ),
        ("bookings", 'B6,"G1', "malformed"),
        ("guests", f"G2,Bo,Voss,bo@mail.example,{SIGN_UP_CSV_SUFFIX}", "inserted"),
        ("guests", f"G3,Cy,Voss,bo@mail.example,{SIGN_UP_CSV_SUFFIX}", "not_unique"),
        ("minibar", "1,water", "malformed"),
    ]
    batch_df = make_csv_records_df(spark, *((table, text) for table, text, _ in cases))
    result = load.load_deliveries(layer, batch_df)
    assert [
        row[1] for row in collect_sorted_rows(result.outcomes, "record_id", "outcome")
    ] == [outcome for *_, outcome in cases]
    assert dict(collect_sorted_rows(result.row_counts))["guests"] == 2

    with layer.expecting_no_change():
        load.load_deliveries(layer, batch_df)
    quarantined_df = load.quarantine(layer)
    assert collect_sorted_rows(
        quarantined_df, "target_table", "raw_text", "outcome"
    ) == sorted(case for case in cases if case[2] not in ("inserted", "skipped"))
    assert collect_sorted_rows(
        quarantined_df.where("detail IS NOT NULL"), "detail"
    ) == [
        ("guest_code: missing",),
        ("room_id: unreadable",),
        ("total_price",),
    ]
    assert layer.side_table(ROW_COUNT_LOG).read().count() == 20


def test_empty_load_logs_row_counts(spark, layer, caplog):
    with caplog.at_level("INFO", logger="innledger"):
        assert load.load_deliveries(
            layer, make_csv_records_df(spark)
        ).outcomes.isEmpty()
    assert "'guests': 1, 'bookings': 0" in caplog.text


def test_orphan_record_loads_after_parent_arrives(spark, layer):
    child = ("bookings", f"B1,G2,1,{STAY_CSV_SUFFIX}")
    load.load_deliveries(layer, make_csv_records_df(spark, child))
    with pytest.raises(
        RuntimeError, match="guests, bookings"
    ), layer.expecting_no_change():
        parent = ("guests", f"G2,Bo,Voss,bo@mail.example,{SIGN_UP_CSV_SUFFIX}")
        load.load_deliveries(layer, make_csv_records_df(spark, child, parent))
    assert collect_sorted_rows(layer["bookings"], "booking_code", "guest_code") == [
        ("B1", "G2")
    ]


def test_rerun_completes_interrupted_load(spark, layer):
    batch_df = make_csv_records_df(
        spark,
        ("payments", "P1,B1,5,cash,2024-04-01 10:00:00,f,"),
        ("bookings", f"B1,G2,1,{STAY_CSV_SUFFIX}"),
        ("guests", f"G2,Bo,Voss,bo@mail.example,{SIGN_UP_CSV_SUFFIX}"),
    )
    with stop_before_publishing(layer.tables["bookings"]):
        load.load_deliveries(layer, batch_df)
    reopened_layer = operational_layer(spark, layer.path)
    assert [
        reopened_layer[name].count() for name in ("guests", "bookings", "payments")
    ] == [2, 0, 0]

    load.load_deliveries(reopened_layer, batch_df)
    assert collect_sorted_rows(
        count_rows_by_origin(reopened_layer).where("inserted_count > 0")
    ) == [
        ("bookings", 0, 1, 1, 1),
        ("guests", 1, 1, 2, 2),
        ("payments", 0, 1, 1, 1),
    ]
    assert load.quarantine(reopened_layer).isEmpty()


def test_duplicate_email_rejects_whole_file(spark, layer):
    batch_df = make_csv_records_df(
        spark,
        ("guests/a", f"G2,Bo,Voss,bo@mail.example,{SIGN_UP_CSV_SUFFIX}"),
        ("guests/a", f"G3,Cy,Voss,G1@mail.example,{SIGN_UP_CSV_SUFFIX}"),
        ("guests/b", f"G1,Changed,Voss,G1@mail.example,{SIGN_UP_CSV_SUFFIX}"),
        ("guests/b", f"G4,Di,Voss,di@mail.example,{SIGN_UP_CSV_SUFFIX}"),
    )
    for _ in range(2):
        load.load_deliveries(layer, batch_df, whole_files=True)
        assert collect_sorted_rows(layer["guests"], "guest_code", "first_name") == [
            ("G1", "Ana"),
            ("G4", "Di"),
        ]
        rejected_files_df = layer.side_table(load.REJECTED_FILES).read()
        assert collect_sorted_rows(rejected_files_df) == [
            ("guests/a.csv", "guests", 2, "not_unique")
        ]


def test_omitted_fields_use_defaults_when_enabled(spark, layer):
    batch_df = make_csv_records_df(
        spark,
        ("guests", "G2,Bo,Voss,bo@mail.example"),
        ("guests", "G3,Cy,Voss,cy@mail.example,,,,"),
    )
    now = datetime(2025, 8, 1, 9, 30)
    result = load.load_deliveries(layer, batch_df, defaults_at=now)
    outcomes = collect_sorted_rows(result.outcomes, "record_id", "outcome")
    assert outcomes == [(1, "inserted"), (2, "missing_value")]
    inserted_df = layer["guests"].where("guest_code = 'G2'")
    assert collect_sorted_rows(
        inserted_df, "phone", "loyalty_points", "registered_at"
    ) == [(None, 0, now)]


def test_rows_loaded_from_csv_match_source(spark, odd_dir, tmp_path):
    extract = Extract(spark, odd_dir)
    csv_dir = str(tmp_path / "csv")
    target_dir = str(tmp_path / "layer")
    for spec in OPERATIONAL_TABLES:
        write_csv(extract[spec.name], csv_dir, spec)
    load.load_csv_folder(spark, csv_dir, target_dir)

    layer = operational_layer(spark, target_dir)
    rejected_counts = dict(
        collect_sorted_rows(load.quarantine(layer).groupBy("target_table").count())
    )
    for name, table_df in layer.items():
        loaded_rows = collect_sorted_rows(table_df)
        source_rows = collect_sorted_rows(extract[name])
        assert loaded_rows
        assert set(loaded_rows) <= set(source_rows)
        assert len(loaded_rows) + rejected_counts.get(name, 0) == len(source_rows)


def test_csv_files_load_in_order_and_unique_conflict_keeps_smallest_key(
    spark, layer, tmp_path
):
    parts_dir = tmp_path / "csv" / "countries.csv"
    parts_dir.mkdir(parents=True)
    (parts_dir / "1.csv").write_text("code,name\nC9,Osk\nC5,First\nC5,Second\n")
    (parts_dir / "2.csv").write_text(
        "code,name\nC5,Third and in a longer file\nC2,Osk\n"
    )
    load.load_csv_folder(spark, str(parts_dir.parent), layer.path, reset=True)
    assert collect_sorted_rows(layer["countries"]) == [("C2", "Osk"), ("C5", "First")]
    assert layer["guests"].isEmpty()


def test_initial_load_reports_all_tables_and_cascades_rejections(
    spark, layer, tmp_path
):
    (tmp_path / "countries.csv").write_text("code,name\nC2,Osk\nC3,Osk\n")
    (tmp_path / "cities.csv").write_text("code,name,country\nT2,Brel,C3\n")
    load.load_deliveries(
        layer, make_csv_records_df(spark, ("rooms", "left over from an earlier load"))
    )
    report = collect_sorted_rows(
        load.run_initial_load(spark, str(tmp_path), layer.path)
    )
    assert len(report) == 10
    assert [row for row in report if any(row[1:])] == [
        ("cities", 0, 1, 0),
        ("countries", 1, 1, 0),
    ]


def test_whole_file_rejection_quarantines_records_once(spark, layer, tmp_path):
    (tmp_path / "countries.csv").write_text("code,name\nC2,Osk\nC2,Ignored\n")
    (tmp_path / "cities.csv").write_text("code,name,country\nT2,Brel,C2\nT3,Lost,C9\n")
    for _ in range(2):
        load.load_csv_folder(spark, str(tmp_path), layer.path, whole_files=True)
    assert collect_sorted_rows(layer["countries"], "country_name") == [
        ("Osk",),
        ("Vesland",),
    ]
    assert layer["cities"].count() == 1
    assert collect_sorted_rows(
        load.quarantine(layer), "line_no", "raw_text", "outcome"
    ) == [
        (2, "T2,Brel,C2", "file_refused"),
        (3, "T3,Lost,C9", "orphan"),
    ]


def test_latest_guest_update_is_applied_idempotently(spark, layer):
    updates_df = make_df(
        spark,
        GUEST_UPDATES,
        (
            1,
            *guest(points=700, country=None),
            "2024-02-01 00:00:00",
            "2024-02-01 00:00:00",
        ),
        (2, *guest(points=100), "2024-01-01 00:00:00", "2024-03-01 00:00:00"),
    )
    columns = ("loyalty_points", "country_code", "change_kind")
    for change_kind in ("updated", "unchanged"):
        applied_df = corrections.apply_guest_updates(
            layer.tables["guests"], updates_df.union(updates_df)
        )
        assert collect_sorted_rows(applied_df, *columns) == [(700, None, change_kind)]


@pytest.mark.parametrize("order", [(2, 0, 1), (1, 2, 0)])
def test_out_of_order_update_batches_match_single_batch(
    spark, odd_dir, tmp_path, order
):
    extract = Extract(spark, odd_dir)
    updates_df = extract["guest_updates"]
    guests_table = clone_extract(extract, str(tmp_path)).tables["guests"]
    for batch_index in order:
        corrections.apply_guest_updates(
            guests_table, updates_df.where(f"pmod(update_id, 3) = {batch_index}")
        )
    assert collect_sorted_rows(guests_table.read()) == collect_sorted_rows(
        corrections.get_updated_guests(extract["guests"], updates_df)
    )


def test_newer_noop_update_supersedes_older_update(spark, layer):
    june = "2024-06-01 00:00:00"
    may = "2024-05-01 00:00:00"
    for update in ((1, *guest(), june, june), (2, *guest(points=100), may, june)):
        corrections.apply_guest_updates(
            layer.tables["guests"], make_df(spark, GUEST_UPDATES, update)
        )
    assert collect_sorted_rows(layer["guests"], "loyalty_points") == [(0,)]
