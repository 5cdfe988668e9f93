"""End-to-end CLI tests, from CSV ingestion to reports. All rows are synthetic."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from innledger.cli import main
from innledger.plans.end_to_end import run_all
from innledger.plans.replay import (
    INITIAL_RUN_DATE,
    create_temporary_operational,
    create_temporary_warehouse,
)
from innledger.schema.operational import BOOKINGS, CSV_RECORDS, GUEST_UPDATES, PAYMENTS
from innledger.streaming.jobs import JOBS
from tests.inn import booking, guest, inn, payment, records
from tests.support import make_arrow_table, stop_before_publishing

FILES = {
    "countries": "C1,Vesland",
    "cities": "T1,Port Ansa,C1",
    "hotel_categories": "K1,Plain,",
    "hotels": 'H1,"Quay Inn, East",T1,K1,,,,14:00,12:00',
    "room_types": "Y1,Pair,2,",
    "rooms": "1,H1,101,Y1,1,99.5,True",
    "booking_statuses": "COMPLETED,Over,True",
    "guests": "G1,Ana,Voss,ana@mail.example,,,C1,2500,2020-01-01 00:00:00",
    "bookings": "B1,G1,1,2024-03-01,2024-03-03,1,2.01,COMPLETED,2024-01-01 10:00:00,",
    "payments": "P1,B1,2.01,cash,2024-01-01 11:00:00,False,\nP2,B1,1,shells,2024-01-01 11:00:00,f,",
}


def read_column(folder, name):
    return pq.read_table(folder)[name].to_pylist()


def test_csv_to_reports_end_to_end(spark, tmp_path, capsys):
    for table, lines in FILES.items():
        (tmp_path / f"{table}.csv").write_text(f"header\n{lines}\n")
    operational_args = ["--operational", str(tmp_path / "operational")]
    warehouse_path = str(tmp_path / "warehouse")
    layer_args = [*operational_args, "--warehouse", warehouse_path]

    assert main(["load-csv", str(tmp_path), *operational_args]) == 0
    assert (
        main(
            [
                "refresh",
                *layer_args,
                "--run-date",
                "2025-01-01",
                "--years",
                "2024",
                "2024",
            ]
        )
        == 0
    )
    assert "dim_guest_current" in capsys.readouterr().out

    main(
        [
            "report",
            "quarterly_revenue",
            *layer_args,
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert read_column(tmp_path / "report", "avg_nightly_rate") == [Decimal("1.01")]
    main(["quarantine", *operational_args, "--output", str(tmp_path / "refused")])
    assert read_column(tmp_path / "refused", "detail") == ["payment_method"]
    query = "SELECT loyalty_tier(g.loyalty_points) t FROM guests g JOIN dim_guest USING (email)"
    main(["sql", query, *layer_args, "--output", str(tmp_path / "tiers")])
    assert read_column(tmp_path / "tiers", "t") == ["Gold"]

    main(["report", "quarterly_revenue", *layer_args, "--years", "2025", "2026"])
    assert "Vesland" not in capsys.readouterr().out
    assert main(["validate", "warehouse", warehouse_path]) == 0

    main(["reset", "warehouse", warehouse_path])
    main(["compact", "warehouse", warehouse_path])
    assert f"{warehouse_path}/fact_bookings/batch-" in capsys.readouterr().out


def test_exit_code_reflects_rejected_files_and_violations(spark, tmp_path, capsys):
    guest_update = (1, *guest("G9"), "2024-01-01 00:00:00", "2024-01-01 00:00:00")
    extract = inn(
        spark,
        tmp_path,
        bookings=[booking(guest_code="G9")],
        guest_updates=[guest_update],
        csv_records=records(("countries", "too long,Osk")),
    )
    layer_path = create_temporary_operational(extract).path
    load_args = [
        "load-deliveries",
        extract.location("csv_records"),
        "--operational",
        layer_path,
    ]
    assert main([*load_args, "--whole-files"]) == 1
    assert main(["validate", "operational", layer_path]) == 1
    assert "foreign_key guest_code" in capsys.readouterr().out
    main(
        [
            "update-guests",
            extract.location("guest_updates"),
            "--operational",
            layer_path,
        ]
    )
    assert main(["validate", "operational", layer_path]) == 0


def test_updates_statuses_and_lists_rejected_rows(spark, tmp_path, capsys):
    cancellation = "B1,G1,1,2024-03-01,2024-03-03,1,200,CANCELLED,2024-01-01 10:00:00,"
    bookings = [booking(status="CONFIRMED"), booking("B2", room_id=9)]
    extract = inn(
        spark,
        tmp_path,
        bookings=bookings,
        csv_records=records(("bookings", cancellation)),
    )
    operational_args = ["--operational", create_temporary_operational(extract).path]
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]

    main(["update-statuses", extract.location("csv_records"), *operational_args])
    assert "updated" in capsys.readouterr().out
    assert main(["refresh", *operational_args, *warehouse_args, "--full-scan"]) == 0
    main(["set-aside", *warehouse_args, "--output", str(tmp_path / "aside")])
    assert pq.read_table(tmp_path / "aside").to_pylist() == [
        {"table_name": "fact_bookings", "row_code": "B2", "reasons": "room"}
    ]


def test_stages_files_and_restates_facts(spark, tmp_path, capsys):
    (tmp_path / "countries.csv").write_text("code,name\nC2,Osk\nshort\n")
    assert main(["stage-csv", str(tmp_path), str(tmp_path / "staging")]) == 0
    assert "malformed" in capsys.readouterr().out

    line = "B1,G1,1,2024-03-01,2024-03-03,1,9,CONFIRMED,2024-01-01 10:00:00,"
    corrections = records(("bookings", line))
    extract = inn(
        spark, tmp_path, bookings=[booking(status="CONFIRMED")], csv_records=corrections
    )
    warehouse = create_temporary_warehouse(spark)
    layer_args = [
        "--operational",
        create_temporary_operational(extract).path,
        "--warehouse",
        warehouse.path,
    ]
    assert main(["refresh", *layer_args]) == 0
    assert main(["restate", extract.location("csv_records"), *layer_args]) == 0
    assert warehouse["fact_bookings"].first().total_price == 9


def test_operational_report_accepts_options_and_runs_without_warehouse(
    spark, tmp_path, capsys
):
    operational_args = [
        "--operational",
        inn(spark, tmp_path, bookings=[booking()]).path,
    ]
    main(["report", "available_rooms", *operational_args])
    assert "Quay Inn" in capsys.readouterr().out
    date_args = ["--arrival", "2024-03-02", "--departure", "2024-03-09"]
    main(["report", "available_rooms", *operational_args, *date_args])
    assert "Quay Inn" not in capsys.readouterr().out
    with pytest.raises(SystemExit, match="--warehouse"):
        main(["report", "quarterly_revenue", *operational_args])


def test_lists_and_runs_queries_by_name(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "approx_heavy_guests" in capsys.readouterr().out
    main(["query", "booking_balances", inn(spark, tmp_path, bookings=[booking()]).path])
    assert "owed" in capsys.readouterr().out


def test_streaming_jobs_process_new_data_after_batch_run(spark, tmp_path):
    booking_line = "B2,G1,1,2024-05-01,2024-05-03,1,10,CONFIRMED,2024-04-01 09:00:00,"
    landing_rows = {
        CSV_RECORDS: records(("bookings", booking_line)),
        BOOKINGS: [booking("B2")],
        PAYMENTS: [payment("P1", "B2", amount="50.00")],
        GUEST_UPDATES: [
            (1, *guest(points=600), "2024-01-01 00:00:00", "2024-01-01 00:00:00")
        ],
    }
    for spec, rows in landing_rows.items():
        pq.write_to_dataset(
            make_arrow_table(spec, rows), tmp_path / "landing" / spec.name
        )
    extract = inn(spark, tmp_path / "extract")
    operational_path = create_temporary_operational(extract).path
    layer_args = [
        "--operational",
        operational_path,
        "--warehouse",
        str(tmp_path / "warehouse"),
    ]

    assert (
        main(
            [
                "run-all",
                extract.location("csv_records"),
                str(tmp_path / "reports"),
                *layer_args,
            ]
        )
        == 0
    )
    assert len(list((tmp_path / "reports").iterdir())) == 10
    for job in JOBS:
        assert main(["stream", job, str(tmp_path / "landing"), *layer_args]) == 0
    query = """
        SELECT concat_ws(' ', net_amount, shortfall, gross_revenue, t.loyalty_tier) AS found
        FROM fact_payments JOIN unpaid_bookings USING (booking_code)
        JOIN dim_hotel USING (hotel_key) JOIN daily_hotel_revenue USING (hotel_code)
        JOIN dim_guest USING (guest_key) JOIN guest_tiers t USING (guest_code)
    """
    main(["sql", query, *layer_args, "--output", str(tmp_path / "found")])
    assert read_column(tmp_path / "found", "found") == ["50.00 150.00 200.00 Silver"]


def test_failed_load_aborts_pipeline(spark, tmp_path):
    extract = inn(spark, tmp_path, csv_records=records(("countries", "C2,Osk")))
    operational = create_temporary_operational(extract)
    warehouse = create_temporary_warehouse(spark)
    with stop_before_publishing(operational.tables["countries"]):
        run_all(
            extract["csv_records"],
            operational,
            warehouse,
            str(tmp_path / "out"),
            INITIAL_RUN_DATE,
        )
    assert warehouse.tables["dim_date"].is_empty()
    assert not (tmp_path / "out").exists()
