import pytest

from innledger.quality import queries
from innledger.session import session_settings
from tests.inn import booking, guest, inn, records
from tests.support import (
    assert_matches_sql,
    get_query_plan,
    collect_sorted_rows,
    write_extract,
)

RECORD_QUERIES = [
    queries.csv_scan,
    queries.stage_payments,
    queries.apply_defaults,
    queries.check_types,
    queries.check_not_null,
    queries.check_row_rules,
    queries.check_primary_key,
    queries.check_foreign_key,
]
LOOKUP_QUERIES = [
    queries.check_unique,
    queries.ignored_changes,
    queries.check_fact_sources,
    queries.duplicate_stays,
    queries.overdue_statuses,
]
TABLE_QUERIES = [
    queries.check_stored_tables,
    queries.row_count_audit,
    queries.reconcile_facts,
    queries.stale_guest_versions,
]


@pytest.mark.parametrize("query", RECORD_QUERIES + LOOKUP_QUERIES + TABLE_QUERIES)
def test_checks_match_sql(spark, data_dir, sql, query):
    assert_matches_sql(query(spark, data_dir), sql[query.__name__], data_dir)


@pytest.mark.parametrize("query", LOOKUP_QUERIES)
def test_checks_match_sql_with_skew_handling(spark, odd_dir, sql, as_if_large, query):
    assert_matches_sql(query(spark, odd_dir), sql[query.__name__], odd_dir)


@pytest.mark.parametrize("query", LOOKUP_QUERIES)
def test_empty_tables_have_no_findings(spark, tmp_path, query):
    assert query(spark, write_extract(tmp_path)).isEmpty()


def test_active_duplicate_stays_reference_earliest_active_booking(spark, tmp_path):
    bookings = [
        booking("B1"),
        booking("B2", booked_at="2023-12-01 10:00:00"),
        booking("B3"),
        booking("B4", status="CANCELLED", booked_at="2023-01-01 10:00:00"),
        booking("B5", guest_code="G2"),
    ]
    duplicates_df = queries.duplicate_stays(
        spark, inn(spark, tmp_path, bookings=bookings).path
    )
    assert collect_sorted_rows(duplicates_df, "booking_code", "original_code") == [
        ("B1", "B2"),
        ("B3", "B2"),
    ]


@pytest.mark.parametrize("query", [queries.check_primary_key, queries.check_unique])
def test_small_batch_prefilters_existing_keys_with_semi_join(
    spark, tmp_path, sql, query
):
    conflicting_records = records(
        ("guests", "G7,Bo,Voss,G8@mail.example,,,,0,2024-01-01 00:00:00")
    )
    existing_guests = [guest(f"G{n}") for n in range(5_000)]
    path = inn(
        spark, tmp_path, guests=existing_guests, csv_records=conflicting_records
    ).path
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        findings_df = query(spark, path)
        assert "LeftSemi, BuildRight" in get_query_plan(findings_df)
        assert findings_df.count() == 1
        assert_matches_sql(findings_df, sql[query.__name__], path)


@pytest.mark.parametrize("query", RECORD_QUERIES)
def test_records_are_scanned_and_parsed_once(spark, sample_dir, query):
    assert get_query_plan(query(spark, sample_dir)).count("regexp_extract_all") == 1
