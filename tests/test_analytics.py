import re
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

import pytest
from pyspark.sql.functions import spark_partition_id

from innledger.analytics import queries
from innledger.analytics.reassignment import reassign_rooms
from innledger.session import session_settings
from innledger.sources.layers import read_tables
from tests.inn import booking, inn, room
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    get_query_plan,
    collect_sorted_rows,
    write_extract,
)

SKEW_HANDLING_QUERIES = [
    queries.over_capacity_bookings,
    queries.duplicate_charges,
    queries.top_guests_per_hotel,
    queries.revenue_by_tier_at_booking,
]
EXACT_MATCH_QUERIES = [
    *SKEW_HANDLING_QUERIES,
    queries.double_bookings,
    queries.availability_calendar,
    queries.room_vacancy_gaps,
    queries.hotel_monthly_kpis,
    queries.top_hotels_per_month,
    queries.cancellation_by_lead_time,
    queries.booking_pace,
    queries.revenue_rollup,
    queries.billed_vs_collected,
    queries.booking_balances,
    queries.payment_method_growth,
    queries.tier_transitions,
    queries.guest_cohort_retention,
    queries.loyalty_tier,
    queries.oversold_nights,
    queries.front_desk_days,
    queries.receivables_aging,
    queries.revenue_waterfall,
]


@pytest.mark.parametrize("query", EXACT_MATCH_QUERIES)
def test_queries_match_reference_sql(spark, data_dir, sql, query):
    result = query(spark, data_dir)
    assert not re.search("Cartesian|NestedLoop|Python", get_query_plan(result))
    assert_matches_sql(result, sql[query.__name__], data_dir)


@pytest.mark.parametrize("query", SKEW_HANDLING_QUERIES)
def test_queries_match_reference_sql_with_skew_handling(
    spark, odd_dir, sql, as_if_large, query
):
    assert_matches_sql(query(spark, odd_dir), sql[query.__name__], odd_dir)


@pytest.mark.parametrize(
    "query", [queries.top_guests_per_hotel, queries.top_hotels_per_month]
)
def test_rankings_apply_group_limit_before_shuffle(spark, sample_dir, query):
    assert re.search(
        "WindowGroupLimit .* Partial", get_query_plan(query(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.guest_identity_clusters,
        queries.overbooking_reassignment,
        queries.approx_unique_guests,
        queries.approx_heavy_guests,
    ],
)
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    assert query(spark, write_extract(tmp_path)).isEmpty()


def test_double_bookings_splits_skewed_week(spark, tmp_path, sql, as_if_large):
    bookings = [
        booking(
            f"B{n}", stay=(f"2024-03-{10 + n % 3}", f"2024-03-{11 + n % 3 + n % 7}")
        )
        for n in range(60)
    ]
    path = inn(spark, tmp_path, bookings=bookings).path
    pairs = queries.double_bookings(spark, path)
    assert "_piece" in get_query_plan(pairs)
    assert_matches_sql(pairs, sql["double_bookings"], path)


def test_key_with_high_join_fanout_is_spread_across_partitions(spark, tmp_path):
    bookings = [booking(f"B{n}", room_id=max(n - 2998, 1)) for n in range(9000)]
    pairs = queries.double_bookings(spark, inn(spark, tmp_path, bookings=bookings).path)
    task_counts = (
        pairs.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    rows_per_task = [n for _, n in collect_sorted_rows(task_counts)]
    assert sum(rows_per_task) == 3000 * 2999 // 2
    assert max(rows_per_task) < sum(rows_per_task) / 3


def test_identity_clusters_match_reference_connected_components(spark, data_dir):
    (guests_df,) = read_tables(spark, data_dir, "guests")
    guests = collect_sorted_rows(
        guests_df, "guest_code", "email", "phone", "date_of_birth"
    )
    codes_by_match_key = defaultdict(list)
    for code, email, phone, birth_date in guests:
        email = email.strip(" ").translate(
            str.maketrans(ascii_uppercase, ascii_lowercase)
        )
        digits = re.sub("[^0-9]", "", phone or "")
        if email:
            codes_by_match_key[email].append(code)
        if birth_date and digits and not digits.endswith("0" * 7):
            codes_by_match_key[birth_date, digits].append(code)
    cluster_by_code = {code: {code} for code, *_ in guests}
    for codes in codes_by_match_key.values():
        merged = set().union(*(cluster_by_code[code] for code in codes))
        cluster_by_code.update(dict.fromkeys(merged, merged))

    assert max(map(len, cluster_by_code.values())) > 3
    assert collect_sorted_rows(queries.guest_identity_clusters(spark, data_dir)) == [
        (code, min(cluster), len(cluster))
        for code, cluster in sorted(cluster_by_code.items())
    ]


def assert_valid_relocations(relocations, data_dir, sql):
    """Assert that the relocations cover exactly the displaced bookings.

    Each assigned room must be available, and unassigned bookings must have no available room.
    """
    conn = connect_duckdb(data_dir, moves=relocations)
    displaced = conn.sql(sql["displaced_bookings"]).fetchall()
    assert [row[:3] for row in collect_sorted_rows(relocations)] == sorted(displaced)
    conn.sql("""
        CREATE TABLE free_for AS
        WITH held AS (
            SELECT booking_code, check_in_date, check_out_date,
                   if(old_room_id IS NULL, room_id, new_room_id) AS room_id
            FROM bookings LEFT JOIN moves USING (booking_code)
            WHERE status_code NOT IN ('CANCELLED', 'NO_SHOW') AND check_out_date > check_in_date)
        SELECT b.booking_code, free.room_id
        FROM moves JOIN bookings b USING (booking_code) JOIN rooms own USING (room_id)
        JOIN rooms free ON free.is_active AND free.hotel_code = own.hotel_code
            AND free.room_type_code = own.room_type_code
        WHERE NOT EXISTS (
            FROM held h WHERE h.room_id = free.room_id AND h.booking_code <> b.booking_code
                AND h.check_in_date < b.check_out_date AND b.check_in_date < h.check_out_date)
        """)
    violations_sql = """
        FROM moves m WHERE (new_room_id IS NOT NULL) <> EXISTS (
            FROM free_for f WHERE f.booking_code = m.booking_code
                AND f.room_id = coalesce(new_room_id, f.room_id))
    """
    assert conn.sql(violations_sql).fetchall() == []


def test_reassignment_is_valid(spark, data_dir, sql):
    assert_valid_relocations(
        queries.overbooking_reassignment(spark, data_dir), data_dir, sql
    )


def test_reassignment_fills_overbooked_pool_regardless_of_plan(
    spark, tmp_path, sql, request
):
    bookings = [
        booking(
            f"B{n}", stay=(f"2024-03-{10 + n % 9}", f"2024-03-{11 + n % 9 + n % 4}")
        )
        for n in range(70)
    ]
    path = inn(
        spark, tmp_path, rooms=[room(n) for n in range(1, 13)], bookings=bookings
    ).path
    relocations = reassign_rooms(*read_tables(spark, path, "bookings", "rooms"))
    assert_valid_relocations(relocations, path, sql)
    assert 0 < relocations.where("new_room_id IS NULL").count() <= 16
    request.getfixturevalue("as_if_large")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert collect_sorted_rows(
            queries.overbooking_reassignment(spark, path)
        ) == collect_sorted_rows(relocations)


def test_approx_unique_guests_are_within_error_bounds(spark, data_dir):
    exact_sql = """
        SELECT ['city_month', 'city', 'month', 'all'][1 + grouping(city_code, stay_month)],
               coalesce(city_code, 'all'), coalesce(stay_month, 'all'), count(*),
               count(DISTINCT guest_code)
        FROM (SELECT *, strftime(check_in_date, '%Y-%m') AS stay_month FROM bookings)
        JOIN rooms USING (room_id) JOIN hotels USING (hotel_code)
        GROUP BY CUBE (city_code, stay_month)
    """
    assert collect_sorted_rows(queries.approx_unique_guests(spark, data_dir)) == [
        (*cell, pytest.approx(guest_count, rel=0.05, abs=2))
        for *cell, guest_count in sorted(
            connect_duckdb(data_dir).sql(exact_sql).fetchall()
        )
    ]


def test_approx_percentiles_are_within_rank_error_bounds(spark, data_dir):
    exact_sql = """
        SELECT category_code, room_type_code, year(check_in_date), list(rate ORDER BY rate)
        FROM (SELECT *, check_out_date - check_in_date AS nights,
                     round((total_price * 1000)::BIGINT // nights * 0.001, 2) AS rate FROM bookings)
        JOIN rooms USING (room_id) JOIN hotels USING (hotel_code)
        WHERE status_code = 'COMPLETED' AND nights > 0
        GROUP BY ALL
    """
    groups = sorted(connect_duckdb(data_dir).sql(exact_sql).fetchall())
    estimates = collect_sorted_rows(queries.approx_rate_percentiles(spark, data_dir))
    for (*group, rates), row in zip(groups, estimates, strict=True):
        size = len(rates)
        assert row[:4] == (*group, size)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[4:]):
            ranks = (
                rank for rank, rate in enumerate(rates, start=1) if rate == estimate
            )
            assert (
                min(abs(rank - quantile * size) for rank in ranks) <= 0.005 * size + 1
            )


def test_approx_heavy_guests_are_within_error_bounds(spark, data_dir):
    exact_sql = "SELECT guest_code, count(*) FROM bookings GROUP BY ALL"
    exact_counts = dict(connect_duckdb(data_dir).sql(exact_sql).fetchall())
    total = sum(exact_counts.values())
    actual = collect_sorted_rows(queries.approx_heavy_guests(spark, data_dir))
    assert {code for code, *_ in actual} >= {
        code for code, n in exact_counts.items() if n > 0.002 * total
    }
    for code, estimate, reported_total in actual:
        assert exact_counts[code] >= 0.0015 * total
        assert exact_counts[code] <= estimate <= exact_counts[code] + 0.0005 * total
        assert reported_total == total
