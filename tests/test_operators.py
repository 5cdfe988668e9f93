import random
from collections import Counter
from datetime import date, timedelta
from itertools import groupby

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql.functions import col, expr, lag, lit, spark_partition_id

from innledger.functions.dates import DateRange
from innledger.operators import merge
from innledger.operators.components import connected_components
from innledger.operators.constraints import (
    ConstraintError,
    validate_constraints,
    violations,
)
from innledger.operators.frequent import frequent_values
from innledger.operators.history import find_history_violations
from innledger.operators.joins import lookup, probing
from innledger.operators.keys import next_surrogate_keys, number_rows
from innledger.operators.nights import find_vacancy_intervals
from innledger.operators.ordered import as_of_join, with_previous
from innledger.operators.sieve import split_by_bloom_filter
from innledger.schema.operational import BOOKINGS, CITIES, COUNTRIES
from innledger.schema.spec import Field, TableSpec
from innledger.session import session_settings
from innledger.sources.scratch import Scratch
from innledger.sources.tables import Table
from tests.inn import booking
from tests.support import make_df, get_query_plan, collect_sorted_rows, values


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows, a third of them with key 0 and a few with a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 10 THEN id % 500 END AS k"
    return spark.range(6_000).selectExpr("id", key_expr)


def largest_task_share(spark, df) -> float:
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_ids = [
            row.task for row in df.withColumn("task", spark_partition_id()).collect()
        ]
    return max(Counter(partition_ids).values()) / len(partition_ids)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_reduces_skew_and_matches_plain_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(400).selectExpr("int(id) AS k", "-id AS v")
    joined_df = lookup(skewed, lookup_df, "k", "id", how)
    plain_join_df = skewed.join(lookup_df, "k", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(plain_join_df)
    assert "Broadcast" not in get_query_plan(joined_df)
    assert (
        largest_task_share(spark, joined_df)
        < 0.22
        < 1 / 3
        < largest_task_share(spark, plain_join_df)
    )


def test_small_batch_prefilters_large_table_with_semi_join(spark):
    existing_df = spark.range(5_000_000)
    batch_df = spark.range(4_999_998, 5_000_002)
    new_df = merge.filter_new_rows(batch_df, existing_df, "id")
    assert "LeftSemi, BuildRight" in get_query_plan(new_df)
    assert collect_sorted_rows(new_df) == [(5_000_000,), (5_000_001,)]


def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(spark):
    df = spark.range(100_000).selectExpr("int(nullif(id, 1)) AS k")
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, [col("k")], spark.range(0, 100_000, 10)
    )
    assert unmatched_df.where("k % 10 = 0").isEmpty()
    assert 10_000 <= candidates_df.count() == 100_000 - unmatched_df.count() < 10_100


@pytest.mark.parametrize(
    "recent, pushed", [(5, "In(id, ["), (500, "GreaterThan(id,100096)")]
)
def test_probe_matches_outlier_keys_and_pushes_down_predicates(
    spark, as_if_large, recent, pushed
):
    scratch = Scratch(spark, "probe")
    existing_df = scratch.save(spark.range(100_000))
    batch_df = scratch.save(
        spark.range(99_998, 99_998 + recent).union(spark.range(7, 8))
    )
    matched_df = probing(existing_df, batch_df, "id")
    assert collect_sorted_rows(matched_df) == collect_sorted_rows(
        existing_df.intersect(batch_df)
    )
    assert pushed in get_query_plan(matched_df, "formatted")


def test_frequency_estimates_are_within_error_bound(spark):
    df = spark.range(200_000).selectExpr("if(id % 50 < 3, id % 50 div 2, id + 9) AS v")
    frequencies = collect_sorted_rows(frequent_values(df, col("v"), share=0.015))
    assert [(value, row_count) for value, _, row_count in frequencies] == [
        (0, 200_000),
        (1, 200_000),
    ]
    for (_, estimate, _), exact in zip(frequencies, (8_000, 4_000)):
        assert exact <= estimate < exact + 0.015 * 200_000 / 4
    assert (
        collect_sorted_rows(frequent_values(df.where("v < 0"), col("v"), share=0.1))
        == []
    )


def test_deduplication_skips_existing_keys_and_keeps_first_batch_row(spark):
    existing_df = values(spark, "k, v", "('a', 'kept')")
    batch_df = values(
        spark, "k, v, n", "('a', 'x', 1), ('b', 'late', 3), ('b', NULL, 2)"
    )
    assert collect_sorted_rows(
        merge.deduplicate_new_rows(batch_df, existing_df, "k", "n")
    ) == [("b", None, 2)]
    assert collect_sorted_rows(
        merge.filter_new_rows(batch_df, existing_df, "k"), "n"
    ) == [(2,), (3,)]


def test_upsert_and_update_where(spark):
    existing_df = values(spark, "k, v", "('a', 1), ('b', 2), ('c', 3)")
    changes_df = values(spark, "k, v", "('a', NULL), ('d', 4)")
    upserted_df = merge.upsert(existing_df, changes_df, "k")
    assert collect_sorted_rows(upserted_df) == [
        ("a", None),
        ("b", 2),
        ("c", 3),
        ("d", 4),
    ]

    updates_df = values(spark, "k, wanted", "('a', 10), ('b', 20), ('z', 0)")
    updated_df = merge.update_where(
        existing_df, updates_df, "k", col("v") > 1, {"v": col("wanted")}
    )
    assert collect_sorted_rows(updated_df) == [("a", 1), ("b", 20), ("c", 3)]


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_consecutive_regardless_of_partitioning(spark, partitions):
    codes_df = (
        spark.range(3_000).selectExpr("string(id) AS code").repartition(partitions)
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = number_rows(
            codes_df, "code", "n", Scratch(spark, "test"), after=40
        )
    assert collect_sorted_rows(numbered_df, "n", "code") == list(
        enumerate(sorted(map(str, range(3_000))), 41)
    )


def test_surrogate_keys_are_unique_and_increasing_after_task_retries(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("stopped by the test")

    spec = TableSpec("keyed", (Field("key", "bigint"), Field("id", "bigint")))
    table = Table(spark, str(tmp_path), spec)
    for start in (0, 1_000):
        batch_df = spark.range(start, start + 1_000, numPartitions=3)
        flaky_df = batch_df.mapInArrow(fail_first_attempt, batch_df.schema)
        table.append(flaky_df.withColumn("key", next_surrogate_keys(table)))
    keys, ids = zip(*collect_sorted_rows(table.read()))
    assert len(set(keys)) == 2_000
    assert ids == tuple(range(2_000))


def test_with_previous_matches_lag_when_skewed_key_spans_partitions(
    spark, skewed, as_if_large
):
    df = skewed.withColumn("instant", lit(0))
    expected_lag = lag("id").over(Window.partitionBy("k").orderBy("instant", "id"))
    result_df = with_previous(df, ["k"], ["instant", "id"])
    assert collect_sorted_rows(result_df, "id", "previous.id") == collect_sorted_rows(
        df.select("id", expected_lag)
    )
    assert largest_task_share(spark, result_df) < 0.25


@pytest.mark.parametrize("state_count", [0, 6, 900])
def test_as_of_join_forward_fills_states_across_partitions(
    spark, skewed, as_if_large, state_count
):
    events_df = skewed.where("k IS NOT NULL").withColumn("at", expr("id div 40"))
    states_df = spark.range(state_count).selectExpr(
        "id % 2 AS k",
        "pmod(xxhash64(id), 150) AS since",
        "id AS sequence",
        "nullif(id, 2) AS v",
    )
    sorted_states = collect_sorted_rows(states_df)

    def get_value_as_of(key, event_time):
        prior_values = [
            v for k, since, _, v in sorted_states if k == key and since <= event_time
        ]
        return prior_values[-1] if prior_values else None

    joined_df = as_of_join(events_df, states_df, "k", "at", "id", "v")
    assert collect_sorted_rows(joined_df) == [
        (i, k, at, get_value_as_of(k, at))
        for i, k, at in collect_sorted_rows(events_df)
    ]
    assert largest_task_share(spark, joined_df) < 0.25


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain_df = spark.range(200).selectExpr("id AS a", "id + 1 AS b")
    star_df = spark.range(1_001, 1_400).selectExpr("1000L AS a", "id AS b")
    cycle_df = values(
        spark, "a, b", "(300, 301), (301, 302), (302, 300), (301, 300), (400, 400)"
    )
    components_df = connected_components(
        chain_df.union(star_df).union(cycle_df), Scratch(spark, "test")
    )
    component_groups = groupby(
        collect_sorted_rows(components_df, "component", "node"), key=lambda row: row[0]
    )
    assert sorted([node for _, node in rows] for _, rows in component_groups) == [
        list(range(201)),
        [300, 301, 302],
        [400],
        list(range(1_000, 1_400)),
    ]


def test_vacancy_intervals_match_unoccupied_nights(spark):
    def offset_to_date(offset):
        return date(2024, 1, 1) + timedelta(days=offset)

    randint = random.Random(3).randint
    starts = [randint(-5, 44) for _ in range(45)]
    stays = [
        (5, -9, 99),
        *((randint(0, 4), start, start + randint(-1, 6)) for start in starts),
    ]
    rows = (
        booking(room_id=room_id, stay=(offset_to_date(start), offset_to_date(end)))
        for room_id, start, end in stays
    )
    bookings_df = make_df(spark, BOOKINGS, *rows)

    expected = []
    for room_id in range(7):
        occupied_nights = {
            night
            for r, start, end in stays
            if r == room_id
            for night in range(start, end)
        }
        vacant_runs = (
            list(run)
            for is_occupied, run in groupby(range(40), occupied_nights.__contains__)
            if not is_occupied
        )
        expected += [
            (room_id, offset_to_date(run[0]), offset_to_date(run[-1] + 1))
            for run in vacant_runs
        ]
    rooms_df = spark.range(7).toDF("room_id")
    assert (
        collect_sorted_rows(
            find_vacancy_intervals(
                rooms_df, bookings_df, DateRange(offset_to_date(0), offset_to_date(39))
            )
        )
        == expected
    )


def test_reports_each_scd2_history_violation_type(spark):
    versions = """
        ('sound', 1, 4, false), ('sound', 5, 4, false), ('sound', 5, NULL, true),
        ('gap', 1, 3, false), ('gap', 5, NULL, true),
        ('overlap', 1, 5, false), ('overlap', 5, NULL, true),
        ('twice', 1, NULL, true), ('twice', 5, NULL, true),
        ('none', 1, 4, false), ('ended', 1, 4, true)
    """
    history_df = values(spark, "k, begins, ends, is_current", versions).selectExpr(
        "*",
        "date_from_unix_date(begins) AS eff_start_date",
        "date_from_unix_date(ends) AS eff_end_date",
    )
    assert collect_sorted_rows(find_history_violations(history_df, "k")) == [
        ("ended", "history open_end", 1),
        ("gap", "history gap", 1),
        ("none", "history current", 1),
        ("overlap", "history overlap", 1),
        ("twice", "history current", 1),
    ]


def test_reports_each_constraint_violation_type(spark):
    cities = [("T1", "Ansa", "ZZ"), ("T2", "Brel", None), ("T3", "Brel", "C1")]
    tables = {
        "countries": make_df(
            spark, COUNTRIES, ("C1", "Osk"), ("C1", "Vesland"), ("LONG", "Osk")
        ),
        "cities": make_df(spark, CITIES, *cities),
    }
    assert collect_sorted_rows(violations(tables, [COUNTRIES, CITIES])) == [
        ("cities", "foreign_key country_code", "ZZ", 1),
        ("cities", "not_null country_code", "T2", 1),
        ("countries", "length country_code", "LONG", 1),
        ("countries", "primary_key country_code", "C1", 2),
        ("countries", "unique country_name", "Osk", 2),
    ]
    with pytest.raises(ConstraintError, match="countries primary_key country_code"):
        validate_constraints(tables, [COUNTRIES])
