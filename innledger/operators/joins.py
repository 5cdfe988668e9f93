"""Joins that handle skewed keys.

A tour operator may account for a third of all bookings, and a master booking for a third of all
payments. Adaptive query execution splits skewed partitions only when both sides come directly from
a shuffle and the partition is already very large, so :func:`salted_join` salts hot keys explicitly.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    try_element_at,
    when,
    xxhash64,
)

from innledger.operators.frequent import frequent_values
from innledger.operators.sieve import should_use_bloom_filter, split_by_bloom_filter
from innledger.sources.scratch import Scratch
from innledger.sources.sizing import input_bytes, is_small, get_shuffle_task_count

MIN_HOT_ROWS = 10_000
"""Keys with fewer rows are not worth salting, regardless of their share of the table."""

_MIN_HOT_SHARE = 0.001
_SALT_BUCKETS_PER_TASK = 8
_STRAGGLERS = 100

Keys = str | Sequence[str]


def key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def prefilter_by_keys(table: DataFrame, wanted: DataFrame, on: Keys) -> DataFrame:
    """Prefilter ``table`` for a join to rows whose keys all occur in ``wanted``.

    The table is filtered during the scan, using a broadcast semi-join for small key sets or a
    Bloom filter for those too large to broadcast. This lets a batch be checked against a large
    table without shuffling that table. Non-matching rows may remain.
    """
    keys = wanted.select(*key_list(on))
    if is_small(table):
        return table
    if is_small(keys):
        return table.join(broadcast(keys), keys.columns, "left_semi")
    if should_use_bloom_filter(table, keys):
        return split_by_bloom_filter(table, [col(name) for name in keys.columns], keys)[
            0
        ]
    return table


def probing(table: DataFrame, wanted: DataFrame, on: Keys) -> DataFrame:
    """Apply :func:`prefilter_by_keys` to a stored table, also skipping files that cannot match.

    Codes mostly increase over time, so a batch has mainly recent codes and a few old ones. The
    lowest are pushed down as an IN list and the rest as a range, both checked against Parquet
    statistics. This runs one job over ``wanted``. If codes are unordered, no files are skipped.
    """
    filtered = prefilter_by_keys(table, wanted, on)
    if filtered is table:
        return table
    key = col(key_list(on)[0])
    sorted_keys = wanted.select(key).dropna().distinct().orderBy(key)
    lowest_keys = [value for (value,) in sorted_keys.limit(_STRAGGLERS).collect()]
    in_range = key > lowest_keys[-1] if len(lowest_keys) == _STRAGGLERS else lit(False)
    return filtered.where(key.isin(lowest_keys) | in_range)


def common_range(left: DataFrame, right: DataFrame, column: str) -> Column:
    """Return a range predicate on ``column`` that covers all values present in both tables."""
    return common_ranges(left, right, [column])[column]


def common_ranges(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> dict[str, Column]:
    """Return the :func:`common_range` of each column, scanning each table at most once.

    The larger table is scanned only within the ranges of the smaller one. If values increase over
    time, Parquet statistics allow older files to be skipped.
    """
    predicates = {name: col(name).isNotNull() for name in columns}
    for table in sorted((left, right), key=input_bytes):
        if not predicates:
            break
        values = [when(predicate, col(name)) for name, predicate in predicates.items()]
        filtered = table.where(reduce(or_, predicates.values()))
        bounds = filtered.agg(
            *(array(F.min(value), F.max(value)) for value in values)
        ).first()
        predicates = {
            name: predicate & col(name).between(lower, upper)
            for (name, predicate), (lower, upper) in zip(predicates.items(), bounds)
            if lower is not None
        }
    return {name: predicates.get(name, lit(False)) for name in columns}


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    row_id: Keys,
    how: str = "left",
    profile: DataFrame | None = None,
    prefilter: bool = True,
) -> DataFrame:
    """Join ``rows`` to a ``table`` that has at most one row per key. ``how`` is left or inner.

    Broadcasts the table if it is small, and uses :func:`salted_join` otherwise.
    """
    if is_small(table):
        return rows.join(broadcast(table), key_list(on), how)
    return salted_join(rows, table, on, row_id, how, profile, prefilter)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    row_id: Keys,
    how: str = "inner",
    profile: DataFrame | None = None,
    prefilter: bool = True,
) -> DataFrame:
    """Perform a left or inner join, salting hot keys to spread their ``rows`` across tasks.

    Rows are hashed into salt buckets by ``row_id``. Only the ``table`` rows of hot keys are
    replicated to each bucket.

    Detecting hot keys runs a job over the key columns. Pass ``profile`` to scan a cheaper table
    instead of ``rows``; it must contain all the same keys in the same proportions.

    Disable ``prefilter`` if the rows reference most of the table: :func:`prefilter_by_keys` would
    scan their keys again and filter out little.
    """
    keys = key_list(on)
    keys_df = (rows if profile is None else profile).select(*keys)
    salt_counts = {} if is_small(keys_df) else _hot_key_salt_counts(keys_df)
    if not salt_counts:
        return rows.join(
            prefilter_by_keys(table, keys_df, keys) if prefilter else table, keys, how
        )

    entries = ", ".join(
        f"{key}L, {n_buckets}" for key, n_buckets in salt_counts.items()
    )
    key_hash = xxhash64(
        *(col(key.name).try_cast(key.dataType) for key in keys_df.schema)
    )
    n_buckets = coalesce(try_element_at(expr(f"map({entries})"), key_hash), lit(1))
    salted = rows.withColumn("_piece", pmod(F.hash(*key_list(row_id)), n_buckets))
    replicated = table.withColumn("_piece", explode(sequence(lit(0), n_buckets - 1)))
    return salted.join(replicated, [*keys, "_piece"], how).drop("_piece")


def salted_many_to_many_join(
    rows: DataFrame, table: DataFrame, on: Keys, row_id: Keys
) -> DataFrame:
    """Perform a many-to-many inner join, salting each key according to its output row count.

    A key with a tiny share of the input can produce most of the output, so all keys are counted
    first.
    """
    keys = key_list(on)
    n_tasks = get_shuffle_task_count(rows.sparkSession)
    tagged_keys = rows.selectExpr(*keys, "true AS _left").union(
        table.selectExpr(*keys, "false")
    )
    target_buckets = (
        f"ceil(count_if(_left) / {10 * MIN_HOT_ROWS} * count_if(NOT _left))"
    )
    n_buckets = expr(
        f"least({target_buckets}, count_if(_left), {_SALT_BUCKETS_PER_TASK * n_tasks}) AS _pieces"
    )
    scratch = Scratch(rows.sparkSession, "pairs")
    hot_keys = scratch.save(
        tagged_keys.groupBy(*keys).agg(n_buckets).where("_pieces > 1")
    )
    if hot_keys.isEmpty():
        return rows.join(table, keys)

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        with_salt = lookup(df, hot_keys, keys, df.columns).withColumn(
            "_piece", expr(salt_sql)
        )
        # Fix the partition count, or AQE would coalesce partitions based on their small input size.
        return with_salt.drop("_pieces").repartition(n_tasks, *keys, "_piece")

    salted = add_salt(
        rows, f"pmod(hash({', '.join(key_list(row_id))}), nvl(_pieces, 1))"
    )
    replicated = add_salt(table, "explode(sequence(0, nvl(_pieces, 1) - 1))")
    return salted.join(replicated, [*keys, "_piece"]).drop("_piece")


def _hot_key_salt_counts(keys: DataFrame) -> dict[int, int]:
    """Return salt bucket counts by key hash, for keys with over half an average task's rows."""
    n_tasks = get_shuffle_task_count(keys.sparkSession)
    hot_keys = frequent_values(
        keys, xxhash64(*keys.columns), max(_MIN_HOT_SHARE, 0.5 / n_tasks)
    )
    return {
        key.value: math.ceil(
            _SALT_BUCKETS_PER_TASK * n_tasks * key.estimate / key.row_count
        )
        for key in hot_keys.collect()
        if key.estimate >= MIN_HOT_ROWS
    }
