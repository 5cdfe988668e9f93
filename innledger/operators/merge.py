"""Merge a batch into a table by key: insert, insert-or-ignore, upsert and update."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, struct, when

from innledger.functions.text import matching_condition_names
from innledger.operators.joins import Keys, common_range, key_list, probing
from innledger.operators.sieve import split_join_candidates, split_by_bloom_filter
from innledger.sources.scratch import Scratch
from innledger.sources.sizing import broadcast_if_small, input_bytes, is_small


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def first_per_key(df: DataFrame, key: Keys, order_by: Keys) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts first."""
    return _one_per_key(df, key, order_by, "min_by")


def latest_per_key(df: DataFrame, key: Keys, order_by: Keys) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts last."""
    return _one_per_key(df, key, order_by, "max_by")


def _one_per_key(df: DataFrame, key: Keys, order_by: Keys, agg_func: str) -> DataFrame:
    """Deduplicate with an aggregate, so each task shuffles only one row per key."""
    key_cols = key_list(key)
    value_cols_sql = ", ".join(
        column for column in df.columns if column not in key_cols
    )
    agg_expr = expr(
        f"{agg_func}(struct({value_cols_sql}), struct({', '.join(key_list(order_by))})) AS _chosen"
    )
    return (
        df.groupBy(*key_cols)
        .agg(agg_expr)
        .select(*key_cols, "_chosen.*")
        .select(*df.columns)
    )


def filter_new_rows(batch: DataFrame, stored: DataFrame, key: Keys) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``stored``, without deduplicating them."""
    key_cols = key_list(key)
    return batch.join(
        probing(stored.select(*key_cols), batch, key_cols), key_cols, "left_anti"
    )


def filter_new_wide_rows(
    batch: DataFrame, stored: DataFrame, key: str, scratch: Scratch
) -> DataFrame:
    """Like :func:`filter_new_rows`, but shuffles less for wide rows that are cheap to rescan.

    Joins on the key column alone, then filters the full rows by either the new or the existing
    keys, whichever set is smaller.
    """
    if is_small(batch) or is_small(stored):
        return filter_new_rows(batch, stored, key)
    in_range = common_range(batch, stored, key)
    batch_keys = batch.where(in_range).select(key)
    stored_keys = probing(
        stored.where(in_range).selectExpr(key, "'old' AS _age"), batch_keys, key
    )
    keys_by_status = scratch.split(
        batch_keys.join(stored_keys, key, "left"), expr("nvl(_age, 'new')")
    )
    if "old" not in keys_by_status:
        return batch
    if "new" not in keys_by_status:
        return batch.where(~in_range)

    smaller_side = min(
        keys_by_status, key=lambda status: input_bytes(keys_by_status[status])
    )
    filter_keys = keys_by_status[smaller_side].select(key)
    candidates, unmatched = split_join_candidates(
        batch.where(in_range), [col(key)], filter_keys
    )
    if smaller_side == "new":
        new_rows = candidates.join(broadcast_if_small(filter_keys), key, "left_semi")
    else:
        new_rows = candidates.join(
            broadcast_if_small(filter_keys), key, "left_anti"
        ).unionByName(unmatched)
    return batch.where(~in_range).unionByName(new_rows)


def find_duplicate_keys(df: DataFrame, key: Keys) -> DataFrame:
    """Return the keys that occur more than once, treating nulls as equal."""
    return (
        df.groupBy(*key_list(key))
        .agg(count("*").alias("_n"))
        .where("_n > 1")
        .drop("_n")
    )


def deduplicate_new_rows(
    batch: DataFrame, stored: DataFrame, key: Keys, order_by: Keys
) -> DataFrame:
    """Return the first batch row for each key that is not in ``stored`` (insert-or-ignore)."""
    key_cols = key_list(key)
    stored_keys = probing(stored.select(*key_cols), batch, key_cols)
    return first_per_key(batch, key_cols, order_by).join(
        stored_keys, key_cols, "left_anti"
    )


def deduplicate_new_wide_rows(
    batch: DataFrame, stored: DataFrame, key: Keys, order_by: Keys, scratch: Scratch
) -> DataFrame:
    """Like :func:`deduplicate_new_rows`, for wide rows that are cheap to rescan.

    Compares the key columns first, to avoid shuffling rows whose key is both new and unique.
    """
    if is_small(batch):
        return deduplicate_new_rows(batch, stored, key, order_by)
    key_cols = key_list(key)
    stored_keys = probing(
        stored.where(common_range(stored, batch, key_cols[0])).select(*key_cols),
        batch,
        key_cols,
    )
    duplicate_keys = scratch.save(
        find_duplicate_keys(batch.select(*key_cols).union(stored_keys), key_cols)
    )
    if duplicate_keys.isEmpty():
        return batch
    candidates, unmatched = split_by_bloom_filter(
        batch, [col(name) for name in key_cols], duplicate_keys
    )
    return deduplicate_new_rows(
        scratch.save(candidates, wide=True), stored, key_cols, order_by
    ).unionByName(unmatched)


def upsert(stored: DataFrame, changes: DataFrame, key: Keys) -> DataFrame:
    """Return ``stored`` with ``changes`` upserted. ``changes`` must have one row per key."""
    return stored.join(changes, key_list(key), "left_anti").unionByName(
        changes.select(*stored.columns)
    )


def update_where(
    stored: DataFrame,
    updates: DataFrame,
    key: Keys,
    condition: Column,
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Apply ``assignments`` to rows that match ``updates`` and ``condition``; keep the rest as is.

    ``updates`` must have one row per key. Expressions may reference columns of both tables.
    """
    joined = stored.join(
        updates.withColumn("_requested", lit(True)), key_list(key), "left"
    )
    should_update = col("_requested") & condition
    updated_cols = {
        name: when(should_update, value).otherwise(col(name))
        for name, value in assignments.items()
    }
    return joined.withColumns(updated_cols).select(*stored.columns)


def pack_row_struct(df: DataFrame, key: Keys, struct_col: str) -> DataFrame:
    """Select the key and the full row as a struct, to avoid column name collisions in a join."""
    return df.select(*key_list(key), struct("*").alias(struct_col))


def differing_columns(columns: Iterable[str], struct_col: str) -> Column:
    """Return the names of the columns that differ from ``struct_col``'s fields (null-safe)."""
    return matching_condition_names(
        {name: f"NOT {name} <=> {struct_col}.{name}" for name in columns}
    )
