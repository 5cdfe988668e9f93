"""Load policies that decide which valid records are inserted into their target table.

A policy takes one table's staged records, each with a ``load_order``, and the stored tables, with
parent tables already loaded. It returns :class:`LoadDecisions`. Policies operate only on key
columns, and ``record_id`` is unique, so the wide records are joined once and that join cannot be
skewed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, row_number, when

from innledger.operators.joins import lookup, prefilter_by_keys
from innledger.operators.merge import (
    deduplicate_new_rows,
    first_per_key,
    find_duplicate_keys,
    union_all,
    filter_new_wide_rows,
)
from innledger.operators.sieve import should_use_bloom_filter, split_by_bloom_filter
from innledger.schema.spec import TableSpec
from innledger.sources.scratch import Scratch
from innledger.sources.sizing import broadcast_if_small, is_small
from innledger.sources.tables import Tables, create_empty_df

INSERTED = "inserted"
SKIPPED = "skipped"
ORPHAN = "orphan"
NOT_UNIQUE = "not_unique"
FILE_REJECTED = "file_refused"


@dataclass(frozen=True)
class LoadDecisions:
    listed: DataFrame
    """Explicit per-record decisions, with columns ``record_id`` and ``outcome``."""
    otherwise: str = SKIPPED
    """The default outcome for valid records that are not in ``listed``."""


LoadPolicy = Callable[[DataFrame, TableSpec, Tables, Scratch], LoadDecisions]


def first_record_decides(
    records: DataFrame, spec: TableSpec, stored: Tables, scratch: Scratch
) -> LoadDecisions:
    """Keep the first valid record per new key, resolving alternate key conflicts by load order."""
    return _classify_first_records(
        records, spec, stored, scratch, claim_order="load_order"
    )


def smallest_key_decides(
    records: DataFrame, spec: TableSpec, stored: Tables, scratch: Scratch
) -> LoadDecisions:
    """Like :func:`first_record_decides`, but the smallest primary key wins alternate key conflicts.

    This makes the result of loading an export independent of how its rows are split across files.
    """
    return _classify_first_records(records, spec, stored, scratch, claim_order=spec.key)


def first_loadable_decides(
    records: DataFrame, spec: TableSpec, stored: Tables, scratch: Scratch
) -> LoadDecisions:
    """Reject orphans before deduplicating, so a later record with the same key can still load.

    This matches the behavior across separate loads, so for a table without an alternate key the
    result does not depend on a stream's batch boundaries.
    """
    valid_keys = _select_valid_keys(records, spec)
    flagged = scratch.save(
        with_orphan_flag(valid_keys, spec, stored, profile=valid_keys)
    )
    new_records = deduplicate_new_rows(
        flagged.where("NOT is_orphan"), stored[spec.name], spec.key, "load_order"
    )
    orphans = flagged.where("is_orphan").select(
        "record_id", lit(ORPHAN).alias("outcome")
    )
    return LoadDecisions(
        _classify_new_records(new_records, spec, stored, "load_order").unionByName(
            orphans
        )
    )


def whole_files_only(
    records: DataFrame, spec: TableSpec, stored: Tables, scratch: Scratch
) -> LoadDecisions:
    """Reject a whole file on any violation. Valid records whose key is stored are exempt."""
    valid_keys = _select_valid_keys(records, spec, "file_name")
    stored_keys = stored[spec.name].select(spec.key, lit(True).alias("is_stored"))
    flagged = lookup(valid_keys, stored_keys, spec.key, "record_id")
    flagged = with_orphan_flag(flagged, spec, stored, profile=valid_keys)
    flagged = _with_conflict_flag(flagged, spec, stored[spec.name], valid_keys)
    violation_type = when(col("is_orphan"), ORPHAN).when(col("clashes"), NOT_UNIQUE)
    new_records = scratch.save(
        flagged.where("is_stored IS NULL").select(
            "record_id",
            "load_order",
            "file_name",
            spec.key,
            violation_type.alias("outcome"),
        )
    )

    violations = new_records.where("outcome IS NOT NULL")
    rejected_files = (
        violations.select("file_name")
        .union(records.where("fault IS NOT NULL").select("file_name"))
        .distinct()
        .withColumn("is_refused", lit(True))
    )
    candidates = lookup(
        new_records.where("outcome IS NULL"), rejected_files, "file_name", "record_id"
    )
    inserted = first_per_key(
        candidates.where("is_refused IS NULL"), spec.key, "load_order"
    )
    return LoadDecisions(
        violations.select("record_id", "outcome")
        .union(candidates.where("is_refused").select("record_id", lit(FILE_REJECTED)))
        .union(inserted.select("record_id", lit(INSERTED)))
    )


def _classify_first_records(
    records: DataFrame,
    spec: TableSpec,
    stored: Tables,
    scratch: Scratch,
    claim_order: str,
) -> LoadDecisions:
    """Classify the first valid record of each new key.

    An initial load inserts nearly all records and a rerun skips them, so list only the exceptions.
    """

    def classify(df: DataFrame) -> DataFrame:
        new_records = deduplicate_new_rows(df, target, spec.key, "load_order")
        return _classify_new_records(
            with_orphan_flag(new_records, spec, stored, df), spec, stored, claim_order
        )

    valid_keys = _select_valid_keys(records, spec)
    target = stored[spec.name]
    if is_small(valid_keys) or should_use_bloom_filter(target, valid_keys):
        return LoadDecisions(classify(valid_keys))
    if target.isEmpty():
        candidates = _find_candidate_violations(valid_keys, spec, stored, scratch)
        default_outcome = INSERTED
    else:
        candidates = filter_new_wide_rows(valid_keys, target, spec.key, scratch)
        default_outcome = SKIPPED
    candidates = scratch.save(candidates)
    if candidates.isEmpty():
        return LoadDecisions(
            create_empty_df(
                valid_keys.sparkSession, "record_id bigint, outcome string"
            ),
            default_outcome,
        )
    outcomes = classify(candidates)
    if default_outcome != SKIPPED:
        outcomes = candidates.select("record_id").join(outcomes, "record_id", "left")
    return LoadDecisions(
        scratch.save(outcomes.fillna({"outcome": SKIPPED})), default_outcome
    )


def _find_candidate_violations(
    valid_keys: DataFrame, spec: TableSpec, stored: Tables, scratch: Scratch
) -> DataFrame:
    """Find orphans and primary or alternate key duplicates, plus Bloom filter false positives."""
    violating_keys = [
        find_duplicate_keys(valid_keys, key)
        for key in (spec.primary_key, spec.alternate_key)
        if key
    ]
    for fk in spec.foreign_keys:
        fk_values = valid_keys.select(fk.column).dropna()
        parent_keys = stored[fk.parent.name].selectExpr(
            f"{fk.parent.key} AS {fk.column}"
        )
        parent_keys = broadcast_if_small(
            prefilter_by_keys(parent_keys, fk_values, fk.column)
        )
        violating_keys.append(
            fk_values.distinct().join(parent_keys, fk.column, "left_anti")
        )
    candidates = (
        split_by_bloom_filter(
            valid_keys, [*map(col, keys.columns)], scratch.save(keys)
        )[0]
        for keys in violating_keys
    )
    return union_all(candidates).distinct()


def _select_valid_keys(
    records: DataFrame, spec: TableSpec, *extra_cols: str
) -> DataFrame:
    fk_cols = (fk.column for fk in spec.foreign_keys)
    key_cols = dict.fromkeys([spec.key, *spec.alternate_key, *fk_cols])
    return records.where("fault IS NULL").select(
        "record_id", "load_order", *extra_cols, *key_cols
    )


def with_orphan_flag(
    df: DataFrame, spec: TableSpec, stored: Tables, profile: DataFrame
) -> DataFrame:
    """Add ``is_orphan``, true if any non-null foreign key has no match in its parent table."""
    df = df.withColumn("is_orphan", lit(False))
    for fk in spec.foreign_keys:
        parent_keys = stored[fk.parent.name].selectExpr(
            f"{fk.parent.key} AS {fk.column}", "true AS _found"
        )
        is_orphan = expr(f"is_orphan OR ({fk.column} IS NOT NULL AND _found IS NULL)")
        df = lookup(df, parent_keys, fk.column, "record_id", profile=profile)
        df = df.withColumn("is_orphan", is_orphan).drop("_found")
    return df


def _classify_new_records(
    new_records: DataFrame, spec: TableSpec, stored: Tables, claim_order: str
) -> DataFrame:
    """Assign outcomes to records that have distinct new keys and an ``is_orphan`` column."""
    outcome = when(col("is_orphan"), ORPHAN)
    if spec.alternate_key:
        candidates = new_records.where("NOT is_orphan")
        accepted = deduplicate_new_rows(
            candidates, stored[spec.name], spec.alternate_key, claim_order
        )
        accepted = accepted.selectExpr("record_id", "true AS is_owner")
        new_records = new_records.join(
            broadcast_if_small(accepted), "record_id", "left"
        )
        outcome = outcome.when(col("is_owner").isNull(), NOT_UNIQUE)
    return new_records.select("record_id", outcome.otherwise(INSERTED).alias("outcome"))


def _with_conflict_flag(
    df: DataFrame, spec: TableSpec, target: DataFrame, valid_keys: DataFrame
) -> DataFrame:
    """Add ``clashes``, true if the alternate key is stored or was used by another primary key.

    Once a second primary key uses an alternate key, that record and all later ones with the same
    alternate key conflict.
    """
    alternate_key = list(spec.alternate_key)
    if not alternate_key:
        return df.withColumn("clashes", lit(False))
    first_seen_window = Window.partitionBy(*alternate_key).orderBy("claimed_at")
    first_conflicts = (
        valid_keys.groupBy(*alternate_key, spec.key)
        .agg(F.min("load_order").alias("claimed_at"))
        .withColumn("turn", row_number().over(first_seen_window))
        .where("turn = 2")
    )
    conflict_keys = (
        first_conflicts.selectExpr(*alternate_key, "claimed_at", "false AS is_taken")
        .union(target.selectExpr(*alternate_key, "NULL", "true"))
        .groupBy(*alternate_key)
        .agg(
            F.min("claimed_at").alias("claimed_at"),
            bool_or("is_taken").alias("is_taken"),
        )
    )
    return (
        lookup(df, conflict_keys, alternate_key, "record_id", profile=valid_keys)
        .withColumn("clashes", expr("is_taken OR load_order >= claimed_at"))
        .drop("claimed_at", "is_taken")
    )
