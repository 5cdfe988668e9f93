"""SCD Type 2 history: one row per dimension member version, with inclusive start and end dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    split,
    struct,
)

from innledger.functions.dates import date_literal
from innledger.functions.text import matching_condition_names
from innledger.operators.joins import prefilter_by_keys
from innledger.operators.keys import next_surrogate_keys
from innledger.operators.merge import update_where
from innledger.sources.scratch import Scratch
from innledger.sources.tables import Table


def current_versions(history: DataFrame) -> DataFrame:
    return history.where("is_current")


def detect_changes(
    source: DataFrame, history: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return source rows that have no current version or differ from it in a tracked column.

    ``supersedes`` is true for rows that replace a current version.
    """
    current = current_versions(history).select(
        key, struct(*tracked_cols).alias("_current")
    )
    return (
        source.join(prefilter_by_keys(current, source, key), key, "left")
        .where(~col("_current").eqNullSafe(struct(*tracked_cols)))
        .select(*source.columns, col("_current").isNotNull().alias("supersedes"))
    )


def open_versions(rows: DataFrame, run_date: date) -> DataFrame:
    """Mark each row as a current version, effective from the run date."""
    return rows.withColumns(
        {
            "eff_start_date": date_literal(run_date),
            "eff_end_date": lit(None).cast("date"),
            "is_current": lit(True),
        }
    )


def close_versions(
    history: DataFrame, members: DataFrame, key: str, run_date: date
) -> DataFrame:
    """Expire the members' current versions on the day before the run, even if they began later."""
    updates = {
        "eff_end_date": date_sub(date_literal(run_date), 1),
        "is_current": lit(False),
    }
    return update_where(history, members.select(key), key, col("is_current"), updates)


def merge_history(
    table: Table,
    source: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    run_date: date,
) -> None:
    """Merge ``source``, which must have one row per ``key``, into an SCD Type 2 table.

    Expired and new versions are published together, so every member always has a current version.
    Members missing from the source are left unchanged and are not rewritten.
    """
    table = table.pinned()

    def build_versions(rows: DataFrame) -> DataFrame:
        versions = open_versions(rows, run_date).withColumn(
            table.spec.key, next_surrogate_keys(table)
        )
        return versions.select(*table.spec.columns)

    if table.is_empty():
        table.append(build_versions(source))
        return
    with Scratch(table.spark, "history") as scratch:
        changes = scratch.save(detect_changes(source, table.read(), key, tracked_cols))
        if changes.isEmpty():
            return
        inserts = build_versions(changes)
        to_expire = changes.where("supersedes").select(
            key, lit(True).alias("is_current")
        )
        if to_expire.isEmpty():
            table.append(inserts)
        else:
            table.update(
                to_expire,
                lambda rows: close_versions(rows, to_expire, key, run_date).unionByName(
                    inserts
                ),
            )


def find_history_violations(history: DataFrame, key: str) -> DataFrame:
    """Return the number of affected ``rows`` per member and violated ``rule``.

    A member's versions must have no gaps or overlaps, and the last one, and no other, must be
    current and open-ended. Each window partition is bounded by the number of runs.
    """
    window = Window.partitionBy(key).orderBy(
        "eff_start_date", asc_nulls_last("eff_end_date")
    )
    violation_conditions = {
        "history current": "is_current != (next_start IS NULL)",
        "history open_end": "is_current != (eff_end_date IS NULL)",
        "history gap": "datediff(next_start, eff_end_date) > 1",
        "history overlap": "next_start <= eff_end_date",
    }
    return (
        history.withColumn("next_start", lead("eff_start_date").over(window))
        .withColumn(
            "rule", explode(split(matching_condition_names(violation_conditions), ","))
        )
        .where("rule != ''")
        .groupBy(key, "rule")
        .agg(count("*").alias("rows"))
    )


def versions_from_snapshots(
    snapshots: DataFrame, key: str, date_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Convert daily snapshots to versions, starting a new one whenever a tracked column changes.

    ``snapshots`` has at most one row per key and day, so the date range bounds each window
    partition.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    state = struct(*tracked_cols)
    return (
        snapshots.withColumn("_changed", ~lag(state).over(window).eqNullSafe(state))
        .where("_changed")
        .withColumn("eff_end_date", date_sub(lead(date_col).over(window), 1))
        .withColumn("is_current", col("eff_end_date").isNull())
        .withColumnRenamed(date_col, "eff_start_date")
        .drop("_changed")
    )
