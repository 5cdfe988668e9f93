"""Skew-tolerant lag and as-of join over ordered groups of any size.

A plain window sends a whole group to one task. This module samples range boundaries uniformly
from the table and splits each group into slices at its own boundaries. A group with a third of
the rows gets about a third of the boundaries, and most groups get none. Windows then run per
slice, with the one row each slice needs carried over from the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    size,
    sort_array,
    struct,
)

from innledger.sources.scratch import Scratch
from innledger.sources.sizing import is_small, get_shuffle_task_count

_BOUNDARIES_PER_TASK = 8


def with_previous(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``previous``: a struct of the ``order_by`` columns of the group's prior row, or null.

    ``order_by`` must be unique within a group.
    """
    # A boundary row ends its slice and is duplicated as the first row of the next one.
    slice_offset = expr(
        "explode(if(get(_cuts, _slice) = _position, array(0, 1), array(0)))"
    )
    slice_window = Window.partitionBy(*group_cols, expr("_slice + _lent")).orderBy(
        *order_by
    )
    return (
        _assign_range_slices(df, group_cols, order_by)
        .withColumn("_lent", slice_offset)
        .withColumn("previous", lag("_position").over(slice_window))
        .where("_lent = 0")
        .select(*df.columns, "previous")
    )


def as_of_join(
    df: DataFrame,
    states: DataFrame,
    key: str,
    time_col: str,
    id_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` from the latest state of each row's key at or before ``time_col``.

    ``states`` must contain the key, the value, the effective time ``since`` and an integer
    ``sequence`` that breaks timestamp ties. Rows that precede all states get null.
    """
    changes = states.selectExpr(
        key,
        "since AS _time",
        "false AS _is_row",
        "sequence AS _tie",
        f"struct({value_col}) AS _state",
    )
    probes = df.selectExpr(
        "*", f"{time_col} AS _time", "true AS _is_row", f"xxhash64({id_col}) AS _tie"
    )
    order_by = ["_time", "_is_row", "_tie"]
    events = _assign_range_slices(
        probes.unionByName(changes, allowMissingColumns=True), [key], order_by
    )

    running_window = Window.partitionBy(key, "_slice").orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        events.unionByName(
            _get_initial_slice_states(events, key), allowMissingColumns=True
        )
        .withColumn("_state", last("_state", ignorenulls=True).over(running_window))
        .where("_is_row")
        .select(*df.columns, f"_state.{value_col}")
    )


def _get_initial_slice_states(events: DataFrame, key: str) -> DataFrame:
    """Return the state carried into each later slice. Its null timestamp sorts it first."""
    final_states = (
        events.where("NOT _is_row AND _cuts IS NOT NULL")
        .groupBy(key, "_slice", size("_cuts").alias("_last_slice"))
        .agg(max_by("_state", "_position").alias("_state"))
    )
    next_change_slice = lead("_slice").over(Window.partitionBy(key).orderBy("_slice"))
    return (
        final_states.withColumn("_reach", coalesce(next_change_slice, "_last_slice"))
        .where("_slice < _reach")
        .selectExpr(key, "_state", "explode(sequence(_slice + 1, _reach)) AS _slice")
    )


def _assign_range_slices(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the sort key ``_position``, group boundaries ``_cuts`` and slice index ``_slice``."""
    with_position = df.withColumn("_position", struct(*order_by))
    positions = with_position.select(*group_cols, "_position")
    max_boundaries = (
        0
        if is_small(positions)
        else _BOUNDARIES_PER_TASK * get_shuffle_task_count(df.sparkSession)
    )
    sorted_positions = sort_array(collect_list("_position")).alias("_cuts")
    boundaries = (
        _sample_range_boundaries(positions, max_boundaries)
        .groupBy(*group_cols)
        .agg(sorted_positions)
    )
    sliced = with_position.join(
        broadcast(boundaries), list(group_cols), "left"
    ).withColumn("_slice", lit(0))
    # Unroll the binary search so it compiles into the same codegen stage as the join.
    for bit in reversed(range(max_boundaries.bit_length())):
        is_past_boundary = f"get(_cuts, _slice + {2**bit - 1}) < _position"
        sliced = sliced.withColumn(
            "_slice", expr(f"_slice + if({is_past_boundary}, {2**bit}, 0)")
        )
    return sliced


def _sample_range_boundaries(positions: DataFrame, max_boundaries: int) -> DataFrame:
    """Sample up to ``max_boundaries`` rows. They affect only partitioning, never the result."""
    if max_boundaries == 0:
        return positions.where("false")
    sampled = positions.sample(
        max_boundaries / max(positions.count(), max_boundaries), seed=0
    ).limit(max_boundaries)
    return Scratch(positions.sparkSession, "cuts").save(sampled)
