"""Compute room occupancy and vacancy without exploding bookings into one row per night."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    sequence,
)

from innledger.functions.dates import DateRange, month_start, months_apart
from innledger.functions.stays import has_nights


def clip_to_period(stays: DataFrame, period: DateRange) -> DataFrame:
    """Clip stays to the period, dropping those with no nights in it."""
    start, end = period.start(), period.end()
    return stays.where(
        has_nights() & (col("check_in_date") < end) & (col("check_out_date") > start)
    ).withColumns(
        {
            "check_in_date": greatest("check_in_date", start),
            "check_out_date": least("check_out_date", end),
        }
    )


def split_by_month(stays: DataFrame) -> DataFrame:
    """Explode stays into one row per occupied ``month_start``. Each needs at least one night.

    ``night_bits`` is a bitmask with bit ``d - 1`` set if the stay covers the night of day ``d``.
    A bitwise OR merges overlapping stays using a fixed-size aggregation buffer.
    """
    max_month_offset = months_apart(date_sub("check_out_date", 1), "check_in_date")
    start_bit = "greatest(datediff(check_in_date, month_start), 0)"
    end_bit = "least(datediff(check_out_date, month_start), day(last_day(month_start)))"
    return (
        stays.withColumn("_months_on", explode(sequence(lit(0), max_month_offset)))
        .withColumn(
            "month_start", add_months(month_start("check_in_date"), "_months_on")
        )
        .withColumn(
            "night_bits", expr(f"shiftleft(1L, {end_bit}) - shiftleft(1L, {start_bit})")
        )
        .drop("_months_on")
    )


def find_vacancy_intervals(
    rooms: DataFrame, stays: DataFrame, period: DateRange
) -> DataFrame:
    """Return one row per room and maximal interval of vacant nights in the period.

    An interval spans ``free_from`` (inclusive) to ``free_until`` (exclusive). Stays are
    pre-aggregated by room and check-in date, so each window partition has at most one row per day.
    """
    start, end = period.start(), period.end()
    occupied = clip_to_period(stays, period).select(
        "room_id", "check_in_date", "check_out_date"
    )
    # A sentinel stay at the end of the period closes each room's last vacancy.
    merged_stays = (
        occupied.union(rooms.select("room_id", end, end))
        .groupBy("room_id", col("check_in_date").alias("free_until"))
        .agg(F.max("check_out_date").alias("check_out_date"))
    )
    room_window = Window.partitionBy("room_id").orderBy("free_until")
    last_check_out = F.max("check_out_date").over(
        room_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = merged_stays.select(
        "room_id", coalesce(last_check_out, start).alias("free_from"), "free_until"
    )
    return rooms.join(gaps.where("free_from < free_until"), "room_id")


def compute_running_occupancy(stays: DataFrame, group_col: str) -> DataFrame:
    """Compute arrivals, departures and running occupancy per ``group_col`` and ``day``.

    Only days with a check-in or check-out appear; ``stays_in_house`` and ``guests_in_house`` apply
    until ``next_day``. Events are pre-aggregated, so each window partition has one row per day.
    """
    events = stays.where(has_nights()).selectExpr(
        group_col,
        "guests_count",
        "stack(2, check_in_date, 1, check_out_date, -1) AS (day, move)",
    )
    running_window = Window.partitionBy(group_col).orderBy("day")
    return (
        events.groupBy(group_col, "day")
        .agg(
            expr("count_if(move = 1) AS arrivals"),
            expr("count_if(move = -1) AS departures"),
            expr("sum(move * guests_count) AS guests_gained"),
        )
        .withColumn(
            "stays_in_house", F.sum(expr("arrivals - departures")).over(running_window)
        )
        .withColumn("guests_in_house", F.sum("guests_gained").over(running_window))
        .withColumn("next_day", lead("day").over(running_window))
        .drop("guests_gained")
    )
