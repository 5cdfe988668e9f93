"""Resolve double bookings by reassigning the later booking to a vacant room of the same type.

Rooms are pooled by hotel and room type, and each vacancy interval can be filled independently.
Vacancies are computed once, only for pools with displaced bookings, and are filled in one pass.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, unix_date

from innledger.functions.dates import DateRange
from innledger.functions.stays import has_nights, is_live
from innledger.operators.joins import lookup
from innledger.operators.nights import find_vacancy_intervals, split_by_month
from innledger.operators.packing import assign_stays_to_vacancies
from innledger.operators.star import with_room
from innledger.sources.scratch import Scratch

POOL_KEYS = ["hotel_code", "room_type_code"]
STAY_COLUMNS = ["booking_code", "room_id", "check_in_date", "check_out_date"]
ALL_TIME = DateRange(date.min, date.max)


def reassign_rooms(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return each displaced booking with its ``old_room_id`` and ``new_room_id``.

    A booking is displaced if it overlaps one made earlier for the same room. ``new_room_id`` is
    null only if no active room in its pool remains vacant for the entire stay.
    """
    scratch = Scratch(bookings.sparkSession, "reassignment")
    stays = bookings.where(is_live() & has_nights())
    displaced = scratch.save(
        with_room(_find_displaced_stays(stays, scratch), rooms, *POOL_KEYS)
    )
    active_rooms = rooms.where("is_active").select("room_id", *POOL_KEYS)
    pools = displaced.select(*POOL_KEYS).distinct()
    candidate_rooms = scratch.save(
        lookup(active_rooms, pools, POOL_KEYS, "room_id", "inner")
    )
    retained_stays = with_room(stays.select(*STAY_COLUMNS), candidate_rooms).join(
        displaced, "booking_code", "left_anti"
    )
    intervals = scratch.save(
        _to_intervals(
            find_vacancy_intervals(candidate_rooms, retained_stays, ALL_TIME), displaced
        )
    )
    assignments = assign_stays_to_vacancies(
        intervals, POOL_KEYS, "booking_code", "room_id", scratch
    )
    return displaced.selectExpr(
        "booking_code", "hotel_code", "room_id AS old_room_id"
    ).join(
        assignments.selectExpr("booking_code", "room_id AS new_room_id"),
        "booking_code",
        "left",
    )


def _find_displaced_stays(stays: DataFrame, scratch: Scratch) -> DataFrame:
    """Find stays that share at least one room night with a booking made earlier.

    Only room-months with more sold nights than occupied nights are exploded to one row per night.
    """
    room_month_keys = ["room_id", "month_start"]
    segments = split_by_month(stays.select(*STAY_COLUMNS, "booked_at"))
    oversold_months = scratch.save(
        segments.groupBy(*room_month_keys)
        .agg(
            expr(
                "sum(bit_count(night_bits)) > bit_count(bit_or(night_bits)) AS is_oversold"
            )
        )
        .where("is_oversold")
    )
    candidates = scratch.save(
        lookup(segments, oversold_months, room_month_keys, "booking_code", "inner")
    )
    allocated_nights = (
        candidates.selectExpr("*", "explode(sequence(0, 30)) AS bit")
        .where("getbit(night_bits, bit) = 1")
        .groupBy(*room_month_keys, "bit")
        .agg(expr("min(struct(booked_at, booking_code)).booking_code AS booking_code"))
        .groupBy("booking_code", "month_start")
        .agg(count("*").alias("nights_won"))
    )
    return (
        candidates.join(allocated_nights, ["booking_code", "month_start"], "left")
        .where("coalesce(nights_won, 0) < bit_count(night_bits)")
        .select(*STAY_COLUMNS)
        .distinct()
    )


def _to_intervals(vacancies: DataFrame, displaced: DataFrame) -> DataFrame:
    """Union vacancy intervals (with ``room_id``) and displaced stays (with ``booking_code``)."""
    vacancy_intervals = vacancies.select(
        *POOL_KEYS, *_epoch_day_bounds("free_from", "free_until"), "room_id"
    )
    stay_intervals = displaced.select(
        *POOL_KEYS,
        *_epoch_day_bounds("check_in_date", "check_out_date"),
        "booking_code"
    )
    return vacancy_intervals.unionByName(stay_intervals, allowMissingColumns=True)


def _epoch_day_bounds(start_col: str, end_col: str) -> tuple[Column, Column]:
    return unix_date(start_col).alias("begins"), unix_date(end_col).alias("ends")
