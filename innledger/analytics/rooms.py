"""Room inventory analytics: conflicts not caught by constraints, availability and occupancy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    expr,
    inline,
    struct,
    try_divide,
)

from innledger.functions.dates import DateRange
from innledger.functions.stays import has_nights, is_live, is_stayed, nights
from innledger.operators.joins import lookup, salted_many_to_many_join
from innledger.operators.nights import (
    clip_to_period,
    find_vacancy_intervals,
    compute_running_occupancy,
    split_by_month,
)
from innledger.operators.star import with_room
from innledger.plans.refresh import DEFAULT_CALENDAR
from innledger.sources.sizing import broadcast_lookup, repartition_if_small

PLANNING_YEAR = DateRange.years(2024, 2024)

_DAYS_PER_ROW = 8


def double_bookings(bookings: DataFrame) -> DataFrame:
    """Find pairs of live bookings for the same room that overlap by at least one night.

    Two stays overlap if and only if one starts on a night of the other, so the range join is
    binned by room and week. A bin holds at most seven non-overlapping stays, so the join cost
    scales with the overlapping pairs found rather than with the number of bookings per room.
    Skewed bins are salted across tasks; :func:`oversold_nights` returns a more compact result
    in those cases.
    """
    stays = bookings.where(is_live() & has_nights())
    stay_struct = "struct(check_in_date, booking_code, check_out_date, guest_code)"
    first_week = "floor(unix_date(check_in_date) / 7)"
    last_week = "floor(unix_date(check_out_date - 1) / 7)"
    arrivals = stays.selectExpr(
        "room_id", f"{stay_struct} AS late", f"{first_week} AS week"
    )
    weeks_expr = f"explode(sequence({first_week}, {last_week})) AS week"
    stays_by_week = stays.selectExpr("room_id", f"{stay_struct} AS early", weeks_expr)
    return (
        salted_many_to_many_join(
            arrivals, stays_by_week, ["room_id", "week"], "late.booking_code"
        )
        .where("early < late AND late.check_in_date < early.check_out_date")
        .selectExpr(
            "room_id",
            "least(early.booking_code, late.booking_code) AS booking_a",
            "greatest(early.booking_code, late.booking_code) AS booking_b",
            "late.check_in_date AS overlap_start",
            """datediff(least(early.check_out_date, late.check_out_date), late.check_in_date)
                AS overlap_nights""",
            "early.guest_code = late.guest_code AS same_guest",
        )
    )


def oversold_nights(bookings: DataFrame) -> DataFrame:
    """Find each interval in which a room is held by the same set of two or more live bookings.

    The result has at most two rows per booking, regardless of how many bookings overlap.
    """
    return (
        compute_running_occupancy(bookings.where(is_live()), "room_id")
        .where("stays_in_house > 1")
        .selectExpr(
            "room_id",
            "day AS first_night",
            "datediff(next_day, day) AS nights",
            "stays_in_house AS bookings",
        )
    )


def daily_front_desk_activity(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Count arrivals, departures and in-house guests per hotel and day.

    Only days with a check-in or check-out are included.
    """
    stays = with_room(bookings.where(is_live()), rooms, "hotel_code")
    return compute_running_occupancy(stays, "hotel_code").drop("next_day")


def over_capacity_bookings(
    bookings: DataFrame, rooms: DataFrame, room_types: DataFrame
) -> DataFrame:
    """Find live bookings over room capacity, and count the hotel's active rooms that fit them."""
    capacities = broadcast_lookup(room_types.select("room_type_code", "max_guests"))
    rooms_with_capacity = rooms.join(capacities, "room_type_code")
    live_bookings = bookings.where(is_live())
    over_capacity = with_room(
        live_bookings, rooms_with_capacity, "hotel_code", "room_type_code", "max_guests"
    ).where("guests_count > max_guests")
    # Each hotel's list has one entry per capacity, so it is bounded by the number of room types.
    inventory = (
        rooms_with_capacity.where("is_active")
        .groupBy("hotel_code", "max_guests")
        .count()
        .groupBy("hotel_code")
        .agg(collect_list(struct("max_guests", "count")).alias("sizes"))
    )
    suitable_counts = "filter(sizes, size -> size.max_guests >= guests_count).count"
    return lookup(over_capacity, inventory, "hotel_code", "booking_code").selectExpr(
        "booking_code",
        "hotel_code",
        "room_type_code",
        "guests_count",
        "max_guests",
        "int(guests_count) - max_guests AS excess",
        f"coalesce(aggregate({suitable_counts}, 0L, (sum, count) -> sum + count), 0) AS larger_rooms",
    )


def availability_calendar(
    rooms: DataFrame, bookings: DataFrame, period: DateRange = PLANNING_YEAR
) -> DataFrame:
    """Return vacant active room counts and their lowest price per hotel, room type and night.

    The nights in ``period`` are aggregated several to a row and exploded afterwards, so only the
    final step has one row per night.
    """
    booked_bitmasks = (
        split_by_month(clip_to_period(bookings.where(is_live()), period))
        .groupBy("room_id", "month_start")
        .agg(bit_or("night_bits").alias("taken_bits"))
    )
    active_rooms = repartition_if_small(
        rooms.where("is_active"), "room_id"
    ).withColumns({"check_in_date": period.start(), "check_out_date": period.end()})
    daily_aggs = ", ".join(
        f"""struct({bit} AS bit, sum(getbit(taken_bits, {bit})) AS blocked_rooms,
        min(if(getbit(taken_bits, {bit}) = 0, price_per_night, NULL)) AS lowest_free_price)"""
        for bit in range(_DAYS_PER_ROW)
    )
    return (
        split_by_month(active_rooms)
        .join(booked_bitmasks, ["room_id", "month_start"], "left")
        .withColumn("skipped", expr(f"explode(sequence(0, 30, {_DAYS_PER_ROW}))"))
        .withColumn("taken_bits", expr("shiftright(coalesce(taken_bits, 0), skipped)"))
        .groupBy("hotel_code", "room_type_code", "month_start", "night_bits", "skipped")
        .agg(count("*").alias("active_rooms"), expr(f"array({daily_aggs}) AS days"))
        .select("*", inline("days"))
        .where("getbit(night_bits, skipped + bit) = 1")
        .selectExpr(
            "hotel_code",
            "room_type_code",
            "date_add(month_start, skipped + bit) AS stay_date",
            "active_rooms",
            "blocked_rooms",
            "active_rooms - blocked_rooms AS free_rooms",
            "lowest_free_price",
        )
    )


def room_vacancy_gaps(
    rooms: DataFrame, bookings: DataFrame, period: DateRange = PLANNING_YEAR
) -> DataFrame:
    """Find each active room's intervals of consecutive vacant nights within ``period``."""
    active_rooms = rooms.where("is_active").select("room_id", "hotel_code")
    vacancies = find_vacancy_intervals(active_rooms, bookings.where(is_live()), period)
    return vacancies.withColumn("free_nights", datediff("free_until", "free_from"))


def hotel_monthly_kpis(
    bookings: DataFrame, rooms: DataFrame, period: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute occupancy, average daily rate and revenue per available room by hotel and month.

    A stay's price is prorated evenly across its nights, and each night is attributed to its own
    month. A double-booked room night counts only once toward occupancy.
    """
    stays_with_rate = bookings.where(is_stayed()).withColumn(
        "per_night", try_divide(col("total_price").cast("double"), nights())
    )
    room_month_totals = (
        split_by_month(clip_to_period(stays_with_rate, period))
        .groupBy("room_id", "month_start")
        .agg(
            expr("sum(bit_count(night_bits)) AS sold"),
            expr("bit_count(bit_or(night_bits)) AS occupied"),
            expr("sum(per_night * bit_count(night_bits)) AS earned"),
        )
    )
    capacity = rooms.groupBy("hotel_code").agg(
        count_if("is_active").alias("active_rooms")
    )
    return (
        room_month_totals.join(rooms.select("room_id", "hotel_code"), "room_id")
        .groupBy("hotel_code", "month_start")
        .agg(
            F.sum("sold").alias("sold_nights"),
            F.sum("occupied").alias("occupied_nights"),
            F.sum("earned").alias("revenue"),
        )
        .join(capacity, "hotel_code")
        .withColumn(
            "available_nights", expr("active_rooms * day(last_day(month_start))")
        )
        .selectExpr(
            "hotel_code",
            "month_start",
            "sold_nights",
            "occupied_nights",
            "available_nights",
            "revenue",
            "try_divide(100 * occupied_nights, available_nights) AS occupancy_pct",
            "try_divide(revenue, sold_nights) AS average_daily_rate",
            "try_divide(revenue, available_nights) AS revenue_per_available_room",
        )
    )
