"""Revenue analytics by location and time: rankings, rollups, booking pace and cancellations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from innledger.functions.dates import month_start
from innledger.functions.money import TOTAL_TYPE, coalesce_zero, percent, total
from innledger.functions.stays import (
    CANCELLED,
    COMPLETED,
    NO_SHOW,
    has_status,
    is_live,
    lead_days,
)
from innledger.operators.joins import lookup
from innledger.operators.star import (
    filter_booking_facts_by_status,
    join_date_dimension,
    with_hotel,
    with_room,
)
from innledger.sources.sizing import broadcast_lookup
from innledger.sources.tables import Tables

PACE_DAYS = (90, 60, 30, 7, 0)


def top_hotels_per_month(
    bookings: DataFrame,
    rooms: DataFrame,
    hotels: DataFrame,
    cities: DataFrame,
    k: int = 3,
) -> DataFrame:
    """Return the top ``k`` hotels by live revenue, with share, per country and booking month."""
    market_keys = ["country_code", "booking_month"]
    revenue = (
        with_room(bookings.where(is_live()), rooms, "hotel_code")
        .groupBy("hotel_code", month_start("booked_at").alias("booking_month"))
        .agg(total("total_price").alias("gross_revenue"))
        .join(hotels.join(broadcast_lookup(cities), "city_code"), "hotel_code")
    )
    # Aggregate market totals separately. Computing them in the window would prevent Spark
    # from pushing the top-k limit down to each task before the shuffle.
    market_totals = revenue.groupBy(*market_keys).agg(
        total("gross_revenue").alias("market_revenue")
    )
    rank_window = Window.partitionBy(*market_keys).orderBy(
        desc("gross_revenue"), "hotel_code"
    )
    return (
        revenue.withColumn("revenue_rank", row_number().over(rank_window))
        .where(col("revenue_rank") <= k)
        .join(market_totals, market_keys)
        .select(
            *market_keys,
            "revenue_rank",
            "hotel_code",
            "hotel_name",
            "gross_revenue",
            percent("gross_revenue", "market_revenue", 1).alias("share_pct"),
        )
    )


def cancellation_by_lead_time(
    bookings: DataFrame, rooms: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Aggregate cancellations, no-shows and lost revenue by hotel category and lead time band."""
    lead_time = lead_days()
    lead_band = (
        when(lead_time < 7, "0-6")
        .when(lead_time < 30, "7-29")
        .when(lead_time < 90, "30-89")
        .otherwise("90+")
    )
    return (
        with_room(bookings, with_hotel(rooms, hotels, "category_code"), "category_code")
        .groupBy("category_code", lead_band.alias("lead_band"))
        .agg(
            count("*").alias("total_bookings"),
            count_if(has_status(CANCELLED)).alias("cancelled"),
            count_if(has_status(NO_SHOW)).alias("no_shows"),
            coalesce_zero(total("total_price", where=~is_live())).alias("lost_revenue"),
        )
        .withColumn(
            "cancellation_rate_pct",
            percent("cancelled", "total_bookings", 1, precision=4),
        )
    )


def revenue_waterfall(bookings: DataFrame) -> DataFrame:
    """Reconcile the different revenue definitions used by the reports, per stay month.

    The tier and room type reports use ``booked`` revenue. Monthly hotel revenue uses ``live``
    revenue, while the quarterly revenue and top guests reports use only ``completed`` revenue.
    """
    step_filters = {
        "booked": None,
        "cancelled": has_status(CANCELLED),
        "no_show": has_status(NO_SHOW),
        "live": is_live(),
        "still_open": is_live() & ~has_status(COMPLETED),
        "completed": has_status(COMPLETED),
    }
    return bookings.groupBy(month_start("check_in_date").alias("stay_month")).agg(
        *(
            coalesce_zero(total("total_price", condition)).alias(step)
            for step, condition in step_filters.items()
        )
    )


def booking_pace(
    bookings: DataFrame, rooms: DataFrame, days_before: Sequence[int] = PACE_DAYS
) -> DataFrame:
    """Compute on-the-books bookings and revenue per hotel and check-in month.

    Each value in ``days_before`` produces a snapshot that many days before the month starts.
    """
    stay_month = month_start("check_in_date")
    # Compute all snapshots in a single aggregation, then explode them into rows.
    snapshots = [
        struct(
            lit(days).alias("days_before"),
            count_if(col("days_ahead") > days).alias("bookings_on_books"),
            coalesce_zero(total("total_price", col("days_ahead") > days)).alias(
                "revenue_on_books"
            ),
        )
        for days in days_before
    ]
    return (
        with_room(bookings.where(is_live()), rooms, "hotel_code")
        .withColumn("days_ahead", datediff(stay_month, "booked_at"))
        .groupBy("hotel_code", stay_month.alias("stay_month"))
        .agg(array(*snapshots).alias("readings"), count("*").alias("final_bookings"))
        .select("hotel_code", "stay_month", inline("readings"), "final_bookings")
        .withColumn(
            "pace_pct", percent("bookings_on_books", "final_bookings", 1, precision=4)
        )
    )


def revenue_rollup(warehouse: Tables) -> DataFrame:
    """Roll up yearly completed stays and distinct guests by hotel, city, country and overall."""
    facts = filter_booking_facts_by_status(warehouse, has_status(COMPLETED))
    hotel_locations = warehouse["dim_hotel"].join(
        broadcast_lookup(warehouse["dim_location"]), "location_key"
    )
    levels = ["country_code", "city_code", "hotel_code"]
    stays = (
        join_date_dimension(facts, warehouse, "check_in_date_key")
        .groupBy("year", "hotel_key", "guest_key")
        .agg(
            count("*").alias("stays"),
            total("total_price").alias("total_price"),
            F.sum("nights").alias("nights"),
        )
    )
    for join_key, dimension in (
        ("hotel_key", hotel_locations.select("hotel_key", *levels)),
        ("guest_key", warehouse["dim_guest"].select("guest_key", "guest_code")),
    ):
        stays = lookup(
            stays,
            dimension,
            join_key,
            ["hotel_key", "guest_key"],
            "inner",
            profile=facts,
        )

    grouping_sets = [["year", *levels[:depth]] for depth in range(len(levels) + 1)]
    grain = """CASE WHEN hotel_code IS NOT NULL THEN 'hotel' WHEN city_code IS NOT NULL THEN 'city'
        WHEN country_code IS NOT NULL THEN 'country' ELSE 'all' END AS grain"""
    measures = {
        "bookings": F.sum("stays"),
        "total_revenue": total("total_price"),
        "total_nights": F.sum("nights"),
        "unique_guests": count_distinct("guest_code"),
    }
    return (
        stays.groupingSets(grouping_sets, "year", *levels)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .selectExpr(
            "year",
            grain,
            "coalesce(hotel_code, city_code, country_code, 'all') AS member_code",
            *levels,
            *measures,
        )
    )


def billed_vs_collected(warehouse: Tables) -> DataFrame:
    """Compare live revenue with net payments per hotel and month, with the running difference."""
    billed = join_date_dimension(
        filter_booking_facts_by_status(warehouse, is_live()),
        warehouse,
        "booked_date_key",
    )
    collected = join_date_dimension(
        warehouse["fact_payments"], warehouse, "payment_date_key"
    )
    entries = billed.select("hotel_key", "full_date", "total_price").unionByName(
        collected.select("hotel_key", "full_date", "net_amount"),
        allowMissingColumns=True,
    )
    running_window = Window.partitionBy("hotel_key").orderBy("month_start")
    return (
        entries.groupBy("hotel_key", month_start("full_date").alias("month_start"))
        .agg(
            coalesce_zero(total("total_price")).alias("billed"),
            coalesce_zero(total("net_amount")).alias("collected"),
        )
        .withColumn(
            "running_gap",
            F.sum(expr("billed - collected")).over(running_window).cast(TOTAL_TYPE),
        )
        .join(warehouse["dim_hotel"], "hotel_key")
        .select("hotel_code", "month_start", "billed", "collected", "running_gap")
    )
