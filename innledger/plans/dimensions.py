"""Build dimension rows from the operational tables, before surrogate keys are assigned."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    dayofmonth,
    dayofyear,
    expr,
    lit,
    month,
    quarter,
    weekofyear,
    year,
)

from innledger.functions.dates import (
    DateRange,
    date_key,
    day_name,
    iso_weekday,
    month_name,
)
from innledger.functions.loyalty import loyalty_tier
from innledger.functions.text import readable_label
from innledger.schema.warehouse import DIM_DATE
from innledger.sources.sizing import broadcast_lookup

_DAYS_PER_TASK = 100_000


def build_calendar(spark: SparkSession, date_range: DateRange) -> DataFrame:
    """Build one row per day. Weekdays and weeks follow ISO 8601; ``year`` is the calendar year."""
    date_col = "full_date"
    attributes = {
        "date_key": date_key(date_col),
        "day_of_week": iso_weekday(date_col),
        "day_name": day_name(date_col),
        "day_of_month": dayofmonth(date_col),
        "day_of_year": dayofyear(date_col),
        "week_of_year": weekofyear(date_col),
        "month_num": month(date_col),
        "month_name": month_name(date_col),
        "quarter": quarter(date_col),
        "year": year(date_col),
        "is_weekend": iso_weekday(date_col) >= 6,
        "is_holiday": lit(False),
    }
    return (
        spark.range(
            0, date_range.days, numPartitions=1 + date_range.days // _DAYS_PER_TASK
        )
        .select(date_add(date_range.start(), expr("int(id)")).alias(date_col))
        .withColumns(attributes)
        .selectExpr(
            *(f"CAST({f.name} AS {f.spark_type}) AS {f.name}" for f in DIM_DATE.fields)
        )
    )


def get_activity_date_range(
    bookings: DataFrame, payments: DataFrame
) -> DateRange | None:
    """Return the range covering all booking and payment dates, or None if there are none."""
    booking_dates = bookings.selectExpr(
        "explode(array(date(booked_at), check_in_date, check_out_date))"
    )
    dates = booking_dates.union(payments.selectExpr("date(payment_date)")).toDF("day")
    min_date, max_date = dates.selectExpr("min(day)", "max(day)").first()
    return DateRange(min_date, max_date) if min_date else None


def build_locations(cities: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the country name to each city, dropping cities with no matching country."""
    return cities.join(broadcast_lookup(countries), "country_code")


def build_hotels_with_location(
    hotels: DataFrame, hotel_categories: DataFrame, dim_location: DataFrame
) -> DataFrame:
    """Add the category and location key to each hotel, dropping hotels that fail either lookup."""
    return hotels.join(broadcast_lookup(hotel_categories), "category_code").join(
        broadcast_lookup(dim_location.select("city_code", "location_key")), "city_code"
    )


def build_guest_profiles(guests: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the loyalty tier and country name (null if unknown) to each guest."""
    guests_with_country = guests.join(
        broadcast_lookup(countries), "country_code", "left"
    )
    return guests_with_country.withColumn("loyalty_tier", loyalty_tier())


def build_payment_methods(payments: DataFrame) -> DataFrame:
    """Return the distinct payment methods in use, with display names."""
    codes = payments.select(col("payment_method").alias("method_code")).distinct()
    return codes.withColumn("method_name", readable_label("method_code"))
