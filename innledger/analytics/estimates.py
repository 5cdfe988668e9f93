"""Approximate aggregates that use fixed-size sketches to avoid shuffling every booking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
    year,
)

from innledger.functions.dates import month_start
from innledger.functions.stays import COMPLETED, has_nights, has_status, nightly_rate
from innledger.operators.frequent import frequent_values
from innledger.operators.star import with_hotel, with_room
from innledger.schema.spec import Field, TableSpec, text

GUEST_SKETCHES = TableSpec(
    "guest_sketches",
    (
        text("city_code"),
        text("stay_month"),
        Field("total_bookings", "bigint"),
        Field("guests", "binary"),
    ),
    key_width=2,
)

_SKETCH_LG_K = 13
"""Log2 of the HyperLogLog bucket count: up to about 8 KB per sketch, with 1.2% standard error."""

_PERCENTILE_ACCURACY = 1_000
"""Accuracy for ``percentile_approx``; the relative rank error is at most 1 / accuracy."""

_PERCENTILES = (10, 50, 90, 99)


def guest_sketches(
    bookings: DataFrame, rooms: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Build ``GUEST_SKETCHES`` rows, with one HyperLogLog sketch per city and check-in month."""
    # Hash the guest codes because the sketch ignores empty strings.
    guest_sketch = hll_sketch_agg(xxhash64("guest_code"), _SKETCH_LG_K)
    return (
        with_room(bookings, with_hotel(rooms, hotels, "city_code"), "city_code")
        .groupBy("city_code", month_start("check_in_date").alias("stay_month"))
        .agg(count("*").alias("total_bookings"), guest_sketch.alias("guests"))
        .withColumn("stay_month", date_format("stay_month", "yyyy-MM"))
    )


def unique_guests(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct guests by city and month, city, month and overall."""
    grain = get(lit(["city_month", "city", "month", "all"]), grouping_id().cast("int"))
    return (
        sketches.cube("city_code", "stay_month")
        .agg(
            grain.alias("grain"),
            F.sum("total_bookings").alias("total_bookings"),
            hll_sketch_estimate(hll_union_agg("guests")).alias("approx_guests"),
        )
        .fillna("all", ["city_code", "stay_month"])
        .select("grain", "city_code", "stay_month", "total_bookings", "approx_guests")
    )


def rate_percentiles(
    bookings: DataFrame, rooms: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Estimate completed stays' nightly rate percentiles per hotel category, room type and year."""
    stays = bookings.where(has_status(COMPLETED) & has_nights())
    group_keys = ["category_code", "room_type_code"]
    percentiles = percentile_approx(
        "rate", [p / 100 for p in _PERCENTILES], _PERCENTILE_ACCURACY
    )
    return (
        with_room(stays, with_hotel(rooms, hotels, "category_code"), *group_keys)
        .withColumn("rate", nightly_rate())
        .groupBy(*group_keys, year("check_in_date").cast("smallint").alias("year"))
        .agg(count("*").alias("bookings"), percentiles.alias("rates"))
        .withColumns(
            {f"rate_p{p}": get("rates", i) for i, p in enumerate(_PERCENTILES)}
        )
        .drop("rates")
    )


def frequent_guests(bookings: DataFrame, share: float = 0.002) -> DataFrame:
    """Find heavy-hitter guest accounts.

    Every account with more than ``share`` of all bookings is returned. False positives are
    possible, but never for an account below 3/4 of that threshold.
    """
    heavy_hitters = frequent_values(bookings, col("guest_code"), share)
    return heavy_hitters.toDF("guest_code", "approx_bookings", "all_bookings")
