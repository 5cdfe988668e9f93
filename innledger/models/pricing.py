"""Predict the expected nightly rate of a stay, to detect mispriced bookings."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    month,
    weekday,
)

from innledger.functions.dates import before_day
from innledger.functions.stays import has_nights, nightly_rate
from innledger.models.features import (
    TRAINING_CUTOFF,
    fit_linear,
    clamped_log1p,
    one_hot,
    with_stay_features,
)
from innledger.operators.star import with_room
from innledger.sources.scratch import Scratch

_PROFILE_COLUMNS = ("month", "weekday", "lead_days", "nights")
_FEATURES = (
    *one_hot("month", range(2, 13)),
    *one_hot("weekday", range(1, 7)),
    clamped_log1p("lead_days"),
    "least(greatest(lead_days, 0), 365) / 365",
    clamped_log1p("nights"),
    "nights >= 7",
)
_MAX_LOG_MARKUP = 1.5
"""Prices are clamped to within a factor of e^1.5 above or below the list price."""


def predict_nightly_rates(
    bookings: DataFrame, rooms: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return list, actual and predicted nightly rates for paid stays booked on or after the cutoff.

    Season, weekday, lead time and length of stay have multiplicative effects on the list price,
    so a linear regression is fitted to the log markup of earlier bookings.
    """
    paid_bookings = bookings.where(has_nights() & (col("total_price") > 0))
    stays = with_stay_features(
        with_room(paid_bookings, rooms, "price_per_night")
    ).withColumns(
        {"month": month("check_in_date"), "weekday": weekday("check_in_date")}
    )
    is_before_cutoff = before_day("booked_at", cutoff)
    list_rate = col("price_per_night")
    label = _clamp_log_markup(
        expr("ln(double(total_price) / nights / double(price_per_night))")
    )
    training = Scratch(bookings.sparkSession, "training").save(
        stays.where(is_before_cutoff & (list_rate > 0))
        .groupBy(*_PROFILE_COLUMNS)
        .agg(count("*").alias("weight"), avg(label).alias("label"))
    )
    log_markup = (
        lit(0.0) if training.isEmpty() else fit_linear(training, _FEATURES, "gaussian")
    )
    return stays.where(~is_before_cutoff).select(
        "booking_code",
        list_rate.alias("list_rate"),
        nightly_rate().alias("actual_rate"),
        (list_rate * exp(_clamp_log_markup(log_markup))).alias("predicted_rate"),
    )


def _clamp_log_markup(log_markup: Column) -> Column:
    return greatest(least(log_markup, lit(_MAX_LOG_MARKUP)), lit(-_MAX_LOG_MARKUP))
