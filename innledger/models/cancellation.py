"""Predict cancellation probability from the features available at booking time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, exp, expr, lit, log, zeroifnull

from innledger.functions.dates import before_day
from innledger.functions.stays import CANCELLED, COMPLETED, NO_SHOW, has_status
from innledger.models.features import (
    TRAINING_CUTOFF,
    fit_linear,
    clamped_log1p,
    with_stay_features,
)
from innledger.operators.star import with_hotel, with_room
from innledger.sources.scratch import Scratch
from innledger.sources.sizing import broadcast_lookup

_PROFILE_COLUMNS = ("lead_days", "nights", "is_single", "category_code")
_FEATURES = (
    clamped_log1p("lead_days"),
    f"pow({clamped_log1p('lead_days')}, 2)",
    clamped_log1p("nights"),
    "is_single",
    "category_effect",
)
_PRIOR_BOOKINGS = 20
"""Prior weight, in bookings, for smoothing category cancellation rates towards the overall rate."""


def score_cancellations(
    bookings: DataFrame,
    rooms: DataFrame,
    hotels: DataFrame,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Return ``cancel_probability`` and ``was_cancelled`` for bookings made on or after the cutoff.

    Trains a logistic regression on earlier bookings with a known outcome. Bookings are first
    aggregated by feature values, so each iteration reads a table bounded by the date range.
    """
    room_categories = with_hotel(rooms, hotels, "category_code")
    features = with_stay_features(
        with_room(bookings, room_categories, "category_code", how="left")
    )
    features = features.withColumns(
        {"is_single": expr("guests_count = 1"), "was_cancelled": has_status(CANCELLED)}
    )
    is_before_cutoff = before_day("booked_at", cutoff)
    labelled = features.where(
        is_before_cutoff & has_status(COMPLETED, CANCELLED, NO_SHOW)
    )
    to_score = features.where(~is_before_cutoff)

    counts = Scratch(bookings.sparkSession, "training").save(
        labelled.groupBy(*_PROFILE_COLUMNS).agg(
            count("*").alias("weight"), count_if("was_cancelled").alias("cancelled")
        )
    )
    return _with_probability(to_score, counts).select(
        "booking_code", "cancel_probability", "was_cancelled"
    )


def _with_probability(to_score: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``cancel_probability``, using the smoothed overall rate if either class is missing."""
    cancelled = zeroifnull(F.sum("cancelled"))
    total = zeroifnull(F.sum("weight"))
    n_cancelled, n_examples = counts.select(cancelled, total).first()
    base_rate = (n_cancelled + 1) / (n_examples + 2)
    if n_cancelled in (0, n_examples):
        return to_score.withColumn("cancel_probability", lit(base_rate))

    rate = (cancelled + _PRIOR_BOOKINGS * base_rate) / (total + _PRIOR_BOOKINGS)
    effects = counts.groupBy("category_code").agg(
        log(rate / base_rate).alias("category_effect")
    )
    effects = broadcast_lookup(Scratch(counts.sparkSession, "effects").save(effects))
    training = counts.withColumn("label", expr("cancelled / weight"))
    log_odds = fit_linear(
        training.join(effects, "category_code", "left"), _FEATURES, "binomial"
    )
    return to_score.join(effects, "category_code", "left").withColumn(
        "cancel_probability", 1 / (1 + exp(-log_odds))
    )
