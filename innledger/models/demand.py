"""Forecast monthly arrivals per hotel from hotel-level and group-level seasonality."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, broadcast, col, count, expr

from innledger.functions.dates import date_literal, months_apart
from innledger.functions.stays import is_live
from innledger.models.features import TRAINING_CUTOFF
from innledger.operators.star import with_room

HISTORY_MONTHS = 24

_SEASON_MONTHS = 3
"""Distance from the forecast's calendar month at which a past month's weight decays to zero."""

_PRIOR_ARRIVALS = 5
"""Prior weight, in arrivals, for smoothing a hotel's seasonality towards the group's."""


def forecast_arrivals(
    bookings: DataFrame,
    rooms: DataFrame,
    start: date = TRAINING_CUTOFF,
    months: int = 6,
) -> DataFrame:
    """Return forecast, flat baseline and actual arrivals per hotel and month, from ``start``.

    Each hotel is allocated its share of the group's arrivals in the same month a year earlier.
    That is scaled by the hotel's performance against this share around that time of year, which
    distinguishes winter resorts from summer ones without overfitting to monthly noise.
    """
    first_month = date_literal(start.replace(day=1))
    seasonal_weight = (
        f"greatest(1 - abs(pmod(step - target + 6, 12) - 6) / {_SEASON_MONTHS}, 0)"
    )
    since, until = (
        add_months(first_month, offset) for offset in (-HISTORY_MONTHS, months)
    )
    is_in_range = (col("check_in_date") >= since) & (col("check_in_date") < until)
    per_hotel = (
        with_room(bookings.where(is_live() & is_in_range), rooms, "hotel_code")
        .withColumn("step", months_apart("check_in_date", first_month))
        .groupBy("hotel_code", "step")
        .agg(count("*").alias("arrivals"))
        .selectExpr("*", f"explode(sequence(0, {months - 1})) AS target")
        .groupBy("hotel_code", "target")
        .agg(
            expr("sum(if(step < 0, arrivals, 0)) AS past"),
            expr(f"sum(if(step < 0, arrivals * {seasonal_weight}, 0)) AS in_season"),
            expr("sum(if(step = target % 12 - 12, arrivals, 0)) AS year_ago"),
            expr("sum(if(step = target, arrivals, 0)) AS actual_arrivals"),
        )
        .where("past > 0")
    )
    monthly_ratios = per_hotel.groupBy("target").agg(
        expr("sum(year_ago) / sum(past) AS group_year_ago"),
        expr("sum(in_season) / sum(past) AS group_in_season"),
    )
    hotel_factor = f"(in_season + {_PRIOR_ARRIVALS}) / (past * group_in_season + {_PRIOR_ARRIVALS})"
    return per_hotel.join(broadcast(monthly_ratios), "target").select(
        "hotel_code",
        add_months(first_month, "target").alias("month_start"),
        "actual_arrivals",
        expr(f"past / {HISTORY_MONTHS} AS baseline_arrivals"),
        expr(f"past * group_year_ago * {hotel_factor} AS forecast_arrivals"),
    )
