from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import expr

from innledger.models import queries
from innledger.models.cancellation import score_cancellations
from innledger.models.demand import forecast_arrivals
from innledger.models.pricing import predict_nightly_rates
from innledger.sources.layers import read_tables
from tests.inn import booking, hotel, inn, room
from tests.support import collect_sorted_rows, write_extract

PREDICTION_COLUMNS = {
    queries.cancellation_model: "cancel_probability",
    queries.nightly_rate_model: "predicted_rate",
    queries.demand_forecast: "forecast_arrivals",
    queries.guest_segments: "segment",
}


def as_pandas(df):
    return df.toArrow().to_pandas()


def mean_absolute_error(predicted, actual) -> float:
    return (predicted.astype(float) - actual.astype(float)).abs().mean()


def test_cancellation_scores_exceed_auc_threshold_and_are_calibrated(spark, sample_dir):
    scores_pdf = as_pandas(queries.cancellation_model(spark, sample_dir))
    num_cancelled = scores_pdf.was_cancelled.sum()
    ranks = scores_pdf.cancel_probability.rank()
    u_statistic = (
        ranks[scores_pdf.was_cancelled].sum() - num_cancelled * (num_cancelled + 1) / 2
    )
    assert u_statistic / (num_cancelled * (len(scores_pdf) - num_cancelled)) > 0.68
    assert scores_pdf.cancel_probability.mean() == pytest.approx(
        num_cancelled / len(scores_pdf), abs=0.03
    )


def test_predicted_rates_outperform_list_price_baseline(spark, sample_dir):
    rates_pdf = as_pandas(queries.nightly_rate_model(spark, sample_dir))
    baseline_mae = mean_absolute_error(rates_pdf.list_rate, rates_pdf.actual_rate)
    assert (
        mean_absolute_error(rates_pdf.predicted_rate, rates_pdf.actual_rate)
        < 0.6 * baseline_mae
    )


def test_forecasts_outperform_flat_baseline(spark, sample_dir):
    forecast_pdf = as_pandas(queries.demand_forecast(spark, sample_dir))
    baseline_mae = mean_absolute_error(
        forecast_pdf.baseline_arrivals, forecast_pdf.actual_arrivals
    )
    assert (
        mean_absolute_error(
            forecast_pdf.forecast_arrivals, forecast_pdf.actual_arrivals
        )
        < 0.7 * baseline_mae
    )


def test_forecast_preserves_per_hotel_seasonality(spark, tmp_path):
    monthly_arrivals = [
        (1, "2024-01", 60),
        (1, "2024-06", 6),
        (2, "2024-01", 30),
        (2, "2024-06", 300),
    ]
    bookings = [
        booking(
            f"B{room_id}-{month}-{n}",
            room_id=room_id,
            stay=(f"{month}-05", f"{month}-06"),
        )
        for room_id, month, arrivals in [
            *monthly_arrivals,
            (1, "2025-02", 3),
            (3, "2025-02", 1),
        ]
        for n in range(arrivals)
    ]
    rooms = [room(n, f"H{n}") for n in (1, 2, 3)]
    source = inn(spark, tmp_path, hotels=[hotel()], rooms=rooms, bookings=bookings)
    forecasts = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.demand_forecast(spark, source.path))
    }
    january, june = date(2025, 1, 1), date(2025, 6, 1)
    assert len(forecasts) == 12
    assert forecasts["H1", date(2025, 2, 1)][:2] == (3, 66 / 24)
    assert forecasts["H1", january][2] > 3 * forecasts["H1", june][2]
    assert forecasts["H2", june][2] > 3 * forecasts["H2", january][2]


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    guests_pdf = as_pandas(queries.guest_segments(spark, sample_dir))
    features = np.log1p(
        guests_pdf[["recency_days", "stays", "spend"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(guests_pdf.segment).transform("mean")
    assert set(guests_pdf.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() < 0.35 * (features**2).to_numpy().sum()


@pytest.mark.parametrize(
    ("model", "others", "column", "altered", "shown"),
    [
        (
            score_cancellations,
            ["rooms", "hotels"],
            "status_code",
            "if(year(booked_at) >= 2025, 'CANCELLED', status_code)",
            ["booking_code", "cancel_probability"],
        ),
        (
            predict_nightly_rates,
            ["rooms"],
            "total_price",
            "if(year(booked_at) >= 2025, 3 * total_price, total_price)",
            ["booking_code", "predicted_rate"],
        ),
        (
            forecast_arrivals,
            ["rooms"],
            "status_code",
            "if(year(check_in_date) >= 2025, 'CANCELLED', status_code)",
            ["hotel_code", "month_start", "forecast_arrivals"],
        ),
    ],
    ids=["cancellation", "pricing", "demand"],
)
def test_predictions_have_no_target_leakage(
    spark, odd_dir, model, others, column, altered, shown
):
    bookings_df, *other_dfs = read_tables(spark, odd_dir, "bookings", *others)
    original_predictions = collect_sorted_rows(model(bookings_df, *other_dfs), *shown)
    perturbed_predictions = collect_sorted_rows(
        model(bookings_df.withColumn(column, expr(altered)), *other_dfs), *shown
    )
    assert perturbed_predictions == [
        (*key, pytest.approx(value)) for *key, value in original_predictions
    ]


@pytest.mark.parametrize("query", PREDICTION_COLUMNS)
@pytest.mark.parametrize("history", ["odd", "two bookings", "none", "empty tables"])
def test_predictions_are_finite_and_non_negative(
    spark, odd_dir, tmp_path, query, history
):
    new_booking = booking(
        "new", stay=("2025-03-01", "2025-03-03"), booked_at="2025-02-01 00:00:00"
    )
    bookings_by_scenario = {
        "two bookings": [new_booking, booking(), booking("B2", status="CANCELLED")],
        "none": [new_booking],
    }
    if history in bookings_by_scenario:
        data_dir = inn(spark, tmp_path, bookings=bookings_by_scenario[history]).path
    else:
        data_dir = odd_dir if history == "odd" else write_extract(tmp_path)
    predictions = as_pandas(query(spark, data_dir))[PREDICTION_COLUMNS[query]]
    assert np.isfinite(predictions).all()
    assert (predictions >= 0).all()
