"""Entry points that train and apply the models directly on an extract."""

from pyspark.sql import DataFrame, SparkSession

from innledger.models.cancellation import score_cancellations
from innledger.models.demand import forecast_arrivals
from innledger.models.pricing import predict_nightly_rates
from innledger.models.segments import segment_guests
from innledger.sources.layers import read_tables


def cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cancellation risk for bookings made from 2025 onwards, training on earlier ones."""
    return score_cancellations(
        *read_tables(spark, data_dir, "bookings", "rooms", "hotels")
    )


def nightly_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict nightly rates for bookings made from 2025 onwards, training on earlier ones."""
    return predict_nightly_rates(*read_tables(spark, data_dir, "bookings", "rooms"))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each hotel's monthly arrivals for the first half of 2025 from 2023 and 2024 data."""
    return forecast_arrivals(*read_tables(spark, data_dir, "bookings", "rooms"))


def guest_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster guests into five segments by recency, frequency and spend."""
    return segment_guests(*read_tables(spark, data_dir, "bookings"))
