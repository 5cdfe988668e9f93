"""Shared feature engineering and training helpers. Features are numeric SQL expressions."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from innledger.functions.stays import lead_days, nights

TRAINING_CUTOFF = date(2025, 1, 1)
"""Models are trained on data before this date and applied to the rest."""


def with_stay_features(bookings: DataFrame) -> DataFrame:
    """Add ``lead_days`` and ``nights``, both available at booking time."""
    return bookings.withColumns({"lead_days": lead_days(), "nights": nights()})


def clamped_log1p(value: str) -> str:
    """Return SQL for ``ln(1 + value)``, clamping negative inputs to 0."""
    return f"log1p(greatest(double({value}), 0))"


def one_hot(value: str, levels: Iterable[int]) -> list[str]:
    return [f"{value} = {level}" for level in levels]


def feature_vector(features: Iterable[str]) -> Column:
    """Assemble the features into a vector, encoding true as 1 and null as 0."""
    return array_to_vector(expr(f"array({', '.join(map(_as_double, features))})"))


def fit_linear(training: DataFrame, features: Sequence[str], family: str) -> Column:
    """Fit a generalized linear model and return its linear predictor as a column expression.

    Each row of ``training`` aggregates ``weight`` examples with identical features and holds their
    mean ``label``. This gives the same fit as the raw examples from a much smaller table.
    """
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=1e-4, tol=1e-4
    )
    model = estimator.fit(training.withColumn("features", feature_vector(features)))
    terms = (
        f"{coefficient!r}D * {_as_double(feature)}"
        for coefficient, feature in zip(model.coefficients.toArray().tolist(), features)
    )
    return expr(" + ".join(terms)) + model.intercept


def _as_double(feature: str) -> str:
    return f"coalesce(double({feature}), 0)"
