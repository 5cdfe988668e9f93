"""Exact decimal arithmetic for amounts, averages and percentages."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    lit,
    nullifzero,
    when,
)

TOTAL_TYPE = "decimal(22,2)"
"""Data type for monetary totals."""


def ratio(
    numerator: Column | str, denominator: Column | str, places: int, precision: int = 18
) -> Column:
    """Divide integers or decimals, rounding half away from zero.

    Returns null if the denominator is 0. Spark's ``/`` and ``avg`` round to their own scale, so
    rounding again can be off by one in the last digit. To avoid double rounding, the quotient is
    truncated to ``places + 1`` decimals, which is enough to round correctly, then rounded once.
    """
    scale_factor = 10 ** (places + 1)
    scaled_quotient = call_function(
        "div", _as_column(numerator) * Decimal(scale_factor), nullifzero(denominator)
    )
    return (scaled_quotient * (Decimal(1) / scale_factor)).cast(
        f"decimal({precision},{places})"
    )


def percent(
    numerator: Column | str, denominator: Column | str, places: int, precision: int = 18
) -> Column:
    """Return ``100 * numerator / denominator``, rounded like :func:`ratio`."""
    return ratio(_as_column(numerator) * 100, denominator, places, precision)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount``, optionally filtered by ``where``. Returns null if no rows match."""
    filtered_amount = amount if where is None else when(where, _as_column(amount))
    return F.sum(filtered_amount).cast(TOTAL_TYPE)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null monetary total, such as a sum over no rows, with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def net_amount() -> Column:
    """Return a payment's ``amount``, negated for refunds."""
    return expr("if(is_refund, -amount, amount)")


def _as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column
