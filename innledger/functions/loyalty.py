"""Loyalty tier expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, expr, lit

# Loyalty programme tiers as (name, minimum points).
TIERS = (("Bronze", 0), ("Silver", 500), ("Gold", 2000), ("Platinum", 5000))


def loyalty_tier_sql(points_col: str, tiers: Sequence[tuple[str, int]] = TIERS) -> str:
    """Build a SQL expression that maps ``points_col`` to a tier name."""
    when_clauses = (
        f"WHEN {points_col} < {next_threshold} THEN '{name}'"
        for (name, _), (_, next_threshold) in zip(tiers, tiers[1:])
    )
    return f"CASE {' '.join(when_clauses)} ELSE '{tiers[-1][0]}' END"


def loyalty_tier(
    points_col: str = "loyalty_points", tiers: Sequence[tuple[str, int]] = TIERS
) -> Column:
    """Return the tier for a points balance. Negative balances map to the lowest tier."""
    return expr(loyalty_tier_sql(points_col, tiers))


def tier_level(tier_col: str = "loyalty_tier") -> Column:
    """Return the tier's level, starting at 1 for the lowest tier, or 0 for an unknown tier."""
    return array_position(lit([name for name, _ in TIERS]), col(tier_col))
