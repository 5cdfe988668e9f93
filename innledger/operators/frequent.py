"""Find frequent values (heavy hitters) in a single pass with bounded memory."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

_SKETCHES_PER_MERGE = 512


def frequent_values(rows: DataFrame, value: Column, share: float) -> DataFrame:
    """Return ``value``, ``estimate`` and exact ``row_count`` for values above ``share`` of rows.

    Estimates never undercount, and overcount by less than a quarter of ``share * row_count``.
    Each task builds one frequent-items sketch. The sketches are merged in two levels, so that no
    task has to read them all.
    """
    max_tracked = math.ceil(12 / share)
    top_k = math.ceil(2 / share)
    merged_sketch = (
        rows.select(value.alias("value"))
        .groupBy(expr(f"spark_partition_id() div {_SKETCHES_PER_MERGE}"))
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_tracked}) AS sketch"),
            expr("count(*) AS row_count"),
        )
        # Group by a constant so that empty input yields no rows; a global merge would fail on it.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            expr("sum(row_count) AS row_count"),
        )
    )
    return merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (value, estimate)",
        "row_count",
    ).where(col("estimate") > col("row_count") * share)
