"""Helpers for building small text DataFrames in tests. All data is synthetic."""

import random
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import collect_sorted_rows

INTERNAL_COLUMN_NAMES = (
    "key",
    "doc",
    "spans",
    "start",
    "score",
    "features",
    "label",
    "host",
    "a.b c",
)
"""Column names that the operators use internally, plus one that needs quoting."""


def table(
    spark: SparkSession, schema: str, rows: Sequence[tuple], n_partitions: int = 2
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(n_partitions)


def documents(
    spark: SparkSession, rows: Sequence[tuple], n_partitions: int = 2
) -> DataFrame:
    return table(spark, "doc_id bigint, text string", rows, n_partitions)


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_cols)),
    )


def generate_words(seed: int, n_words: int, distinct: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(distinct)}" for _ in range(n_words)]


def sort_rows(rows: Sequence[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def matches_sql(result: DataFrame, sql: str, data_dir: str) -> bool:
    """Return whether ``result`` has the same columns and rows as ``sql`` run in DuckDB."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages", "conversations"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(sql)
    return result.columns == expected.columns and collect_sorted_rows(
        result
    ) == sort_rows(expected.fetchall())
