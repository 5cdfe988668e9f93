"""Helpers for building small test tables and comparing results with reference SQL."""

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from innledger.schema.operational import FEEDS, OPERATIONAL_TABLES
from innledger.schema.spec import TableSpec
from innledger.sources.tables import Table

_ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def make_arrow_table(spec: TableSpec, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table cast to ``spec``. Dates, timestamps and decimals may be strings."""
    columns = {
        field.name: pa.array([row[i] for row in rows]).cast(
            _ARROW_TYPES[field.spark_type]
        )
        for i, field in enumerate(spec.fields)
    }
    return pa.table(columns)


def make_df(spark: SparkSession, spec: TableSpec, *rows: tuple) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.ddl())


def values(spark: SparkSession, columns: str, rows: str) -> DataFrame:
    return spark.sql(f"VALUES {rows} AS given({columns})")


def write_extract(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write the given rows as a Parquet extract. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for spec in OPERATIONAL_TABLES + FEEDS:
        arrow_table = make_arrow_table(spec, tables.get(spec.name, ()))
        pq.write_table(arrow_table, folder / f"{spec.name}.parquet")
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as plan:
        df.explain(mode)
    return plan.getvalue()


@contextmanager
def shuffled_columns() -> Iterator[set[str]]:
    """Capture the names of shuffled columns from the plans of Parquet writes in this block."""
    names = set()
    original_write = DataFrameWriter.parquet

    def record_and_write(
        writer: DataFrameWriter, *args: object, **options: object
    ) -> None:
        for exchange in re.findall(
            r"\) Exchange\nInput.*", get_query_plan(writer._df, "formatted")
        ):
            names.update(re.findall(r"(\w+)#", exchange))
        original_write(writer, *args, **options)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield names


@contextmanager
def logged_events(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Log this block's Spark events to ``folder`` and load them into the yielded list on exit."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    events = []
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield events
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events.extend(map(json.loads, (folder / "events").read_text().splitlines()))


def extract_query_plans(events: Sequence[dict]) -> str:
    return "\n".join(event.get("physicalPlanDescription", "") for event in events)


def count_rows_read(events: Sequence[dict]) -> int:
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)


def connect_duckdb(data_dir: str, **dataframes: DataFrame) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB with views of the extract's tables and the given DataFrames."""
    connection = duckdb.connect()
    for spec in OPERATIONAL_TABLES + FEEDS:
        connection.read_parquet(f"{data_dir}/{spec.name}.parquet").create_view(
            spec.name
        )
    for name, df in dataframes.items():
        connection.register(name, df.toArrow())
    return connection


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, key: str | None = None
) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB result of ``sql``.

    The surrogate ``key`` column only has to be positive and unique.
    """
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    if key:
        keys = actual[key].to_pylist()
        assert len(set(keys)) == len(keys)
        assert all(value > 0 for value in keys)
        actual = actual.drop_columns(key)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    expected_approx = [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in row
        )
        for row in _sorted_rows(expected)
    ]
    assert _sorted_rows(actual) == expected_approx


@contextmanager
def stop_before_publishing(table: Table) -> Iterator[None]:
    """Inject a failure between writing and publishing the table, and expect the job to raise."""
    failing_publish = patch.object(
        table, "publish", side_effect=OSError("stopped by the test")
    )
    with failing_publish, pytest.raises(OSError, match="stopped by the test"):
        yield


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
