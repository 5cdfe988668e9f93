"""Row counts that every load and refresh writes to its layer's audit log."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from innledger.operators.constraints import row_counts
from innledger.operators.history import current_versions
from innledger.operators.merge import union_all
from innledger.schema.spec import Field, TableSpec, text
from innledger.schema.warehouse import DIM_GUEST
from innledger.sources.tables import Layer

ROW_COUNT_LOG = TableSpec(
    "row_count_log",
    (
        Field("counted_at", "timestamp"),
        text("table_name"),
        Field("row_count", "bigint"),
    ),
    key_width=2,
)

_log = logging.getLogger(__name__)


def get_audit_counts(layer: Layer) -> DataFrame:
    """Count the rows in each written table and, for the warehouse, the current guest versions."""
    tables = dict(layer)
    if DIM_GUEST.name in tables:
        tables["dim_guest_current"] = current_versions(tables[DIM_GUEST.name])
    return row_counts(tables)


def log_counts(layer: Layer) -> DataFrame:
    """Append the layer's audit counts to its log, and return them."""
    counts = (
        get_audit_counts(layer)
        .withColumn("counted_at", current_timestamp())
        .coalesce(1)
    )
    logged_counts = layer.side_table(ROW_COUNT_LOG).append(counts).drop("counted_at")
    if _log.isEnabledFor(logging.INFO):
        _log.info("rows in %s: %s", layer.path, dict(logged_counts.collect()))
    return logged_counts


def count_rows_by_origin(operational: Layer) -> DataFrame:
    """Count each table's initial rows, rows inserted by loads, total rows and distinct keys.

    Use this to verify that a restart did not write duplicates.
    """
    return union_all(
        table.read(lineage=True).selectExpr(
            f"'{name}' AS table_name",
            "count_if(record_id IS NULL) AS stored_count",
            "count(record_id) AS inserted_count",
            "count(*) AS row_count",
            f"count(DISTINCT {table.spec.key}) AS distinct_keys",
        )
        for name, table in operational.tables.items()
    )
