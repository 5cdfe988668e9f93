"""Merge-on-read result tables with one row per key, updated incrementally by streaming jobs.

Each micro-batch appends only its changes, which are merged by key at read time. Once enough
batches have accumulated, they are compacted into one.
"""

from abc import ABC, abstractmethod
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from innledger.operators.merge import latest_per_key
from innledger.schema.spec import Field, TableSpec
from innledger.sources.tables import Table

BATCH_ID = Field("batch_id", "bigint")


def append_idempotent(table: Table, batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Append a micro-batch unless an interrupted run already wrote it, and return the stored rows.

    Batch IDs come from the stream's checkpoint, so keep or delete it together with the table.
    """
    existing_df = table.read(lineage=True).where(col(BATCH_ID.name) == batch_id)
    if table.is_empty() or existing_df.isEmpty():
        return table.append(
            batch_df.withColumn(BATCH_ID.name, lit(batch_id).cast(BATCH_ID.kind))
        )
    return existing_df


class ResultTable(ABC):
    _LINEAGE: tuple[Field, ...]

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, max_batches: int = 16
    ) -> None:
        self.spec = spec
        self._changes = Table(spark, path, replace(spec, lineage=self._LINEAGE))
        self._max_batches = max_batches

    def read(self) -> DataFrame:
        return self._merge(self._changes.read(lineage=True)).select(*self.spec.columns)

    def _fold_if_due(self) -> None:
        if len(self._changes.version().rows) > self._max_batches:
            self._changes.replace(self._merge(self._changes.read(lineage=True)))

    @abstractmethod
    def _merge(self, changes: DataFrame) -> DataFrame:
        """Merge the changes for each key into a single equivalent change."""


class UpsertTable(ResultTable):
    """Last-write-wins table with one row per key, so replaying a batch is idempotent."""

    _LINEAGE = (Field("revision", "bigint"), Field("is_deleted", "boolean"))

    def upsert(self, df: DataFrame, delete_if: Column | None = None) -> None:
        """Upsert ``df`` (at most one row per key) and delete the keys that match ``delete_if``."""
        lineage_cols = {
            "revision": lit(self._changes.version().number).cast("bigint"),
            "is_deleted": lit(False) if delete_if is None else delete_if,
        }
        self._changes.append(
            df.withColumns(lineage_cols).select(*self.spec.columns, *lineage_cols)
        )
        self._fold_if_due()

    def _merge(self, changes: DataFrame) -> DataFrame:
        return latest_per_key(changes, self.spec.primary_key, "revision").where(
            "NOT is_deleted"
        )


class RunningTotalsTable(ResultTable):
    """Result table that sums each non-key column by key across batches."""

    _LINEAGE = (BATCH_ID,)

    def add(self, subtotals: DataFrame, batch_id: int) -> None:
        append_idempotent(self._changes, subtotals.select(*self.spec.columns), batch_id)
        self._fold_if_due()

    def _merge(self, changes: DataFrame) -> DataFrame:
        measures = self.spec.fields[self.spec.key_width :]
        return changes.groupBy(*self.spec.primary_key).agg(
            *(
                F.sum(field.name).cast(field.kind).alias(field.name)
                for field in measures
            ),
            F.max(BATCH_ID.name).alias(BATCH_ID.name),
        )
