"""Open the operational layer, the warehouse, or a plain Parquet extract of the booking system."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from innledger.functions.loyalty import loyalty_tier_sql
from innledger.schema.operational import BOOKINGS, FEEDS, OPERATIONAL_TABLES
from innledger.schema.warehouse import WAREHOUSE_TABLES
from innledger.sources.files import Folder
from innledger.sources.tables import VERSIONS, Layer, Tables

LAYERS = {"operational": OPERATIONAL_TABLES, "warehouse": WAREHOUSE_TABLES}


class Extract(Mapping[str, DataFrame]):
    """A read-only folder with one ``<table>.parquet`` per operational table and feed."""

    _SPECS = {spec.name: spec for spec in OPERATIONAL_TABLES + FEEDS}

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(self._SPECS[name].ddl()).parquet(
            self.location(name)
        )

    def __iter__(self) -> Iterator[str]:
        return iter(self._SPECS)

    def __len__(self) -> int:
        return len(self._SPECS)

    def location(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read the named tables from an extract, in the requested order."""
    extract = Extract(spark, data_dir)
    return [extract[name] for name in table_names]


def operational_layer(spark: SparkSession, path: str) -> Layer:
    return Layer(spark, path, OPERATIONAL_TABLES)


def warehouse_layer(spark: SparkSession, path: str) -> Layer:
    return Layer(spark, path, WAREHOUSE_TABLES)


def open_source(spark: SparkSession, path: str) -> Tables:
    """Open the operational tables at ``path``, which may contain a layer or an extract."""
    is_layer = Folder(spark, f"{path}/{BOOKINGS.name}").has(VERSIONS)
    return operational_layer(spark, path) if is_layer else Extract(spark, path)


def clone_extract(extract: Extract, path: str) -> Layer:
    """Create an operational layer as a shallow clone of an extract, which is never modified."""
    layer = operational_layer(extract.spark, path)
    for name, table in layer.tables.items():
        table.clone(extract.location(name))
    return layer


def reset_layer(spark: SparkSession, name: str, path: str) -> Layer:
    """Recreate the ``operational`` or ``warehouse`` layer at ``path`` as empty typed tables."""
    layer = Layer(spark, path, LAYERS[name])
    layer.reset()
    return layer


def register_views(spark: SparkSession, operational: Tables, warehouse: Tables) -> None:
    """Register snapshots of both layers as temp views, and ``loyalty_tier(points)`` as a UDF."""
    for tables, specs in (
        (operational, OPERATIONAL_TABLES),
        (warehouse, WAREHOUSE_TABLES),
    ):
        for spec in specs:
            tables[spec.name].createOrReplaceTempView(spec.name)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION loyalty_tier(points INT) RETURNS STRING "
        f"RETURN {loyalty_tier_sql('points')}"
    )
