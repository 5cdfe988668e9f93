"""Build a warehouse from an extract, in a single run or by replaying six months of loads.

Facts keep the guest version that was current when they were loaded, so a warehouse's contents
depend on when it was refreshed. An extract contains the initial guest snapshot plus a change
feed, which is enough to replay an initial run and a final run.
"""

from collections import ChainMap
from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, when

from innledger.functions.dates import before_day, date_literal
from innledger.plans.corrections import get_updated_guests
from innledger.plans.refresh import Refresh
from innledger.schema.spec import TableSpec
from innledger.sources.layers import Extract, clone_extract, warehouse_layer
from innledger.sources.scratch import Scratch
from innledger.sources.tables import Layer, Tables

INITIAL_RUN_DATE = date(2025, 1, 1)
FINAL_RUN_DATE = date(2025, 7, 1)


def create_temporary_warehouse(spark: SparkSession) -> Layer:
    """Create an empty warehouse under the checkpoint root for the application's lifetime."""
    return warehouse_layer(spark, Scratch(spark, "warehouse").path("tables"))


def create_temporary_operational(extract: Extract) -> Layer:
    """Create a writable copy of an extract for the application's lifetime."""
    return clone_extract(extract, Scratch(extract.spark, "operational").path("tables"))


def get_initial_snapshot(
    extract: Tables, cutoff_date: date = INITIAL_RUN_DATE
) -> Tables:
    """Return the tables with the initial guests, and bookings and payments before the cutoff."""
    filtered_tables = {
        "bookings": extract["bookings"].where(before_day("booked_at", cutoff_date)),
        "payments": extract["payments"].where(before_day("payment_date", cutoff_date)),
    }
    return ChainMap(filtered_tables, extract)


def get_final_snapshot(extract: Tables) -> Tables:
    """Return the full tables, with the change feed applied to the guests."""
    guests = get_updated_guests(extract["guests"], extract["guest_updates"])
    return ChainMap({"guests": guests}, extract)


def create_initial_run(extract: Tables, warehouse: Layer) -> Refresh:
    return Refresh(get_initial_snapshot(extract), warehouse, INITIAL_RUN_DATE)


def create_final_run(extract: Tables, warehouse: Layer) -> Refresh:
    return Refresh(get_final_snapshot(extract), warehouse, FINAL_RUN_DATE)


def get_run_number() -> Column:
    """Derive the run number from ``loaded_on``: 1 for the initial run and 2 for the final run."""
    return when(col("loaded_on") == date_literal(INITIAL_RUN_DATE), 1).otherwise(2)


def build_single_run_warehouse(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> Layer:
    """Load the given tables and their dimensions into a temporary warehouse in a single run."""
    warehouse = create_temporary_warehouse(spark)
    Refresh(Extract(spark, data_dir), warehouse, INITIAL_RUN_DATE).load(specs)
    return warehouse


def replay_warehouse_loads(
    spark: SparkSession, data_dir: str, *specs: TableSpec, repeat: bool = False
) -> Layer:
    """Replay the initial and final runs for the given tables into a temporary warehouse.

    With ``repeat``, rerun the final load to verify that it is idempotent.
    """
    extract = Extract(spark, data_dir)
    warehouse = create_temporary_warehouse(spark)
    create_initial_run(extract, warehouse).load(specs)
    final_run = create_final_run(extract, warehouse)
    final_run.load(specs)
    if repeat:
        with warehouse.expecting_no_change():
            final_run.load(specs)
    return warehouse
