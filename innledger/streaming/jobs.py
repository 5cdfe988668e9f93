"""Streaming jobs that read a landing directory and write the operational and warehouse layers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from innledger.schema.operational import BOOKINGS, CSV_RECORDS, GUEST_UPDATES, PAYMENTS
from innledger.schema.spec import TableSpec
from innledger.sources.tables import Layer
from innledger.streaming import loads, totals, unpaid
from innledger.streaming.results import UpsertTable, ResultTable, RunningTotalsTable
from innledger.streaming.runner import run_available_now, read_landing

# The layers each job writes to. Jobs are named after the tables they maintain.
_OUTPUT_LAYERS_BY_JOB = {
    "bookings": ("operational",),
    "fact_payments": ("warehouse", "operational"),
    "facts": ("warehouse", "operational"),
    "guest_tiers": ("warehouse",),
    "daily_hotel_revenue": ("warehouse",),
    "unpaid_bookings": ("warehouse",),
}
JOBS = tuple(_OUTPUT_LAYERS_BY_JOB)


def get_result_tables(warehouse: Layer) -> dict[str, ResultTable]:
    """Return the tables written only by streaming jobs, stored under the warehouse path."""
    table_classes = {
        totals.GUEST_TIERS: UpsertTable,
        totals.DAILY_HOTEL_REVENUE: RunningTotalsTable,
        unpaid.UNPAID_BOOKINGS: UpsertTable,
    }
    return {
        spec.name: table_cls(warehouse.spark, f"{warehouse.path}/{spec.name}", spec)
        for spec, table_cls in table_classes.items()
    }


def build_job(
    name: str,
    landing_dir: str,
    operational: Layer,
    warehouse: Layer,
    files_per_batch: int | None = None,
    run_date: date | None = None,
) -> DataStreamWriter:
    """Build the named job, which streams Parquet files from ``landing_dir/<table>``."""

    def read_stream(spec: TableSpec) -> DataFrame:
        return read_landing(
            warehouse.spark, f"{landing_dir}/{spec.name}", spec, files_per_batch
        )

    result_table = get_result_tables(warehouse).get(name)
    match name:
        case "bookings":
            return loads.load_bookings(read_stream(CSV_RECORDS), operational)
        case "fact_payments" | "facts":
            specs = (BOOKINGS, PAYMENTS) if name == "facts" else (PAYMENTS,)
            streams = {spec.name: read_stream(spec) for spec in specs}
            return loads.load_both_layers(streams, operational, warehouse, run_date)
        case "guest_tiers":
            return totals.track_guest_tiers(read_stream(GUEST_UPDATES), result_table)
        case "daily_hotel_revenue":
            return totals.track_daily_revenue(
                read_stream(BOOKINGS), operational["rooms"], result_table
            )
        case "unpaid_bookings":
            streams = read_stream(BOOKINGS), read_stream(PAYMENTS)
            ledger = warehouse.side_table(unpaid.LEDGER)
            return unpaid.flag_unpaid_bookings(*streams, ledger, result_table)
    raise ValueError(f"{name} is not one of {', '.join(JOBS)}")


def run_job(
    name: str,
    landing_dir: str,
    operational: Layer,
    warehouse: Layer,
    files_per_batch: int | None = None,
    run_date: date | None = None,
) -> None:
    """Process files added since the job's last run, checkpointing alongside its output tables.

    If an output layer has been reset, the job uses a new checkpoint and reprocesses all files.
    """
    job = build_job(
        name, landing_dir, operational, warehouse, files_per_batch, run_date
    )
    output_layers = [
        operational if layer == "operational" else warehouse
        for layer in _OUTPUT_LAYERS_BY_JOB[name]
    ]
    reset_count = sum(layer.resets() for layer in output_layers)
    checkpoint_name = f"{name}-{reset_count}" if reset_count else name
    run_available_now(
        warehouse.spark, job, f"{output_layers[0].path}/_checkpoints/{checkpoint_name}"
    )
