"""End-to-end pipeline: load deliveries, refresh the warehouse and write the reports."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from innledger.functions.dates import DateRange
from innledger.plans.load import LoadResult, load_deliveries
from innledger.plans.parallel import run_concurrently
from innledger.plans.refresh import DEFAULT_CALENDAR, Refresh, RefreshResult
from innledger.reports.catalog import REPORTS
from innledger.sources.tables import Layer


@dataclass(frozen=True)
class RunResult:
    load: LoadResult
    refresh: RefreshResult
    reports: dict[str, DataFrame]


def write_reports(
    operational: Layer, warehouse: Layer, reports_dir: str
) -> dict[str, DataFrame]:
    """Write each of the ten reports to a new folder ``reports_dir/<name>``, and return them."""

    def write_report(name: str) -> DataFrame:
        report = REPORTS[name](operational, warehouse)
        report.write.parquet(f"{reports_dir}/{name}")
        return warehouse.spark.read.schema(report.schema).parquet(
            f"{reports_dir}/{name}"
        )

    return run_concurrently(warehouse.spark, list(REPORTS), write_report)


def run_all(
    csv_records: DataFrame,
    operational: Layer,
    warehouse: Layer,
    reports_dir: str,
    run_date: date,
    calendar: DateRange = DEFAULT_CALENDAR,
) -> RunResult:
    """Run each stage on the previous stage's output, stopping at the first failure."""
    load_result = load_deliveries(operational, csv_records)
    refresh_result = Refresh(operational, warehouse, run_date, calendar).run()
    return RunResult(
        load_result, refresh_result, write_reports(operational, warehouse, reports_dir)
    )
