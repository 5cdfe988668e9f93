"""Command-line interface. Run ``python -m innledger <command> --help`` for usage."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from innledger.functions.dates import DateRange
from innledger.operators.constraints import violations
from innledger.operators.star import filter_facts_to_period
from innledger.plans import corrections, load
from innledger.plans.audit import log_counts
from innledger.plans.end_to_end import run_all
from innledger.plans.refresh import (
    DEFAULT_CALENDAR,
    Refresh,
    get_rejected_fact_rows,
    refresh_warehouse,
)
from innledger.plans.restate import correct_and_restate
from innledger.plans.staging import stage_csv_folder, get_staging_outcomes
from innledger.quality.warehouse import find_warehouse_violations
from innledger.reports.catalog import REPORTS, WAREHOUSE_REPORTS
from innledger.schema.operational import CSV_RECORDS, GUEST_UPDATES
from innledger.schema.spec import TableSpec
from innledger.session import build_session
from innledger.sources import layers
from innledger.sources.scratch import Scratch
from innledger.sources.tables import Layer
from innledger.streaming import jobs

Command = Callable[[SparkSession, Namespace], int | None]
OptionAdder = Callable[[ArgumentParser], None]

_QUERY_PACKAGES = ("plans", "quality", "reports", "analytics", "models")
_REPORT_OPTIONS = {"top_guests": ("k",), "available_rooms": ("arrival", "departure")}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if it rejected data or found violations."""
    args = _build_parser().parse_args(argv)
    return args.command(SparkSession.getActiveSession() or build_session(), args) or 0


def _load_csv(spark: SparkSession, args: Namespace) -> int:
    """Load a folder of <table>.csv files into the operational layer."""
    result = load.load_csv_folder(
        spark,
        args.csv_dir,
        args.operational,
        reset=args.reset,
        whole_files=args.whole_files,
    )
    return _show_load_result(result, args)


def _stage_csv(spark: SparkSession, args: Namespace) -> None:
    """Load <table>.csv files into typed staging tables and quarantine invalid records."""
    outcomes_df = get_staging_outcomes(
        stage_csv_folder(spark, args.csv_dir, args.staging)
    )
    _show(outcomes_df.groupBy("target_table", "outcome").count())


def _load_deliveries(spark: SparkSession, args: Namespace) -> int:
    """Load a Parquet table of raw CSV records into the operational layer."""
    result = load.load_deliveries(
        layers.operational_layer(spark, args.operational),
        _read(spark, args.records, CSV_RECORDS),
        whole_files=args.whole_files,
        defaults_at=datetime.now() if args.defaults else None,
    )
    return _show_load_result(result, args)


def _update_guests(spark: SparkSession, args: Namespace) -> None:
    """Apply a Parquet table of guest changes to the operational layer."""
    guests_table = layers.operational_layer(spark, args.operational).tables["guests"]
    changes_df = corrections.apply_guest_updates(
        guests_table, _read(spark, args.updates, GUEST_UPDATES)
    )
    _show(changes_df.groupBy("change_kind").count())


def _update_statuses(spark: SparkSession, args: Namespace) -> None:
    """Update open bookings to their latest status from a Parquet table of raw CSV records."""
    layer = layers.operational_layer(spark, args.operational)
    statuses_df = layer["booking_statuses"]
    requests_df = corrections.get_status_requests(
        _read(spark, args.records, CSV_RECORDS), statuses_df
    )
    outcomes_df = corrections.update_statuses(
        layer.tables["bookings"], requests_df, statuses_df
    )
    _show(outcomes_df.groupBy("outcome").count())


def _refresh(spark: SparkSession, args: Namespace) -> int:
    """Create or update the warehouse from the operational tables."""
    result = refresh_warehouse(
        spark,
        args.operational,
        args.warehouse,
        args.run_date,
        _get_calendar_range(args),
        strict=args.strict,
        full_scan=args.full_scan,
    )
    _show(result.row_counts)
    return int(bool(result.refused))


def _restate(spark: SparkSession, args: Namespace) -> None:
    """Correct stored bookings and payments from raw CSV records, and restate their facts."""
    operational = layers.operational_layer(spark, args.operational)
    warehouse = layers.warehouse_layer(spark, args.warehouse)
    refresh = Refresh(
        operational, warehouse, args.run_date or date.today(), _get_calendar_range(args)
    )
    correct_and_restate(refresh, _read(spark, args.records, CSV_RECORDS))
    _show(log_counts(warehouse))


def _run_all(spark: SparkSession, args: Namespace) -> None:
    """Load deliveries, refresh the warehouse and write the ten reports."""
    result = run_all(
        _read(spark, args.records, CSV_RECORDS),
        layers.operational_layer(spark, args.operational),
        layers.warehouse_layer(spark, args.warehouse),
        args.reports_dir,
        args.run_date or date.today(),
        _get_calendar_range(args),
    )
    _show(result.load.row_counts)
    _show(result.refresh.row_counts)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from the files that have arrived since the job's last run."""
    operational = layers.operational_layer(spark, args.operational)
    warehouse = layers.warehouse_layer(spark, args.warehouse)
    jobs.run_job(args.job, args.landing, operational, warehouse, args.files_per_batch)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ten reports."""
    report_args = {
        name: vars(args)[name] for name in _REPORT_OPTIONS.get(args.name, ())
    }
    options = {name: value for name, value in report_args.items() if value is not None}
    source = layers.open_source(spark, args.operational)
    if args.name in WAREHOUSE_REPORTS and not args.warehouse:
        sys.exit(f"{args.name} needs --warehouse")
    if args.years and args.name not in WAREHOUSE_REPORTS:
        sys.exit("--years applies only to the warehouse reports")
    warehouse = args.warehouse and layers.warehouse_layer(spark, args.warehouse)
    if args.years:
        warehouse = filter_facts_to_period(warehouse, DateRange.years(*args.years))
    _write_or_show(REPORTS[args.name](source, warehouse, **options), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a data quality check, analysis, model or trial load on an extract."""
    _write_or_show(args.function(spark, args.extract), args)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query against the operational, warehouse and streaming output tables."""
    warehouse = layers.warehouse_layer(spark, args.warehouse)
    layers.register_views(spark, layers.open_source(spark, args.operational), warehouse)
    for name, table in jobs.get_result_tables(warehouse).items():
        table.read().createOrReplaceTempView(name)
    _write_or_show(spark.sql(args.query), args)


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """List the records quarantined by previous loads."""
    _write_or_show(
        load.quarantine(layers.operational_layer(spark, args.operational)), args
    )


def _set_aside(spark: SparkSession, args: Namespace) -> None:
    """List the bookings and payments rejected from the fact tables, with rejection reasons."""
    _write_or_show(
        get_rejected_fact_rows(layers.warehouse_layer(spark, args.warehouse)), args
    )


def _validate(spark: SparkSession, args: Namespace) -> int:
    """List all constraint violations in a layer's tables."""
    layer = Layer(spark, args.path, layers.LAYERS[args.layer])
    is_warehouse = args.layer == "warehouse"
    violations_df = (
        find_warehouse_violations(layer)
        if is_warehouse
        else violations(layer, layer.specs)
    )
    materialized_df = Scratch(spark, "violations").save(violations_df)
    _write_or_show(materialized_df, args)
    return int(not materialized_df.isEmpty())


def _reset(spark: SparkSession, args: Namespace) -> None:
    """Clear a layer, including its quarantine, streaming output tables and checkpoints."""
    layers.reset_layer(spark, args.layer, args.path)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact each table's small batches and list the unused batch directories."""
    for table in Layer(spark, args.path, layers.LAYERS[args.layer]).tables.values():
        table.compact()
        sys.stdout.writelines(f"{batch_dir}\n" for batch_dir in table.unused_batches())


def _read(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    return spark.read.schema(spec.ddl()).parquet(path)


def _get_calendar_range(args: Namespace) -> DateRange:
    return DateRange.years(*args.years) if args.years else DEFAULT_CALENDAR


def _show_load_result(result: load.LoadResult, args: Namespace) -> int:
    _show(result.outcomes.groupBy("outcome").count())
    _show(result.row_counts)
    rejected_files_df = load.summarize_files(result.outcomes).where("NOT accepted")
    return int(args.whole_files and not rejected_files_df.isEmpty())


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(100, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="innledger", description="A hotel booking warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *option_adders: OptionAdder
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(command=handler)
        for add_options in option_adders:
            add_options(command)
        return command

    _add_load_commands(add_command)
    _add_warehouse_commands(add_command)
    _add_query_commands(add_command)
    add_command("validate", _validate, _layer_options, _output_option)
    add_command("reset", _reset, _layer_options)
    add_command("compact", _compact, _layer_options)
    return parser


def _add_load_commands(add_command: Callable[..., ArgumentParser]) -> None:
    csv_parser = add_command(
        "load-csv", _load_csv, _operational_option, _whole_files_option
    )
    csv_parser.add_argument("csv_dir", help="folder of <table>.csv files")
    csv_parser.add_argument(
        "--reset", action="store_true", help="empty the tables first"
    )

    stage_parser = add_command("stage-csv", _stage_csv)
    stage_parser.add_argument("csv_dir", help="folder of <table>.csv files")
    stage_parser.add_argument(
        "staging", help="folder of the staging tables, which are emptied first"
    )

    deliveries_parser = add_command(
        "load-deliveries",
        _load_deliveries,
        _records,
        _operational_option,
        _whole_files_option,
    )
    deliveries_parser.add_argument(
        "--defaults",
        action="store_true",
        help="fill the omitted last fields of short records",
    )

    guests_parser = add_command("update-guests", _update_guests, _operational_option)
    guests_parser.add_argument("updates", help="Parquet table of guest changes")
    add_command("update-statuses", _update_statuses, _records, _operational_option)


def _add_warehouse_commands(add_command: Callable[..., ArgumentParser]) -> None:
    refresh_parser = add_command("refresh", _refresh, _both_layers, _run_options)
    refresh_parser.add_argument(
        "--strict",
        action="store_true",
        help="refuse a fact's batch for a day outside the calendar",
    )
    refresh_parser.add_argument(
        "--full-scan",
        action="store_true",
        help="compare all source rows, not only the new batches",
    )

    add_command("restate", _restate, _records, _both_layers, _run_options)

    run_all_parser = add_command(
        "run-all", _run_all, _records, _both_layers, _run_options
    )
    run_all_parser.add_argument("reports_dir", help="new folder for the reports")

    stream_parser = add_command("stream", _stream, _both_layers)
    stream_parser.add_argument("job", choices=jobs.JOBS)
    stream_parser.add_argument(
        "landing", help="folder with one subfolder of Parquet files per table"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in such batches"
    )


def _add_query_commands(add_command: Callable[..., ArgumentParser]) -> None:
    report_parser = add_command("report", _report, _operational_option, _output_option)
    report_parser.add_argument("name", choices=list(REPORTS))
    report_parser.add_argument(
        "--warehouse", help="folder of the warehouse, for the reports that read it"
    )
    report_parser.add_argument(
        "--years", type=int, nargs=2, help="warehouse reports: first and last year"
    )
    report_parser.add_argument("--k", type=int, help="top_guests: how many")
    report_parser.add_argument(
        "--arrival", type=date.fromisoformat, help="available_rooms: first night"
    )
    report_parser.add_argument(
        "--departure", type=date.fromisoformat, help="available_rooms: last day"
    )

    query_subparsers = add_command("query", _query).add_subparsers(
        required=True, metavar="name"
    )
    for name, function in _discover_queries().items():
        summary = function.__doc__.splitlines()[0]
        query_parser = query_subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        query_parser.set_defaults(function=function)
        query_parser.add_argument(
            "extract", help="folder with one <table>.parquet per table and feed"
        )
        _output_option(query_parser)

    add_command("sql", _sql, _both_layers, _output_option).add_argument(
        "query", help="SQL text"
    )
    add_command("quarantine", _quarantine, _operational_option, _output_option)
    add_command("set-aside", _set_aside, _warehouse_option, _output_option)


def _records(command: ArgumentParser) -> None:
    command.add_argument("records", help="Parquet table of raw CSV records")


def _operational_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--operational", required=True, help="folder of the operational tables"
    )


def _warehouse_option(command: ArgumentParser) -> None:
    command.add_argument("--warehouse", required=True, help="folder of the warehouse")


def _both_layers(command: ArgumentParser) -> None:
    _operational_option(command)
    _warehouse_option(command)


def _layer_options(command: ArgumentParser) -> None:
    command.add_argument("layer", choices=list(layers.LAYERS))
    command.add_argument("path", help="folder of the layer")


def _whole_files_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--whole-files",
        action="store_true",
        help="refuse a whole file for one bad record",
    )


def _run_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="start of new guest versions; today by default",
    )
    command.add_argument(
        "--years", type=int, nargs=2, help="first and last year of the calendar"
    )


def _output_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--output",
        help="write all rows to this new Parquet folder instead of showing 100",
    )


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each query package's ``queries`` module, keyed by name."""
    modules = (
        import_module(f"innledger.{package}.queries") for package in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
