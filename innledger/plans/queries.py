"""Trial runs of the load pipelines against an extract.

Each query writes to temporary layers under the checkpoint root and reads its result back from
them. The extract itself is never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from innledger.functions.dates import before_day
from innledger.operators.keys import append_with_gapless_keys
from innledger.operators.merge import union_all
from innledger.operators.records import get_valid_rows
from innledger.operators.star import read_with_dimension_columns
from innledger.plans import corrections, load, refresh, restate
from innledger.plans.dimensions import get_activity_date_range
from innledger.plans.end_to_end import run_all
from innledger.plans.guest_timeline import backfill_guest_history
from innledger.plans.refresh import DEFAULT_CALENDAR, Refresh, RejectedBatch
from innledger.plans.replay import (
    INITIAL_RUN_DATE,
    build_single_run_warehouse,
    create_final_run,
    create_initial_run,
    replay_warehouse_loads,
    get_run_number,
    create_temporary_operational,
    create_temporary_warehouse,
)
from innledger.quality.warehouse import compare_fact_snapshots
from innledger.schema.operational import BOOKINGS, PAYMENTS
from innledger.schema.spec import Field, TableSpec, text
from innledger.schema.warehouse import (
    BRIDGE_BOOKING_GUESTS,
    DIM_BOOKING_STATUS,
    DIM_DATE,
    DIM_GUEST,
    DIM_LOCATION,
    DIM_PAYMENT_METHOD,
    DIM_ROOM_TYPE,
    FACT_BOOKINGS,
    FACT_PAYMENTS,
    WAREHOUSE_TABLES,
)
from innledger.sources.layers import Extract, read_tables, reset_layer
from innledger.sources.scratch import Scratch
from innledger.sources.tables import Layer

PAYMENT_KEYS = TableSpec(
    "payment_keys",
    (
        Field("payment_key", "bigint"),
        text("payment_code", 30),
        Field("batch_no", "int"),
    ),
    alternate_key=("payment_code",),
)


def load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered records and return each record's outcome.

    The load is then rerun to verify that it is idempotent.
    """
    extract = Extract(spark, data_dir)
    layer = create_temporary_operational(extract)
    outcomes = load.load_deliveries(layer, extract["csv_records"]).outcomes
    with layer.expecting_no_change():
        load.load_deliveries(layer, extract["csv_records"])
    return outcomes.select("record_id", "target_table", "outcome")


def load_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivered file in all-or-nothing mode and report whether it was accepted."""
    extract = Extract(spark, data_dir)
    layer = create_temporary_operational(extract)
    result = load.load_deliveries(layer, extract["csv_records"], whole_files=True)
    return load.summarize_files(result.outcomes).drop("first_offender", "reason")


def insert_ignore_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert valid new bookings and return the table. New rows have a ``source_record_id``."""
    extract = Extract(spark, data_dir)
    bookings = create_temporary_operational(extract).tables["bookings"]
    load.insert_ignore(bookings, get_valid_rows(extract["csv_records"], BOOKINGS))
    return bookings.read(lineage=True).withColumnRenamed(
        "record_id", "source_record_id"
    )


def upsert_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert guests from the change feed and return each guest with its change type.

    The feed is then reapplied to verify that the upsert is idempotent.
    """
    extract = Extract(spark, data_dir)
    layer = create_temporary_operational(extract)
    upserted_guests = corrections.apply_guest_updates(
        layer.tables["guests"], extract["guest_updates"]
    )
    with layer.expecting_no_change():
        corrections.apply_guest_updates(
            layer.tables["guests"], extract["guest_updates"]
        )
    return upserted_guests


def update_booking_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply delivered status updates to open bookings and return each update's outcome."""
    extract = Extract(spark, data_dir)
    bookings = create_temporary_operational(extract).tables["bookings"]
    requests = corrections.get_status_requests(
        extract["csv_records"], extract["booking_statuses"]
    )
    return corrections.update_statuses(bookings, requests, extract["booking_statuses"])


def assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless keys to payments dated before the initial run date, then to the rest."""
    payments = Extract(spark, data_dir)["payments"]
    key_table = create_temporary_warehouse(spark).side_table(PAYMENT_KEYS)
    batches = (payments.where(before_day("payment_date", INITIAL_RUN_DATE)), payments)
    for batch_no, batch in enumerate(batches, start=1):
        append_with_gapless_keys(
            key_table, batch.selectExpr("payment_code", f"{batch_no} AS batch_no")
        )
    return key_table.read().select("payment_code", "batch_no", "payment_key")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension, extending 2023-2027 to cover all booking and payment years."""
    extract = Extract(spark, data_dir)
    warehouse = create_temporary_warehouse(spark)
    activity_range = (
        get_activity_date_range(extract["bookings"], extract["payments"])
        or DEFAULT_CALENDAR
    )
    calendar = DEFAULT_CALENDAR.spanning(activity_range.whole_years())
    Refresh(extract, warehouse, INITIAL_RUN_DATE, calendar).load([DIM_DATE])
    return warehouse["dim_date"]


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location dimension: each city with its country."""
    return _load_dimension_twice(spark, data_dir, DIM_LOCATION)


def dim_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the room type dimension."""
    return _load_dimension_twice(spark, data_dir, DIM_ROOM_TYPE)


def dim_booking_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booking status dimension."""
    return _load_dimension_twice(spark, data_dir, DIM_BOOKING_STATUS)


def dim_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment method dimension: each method in use, with its display name."""
    return _load_dimension_twice(spark, data_dir, DIM_PAYMENT_METHOD)


def dim_guest_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the guest dimension after its initial load, with one current version per guest."""
    return _load_dimension_twice(spark, data_dir, DIM_GUEST)


def dim_guest_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the guest dimension after the final run adds SCD Type 2 versions for tier changes."""
    return replay_warehouse_loads(spark, data_dir, DIM_GUEST, repeat=True)["dim_guest"]


def dim_guest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill guest history from the change feed, as nightly runs would have recorded it."""
    history = create_temporary_warehouse(spark).tables["dim_guest"]
    tables = read_tables(spark, data_dir, "guests", "guest_updates", "countries")
    backfill_guest_history(history, *tables)
    return history.read()


def bridge_booking_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge after both runs. A tier change adds a second row per earlier booking."""
    warehouse = replay_warehouse_loads(spark, data_dir, BRIDGE_BOOKING_GUESTS)
    links = read_with_dimension_columns(
        warehouse, BRIDGE_BOOKING_GUESTS, "guest_code", "eff_start_date", "is_current"
    )
    return links.selectExpr(
        "booking_code",
        "guest_code",
        "eff_start_date AS version_start",
        "is_current",
        "is_primary",
    )


def fact_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booking facts after an initial load, with their dimensions' natural keys."""
    warehouse = build_single_run_warehouse(spark, data_dir, FACT_BOOKINGS)
    natural_keys = ("hotel_code", "room_type_code", "guest_code")
    return read_with_dimension_columns(
        warehouse, FACT_BOOKINGS, *natural_keys, "status_code"
    ).select(
        "booking_fact_id",
        "booking_code",
        *natural_keys,
        "booked_date_key",
        "check_in_date_key",
        "check_out_date_key",
        "status_code",
        "nights",
        "guests_count",
        "total_price",
        "avg_price_per_night",
    )


def fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment facts after an initial load, with their dimensions' natural keys."""
    warehouse = build_single_run_warehouse(spark, data_dir, FACT_PAYMENTS)
    return read_with_dimension_columns(
        warehouse, FACT_PAYMENTS, "hotel_code", "guest_code", "method_code"
    ).select(
        "payment_fact_id",
        "payment_code",
        "booking_code",
        "hotel_code",
        "guest_code",
        "payment_date_key",
        "method_code",
        "amount",
        "is_refund",
        "net_amount",
    )


def fact_bookings_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booking facts after both runs, each with the guest version it was loaded with."""
    warehouse = replay_warehouse_loads(spark, data_dir, FACT_BOOKINGS, repeat=True)
    facts = read_with_dimension_columns(
        warehouse, FACT_BOOKINGS, "guest_code", "loyalty_tier", "eff_start_date"
    )
    return facts.select(
        "booking_fact_id",
        "booking_code",
        get_run_number().alias("loaded_in_run"),
        "guest_code",
        "loyalty_tier",
        col("eff_start_date").alias("version_start"),
        "total_price",
    )


def fact_payments_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment facts after both runs.

    Payments with a late-arriving booking or guest are loaded in the second run.
    """
    warehouse = replay_warehouse_loads(spark, data_dir, FACT_PAYMENTS, repeat=True)
    return read_with_dimension_columns(
        warehouse, FACT_PAYMENTS, "guest_code", "eff_start_date"
    ).select(
        "payment_fact_id",
        "payment_code",
        "booking_code",
        get_run_number().alias("loaded_in_run"),
        "guest_code",
        col("eff_start_date").alias("version_start"),
        "net_amount",
    )


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the whole warehouse, and return its eleven audit counts."""
    target_dir = create_temporary_warehouse(spark).path
    return refresh.refresh_warehouse(
        spark, data_dir, target_dir, INITIAL_RUN_DATE
    ).row_counts


def warehouse_build_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build in strict mode, extend the calendar to cover the rejected batches' years, and rerun.

    Returns the invalid and total row counts of the date dimension and both fact tables, per run.
    """
    extract = Extract(spark, data_dir)
    warehouse = create_temporary_warehouse(spark)
    calendar, summaries = DEFAULT_CALENDAR, []
    for run_no in (1, 2):
        run = Refresh(extract, warehouse, INITIAL_RUN_DATE, calendar, strict=True)
        rejected_batches = run.load([FACT_BOOKINGS, FACT_PAYMENTS])
        summaries.append(_summarize_strict_run(run_no, warehouse, rejected_batches))
        for batch in rejected_batches:
            calendar = calendar.spanning(batch.days_needed.whole_years())
    return union_all(summaries)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return guest, bridge and fact row counts after the initial run, final run and its rerun."""
    extract = Extract(spark, data_dir)
    warehouse = create_temporary_warehouse(spark)
    initial_run = create_initial_run(extract, warehouse)
    final_run = create_final_run(extract, warehouse)
    counts = [
        refresh_run.run().row_counts.selectExpr(f"{run_no} AS run_no", "*")
        for run_no, refresh_run in enumerate(
            (initial_run, final_run, final_run), start=1
        )
    ]
    incremental_specs = (DIM_GUEST, BRIDGE_BOOKING_GUESTS, FACT_BOOKINGS, FACT_PAYMENTS)
    table_filter = col("table_name").isin(
        "dim_guest_current", *(spec.name for spec in incremental_specs)
    )
    return union_all(counts).where(table_filter)


def refresh_after_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a nightly run: load the deliveries and incrementally refresh an existing warehouse.

    Returns each warehouse table's previous row count, number of rows added and new row count.
    """
    extract = Extract(spark, data_dir)
    operational = create_temporary_operational(extract)
    nightly_refresh = Refresh(
        operational, create_temporary_warehouse(spark), INITIAL_RUN_DATE
    )
    counts_before = nightly_refresh.run().row_counts.toDF("table_name", "rows_before")
    load.load_deliveries(operational, extract["csv_records"])
    return counts_before.join(
        nightly_refresh.run().row_counts, "table_name"
    ).selectExpr(
        "table_name",
        "rows_before",
        "row_count - rows_before AS rows_added",
        "row_count",
    )


def restate_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, apply delivered booking and payment corrections, and restate the facts.

    Returns every fact before and after. The restatement is rerun to verify that it is idempotent.
    """
    extract = Extract(spark, data_dir)
    warehouse = create_temporary_warehouse(spark)
    run = Refresh(create_temporary_operational(extract), warehouse, INITIAL_RUN_DATE)
    run.load(WAREHOUSE_TABLES)
    snapshot_before = warehouse.pinned()
    records = extract["csv_records"]
    specs = (BOOKINGS, PAYMENTS)
    corrected_codes = [
        corrections.apply_corrections(run.source, spec, records) for spec in specs
    ]
    restate.restate_facts(run, *corrected_codes)
    with warehouse.expecting_no_change():
        restate.restate_facts(run, *corrected_codes)
    return compare_fact_snapshots(snapshot_before, warehouse)


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and reset it, then count the columns and rows of both layers' tables."""
    operational = create_temporary_operational(Extract(spark, data_dir))
    warehouse = create_temporary_warehouse(spark)
    Refresh(operational, warehouse, INITIAL_RUN_DATE).load(WAREHOUSE_TABLES)
    empty_warehouse = reset_layer(spark, "warehouse", warehouse.path)
    return union_all(
        df.selectExpr(
            f"'{layer}' AS layer",
            f"'{name}' AS table_name",
            f"{len(df.columns)} AS column_count",
            "count(*) AS row_count",
        )
        for layer, tables in (
            ("operational", operational),
            ("warehouse", empty_warehouse),
        )
        for name, df in tables.items()
    )


def csv_to_quarterly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline, writing all ten reports, and return quarterly revenue."""
    extract = Extract(spark, data_dir)
    operational = create_temporary_operational(extract)
    warehouse = create_temporary_warehouse(spark)
    reports_dir = Scratch(spark, "reports").path("tables")
    result = run_all(
        extract["csv_records"], operational, warehouse, reports_dir, INITIAL_RUN_DATE
    )
    return result.reports["quarterly_revenue"].orderBy(
        "year", "quarter", desc("total_revenue")
    )


def _load_dimension_twice(
    spark: SparkSession, data_dir: str, dimension: TableSpec
) -> DataFrame:
    """Load and return a dimension, rerunning the load to verify that it is idempotent."""
    warehouse = build_single_run_warehouse(spark, data_dir, dimension)
    with warehouse.expecting_no_change():
        Refresh(Extract(spark, data_dir), warehouse, INITIAL_RUN_DATE).load([dimension])
    return warehouse[dimension.name]


def _summarize_strict_run(
    run_no: int, warehouse: Layer, rejected_batches: list[RejectedBatch]
) -> DataFrame:
    invalid_counts = {
        batch.table_name: batch.offending_rows for batch in rejected_batches
    }
    return union_all(
        warehouse[spec.name].selectExpr(
            f"{run_no} AS run_no",
            f"'{spec.name}' AS table_name",
            f"{invalid_counts.get(spec.name, 0)}L AS offending_rows",
            "count(*) AS row_count",
        )
        for spec in (DIM_DATE, FACT_BOOKINGS, FACT_PAYMENTS)
    )
