"""Entry points that run the data quality checks directly on an extract."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from innledger.functions.csv import CONVERSION_PROBLEMS
from innledger.operators.constraints import row_counts, violations
from innledger.operators.records import get_typed_records
from innledger.plans.replay import (
    FINAL_RUN_DATE,
    build_single_run_warehouse,
    get_final_snapshot,
    replay_warehouse_loads,
)
from innledger.quality import bookings, deliveries, warehouse
from innledger.schema.operational import BOOKINGS, OPERATIONAL_TABLES, PAYMENTS
from innledger.schema.warehouse import DIM_GUEST, FACT_BOOKINGS, FACT_PAYMENTS
from innledger.sources.layers import Extract, read_tables

DELIVERY_RUN_TIME = datetime(2025, 8, 1)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming booking records into their ten columns and flag malformed records."""
    return deliveries.parse_text_columns(
        Extract(spark, data_dir)["csv_records"], BOOKINGS
    )


def stage_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast well-formed payment records to the table schema and count failed casts per record."""
    records = get_typed_records(Extract(spark, data_dir)["csv_records"], PAYMENTS)
    cast_errors = F.filter(
        "problems", lambda problem: problem.isin(*CONVERSION_PROBLEMS)
    )
    return records.where("problems IS NOT NULL").select(
        "record_id", *PAYMENTS.columns, size(cast_errors).alias("failed_fields")
    )


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's supplied or default value for every column that has a default."""
    return deliveries.find_defaulted_values(
        Extract(spark, data_dir)["csv_records"], DELIVERY_RUN_TIME
    )


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming values that fail to parse, overflow their type or exceed their max length."""
    return deliveries.find_type_errors(Extract(spark, data_dir)["csv_records"])


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming records with a missing value in a required column."""
    return deliveries.find_missing_values(Extract(spark, data_dir)["csv_records"])


def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming records that violate a range, date order or payment method constraint."""
    return deliveries.broken_checks(Extract(spark, data_dir)["csv_records"])


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys across stored rows and incoming records."""
    extract = Extract(spark, data_dir)
    return deliveries.find_duplicate_keys(extract["csv_records"], extract)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming records whose alternate key, such as an email, belongs to another row."""
    extract = Extract(spark, data_dir)
    return deliveries.find_alternate_key_conflicts(extract["csv_records"], extract)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign key values in the stored tables and incoming records."""
    extract = Extract(spark, data_dir)
    return deliveries.find_missing_parents(extract["csv_records"], extract)


def ignored_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates an insert-only load ignores: records with an existing key but new values."""
    extract = Extract(spark, data_dir)
    return deliveries.find_ignored_changes(extract["csv_records"], extract)


def check_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all constraint violations in the ten stored operational tables."""
    return violations(Extract(spark, data_dir), OPERATIONAL_TABLES)


def duplicate_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays resubmitted under a new booking code, which double-count revenue."""
    return bookings.find_duplicate_stays(*read_tables(spark, data_dir, "bookings"))


def overdue_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per hotel, stays that ended before 1 July 2025 but still have an open status."""
    tables = read_tables(spark, data_dir, "bookings", "rooms", "booking_statuses")
    return bookings.summarize_overdue_statuses(*tables, FINAL_RUN_DATE)


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table and feed, as a baseline for reconciling a load."""
    return row_counts(Extract(spark, data_dir))


def check_fact_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bookings and payments that a warehouse load would reject, with the reasons."""
    return warehouse.find_unloadable_rows(Extract(spark, data_dir))


def reconcile_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both fact tables and reconcile monthly row counts and amounts with their sources."""
    warehouse_tables = build_single_run_warehouse(
        spark, data_dir, FACT_BOOKINGS, FACT_PAYMENTS
    )
    return warehouse.reconcile_facts(Extract(spark, data_dir), warehouse_tables)


def stale_guest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find guests whose points, name, email or country are stale after the final run."""
    guests = get_final_snapshot(Extract(spark, data_dir))["guests"]
    return warehouse.find_stale_guest_versions(
        guests, replay_warehouse_loads(spark, data_dir, DIM_GUEST)["dim_guest"]
    )
