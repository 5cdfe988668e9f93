"""Pre-load and post-load checks that reconcile the warehouse with the operational tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, zeroifnull

from innledger.functions.dates import DateRange, month_start
from innledger.functions.money import TOTAL_TYPE, net_amount, coalesce_zero, total
from innledger.operators.constraints import row_counts, violations
from innledger.operators.history import current_versions, find_history_violations
from innledger.operators.joins import lookup
from innledger.operators.merge import (
    differing_columns,
    pack_row_struct,
    find_duplicate_keys,
    union_all,
)
from innledger.operators.sieve import split_by_bloom_filter
from innledger.operators.star import join_date_dimension, with_dimension_columns
from innledger.plans import dimensions
from innledger.plans.facts import (
    OUTSIDE_CALENDAR,
    TOO_MANY_NIGHTS,
    booking_facts,
    keyed_stays,
    payment_facts,
)
from innledger.plans.guest_timeline import COPIED_COLUMNS
from innledger.plans.load import quarantine
from innledger.plans.parallel import run_concurrently
from innledger.plans.refresh import DEFAULT_CALENDAR, get_rejected_fact_rows
from innledger.schema.spec import TableSpec
from innledger.schema.warehouse import FACT_BOOKINGS, FACT_PAYMENTS, WAREHOUSE_TABLES
from innledger.sources.scratch import Scratch
from innledger.sources.sizing import broadcast_lookup
from innledger.sources.tables import Layer, Tables


def find_warehouse_violations(warehouse: Tables) -> DataFrame:
    """Return constraint :func:`violations` for all ten tables, plus guest SCD2 violations."""
    history_violations = find_history_violations(
        warehouse["dim_guest"], "guest_code"
    ).selectExpr("'dim_guest' AS table_name", "rule", "guest_code AS value", "rows")
    return violations(warehouse, WAREHOUSE_TABLES).unionByName(history_violations)


def find_unloadable_rows(
    source: Tables, calendar: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Dry-run the fact load and return the rejected bookings and payments, one row per reason."""
    dim_tables = _preview_dimensions(source)
    stays = keyed_stays(source["bookings"], source["rooms"], dim_tables)
    fact_bookings = booking_facts(stays, dim_tables, calendar)
    payments = source["payments"].withColumn("payment_method_key", lit(0))
    fact_payments = payment_facts(payments, stays, calendar)
    return (
        fact_bookings.selectExpr(
            "'bookings' AS source_table", "booking_code AS row_code", "reasons"
        )
        .union(fact_payments.selectExpr("'payments'", "payment_code", "reasons"))
        .where("reasons != ''")
        .selectExpr("*", "explode(split(reasons, ',')) AS reason")
        # Omit TOO_MANY_NIGHTS for stays that are already reported as OUTSIDE_CALENDAR.
        .where(
            (col("reason") != TOO_MANY_NIGHTS)
            | ~col("reasons").contains(OUTSIDE_CALENDAR)
        )
        .drop("reasons")
    )


def reconcile_layer_counts(operational: Layer, warehouse: Layer) -> DataFrame:
    """Return one row of counts to verify that each booking and payment is loaded or rejected."""
    invalid_condition = (
        "outcome IN ('malformed', 'bad_type', 'missing_value', 'failed_check')"
    )
    tables = {
        "bookings": operational["bookings"],
        "payments": operational["payments"],
        "invalid_records": quarantine(operational).where(invalid_condition),
        "booking_facts": warehouse["fact_bookings"],
        "payment_facts": warehouse["fact_payments"],
        "set_aside": get_rejected_fact_rows(warehouse),
    }
    return (
        row_counts(tables).groupBy().pivot("table_name", list(tables)).sum("row_count")
    )


def compare_fact_snapshots(before: Layer, after: Layer) -> DataFrame:
    """Return each fact's old and new dimension codes, date and amount across two snapshots.

    Facts in files shared by both snapshots are looked up once and skip the self-join. This is
    safe because the dimension rows they reference never change their codes.
    """
    compared_columns = ("hotel_code", "guest_code", "status_code", "date_key", "amount")
    exprs_by_table = {
        FACT_BOOKINGS: ("status_code", "check_in_date_key", "total_price"),
        FACT_PAYMENTS: ("string(NULL)", "payment_date_key", "net_amount"),
    }

    def select_with_prefix(
        df: DataFrame, warehouse: Layer, spec: TableSpec, prefix: str
    ) -> DataFrame:
        facts = with_dimension_columns(df, warehouse, spec, *compared_columns[:3])
        projected = facts.selectExpr(
            *spec.alternate_key, *compared_columns[:2], *exprs_by_table[spec]
        )
        return projected.toDF(
            "row_code", *(f"{prefix}_{name}" for name in compared_columns)
        )

    def compare_table(spec: TableSpec) -> DataFrame:
        old, new = (snapshot.tables[spec.name].pinned() for snapshot in (before, after))
        join_key = col(*spec.alternate_key)
        scratch = Scratch(before.spark, "changed-facts")
        changed_rows = old.rows_unknown_to(new).union(new.rows_unknown_to(old))
        # Null or duplicate keys do not match one-to-one, so they must go through the join.
        keys_to_join = changed_rows.union(old.read().where(join_key.isNull())).select(
            join_key
        )
        keys_to_join = scratch.save(
            keys_to_join.union(find_duplicate_keys(old.read(), spec.alternate_key))
        )
        (old_rows, unchanged_rows), (new_rows, _) = (
            split_by_bloom_filter(table.read(), [join_key], keys_to_join)
            for table in (old, new)
        )
        copied_columns = {
            f"new_{name}": col(f"old_{name}") for name in compared_columns
        }
        return (
            select_with_prefix(scratch.save(old_rows), before, spec, "old")
            .join(
                select_with_prefix(scratch.save(new_rows), after, spec, "new"),
                "row_code",
                "full",
            )
            .unionByName(
                select_with_prefix(unchanged_rows, before, spec, "old").withColumns(
                    copied_columns
                )
            )
        )

    columns = [
        f"{prefix}_{name}" for name in compared_columns for prefix in ("old", "new")
    ]
    comparisons = run_concurrently(before.spark, list(exprs_by_table), compare_table)
    return union_all(
        comparisons[spec].select(
            lit(spec.name).alias("table_name"), "row_code", *columns
        )
        for spec in exprs_by_table
    )


def reconcile_facts(source: Tables, warehouse: Tables) -> DataFrame:
    """Return monthly row counts and amounts for source and fact tables, and their differences."""
    fact_bookings = join_date_dimension(
        warehouse["fact_bookings"], warehouse, "booked_date_key"
    )
    fact_payments = join_date_dimension(
        warehouse["fact_payments"], warehouse, "payment_date_key"
    )
    entries = (
        _select_reconciliation_entries(
            source["bookings"], "bookings", "booked_at", col("total_price"), False
        )
        .union(
            _select_reconciliation_entries(
                source["payments"], "payments", "payment_date", net_amount(), False
            )
        )
        .union(
            _select_reconciliation_entries(
                fact_bookings, "bookings", "full_date", col("total_price"), True
            )
        )
        .union(
            _select_reconciliation_entries(
                fact_payments, "payments", "full_date", col("net_amount"), True
            )
        )
    )
    is_fact = col("is_fact")
    return (
        entries.groupBy("source_table", "month_start")
        .agg(
            count_if(~is_fact).alias("source_rows"),
            coalesce_zero(total("amount", where=~is_fact)).alias("source_amount"),
            count_if(is_fact).alias("fact_rows"),
            coalesce_zero(total("amount", where=is_fact)).alias("fact_amount"),
        )
        .withColumn("missing_rows", expr("source_rows - fact_rows"))
        .withColumn(
            "missing_amount", expr("source_amount - fact_amount").cast(TOTAL_TYPE)
        )
    )


def compute_guest_totals(warehouse: Tables) -> DataFrame:
    """Compute control totals per guest: version counts, fact counts and amounts across versions."""
    fact_bookings = warehouse["fact_bookings"].select("guest_key", "total_price")
    fact_payments = warehouse["fact_payments"].select("guest_key", "net_amount")
    version_totals = (
        fact_bookings.unionByName(fact_payments, allowMissingColumns=True)
        .groupBy("guest_key")
        .agg(
            count("total_price").alias("bookings"),
            total("total_price").alias("booked"),
            count("net_amount").alias("payments"),
            total("net_amount").alias("paid"),
        )
    )
    return (
        warehouse["dim_guest"]
        .join(version_totals, "guest_key", "left")
        .groupBy("guest_code")
        .agg(
            count("*").alias("versions"),
            count_if("is_current").alias("current_versions"),
            zeroifnull(F.sum("bookings")).alias("booking_facts"),
            coalesce_zero(total("booked")).alias("total_price"),
            zeroifnull(F.sum("payments")).alias("payment_facts"),
            coalesce_zero(total("paid")).alias("net_amount"),
        )
    )


def find_status_drift(bookings: DataFrame, warehouse: Tables) -> DataFrame:
    """Find booking facts whose source status has changed since they were loaded."""
    facts = warehouse["fact_bookings"]
    statuses = warehouse["dim_booking_status"].withColumnRenamed(
        "status_code", "warehouse_status"
    )
    drifted_facts = (
        facts.join(broadcast_lookup(statuses), "status_key")
        .join(
            bookings.selectExpr("booking_code", "status_code AS source_status"),
            "booking_code",
        )
        .where("warehouse_status != source_status")
    )
    hotels = warehouse["dim_hotel"].select("hotel_key", "hotel_code")
    return lookup(
        drifted_facts, hotels, "hotel_key", "booking_code", profile=facts
    ).select(
        "booking_code", "hotel_code", "total_price", "warehouse_status", "source_status"
    )


def find_stale_guest_versions(guests: DataFrame, dim_guest: DataFrame) -> DataFrame:
    """Find current guest versions that differ from the source, as only tier changes are tracked."""
    source_guests = pack_row_struct(
        guests.select("guest_code", *COPIED_COLUMNS), "guest_code", "source"
    )
    return (
        current_versions(dim_guest)
        .join(source_guests, "guest_code")
        .select(
            "guest_code",
            "loyalty_tier",
            col("loyalty_points").alias("warehouse_points"),
            col("source.loyalty_points").alias("source_points"),
            differing_columns(COPIED_COLUMNS, "source").alias("stale_columns"),
        )
        .where("stale_columns != ''")
    )


def _preview_dimensions(source: Tables) -> Tables:
    """Build the dimension rows an initial load would insert, with placeholder surrogate keys."""
    placeholder_key = lit(0)
    locations = dimensions.build_locations(source["cities"], source["countries"])
    hotels = dimensions.build_hotels_with_location(
        source["hotels"],
        source["hotel_categories"],
        locations.withColumn("location_key", placeholder_key),
    )
    return {
        "dim_hotel": hotels.withColumn("hotel_key", placeholder_key),
        "dim_room_type": source["room_types"].withColumn(
            "room_type_key", placeholder_key
        ),
        "dim_booking_status": source["booking_statuses"].withColumn(
            "status_key", placeholder_key
        ),
        "dim_guest": source["guests"].withColumns(
            {"guest_key": placeholder_key, "is_current": lit(True)}
        ),
    }


def _select_reconciliation_entries(
    df: DataFrame, table_name: str, date_column: str, amount: Column, is_fact: bool
) -> DataFrame:
    return df.select(
        lit(table_name).alias("source_table"),
        month_start(date_column).alias("month_start"),
        amount.alias("amount"),
        lit(is_fact).alias("is_fact"),
    )
