"""Propagate booking and payment corrections to existing facts, which a refresh does not update.

A restated fact keeps its surrogate key and, unless it now belongs to a different guest, its guest
version. Only changed facts are written, along with newly invalid ones, which move to the rejects.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from innledger.operators.joins import lookup, probing
from innledger.operators.merge import differing_columns, pack_row_struct
from innledger.plans.corrections import apply_corrections
from innledger.plans.parallel import run_concurrently
from innledger.plans.refresh import Refresh, build_fact_route, with_source_copy
from innledger.schema.operational import BOOKINGS, PAYMENTS
from innledger.schema.spec import TableSpec
from innledger.schema.warehouse import (
    BRIDGE_BOOKING_GUESTS,
    FACT_BOOKINGS,
    FACT_PAYMENTS,
    WAREHOUSE_TABLES,
)
from innledger.sources.scratch import Scratch
from innledger.sources.sizing import broadcast_if_small
from innledger.sources.tables import Table


def correct_and_restate(run: Refresh, csv_records: DataFrame) -> None:
    """Correct the bookings and payments of an operational layer, then restate their facts."""
    corrected_codes = (
        apply_corrections(run.source, spec, csv_records)
        for spec in (BOOKINGS, PAYMENTS)
    )
    restate_facts(run, *corrected_codes)


def restate_facts(
    run: Refresh, booking_codes: DataFrame, payment_codes: DataFrame
) -> None:
    """Restate the facts for the given codes, and those bookings' payments, from ``run.source``.

    A refresh runs first to insert any dimension members and facts that the corrections require.
    Codes of unchanged rows have no effect, so this is safe to rerun at any point.
    """
    run.load(WAREHOUSE_TABLES)
    warehouse = run.warehouse.pinned()
    guests = warehouse["dim_guest"].selectExpr(
        "guest_key", "guest_code AS stored_guest"
    )
    with Scratch(warehouse.spark, "restatement") as scratch:
        bookings = scratch.save(
            _filter_by_codes(run.source["bookings"].drop("notes"), booking_codes)
        )
        all_payments = run.source["payments"].drop("notes")
        selected_payments = _filter_by_codes(all_payments, payment_codes)
        payments = scratch.save(
            selected_payments.unionByName(
                _filter_payments_by_booking(all_payments, booking_codes)
            ).distinct()
        )
        fact_builders = {
            FACT_BOOKINGS: partial(run.booking_facts, bookings, scratch),
            FACT_PAYMENTS: partial(run.payment_facts, payments, scratch),
        }

        def restate_table(spec: TableSpec) -> None:
            _restate_fact(
                warehouse.tables[spec.name],
                scratch.save(fact_builders[spec]()),
                guests,
                scratch,
            )

        run_concurrently(warehouse.spark, list(fact_builders), restate_table)
        bridge = warehouse.tables[BRIDGE_BOOKING_GUESTS.name]
        _remove_stale_guest_links(bridge, bookings, guests, scratch)


def _filter_by_codes(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the rows matching ``codes``. Each code has few rows, so skew needs no handling."""
    join_keys = codes.columns
    return probing(df, codes, join_keys).join(
        broadcast_if_small(codes), join_keys, "left_semi"
    )


def _filter_payments_by_booking(payments: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the payments of the given bookings, allowing for skew towards a single booking."""
    join_keys = codes.columns
    return lookup(
        probing(payments, codes, join_keys),
        codes.distinct(),
        join_keys,
        payments.columns,
        "inner",
    )


def _restate_fact(
    fact_table: Table, recomputed_facts: DataFrame, guests: DataFrame, scratch: Scratch
) -> None:
    spec, (key_column,) = fact_table.spec, fact_table.spec.alternate_key
    stored_facts = scratch.save(
        _filter_by_codes(
            fact_table.read(lineage=True), recomputed_facts.select(key_column)
        )
    )
    old_rows = pack_row_struct(
        lookup(stored_facts, guests, "guest_key", key_column), key_column, "old"
    )
    preserved_columns = {
        spec.key: col(f"old.{spec.key}"),
        "loaded_on": col("old.loaded_on"),
        "guest_key": expr(
            "if(stored_guest = old.stored_guest, old.guest_key, guest_key)"
        ),
    }
    changes = scratch.save(
        lookup(
            with_source_copy(recomputed_facts, spec), guests, "guest_key", key_column
        )
        .join(old_rows, key_column)
        .withColumns(preserved_columns)
        .where((col("reasons") != "") | (differing_columns(spec.columns, "old") != ""))
        .select(*spec.columns, "loaded_on", "reasons", "source")
    )
    if not changes.isEmpty():
        fact_table.append(changes, build_fact_route(), retiring=changes)


def _remove_stale_guest_links(
    bridge: Table, bookings: DataFrame, guests: DataFrame, scratch: Scratch
) -> None:
    links = scratch.save(
        _filter_by_codes(bridge.read(), bookings.select("booking_code"))
    )
    stale_links = scratch.save(
        lookup(links, guests, "guest_key", "booking_code")
        .join(bookings, "booking_code")
        .where("stored_guest != guest_code")
        .select(*bridge.spec.columns)
    )
    if not stale_links.isEmpty():
        bridge.append(stale_links.limit(0), retiring=stale_links)
