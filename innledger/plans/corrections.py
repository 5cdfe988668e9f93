"""Update existing operational rows, which the insert-only loads never modify.

Each job writes only the changed rows and commits them atomically, so readers see either the old
state or the new one.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from innledger.operators.joins import prefilter_by_keys, probing
from innledger.operators.merge import (
    differing_columns,
    latest_per_key,
    pack_row_struct,
    update_where,
    upsert,
)
from innledger.operators.records import get_valid_rows
from innledger.plans.admission import with_orphan_flag
from innledger.schema.operational import BOOKINGS, GUESTS
from innledger.schema.spec import TableSpec
from innledger.sources.scratch import Scratch
from innledger.sources.sizing import broadcast_if_small, broadcast_lookup
from innledger.sources.tables import Layer, Table

_CHANGE_ORDER = ["changed_at", "update_id"]


def get_latest_guest_rows(guest_updates: DataFrame) -> DataFrame:
    """Return the latest update for each guest, tolerating late and duplicate events."""
    changes = guest_updates.select(*GUESTS.columns, *_CHANGE_ORDER)
    return latest_per_key(changes, GUESTS.key, _CHANGE_ORDER)


def get_updated_guests(guests: DataFrame, guest_updates: DataFrame) -> DataFrame:
    """Return ``guests`` with the entire change feed applied."""
    return upsert(guests, get_latest_guest_rows(guest_updates), GUESTS.key)


def apply_guest_updates(guests: Table, guest_updates: DataFrame) -> DataFrame:
    """Upsert the change feed into the guests table.

    Each row stores the timestamp and ID of its last change and is replaced only by a later one, so
    the feed can be applied in any batches and order. Returns the resulting table with
    ``change_kind``: inserted, updated or unchanged.
    """
    guests = guests.pinned()
    stored = prefilter_by_keys(guests.read(lineage=True), guest_updates, GUESTS.key)
    change_kind = (
        when(col("old").isNull(), "inserted")
        .when(differing_columns(GUESTS.columns, "old") != "", "updated")
        .otherwise("unchanged")
    )
    changes = Scratch(guests.spark, "changes").save(
        get_latest_guest_rows(guest_updates)
        .join(pack_row_struct(stored, GUESTS.key, "old"), GUESTS.key, "left")
        .where(
            struct(*_CHANGE_ORDER) > struct(*(f"old.{name}" for name in _CHANGE_ORDER))
        )
        .select(
            *GUESTS.columns,
            *_CHANGE_ORDER,
            "old.record_id",
            change_kind.alias("change_kind"),
        )
    )
    if not changes.isEmpty():
        guests.update(
            changes.select(GUESTS.key), lambda df: upsert(df, changes, GUESTS.key)
        )
    change_kinds = changes.select(GUESTS.key, "change_kind")
    return (
        guests.read()
        .join(change_kinds, GUESTS.key, "left")
        .fillna({"change_kind": "unchanged"})
    )


def get_status_requests(
    csv_records: DataFrame, booking_statuses: DataFrame
) -> DataFrame:
    """Return each ``booking_code`` with its latest valid incoming status, ``requested_status``."""
    valid_requests = (
        get_valid_rows(csv_records, BOOKINGS)
        .join(broadcast_lookup(booking_statuses), "status_code", "left_semi")
        .selectExpr("booking_code", "status_code AS requested_status", "record_id")
    )
    return latest_per_key(valid_requests, BOOKINGS.key, "record_id").drop("record_id")


def update_statuses(
    bookings: Table, requests: DataFrame, booking_statuses: DataFrame
) -> DataFrame:
    """Update stored bookings to their requested status, unless the current status is terminal.

    Returns each booking's ``old_status``, its resulting ``status_code``, and the ``outcome``:
    updated, refused or unchanged.
    """
    bookings = bookings.pinned()
    terminal_statuses = booking_statuses.where("is_terminal").select(
        "status_code", "is_terminal"
    )
    requests = Scratch(bookings.spark, "requests").save(requests)
    decisions = Scratch(bookings.spark, "decisions").save(
        probing(bookings.read(), requests, BOOKINGS.key)
        .join(broadcast_if_small(requests), BOOKINGS.key)
        .where("requested_status != status_code")
        .join(broadcast_lookup(terminal_statuses), "status_code", "left")
        .selectExpr(
            "booking_code",
            "requested_status",
            "status_code AS old_status",
            "if(is_terminal, 'refused', 'updated') AS outcome",
        )
    )
    should_update = col("outcome") == "updated"
    assignments = {"status_code": col("requested_status")}
    keys_to_update = decisions.where(should_update).select(BOOKINGS.key)
    if not keys_to_update.isEmpty():
        bookings.update(
            keys_to_update,
            lambda df: update_where(
                df, decisions, BOOKINGS.key, should_update, assignments
            ),
        )
    return (
        bookings.read()
        .join(decisions, BOOKINGS.key, "left")
        .selectExpr(
            "booking_code",
            "coalesce(old_status, status_code) AS old_status",
            "status_code",
            "coalesce(outcome, 'unchanged') AS outcome",
        )
    )


def apply_corrections(
    layer: Layer, spec: TableSpec, csv_records: DataFrame
) -> DataFrame:
    """Overwrite stored rows with the latest valid, non-orphan record for their key.

    Bookings with a terminal status are left unchanged. Returns the keys of all such records, even
    if they changed nothing, so retrying an interrupted run yields the same keys downstream.
    """
    table = layer.tables[spec.name].pinned()
    scratch = Scratch(layer.spark, "corrections")
    valid_records = scratch.save(get_valid_rows(csv_records, spec))
    non_orphans = with_orphan_flag(
        valid_records, spec, layer, profile=valid_records
    ).where("NOT is_orphan")
    latest_records = scratch.save(latest_per_key(non_orphans, spec.key, "record_id"))

    stored = probing(table.read(), latest_records, spec.key)
    if spec is BOOKINGS:
        terminal_statuses = broadcast_lookup(
            layer["booking_statuses"].where("is_terminal")
        )
        stored = stored.join(terminal_statuses, "status_code", "left_anti")
    changes = scratch.save(
        latest_records.join(pack_row_struct(stored, spec.key, "old"), spec.key)
        .where(differing_columns(spec.columns, "old") != "")
        .select(*spec.columns, "record_id")
    )
    if not changes.isEmpty():
        table.append(changes, retiring=changes)
    return latest_records.select(spec.key)
