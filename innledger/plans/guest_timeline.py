"""Build guest history (SCD Type 2) from the initially loaded rows and the change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from innledger.functions.loyalty import loyalty_tier
from innledger.operators.history import versions_from_snapshots
from innledger.operators.keys import next_surrogate_keys
from innledger.operators.merge import latest_per_key
from innledger.schema.warehouse import DIM_GUEST
from innledger.sources.sizing import broadcast_lookup
from innledger.sources.tables import Table

TRACKED_COLUMNS = ("loyalty_tier",)
"""Only a change in these columns creates a new guest version."""

COPIED_COLUMNS = ("first_name", "last_name", "email", "country_code", "loyalty_points")
"""Columns captured when a version is created and not updated afterwards."""


def build_guest_states(
    guests: DataFrame, guest_updates: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return every guest state with its ``loyalty_tier`` and the requested ``columns``.

    ``since`` and ``sequence`` define the chronological order. The initial row has a null
    ``sequence``, so it sorts before updates with the same timestamp.
    """
    state_columns = dict.fromkeys(["guest_code", "loyalty_points", *columns])
    initial_states = guests.selectExpr(
        *state_columns, "registered_at AS since", "CAST(NULL AS bigint) AS sequence"
    )
    updates = guest_updates.selectExpr(
        *state_columns, "changed_at AS since", "update_id AS sequence"
    )
    return initial_states.union(updates).withColumn("loyalty_tier", loyalty_tier())


def build_tier_versions(
    guests: DataFrame, guest_updates: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Build the guest versions that a refresh at the end of each day would have recorded."""
    states = build_guest_states(guests, guest_updates, columns).withColumn(
        "day", to_date("since")
    )
    daily_snapshots = latest_per_key(
        states, ["guest_code", "day"], ["since", "sequence"]
    )
    return versions_from_snapshots(
        daily_snapshots.drop("since", "sequence"), "guest_code", "day", TRACKED_COLUMNS
    )


def backfill_guest_history(
    dim_guest: Table, guests: DataFrame, guest_updates: DataFrame, countries: DataFrame
) -> None:
    """Backfill the full guest history from the change feed.

    The table must be empty because new surrogate keys are assigned.
    """
    if not dim_guest.is_empty():
        raise ValueError(
            "reset the warehouse first: facts may refer to the stored guest keys"
        )
    versions = build_tier_versions(guests, guest_updates, COPIED_COLUMNS)
    versions_with_country = versions.join(
        broadcast_lookup(countries), "country_code", "left"
    )
    keyed_versions = versions_with_country.withColumn(
        DIM_GUEST.key, next_surrogate_keys(dim_guest)
    )
    dim_guest.append(keyed_versions.select(*DIM_GUEST.columns))
