"""Incremental warehouse load.

The guest dimension tracks loyalty tier history (SCD Type 2). Every other table is insert-only: a
row is inserted once under an immutable key, and later source changes are ignored. Each table is
committed atomically and only after its parents, so an interrupted refresh is safe to rerun.

For an operational layer, a refresh reads only the batches added since the last run and skips
tables whose inputs have not changed. For any other source it compares all keys.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from innledger.functions.dates import DateRange, date_literal
from innledger.operators.constraints import (
    ConstraintError,
    validate_constraints,
    describe_key_conflicts,
)
from innledger.operators.history import merge_history
from innledger.operators.joins import prefilter_by_keys, probing
from innledger.operators.keys import next_surrogate_keys
from innledger.operators.merge import filter_new_rows, union_all, filter_new_wide_rows
from innledger.plans import dimensions, facts
from innledger.plans.audit import log_counts
from innledger.plans.guest_timeline import TRACKED_COLUMNS
from innledger.plans.parallel import memoize, run_concurrently
from innledger.plans.progress import LoadProgress
from innledger.schema.operational import BOOKINGS, PAYMENTS
from innledger.schema.spec import TableSpec, with_ancestors
from innledger.schema.warehouse import (
    BRIDGE_BOOKING_GUESTS,
    DIM_HOTEL,
    FACT_BOOKINGS,
    FACT_PAYMENTS,
    WAREHOUSE_TABLES,
)
from innledger.sources.layers import open_source, warehouse_layer
from innledger.sources.scratch import Scratch
from innledger.sources.sizing import (
    is_small,
    may_be_small_relative_to,
    repartition_if_small,
)
from innledger.sources.tables import REJECTS, ROWS, Layer, Table, Tables, WriteConflict

# The years that the calendar dimension covers unless a run requests a wider range.
DEFAULT_CALENDAR = DateRange.years(2023, 2027)

# The operational tables that each warehouse table is loaded from.
_SOURCES = {
    "dim_date": (),
    "dim_location": ("cities", "countries"),
    "dim_hotel": ("hotels", "hotel_categories"),
    "dim_room_type": ("room_types",),
    "dim_guest": ("guests", "countries"),
    "dim_payment_method": ("payments",),
    "dim_booking_status": ("booking_statuses",),
    "bridge_booking_guests": ("bookings",),
    "fact_bookings": ("bookings", "rooms"),
    "fact_payments": ("payments", "bookings", "rooms"),
}

# The source columns that each fact table needs. Rejected rows retain them for retries.
_FACT_INPUTS = {
    fact.name: TableSpec(
        source.name, tuple(f for f in source.fields if f.name != "notes")
    )
    for fact, source in ((FACT_BOOKINGS, BOOKINGS), (FACT_PAYMENTS, PAYMENTS))
}

StaysProvider = Callable[[], DataFrame] | None
"""Provides all bookings with their dimension keys, when several initial loads share them."""

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RejectedBatch:
    """A fact batch that a strict refresh rejected because it has dates outside the calendar."""

    table_name: str
    offending_rows: int
    days_needed: DateRange

    def __str__(self) -> str:
        return (
            f"{self.table_name} was not loaded: {self.offending_rows} rows need a calendar that "
            f"covers {self.days_needed.first} to {self.days_needed.last}"
        )


@dataclass(frozen=True)
class RefreshResult:
    row_counts: DataFrame
    """``table_name`` and ``row_count`` of the ten tables and of the current guest versions."""
    refused: list[RejectedBatch]


@dataclass(frozen=True)
class Refresh:
    """A single load from the operational tables in ``source`` into ``warehouse``.

    Bookings and payments that cannot be loaded are stored as rejects with their reasons and retried
    by the next run. A ``strict`` run instead rejects the whole fact batch if an otherwise valid
    row has a date outside the calendar. A ``full_scan`` compares all source rows with the
    warehouse, regardless of what earlier runs have processed.

    A write fails atomically if another load has committed to the table since this one read it. The
    conflict is logged and the load is retried on the latest version, up to ``attempts`` in total.
    """

    source: Tables
    warehouse: Layer
    run_date: date
    calendar: DateRange = DEFAULT_CALENDAR
    strict: bool = False
    full_scan: bool = False
    attempts: int = 3

    def run(self) -> RefreshResult:
        """Load and validate all ten tables, and log their row counts."""
        self.warehouse.create()
        rejected_batches = self.load(WAREHOUSE_TABLES, validate=True)
        return RefreshResult(log_counts(self.warehouse), rejected_batches)

    def load(
        self,
        specs: Iterable[TableSpec],
        *,
        with_parents: bool = True,
        validate: bool = False,
    ) -> list[RejectedBatch]:
        """Load the given tables and, by default, the dimensions that they reference.

        With ``validate``, each written batch is read back and committed only if its keys are
        unique and new, and it satisfies the not-null and foreign key constraints.
        """
        selected_specs = with_ancestors(specs) if with_parents else list(specs)
        ordered_specs = [spec for spec in WAREHOUSE_TABLES if spec in selected_specs]
        source = self.source.pinned() if isinstance(self.source, Layer) else self.source
        run = replace(self, source=source)

        def get_dependencies(spec: TableSpec) -> list[TableSpec]:
            shares_stays = all_stays and spec is BRIDGE_BOOKING_GUESTS
            return [*spec.parents, DIM_HOTEL] if shares_stays else spec.parents

        with Scratch(self.warehouse.spark, "stays") as scratch:
            all_stays = run._shared_stays(ordered_specs, scratch)
            load_table = partial(
                run._load_table, all_stays=all_stays, validate=validate
            )
            results = run_concurrently(
                self.warehouse.spark, ordered_specs, load_table, get_dependencies
            )
        return [rejection for rejection in results.values() if rejection]

    def booking_facts(
        self, bookings: DataFrame, scratch: Scratch | None = None
    ) -> DataFrame:
        """Build booking fact rows, with rejection ``reasons`` for those that cannot be loaded."""
        stays = self._keyed_stays(bookings, scratch)
        return facts.booking_facts(stays, self.warehouse, self._all_days)

    def payment_facts(self, payments: DataFrame, scratch: Scratch) -> DataFrame:
        """Build payment fact rows, with rejection ``reasons`` for those that cannot be loaded.

        For a small batch, only the referenced bookings are looked up. Size is compared by row
        count, since the payments of all bookings can take far fewer bytes than the bookings do.
        """
        bookings = self.source["bookings"].select(*facts.STAY_CODES)
        if may_be_small_relative_to(payments, bookings):
            prefiltered_bookings = probing(bookings, payments, "booking_code")
            bookings = (
                bookings
                if prefiltered_bookings is bookings
                else scratch.save(prefiltered_bookings)
            )
        return self._paid_stays(payments, self._keyed_stays(bookings, scratch))

    def _keyed_stays(self, bookings: DataFrame, scratch: Scratch | None) -> DataFrame:
        return facts.keyed_stays(
            bookings, self.source["rooms"], self.warehouse, scratch
        )

    def _paid_stays(self, payments: DataFrame, stays: DataFrame) -> DataFrame:
        keyed_payments = facts.with_method_keys(
            payments, self.warehouse["dim_payment_method"]
        )
        return facts.payment_facts(
            keyed_payments, stays, self._all_days, profile=payments
        )

    def _shared_stays(self, specs: list[TableSpec], scratch: Scratch) -> StaysProvider:
        """Return a memoized provider of keyed stays, or None if sharing them is not worthwhile.

        Lookups against broadcastable tables are cheaper to recompute than to materialize.
        """
        consumers = {BRIDGE_BOOKING_GUESTS, FACT_BOOKINGS, FACT_PAYMENTS}.intersection(
            specs
        )
        if len(consumers) < 2 or all(
            is_small(self.source[name]) for name in ("guests", "rooms")
        ):
            return None
        bookings = self.source["bookings"].drop("notes")
        return memoize(
            lambda: scratch.save(self._keyed_stays(bookings, scratch), wide=True)
        )

    def _load_table(
        self,
        spec: TableSpec,
        all_stays: StaysProvider,
        validate: bool,
        attempt: int = 1,
    ) -> RejectedBatch | None:
        loaders: dict[str, Callable[[Table, LoadProgress], RejectedBatch | None]] = {
            "dim_date": self._load_calendar,
            "dim_location": self._load_locations,
            "dim_hotel": self._load_hotels,
            "dim_room_type": self._load_room_types,
            "dim_guest": self._load_guests,
            "dim_payment_method": self._load_payment_methods,
            "dim_booking_status": self._load_statuses,
            "bridge_booking_guests": partial(self._load_bridge, all_stays=all_stays),
            "fact_bookings": partial(self._load_bookings, all_stays=all_stays),
            "fact_payments": partial(self._load_payments, all_stays=all_stays),
        }
        unpinned_table = self.warehouse.tables[spec.name]
        unpinned_table.create()
        table = unpinned_table.pinned()
        if validate:
            table = table.checked_by(partial(self._validate, table))
        progress = LoadProgress(table, self._stored_inputs(spec))
        # A strict run must still check the rows that a non-strict run stored as rejects.
        if progress.is_up_to_date() and not self.strict:
            return None
        try:
            rejection = loaders[spec.name](table, progress)
        except WriteConflict as conflict:
            key_conflicts = describe_key_conflicts(
                conflict.rows, unpinned_table.read(), spec
            )
            cause = f"{conflict}; {key_conflicts or 'no key is repeated'}"
            if attempt >= self.attempts:
                raise WriteConflict(cause, conflict.rows) from conflict
            _log.warning("write refused and tried again, as %s", cause)
            return self._load_table(spec, all_stays, validate, attempt + 1)
        if not rejection:
            progress.record()
        return rejection

    def _stored_inputs(self, spec: TableSpec) -> list[Table]:
        """Return a table's inputs, or none for a full scan or a source without change tracking."""
        if self.full_scan or not isinstance(self.source, Layer):
            return []
        sources = [self.source.tables[name] for name in _SOURCES[spec.name]]
        return sources + [self.warehouse.tables[parent.name] for parent in spec.parents]

    @cached_property
    def _all_days(self) -> DateRange:
        """The date range spanning the requested and stored calendars.

        The calendar is contiguous and only grows, so facts are checked against its bounds.
        """
        return self.calendar.spanning(self._stored_days() or self.calendar)

    def _stored_days(self) -> DateRange | None:
        dim_date = self.warehouse.tables["dim_date"]
        if dim_date.is_empty():
            return None
        bounds = (
            dim_date.read().coalesce(1).selectExpr("min(full_date)", "max(full_date)")
        )
        return DateRange(*bounds.first())

    def _validate(self, table: Table, batch: DataFrame) -> None:
        """Validate a batch. For a small batch, only the referenced dimension rows are shuffled."""
        spec = table.spec
        # Only guest history batches reuse existing keys: those of the versions they expire.
        new_rows = batch.where("is_current") if "is_current" in batch.columns else batch
        if not table.is_empty() and (
            key_conflicts := describe_key_conflicts(new_rows, table.read(), spec)
        ):
            raise ConstraintError(key_conflicts)
        tables = {spec.name: batch}
        for parent in spec.parents:
            parent_df = self.warehouse[parent.name]
            has_parent_key = parent.key in spec.columns
            tables[parent.name] = (
                prefilter_by_keys(parent_df, batch, parent.key)
                if has_parent_key
                else parent_df
            )
        validate_constraints(tables, [spec])

    def _load_calendar(self, table: Table, _: LoadProgress) -> None:
        if self._stored_days() != self._all_days:
            dates = dimensions.build_calendar(table.spark, self._all_days)
            table.append(filter_new_rows(dates, table.read(), "date_key"))

    def _load_locations(self, table: Table, _: LoadProgress) -> None:
        cities = self.source["cities"]
        countries = self.source["countries"]
        self._add_members(table, dimensions.build_locations(cities, countries))

    def _load_hotels(self, table: Table, _: LoadProgress) -> None:
        hotels = self.source["hotels"]
        categories = self.source["hotel_categories"]
        locations = self.warehouse["dim_location"]
        self._add_members(
            table, dimensions.build_hotels_with_location(hotels, categories, locations)
        )

    def _load_room_types(self, table: Table, _: LoadProgress) -> None:
        self._add_members(table, self.source["room_types"])

    def _load_statuses(self, table: Table, _: LoadProgress) -> None:
        self._add_members(table, self.source["booking_statuses"])

    def _load_payment_methods(self, table: Table, progress: LoadProgress) -> None:
        self._add_members(
            table, dimensions.build_payment_methods(self._unseen("payments", progress))
        )

    def _load_guests(self, table: Table, progress: LoadProgress) -> None:
        unprocessed_guests = self._unseen("guests", progress)
        guests = dimensions.build_guest_profiles(
            unprocessed_guests, self.source["countries"]
        )
        columns = [column for column in table.spec.columns if column in guests.columns]
        merge_history(
            table, guests.select(*columns), "guest_code", TRACKED_COLUMNS, self.run_date
        )

    def _load_bridge(
        self, table: Table, progress: LoadProgress, all_stays: StaysProvider
    ) -> None:
        dim_guest = self.warehouse["dim_guest"]
        booking_increment = progress.increment("bookings")
        with Scratch(table.spark, "links") as scratch:
            if booking_increment:
                links = facts.booking_guest_links(booking_increment.new, dim_guest)
                if progress.has_changed("dim_guest"):
                    new_versions = scratch.save(
                        facts.get_versions_since_bridge_load(dim_guest, table)
                    )
                    affected_bookings = prefilter_by_keys(
                        booking_increment.old, new_versions, "guest_code"
                    )
                    affected_bookings = scratch.save(
                        affected_bookings.select("booking_code", "guest_code")
                    )
                    links = links.union(
                        facts.booking_guest_links(affected_bookings, new_versions)
                    )
                links = scratch.save(links)
            elif all_stays and table.is_empty():
                links = facts.build_booking_guest_links(all_stays())
            else:
                links = facts.booking_guest_links(self.source["bookings"], dim_guest)
            table.append(filter_new_rows(links, table.read(), table.spec.primary_key))

    def _load_bookings(
        self, table: Table, progress: LoadProgress, all_stays: StaysProvider
    ) -> RejectedBatch | None:
        if all_stays and table.is_empty() and not progress.increment("bookings"):
            fact_rows = facts.booking_facts(all_stays(), self.warehouse, self._all_days)
            return self._add_facts(table, fact_rows)
        with Scratch(table.spark, "pending") as scratch:
            bookings, deferred_rejects = self._pending(table, progress, scratch)
            return self._add_facts(
                table, self.booking_facts(bookings, scratch), deferred_rejects
            )

    def _load_payments(
        self, table: Table, progress: LoadProgress, all_stays: StaysProvider
    ) -> RejectedBatch | None:
        with Scratch(table.spark, "pending") as scratch:
            payments, deferred_rejects = self._pending(table, progress, scratch)
            if all_stays and table.is_empty() and not progress.increment("bookings"):
                return self._add_facts(
                    table, self._paid_stays(payments, all_stays()), deferred_rejects
                )
            return self._add_facts(
                table, self.payment_facts(payments, scratch), deferred_rejects
            )

    def _unseen(self, table_name: str, progress: LoadProgress) -> DataFrame:
        """Return the rows of a source table that the last run may not have processed."""
        increment = progress.increment(table_name)
        return increment.new if increment else self.source[table_name]

    def _pending(
        self, fact_table: Table, progress: LoadProgress, scratch: Scratch
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows to load, and the rejects unaffected by new input, with their reasons.

        Rejects are retried from their stored copy, so old source batches are not reread.
        Materializing the rows to load gives the lookups an accurate size estimate.
        """
        source_spec = _FACT_INPUTS[fact_table.spec.name]
        increment = progress.increment(source_spec.name)
        if not increment and fact_table.is_empty():
            return (
                repartition_if_small(self.source[source_spec.name], source_spec.key),
                None,
            )
        unprocessed_rows = self._unseen(source_spec.name, progress).select(
            *source_spec.columns
        )
        new_rows = filter_new_wide_rows(
            unprocessed_rows, fact_table.read(), source_spec.key, scratch
        )
        if not increment:
            return scratch.save(new_rows, wide=True), None

        rejects = fact_table.rejects(
            f"source struct<{source_spec.ddl()}>, reasons string"
        )
        retry_rows = filter_new_rows(
            rejects.select("source.*", "reasons"), unprocessed_rows, source_spec.key
        )
        booking_increment = progress.increment("bookings")
        deferred_rejects = None
        if (
            booking_increment
            and progress.changed_only("bookings", "payments")
            and not self.strict
        ):
            if fact_table.version().rejects and not is_small(retry_rows):
                retry_rows = scratch.save(retry_rows)
            deferred_rejects = filter_new_rows(
                retry_rows, booking_increment.new, "booking_code"
            )
            new_bookings = prefilter_by_keys(
                booking_increment.new, retry_rows, "booking_code"
            )
            retry_rows = retry_rows.join(new_bookings, "booking_code", "left_semi")
        return (
            scratch.save(new_rows.unionByName(retry_rows.drop("reasons")), wide=True),
            deferred_rejects,
        )

    def _add_members(self, table: Table, members: DataFrame) -> None:
        new_members = filter_new_rows(members, table.read(), table.spec.alternate_key)
        table.append(self._keyed(table, new_members))

    def _add_facts(
        self, table: Table, df: DataFrame, deferred_rejects: DataFrame | None = None
    ) -> RejectedBatch | None:
        """Append valid rows, and overwrite the rejects with the rest plus ``deferred_rejects``."""
        if self.strict and (rejection := _check_calendar_coverage(table, df)):
            _log.warning("%s", rejection)
            return rejection
        if deferred_rejects is not None:
            df = df.unionByName(deferred_rejects, allowMissingColumns=True)
        batch = self._keyed(
            table, with_source_copy(df, table.spec), "reasons", "source"
        )
        table.append(batch, build_fact_route(), keep_rejects=False)
        return None

    def _keyed(self, table: Table, df: DataFrame, *extra_columns: str) -> DataFrame:
        generated_columns = {
            table.spec.key: next_surrogate_keys(table),
            "loaded_on": date_literal(self.run_date),
        }
        return df.withColumns(generated_columns).select(
            *table.spec.columns, "loaded_on", *extra_columns
        )


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    run_date: date | None = None,
    calendar: DateRange = DEFAULT_CALENDAR,
    strict: bool = False,
    full_scan: bool = False,
) -> RefreshResult:
    """Create or update the warehouse from an operational layer or an extract."""
    source = open_source(spark, source_dir)
    warehouse = warehouse_layer(spark, warehouse_dir)
    resolved_run_date = run_date or date.today()
    return Refresh(
        source, warehouse, resolved_run_date, calendar, strict, full_scan
    ).run()


def build_fact_route() -> Column:
    """Build an expression that routes rows with ``reasons`` to rejects and the rest to facts."""
    return when(col("reasons") == "", ROWS).otherwise(REJECTS)


def with_source_copy(df: DataFrame, fact_spec: TableSpec) -> DataFrame:
    """Add a ``source`` struct holding the columns needed to retry each rejected row."""
    source_struct = struct(*_FACT_INPUTS[fact_spec.name].columns)
    return df.withColumn("source", when(col("reasons") != "", source_struct))


def set_aside(fact_table: Table) -> DataFrame:
    """Return the code and ``reasons`` of each booking or payment rejected from a fact table."""
    (key_column,) = fact_table.spec.alternate_key
    return fact_table.rejects(f"{key_column} string, reasons string")


def get_rejected_fact_rows(warehouse: Layer) -> DataFrame:
    """Return ``table_name``, ``row_code`` and ``reasons`` for the rejects of both fact tables."""
    return union_all(
        set_aside(warehouse.tables[spec.name])
        .toDF("row_code", "reasons")
        .select(lit(spec.name).alias("table_name"), "*")
        for spec in (FACT_BOOKINGS, FACT_PAYMENTS)
    )


def _check_calendar_coverage(fact_table: Table, df: DataFrame) -> RejectedBatch | None:
    out_of_range_rows = df.where(col("reasons") == facts.OUTSIDE_CALENDAR)
    count, min_date, max_date = out_of_range_rows.selectExpr(
        "count(*)", "min(first_day)", "max(last_day)"
    ).first()
    return (
        RejectedBatch(fact_table.spec.name, count, DateRange(min_date, max_date))
        if count
        else None
    )
